"""Prefix scans (cumulative sum, minimum and maximum) over arrays in Spark SQL."""

from armwise.functions.sql import let


def prefix_scan(array_expr: str, combine_expr: str) -> str:
    """Build SQL for an inclusive prefix scan, where ``combine_expr`` merges ``x`` and ``earlier``.

    Appending to an array copies it, so this doubles the stride on each pass instead (a
    Hillis-Steele scan), which takes O(n log n) time.
    """
    strides = "transform(sequence(0, int(log2(size(items) + 1))), power -> shiftleft(1, power))"
    shifted = "transform(so_far, (x, i) -> get(so_far, i - reach))"
    step_expr = (
        f"zip_with(so_far, {shifted}, (x, earlier) -> coalesce({combine_expr}, x))"
    )
    return let(
        "items",
        array_expr,
        f"aggregate({strides}, items, (so_far, reach) -> {step_expr})",
    )
