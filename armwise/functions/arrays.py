"""Summary statistics over arrays of replicates."""

from armwise.functions.sql import let


def count_where(values: str, condition: str) -> str:
    """Count the elements that satisfy ``condition``, which refers to each element as ``x``."""
    return f"size(filter({values}, x -> {condition}))"


def mean(values: str) -> str:
    """Return the array's mean. Elements are summed in order, so the result is deterministic."""
    return f"(aggregate({values}, 0D, (so_far, x) -> so_far + x) / size({values}))"


def variance(values: str) -> str:
    """Return the array's sample variance."""
    sum_sq = (
        f"aggregate({values}, 0D, (so_far, x) -> so_far + (x - centre) * (x - centre))"
    )
    return let("centre", mean(values), f"{sum_sq} / (size({values}) - 1)")


def quantile(values: str, level: float) -> str:
    """Return an exact quantile, using linear interpolation."""
    index = f"({level}D * (size(ordered) - 1))"
    lower = f"ordered[int({index})]"
    upper = f"ordered[int(ceil({index}))]"
    return let(
        "ordered",
        f"sort_array({values})",
        f"{lower} + ({upper} - {lower}) * ({index} % 1)",
    )


def elementwise_sum(values: str) -> str:
    """Build an aggregate that sums a small number of equal-length arrays element-wise."""
    zeros = f"array_repeat(0D, max(size({values})))"
    merge = "(so_far, one) -> zip_with(so_far, one, (x, y) -> x + y)"
    return f"aggregate(collect_list({values}), {zeros}, {merge})"
