"""Merge partial aggregates into group-level moments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from armwise.functions.moments import finalize_moments
from armwise.functions.sql import expr_columns, aliased_columns
from armwise.scratch import materialize_lookup_table


def pool_moments(
    df: DataFrame,
    keys: Sequence[str],
    partial_exprs: Mapping[str, str],
    **extra_aggs: str,
) -> DataFrame:
    """Merge ``partial_moments`` into per-group ``moment_aggregates`` of the underlying values.

    The first pass computes each group's mean and the second sums squared deviations from it. This
    keeps the variance numerically stable when the mean is large relative to the spread, and no
    single task has to process a whole group.

    Args:
        df: DataFrame with non-null keys that is cheap to scan twice.
        keys: Grouping columns.
        partial_exprs: SQL expression per label for a row's partial moments, null if it has none.
        extra_aggs: Additional aggregate expressions.
    """
    df = df.withColumns(
        expr_columns(
            **{
                f"part_{label}": partial_expr
                for label, partial_expr in partial_exprs.items()
            }
        )
    )
    mean_aggs, moment_aggs = {}, {}
    for label in partial_exprs:
        partial_expr = f"part_{label}"
        n = f"sum({partial_expr}.n)"
        mean_aggs[f"centre_{label}"] = mean = f"sum({partial_expr}.total) / {n}"
        deviation = (
            f"(try_divide({partial_expr}.total, {partial_expr}.n) - centre_{label})"
        )
        variance = f"sum({partial_expr}.n * ({partial_expr}.spread + pow({deviation}, 2))) / {n}"
        min_max = f"min({partial_expr}.low)", f"max({partial_expr}.high)"
        moment_aggs |= finalize_moments(label, f"nvl({n}, 0)", mean, variance, *min_max)
    with_means = df.join(
        materialize_lookup_table(df.groupBy(*keys).agg(*aliased_columns(**mean_aggs))),
        list(keys),
    )
    return with_means.groupBy(*keys).agg(*aliased_columns(**moment_aggs, **extra_aggs))
