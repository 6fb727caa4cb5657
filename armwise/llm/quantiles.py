"""A mergeable quantile sketch for non-negative values, stored as DataFrame rows.

Values are counted in logarithmically spaced bins (DDSketch; Masson, Rim and Lee, 2019). Sketches
merge by summing counts, so the result is independent of partitioning, and sketches from different
days or sources can be stored and merged later.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from armwise.functions.sql import expr_columns, aliased_columns

RELATIVE_ERROR = 0.01

_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BIN = -(2**30)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch per group as rows of keys, ``bin`` and count ``n``, ignoring null values."""
    bin_expr = f"if({value_col} > 0, int(ceil(log({_BIN_GROWTH_FACTOR}D, {value_col}))), {_ZERO_BIN})"
    non_null_df = df.where(f"{value_col} IS NOT NULL")
    return non_null_df.groupBy(*keys, *aliased_columns(bin=bin_expr)).agg(
        *aliased_columns(n="count(*)")
    )


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bin counts."""
    return sketches_df.groupBy(*keys, "bin").agg(*aliased_columns(n="sum(n)"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's count ``n`` and the named quantiles, accurate to ``RELATIVE_ERROR``."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cdf_df = sketches_df.withColumns(
        expr_columns(
            share=f"sum(n) OVER ({partition_clause} ORDER BY bin) / sum(n) OVER ({partition_clause})",
            middle=f"2 * pow({_BIN_GROWTH_FACTOR}D, bin) / ({_BIN_GROWTH_FACTOR}D + 1)",
        )
    )
    quantile_exprs = {
        name: f"min(if(share >= {p}D, middle, NULL))"
        for name, p in probabilities.items()
    }
    return cdf_df.groupBy(*keys).agg(*aliased_columns(n="sum(n)", **quantile_exprs))
