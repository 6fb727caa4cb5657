"""Joins and prefix sums that stay parallel under key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from armwise.functions.sql import expr_columns, aliased_columns
from armwise.scratch import is_small, materialize_lookup_table, materialize

ROWS_PER_GROUP = 50_000

# Maximum number of hot keys to salt. Any key outside the top 10,000 has under 0.01% of the rows.
_SALTED_KEYS = 10_000


def attach(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    n_rows: str | None = None,
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` on a join key that may be heavily skewed.

    Use a broadcast join if the measured size of the lookup table is small. Otherwise, salt the hot
    keys in ``rows`` and replicate their lookup rows for each salt value.

    Args:
        how: Join type, either ``inner`` or ``left``.
        n_rows: A column of ``lookup_df`` with the row count per key, to avoid counting ``rows``.
    """
    lookup_df = materialize(lookup_df)
    if is_small(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)

    counts_df = (
        lookup_df.selectExpr(key, f"{n_rows} AS count")
        if n_rows
        else rows.groupBy(key).count()
    )
    hot_keys_df = counts_df.where(f"count > {ROWS_PER_GROUP}").orderBy(desc("count"))
    n_salts_expr = f"int(ceil(count / {ROWS_PER_GROUP})) AS _n_salts"
    salt_counts_df = broadcast(
        materialize(hot_keys_df.limit(_SALTED_KEYS).selectExpr(key, n_salts_expr))
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(salt_counts_df, key, "left")
            .withColumns(expr_columns(_salt=salt_expr))
            .drop("_n_salts")
        )

    salted_df = add_salt(rows, "pmod(hash(*), coalesce(_n_salts, 1))")
    replicated_lookup_df = add_salt(
        lookup_df, "explode(sequence(0, coalesce(_n_salts, 1) - 1))"
    )
    return salted_df.join(replicated_lookup_df, [key, "_salt"], how).drop("_salt")


def hash_range_bucket(hash_expr: str, n_rows: int) -> str:
    """Build SQL that maps a 64-bit hash to an order-preserving range bucket.

    The number of buckets grows with ``n_rows`` to keep each bucket small.
    """
    bucket_bits = max(6, math.ceil(math.log2(1 + n_rows / ROWS_PER_GROUP)))
    return f"shiftright({hash_expr}, {64 - bucket_bits})"


def with_exclusive_prefix_sum(
    rows: DataFrame,
    name: str,
    amount: str,
    keys: Sequence[str],
    stripe: str,
    order: str,
) -> DataFrame:
    """Add a column ``name`` with the sum of ``amount`` over preceding rows with the same keys.

    Rows are ordered by the bucket column ``stripe`` and then by ``order``. Each bucket is its own
    window partition, so no task has to sort a whole key. The local sums are then offset by the
    totals of the preceding buckets.
    """

    def build_prefix_sum_expr(
        value: str, partition_by: Sequence[str], order_by: str
    ) -> str:
        window = f"PARTITION BY {', '.join(partition_by) or 'NULL'} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
        return f"sum({value}) OVER ({window}) - {value}"

    bucket_keys = [*keys, stripe]
    totals_df = rows.groupBy(bucket_keys).agg(*aliased_columns(_total=f"sum({amount})"))
    offsets_df = materialize_lookup_table(
        totals_df.select(
            *bucket_keys,
            *aliased_columns(_shift=build_prefix_sum_expr("_total", keys, stripe)),
        )
    )
    local_sums_df = rows.withColumn(
        name, expr(build_prefix_sum_expr(amount, bucket_keys, order))
    )
    return (
        local_sums_df.join(offsets_df, bucket_keys)
        .withColumn(name, col(name) + col("_shift"))
        .drop("_shift")
    )
