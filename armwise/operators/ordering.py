"""Order-dependent operations that stay parallel on skewed data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from armwise.functions.sql import expr_columns, aliased_columns
from armwise.scratch import materialize

ROWS_PER_TASK = 500_000


def first_per(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row of each group.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per input task.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS _place"
    )
    return rows.selectExpr("*", row_number_expr).where("_place = 1").drop("_place")


def get_first_row_changes(
    candidates: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Return the new rows that rank first in their group and the previous first rows they replace.

    ``change`` is 1 for new rows and -1 for existing rows. Existing rows take precedence in ties.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {order}, change"
    running_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    rank_cols = expr_columns(
        _place=f"row_number() {running_window}",
        _earlier=f"sum(int(change < 0)) {running_window}",
    )
    is_changed = "if(change > 0, _place = 1, _earlier = 1 AND _place > 1)"
    return candidates.withColumns(rank_cols).where(is_changed).drop(*rank_cols)


def add_running_totals(
    rows: DataFrame,
    n_rows: int,
    keys: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, str],
    overall: Mapping[str, str],
) -> DataFrame:
    """Add per-group running totals, excluding the current row, and group-level aggregates.

    Input that is too large for one task is range-partitioned. Running totals are computed within
    each partition and then offset by the totals of the preceding partitions.

    Args:
        rows: Materialized DataFrame with non-null keys.
        n_rows: Row count of ``rows``.
        keys: Grouping columns.
        order: Columns to sort by within each group.
        before: Mapping of running total names to the integer expressions to sum.
        overall: Mapping of group aggregate names to their SQL expressions.
    """

    def over_clause(
        partition_by: Sequence[str], order_by: Sequence[str], frame_end: str
    ) -> str:
        window_spec = (
            f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
        )
        return f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    def preceding_sum(
        expr: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        return f"sum({expr}) {over_clause(partition_by, order_by, 'CURRENT ROW')} - ({expr})"

    if n_rows <= ROWS_PER_TASK:
        group_window = over_clause(keys, order, "UNBOUNDED FOLLOWING")
        running_totals = {
            name: preceding_sum(expr, keys, order) for name, expr in before.items()
        }
        group_aggs = {
            name: f"{aggregate} {group_window}" for name, aggregate in overall.items()
        }
        return rows.withColumns(expr_columns(**running_totals, **group_aggs))

    n_partitions = max(
        n_rows // ROWS_PER_TASK + 1, rows.sparkSession.sparkContext.defaultParallelism
    )
    by_range = rows.repartitionByRange(n_partitions, *keys, *order)
    partitioned = materialize(
        by_range.selectExpr("*", "spark_partition_id() AS _slice")
    )
    partition_keys = [*keys, "_slice"]
    offsets = (
        partitioned.groupBy(partition_keys)
        .agg(
            *aliased_columns(**{name: f"sum({expr})" for name, expr in before.items()})
        )
        .withColumns(
            expr_columns(
                **{name: preceding_sum(name, keys, ["_slice"]) for name in before}
            )
        )
    )
    if overall:
        offsets = offsets.join(
            partitioned.groupBy(*keys).agg(*aliased_columns(**overall)), list(keys)
        )
    running_totals = {
        name: f"{name} + {preceding_sum(expr, partition_keys, order)}"
        for name, expr in before.items()
    }
    # Repartition explicitly, or Spark would coalesce by compressed size and sort millions of rows
    # in one task. The hint prevents broadcasting the rows, which would also reduce parallelism.
    partitioned, offsets = (
        df.repartitionById(n_partitions, "_slice") for df in (partitioned, offsets)
    )
    with_totals = partitioned.join(
        offsets.hint("shuffle_hash"), partition_keys
    ).withColumns(expr_columns(**running_totals))
    return materialize(with_totals.drop("_slice"))
