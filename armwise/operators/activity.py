"""Join messages and payments to enrolled user-days.

The join keys are ``user_id`` and ``file_date``. Activity on a day without a snapshot is dropped,
and enrolled users without activity are kept with zero amounts.
"""

from pyspark.sql import DataFrame

from armwise.functions.flags import format_assignment
from armwise.functions.sql import expr_columns, aliased_columns, total
from armwise.operators.sizing import (
    estimate_row_count,
    reduce_groups,
    repartition_by_size,
)
from armwise.operators.stacking import union_by_name
from armwise.scratch import materialize_lookup_table
from armwise.settings import Settings

USER_DAY_KEY = ["user_id", "file_date"]
MONEY_TYPE = "decimal(28, 6)"
# Sum as decimal, since ten 18-digit counts can overflow a bigint.
MESSAGE_SUM = "cast(sum(cast(messages_count AS decimal(28))) AS decimal(28))"

# The ``day_totals`` amounts multiplied by the join fan-out of ``join_activity``.
FANOUT_MESSAGES = "messages_count * (n_snapshots * greatest(n_payments, 1))"
FANOUT_PRICE = "price_usd * (n_snapshots * greatest(message_rows, 1))"

# Target rows per shard when salting a user-day's messages or payments for the join.
SHARD_ROWS = 1_000


def aggregate_daily_messages(messages: DataFrame, n_rows: int = 0) -> DataFrame:
    """Return the ``message_rows`` count and total ``messages_count`` per user-day.

    Partitions are sized from ``n_rows`` if given, otherwise by Spark.
    """
    rows = messages.selectExpr(*USER_DAY_KEY, "1L AS message_rows", "messages_count")
    return _sum_by_user_day(
        rows, n_rows, message_rows="sum(message_rows)", messages_count=MESSAGE_SUM
    )


def aggregate_daily_payments(payments: DataFrame, n_rows: int = 0) -> DataFrame:
    """Return ``n_payments`` and total ``price_usd`` per user-day.

    Partitions are sized from ``n_rows`` if given, otherwise by Spark.
    """
    rows = payments.selectExpr(*USER_DAY_KEY, "1L AS n_payments", "price_usd")
    price_sum = f"cast(sum(price_usd) AS {MONEY_TYPE})"
    return _sum_by_user_day(
        rows, n_rows, n_payments="sum(n_payments)", price_usd=price_sum
    )


def day_totals(latest_snapshots: DataFrame, *daily_tables: DataFrame) -> DataFrame:
    """Combine snapshots and ``daily_tables`` amounts into one row per user-day in any input.

    ``profile`` holds the attribute columns of the day's first snapshot, and sorts by date.

    Each input has at most one row per user and file, so skew is not a concern. The rows are
    partitioned by user once, so downstream per-user steps need no further shuffle.
    """
    non_profile_cols = {*USER_DAY_KEY, "file_name", "line_no", "ts", "assignment"}
    profile_cols = [
        "file_date",
        "file_name",
        *(f"`{c}`" for c in latest_snapshots.columns if c not in non_profile_cols),
    ]
    snapshots = latest_snapshots.selectExpr(
        *USER_DAY_KEY, "assignment", f"({', '.join(profile_cols)}) AS profile"
    )
    amount_cols = [
        name
        for table in daily_tables
        for name in table.columns
        if name not in USER_DAY_KEY
    ]
    aggregations = aliased_columns(
        n_snapshots="count(assignment)",
        assignments="collect_list(assignment)",
        profile="min(profile)",
        **{name: total(name) for name in amount_cols},
    )
    combined = union_by_name(snapshots, *daily_tables)
    return (
        repartition_by_size(combined, estimate_row_count(combined), "user_id")
        .groupBy(USER_DAY_KEY)
        .agg(*aggregations)
    )


def build_user_days(totals: DataFrame, settings: Settings) -> DataFrame:
    """Filter ``day_totals`` to enrolled user-days and compute the amounts used by the metrics.

    Under the classic rules these equal the sums over ``join_activity``, including its fan-out.
    They are derived from row counts without running the join.
    """
    days = totals.where("user_id IS NOT NULL AND n_snapshots > 0")
    if settings.corrected:
        return days.withColumns(
            expr_columns(price_usd=f"cast(price_usd AS {MONEY_TYPE})")
        )
    return days.withColumns(
        expr_columns(messages_count=FANOUT_MESSAGES, price_usd=FANOUT_PRICE)
    )


def partition_by_user(days: DataFrame) -> DataFrame:
    """Repartition materialized user-days by ``user_id`` into partitions of bounded size."""
    return repartition_by_size(days, days.count(), "user_id")


def join_activity(
    latest_snapshots: DataFrame, messages: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the classic activity table: snapshots x message rows x payments for each user-day.

    A skewed user-day fans out to a very large number of rows, so the join is salted: messages and
    payments are each hashed into shards, and each pair of shards gets its own join key.
    ``payments`` is read twice and should be materialized.
    """
    skewed_days = materialize_lookup_table(_find_skewed_user_days(messages, payments))
    join_keys = [*USER_DAY_KEY, "message_shard", "payment_shard"]
    activity_cols = ["messages_count", "insert_id", "price_usd"]

    def add_shard_keys(rows: DataFrame, **hash_cols: str) -> DataFrame:
        rows = rows.where("user_id IS NOT NULL").join(skewed_days, USER_DAY_KEY, "left")
        for side in ("message", "payment"):
            n_shards = f"coalesce({side}_shards, 1)"
            if side in hash_cols:
                shard_expr = f"pmod(xxhash64({hash_cols[side]}), {n_shards})"
            else:
                shard_expr = f"explode(sequence(0, {n_shards} - 1))"
            rows = rows.selectExpr("*", f"{shard_expr} AS {side}_shard")
        return rows

    assignment_cols = aliased_columns(
        arms=format_assignment("assignment"), assignments="array(assignment)"
    )
    sharded_snapshots = add_shard_keys(
        latest_snapshots.select(*USER_DAY_KEY, "file_name", *assignment_cols)
    )
    sharded_messages = add_shard_keys(
        _batch_duplicate_messages(messages), message="messages_count, bundle"
    )
    sharded_messages = sharded_messages.select(
        *join_keys, "messages_count", "copies"
    ).hint("merge")
    sharded_payments = add_shard_keys(payments, payment="file_name, line_no")
    sharded_payments = sharded_payments.select(
        *join_keys, "line_no", "insert_id", "price_usd"
    ).hint("merge")
    # Spark plans a join by its input size. Without the merge hints and explicit repartition, it
    # would broadcast the shards or coalesce them back into a few partitions.
    n_partitions = int(
        latest_snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        sharded_snapshots.repartition(n_partitions, *join_keys)
        .join(sharded_messages, join_keys, "left")
        .where("copies IS NOT NULL OR message_shards IS NULL")
        .join(sharded_payments, join_keys, "left")
        .where("line_no IS NOT NULL OR payment_shards IS NULL")
        .selectExpr("*", "explode_outer(sequence(1, copies)) AS copy")
        .select(*USER_DAY_KEY, "file_name", "arms", *activity_cols, "assignments")
        .fillna(0, ["messages_count", "price_usd"])
    )


def reconstruct_user_days(activity: DataFrame) -> DataFrame:
    """Reconstruct the ``build_user_days`` output from a classic or corrected activity table.

    Duplicate rows are all counted. Activity tables do not store profiles. For a classic table,
    ``n_payments`` is the number of distinct payment IDs.
    """
    is_aggregated = "n_payments" in activity.columns
    aggregations = aliased_columns(
        assignments="flatten(collect_set(assignments))",
        messages_count=MESSAGE_SUM,
        n_payments="sum(n_payments)" if is_aggregated else "count(DISTINCT insert_id)",
        price_usd="sum(price_usd)",
    )
    return (
        activity.groupBy(USER_DAY_KEY)
        .agg(*aggregations)
        .withColumns(expr_columns(profile="struct(file_date)"))
    )


def _sum_by_user_day(rows: DataFrame, n_rows: int, **sum_exprs: str) -> DataFrame:
    aggregations = aliased_columns(**sum_exprs)
    return reduce_groups(
        rows, n_rows, USER_DAY_KEY, lambda df, keys: df.groupBy(keys).agg(*aggregations)
    )


def _find_skewed_user_days(messages: DataFrame, payments: DataFrame) -> DataFrame:
    """Return shard counts for skewed user-days, with null for a side that needs only one shard."""
    sides = {"message": messages, "payment": payments}
    shard_counts = {
        f"{side}_shards": f"nullif(count({side}) DIV {SHARD_ROWS} + 1, 1)"
        for side in sides
    }
    return (
        union_by_name(
            *(
                df.selectExpr(*USER_DAY_KEY, f"1 AS {side}")
                for side, df in sides.items()
            )
        )
        .groupBy(USER_DAY_KEY)
        .agg(*aliased_columns(**shard_counts))
        .dropna(how="all", subset=list(shard_counts))
    )


def _batch_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Collapse duplicate message rows into numbered batches, each with a ``copies`` count.

    Messages have no unique key, so duplicates would otherwise all hash to the same shard.
    """
    batch_size = max(1, SHARD_ROWS // 10)
    return (
        messages.groupBy(*USER_DAY_KEY, "messages_count")
        .count()
        .selectExpr("*", f"explode(sequence(0, count - 1, {batch_size})) AS bundle")
        .selectExpr("*", f"least(count - bundle, {batch_size}) AS copies")
    )
