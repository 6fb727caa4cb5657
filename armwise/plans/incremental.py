"""Incrementally update stored tables, supporting out-of-order and arbitrarily late data.

Four tables hold the cleaned inputs: ``latest_snapshots``, ``message_days``, ``unique_payments``
and the ``ledger`` of debounced payments. New rows are merged into them, and affected downstream
rows are recomputed with the batch operators, so the result matches a full batch run.
New rows are read more than once and should be materialized.

Each table is bucketed by its lookup key, so a batch reads only the affected buckets. Unique
payments are also looked up by time, using the ``payments_by_time`` copy. A batch that affects
much of a table recomputes all rows in its range and writes only the differences.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from armwise.concurrency import run_concurrently
from armwise.functions.moments import partial_moments, population_sd
from armwise.functions.sql import expr_columns, aliased_columns
from armwise.operators import activity, cohorts
from armwise.operators.activity import MESSAGE_SUM, USER_DAY_KEY
from armwise.operators.metrics import GROUP_KEYS, STANDARD_METRICS, Metric
from armwise.operators.payments import (
    PAYMENT_COLUMNS,
    debounce_payments,
    dedup_payments,
    time_slot_expr,
)
from armwise.operators.pooling import pool_moments
from armwise.operators.snapshots import (
    SNAPSHOT_KEY,
    filter_enrolled_snapshots,
    get_latest_snapshot_changes,
    latest_snapshots,
    with_assignment,
)
from armwise.operators.stacking import union_by_name
from armwise.plans.loading import ACTIVITY_COLUMNS
from armwise.scratch import materialize
from armwise.settings import CLASSIC, Settings
from armwise.sources.store import Commit, Matching, Store, compute_changes
from armwise.sources.tables import Inputs, Tables

ENROLLED_COLUMNS = [*SNAPSHOT_KEY, "file_date", "line_no", "ts", "assignment"]

# Bucket key for all tables looked up by user, and the grain of the partial arm aggregates.
USER_BUCKET = "pmod(xxhash64(user_id), 16384)"
# Time slots per payment storage period: one hour at the default payment gap.
_SLOTS_PER_PERIOD = 12_000


def load_new_files(
    inputs: Inputs,
    store: Store,
    settings: Settings = CLASSIC,
    metrics: Sequence[Metric] = STANDARD_METRICS,
) -> bool:
    """Update the stored ``user_metrics`` from files that have not been loaded yet.

    ``loaded_files`` is committed atomically with the data, so loading is idempotent and an
    interrupted run has no effect. Returns whether any file was new.
    """
    datasets = {
        "users": inputs.snapshots,
        "messages": inputs.messages,
        "payments": inputs.payments,
    }
    tagged_dfs = [
        df.selectExpr("*", f"'{name}' AS dataset") for name, df in datasets.items()
    ]
    file_key = ["dataset", "file_name", "file_date"]
    files = union_by_name(*(df.select(file_key) for df in tagged_dfs)).distinct()
    if has_run_before := "loaded_files" in store.current().tables:
        files = files.join(store.read("loaded_files"), file_key, "left_anti")
    files = materialize(files)
    if has_run_before and files.isEmpty():
        return False

    new_file_filter = Matching(files, *file_key, clustered_by="file_date")
    snapshots, messages, payments = map(new_file_filter, tagged_dfs)
    enrolled, payments = run_concurrently(
        store.spark,
        lambda: materialize(prepare_snapshots(snapshots, settings)),
        lambda: materialize(payments),
    )
    with store.commit(
        recipe=describe_job_config("user metrics", settings, metrics)
    ) as commit:
        run_concurrently(
            store.spark,
            lambda: commit.accumulate("loaded_files", files, rollup=lambda df: df),
            lambda: update_metrics(
                commit, Tables(enrolled, messages, payments), settings, metrics
            ),
        )
    return True


def describe_job_config(
    job_name: str, settings: Settings, metrics: Sequence[Metric] = ()
) -> str:
    """Describe the config that determines a job's stored rows and must not change between runs."""
    config_parts = [
        "corrected rules" if settings.corrected else "classic rules",
        f"payment gap {settings.payment_gap_ms} ms",
        f"prefix {settings.experiment_prefix!r}",
        *(f"{metric.name} = {metric.value}" for metric in metrics),
    ]
    return f"{job_name} ({'; '.join(config_parts)})"


def prepare_snapshots(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Return enrolled snapshots in the schema the update functions expect. Supports streaming input."""
    return filter_enrolled_snapshots(with_assignment(snapshots, settings)).select(
        ENROLLED_COLUMNS
    )


def update_snapshots(commit: Commit, enrolled: DataFrame) -> DataFrame:
    """Upsert snapshots into ``latest_snapshots``, keeping the latest per key, and return the changes."""
    table = "latest_snapshots"
    key_filter = Matching(
        enrolled, USER_BUCKET, *SNAPSHOT_KEY, clustered_by="file_name"
    )
    if table in commit.tables:
        # A deleted row ranks below its replacement, so inserts and deletes need not be netted out.
        existing = commit.written(table, commit.scope(table, key_filter)).where(
            "change > 0"
        )
        n_existing = commit.rows_to_read(table, key_filter)
        changes = get_latest_snapshot_changes(
            enrolled, key_filter.size, existing.drop("change"), n_existing
        )
    else:
        changes = compute_changes(None, latest_snapshots(enrolled, key_filter.size))
    return commit.apply(table, changes, key=USER_BUCKET, even=True)


def update_messages(commit: Commit, messages: DataFrame) -> DataFrame:
    """Add the new messages' daily totals to ``message_days`` and return those totals."""

    def sum_by_user_day(df: DataFrame) -> DataFrame:
        totals = aliased_columns(
            message_rows="sum(message_rows)", messages_count=MESSAGE_SUM
        )
        return df.groupBy(USER_DAY_KEY).agg(*totals)

    daily_totals = activity.aggregate_daily_messages(
        messages.where("user_id IS NOT NULL")
    )
    return commit.accumulate(
        "message_days", daily_totals, sum_by_user_day, key=USER_BUCKET
    )


def update_ledger(commit: Commit, payments: DataFrame, settings: Settings) -> DataFrame:
    """Merge new payment events into the ``ledger`` and return the changes.

    An inserted or deleted payment can affect its own time slot and the next. Debouncing those two
    slots also requires reading the preceding one.
    """
    key_filter = Matching(payments, "insert_id")
    merge_fn = _make_merge_transform(payments, dedup_payments)
    changes = commit.amend("unique_payments", key_filter, merge_fn, key="insert_id")

    def with_slots(df: DataFrame, min_offset: int, max_offset: int) -> DataFrame:
        shifted = df.selectExpr(
            "*", f"explode(sequence({min_offset}, {max_offset})) AS shift"
        )
        slotted = shifted.withColumns(
            expr_columns(slot=time_slot_expr(settings, "shift"))
        ).drop("shift")
        return slotted.withColumns(
            expr_columns(period=f"slot.number DIV {_SLOTS_PER_PERIOD}")
        )

    affected, lookback = (
        Matching(with_slots(changes, offset, 1), "period", "slot") for offset in (0, -1)
    )

    def debounce_affected_slots() -> DataFrame:
        candidates = commit.read("payments_by_time", lookback).select(PAYMENT_COLUMNS)
        debounced = with_slots(debounce_payments(candidates, settings), 0, 0)
        return affected(debounced).select(PAYMENT_COLUMNS)

    old = debounce_affected_slots() if "ledger" in commit.tables else None
    commit.apply("payments_by_time", with_slots(changes, 0, 0), key="period")
    new = (
        debounce_payments(changes.drop("change"), settings)
        if old is None
        else debounce_affected_slots()
    )
    return commit.apply("ledger", compute_changes(old, new), key=USER_BUCKET)


def update_activity(commit: Commit, batch: Inputs, settings: Settings) -> DataFrame:
    """Recompute ``activity`` for the user-days affected by the batch and return the changes."""
    changed_keys = _update_cleaned_inputs(commit, batch, settings)
    affected = Matching(
        changed_keys, USER_BUCKET, *USER_DAY_KEY, clustered_by="file_date"
    )
    affected = commit.scope("activity", affected)
    user_days = _read_user_days(commit, affected, settings).selectExpr(ACTIVITY_COLUMNS)
    return commit.amend(
        "activity", affected, lambda _: user_days, key=USER_BUCKET, even=True
    )


def update_metrics(
    commit: Commit, batch: Inputs, settings: Settings, metrics: Sequence[Metric]
) -> DataFrame:
    """Recompute ``user_metrics`` for the users affected by the batch and return the changes."""
    affected = Matching(
        _update_cleaned_inputs(commit, batch, settings), USER_BUCKET, "user_id"
    )
    affected = commit.scope("latest_snapshots", affected)
    users = cohorts.summarize_users(
        _read_user_days(commit, affected, settings), metrics
    )
    user_metrics = cohorts.user_metrics(cohorts.build_cohorts(users))
    return commit.amend(
        "user_metrics", affected, lambda _: user_metrics, key=USER_BUCKET, even=True
    )


def update_scoreboard(commit: Commit, metric_changes: DataFrame) -> None:
    """Update the ``scoreboard`` from changes to ``user_metrics``.

    ``arm_parts`` holds partial aggregates per arm and user bucket, so its size is bounded. Changed
    buckets are fully recomputed, so rounding error does not accumulate across batches.
    """
    arm_keys = [*GROUP_KEYS, "arm"]
    changed_buckets = metric_changes.selectExpr(
        f"{USER_BUCKET} AS user_group"
    ).distinct()
    affected = Matching(metric_changes, USER_BUCKET)
    is_bulk = commit.is_bulk("user_metrics", affected)
    partials = (
        commit.read("user_metrics", None if is_bulk else affected)
        .groupBy(*arm_keys, *aliased_columns(user_group=USER_BUCKET))
        .agg(*aliased_columns(summary=partial_moments("value")))
    )
    if "arm_parts" in commit.tables and not is_bulk:
        unchanged = commit.read("arm_parts").join(
            changed_buckets.hint("broadcast"), "user_group", "anti"
        )
        partials = partials.unionByName(unchanged)
    moments = pool_moments(
        commit.replace("arm_parts", partials), arm_keys, {"arm": "summary"}
    )
    stat_columns = aliased_columns(
        n_users="n_arm", mean_value="mean_arm", sd_value=population_sd("arm")
    )
    commit.replace("scoreboard", moments.select(*arm_keys, *stat_columns))


def _update_cleaned_inputs(
    commit: Commit, batch: Inputs, settings: Settings
) -> DataFrame:
    """Merge the batch into the cleaned input tables and return the changed user-day keys."""
    changes = run_concurrently(
        commit.spark,
        lambda: update_snapshots(commit, batch.snapshots),
        lambda: update_messages(commit, batch.messages),
        lambda: update_ledger(commit, batch.payments, settings),
    )
    return union_by_name(*(df.select(USER_DAY_KEY) for df in changes))


def _read_user_days(
    commit: Commit, key_filter: Matching, settings: Settings
) -> DataFrame:
    totals = activity.day_totals(
        commit.read("latest_snapshots", key_filter, without=["line_no", "ts"]),
        commit.read("message_days", key_filter),
        activity.aggregate_daily_payments(commit.read("ledger", key_filter)),
    )
    return activity.build_user_days(totals, settings)


def _make_merge_transform(
    incoming: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame | None], DataFrame]:
    return lambda existing: deduplicate(
        incoming if existing is None else union_by_name(incoming, existing)
    )
