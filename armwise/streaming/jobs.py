"""Streaming jobs whose stored results always match a batch run over all rows received so far.

Arbitrarily late data is accepted, so there are no watermarks. Each job needs a dedicated store,
which also holds its checkpoint. Each micro-batch commits all its tables atomically with its batch
ID and is skipped if Spark replays it, so a job can be stopped and restarted at any point.

By default a job processes the available data and stops. Set ``every`` to a trigger interval, such
as ``"1 minute"``, to keep it running.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from armwise.concurrency import run_concurrently
from armwise.functions.flags import extract_arms
from armwise.functions.sql import aliased_columns
from armwise.operators.metrics import STANDARD_METRICS, Metric
from armwise.operators.payments import PAYMENT_COLUMNS
from armwise.operators.snapshots import with_line_bucket
from armwise.operators.stacking import union_by_name
from armwise.plans import incremental
from armwise.plans.incremental import ENROLLED_COLUMNS, USER_BUCKET, describe_job_config
from armwise.scratch import materialize
from armwise.settings import CORRECTED, Settings
from armwise.sources.exports import parse_lines, read_lines
from armwise.sources.store import Commit, Matching, Store
from armwise.sources.tables import Inputs, Tables, file_stream_reader

_MERGED_COLUMNS = [
    ENROLLED_COLUMNS,
    ["user_id", "file_date", "messages_count"],
    PAYMENT_COLUMNS,
]
_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def watch_export_folder(
    folder: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each complete daily export file to ``users``, ``messages`` or ``payments``.

    Data that cannot be loaded is written to ``rejected_files`` and ``quarantine``.
    """

    def process_batch(commit: Commit, lines_df: DataFrame) -> None:
        exports = parse_lines(lines_df, keep=materialize)
        run_concurrently(
            store.spark,
            partial(commit.append, "users", exports.snapshots, by="file_date"),
            partial(
                commit.append,
                "messages",
                exports.messages_with("channel"),
                by="file_date",
            ),
            partial(commit.append, "payments", exports.payments, by="file_date"),
            partial(commit.append, "rejected_files", exports.rejected_files),
            partial(commit.append, "quarantine", exports.quarantine),
        )

    stream_df = read_lines(store.spark, file_stream_reader(store.spark), folder)
    return _start_query(stream_df, store, "typed exports", process_batch, every)


def track_latest_snapshots(
    streams: Inputs,
    store: Store,
    settings: Settings = CORRECTED,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each user's latest enrolled snapshot per file in ``latest_snapshots``."""

    def process_batch(commit: Commit, enrolled_df: DataFrame) -> None:
        incremental.update_snapshots(commit, materialize(enrolled_df))

    stream_df = incremental.prepare_snapshots(streams.snapshots, settings)
    return _start_query(
        stream_df,
        store,
        describe_job_config("latest snapshots", settings),
        process_batch,
        every,
    )


def track_payments(
    streams: Inputs,
    store: Store,
    settings: Settings = CORRECTED,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``ledger``, deduplicating retries and rapid repeats and retracting rows as needed."""

    def process_batch(commit: Commit, payments_df: DataFrame) -> None:
        incremental.update_ledger(commit, materialize(payments_df), settings)

    return _start_query(
        streams.payments,
        store,
        describe_job_config("a ledger", settings),
        process_batch,
        every,
    )


def track_activity(
    streams: Inputs,
    store: Store,
    settings: Settings = CORRECTED,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``activity`` per enrolled user and day, regardless of arrival order across streams."""

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        incremental.update_activity(commit, _split_batch(batch_df), settings)

    return _start_query(
        _union_streams(streams, settings),
        store,
        describe_job_config("activity", settings),
        process_batch,
        every,
    )


def track_scoreboard(
    streams: Inputs,
    store: Store,
    settings: Settings = CORRECTED,
    every: str | None = None,
    metrics: Sequence[Metric] = STANDARD_METRICS,
) -> StreamingQuery:
    """Update ``scoreboard`` with each arm's sample size, mean and spread after every micro-batch."""

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        changes = incremental.update_metrics(
            commit, _split_batch(batch_df), settings, metrics
        )
        incremental.update_scoreboard(commit, changes)

    job_description = describe_job_config("a scoreboard", settings, metrics)
    return _start_query(
        _union_streams(streams, settings), store, job_description, process_batch, every
    )


def alert_on_arm_changes(
    streams: Inputs,
    store: Store,
    settings: Settings = CORRECTED,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``alerts`` for users whose snapshots assign them to both arms of an experiment.

    Spark's state store holds one small row per experiment and user. The job keeps this state
    on disk so that it can grow beyond executor memory.
    """
    arm_aggregates = aliased_columns(
        n_snapshots_a="count_if(arm = 0)",
        n_snapshots_b="count_if(arm = 1)",
        first_date_a="min(if(arm = 0, file_date, NULL))",
        first_date_b="min(if(arm = 1, file_date, NULL))",
    )
    # Repartition first, or each task's partial aggregate would hold most (experiment, user) keys.
    alerts_df = (
        with_line_bucket(incremental.prepare_snapshots(streams.snapshots, settings))
        .repartition("user_id", "_stretch")
        .selectExpr("user_id", "file_date", f"inline({extract_arms('assignment')})")
        .groupBy("experiment", "user_id")
        .agg(*arm_aggregates)
        .where("n_snapshots_a > 0 AND n_snapshots_b > 0")
    )

    def upsert_alerts(commit: Commit, updates_df: DataFrame) -> None:
        updates_df = materialize(updates_df)
        matching_rows = Matching(updates_df, USER_BUCKET, "user_id", "experiment")
        commit.amend("alerts", matching_rows, lambda _: updates_df, key=USER_BUCKET)

    with _use_rocksdb_state_store(alerts_df.sparkSession):
        return _start_query(
            alerts_df,
            store,
            describe_job_config("alerts", settings),
            upsert_alerts,
            every,
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store provider is set."""
    is_configured = spark.conf.get(_STATE_STORE_CONF, None) is not None
    if not is_configured:
        spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if not is_configured:
            spark.conf.unset(_STATE_STORE_CONF)


def _union_streams(streams: Inputs, settings: Settings) -> DataFrame:
    """Union the three input streams so that they share micro-batches and a checkpoint."""
    enrolled_df = incremental.prepare_snapshots(streams.snapshots, settings)
    sources = enumerate([enrolled_df, streams.messages, streams.payments])
    return union_by_name(
        *(df.selectExpr(*_MERGED_COLUMNS[i], f"{i} AS source") for i, df in sources)
    )


def _split_batch(batch_df: DataFrame) -> Tables:
    """Split a micro-batch of the unioned stream back into its three source tables."""
    batch_df, sources = materialize(batch_df), enumerate(_MERGED_COLUMNS)
    return Tables(
        *(batch_df.where(f"source = {i}").select(columns) for i, columns in sources)
    )


def _start_query(
    stream_df: DataFrame,
    store: Store,
    job_description: str,
    process_batch: Callable[[Commit, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    def commit_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.last_batch()
        if batch_id == last_batch_id + 1:
            with store.commit(batch_id, job_description) as commit:
                process_batch(commit, batch_df)
        elif batch_id == last_batch_id:
            # A replayed batch must still run so that Spark's own state catches up with the store.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{store.root} is at batch {last_batch_id}, its stream at {batch_id}"
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_progress")
        .trigger(**trigger)
        .foreachBatch(commit_batch_once)
        .start()
    )
