"""Replay historical data through the incremental and streaming jobs and return their tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from armwise.functions.flags import format_assignment
from armwise.operators.audits import audit_loaded_totals
from armwise.plans.incremental import load_new_files
from armwise.queries.context import open_store
from armwise.sources.tables import ParquetTables, Tables
from armwise.streaming import jobs
from armwise.streaming.replay import replay_archive, replay_tables

_ALL_TABLES = ["user_snapshots", "message_counts", "payments"]


def daily_metrics_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None, runs: int = 3
) -> DataFrame:
    """Load all dates incrementally, oldest first, and return the stored classic per-user metrics.

    As in a nightly job, each run receives all files up to its cutoff and ingests only new ones.
    """
    store = open_store(spark, output)
    history = ParquetTables(spark, data_dir)
    dates = history.dates(_ALL_TABLES) or [date.max]
    for cutoff_date in sorted(
        {dates[len(dates) * (run + 1) // runs - 1] for run in range(runs)}
    ):
        tables = (history.snapshots, history.messages, history.payments)
        load_new_files(
            Tables(*(df.where(col("file_date") <= cutoff_date) for df in tables)), store
        )
    return store.read("user_metrics")


def stream_export_folder(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest each export exactly once on arrival and return totals for the stored tables."""
    store = open_store(spark, output)
    lines = ParquetTables(spark, data_dir).read("export_lines")
    replay_archive(lines, jobs.watch_export_folder, store)
    return audit_loaded_totals(
        *map(store.current().read, ["users", "messages", "payments"])
    )


def stream_latest_snapshot(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the latest enrolled snapshot per user and file from a stream."""
    store = open_store(spark, output)
    history = ParquetTables(spark, data_dir)
    replay_tables(history, ["user_snapshots"], jobs.track_latest_snapshots, store)
    columns = ["file_name", "user_id", "file_date", "line_no", "ts"]
    return store.read("latest_snapshots").selectExpr(
        *columns, f"{format_assignment('assignment')} AS arms"
    )


def stream_clean_payments(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain a deduplicated, debounced payment ledger from a stream."""
    store = open_store(spark, output)
    replay_tables(
        ParquetTables(spark, data_dir), ["payments"], jobs.track_payments, store
    )
    return store.read("ledger")


def stream_daily_activity(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the snapshot, message and payment streams into activity per enrolled user and day."""
    store = open_store(spark, output)
    replay_tables(
        ParquetTables(spark, data_dir), _ALL_TABLES, jobs.track_activity, store
    )
    return store.read("activity")


def stream_hopper_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Alert on users seen in both experiment arms, in the batch where the second arm appears."""
    store = open_store(spark, output)
    history = ParquetTables(spark, data_dir)
    replay_tables(history, ["user_snapshots"], jobs.alert_on_arm_changes, store)
    return store.read("alerts")


def stream_arm_summary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the latest streaming summary of each arm's sample size, mean and dispersion."""
    store = open_store(spark, output)
    replay_tables(
        ParquetTables(spark, data_dir), _ALL_TABLES, jobs.track_scoreboard, store
    )
    return store.read("scoreboard")
