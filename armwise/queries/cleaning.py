"""Reports that transform raw snapshots, messages and payments into cohorts and per-user metrics."""

from pyspark.sql import DataFrame, SparkSession

from armwise.functions.flags import format_assignment
from armwise.operators import cohorts, snapshots
from armwise.plans.loading import build_activity_table
from armwise.queries.context import create_classic_study, corrected, open_store
from armwise.sources.tables import ParquetTables


def extract_flags(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse snapshot properties into nullable boolean flags. ``strict`` fails on malformed text."""
    return snapshots.extract_flags(ParquetTables(spark, data_dir).snapshots, strict)


def flatten_flags(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish ``wide_snapshots`` with one column per flag and return per-column value counts."""
    wide_df, columns = snapshots.flatten_flags(ParquetTables(spark, data_dir).snapshots)
    with open_store(spark, output).commit() as commit:
        stored_df = commit.replace("wide_snapshots", wide_df)
    return snapshots.profile_flag_columns(stored_df, columns)


def discover_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every experiment found in the snapshots, with how often and when it was seen."""
    return snapshots.discover_experiments(
        create_classic_study(spark, data_dir).assigned
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest enrolled snapshot per file, which sets their arms for that file."""
    columns = [
        "file_name",
        "user_id",
        "file_date",
        "line_no",
        "ts",
        "country",
        "platform",
    ]
    latest = create_classic_study(spark, data_dir).latest
    return latest.selectExpr(*columns, f"{format_assignment('assignment')} AS arms")


def dedup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payment retries, keeping the earliest event per payment ID."""
    return create_classic_study(spark, data_dir).unique_payments


def debounce_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments and drop those less than 300 ms after a payment by any user."""
    return create_classic_study(spark, data_dir).clean_payments


def debounce_payments_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments and drop repeats by the same user within 300 ms."""
    return corrected(spark, data_dir).clean_payments


def join_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join snapshots, message rows and payments on user and day, keeping every combination."""
    return build_activity_table(create_classic_study(spark, data_dir)).drop(
        "assignments"
    )


def join_activity_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per enrolled user and day, counting each message row and payment once."""
    return build_activity_table(corrected(spark, data_dir)).drop("assignments")


def daily_arm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count control (0), treatment (1) and unassigned (-1) users per experiment and day."""
    study = create_classic_study(spark, data_dir)
    study.parse_once()
    return cohorts.count_daily_arm_users(study.enrolled_days, study.experiments)


def build_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each experiment's analysis cohort from the users who never changed arms."""
    members = cohorts.build_cohorts(
        create_classic_study(spark, data_dir).enrolled_users
    )
    return members.select("experiment", "user_id", "arm", "first_day", "active_days")


def user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, messages and day-1 retention per cohort member under the classic rules."""
    return create_classic_study(spark, data_dir).user_metrics


def user_metrics_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user metrics without double counting or cross-user payment debouncing."""
    return corrected(spark, data_dir).user_metrics
