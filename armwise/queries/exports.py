"""Jobs that restore a CSV export directory from the ``export_lines`` archive and process it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from armwise.operators.metrics import GROUP_KEYS, MessageMetric
from armwise.operators.significance import (
    DECISION_COLUMNS,
    EVIDENCE_COLUMNS,
    RESULT_COLUMNS,
)
from armwise.plans.analysis import analyse_activity, analyse_folder
from armwise.plans.loading import load_folder
from armwise.plans.study import Study
from armwise.queries.context import open_store
from armwise.scratch import new_scratch_folder
from armwise.settings import CORRECTED
from armwise.sources.exports import (
    DATASETS,
    Exports,
    catalogue_folder,
    dataset_filter_expr,
    read_folder,
)
from armwise.sources.line_archive import restore_folder
from armwise.sources.store import Store
from armwise.sources.tables import ParquetTables

_CHANNEL = "other_fields['channel']"
_CHANNEL_METRICS = (
    MessageMetric(
        "group_messages", f"sum(if({_CHANNEL} = 'group', double(messages_count), 0))", 5
    ),
    MessageMetric("channels_used", f"count(DISTINCT {_CHANNEL})", 0.1),
)


def run_all_tests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run all tests on the exports and publish the results, verdicts and data quality reports."""
    store = open_store(spark, output)
    analyse_folder(_restore_exports(spark, data_dir), store)
    return store.read("test_results").select(RESULT_COLUMNS)


def run_all_tests_corrected(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run and publish all tests under the corrected rules (recommended for decision-making)."""
    store = open_store(spark, output)
    analyse_folder(_restore_exports(spark, data_dir), store, settings=CORRECTED)
    return store.read("test_results").select(RESULT_COLUMNS)


def load_and_merge_exports(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Clean the user, message and payment exports and publish them as one activity table."""
    store = open_store(spark, output)
    load_folder(_restore_exports(spark, data_dir), store)
    return store.read("activity").drop("assignments")


def run_from_stored_activity(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the exports once, then run all tests from the stored activity and experiment tables."""
    store = open_store(spark, output)
    load_folder(_restore_exports(spark, data_dir), store)
    analyse_activity(store.read("activity"), store.read("experiments"), store)
    return store.read("test_results").select(RESULT_COLUMNS)


def exported_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on two metrics based on a column present in only some message files."""
    exports = _read_exports(spark, data_dir, "users", "messages")
    study = Study(exports, CORRECTED, metrics=_CHANNEL_METRICS, tests=["t_test"])
    results = study.results
    means = study.samples.summary.select(*GROUP_KEYS, "mean_a", "mean_b")
    return results.join(means, GROUP_KEYS, "left").select(
        *GROUP_KEYS,
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        "required_n",
        *EVIDENCE_COLUMNS,
        *DECISION_COLUMNS,
    )


def scan_daily_files(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List each file's dataset, date and whether it is loadable. ``strict`` fails if any is not."""
    return catalogue_folder(spark, _restore_exports(spark, data_dir), strict)


def scan_user_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Read all user files into typed, dated snapshots, regardless of column order."""
    exports = _read_exports(spark, data_dir, "users")
    _publish(open_store(spark, output), exports)
    return exports.snapshots


def scan_payment_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Read all payment files into typed, dated records with exact amounts and timestamps."""
    exports = _read_exports(spark, data_dir, "payments")
    _publish(open_store(spark, output), exports)
    return exports.payments


def union_message_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the union of all message files with a merged schema and return its main columns."""
    exports = _read_exports(spark, data_dir, "messages")
    wide_df, columns = exports.wide_messages()
    store = open_store(spark, output)
    _publish(store, exports, messages=wide_df)
    channel = (
        col(columns["channel"]) if "channel" in columns else lit(None).cast("string")
    )
    main_columns = exports.messages_with("channel").columns
    return store.read("messages").withColumn("channel", channel).select(main_columns)


def quarantine_export_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine malformed timestamps, prices and counts with their file and line for repair."""
    store = open_store(spark, output)
    _publish(store, read_folder(spark, _restore_exports(spark, data_dir)))
    return store.read("quarantine")


def _restore_exports(
    spark: SparkSession, data_dir: str, datasets: Sequence[str] = DATASETS
) -> str:
    export_dir = new_scratch_folder(spark, "exports")
    lines = ParquetTables(spark, data_dir).read("export_lines")
    restore_folder(
        lines if datasets == DATASETS else lines.where(dataset_filter_expr(datasets)),
        export_dir,
    )
    return export_dir


def _read_exports(spark: SparkSession, data_dir: str, *datasets: str) -> Exports:
    return read_folder(spark, _restore_exports(spark, data_dir, datasets), datasets)


def _publish(store: Store, exports: Exports, **tables: DataFrame) -> None:
    with store.commit() as commit:
        commit.replace_all(exports.reports() | tables)
