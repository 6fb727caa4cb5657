"""Jobs that load an export folder into typed, cleaned tables and report the rejected data."""

from pyspark.sql import DataFrame

from armwise.concurrency import run_concurrently
from armwise.operators import audits
from armwise.operators.activity import USER_DAY_KEY, join_activity
from armwise.operators.snapshots import discover_experiments
from armwise.plans.study import Study
from armwise.scratch import materialize
from armwise.settings import CLASSIC, Settings
from armwise.sources.exports import read_folder
from armwise.sources.store import Store

ACTIVITY_COLUMNS = [
    *USER_DAY_KEY,
    "bigint(messages_count) messages_count",
    "n_payments",
    "price_usd",
]


def load_folder(
    folder: str, store: Store, settings: Settings = CLASSIC, strict: bool = False
) -> None:
    """Load a folder and publish date-partitioned ``activity``, ``experiments`` and quality reports."""
    exports = read_folder(store.spark, folder, strict=strict)
    study = Study(exports, settings)
    study.unique_payments, _ = run_concurrently(
        store.spark, lambda: materialize(study.unique_payments), study.parse_once
    )
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.replace(
                "activity", build_activity_table(study), by="file_date"
            ),
            lambda: commit.replace("experiments", discover_experiments(study.assigned)),
            lambda: commit.replace_all(
                exports.reports() | build_payment_reports(study)
            ),
        )


def build_activity_table(study: Study) -> DataFrame:
    """Build the activity table: one row per user-day under corrected rules, else one per join match.

    ``assignments`` stores the arms in an encoding that is safe for any experiment name.
    """
    if study.settings.corrected:
        return study.days.selectExpr(*ACTIVITY_COLUMNS, "assignments")
    return join_activity(
        study.latest, study.inputs.messages, materialize(study.clean_payments)
    )


def build_payment_reports(study: Study) -> dict[str, DataFrame]:
    """Build reports on payments removed by deduplication and debouncing, keyed by output table name."""
    return {
        "duplicate_payments": audits.duplicate_payments(study.inputs.payments),
        "rapid_payments": audits.rapid_payments(study.unique_payments, study.settings),
    }
