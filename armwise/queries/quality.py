"""Data quality checks to review before relying on experiment results."""

from pyspark.sql import DataFrame, SparkSession

from armwise.operators import audits, breakdowns, cohorts, snapshots
from armwise.queries.context import create_classic_study
from armwise.scratch import materialize
from armwise.sources.tables import ParquetTables


def audit_duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicated payment ID and the total amount of its duplicates."""
    return audits.duplicate_payments(ParquetTables(spark, data_dir).payments)


def audit_rapid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments dropped by the 300 ms debounce per day, and how many are same-user repeats."""
    study = create_classic_study(spark, data_dir)
    return audits.rapid_payments(materialize(study.unique_payments), study.settings)


def audit_hoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users excluded for changing arms, separately from late joiners and early leavers."""
    study = create_classic_study(spark, data_dir)
    study.parse_once()
    return audits.arm_changes(study.enrolled_users, study.experiments)


def audit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the processing outcomes of the snapshots in each user file."""
    return audits.audit_snapshot_outcomes(
        create_classic_study(spark, data_dir).assigned
    )


def unreadable_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List snapshots whose flags cannot be parsed, with their source location for repair."""
    return snapshots.get_unreadable_snapshots(ParquetTables(spark, data_dir).snapshots)


def audit_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots and payments whose file date differs from their event date."""
    tables = ParquetTables(spark, data_dir)
    return audits.late_rows(
        users=tables.read("user_snapshots"), payments=tables.payments
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw daily revenue and message totals with the totals used in the tests."""
    study = create_classic_study(spark, data_dir)
    study.unique_payments = materialize(study.unique_payments)
    return audits.reconcile_totals(
        study.inputs.payments, study.unique_payments, study.day_totals
    )


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for sample ratio mismatch against the planned split, a sign of faulty assignment."""
    study = create_classic_study(spark, data_dir)
    study.parse_once()
    members = cohorts.build_cohorts(study.enrolled_users)
    return audits.check_sample_ratio_mismatch(
        members, study.experiments, ParquetTables(spark, data_dir).plans
    )


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check arm balance on country, platform and first day to detect biased assignment."""
    members = cohorts.build_cohorts(
        create_classic_study(spark, data_dir).enrolled_users
    )
    covariates = {name: cohorts.segment(name) for name in ("country", "platform")}
    return breakdowns.check_covariate_balance(
        members, covariates | {"first_day": "first_day"}
    )
