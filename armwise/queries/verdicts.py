"""Run all four tests on all three metrics of every experiment and derive verdicts."""

from pyspark.sql import DataFrame, SparkSession

from armwise.operators.decisions import select_lowest_p_verdicts
from armwise.operators.significance import RESULT_COLUMNS
from armwise.plans.analysis import analyse, write_results
from armwise.plans.study import Study
from armwise.queries.context import create_classic_study, corrected, open_store
from armwise.sources.store import Store


def run_experiments(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute all twelve test results per experiment under the classic rules."""
    return _run_analysis(
        create_classic_study(spark, data_dir), open_store(spark, output)
    )


def run_experiments_corrected(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute all twelve test results per experiment under the corrected rules."""
    return _run_analysis(corrected(spark, data_dir), open_store(spark, output))


def experiment_verdict(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return each experiment's verdict (reject, keep running or accept) under the classic rules."""
    return _publish_verdicts(
        create_classic_study(spark, data_dir), open_store(spark, output), "verdicts"
    )


def experiment_verdict_corrected(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the corrected verdicts (recommended), with effects from accepted tests only."""
    return _publish_verdicts(
        corrected(spark, data_dir), open_store(spark, output), "verdicts"
    )


def experiment_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the test results supporting each classic verdict, in display order."""
    return _publish_verdicts(
        create_classic_study(spark, data_dir), open_store(spark, output), "report"
    )


def lowest_p_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve conflicting results by using the decision of the test with the lowest p-value."""
    return select_lowest_p_verdicts(corrected(spark, data_dir).results)


def _run_analysis(study: Study, store: Store) -> DataFrame:
    analyse(study, store)
    return store.read("test_results").select(RESULT_COLUMNS)


def _publish_verdicts(study: Study, store: Store, table_name: str) -> DataFrame:
    with store.commit() as commit:
        write_results(commit, study)
    return store.read(table_name)
