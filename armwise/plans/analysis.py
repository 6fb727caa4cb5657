"""Jobs that run a study's tests and publish the results atomically. A failed job publishes nothing."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from armwise.concurrency import run_concurrently
from armwise.functions.sql import quoted_array
from armwise.operators import audits, decisions, figures
from armwise.operators.metrics import GROUP_KEYS
from armwise.operators.resampling import (
    BOOTSTRAP_A12,
    BOOTSTRAP_MEANS,
    PERMUTATIONS,
    explode_replicates,
)
from armwise.operators.significance import (
    BOOTSTRAP,
    MANN_WHITNEY,
    PERMUTATION,
    may_need_extra_resamples,
    run_tests,
    get_required_statistics,
)
from armwise.plans.loading import build_payment_reports
from armwise.plans.study import Study
from armwise.scratch import materialize
from armwise.sources.exports import read_folder
from armwise.sources.store import Commit, Store


def analyse_folder(
    folder: str, store: Store, strict: bool = False, **options: Any
) -> None:
    """Analyse a folder of daily CSV exports and publish results, verdicts and data-quality reports.

    ``options`` are passed to ``Study``. With ``strict``, an export that cannot be loaded fails the job.
    """
    exports = read_folder(store.spark, folder, strict=strict)
    study = Study(exports, **options)
    study.unique_payments, _ = run_concurrently(
        store.spark, lambda: materialize(study.unique_payments), study.parse_once
    )
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: write_analysis(commit, study, with_replicates=True),
            lambda: commit.replace_all(
                exports.reports() | build_payment_reports(study)
            ),
        )


def analyse_activity(
    activity: DataFrame, experiments: DataFrame, store: Store, **options: Any
) -> None:
    """Analyse the two tables published by ``load_folder`` without re-reading the exports.

    ``options`` are passed to ``Study``. Use the same settings the folder was loaded with.
    """
    analyse(Study.from_activity(activity, experiments, **options), store)


def analyse(study: Study, store: Store) -> None:
    """Run a study's tests and publish their results, verdicts and warnings."""
    with store.commit() as commit:
        write_analysis(commit, study)


def write_analysis(commit: Commit, study: Study, with_replicates: bool = False) -> None:
    """Run ``write_results`` and write experiments with excluded users to ``arm_changes``."""
    study.parse_once()
    study.users, study.experiments = run_concurrently(
        commit.spark,
        lambda: materialize(study.users),
        lambda: materialize(study.experiments),
    )

    def write_arm_changes() -> None:
        changes = audits.arm_changes(study.users, study.experiments)
        commit.replace(
            "arm_changes", changes.where("n_switched + n_partly_assigned > 0")
        )

    jobs = partial(write_results, commit, study, with_replicates), write_arm_changes
    run_concurrently(commit.spark, *jobs)


def write_results(commit: Commit, study: Study, with_replicates: bool = False) -> None:
    """Write the ``test_results``, ``verdicts``, ``report`` and ``underpowered`` tables.

    With ``with_replicates``, also write the underlying resampling distributions to ``replicates``.
    """
    results = commit.replace("test_results", study.results)
    underpowered = results.where("reason_code = 'UNDERPOWERED'")
    tables = {
        "verdicts": decisions.aggregate_verdicts(results, study.settings),
        "report": decisions.build_evidence_report(results),
        "underpowered": underpowered.select(
            *GROUP_KEYS, "test_name", "n_a", "n_b", "required_n"
        ),
    }
    if with_replicates:
        statistics = get_required_statistics(study.tests)
        replicates = study.samples.replicates(
            *dict.fromkeys([BOOTSTRAP_MEANS, *statistics])
        )
        if may_need_extra_resamples(study.tests, study.samples):
            replicates = study.samples.extend_means(replicates)
        tables["replicates"] = explode_replicates(replicates)
    commit.replace_all(tables)


def export_figures(study: Study, store: Store) -> None:
    """Publish plot data for every resampling test, all computed from the same replicates.

    Writes ``histograms``, ``shared_bin_histograms``, ``density_curves``, ``cumulative_curves``
    and ``markers``. Each figure is keyed by experiment, metric and ``test_name``.
    """
    study.parse_once()
    results = run_tests(
        study.samples, study.experiments, [BOOTSTRAP, MANN_WHITNEY, PERMUTATION]
    )
    replicates = study.samples.replicates(BOOTSTRAP_MEANS, BOOTSTRAP_A12, PERMUTATIONS)
    bootstraps = figures.collect_distributions(replicates, "mean_diff", "a12")
    effect_and_null = figures.collect_distributions(
        replicates, "mean_diff", "perm_null"
    )
    rank_effects = figures.collect_distributions(replicates, "a12")

    def with_test_names(df: DataFrame, *mean_tests: str) -> DataFrame:
        test_names = f"if(kind = 'a12', array('{MANN_WHITNEY.name}'), {quoted_array(mean_tests)})"
        return df.selectExpr("*", f"explode({test_names}) AS test_name")

    shared_bins = figures.compute_histogram(effect_and_null, shared=True)
    densities = figures.compute_kde(bootstraps)
    with store.commit() as commit:
        commit.replace_all(
            {
                "histograms": with_test_names(
                    figures.compute_histogram(bootstraps), BOOTSTRAP.name
                ),
                "shared_bin_histograms": with_test_names(shared_bins, PERMUTATION.name),
                "density_curves": with_test_names(
                    densities, BOOTSTRAP.name, PERMUTATION.name
                ),
                "cumulative_curves": with_test_names(
                    figures.compute_ecdf(rank_effects)
                ),
                "markers": figures.build_plot_markers(results),
            }
        )
