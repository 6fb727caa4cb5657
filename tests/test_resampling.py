"""Test distributed resampling and the significance tests that use it against exact distributions."""

from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from armwise import CLASSIC, CORRECTED
from armwise.operators import calibration, intervals, ordering, resampling
from armwise.operators.metrics import ARPU
from armwise.operators.resampling import BOOTSTRAP_A12, BOOTSTRAP_MEANS, PERMUTATIONS
from armwise.operators.samples import Samples
from armwise.operators.significance import STANDARD_TESTS, run_tests
from tests import exact
from tests.support import assert_same_rows, make_df, collect_by_key, make_metrics_df

TESTABLE_EXPERIMENTS = {
    "small": ([0, 0, 1, 2, 2], [2, 3, 5, 5, 9]),
    "money": ([-0.1, 0.1, 0.2, 0.3, 0.3, 0.3, 0.3, 9.99], [0.1] * 7 + [0.3] * 4),
    "binary": ([0] * 25 + [1] * 15, [0] * 20 + [1] * 20),
    "wild": ([0, 70], [0, 80, 90]),
    "wilder": ([0, 900], [0, 900]),
    "constant": ([0.1] * 3, [0.1] * 7),
}
EXPERIMENTS = TESTABLE_EXPERIMENTS | {"lone": ([1], [1, 2, 3]), "one arm": ([], [1, 2])}
EXPERIMENT_NAMES = [*EXPERIMENTS, "no users"]


@pytest.fixture(scope="module", params=["one block", "many blocks"])
def layout(request):
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "many blocks":
            patch.setattr(resampling, "BLOCK_VALUES", 2)
            patch.setattr(resampling, "FAN_IN", 2)
            patch.setattr(ordering, "ROWS_PER_TASK", 4)
        yield


@pytest.fixture(scope="module")
def samples(spark, layout):
    return Samples(make_metrics_df(spark, EXPERIMENTS), [ARPU], CLASSIC)


@pytest.fixture(scope="module")
def replicates(samples):
    rows = collect_by_key(
        samples.replicates(BOOTSTRAP_MEANS, BOOTSTRAP_A12, PERMUTATIONS), "experiment"
    )
    return {
        name: {key: np.array(value) for key, value in row.items()}
        for name, row in rows.items()
    }


def collect_test_results(spark, samples):
    experiments_df = make_df(
        spark, [(name,) for name in EXPERIMENT_NAMES], "experiment string"
    )
    return collect_by_key(
        run_tests(samples, experiments_df, STANDARD_TESTS), "experiment", "test_name"
    )


@pytest.fixture(scope="module")
def classic(spark, samples, replicates):
    return collect_test_results(spark, samples)


@pytest.fixture(scope="module")
def corrected(spark):
    return collect_test_results(
        spark, Samples(make_metrics_df(spark, EXPERIMENTS), [ARPU], CORRECTED)
    )


def test_resampling_requires_at_least_two_users_per_arm(replicates):
    assert replicates.keys() == TESTABLE_EXPERIMENTS.keys()
    assert all(
        len(draws["mean_diff"]) == len(draws["a12"]) == 10_000
        for draws in replicates.values()
    )


def test_single_statistic_replicates_match_combined_run(samples, replicates):
    replicates_df = resampling.explode_replicates(samples.draw(BOOTSTRAP_A12)).where(
        "experiment = 'money'"
    )
    assert_same_rows(
        replicates_df.select("replicate", "a12"),
        enumerate(replicates["money"]["a12"], 1),
    )


@pytest.mark.parametrize("name", TESTABLE_EXPERIMENTS)
def test_replicates_match_exact_distributions(replicates, name):
    (a, b), draws = TESTABLE_EXPERIMENTS[name], replicates[name]
    assert exact.ks_distance(draws["resampled_a"], exact.bootstrap(np.mean, a)) < 0.02
    assert exact.ks_distance(draws["resampled_b"], exact.bootstrap(np.mean, b)) < 0.02
    assert (
        exact.ks_distance(draws["mean_diff"], exact.bootstrap(exact.mean_diff, a, b))
        < 0.02
    )
    assert exact.ks_distance(draws["a12"], exact.bootstrap(exact.a12, a, b)) < 0.02
    assert exact.ks_distance(draws["perm_null"], exact.permutation(a, b)) < 0.02


def test_identical_arms_and_successive_batches_are_sampled_independently(replicates):
    draws = replicates["wilder"]
    batches = np.concatenate([draws["resampled_a"], draws["resampled_b"]]).reshape(
        -1, 2_500
    )
    assert abs(np.corrcoef(batches) - np.eye(8)).max() < 0.08


def test_constant_arms_have_no_rounding_error(replicates):
    draws = replicates["constant"]
    assert set(draws["resampled_a"]) == {0.1} and set(draws["a12"]) == {0.5}
    assert set(draws["mean_diff"]) == set(draws["perm_null"]) == {0}


def test_small_sample_permutations_are_enumerated_exhaustively(replicates):
    values = np.concatenate(TESTABLE_EXPERIMENTS["small"])
    expected = [
        (2 * sum(subset) - values.sum()) / 5 for subset in combinations(values, 5)
    ]
    assert sorted(replicates["small"]["perm_null"]) == pytest.approx(sorted(expected))
    assert (
        replicates["small"]["exhaustive"].all()
        and not replicates["money"]["exhaustive"].any()
    )


def test_permutation_p_values(classic, replicates):
    exhaustive = classic["small", "permutation"]
    sampled = classic["binary", "permutation"]
    assert (exhaustive["p_value"], exhaustive["abs_p_value"]) == pytest.approx(
        (6 / 252, 7 / 253)
    )
    count_diffs = np.rint(replicates["binary"]["perm_null"] * 40)
    assert sampled["p_value"] == pytest.approx(
        2 * ((count_diffs >= 5).sum() + 1) / 10_001
    )
    assert sampled["abs_p_value"] == pytest.approx(
        ((abs(count_diffs) >= 5).sum() + 1) / 10_001
    )


@pytest.mark.parametrize("name", TESTABLE_EXPERIMENTS)
def test_bootstrap_p_values_and_intervals(classic, corrected, name):
    distribution = exact.bootstrap(exact.mean_diff, *TESTABLE_EXPERIMENTS[name])
    values, probs = np.array(list(distribution.items())).T
    delta = exact.mean_diff(*TESTABLE_EXPERIMENTS[name])
    uncentred = classic[name, "bootstrap_test"]
    centred = corrected[name, "bootstrap_test"]
    assert uncentred["p_value"] == pytest.approx(
        probs[values >= delta - 1e-8].sum(), abs=0.02
    )
    tail_mask = abs(values - delta) >= abs(delta) - 1e-8
    assert centred["p_value"] == pytest.approx(probs[tail_mask].sum(), abs=0.02)
    for result in (uncentred, centred, classic[name, "permutation"]):
        assert result["estimate"] == pytest.approx(delta)
        assert exact.matches_percentile_interval(
            distribution, result["ci_lo"], result["ci_hi"]
        )


def test_only_corrected_rank_test_reports_higher_treatment_as_positive(
    classic, corrected
):
    classic_row = classic["small", "mannwhitney"]
    corrected_row = corrected["small", "mannwhitney"]
    assert (classic_row["estimate"], classic_row["direction"]) == (0.04, "-")
    assert (corrected_row["estimate"], corrected_row["direction"]) == (0.96, "+")
    assert (
        classic_row["p_value"]
        == corrected_row["p_value"]
        == pytest.approx(0.019244, abs=1e-6)
    )
    distribution = exact.bootstrap(exact.a12, *reversed(TESTABLE_EXPERIMENTS["small"]))
    assert exact.matches_percentile_interval(
        distribution, corrected_row["ci_lo"], corrected_row["ci_hi"]
    )


@pytest.mark.parametrize("name", ["small", "wild", "wilder"])
def test_classic_t_test_resample_count_is_clamped_required_sample_size(classic, name):
    (a, b), result = TESTABLE_EXPERIMENTS[name], classic[name, "t_test"]
    n_resamples = {"small": 10_000, "wild": result["required_n"], "wilder": 100_000}[
        name
    ]
    std_error = np.sqrt((np.var(a) / len(a) + np.var(b) / len(b)) / n_resamples)
    assert (
        result["n_resamples"] == n_resamples and result["reason_code"] == "UNDERPOWERED"
    )
    assert result["estimate"] == pytest.approx(exact.mean_diff(a, b), abs=4 * std_error)
    assert result["estimate"] / result["statistic"] == pytest.approx(
        std_error, rel=0.02
    )


def test_untestable_experiments_report_insufficient_data(classic, corrected):
    for results in (classic, corrected):
        assert len(results) == len(EXPERIMENT_NAMES) * len(STANDARD_TESTS)
        for (name, test_name), row in results.items():
            untestable = name not in TESTABLE_EXPERIMENTS or (name, test_name) == (
                "constant",
                "t_test",
            )
            assert (row["n_a"], row["n_b"]) == tuple(
                map(len, EXPERIMENTS.get(name, ([], [])))
            )
            assert (row["reason_code"] == "INSUFFICIENT_DATA") == untestable
            assert (row["estimate"] is None) == (row["p_value"] is None) == untestable
            assert row["reason"] and "null" not in row["reason"]


def test_arm_mean_intervals_match_replicate_quantiles(samples, replicates):
    results = collect_by_key(
        intervals.compute_arm_mean_intervals(samples), "experiment", "arm"
    )
    assert len(results) == 2 * len(TESTABLE_EXPERIMENTS)
    for (name, arm), row in results.items():
        values = TESTABLE_EXPERIMENTS[name][arm]
        means = replicates[name][f"resampled_{'ab'[arm]}"]
        assert (row["n_users"], row["mean_value"]) == pytest.approx(
            (len(values), np.mean(values))
        )
        assert (row["ci_lo"], row["ci_hi"]) == pytest.approx(
            np.quantile(means, [0.06, 0.94])
        )


def test_percentile_differences_match_exact_bootstrap(samples):
    results = collect_by_key(
        intervals.compute_percentile_differences(samples, (50, 90)), "experiment", "pct"
    )
    assert len(results) == 2 * len(TESTABLE_EXPERIMENTS)
    for (name, percent), row in results.items():

        def percentile(values, percent=percent):
            return sorted(values)[(percent * len(values) + 99) // 100 - 1]

        a, b = map(percentile, TESTABLE_EXPERIMENTS[name])
        distribution = exact.bootstrap(
            lambda a, b: percentile(b) - percentile(a), *TESTABLE_EXPERIMENTS[name]
        )
        assert (row["value_a"], row["value_b"], row["estimate"]) == (a, b, b - a)
        assert exact.matches_percentile_interval(
            distribution, row["ci_lo"], row["ci_hi"]
        )


def test_false_positive_rates_match_exhaustive_enumeration(spark, layout):
    controls = {
        "varied": [0] * 14 + [0.99] * 4 + [5, 5, 80],
        "two values": [0.1, 0.1, 0.1, 0.7, 0.7, 0.7],
        "constant": [0.3] * 5,
    }
    undersized = {"few": ([1, 2, 3], [9])}
    metrics_df = make_metrics_df(
        spark, undersized | {name: (values, [9]) for name, values in controls.items()}
    )
    expected = Counter()
    for name, values in controls.items():
        for a, b, probability in exact.enumerate_splits(values, len(values) // 2):
            expected[name, "t_test"] += probability * (
                exact.welch_p_value(a, b) <= 0.12
            )
            expected[name, "mannwhitney"] += probability * (
                exact.rank_p_value(a, b) <= 0.12
            )
    results = collect_by_key(
        calibration.estimate_false_positive_rates(metrics_df, CORRECTED),
        "experiment",
        "test_name",
    )
    assert results.keys() == expected.keys()
    for key, rate in expected.items():
        assert results[key]["false_positive_rate"] == pytest.approx(
            rate, abs=0.08 * rate**0.5
        )
        assert results[key]["n_users"] == len(controls[key[0]])


@pytest.mark.parametrize("settings", [CLASSIC, CORRECTED])
def test_results_are_identical_regardless_of_partitioning(
    spark, monkeypatch, configure, settings
):
    rng = np.random.default_rng(3)
    metrics_df = make_metrics_df(
        spark, {"small": (rng.lognormal(size=300), rng.lognormal(size=200))}
    )
    settings = replace(settings, resamples=500)
    monkeypatch.setattr(resampling, "BLOCK_VALUES", 64)
    expected = collect_test_results(
        spark, Samples(metrics_df.coalesce(1), [ARPU], settings)
    )
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 70)
    configure("spark.sql.shuffle.partitions", 7)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        collect_test_results(
            spark, Samples(metrics_df.repartition(5), [ARPU], settings)
        )
        == expected
    )
