"""Test closed-form statistics against textbook values and numerical integration."""

import math

import numpy as np
import pytest

from armwise import CORRECTED
from armwise.functions import power
from armwise.functions.distributions import t_two_sided_p_value
from armwise.operators import inference, shift
from armwise.operators.metrics import ARPU
from armwise.operators.values import count_values, rank_values, summarize
from tests import exact
from tests.support import (
    assert_same_rows,
    make_df,
    collect_by_key,
    make_metrics_df,
    records,
)

SMALL_ARMS = ([0, 0, 1, 2, 2], [2, 3, 5, 5, 9])
T_COLUMNS = ["statistic", "df", "p_value", "ci_lo", "ci_hi"]


@pytest.fixture(scope="module")
def summary(spark):
    experiments = {
        "small": SMALL_ARMS,
        "swapped": SMALL_ARMS[::-1],
        "tied": ([0.1] * 3, [0.1] * 7),
    }
    return summarize(rank_values(count_values(make_metrics_df(spark, experiments))))


@pytest.mark.parametrize("df", [0.5, 1, 2, 5.09, 30, 199, 201, 1e5, 1e10])
@pytest.mark.parametrize("alpha", [0.12, 0.001])
def test_critical_value_tail_probability_equals_alpha(df, alpha):
    assert exact.t_tail(power.critical_value(df, alpha), df) == pytest.approx(
        alpha, rel=1e-9
    )


@pytest.mark.parametrize(
    ("effect", "ratio", "alpha", "size"),
    [
        (0.5, 1, 0.05, 64),
        (0.5, 1, 0.12, 47),
        (0.5, 2, 0.12, 35),
        (0.02, 1, 0.12, 28_711),
    ],
)
def test_required_size_matches_reference_values(effect, ratio, alpha, size):
    assert power.required_size(effect, ratio, alpha, 0.8) == size


@pytest.mark.parametrize("effect", [1e-3, 0.16, 1, 3, 20, 700])
@pytest.mark.parametrize("ratio", [0.11, 1, 9])
def test_required_size_is_minimum_that_reaches_target_power(effect, ratio):
    def power_at(size):
        df = size * (1 + ratio) - 2
        noncentrality = effect * math.sqrt(size * ratio / (1 + ratio))
        return exact.t_tail(power.critical_value(df, 0.12), df, noncentrality)

    size = power.required_size(effect, ratio, 0.12, 0.8)
    assert power_at(size) >= 0.8
    assert size == 2 or power_at(size - 1) < 0.8


def test_required_size_handles_extreme_effects():
    assert power.required_size(1e7, 1e-6, 0.12, 0.8) == 3
    assert power.required_size(1e-18, 1, 0.12, 0.8) == 2**63 - 1


@pytest.mark.parametrize("df", [2, 8, 1e3, 1e9])
def test_detectable_noncentrality_yields_target_power(df):
    noncentrality = power.detectable_noncentrality(df, 0.12, 0.8)
    achieved_power = exact.t_tail(power.critical_value(df, 0.12), df, noncentrality)
    assert achieved_power == pytest.approx(0.8, rel=1e-10)


def test_t_p_values_are_accurate_in_extreme_tails(spark):
    cases = [
        (t, df) for t in (0.0, -1e-4, 1.5, -1.8, 12.0) for df in (1.0, 7.5, 4e3, 2e7)
    ]
    cases_df = make_df(spark, [*cases, (None, 3.0), (1.0, None)], "t double, df double")
    *p_values, p_null_t, p_null_dof = (
        cases_df.selectExpr(t_two_sided_p_value("t", "df")).toArrow()[0].to_pylist()
    )
    assert p_values == pytest.approx(
        [exact.t_tail(*case) for case in cases], rel=1e-7, abs=0
    )
    assert p_null_t is None and p_null_dof is None


def test_pooled_and_welch_t_tests_match_reference_values(summary):
    pooled = collect_by_key(inference.with_pooled_t(summary, CORRECTED), "experiment")
    welch = collect_by_key(inference.with_welch_t(summary, CORRECTED), "experiment")
    expected = [2.967301, 8, 0.017945, 1.571401, 6.028599]
    assert [pooled["small"][name] for name in T_COLUMNS] == pytest.approx(
        expected, abs=1e-6
    )
    expected = [2.967301, 5.090083, 0.030576]
    assert [welch["small"][name] for name in T_COLUMNS[:3]] == pytest.approx(
        expected, abs=1e-6
    )
    assert [pooled["tied"][name] for name in T_COLUMNS] == [None, 8, None, None, None]
    assert pooled["tied"]["std_error"] == pooled["tied"]["estimate"] == 0


def test_rank_test_matches_reference_values(summary):
    result_df = inference.with_rank_test(summary).select(
        "experiment", "u_statistic", "a12", "p_value"
    )
    p_value = exact.rank_p_value(*SMALL_ARMS)
    expected = [
        ("small", 1, 0.04, p_value),
        ("swapped", 24, 0.96, p_value),
        ("tied", 10.5, 0.5, 1),
    ]
    assert_same_rows(result_df, expected)


def test_rank_test_does_not_overflow_with_billions_of_tied_users(spark):
    counts = [
        ("e", "m", 0.0, 9_000_000_000, 8_999_900_000),
        ("e", "m", 1.0, 1_000_000_000, 1_000_100_000),
    ]
    schema = (
        "experiment string, metric string, value double, count_a bigint, count_b bigint"
    )
    (row,) = records(
        inference.with_rank_test(summarize(rank_values(make_df(spark, counts, schema))))
    )
    # With two distinct values, the rank test reduces to a two-proportion z-test.
    assert row["z"] == pytest.approx(
        1e-5 / math.sqrt(0.100005 * 0.899995 * 2e-10), rel=1e-6
    )


def test_required_sample_size_and_sufficiency_flag(summary):
    unswapped_df = summary.where("experiment <> 'swapped'")
    result_df = inference.with_required_sample_size(unswapped_df, [ARPU], CORRECTED)
    expected = [("small", 38, False), ("tied", None, False)]
    assert_same_rows(
        result_df.select("experiment", "required_n", "sufficient"), expected
    )


def test_adjusted_p_values(spark):
    rows = [("x", "a", 0.01), ("x", "b", 0.04), ("x", "c", 0.04), ("x", "d", None)]
    rows += [("y", "a", 0.6), ("y", "b", 0.9)]
    p_values_df = make_df(
        spark, rows, "experiment string, metric string, p_value double"
    )
    expected = [
        ("x", "a", 0.01, 0.03, 0.05),
        ("y", "a", 0.6, 1, 0.75),
        ("y", "b", 0.9, 1, 0.9),
    ]
    expected += [("x", metric, 0.04, 0.08, 0.2 / 3) for metric in "bc"]
    assert_same_rows(inference.adjust_p_values(p_values_df), expected)


@pytest.mark.parametrize(("cells", "block_values"), [(50_000, 1_000), (6, 7), (1, 20)])
def test_hodges_lehmann_shift_is_exact_at_any_summary_resolution(
    spark, monkeypatch, cells, block_values
):
    monkeypatch.setattr(shift, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(shift, "SUMMARY_CELLS", cells)
    rng = np.random.default_rng(5)
    experiments = {
        "fine": (rng.integers(-900, 900, 60) / 1e6, rng.integers(0, 2_000, 45) / 1e6),
        "zeros": ([0] * 40 + [0.00002] * 3, [0] * 9 + list(np.arange(20) / 1e5)),
        "wide": (rng.lognormal(size=150).round(6), rng.lognormal(1, size=90).round(6)),
        "apart": (np.arange(30.0), np.arange(100.0, 131)),
        "single": ([3], [-1.5]),
    }
    expected = []
    for name, (a, b) in experiments.items():
        diffs = np.sort(np.subtract.outer(b, a), axis=None)
        u_stddev = math.sqrt(len(diffs) * (len(a) + len(b) + 1) / 12)
        k = max(1, math.floor(len(diffs) / 2 - 1.554774 * u_stddev))
        expected.append(
            (name, "arpu", len(diffs), np.median(diffs), diffs[k - 1], diffs[-k])
        )
    values_df = rank_values(
        count_values(make_metrics_df(spark, experiments | {"one arm": ([1], [])}))
    )
    assert_same_rows(shift.compute_hodges_lehmann_shift(values_df, CORRECTED), expected)
