"""Test reports with no SQL equivalent against NumPy, using per-user values computed in SQL."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from armwise.functions.power import critical_value
from armwise.operators import selection, sketches
from armwise.queries import comparisons, exploration, quality
from tests import exact
from tests.support import assert_same_rows, collect_by_key, records, run_plain_sql


def group_arm_values(table):
    arms = defaultdict(lambda: ([], []))
    for row in table.sort_by("user_id").to_pylist():
        arms[row["experiment"], row["metric"]][row["arm"]].append(row["value"])
    return {group: (np.array(a), np.array(b)) for group, (a, b) in arms.items()}


def filter_by_min_users(arms, min_users):
    return {
        group: (a, b)
        for group, (a, b) in arms.items()
        if min(len(a), len(b)) >= min_users
    }


def normal_tail(z):
    return None if z is None else math.erfc(abs(z) / math.sqrt(2))


def exact_power(effect, n_a, n_b):
    df = n_a + n_b - 2
    return exact.t_tail(
        critical_value(df, 0.12), df, effect * math.sqrt(n_a * n_b / (n_a + n_b))
    )


@pytest.fixture(scope="module")
def classic(data_dir):
    return group_arm_values(run_plain_sql("user_metrics", data_dir))


@pytest.fixture(scope="module")
def corrected(data_dir):
    return group_arm_values(run_plain_sql("user_metrics_corrected", data_dir))


@pytest.fixture(scope="module")
def cohorts(data_dir):
    return run_plain_sql("build_cohorts", data_dir).sort_by("user_id").to_pylist()


def test_rank_statistics_match_reference(spark, data_dir, classic):
    expected = [
        (*group, len(a), len(b), exact.a12(a, b), exact.rank_p_value(a, b))
        for group, (a, b) in filter_by_min_users(classic, 1).items()
    ]
    assert_same_rows(
        comparisons.mann_whitney_u(spark, data_dir).drop("u_statistic", "z"), expected
    )


def test_pooled_t_matches_reference(spark, data_dir, classic):
    expected = []
    for group, (a, b) in filter_by_min_users(classic, 2).items():
        df = len(a) + len(b) - 2
        delta = exact.mean_diff(a, b)
        std_error = math.sqrt(
            (len(a) * a.var() + len(b) * b.var()) / df * (1 / len(a) + 1 / len(b))
        )
        test_stats = [None] * 4
        if std_error:
            t = delta / std_error
            margin = critical_value(df, 0.12) * std_error
            test_stats = [t, exact.t_tail(t, df), delta - margin, delta + margin]
        expected.append((*group, len(a), len(b), delta, std_error, df, *test_stats))
    assert_same_rows(comparisons.pooled_t(spark, data_dir), expected)


def test_sample_size_audit_reports_minimum_size_for_target_power(
    spark, data_dir, classic
):
    nonconstant_groups = {
        group: arms
        for group, arms in filter_by_min_users(classic, 2).items()
        if np.ptp(arms[0])
    }
    audit = collect_by_key(
        comparisons.sample_size_audit(spark, data_dir), "experiment", "metric"
    )
    assert {
        group for group, row in audit.items() if row["required_n"]
    } == nonconstant_groups.keys()
    for group, (a, b) in nonconstant_groups.items():
        n = audit[group]["required_n"]
        effect = audit[group]["min_effect"]
        ratio = len(b) / len(a)
        assert exact_power(effect / a.std(), n, n * ratio) >= 0.8
        assert n == 2 or exact_power(effect / a.std(), n - 1, (n - 1) * ratio) < 0.8
        assert audit[group]["sufficient"] == (min(len(a), len(b)) >= n)


def test_sample_ratio_check_matches_chi_square_reference(spark, data_dir, cohorts):
    sizes = Counter((row["experiment"], row["arm"]) for row in cohorts)
    results = collect_by_key(quality.sample_ratio_check(spark, data_dir), "experiment")
    assert len(results) == run_plain_sql("discover_experiments", data_dir).num_rows
    assert results["exp_odd"]["planned_share_b"] == 0.25
    for name, row in results.items():
        observed = np.array([sizes[name, 0], sizes[name, 1]])
        share = row["planned_share_b"]
        assert [row["n_a"], row["n_b"]] == list(observed)
        if observed.any() and 0 < (share or 0) < 1:
            expected = observed.sum() * np.array([1 - share, share])
            chi_square = ((observed - expected) ** 2 / expected).sum()
            assert row["chi_square"] == pytest.approx(chi_square)
            assert row["p_value"] == pytest.approx(normal_tail(math.sqrt(chi_square)))
        else:
            assert row["chi_square"] is None and row["p_value"] is None


def test_balanced_sample_downsamples_to_smaller_arm(spark, data_dir, cohorts):
    sizes = Counter((row["experiment"], row["arm"]) for row in cohorts)
    sample_df = exploration.balanced_arm_sample(spark, data_dir)
    sampled_rows = collect_by_key(sample_df, "experiment", "user_id").values()
    cohort_members = {tuple(row.values())[:4] for row in cohorts}
    assert {tuple(row.values()) for row in sampled_rows} <= cohort_members
    expected = Counter(
        {(name, arm): min(sizes[name, 0], sizes[name, 1]) for name, arm in sizes}
    )
    assert Counter((row["experiment"], row["arm"]) for row in sampled_rows) == expected


def test_balanced_sample_is_uniform_and_deterministic(spark):
    columns = ["'e' AS experiment", "id AS user_id", "int(id < 4000) AS arm"]
    users_df = spark.range(40_000).selectExpr(*columns)
    sample_df = selection.sample_balanced_arms(users_df, seed=8)
    ids = np.sort([row["user_id"] for row in records(sample_df.where("arm = 0"))])
    assert len(ids) == 4_000
    assert abs((ids - 4_000) / 36_000 - np.arange(4_000) / 4_000).max() < 0.03
    assert_same_rows(
        selection.sample_balanced_arms(users_df.repartition(7), seed=8), sample_df
    )


def test_reach_sketches_merge_and_ignore_duplicates(spark):
    snapshots_df = spark.range(90_000).selectExpr(
        "if(id = 0, NULL, id - id DIV 30000 * 10000) AS user_id",
        "date'2024-02-12' + int(id DIV 30000) AS file_date",
        "'exp_a=1,exp_b=,' AS assignment",
    )
    sketches_df = sketches.build_daily_reach_sketches(snapshots_df)
    reach_df = sketches.estimate_cumulative_reach(sketches_df).orderBy("file_date")
    actual = [
        (r["n_snapshots"], r["daily_users"], r["total_users"])
        for r in records(reach_df)
    ]
    expected = [
        (29_999, 29_999, 29_999),
        (30_000, 30_000, 49_999),
        (30_000, 30_000, 69_999),
    ]
    assert np.allclose(actual, expected, rtol=0.03)
    (two_day_reach,) = records(
        sketches.estimate_total_reach(sketches_df.where("file_date <> '2024-02-13'"))
    )
    assert two_day_reach["total_users"] == pytest.approx(59_999, rel=0.03)
    reach_with_duplicates_df = sketches.estimate_cumulative_reach(
        sketches.build_daily_reach_sketches(
            snapshots_df.union(snapshots_df).repartition(3)
        )
    )
    assert_same_rows(
        reach_with_duplicates_df.drop("n_snapshots"), reach_df.drop("n_snapshots")
    )
