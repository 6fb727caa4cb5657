"""Test that reports run separately give consistent results, since they share random seeds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from armwise import CLASSIC, CORRECTED
from armwise.operators import decisions
from armwise.operators.inference import adjust_p_values
from tests.support import assert_same_rows, records, run_plain_sql

GROUP_KEYS = ["experiment", "metric"]


def collect_sql_records(name, data_dir):
    return run_plain_sql(name, data_dir).to_pylist()


def group_replicates(replicates_df, *keys):
    by_group = defaultdict(list)
    for row in records(replicates_df.orderBy("replicate")):
        by_group[tuple(row[key] for key in (*GROUP_KEYS, *keys))].append(row["value"])
    return {group: np.array(values) for group, values in by_group.items()}


@pytest.mark.parametrize(
    ("suffix", "settings"), [("", CLASSIC), ("_corrected", CORRECTED)]
)
def test_combined_results_match_individual_tests_and_verdicts(
    reports, suffix, settings
):
    report_by_test = {
        "bootstrap_test": f"bootstrap_test{suffix}",
        "mannwhitney": f"mann_whitney_test{suffix}",
        "t_test": f"t_test{suffix}",
    }
    if not settings.corrected:
        report_by_test["permutation"] = "permutation_test"
    names = (
        f"run_experiments{suffix}",
        f"experiment_verdict{suffix}",
        *report_by_test.values(),
    )
    combined_df, verdicts_df, *individual_dfs = reports(*names)
    for test_name, individual_df in zip(report_by_test, individual_dfs):
        expected_df = combined_df.where(f"test_name = '{test_name}'").drop(
            "test_name", "reason"
        )
        assert_same_rows(individual_df.select(expected_df.columns), expected_df)
    assert_same_rows(verdicts_df, decisions.aggregate_verdicts(combined_df, settings))


def test_derived_reports_match_upstream_results(reports):
    report_df, lowest_p_df, adjusted_df = reports(
        "experiment_report", "lowest_p_verdict", "adjust_p_values"
    )
    assert_same_rows(
        report_df, decisions.build_evidence_report(*reports("run_experiments"))
    )
    assert_same_rows(
        lowest_p_df,
        decisions.select_lowest_p_verdicts(*reports("run_experiments_corrected")),
    )
    assert_same_rows(adjusted_df, adjust_p_values(*reports("t_test_corrected")))


def test_reach_counts_every_snapshot_and_is_exact_at_low_cardinality(reports, data_dir):
    date_and_user_by_line = {
        (row["file_name"], row["line_no"]): (row["file_date"], row["user_id"])
        for row in collect_sql_records("snapshot_objects", data_dir)
    }
    observations_by_arm = defaultdict(list)
    for row in collect_sql_records("snapshot_arms", data_dir):
        date, user = date_and_user_by_line[row["file_name"], row["line_no"]]
        if user is not None:
            observations_by_arm[row["experiment"], row["arm"]].append((date, user))
    expected = [
        (
            *arm_key,
            report_date,
            count,
            len({user for date, user in observations if date == report_date}),
            len({user for date, user in observations if date <= report_date}),
        )
        for arm_key, observations in observations_by_arm.items()
        for report_date, count in Counter(date for date, _ in observations).items()
    ]
    assert_same_rows(*reports("approx_experiment_reach"), expected)
