"""Test the numerical stability of variances with large means, and skew avoidance for large groups."""

import math

import pytest

from armwise.operators.effects import estimate_winsorized_effect
from armwise.operators.values import count_values, rank_values
from armwise.queries import comparisons, exploration, live
from tests.support import (
    collect_by_key,
    make_message,
    make_metrics_df,
    records,
    make_snapshot,
    write_tables,
)

USERS = range(1, 9)
# Sample variance of each arm: the values are 2, 4, 6, 8 and 1, 3, 5, 7, offset by one billion.
VARIANCE = 20 / 3


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    assignments = {
        user: f"{{'exp_a': {user % 2}, 'exp_b': {user // 2 % 2}}}" for user in USERS
    }
    return write_tables(
        tmp_path_factory.mktemp("large"),
        user_snapshots=[
            make_snapshot(user, 1, assignment, user)
            for user, assignment in assignments.items()
        ],
        message_counts=[make_message(user, 1, 10**9 + user) for user in USERS],
    )


@pytest.mark.parametrize(
    "report", [exploration.winsorized_effect, exploration.ratio_metric_test]
)
def test_standard_errors_are_numerically_stable(spark, tables, report):
    (row,) = records(
        report(spark, tables).where("experiment = 'exp_a' AND metric LIKE 'mess%'")
    )
    assert (row["delta"], row["std_error"]) == pytest.approx(
        (-1, math.sqrt(VARIANCE / 2)), 1e-8
    )


def test_sequential_test_is_numerically_stable(spark, tables):
    results = collect_by_key(
        exploration.sequential_test(spark, tables), "experiment", "metric"
    )
    delta_var = VARIANCE / 2
    expected = math.log(delta_var / (delta_var + 25)) / 2 + 25 / (
        2 * delta_var * (delta_var + 25)
    )
    assert results["exp_a", "messages"]["log_ratio"] == pytest.approx(expected, 1e-12)


def test_interactions_are_numerically_stable(spark, tables):
    row = collect_by_key(exploration.experiment_interactions(spark, tables), "metric")[
        "messages"
    ]
    assert (row["interaction"], row["std_error"]) == pytest.approx(
        (5 - 3 - 4 + 6, 4), 1e-12
    )


def test_streaming_arm_summary_is_numerically_stable(spark, tables):
    summary = collect_by_key(
        live.stream_arm_summary(spark, tables), "experiment", "metric", "arm"
    )
    assert summary["exp_a", "messages", 0]["sd_value"] == pytest.approx(
        math.sqrt(5), 1e-12
    )


def test_aa_calibration_is_numerically_stable(spark, tables):
    # Of the three splits, only (2, 4) vs. (6, 8) is significant: t = 2.83, df = 2, p = 0.106.
    rates = collect_by_key(
        comparisons.aa_calibration(spark, tables), "experiment", "metric", "test_name"
    )
    actual = rates["exp_a", "messages", "t_test"]["false_positive_rate"]
    assert actual == pytest.approx(1 / 3, abs=0.04)


def test_winsorization_uses_only_broadcast_joins(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    values_df = rank_values(
        count_values(make_metrics_df(spark, {"exp_a": (range(50), range(9, 99))}))
    )
    plan = (
        estimate_winsorized_effect(values_df, 99)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("BroadcastHashJoin") == plan.count("Join ") == 2
