"""Test every branch of the decision rule, verdict aggregation and the evidence report."""

import pytest

from armwise import CLASSIC, CORRECTED
from armwise.operators import decisions
from tests.support import assert_same_rows, make_df, collect_by_key

SCHEMA = (
    "experiment string, metric string, test_name string, n_a bigint, n_b bigint, "
    "p_value double, ci_lo double, ci_hi double, null_value double, required_n bigint"
)
# Each case pairs the input statistics with the expected decision, direction and reason code.
CASES = {
    "none": ((0.121, 1, 2, 0, None), ("REJECT", None, "NO_DIFFERENCE")),
    "up": ((0.12, 1, 2, 0, 40), ("ACCEPT", "+", "SIGNIFICANT")),
    "down": ((0.01, 0.2, 0.4, 0.5, None), ("ACCEPT", "-", "SIGNIFICANT")),
    "touches from above": (
        (0.01, 0, 2, 0, None),
        ("KEEP_RUNNING", None, "CI_CONTAINS_NULL"),
    ),
    "touches from below": (
        (0.01, 0, 0.5, 0.5, None),
        ("KEEP_RUNNING", None, "CI_CONTAINS_NULL"),
    ),
    "weak down": ((1e-310, -2, -1, 0, 41), ("KEEP_RUNNING", "-", "UNDERPOWERED")),
    "weak up": ((0.0, 1, 2, 0, 41), ("KEEP_RUNNING", "+", "UNDERPOWERED")),
    "weak none": ((0.5, 1, 2, 0, 41), ("KEEP_RUNNING", None, "UNDERPOWERED")),
    "untested": (
        (None, None, None, 0, None),
        ("KEEP_RUNNING", None, "INSUFFICIENT_DATA"),
    ),
    "undefined": (
        (float("nan"), 1, 2, 0, None),
        ("KEEP_RUNNING", None, "INSUFFICIENT_DATA"),
    ),
}
EXPERIMENTS = {
    "flat": ["none", "none"],
    "early": ["none", "weak down", "weak up"],
    "good": ["weak down", "none", "up"],
    "bad": ["down", "none"],
    "torn": ["up", "down"],
    "empty": ["untested"],
}


@pytest.fixture(scope="module")
def results(spark):
    rows = [
        (name, f"metric {metric_index}", "test", 50, 40, *CASES[case][0])
        for name, cases in EXPERIMENTS.items()
        for metric_index, case in enumerate(cases)
    ]
    return decisions.with_decision(make_df(spark, rows, SCHEMA), CLASSIC)


def test_decision_rule(spark):
    rows = [(name, "m", "t", 50, 40, *stats) for name, (stats, _) in CASES.items()]
    actual = collect_by_key(
        decisions.with_decision(make_df(spark, rows, SCHEMA), CLASSIC), "experiment"
    )
    for name, (_, expected) in CASES.items():
        row = actual[name]
        assert (row["decision"], row["direction"], row["reason_code"]) == expected, name
    assert actual["weak none"]["reason"] == (
        "arms of 50 and 40 users fall short of the 41 needed; p-value 0.5000 is above alpha 0.12"
    )
    assert actual["down"]["reason"] == (
        "p-value 0.01000 is at most alpha 0.12; the interval from 0.2000 to 0.4000 excludes 0.5"
    )


@pytest.mark.parametrize(
    ("settings", "effect"), [(CLASSIC, "mixed"), (CORRECTED, "positive")]
)
def test_verdicts(results, settings, effect):
    expected = [
        ("flat", "REJECT", None, 0, 2, 0),
        ("early", "KEEP_RUNNING", None, 0, 1, 2),
        ("good", "ACCEPT", effect, 1, 1, 1),
        ("bad", "ACCEPT", "negative", 1, 1, 0),
        ("torn", "ACCEPT", "mixed", 2, 0, 0),
        ("empty", "KEEP_RUNNING", None, 0, 0, 1),
    ]
    assert_same_rows(decisions.aggregate_verdicts(results, settings), expected)


def test_evidence_report_filters_and_orders_results(results):
    expected_order = {
        "early": [1, 2],
        "good": [2, 0, 1],
        "bad": [0, 1],
        "torn": [0, 1],
        "empty": [0],
    }
    expected = [
        (name, line_no, f"metric {metric_index}")
        for name, metric_indices in expected_order.items()
        for line_no, metric_index in enumerate(metric_indices, 1)
    ]
    assert_same_rows(
        decisions.build_evidence_report(results).select(
            "experiment", "line_no", "metric"
        ),
        expected,
    )


def test_selects_lowest_p_value_and_treats_near_zero_values_as_ties(results):
    verdicts = decisions.select_lowest_p_verdicts(results)
    expected = [
        ("flat", "metric 0", None, False),
        ("early", "metric 1", "-", False),
        ("good", "metric 0", "-", False),
        ("bad", "metric 0", "-", False),
        ("torn", "metric 1", "-", True),
    ]
    assert_same_rows(
        verdicts.select("experiment", "metric", "direction", "conflicting"), expected
    )
