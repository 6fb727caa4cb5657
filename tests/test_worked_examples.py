"""Test reports against hand-calculated results for six users over three days.

========  =====  =====  ===========  ============  ===============================================
user      exp_a  exp_b  active days  messages      payments
========  =====  =====  ===========  ============  ===============================================
1         0      0      1, 2         2, 4          day 1: 10, its retry, and a near-duplicate of 1
2         0      1      1            1 + 3         day 2, with no matching snapshot: 7
3         1      0      1, 3         6, 2          day 3: 5 and 3
4         2      1      1, 2, 3      10, 0, 6      none
5         1, 0   none   1, 2         8, 0          none
6         -, 1   0      1, 2         3, 9          none
========  =====  =====  ===========  ============  ===============================================
"""

import math
from collections import Counter
from decimal import Decimal
from itertools import product

import pytest

from armwise.queries import comparisons, exploration, quality
from tests.support import (
    assert_same_rows,
    make_date,
    collect_by_key,
    make_message,
    make_payment,
    make_snapshot,
    write_tables,
)

USER_ASSIGNMENTS = {
    1: {1: "'exp_a': 0, 'exp_b': 0", 2: "'exp_a': 0, 'exp_b': 0"},
    2: {1: "'exp_a': 0, 'exp_b': 1"},
    3: {1: "'exp_a': 1, 'exp_b': 0", 3: "'exp_a': 1, 'exp_b': 0"},
    4: dict.fromkeys([1, 2, 3], "'exp_a': 2, 'exp_b': 1"),
    5: {1: "'exp_a': 1", 2: "'exp_a': 0"},
    6: {1: "'exp_b': 0", 2: "'exp_a': 1, 'exp_b': 0"},
}
MESSAGE_COUNTS = [
    (1, 1, 2),
    (1, 2, 4),
    (2, 1, 1),
    (2, 1, 3),
    (3, 1, 6),
    (3, 3, 2),
    (4, 1, 10),
    (4, 3, 6),
]
MESSAGE_COUNTS += [(5, 1, 8), (6, 1, 3), (6, 2, 9), (None, 2, 50)]
EXP_A_MESSAGES_FILTER = "experiment = 'exp_a' AND metric = 'messages'"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        user_snapshots=[
            make_snapshot(
                user_id,
                day,
                f"{{{flags}}}",
                user_id,
                platform="ios" if user_id < 4 else "web",
            )
            for user_id, flags_by_day in USER_ASSIGNMENTS.items()
            for day, flags in flags_by_day.items()
        ],
        message_counts=[make_message(*row) for row in MESSAGE_COUNTS],
        payments=[
            make_payment("p1", 1, 1, 0, "10", 1, product="gems"),
            make_payment("p1", 1, 1, 5_000, "10", 2),
            make_payment("p2", 1, 1, 100, "1", 3),
            make_payment("p3", 2, 2, 0, "7", 1, product="lost"),
            make_payment("p4", 3, 3, 0, "5", 1, product="gems"),
            make_payment("p5", 3, 3, 9_000, "3", 2),
        ],
        experiment_plans=[("exp_a", make_date(2), make_date(3), 0.5)],
    )


def test_cumulative_effect_excludes_user_from_day_of_arm_switch(spark, tables):
    actual_df = exploration.cumulative_daily_effect(spark, tables).where(
        EXP_A_MESSAGES_FILTER
    )
    expected = [
        (make_date(1), 2, 3, 3, 8, 5),
        (make_date(2), 2, 2, 5, 8, 3),
        (make_date(3), 2, 2, 5, 12, 7),
    ]
    assert_same_rows(actual_df.drop("experiment", "metric"), expected)


def test_sequential_p_value_is_running_minimum(spark, tables):
    def log_likelihood_ratio(delta, variance):
        return math.log(variance / (variance + 25)) / 2 + 25 * delta**2 / (
            2 * variance * (variance + 25)
        )

    # Control vs. treatment by day: [2, 4] vs. [6, 10, 8]; [6, 4] vs. [6, 10]; [6, 4] vs. [8, 16].
    daily_stats = {1: (5, 2 / 2 + 4 / 3), 2: (3, 2 / 2 + 8 / 2), 3: (7, 2 / 2 + 32 / 2)}
    p_value = math.exp(-log_likelihood_ratio(*daily_stats[1]))
    expected = [
        (make_date(day), stats[0], log_likelihood_ratio(*stats), p_value)
        for day, stats in daily_stats.items()
    ]
    actual_df = exploration.sequential_test(spark, tables).where(EXP_A_MESSAGES_FILTER)
    assert_same_rows(actual_df.drop("experiment", "metric"), expected)


def test_planned_window_ignores_assignments_before_start_date(spark, tables):
    # From day 2, control has users 1 and 5, and treatment has 3, 4 and 6. Only user 4 is retained.
    expected = [
        ("exp_a", "arpu", 2, 3, 0, 8 / 3, 8 / 3),
        ("exp_a", "messages", 2, 3, 2, 17 / 3, 11 / 3),
        ("exp_a", "user_retention", 2, 3, 0, 1 / 3, 1 / 3),
    ]
    assert_same_rows(exploration.planned_window_effect(spark, tables), expected)


def test_retention_counts_users_active_on_exact_day(spark, tables):
    actual_df = exploration.retention_curve(spark, tables).where("experiment = 'exp_a'")
    expected = [(0, 1, 2, 1, 0.5), (0, 2, 2, 0, 0), (1, 1, 2, 1, 0.5), (1, 2, 2, 2, 1)]
    assert_same_rows(actual_df.drop("experiment"), expected)


def test_cuped_includes_late_enrolled_user(spark, tables):
    # Before and after exposure, control has (0, 6), (0, 4) and treatment (0, 8), (0, 16), (3, 9).
    # The centered sums of squares are 7.2 for x and 83.2 for y; the sum of cross products is 1.2.
    theta = 1.2 / 7.2
    expected = [("exp_a", "messages", 2, 3, 6, theta, 6 - theta, 1.2**2 / (7.2 * 83.2))]
    assert_same_rows(
        exploration.cuped_effect(spark, tables).where(EXP_A_MESSAGES_FILTER), expected
    )


def test_interaction_effect_with_one_user_per_cell(spark, tables):
    actual_df = exploration.experiment_interactions(spark, tables).where(
        "metric = 'messages'"
    )
    assert_same_rows(
        actual_df, [("exp_a", "exp_b", "messages", 1, 1, 1, 1, 16 - 8 - 4 + 6, None)]
    )


def test_totals_reconcile(spark, tables):
    # On day 3, user 3 has two payments, so join fan-out double-counts their 2 messages.
    reconciliation_rows = [
        ("revenue", 1, 21, 10, 1, 0, 0, 10),
        ("revenue", 2, 7, 0, 0, 7, 0, 0),
        ("revenue", 3, 8, 0, 0, 0, 0, 8),
        ("messages", 1, 33, 0, 0, 0, 0, 33),
        ("messages", 2, 63, 0, 0, 50, 0, 13),
        ("messages", 3, 8, 0, 0, 0, 2, 10),
    ]
    expected = [
        (measure, make_date(day), *map(Decimal, amounts))
        for measure, day, *amounts in reconciliation_rows
    ]
    assert_same_rows(quality.reconcile_totals(spark, tables), expected)


def test_each_variant_is_compared_with_control(spark, tables):
    actual_df = exploration.variant_effects(spark, tables).where("metric = 'messages'")
    # In exp_b, control is [6, 8, 12] and treatment is [4, 16]. Welch's t is 0.2132 with df 1.176.
    std_error = math.sqrt(28 / 3 / 3 + 72 / 2)
    expected = [
        ("exp_a", 1, 2, 1, 5, 8, 3, None),
        ("exp_a", 2, 2, 1, 5, 16, 11, None),
        ("exp_b", 1, 3, 2, 26 / 3, 10, 4 / 3, std_error),
    ]
    assert_same_rows(actual_df.drop("metric", "p_value", "ci_lo", "ci_hi"), expected)
    assert_same_rows(
        actual_df.selectExpr("round(p_value, 2)"), [(None,), (None,), (0.86,)]
    )


def test_any_value_coercible_to_long_is_a_variant(spark, tmp_path):
    flag_values = [
        "true",
        "1.9",
        "' +01 '",
        "'-1'",
        "-1.5",
        "1e2",
        str(2**63 - 1),
        str(2**63),
        "1e30",
    ]
    snapshots = [
        make_snapshot(user_id, 1, f"{{'exp:1': {value}}}", user_id)
        for user_id, value in enumerate(flag_values)
    ]
    snapshots += [make_snapshot(20, day, f"{{'exp:1': {day}}}", 20) for day in (1, 2)]
    actual_df = exploration.variant_effects(
        spark, write_tables(tmp_path, user_snapshots=snapshots)
    )
    sample_sizes_df = actual_df.where("metric = 'arpu'").select(
        "experiment", "variant", "n_a", "n_b", "delta"
    )
    expected = {1: 3, -1: 2, 100: 1, 2**63 - 1: 1}
    assert_same_rows(
        sample_sizes_df,
        [("exp:1", variant, 0, n, None) for variant, n in expected.items()],
    )


def test_covariate_balance_measures_platform_imbalance(spark, tables):
    # Control has two iOS users; treatment has one iOS and one web. Expected counts per arm are 1.5 and 0.5.
    chi_square = 2 * (0.5**2 / 1.5 + 0.5**2 / 0.5)
    p_value = math.erfc(math.sqrt(chi_square / 2))
    expected = [
        (covariate, 2, 2, 1, 0, None, 0) for covariate in ("country", "first_day")
    ]
    expected.append(
        ("platform", 2, 2, 2, chi_square, p_value, math.sqrt(chi_square / 4))
    )
    actual_df = quality.covariate_balance(spark, tables).where("experiment = 'exp_a'")
    assert_same_rows(actual_df.drop("experiment"), expected)


def test_effect_by_tenure_zero_fills_inactive_days(spark, tables):
    actual_df = exploration.effect_by_tenure(spark, tables).where(EXP_A_MESSAGES_FILTER)
    expected = [
        (0, 2, 2, 3, 8, 5, math.sqrt(5)),
        (1, 2, 2, 2, 0, -2, 2),
        (2, 2, 2, 0, 4, 4, 2),
    ]
    assert_same_rows(actual_df.drop("experiment", "metric"), expected)


def test_revenue_effect_is_broken_down_by_product(spark, tables):
    actual_df = exploration.product_revenue_effects(spark, tables).where(
        "experiment = 'exp_a'"
    )
    expected = [
        ("gems", 2, 2, 1, 1, 5, 2.5, -2.5, math.sqrt(50 / 2 + 12.5 / 2)),
        ("unknown", 2, 2, 0, 1, 0, 1.5, 1.5, 1.5),
    ]
    assert_same_rows(actual_df.drop("experiment"), expected)


def test_tradeoff_resamples_revenue_and_messages_jointly_per_user(spark, tables):
    actual = collect_by_key(
        exploration.revenue_message_tradeoff(spark, tables), "experiment"
    )
    assert actual["exp_a"]["break_even_usd"] == pytest.approx(-1 / 7)
    arms_by_experiment = {
        "exp_a": ([(10, 6), (0, 4)], [(8, 8), (0, 16)]),
        "exp_b": ([(10, 6), (8, 8), (0, 12)], [(0, 4), (0, 16)]),
    }
    for experiment, (arm_a, arm_b) in arms_by_experiment.items():
        outcome_counts = Counter(
            tuple(
                sum(y) * len(arm_a) > sum(x) * len(arm_b)
                for x, y in zip(zip(*sample_a), zip(*sample_b))
            )
            for sample_a, sample_b in product(
                product(arm_a, repeat=len(arm_a)), product(arm_b, repeat=len(arm_b))
            )
        )
        probabilities = [
            outcome_counts[outcome] / outcome_counts.total()
            for outcome in product([True, False], repeat=2)
        ]
        assert list(actual[experiment].values())[-4:] == pytest.approx(
            probabilities, abs=0.02
        )


def test_time_to_first_payment(spark, tables):
    # Log-rank test: treatment's expected counts at the two event times are 1/2 and 2/3, with variances 1/4 and 2/9.
    z = (1 - 1 / 2 - 2 / 3) / math.sqrt(1 / 4 + 2 / 9)
    log_rank_result = z, math.erfc(abs(z) / math.sqrt(2))
    expected = [
        (0, 2, 2, 1, 0, 0.5, 0, *log_rank_result),
        (2, 1, 2, 0, 1, 0.5, 0.5, *log_rank_result),
    ]
    actual_df = exploration.time_to_first_payment(spark, tables).where(
        "experiment = 'exp_a'"
    )
    assert_same_rows(actual_df.drop("experiment"), expected)


def test_stratified_effect_and_days_to_power_with_staggered_enrollment(spark, tmp_path):
    # Control and treatment message counts by enrollment day. The last two strata are too small, so they are pooled.
    cohorts = {
        1: ([10, 12, 14], [14, 16]),
        2: ([1, 3], [2, 4]),
        3: ([5], []),
        5: ([], [6, 8]),
    }
    users = [
        (day, arm, count)
        for day, arms in cohorts.items()
        for arm in (0, 1)
        for count in arms[arm]
    ]
    data_dir = write_tables(
        tmp_path,
        user_snapshots=[
            make_snapshot(user_id, day, f"{{'exp_a': {arm}}}", user_id)
            for user_id, (day, arm, _) in enumerate(users)
        ],
        message_counts=[
            make_message(user_id, day, count)
            for user_id, (day, _, count) in enumerate(users)
        ],
    )
    delta = (5 * 3 + 4 * 1 + 3 * 2) / 12
    std_error = (
        math.sqrt(25 * (4 / 3 + 2 / 2) + 16 * (2 / 2 + 2 / 2) + 9 * (2 / 1 + 2 / 2))
        / 12
    )
    actual_df = exploration.stratified_effect(spark, data_dir).where(
        EXP_A_MESSAGES_FILTER
    )
    assert_same_rows(
        actual_df.drop("experiment", "metric", "p_value"), [(12, 3, delta, std_error)]
    )

    # In the four days after the first, control gains three users and treatment four.
    forecast = collect_by_key(comparisons.days_to_power(spark, data_dir), "metric")
    assert (
        forecast["messages"]["daily_users_a"],
        forecast["messages"]["daily_users_b"],
    ) == (0.75, 1)
    # An effect of five messages is 1.04 control standard deviations, which requires 12 users per arm.
    assert (forecast["messages"]["days_left"], forecast["arpu"]["days_left"]) == (
        (12 - 6) / 0.75,
        None,
    )


def test_winsorized_effect_caps_values_at_99th_percentile(spark, tmp_path):
    # Control has 50 users with 1 message each. Treatment has 48 with 1, one with 6 and one with 1,000.
    message_counts = [1] * 98 + [6, 1_000]
    data_dir = write_tables(
        tmp_path,
        user_snapshots=[
            make_snapshot(user_id, 1, f"{{'exp_a': {user_id // 50}}}", user_id)
            for user_id in range(100)
        ],
        message_counts=[
            make_message(user_id, 1, count)
            for user_id, count in enumerate(message_counts)
        ],
    )
    variance = (48 * 0.2**2 + 2 * 4.8**2) / 49
    expected = [("exp_a", "messages", 6, 1, 1, 1.2, 0.2, math.sqrt(variance / 50))]
    assert_same_rows(
        exploration.winsorized_effect(spark, data_dir).where(EXP_A_MESSAGES_FILTER),
        expected,
    )
