"""Estimate time to first payment and remaining experiment duration."""

from pyspark.sql import DataFrame

from armwise.functions.distributions import normal_two_sided_p_value
from armwise.functions.flags import intersect_arms
from armwise.functions.moments import ARMS
from armwise.functions.sql import expr_columns, aliased_columns, total
from armwise.operators.cohorts import summarize_users
from armwise.operators.metrics import GROUP_KEYS
from armwise.scratch import materialize


def compute_time_to_first_payment(days: DataFrame) -> DataFrame:
    """Compute each arm's cumulative payer share by days since first seen, with a log-rank test.

    A user converts on the first day with positive revenue. Users who have not converted by the
    last date are right-censored (Kaplan and Meier, 1958). The result has one row per day offset
    with a conversion or censoring event. ``z`` and ``p_value`` compare the full curves, and
    ``z`` is positive if treatment users pay sooner.
    """
    paid_on = "min(if(price_usd > 0, file_date, NULL))"
    users = summarize_users(days, metrics=(), paid_on=paid_on, seen_on="max(file_date)")
    counts = {}
    for suffix, arm in ARMS.items():
        counts[f"leaving_{suffix}"] = total("count", f"arm = {arm}")
        counts[f"payers_{suffix}"] = total(
            "count", f"arm = {arm} AND paid_on IS NOT NULL"
        )
    offset = aliased_columns(
        day_offset="datediff(coalesce(paid_on, last_day), first_day)"
    )
    event_counts = (
        _count_users_by_first_day(users, "paid_on")
        .groupBy("experiment", *offset)
        .agg(*aliased_columns(**counts))
    )

    def over_clause(order_by: str) -> str:
        return f"OVER (PARTITION BY experiment {order_by})"

    def paid_share_expr(suffix: str) -> str:
        hazard = f"nvl(try_divide(payers_{suffix}, at_risk_{suffix}), 0)"
        running_window = over_clause("ORDER BY day_offset")
        return f"if(max({hazard}) {running_window} = 1, 1, 1 - exp(sum(log1p(-{hazard})) {running_window}))"

    n = "(at_risk_a + at_risk_b)"
    payers = "(payers_a + payers_b)"
    observed_minus_expected = (
        f"sum(payers_b - {payers} * (at_risk_b / {n})) {over_clause('')}"
    )
    share_product = f"(at_risk_a / {n}) * (at_risk_b / {n})"
    variance = f"sum({payers} * {share_product} * try_divide({n} - {payers}, {n} - 1)) {over_clause('')}"
    at_risk = {
        f"at_risk_{suffix}": f"sum(leaving_{suffix}) {over_clause('ORDER BY day_offset DESC')}"
        for suffix in ARMS
    }
    paid_shares = {
        f"paid_share_{suffix}": f"if(at_risk_{suffix} > 0, {paid_share_expr(suffix)}, NULL)"
        for suffix in ARMS
    }
    return (
        event_counts.select(
            "experiment",
            "day_offset",
            *aliased_columns(**at_risk),
            "payers_a",
            "payers_b",
        )
        .withColumns(
            expr_columns(
                **paid_shares,
                z=f"try_divide({observed_minus_expected}, sqrt({variance}))",
            )
        )
        .withColumns(expr_columns(p_value=normal_two_sided_p_value("z")))
    )


def days_to_power(
    sample_sizes: DataFrame, days: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Estimate the days until both arms reach ``required_n`` at the recent enrollment rate.

    Users seen on the first date may have arrived earlier, so they do not count as new.
    ``days_left`` is null if ``required_n`` is null or an arm below it has no new users.
    """
    users = summarize_users(days, metrics=(), seen_on="max(file_date)")
    period = f"least(datediff(last_day, opening_day), {lookback_days})"
    is_new = f"datediff(last_day, first_day) < {period}"
    new_users = {
        suffix: total("count", f"arm = {arm} AND {is_new}")
        for suffix, arm in ARMS.items()
    }
    rates = {
        f"daily_users_{suffix}": f"try_divide({new_users[suffix]}, max({period}))"
        for suffix in ARMS
    }
    days_a, days_b = (
        f"if(n_{suffix} >= required_n, 0, ceil(try_divide(required_n - n_{suffix}, daily_users_{suffix})))"
        for suffix in ARMS
    )
    days_left = aliased_columns(
        days_left=f"if({days_a} IS NULL OR {days_b} IS NULL, NULL, greatest({days_a}, {days_b}))"
    )
    with_rates = sample_sizes.join(
        _count_users_by_first_day(users)
        .groupBy("experiment")
        .agg(*aliased_columns(**rates)),
        "experiment",
    )
    return with_rates.select(
        *GROUP_KEYS, "n_a", "n_b", "required_n", *rates, *days_left
    )


def _count_users_by_first_day(users: DataFrame, *by: str) -> DataFrame:
    """Count each arm's users by ``first_day`` and add the dataset's first and last dates."""
    # Keep users without a cohort under a null experiment, since they also affect the date range.
    counts = materialize(
        users.selectExpr("*", f"inline_outer({intersect_arms('assignments')})")
        .groupBy("experiment", "arm", "first_day", *by)
        .agg(*aliased_columns(count="count(*)", seen_on="max(seen_on)"))
    )
    bound_exprs = {"opening_day": "min(first_day)", "last_day": "max(seen_on)"}
    date_bounds = {
        name: counts.selectExpr(expr).scalar() for name, expr in bound_exprs.items()
    }
    return counts.where("experiment IS NOT NULL").withColumns(date_bounds)
