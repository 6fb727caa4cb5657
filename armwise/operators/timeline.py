"""Time-based experiment analysis: daily summaries, sequential tests, planned cohorts and retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from armwise.functions.flags import intersect_arms
from armwise.functions.moments import (
    DELTA,
    DELTA_VARIANCE,
    split_by_arm,
    partial_moments,
)
from armwise.functions.sql import map_from_exprs, expr_columns, aliased_columns, total
from armwise.operators.cohorts import calendar_array, summarize_users
from armwise.operators.metrics import (
    ARPU,
    GROUP_KEYS,
    MESSAGES,
    RETENTION,
    Metric,
    metric_map_expr,
    min_effect,
)
from armwise.operators.pooling import pool_moments
from armwise.scratch import materialize_lookup_table, materialize

_USER_DATE_WINDOW = "OVER (PARTITION BY user_id ORDER BY file_date)"


def compute_daily_summaries(user_days: DataFrame) -> DataFrame:
    """Compute per-arm moments of the standard metrics, cumulative through each ``as_of`` date.

    A user's cumulative values change only on their active days. Values are pre-aggregated by
    validity interval, so only the aggregates are exploded to one row per date.
    """
    window = "OVER (PARTITION BY user_id ORDER BY file_date ROWS UNBOUNDED PRECEDING)"
    metric_exprs = {
        ARPU.name: f"{ARPU.value} {window}",
        MESSAGES.name: f"{MESSAGES.value} {window}",
        RETENTION.name: f"nth_value(file_date, 2) {window} <=> min(file_date) {window} + 1",
    }
    state_columns = aliased_columns(
        since="file_date",
        until=f"lead(file_date) {_USER_DATE_WINDOW}",
        assignments=f"flatten(collect_set(assignments) {window})",
        **{name: f"double({expr})" for name, expr in metric_exprs.items()},
    )
    # Keep users with no cohort under a null experiment so the calendar includes their dates.
    intervals = materialize(
        user_days.select(*state_columns)
        .selectExpr("*", f"inline_outer({intersect_arms('assignments')})")
        .groupBy("experiment", "arm", "since", "until")
        .agg(
            *aliased_columns(
                parts=map_from_exprs(
                    {name: partial_moments(name) for name in metric_exprs}
                )
            )
        )
    )
    interval_dates = (
        "filter(calendar.day, day -> day >= since AND (until IS NULL OR day < until))"
    )
    daily_moments = (
        intervals.where("experiment IS NOT NULL")
        .withColumn(
            "calendar", calendar_array(intervals.selectExpr("since AS day").distinct())
        )
        .selectExpr("experiment", "arm", "parts", f"explode({interval_dates}) AS as_of")
        .selectExpr("experiment", "arm", "as_of", "explode(parts) AS (metric, part)")
    )
    return pool_moments(daily_moments, [*GROUP_KEYS, "as_of"], split_by_arm("part"))


def run_sequential_test(summaries: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Compute always-valid p-values from the output of ``compute_daily_summaries``.

    Uses the mixture sequential probability ratio test (mSPRT), with the metric's minimum effect
    as the mixing standard deviation. See Johari et al. 2017, "Peeking at A/B tests".
    """
    variance = DELTA_VARIANCE
    tau_sq = f"pow({min_effect(metrics)}, 2)"
    quadratic_term = (
        f"{tau_sq} * pow({DELTA}, 2) / ({variance} * ({variance} + {tau_sq}))"
    )
    log_ratio = f"({quadratic_term} - log1p({tau_sq} / {variance})) / 2"
    max_log_ratio = (
        "max(log_ratio) OVER (PARTITION BY experiment, metric ORDER BY as_of)"
    )
    return (
        summaries.where(f"{variance} > 0")
        .select(
            *GROUP_KEYS, "as_of", *aliased_columns(delta=DELTA, log_ratio=log_ratio)
        )
        .selectExpr("*", f"least(exp(-{max_log_ratio}), 1) AS p_value")
    )


def build_planned_cohorts(
    user_days: DataFrame, plans: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Build each planned experiment's cohort and ``metrics`` using only its planned date range.

    A user is eligible if their days in an arm are consecutive among their active days, and the
    active days immediately before and after, if any, fall outside the planned range.
    """

    def in_planned_range(day: str) -> str:
        return f"coalesce({day} BETWEEN nvl(starts_on, {day}) AND nvl(ends_on, {day}), false)"

    window_columns = expr_columns(
        day_no=f"row_number() {_USER_DATE_WINDOW}",
        day_before=f"lag(file_date) {_USER_DATE_WINDOW}",
        day_after=f"lead(file_date) {_USER_DATE_WINDOW}",
    )
    is_eligible = f"""max(day_no) - min(day_no) + 1 = count(*)
        AND bool_or(NOT {in_planned_range("day_before")})
        AND bool_or(NOT {in_planned_range("day_after")})"""
    return (
        user_days.withColumns(window_columns)
        .selectExpr("*", f"inline({intersect_arms('assignments')})")
        .join(
            materialize_lookup_table(
                plans.select("experiment", "starts_on", "ends_on")
            ),
            "experiment",
        )
        .where(in_planned_range("file_date"))
        .groupBy("user_id", "experiment", "arm")
        .agg(*aliased_columns(belongs=is_eligible, metrics=metric_map_expr(metrics)))
        .where("belongs")
        .drop("belongs")
    )


def compute_retention_curve(user_days: DataFrame) -> DataFrame:
    """Compute day-N retention per arm among users whose day N falls within the observed dates."""
    visits = materialize(
        summarize_users(user_days, metrics=(), visits="collect_list(file_date)")
        .selectExpr(
            "first_day", "visits", f"inline_outer({intersect_arms('assignments')})"
        )
        .selectExpr("*", "explode(visits) AS day")
        .groupBy("experiment", "arm", "first_day", "day")
        .count()
    )
    # First visits count as eligible for every later day; return visits count as retained that day.
    offsets = """if(
        day = first_day, sequence(0, datediff(last_day, day)), array(datediff(day, first_day))
    )"""
    counts = aliased_columns(
        n_eligible=total("count", "day = first_day"),
        n_retained=total("count", "day > first_day"),
    )
    return (
        visits.where("experiment IS NOT NULL")
        .withColumn("last_day", visits.selectExpr("max(day)").scalar())
        .selectExpr("*", f"explode({offsets}) AS day_offset")
        .where("day_offset > 0")
        .groupBy("experiment", "arm", "day_offset")
        .agg(*counts)
        .selectExpr("*", "n_retained / n_eligible AS retention")
    )
