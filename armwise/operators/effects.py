"""Alternative effect estimators for cases where a simple difference in means is misleading."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from armwise.functions.distributions import normal_two_sided_p_value
from armwise.functions.flags import intersect_arms, flatten_arms
from armwise.functions.moments import (
    ARMS,
    DELTA,
    SMALLER_ARM,
    STD_ERROR,
    split_by_arm,
    finalize_moments,
    partial_moments,
    constant_partial_moments,
)
from armwise.functions.sql import map_from_exprs, expr_columns, aliased_columns, quoted
from armwise.operators.cohorts import segment, user_metrics
from armwise.operators.inference import compute_arm_moments
from armwise.operators.metrics import GROUP_KEYS
from armwise.operators.pooling import pool_moments
from armwise.operators.values import RankedValues, contains_percentile
from armwise.scratch import materialize_lookup_table, materialize

COMPARISON_COLUMNS = ["n_a", "n_b", "mean_a", "mean_b", f"{DELTA} AS delta"]


def estimate_segment_effects(
    cohorts: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Estimate the difference in means per dimension and segment, using each user's first snapshot."""
    segments = map_from_exprs(
        {dimension: segment(dimension) for dimension in dimensions}
    )
    keys = ["dimension", "segment"]
    segmented = cohorts.selectExpr("*", f"explode({segments}) AS (dimension, segment)")
    summary = compute_arm_moments(user_metrics(segmented, *keys), *keys)
    return summary.selectExpr(
        *GROUP_KEYS, *keys, *COMPARISON_COLUMNS, f"{STD_ERROR} AS std_error"
    )


def estimate_stratified_effect(cohorts: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Estimate the post-stratified effect, weighting each stratum's difference by its size.

    This removes variance from chance imbalance between arms. Strata with fewer than two users in an
    arm are merged into one. If it still has an empty arm, its users are excluded from ``n_users``.
    """
    stratified = cohorts.withColumns(
        expr_columns(stratum=f"to_json(struct({', '.join(strata)}))")
    )
    partials = {
        f"own_{label}": partial_moments(value)
        for label, value in split_by_arm("value").items()
    }
    stratum_moments = (
        user_metrics(stratified, "stratum")
        .groupBy(*GROUP_KEYS, "stratum")
        .agg(*aliased_columns(**partials))
    )
    merged_stratum = expr_columns(
        stratum="if(least(own_a.n, own_b.n) >= 2, stratum, 'small')"
    )
    stratum_moments = materialize(stratum_moments.withColumns(merged_stratum))
    summaries = pool_moments(
        stratum_moments, [*GROUP_KEYS, "stratum"], dict(zip(ARMS, partials))
    )
    stratum_size = "(n_a + n_b)"
    delta_variance = "nvl(var_a, var_b) / n_a + nvl(var_b, var_a) / n_b"
    result_cols = aliased_columns(
        n_users=f"sum({stratum_size})",
        n_strata="count(*)",
        delta=f"sum({stratum_size} * {DELTA}) / sum({stratum_size})",
        std_error=f"sqrt(sum(pow({stratum_size}, 2) * ({delta_variance}))) / sum({stratum_size})",
    )
    effects = (
        summaries.where(f"{SMALLER_ARM} > 0").groupBy(GROUP_KEYS).agg(*result_cols)
    )
    return effects.withColumns(
        expr_columns(p_value=normal_two_sided_p_value("try_divide(delta, std_error)"))
    )


def estimate_payer_conversion(revenue: DataFrame) -> DataFrame:
    """Decompose per-user revenue into payer conversion rate (with a z-test) and revenue per payer."""
    aggregates = {
        "n": "count(*)",
        "payers": "count_if(value > 0)",
        "rate": "avg(int(value > 0))",
        "per_payer": "avg(if(value > 0, value, NULL))",
    }
    arm_aggs = {
        f"{name}_{label}": f"{aggregate} FILTER (WHERE arm = {arm})"
        for name, aggregate in aggregates.items()
        for label, arm in ARMS.items()
    }
    pooled_rate = "((payers_a + payers_b) / (n_a + n_b))"
    z = f"try_divide(rate_b - rate_a, sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / n_a + 1 / n_b)))"
    return (
        revenue.groupBy("experiment")
        .agg(*aliased_columns(**arm_aggs))
        .where(f"{SMALLER_ARM} > 0")
        .withColumns(expr_columns(z=z, p_value=normal_two_sided_p_value(z)))
    )


def estimate_per_day_ratios(cohorts: DataFrame, ratios: Mapping[str, str]) -> DataFrame:
    """Test per-active-day ratios with the delta method, since the randomization unit is the user.

    ``ratios`` maps each ratio name to its numerator metric. Users are pre-aggregated by their
    number of active days, so residuals are computed from only a few rows per arm.
    """

    def build_arm_moments(label: str) -> dict[str, str]:
        def filter_to_arm(aggregate: str) -> str:
            return f"{aggregate} FILTER (WHERE arm = {ARMS[label]})"

        n = filter_to_arm("sum(n)")
        total_days = filter_to_arm("sum(n * active_days)")
        sum_sq_residuals = filter_to_arm(
            "sum(n * (spread + pow(total / n - ratio * active_days, 2)))"
        )
        bounds = filter_to_arm("min(low / active_days)"), filter_to_arm(
            "max(high / active_days)"
        )
        variance = f"{sum_sq_residuals} * {n} / pow({total_days}, 2)"
        return finalize_moments(
            label, f"nvl({n}, 0)", filter_to_arm("max(ratio)"), variance, *bounds
        )

    arm_window = "OVER (PARTITION BY experiment, metric, arm)"
    numerators = map_from_exprs(
        {name: f"metrics[{quoted(metric)}]" for name, metric in ratios.items()}
    )
    result_cols = aliased_columns(
        ratio_a="mean_a", ratio_b="mean_b", delta=DELTA, std_error=STD_ERROR
    )
    return (
        cohorts.selectExpr("*", f"explode({numerators}) AS (metric, value)")
        .groupBy(*GROUP_KEYS, "arm", "active_days")
        .agg(*aliased_columns(part=partial_moments("value")))
        .select("*", "part.*")
        .withColumns(
            expr_columns(
                ratio=f"sum(total) {arm_window} / sum(n * active_days) {arm_window}"
            )
        )
        .groupBy(GROUP_KEYS)
        .agg(*aliased_columns(**build_arm_moments("a"), **build_arm_moments("b")))
        .where(f"{SMALLER_ARM} >= 2")
        .select(*GROUP_KEYS, *result_cols)
        .withColumns(
            expr_columns(
                p_value=normal_two_sided_p_value("try_divide(delta, std_error)")
            )
        )
    )


def estimate_winsorized_effect(ranked_values: RankedValues, percent: int) -> DataFrame:
    """Estimate the difference in means after capping values at a percentile of the pooled arms."""
    rows = ranked_values.rows.where(f"{SMALLER_ARM} >= 2")
    is_cap = contains_percentile(
        percent, "below_a + below_b", "count_a + count_b", "n_a + n_b"
    )
    caps = materialize_lookup_table(
        rows.where(is_cap).selectExpr(*GROUP_KEYS, "value AS upper_limit")
    )
    partials = {
        label: constant_partial_moments("least(value, upper_limit)", f"count_{label}")
        for label in ARMS
    }
    n_limited = "sum(if(value > upper_limit, count_a + count_b, 0))"
    return (
        pool_moments(
            rows.join(caps, GROUP_KEYS),
            [*GROUP_KEYS, "upper_limit"],
            partials,
            n_limited=n_limited,
        )
        .withColumns(expr_columns(delta=DELTA, std_error=STD_ERROR))
        .select(
            *GROUP_KEYS,
            "upper_limit",
            "n_limited",
            "mean_a",
            "mean_b",
            "delta",
            "std_error",
        )
    )


def estimate_cuped_effect(
    days: DataFrame, metric_columns: Mapping[str, str]
) -> DataFrame:
    """Estimate the effect from first exposure onward, adjusted for pre-exposure activity (CUPED).

    Late joiners are included if they never saw the other arm. ``metric_columns`` maps each metric
    name to the column of ``days`` to sum. See Deng et al. 2013, "Improving the
    sensitivity of online controlled experiments by utilizing pre-experiment data".
    """

    def mean_diff_expr(column: str) -> str:
        return f"(avg(if(arm = 1, {column}, NULL)) - avg(if(arm = 0, {column}, NULL)))"

    both_vary = "min(x) < max(x) AND min(y) < max(y)"
    theta = f"if({both_vary}, regr_slope(y, x), 0)"
    result_cols = aliased_columns(
        n_a="count_if(arm = 0)",
        n_b="count_if(arm = 1)",
        delta=mean_diff_expr("y"),
        theta=theta,
        adjusted_delta=f"{mean_diff_expr('y')} - {theta} * {mean_diff_expr('x')}",
        variance_removed=f"if({both_vary}, regr_r2(y, x), 0)",
    )
    return (
        _aggregate_pre_post_exposure(days, metric_columns)
        .groupBy(GROUP_KEYS)
        .agg(*result_cols)
        .where(f"{SMALLER_ARM} > 0")
    )


def _aggregate_pre_post_exposure(
    days: DataFrame, metric_columns: Mapping[str, str]
) -> DataFrame:
    """Sum each exposed user's metrics before their first exposure (``x``) and from then on (``y``)."""
    user_window = "OVER (PARTITION BY user_id ORDER BY file_date)"

    def pre_post_expr(metric: str, column: str) -> str:
        pre_total = f"(sum({column}) {user_window} - {column})"
        post_total = f"sum({column}) OVER (PARTITION BY user_id) - {pre_total}"
        return f"({quoted(metric)} AS metric, double({pre_total}) AS x, double({post_total}) AS y)"

    # First exposure can only occur on a day when the user's assignments change.
    exposure_cols = expr_columns(
        splits=f"array({', '.join(pre_post_expr(*item) for item in metric_columns.items())})",
        is_new=f"assignments IS DISTINCT FROM lag(assignments) {user_window}",
    )
    return (
        days.withColumns(exposure_cols)
        .where("is_new")
        .selectExpr(
            "user_id", "file_date", "splits", f"inline({flatten_arms('assignments')})"
        )
        .groupBy("user_id", "experiment")
        .agg(
            *aliased_columns(
                arm="min(arm)", other_arm="max(arm)", splits="min_by(splits, file_date)"
            )
        )
        .where("arm = other_arm")
        .selectExpr("experiment", "arm", "inline(splits)")
    )


def estimate_interactions(users: DataFrame) -> DataFrame:
    """Estimate the interaction effect for each pair of experiments that share users.

    Users are pre-aggregated by arm combination, so experiment pairs are generated once per
    combination rather than once per user.
    """
    cells = ["00", "01", "10", "11"]
    partials = {
        cell: f"if(one.arm || other.arm = '{cell}', part, NULL)" for cell in cells
    }
    pair_keys = {"experiment_1": "one.experiment", "experiment_2": "other.experiment"}
    result_cols = aliased_columns(
        interaction="mean_11 - mean_10 - mean_01 + mean_00",
        std_error=f"sqrt({' + '.join(f'try_divide(var_{cell}, n_{cell})' for cell in cells)})",
    )
    combinations = materialize(
        users.selectExpr(
            f"sort_array({intersect_arms('assignments')}) AS arms", "metrics"
        )
        .selectExpr("arms", "explode(metrics) AS (metric, value)")
        .groupBy("arms", "metric")
        .agg(*aliased_columns(part=partial_moments("value")))
    )
    experiment_pairs = (
        combinations.selectExpr("*", "posexplode_outer(arms) AS (place, one)")
        .selectExpr("*", "explode(slice(arms, place + 2, size(arms))) AS other")
        .withColumns(expr_columns(**pair_keys))
    )
    summary = pool_moments(experiment_pairs, [*pair_keys, "metric"], partials)
    return summary.select(
        *pair_keys, "metric", *(f"n_{cell}" for cell in cells), *result_cols
    )
