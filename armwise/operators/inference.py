"""Closed-form statistics computed from arm moments, with one row per experiment and metric."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from armwise.functions import distributions
from armwise.functions.moments import (
    DELTA,
    DELTA_VARIANCE,
    SMALLER_ARM,
    STD_ERROR,
    split_by_arm,
    moment_aggregates,
    population_sd,
)
from armwise.functions.sql import expr_columns, aliased_columns
from armwise.operators.metrics import GROUP_KEYS, Metric, min_effect
from armwise.settings import Settings


def compute_arm_moments(user_metrics: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each arm's moments, grouped by experiment, metric and any ``extra_keys``."""
    aggs_a, aggs_b = (
        moment_aggregates(value, label)
        for label, value in split_by_arm("value").items()
    )
    return user_metrics.groupBy(*GROUP_KEYS, *extra_keys).agg(
        *aliased_columns(**aggs_a, **aggs_b)
    )


def arm_summary(summary: DataFrame) -> DataFrame:
    """Select arm sizes, means, population standard deviations and the difference in means."""
    stats_cols = aliased_columns(
        sd_a=population_sd("a"), sd_b=population_sd("b"), delta=DELTA
    )
    size_ratio = aliased_columns(size_ratio="try_divide(n_b, n_a)")
    return summary.select(
        *GROUP_KEYS, "n_a", "n_b", *size_ratio, "mean_a", "mean_b", *stats_cols
    )


def with_pooled_t(summary: DataFrame, settings: Settings) -> DataFrame:
    """Add the equal-variance t-test. Each arm must have at least two users."""
    dof = "(n_a + n_b - 2)"
    pooled_variance = f"((n_a - 1) * var_a + (n_b - 1) * var_b) / {dof}"
    return _with_t_test(
        summary, f"sqrt({pooled_variance} * (1 / n_a + 1 / n_b))", dof, settings
    )


def with_welch_t(summary: DataFrame, settings: Settings) -> DataFrame:
    """Add Welch's unequal-variance t-test. Each arm must have at least two users."""
    dof_denominator = (
        "pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1)"
    )
    dof = f"try_divide(pow({DELTA_VARIANCE}, 2), {dof_denominator})"
    return _with_t_test(summary, STD_ERROR, dof, settings)


def _with_t_test(
    summary: DataFrame, std_error: str, dof: str, settings: Settings
) -> DataFrame:
    statistic = "try_divide(estimate, std_error)"
    margin = "critical * nullif(std_error, 0)"
    result_cols = expr_columns(
        statistic=statistic,
        p_value=distributions.t_two_sided_p_value(statistic, "df"),
        ci_lo=f"estimate - {margin}",
        ci_hi=f"estimate + {margin}",
    )
    return (
        summary.withColumns(expr_columns(estimate=DELTA, std_error=std_error, df=dof))
        .withColumn("critical", distributions.t_critical_value("df", settings))
        .withColumns(result_cols)
        .drop("critical")
    )


def with_rank_test(summary: DataFrame) -> DataFrame:
    """Add ``a12``, and the Mann-Whitney ``z`` and ``p_value``, corrected for ties and continuity.

    Requires non-empty arms and the ``u_statistic`` and ``untied`` columns.
    """
    n_pairs = "(double(n_a) * n_b)"
    n = "double(n_a + n_b)"
    sigma = f"sqrt({n_pairs} / 12 * try_divide(untied, {n} * ({n} - 1)))"
    z = f"try_divide(abs(u_statistic - {n_pairs} / 2) - 0.5, {sigma})"
    scored = summary.withColumns(
        expr_columns(a12=f"try_divide(u_statistic, {n_pairs})", z=z)
    )
    p_value = distributions.normal_two_sided_p_value("z")
    return scored.withColumns(expr_columns(p_value=f"if(z > 0, {p_value}, 1)"))


def with_required_sample_size(
    summary: DataFrame, metrics: Sequence[Metric], settings: Settings
) -> DataFrame:
    """Add the sample size needed to detect the minimum effect, and whether both arms are ``sufficient``.

    ``required_n`` is null if an arm has fewer than two users or control has zero variance.
    """
    effect_size = (
        f"if({SMALLER_ARM} >= 2, try_divide(min_effect, {population_sd('a')}), NULL)"
    )
    required_n = distributions.required_sample_size(
        effect_size, "try_divide(n_b, n_a)", settings
    )
    return (
        summary.withColumns(expr_columns(min_effect=min_effect(metrics)))
        .withColumn("required_n", required_n)
        .withColumns(
            expr_columns(sufficient=f"coalesce({SMALLER_ARM} >= required_n, false)")
        )
    )


def compute_minimum_detectable_effect(
    summary: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the minimum detectable effect (MDE) at the current arm sizes."""
    mde = f"in_errors * {population_sd('a')} * sqrt(1 / n_a + 1 / n_b)"
    result_cols = aliased_columns(
        sd_a=population_sd("a"),
        detectable_effect=mde,
        relative_effect=f"if(mean_a > 0, {mde} / mean_a, NULL)",
    )
    return (
        summary.where(f"{SMALLER_ARM} >= 2 AND var_a > 0")
        .withColumn(
            "in_errors",
            distributions.detectable_noncentrality("n_a + n_b - 2", settings),
        )
        .select(*GROUP_KEYS, "n_a", "n_b", *result_cols)
    )


def adjust_p_values(results: DataFrame) -> DataFrame:
    """Apply the Holm correction within each experiment and Benjamini-Hochberg across all of them.

    Benjamini-Hochberg uses an unpartitioned window. This is safe because each experiment has only
    a few results, regardless of the number of users.
    """
    scaled_p_cols = expr_columns(
        holm="p_value * count(*) OVER (PARTITION BY experiment ORDER BY p_value DESC)",
        bh="p_value / cume_dist() OVER (ORDER BY p_value)",
    )
    adjusted_p_cols = aliased_columns(
        holm_p="least(max(holm) OVER (PARTITION BY experiment ORDER BY p_value), 1)",
        bh_p="min(bh) OVER (ORDER BY p_value DESC)",
    )
    tested = results.where("p_value IS NOT NULL")
    return tested.withColumns(scaled_p_cols).select(
        *GROUP_KEYS, "p_value", *adjusted_p_cols
    )
