"""Effect breakdowns by variant, tenure and product, plus covariate balance checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from armwise.functions.distributions import chi_square_p_value
from armwise.functions.flags import intersect_arms
from armwise.functions.moments import (
    ARMS,
    DELTA,
    SMALLER_ARM,
    STD_ERROR,
    split_by_arm,
    moment_aggregates,
    partial_moments,
    constant_partial_moments,
)
from armwise.functions.sql import map_from_exprs, expr_columns, aliased_columns, total
from armwise.operators.activity import USER_DAY_KEY
from armwise.operators.cohorts import summarize_users
from armwise.operators.effects import COMPARISON_COLUMNS
from armwise.operators.inference import with_welch_t
from armwise.operators.metrics import ARPU, GROUP_KEYS, MESSAGES, RETENTION
from armwise.operators.pooling import pool_moments
from armwise.operators.stacking import union_by_name
from armwise.scratch import materialize_lookup_table, materialize
from armwise.settings import Settings


def estimate_variant_effects(user_metrics: DataFrame, settings: Settings) -> DataFrame:
    """Run Welch's t-test of each variant against variant 0, on metrics from ``with_variants``."""
    variant_prefix = "substring_index(experiment, ':', 1)"
    variants = materialize(
        user_metrics.groupBy(GROUP_KEYS)
        .agg(*aliased_columns(**moment_aggregates("value", "b")))
        .withColumns(
            expr_columns(
                variant=f"try_cast({variant_prefix} AS bigint)",
                experiment=f"substr(experiment, length({variant_prefix}) + 2)",
            )
        )
    )
    control_cols = aliased_columns(n_a="n_b", mean_a="mean_b", var_a="var_b")
    comparisons = variants.where("variant <> 0").join(
        variants.where("variant = 0").select(*GROUP_KEYS, *control_cols),
        GROUP_KEYS,
        "left",
    )
    return (
        with_welch_t(comparisons, settings)
        .fillna(0, "n_a")
        .selectExpr(
            *GROUP_KEYS,
            "variant",
            *COMPARISON_COLUMNS,
            "std_error",
            "p_value",
            "ci_lo",
            "ci_hi",
        )
    )


def check_covariate_balance(
    cohorts: DataFrame, covariates: Mapping[str, str]
) -> DataFrame:
    """Run a chi-square test of homogeneity between the arms for each covariate."""
    keys = ["experiment", "covariate"]
    levels = map_from_exprs(
        {name: f"string({level})" for name, level in covariates.items()}
    )
    level_counts = materialize(
        cohorts.selectExpr("*", f"explode({levels}) AS (covariate, level)")
        .groupBy(*keys, "level")
        .agg(*aliased_columns(a="count_if(arm = 0)", b="count_if(arm = 1)"))
    )
    arm_sizes = (
        level_counts.groupBy(keys)
        .agg(*aliased_columns(n_a="sum(a)", n_b="sum(b)"))
        .where(f"{SMALLER_ARM} > 0")
    )
    # Combined chi-square contribution of a level's two cells in the contingency table.
    chi_square_term = (
        "pow(double(a) * n_b - double(b) * n_a, 2) / (double(a + b) * n_a * n_b)"
    )
    result_cols = expr_columns(
        p_value=chi_square_p_value("chi_square", "nullif(n_levels - 1, 0)"),
        cramers_v="sqrt(chi_square / (n_a + n_b))",
    )
    return (
        level_counts.join(materialize_lookup_table(arm_sizes), keys)
        .groupBy(*keys, "n_a", "n_b")
        .agg(
            *aliased_columns(n_levels="count(*)", chi_square=f"sum({chi_square_term})")
        )
        .withColumns(result_cols)
    )


def estimate_effect_by_tenure(days: DataFrame) -> DataFrame:
    """Estimate the effect by days since enrollment, among users with at least that tenure.

    Inactive users contribute 0. They are counted as eligible minus active users, so they need no rows.
    """
    metric_exprs = {
        ARPU.name: "double(price_usd)",
        MESSAGES.name: "double(messages_count)",
    }
    metric_exprs[RETENTION.name] = "1D"
    moments_map = map_from_exprs(
        {metric: partial_moments(value) for metric, value in metric_exprs.items()}
    )
    visit_struct = "struct(file_date AS day, price_usd, messages_count)"
    # Keep users with no cohort under a null experiment, since their dates count toward last_day.
    visits = materialize(
        summarize_users(days, metrics=(), visits=f"collect_list({visit_struct})")
        .selectExpr(
            "first_day", "visits", f"inline_outer({intersect_arms('assignments')})"
        )
        .selectExpr("experiment", "arm", "first_day", "inline(visits)")
        .groupBy("experiment", "arm", "first_day", "day")
        .agg(*aliased_columns(n="count(*)", parts=moments_map))
    )
    active = visits.where("experiment IS NOT NULL").withColumns(
        expr_columns(day_offset="datediff(day, first_day)")
    )
    offsets = "explode(sequence(0, datediff(last_day, first_day))) AS day_offset"
    eligible = (
        active.where("day_offset = 0")
        .withColumn("last_day", visits.selectExpr("max(day)").scalar())
        .selectExpr("experiment", "arm", offsets, "n")
    )
    inactive = (
        union_by_name(
            eligible, active.selectExpr("experiment", "arm", "day_offset", "-n AS n")
        )
        .groupBy("experiment", "arm", "day_offset")
        .agg(
            *aliased_columns(
                parts=map_from_exprs(
                    dict.fromkeys(
                        metric_exprs, constant_partial_moments("0D", "sum(n)")
                    )
                )
            )
        )
    )
    partials = union_by_name(active, materialize(inactive)).selectExpr(
        "*", "explode(parts) AS (metric, part)"
    )
    keys = [*GROUP_KEYS, "day_offset"]
    summary = pool_moments(partials, keys, split_by_arm("part"))
    return summary.selectExpr(*keys, *COMPARISON_COLUMNS, f"{STD_ERROR} AS std_error")


def estimate_product_effects(
    enrolled_days: DataFrame, payments: DataFrame
) -> DataFrame:
    """Estimate the revenue effect per experiment and ``product``, from purchases on enrolled days.

    Users who did not buy a product contribute 0 without needing their own rows.
    """
    users = summarize_users(enrolled_days, metrics=(), dates="collect_list(file_date)")
    users = materialize(
        users.select(
            "user_id", "dates", *aliased_columns(arms=intersect_arms("assignments"))
        )
    )
    arm_sizes = materialize_lookup_table(
        users.selectExpr("inline(arms)")
        .groupBy("experiment")
        .agg(
            *aliased_columns(
                **{
                    f"size_{label}": f"count_if(arm = {arm})"
                    for label, arm in ARMS.items()
                }
            )
        )
        .where("size_a > 0 AND size_b > 0")
    )
    revenue_aggs = {}
    for label, value in split_by_arm("value").items():
        revenue_aggs |= {
            f"paid_{label}": partial_moments(value),
            f"buyers_{label}": f"count_if({value} > 0)",
        }
    products = materialize(
        payments.groupBy(
            *USER_DAY_KEY, *aliased_columns(product="coalesce(product, 'unknown')")
        )
        .agg(*aliased_columns(spent=total("price_usd")))
        .join(users, "user_id")
        .where("array_contains(dates, file_date)")
        .groupBy("user_id", "product", "arms")
        .agg(*aliased_columns(value="double(sum(spent))"))
        .selectExpr("product", "value", "inline(arms)")
        .groupBy("experiment", "product")
        .agg(*aliased_columns(**revenue_aggs))
        .join(arm_sizes, "experiment")
    )
    partials = {
        label: f"if(has_paid, paid_{label}, {constant_partial_moments('0D', f'size_{label} - paid_{label}.n')})"
        for label in ARMS
    }
    by_payer_status = products.selectExpr(
        "*", "explode(array(true, false)) AS has_paid"
    )
    summary = pool_moments(
        by_payer_status, ["experiment", "product", "buyers_a", "buyers_b"], partials
    )
    arm_cols = (f"{name}_{label}" for name in ("n", "buyers", "mean") for label in ARMS)
    result_cols = aliased_columns(delta=DELTA, std_error=STD_ERROR)
    return summary.select("experiment", "product", *arm_cols, *result_cols)
