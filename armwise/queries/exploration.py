"""Exploratory reports that break down treatment effects by time, segment and user type."""

from pyspark.sql import DataFrame, SparkSession

from armwise.operators import (
    breakdowns,
    cohorts,
    effects,
    inference,
    outlook,
    payments,
    selection,
    sketches,
    snapshots,
    timeline,
    tradeoff,
    values,
)
from armwise.operators.effects import COMPARISON_COLUMNS
from armwise.operators.metrics import (
    AMOUNT_METRICS,
    ARPU,
    GROUP_KEYS,
    MESSAGES,
    fill_missing_metrics,
)
from armwise.queries.context import corrected, open_store
from armwise.sources.tables import ParquetTables


def cumulative_daily_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative treatment effects as of the end of each day."""
    summaries = timeline.compute_daily_summaries(corrected(spark, data_dir).days)
    return summaries.selectExpr(*GROUP_KEYS, "as_of", *COMPARISON_COLUMNS)


def sequential_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute always-valid p-values for daily monitoring of running experiments."""
    study = corrected(spark, data_dir)
    return timeline.run_sequential_test(
        timeline.compute_daily_summaries(study.days), study.metrics
    )


def planned_window_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate effects for planned experiments only, each within its planned date range."""
    study = corrected(spark, data_dir)
    plans = ParquetTables(spark, data_dir).plans
    members = timeline.build_planned_cohorts(study.days, plans, study.metrics)
    summary = inference.compute_arm_moments(cohorts.user_metrics(members))
    return fill_missing_metrics(plans, study.metrics, summary).selectExpr(
        *GROUP_KEYS, *COMPARISON_COLUMNS
    )


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention per arm among users with at least N days of follow-up."""
    return timeline.compute_retention_curve(corrected(spark, data_dir).enrolled_days)


def segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate effects by country and by platform to check for heterogeneity."""
    return effects.estimate_segment_effects(
        corrected(spark, data_dir).cohorts, ["country", "platform"]
    )


def stratified_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate effects stratified by platform and first day to reduce variance."""
    strata = [cohorts.segment("platform"), "first_day"]
    return effects.estimate_stratified_effect(
        corrected(spark, data_dir).cohorts, strata
    )


def time_to_first_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to first payment per arm, accounting for right-censored users."""
    return outlook.compute_time_to_first_payment(corrected(spark, data_dir).days)


def variant_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each variant with control separately instead of pooling variants as treatment."""
    study = corrected(spark, data_dir)
    study.assigned = snapshots.with_variants(study.inputs.snapshots, study.settings)
    return breakdowns.estimate_variant_effects(study.user_metrics, study.settings)


def effect_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate effects by user tenure in days to distinguish lasting from novelty effects."""
    return breakdowns.estimate_effect_by_tenure(corrected(spark, data_dir).days)


def product_revenue_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue effect per product to detect cannibalization."""
    study = corrected(spark, data_dir)
    study.unique_payments = payments.dedup_payments(
        study.inputs.payments, "product", n_rows=study.n_payments
    )
    return breakdowns.estimate_product_effects(
        study.enrolled_days, study.clean_payments
    )


def revenue_message_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the break-even cost per message and the confidence in each effect's direction."""
    study = corrected(spark, data_dir, metrics=AMOUNT_METRICS)
    settings = study.settings
    return tradeoff.compute_revenue_message_tradeoff(
        study.cohorts, settings.seed, settings.resamples
    )


def payer_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the revenue effect into payer conversion rate and revenue per payer."""
    return effects.estimate_payer_conversion(
        corrected(spark, data_dir, metrics=[ARPU]).user_metrics
    )


def ratio_metric_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue and messages per active day to separate usage intensity from retention."""
    members = corrected(spark, data_dir, metrics=AMOUNT_METRICS).cohorts
    ratios = {"revenue_per_day": ARPU.name, "messages_per_day": MESSAGES.name}
    return effects.estimate_per_day_ratios(members, ratios)


def winsorized_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue and message effects with values winsorized at the 99th percentile."""
    samples = corrected(spark, data_dir, metrics=AMOUNT_METRICS).samples
    return effects.estimate_winsorized_effect(samples.values, percent=99)


def cuped_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate post-exposure effects, using pre-exposure activity to reduce variance (CUPED)."""
    metric_columns = {ARPU.name: "price_usd", MESSAGES.name: "messages_count"}
    return effects.estimate_cuped_effect(
        corrected(spark, data_dir).days, metric_columns
    )


def experiment_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate interaction effects between experiments that share users."""
    return effects.estimate_interactions(corrected(spark, data_dir).users)


def metric_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both arms' empirical CDFs to show where their distributions differ."""
    return values.compute_metric_ecdf(corrected(spark, data_dir).samples.values)


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten spenders per arm to check whether outliers drive a result."""
    revenue = corrected(spark, data_dir, metrics=[ARPU]).user_metrics
    return selection.get_top_spenders(revenue, places=10)


def balanced_arm_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each experiment's larger arm so that both arms are the same size."""
    study = corrected(spark, data_dir)
    members = cohorts.build_cohorts(study.enrolled_users)
    members = members.select("experiment", "user_id", "arm", "first_day")
    return selection.sample_balanced_arms(members, study.settings.seed)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate revenue and message percentiles per arm in a single pass without sorting."""
    user_metrics = corrected(spark, data_dir, metrics=AMOUNT_METRICS).user_metrics
    return sketches.approx_quantiles(user_metrics, percents=[25, 50, 75, 90, 99])


def approx_experiment_reach(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish mergeable ``reach_sketches``; estimate daily and cumulative unique users per arm."""
    daily_sketches = sketches.build_daily_reach_sketches(
        corrected(spark, data_dir).assigned
    )
    with open_store(spark, output).commit() as commit:
        stored_sketches = commit.replace("reach_sketches", daily_sketches)
    return sketches.estimate_cumulative_reach(stored_sketches)
