"""Compare the arms of every experiment and metric, with one report per statistic or test."""

from pyspark.sql import DataFrame, SparkSession

from armwise.functions.moments import SMALLER_ARM
from armwise.operators import activity, calibration, inference, outlook, shift
from armwise.operators.metrics import AMOUNT_METRICS, GROUP_KEYS, Metric
from armwise.operators.significance import (
    BOOTSTRAP,
    DECISION_COLUMNS,
    EVIDENCE_COLUMNS,
    MANN_WHITNEY,
    PERMUTATION,
    T_TEST,
)
from armwise.operators.values import summarize
from armwise.queries.context import create_classic_study, corrected
from armwise.scratch import materialize_parquet

_GROUP_SIZE_COLUMNS = [*GROUP_KEYS, "n_a", "n_b"]
_INTERVAL_COLUMNS = ["ci_lo", "ci_hi"]
_ENGAGEMENT_METRICS = (
    Metric("active_days", "count(*)", min_effect=0.5),
    Metric("peak_messages", "max(messages_count)", min_effect=2),
)


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each arm's sample size, mean and dispersion, with the treatment effect."""
    return inference.arm_summary(create_classic_study(spark, data_dir).arms)


def mann_whitney_u(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Mann-Whitney U, p-value and effect size, which are robust to heavy tails."""
    summary = summarize(
        create_classic_study(spark, data_dir).samples.values.where(f"{SMALLER_ARM} > 0")
    )
    return inference.with_rank_test(summary).select(
        *_GROUP_SIZE_COLUMNS, "u_statistic", "a12", "z", "p_value"
    )


def pooled_t(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the equal-variance t-test on per-user values, with its confidence interval."""
    study = create_classic_study(spark, data_dir)
    summary = inference.compute_arm_moments(study.user_metrics).where(
        f"{SMALLER_ARM} >= 2"
    )
    return inference.with_pooled_t(summary, study.settings).select(
        *_GROUP_SIZE_COLUMNS,
        "estimate",
        "std_error",
        "df",
        "statistic",
        "p_value",
        *_INTERVAL_COLUMNS,
    )


def sample_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample size needed to detect each minimum effect and check both arms meet it."""
    study = create_classic_study(spark, data_dir)
    sample_sizes = inference.with_required_sample_size(
        study.arms, study.metrics, study.settings
    )
    return sample_sizes.select(
        *_GROUP_SIZE_COLUMNS, "min_effect", "required_n", "sufficient"
    )


def days_to_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days left to reach each required sample size at last week's enrolment rate."""
    study = corrected(spark, data_dir)
    study.days = activity.partition_by_user(materialize_parquet(study.days))
    arm_moments = inference.compute_arm_moments(study.user_metrics)
    sample_sizes = inference.with_required_sample_size(
        arm_moments, study.metrics, study.settings
    )
    return outlook.days_to_power(sample_sizes, study.days)


def minimum_detectable_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's minimum detectable effect at its current sample size."""
    study = corrected(spark, data_dir)
    return inference.compute_minimum_detectable_effect(
        inference.compute_arm_moments(study.user_metrics), study.settings
    )


def bootstrap_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a bootstrap test of the difference in means, with the classic uncentred p-value."""
    return create_classic_study(spark, data_dir, tests=[BOOTSTRAP]).results.select(
        _GROUP_SIZE_COLUMNS + EVIDENCE_COLUMNS + DECISION_COLUMNS
    )


def bootstrap_test_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sided bootstrap test centred on the null hypothesis of no effect."""
    results = corrected(spark, data_dir, tests=[BOOTSTRAP]).results
    return results.select(_GROUP_SIZE_COLUMNS + EVIDENCE_COLUMNS + DECISION_COLUMNS)


def permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sided permutation test, using a bootstrap interval for the effect direction."""
    results = create_classic_study(spark, data_dir, tests=[PERMUTATION]).results
    return results.select(
        *_GROUP_SIZE_COLUMNS,
        "estimate",
        "p_value",
        "abs_p_value",
        *_INTERVAL_COLUMNS,
        *DECISION_COLUMNS,
    )


def mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney test with the classic sign: negative means treatment is higher."""
    results = create_classic_study(spark, data_dir, tests=[MANN_WHITNEY]).results
    return results.select(_GROUP_SIZE_COLUMNS + EVIDENCE_COLUMNS + DECISION_COLUMNS)


def mann_whitney_test_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney test with the corrected sign: positive means treatment is higher."""
    results = corrected(spark, data_dir, tests=[MANN_WHITNEY]).results
    return results.select(_GROUP_SIZE_COLUMNS + EVIDENCE_COLUMNS + DECISION_COLUMNS)


def t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classic t-test on bootstrap means, deferring the decision while underpowered."""
    stat_columns = [
        "required_n",
        "n_resamples",
        "estimate",
        "statistic",
        "p_value",
        *_INTERVAL_COLUMNS,
    ]
    return create_classic_study(spark, data_dir, tests=[T_TEST]).results.select(
        _GROUP_SIZE_COLUMNS + stat_columns + DECISION_COLUMNS
    )


def t_test_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on per-user values, deferring the decision while underpowered."""
    stat_columns = [
        "required_n",
        "estimate",
        "statistic",
        "df",
        "p_value",
        *_INTERVAL_COLUMNS,
    ]
    return corrected(spark, data_dir, tests=[T_TEST]).results.select(
        _GROUP_SIZE_COLUMNS + stat_columns + DECISION_COLUMNS
    )


def custom_metric_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on two engagement metrics registered through the custom metric API."""
    results = corrected(
        spark, data_dir, metrics=_ENGAGEMENT_METRICS, tests=["t_test"]
    ).results
    return results.select(
        *_GROUP_SIZE_COLUMNS, "required_n", *EVIDENCE_COLUMNS, *DECISION_COLUMNS
    )


def adjust_p_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust Welch's t-test p-values for multiple comparisons across metrics and experiments."""
    return inference.adjust_p_values(
        T_TEST.evidence(corrected(spark, data_dir).samples)
    )


def hodges_lehmann_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Hodges-Lehmann shift (median pairwise difference) in dollars or messages."""
    study = corrected(spark, data_dir, metrics=AMOUNT_METRICS)
    return shift.compute_hodges_lehmann_shift(study.samples.values, study.settings)


def aa_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test's false positive rate from A/A splits of the control arm."""
    study = corrected(spark, data_dir)
    return calibration.estimate_false_positive_rates(study.user_metrics, study.settings)
