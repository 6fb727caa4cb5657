"""Reports that fit a model."""

from pyspark.sql import DataFrame, SparkSession

from armwise.concurrency import run_concurrently
from armwise.models import propensity, retention, uplift
from armwise.operators import cohorts
from armwise.operators.metrics import MESSAGES, RETENTION
from armwise.queries.context import corrected, open_store
from armwise.scratch import materialize


def adjusted_retention_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day-1 retention effect, adjusted for platform and weekend enrolment."""
    users = cohorts.summarize_users(
        corrected(spark, data_dir).enrolled_days, [RETENTION]
    )
    return retention.estimate_adjusted_retention_effect(cohorts.build_cohorts(users))


def payer_propensity(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Predict each user's first-week payment probability, an early signal when payers are rare.

    Publishes the ``scores`` and holdout ``quality`` tables and saves the ``model``.
    """
    examples = propensity.build_first_day_examples(corrected(spark, data_dir).days)
    model = propensity.PropensityModel.fit(examples)
    scored = model.score(examples.dropna(subset="label")).select(
        "user_id", "label", "score"
    )
    with open_store(spark, output).commit() as commit:

        def publish_scores() -> None:
            commit.replace(
                "quality", propensity.evaluate_holdout(commit.replace("scores", scored))
            )

        run_concurrently(
            spark, publish_scores, lambda: model.save(spark, commit.attach("model"))
        )
    return commit.read("scores")


def message_uplift(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and publish ``uplift_model``, then predict each user's message uplift from treatment."""
    members = materialize(corrected(spark, data_dir, metrics=[MESSAGES]).cohorts)
    members = members.selectExpr("*", "metrics.messages")
    with open_store(spark, output).commit() as commit:
        model = commit.replace("uplift_model", uplift.fit_uplift(members, "messages"))
    scored = uplift.score_uplift(members, model)
    return scored.select("experiment", "user_id", "arm", "messages", "uplift")
