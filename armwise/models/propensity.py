"""Predict from first-day features whether a user will pay in the following week."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from armwise.concurrency import run_concurrently
from armwise.functions.flags import arm_labels, flatten_arms
from armwise.functions.sql import expr_columns, aliased_columns
from armwise.models.folds import assign_user_fold
from armwise.operators.cohorts import segment
from armwise.operators.stacking import union_by_name
from armwise.operators.values import count_values, rank_values, summarize
from armwise.scratch import materialize

FOLDS = 3
HORIZON_DAYS = 7
_THRESHOLDS = {
    "messages_count": (0, 2, 6, 14, 30),
    "n_payments": (0, 1),
    "price_usd": (0, 5, 20),
}
_CELLS_PER_TASK = 200_000
_MIN_SCORE = 1e-6
_TOLERANCE = 1e-6
# Fits converge in a few dozen iterations, so reaching this limit is treated as an error.
_MAX_ITERATIONS = 2_000


def build_first_day_examples(user_days: DataFrame) -> DataFrame:
    """Build each user's first-day ``traits`` and ``label`` (null until the label window ends)."""
    user_window = "PARTITION BY user_id ORDER BY unix_date(file_date)"
    label_window = (
        f"{user_window} RANGE BETWEEN 1 FOLLOWING AND {HORIZON_DAYS} FOLLOWING"
    )
    window_cols = expr_columns(
        day_no=f"row_number() OVER ({user_window})",
        spent_after=f"sum(price_usd) OVER ({label_window})",
        last_seen="max(file_date) OVER (PARTITION BY user_id)",
    )
    first_days = materialize(
        user_days.withColumns(window_cols)
        .where("day_no = 1")
        .select(
            "user_id",
            "file_date",
            "spent_after",
            "last_seen",
            *aliased_columns(traits=_feature_tokens()),
        )
    )
    label = (
        f"if(file_date + {HORIZON_DAYS} <= last_day, if(spent_after > 0, 1, 0), NULL)"
    )
    with_last_day = first_days.withColumn(
        "last_day", first_days.selectExpr("max(last_seen)").scalar()
    )
    return with_last_day.select("user_id", "traits", *aliased_columns(label=label))


@dataclass(frozen=True)
class PropensityModel:
    """One lasso logistic regression per fold of users, each fitted on the other folds."""

    by_fold: Sequence[PipelineModel]

    @classmethod
    def fit(cls, examples: DataFrame) -> "PropensityModel":
        """Fit on the labelled examples, aggregating identical ones into a single weighted row."""
        labelled = examples.where("label IS NOT NULL")
        cells = labelled.groupBy(
            *aliased_columns(fold=assign_user_fold(FOLDS)), "traits", "label"
        ).count()
        cells = materialize(cells)
        fit_tasks = (
            partial(_fit_lasso, cells.where(f"fold <> {fold}")) for fold in range(FOLDS)
        )
        return cls(run_concurrently(examples.sparkSession, *fit_tasks))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PropensityModel":
        """Load a model written by ``save``."""
        reader = PipelineModel.read().session(spark)
        return cls([reader.load(f"{path}/fold-{fold}") for fold in range(FOLDS)])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, which must not already contain one."""
        fold_models = enumerate(self.by_fold)
        run_concurrently(
            spark,
            *(
                partial(model.save, f"{path}/fold-{fold}")
                for fold, model in fold_models
            ),
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the out-of-fold payment probability as ``score``, including for unlabelled users."""
        scored = examples
        for fold, model in enumerate(self.by_fold):
            probability = vector_to_array("probability")[1].alias(f"chance_{fold}")
            scored = model.transform(scored).select(*scored.columns, probability)
        cases = " ".join(f"WHEN {fold} THEN chance_{fold}" for fold in range(FOLDS))
        out_of_fold_score = f"CASE {assign_user_fold(FOLDS)} {cases} END"
        clipped_score = (
            f"least(greatest({out_of_fold_score}, {_MIN_SCORE}), 1 - {_MIN_SCORE})"
        )
        return scored.select(*examples.columns, *aliased_columns(score=clipped_score))


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics: calibration, log loss and exact ROC AUC."""
    # ROC AUC is the probability that a payer outscores a non-payer, derived from Mann-Whitney U.
    rank_test_input = scored.select(
        *aliased_columns(experiment="''", metric="''", arm="label", value="score")
    )
    rank_stats = summarize(rank_values(count_values(rank_test_input)))
    roc_auc = rank_stats.selectExpr(
        "max(1 - try_divide(u_statistic, double(n_a) * n_b))"
    ).scalar()
    metrics = aliased_columns(
        n_users="count(*)",
        mean_label="avg(label)",
        mean_score="avg(score)",
        log_loss="avg(-ln(if(label = 1, score, 1 - score)))",
        constant_log_loss="-avg(label) * ln(avg(label)) - avg(1 - label) * ln(avg(1 - label))",
    )
    return scored.agg(*metrics).withColumn("roc_auc", roc_auc)


def _fit_lasso(cells: DataFrame) -> PipelineModel:
    """Fit with an L1 penalty of about one standard error to zero out noise features."""
    # One pseudo-observation per class keeps the fit well defined when a class is missing.
    prior = cells.sparkSession.range(0, 2, numPartitions=1).select(
        *aliased_columns(
            label="int(id)", count="1L", traits="cast(array() AS array<string>)"
        )
    )
    cells = union_by_name(cells, prior)
    n_cells, n_users, n_payers = cells.selectExpr(
        "count(*)", "sum(count)", "sum(count * label)"
    ).first()
    hashing_tf = HashingTF(inputCol="traits", outputCol="features", numFeatures=2**12)
    regression = LogisticRegression(
        weightCol="count",
        regParam=math.sqrt(n_payers * (n_users - n_payers) / n_users**3),
        elasticNetParam=1.0,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    model = Pipeline(stages=[hashing_tf, regression]).fit(
        cells.coalesce(n_cells // _CELLS_PER_TASK + 1)
    )
    if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the propensity model did not converge in {_MAX_ITERATIONS} steps"
        )
    return model


def _feature_tokens() -> str:
    """Return SQL for a user-day's feature tokens. Amounts emit one token per threshold exceeded."""
    tokens = [
        f"'{feature}=' || {segment(feature)}" for feature in ("platform", "country")
    ]
    for column, thresholds in _THRESHOLDS.items():
        tokens += [
            f"if({column} > {threshold}, '{column}>{threshold}', NULL)"
            for threshold in thresholds
        ]
    arm_tokens = arm_labels(f"array_distinct({flatten_arms('assignments')})")
    return f"concat(array_compact(array({', '.join(tokens)})), {arm_tokens})"
