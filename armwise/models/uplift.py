"""Estimate uplift by user segment to target feature rollouts.

Arms are randomized, so the difference in means within a segment estimates its treatment effect.
A user's predicted uplift is the experiment's overall effect plus each of their segments'
deviations from it. Deviations within two standard errors are treated as noise, and larger ones
are shrunk (Breiman's non-negative garrote). The model is a lookup table, and one aggregation fits
all experiments and folds.
"""

from pyspark.sql import DataFrame

from armwise.functions.moments import (
    DELTA,
    DELTA_VARIANCE,
    SMALLER_ARM,
    split_by_arm,
    partial_moments,
)
from armwise.functions.sql import (
    map_from_exprs,
    expr_columns,
    aliased_columns,
    quoted,
    total,
)
from armwise.models.folds import assign_user_fold
from armwise.operators.cohorts import segment
from armwise.operators.pooling import pool_moments
from armwise.scratch import materialize_lookup_table, materialize

FOLDS = 5
MIN_ARM_USERS = 100
# A small segment's variance estimate is unreliable, so its deviation gets extra shrinkage: 50% when
# its smaller arm has this many users, and almost none at a few times that size.
SHRINKAGE_PRIOR_USERS = 12

_DIMENSIONS = {
    "overall": "'everyone'",
    "platform": segment("platform"),
    "country": segment("country"),
    "first_weekday": "dayname(first_day)",
}
_MODEL_KEY = ["experiment", "fold", "dimension", "segment"]


def fit_uplift(cohorts: DataFrame, outcome: str) -> DataFrame:
    """Estimate the ``effect`` per experiment, held-out ``fold``, ``dimension`` and ``segment``.

    Only experiments with at least ``MIN_ARM_USERS`` in each arm get a model.
    """

    def overall_value(expr: str) -> str:
        return f"max(if(dimension = 'overall', {expr}, NULL)) OVER (PARTITION BY experiment, fold)"

    segment_moments = materialize(
        cohorts.selectExpr(
            "*", f"explode({map_from_exprs(_DIMENSIONS)}) AS (dimension, segment)"
        )
        .groupBy(
            "experiment",
            "arm",
            "dimension",
            "segment",
            *aliased_columns(own_fold=assign_user_fold(FOLDS)),
        )
        .agg(*aliased_columns(part=partial_moments(outcome)))
    ).selectExpr("*", f"explode(sequence(0, {FOLDS - 1})) AS fold")
    training_moments = split_by_arm("if(own_fold <> fold, part, NULL)")
    smaller_arm_all_folds = (
        f"least({total('part.n', 'arm = 0')}, {total('part.n', 'arm = 1')})"
    )
    comparison_cols = expr_columns(
        departure=f"{DELTA} - {overall_value(DELTA)}", size=overall_value("arm_users")
    )
    shrinkage_factor = f"1 / (1 + pow({SHRINKAGE_PRIOR_USERS} / {SMALLER_ARM}, 2))"
    effect = f"""CASE
        WHEN dimension = 'overall' THEN {DELTA}
        WHEN pow(departure, 2) > 4 * {DELTA_VARIANCE}
        THEN (departure - 4 * {DELTA_VARIANCE} / departure) * {shrinkage_factor}
    END"""
    return (
        pool_moments(
            segment_moments,
            _MODEL_KEY,
            training_moments,
            arm_users=smaller_arm_all_folds,
        )
        .withColumns(comparison_cols)
        .where(f"size >= {MIN_ARM_USERS}")
        .select(*_MODEL_KEY, *aliased_columns(effect=effect))
        .where("effect IS NOT NULL")
    )


def score_uplift(users: DataFrame, model: DataFrame) -> DataFrame:
    """Add the predicted ``uplift``, keeping only users in experiments that have a model.

    Requires the columns ``experiment``, ``user_id``, ``first_day`` and a ``profile`` struct with
    ``country`` and ``platform``. Segments missing from the model contribute zero.
    """
    model = materialize_lookup_table(model)
    scored = users.withColumns(expr_columns(fold=assign_user_fold(FOLDS), uplift="0D"))
    for dimension, segment_expr in _DIMENSIONS.items():
        scored = (
            scored.withColumns(
                expr_columns(dimension=quoted(dimension), segment=segment_expr)
            )
            .join(model, _MODEL_KEY, "inner" if dimension == "overall" else "left")
            .withColumns(expr_columns(uplift="uplift + coalesce(effect, 0)"))
            .drop("effect")
        )
    return scored.select(*users.columns, "uplift")
