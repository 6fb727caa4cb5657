"""Estimate treatment effects on day-1 retention, adjusted for platform and weekend starts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from armwise.functions.sql import aliased_columns
from armwise.operators.cohorts import segment
from armwise.operators.metrics import RETENTION

TERMS = {
    "intercept": "1",
    "arm": "arm",
    "ios": f"{segment('platform')} = 'ios'",
    "android": f"{segment('platform')} = 'android'",
    "weekend": "weekday(first_day) >= 5",
}


def estimate_adjusted_retention_effect(cohorts: DataFrame) -> DataFrame:
    """Return ridge logistic regression coefficients for each experiment that has both arms.

    All terms are indicators, so Spark aggregates an experiment's users into at most twelve cells.
    Fitting on those cells is exactly equivalent to fitting on user-level rows.
    """
    terms = aliased_columns(**{name: f"double({term})" for name, term in TERMS.items()})
    outcomes = aliased_columns(
        users="count(*)", retained=f"sum(metrics.{RETENTION.name})"
    )
    cells = cohorts.groupBy("experiment", *terms).agg(*outcomes)
    return cells.groupBy("experiment").applyInArrow(
        _fit_ridge_logistic,
        "experiment string, term string, coefficient double, std_error double",
    )


def _fit_ridge_logistic(cells: pa.Table) -> pa.Table:
    """Maximize the log-likelihood minus ``0.5 * ||coefficients||^2`` using damped Newton steps."""
    cells = cells.sort_by([(name, "ascending") for name in TERMS])
    design = np.column_stack([cells[name].to_numpy() for name in TERMS])
    n_users = cells["users"].to_numpy()
    n_retained = cells["retained"].to_numpy()
    coefficients = np.zeros(len(TERMS))
    for _ in range(200):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (n_retained - n_users * probs) - coefficients
        neg_hessian = (design.T * (n_users * probs * (1 - probs))) @ design + np.eye(
            len(TERMS)
        )
        step = np.linalg.solve(neg_hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-12:
            break
    estimates = pa.table(
        {
            "experiment": pa.repeat(cells["experiment"][0], len(TERMS)),
            "term": list(TERMS),
            "coefficient": coefficients,
            "std_error": np.sqrt(np.diag(np.linalg.inv(neg_hessian))),
        }
    )
    return estimates if len(cells["arm"].unique()) == 2 else estimates.slice(0, 0)
