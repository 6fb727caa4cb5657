"""Test bootstraps of SQL aggregates and paired metrics against fully enumerated distributions."""

import numpy as np
import pytest
from armwise.operators import ordering, resampling
from armwise.operators.tradeoff import compute_revenue_message_tradeoff
from tests.support import records

STATISTICS = {"sd": "stddev_pop(value)", "median": "median(value)", "size": "count(*)"}
NUMPY_STATISTICS = {"sd": np.std, "median": np.median, "size": len}


def test_paired_bootstrap_preserves_metric_correlation(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_VALUES", 16)
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 50)
    users = spark.range(400).selectExpr(
        "if(id < 200, 'alike', 'opposed') AS experiment",
        "int(id % 2) AS arm",
        "map('arpu', id DIV 2 / 10, 'messages', if(id < 200, 1D, -1D) * (id DIV 2)) AS metrics",
    )
    actual = compute_revenue_message_tradeoff(users, seed=8, resamples=4_000).orderBy(
        "experiment"
    )
    correlated, anticorrelated = (list(row.values())[1:] for row in records(actual))
    half = pytest.approx(0.5, abs=0.03)
    assert correlated == [0, 0, None, half, 0, 0, half]
    assert anticorrelated[:6] == [0, 0, None, 0, half, half]
