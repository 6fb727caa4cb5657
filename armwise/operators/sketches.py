"""Approximate quantiles and distinct user counts using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from armwise.functions.flags import extract_arms
from armwise.functions.sql import aliased_columns
from armwise.operators.metrics import GROUP_KEYS

# 2**14 hashes per sketch: exact up to that many users, with a 0.8% standard error above it.
_LOG_SKETCH_SIZE = 14
_USER_SKETCH_AGG = f"theta_sketch_agg(user_id, {_LOG_SKETCH_SIZE})"
_SKETCH_UNION_AGG = f"theta_union_agg(users, {_LOG_SKETCH_SIZE})"


def approx_quantiles(
    user_metrics: DataFrame, percents: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles per arm, with a relative rank error of at most ``1 / accuracy``."""
    fractions = ", ".join(f"{percent} / 100" for percent in percents)
    values = f"percentile_approx(value, array({fractions}), {accuracy})"
    quantiles = f"map_from_arrays(array({', '.join(map(str, percents))}), {values})"
    return (
        user_metrics.groupBy(*GROUP_KEYS, "arm")
        .agg(*aliased_columns(n_users="count(*)", quantiles=quantiles))
        .selectExpr("*", "explode(quantiles) AS (pct, value)")
        .select(*GROUP_KEYS, "arm", "pct", "n_users", "value")
    )


def build_daily_reach_sketches(assigned: DataFrame) -> DataFrame:
    """Build a ``users`` theta sketch per experiment, arm and date from all snapshots.

    Unlike HyperLogLog, the estimate depends only on the set of users, not on input order.
    """
    return (
        assigned.where("user_id IS NOT NULL")
        .selectExpr("*", f"inline({extract_arms('assignment')})")
        .groupBy("file_date", "experiment", "arm")
        .agg(*aliased_columns(n_snapshots="count(*)", users=_USER_SKETCH_AGG))
    )


def estimate_total_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per arm across all dates covered by the sketches."""
    user_counts = aliased_columns(
        total_users=f"theta_sketch_estimate({_SKETCH_UNION_AGG})"
    )
    return sketches.groupBy("experiment", "arm").agg(*user_counts)


def estimate_cumulative_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct users per arm."""
    cumulative_window = "OVER (PARTITION BY experiment, arm ORDER BY file_date)"
    user_counts = aliased_columns(
        daily_users="theta_sketch_estimate(users)",
        total_users=f"theta_sketch_estimate({_SKETCH_UNION_AGG} {cumulative_window})",
    )
    return sketches.select(
        "experiment", "arm", "file_date", "n_snapshots", *user_counts
    )
