"""Sorted frequency tables of metric values per experiment, the input to every statistical test.

Most users share a value with many others, especially zero. Pre-aggregating counts before the
shuffle removes that skew and produces far fewer rows than users.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from armwise.functions.moments import ARMS, finalize_moments, deterministic_sum
from armwise.functions.sql import aliased_columns
from armwise.operators.metrics import GROUP_KEYS
from armwise.operators.ordering import add_running_totals
from armwise.scratch import materialize


@dataclass(frozen=True)
class RankedValues:
    """A frequency table with one row per experiment, metric and distinct ``value``.

    Attributes:
        rows: For each arm, ``count`` is the number of users with the value, ``below`` the number
            with a lower value, and ``n`` and ``sum`` are arm totals. ``rank`` is zero-based,
            ``n_values`` is the distinct value count, and ``magnitude`` the maximum absolute value.
        size: The number of rows.
    """

    rows: DataFrame
    size: int

    def where(self, condition: str) -> "RankedValues":
        """Filter by experiment or metric. ``size`` becomes an upper bound."""
        return RankedValues(self.rows.where(condition), self.size)


def count_values(user_metrics: DataFrame) -> DataFrame:
    """Count users per distinct value in each arm, as ``count_a`` and ``count_b``."""
    counts = aliased_columns(count_a="count_if(arm = 0)", count_b="count_if(arm = 1)")
    return user_metrics.groupBy(*GROUP_KEYS, "value").agg(*counts)


def rank_values(value_counts: DataFrame) -> RankedValues:
    """Add ranks, running counts and group totals to the output of ``count_values``."""
    counts = materialize(value_counts)
    n_rows = counts.count()
    running_totals = {"below_a": "count_a", "below_b": "count_b", "rank": "1"}
    group_aggs = {"n_values": "count(*)", "magnitude": "max(abs(value))"}
    for arm in ARMS:
        group_aggs[f"n_{arm}"] = f"sum(count_{arm})"
        group_aggs[f"sum_{arm}"] = f"sum(cast(value * count_{arm} AS decimal(38, 14)))"
    return RankedValues(
        add_running_totals(
            counts, n_rows, GROUP_KEYS, ["value"], running_totals, group_aggs
        ),
        n_rows,
    )


def summarize(values: RankedValues) -> DataFrame:
    """Compute per-arm moments and Mann-Whitney U test inputs for each experiment and metric.

    ``u_statistic`` counts pairs where control is greater, with ties counting as half. ``untied``
    is the tie correction term ``n**3 - sum(t**3)`` for ``n`` users and tie group sizes ``t``. All
    sums are exact or fixed-point, so results are bitwise identical under any partitioning.
    """

    def build_arm_moments(arm: str) -> dict[str, str]:
        mean = f"try_divide(double(sum_{arm}), n_{arm})"
        value = f"if(count_{arm} > 0, value, NULL)"
        term = f"pow(try_divide({value} - {mean}, magnitude), 2) * try_divide(count_{arm}, n_{arm})"
        variance = f"{deterministic_sum(term)} * pow(magnitude, 2)"
        return finalize_moments(
            arm,
            f"max(n_{arm})",
            f"max({mean})",
            variance,
            f"min({value})",
            f"max({value})",
        )

    n_tied, n = "(count_a + count_b)", "(n_a + n_b)"
    aggregations = aliased_columns(
        **build_arm_moments("a"),
        **build_arm_moments("b"),
        u_statistic="double(sum(cast(count_a AS decimal(19)) * (2 * below_b + count_b))) / 2",
        untied=f"double(sum(cast({n_tied} AS decimal(19)) * ({n} - {n_tied}) * ({n} + {n_tied})))",
    )
    return values.rows.groupBy(*GROUP_KEYS, "magnitude").agg(*aggregations)


def to_micros(value: str) -> str:
    """Return SQL that scales counts and money to whole millionths, which sum without rounding error."""
    return (
        f"if(rint({value} * 1e6) / 1e6 = {value}, rint({value} * 1e6), {value} * 1e6)"
    )


def contains_percentile(percent: int | str, below: str, count: str, n: str) -> str:
    """Return a SQL predicate matching the nearest-rank percentile, at ``ceil(percent * n / 100)``."""
    return f"({percent} * ({n}) + 99) DIV 100 BETWEEN {below} + 1 AND {below} + {count}"


def compute_metric_ecdf(values: RankedValues) -> DataFrame:
    """Compute each arm's empirical CDF at every value observed in either arm."""
    ecdf_exprs = (
        f"try_divide(below_{arm} + count_{arm}, n_{arm}) AS cum_share_{arm}"
        for arm in ARMS
    )
    return values.rows.selectExpr(
        *GROUP_KEYS, "value", "count_a AS n_a", "count_b AS n_b", *ecdf_exprs
    )
