"""Paired bootstrap of revenue and messages, resampling each user's two values together."""

from pyspark.sql import DataFrame

from armwise.functions.arrays import count_where
from armwise.functions.moments import ARMS, SMALLER_ARM
from armwise.functions.sql import map_from_exprs, aliased_columns
from armwise.operators.metrics import ARPU, GROUP_KEYS, MESSAGES
from armwise.operators.ordering import add_running_totals
from armwise.operators.resampling import BOOTSTRAP_MEANS, resample
from armwise.operators.significance import ROUNDING_TOLERANCE
from armwise.operators.values import RankedValues
from armwise.scratch import materialize

_METRICS = (ARPU.name, MESSAGES.name)
# Outcome bitmask: 2 for an increase in revenue, plus 1 for an increase in messages.
_OUTCOMES = {"both_up": 3, "revenue_only": 2, "messages_only": 1, "neither": 0}


def compute_revenue_message_tradeoff(
    cohorts: DataFrame, seed: int, resamples: int
) -> DataFrame:
    """Compute each experiment's revenue and message effects and break-even price per message.

    The ``share`` columns give the fraction of bootstrap resamples with each combination of increases.
    """
    values = _rank_paired_values(cohorts)
    # Use exact decimal sums so that equal means give a delta of exactly 0.
    sum_a, sum_b = (
        f"sum(cast(value AS decimal(26, 6)) * cast(count_{arm} AS decimal(11)))"
        for arm in ARMS
    )
    delta = f"double({sum_b} * n_a - {sum_a} * n_b) / n_a / n_b"
    observed = values.rows.groupBy(*GROUP_KEYS, "n_a", "n_b", "magnitude").agg(
        *aliased_columns(delta=delta)
    )
    replicates = resample(values, [BOOTSTRAP_MEANS], seed, resamples, paired=True).join(
        observed, GROUP_KEYS
    )

    def pivot_metric(metric: str, expr: str) -> str:
        return f"any_value({expr}) FILTER (WHERE metric = '{metric}')"

    revenue_up, messages_up = (
        pivot_metric(
            metric, f"transform(mean_diff, x -> int(x > {ROUNDING_TOLERANCE}))"
        )
        for metric in _METRICS
    )
    aggregations = aliased_columns(
        delta_revenue=pivot_metric(ARPU.name, "delta"),
        delta_messages=pivot_metric(MESSAGES.name, "delta"),
        codes=f"zip_with({revenue_up}, {messages_up}, (first, second) -> 2 * first + second)",
    )
    shares = {
        f"share_{name}": f"{count_where('codes', f'x = {code}')} / size(codes)"
        for name, code in _OUTCOMES.items()
    }
    result_columns = aliased_columns(
        break_even_usd="try_divide(delta_revenue, delta_messages)", **shares
    )
    return (
        replicates.groupBy("experiment")
        .agg(*aggregations)
        .select("*", *result_columns)
        .drop("codes")
    )


def _rank_paired_values(cohorts: DataFrame) -> RankedValues:
    """Rank (revenue, messages) pairs so both metrics cover the same users in the same order."""
    pairs = materialize(
        cohorts.groupBy(
            "experiment",
            *aliased_columns(**{name: f"metrics.{name}" for name in _METRICS}),
        ).agg(
            *aliased_columns(count_a="count_if(arm = 0)", count_b="count_if(arm = 1)")
        )
    )
    n_pairs = pairs.count()
    running_totals = {"below_a": "count_a", "below_b": "count_b", "rank": "1"}
    group_aggs = {"n_a": "sum(count_a)", "n_b": "sum(count_b)"}
    group_aggs |= {f"most_{name}": f"max(abs({name}))" for name in _METRICS}
    ranked = add_running_totals(
        pairs, n_pairs, ["experiment"], _METRICS, running_totals, group_aggs
    )
    metric_map = map_from_exprs(
        {name: f"({name} AS value, most_{name} AS magnitude)" for name in _METRICS}
    )
    exploded = ranked.where(f"{SMALLER_ARM} >= 2").selectExpr(
        "*", f"explode({metric_map}) AS (metric, own)"
    )
    return RankedValues(exploded.select("*", "own.*"), len(_METRICS) * n_pairs)
