"""The Hodges-Lehmann shift: the median pairwise difference between treatment and control users.

Pairs are never materialized. The number of differences up to a threshold can be counted from the
two sorted arms, so each order statistic is found by searching over thresholds. A histogram of
bounded size gives the initial bracket, which has usually already converged. Otherwise, each
treatment block is joined to the few control blocks that can yield differences in the bracket, and
their pair counts narrow it. Differences are exact to 1e-6.
"""

from collections.abc import Iterator
from functools import cache, partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from armwise.functions.differences import (
    ArmValueCounts,
    kth_difference,
    count_pairs_up_to,
)
from armwise.functions.moments import SMALLER_ARM
from armwise.functions.sql import expr_columns, aliased_columns
from armwise.operators.metrics import GROUP_KEYS
from armwise.operators.values import RankedValues
from armwise.scratch import materialize_lookup_table, materialize
from armwise.settings import Settings

# A histogram bin spans at most 1 / SUMMARY_CELLS of the distinct values and of the users.
SUMMARY_CELLS = 50_000
BLOCK_VALUES = 32_768
# Each pass over the blocks splits a bracket into this many subintervals.
_NUM_SUBINTERVALS = 128
_TARGETS = ("ci_lo", "lower_middle", "upper_middle", "ci_hi")
_TARGET_KEYS = [*GROUP_KEYS, "target"]
_SEARCH_COLUMNS = [*_TARGET_KEYS, "k", "low", "high"]
# A bracket has converged when its bounds are the same integer, or equal within double precision.
_NOT_CONVERGED = "high - low > abs(high) * pow(2, -48)"
_BRACKET_SCHEMA = (
    "experiment string, metric string, n_pairs bigint, target string, low double, high double, "
    "k bigint, meetings array<struct<first: bigint, stop: bigint>>"
)


def compute_hodges_lehmann_shift(values: RankedValues, settings: Settings) -> DataFrame:
    """Compute the median pairwise difference and the confidence interval matching the rank test."""
    block_cols = expr_columns(
        value="rint(value * 1e6)", block=f"rank DIV {BLOCK_VALUES}"
    )
    rows = values.rows.where(f"{SMALLER_ARM} > 0").withColumns(block_cols)
    # Round to six decimals, as in statistical tables, so the interval ranks can be checked by hand.
    z = round(NormalDist().inv_cdf(1 - settings.alpha / 2), 6)

    def compute_brackets(bins: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(_initial_brackets(bins.sort_by("low"), z)))

    brackets = materialize(
        _bin_values(rows)
        .groupBy(GROUP_KEYS)
        .applyInArrow(compute_brackets, _BRACKET_SCHEMA)
    )
    get_block_pairs = cache(
        partial(_join_block_pairs, brackets.where(_NOT_CONVERGED), rows)
    )
    while not brackets.where(_NOT_CONVERGED).isEmpty():
        brackets = materialize(_narrow_brackets(brackets, get_block_pairs()))
    return (
        brackets.groupBy(*GROUP_KEYS, "n_pairs")
        .agg(
            *aliased_columns(
                **{
                    target: f"min(if(target = '{target}', high, NULL))"
                    for target in _TARGETS
                }
            )
        )
        .selectExpr(
            *GROUP_KEYS,
            "n_pairs",
            "(lower_middle + upper_middle) / 2e6 AS shift",
            "ci_lo / 1e6 AS ci_lo",
            "ci_hi / 1e6 AS ci_hi",
        )
    )


def _bin_values(rows: DataFrame) -> DataFrame:
    """Bin consecutive values and count users per bin. High-frequency values get their own bin."""
    cumulative_fractions = [
        "rank / n_values",
        "(below_a + below_b) / (n_a + n_b)",
        "(below_a + below_b + count_a + count_b) / (n_a + n_b)",
    ]
    bin_expr = " + ".join(
        f"floor({SUMMARY_CELLS} * {fraction})" for fraction in cumulative_fractions
    )
    bin_aggs = aliased_columns(
        low="min(value)", high="max(value)", a="sum(count_a)", b="sum(count_b)"
    )
    return rows.groupBy(*GROUP_KEYS, "block", *aliased_columns(cell=bin_expr)).agg(
        *bin_aggs
    )


def _initial_brackets(bins: pa.Table, z: float) -> Iterator[dict]:
    """Bracket each target order statistic by placing the arms' values at opposite bin edges.

    ``meetings`` holds the range of candidate control blocks for each treatment block. Pairs outside
    these ranges fall outside the bracket, and ``k`` is the target's rank among the remaining pairs.
    """
    lows, highs, counts_a, counts_b = (
        bins[name].to_numpy() for name in ("low", "high", "a", "b")
    )
    _, block_starts = np.unique(bins["block"].to_numpy(), return_index=True)
    block_lows = lows[block_starts]
    block_highs = np.maximum.reduceat(highs, block_starts)
    control_tail_counts = ArmValueCounts(
        block_lows, np.add.reduceat(counts_a, block_starts)
    ).users_from()

    n_pairs = int(counts_a.sum()) * int(counts_b.sum())
    n_users = int(counts_a.sum() + counts_b.sum())
    ci_rank = max(1, int(n_pairs / 2 - z * (n_pairs * (n_users + 1) / 12) ** 0.5))
    for target, k in zip(
        _TARGETS, (ci_rank, (n_pairs + 1) // 2, n_pairs // 2 + 1, n_pairs + 1 - ci_rank)
    ):
        low = kth_difference(
            k, ArmValueCounts(highs, counts_a), ArmValueCounts(lows, counts_b)
        )
        high = kth_difference(
            k, ArmValueCounts(lows, counts_a), ArmValueCounts(highs, counts_b)
        )
        range_starts = np.searchsorted(block_highs, block_lows - high)
        range_stops = np.searchsorted(block_lows, block_highs - low, side="right")
        yield {name: bins[name][0].as_py() for name in GROUP_KEYS} | {
            "n_pairs": n_pairs,
            "target": target,
            "low": low,
            "high": high,
            "k": k
            - int(
                np.add.reduceat(counts_b, block_starts)
                @ control_tail_counts[range_stops]
            ),
            "meetings": [
                {"first": start, "stop": stop}
                for start, stop in zip(range_starts, range_stops)
            ],
        }


def _join_block_pairs(brackets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return one row per target and candidate block pair, with the entries in ``a`` and ``b``."""

    def build_arm_blocks(suffix: str) -> DataFrame:
        entries = aliased_columns(
            **{suffix: f"sort_array(collect_list((value, count_{suffix})))"}
        )
        block_key = aliased_columns(**{f"block_{suffix}": "block"})
        return (
            rows.where(f"count_{suffix} > 0")
            .groupBy(*GROUP_KEYS, *block_key)
            .agg(*entries)
            .hint("merge")
        )

    return materialize(
        brackets.selectExpr(*_TARGET_KEYS, "posexplode(meetings) AS (block_b, met)")
        .where("met.first < met.stop")
        .selectExpr(
            *_TARGET_KEYS,
            "block_b",
            "explode(sequence(met.first, met.stop - 1)) AS block_a",
        )
        .join(build_arm_blocks("a"), [*GROUP_KEYS, "block_a"])
        .join(build_arm_blocks("b"), [*GROUP_KEYS, "block_b"])
    )


def _narrow_brackets(brackets: DataFrame, block_pairs: DataFrame) -> DataFrame:
    """Count pairs at evenly spaced thresholds and keep the subinterval that contains rank ``k``."""

    @arrow_udf("array<bigint>")
    def count_pairs(
        probes: pa.Array, control: pa.Array, treatment: pa.Array
    ) -> pa.Array:
        counts = []
        for thresholds, *blocks in zip(probes.to_pylist(), control, treatment):
            a, b = (
                ArmValueCounts(*(field.to_numpy() for field in block.values.flatten()))
                for block in blocks
            )
            counts.append(
                [count_pairs_up_to(threshold, a, b) for threshold in thresholds]
            )
        return pa.array(counts)

    probes = f"transform(sequence(1, {_NUM_SUBINTERVALS}), n -> low + rint((high - low) * n / {_NUM_SUBINTERVALS}))"
    bound_aggs = aliased_columns(
        start="max(if(pairs < k, probe + 1, low))",
        end="min(if(pairs < k, high, probe))",
    )
    unconverged = brackets.where(_NOT_CONVERGED).selectExpr(
        *_SEARCH_COLUMNS, f"array_distinct({probes}) AS probe"
    )
    narrowed = (
        block_pairs.join(materialize_lookup_table(unconverged), _TARGET_KEYS)
        .withColumn("pairs", count_pairs("probe", "a", "b"))
        .selectExpr(*_SEARCH_COLUMNS, "inline(arrays_zip(probe, pairs))")
        .groupBy(*_SEARCH_COLUMNS, "probe")
        .agg(*aliased_columns(pairs="sum(pairs)"))
        .groupBy(_TARGET_KEYS)
        .agg(*bound_aggs)
    )
    return (
        brackets.join(narrowed, _TARGET_KEYS, "left")
        .withColumns(
            expr_columns(low="coalesce(start, low)", high="coalesce(end, high)")
        )
        .drop("start", "end", "meetings")
    )
