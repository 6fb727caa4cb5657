"""Exact bootstrap and permutation resampling for arms that are too large for one machine.

The sorted distinct values are split into blocks of bounded size, and the replicates into batches.
Each (block, batch) pair is sampled independently and produces arrays of partial sums, which Spark
merges by tree aggregation. Individual draws are never shuffled, and each task processes only a few
blocks. Blocks and seeds depend only on the data, so replicates are independent of partitioning.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from armwise.functions import kernels
from armwise.functions.arrays import elementwise_sum
from armwise.functions.draws import PopulationSlice
from armwise.functions.kernels import Block
from armwise.functions.sql import aliased_columns
from armwise.operators.metrics import GROUP_KEYS
from armwise.operators.values import RankedValues, to_micros

BLOCK_VALUES = 4_096
REPLICATES_PER_BATCH = 2_500
# Number of blocks merged at a time in the tree aggregation.
FAN_IN = 32
_BLOCKS_PER_TASK = 4
_GROUP_SIZE_COLUMNS = [*GROUP_KEYS, "n_a", "n_b"]
_BLOCK_KEY_SCHEMA = (
    "experiment string, metric string, n_a bigint, n_b bigint, block bigint, first int"
)

Kernel = Callable[[Block], list[np.ndarray]]


@dataclass(frozen=True, eq=False)
class Statistic:
    """A statistic computed for every replicate.

    Attributes:
        kernel: Computes one block's partial sums from values in micros (millionths).
        parts: Column names for the partial sums aggregated over all blocks.
        columns: Output columns, as SQL expressions over those arrays, ``n_a`` and ``n_b``.
    """

    kernel: Kernel
    parts: Sequence[str]
    columns: Mapping[str, str]

    def includes(self, other: "Statistic") -> bool:
        """Return whether this computes a strict superset of ``other`` from the same draws."""
        return set(self.parts) > set(other.parts)


def _mean_difference_expr(prefix: str) -> str:
    return (
        f"zip_with({prefix}_a, {prefix}_b, (a, b) -> b / (n_b * 1e6) - a / (n_a * 1e6))"
    )


BOOTSTRAP_MEANS = Statistic(
    kernels.arm_sums,
    ["drawn_a", "drawn_b"],
    {
        "resampled_a": "transform(drawn_a, x -> x / (n_a * 1e6))",
        "resampled_b": "transform(drawn_b, x -> x / (n_b * 1e6))",
        "mean_diff": _mean_difference_expr("drawn"),
    },
)
BOOTSTRAP_A12 = Statistic(
    kernels.arm_sums_and_wins,
    [*BOOTSTRAP_MEANS.parts, "wins"],
    {**BOOTSTRAP_MEANS.columns, "a12": "transform(wins, x -> x / (double(n_a) * n_b))"},
)
PERMUTATIONS = Statistic(
    kernels.shuffled_sums,
    ["dealt_a", "dealt_b", "listed"],
    {"perm_null": _mean_difference_expr("dealt"), "exhaustive": "listed[0] > 0"},
)


def resample(
    values: RankedValues,
    statistics: Sequence[Statistic],
    seed: int,
    last: int | str,
    first: int = 1,
    paired: bool = False,
) -> DataFrame:
    """Compute replicates as array columns, with one row per experiment and metric.

    Replicates are numbered from ``first`` to ``last``, which may name a column that is constant
    per experiment and metric. Permutations stop early once all have been enumerated. With
    ``paired``, an experiment's metrics rank the same users identically and share their draws.
    """
    statistics = [
        statistic
        for statistic in statistics
        if not any(other.includes(statistic) for other in statistics)
    ]
    parts = [part for statistic in statistics for part in statistic.parts]
    schema = ", ".join(
        [_BLOCK_KEY_SCHEMA, *(f"{part} array<double>" for part in parts)]
    )
    sample_blocks = partial(
        _run_kernels,
        [statistic.kernel for statistic in statistics],
        parts,
        seed,
        paired,
    )

    # The rows are few and small but expensive to process, so set the partition count explicitly.
    # Adaptive query execution would size partitions by bytes.
    max_blocks = values.size // BLOCK_VALUES + 1
    parallelism = values.rows.sparkSession.sparkContext.defaultParallelism
    partial_sums = (
        _build_blocks(values.rows, last)
        .selectExpr(
            "*", f"explode(sequence({first}, last, {REPLICATES_PER_BATCH})) AS first"
        )
        .repartition(max(parallelism, max_blocks // _BLOCKS_PER_TASK))
        .mapInArrow(sample_blocks, schema)
    )
    columns = {
        name: expr
        for statistic in statistics
        for name, expr in statistic.columns.items()
    }
    return _merge_block_results(partial_sums, parts, max_blocks).select(
        *GROUP_KEYS, *aliased_columns(**columns)
    )


def explode_replicates(replicates: DataFrame) -> DataFrame:
    """Explode the arrays from ``resample`` into one row per ``replicate``, numbered from 1."""
    array_cols = [
        name for name, dtype in replicates.dtypes if dtype.startswith("array")
    ]
    keys = [name for name in replicates.columns if name not in array_cols]
    exploded = replicates.selectExpr(
        *keys, f"posexplode(arrays_zip({', '.join(array_cols)}))"
    )
    return exploded.selectExpr(*keys, "pos + 1 AS replicate", "col.*")


def _build_blocks(values: DataFrame, last: int | str) -> DataFrame:
    entry = f"(rank, {to_micros('value')} AS value, count_a, count_b)"
    block_aggs = aliased_columns(
        entries=f"sort_array(collect_list({entry}))",
        magnitude=to_micros("min(magnitude)"),
        last=f"int(min({last}))",
        **{name: f"min({name})" for name in ("below_a", "below_b", "n_a", "n_b")},
    )
    return (
        values.groupBy(*GROUP_KEYS, *aliased_columns(block=f"rank DIV {BLOCK_VALUES}"))
        .agg(*block_aggs)
        .selectExpr(
            "* EXCEPT (entries)", "entries.value", "entries.count_a", "entries.count_b"
        )
    )


def _merge_block_results(
    partial_sums: DataFrame, parts: Sequence[str], max_blocks: int
) -> DataFrame:
    """Aggregate each batch's partial sums across blocks, then concatenate the batches in order."""
    sum_aggs = aliased_columns(**{part: elementwise_sum(part) for part in parts})
    while max_blocks > FAN_IN:
        partial_sums = partial_sums.groupBy(
            *_GROUP_SIZE_COLUMNS, "first", *aliased_columns(block=f"block DIV {FAN_IN}")
        ).agg(*sum_aggs)
        max_blocks = -(-max_blocks // FAN_IN)
    return (
        partial_sums.repartition(*GROUP_KEYS)
        .groupBy(*_GROUP_SIZE_COLUMNS, "first")
        .agg(*sum_aggs)
        .groupBy(_GROUP_SIZE_COLUMNS)
        .agg(
            *aliased_columns(
                runs=f"sort_array(collect_list((first, {', '.join(parts)})))"
            )
        )
        .select(
            *_GROUP_SIZE_COLUMNS,
            *aliased_columns(**{part: f"flatten(runs.{part})" for part in parts}),
        )
    )


def _run_kernels(
    all_kernels: list[Kernel],
    parts: list[str],
    seed: int,
    paired: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            block = _row_to_block(row, seed, paired)
            key_cols = {
                name: pa.repeat(row[name], 1)
                for name in (*_GROUP_SIZE_COLUMNS, "block", "first")
            }
            partial_sums = (
                pa.array([part]) for kernel in all_kernels for part in kernel(block)
            )
            yield pa.record_batch(
                key_cols | dict(zip(parts, partial_sums, strict=True))
            )


def _row_to_block(row: pa.StructScalar, seed: int, paired: bool) -> Block:
    group_key = row["experiment"].as_py(), None if paired else row["metric"].as_py()
    first = row["first"].as_py()
    last = row["last"].as_py()
    replicates = range(first, min(first + REPLICATES_PER_BATCH, last + 1))
    a, b = (
        PopulationSlice(
            counts=row[f"count_{arm}"].values.to_numpy(),
            start=row[f"below_{arm}"].as_py(),
            population=row[f"n_{arm}"].as_py(),
            replicates=len(replicates),
            stream=(seed, *group_key, first, arm),
        )
        for arm in "ab"
    )
    return Block(
        row["value"].values.to_numpy(), a, b, row["magnitude"].as_py(), replicates, last
    )
