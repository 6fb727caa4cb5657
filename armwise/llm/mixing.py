"""Mix sources by target weight into shards that are each representative of the full mixture.

Each source is shuffled, repeated until it reaches its target size, and split into blocks. A binary
tree distributes the exact per-source block quotas across shards: each node splits its blocks
between its children with one multivariate hypergeometric draw. This matches the distribution of a
global block shuffle, but lets each shard compute its quota independently from the seed.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from armwise.functions.sql import expr_columns, aliased_columns
from armwise.llm.ragged import expand_ranges
from armwise.llm.skew import attach, hash_range_bucket, with_exclusive_prefix_sum
from armwise.llm.words import WORD
from armwise.scratch import materialize_lookup_table

Source = str | None

WORD_COUNT = f"regexp_count(text, {WORD})"

# NumPy's sampler requires fewer than a billion items, so larger mixtures use larger blocks.
_MAX_BLOCKS = 500_000_000


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling and sharding settings for a data mixture.

    Attributes:
        weights: Relative weight of each source. Sources without a weight are excluded.
        total: Target size of the mixture. Defaults to the total size of all documents.
        max_repeats: Maximum number of times a document may be sampled.
        size: SQL expression for document size, which sets the unit of all sizes. Null counts as 0.
        shard_size: Approximate size of an output shard.
        block_size: Size of the blocks in which sources are assigned to shards.
        seed: Random seed for document sampling and ordering.
    """

    weights: Mapping[Source, float]
    total: int | None = None
    max_repeats: int = 3
    size: str = WORD_COUNT
    shard_size: int = 2_000_000
    block_size: int = 4096
    seed: int = 0


def allocate_source_targets(
    sizes: Mapping[Source, int], config: MixtureConfig
) -> dict[Source, float]:
    """Allocate the total by weight, redistributing any source's shortfall to the rest by weight."""
    weights = {source: Fraction(config.weights.get(source, 0)) for source in sizes}
    if min(weights.values(), default=0) < 0:
        raise ValueError("weights must not be negative")
    remaining_size = Fraction(
        sum(sizes.values()) if config.total is None else config.total
    )
    remaining_weight = sum(weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        filter(weights.get, sizes), key=lambda src: sizes[src] / weights[src]
    ):
        target = min(
            remaining_size * weights[source] / remaining_weight,
            config.max_repeats * sizes[source],
        )
        targets[source] = float(target)
        remaining_size = remaining_size - target
        remaining_weight = remaining_weight - weights[source]
    return targets


def build_source_table(
    spark: SparkSession, sizes: Mapping[Source, int], config: MixtureConfig
) -> DataFrame:
    """Build a lookup table of each source's ``number``, ``source_size`` and ``target``.

    The ``origin`` column is a null-safe join key.
    """
    columns = {
        "source": pa.array(sizes, pa.string()),
        "number": np.arange(len(sizes)),
        "source_size": pa.array(sizes.values(), pa.int64()),
        "target": pa.array(
            allocate_source_targets(sizes, config).values(), pa.float64()
        ),
    }
    source_table = spark.createDataFrame(pa.table(columns))
    return source_table.withColumns(expr_columns(origin="struct(source)")).drop(
        "source"
    )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, with_places: bool = False
) -> DataFrame:
    """Return the sampled rows with all input columns. Each partition holds whole shards, in order.

    Documents are never split, so each source is within half a document of its target, and repeat
    counts within a source differ by at most one. A null source is treated like any other, and a
    source of size 0 contributes no rows. Every row counts as a document regardless of id or length,
    and null or empty text has size 0. Empty input gives empty output. The result is independent of
    input order and partitioning. One row per source is collected to the driver.

    ``with_places`` sets the columns ``copy`` (0 for the first occurrence), ``shard`` and
    ``position`` (within the shard).
    """
    spark = docs.sparkSession
    keyed = docs.selectExpr(
        "struct(source) AS origin",
        f"bigint(coalesce({config.size}, 0)) AS size",
        f"xxhash64({config.seed}, doc_id) AS lot",
        "struct(*) AS row",
    )
    totals = (
        keyed.groupBy("origin.source")
        .agg(*aliased_columns(size="sum(size)", n="count(*)"))
        .collect()
    )
    sizes = {
        row.source: row.size for row in sorted(totals, key=lambda row: repr(row.source))
    }
    targets = allocate_source_targets(sizes, config)
    source_table = build_source_table(spark, sizes, config)
    bucket_expr = hash_range_bucket("lot", sum(row.n for row in totals))
    bucketed = attach(keyed, source_table, "origin").withColumns(
        expr_columns(stripe=bucket_expr)
    )
    with_offsets = with_exclusive_prefix_sum(
        bucketed, "before", "size", ["number"], "stripe", "lot, size"
    )

    total = sum(targets.values())
    block_size = max(config.block_size, math.ceil(total / _MAX_BLOCKS))
    sampled = (
        with_offsets.withColumns(
            expr_columns(copy=f"explode(sequence(0, {config.max_repeats - 1}))")
        )
        .withColumns(expr_columns(start="copy * source_size + before"))
        .where("start + size / 2 < target")
        .withColumns(expr_columns(block=f"start DIV {block_size}"))
    )
    quotas = np.array(
        [math.ceil(target / block_size) for target in targets.values()], np.int64
    )
    blocks = assign_blocks_to_shards(
        spark, quotas, math.ceil(total / config.shard_size), config.seed
    )
    rank_in_shard = "row_number() OVER (PARTITION BY shard ORDER BY xxhash64(lot, copy), number, start)"
    sharded = sampled.join(materialize_lookup_table(blocks), ["number", "block"])
    ranked = sharded.withColumns(expr_columns(position=f"bigint({rank_in_shard} - 1)"))

    row = col("row")
    if with_places:
        for name in ["copy", "shard", "position"]:
            row = row.withField(name, col(name))
    return (
        ranked.sortWithinPartitions("shard", "position")
        .select(row.alias("row"))
        .select("row.*")
    )


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every ``block``, where source ``number`` has ``quotas[number]`` blocks."""
    strides, shifts = _block_permutations(quotas, seed)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = compute_shard_quota(quotas, n_shards, shard, seed)
                source_ids = np.repeat(np.arange(len(quotas)), counts)
                positions = (
                    expand_ranges(offsets, counts) * strides[source_ids]
                    + shifts[source_ids]
                )
                columns = [
                    source_ids,
                    positions % quotas[source_ids],
                    np.full(len(source_ids), shard),
                ]
                yield pa.record_batch(columns, names=["number", "block", "shard"])

    return spark.range(n_shards).mapInArrow(
        assign_blocks, "number bigint, block bigint, shard bigint"
    )


def compute_shard_quota(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts for all preceding shards combined and for this shard."""
    n_blocks = int(quotas.sum())
    low = 0
    high = n_shards
    offsets = np.zeros_like(quotas)
    counts = quotas
    while high - low > 1:
        middle = (low + high) // 2
        n_left = n_blocks * middle // n_shards - n_blocks * low // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, n_left)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def _block_permutations(quotas: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's stride and shift for an affine block permutation modulo its quota."""
    rng = np.random.default_rng(seed)
    strides = rng.integers(1, quotas + 2)
    shifts = rng.integers(0, quotas + 1)
    while (not_coprime := (np.gcd(strides, quotas) > 1) & (quotas > 0)).any():
        strides += not_coprime
    return strides, shifts
