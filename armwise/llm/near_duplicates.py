"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

The pipeline never enumerates all pairs in an LSH bucket:

1. Exact duplicates are linked by digest, and only one of them is assigned to buckets.
2. Every document that shares a bucket is compared with one leader, the most central document in
   its buckets. This resolves a large cluster of near duplicates in linear time.
3. Buckets that still contain several clusters are pooled by their largest cluster. An oversized
   pool is split into families that cannot match one another (see ``kinship``).
4. Each pool is partitioned into bounded tiles, which compare all pairs except those within its
   largest cluster and return only a spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from armwise.functions.sql import expr_columns, aliased_columns, total
from armwise.llm.batches import map_text_batches
from armwise.llm.components import connected_components
from armwise.llm.kinship import cluster_candidates
from armwise.llm.minhash import CirculantMinHash, compute_band_keys, required_bands
from armwise.llm.ragged import distinct, run_offsets, to_lists
from armwise.llm.skew import attach
from armwise.llm.words import Words, select_id_and_text
from armwise.operators.ordering import first_per
from armwise.scratch import materialize_lookup_table, materialize, materialize_parquet

# Approximate size limits for a chunk. Each tile compares two chunks of a pool.
CHUNK_DOCUMENTS = 256
CHUNK_SHINGLES = 400_000

# If a pool's texts would each be replicated to more tiles than this, counting shingles is cheaper.
CROWDED_SEATS = 16

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. ASCII letters are lowercased first.
        threshold: Minimum Jaccard similarity for two shingle sets to match.
        band_rows: Signature values per band. More give fewer false positives but need more bands.
        miss: Probability that a pair exactly at the threshold shares no band.
        seed: Random seed for the two permutations.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 7
    miss: float = 1e-5
    seed: int = 0

    @property
    def n_bands(self) -> int:
        """The number of bands needed to keep the false negative rate within ``miss``."""
        return required_bands(self.threshold, self.band_rows, self.miss)

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly at it is not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. A text shorter than a shingle counts as one shingle. Rows with a null id, null text or no
    words match nothing and are kept. Rows that share an id are treated as one document, which can
    match through any of its texts. The threshold is inclusive, and long texts are not truncated.
    Empty input gives empty output, and other columns are ignored.
    """
    sketches = materialize_parquet(_compute_sketches(docs, config))
    valid = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    originals = valid.groupBy("digest").agg(
        *aliased_columns(original="min(doc_id)", n="count(*)")
    )
    with_original = attach(
        valid, originals.where("n > 1"), "digest", "left", n_rows="n"
    )
    exact_edges = with_original.where("doc_id <> original").selectExpr(
        "original AS a", "doc_id AS b"
    )

    members = _find_candidate_buckets(
        with_original.where("original IS NULL OR doc_id = original")
    )
    candidates = materialize_lookup_table(members.select("doc_id").distinct())
    texts = materialize_parquet(
        select_id_and_text(docs).join(candidates, "doc_id", "semi").distinct()
    )
    leader_edges = materialize(
        _verify_candidates(_build_leader_tiles(members), texts, config)
    )
    pools = _split_oversized_pools(
        _build_unresolved_pools(members, leader_edges), texts, config
    )
    pool_edges = _verify_candidates(_build_pool_tiles(pools), texts, config)

    components = connected_components(exact_edges.union(leader_edges).union(pool_edges))
    component_lookup = materialize_lookup_table(
        components.withColumnRenamed("node", "doc_id")
    )
    return sketches.join(component_lookup, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``near_duplicates`` component, preserving all columns."""
    keep_flags = near_duplicates(docs, config).groupBy("doc_id", "kept").count()
    duplicates = materialize_lookup_table(keep_flags.where("NOT kept OR count > 1"))
    rows = docs.selectExpr("doc_id", "struct(*) AS row").join(
        duplicates, "doc_id", "left"
    )
    deduplicated = first_per(rows.where("kept"), ["doc_id"], "to_json(row)")
    return rows.where("kept IS NULL").union(deduplicated).select("row.*")


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    n_bands = config.n_bands

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(n_bands * config.band_rows, config.seed)
        for batch in batches:
            sets = Words.of(pc.ascii_lower(batch["text"])).shingle_sets(
                config.shingle_words
            )
            keys = compute_band_keys(
                np.stack(list(map(minhash.signature, sets))), config.band_rows
            )
            buckets = to_lists(keys.ravel(), np.arange(len(sets) + 1) * n_bands)
            columns = [
                batch["doc_id"],
                batch["digest"],
                pa.array(map(len, sets)),
                buckets,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "digest", "n_shingles", "buckets"]
            )

    with_digest = select_id_and_text(docs).withColumns(
        expr_columns(digest="unhex(sha2(text, 256))")
    )
    schema = "doc_id bigint, digest binary, n_shingles bigint, buckets array<bigint>"
    return map_text_batches(with_digest, sketch_batches, schema)


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one document, with the bucket size ``n``."""
    entries = sketches.selectExpr("explode(buckets) AS bucket", "doc_id", "n_shingles")
    sizes = entries.groupBy("bucket").agg(*aliased_columns(n="count(*)")).where("n > 1")
    return materialize_parquet(attach(entries, sizes, "bucket", n_rows="n").distinct())


def _n_chunks(n_documents: str, n_shingles: str) -> str:
    load = f"greatest(({n_documents}) / {CHUNK_DOCUMENTS}, ({n_shingles}) / {CHUNK_SHINGLES})"
    return f"int(ceil({load}))"


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Assign each document to a tile with its leader.

    Leaders are ranked by total bucket size, since a cluster's original is in its largest buckets.
    """
    rank_key = "struct(-sum(n) OVER (PARTITION BY doc_id) AS remoteness, doc_id)"
    ranked = members.selectExpr("bucket", f"{rank_key} AS standing")
    bucket_leaders = ranked.groupBy("bucket").agg(
        *aliased_columns(best="min(standing)", n="count(*)")
    )
    followers = materialize(
        attach(members.drop("n"), bucket_leaders, "bucket", n_rows="n")
        .groupBy("doc_id")
        .agg(*aliased_columns(leader="min(best).doc_id", n_shingles="max(n_shingles)"))
        .where("doc_id <> leader")
    )
    n_chunks = _n_chunks("count(*)", "sum(n_shingles)")
    leaders = followers.groupBy("leader").agg(
        *aliased_columns(n_chunks=n_chunks, n="count(*)")
    )
    follower_chunks = attach(followers, leaders, "leader", n_rows="n").selectExpr(
        "leader", "pmod(hash(doc_id), n_chunks) AS chunk", "doc_id"
    )
    leader_chunks = leaders.selectExpr(
        "leader", "explode(sequence(0, n_chunks - 1))", "leader"
    )
    return follower_chunks.union(leader_chunks).selectExpr(
        "struct(leader, chunk) AS tile",
        "doc_id",
        "doc_id AS label",
        "doc_id = leader AS probes",
    )


def _build_unresolved_pools(members: DataFrame, leader_edges: DataFrame) -> DataFrame:
    """Pool the documents of multi-label buckets by the bucket's most frequent label, ``main``."""
    labels = materialize_lookup_table(
        leader_edges.selectExpr("b AS doc_id", "a AS leader")
    )
    labelled = members.join(labels, "doc_id", "left").selectExpr(
        "bucket", "doc_id", "n_shingles", "coalesce(leader, doc_id) AS label"
    )
    groups = labelled.groupBy("bucket", "label").count().groupBy("bucket")
    unresolved = groups.agg(
        *aliased_columns(
            main="max(struct(count, label)).label", n="sum(count)", n_groups="count(*)"
        )
    ).where("n_groups > 1")
    pooled = attach(labelled, unresolved, "bucket", n_rows="n")
    columns = ["main AS pool", "main", "doc_id", "n_shingles", "label"]
    return materialize(pooled.selectExpr(*columns).distinct())


def _compute_pool_sizes(pooled: DataFrame) -> DataFrame:
    """Return each pool's size ``n`` and the chunk counts for its main cluster and the rest."""

    def n_chunks(condition: str) -> str:
        return _n_chunks(f"count_if({condition})", total("n_shingles", condition))

    return pooled.groupBy("pool").agg(
        *aliased_columns(
            n_main=n_chunks("label = main"),
            n_rest=n_chunks("label <> main"),
            n="count(*)",
        )
    )


def _split_oversized_pools(
    pooled: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split oversized pools by ``family``. Documents without one cannot match and are dropped."""
    sizes = materialize(_compute_pool_sizes(pooled))
    if sizes.where("n_rest > 1").isEmpty():
        return pooled
    # A large set of similar documents fills a pool in every band, so sum replication across pools.
    replication = "sum(if(n_rest > 1, n_rest, 0)) OVER (PARTITION BY doc_id) AS seats"
    pools = materialize(
        attach(pooled, sizes, "pool", n_rows="n")
        .selectExpr("pool", replication)
        .groupBy("pool")
        .agg(*aliased_columns(n="count(*)", crowded=f"avg(seats) > {CROWDED_SEATS}"))
    )
    if pools.where("crowded").isEmpty():
        return pooled
    flagged = attach(pooled, pools, "pool", n_rows="n")
    ids_to_cluster = materialize_lookup_table(
        flagged.where("crowded").select("doc_id").distinct()
    )
    families = cluster_candidates(
        texts.join(ids_to_cluster, "doc_id", "semi"),
        config.shingle_words,
        config.exact_threshold,
    )
    return materialize(
        flagged.join(materialize_lookup_table(families), "doc_id", "left")
        .where("NOT crowded OR family IS NOT NULL")
        .withColumns(
            expr_columns(pool="struct(main, if(crowded, family, main) AS family)")
        )
        .select(pooled.columns)
    )


def _build_pool_tiles(pooled: DataFrame) -> DataFrame:
    """Tile each pool so that every document is compared with those outside the main cluster."""
    # Chunks of the main cluster are numbered last. A tile's lower-numbered chunk is the probe side.
    chunk = "if(label = main, n_rest + pmod(hash(doc_id), n_main), pmod(hash(doc_id), n_rest))"
    other_chunks = "explode(sequence(0, n_rest + if(label = main, 0, n_main) - 1))"
    assignments = attach(
        pooled, _compute_pool_sizes(pooled).where("n_rest > 0"), "pool", n_rows="n"
    ).select(
        "pool", "doc_id", "label", *aliased_columns(chunk=chunk, other=other_chunks)
    )
    tile = "struct(pool, least(chunk, other), greatest(chunk, other)) AS tile"
    return assignments.selectExpr(tile, "doc_id", "label", "chunk <= other AS probes")


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each probe with its whole tile and return edges ``a``-``b`` between matched labels."""
    threshold = config.exact_threshold

    def find_edges(tile: pa.Table) -> pa.Table:
        words = Words.of(pc.ascii_lower(tile["text"].combine_chunks()))
        probes = np.flatnonzero(tile["probes"].to_numpy())
        intersection, sizes = _count_shared_shingles(
            *words.shingle_numbers(config.shingle_words), probes
        )
        union = sizes[probes, None] + sizes - intersection
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        return _build_spanning_forest(tile["label"].to_numpy(), probes, is_similar)

    return (
        tiles.join(texts, "doc_id")
        .groupBy("tile")
        .applyInArrow(find_edges, "a bigint, b bigint")
    )


def _count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size of each probe with each shingle set, and the set sizes."""
    n_sets = len(offsets) - 1
    set_ids = np.repeat(np.arange(n_sets), np.diff(offsets))
    shingles, set_ids = np.divmod(distinct(shingles * n_sets + set_ids), n_sets)
    intersection = np.zeros((len(probes), n_sets), np.int64)
    batch_offsets = run_offsets(shingles // _COLUMN_BATCH_SIZE)
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        columns = shingles[start:end] - shingles[start]
        incidence = np.zeros((n_sets, columns[-1] + 1), np.float32)
        incidence[set_ids[start:end], columns] = 1
        intersection += (incidence[probes] @ incidence.T).astype(np.int64)
    return intersection, np.bincount(set_ids, minlength=n_sets)


def _build_spanning_forest(
    labels: np.ndarray, probes: np.ndarray, is_similar: np.ndarray
) -> pa.Table:
    """Return the fewest edges between labels that preserve the connectivity of ``is_similar``."""
    components, edges = labels.copy(), []
    for probe, matches in zip(probes, is_similar):
        unmerged = np.flatnonzero(matches & (components != components[probe]))
        to_merge, first_indices = np.unique(components[unmerged], return_index=True)
        edges += [(labels[probe], label) for label in labels[unmerged[first_indices]]]
        components[np.isin(components, to_merge)] = components[probe]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
