"""Separate near-duplicate candidates that share only boilerplate.

Pages from one site share a template, so they collide in the same MinHash buckets without being
near-duplicates. Prefix filtering (Bayardo, Ma and Srikant, 2007) separates them with no pairwise
comparisons and no false negatives. Each text's shingles are sorted by descending document
frequency. Two similar texts share at least the threshold fraction of each list, so their last
common shingle must be at least that far down both lists.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from armwise.functions.sql import expr_columns, aliased_columns
from armwise.llm.batches import Batches, map_text_batches
from armwise.llm.components import connected_components
from armwise.llm.ragged import lengths_to_offsets, to_lists
from armwise.llm.skew import attach
from armwise.llm.words import Words
from armwise.scratch import materialize


def cluster_candidates(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Assign a cluster id (``family``) to each ``doc_id``.

    Any two documents that meet the similarity threshold are in the same cluster. A document that
    shares none of its rare shingles has no near-duplicates and is omitted.
    """
    shingles = _build_shingle_sets(docs, shingle_words).selectExpr(
        "doc_id",
        "text_hash",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = (
        shingles.groupBy("shingle").agg(*aliased_columns(n="count(*)")).where("n > 1")
    )
    frequency_rank = (
        "row_number() OVER (PARTITION BY doc_id, text_hash ORDER BY n DESC, shingle)"
    )
    rare_shingles = materialize(
        attach(shingles, shared_shingles, "shingle", n_rows="n")
        .withColumns(expr_columns(place=frequency_rank))
        .where(f"place * {threshold.denominator}L >= size * {threshold.numerator}L")
        .select("doc_id", "shingle")
    )
    min_ids = (
        rare_shingles.groupBy("shingle")
        .agg(*aliased_columns(first="min(doc_id)", n="count(*)"))
        .where("n > 1")
    )
    edges = attach(rare_shingles, min_ids, "shingle", n_rows="n").selectExpr(
        "first AS a", "doc_id AS b"
    )
    return connected_components(edges.where("a <> b").distinct()).toDF(
        "doc_id", "family"
    )


def _build_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def extract_shingles(batches: Batches) -> Batches:
        for batch in batches:
            sets = Words.of(pc.ascii_lower(batch["text"])).shingle_sets(shingle_words)
            shingles = to_lists(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets(list(map(len, sets))),
            )
            columns = [batch["doc_id"], batch["text_hash"], shingles]
            yield pa.record_batch(columns, names=["doc_id", "text_hash", "shingles"])

    hashed = docs.selectExpr("doc_id", "text", "xxhash64(text) AS text_hash")
    return map_text_batches(
        hashed,
        extract_shingles,
        "doc_id bigint, text_hash bigint, shingles array<bigint>",
    )
