"""SimHash fingerprinting and Hamming distance search, implemented entirely in Spark SQL.

The search splits the 64 bits into blocks (Manku, Jain and Das Sarma, 2007). Two fingerprints within
the radius differ in at most that many blocks. With one table per combination of leading blocks,
every such pair shares a bucket in at least one table.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from armwise.functions.sql import expr_columns, identifier, let, aliased_columns, quoted
from armwise.llm.skew import attach
from armwise.scratch import materialize, materialize_parquet

FINGERPRINT_BITS = 64

# Large buckets are compared in chunks of about this many fingerprints.
CHUNK_FINGERPRINTS = 500

_TERM = quoted(r"[\p{L}\p{N}]+")


def simhash(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each document's ``keys`` and 64-bit SimHash ``fingerprint``.

    Terms are lowercased runs of letters and digits. Each bit is a weighted majority vote over the
    term hashes. A term's weight grows logarithmically with its frequency, and also with its length,
    a proxy for rarity that keeps fingerprints independent of the corpus. Ties give 0, so text that
    is null or has no terms gets fingerprint 0.

    Rows with equal keys, including null, are treated as one document. Long texts are not truncated.
    Empty input gives empty output, and other columns are ignored.
    """
    key = f"struct({', '.join(map(identifier, keys))}) AS key"
    terms = docs.selectExpr(key, f"{_weighted_terms('text')} AS terms")
    exploded = terms.selectExpr("key", "inline_outer(terms)")
    bit_sums = {
        f"bit_{bit}": f"sum(weight * getbit(hash, {bit}))"
        for bit in range(FINGERPRINT_BITS)
    }
    bit_weights = exploded.groupBy("key").agg(
        *aliased_columns(total="sum(weight)", **bit_sums)
    )
    bits = (
        f"if(2 * bit_{bit} > total, shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    fingerprint = (
        f"aggregate(array({', '.join(bits)}), 0L, (so_far, bit) -> so_far | bit)"
    )
    return bit_weights.selectExpr("key.*", f"{fingerprint} AS fingerprint")


def hamming_similarity(one: str, other: str) -> str:
    """Return SQL for the fraction of matching fingerprint bits. Unrelated texts score about 0.5."""
    return f"(1 - bit_count({one} ^ {other}) / {FINGERPRINT_BITS}D)"


def build_table_masks(radius: int, n_blocks: int) -> list[int]:
    """Return the bitmask of each table's leading blocks as a signed 64-bit integer."""
    if not 0 <= radius < n_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"there must be more blocks than the radius, and at most {FINGERPRINT_BITS}"
        )
    boundaries = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [2**end - 2**start for start, end in zip(boundaries, boundaries[1:])]
    masks = map(sum, combinations(block_masks, n_blocks - radius))
    return [
        mask - 2**FINGERPRINT_BITS * (mask >> (FINGERPRINT_BITS - 1)) for mask in masks
    ]


class HammingIndex:
    """Index for finding all rows whose ``fingerprint`` values differ in at most ``radius`` bits.

    Rows with the same fingerprint form an equivalence class, which is identified by its minimum
    ``doc_id`` and indexed once. Null fingerprints never match. Duplicate rows are all counted.

    Args:
        n_blocks: Defaults to ``radius + 3``. More blocks mean more tables but smaller buckets.
    """

    def __init__(
        self, rows: DataFrame, radius: int = 3, n_blocks: int | None = None
    ) -> None:
        self._radius = radius
        self._masks = build_table_masks(radius, n_blocks or radius + 3)
        self._rows = materialize_parquet(rows.select("doc_id", "fingerprint"))
        grouped = self._rows.where("fingerprint IS NOT NULL").groupBy("fingerprint")
        self._classes = materialize(
            grouped.agg(*aliased_columns(class_id="min(doc_id)", n="count(*)"))
        )

    def documents(self) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint``, ``class_id`` and ``n_near``.

        ``n_near`` is the number of other rows within the radius.
        """
        n_others = "sum(aggregate(near, 0L, (so_far, other) -> so_far + other.n))"
        neighbour_counts = (
            self._neighbours()
            .groupBy("one.fingerprint")
            .agg(*aliased_columns(n_others=n_others))
        )
        classes = self._classes.join(neighbour_counts, "fingerprint", "left")
        return attach(
            self._rows, classes, "fingerprint", "left", n_rows="n"
        ).selectExpr(
            "doc_id",
            "fingerprint",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(n - 1, 0) + coalesce(n_others, 0) AS n_near",
        )

    def class_pairs(self) -> DataFrame:
        """Return unique class pairs within the radius: ``class_id``, ``other_id``, ``distance``."""
        pairs = self._neighbours().selectExpr("one", "explode(near) AS other")
        return pairs.where("one < other").selectExpr(
            "one.class_id",
            "other.class_id AS other_id",
            "bit_count(one.fingerprint ^ other.fingerprint) AS distance",
        )

    def _neighbours(self) -> DataFrame:
        """Return classes (``one``) with arrays of their neighbours (``near``).

        A class may span several rows, but each of its neighbours appears only once.
        """
        masks = f"array({', '.join(f'{mask}L' for mask in self._masks)})"
        entries = self._classes.selectExpr(
            "struct(class_id, fingerprint, n) AS one",
            f"posexplode({masks}) AS (number, mask)",
        ).selectExpr(
            "one", "struct(number, one.fingerprint & mask AS leading) AS bucket"
        )
        shared_buckets = (
            entries.groupBy("bucket")
            .agg(*aliased_columns(crowd="count(*)"))
            .where("crowd > 1")
        )
        chunks = (
            attach(entries, shared_buckets, "bucket", n_rows="crowd")
            .withColumns(
                expr_columns(n_chunks=f"int(ceil(crowd / {CHUNK_FINGERPRINTS}))")
            )
            .groupBy(
                "bucket",
                "n_chunks",
                *aliased_columns(chunk="pmod(hash(one.fingerprint), n_chunks)"),
            )
            .agg(*aliased_columns(members="collect_list(one)"))
        )
        chunks = materialize(chunks)
        probes = chunks.selectExpr(
            "bucket", "members AS probes", "explode(sequence(0, n_chunks - 1)) AS chunk"
        )

        # Deduplicate by keeping each pair only in the first table where it shares a bucket.
        diff_bits = "(one.fingerprint ^ other.fingerprint)"
        is_neighbour = f"""bit_count({diff_bits}) BETWEEN 1 AND {self._radius}
            AND forall(slice({masks}, 1, bucket.number), mask -> {diff_bits} & mask <> 0)"""
        matches = f"transform(probes, one -> struct(one, filter(members, other -> {is_neighbour})))"
        chunk_pairs = probes.join(chunks, ["bucket", "chunk"])
        return chunk_pairs.selectExpr(f"inline({matches}) AS (one, near)").where(
            "size(near) > 0"
        )


def _weighted_terms(text: str) -> str:
    """Return SQL for an array of the ``hash`` and ``weight`` of each distinct term."""
    is_run_start = "NOT terms[i] <=> get(terms, i - 1)"
    run_starts = f"filter(transform(terms, (term, i) -> i), i -> {is_run_start})"
    term_count = "coalesce(get(firsts, k + 1), size(terms)) - i"
    weight = f"bigint(least(length(terms[i]), 12) * (4 + 4 * log10({term_count})))"
    term_struct = f"struct(xxhash64(terms[i]) AS hash, {weight} AS weight)"
    weighted = let("firsts", run_starts, f"transform(firsts, (i, k) -> {term_struct})")
    return let(
        "terms", f"sort_array(regexp_extract_all(lower({text}), {_TERM}, 0))", weighted
    )
