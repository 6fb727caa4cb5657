"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

A document is split only if it exceeds the sequence length. Packing is solved as a cutting-stock
problem over the histogram of chunk lengths, and each chunk is assigned to a sequence by its rank
among chunks of the same size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from armwise.functions.sql import expr_columns, aliased_columns
from armwise.llm.batches import map_text_batches
from armwise.llm.cutting_stock import PackingPlan, plan_bins
from armwise.llm.ragged import chunk_rows, lengths_to_offsets, to_binary
from armwise.llm.skew import hash_range_bucket, with_exclusive_prefix_sum
from armwise.llm.tokens import Encoding
from armwise.llm.words import select_id_and_text
from armwise.scratch import materialize_parquet

SEQUENCE_TOKENS = 2048

# Lengths are rounded up to at most this many size classes, which bounds the linear program. At 2048
# tokens that costs 3.5 tokens of padding per document.
MAX_SIZES = 256

_ORDER_IN_SEQUENCE = "lot, size, rank"
_SLOT_COLUMNS = ["size", "first_rank", "end_rank", "per_sequence", "first_sequence"]


def pack_documents(
    docs: DataFrame, encoding: Encoding, seq_length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, ``ids`` and chunk metadata.

    ``doc_ids``, ``starts`` and ``lengths`` describe the chunks in order, for attention masks.
    Padding is not stored. See ``chunk_documents`` for how null, empty and duplicate rows are handled.
    """
    sorted_chunks = (
        f"sort_array(collect_list(struct({_ORDER_IN_SEQUENCE}, piece))).piece"
    )
    sequences = (
        _assign_sequence_ids(chunk_documents(docs, encoding, seq_length), seq_length)
        .groupBy("sequence_id")
        .agg(*aliased_columns(pieces=sorted_chunks, n_tokens="sum(piece.length)"))
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.start AS starts",
        "pieces.length AS lengths",
        "aggregate(pieces, X'', (so_far, piece) -> concat(so_far, piece.ids)) AS ids",
    )


def chunk_documents(
    docs: DataFrame, encoding: Encoding, seq_length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``seq_length`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` for each chunk. A null or
    empty text yields only the end token. Each row is a separate document, so duplicate rows and
    null ids are preserved. Other columns are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encoding.encode(batches):
            doc_tokens = np.diff(offsets)
            rows, starts, lengths = chunk_rows(doc_tokens, seq_length)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(rows),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[rows],
                    "ids": to_binary(token_ids, lengths_to_offsets(lengths)),
                }
            )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_text_batches(select_id_and_text(docs), chunk_batches, schema)


def pack_chunks(chunks: DataFrame, seq_length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in it, both zero-based and contiguous.

    Chunks need ``doc_id``, ``start`` and a ``length`` between 1 and ``seq_length``. Other columns
    are preserved. Chunks of the same size are ranked by a hash of the whole row, so the result
    does not depend on input order.
    """
    window = f"OVER (PARTITION BY sequence_id ORDER BY {_ORDER_IN_SEQUENCE})"
    assigned = _assign_sequence_ids(chunks, seq_length).withColumns(
        expr_columns(offset=f"sum(piece.length) {window} - piece.length")
    )
    chunk = col("piece")
    for name in ["sequence_id", "offset"]:
        chunk = chunk.withField(name, col(name))
    return assigned.select(chunk.alias("piece")).select("piece.*")


def _assign_sequence_ids(chunks: DataFrame, seq_length: int) -> DataFrame:
    """Return each chunk as a ``piece`` struct with its assigned ``sequence_id``."""
    n_sizes = min(seq_length, MAX_SIZES)
    size = f"(length * {n_sizes} + {seq_length - 1}) DIV {seq_length} AS size"
    sized = materialize_parquet(
        chunks.selectExpr(size, "xxhash64(*) AS lot", "struct(*) AS piece")
    )
    demand = np.zeros(n_sizes, np.int64)
    for size, count in sized.groupBy("size").count().collect():
        if size not in range(1, n_sizes + 1):
            raise ValueError(f"every piece must have 1 to {seq_length} tokens")
        demand[size - 1] = count

    bucketed = sized.withColumns(
        expr_columns(stripe=hash_range_bucket("lot", demand.sum()))
    )
    ranked = with_exclusive_prefix_sum(bucketed, "rank", "1", ["size"], "stripe", "lot")
    slots = broadcast(
        chunks.sparkSession.createDataFrame(_build_slot_table(plan_bins(demand)))
    )
    with_slots = ranked.join(slots, "size").where(
        "rank >= first_rank AND rank < end_rank"
    )
    sequence_id = "first_sequence + (rank - first_rank) DIV per_sequence"
    return with_slots.withColumns(expr_columns(sequence_id=sequence_id))


def _build_slot_table(plan: PackingPlan) -> pa.Table:
    """Map each size's rank ranges to each pattern's sequences. ``MAX_SIZES`` bounds the table."""
    slots, ranks_used, first_sequence = [], {}, 0
    for pattern, n_sequences in plan:
        for row in np.flatnonzero(pattern):
            first_rank = ranks_used.get(row, 0)
            ranks_used[row] = first_rank + n_sequences * pattern[row]
            slots.append(
                (row + 1, first_rank, ranks_used[row], pattern[row], first_sequence)
            )
        first_sequence += n_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), names=_SLOT_COLUMNS)
