"""Exact substring deduplication across documents, using run-length indexes.

An index of the whole corpus would not fit in one task, so the corpus is sharded by content:

1. Hash-partition documents into blocks and split them into anchored phrases (see ``phrases``).
2. Count anchors. A phrase whose anchor occurs only once cannot be a duplicate and is skipped.
3. Shuffle each block's remaining distinct phrases by anchor, so identical windows are colocated in
   one shard. To limit skew, the windows of a hot anchor are partitioned by their full content.
4. In each shard, build run-length indexes (see ``run_index``), stream their matching statistics and
   mark the windows that also occur in a document with a smaller id.
5. Remove the marked windows from each block.

Hashes are only used to route phrases. Matching compares the actual bytes, so the result is exact.
Between stages, data is batched into rows keyed by block and shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from armwise.llm.phrases import TextBlock, Phrases
from armwise.llm.ragged import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
    to_binary,
    to_lists,
    find_true_runs,
)
from armwise.llm.run_index import RunIndex
from armwise.llm.words import select_id_and_text
from armwise.operators.stacking import union_by_name

# An anchor with more phrases than this is a hot key that would skew its shard.
HOT_ANCHOR = 20_000

# Each shard is indexed in this many parts so that each index fits in the CPU cache.
_N_PARTS = 32
_BLOCKS_PER_TASK = 64
_CODEC = "zstd"

_ROUTING_SCHEMA = "block int, shard int"
_COUNTS_SCHEMA = f"{_ROUTING_SCHEMA}, tags array<int>, counts array<int>"
_SHARED_TAGS_SCHEMA = f"{_ROUTING_SCHEMA}, tags array<int>, hot array<boolean>"
_MARKS_SCHEMA = f"{_ROUTING_SCHEMA}, starts array<int>, n_windows array<int>"
_PHRASES_SCHEMA = (
    f"{_MARKS_SCHEMA}, owners array<bigint>, parts array<tinyint>, contents binary"
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove long substrings that also occur in an earlier document.

    Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it is in a window of ``min_bytes`` bytes that also occurs
    in a document with a smaller id. Spans are maximal, half-open byte ranges. Removal can split a
    multi-byte character; use ``make_valid_utf8(string(kept))`` to get valid text. Null text is
    treated as empty, and long text is not truncated. Rows with the same id are not deduplicated
    against each other, and null ids sort last. Empty input gives empty output, and extra columns
    are ignored.

    Each task needs about 50 times ``block_bytes`` of memory. Larger blocks shuffle fewer, larger
    rows between stages, which helps once the corpus reaches hundreds of gigabytes.
    """
    text_df = select_id_and_text(docs)
    estimated_bytes = (
        text_df.selectExpr(f"sum(octet_length(text) + {min_bytes})").first()[0] or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(estimated_bytes // block_bytes + 1, parallelism)
    n_tasks = min(
        n_blocks, max(parallelism * _BLOCKS_PER_TASK, n_blocks // _BLOCKS_PER_TASK)
    )
    stages = _DedupStages(min_bytes, n_shards=n_blocks, hot_anchor=HOT_ANCHOR)

    def repartition_and_group(df: DataFrame, key: str):
        # An explicit partition count stops Spark from coalescing small but expensive partitions.
        return df.repartition(n_tasks, key).groupBy(key)

    block = f"int(pmod(xxhash64(doc_id, text), {n_blocks})) AS block"
    docs_by_block = repartition_and_group(
        text_df.selectExpr(block, "doc_id", "binary(text) AS text"), "block"
    )
    counts_df = docs_by_block.applyInArrow(
        lambda table: stages.count_anchors(table), _COUNTS_SCHEMA
    )
    shared_anchors_df = repartition_and_group(counts_df, "shard").applyInArrow(
        lambda table: stages.find_shared(table), _SHARED_TAGS_SCHEMA
    )
    phrases_df = docs_by_block.cogroup(
        repartition_and_group(shared_anchors_df, "block")
    ).applyInArrow(
        lambda table, shared_anchors: stages.send_phrases(table, shared_anchors),
        _PHRASES_SCHEMA,
    )
    matches_df = repartition_and_group(phrases_df, "shard").applyInArrow(
        lambda table: stages.mark(table), _MARKS_SCHEMA
    )
    return docs_by_block.cogroup(
        repartition_and_group(union_by_name(shared_anchors_df, matches_df), "block")
    ).applyInArrow(
        lambda table, anchors_and_matches: stages.cut(table, anchors_and_matches),
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _DedupStages:
    """Per-block and per-shard stages. A 32-bit tag identifies an anchor within its shard."""

    length: int
    n_shards: int
    hot_anchor: int

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        _, _, anchors = TextBlock(docs, self.length).parse()
        keys, counts = np.unique(self._keys(anchors), return_counts=True)
        list_cols = {"tags": keys.astype(np.int32), "counts": counts.astype(np.int32)}
        return _group_by_block_and_shard(
            docs["block"][0].as_py(), keys >> 32, list_cols
        )

    def find_shared(self, anchor_counts: pa.Table) -> pa.Table:
        tags, lengths = from_lists(anchor_counts["tags"])
        codes = np.unique(tags, return_inverse=True)[1]
        totals = np.bincount(codes, from_lists(anchor_counts["counts"])[0])[codes]
        blocks = np.repeat(anchor_counts["block"].to_numpy(), lengths)
        is_shared = totals > 1
        list_cols = {
            "tags": tags[is_shared],
            "hot": totals[is_shared] > self.hot_anchor,
        }
        return _group_by_block_and_shard(
            blocks[is_shared], anchor_counts["shard"][0].as_py(), list_cols
        )

    def send_phrases(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        tables = []
        for phrases in self._shared_phrases(
            TextBlock(docs, self.length), shared_anchors
        ):
            shards = self._keys(phrases.anchors) >> 32
            rows = np.flatnonzero(phrases.originals == np.arange(len(shards)))
            rows = rows[np.argsort(shards[rows], kind="stable")]
            list_cols = {
                "starts": phrases.starts[rows].astype(np.int32),
                "n_windows": phrases.n_windows[rows].astype(np.int32),
                "owners": phrases.owners[rows],
                "parts": (phrases.anchors[rows] % _N_PARTS).astype(np.int8),
            }
            data, offsets = from_binary(phrases.contents.take(rows))
            payloads = np.split(data, offsets[run_offsets(shards[rows])[1:-1]])
            contents = pa.array(
                [pa.compress(payload, _CODEC, asbytes=True) for payload in payloads]
            )
            phrase_batches = _group_by_block_and_shard(
                docs["block"][0].as_py(), shards[rows], list_cols
            )
            tables.append(phrase_batches.append_column("contents", contents))
        return pa.concat_tables(tables) if tables else pa.table({})

    def mark(self, phrase_batches: pa.Table) -> pa.Table:
        n_windows, batch_sizes = from_lists(phrase_batches["n_windows"])
        offsets = lengths_to_offsets(n_windows + self.length - 1)
        compressed = zip(
            phrase_batches["contents"].to_pylist(),
            np.diff(offsets[lengths_to_offsets(batch_sizes)]),
        )
        data = b"".join(
            pa.decompress(payload, size, _CODEC) for payload, size in compressed
        )
        contents = to_binary(np.frombuffer(data, np.uint8), offsets)
        starts, owners, parts = (
            from_lists(phrase_batches[c])[0] for c in ["starts", "owners", "parts"]
        )
        global_starts = (
            np.repeat(phrase_batches["block"].to_numpy().astype(np.int64), batch_sizes)
            << 32
            | starts
        )

        duplicate_positions = []
        for part in np.unique(parts):
            rows = np.flatnonzero(parts == part)
            is_duplicate = self._seen_earlier(
                contents.take(rows), n_windows[rows], owners[rows]
            )
            duplicate_positions.append(
                expand_ranges(global_starts[rows], n_windows[rows])[is_duplicate]
            )
        duplicate_positions = np.sort(np.concatenate(duplicate_positions))
        boundaries = run_offsets(
            duplicate_positions - np.arange(len(duplicate_positions))
        )
        run_starts = duplicate_positions[boundaries[:-1]]
        list_cols = {
            "starts": run_starts.astype(np.int32),
            "n_windows": np.diff(boundaries).astype(np.int32),
        }
        return _group_by_block_and_shard(
            run_starts >> 32, phrase_batches["shard"][0].as_py(), list_cols
        )

    def cut(self, docs: pa.Table, anchors_and_matches: pa.Table) -> pa.Table:
        block = TextBlock(docs, self.length)
        is_duplicate = np.zeros(len(block.data), bool)
        is_duplicate[
            expand_ranges(
                from_lists(anchors_and_matches["starts"])[0],
                from_lists(anchors_and_matches["n_windows"])[0],
            )
        ] = True
        # Phrases deduplicated before the shuffle inherit the duplicate flags of their original.
        # If the original is in an earlier document, all of their windows are duplicates.
        for starts, n_windows, _, owners, _, originals in self._shared_phrases(
            block, anchors_and_matches
        ):
            rows = np.flatnonzero(originals != np.arange(len(starts)))
            in_later_doc = np.repeat(
                owners[rows] > owners[originals[rows]], n_windows[rows]
            )
            inherited_flags = is_duplicate[
                expand_ranges(starts[originals[rows]], n_windows[rows])
            ]
            is_duplicate[expand_ranges(starts[rows], n_windows[rows])] = (
                in_later_doc | inherited_flags
            )

        is_removed = np.zeros(len(block.data), bool)
        for start, n_windows in zip(*find_true_runs(is_duplicate)):
            is_removed[start : start + n_windows + self.length - 1] = True
        boundaries = np.union1d(run_offsets(is_removed), block.offsets)
        starts = boundaries[:-1][is_removed[boundaries[:-1]]]
        ends = boundaries[1:][is_removed[boundaries[:-1]]]
        span_offsets = np.searchsorted(starts, block.offsets)
        doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        kept_offsets = block.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.offsets),
                "spans": to_lists(spans, span_offsets),
                "kept": to_binary(block.data[~is_removed], kept_offsets),
            }
        )

    def _seen_earlier(
        self, contents: pa.BinaryArray, n_windows: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the windows that also occur in a phrase with a smaller owner id."""
        encoded = contents.dictionary_encode()
        codes, (data, offsets) = encoded.indices.to_numpy(), from_binary(
            encoded.dictionary
        )
        phrase_min_owners = np.full(len(offsets) - 1, owners.max())
        np.minimum.at(phrase_min_owners, codes, owners)
        window_min_owners = RunIndex.build(data, offsets).least_owners(
            phrase_min_owners, self.length
        )
        return window_min_owners[expand_ranges(offsets[codes], n_windows)] < np.repeat(
            owners, n_windows
        )

    def _keys(self, anchors: np.ndarray) -> np.ndarray:
        """Pack each anchor's shard (high 32 bits) and tag (low 32 bits) into a 64-bit key."""
        return ((anchors >> 32) % self.n_shards << 32 | anchors & 0xFFFFFFFF).astype(
            np.int64
        )

    def _shared_phrases(
        self, block: TextBlock, shared_anchors: pa.Table
    ) -> Iterator[Phrases]:
        tags, lengths = from_lists(shared_anchors["tags"])
        shards = np.repeat(shared_anchors["shard"].to_numpy().astype(np.int64), lengths)
        starts, n_windows, anchors = block.parse()
        match_indices = pc.index_in(
            self._keys(anchors), pa.array(shards << 32 | tags.view(np.uint32))
        )
        rows = np.flatnonzero(match_indices.is_valid())
        is_hot = from_lists(shared_anchors["hot"])[0][
            match_indices.drop_null().to_numpy()
        ]
        return block.phrases(starts[rows], n_windows[rows], anchors[rows], split=is_hot)


def _group_by_block_and_shard(
    blocks: np.ndarray | int, shards: np.ndarray | int, list_cols: dict[str, np.ndarray]
) -> pa.Table:
    """Group consecutive entries with the same block and shard into one row of list columns."""
    routing_keys = np.int64(blocks) << 32 | shards
    boundaries = run_offsets(routing_keys)
    group_keys = routing_keys[boundaries[:-1]]
    key_cols = {
        "block": (group_keys >> 32).astype(np.int32),
        "shard": group_keys.astype(np.int32),
    }
    return pa.table(
        key_cols
        | {name: to_lists(values, boundaries) for name, values in list_cols.items()}
    )
