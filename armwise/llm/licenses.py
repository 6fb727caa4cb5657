"""Detect license notices anywhere in a text, even if they are rewrapped or slightly reworded.

Texts are scanned with sliding windows that overlap by 50%, using one window size per notice size
class. A window's MinHash bands retrieve candidate notices, which are verified by counting their
shingles in the window. The containment threshold gives a lower bound on the Jaccard similarity
between window and notice, which determines the number of bands. No shuffle is required.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from armwise.llm.batches import map_text_batches
from armwise.llm.license_notices import NOTICES
from armwise.llm.minhash import compute_band_keys, required_bands
from armwise.llm.ragged import splitmix64
from armwise.llm.words import Words, select_id_and_text

SHINGLE_WORDS = 2
BAND_ROWS = 2

# A notice still fits in one window if insertions lengthen it by up to this factor.
_MAX_SPAN_RATIO = 1.25
_SCHEMA = (
    "doc_id bigint, matches array<struct<"
    "license: string, containment: double, start_word: bigint, end_word: bigint>>"
)


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    containment: float = 0.8,
    miss: float = 1e-5,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, and ``matches`` ordered by position.

    Case and punctuation are ignored, and word offsets count runs of letters and digits.
    Overlapping matches are resolved by highest containment, then longest span, then license name.
    Null or empty text has no matches, and long texts are not truncated. Null ids and duplicate
    rows are preserved, empty input gives empty output, and other columns are ignored.

    Args:
        notices: Notice texts for each license, each at least two words long. Copied to every task.
        containment: Minimum fraction of a notice's shingles that a single window must contain.
        miss: Maximum probability that such a window shares no band with the notice.
    """
    indexes = build_notice_indexes(notices, containment, miss)
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _normalize_words(batch["text"])
            hashes, offsets = words.shingle_hashes(SHINGLE_WORDS)
            matches = [set() for _ in range(len(batch))]
            for index in indexes:
                for row, start, end in index.windows(hashes, offsets):
                    candidates = index.retrieve(
                        hashes[offsets[row] + start : offsets[row] + end]
                    )
                    word_offset = words.offsets[row]
                    window = words.between(
                        word_offset + start, word_offset + end + SHINGLE_WORDS - 1
                    )
                    matches[row].update(
                        _verify_matches(candidates, _shingles(window), start)
                    )
            yield pa.record_batch(
                [batch["doc_id"], list(map(_resolve_overlaps, matches))], schema=schema
            )

    licenses = "sort_array(array_distinct(matches.license)) AS licenses"
    return map_text_batches(select_id_and_text(docs), scan_batches, _SCHEMA).selectExpr(
        "doc_id", licenses, "matches"
    )


class Notice(NamedTuple):
    """A shingled license notice and the number of distinct shingles required to match it."""

    license: str
    shingles: frozenset[tuple[str, ...]]
    hashes: np.ndarray
    needed: int


class NoticeIndex:
    """LSH index of notices that fit in ``stride`` shingles. The window size is ``2 * stride``."""

    def __init__(self, stride: int, notices: Sequence[Notice], miss: float) -> None:
        self.stride, self.notices = stride, notices
        self.least_similarity = min(
            notice.needed / (2 * stride + len(notice.shingles) - notice.needed)
            for notice in notices
        )
        self.n_bands = required_bands(self.least_similarity, BAND_ROWS, miss)
        self._seeds = splitmix64(
            np.arange(1, self.n_bands * BAND_ROWS + 1, dtype=np.uint64)
        )
        self._known = pa.array(np.concatenate([notice.hashes for notice in notices]))
        self._buckets = defaultdict(list)
        for notice_id, notice in enumerate(notices):
            for key in self._bands(notice.hashes):
                self._buckets[key].append(notice_id)

    def windows(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the row index and the start and end shingle offsets of each candidate window.

        Windows with too few shingles from all notices combined cannot match any of them, and are
        pruned to avoid computing their signatures.
        """
        hits = np.flatnonzero(pc.is_in(hashes, self._known))
        rows = np.searchsorted(offsets, hits, side="right") - 1
        stride_indices = (hits - offsets[rows]) // self.stride
        hit_keys = rows << 32 | stride_indices
        window_keys, counts = np.unique(
            np.append(hit_keys, hit_keys[stride_indices > 0] - 1), return_counts=True
        )
        for key in window_keys[
            counts >= min(notice.needed for notice in self.notices)
        ].tolist():
            row = key >> 32
            start = (key & 0xFFFFFFFF) * self.stride
            yield row, start, min(
                start + 2 * self.stride, offsets[row + 1] - offsets[row]
            )

    def retrieve(self, hashes: np.ndarray) -> list[Notice]:
        """Return the candidate notices that share at least one band with a window."""
        keys = self._buckets.keys() & self._bands(hashes)
        return [
            self.notices[notice_id]
            for notice_id in {i for key in keys for i in self._buckets[key]}
        ]

    def _bands(self, hashes: np.ndarray) -> list[int]:
        return compute_band_keys(
            splitmix64(hashes[:, None] ^ self._seeds).min(axis=0), BAND_ROWS
        ).tolist()


def build_notice_indexes(
    notices: Mapping[str, Sequence[str]], containment: float, miss: float
) -> list[NoticeIndex]:
    """Group notices by the power-of-two stride they fit in and build one index per group."""
    by_stride = defaultdict(list)
    for name, texts in notices.items():
        for text in texts:
            words = _normalize_words(pa.array([text]))
            if not (
                shingles := frozenset(_shingles(words.between(0, len(words.codes))))
            ):
                raise ValueError(
                    f"a notice of {name} has fewer than {SHINGLE_WORDS} words"
                )
            hashes, _ = words.shingle_hashes(SHINGLE_WORDS)
            min_shingles = math.ceil(round(containment * len(shingles), 9))
            stride = 2 ** math.ceil(math.log2(_MAX_SPAN_RATIO * len(hashes)))
            by_stride[stride].append(Notice(name, shingles, hashes, min_shingles))
    return [NoticeIndex(stride, group, miss) for stride, group in by_stride.items()]


def _normalize_words(texts: pa.Array) -> Words:
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN ]+", " ")
    )


def _shingles(words: list[str]) -> list[tuple[str, ...]]:
    return list(zip(*(words[offset:] for offset in range(SHINGLE_WORDS))))


def _verify_matches(
    notices: list[Notice], window: list[tuple[str, ...]], start: int
) -> Iterator[tuple]:
    """Yield the shortest matching span for each notice that meets the containment threshold."""
    for notice in notices:
        n_matched = len(notice.shingles.intersection(window))
        if n_matched < notice.needed:
            continue
        last_seen, spans = {}, []
        for position, shingle in enumerate(window, start):
            if shingle in notice.shingles:
                last_seen[shingle] = position
                if len(last_seen) == n_matched:
                    spans.append((min(last_seen.values()), position + SHINGLE_WORDS))
        span_start, span_end = min(spans, key=lambda span: span[1] - span[0])
        # Extend the span, since a notice may end with a repeated shingle.
        trailing = window[span_end - SHINGLE_WORDS + 1 - start :]
        span_end += len(list(takewhile(notice.shingles.__contains__, trailing)))
        yield notice.license, n_matched / len(notice.shingles), span_start, span_end


def _resolve_overlaps(matches: Iterable[tuple]) -> list[tuple]:
    """Greedily select the best non-overlapping matches and return them ordered by position."""

    def priority_key(match: tuple) -> tuple:
        name, containment, start, end = match
        return -containment, start - end, name, start

    selected, covered_positions = [], set()
    for name, containment, start, end in sorted(matches, key=priority_key):
        if covered_positions.isdisjoint(range(start, end)):
            covered_positions.update(range(start, end))
            selected.append((name, containment, start, end))
    return sorted(selected, key=lambda match: match[2:])
