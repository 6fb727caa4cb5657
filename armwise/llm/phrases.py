"""Split a block of texts into overlapping phrases at content-defined boundaries.

A window is any ``length`` consecutive bytes of one text. Its anchor is the minimum hash among its
substrings of half that length (a minimizer), so equal windows have equal anchors at any position.
A phrase is a run of windows with the same anchor, and every window belongs to exactly one phrase.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from armwise.llm.ragged import (
    chunk_rows,
    from_binary,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
    to_binary,
)

_CHUNK_BYTES = 2**15
_PHRASES_AT_ONCE = 2**18


class Phrases(NamedTuple):
    """A batch of phrases. ``originals`` holds the index of each phrase's first occurrence in it."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    owners: np.ndarray
    contents: pa.BinaryArray
    originals: np.ndarray


class TextBlock:
    """Document texts concatenated in a deterministic order, so that every task agrees on it."""

    def __init__(self, docs: pa.Table, length: int) -> None:
        ordered = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = ordered["doc_id"]
        self.length = length
        self.data, self.offsets = from_binary(ordered["text"].combine_chunks())
        self._owners = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()

    def parse(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor of each phrase."""
        anchors = self._minimizers(max(self.length // 2, 1))
        window_ends = np.maximum(self.offsets[1:] - self.length + 1, self.offsets[:-1])
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[run_offsets(anchors)] = is_boundary[self.offsets] = is_boundary[
            window_ends
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        within_doc = boundaries[:-1] < window_ends[self._documents(boundaries[:-1])]
        # Cap the run length, since text with a short period keeps the same anchor indefinitely.
        runs, chunk_offsets, n_windows = chunk_rows(
            np.diff(boundaries)[within_doc], self.length
        )
        starts = boundaries[:-1][within_doc][runs] + chunk_offsets
        return starts, n_windows, splitmix64(anchors[starts])

    def phrases(
        self,
        starts: np.ndarray,
        n_windows: np.ndarray,
        anchors: np.ndarray,
        split: np.ndarray,
    ) -> Iterator[Phrases]:
        """Yield the given phrases in batches of bounded size.

        Phrases flagged in ``split`` become one phrase per window, anchored by the full window hash.
        """
        rows, chunk_offsets, n_windows = chunk_rows(
            n_windows, np.where(split, 1, n_windows)
        )
        starts = starts[rows] + chunk_offsets
        anchors = anchors[rows]
        if len(split_indices := np.flatnonzero(split[rows])):
            anchors[split_indices] = splitmix64(
                self._minimizers(self.length)[starts[split_indices]]
            )
        padded = np.pad(self.data, (0, 2 * self.length))
        for batch_start in range(0, len(starts), _PHRASES_AT_ONCE):
            batch = slice(batch_start, batch_start + _PHRASES_AT_ONCE)
            sizes = n_windows[batch] + self.length - 1
            matrix = sliding_window_view(padded, sizes.max())[starts[batch]]
            contents = to_binary(
                matrix[np.arange(sizes.max()) < sizes[:, None]],
                lengths_to_offsets(sizes),
            )
            codes = contents.dictionary_encode().indices.to_numpy()
            originals = np.unique(codes, return_index=True)[1][codes]
            doc_ids = self._owners[self._documents(starts[batch])]
            yield Phrases(
                starts[batch],
                n_windows[batch],
                anchors[batch],
                doc_ids,
                contents,
                originals,
            )

    def _documents(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def _minimizers(self, width: int) -> np.ndarray:
        """Return the minimum hash of the ``width``-byte substrings in each window."""
        factors = splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
        minimizers = np.empty(max(len(self.data) - self.length + 1, 0), np.uint64)
        for start in range(0, len(minimizers), _CHUNK_BYTES):
            hashes = (
                self.data[start : start + _CHUNK_BYTES + self.length - 1] * factors[-1]
            )
            for shift, factor in zip(_doubling_shifts(width), factors):
                hashes = hashes[:-shift] * factor + hashes[shift:]
            for shift in _doubling_shifts(self.length - width + 1):
                hashes = np.minimum(hashes[:-shift], hashes[shift:])
            minimizers[start : start + _CHUNK_BYTES] = hashes
        return minimizers


def _doubling_shifts(target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from width 1 to ``target_width`` by repeated doubling."""
    width = 1
    while width < target_width:
        yield (shift := min(width, target_width - width))
        width += shift
