"""Split text into words and word shingles. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from armwise.functions.sql import quoted
from armwise.llm.ragged import distinct, lengths_to_offsets, expand_ranges, splitmix64

WORD = quoted(r"[^\x20\x09-\x0D]+")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


class Words(NamedTuple):
    """The words in a batch of texts, dictionary-encoded as indices into a vocabulary."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.StringArray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty string when split.
        is_nonempty = codes != encoded.dictionary.index("").as_py()
        offsets = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
        return cls(codes[is_nonempty], offsets, encoded.dictionary)

    def between(self, start: int, end: int) -> list[str]:
        """Return the words at flattened positions ``[start, end)``."""
        return self.vocabulary.take(self.codes[start:end]).to_pylist()

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash per shingle, stable across tasks, and each text's offsets."""
        word_bytes = [
            *self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            b"",
        ]
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
        columns, offsets = self._shingles(width)
        hashes = np.zeros(offsets[-1], np.uint64)
        for codes in columns:
            hashes = splitmix64(hashes + word_hashes[codes])
        return hashes, offsets

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the distinct ``shingle_hashes`` of each text."""
        hashes, offsets = self.shingle_hashes(width)
        return [distinct(row) for row in np.split(hashes, offsets[1:-1])]

    def shingle_numbers(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return zero-based, collision-free shingle IDs and each text's offsets."""
        columns, offsets = self._shingles(width)
        shingle_ids = columns[0].astype(np.int64)
        for codes in columns[1:]:
            pair_keys = pa.array(shingle_ids * (len(self.vocabulary) + 1) + codes)
            shingle_ids = (
                pair_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        return shingle_ids, offsets

    def _shingles(self, width: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return word codes per shingle position, and offsets. Pad short texts to one shingle."""
        lengths = np.diff(self.offsets)
        shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
        text_starts = self.offsets[:-1] + (width - 1) * np.arange(len(lengths))
        padded = np.insert(
            self.codes, np.repeat(self.offsets[1:], width - 1), len(self.vocabulary)
        )
        shingle_starts = expand_ranges(text_starts, shingle_counts)
        return [padded[shingle_starts + i] for i in range(width)], lengths_to_offsets(
            shingle_counts
        )
