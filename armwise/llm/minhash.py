"""MinHash signatures and banding for locality-sensitive hashing (LSH)."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from armwise.llm.ragged import splitmix64

_ELEMENT_BATCH_SIZE = 512


def required_bands(
    similarity: float, band_rows: int, false_negative_rate: float
) -> int:
    """Return the fewest bands that meet ``false_negative_rate`` at the given Jaccard similarity."""
    collision_prob = similarity**band_rows
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))
    )


def compute_band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each band's index and values into one 64-bit key per signature and band."""
    n_bands = signatures.shape[-1] // band_rows
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(band_rows):
        keys = splitmix64(keys + signatures[..., row::band_rows])
    return keys.view(np.int64)


class CirculantMinHash:
    """Computes signatures of any length from two permutations (C-MinHash; Li and Li, 2022).

    The first permutation shuffles the elements. Coordinate k is their minimum value under the
    second permutation, circularly shifted by k. An element's values for all coordinates are
    therefore one contiguous slice of the second permutation, so no rehashing is needed.
    """

    def __init__(self, length: int, seed: int, universe_size: int = 2**20) -> None:
        rng = np.random.default_rng(seed)
        self._scatter = rng.permutation(universe_size).astype(np.int32)
        ranks = rng.permutation(universe_size).astype(np.uint32)
        self._shifted = sliding_window_view(
            np.resize(ranks, universe_size + length - 1), length
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set of 64-bit hashes."""
        universe_size, length = self._shifted.shape
        positions = self._scatter[hashes % universe_size]
        min_values = np.full(length, universe_size, np.uint32)
        for start in range(0, len(positions), _ELEMENT_BATCH_SIZE):
            values = self._shifted[positions[start : start + _ELEMENT_BATCH_SIZE]]
            np.minimum(min_values, values.min(axis=0), out=min_values)
        return min_values
