"""A run-length Burrows-Wheeler transform (BWT) index over a few megabytes of phrases in one task.

The BWT is run-length encoded, and the suffix array is sampled only at the start and end of each run
(the r-index; Gagie, Navarro and Prezza, 2020). These samples are enough to compute the match for
every position.
"""

from typing import NamedTuple

import numpy as np

from armwise.llm.ragged import run_offsets

# Sentinel that terminates each phrase and never matches. Bytes map to the symbols 1 to 256.
END_SYMBOL = 0

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


class RunIndex(NamedTuple):
    """The run-length BWT of ``text``, with each run's symbol, length, and first and last suffix."""

    text: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> "RunIndex":
        """Build an index from the bytes and offsets of one or more phrases."""
        text = np.insert(data.astype(np.int16) + 1, offsets[1:], END_SYMBOL)
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        # Give each sentinel its own run so that matches never cross a phrase boundary.
        boundaries = run_offsets(
            np.where(bwt == END_SYMBOL, -np.arange(len(text)), bwt)
        )
        run_starts = boundaries[:-1]
        run_ends = boundaries[1:] - 1
        return cls(
            text,
            bwt[run_starts],
            np.diff(boundaries),
            suffix_array[run_starts],
            suffix_array[run_ends],
        )

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's lexicographic predecessor and longest common prefix (LCP) length.

        Results are indexed by text position. At the start of a run, the predecessor is the last
        suffix of the previous run, and the two are compared directly. Every other position
        continues the previous position's match, one symbol shorter.
        """
        positions = np.arange(len(self.text))
        predecessors = np.roll(self.last_suffixes, 1)
        lcp_lengths = self._common_lengths(self.first_suffixes, predecessors)
        run_by_position = np.full(len(self.text), -1)
        run_by_position[self.first_suffixes] = np.arange(len(self.lengths))
        sample_positions = np.maximum.accumulate(
            np.where(run_by_position >= 0, positions, 0)
        )
        runs = run_by_position[sample_positions]
        distances = positions - sample_positions
        return predecessors[runs] + distances, lcp_lengths[runs] - distances

    def least_owners(self, owners: np.ndarray, window_size: int) -> np.ndarray:
        """Return the minimum owner id of the ``window_size``-byte substring at each byte position.

        ``owners`` holds one id per phrase. All occurrences of a substring are adjacent in the
        suffix array, so following matches of at least ``window_size`` bytes leads to the same root.
        """
        is_byte = self.text != END_SYMBOL
        predecessors, lcp_lengths = self.matching_statistics()
        matched_positions = np.flatnonzero(lcp_lengths >= window_size)
        roots = np.arange(len(self.text))
        ancestors = predecessors[matched_positions]
        while (roots[matched_positions] != ancestors).any():
            roots[matched_positions] = ancestors
            ancestors = roots[ancestors]
        min_owners = np.repeat(owners, np.diff(np.flatnonzero(~is_byte), prepend=-1))
        np.minimum.at(min_owners, ancestors, min_owners[matched_positions])
        return min_owners[roots[is_byte]]

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        offset = 0
        while len(active):
            symbols = self.text[offset:][left]
            matching = np.flatnonzero(
                (symbols == self.text[offset:][right]) & (symbols != END_SYMBOL)
            )
            active = active[matching]
            left = left[matching]
            right = right[matching]
            offset = offset + 1
            lengths[active] = offset
        return lengths


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes with tied ranks."""
    n = len(text)
    padded = np.concatenate([text + 1, np.zeros(_SYMBOLS_PER_KEY, np.int64)])
    keys = np.zeros(n, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + n]

    suffix_array = np.arange(n)
    ranks = np.zeros(n + 1, np.int64)
    tied_indices = np.arange(n)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied_indices):
        order = np.argsort(keys)
        suffix_array[tied_indices] = tied_suffixes = suffix_array[tied_indices][order]
        boundaries = run_offsets(keys[order])
        group_sizes = np.diff(boundaries)
        ranks[tied_suffixes] = np.repeat(tied_indices[boundaries[:-1]] + 1, group_sizes)
        tied_indices = tied_indices[np.repeat(group_sizes > 1, group_sizes)]
        tied_suffixes = suffix_array[tied_indices]
        keys = (
            ranks[tied_suffixes] * (n + 1)
            + ranks[np.minimum(tied_suffixes + prefix_length, n)]
        )
        prefix_length *= 2
    return suffix_array
