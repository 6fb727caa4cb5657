"""Count and rank pairwise differences between two sorted arms without materialising the pairs."""

from typing import NamedTuple

import numpy as np


class ArmValueCounts(NamedTuple):
    """An arm's values in ascending order, with the user count for each."""

    values: np.ndarray
    counts: np.ndarray

    def users_from(self) -> np.ndarray:
        """Return suffix sums of the counts (users at or after each index), with a trailing 0."""
        return np.append(self.counts[::-1].cumsum()[::-1], 0)


def count_pairs_up_to(limit: float, a: ArmValueCounts, b: ArmValueCounts) -> int:
    """Count the user pairs whose difference, ``b`` minus ``a``, is at most ``limit``."""
    return int(b.counts @ a.users_from()[np.searchsorted(a.values, b.values - limit)])


def kth_difference(k: int, a: ArmValueCounts, b: ArmValueCounts) -> float:
    """Find the k-th smallest difference of integer values, ``b`` minus ``a``, by binary search."""
    low = int(b.values[0] - a.values[-1])
    high = int(b.values[-1] - a.values[0])
    while low < high:
        mid = (low + high) // 2
        low, high = (
            (low, mid) if count_pairs_up_to(float(mid), a, b) >= k else (mid + 1, high)
        )
    return float(low)
