"""Compute one block's contribution to each replicate of a resampled statistic.

Every kernel returns partial results that Spark sums over the blocks of an experiment and metric.
"""

import math
from dataclasses import dataclass, replace
from itertools import combinations, islice

import numpy as np

from armwise.functions.draws import BlockResampler, PopulationSlice, sample_subset_sums


@dataclass(frozen=True)
class Block:
    """Consecutive distinct values of one experiment and metric, and a range of replicates.

    Attributes:
        values: The values, in ascending order.
        a: The control users with these values.
        b: The treatment users with these values.
        magnitude: The maximum absolute value across all blocks.
        replicates: The 1-based indices of the replicates to draw.
        resamples: The total number of replicates across all ranges.
    """

    values: np.ndarray
    a: PopulationSlice
    b: PopulationSlice
    magnitude: float
    replicates: range
    resamples: int


def arm_sums(block: Block) -> list[np.ndarray]:
    """Return each arm's sum for each bootstrap resample."""
    return [
        _quantize_for_exact_sum(
            BlockResampler(arm).sums(block.values), arm.population * block.magnitude
        )
        for arm in (block.a, block.b)
    ]


def arm_sums_and_wins(block: Block) -> list[np.ndarray]:
    """Return ``arm_sums`` and control's Mann-Whitney U statistic.

    U counts the resampled pairs in which control is greater, with ties counting as half.
    """
    a = BlockResampler(block.a)
    b = BlockResampler(block.b)
    batches = []
    for counts_a, counts_b in zip(a.counts(), b.counts()):
        wins_or_ties = np.einsum(
            "rv,rv->r", counts_a, counts_b.cumsum(axis=1), dtype=float
        )
        ties = np.einsum("rv,rv->r", counts_a, counts_b, dtype=float)
        sums = [
            np.einsum("rv,v->r", counts, block.values)
            for counts in (counts_a, counts_b)
        ]
        batches.append([*sums, wins_or_ties - ties / 2, counts_a.sum(axis=1)])
    sum_a, sum_b, block_wins, draws_a = np.hstack(batches)
    return [
        _quantize_for_exact_sum(sum_a, block.a.population * block.magnitude),
        _quantize_for_exact_sum(sum_b, block.b.population * block.magnitude),
        _quantize_for_exact_sum(
            block_wins + draws_a * b.drawn_before,
            block.a.population * block.b.population,
        ),
    ]


def shuffled_sums(block: Block) -> list[np.ndarray]:
    """Return each arm's sum under permuted arm labels, and 1 if all permutations are enumerated."""
    a, b = block.a, block.b
    pooled = PopulationSlice(
        counts=a.counts + b.counts,
        start=a.start + b.start,
        population=a.population + b.population,
        replicates=a.replicates,
        stream=(*a.stream, "shuffle"),
    )
    total = (pooled.counts * block.values).sum()
    n = pooled.population
    is_exact = n <= block.resamples and math.comb(n, b.population) <= block.resamples
    if is_exact:
        sum_b = _exact_permutation_sums(block, pooled)
    else:
        (sum_b,) = sample_subset_sums(pooled, b.population, block.values[None])
    bound = n * block.magnitude
    return [
        _quantize_for_exact_sum(total - sum_b, bound),
        _quantize_for_exact_sum(sum_b, bound),
        np.ones(1) * is_exact,
    ]


def _exact_permutation_sums(block: Block, pooled: PopulationSlice) -> np.ndarray:
    """Return the treatment sum of the permutation at each replicate index, until none remain."""
    local_values = np.repeat(block.values, pooled.counts)
    padded = np.pad(
        local_values,
        (pooled.start, pooled.population - pooled.start - len(local_values)),
    )
    subsets = combinations(padded.tolist(), block.b.population)
    batch = islice(subsets, block.replicates.start - 1, block.replicates.stop - 1)
    return np.array([math.fsum(subset) for subset in batch])


def percentile_shifts(block: Block, percents: tuple[int, ...]) -> list[np.ndarray]:
    """Return bootstrap percentile differences, treatment minus control, for each of ``percents``.

    The k-th smallest of n uniform draws follows Beta(k, n - k + 1), so a single draw gives the
    position of a resample's percentile. The block containing that position contributes its value.
    """

    def sample_percentile(arm: PopulationSlice, percent: int) -> np.ndarray:
        n = arm.population
        k = -(-percent * arm.population // 100)
        fraction = arm.generator("percentile", percent).beta(
            k, n - k + 1, arm.replicates
        )
        position = np.minimum(np.floor(fraction * n), n - 1) - arm.start
        index = np.searchsorted(
            np.append(0, arm.counts.cumsum()), position, side="right"
        )
        return np.pad(block.values, 1)[index]

    return [
        sample_percentile(block.b, percent) - sample_percentile(block.a, percent)
        for percent in percents
    ]


def control_halves(block: Block) -> list[np.ndarray]:
    """Randomly split the control arm in half.

    Returns each half's sum, each half's sum of squares, and the first half's rank sum.
    """
    control = replace(block.a, stream=(*block.a.stream, "halves"))
    n, counts = control.population, control.counts
    ranks = control.start + counts.cumsum() - (counts - 1) / 2
    weights = np.stack([block.values, block.values**2, ranks])
    first_half = sample_subset_sums(control, n // 2, weights)
    second_half = (weights * counts).sum(axis=1, keepdims=True) - first_half
    return [
        _quantize_for_exact_sum(first_half[0], n * block.magnitude),
        _quantize_for_exact_sum(second_half[0], n * block.magnitude),
        _quantize_for_exact_sum(first_half[1], n * block.magnitude**2),
        _quantize_for_exact_sum(second_half[1], n * block.magnitude**2),
        _quantize_for_exact_sum(first_half[2], n * n),
    ]


def _quantize_for_exact_sum(values: np.ndarray, bound: float) -> np.ndarray:
    """Quantize values so that all sums up to ``bound`` are exact and thus order-independent."""
    step = np.spacing(2.0 * bound)
    return np.rint(values / step) * step
