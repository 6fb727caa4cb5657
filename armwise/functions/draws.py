"""Random sampling from one block of a population that is partitioned across tasks.

Users are sorted by value, and each block holds a contiguous slice of them. To find how many of a
replicate's draws fall in its slice, a block repeatedly bisects the population and randomly splits
the draws between the halves. Each split is seeded by its index range, so all blocks compute the
same split without coordination, and their draw counts sum exactly to the total.

Within a block, users with the same value are sampled as a group, so cost scales with the number
of distinct values rather than the number of users. Every result is an array over replicates.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# Once this many users share a value, sampling one count is cheaper than sampling each user.
_FREQUENT_VALUE_THRESHOLD = 12
# Approximate number of cells per sampling batch, sized to fit in the CPU cache.
_BATCH_CELLS = 2**16
# Users with infrequent values are sampled in pools of this size.
_POOL_SIZE = 2_048
# NumPy's hypergeometric sampler requires both group sizes to be below this limit.
_HYPERGEOMETRIC_LIMIT = 10**9

SplitSampler = Callable[[np.random.Generator, int, int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PopulationSlice:
    """One block's slice of a population, and the replicates to draw from it.

    Attributes:
        counts: Number of users with each of the block's values.
        start: Number of users in the preceding blocks.
        population: Number of users in all blocks.
        replicates: Number of replicates to draw.
        stream: Key of the random stream. Must be the same for all blocks of a population.
    """

    counts: np.ndarray
    start: int
    population: int
    replicates: int
    stream: tuple

    def generator(self, *key: object) -> np.random.Generator:
        """Return an RNG seeded only by the stream and ``key``, so retries are deterministic."""
        digest = hashlib.sha256(ascii((self.stream, key)).encode()).digest()
        return np.random.Generator(np.random.SFC64(int.from_bytes(digest, "big")))

    def crowds_and_singles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of frequent values, and the value index of each remaining user."""
        is_frequent = self.counts >= _FREQUENT_VALUE_THRESHOLD
        indices = np.arange(len(self.counts))
        return indices[is_frequent], np.repeat(
            indices, np.where(is_frequent, 0, self.counts)
        )


class BlockResampler:
    """Draw one block's part of full-size bootstrap resamples of the whole population.

    Call either ``sums`` or ``counts``, and only once. Both consume the same random stream.
    """

    def __init__(self, pop_slice: PopulationSlice) -> None:
        self.drawn_before, draws = _allocate_draws(
            pop_slice, pop_slice.population, _split_with_replacement
        )
        self._random = pop_slice.generator("within", pop_slice.start)
        self._width = len(pop_slice.counts)
        self._crowds, self._singles = pop_slice.crowds_and_singles()
        group_sizes = np.append(len(self._singles), pop_slice.counts[self._crowds])
        group_draws = self._random.multinomial(
            draws, group_sizes / max(group_sizes.sum(), 1)
        )
        self._single_draws = group_draws[:, 0]
        self._crowd_draws = group_draws[:, 1:]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of the sampled values for each replicate."""
        sums = (self._crowd_draws * values[self._crowds]).sum(axis=1)
        infrequent_values = values[self._singles]
        for rows, draws, indices in self._batches():
            offsets = (draws.cumsum() - draws)[draws > 0]
            sums[rows][draws > 0] += np.add.reduceat(
                infrequent_values.take(indices), offsets
            )
        return sums

    def counts(self) -> Iterator[np.ndarray]:
        """Yield batches of draw counts per value, as matrices with one row per replicate."""
        for rows, draws, indices in self._batches():
            cells = self._singles.take(indices)
            cells += np.repeat(np.arange(len(draws)) * self._width, draws)
            counts = np.bincount(cells, minlength=len(draws) * self._width).reshape(
                len(draws), -1
            )
            counts[:, self._crowds] = self._crowd_draws[rows]
            yield counts

    def _batches(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        batch_size = max(1, _BATCH_CELLS // self._width)
        for start in range(0, len(self._single_draws), batch_size):
            rows = slice(start, start + batch_size)
            draws = self._single_draws[rows]
            yield rows, draws, _sample_indices(
                self._random, len(self._singles), draws.sum()
            )


def allocate_bootstrap_draws(pop_slice: PopulationSlice) -> np.ndarray:
    """Return how many draws of each full-size bootstrap resample fall in the slice."""
    return _allocate_draws(pop_slice, pop_slice.population, _split_with_replacement)[1]


def sample_subset_sums(
    pop_slice: PopulationSlice, size: int, weights: np.ndarray
) -> np.ndarray:
    """Sample ``size`` users from the population without replacement and return this block's sums.

    ``weights`` has a row for each sum and a column for each of the block's values.
    """
    _, draws_left = _allocate_draws(pop_slice, size, split_without_replacement)
    random = pop_slice.generator("within", pop_slice.start)
    users_left = int(pop_slice.counts.sum())

    def draw_from_group(group_size: int) -> np.ndarray:
        nonlocal draws_left, users_left
        draws = split_without_replacement(
            random, group_size, users_left - group_size, draws_left
        )
        draws_left, users_left = draws_left - draws, users_left - group_size
        return draws

    frequent_indices, infrequent_indices = pop_slice.crowds_and_singles()
    sums = np.zeros((len(weights), pop_slice.replicates))
    for index in frequent_indices:
        sums += weights[:, [index]] * draw_from_group(pop_slice.counts[index])
    for start in range(0, len(infrequent_indices), _POOL_SIZE):
        pool = infrequent_indices[start : start + _POOL_SIZE]
        masks = _sample_subset_masks(random, len(pool), draw_from_group(len(pool)))
        sums += [np.einsum("ru,u->r", masks, weight[pool]) for weight in weights]
    return sums


def split_without_replacement(
    random: np.random.Generator, left: int, right: int, draws: np.ndarray
) -> np.ndarray:
    """Sample how many of ``draws`` distinct users are in the first ``left`` of ``left + right``."""
    if max(left, right) < _HYPERGEOMETRIC_LIMIT:
        return random.hypergeometric(left, right, draws)
    # Bernoulli sampling gives a uniform subset of random size. If it is too large, continue
    # sampling within it; otherwise accept it and continue with the unselected users.
    group_sizes = np.array([[left], [right]]).repeat(len(draws), axis=1)
    left_count = np.zeros_like(draws)
    while draws.any():
        sampled = random.binomial(
            group_sizes, draws / np.maximum(group_sizes.sum(axis=0), 1)
        )
        accept = sampled.sum(axis=0) <= draws
        left_count = left_count + accept * sampled[0]
        draws = draws - accept * sampled.sum(axis=0)
        group_sizes = np.where(accept, group_sizes - sampled, sampled)
    return left_count


def _sample_indices(random: np.random.Generator, n_users: int, size: int) -> np.ndarray:
    """Sample uniform indices below ``n_users``, using 16 random bits where possible for speed."""
    indices = _random_bits(random, size, np.uint16) // max(0xFFFF // max(n_users, 1), 1)
    rejected = (
        np.flatnonzero(indices >= n_users) if n_users <= 0xFFFF else np.arange(size)
    )
    indices = indices.astype(np.intp)
    indices[rejected] = random.integers(n_users, size=len(rejected))
    return indices


def _sample_subset_masks(
    random: np.random.Generator, n_users: int, sizes: np.ndarray
) -> np.ndarray:
    """Return one boolean mask per entry in ``sizes``, selecting that many users uniformly.

    Bernoulli sampling approximates the target size, then random users are added or removed until
    it is exact. Both steps treat all users equally. The initial probability is biased in the
    direction that makes the correction converge faster.
    """
    fraction = sizes / n_users
    probability = fraction + 4 * (2 * fraction - 1) * np.sqrt(
        fraction * (1 - fraction) / n_users
    )
    random_bytes = _random_bits(random, len(sizes) * n_users, np.uint8).reshape(
        -1, n_users
    )
    masks = random_bytes < np.rint(256 * probability).astype(np.int16)[:, None]
    deficit = sizes - np.bitwise_count(np.packbits(masks, axis=1)).sum(
        axis=1, dtype=int
    )
    rows = np.arange(len(sizes))
    while deficit.any():
        rows = rows[deficit != 0]
        deficit = deficit[deficit != 0]
        cells = rows * n_users + random.integers(n_users, size=len(rows))
        to_add = deficit > 0
        deficit = deficit + masks.take(cells) - to_add
        masks.put(cells, to_add)
    return masks


def _random_bits(random: np.random.Generator, size: int, dtype: type) -> np.ndarray:
    return random.bit_generator.random_raw(size * dtype().nbytes // 8 + 1).view(dtype)[
        :size
    ]


def _split_with_replacement(
    random: np.random.Generator, left: int, right: int, draws: np.ndarray
) -> np.ndarray:
    return random.binomial(draws, left / (left + right))


def _allocate_draws(
    pop_slice: PopulationSlice, size: int, sampler: SplitSampler
) -> tuple[np.ndarray, np.ndarray]:
    """Return how many of ``size`` draws from the population fall before and within the slice."""

    def count_draws_before(position: int) -> np.ndarray:
        low, high = 0, pop_slice.population
        in_range = np.full(pop_slice.replicates, size)
        before = np.zeros_like(in_range)
        while low < position < high:
            mid = (low + high) // 2
            left = sampler(
                pop_slice.generator("split", low, high), mid - low, high - mid, in_range
            )
            if position < mid:
                high, in_range = mid, left
            else:
                low = mid
                before = before + left
                in_range = in_range - left
        return before + in_range if position == high else before

    before = count_draws_before(pop_slice.start)
    return (
        before,
        count_draws_before(pop_slice.start + int(pop_slice.counts.sum())) - before,
    )
