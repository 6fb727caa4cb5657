"""Exact resampling distributions for small samples, computed by enumerating every outcome."""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement, product

import numpy as np

Distribution = dict[float, float]


def resamples(values: Sequence[float]) -> list[tuple[np.ndarray, float]]:
    """Return every distinct same-size resample with replacement, and its probability."""
    n, counts = len(values), Counter(values)
    outcomes = []
    for sample in combinations_with_replacement(sorted(counts), n):
        weights = (
            (counts[v] / n) ** k / math.factorial(k) for v, k in Counter(sample).items()
        )
        outcomes.append((np.array(sample), math.factorial(n) * math.prod(weights)))
    return outcomes


def bootstrap(statistic: Callable[..., float], *arms: Sequence[float]) -> Distribution:
    """Return the bootstrap distribution of a statistic, resampling each arm independently."""
    distribution = Counter()
    for outcome in product(*map(resamples, arms)):
        samples, probabilities = zip(*outcome)
        distribution[round(statistic(*samples), 9)] += math.prod(probabilities)
    return distribution


def enumerate_splits(
    values: Sequence[float], size: int
) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Return every distinct split into ``size`` values and the rest, and its probability."""
    distinct, counts = np.unique(values, return_counts=True)
    return [
        (
            np.repeat(distinct, selected_counts),
            np.repeat(distinct, counts - selected_counts),
            math.prod(map(math.comb, counts, selected_counts))
            / math.comb(len(values), size),
        )
        for selected_counts in product(*(range(count + 1) for count in counts))
        if sum(selected_counts) == size
    ]


def permutation(a: Sequence[float], b: Sequence[float]) -> Distribution:
    """Return the permutation distribution of the difference in means."""
    distribution = Counter()
    for permuted_a, permuted_b, probability in enumerate_splits([*a, *b], len(a)):
        distribution[round(mean_diff(permuted_a, permuted_b), 9)] += probability
    return distribution


def mean_diff(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the treatment mean minus the control mean."""
    return float(np.mean(b) - np.mean(a))


def a12(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the Vargha-Delaney A12 effect size: P(control > treatment) + 0.5 * P(tie)."""
    return float((np.sign(np.subtract.outer(a, b)).mean() + 1) / 2)


def quantile(distribution: Distribution, level: float) -> float:
    """Return the smallest value whose cumulative probability is at least ``level``."""
    values = sorted(distribution)
    return values[
        np.searchsorted(np.cumsum([distribution[value] for value in values]), level)
    ]


def ks_distance(replicates: Sequence[float], distribution: Distribution) -> float:
    """Return the Kolmogorov-Smirnov distance between the replicates and the exact distribution."""
    values = np.array(sorted(distribution))
    pmf = np.array([distribution[value] for value in values])
    ecdf_left, ecdf_right = (
        np.searchsorted(np.sort(replicates), values + shift) / len(replicates)
        for shift in (-1e-8, 1e-8)
    )
    return max(
        abs(ecdf_right - pmf.cumsum()).max(), abs(ecdf_left - pmf.cumsum() + pmf).max()
    )


def matches_percentile_interval(
    distribution: Distribution, low: float, high: float
) -> bool:
    """Check that the bounds are the 6% and 94% quantiles, within the error of 10,000 replicates."""
    return all(
        quantile(distribution, level - 0.012) - 1e-8
        <= bound
        <= quantile(distribution, level + 0.012) + 1e-8
        for level, bound in ((0.06, low), (0.94, high))
    )


def t_tail(t: float, dof: float, noncentrality: float = 0.0) -> float:
    """Return the two-sided tail probability of a noncentral t, by numerical integration."""
    log_scale = np.linspace(
        -40 / dof - 9 / math.sqrt(dof), min(4, 9 / math.sqrt(dof)), 6_000
    )
    weights = np.exp(dof * (log_scale - np.expm1(2 * log_scale) / 2))
    thresholds = abs(t) * np.exp(log_scale)
    tails = [
        math.erfc((x - noncentrality) / 2**0.5)
        + math.erfc((x + noncentrality) / 2**0.5)
        for x in thresholds
    ]
    return float(weights @ tails / weights.sum() / 2)


def welch_p_value(a: np.ndarray, b: np.ndarray) -> float:
    """Return the two-sided p-value of Welch's t-test, or NaN if both arms are constant."""
    if np.ptp(a) == np.ptp(b) == 0:
        return math.nan
    se_sq_a = a.var(ddof=1) / len(a)
    se_sq_b = b.var(ddof=1) / len(b)
    dof = (se_sq_a + se_sq_b) ** 2 / (
        se_sq_a**2 / (len(a) - 1) + se_sq_b**2 / (len(b) - 1)
    )
    return t_tail(mean_diff(a, b) / math.sqrt(se_sq_a + se_sq_b), dof)


def rank_p_value(a: np.ndarray, b: np.ndarray) -> float:
    """Return the Mann-Whitney U p-value with tie and continuity corrections."""
    n, n_pairs = len(a) + len(b), len(a) * len(b)
    tie_term = sum(count**3 - count for count in Counter([*a, *b]).values())
    sigma = math.sqrt(n_pairs / 12 * (n + 1 - tie_term / (n * (n - 1))))
    u_deviation = abs(a12(a, b) - 0.5) * n_pairs - 0.5
    return min(1.0, math.erfc(u_deviation / sigma / 2**0.5)) if sigma else 1.0
