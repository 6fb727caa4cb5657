"""Critical values and power of the two-sided t-test, for which Spark has no built-in functions.

These run on summary rows, one per experiment and metric. Both use the series expansion of the
incomplete beta function (Lenth 1989, "Cumulative distribution function of the non-central t").
"""

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np

_NORMAL = NormalDist()
_MAX_SAMPLE_SIZE = 2**63 - 1


def critical_value(df: float, alpha: float) -> float:
    """Return the two-sided critical value of Student's t at significance level ``alpha``."""
    return _search_threshold(
        lambda t: _t_tail_probability(t, df) <= alpha, _NORMAL.inv_cdf(1 - alpha / 2)
    )


def detectable_noncentrality(df: float, alpha: float, power: float) -> float:
    """Return the noncentrality parameter (true effect in standard errors) that gives ``power``."""
    t_crit = critical_value(df, alpha)
    return _search_threshold(
        lambda ncp: _t_test_power(ncp, t_crit, df) >= power,
        _normal_noncentrality(alpha, power),
    )


def required_size(effect: float, ratio: float, alpha: float, power: float) -> int:
    """Return the minimum control sample size, at least two, that achieves ``power``.

    ``effect`` is in standard deviations, and treatment is ``ratio`` times as large as control.
    """

    def achieves_power(size: int) -> bool:
        df = size * (1 + ratio) - 2
        ncp = effect * math.sqrt(size * ratio / (1 + ratio))
        # Near zero degrees of freedom the critical value overflows, and the test never rejects.
        return df > 0.05 and _t_test_power(ncp, critical_value(df, alpha), df) >= power

    z_test_size = (1 + 1 / ratio) * (_normal_noncentrality(alpha, power) / effect) ** 2
    lower_bound = max(1, math.floor(z_test_size) - 1)
    step = 1
    while not achieves_power(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step := step // 2:
        if not achieves_power(lower_bound + step):
            lower_bound += step
    return min(lower_bound + 1, _MAX_SAMPLE_SIZE)


def _normal_noncentrality(alpha: float, power: float) -> float:
    """Return the noncentrality that a z-test needs, which is a lower bound for the t-test."""
    z = _NORMAL.inv_cdf(1 - alpha / 2)
    return _search_threshold(
        lambda ncp: _NORMAL.cdf(ncp - z) + _NORMAL.cdf(-ncp - z) >= power, 1e-9
    )


def _t_tail_probability(t: float, df: float) -> float:
    if t * t < df:
        return 1 - _beta_terms(t * t / df, 0.5, df / 2, 200 + int(t * t)).sum()
    return _beta_terms(df / (t * t), df / 2, 0.5, 200).sum()


def _t_test_power(ncp: float, t_crit: float, df: float) -> float:
    # Cap the noncentrality to limit the series length; above the cap only ncp / t_crit matters.
    scale = min(1.0, 500 / ncp)
    t_crit = t_crit * scale
    poisson_mean = (ncp * scale) ** 2 / 2
    n_terms = int(poisson_mean + 12 * math.sqrt(poisson_mean)) + 40
    log_weights = np.append(
        0, np.log(poisson_mean / np.arange(1, n_terms + 1)).cumsum()
    )
    weights = np.exp(log_weights - log_weights.max())
    partial_sums = np.append(
        0, _beta_terms(t_crit**2 / df, 0.5, df / 2, n_terms).cumsum()
    )
    return (
        _t_tail_probability(t_crit, df) + (weights * partial_sums).sum() / weights.sum()
    )


def _beta_terms(odds: float, a: float, b: float, n_terms: int) -> np.ndarray:
    """Return the terms ``I(x; a + j, b) - I(x; a + j + 1, b)``, where ``x / (1 - x) = odds``.

    Either ``a`` or ``b`` must be 1/2.
    """
    log_x = -math.log1p(1 / odds)
    log_1mx = -math.log1p(odds)
    log_first = (
        a * log_x + b * log_1mx - math.log(a) - _log_beta_half(a if b == 0.5 else b)
    )
    j = np.arange(n_terms - 1)
    return np.exp(
        log_first + np.append(0, (log_x + np.log((a + b + j) / (a + 1 + j))).cumsum())
    )


def _log_beta_half(b: float) -> float:
    """Return ``log B(1/2, b)``, using Stirling's series for large ``b`` to avoid cancellation."""
    if b < 100:
        return math.lgamma(0.5) + math.lgamma(b) - math.lgamma(b + 0.5)
    return math.lgamma(0.5) - math.log(b) / 2 + b**-1 / 8 - b**-3 / 192 + b**-5 / 640


def _search_threshold(predicate: Callable[[float], bool], low: float) -> float:
    """Bisect for the smallest value above ``low`` (> 0) where a monotonic ``predicate`` is true."""
    while not predicate(2 * low):
        low *= 2
    high = 2 * low
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high
