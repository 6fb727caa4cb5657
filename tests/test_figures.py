"""Test histogram, KDE and ECDF tables against NumPy reference calculations."""

import numpy as np
import pytest

from armwise.operators import figures
from tests.support import assert_same_rows, make_df

RNG = np.random.default_rng(2)
SAMPLES = {
    ("smooth", "one"): RNG.normal(size=1_000),
    ("smooth", "other"): RNG.normal(3, size=120),
    ("spike", "one"): np.append(np.zeros(97), [-1.37, 0.513, 40.1, 7.7]),
    ("spike", "other"): np.array([0.5, 1.0]),
    ("constant", "one"): np.full(10, 2.0),
    ("constant", "other"): np.full(3, 2.0),
}


@pytest.fixture(scope="module")
def values(spark):
    names = {name for name, _ in SAMPLES}
    rows = [(name, "m", SAMPLES[name, "one"], SAMPLES[name, "other"]) for name in names]
    schema = "experiment string, metric string, one array<double>, other array<double>"
    return figures.collect_distributions(make_df(spark, rows, schema), "one", "other")


@pytest.mark.parametrize("shared", [False, True])
def test_histogram_matches_numpy(values, shared):
    expected = []
    for (name, kind), sample in SAMPLES.items():
        pooled = np.concatenate(
            [array for key, array in SAMPLES.items() if key[0] == name]
        )
        edges = np.histogram_bin_edges(pooled if shared else sample, "auto")
        counts, _ = np.histogram(sample, edges)
        densities, _ = np.histogram(sample, edges, density=True)
        bins = enumerate(zip(edges, edges[1:], counts, densities), 1)
        expected += [
            (name, "m", kind, bin_no, *bin_stats) for bin_no, bin_stats in bins
        ]
    assert_same_rows(figures.compute_histogram(values, shared), expected)


def test_kde_matches_numpy(values):
    expected = []
    for (name, kind), sample in SAMPLES.items():
        if name != "constant":
            bandwidth = sample.std(ddof=1) / len(sample) ** 0.2
            for point_no, x in enumerate(
                np.linspace(sample.min(), sample.max(), 200), 1
            ):
                kernels = np.exp(-((x - sample) ** 2) / (2 * bandwidth**2)) / (
                    bandwidth * np.sqrt(2 * np.pi)
                )
                expected.append((name, "m", kind, point_no, x, kernels.mean()))
    assert_same_rows(figures.compute_kde(values), expected)


def test_ecdf_matches_numpy(values):
    expected = [
        (name, "m", kind, value, (sample == value).sum(), (sample <= value).mean())
        for (name, kind), sample in SAMPLES.items()
        for value in np.unique(sample)
    ]
    assert_same_rows(figures.compute_ecdf(values), expected)
