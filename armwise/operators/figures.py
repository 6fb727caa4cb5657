"""Plot data for result figures: histograms, KDEs, ECDFs and markers.

A distribution is the ``sample`` of replicates for one experiment, metric and ``kind``. Its size is
the configured number of resamples and does not grow with the data.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline

from armwise.functions.arrays import quantile
from armwise.functions.sql import map_from_exprs, expr_columns, aliased_columns
from armwise.operators.metrics import GROUP_KEYS

DISTRIBUTION_KEY = [*GROUP_KEYS, "kind"]
CURVE_POINTS = 200


def collect_distributions(replicates: DataFrame, *kinds: str) -> DataFrame:
    """Unpivot replicates to one ``sample`` per ``kind``, with all kinds concatenated in ``together``."""
    samples_expr = (
        f"explode({map_from_exprs({kind: kind for kind in kinds})}) AS (kind, sample)"
    )
    return replicates.selectExpr(
        *GROUP_KEYS, samples_expr, f"concat({', '.join(kinds)}) AS together"
    )


def compute_histogram(samples: DataFrame, shared: bool = False) -> DataFrame:
    """Compute density histograms with equal-width bins, including empty bins.

    With ``shared``, all kinds of an experiment and metric use the same bins. The bin count is the
    greater of Sturges' rule and the Freedman-Diaconis rule, with the latter capped at twice the
    square-root rule.
    """
    source_col = "together" if shared else "sample"
    stats_cols = expr_columns(
        size=f"size({source_col})",
        low=f"array_min({source_col})",
        high=f"array_max({source_col})",
        spread=f"{quantile(source_col, 0.75)} - {quantile(source_col, 0.25)}",
    )
    freedman_diaconis_bins = "try_divide((high - low) * cbrt(size), 2 * spread)"
    n_bins = f"ceil(greatest(least({freedman_diaconis_bins}, 2 * sqrt(size)), log2(size) + 1))"
    bin_spec = {
        "low": "if(low < high, low, low - 0.5D)",
        "high": "if(low < high, high, high + 0.5D)",
        "bins": f"int(if(low < high, {n_bins}, 1))",
    }
    bin_width = "((high - low) / bins)"
    bin_indices = (
        f"transform(sample, x -> least(int((x - low) / {bin_width}) + 1, bins))"
    )
    result_cols = aliased_columns(
        bin_lo=f"low + (bin - 1) * {bin_width}",
        bin_hi=f"if(bin < bins, low + bin * {bin_width}, high)",
        n_values="count - 1",
        density=f"(count - 1) / n / {bin_width}",
    )
    # Add one placeholder row per bin so that empty bins appear, then subtract it from the count.
    return (
        samples.withColumns(stats_cols)
        .withColumns(expr_columns(**bin_spec, n="size(sample)"))
        .selectExpr(
            *DISTRIBUTION_KEY,
            *bin_spec,
            "n",
            f"explode({bin_indices} || sequence(1, bins)) AS bin",
        )
        .groupBy(*DISTRIBUTION_KEY, *bin_spec, "n", "bin")
        .count()
        .select(*DISTRIBUTION_KEY, "bin", *result_cols)
    )


def compute_kde(samples: DataFrame) -> DataFrame:
    """Compute Gaussian KDEs with Scott's bandwidth. Constant distributions produce no rows."""

    @arrow_udf("array<struct<point_no: int, x: double, density: double>>")
    def kde_udf(batch: pa.Array) -> pa.Array:
        point_type = pa.struct(
            {"point_no": pa.int32(), "x": pa.float64(), "density": pa.float64()}
        )
        return pa.array(
            [_gaussian_kde_points(sample.values.to_numpy()) for sample in batch],
            pa.list_(point_type),
        )

    return samples.select(*DISTRIBUTION_KEY, inline(kde_udf("sample")))


def _gaussian_kde_points(sample: np.ndarray) -> list[tuple[int, float, float]]:
    centres, counts = np.unique(sample, return_counts=True)
    grid = np.linspace(centres[0], centres[-1], CURVE_POINTS if len(centres) > 1 else 0)
    bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
    norm_factor = len(sample) * bandwidth * math.sqrt(2 * math.pi)
    return [
        (
            point_no,
            x,
            (counts * np.exp(-0.5 * ((x - centres) / bandwidth) ** 2)).sum()
            / norm_factor,
        )
        for point_no, x in enumerate(grid, 1)
    ]


def compute_ecdf(samples: DataFrame) -> DataFrame:
    """Compute the empirical CDF of each distribution at its distinct values."""
    cumulative_counts = "filter(sequence(1, size(sample)), n -> sample[n - 1] IS DISTINCT FROM get(sample, n))"
    step_struct = """(
        sample[n - 1] AS value,
        bigint(n - coalesce(get(ends, place - 1), 0)) AS n_values,
        n / size(sample) AS cum_share
    )"""
    return (
        samples.withColumns(expr_columns(sample="sort_array(sample)"))
        .withColumns(expr_columns(ends=cumulative_counts))
        .selectExpr(
            *DISTRIBUTION_KEY, f"inline(transform(ends, (n, place) -> {step_struct}))"
        )
    )


def build_plot_markers(results: DataFrame) -> DataFrame:
    """Return the vertical line positions and title p-value for each tested result's figure."""
    marker_cols = ["null_value", "estimate AS point", "ci_lo", "ci_hi"]
    tested = results.where("estimate IS NOT NULL")
    return tested.selectExpr(
        *GROUP_KEYS, "test_name", *marker_cols, "abs_p_value AS title_p"
    )
