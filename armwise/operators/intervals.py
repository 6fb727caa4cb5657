"""Bootstrap confidence intervals for arm means and percentile differences."""

from functools import partial

from pyspark.sql import DataFrame

from armwise.functions import kernels
from armwise.functions.sql import aliased_columns
from armwise.operators.metrics import GROUP_KEYS
from armwise.operators.resampling import BOOTSTRAP_MEANS, Statistic
from armwise.operators.samples import Samples
from armwise.operators.significance import percentile_interval
from armwise.operators.values import contains_percentile, summarize


def bootstrap_arm_means(samples: Samples) -> DataFrame:
    """Return one row per arm, with the ``means`` of its bootstrap resamples."""
    unpivot_expr = "posexplode(array(resampled_a, resampled_b)) AS (arm, means)"
    return samples.draw(BOOTSTRAP_MEANS).selectExpr(*GROUP_KEYS, unpivot_expr)


def compute_arm_mean_intervals(samples: Samples) -> DataFrame:
    """Compute each arm's size and mean, with a bootstrap percentile interval."""
    unpivot_expr = (
        "stack(2, 0, n_a, mean_a, 1, n_b, mean_b) AS (arm, n_users, mean_value)"
    )
    interval_cols = aliased_columns(**percentile_interval("means", samples.settings))
    intervals = bootstrap_arm_means(samples).select(*GROUP_KEYS, "arm", *interval_cols)
    return (
        summarize(samples.values)
        .selectExpr(*GROUP_KEYS, unpivot_expr)
        .join(intervals, [*GROUP_KEYS, "arm"])
    )


def compute_percentile_differences(
    samples: Samples, percents: tuple[int, ...]
) -> DataFrame:
    """Compute both arms' exact percentiles and their differences, with bootstrap intervals."""
    shift_cols = [f"shift_{percent}" for percent in percents]
    percents_array = f"array({', '.join(map(str, percents))})"
    rescaled_shifts = f"transform(array({', '.join(shift_cols)}), shifts -> transform(shifts, x -> x / 1e6))"
    kernel = partial(kernels.percentile_shifts, percents=percents)
    intervals = (
        samples.draw(Statistic(kernel, shift_cols, {"by_percent": rescaled_shifts}))
        .selectExpr(
            *GROUP_KEYS,
            f"explode(map_from_arrays({percents_array}, by_percent)) AS (pct, shifts)",
        )
        .select(
            *GROUP_KEYS,
            "pct",
            *aliased_columns(**percentile_interval("shifts", samples.settings)),
        )
    )
    percentile_a, percentile_b = (
        f"min(value) FILTER (WHERE {contains_percentile('pct', f'below_{label}', f'count_{label}', f'n_{label}')})"
        for label in "ab"
    )
    return (
        samples.values.rows.selectExpr("*", f"explode({percents_array}) AS pct")
        .groupBy(*GROUP_KEYS, "pct")
        .agg(
            *aliased_columns(
                value_a=percentile_a,
                value_b=percentile_b,
                estimate=f"{percentile_b} - {percentile_a}",
            )
        )
        .join(intervals, [*GROUP_KEYS, "pct"])
    )
