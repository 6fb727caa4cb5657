"""A/A tests that estimate false positive rates from random 50/50 splits of the control arm."""

from pyspark.sql import DataFrame

from armwise.functions import kernels
from armwise.functions.sql import map_from_exprs, expr_columns, aliased_columns
from armwise.operators.inference import with_rank_test, with_welch_t
from armwise.operators.metrics import GROUP_KEYS
from armwise.operators.resampling import Statistic, resample
from armwise.operators.significance import MANN_WHITNEY, T_TEST
from armwise.operators.values import count_values, to_micros, rank_values, summarize
from armwise.scratch import materialize_lookup_table, materialize
from armwise.settings import Settings

_PARTIAL_SUM_COLUMNS = ["total_a", "total_b", "squares_a", "squares_b", "rank_sum"]
_AA_SPLIT_STATISTIC = Statistic(
    kernels.control_halves,
    _PARTIAL_SUM_COLUMNS,
    {name: name for name in _PARTIAL_SUM_COLUMNS},
)


def estimate_false_positive_rates(
    user_metrics: DataFrame, settings: Settings, n_splits: int = 2_000
) -> DataFrame:
    """Return the fraction of A/A splits that are significant under Welch's and Mann-Whitney tests.

    Each rate should be close to alpha. Requires at least four control users. Undefined p-values
    count as not significant.
    """
    ranked_values = rank_values(
        _subtract_group_min(count_values(user_metrics.where("arm = 0")))
    ).where("n_a >= 4")
    size_cols = aliased_columns(n_users="n_a", n_a="n_a DIV 2", n_b="n_a - n_a DIV 2")
    group_stats = summarize(ranked_values).select(
        *GROUP_KEYS, "magnitude", "untied", *size_cols
    )
    u_statistic = "rank_sum - n_a * ((n_a + 1) / 2)"
    split_stats = (
        resample(ranked_values, [_AA_SPLIT_STATISTIC], settings.seed, n_splits)
        .join(group_stats, GROUP_KEYS)
        .selectExpr(
            *group_stats.columns,
            f"inline(arrays_zip({', '.join(_PARTIAL_SUM_COLUMNS)}))",
        )
        .withColumns(
            expr_columns(
                **_aa_split_moments("a"),
                **_aa_split_moments("b"),
                u_statistic=u_statistic,
            )
        )
    )
    welch_results = with_welch_t(split_stats, settings).withColumnRenamed(
        "p_value", "welch_p_value"
    )
    p_values = map_from_exprs(
        {T_TEST.name: "welch_p_value", MANN_WHITNEY.name: "p_value"}
    )
    return (
        with_rank_test(welch_results)
        .selectExpr(*GROUP_KEYS, "n_users", f"explode({p_values}) AS (test_name, p)")
        .groupBy(*GROUP_KEYS, "test_name", "n_users")
        .agg(
            *aliased_columns(
                false_positive_rate=f"count_if(p <= {settings.alpha}D) / {n_splits}"
            )
        )
    )


def _subtract_group_min(value_counts: DataFrame) -> DataFrame:
    """Subtract each group's minimum to keep sums of squares precise. Both tests are shift-invariant."""
    counts = materialize(value_counts)
    group_mins = materialize_lookup_table(
        counts.groupBy(GROUP_KEYS).agg(*aliased_columns(lowest="min(value)"))
    )
    fixed_point_diff = f"({to_micros('value')} - {to_micros('lowest')}) / 1e6"
    shifted_value = (
        f"if(value % 1 = 0 AND lowest % 1 = 0, value - lowest, {fixed_point_diff})"
    )
    return (
        counts.join(group_mins, GROUP_KEYS)
        .withColumns(expr_columns(value=shifted_value))
        .drop("lowest")
    )


def _aa_split_moments(label: str) -> dict[str, str]:
    """Build one A/A arm's mean and variance expressions, left in micros as the tests are scale-invariant."""
    sum_sq_deviations = f"(squares_{label} - total_{label} * total_{label} / n_{label})"
    rounding_tolerance = f"1e-14 * n_{label} * pow(magnitude * 1e6, 2)"
    variance = f"if({sum_sq_deviations} > {rounding_tolerance}, {sum_sq_deviations} / (n_{label} - 1), 0)"
    return {f"mean_{label}": f"total_{label} / n_{label}", f"var_{label}": variance}
