"""Hypothesis tests, each run across all experiments and metrics at once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from armwise.concurrency import run_concurrently
from armwise.functions.arrays import count_where, mean, quantile, variance
from armwise.functions.moments import DELTA
from armwise.functions.sql import map_from_exprs, expr_columns, aliased_columns, quoted
from armwise.operators import inference
from armwise.operators.decisions import with_decision
from armwise.operators.metrics import GROUP_KEYS, fill_missing_metrics
from armwise.operators.resampling import (
    BOOTSTRAP_A12,
    BOOTSTRAP_MEANS,
    PERMUTATIONS,
    Statistic,
)
from armwise.operators.samples import Samples
from armwise.operators.stacking import union_by_name
from armwise.scratch import materialize
from armwise.settings import Settings

EVIDENCE_COLUMNS = ["estimate", "p_value", "ci_lo", "ci_hi"]
DECISION_COLUMNS = ["decision", "direction", "reason_code"]
RESULT_COLUMNS = [
    *GROUP_KEYS,
    "test_name",
    "n_a",
    "n_b",
    *EVIDENCE_COLUMNS,
    *DECISION_COLUMNS,
    "reason",
]

# Means that differ by less than this are treated as equal.
ROUNDING_TOLERANCE = "magnitude * 1e-14"


@dataclass(frozen=True)
class SignificanceTest:
    """A hypothesis test that can be included in an analysis.

    Attributes:
        name: Test name shown in the results.
        evidence: Returns ``experiment``, ``metric`` and ``EVIDENCE_COLUMNS`` wherever the test
            applies. Extra columns are passed through; ``required_n`` sets a minimum arm size.
        null_value: Value of the estimate under the null hypothesis.
        statistics: Statistics the test needs, declared so that all can be resampled in one pass.
    """

    name: str
    evidence: Callable[[Samples], DataFrame]
    null_value: float = 0.0
    statistics: tuple[Statistic, ...] = ()


def get_required_statistics(tests: Sequence[SignificanceTest]) -> list[Statistic]:
    """Return the distinct statistics required by the tests."""
    return list(
        dict.fromkeys(statistic for test in tests for statistic in test.statistics)
    )


def may_need_extra_resamples(
    tests: Sequence[SignificanceTest], samples: Samples
) -> bool:
    """Return whether ``tests`` includes the classic t-test, which may need extra resamples."""
    return T_TEST in tests and not samples.settings.corrected


def run_tests(
    samples: Samples, experiments: DataFrame, tests: Sequence[SignificanceTest]
) -> DataFrame:
    """Return a result and decision per experiment, metric and test, including empty groups."""
    experiments, _ = run_concurrently(
        experiments.sparkSession,
        partial(materialize, experiments),
        partial(
            samples.prepare,
            *get_required_statistics(tests),
            extended=may_need_extra_resamples(tests, samples),
        ),
    )
    test_results = (
        test.evidence(samples).withColumns(expr_columns(test_name=quoted(test.name)))
        for test in tests
    )
    sample_sizes = samples.summary.select(*GROUP_KEYS, "n_a", "n_b")
    null_values = map_from_exprs({test.name: f"{test.null_value}D" for test in tests})
    test_grid = fill_missing_metrics(
        experiments, samples.metrics, sample_sizes
    ).selectExpr("*", f"explode({null_values}) AS (test_name, null_value)")
    return with_decision(
        test_grid.join(
            union_by_name(*test_results), [*GROUP_KEYS, "test_name"], "left"
        ),
        samples.settings,
    )


def percentile_interval(replicates: str, settings: Settings) -> dict[str, str]:
    """Build ``ci_lo`` and ``ci_hi`` expressions for the ``1 - alpha`` percentile interval."""
    tail_prob = settings.alpha / 2
    return {
        "ci_lo": quantile(replicates, tail_prob),
        "ci_hi": quantile(replicates, 1 - tail_prob),
    }


def bootstrap_evidence(samples: Samples) -> DataFrame:
    """Run a bootstrap test of the difference in means.

    The classic p-value is the fraction of replicates at or above the estimate, which is near 0.5
    regardless of the effect. The corrected p-value first centres the replicates on zero.
    """
    if samples.settings.corrected:
        is_extreme = f"abs(x - {DELTA}) >= abs({DELTA}) - {ROUNDING_TOLERANCE}"
        n_extreme = count_where("mean_diff", is_extreme)
        p_value = f"({n_extreme} + 1) / (size(mean_diff) + 1)"
    else:
        n_upper_tail = count_where("mean_diff", f"x >= {DELTA} - {ROUNDING_TOLERANCE}")
        p_value = f"{n_upper_tail} / size(mean_diff)"
    interval = percentile_interval("mean_diff", samples.settings)
    result_cols = aliased_columns(estimate=DELTA, p_value=p_value, **interval)
    return samples.summary_with(BOOTSTRAP_MEANS).select(*GROUP_KEYS, *result_cols)


def permutation_evidence(samples: Samples) -> DataFrame:
    """Run a permutation test of the difference in means, with a bootstrap confidence interval.

    ``p_value`` doubles the smaller tail probability, and ``abs_p_value`` compares absolute values.
    """
    n_lower_tail = count_where("perm_null", f"x <= {DELTA} + {ROUNDING_TOLERANCE}")
    n_upper_tail = count_where("perm_null", f"x >= {DELTA} - {ROUNDING_TOLERANCE}")
    n_extreme = count_where(
        "perm_null", f"abs(x) >= abs({DELTA}) - {ROUNDING_TOLERANCE}"
    )
    correction = "if(exhaustive, 0, 1)"
    tail_prob = f"(least({n_lower_tail}, {n_upper_tail}) + {correction}) / (size(perm_null) + {correction})"
    result_cols = aliased_columns(
        estimate=DELTA,
        p_value=f"least(2 * {tail_prob}, 1)",
        abs_p_value=f"({n_extreme} + 1) / (size(perm_null) + 1)",
        **percentile_interval("mean_diff", samples.settings),
    )
    return samples.summary_with(BOOTSTRAP_MEANS, PERMUTATIONS).select(
        *GROUP_KEYS, *result_cols
    )


def rank_evidence(samples: Samples) -> DataFrame:
    """Run the Mann-Whitney test, with a bootstrap confidence interval for its effect size.

    The classic estimate is the probability that control is higher, so its direction is opposite
    to the other tests. The corrected estimate is the probability that treatment is higher.
    """
    interval = expr_columns(**percentile_interval("a12", samples.settings))
    results = inference.with_rank_test(
        samples.summary_with(BOOTSTRAP_A12).withColumns(interval)
    )
    if samples.settings.corrected:
        results = results.withColumns(
            expr_columns(a12="1 - a12", ci_lo="1 - ci_hi", ci_hi="1 - ci_lo")
        )
    return results.selectExpr(
        *GROUP_KEYS, "a12 AS estimate", "p_value", "ci_lo", "ci_hi"
    )


def t_evidence(samples: Samples) -> DataFrame:
    """Run the t-test and report its required sample size per arm.

    The classic test treats bootstrap means as observations, so it almost always finds an effect.
    The corrected test is Welch's t-test on the per-user values.
    """
    settings = samples.settings
    if settings.corrected:
        summary = samples.summary.where("required_n IS NOT NULL")
        results = inference.with_welch_t(summary, settings)
        extra_col = "df"
    else:
        summary = _summarize_bootstrap_means(samples)
        results = inference.with_pooled_t(summary, settings)
        extra_col = "n_a AS n_resamples"
    return results.selectExpr(
        *GROUP_KEYS, *EVIDENCE_COLUMNS, "required_n", "statistic", extra_col
    )


BOOTSTRAP = SignificanceTest(
    "bootstrap_test", bootstrap_evidence, 0, (BOOTSTRAP_MEANS,)
)
MANN_WHITNEY = SignificanceTest("mannwhitney", rank_evidence, 0.5, (BOOTSTRAP_A12,))
PERMUTATION = SignificanceTest(
    "permutation", permutation_evidence, 0, (BOOTSTRAP_MEANS, PERMUTATIONS)
)
T_TEST = SignificanceTest("t_test", t_evidence)
STANDARD_TESTS = (BOOTSTRAP, MANN_WHITNEY, PERMUTATION, T_TEST)


def get_t_test_summary(samples: Samples) -> DataFrame:
    """Return the summary rows eligible for the classic t-test, with all their bootstrap means."""
    eligible = samples.summary_with(BOOTSTRAP_MEANS).where("required_n IS NOT NULL")
    return samples.extend_means(eligible)


def _summarize_bootstrap_means(samples: Samples) -> DataFrame:
    """Summarize bootstrap means as observations, extended to the required sample size."""

    def arm_summary_exprs(suffix: str) -> dict[str, str]:
        means = f"resampled_{suffix}"
        size = f"bigint(size({means}))"
        return {
            f"n_{suffix}": size,
            f"mean_{suffix}": mean(means),
            f"var_{suffix}": variance(means),
        }

    return get_t_test_summary(samples).select(
        *GROUP_KEYS,
        "required_n",
        *aliased_columns(**arm_summary_exprs("a"), **arm_summary_exprs("b")),
    )
