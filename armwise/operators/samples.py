"""Control and treatment samples for each experiment and metric, prepared once for all tests."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame

from armwise.concurrency import run_concurrently
from armwise.functions.moments import SMALLER_ARM
from armwise.functions.sql import expr_columns
from armwise.operators.inference import with_required_sample_size
from armwise.operators.metrics import GROUP_KEYS, Metric
from armwise.operators.resampling import BOOTSTRAP_MEANS, Statistic, resample
from armwise.operators.values import RankedValues, count_values, rank_values, summarize
from armwise.scratch import can_broadcast, materialize
from armwise.settings import Settings


class Samples:
    """Lazily computes and caches the intermediate results shared by the tests.

    Args:
        user_metrics: DataFrame with ``experiment``, ``metric``, ``arm`` and a finite ``value``.
        metrics: Definitions of the metrics in ``user_metrics``.
        settings: Analysis settings.
    """

    def __init__(
        self, user_metrics: DataFrame, metrics: Sequence[Metric], settings: Settings
    ) -> None:
        self.user_metrics = user_metrics
        self.metrics = metrics
        self.settings = settings
        self._drawn: list[DataFrame] = []

    @cached_property
    def values(self) -> RankedValues:
        """The sorted distinct values."""
        return rank_values(count_values(self.user_metrics))

    @cached_property
    def summary(self) -> DataFrame:
        """The ``summarize`` output and required sample size per non-empty experiment and metric."""
        return materialize(
            with_required_sample_size(
                summarize(self.values), self.metrics, self.settings
            )
        )

    def summary_with(self, *statistics: Statistic) -> DataFrame:
        """Join the ``summary`` rows that can be resampled to their ``replicates``."""
        return self.join_per_group(self.replicates(*statistics), self.summary)

    def join_per_group(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Join ``df`` to ``lookup``, which must have at most one row per ``summary`` row."""
        should_broadcast = can_broadcast(self.values.size) or can_broadcast(
            self.summary.count()
        )
        return df.join(
            lookup.hint("broadcast") if should_broadcast else lookup, GROUP_KEYS
        )

    def prepare(self, *statistics: Statistic, extended: bool = False) -> None:
        """Compute ``summary`` while concurrently resampling all ``statistics`` in one pass.

        With ``extended``, also precompute the extra replicates used by ``extend_means``.
        """
        if extended:
            statistics = tuple(dict.fromkeys([BOOTSTRAP_MEANS, *statistics]))
        resampling_jobs = [partial(self.replicates, *statistics)] if statistics else []
        run_concurrently(
            self.values.rows.sparkSession,
            lambda: self._further_means if extended else self.summary,
            *resampling_jobs,
        )

    def draw(self, *statistics: Statistic) -> DataFrame:
        """Resample groups with at least two users per arm, without materializing the result."""
        values = self.values.where(f"{SMALLER_ARM} >= 2")
        return resample(values, statistics, self.settings.seed, self.settings.resamples)

    def replicates(self, *statistics: Statistic) -> DataFrame:
        """Return the materialized ``draw`` result, which may include other statistics' columns."""
        required_cols = {
            column for statistic in statistics for column in statistic.columns
        }
        for cached in self._drawn:
            if required_cols <= set(cached.columns):
                return cached
        self._drawn.append(materialize(self.draw(*statistics)))
        return self._drawn[-1]

    def extend_means(self, replicates: DataFrame) -> DataFrame:
        """Extend the bootstrap means to ``required_n`` replicates, capped at ``max_resamples``."""
        mean_cols = BOOTSTRAP_MEANS.columns
        concat_exprs = {
            name: f"{name} || coalesce(further.{name}, array())" for name in mean_cols
        }
        extended = replicates.join(self._further_means, GROUP_KEYS, "left")
        return extended.withColumns(expr_columns(**concat_exprs)).drop("further")

    @cached_property
    def _further_means(self) -> DataFrame:
        base_resamples = self.settings.resamples
        max_resamples = self.settings.max_resamples
        target_counts = self.summary.selectExpr(
            *GROUP_KEYS, f"least(nvl(required_n, 0), {max_resamples}) AS wanted"
        )
        rows = self.join_per_group(
            self.values.rows, target_counts.where(f"wanted > {base_resamples}")
        )
        values = replace(self.values, rows=rows)
        extra_replicates = resample(
            values,
            [BOOTSTRAP_MEANS],
            self.settings.seed,
            "wanted",
            first=base_resamples + 1,
        )
        struct_expr = f"struct({', '.join(BOOTSTRAP_MEANS.columns)}) AS further"
        return materialize(extra_replicates.selectExpr(*GROUP_KEYS, struct_expr))
