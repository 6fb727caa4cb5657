"""Pipeline from input tables to test results, exposing each intermediate step as a DataFrame."""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Any, TypeVar

from pyspark.sql import DataFrame

from armwise.functions.sql import quoted_array
from armwise.operators import activity, cohorts, inference, payments, snapshots
from armwise.operators.metrics import (
    STANDARD_METRICS,
    MessageMetric,
    Metric,
    fill_missing_metrics,
)
from armwise.operators.samples import Samples
from armwise.operators.significance import STANDARD_TESTS, SignificanceTest, run_tests
from armwise.operators.sizing import estimate_or_count_rows
from armwise.scratch import (
    materialize_lookup_table,
    materialize_parquet,
    materialize_narrow,
)
from armwise.settings import CLASSIC, Settings
from armwise.sources.tables import Inputs

Preparation = Callable[[DataFrame], DataFrame]
Named = TypeVar("Named", Metric, SignificanceTest)

# Approximate on-disk size of a message row, which is mostly an ID and a small count.
_MESSAGE_ROW_BYTES = 4


class Study:
    """An analysis of all experiments in a set of input tables.

    Each step is built lazily on first access. To avoid recomputing a step with multiple
    consumers, assign its materialized form: ``study.users = materialize(study.users)``.

    Args:
        inputs: The snapshot, message and payment tables.
        settings: Thresholds and the rule set.
        metrics: Standard metric names or custom metrics.
        tests: Standard test names or custom tests.
        preparations: Transformations applied to ``cohorts`` in order, such as excluding staff.
        experiments: Experiments to analyse. Defaults to all those found in the snapshots.

    Raises:
        ValueError: A metric or test is unknown or duplicated.
    """

    def __init__(
        self,
        inputs: Inputs | None,
        settings: Settings = CLASSIC,
        metrics: Sequence[Metric | str] = STANDARD_METRICS,
        tests: Sequence[SignificanceTest | str] = STANDARD_TESTS,
        preparations: Sequence[Preparation] = (),
        experiments: Sequence[str] | None = None,
    ) -> None:
        self.inputs = inputs
        self.settings = settings
        self.metrics = _resolve_by_name("metric", metrics, STANDARD_METRICS)
        self.tests = _resolve_by_name("test", tests, STANDARD_TESTS)
        self._preparations = list(preparations)
        self._chosen = (
            None if experiments is None else quoted_array(sorted(set(experiments)))
        )
        self._would_parse_twice = inputs is not None and experiments is None

    @classmethod
    def from_activity(
        cls, activity_df: DataFrame, experiments: DataFrame, **options: Any
    ) -> "Study":
        """Create a study of the given experiments, rebuilding ``days`` from stored activity."""
        study = cls(None, **options)
        study.days = activity.reconstruct_user_days(activity_df)
        study.experiments = experiments.select("experiment").distinct()
        experiment_lookup = materialize_lookup_table(study.experiments)
        study._preparations.insert(
            0, lambda members: members.join(experiment_lookup, "experiment", "semi")
        )
        return study

    def parse_once(self) -> None:
        """Materialize the narrow ``assigned`` rows so users and ``experiments`` share one parse."""
        if self._would_parse_twice:
            self.assigned, self._would_parse_twice = (
                materialize_narrow(self.assigned),
                False,
            )

    @cached_property
    def assigned(self) -> DataFrame:
        """Every snapshot with its experiment assignment."""
        return snapshots.with_assignment(self.inputs.snapshots, self.settings)

    @cached_property
    def experiments(self) -> DataFrame:
        """One row per ``experiment`` to report on, including those with no users."""
        if self._chosen is None:
            return snapshots.get_experiment_names(self.assigned)
        single_row_df = self.inputs.snapshots.sparkSession.range(1)
        return single_row_df.selectExpr(f"explode({self._chosen}) AS experiment")

    @cached_property
    def latest(self) -> DataFrame:
        """The latest enrolled snapshot per user and file."""
        return snapshots.latest_snapshots(
            snapshots.filter_enrolled_snapshots(self.assigned)
        )

    @cached_property
    def enrolled_days(self) -> DataFrame:
        """One row per enrolled user and day, derived from snapshots only."""
        return activity.day_totals(self.latest)

    @cached_property
    def enrolled_users(self) -> DataFrame:
        """One row per enrolled user, derived from snapshots only."""
        return cohorts.summarize_users(self.enrolled_days, metrics=())

    @cached_property
    def n_payments(self) -> int:
        """The approximate number of payment events, used only for task sizing."""
        return estimate_or_count_rows(self.inputs.payments)

    @cached_property
    def unique_payments(self) -> DataFrame:
        """Payments deduplicated to remove retries."""
        return payments.dedup_payments(self.inputs.payments, n_rows=self.n_payments)

    @cached_property
    def clean_payments(self) -> DataFrame:
        """Deduplicated payments, debounced to remove rapid repeats."""
        return payments.debounce_payments(
            self.unique_payments, self.settings, self.n_payments
        )

    @cached_property
    def day_totals(self) -> DataFrame:
        """Snapshots, messages and clean payments per user and day, including unenrolled users."""
        n_messages = estimate_or_count_rows(self.inputs.messages, _MESSAGE_ROW_BYTES)
        return activity.day_totals(
            self.latest,
            activity.aggregate_daily_messages(self.inputs.messages, n_messages),
            activity.aggregate_daily_payments(self.clean_payments, self.n_payments),
        )

    @cached_property
    def days(self) -> DataFrame:
        """One row per enrolled user and day, with the activity used to compute metrics."""
        return activity.build_user_days(self.day_totals, self.settings)

    @cached_property
    def users(self) -> DataFrame:
        """One row per enrolled user, with their metrics."""
        message_metrics = [
            metric for metric in self.metrics if isinstance(metric, MessageMetric)
        ]
        if not message_metrics:
            return cohorts.summarize_users(self.days, self.metrics)
        if self.inputs is None:
            raise ValueError(
                "an activity table does not keep the columns of message rows"
            )
        user_days = materialize_parquet(self.days)
        user_day_metrics = [
            metric for metric in self.metrics if metric not in message_metrics
        ]
        users = cohorts.summarize_users(
            activity.partition_by_user(user_days), user_day_metrics
        )
        return cohorts.with_message_metrics(
            users, user_days, self.inputs.messages, message_metrics
        )

    @cached_property
    def cohorts(self) -> DataFrame:
        """One row per ``experiment`` and user who never changed ``arm``, with preparations applied.

        Each row also contains ``user_id``, ``first_day``, ``active_days``, the ``profile`` from the
        user's first snapshot and a ``metrics`` map.
        """
        members = cohorts.build_cohorts(self.users)
        if self._chosen is not None:
            members = members.where(f"array_contains({self._chosen}, experiment)")
        for prepare in self._preparations:
            members = prepare(members)
        return members

    @cached_property
    def user_metrics(self) -> DataFrame:
        """One row per experiment, metric and user."""
        return cohorts.user_metrics(self.cohorts)

    @cached_property
    def arms(self) -> DataFrame:
        """Per-arm sample size, mean and variance for every experiment and metric."""
        self.parse_once()
        summary = inference.compute_arm_moments(self.user_metrics)
        return fill_missing_metrics(self.experiments, self.metrics, summary)

    @cached_property
    def samples(self) -> Samples:
        """Per-user metric values, prepared for significance testing and resampling."""
        return Samples(self.user_metrics, self.metrics, self.settings)

    @cached_property
    def results(self) -> DataFrame:
        """One row per experiment, metric and test, with its decision. Triggers resampling."""
        self.parse_once()
        return run_tests(self.samples, self.experiments, self.tests)


def _resolve_by_name(
    kind: str, requested: Sequence[Named | str], standard: Sequence[Named]
) -> list[Named]:
    by_name = {item.name: item for item in standard}
    if unknown := [
        item for item in requested if isinstance(item, str) and item not in by_name
    ]:
        raise ValueError(
            f"unknown {kind} {unknown[0]!r}; the standard ones are {list(by_name)}"
        )
    resolved = [by_name[item] if isinstance(item, str) else item for item in requested]
    if not resolved or len({item.name for item in resolved}) < len(resolved):
        raise ValueError(f"give at least one {kind}, and each only once")
    return resolved
