"""Per-user metric definitions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from armwise.functions.sql import map_from_exprs, quoted_array

GROUP_KEYS = ["experiment", "metric"]


@dataclass(frozen=True)
class Metric:
    """A numeric metric computed per user.

    Attributes:
        name: The metric name shown in the results.
        value: A SQL aggregate over the user's enrolled days, which have ``file_date``,
            ``messages_count``, ``n_payments`` and ``price_usd``. Null is treated as 0.
        min_effect: The smallest difference worth detecting, in the metric's own units.
    """

    name: str
    value: str
    min_effect: float

    def __post_init__(self) -> None:
        if not self.min_effect > 0:
            raise ValueError(f"the minimum effect of {self.name} must be positive")


class MessageMetric(Metric):
    """A metric whose ``value`` aggregates a user's message rows and can use any of their columns.

    Each row from an enrolled day counts once. Optional columns of exported files are available as
    ``other_fields['<name>']``, which is null for files without that column.
    """


ARPU = Metric("arpu", "sum(price_usd)", min_effect=0.5)
MESSAGES = Metric("messages", "sum(double(messages_count))", min_effect=5)
RETENTION = Metric(
    "user_retention",
    "array_contains(collect_list(file_date), min(file_date) + 1)",
    min_effect=0.08,
)
STANDARD_METRICS = (ARPU, MESSAGES, RETENTION)
AMOUNT_METRICS = (ARPU, MESSAGES)


def metric_map_expr(metrics: Sequence[Metric], over_messages: bool = False) -> str:
    """Build SQL to aggregate a user's days or message rows into a map of metric name to value."""
    if any(isinstance(metric, MessageMetric) != over_messages for metric in metrics):
        raise ValueError(
            "metrics over message rows work only in a Study of the input tables"
        )
    metric_map = map_from_exprs(
        {metric.name: f"coalesce(double({metric.value}), 0)" for metric in metrics}
    )
    return f"cast({metric_map} AS map<string, double>)"


def min_effect(metrics: Sequence[Metric]) -> str:
    """Build SQL to look up the minimum effect for the row's ``metric``."""
    return f"{map_from_exprs({metric.name: f'{metric.min_effect}D' for metric in metrics})}[metric]"


def fill_missing_metrics(
    experiments: DataFrame, metrics: Sequence[Metric], summary: DataFrame
) -> DataFrame:
    """Return a ``summary`` row for every experiment and metric, with arm sizes of 0 where missing."""
    metric_names = quoted_array(metric.name for metric in metrics)
    grid = experiments.selectExpr("experiment", f"explode({metric_names}) AS metric")
    return grid.join(summary, GROUP_KEYS, "left").fillna(0, ["n_a", "n_b"])
