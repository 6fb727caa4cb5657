"""Experiment cohorts: users assigned to the same arm for the whole period.

The arrays collected here hold one entry per file or day for a single user, so their size depends
on the length of the period, not on traffic volume.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, struct

from armwise.functions.flags import intersect_arms, flatten_arms
from armwise.functions.sql import expr_columns, aliased_columns, quoted_array
from armwise.operators.activity import USER_DAY_KEY
from armwise.operators.metrics import GROUP_KEYS, MessageMetric, Metric, metric_map_expr
from armwise.operators.stacking import union_by_name
from armwise.scratch import materialize


def summarize_users(
    days: DataFrame, metrics: Sequence[Metric], **extra_aggs: str
) -> DataFrame:
    """Aggregate to one row per enrolled user, with a ``metrics`` map and any ``extra_aggs``.

    A user's values are the same in every experiment, so they are computed once.
    """
    user_aggs = aliased_columns(
        assignments="array_distinct(flatten(collect_list(assignments)))",
        first_day="min(file_date)",
        active_days="count(*)",
        profile="min(profile)",
        metrics=metric_map_expr(metrics),
        **extra_aggs,
    )
    return days.groupBy("user_id").agg(*user_aggs)


def with_message_metrics(
    users: DataFrame,
    days: DataFrame,
    messages: DataFrame,
    metrics: Sequence[MessageMetric],
) -> DataFrame:
    """Extend each user's ``metrics`` map with aggregates of the message rows matching ``days``."""
    message_aggs = aliased_columns(
        from_messages=metric_map_expr(metrics, over_messages=True)
    )
    message_metrics = (
        messages.join(days, USER_DAY_KEY, "semi").groupBy("user_id").agg(*message_aggs)
    )
    metric_names = quoted_array(metric.name for metric in metrics)
    zero_defaults = f"map_from_arrays({metric_names}, array_repeat(0D, {len(metrics)}))"
    merged_metrics = expr_columns(
        metrics=f"map_concat(metrics, coalesce(from_messages, {zero_defaults}))"
    )
    return (
        users.join(message_metrics, "user_id", "left")
        .withColumns(merged_metrics)
        .drop("from_messages")
    )


def build_cohorts(users: DataFrame) -> DataFrame:
    """Return one row per user and ``experiment`` where all their snapshots have the same ``arm``.

    A user is excluded if any snapshot is missing the flag or has the other arm.
    """
    return users.selectExpr(
        f"inline({intersect_arms('assignments')})", "* EXCEPT (assignments)"
    )


def user_metrics(cohorts: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode cohorts to one row per experiment, metric and user, the input to every test."""
    exploded = cohorts.selectExpr("*", "explode(metrics) AS (metric, value)")
    return exploded.selectExpr(*GROUP_KEYS, "user_id", "arm", "value", *extra_cols)


def segment(dimension: str) -> str:
    """Build SQL to trim and lowercase a first-snapshot column, using ``unknown`` if null or blank."""
    normalized = f"translate(trim(profile.{dimension}), '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(trim(profile.{dimension}) <> '', {normalized}, 'unknown')"


def count_daily_arm_users(days: DataFrame, experiments: DataFrame) -> DataFrame:
    """Count distinct users per experiment, date and arm. Arm -1 is a snapshot with no valid flag.

    The unassigned count is the daily total minus users flagged in every snapshot, which avoids
    duplicating users across experiments they are not in.
    """
    in_all_snapshots = (
        "size(filter(seen.experiment, other -> other = name)) = size(assignments)"
    )
    always_flagged = (
        f"filter(array_distinct(seen.experiment), name -> {in_all_snapshots})"
    )
    # Each user adds 1 to every arm they saw, subtracts 1 from the unassigned count where they
    # always had the flag, and adds 1 to the daily total under a null experiment.
    count_deltas = f"""concat(
        transform(array_distinct(seen), entry -> (entry.experiment, entry.arm, count)),
        transform({always_flagged}, name -> (name AS experiment, -1 AS arm, -count AS count)),
        array((string(NULL) AS experiment, -1 AS arm, count))
    )"""
    counts = materialize(
        days.groupBy("file_date", "assignments")
        .count()
        .selectExpr("*", f"{flatten_arms('assignments')} AS seen")
        .selectExpr("file_date", f"inline({count_deltas}) AS (experiment, arm, users)")
        .groupBy("experiment", "file_date", "arm")
        .agg(*aliased_columns(users="sum(users)"))
    )
    daily_totals = calendar_array(counts.where("experiment IS NULL").drop("experiment"))
    unassigned = experiments.withColumn("days", daily_totals).selectExpr(
        "experiment", "inline(days)"
    )
    return (
        union_by_name(counts.where("experiment IS NOT NULL"), unassigned)
        .groupBy("experiment", "file_date", "arm")
        .agg(*aliased_columns(n_users="sum(users)"))
        .where("n_users > 0")
    )


def calendar_array(calendar: DataFrame) -> Column:
    """Collect a table with one row per date into an array of structs, as a scalar subquery."""
    return calendar.agg(collect_list(struct(*calendar.columns))).scalar()
