"""Parse profile snapshots, discover experiments and select the latest snapshot per user and file."""

from itertools import batched

from pyspark.sql import DataFrame

from armwise.functions.flags import (
    encoded_experiment_names,
    is_enrolled,
    parse_assignment,
    parse_flags,
    parse_variants,
)
from armwise.functions.sql import (
    expr_columns,
    identifier,
    aliased_columns,
    quoted_array,
    total,
)
from armwise.operators.ordering import get_first_row_changes, first_per
from armwise.operators.sizing import (
    estimate_row_count,
    fits_one_task,
    repartition_by_size,
)
from armwise.operators.stacking import union_by_name
from armwise.operators.widening import pivot_map_column
from armwise.scratch import materialize
from armwise.settings import Settings

SNAPSHOT_KEY = ["user_id", "file_name"]

_COLUMNS_PER_SCAN = 2_048
_LATEST_FIRST = "ts DESC NULLS FIRST, line_no DESC"
_STRETCH_LINES = 1_000_000


def with_flags(snapshots: DataFrame, strict: bool = False) -> DataFrame:
    """Replace the raw properties with parsed ``flags`` and add a boolean ``readable`` column.

    With ``strict``, an unreadable snapshot fails the job with its file name and line number.
    """
    flags = parse_flags("ampl_user_data")
    if strict:
        error_message = (
            "format_string('unreadable properties in %s, line %d', file_name, line_no)"
        )
        flags = f"coalesce({flags}, raise_error({error_message}))"
    return _parse_properties_once(snapshots, "flags", flags).selectExpr(
        "*", "flags IS NOT NULL AS readable"
    )


def with_assignment(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Replace the raw properties with a compact ``assignment`` column, null if unreadable."""
    assignment = parse_assignment("ampl_user_data", settings.experiment_prefix)
    return _parse_properties_once(snapshots, "assignment", assignment)


def with_variants(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Like ``with_assignment``, but users who stay in the same variant form a cohort."""
    assignment = parse_variants("ampl_user_data", settings.experiment_prefix)
    return _parse_properties_once(snapshots, "assignment", assignment)


def extract_flags(snapshots: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per snapshot and flag."""
    return (
        with_flags(snapshots, strict)
        .selectExpr(
            "file_name",
            "line_no",
            "user_id",
            "inline(flags) AS (flag_name, flag_value)",
        )
        .select("file_name", "line_no", "flag_name", "user_id", "flag_value")
    )


def get_unreadable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return snapshots whose properties are not a JSON object, including the full raw text."""
    unreadable = snapshots.where(f"{parse_flags('ampl_user_data')} IS NULL")
    return unreadable.select("file_name", "line_no", "user_id", "ampl_user_data")


def flatten_flags(snapshots: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Pivot flags into boolean columns, returning the DataFrame and a flag-to-column mapping."""
    parsed = with_flags(snapshots).withColumns(
        expr_columns(flags="map_from_entries(flags)")
    )
    return pivot_map_column(materialize(parsed.drop("readable")), "flags")


def profile_flag_columns(wide_df: DataFrame, flag_columns: dict[str, str]) -> DataFrame:
    """Count true, false and null values per flag column, scanning the columns in batches."""

    def count_flag_values(flags: tuple[str, ...]) -> DataFrame:
        selected = wide_df.select(*(identifier(flag_columns[flag]) for flag in flags))
        exploded = selected.selectExpr("posexplode(cast(array(*) AS array<boolean>))")
        counts = exploded.groupBy("pos", "col").count()
        return counts.selectExpr(
            f"{quoted_array(flags)}[pos] AS flag_name", "col AS cell", "count"
        )

    batches = list(batched(flag_columns, _COLUMNS_PER_SCAN)) or [()]
    aggregations = aliased_columns(
        n_true=total("count", "cell"),
        n_false=total("count", "NOT cell"),
        n_null=total("count", "cell IS NULL"),
    )
    return (
        union_by_name(*map(count_flag_values, batches))
        .groupBy("flag_name")
        .agg(*aggregations)
    )


def discover_experiments(assigned: DataFrame) -> DataFrame:
    """List all experiments in the snapshots with their snapshot count, file count and date range."""
    aggregations = aliased_columns(
        n_snapshots="count(*)",
        n_files="count(DISTINCT file_name)",
        first_date="min(file_date)",
        last_date="max(file_date)",
    )
    return (
        assigned.selectExpr(
            "*", f"explode({encoded_experiment_names('assignment')}) AS experiment"
        )
        .groupBy("experiment")
        .agg(*aggregations)
        .withColumns(expr_columns(experiment="url_decode(experiment)"))
    )


def get_experiment_names(assigned: DataFrame) -> DataFrame:
    """Return the distinct experiment names, decoding each distinct assignment only once."""
    names_expr = f"explode({encoded_experiment_names('assignment')}) AS name"
    distinct_names = (
        assigned.select("assignment").distinct().selectExpr(names_expr).distinct()
    )
    return distinct_names.selectExpr("url_decode(name) AS experiment")


def filter_enrolled_snapshots(assigned: DataFrame) -> DataFrame:
    """Keep snapshots with a non-null user ID and an arm in at least one experiment."""
    return assigned.where(f"user_id IS NOT NULL AND {is_enrolled('assignment')}")


def latest_snapshots(enrolled: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Return the latest snapshot per user and file, treating a null timestamp as the latest.

    Partitions are sized by ``n_rows``, which defaults to an estimate from the source files.
    """
    n_rows = estimate_row_count(enrolled) if n_rows is None else n_rows
    if not fits_one_task(n_rows):
        enrolled = repartition_by_size(
            _get_latest_per_line_bucket(enrolled, n_rows), n_rows, "user_id"
        )
    return first_per(enrolled, SNAPSHOT_KEY, _LATEST_FIRST)


def get_latest_snapshot_changes(
    enrolled: DataFrame, n_enrolled: int, existing: DataFrame, n_existing: int
) -> DataFrame:
    """Return the changes from merging new snapshots into the ``existing`` latest snapshots.

    ``change`` is 1 for inserts and -1 for deletes. The row counts only affect partition sizing.
    """
    new = (
        enrolled
        if fits_one_task(n_enrolled)
        else _get_latest_per_line_bucket(enrolled, n_enrolled)
    )
    candidates = union_by_name(
        new.selectExpr("*", "1L AS change"), existing.selectExpr("*", "-1L AS change")
    )
    partitioned = repartition_by_size(candidates, n_enrolled + n_existing, "user_id")
    return get_first_row_changes(partitioned, SNAPSHOT_KEY, _LATEST_FIRST)


def with_line_bucket(snapshots: DataFrame) -> DataFrame:
    """Add a line-number bucket, ``_stretch``, for spreading skewed user keys across partitions."""
    return snapshots.selectExpr("*", f"line_no DIV {_STRETCH_LINES} AS _stretch")


def _get_latest_per_line_bucket(enrolled: DataFrame, n_rows: int) -> DataFrame:
    """Keep the latest snapshot per user, file and line bucket to reduce skew from heavy users."""
    keys = [*SNAPSHOT_KEY, "_stretch"]
    bucketed = repartition_by_size(with_line_bucket(enrolled), n_rows, *keys)
    return first_per(bucketed, keys, _LATEST_FIRST).drop("_stretch")


def _parse_properties_once(
    snapshots: DataFrame, alias: str, parse_expr: str
) -> DataFrame:
    # Catalyst inlines a projected expression into every filter on it; a generator avoids that.
    return snapshots.selectExpr("*", f"explode(array({parse_expr})) AS {alias}").drop(
        "ampl_user_data"
    )
