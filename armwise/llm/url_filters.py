"""Filter web captures against URL blocklists and allowlists as of fetch time, in pure Spark SQL.

Each list is a change log with the columns ``list_name``, ``rule``, ``action`` and
``effective_at``. A rule is a domain, which also matches its subdomains, with an optional path,
which also matches its subpaths. The action is ``block``, ``allow`` or ``remove``, and stays in
effect until the list's next entry for that rule.
"""

from pyspark.sql import DataFrame

from armwise.functions.sql import (
    expr_columns,
    identifier,
    aliased_columns,
    quoted_array,
)
from armwise.llm.skew import attach
from armwise.llm.urls import host_labels, path_segments
from armwise.scratch import materialize_lookup_table, materialize_parquet

# In ascending precedence, to break ties between entries with the same rule and timestamp.
ACTIONS = ("remove", "allow", "block")

_CAPTURE = "struct(url, timestamp(fetched_at) AS fetched_at)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` intervals in which each list's rules block or allow.

    ``valid_to`` is null for entries still in effect. Consecutive entries with the same action are
    merged, so daily snapshots of a list produce one interval. Entries without a host, a timestamp
    or a known action are ignored. A null list name is treated as its own list.
    """
    actions = quoted_array(ACTIONS)
    parsed = entries.select(
        "list_name",
        *aliased_columns(
            labels=host_labels("rule"),
            segments=path_segments("rule"),
            precedence=f"array_position({actions}, lower(action))",
            valid_from="timestamp(effective_at)",
        ),
    ).where("size(labels) > 0 AND precedence > 0 AND valid_from IS NOT NULL")
    rule_cols = aliased_columns(
        rule=_rule_key("labels", "segments"),
        n_labels="size(labels)",
        n_segments="size(segments)",
    )
    deduplicated = parsed.groupBy("list_name", *rule_cols, "valid_from").agg(
        *aliased_columns(action=f"element_at({actions}, int(max(precedence)))")
    )
    rule_window = "OVER (PARTITION BY list_name, rule ORDER BY valid_from)"
    return (
        deduplicated.withColumns(expr_columns(previous=f"lag(action) {rule_window}"))
        .where("NOT action <=> previous")
        .withColumns(expr_columns(valid_to=f"lead(valid_from) {rule_window}"))
        .where("action <> 'remove'")
        .drop("previous")
    )


def evaluate_captures(
    captures: DataFrame, entries: DataFrame, key: str = "page_id"
) -> DataFrame:
    """Return ``key``, ``url``, ``fetched_at``, ``blocked`` and the matching entry per capture.

    Entries in effect at ``fetched_at`` are ranked by longest domain, then longest path, then
    block over allow, then list name descending. Hosts are case-insensitive and paths are
    case-sensitive; scheme, port and query are ignored. Percent-encoding and dot segments are
    normalized first in both captures and rules. A capture without a matching entry, a host or a
    timestamp is not blocked.
    Null keys and duplicate rows are preserved, and URL length is unlimited. Empty lists block
    nothing, empty input returns no rows, and other columns are ignored.
    """
    keyed_captures = captures.selectExpr(
        f"{identifier(key)} AS key", f"{_CAPTURE} AS capture"
    )
    joined = attach(
        keyed_captures,
        _resolve_matching_entries(keyed_captures, entries),
        "capture",
        "left",
    )
    return joined.selectExpr(
        f"key AS {identifier(key)}",
        "capture.*",
        "entry.action <=> 'block' AS blocked",
        *(
            f"entry.{name}"
            for name in ["list_name", "rule", "action", "valid_from", "valid_to"]
        ),
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the captures that ``evaluate_captures`` marks as blocked, preserving all columns."""
    keyed_captures = captures.selectExpr(f"{_CAPTURE} AS capture", "struct(*) AS row")
    blocked = (
        _resolve_matching_entries(keyed_captures, entries)
        .where("entry.action = 'block'")
        .select("capture")
    )
    return keyed_captures.join(
        materialize_lookup_table(blocked), "capture", "anti"
    ).select("row.*")


def _resolve_matching_entries(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the highest-precedence ``entry`` for each distinct ``capture`` with a match.

    Each capture is exploded into its candidate rule keys, so matching is an equi-join regardless
    of how many rules a host has. Candidates are capped at the maximum rule depth in the lists.
    """
    intervals = materialize_parquet(build_validity_intervals(entries))
    max_depths = intervals.selectExpr(
        "coalesce(max(n_labels), 1)", "coalesce(max(n_segments), 0)"
    )
    max_labels, max_segments = max_depths.first()
    rule_key = _rule_key("slice(labels, -n, n)", "slice(segments, 1, depth)")
    path_prefix_keys = f"transform(sequence(0, least(size(segments), {max_segments})), depth -> {rule_key})"
    candidate_keys = f"flatten(transform(sequence(1, least(size(labels), {max_labels})), n -> {path_prefix_keys}))"
    url_parts = expr_columns(
        labels=host_labels("capture.url"), segments=path_segments("capture.url")
    )
    candidates = (
        captures.select("capture")
        .distinct()
        .withColumns(url_parts)
        .where("size(labels) > 0")
        .selectExpr("capture", f"explode({candidate_keys}) AS rule")
    )
    active_matches = attach(candidates, intervals, "rule").where(
        "valid_from <= capture.fetched_at AND (valid_to IS NULL OR capture.fetched_at < valid_to)"
    )
    best_entry = "max(struct(n_labels, n_segments, action, list_name, rule, valid_from, valid_to))"
    return active_matches.groupBy("capture").agg(*aliased_columns(entry=best_entry))


def _rule_key(labels: str, segments: str) -> str:
    return f"concat_ws('/', array_join({labels}, '.'), {segments})"
