"""Canonicalize URL hosts and paths so that equivalent URLs cannot bypass a blocklist."""

from armwise.functions.sql import let, quoted
from armwise.llm.scans import prefix_scan

# An optional scheme and user, then the host (group 1), an optional port, and the path (group 2).
_URL = quoted(
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::[0-9]*)?(/[^?#\s]*)?"
)
# Host label separators: the ASCII, ideographic, full-width and half-width full stops.
_DOTS = quoted("[.。．｡]")


def host_labels(url: str) -> str:
    """Return a SQL expression that splits the host into lowercase labels."""
    return f"array_remove(split(lower({_extract_url_part(url, 1)}), {_DOTS}), '')"


def path_segments(url: str) -> str:
    """Return SQL for the path segments, resolving ``.`` and ``..`` without going above the root."""
    segments = f"filter(split({_extract_url_part(url, 2)}, '/'), step -> step NOT IN ('', '.'))"
    depths = prefix_scan(
        "transform(steps, step -> if(step = '..', -1, 1))", "x + earlier"
    )
    suffix_min_depths = (
        f"reverse({prefix_scan('reverse(depths)', 'least(x, earlier)')})"
    )
    # Keep a segment only if no later ".." takes the path to a shallower depth.
    retained_segments = (
        "filter(steps, (step, i) -> step <> '..' AND depths[i] = floors[i])"
    )
    resolved = let(
        "depths", depths, let("floors", suffix_min_depths, retained_segments)
    )
    return let("steps", segments, f"if(array_contains(steps, '..'), {resolved}, steps)")


def _extract_url_part(url: str, group: int) -> str:
    """Extract and percent-decode a URL part, leaving encoded slashes and malformed escapes as is.

    Backslashes are treated as slashes to match browser behavior.
    """
    part = rf"regexp_extract(replace({url}, '\\', '/'), {_URL}, {group})"
    escaped = f"regexp_replace({part}, '%(?=2[Ff]|(?![0-9A-Fa-f]{{2}}))', '%25')"
    return f"url_decode(replace({escaped}, '+', '%2B'))"
