"""Split CSV lines and parse their fields into typed values. Malformed fields become null."""

from armwise.functions.sql import quoted

_QUOTED_CONTENT = '[^"]*(?:""[^"]*)*+'
_FIELD = quoted(f',((?:"{_QUOTED_CONTENT}"?)?[^,]*)')
_QUOTED_PART = quoted(rf'\A"({_QUOTED_CONTENT})"?')

# Accepted formats for dates, times, prices and counts.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_UTC_OFFSET = r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?"
_PRICE = r"-?[0-9]{1,12}(?:\.[0-9]{1,6})?"
_COUNT = r"-?[0-9]{1,18}(?:\.0)?"


def split_line(line: str) -> str:
    """Split a line into fields, keeping quotes. An unclosed quote runs to the end of the line."""
    return f"regexp_extract_all(',' || {line}, {_FIELD})"


def unquote(field: str) -> str:
    """Remove CSV quoting from a field, returning null if it is empty. Whitespace is preserved."""
    return f"""CASE
        WHEN {field} IN ('', '"', '""') THEN NULL
        WHEN NOT startswith({field}, '"') THEN {field}
        WHEN NOT contains({field}, '""') THEN regexp_replace({field}, {_QUOTED_PART}, '$1')
        ELSE replace(regexp_extract({field}, {_QUOTED_PART}), '""', '"')
            || regexp_replace({field}, {_QUOTED_PART}, '')
    END"""


def parse_date(text: str) -> str:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return _if_matches(text, _DATE, f"try_cast({text} AS date)")


def parse_time(text: str) -> str:
    """Parse an ISO timestamp. The offset defaults to UTC, regardless of the session time zone."""
    offset = f"try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE)"
    local_time = f"try_cast(left({text}, length({text}) - 6) || 'Z' AS timestamp)"
    timestamp = f"""if(
        substr({text}, -6, 1) IN ('+', '-'),
        timestamp_micros(unix_micros({local_time}) - bigint({offset}) * 60000000),
        try_cast(btrim({text}, 'Z') || 'Z' AS timestamp)
    )"""
    return _if_matches(text, f"{_DATE}[ T]{_TIME}{_UTC_OFFSET}", timestamp)


def parse_price(text: str) -> str:
    """Parse an exact decimal with up to twelve integer digits and six fractional digits."""
    return _if_matches(text, _PRICE, f"try_cast({text} AS decimal(18, 6))")


def parse_count(text: str) -> str:
    """Parse an integer, allowing the trailing ``.0`` that spreadsheets may add."""
    return _if_matches(
        text, _COUNT, f"try_cast(substring_index({text}, '.', 1) AS bigint)"
    )


def _if_matches(text: str, pattern: str, value: str) -> str:
    anchored_pattern = quoted(rf"\A{pattern}\z")
    return f"if({text} RLIKE {anchored_pattern}, {value}, NULL)"
