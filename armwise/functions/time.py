"""Timestamp arithmetic that is independent of the session time zone."""

_MICROS_PER_DAY = 86_400_000_000


def epoch_period(timestamp: str, micros: int) -> str:
    """Count whole periods of ``micros`` microseconds since the Unix epoch (negative before it)."""
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {micros})) DIV {micros})"


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of a timestamp."""
    return f"date_from_unix_date(int({epoch_period(timestamp, _MICROS_PER_DAY)}))"
