"""Escape file names that Hadoop file systems would reject, hide or misinterpret.

Colons are illegal, ``.crc`` marks a checksum file, and some extensions trigger decompression.
These are percent-encoded, as in Spark's partition directories. Everything else is unchanged.
"""

from armwise.functions.sql import quoted

_RESERVED_EXTENSION = quoted(
    r"\.(?=(?i:crc|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)(?:/|\z))"
)


def escape_file_name(name: str) -> str:
    """Return the escaped name under which a file is stored."""
    escaped = f"regexp_replace({name}, '%(?=25|2E|3A)', '%25')"
    return (
        f"regexp_replace(replace({escaped}, ':', '%3A'), {_RESERVED_EXTENSION}, '%2E')"
    )


def unescape_file_name(name: str) -> str:
    """Return the original name of a stored file."""
    return f"replace(replace(replace({name}, '%3A', ':'), '%2E', '.'), '%25', '%')"
