"""DuckDB SQL equivalents of the exact reports, written for readability rather than scale.

Each file in the ``sql`` directory is a single SELECT over the input tables. Its ``-- uses:`` line
lists the other files it references as tables.
"""

import re
from importlib.resources import files

_SQL_DIR = files("armwise.queries") / "sql"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        entry.name[:-4] for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build an executable SQL statement that includes all its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_ctes(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_ctes(dependency)
    return ctes | {name: sql}
