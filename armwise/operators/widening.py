"""Pivot a map column into one column per key to produce human-readable wide tables."""

from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, map_keys

from armwise.functions.sql import identifier, quoted


def pivot_map_column(df: DataFrame, column: str) -> tuple[DataFrame, dict[str, str]]:
    """Pivot a map into one column per key, returning the DataFrame and a key-to-column mapping.

    Columns are named after their keys. Spark column names are case-insensitive, so a name that
    collides with another, ignoring case, gets a numeric suffix.
    """
    key_rows = df.select(explode(map_keys(column))).distinct().collect()
    other_columns = [name for name in df.columns if name != column]
    used_names = {"", *(name.casefold() for name in other_columns)}
    aliases = {}
    for (key,) in sorted(key_rows):
        candidates = chain([key], (f"{key}_{suffix}" for suffix in count(2)))
        aliases[key] = next(
            name for name in candidates if name.casefold() not in used_names
        )
        used_names.add(aliases[key].casefold())
    exprs = (f"{identifier(column)}[{quoted(key)}] AS cell" for key in aliases)
    return (
        df.selectExpr(*map(identifier, other_columns), *exprs).toDF(
            *other_columns, *aliases.values()
        ),
        aliases,
    )
