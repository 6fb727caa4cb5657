"""Helpers for building small test inputs and comparing tables."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from armwise.queries import plain_sql
from armwise.sources.tables import SCHEMAS

Arms = tuple[Sequence[float], Sequence[float]]


def make_date(day: int) -> date:
    """Return the date ``day`` days after the start of the test data."""
    return date(2024, 2, 11) + timedelta(days=day)


def make_timestamp(day: int, offset_ms: float | None) -> datetime | None:
    """Return noon UTC on the given day plus ``offset_ms``, or None if the offset is None."""
    noon = datetime(2024, 2, 11, 12, tzinfo=UTC) + timedelta(days=day)
    return None if offset_ms is None else noon + timedelta(milliseconds=offset_ms)


def make_snapshot(
    user_id, day, text, line, at=0, suffix="", country="US", platform="ios"
) -> tuple:
    """Build a ``user_snapshots`` row."""
    file_name = f"users_all_{make_date(day)}{suffix}.csv"
    return (
        user_id,
        make_timestamp(day, at),
        text,
        country,
        platform,
        file_name,
        make_date(day),
        line,
    )


def make_message(user_id, day, count) -> tuple:
    """Build a ``message_counts`` row."""
    return user_id, count, f"messages_all_{make_date(day)}.csv", make_date(day)


def make_payment(
    insert_id, user_id, day, at, price, line, suffix="", product=None
) -> tuple:
    """Build a ``payments`` row."""
    amount = None if price is None else Decimal(price)
    file_name = f"payments_all_{make_date(day)}{suffix}.csv"
    return (
        insert_id,
        user_id,
        make_timestamp(day, at),
        amount,
        file_name,
        make_date(day),
        line,
        product,
    )


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a Spark DataFrame using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(table, []), table),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def make_metrics_df(spark: SparkSession, experiments: Mapping[str, Arms]) -> DataFrame:
    """Build a per-user revenue DataFrame from each experiment's control and treatment values."""
    rows = [
        (experiment, "arpu", arm, float(value))
        for experiment, arms in experiments.items()
        for arm, values in enumerate(arms)
        for value in values
    ]
    return make_df(
        spark, rows, "experiment string, metric string, arm int, value double"
    )


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dictionary indexed by the key columns, asserting that keys are unique."""
    rows = records(df)
    rows_by_key = {
        tuple(map(row.get, keys)) if keys[1:] else row[keys[0]]: row for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_plain_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                conn.read_parquet(str(path)).create_view(table)
        return conn.sql(plain_sql.build_statement(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point values only."""
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
        expected = _to_tuples(expected)
    actual_rows = sorted(_to_tuples(actual.toArrow()), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
