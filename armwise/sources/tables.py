"""Typed input tables: snapshots, message counts and payments."""

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from armwise.operators.sizing import read_with_sized_partitions
from armwise.operators.stacking import union_by_name
from armwise.sources.files import Location

SCHEMAS = {
    "user_snapshots": (
        "user_id bigint, ts timestamp, ampl_user_data string, country string, platform string, "
        "file_name string, file_date date, line_no bigint"
    ),
    "message_counts": "user_id bigint, messages_count bigint, file_name string, file_date date",
    "payments": (
        "insert_id string, user_id bigint, ts timestamp, price_usd decimal(18, 6), "
        "file_name string, file_date date, line_no bigint, product string"
    ),
    "experiment_plans": "experiment string, starts_on date, ends_on date, planned_share_b double",
    "export_lines": "file_path string, line_no bigint, line_text string",
}

# Tables up to this size in bytes are scanned by only a few tasks.
_SMALL = 32 * 2**20


class Inputs(Protocol):
    """Interface for the three input tables. ``user_id`` may be any type, if the same in all."""

    snapshots: DataFrame
    messages: DataFrame
    payments: DataFrame


@dataclass(frozen=True)
class Tables:
    """Inputs backed by caller-supplied DataFrames with the columns in ``SCHEMAS``."""

    snapshots: DataFrame
    messages: DataFrame
    payments: DataFrame


class ParquetTables:
    """Inputs read from ``<folder>/<table>.parquet``. Each table is loaded on first access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, table: str) -> str:
        """Return the path of a table listed in ``SCHEMAS``."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table's current contents as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def dates(self, tables: Sequence[str]) -> list[date]:
        """Return the sorted distinct file dates across the given tables."""
        dates_df = union_by_name(
            *(self.read(table).select("file_date") for table in tables)
        )
        return sorted(row.file_date for row in dates_df.distinct().collect())

    @cached_property
    def snapshots(self) -> DataFrame:
        """One row per profile snapshot sent by a device."""
        df = self._scan("user_snapshots")
        if (
            df.isStreaming
            or Location(self.spark, self.path("user_snapshots")).size() > _SMALL
        ):
            return df
        # Parsing costs far more than scanning, so repartition small scans to increase parallelism.
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, "file_name", "line_no"
        )

    @cached_property
    def messages(self) -> DataFrame:
        """Counts of sent messages, usually one row per user and day."""
        return self._scan("message_counts")

    @cached_property
    def payments(self) -> DataFrame:
        """One row per delivered payment event."""
        return self._scan("payments")

    @cached_property
    def plans(self) -> DataFrame:
        """The analysts' experiment plans, with dates and planned traffic allocation."""
        return self.read("experiment_plans")

    def _scan(self, table: str) -> DataFrame:
        def read_with_session(spark: SparkSession) -> DataFrame:
            tables = copy(self)
            tables.spark = spark
            return tables.read(table)

        return read_with_sized_partitions(self.spark, read_with_session)


class StreamingTables(ParquetTables):
    """Inputs read as file streams from each table's directory."""

    def read(self, table: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        reader = file_stream_reader(self.spark).schema(SCHEMAS[table])
        return reader.parquet(self.path(table), recursiveFileLookup=True)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up new files regardless of their age.

    By default, Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.option("maxFileAge", "100000d")
