"""Materialize intermediate results so that they survive executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, struct, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from armwise.operators.sizing import read_with_sized_partitions

BROADCAST_ROWS = 200_000
BROADCAST_TEXT_BYTES = 16 * 2**20


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temp directory."""
    context = spark.sparkContext
    if folder := context.getCheckpointDir():
        return folder
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="armwise-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to avoid recomputation and truncate the lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame, *by: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, for large tables that benefit from column pruning.

    The output is partitioned on the ``by`` columns, so filters on them can prune partitions.
    """
    path = new_scratch_folder(rows.sparkSession, "table")
    rows.write.partitionBy(*by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(rows.columns) if by else stored_df


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Like ``materialize_parquet``, for rows so narrow that a scan task would read millions."""
    path = new_scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(path)
    return read_with_sized_partitions(
        rows.sparkSession, lambda spark: spark.read.schema(rows.schema).parquet(path)
    )


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Plan a scan once, so that every consumer sees the same rows in the same partitions.

    Otherwise Spark splits files based on the cores currently available. No data is persisted.
    """
    spark = rows.sparkSession
    internal_rdd = rows._jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, rows._jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the result is small enough."""
    rows = materialize(rows)
    return broadcast(rows) if is_small(rows) else rows


def is_small(rows: DataFrame) -> bool:
    """Return whether the row count and variable-length data size are within broadcast limits."""
    sizes = _variable_length_sizes(struct("*"), rows.schema)
    n_rows, *n_bytes = rows.agg(count("*"), *map(F.sum, sizes)).first()
    return can_broadcast(n_rows) and sum(filter(None, n_bytes)) <= BROADCAST_TEXT_BYTES


def can_broadcast(n_rows: int) -> bool:
    """Return whether a table of ``n_rows`` narrow rows is small enough to broadcast."""
    return n_rows <= BROADCAST_ROWS


def _variable_length_sizes(value: Column, kind: DataType) -> Iterator[Column]:
    if isinstance(kind, StructType):
        for field in kind:
            yield from _variable_length_sizes(value[field.name], field.dataType)
    elif isinstance(kind, ArrayType | MapType):
        yield octet_length(to_json(value))
    elif isinstance(kind, StringType | BinaryType):
        yield octet_length(value)
