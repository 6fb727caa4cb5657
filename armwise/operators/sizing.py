"""Size partitions for scans, sorts and aggregations by row count.

Spark sizes partitions by compressed bytes. Snapshots and per-user rows are about ten times larger
in memory, and a default-sized partition would hold millions of them.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS = 400_000
_STORED_ROW_BYTES = 20
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def read_with_sized_partitions(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read files with ``read_fn`` into partitions of about ``TASK_ROWS`` rows, where splittable.

    A task that writes to a shuffle of over 200 partitions buffers all its rows in memory until it
    finishes. Spark splits files using the config of the session that read them, so large tables are
    read in a separate session. The result is bound to ``spark``, whose config is unchanged.
    """
    df = read_fn(spark)
    n_partitions = math.ceil(estimate_or_count_rows(df) / TASK_ROWS)
    if n_partitions <= int(
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    ):
        return df
    read_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        read_session.conf.set(name, value)
    read_session.conf.set(_MIN_PARTITIONS_CONF, n_partitions)
    return spark.createDataFrame([], df.schema).limit(0).union(read_fn(read_session))


def repartition_by_size(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys``, targeting up to ``TASK_ROWS`` per task."""
    if fits_one_task(n_rows):
        return df.repartition(*keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        parallelism * math.ceil(n_rows / TASK_ROWS / parallelism), *keys
    )


def reduce_groups(
    df: DataFrame,
    n_rows: int,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Apply ``reduce_fn(df, keys)`` to about ``n_rows`` rows, targeting ``TASK_ROWS`` per task.

    ``reduce_fn`` must return one row per group and accept its own output. Groups are pre-aggregated
    by input partition so that a hot key does not send all its rows to one task.
    """
    if not fits_one_task(n_rows):
        salted_keys = [*keys, "_part"]
        salted = repartition_by_size(
            df.selectExpr("*", "spark_partition_id() AS _part"), n_rows, *salted_keys
        )
        df = repartition_by_size(
            reduce_fn(salted, salted_keys).drop("_part"), n_rows, *keys
        )
    return reduce_fn(df, keys)


def fits_one_task(n_rows: int) -> bool:
    """Return whether ``n_rows`` rows fit in a single task."""
    return n_rows <= TASK_ROWS


def estimate_or_count_rows(df: DataFrame, bytes_per_row: int | None = None) -> int:
    """Return ``estimate_row_count``, or an exact count if the estimate exceeds ``TASK_ROWS``."""
    estimate = estimate_row_count(df, bytes_per_row)
    return estimate if fits_one_task(estimate) else df.count()


def estimate_row_count(df: DataFrame, bytes_per_row: int | None = None) -> int:
    """Estimate the row count from source file sizes without a scan, or 0 if there are no files.

    Pass ``bytes_per_row`` for rows that are much smaller on disk than snapshot rows.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    file_sources = (
        source for source in sources if source.nodeName() == "LogicalRelation"
    )
    n_bytes = sum(source.relation().sizeInBytes() for source in file_sources)
    return n_bytes // (bytes_per_row or _STORED_ROW_BYTES)
