"""Replay historical data through a streaming job to inspect its output.

The data is split into several out-of-order deliveries. After each one, the job resumes from its
checkpoint, processes the new files and stops. An empty file is written first so that the job's
tables are created even when there is no historical data.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from armwise.concurrency import run_concurrently
from armwise.scratch import new_scratch_folder
from armwise.sources.files import Location
from armwise.sources.line_archive import restore_folder
from armwise.sources.store import Store
from armwise.sources.tables import Inputs, ParquetTables, StreamingTables


def replay_tables(
    history: ParquetTables,
    tables: Sequence[str],
    job: Callable[[Inputs, Store], StreamingQuery],
    store: Store,
    deliveries: int = 3,
) -> None:
    """Replay every row of the given tables through ``job``."""
    _require_unused_store(store)
    spark = history.spark
    staging_dir = new_scratch_folder(spark, "holding")
    landing_tables = StreamingTables(spark, new_scratch_folder(spark, "landing"))

    def stage_table(table: str) -> None:
        df = history.snapshots if table == "user_snapshots" else history.read(table)
        hash_bucket = pmod(xxhash64(*df.columns), deliveries)
        # A single partitioned write would make every task sort all its rows, text columns included.
        for delivery in range(deliveries):
            path = f"{staging_dir}/{table}/delivery={delivery}"
            df.where(hash_bucket == delivery).write.parquet(path, compression="zstd")

    def init_landing_table(table: str) -> None:
        history.read(table).limit(0).write.parquet(landing_tables.path(table))

    run_concurrently(
        spark,
        *(
            partial(step, name)
            for name in tables
            for step in (stage_table, init_landing_table)
        ),
    )
    for delivery in range(deliveries):
        for table in tables:
            staged = Location(spark, f"{staging_dir}/{table}/delivery={delivery}")
            staged.move_to(Location(spark, f"{landing_tables.path(table)}/{delivery}"))
        job(landing_tables, store).awaitTermination()


def replay_archive(
    lines_df: DataFrame,
    job: Callable[[str, Store], StreamingQuery],
    store: Store,
    deliveries: int = 3,
) -> None:
    """Replay archived export files by restoring them to a directory that ``job`` watches."""
    _require_unused_store(store)
    landing_dir = new_scratch_folder(lines_df.sparkSession, "landing")
    Location(lines_df.sparkSession, f"{landing_dir}/empty").create_text("")
    for delivery in range(deliveries):
        restore_folder(
            lines_df.where(f"crc32(file_path) % {deliveries} = {delivery}"), landing_dir
        )
        job(landing_dir, store).awaitTermination()


def _require_unused_store(store: Store) -> None:
    if store.last_batch() >= 0:
        raise ValueError(
            f"a stream has already written to {store.root}; rows would count twice"
        )
