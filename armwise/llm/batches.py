"""Process text in Python workers using size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from armwise.llm.ragged import lengths_to_offsets, run_offsets

BATCH_BYTES = 2 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` on batches of about ``BATCH_BYTES`` of ``text`` to bound task memory.

    Spark's default batches are 64 MB and are held off-heap in several copies, so this also sets
    the session's Arrow batch size unless it is already configured.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from split_batch(
                batch, pc.binary_length(batch["text"]).to_numpy() + 1
            )

    def process_partition(batches: Batches) -> Batches:
        yield from func(split_batches(batches))
        # Release unused memory for later stages, since the Python worker outlives this task.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def split_batch(batch: pa.RecordBatch, row_sizes: np.ndarray) -> Batches:
    """Split a batch into slices whose ``row_sizes`` sum to about ``BATCH_BYTES``."""
    boundaries = run_offsets(lengths_to_offsets(row_sizes)[:-1] // BATCH_BYTES)
    for start, end in zip(boundaries, boundaries[1:]):
        yield batch.slice(start, end - start)
