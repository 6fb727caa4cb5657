"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

An output folder contains ``shard-NNNNNN.records`` files and the Parquet table ``index``. Each
record has the following little-endian layout::

    uint64  payload length
    uint32  masked CRC-32 of the length field
    bytes   payload: int64 doc_id, uint8 non-null flag, uint8 bytes per token id, then the token ids
    uint32  masked CRC-32 of the payload

Tasks access the folder through PyArrow, so it may be on a shared mount, HDFS, S3, GCS or Azure.
"""

import math
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from armwise.llm.batches import map_text_batches, split_batch
from armwise.llm.ragged import lengths_to_offsets, run_offsets
from armwise.llm.tokens import ID_TYPE, Encoding
from armwise.llm.words import select_id_and_text
from armwise.sources.files import Location, resolve_task_path

SHARD_DOCUMENTS = 20_000
INDEX_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_bytes bigint, n_tokens bigint"
)

_LENGTH, _CHECKSUM, _LABEL = "<Q", "<I", "<q?B"
# Added to the rotated CRC so that checksums embedded in the data do not weaken the outer checksum.
_CRC_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record has an invalid length or checksum."""


def write_records(
    docs: DataFrame, folder: str, encoding: Encoding, n_shards: int | None = None
) -> DataFrame:
    """Write one record per row to a new folder in ascending ``doc_id`` order and return the index.

    Null or empty text is encoded as just the end token, and long text is never split across
    records. Null ids sort first, ties are broken by text, and duplicate rows are all written. Empty
    input produces an empty index and no shard files. Extra columns are ignored.

    Shard files are written atomically, and a retried task writes the same bytes. The index is
    committed last. Shard boundaries are determined by sampling and may differ between runs.
    """
    spark = docs.sparkSession
    text_df = select_id_and_text(docs)
    folder = Location(spark, folder).qualified()
    if Location(spark, folder).exists():
        raise FileExistsError(folder)
    Location(spark, folder).make_folder()
    if n_shards is None:
        min_shards = math.ceil(text_df.count() / SHARD_DOCUMENTS)
        n_shards = max(min_shards, spark.sparkContext.defaultParallelism)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        filesystem, path = _resolve_shard_file(folder, shard)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as file:
            for doc_ids, ids, token_offsets in encoding.encode(
                chain([first_batch], batches)
            ):
                records = list(
                    map(frame, doc_ids.to_pylist(), np.split(ids, token_offsets[1:-1]))
                )
                byte_offsets = file.tell() + lengths_to_offsets(list(map(len, records)))
                file.write(b"".join(records))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "shard": np.full(len(records), shard, np.int32),
                        "offset": byte_offsets[:-1],
                        "n_bytes": np.diff(byte_offsets),
                        "n_tokens": np.diff(token_offsets),
                    }
                )
        filesystem.move(temp_path, path)

    sorted_df = text_df.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    map_text_batches(sorted_df, write_partition, INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that holds the shard, offset and size of each document's record."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read ``shard``, ``offset``, ``doc_id`` and ``ids`` for each index row, preserving row order.

    Shuffle or filter the index to reorder or select records. Both checksums are verified.
    """
    folder = Location(index_df.sparkSession, folder).qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index_batch in split_batch(batch, batch["n_bytes"].to_numpy()):
                doc_ids, ids = zip(*map(unframe, _fetch_records(folder, index_batch)))
                yield (
                    index_batch.drop_columns("n_bytes")
                    .append_column("doc_id", pa.array(doc_ids, pa.int64()))
                    .append_column(
                        "ids", pa.array([row.tobytes() for row in ids], pa.binary())
                    )
                )

    schema = "shard int, offset bigint, doc_id bigint, ids binary"
    return index_df.select("shard", "offset", "n_bytes").mapInArrow(
        read_partition, schema
    )


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one record, storing token ids as uint16 if they all fit and uint32 otherwise."""
    bytes_per_id = 2 if ids.max(initial=0) < 2**16 else 4
    header = struct.pack(_LABEL, doc_id or 0, doc_id is not None, bytes_per_id)
    payload = header + ids.astype(f"<u{bytes_per_id}").tobytes()
    length_prefix = struct.pack(_LENGTH, len(payload))
    return length_prefix + _masked_crc(length_prefix) + payload + _masked_crc(payload)


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate and deserialize one record into its document id and token ids."""
    checksum_size = struct.calcsize(_CHECKSUM)
    payload = record[struct.calcsize(_LENGTH) + checksum_size : -checksum_size]
    length_prefix = struct.pack(_LENGTH, len(payload))
    if not record.startswith(length_prefix + _masked_crc(length_prefix)):
        raise CorruptRecordError("a record does not have the length that it states")
    if not record.endswith(_masked_crc(payload)):
        raise CorruptRecordError("a record does not match its checksum")
    doc_id, has_id, bytes_per_id = struct.unpack_from(_LABEL, payload)
    ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=struct.calcsize(_LABEL))
    return doc_id if has_id else None, ids.astype(ID_TYPE)


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM, ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _fetch_records(folder: str, index_batch: pa.RecordBatch) -> list[bytes]:
    """Fetch the indexed records, opening each shard file once and coalescing adjacent reads."""
    shards, offsets, sizes = (column.to_numpy() for column in index_batch.columns)
    records = [b""] * len(index_batch)
    order = np.lexsort([offsets, shards])
    for shard_rows in np.split(order, run_offsets(shards[order])[1:-1]):
        filesystem, path = _resolve_shard_file(folder, shards[shard_rows[0]])
        skipped_bytes = offsets[shard_rows] - lengths_to_offsets(sizes[shard_rows])[:-1]
        with filesystem.open_input_file(path) as file:
            for contiguous_rows in np.split(
                shard_rows, run_offsets(skipped_bytes)[1:-1]
            ):
                data = file.read_at(
                    sizes[contiguous_rows].sum(), offsets[contiguous_rows[0]]
                )
                for row, start in zip(
                    contiguous_rows, lengths_to_offsets(sizes[contiguous_rows])
                ):
                    records[row] = data[start : start + sizes[row]]
    return records


def _resolve_shard_file(folder: str, shard: int) -> tuple[FileSystem, str]:
    return resolve_task_path(f"{folder}/shard-{shard:06d}.records")
