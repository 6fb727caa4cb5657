"""Restore an export folder that was archived as a table of ``file_path, line_no, line_text``.

Lines are range-partitioned, sorted and written in parallel, even within a single large file. A
second stage concatenates each file's parts. Neither lines nor file names pass through the driver.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileType
from pyspark.sql import DataFrame

from armwise.functions.file_names import escape_file_name
from armwise.functions.sql import aliased_columns, quoted
from armwise.scratch import materialize_lookup_table, new_scratch_folder
from armwise.sources.exports import LINE_NUMBER_MARKER
from armwise.sources.files import Location, resolve_task_path

# A file is padded with at most this many blank lines per archived line.
MAX_PADDING = 64

_COPY_BYTES = 8 * 2**20
_PARTS = "name string, part struct<first: bigint, last: bigint, path: string>"


def restore_folder(lines: DataFrame, folder: str) -> None:
    """Write the archive's files into ``folder``, which must be on the scratch folder's file system.

    Each file is published atomically. Gaps in the line numbers are padded with blank lines to
    preserve the numbering. In sparse files, which would be mostly padding, each line is prefixed
    with its number instead. Unsupported file names are escaped with ``escape_file_name``.

    Raises:
        ValueError: A path points outside the folder.
    """
    spark = lines.sparkSession
    is_sparse = f"min(line_no) < 1 OR max(line_no) > {MAX_PADDING} * count(*)"
    is_unsafe_path = f"'/' || file_path || '/' RLIKE {quoted('/[.]{0,2}/')}"
    files = lines.groupBy("file_path").agg(*aliased_columns(is_sparse=is_sparse))
    flagged_files = materialize_lookup_table(
        files.where(f"is_sparse OR {is_unsafe_path}")
    )
    if unsafe_file := flagged_files.where(is_unsafe_path).first():
        raise ValueError(f"not a path within the folder: {unsafe_file.file_path!r}")

    staging_folder = new_scratch_folder(spark, "holding")
    marker = quoted(LINE_NUMBER_MARKER)
    for path in (staging_folder, folder):
        Location(spark, path).make_folder()
    needs_line_no = f"is_sparse OR startswith(line_text, {marker})"
    text_expr = f"if({needs_line_no}, concat({marker}, line_no, {marker}, line_text), line_text)"
    parts = (
        lines.join(flagged_files, "file_path", "left")
        .repartitionByRange("file_path", "line_no")
        .sortWithinPartitions("file_path", "line_no")
        .select(
            "file_path",
            "line_no",
            *aliased_columns(text=text_expr, is_padded="is_sparse IS NULL"),
        )
        .mapInArrow(
            partial(_write_parts, staging_folder), f"{_PARTS}, is_padded boolean"
        )
    )
    parts_by_file = parts.groupBy(
        *aliased_columns(name=escape_file_name("name")), "is_padded"
    ).agg(*aliased_columns(parts="sort_array(collect_list(part))"))
    # Repartition explicitly, since each tiny row can represent a large amount of copying.
    repartitioned_df = parts_by_file.repartition(spark.sparkContext.defaultParallelism)
    target = Location(spark, folder).qualified()
    repartitioned_df.mapInArrow(
        partial(_merge_parts, staging_folder, target), "name string"
    ).count()


def _write_parts(
    holding: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one part per file in the partition. Part names are unique to each task attempt."""
    for (name, is_padded), file_batches in groupby(
        _split_batches_by_file(batches), _get_file_key
    ):
        part = {"first": None, "last": None, "path": f"{holding}/{uuid.uuid4().hex}"}
        fs, path = resolve_task_path(part["path"])
        with fs.open_output_stream(path) as file:
            for batch in file_batches:
                line_numbers = batch["line_no"].to_numpy()
                if part["first"] is None:
                    part["first"] = part["last"] = int(line_numbers[0])
                gap_sizes = (
                    np.maximum(np.diff(line_numbers, prepend=part["last"]) - 1, 0)
                    * is_padded
                )
                padding = pc.binary_repeat("\n", gap_sizes)
                _write_texts(
                    file, pc.binary_join_element_wise(padding, batch["text"], "\n", "")
                )
                part["last"] = int(line_numbers[-1])
        yield pa.RecordBatch.from_pylist(
            [{"name": name, "part": part, "is_padded": is_padded}]
        )


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
        for start, end in zip([0, *ends], ends):
            yield batch.slice(start, end - start)


def _get_file_key(run: pa.RecordBatch) -> tuple[str, bool]:
    return run["file_path"][0].as_py(), run["is_padded"][0].as_py()


def _write_texts(file: pa.NativeFile, texts: pa.StringArray) -> None:
    list_array = pa.ListArray.from_arrays([0, len(texts)], texts)
    file.write(pc.binary_join(list_array, "")[0].as_buffer())


def _merge_parts(
    holding: str, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            fs, target = resolve_task_path(f"{folder}/{file['name']}")
            _, temp_path = resolve_task_path(file["parts"][0]["path"])
            if len(file["parts"]) > 1 or file["parts"][0]["first"] != 1:
                temp_path = _copy_parts_to_temp_file(
                    file["parts"], file["is_padded"], holding
                )
            temp_info, target_info = fs.get_file_info([temp_path, target])
            if target_info.type == FileType.NotFound:
                fs.create_dir(target.rpartition("/")[0])
                fs.move(temp_path, target)
            # An earlier task attempt may have published the file. Never overwrite a different one.
            elif temp_info.size not in (None, target_info.size):
                raise FileExistsError(target)
        yield batch.select(["name"])


def _copy_parts_to_temp_file(parts: list[dict], is_padded: bool, holding: str) -> str:
    fs, temp_path = resolve_task_path(f"{holding}/{uuid.uuid4().hex}")
    with fs.open_output_stream(temp_path) as file:
        for part, prev_line_no in zip(parts, [0, *(part["last"] for part in parts)]):
            n_blank = part["first"] - prev_line_no - 1 if is_padded else 0
            for n_written in range(0, n_blank, _COPY_BYTES):
                file.write(b"\n" * min(_COPY_BYTES, n_blank - n_written))
            with fs.open_input_stream(resolve_task_path(part["path"])[1]) as source:
                while data := source.read(_COPY_BYTES):
                    file.write(data)
    return temp_path
