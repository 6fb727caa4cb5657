"""Read a folder of daily CSV exports, named ``<dataset>_all_<date>[_suffix].csv``.

Spark's CSV source maps columns by position across all files and provides no line numbers. Here,
headers vary between files, and line numbers are needed to break ties and locate malformed records.
Files are therefore read as text, in splits of any size. The first pass finds each file's header
and each split's starting line number; the second extracts and casts the fields. The raw text is
not persisted between passes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from armwise.functions.csv_fields import (
    parse_count,
    parse_date,
    parse_price,
    parse_time,
    split_line,
    unquote,
)
from armwise.functions.file_names import unescape_file_name
from armwise.functions.sql import (
    map_from_exprs,
    expr_columns,
    identifier,
    aliased_columns,
    quoted,
    quoted_array,
    total,
)
from armwise.operators.stacking import union_by_name
from armwise.operators.widening import pivot_map_column
from armwise.scratch import (
    can_broadcast,
    materialize,
    materialize_parquet,
    pin_partitions,
)
from armwise.sources.files import WITHOUT_CHECKSUM_FILES, Location

# Required header columns for each dataset.
REQUIRED_COLUMNS = {
    "users": ["user_id", "ts", "ampl_user_data"],
    "messages": ["user_id", "messages_count"],
    "payments": ["insert_id", "user_id", "ts", "price_usd"],
}
DATASETS = tuple(REQUIRED_COLUMNS)
# Parsers for the typed columns. All other columns remain strings.
_PARSERS = {"ts": parse_time, "price_usd": parse_price, "messages_count": parse_count}
_COLUMNS = list(
    dict.fromkeys(name for names in REQUIRED_COLUMNS.values() for name in names)
)
_SOURCE_COLUMNS = ["file_name", "line_no", "file_date"]
_SPLIT_KEYS = ["encoded_name", "split_start"]
_FEW_LINES = 2_000_000
# A split offset is only three numbers, so this many count as one row toward the broadcast limit.
_OFFSETS_PER_ROW = 25

# A leading number enclosed in these markers overrides the line's physical line number.
LINE_NUMBER_MARKER = "\x1e"
_LINE_NUMBER_PATTERN = quoted(
    rf"\A{LINE_NUMBER_MARKER}(-?[0-9]{{1,19}}){LINE_NUMBER_MARKER}"
)

_FILE_NAME_PATTERN = quoted(rf"\A({'|'.join(DATASETS)})_all_([^_/]*)(?:_[^/]*)?\.csv\z")
_DATASET_EXPR = f"nullif(regexp_extract(file_path, {_FILE_NAME_PATTERN}, 1), '')"
_REQUIRED_COLUMNS_EXPR = map_from_exprs(
    {dataset: quoted_array(names) for dataset, names in REQUIRED_COLUMNS.items()}
)


@dataclass(frozen=True)
class Exports:
    """The parsed contents of an export folder, usable as the inputs of a study.

    Attributes:
        files: One row per file; see ``catalogue_folder``.
        records: The records of all loaded files, including malformed records.
    """

    files: DataFrame
    records: DataFrame

    def table(self, dataset: str, *extra_exprs: str) -> DataFrame:
        """Return a dataset's valid records, with ``file_date`` taken from the file name."""
        valid_df = self.records.where(
            f"dataset = {quoted(dataset)} AND line_text IS NULL"
        )
        return valid_df.selectExpr(
            *_SOURCE_COLUMNS, *REQUIRED_COLUMNS[dataset], *extra_exprs
        )

    @property
    def snapshots(self) -> DataFrame:
        """Valid records from the user files."""
        return self.table("users")

    @property
    def messages(self) -> DataFrame:
        """Valid records from the message files, with extra columns in the ``other_fields`` map."""
        return self.table("messages", "other_fields")

    def messages_with(self, *names: str) -> DataFrame:
        """Return messages with the given extra columns, which are null where a file lacks them."""
        extra_exprs = (
            f"other_fields[{quoted(name)}] AS {identifier(name)}" for name in names
        )
        return self.table("messages", *extra_exprs)

    @property
    def payments(self) -> DataFrame:
        """Valid records from the payment files."""
        return self.table("payments")

    def wide_messages(self) -> tuple[DataFrame, dict[str, str]]:
        """Return messages with the columns of all files, and a header-to-column name mapping."""
        return pivot_map_column(self.messages, "other_fields")

    @property
    def rejected_files(self) -> DataFrame:
        """The files that were not loaded, with the reason in ``status``."""
        return self.files.where("status <> 'loaded'").drop("n_records")

    @property
    def quarantine(self) -> DataFrame:
        """One row per malformed timestamp, price or count, with its location and raw line."""
        return (
            self.records.where("line_text IS NOT NULL")
            .selectExpr("*", "inline(unreadable)")
            .select(
                "file_name",
                "line_no",
                "column_name",
                "dataset",
                "raw_value",
                "line_text",
            )
        )

    def reports(self) -> dict[str, DataFrame]:
        """Return the rejected file and quarantine reports, keyed by output table name."""
        return {"rejected_files": self.rejected_files, "quarantine": self.quarantine}


def catalogue_folder(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return one row per file under ``folder``, with its dataset, date and record count.

    ``status`` is ``ignored`` for files that are not daily exports, ``bad_date`` or
    ``missing_columns`` for exports that cannot be loaded, and ``loaded`` otherwise.

    Raises:
        ValueError: ``strict`` is set and an export cannot be loaded.
    """
    lines = _read_export_lines(spark, folder, DATASETS)
    return _validate_files(
        _build_catalogue(
            _build_split_index(_with_row_id(lines)), _list_files(spark, folder)
        ),
        strict,
    )


def read_folder(
    spark: SparkSession,
    folder: str,
    datasets: Sequence[str] = DATASETS,
    strict: bool = False,
) -> Exports:
    """Load the daily files of ``datasets``. See ``catalogue_folder`` for ``strict``."""
    lines = pin_partitions(_read_export_lines(spark, folder, datasets))
    listing = _list_files(spark, folder).where(dataset_filter_expr(datasets))
    return parse_lines(
        lines, lambda df: materialize_parquet(df, "dataset"), listing, strict
    )


def dataset_filter_expr(datasets: Sequence[str]) -> str:
    """Build a SQL predicate on ``file_path`` that excludes only the exports of other datasets."""
    return f"coalesce(array_contains({quoted_array(datasets)}, {_DATASET_EXPR}), true)"


def read_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read the lines of the top-level files in ``folder`` with a batch or streaming reader."""
    folder_prefix = quoted(f"{Location(spark, folder).encoded_path()}/")
    has_marker = f"startswith(line, {quoted(LINE_NUMBER_MARKER)})"
    explicit_line_no = (
        f"try_cast(regexp_extract(line, {_LINE_NUMBER_PATTERN}) AS bigint)"
    )
    stripped_line = (
        f"if({has_marker}, regexp_replace(line, {_LINE_NUMBER_PATTERN}, ''), line)"
    )
    return (
        reader.options(**WITHOUT_CHECKSUM_FILES)
        .text(folder, lineSep="\n", recursiveFileLookup=True)
        .where(f"endswith(_metadata.file_path, {folder_prefix} || _metadata.file_name)")
        .selectExpr(
            "_metadata.file_name AS encoded_name",
            "_metadata.file_block_start AS split_start",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
        .withColumns(
            expr_columns(
                stated_no=f"if({has_marker}, {explicit_line_no}, NULL)",
                line=stripped_line,
            )
        )
    )


def parse_lines(
    lines: DataFrame,
    keep: Callable[[DataFrame], DataFrame],
    listing: DataFrame | None = None,
    strict: bool = False,
) -> Exports:
    """Parse the lines of complete files, as returned by ``read_lines``, into typed records.

    ``lines`` is scanned twice and must be partitioned identically both times, which holds for a
    micro-batch or the result of ``pin_partitions``. ``keep`` materializes the records. ``listing``
    adds other files to the catalogue, such as empty ones.
    """
    lines = _with_row_id(lines)
    splits = materialize(_build_split_index(lines))
    files = _validate_files(_build_catalogue(splits, listing), strict)
    return Exports(files, keep(_parse_records(_with_layout(lines, splits))))


def _read_export_lines(
    spark: SparkSession, folder: str, datasets: Sequence[str]
) -> DataFrame:
    """Read the lines of files matching the daily export name pattern. No other file is opened."""
    date_glob = "-".join("[0-9]" * n_digits for n_digits in (4, 2, 2))
    file_glob = f"{{{','.join(datasets)}}}_all_{date_glob}{{.csv,_*.csv}}"
    return read_lines(spark, spark.read.option("pathGlobFilter", file_glob), folder)


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    paths = pa.array(Location(spark, folder).files(), pa.string())
    paths_df = spark.createDataFrame(pa.table({"name": paths}))
    return paths_df.select(*aliased_columns(file_path=unescape_file_name("name")))


def _with_row_id(lines: DataFrame) -> DataFrame:
    """Add a ``row_id`` that is consecutive within each split."""
    return lines.selectExpr("*", "monotonically_increasing_id() AS row_id")


def _build_split_index(lines: DataFrame) -> DataFrame:
    """Return one row per split, with its file header and row-id-to-line-number offset ``shift``."""
    non_blank_row_id = "if(trim(line) <> '', row_id, NULL)"
    split_aggs = aliased_columns(
        n_lines="count(*)",
        n_filled=f"count({non_blank_row_id})",
        first_row="min(row_id)",
        first_filled_row=f"min({non_blank_row_id})",
        first_filled=f"min_by(line, {non_blank_row_id})",
    )
    lines_before = (
        "sum(n_lines) OVER (PARTITION BY encoded_name ORDER BY split_start) - n_lines"
    )
    file_columns = aliased_columns(
        file_path=unescape_file_name("url_decode(replace(encoded_name, '+', '%2B'))"),
        file_no="min(first_row) OVER (PARTITION BY encoded_name)",
        header_no="min(first_filled_row + shift) OVER (PARTITION BY encoded_name)",
        header="min_by(first_filled, first_filled_row + shift) OVER (PARTITION BY encoded_name)",
    )
    header_names = f"transform({split_line('header')}, name -> {unquote('name')})"
    return (
        lines.groupBy(_SPLIT_KEYS)
        .agg(*split_aggs)
        .withColumns(expr_columns(shift=f"{lines_before} + 1 - first_row"))
        .select(*_SPLIT_KEYS, "n_filled", "shift", *file_columns)
        .withColumns(expr_columns(header=header_names))
    )


def _with_status(files: DataFrame) -> DataFrame:
    """Add ``dataset`` and ``file_date``, parsed from the file path, and the load ``status``."""
    date_expr = parse_date(f"regexp_extract(file_path, {_FILE_NAME_PATTERN}, 2)")
    status_expr = f"""CASE
        WHEN dataset IS NULL THEN 'ignored'
        WHEN file_date IS NULL THEN 'bad_date'
        WHEN size(array_except({_REQUIRED_COLUMNS_EXPR}[dataset], header)) = 0 THEN 'loaded'
        ELSE 'missing_columns'
    END"""
    metadata_df = files.withColumns(
        expr_columns(dataset=_DATASET_EXPR, file_date=date_expr)
    )
    return metadata_df.withColumns(expr_columns(status=status_expr))


def _build_catalogue(splits: DataFrame, listing: DataFrame | None) -> DataFrame:
    combined_df = splits if listing is None else union_by_name(splits, listing)
    files = combined_df.groupBy("file_path").agg(
        *aliased_columns(n_filled="sum(n_filled)", header="max(header)")
    )
    n_records = "if(status = 'loaded', n_filled - 1, NULL) AS n_records"
    return _with_status(files).selectExpr(
        "file_path", "status", "dataset", "file_date", n_records
    )


def _validate_files(files: DataFrame, strict: bool) -> DataFrame:
    if strict:
        files = materialize(files)
        invalid_files = files.where("status IN ('bad_date', 'missing_columns')")
        if examples := invalid_files.orderBy("file_path").take(10):
            names = ", ".join(f"{file.file_path} ({file.status})" for file in examples)
            raise ValueError(f"some exports cannot be loaded, among them {names}")
    return files


def _resolve_file_layouts(splits: DataFrame) -> DataFrame:
    """Return the loaded files, with the index of each required field in ``<column>_at``.

    Message files keep all their columns; ``others_at`` maps each extra column to its index.
    """

    def index_expr(name: str) -> str:
        return f"int(array_position(header, {name}) - 1)"

    index_exprs = {
        f"{name}_at": f"if(array_contains(required, '{name}'), {index_expr(quoted(name))}, NULL)"
        for name in _COLUMNS
    }
    extra_names = "array_except(array_compact(header), required)"
    extra_indexes = f"map_from_arrays({extra_names}, transform({extra_names}, name -> {index_expr('name')}))"
    files = splits.where("split_start = 0").drop("split_start", "n_filled", "shift")
    return (
        _with_status(files)
        .where("status = 'loaded'")
        .withColumns(expr_columns(required=f"{_REQUIRED_COLUMNS_EXPR}[dataset]"))
        .withColumns(
            expr_columns(
                **index_exprs,
                others_at=f"if(dataset = 'messages', {extra_indexes}, NULL)",
            )
        )
    )


def _with_layout(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Join each line of the loaded files with its file's layout and its split's ``shift``."""
    counts = splits.selectExpr(
        "count_if(split_start = 0)", "count(*)", total("n_filled")
    )
    n_files, n_splits, n_lines = counts.first()
    if n_lines <= _FEW_LINES:
        # Avoid skew: Spark packs small files by count, so a few tasks get all the longest ones.
        lines = lines.repartition(
            lines.sparkSession.sparkContext.defaultParallelism, "row_id"
        )
    layouts = _resolve_file_layouts(splits)
    offsets = splits.select("file_no", "split_start", "shift")
    if not can_broadcast(max(n_files, n_splits // _OFFSETS_PER_ROW)):
        return lines.join(layouts.join(offsets, "file_no"), _SPLIT_KEYS)
    lines_with_layout = lines.join(layouts.hint("broadcast"), "encoded_name")
    return lines_with_layout.join(offsets.hint("broadcast"), ["file_no", "split_start"])


def _parse_records(lines: DataFrame) -> DataFrame:
    """Parse each record into typed fields, keeping the raw line only for malformed records."""
    raw_exprs = {f"raw_{name}": unquote(f"get(fields, {name}_at)") for name in _COLUMNS}
    typed_exprs = {name: _PARSERS.get(name, str)(f"raw_{name}") for name in _COLUMNS}
    error_structs = ", ".join(
        f"('{name}' AS column_name, if({name} IS NULL, raw_{name}, NULL) AS raw_value)"
        for name in _PARSERS
    )
    parse_errors = (
        f"filter(array({error_structs}), problem -> problem.raw_value IS NOT NULL)"
    )
    other_fields = (
        f"transform_values(others_at, (name, place) -> {unquote('get(fields, place)')})"
    )
    line_no = "coalesce(stated_no, row_id + shift)"
    return (
        lines.where("row_id + shift > header_no AND trim(line) <> ''")
        .withColumns(expr_columns(fields=split_line("line")))
        .withColumns(expr_columns(**raw_exprs))
        .withColumns(
            expr_columns(**typed_exprs, file_name="file_path", line_no=line_no)
        )
        .withColumns(expr_columns(unreadable=parse_errors, other_fields=other_fields))
        .withColumns(expr_columns(line_text="if(size(unreadable) > 0, line, NULL)"))
        .selectExpr(
            "dataset",
            *_SOURCE_COLUMNS,
            *_COLUMNS,
            "other_fields",
            "unreadable",
            "line_text",
        )
    )
