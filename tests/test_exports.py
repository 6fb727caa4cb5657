"""Test the export folder reader against Python's CSV reader. Malformed lines are synthetic."""

import csv
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from armwise import ParquetTables, Study, scratch
from armwise.functions.csv_fields import split_line, unquote
from armwise.queries import exports, live
from armwise.sources.exports import REQUIRED_COLUMNS, catalogue_folder, read_folder
from armwise.sources.line_archive import restore_folder
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    make_message,
    records,
    run_plain_sql,
    make_snapshot,
    write_tables,
)

TIMES = [
    "2024-02-12 08:00:00",
    "2024-02-12T08:00:00.5Z",
    "2024-03-01 00:10:00.123456+05:45",
]
TIMES += [
    "2024-02-12 08:00:00-00:30",
    "2024-02-12 08:00:00+23:59",
    "2024-09-29 03:00:00",
    "",
]
TIMES += [
    "2024-02-30 08:00:00",
    "2024-02-12 24:00:00",
    "2024-02-12 08:00:60",
    "2024-02-12",
]
TIMES += [
    " 2024-02-12 08:00:00",
    "2024-02-12 08:00:00.1234567",
    "0000-01-01 00:00:00",
    "noon",
]
PRICES = [
    "1",
    "-0.000001",
    "999999999999.999999",
    "",
    '""',
    '"3,99"',
    "$1.99",
    "1.",
    "1e3",
    "+1",
]
PRICES += ["0.1234567", "1" * 13]
COUNTS = ["3", "-3", "3.0", "0" * 18, "9" * 18, "", "9" * 19, "3.00", " 3", "many", "٣"]
EDGE_CASE_FILES = {
    "users_all_2024-02-12.csv": [
        "",
        '"ts",user_id,ampl_user_data,user_id,price_usd',
        *(f'{time},u1,"{{""exp_a"": 1, ""b"": 0}}",ignored,free' for time in TIMES),
        "   ",
        ',"open quote, to the end',
        ',a"b, spaced ,,,surplus',
        ',"closed"then more',
        ",\x00,carriage\rreturn",
        ",",
        ',"' + 'a"",' * 20_000 + '"',
    ],
    "payments_all_2024-02-12_x_y.csv": [
        "price_usd,ts,user_id,insert_id",
        *(f"{price},{time},7,id" for price in PRICES for time in ("", "noon")),
    ],
    "messages_all_2024-02-12.csv": [
        "user_id,messages_count",
        *(f"u1,{n}" for n in COUNTS),
    ],
    "messages_all_2024-02-13.csv": [
        "Channel,file_date,messages_count,channel,user_id,",
        "a,b,1,c,u",
    ],
    "messages_all_2024-02-14.csv": ["user_id,messages_count"],
    "messages_all_2024-02-15.csv": ["user_id, messages_count", "u1,1"],
    "messages_all_2024-02-16.csv": [],
    "messages_all_2024-2-17.csv": ["user_id,messages_count", "u1,1"],
    "messages_all_.csv": ["user_id,messages_count"],
    "messages_all_2024-02-18.csv.csv": ["user_id,messages_count"],
    "day=1/messages_all_2024-02-12.csv": ["user_id,messages_count", "u1,1"],
    ".hidden": ["x"],
    ".old.crc": ["x"],
    "notes 10:30.txt": ["x"],
    "messages_all_2024-02-12.csv.gz": ["not compressed"],
    "users_all_2024-02-13T10:30:00.csv": ["user_id,ts,ampl_user_data", "u1,,"],
    "messages_all_2024-02-20_10:30.csv": ["user_id,messages_count", "u1,7"],
}


def parse_field(column, text):
    """Parse a field into its column's type. Raise ValueError if it is malformed."""
    ts_pattern = (
        r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
    )
    patterns = {
        "ts": ts_pattern,
        "price_usd": r"-?\d{1,12}(\.\d{1,6})?",
        "messages_count": r"-?\d{1,18}(\.0)?",
    }
    if text is None or column not in patterns:
        return text
    if not re.fullmatch(patterns[column], text, re.ASCII):
        raise ValueError(text)
    if column != "ts":
        return Decimal(text)
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def reference_exports(files):
    """Build the expected catalogue, datasets and quarantine from a mapping of paths to lines."""
    tables = defaultdict(list)
    for path, lines in files.items():
        if not re.fullmatch(r"(users|messages|payments)_all_[^/]*\.csv", path):
            tables["files"].append((path, "ignored", None, None, None))
            continue
        dataset, _, date_str = path.removesuffix(".csv").split("_")[:3]
        try:
            file_date = date.fromisoformat(date_str)
        except ValueError:
            tables["files"].append((path, "bad_date", dataset, None, None))
            continue
        nonblank = [
            (line_no, line) for line_no, line in enumerate(lines, 1) if line.strip(" ")
        ]
        header = split(nonblank[0][1]) if nonblank else []
        if not set(REQUIRED_COLUMNS[dataset]) <= set(header):
            tables["files"].append((path, "missing_columns", dataset, file_date, None))
            continue
        tables["files"].append((path, "loaded", dataset, file_date, len(nonblank) - 1))
        columns = REQUIRED_COLUMNS[dataset] + ["channel"] * (dataset == "messages")
        for line_no, line in nonblank[1:]:
            fields = dict(reversed(list(zip(header, split(line)))))
            values = []
            for column in columns:
                try:
                    values.append(parse_field(column, fields.get(column) or None))
                except ValueError:
                    quarantine_row = (
                        path,
                        line_no,
                        column,
                        dataset,
                        fields[column],
                        line,
                    )
                    tables["quarantine"].append(quarantine_row)
            if len(values) == len(columns):
                tables[dataset].append((path, line_no, file_date, *values))
    return tables


def split(line):
    return [
        field.replace("¶", "\r")
        for field in next(csv.reader([line.replace("\r", "¶")]))
    ]


def write_files(folder, files, line_end="\n"):
    for path, lines in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes("".join(line + line_end for line in lines).encode())
    return str(folder)


@pytest.fixture(scope="module")
def archived_files(data_dir):
    lines_by_path = defaultdict(dict)
    for row in pq.read_table(Path(data_dir, "export_lines.parquet")).to_pylist():
        lines_by_path[row["file_path"]][row["line_no"]] = row["line_text"]
    return {
        path: [lines.get(line_no, "") for line_no in range(1, max(lines) + 1)]
        for path, lines in lines_by_path.items()
    }


def test_split_line_matches_csv_module(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    fields = f"transform({split_line('line')}, field -> {unquote('field')})"
    actual = make_df(spark, [(line,) for line in lines], "line string").selectExpr(
        "line", fields
    )
    assert_same_rows(
        actual, [(line, [field or None for field in split(line)]) for line in lines]
    )


@pytest.mark.parametrize(("split_bytes", "line_end"), [(2**27, "\n"), (150, "\r\n")])
@pytest.mark.parametrize("is_large", [False, True])
def test_edge_case_files_match_reference_across_split_sizes(
    spark, tmp_path, configure, monkeypatch, split_bytes, line_end, is_large
):
    if is_large:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
        monkeypatch.setattr("armwise.sources.exports._FEW_LINES", 0)
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    blank_padded_lines = [*[""] * 200, "user_id,messages_count", "u,1"]
    files = EDGE_CASE_FILES | {"messages_all_2024-02-19.csv": blank_padded_lines}
    actual = read_folder(spark, write_files(tmp_path / "my exports", files, line_end))
    expected = reference_exports(files)
    assert_same_rows(actual.files, expected["files"])
    assert_same_rows(actual.snapshots, expected["users"])
    assert_same_rows(actual.messages_with("channel"), expected["messages"])
    assert_same_rows(actual.payments, expected["payments"])
    assert_same_rows(actual.quarantine, expected["quarantine"])


@pytest.mark.parametrize(
    ("report", "table"),
    [
        (exports.scan_daily_files, "files"),
        (exports.scan_user_files, "users"),
        (exports.union_message_files, "messages"),
        (exports.scan_payment_files, "payments"),
        (exports.quarantine_export_rows, "quarantine"),
    ],
)
def test_archived_folder_matches_reference_reader(
    spark, data_dir, archived_files, report, table
):
    expected = reference_exports(archived_files)[table]
    assert expected
    assert_same_rows(report(spark, data_dir), expected)


@pytest.fixture(scope="module")
def typed_by_hand(spark, archived_files, tmp_path_factory):
    """Write the archived records as typed Parquet tables for the reference SQL queries."""
    source_schema = "file_name string, line_no bigint, file_date date"
    event_schema = "user_id string, ts timestamp"
    table_specs = {
        "users": ("user_snapshots", f"{event_schema}, ampl_user_data string"),
        "messages": ("message_counts", "user_id string, messages_count bigint"),
        "payments": (
            "payments",
            f"insert_id string, {event_schema}, price_usd decimal(18, 6)",
        ),
    }
    folder = tmp_path_factory.mktemp("typed")
    tables = reference_exports(archived_files)
    for dataset, (table, columns) in table_specs.items():
        arrow_table = make_arrow_table(
            tables[dataset],
            f"{source_schema}, {columns}, country string, platform string",
        )
        pq.write_table(arrow_table, folder / f"{table}.parquet")
    return str(folder)


def test_merged_exports_match_reference_sql_join(spark, data_dir, typed_by_hand):
    expected = run_plain_sql("join_activity", typed_by_hand)
    assert_same_rows(exports.load_and_merge_exports(spark, data_dir), expected)


def test_folder_analysis_matches_reference_arm_summary(spark, data_dir, typed_by_hand):
    results = exports.run_all_tests(spark, data_dir).where("test_name = 'permutation'")
    expected = [
        (
            *list(row.values())[:4],
            row["delta"] if min(row["n_a"], row["n_b"]) > 1 else None,
        )
        for row in run_plain_sql("arm_summary", typed_by_hand).to_pylist()
    ]
    assert_same_rows(
        results.select("experiment", "metric", "n_a", "n_b", "estimate"), expected
    )


def test_folder_stream_ingests_each_record_exactly_once(
    spark, data_dir, archived_files, store
):
    expected = reference_exports(archived_files)
    totals = records(live.stream_export_folder(spark, data_dir, output=store.root))
    for table in (*REQUIRED_COLUMNS, "quarantine"):
        assert_same_rows(store.read(table), expected[table])
    top_level_files = [file for file in expected["files"] if "/" not in file[0]]
    rejected_files = [file[:4] for file in top_level_files if file[1] != "loaded"]
    assert_same_rows(store.read("rejected_files"), rejected_files)
    for total in totals:
        columns = [
            "file_name",
            "line_no",
            "file_date",
            *REQUIRED_COLUMNS[total["dataset"]],
        ]
        rows = [dict(zip(columns, row)) for row in expected[total["dataset"]]]
        rows = [row for row in rows if row["file_date"] == total["file_date"]]
        amount = sum(
            row.get("price_usd") or row.get("messages_count") or 0 for row in rows
        )
        assert total["n_files"] == len({row["file_name"] for row in rows})
        assert total["n_users"] == len({row["user_id"] for row in rows} - {None})
        assert total["amount"] == (None if total["dataset"] == "users" else amount)
    n_records = sum(len(expected[dataset]) for dataset in REQUIRED_COLUMNS)
    assert sum(total["n_rows"] for total in totals) == n_records


def test_restored_files_match_archive(spark, data_dir, archived_files, tmp_path):
    restore_folder(ParquetTables(spark, data_dir).read("export_lines"), str(tmp_path))
    for path, lines in archived_files.items():
        assert (tmp_path / path).read_bytes().decode() == "".join(
            f"{line}\n" for line in lines
        )


def test_edge_case_file_names_round_trip_through_archive(spark, tmp_path, store):
    files = {path: lines for path, lines in EDGE_CASE_FILES.items() if lines} | {
        "%3A%25:.crc": ["x"]
    }
    rows = [(path, *line) for path in files for line in enumerate(files[path], 1)]
    tables_dir = write_tables(tmp_path, export_lines=rows)
    expected = reference_exports(files)
    assert_same_rows(exports.scan_daily_files(spark, tables_dir), expected["files"])
    live.stream_export_folder(spark, tables_dir, output=store.root)
    assert_same_rows(store.read("messages"), expected["messages"])


def test_parallel_restore_handles_sparse_and_extreme_line_numbers(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    line_numbers = {
        "messages_all_2024-02-12.csv": range(5, 6_000, 3),
        "messages_all_2024-02-13.csv": [
            -(2**63),
            *range(-3, 900),
            3 * 10**9,
            2**63 - 1,
        ],
    }
    user = "\x1e7\x1e"
    rows = [
        (path, numbers[0], "user_id,messages_count")
        for path, numbers in line_numbers.items()
    ]
    rows += [
        (path, n, f"{user},{n % 97}")
        for path in line_numbers
        for n in line_numbers[path][1:]
    ]
    checkpoint_dir = Path(scratch.get_checkpoint_folder(spark).removeprefix("file:"))
    parts_before = len(list(checkpoint_dir.glob("holding-*/*")))
    restore_folder(make_df(spark, rows[::-1], "export_lines"), str(tmp_path))

    assert len(list(checkpoint_dir.glob("holding-*/*"))) - parts_before >= 5
    assert sum(path.stat().st_size for path in tmp_path.iterdir()) < 10**5
    actual = read_folder(spark, str(tmp_path)).messages_with().drop("file_date")
    assert_same_rows(actual, [(path, n, user, n % 97) for path, n, _ in rows[2:]])


def test_reading_one_dataset_uses_partition_pruning(spark, tmp_path):
    payments = read_folder(spark, write_files(tmp_path, EDGE_CASE_FILES)).payments
    plan = payments._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*= payments", plan)


@pytest.mark.parametrize("small_bytes", [0, 2**30])
def test_large_message_counts_sum_without_overflow(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr("armwise.sources.tables._SMALL", small_bytes)
    tables_dir = write_tables(
        tmp_path,
        user_snapshots=[make_snapshot(1, 1, "{'exp_a': 1}", 1)],
        message_counts=[make_message(user, 1, 10**18 - 1) for user in (1, None)] * 10,
    )
    user_metrics = Study(
        ParquetTables(spark, tables_dir), metrics=["messages"]
    ).user_metrics
    assert_same_rows(user_metrics.select("user_id", "value"), [(1, 1e19)])


@pytest.mark.parametrize("path", ["../outside.csv", "/absolute.csv"])
def test_restore_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(ValueError, match="within the folder"):
        restore_folder(
            make_df(spark, [(path, 1, "x")], "export_lines"), str(tmp_path / "folder")
        )


def test_restore_is_idempotent_and_does_not_overwrite(spark, tmp_path):
    for _ in range(2):
        restore_folder(
            make_df(spark, [("a.txt", 1, "x")], "export_lines"), str(tmp_path)
        )
    with pytest.raises(Exception, match="FileExistsError"):
        restore_folder(
            make_df(spark, [("a.txt", 1, "other")], "export_lines"), str(tmp_path)
        )
    assert (tmp_path / "a.txt").read_text() == "x\n"


def test_wide_messages_preserves_columns_from_all_files(spark, tmp_path):
    source = read_folder(spark, write_files(tmp_path, EDGE_CASE_FILES), ["messages"])
    wide_df, columns = source.wide_messages()
    extra_values = {
        tuple(row[name] for name in columns.values()) for row in records(wide_df)
    }
    assert list(columns) == ["Channel", "channel", "file_date"]
    assert extra_values == {("a", "c", "b"), (None, None, None)}


def test_strict_mode_fails_only_on_invalid_export_files(spark, tmp_path):
    valid_files = {
        "notes.txt": ["x"],
        "messages_all_2024-02-14.csv": ["user_id,messages_count"],
    }
    assert (
        catalogue_folder(spark, write_files(tmp_path, valid_files), strict=True).count()
        == 2
    )
    with pytest.raises(
        ValueError, match=r"2024-02-15.csv \(missing_columns\).*\(bad_date\)"
    ):
        read_folder(spark, write_files(tmp_path, EDGE_CASE_FILES), strict=True)
