"""Test that store commits are atomic and that amendments apply only net changes."""

from pathlib import Path

import pytest

from armwise import scratch
from armwise.sources import store as store_module
from armwise.sources.store import Matching
from tests.support import assert_same_rows, make_date, make_df

SCHEMA = "key string, file_date date, amount bigint"


def test_failed_commit_preserves_last_committed_state(spark, store):
    with store.commit() as commit:
        commit.replace_all({"one": spark.range(1), "other": spark.range(2)})
    with pytest.raises(Exception, match="broken"), store.commit() as commit:
        failing_df = spark.range(1).selectExpr("bigint(raise_error('broken')) AS id")
        commit.replace_all({"one": spark.range(5), "other": failing_df})
    assert (store.read("one").count(), store.read("other").count()) == (1, 2)


def test_reader_snapshot_is_isolated_from_table_replacement(spark, store):
    with store.commit() as commit:
        commit.replace("table", spark.range(1))
    old_version = store.current()
    with store.commit() as commit:
        commit.replace("table", spark.range(3))
    assert (old_version.read("table").count(), store.read("table").count()) == (1, 3)
    referenced_folders = {*old_version.folders(), *store.current().folders()}
    assert referenced_folders == {
        str(folder) for folder in Path(store.root, "table").iterdir()
    }
    with pytest.raises(KeyError, match="no table missing"):
        store.read("missing")


def test_second_concurrent_writer_to_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.commit() as stale_commit:
        stale_commit.replace("table", spark.range(1))
        with store.commit() as concurrent_commit:
            concurrent_commit.replace("table", spark.range(2))
    assert store.read("table").count() == 2


def test_append_by_date_preserves_columns_and_allows_empty_batches(spark, store):
    rows = [("a", make_date(1), 1), ("a", make_date(1), 1), ("b", make_date(2), None)]
    for batch in ([], rows[:1], rows[1:]):
        with store.commit() as commit:
            commit.append("table", make_df(spark, batch, SCHEMA), by="file_date")
    assert_same_rows(store.read("table"), rows)


def test_accumulate_rolls_up_rows_when_max_parts_is_exceeded(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    for _ in range(4):
        with store.commit() as commit:
            commit.accumulate(
                "sums", spark.range(3), lambda df: df.selectExpr("sum(id) id")
            )
    assert_same_rows(store.read("sums"), [(9,), (0,), (1,), (2,)])


@pytest.mark.parametrize("is_large", [False, True])
def test_amend_inserts_updates_and_deletes_rows(spark, store, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(store_module, "MAX_PARTS", 1)
        monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)

    def amend(keys, rows):
        scope = Matching(make_df(spark, [(key,) for key in keys], "key string"), "key")
        with store.commit() as commit:
            return commit.amend("table", scope, lambda _: make_df(spark, rows, SCHEMA))

    amend(
        [],
        [
            ("a", make_date(1), 1),
            ("b", make_date(1), 2),
            (None, make_date(1), 3),
            ("c", None, None),
        ],
    )
    changes_df = amend(["a", None, "c"], [("a", make_date(1), 5), ("c", None, None)])
    assert_same_rows(
        changes_df,
        [
            ("a", make_date(1), 1, -1),
            ("a", make_date(1), 5, 1),
            (None, make_date(1), 3, -1),
        ],
    )
    amend(["a", "d"], [("a", make_date(1), 1), ("d", make_date(2), 4)])
    expected = [
        ("a", make_date(1), 1),
        ("b", make_date(1), 2),
        ("c", None, None),
        ("d", make_date(2), 4),
    ]
    assert_same_rows(store.read("table"), expected)
    assert len(store.current().folders()) == (2 if is_large else 3)


def test_batch_reads_and_compacts_only_affected_buckets(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 50_000)
    monkeypatch.setattr(store_module, "MAX_PARTS", 1)
    initial_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS amount")
    single_key_df = spark.range(1)

    def upsert(df):
        with store.commit() as commit:
            commit.amend("table", Matching(df, "id"), lambda _: df, key="id")
        return set(store.current().folders())

    initial_folders = upsert(initial_df)
    assert len(initial_folders) >= 16
    assert (
        len(store.current().read("table", Matching(single_key_df, "id")).inputFiles())
        == 1
    )
    for amount in range(5):
        folders = upsert(single_key_df.selectExpr("id", f"{amount}L AS amount"))
    assert len(initial_folders - folders) == 1 and len(folders - initial_folders) <= 3
    assert len(initial_folders - upsert(initial_df.limit(0))) == 1
    assert_same_rows(
        store.read("table"), [(0, 4), *map(tuple, initial_df.where("id > 0").collect())]
    )
