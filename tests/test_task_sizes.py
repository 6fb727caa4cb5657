"""Test that partition sizes stay bounded as tables grow, without changing the results."""

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter

from armwise import CORRECTED
from armwise.operators import (
    activity,
    cohorts,
    ordering,
    outlook,
    sizing,
    snapshots,
    values,
)
from armwise.plans import incremental
from armwise.queries.catalogue import REPORTS
from armwise.queries.live import daily_metrics_upsert
from armwise.scratch import materialize
from armwise.sources.store import Commit
from armwise.sources.tables import ParquetTables
from armwise.streaming import jobs
from armwise.streaming.replay import replay_tables
from tests.support import (
    assert_same_rows,
    make_message,
    make_payment,
    run_plain_sql,
    make_snapshot,
    write_tables,
)

TASK_ROWS = 100
FILE_ROWS = 40
SLICE_ROWS = 20


@pytest.fixture
def tables(spark, tmp_path):
    """Create three days of data for 150 users, including arm changes and one hot user ID."""
    users = [line % 150 for line in range(300)] + [7] * 100 + [None]

    def format_assignment(user, day):
        return f"{{'exp_a': {user % 2}, 'exp_b': {int(user % 5 == day)}}}"

    rows = [(line, user, day) for day in range(3) for line, user in enumerate(users)]
    data_dir = write_tables(
        tmp_path,
        user_snapshots=[
            make_snapshot(
                user, day, format_assignment(user or 0, day), line, at=line % 11 or None
            )
            for line, user, day in rows
        ],
        message_counts=[make_message(user, day, line) for line, user, day in rows[::3]],
        payments=[
            make_payment(f"p{line % 200}", user, day, 50 * line, "2.5", line)
            for line, user, day in rows[::7]
        ],
    )
    return ParquetTables(spark, data_dir)


@pytest.fixture
def many_files(spark, tables, tmp_path, monkeypatch):
    """Rewrite the tables as many small files that Spark would normally pack into few partitions."""
    monkeypatch.setattr("armwise.sources.tables._SMALL", 0)
    split_tables = ParquetTables(spark, str(tmp_path / "parted"))
    write_options = {
        "format": "parquet",
        "max_rows_per_file": FILE_ROWS,
        "max_rows_per_group": FILE_ROWS,
    }
    for name in ("user_snapshots", "message_counts", "payments"):
        ds.write_dataset(
            ds.dataset(tables.path(name)), split_tables.path(name), **write_options
        )
    return split_tables


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the size thresholds so that the test tables are treated as large."""
    monkeypatch.setattr("armwise.operators.sizing.TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr("armwise.operators.sizing._STORED_ROW_BYTES", 8)
    monkeypatch.setattr("armwise.operators.snapshots._STRETCH_LINES", 32)
    monkeypatch.setattr("armwise.scratch.BROADCAST_ROWS", 20)


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of the latest changes applied to each table."""
    plan_by_table, original_apply = {}, Commit.apply

    def capture_plan(commit, table, changes, *args, **kwargs):
        plan_by_table[table] = changes._jdf.queryExecution().executedPlan().toString()
        return original_apply(commit, table, changes, *args, **kwargs)

    monkeypatch.setattr(Commit, "apply", capture_plan)
    return plan_by_table


@pytest.fixture
def results_of(monkeypatch):
    """Provide a function that spies on an operator and returns a list that collects its results."""

    def spy_on(module, name):
        results, operator = [], getattr(module, name)

        def capture_result(*args, **kwargs):
            results.append(operator(*args, **kwargs))
            return results[-1]

        monkeypatch.setattr(module, name, capture_result)
        return results

    return spy_on


def max_partition_rows(df):
    partition_ids = df.selectExpr("spark_partition_id() AS task").toPandas().task
    return partition_ids.value_counts().max()


def test_large_table_scans_use_small_partitions_in_same_session(
    spark, many_files, monkeypatch
):
    monkeypatch.setattr("armwise.operators.sizing.TASK_ROWS", FILE_ROWS)
    original_conf = spark.conf.getAll
    scans = {
        "user_snapshots": many_files.snapshots,
        "message_counts": many_files.messages,
        "payments": many_files.payments,
    }
    assert spark.conf.getAll == original_conf
    for name, df in scans.items():
        assert df.sparkSession is spark
        assert max_partition_rows(df) <= 2 * FILE_ROWS
        assert_same_rows(df, many_files.read(name).toArrow())
        plan = (
            df.where("user_id = 7")
            .select("user_id")
            ._jdf.queryExecution()
            .executedPlan()
        )
        assert (
            "EqualTo(user_id,7)], ReadSchema: struct<user_id:bigint>" in plan.toString()
        )


def test_scan_sizing_respects_session_config(many_files, small_tasks, configure):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    assert max_partition_rows(many_files.snapshots) == FILE_ROWS


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_running_totals_keep_partition_sizes_bounded(
    spark, monkeypatch, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df = spark.range(600).selectExpr(
        "if(id % 3 = 0, id % 4, 9) AS key", "-id AS place", "id"
    )
    args = df, 600, ["key"], ["place"], {"before": "id"}, {"size": "count(*)"}
    expected = ordering.add_running_totals(*args).toArrow()
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", SLICE_ROWS)
    totals_df = ordering.add_running_totals(*args)
    assert_same_rows(totals_df, expected)
    assert max_partition_rows(totals_df) <= 2 * SLICE_ROWS


def test_hot_key_is_aggregated_across_multiple_partitions(spark, small_tasks):
    def sum_by_key(df, keys):
        assert max_partition_rows(df) <= 2 * TASK_ROWS
        return df.groupBy(keys).sum("n").withColumnRenamed("sum(n)", "n")

    skewed_df = spark.range(800, numPartitions=40).selectExpr(
        "if(id < 3, id, NULL) AS key", "1L AS n"
    )
    sums_df = sizing.reduce_groups(skewed_df, 800, ["key"], sum_by_key)
    assert_same_rows(sums_df, [(0, 1), (1, 1), (2, 1), (None, 797)])


def test_stored_daily_rows_are_aggregated_in_small_partitions(
    spark, tables, small_tasks, results_of
):
    cohort_results, outlook_results = (
        results_of(module, "summarize_users") for module in (cohorts, outlook)
    )
    REPORTS["days_to_power"](spark, tables.folder)
    days_per_user = 3
    for (users_df,) in (cohort_results, outlook_results):
        assert days_per_user * max_partition_rows(users_df) <= TASK_ROWS


def test_alert_replay_avoids_partitioned_writes_and_shuffles_by_user(
    tables, store, monkeypatch, capsys
):
    def run_and_explain(streams, store):
        query = jobs.alert_on_arm_changes(streams, store)
        query.awaitTermination()
        query.explain()
        return query

    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    replay_tables(tables, ["user_snapshots"], run_and_explain, store)
    assert capsys.readouterr().out.count("Exchange hashpartitioning(user_id") == 3
    assert_same_rows(
        store.read("alerts"), run_plain_sql("stream_hopper_alerts", tables.folder)
    )


def test_large_snapshot_batch_merges_with_stored_rows_in_one_shuffle(
    tables, store, small_tasks, plans
):
    prepared_df = incremental.prepare_snapshots(tables.snapshots, CORRECTED)
    for batch_filter in (
        "line_no % 4 = 0",
        "line_no % 4 = 1",
        "line_no % 4 > 1",
        "true",
    ):
        with store.commit() as commit:
            changes_df = incremental.update_snapshots(
                commit, materialize(prepared_df.where(batch_filter))
            )
    assert changes_df.isEmpty()
    assert plans["latest_snapshots"].count("Exchange") == 2
    expected = run_plain_sql("stream_latest_snapshot", tables.folder).drop_columns(
        "arms"
    )
    assert_same_rows(
        store.read("latest_snapshots").select(expected.column_names), expected
    )


def test_large_batch_updates_activity_without_joins(tables, store, small_tasks, plans):
    table_names = ["user_snapshots", "message_counts", "payments"]
    replay_tables(tables, table_names, jobs.track_activity, store, deliveries=2)
    assert "Join" not in plans["activity"]
    assert_same_rows(
        store.read("activity"), run_plain_sql("stream_daily_activity", tables.folder)
    )


def test_large_upsert_aggregates_metric_changes_once_without_joins(
    spark, tables, small_tasks, plans
):
    stored_df = daily_metrics_upsert(spark, tables.folder)
    assert "Join" not in plans["user_metrics"]
    change_aggregates = [
        node for node in plans["user_metrics"].splitlines() if "[sum(change" in node
    ]
    assert sum("metric#" in node for node in change_aggregates) == 1
    assert_same_rows(stored_df, run_plain_sql("daily_metrics_upsert", tables.folder))
