"""End-to-end job tests on a small export folder with manually computed expected results."""

from dataclasses import replace

import pytest

from armwise import (
    CLASSIC,
    CORRECTED,
    MessageMetric,
    Metric,
    ParquetTables,
    Settings,
    SignificanceTest,
    Study,
    analyse,
    analyse_folder,
    cli,
    export_figures,
    load_folder,
    read_folder,
)
from armwise.queries import exports as folder_reports
from tests.support import (
    assert_same_rows,
    collect_by_key,
    records,
    run_plain_sql,
    write_tables,
)

# Synthetic test data, including one deliberately unparseable price.
FILES = {
    "users_all_2024-01-01.csv": """user_id,ts,ampl_user_data
u1,2024-01-01 08:00:00,"{'$exp_a': '0', 'exp_b': 1}"
u2,2024-01-01 08:00:00,"{'$exp_a': '1'}"
u2,2024-01-01 09:00:00,"{'$exp_a': '0'}"
u3,2024-01-01 08:00:00,"{'$exp_a': '1'}"
u3,2024-01-01 10:00:00,"{'plan': 'free'}"
u4,2024-01-01 08:00:00,"{'$exp_a': '2'}"
u5,2024-01-01 08:00:00,"{'$exp_a': '0'}"
u6,2024-01-01 08:00:00,"{'exp_b': 0}"
u7,2024-01-01 08:00:00,"{'$exp_a': 'off'}"
""",
    "users_all_2024-01-02.csv": """user_id,ts,ampl_user_data
u1,2024-01-02 08:00:00,"{'$exp_a': '0', 'exp_b': 1}"
u3,2024-01-02 08:00:00,"{'$exp_a': '1'}"
u5,2024-01-02 08:00:00,"{'$exp_a': '1'}"
u6,2024-01-02 08:00:00,"{'$exp_a': '1', 'exp_b': 0}"
""",
    "users_all_2024-01-03_export.csv": """user_id,country,ts,ampl_user_data
u4,FR,2024-01-03 08:00:00,"{'$exp_a': '1'}"
""",
    "users_all_latest.csv": "user_id,ts,ampl_user_data\nu1,,\"{'exp_a': 1}\"\n",
    "messages_all_2024-01-01.csv": "user_id,messages_count\nu1,3\nu2,1\nu3,4\nu7,9\n",
    "messages_all_2024-01-02.csv": """messages_count,user_id,channel
2,u1,direct
6,u3,group
5,u2,group
""",
    "payments_all_2024-01-01.csv": """insert_id,user_id,ts,price_usd
p1,u3,2024-01-01 12:00:00.000,10
p1,u3,2024-01-01 12:00:05.000,10
p2,u1,2024-01-01 12:00:00.200,5
p3,u2,2024-01-01 12:00:00.400,7
p4,u3,2024-01-01 12:00:00.700,2.5
""",
    "payments_all_2024-01-02.csv": """insert_id,user_id,ts,price_usd
p5,u1,2024-01-02 12:00:00.000,4
p6,u4,2024-01-02 13:00:00.000,8
p7,u1,2024-01-02 14:00:00.000,free""",
}
FAST_SETTINGS = replace(CORRECTED, resamples=200)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("exports")
    for name, text in FILES.items():
        (path / name).write_text(text)
    return str(path)


@pytest.fixture(scope="module")
def exports(spark, folder):
    return read_folder(spark, folder)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    lines = [
        (name, *line)
        for name in FILES
        for line in enumerate(FILES[name].splitlines(), 1)
    ]
    return write_tables(tmp_path_factory.mktemp("archive"), export_lines=lines)


@pytest.mark.parametrize("settings", [CLASSIC, CORRECTED])
def test_metrics_per_user(exports, settings):
    u1_revenue, u2_revenue, u3_messages = (
        (9, 7, 10) if settings.corrected else (4, 0, 14)
    )
    expected = [
        ("exp_a", "u1", 0, [u1_revenue, 5, 1]),
        ("exp_a", "u2", 0, [u2_revenue, 1, 0]),
        ("exp_a", "u3", 1, [12.5, u3_messages, 1]),
        ("exp_a", "u4", 1, [0, 0, 0]),
        ("exp_b", "u1", 1, [u1_revenue, 5, 1]),
        ("exp_b", "u6", 0, [0, 0, 1]),
    ]
    columns = ["experiment", "user_id", "arm", "map_values(metrics)"]
    assert_same_rows(Study(exports, settings).cohorts.selectExpr(*columns), expected)


def test_cli_publishes_and_prints_analysis(folder, store, capsys):
    cli.main(["analyse", folder, store.root, "--corrected", "--resamples", "200"])
    lines = capsys.readouterr().out.splitlines()
    verdicts = [line for line in lines if line.startswith("exp_")]
    assert verdicts == ["exp_a: KEEP_RUNNING", "exp_b: KEEP_RUNNING"]
    assert lines[1].startswith(
        "  arpu, t_test: KEEP_RUNNING (arms of 2 and 2 users fall short"
    )
    assert sum(line.startswith("Warning") for line in lines) == 6
    row_counts = {table: store.read(table).count() for table in store.current().tables}
    assert row_counts == {
        "test_results": 24,
        "replicates": 3 * 200,
        "verdicts": 2,
        "report": 3 + 12,
        "underpowered": 3,
        "arm_changes": 1,
        "rejected_files": 1,
        "quarantine": 1,
        "duplicate_payments": 1,
        "rapid_payments": 2,
    }


def test_cli_lists_and_publishes_reports(data_dir, store, capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "--help"])
    assert "dedup_payments\n      The earliest event" in capsys.readouterr().out
    cli.main(["report", "dedup_payments", data_dir, store.root])
    assert_same_rows(
        store.read("dedup_payments"), run_plain_sql("dedup_payments", data_dir)
    )


def test_reload_overwrites_activity_table(folder, store):
    load_folder(folder, store)
    assert store.read("activity").count() == 12
    cli.main(["load", folder, store.root, "--corrected"])
    assert store.read("activity").count() == 11
    assert collect_by_key(store.read("experiments"), "experiment").keys() == {
        "exp_a",
        "exp_b",
    }


def test_corrected_folder_report_uses_corrected_settings(spark, archive):
    # With CLASSIC settings, the estimated lift would be 4.25 for revenue and 4 for messages.
    results = folder_reports.run_all_tests_corrected(spark, archive).where(
        "experiment = 'exp_a'"
    )
    actual = collect_by_key(results, "metric", "test_name")
    assert actual["arpu", "t_test"]["estimate"] == 12.5 / 2 - (9 + 7) / 2
    assert actual["messages", "permutation"]["estimate"] == 10 / 2 - (5 + 1) / 2


def test_classic_t_test_publishes_all_replicates(folder, store):
    analyse_folder(
        folder, store, settings=replace(CLASSIC, resamples=50), tests=["t_test"]
    )
    results = collect_by_key(
        store.read("test_results").where("n_resamples IS NOT NULL"), "metric"
    )
    assert results["arpu"]["n_resamples"] == results["arpu"]["required_n"] > 50
    for metric, rows in store.read("replicates").toPandas().groupby("metric"):
        assert sorted(rows.replicate) == list(
            range(1, results[metric]["n_resamples"] + 1)
        )
        assert rows.mean_diff.mean() == pytest.approx(results[metric]["estimate"])


@pytest.mark.parametrize("settings", [CLASSIC, CORRECTED])
def test_stored_activity_handles_edge_case_experiment_names(
    spark, tmp_path, store, settings
):
    edge_case_csv = (
        "user_id,ts,ampl_user_data\nu9,,\"{'exp_a=1,exp_B': 0, 'exp_A': 1}\"\n"
    )
    (tmp_path / "exports").mkdir()
    for name, text in (FILES | {"users_all_2024-01-04.csv": edge_case_csv}).items():
        (tmp_path / "exports" / name).write_text(text)
    load_folder(str(tmp_path / "exports"), store, settings)
    experiments = store.read("experiments").where("experiment <> 'exp_b'")
    stored = Study.from_activity(store.read("activity"), experiments, settings=settings)
    direct = Study(read_folder(spark, str(tmp_path / "exports")), settings)
    assert_same_rows(
        stored.user_metrics, direct.user_metrics.where("experiment <> 'exp_b'")
    )


def test_stored_activity_results_match_folder_results(reports):
    assert_same_rows(*reports("run_from_stored_activity", "run_all_tests"))


def test_metrics_can_use_any_exported_column(spark, exports, archive):
    # Only the second day's file has a channel column, and u2 is not enrolled on that day.
    actual = folder_reports.exported_column_tests(spark, archive).where(
        "experiment = 'exp_a'"
    )
    expected = [
        ("group_messages", 0, 3, "INSUFFICIENT_DATA"),
        ("channels_used", 0.5, 0.5, "UNDERPOWERED"),
    ]
    assert_same_rows(
        actual.select("metric", "mean_a", "mean_b", "reason_code"), expected
    )

    metrics = [
        "arpu",
        MessageMetric("moods", "count(other_fields['mood'])", min_effect=1),
    ]
    user_df = Study(exports, CORRECTED, metrics).users.where("user_id = 'u3'")
    assert user_df.first().metrics == {"arpu": 12.5, "moods": 0}


def test_arm_summaries_do_not_rescan_snapshots(spark, data_dir):
    arms = Study(ParquetTables(spark, data_dir)).arms
    assert not [file for file in arms.inputFiles() if "user_snapshots" in file]


def test_figure_tables_use_same_resamples(exports, store):
    export_figures(Study(exports, FAST_SETTINGS, metrics=["messages"]), store)
    series_by_table = {
        table: {(row["test_name"], row["kind"]) for row in records(store.read(table))}
        for table in store.current().tables.keys() - {"markers"}
    }
    mean_series = ("bootstrap_test", "mean_diff")
    rank_series = ("mannwhitney", "a12")
    assert series_by_table == {
        "histograms": {mean_series, rank_series},
        "shared_bin_histograms": {
            ("permutation", "mean_diff"),
            ("permutation", "perm_null"),
        },
        "density_curves": {mean_series, rank_series, ("permutation", "mean_diff")},
        "cumulative_curves": {rank_series},
    }
    markers = collect_by_key(store.read("markers"), "test_name")
    assert [name for name, row in markers.items() if row["title_p"]] == ["permutation"]
    assert (
        markers["bootstrap_test"]["point"],
        markers["mannwhitney"]["null_value"],
    ) == (2, 0.5)
    upper_tail = records(store.read("cumulative_curves").where("cum_share > 0.94"))
    assert markers["mannwhitney"]["ci_hi"] == min(row["value"] for row in upper_tail)


def test_supports_custom_metrics_tests_and_preparations(exports):
    def report_positive_effect(samples):
        result_exprs = [
            "mean_b AS estimate",
            "0D AS p_value",
            "2D AS ci_lo",
            "3D AS ci_hi",
        ]
        return samples.summary.selectExpr("experiment", "metric", *result_exprs)

    study = Study(
        exports,
        FAST_SETTINGS,
        metrics=[
            "arpu",
            Metric("the user's payments", "sum(n_payments)", min_effect=1),
        ],
        tests=[SignificanceTest("optimist", report_positive_effect, null_value=1)],
        preparations=[lambda cohorts: cohorts.where("metrics.arpu > 0")],
        experiments=["exp_a", "exp_planned"],
    )
    results = study.results.select(
        "experiment", "metric", "n_a", "n_b", "estimate", "direction"
    )
    expected = [
        ("exp_a", "arpu", 2, 1, 12.5, "+"),
        ("exp_a", "the user's payments", 2, 1, 2.0, "+"),
        ("exp_planned", "arpu", 0, 0, None, None),
        ("exp_planned", "the user's payments", 0, 0, None, None),
    ]
    assert_same_rows(results, expected)


def test_significance_test_error_publishes_no_tables(exports, store):
    def raise_on_evaluation(samples):
        error_expr = "double(raise_error('the test broke'))"
        exprs = (
            f"{error_expr} AS {name}"
            for name in ("estimate", "p_value", "ci_lo", "ci_hi")
        )
        return samples.summary.selectExpr("experiment", "metric", *exprs)

    with pytest.raises(Exception, match="the test broke"):
        analyse(
            Study(
                exports,
                FAST_SETTINGS,
                tests=["t_test", SignificanceTest("broken", raise_on_evaluation)],
            ),
            store,
        )
    assert store.current().tables == {}


@pytest.mark.parametrize(
    "options",
    [
        {"metrics": ["profit"]},
        {"tests": ["z"]},
        {"tests": []},
        {"metrics": ["arpu"] * 2},
    ],
)
def test_rejects_invalid_metric_or_test_selection(exports, options):
    with pytest.raises(ValueError, match="metric|test"):
        Study(exports, **options)


@pytest.mark.parametrize(
    "options", [{"alpha": 0}, {"resamples": 10**6}, {"payment_gap_ms": 0}]
)
def test_rejects_invalid_settings(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        Settings(**options)
