"""Test broadcast size limits and scans with pinned partitioning."""

import pytest

from armwise import scratch


@pytest.mark.parametrize(
    ("n_rows", "content", "expected"),
    [
        (0, "'x'", True),
        (100, "struct(repeat('x', 9) AS `a.b`)", True),
        (101, "1", False),
        (2, "struct(repeat('x', 600) AS text)", False),
        (2, "array(repeat('x', 600))", False),
    ],
)
def test_is_small_checks_row_count_and_text_size(
    spark, monkeypatch, n_rows, content, expected
):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(scratch, "BROADCAST_TEXT_BYTES", 1_000)
    assert (
        scratch.is_small(spark.range(n_rows).selectExpr("id", f"{content} AS c"))
        == expected
    )


def test_pinned_scan_preserves_row_ids_when_split_size_changes(
    spark, tmp_path, configure
):
    (tmp_path / "lines.txt").write_text("".join(f"{number}\n" for number in range(300)))
    configure("spark.sql.files.maxPartitionBytes", 200)
    pinned_df = scratch.pin_partitions(spark.read.text(str(tmp_path)))
    expected = pinned_df.selectExpr("value", "monotonically_increasing_id()").collect()
    configure("spark.sql.files.maxPartitionBytes", 10**6)
    assert (
        pinned_df.selectExpr("value", "monotonically_increasing_id()").collect()
        == expected
    )
