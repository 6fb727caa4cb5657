"""Test payment cleaning and the activity join on dense, skewed data against row-wise references."""

import random
from datetime import timedelta
from itertools import product

import pytest

from armwise import CLASSIC, CORRECTED
from armwise.operators import activity, ordering
from armwise.operators.payments import (
    PAYMENT_COLUMNS,
    debounce_payments,
    dedup_payments,
)
from armwise.operators.snapshots import with_assignment
from tests.support import (
    assert_same_rows,
    make_df,
    make_message,
    make_payment,
    records,
    make_snapshot,
)

PRE_EPOCH_OFFSET_MS = -(19_765 * 86_400 + 43_200) * 1_000 - 3_000


@pytest.mark.parametrize("settings", [CLASSIC, CORRECTED])
@pytest.mark.parametrize("start", [0, PRE_EPOCH_OFFSET_MS])
def test_time_bucketed_debounce_matches_sequential_reference(spark, settings, start):
    rng = random.Random(1)
    times = [
        None,
        *(start + 100 * step + jitter for step in range(150) for jitter in (0, -0.001)),
    ]
    rows = [
        make_payment(
            f"id-{line}" if line else None,
            rng.choice([1, 1, 2, None]),
            1,
            ms,
            "1",
            line,
        )
        for line, ms in enumerate([*rng.choices(times, k=90), None, None])
    ]
    payments = make_df(spark, rows, "payments").select(PAYMENT_COLUMNS)

    expected = [row for row in records(payments) if row["ts"] is None]
    timestamped_rows = [row for row in records(payments) if row["ts"] is not None]
    previous_ts = {}
    for row in sorted(
        timestamped_rows, key=lambda row: (row["ts"], row["insert_id"] or "~")
    ):
        partition_key = row["user_id"] if settings.corrected else "anybody"
        gap = row["ts"] - previous_ts.get(partition_key, row["ts"] - timedelta(days=1))
        if partition_key is None or gap >= timedelta(milliseconds=300):
            expected.append(row)
        previous_ts[partition_key] = row["ts"]
    assert 10 < len(expected) < 80
    assert_same_rows(
        debounce_payments(payments, settings), [tuple(row.values()) for row in expected]
    )


def test_deduplication_breaks_ties_by_arrival_order(spark):
    rows = [
        make_payment("a", 1, 2, -86_400_000, "1", 1),
        make_payment("a", 2, 1, 0, "2", 1, suffix="_extra"),
        make_payment("a", 3, 1, 0, "3", 9),
        make_payment("a", 4, 1, 0, "4", 8),
        make_payment("a", 5, 1, None, "5", 1),
        make_payment("A", 6, 1, None, "6", 2),
    ]
    deduplicated = dedup_payments(make_df(spark, rows, "payments"))
    assert_same_rows(deduplicated.select("insert_id", "user_id"), [("a", 4), ("A", 6)])
    assert_same_rows(dedup_payments(deduplicated), deduplicated)


@pytest.mark.parametrize("shard_rows", [1, 20, 1_000])
def test_sharding_skewed_keys_preserves_join_output(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(activity, "SHARD_ROWS", shard_rows)
    counts = {
        1: [7] * 31 + [None, 1, 2],
        2: list(range(25)),
        3: [],
        4: [],
        None: [1] * 30,
    }
    payment_counts = {1: 27, 2: 0, 3: 23, 4: 0, None: 25}
    files = list(product([1, 2, 3, 4], ["", "_extra"]))
    snapshots = [
        make_snapshot(user, 1, "{'exp_a': 1}", user, suffix=suffix)
        for user, suffix in files
    ]
    messages = [
        make_message(user, 1, count) for user in counts for count in counts[user]
    ]
    ids = [
        (user, f"{user}-{n}")
        for user in payment_counts
        for n in range(payment_counts[user])
    ]
    payments = [
        make_payment(insert_id, user, 1, 0, "2", line)
        for line, (user, insert_id) in enumerate(ids)
    ]

    joined = activity.join_activity(
        with_assignment(make_df(spark, snapshots, "user_snapshots"), CLASSIC),
        make_df(spark, messages, "message_counts"),
        make_df(spark, payments, "payments"),
    )
    expected = [
        (user, count or 0, insert_id, 2 if insert_id else 0)
        for user, _ in files
        for count in counts[user] or [0]
        for insert_id in [insert_id for payer, insert_id in ids if payer == user]
        or [None]
    ]
    assert_same_rows(
        joined.select("user_id", "messages_count", "insert_id", "price_usd"), expected
    )


def test_running_totals_are_independent_of_partitioning(spark, monkeypatch):
    df = spark.range(500).selectExpr(
        "if(id % 3 = 0, id % 4, 9) AS key", "-id AS place", "id"
    )
    args = df, 500, ["key"], ["place"], {"before": "id"}, {"size": "count(*)"}
    expected = ordering.add_running_totals(*args)
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 40)
    assert_same_rows(ordering.add_running_totals(*args), expected)
