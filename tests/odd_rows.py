"""Edge-case input rows. All values, including the malformed strings, are synthetic test data."""

from tests.support import make_date, make_message, make_payment, make_snapshot

A = "{'$exp_odd': '0', 'exp_side': 1}"
B = "{'$exp_odd': '1', 'exp_side': 0}"


def _make_snapshots() -> list[tuple]:
    cases = [
        # Stable assignments. One user is in two files on the same day; another returns a day too late.
        (1, 1, A, {}),
        (1, 1, A, {"suffix": "_odd2", "country": " de "}),
        (1, 2, A, {}),
        (2, 1, A, {"country": "", "platform": None}),
        (2, 3, A, {}),
        (3, 1, B, {"country": "ÖS"}),
        (3, 2, B, {}),
        (4, 2, B, {"platform": "Android "}),
        # Null timestamps take precedence, then the higher line number. A later unenrolled snapshot does not.
        (5, 1, B, {"at": None}),
        (5, 1, A, {"at": 9}),
        (6, 1, B, {}),
        (6, 1, A, {}),
        (6, 1, "{'plan': 'free'}", {"at": 5}),
        # An arm switch across same-day files, a reverted switch, an enrollment gap and a late enrollment.
        (7, 1, A, {}),
        (7, 1, B, {"suffix": "_odd2"}),
        (8, 1, A, {}),
        (8, 3, B, {}),
        (8, 4, A, {}),
        (9, 2, B, {}),
        (9, 3, "{'exp_side': 0}", {}),
        (9, 4, B, {}),
        (10, 1, "{'exp_side': 1}", {}),
        (10, 2, A, {}),
        # Experiments that appear only in a superseded or anonymous snapshot, or that have no value.
        (11, 1, "{'exp_superseded': 1}", {}),
        (
            11,
            1,
            "{'exp_a,b=c d%': 1, 'exp_void': null, 'EXP_ODD': 1, 'ts': 1, 'a.`b': 0}",
            {},
        ),
        (
            None,
            1,
            "{'exp_anonymous': 1, 'x${env:HOME}': 1, '$': 0, 'part': 1, 'a;{}\\t': 1}",
            {},
        ),
        (12, 1, "{'exp_odd': 1, '$exp_odd': 'off'}", {}),
        (12, 1, "{'exp_odd': 1} tail", {}),
        (12, 1, "{'exp_odd': 1,}", {}),
        (12, 1, "{}", {}),
        (12, 1, None, {}),
        # The latest snapshot date comes from a user who is not in any cohort.
        (13, 40, "{'exp_odd': 0}", {}),
        (13, 40, "{'exp_odd': 1}", {"suffix": "_odd2"}),
    ]
    return [
        make_snapshot(user_id, day, text, line, **({"suffix": "_odd"} | overrides))
        for line, (user_id, day, text, overrides) in enumerate(cases)
    ]


def _make_payments() -> list[tuple]:
    cases = [
        ("retried", 1, 1, 5_000, "10"),
        ("retried", 3, 2, -86_400_000, "11"),
        ("retried", 3, 1, None, "12"),
        ("chain-1", 1, 1, 200, "5"),
        ("chain-2", 2, 1, 400, "7"),
        ("chain-3", 1, 1, 700, "2.5"),
        ("chain-4", 1, 1, 999.999, "2.5"),
        ("tie-b", 3, 2, 0, "1.000001"),
        ("tie-a", 4, 2, 0, "0.1"),
        ("timeless-1", 4, 2, None, "0.2"),
        ("timeless-2", 4, 2, None, None),
        ("refund", 2, 3, 0, "-9.99"),
        ("nobody-1", None, 3, 9_000, "1"),
        ("nobody-2", None, 3, 9_100, "1"),
        (None, 5, 1, -50_000_000, "0.3"),
        (None, 6, 1, 60_000, "4"),
        ("unmatched", 4, 45, 0, "8"),
    ]
    return [make_payment(*case, line, suffix="_odd") for line, case in enumerate(cases)]


EDGE_CASE_ROWS = {
    "user_snapshots": _make_snapshots(),
    "message_counts": [
        *[make_message(1, 1, 3)] * 2,
        make_message(1, 1, None),
        make_message(2, 2, 5),
        make_message(3, 1, 4),
        make_message(4, 2, None),
        make_message(10, 1, 6),
        make_message(10, 2, 2),
        make_message(None, 1, 9),
        make_message(1, 50, None),
    ],
    "payments": _make_payments(),
    "experiment_plans": [
        ("exp_odd", make_date(2), make_date(4), 0.25),
        ("exp_side", make_date(3), make_date(1), float("nan")),
        ("exp_void", None, None, 0.5),
    ],
    "export_lines": [
        ("users_all_2024-02-13_a+b %41 [é].csv", 2, "ts,user_id,ampl_user_data"),
        ("users_all_2024-02-13_a+b %41 [é].csv", 5, ",007,\"{'exp_odd': 1}"),
        ("users_all_2024-02-14_blank.csv", 1, "  "),
        ("_notes/readme.csv", 1, "user_id"),
    ],
}
