"""Test URL filtering against a replay of the rule history for each capture. All URLs are synthetic."""

import posixpath
from itertools import product
from random import Random

from armwise.llm.url_filters import (
    ACTIONS,
    drop_blocked,
    evaluate_captures,
    build_validity_intervals,
)
from armwise.llm.urls import path_segments
from tests.llm.documents import with_conflicting_columns
from tests.support import assert_same_rows, make_df, make_timestamp, records


def timestamp_for_day(day):
    return None if day is None else make_timestamp(day, 0)


def make_captures_df(spark, rows):
    capture_rows = [
        (page_id, url, timestamp_for_day(day)) for page_id, url, day in rows
    ]
    return with_conflicting_columns(
        make_df(spark, capture_rows, "page_id bigint, url string, fetched_at timestamp")
    )


def entries(spark, rows):
    schema = "list_name string, rule string, action string, effective_at timestamp"
    return with_conflicting_columns(
        make_df(spark, [(*row[:3], timestamp_for_day(row[3])) for row in rows], schema)
    )


def reference_rule_match(history, host, path, day):
    latest_actions = {}
    for list_name, rule, action, effective_day in sorted(
        history, key=lambda e: (e[3], ACTIONS.index(e[2]))
    ):
        if effective_day <= day:
            latest_actions[list_name, rule] = action
    matching_rules = []
    for (_, rule), action in latest_actions.items():
        domain, slash, prefix = rule.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{prefix}/"
        )
        if is_match and action != "remove":
            matching_rules.append(
                (domain.count("."), rule.count("/"), action == "block", rule)
            )
    return max(matching_rules)[2:] if matching_rules else (False, None)


def test_filter_results_match_rule_history_replay(spark, any_size):
    rng = Random(6)
    hosts = ["a.test", "a.test", "b.a.test", "c.b.a.test", "ba.test", "d.test"]
    paths = ["", "/x", "/x/y", "/xy"]
    history = [
        (rng.choice(["one", None]), rng.choice(hosts) + rng.choice(paths), action, day)
        for day, action in zip(rng.choices(range(12), k=90), ACTIONS * 30)
    ]
    captures = [(rng.choice(hosts), rng.choice(paths), n % 15 - 1) for n in range(400)]
    rows = [
        (n, f"https://{host}{path}", day)
        for n, (host, path, day) in enumerate(captures)
    ]
    result_df = evaluate_captures(
        make_captures_df(spark, rows), entries(spark, history)
    )
    expected = [
        (n, *reference_rule_match(history, *capture))
        for n, capture in enumerate(captures)
    ]
    assert_same_rows(result_df.select("page_id", "blocked", "rule"), expected)


def test_merges_duplicate_entries_and_ignores_invalid_entries(spark):
    history = [("l", "A.test.", "block", 1), ("l", "http://a.test/", "BLOCK", 2)]
    history += [
        ("l", "a.test", action, 3) for action in ("remove", "remove", "unknown", None)
    ]
    history += [("l", "a.test", action, 5) for action in ("remove", "allow")]
    history += [
        ("l", None, "block", 1),
        ("l", "", "block", 1),
        ("l", "b.test", "block", None),
    ]
    intervals_df = build_validity_intervals(entries(spark, history))
    expected = [
        ("a.test", "block", timestamp_for_day(1), timestamp_for_day(3)),
        ("a.test", "allow", timestamp_for_day(5), None),
    ]
    assert_same_rows(
        intervals_df.select("rule", "action", "valid_from", "valid_to"), expected
    )


def test_handles_edge_case_captures(spark):
    rules = ["bad.test", "[::1]", "x.test/A"]
    history_df = entries(spark, [("l", rule, "block", 1) for rule in rules])
    blocked = [
        "HTTP://me:pw@WWW.Bad.Test.:8080/?q#f",
        " bad.test",
        "//bad.test",
        "http://[::1]:80",
    ]
    blocked += [
        "https://x.test//A/b",
        "https://" + "a." * 50_000 + "bad.test" + "/b" * 50_000,
    ]
    allowed = [
        None,
        "",
        "not a url",
        "https://bad.test@ok.test",
        "https://ok.test/?u=bad.test",
    ]
    allowed += ["https://bad.test.ok.test", "https://x.test/a"]
    retained_rows = [(n, url, 1) for n, url in enumerate(allowed)] + [
        (None, "bad.test", None)
    ] * 2
    captures_df = make_captures_df(
        spark, retained_rows + [(None, url, 1) for url in blocked * 2]
    )
    assert_same_rows(
        drop_blocked(captures_df, history_df), make_captures_df(spark, retained_rows)
    )
    counts_df = evaluate_captures(captures_df, history_df).groupBy("blocked").count()
    assert_same_rows(counts_df, [(False, len(retained_rows)), (True, 2 * len(blocked))])


def test_urls_are_normalized_before_matching(spark):
    rules = ["bad.test", "x.test/a/b", "x.test/caf%C3%A9", "x.test/c++", "x.test/50%"]
    history_df = entries(spark, [("l", rule, "block", 1) for rule in rules])
    blocked = [
        "//%62ad%2Etest",
        "//www.bad。test",
        r"https:\\bad.test\@ok.test",
        "x.test/café",
    ]
    blocked += [
        "x.test/%61/./b/%zz",
        "x.test/../ok/%2e%2E/a/b",
        "x.test/c%2B+",
        "x.test/50%25",
    ]
    blocked += ["x.test" + "/down" * 20_000 + "/.." * 20_000 + "/a/b"]
    allowed = [
        "x.test/a%2Fb",
        "x.test/a/b/..",
        "x.test/%2561/b",
        "x.test/c%20%20",
        "x.test/%ff%",
    ]
    allowed += [r"https://ok.test\@bad.test"]
    captures_df = make_captures_df(
        spark, [(n, url, 1) for n, url in enumerate(allowed + blocked)]
    )
    expected = [(url, url in blocked) for url in allowed + blocked]
    assert_same_rows(
        evaluate_captures(captures_df, history_df).select("url", "blocked"), expected
    )


def test_dot_segment_resolution_matches_posix_normpath(spark):
    paths = [
        "/" + "/".join(segments)
        for segments in product(["a", "b", ".", ".."], repeat=5)
    ]
    urls_df = make_df(spark, [(f"x.test{path}",) for path in paths], "url string")
    result_df = urls_df.selectExpr(
        "url", f"'/' || array_join({path_segments('url')}, '/') AS path"
    )
    assert_same_rows(
        result_df, [(f"x.test{path}", posixpath.normpath(path)) for path in paths]
    )


def test_empty_tables(spark):
    captures_df = make_captures_df(spark, [(1, "a.test", 1)])
    empty_history_df = entries(spark, [])
    assert_same_rows(drop_blocked(captures_df, empty_history_df), captures_df)
    assert (
        records(evaluate_captures(make_captures_df(spark, []), empty_history_df)) == []
    )
