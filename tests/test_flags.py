"""Test flag parsing against Python's JSON parser on synthetic inputs, many of them malformed."""

import json
import random
import re

import pytest

from armwise.functions.flags import (
    format_assignment,
    encoded_experiment_names,
    is_enrolled,
    parse_assignment,
    parse_flags,
)
from armwise.operators import snapshots
from armwise.queries import cleaning
from tests.support import (
    assert_same_rows,
    make_df,
    records,
    make_snapshot,
    write_tables,
)

KEYS = [
    "exp_a",
    "$exp_a",
    "exp_b",
    "$$exp_b$",
    "exp",
    "Exp_a",
    " exp_a",
    "exp_caf\\u00e9",
]
KEYS += [
    "exp_café",
    "\\u0065xp_a",
    "exp=0,",
    'exp\\" q',
    "exp\\\\",
    "theme",
    "$",
    "",
    "end",
    "a:",
]
PLAIN_VALUES = [
    "0",
    "1",
    "12",
    "'0'",
    "'1'",
    "'2'",
    "true",
    "false",
    "null",
    "''",
    "'off'",
    "'f'",
]
VALUES = [
    *PLAIN_VALUES,
    "0.5",
    "-0.9",
    "1.0",
    "-1",
    "-0",
    "1e2",
    "1E-2",
    "1e400",
    "9" * 30,
]
VALUES += [
    "' 2 '",
    "'+1'",
    "'-0'",
    "'007'",
    "'00'",
    "'1.0'",
    "'true'",
    "'\\u0074rue'",
    "'1_0'",
]
VALUES += ["'\\u0031'", "'\\t0\\n'", "'٣'", "'- 1'", "'Infinity'"]
VALUES += ["[1]", "{'exp_in': 1, 'exp_in': 0}"]
VALUES += [f"'{'9' * 30}'", "'}'", "', \\'exp_x\\': 1'", "'" + "long " * 9_000 + "'"]
MALFORMED_TEXTS = [
    None,
    "",
    " ",
    "None",
    "null",
    "1",
    "[]",
    "[{'exp_a': 1}]",
    "{",
    "}",
    "=,",
    "{'exp_a': 1",
]
MALFORMED_TEXTS += [
    "{'exp_a': 1} x",
    "{'exp_a': 1}{}",
    "{'exp_a': 1},{'end':''}]",
    "{'exp_a': 1}}",
]
MALFORMED_TEXTS += [
    "{'exp_a': 1,}",
    "{, 'exp_a': 1}",
    "{'exp_a': 01}",
    "{'exp_a': NaN}",
    "{'exp_a': True}",
]
MALFORMED_TEXTS += [
    "{'exp_a': 1, 'nick': \"it's\"}",
    "{'exp_a': 1, 'tab': '\t'}",
    "{'exp_a': 1'exp_b': 1}",
]


def expected_flags(text):
    def reject_constant(constant):
        raise ValueError(constant)

    def coerce_to_bool(value):
        if isinstance(value, str) and re.fullmatch(
            r"\s*[+-]?[0-9]+\s*", value, re.ASCII
        ):
            value = int(value)
        return abs(value) >= 1 if isinstance(value, int | float) else None

    try:
        pairs = json.loads(
            text.replace("'", '"'),
            parse_constant=reject_constant,
            object_pairs_hook=tuple,
        )
    except (AttributeError, ValueError):
        return None
    if isinstance(pairs, tuple):
        return {key.strip("$"): coerce_to_bool(value) for key, value in pairs}
    return None


def random_text(rng):
    keys, values = rng.choice([(KEYS, VALUES), (KEYS[:3] + ["theme"], PLAIN_VALUES)])
    colon, comma = rng.choice([(": ", ", "), (":", ","), (" :\n", " , ")])
    pairs = (
        f"'{rng.choice(keys)}'{colon}{rng.choice(values)}"
        for _ in range(rng.randrange(5))
    )
    text = "{" + comma.join(pairs) + "}"
    if rng.random() < 0.3:
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", *"{}[]',: \\0$"])
            + text[pos + rng.randrange(2) :]
        )
    return text.replace("'", '"', rng.choice([0, 0, 3, -1]))


@pytest.mark.parametrize("prefix", ["exp", "exp_caf", "a:", ""])
def test_flag_and_assignment_parsers_match_strict_json_parser(spark, prefix):
    rng = random.Random(prefix)
    large_payload = (
        "{" + "".join(f"'key {n}': {n}, " for n in range(20_000)) + "'exp_a': 1}"
    )
    texts = [
        *MALFORMED_TEXTS,
        "{}",
        " {} ",
        large_payload,
        *(random_text(rng) for _ in range(4_000)),
    ]
    parsed = make_df(spark, [(text,) for text in texts], "text string").selectExpr(
        "text",
        f"{parse_flags('text')} AS flags",
        f"{parse_assignment('text', prefix)} AS short",
    )
    decoded = parsed.selectExpr(
        "*",
        f"transform({encoded_experiment_names('short')}, name -> url_decode(name)) AS experiments",
        f"{format_assignment('short')} AS arms",
        f"{is_enrolled('short')} AS enrolled",
    )
    for row in records(decoded):
        flags = expected_flags(row["text"])
        if flags is None:
            assert row["flags"] is None and row["short"] is None, row
            continue
        names = sorted(name for name in flags if name.startswith(prefix))
        arms = [f"{name}={flags[name]:d}" for name in names if flags[name] is not None]
        assert {flag["name"]: flag["value"] for flag in row["flags"]} == flags, row
        assert len(row["flags"]) == len(flags)
        assert (sorted(row["experiments"]), row["arms"]) == (names, ",".join(arms)), row
        assert row["enrolled"] == bool(arms)


def test_malformed_snapshots_are_marked_or_raise_in_strict_mode(spark):
    df = make_df(
        spark,
        [make_snapshot(1, 1, "{}", 1), make_snapshot(1, 1, "{'cut", 7)],
        "user_snapshots",
    )
    assert [row["readable"] for row in records(snapshots.with_flags(df))] == [
        True,
        False,
    ]
    assert snapshots.extract_flags(df.where("line_no = 1"), strict=True).count() == 0
    with pytest.raises(
        Exception, match="unreadable .* users_all_2024-02-12.csv, line 7"
    ):
        snapshots.extract_flags(df, strict=True).collect()


def test_flatten_flags_avoids_column_name_collisions(spark):
    text = "{'Beta': 1, 'beta': 0, 'user_id': 1, 'a.b': 1, '$': null}"
    df = make_df(spark, [make_snapshot(5, 1, text, 1)], "user_snapshots")
    wide_df, columns = snapshots.flatten_flags(df)
    (row,) = records(wide_df)
    assert {flag: row[name] for flag, name in columns.items()} == expected_flags(text)
    assert (columns["Beta"], columns["a.b"]) == ("Beta", "a.b")
    assert row["user_id"] == 5 and "ampl_user_data" not in row


def test_flatten_flags_handles_high_cardinality_flag_names(spark, tmp_path):
    flags = {f"flag_{i}": i % 2 for i in range(10_001)}
    rows = [make_snapshot(5, 1, json.dumps(flags), 1), make_snapshot(6, 1, None, 2)]
    profile = cleaning.flatten_flags(spark, write_tables(tmp_path, user_snapshots=rows))
    assert_same_rows(
        profile, [(name, value, 1 - value, 1) for name, value in flags.items()]
    )
