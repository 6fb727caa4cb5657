"""Test quality metrics against a Python reference, and check per-language and per-source thresholds."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from armwise.llm import quantiles, queries
from armwise.llm.quality import drop_low_quality, evaluate_quality
from tests.llm.documents import EDGE_CASE_TEXTS, documents, random_text, split_words
from tests.support import assert_same_rows, make_df, collect_by_key, records

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def with_symbols(text):
    return text.replace(" ", "# ")


def test_counts_match_python_reference(spark):
    rng = Random(2)
    tokens = ["a ", "a ", "a ", "a\n", "b ", "\n", "<😀>\r\n"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(tokens, k=size)) for size in range(0, 300, 3)
    ]
    texts += [
        "x " * 8,
        "x " * 9,
        "x " * 100_000,
        f"{random_text(1, 50_000)} {random_text(1, 9)}",
    ]
    texts += [
        f"{random_text(3, 9)} {random_text(4, n_words)} {random_text(3, 9)}"
        for n_words in (41, 42)
    ]
    quality_df = evaluate_quality(documents(spark, enumerate(texts)))
    expected = [(n, *reference_counts(text)) for n, text in enumerate(texts)]
    assert_same_rows(quality_df.select("doc_id", *COUNT_COLUMNS), expected)


def test_thresholds_adapt_to_language_and_source(spark, any_size):
    rows = [(n, random_text(n, 60), "en", "books") for n in range(300)]
    rows += [
        (n, with_symbols(random_text(n, 60)), "en", "code") for n in range(300, 360)
    ]
    rows += [(n, with_symbols(random_text(n, 60)), None, None) for n in range(360, 410)]
    symbol_heavy_text = with_symbols(random_text("odd", 60))
    group_keys = [
        ("en", "books"),
        ("en", "tiny"),
        ("en", "code"),
        (None, None),
        (None, "tiny"),
    ]
    rows += [
        (1000 + n, symbol_heavy_text, *group_key)
        for n, group_key in enumerate(group_keys)
    ]
    rejected_df = evaluate_quality(documents(spark, rows)).where("NOT kept")
    expected = [(1000, ["symbols"]), (1001, ["symbols"])]
    assert_same_rows(rejected_df.select("doc_id", "failed_rules"), expected)


def test_filter_preserves_columns_duplicates_and_null_ids(spark, any_size):
    valid = [(n, random_text(n, 40)) for n in range(30)] + [
        (1, random_text(1, 40)),
        (None, random_text(2, 40)),
    ]
    low_quality = [
        (1, "short"),
        (None, None),
        (50, random_text(5, 40).upper()),
        (51, "123 " + "45 6 " * 3),
    ]
    assert_same_rows(
        drop_low_quality(documents(spark, valid + low_quality)), documents(spark, valid)
    )


def test_handles_empty_table_and_null_text(spark):
    assert records(evaluate_quality(documents(spark, []))) == []
    assert_same_rows(
        evaluate_quality(documents(spark, [(1, None)])).select("kept"), [(False,)]
    )


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 3, 2000).tolist()
    df = make_df(
        spark,
        [(0, n % 5, x) for n, x in enumerate(values)],
        "one int, day int, x double",
    )
    merged_df = quantiles.merge_sketches(
        quantiles.build_sketches(df, ["one", "day"], "x"), ["one"]
    )
    assert_same_rows(merged_df, quantiles.build_sketches(df, ["one"], "x"))
    levels = {"low": 0.1, "middle": 0.5, "high": 0.99}
    (estimates,) = records(quantiles.estimate_quantiles(merged_df, ["one"], **levels))
    for name, level in levels.items():
        exact = np.quantile(values, level, method="inverted_cdf")
        assert estimates[name] == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)


def test_report_matches_quality_labels(spark, corpus_dir, corpus):
    rows_by_id = collect_by_key(queries.report_quality(spark, corpus_dir), "doc_id")
    assert {n: tuple(map(row.get, COUNT_COLUMNS)) for n, row in rows_by_id.items()} == {
        n: reference_counts(text) for n, text in corpus.items()
    }
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    labeled_rows = [(row["quality"], rows_by_id[row["doc_id"]]) for row in labels]
    assert (
        np.mean(
            [
                row["kept"]
                for is_good, row in labeled_rows
                if is_good and not row["base_failed"]
            ]
        )
        > 0.99
    )
    assert np.mean([row["kept"] for is_good, row in labeled_rows if not is_good]) < 0.02
