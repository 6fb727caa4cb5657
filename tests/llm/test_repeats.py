"""Test substring deduplication against a brute-force sliding-window reference."""

from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from armwise.llm import phrases, queries, repeats
from armwise.llm.ragged import from_binary
from armwise.llm.repeats import deduplicate_substrings
from armwise.llm.run_index import END_SYMBOL, RunIndex, build_suffix_array
from tests.llm.documents import EDGE_CASE_TEXTS, documents, replace_words, random_text
from tests.support import assert_same_rows, records


def brute_force_repeats(rows, min_length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ranked = [
        (2**63 if doc_id is None else doc_id, doc_id, data) for doc_id, data in encoded
    ]
    first_rank_by_window = {}
    for rank, doc_id, data in sorted(ranked, key=lambda row: row[0]):
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if (
                first_rank_by_window.setdefault(data[start : start + min_length], rank)
                < rank
            ):
                removed[start : start + min_length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~removed
        ].tobytes()


def assert_matches_brute_force(spark, rows, min_length, **options):
    deduplicated_df = deduplicate_substrings(
        documents(spark, rows), min_length, **options
    )
    actual = [tuple(row.values()) for row in records(deduplicated_df)]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeats(rows, min_length), key=repr
    )


@pytest.mark.parametrize("seed", range(20))
def test_index_matches_naive_suffix_sort(seed):
    rng = Random(seed)
    parts = [
        bytes(rng.choices(b"\x00\x00\x00a\xff", k=rng.randint(0, 40))) for _ in range(4)
    ]
    index = RunIndex.build(*from_binary(pa.array(rng.choices(parts, k=7))))
    text = index.text.tolist()
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(index.text).tolist() == suffix_array
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        text[start - 1] for start in suffix_array
    ]
    matches, lengths = index.matching_statistics()
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        prefix = commonprefix(
            [
                text[offset : text.index(END_SYMBOL, offset)]
                for offset in (prev_start, start)
            ]
        )
        assert (matches[start], lengths[start]) == (prev_start, len(prefix))


def test_repetitive_text_has_few_runs():
    near_duplicates = [
        replace_words(random_text(1, 200), 1, seed).encode() for seed in range(100)
    ]
    index = RunIndex.build(*from_binary(pa.array(near_duplicates)))
    assert len(index.lengths) < len(index.text) / 20


@pytest.mark.parametrize("is_crowded", [False, True])
def test_duplicate_passages_and_edge_cases_match_brute_force(
    spark, monkeypatch, is_crowded
):
    if is_crowded:
        monkeypatch.setattr(repeats, "_BLOCKS_PER_TASK", 2)
        monkeypatch.setattr(repeats, "HOT_ANCHOR", 5)
        monkeypatch.setattr(phrases, "_PHRASES_AT_ONCE", 2_000)
    passage = random_text("passage", 80)
    line = "0123456789" * 4 + "abcdefghi"
    texts = [
        f"{random_text(n, n)} {passage[n:]} {random_text(-n, 9)}" for n in range(40)
    ]
    texts += (
        [replace_words(passage, 3, n) for n in range(10)]
        + [passage] * 20
        + EDGE_CASE_TEXTS * 2
    )
    texts += [line, line, line + "j", line + "j", line[:25], line[25:] + "j"]
    texts += [
        random_text("twice", 30) * 2,
        "x" * 120_000,
        "x" * 70,
        "ab" * 90,
        "ba" * 90,
        "é" * 99,
    ]
    texts += ["è" + "é" * 40, f"{random_text('long', 30_000)} {passage}"]
    rows = list(zip(Random(3).sample(range(-500, 500), len(texts)), texts))
    rows += [(900, random_text("same id", 30))] * 2 + [
        (None, random_text("no id", 30) + passage)
    ] * 2
    assert_matches_brute_force(
        spark, rows, 50, block_bytes=20_000 if is_crowded else 2**22
    )


@pytest.mark.parametrize("length", [1, 2, 13])
def test_short_match_lengths_on_small_alphabet(spark, length):
    rng = Random(length)
    rows = [(n, "".join(rng.choices("aabé", k=rng.randint(0, 90)))) for n in range(120)]
    assert_matches_brute_force(spark, rows, length)


def test_tables_without_duplicate_substrings(spark):
    assert_matches_brute_force(spark, [], 50)
    assert_matches_brute_force(spark, [(1, None), (2, random_text(1, 99))], 50)


def test_report_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(
            corpus.items(), 50
        )
    ]
    assert_same_rows(queries.report_repeated_passages(spark, corpus_dir), expected)
