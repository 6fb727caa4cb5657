"""Test license detection against a brute-force sliding-window reference."""

import re

import pytest

from armwise.llm import queries
from armwise.llm.license_notices import NOTICES
from armwise.llm.licenses import BAND_ROWS, build_notice_indexes, scan_licenses
from tests.llm.documents import EDGE_CASE_TEXTS, documents, replace_words, random_text
from tests.support import assert_same_rows, collect_by_key, records


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def best_containment(text, notice):
    notice_shingles = shingles(notice)
    text_shingles = shingles(text)
    windows = (
        text_shingles[start : start + len(notice_shingles)]
        for start in range(len(text_shingles))
    )
    return max(
        (len(set(notice_shingles) & set(window)) for window in windows), default=0
    ) / len(set(notice_shingles))


def test_detects_every_notice_at_varying_offsets(spark):
    cases = [
        (name, notice, offset)
        for name, notices in NOTICES.items()
        for notice in notices
        for offset in range(0, 140, 7)
    ]
    texts = [
        f"{random_text(n, n)}\n{notice.upper()}\n{random_text(-n, 30)}"
        for _, notice, n in cases
    ]
    results = collect_by_key(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id"
    )
    for doc_id, (name, notice, offset) in enumerate(cases):
        matches = [tuple(match.values()) for match in results[doc_id]["matches"]]
        assert matches == [(name, 1.0, offset, offset + len(shingles(notice)) + 1)]


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    notice = max(NOTICES["MIT"], key=len)
    texts = [
        f"{random_text(n, n)} {replace_words(notice, n % 9, n)} {random_text(-n, 20)}"
        for n in range(120)
    ]
    scores = [best_containment(text, notice) for text in texts]
    expected = [
        (doc_id, [score] if score >= 0.8 else []) for doc_id, score in enumerate(scores)
    ]
    assert 30 < sum(score >= 0.8 for score in scores) < 100
    result_df = scan_licenses(documents(spark, enumerate(texts)), {"MIT": [notice]})
    assert_same_rows(result_df.select("doc_id", "matches.containment"), expected)


def test_distinguishes_similar_licenses(spark):
    texts_by_license = {
        "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
        "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1.",
        "CC-BY-NC-SA-4.0": "Shared under CC BY-NC-SA 4.0 by its author.",
        "CC-BY-ND-3.0": "A Creative Commons Attribution-NoDerivs 3.0 Unported License applies.",
        "BSD-2-Clause": "// SPDX-License-Identifier: BSD-2-Clause",
    }
    result_df = scan_licenses(
        documents(spark, enumerate(texts_by_license.values()))
    ).drop("matches")
    assert_same_rows(
        result_df, [(doc_id, [name]) for doc_id, name in enumerate(texts_by_license)]
    )


def test_lsh_index_bounds_false_negative_rate_and_rejects_short_notices():
    for index in build_notice_indexes(NOTICES, containment=0.8, miss=1e-5):
        assert (1 - index.least_similarity**BAND_ROWS) ** index.n_bands <= 1e-5
    with pytest.raises(ValueError, match="fewer than 2 words"):
        build_notice_indexes({"short": ["MIT"]}, containment=0.8, miss=1e-5)


def test_scan_handles_edge_case_rows(spark):
    long_text = f"{random_text(1, 200_000)} under the MIT license; all rights reserved"
    fragmented_notice = f"all rights {random_text(2, 50)} rights reserved"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, fragmented_notice]),
        (None, long_text),
        (None, long_text),
    ]
    long_text_licenses = ["LicenseRef-All-Rights-Reserved", "MIT"]
    expected = [
        (doc_id, long_text_licenses if doc_id is None else []) for doc_id, _ in rows
    ]
    assert_same_rows(scan_licenses(documents(spark, rows)).drop("matches"), expected)
    assert records(scan_licenses(documents(spark, []))) == []


def test_identical_notices_break_ties_by_license_name(spark):
    notices = {"b": ["free to use"], "a": ["free to use"]}
    (row,) = records(
        scan_licenses(documents(spark, [(1, "It is free to use.")]), notices)
    )
    assert row["licenses"] == ["a"]


def test_report_lists_declared_licenses(spark, corpus_dir, corpus):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "the MIT License",
    }
    results = collect_by_key(queries.report_licenses(spark, corpus_dir), "doc_id")
    assert results.keys() == corpus.keys()
    for name, phrase in phrases.items():
        expected_ids = {
            doc_id
            for doc_id, text in corpus.items()
            if set(shingles(phrase)) <= set(shingles(text))
        }
        expected_ids = {
            doc_id
            for doc_id in expected_ids
            if best_containment(corpus[doc_id], NOTICES[name][0]) >= 0.8
        }
        assert expected_ids and expected_ids == {
            doc_id for doc_id, row in results.items() if name in row["licenses"]
        }
