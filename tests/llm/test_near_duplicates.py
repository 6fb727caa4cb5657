"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from armwise.llm import near_duplicates as module
from armwise.llm import queries
from armwise.llm.kinship import cluster_candidates
from armwise.llm.minhash import CirculantMinHash
from armwise.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, records


def shingle_set(text, width):
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    starts = range(max(len(words) - width + 1, bool(words)))
    return {" ".join(words[start : start + width]) for start in starts}


def brute_force_duplicates(texts, width):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(
        sorted(filter(shingles.get, shingles), key=lambda n: len(shingles[n])), 2
    ):
        a, b = shingles[left_id], shingles[right_id]
        if 5 * len(a) >= 4 * len(b) and 9 * len(a & b) >= 4 * (len(a) + len(b)):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(clusters[n]), min(clusters[n]) == n) for n in texts
    ]


def test_signatures_estimate_jaccard_similarity():
    hashes = np.random.default_rng(1).integers(2**63, size=3000).astype(np.uint64)
    minhash = CirculantMinHash(2000, seed=2)
    matches = minhash.signature(hashes[:2000]) == minhash.signature(hashes[1000:])
    assert matches.mean() == pytest.approx(1 / 3, abs=0.04)


@pytest.mark.parametrize(("width", "crowded_seats"), [(2, 10**6), (5, 1)])
def test_clusters_match_brute_force(spark, monkeypatch, any_size, width, crowded_seats):
    if any_size:
        monkeypatch.setattr(module, "CHUNK_DOCUMENTS", 12)
        monkeypatch.setattr(module, "CROWDED_SEATS", crowded_seats)
    base = random_text("base", 150)
    words = random_text("line", 400).split()
    texts = [replace_words(base, n % 9, n) for n in range(90)] + [
        base.upper(),
        base.replace(" ", "\n"),
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    # The (100, 80) pair is exactly at the Jaccard threshold; the (80, 63) pair is just below it.
    texts += [random_text("edge", size + width - 1) for size in (100, 80, 63)]
    texts += [f"{random_text('shared', 60)} {random_text(n, n)}" for n in range(5, 45)]
    texts += EDGE_CASE_TEXTS * 2 + [
        random_text("long", 40_000),
        replace_words(random_text("long", 40_000), 50, 1),
    ]
    texts_by_id = dict(zip(Random(5).sample(range(-999, 999), len(texts)), texts))
    result_df = near_duplicates(
        documents(spark, texts_by_id), SimilarityConfig(shingle_words=width)
    )
    assert_same_rows(result_df, brute_force_duplicates(texts_by_id, width))


def test_candidates_exclude_boilerplate_overlap_and_include_pairs_at_threshold(spark):
    pages = [
        (n, f"{random_text('frame', 150)} {random_text(n, 50)}") for n in range(40)
    ]
    variants = [(100 + n, replace_words(text, 1, n)) for n, text in pages[:3]]
    # ID 201 has two texts, and only the second is a near-duplicate of another document.
    boundary = [
        (200, random_text("edge", 104)),
        (201, random_text("other", 300)),
        (201, random_text("edge", 84)),
    ]
    result_df = cluster_candidates(
        documents(spark, pages + variants + boundary + [(300, "")]), 5, Fraction(4, 5)
    )
    expected = [(n + offset, n) for n in range(3) for offset in (0, 100)] + [
        (200, 200),
        (201, 200),
    ]
    assert_same_rows(result_df, expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    retained = [
        (1, text),
        (5, other_text),
        (None, text),
        (None, text),
        (7, None),
        (8, None),
    ]
    duplicates = [
        (1, text),
        (2, text),
        (3, replace_words(text, 1, 1)),
        (3, replace_words(text, 1, 1)),
        (6, other_text),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, duplicates + retained))
    assert_same_rows(deduplicated_df, documents(spark, retained))


def test_empty_table(spark):
    assert records(near_duplicates(documents(spark, []))) == []


def test_report_matches_brute_force(spark, corpus_dir, corpus):
    assert_same_rows(
        queries.report_near_duplicates(spark, corpus_dir),
        brute_force_duplicates(corpus, 2),
    )
