"""Test SimHash against a pure Python reference and the Hamming index against brute force."""

import math
import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from armwise.llm import fingerprints
from armwise.llm.fingerprints import HammingIndex, simhash, build_table_masks
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, records

SCHEMA = "doc_id bigint, fingerprint bigint"


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    bit_weights = [0] * 64
    for term, count in Counter(re.findall(r"[^\W_]+", (text or "").lower())).items():
        term_hash = xxhash.xxh64_intdigest(term.encode(), seed=42)
        weight = int(min(len(term), 12) * (4 + 4 * math.log10(count)))
        for bit in range(64):
            bit_weights[bit] += weight if term_hash >> bit & 1 else -weight
    return to_signed_int64(sum(2**bit for bit in range(64) if bit_weights[bit] > 0))


def test_simhash_matches_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "tied vote",
        "the cat, the hat; THE end",
        random_text(1, 30_000),
        "a " * 99_999,
    ]
    rows = [*enumerate(texts), (None, "no id"), (50, "twice over"), (50, "twice over")]
    expected = [(doc_id, reference_simhash(text)) for doc_id, text in rows[:-2]]
    expected.append((50, reference_simhash("twice over twice over")))
    assert_same_rows(simhash(documents(spark, rows)), expected)


def test_hamming_distance_increases_with_edit_count(spark):
    texts = {n: replace_words(random_text(1, 400), n, n) for n in (0, 2, 100, 400)}
    hashes = dict(simhash(documents(spark, texts)).collect())
    small_edit, large_edit, full_rewrite = (
        hamming_distance(hashes[0], hashes[n]) for n in (2, 100, 400)
    )
    assert small_edit <= 4 < large_edit < 22 < full_rewrite


@pytest.mark.parametrize(("radius", "n_blocks"), [(3, None), (5, 6)])
def test_index_finds_each_pair_within_radius_once(
    spark, monkeypatch, any_size, radius, n_blocks
):
    if any_size:
        monkeypatch.setattr(fingerprints, "CHUNK_FINGERPRINTS", 8)
    rng = Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    hashes = [
        to_signed_int64(
            centres[n % 5] ^ sum(2**bit for bit in rng.sample(range(64), n % 7))
        )
        for n in range(400)
    ]
    df = with_conflicting_columns(
        make_df(spark, [*enumerate(hashes), (999, None)], SCHEMA)
    )
    index = HammingIndex(df, radius, n_blocks)
    expected = [
        (
            doc_id,
            fingerprint,
            hashes.index(fingerprint),
            sum(hamming_distance(fingerprint, other) <= radius for other in hashes) - 1,
        )
        for doc_id, fingerprint in enumerate(hashes)
    ]
    assert_same_rows(index.documents(), [*expected, (999, None, 999, 0)])
    class_ids = sorted(set(map(hashes.index, hashes)))
    pairs = [
        (a, b, hamming_distance(hashes[a], hashes[b]))
        for a, b in combinations(class_ids, 2)
    ]
    assert_same_rows(index.class_pairs(), [pair for pair in pairs if pair[2] <= radius])


def test_accepts_empty_input_and_rejects_too_few_blocks(spark):
    assert records(HammingIndex(simhash(documents(spark, []))).documents()) == []
    with pytest.raises(ValueError, match="more blocks than the radius"):
        build_table_masks(radius=3, n_blocks=3)
