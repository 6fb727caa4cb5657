"""Test that source mixes meet their targets and that block sharding behaves like a random shuffle."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from armwise.llm import queries
from armwise.llm.mixing import (
    MixtureConfig,
    assign_blocks_to_shards,
    mix_sources,
    compute_shard_quota,
    allocate_source_targets,
)
from tests.llm.documents import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, records


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 890, None: 0, "unweighted": 0}
    targets = allocate_source_targets(
        sizes, MixtureConfig({"a": 3, "b": 1, "c": 1, None: 2})
    )
    assert targets == {"a": 30, "b": 300, "c": 670, None: 0, "unweighted": 0}
    assert allocate_source_targets({"a": 5}, MixtureConfig({"a": 1}, total=99)) == {
        "a": 15
    }
    with pytest.raises(ValueError, match="negative"):
        allocate_source_targets(sizes, MixtureConfig({"a": -1}))


def test_weights_cycle_by_code_point_with_null_last():
    assert queries.cyclic_weights([None, "b", "é", "B", ""]) == {
        "": 1,
        "B": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_each_block_is_assigned_once_and_shards_are_balanced(spark):
    quotas = np.array([120, 0, 1, 36, 77])
    assignments = assign_blocks_to_shards(spark, quotas, n_shards=7, seed=1).collect()
    expected_blocks = [
        (source_index, block)
        for source_index, quota in enumerate(quotas)
        for block in range(quota)
    ]
    assert sorted((row.number, row.block) for row in assignments) == expected_blocks
    assert set(Counter(row.shard for row in assignments).values()) == {33, 34}


def test_shard_quota_has_hypergeometric_mean_and_variance():
    quotas = [
        compute_shard_quota(np.array([30, 70]), 5, 3, seed)[1][0]
        for seed in range(3000)
    ]
    assert np.mean(quotas) == pytest.approx(20 * 0.3, abs=0.15)
    assert np.var(quotas) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


def test_mix_meets_its_targets_in_every_shard(spark, any_size):
    sources = ["hot"] * 6 + ["small", None]
    rows = [(n, random_text(n, 5 + n % 11), "en", sources[n % 8]) for n in range(1600)]
    config = MixtureConfig(
        {"hot": 2, "small": 1, None: 1}, shard_size=4000, block_size=20
    )
    mixed_df = mix_sources(documents(spark, rows), config, with_places=True)
    reordered_df = documents(spark, rows[::-1]).repartition(5)
    assert_same_rows(mixed_df, mix_sources(reordered_df, config, with_places=True))

    words_by_source = Counter()
    doc_counts = Counter()
    shards = defaultdict(list)
    for row in records(mixed_df):
        words_by_source[row["source"]] += len(split_words(row["text"]))
        doc_counts[row["doc_id"]] += 1
        shards[row["shard"]].append((row["position"], row["source"] == "hot"))
    total = sum(len(split_words(row[1])) for row in rows)
    assert words_by_source == pytest.approx(
        {"hot": total / 2, "small": total / 4, None: total / 4}, abs=7.5
    )
    assert {doc_counts[n] for n in range(0, 1600, 8)} == {0, 1}
    assert max(doc_counts.values()) <= 3 and len(shards) == 4
    for shard in shards.values():
        positions, is_hot = zip(*shard)
        assert positions == tuple(range(len(shard)))
        assert 0.35 < np.mean(is_hot[: len(shard) // 2]) < 0.65


def test_mix_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a b"),
        (9, "c"),
        (9, "c"),
        (10, random_text(1, 100_000)),
    ]
    docs = documents(
        spark, [*rows, (11, None, None, "wordless"), (12, "d", "en", "unweighted")]
    )
    mixed_df = mix_sources(
        docs, MixtureConfig({"web": 1, "wordless": 1}, total=10**6, max_repeats=2)
    )
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        *CONFLICTING_COLUMNS,
    ]
    expected = [(*row, "extra", "extra") for row in rows if split_words(row[1])] * 2
    actual = [
        tuple(row)
        for row in mixed_df.select("doc_id", "text", "shard", "size").collect()
    ]
    assert Counter(row for row in actual if split_words(row[1])) == Counter(expected)
    assert 11 not in {row[0] for row in actual}
    assert records(mix_sources(documents(spark, []), MixtureConfig({}))) == []


def test_report_samples_each_source_close_to_its_target(spark, corpus_dir, corpus):
    by_source = defaultdict(list)
    for row in queries.report_source_mix(spark, corpus_dir).collect():
        assert (
            row.size == len(split_words(corpus[row.doc_id]))
            and row.taken <= 3 * row.size
        )
        by_source[row.source_size, row.target].append((row.size, row.taken))
    assert sum(map(len, by_source.values())) == len(corpus)
    assert sum(target - size for size, target in by_source) == pytest.approx(
        0, abs=1e-6
    )
    for (source_size, target), source_rows in by_source.items():
        sizes, sampled_sizes = zip(*source_rows)
        assert (
            sum(sizes) == source_size
            and abs(sum(sampled_sizes) - target) <= max(sizes) / 2
        )
