"""Test skew-resistant joins and prefix sums, connected components and per-word tokenization."""

from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from armwise import scratch
from armwise.llm import skew, tokens
from armwise.llm.components import connected_components
from armwise.llm.tokens import Encoding
from tests.llm.documents import random_text, tokenizer
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize("how", ["inner", "left"])
def test_attach_matches_regular_join(spark, any_size, how):
    df = spark.range(60).selectExpr("nullif(if(id < 40, 0, id % 7), 6) AS key", "id")
    lookup_df = make_df(
        spark, [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key bigint, tag string"
    )
    assert_same_rows(
        skew.attach(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_hot_key_is_spread_across_partitions(spark, monkeypatch, configure):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "ROWS_PER_GROUP", 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(9000).selectExpr("0L AS key", "id")
    joined_df = skew.attach(skewed_df, spark.range(1).toDF("key"), "key")
    partition_counts = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 4000


def test_exclusive_prefix_sum_carries_across_stripes(spark, any_size):
    df = spark.range(40).selectExpr("id", "id % 2 AS side", "id DIV 7 AS stripe")
    result_df = skew.with_exclusive_prefix_sum(
        df, "before", "id", ["side"], "stripe", "id"
    )
    expected = [
        pair
        for group_ids in (range(0, 40, 2), range(1, 40, 2))
        for pair in zip(group_ids, accumulate(group_ids, initial=0))
    ]
    assert_same_rows(result_df.select("id", "before"), expected)


def test_connected_components_of_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(150, n) for n in range(100, 200)]
        + [(-5, -5)]
    )
    expected = (
        [(n, 0) for n in range(61)] + [(n, 100) for n in range(100, 200)] + [(-5, -5)]
    )
    assert_same_rows(
        connected_components(make_df(spark, edges, "a bigint, b bigint")), expected
    )


@pytest.mark.parametrize(
    ("file", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_tokenization(monkeypatch, file, by_word):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    rng = Random(1)
    fragments = [
        *"aBs1  \n\t'.!,ΣİéÉß×ÿ\x00\x1c\u0301\xa0\u2003😀",
        "The",
        "<|endoftext|>",
        "'ll",
    ]
    texts = ["".join(rng.choices(fragments, k=size % 30)) for size in range(9000)] + [
        random_text(1, 900)
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    encoding = Encoding.load(file, end_id=7)
    actual = [
        row.tolist()
        for _, ids, offsets in encoding.encode(table.to_batches(100))
        for row in np.split(ids, offsets[1:-1])
    ]
    assert encoding.by_word == by_word
    reference = tokenizer(file).encode_batch(texts, add_special_tokens=False)
    assert actual == [[*encoded.ids, 7] for encoded in reference]
