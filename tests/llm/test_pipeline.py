"""Test that each stage's output propagates downstream and that SQL-only operators use no Python UDFs."""

import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from armwise.llm import queries
from armwise.llm.fingerprints import simhash
from armwise.llm.pii.redaction import redact_personal_data
from armwise.llm.quality import text_statistics
from armwise.scratch import materialize_parquet
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    token_ids,
)
from tests.support import collect_by_key, records


def test_each_stage_produces_expected_output(spark):
    clean = {n: random_text(n, 150) for n in range(60)} | {
        60: random_text("long", 20_000)
    }
    # The email address is synthetic.
    with_pii = {70: f"{random_text(70, 80)} jo@example.org"}
    duplicates = {80: clean[1], 81: replace_words(clean[2], 1, 1)}
    low_quality = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "spam " * 90, random_text(9, 90).replace(" ", "$$ ")], 90
        )
    )
    texts = clean | with_pii | duplicates | low_quality
    rows = [(n, text, None, [None, "a", "b"][n % 3]) for n, text in texts.items()]
    docs_df = documents(spark, rows + rows[:1]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_parquet(stage(spark, results[-1] if results else docs_df, ""))
        )
    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])
    filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = results
    assert {
        row["doc_id"] for row in records(filtered_df)
    } == texts.keys() - low_quality.keys()
    assert (
        collect_by_key(deduplicated_df, "doc_id").keys()
        == clean.keys() | with_pii.keys()
    )
    expected = clean | {70: f"{random_text(70, 80)} [EMAIL]"}
    actual = {
        n: (row["text"], row["n_chars"])
        for n, row in collect_by_key(redacted_df, "doc_id").items()
    }
    assert actual == {n: (text, len(text)) for n, text in expected.items()}

    sample_counts = Counter(row["doc_id"] for row in records(mixed_df))
    assert set(sample_counts.values()) == {1, 2, 3} and sample_counts[70] > 0
    packed_ids = np.frombuffer(
        b"".join(row["ids"] for row in records(packed_df)), "<u2"
    )
    mixed_ids = [
        token_id
        for n in sample_counts.elements()
        for token_id in token_ids(expected[n])
    ]
    assert Counter(packed_ids.tolist()) == Counter(mixed_ids)


@pytest.mark.parametrize("is_empty", [False, True])
def test_run_produces_densely_packed_sequences(spark, corpus_dir, tmp_path, is_empty):
    docs_df = queries.read_documents(spark, corpus_dir).where(str(not is_empty))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    lengths = [
        row["n_tokens"] for row in records(corpus_pipeline.run(spark, str(tmp_path)))
    ]
    assert (
        lengths == []
        if is_empty
        else 0.98 * 2048 < np.mean(lengths) <= max(lengths) <= 2048
    )


@pytest.mark.parametrize(
    ("operator", "n_shuffles"),
    [(text_statistics, 0), (redact_personal_data, 0), (simhash, 1)],
)
def test_plan_has_single_scan_and_no_python_udfs(
    spark, corpus_dir, operator, n_shuffles
):
    result_df = operator(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, n_shuffles)
