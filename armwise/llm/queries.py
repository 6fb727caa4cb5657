"""Predefined reports on the ``documents`` table in a folder of Parquet tables."""

from collections.abc import Iterable
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from armwise.functions.sql import expr_columns, aliased_columns
from armwise.llm.licenses import scan_licenses
from armwise.llm.mixing import (
    WORD_COUNT,
    MixtureConfig,
    Source,
    build_source_table,
    mix_sources,
)
from armwise.llm.near_duplicates import SimilarityConfig, near_duplicates
from armwise.llm.packing import chunk_documents, pack_chunks
from armwise.llm.pii.redaction import detect_pii
from armwise.llm.quality import evaluate_quality
from armwise.llm.records import read_records, write_records
from armwise.llm.repeats import deduplicate_substrings
from armwise.llm.skew import attach, with_exclusive_prefix_sum
from armwise.llm.tokens import ID_TYPE, Encoding
from armwise.scratch import materialize_parquet, new_scratch_folder
from armwise.sources.files import Location

_SMALL = 32 * 2**20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    path = f"{folder}/documents.parquet"
    docs = spark.read.parquet(path)
    if len(docs.inputFiles()) > 1 or Location(spark, path).size() > _SMALL:
        return docs
    # A single small file is read by one task, so repartition to parallelize the text processing.
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def load_word_encoding() -> Encoding:
    """Load the tokenizer used by these reports from ``TOKENIZER_DIR``."""
    return Encoding.load("word_bpe_49k.json", end_id=1)


def cyclic_weights(sources: Iterable[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2, 3, 1, ... to the sources in sorted order, nulls last."""
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return dict(zip(sorted_sources, cycle([1, 2, 3])))


def report_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses detected in each document and their word offsets."""
    matches_expr = "transform(matches, one -> concat_ws(':', one.license, one.start_word, one.end_word))"
    return scan_licenses(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "array_join(licenses, ',') AS licenses",
        "bigint(size(matches)) AS n_matches",
        "array_max(matches.containment) AS containment",
        f"array_join({matches_expr}, ',') AS matches",
    )


def report_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics and quality result for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(read_documents(spark, folder)).selectExpr(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def report_packed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    chunks_df = chunk_documents(read_documents(spark, folder), load_word_encoding())
    return pack_chunks(
        chunks_df.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def report_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many duplicate bytes are removed per document, and a hash of the remainder."""
    return deduplicate_substrings(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def report_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled word count and positions in a ``cyclic_weights`` mixture."""
    size_expr = f"bigint(coalesce({WORD_COUNT}, 0)) AS size"
    docs = materialize_parquet(
        read_documents(spark, folder).selectExpr("doc_id", "source", size_expr)
    )
    source_sizes = dict(docs.groupBy("source").sum("size").collect())
    config = MixtureConfig(cyclic_weights(source_sizes), size="size")
    positions_expr = (
        "array_join(sort_array(collect_list(concat_ws(':', shard, position))), ',')"
    )
    mixed_df = mix_sources(docs, config, with_places=True)
    usage_df = mixed_df.groupBy("doc_id").agg(
        *aliased_columns(n="count(*)", places=positions_expr)
    )
    keyed_df = docs.withColumns(expr_columns(origin="struct(source)"))
    enriched_df = attach(
        keyed_df, build_source_table(spark, source_sizes, config), "origin"
    )
    return enriched_df.join(usage_df, "doc_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(n, 0) AS taken",
        "places",
    )


def report_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Report all PII spans per document, with counts and a hash of the high-confidence spans."""

    def format_spans(spans: str) -> str:
        span_strings = f"transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end))"
        return f"array_join({span_strings}, ',')"

    certain_spans = "filter(spans, span -> span.certain)"
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter({certain_spans}, span -> span.kind = '{kind}')))"
        for kind in ["email", "ip", "card", "phone"]
    }
    return detect_pii(read_documents(spark, folder)).select(
        "doc_id",
        *aliased_columns(
            **count_exprs,
            base_sha256=f"sha2({format_spans(certain_spans)}, 256)",
            spans=format_spans("spans"),
        ),
    )


def report_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using two-word shingles."""
    return near_duplicates(
        read_documents(spark, folder), SimilarityConfig(shingle_words=2)
    )


def report_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary records, read them back and summarize each record."""
    output_folder = new_scratch_folder(spark, "records")
    index_df = write_records(
        read_documents(spark, folder), output_folder, load_word_encoding()
    )
    records_df = read_records(index_df, output_folder).select(
        "doc_id",
        "shard",
        "offset",
        *aliased_columns(
            n_tokens=f"length(ids) DIV {ID_TYPE.itemsize}", ids_crc32="crc32(ids)"
        ),
    )
    summary_df = materialize_parquet(records_df)
    offsets_df = with_exclusive_prefix_sum(
        summary_df, "start", "n_tokens", keys=[], stripe="shard", order="offset"
    )
    return offsets_df.select("doc_id", "start", "n_tokens", "ids_crc32")
