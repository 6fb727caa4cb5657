"""Build training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages but the last preserve the document columns, including any extra ones.

The first stage drops null and empty texts, and the second drops duplicate rows. A null language
or source forms its own group, and a row with a null ID is never treated as a duplicate. Texts are
never truncated. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from armwise.llm.mixing import MixtureConfig, mix_sources
from armwise.llm.near_duplicates import drop_near_duplicates
from armwise.llm.packing import pack_documents
from armwise.llm.pii.redaction import redact_personal_data
from armwise.llm.quality import drop_low_quality
from armwise.llm.queries import cyclic_weights, read_documents, load_word_encoding
from armwise.scratch import materialize_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight, with one row per document occurrence."""
    sources = [row.source for row in docs.select("source").distinct().collect()]
    return mix_sources(docs, MixtureConfig(cyclic_weights(sources)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 2048 two-byte token IDs."""
    return pack_documents(docs, load_word_encoding().compact())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs
