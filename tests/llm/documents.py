"""Helpers for building small DataFrames of synthetic documents."""

import os
import re
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df

# Added to every test DataFrame to catch name collisions with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "before block bucket capture count fingerprint identity ids kept key label length lot n "
    "n_words origin position row shard size span spans start terms value words"
).split() + ["odd.name"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "a b  c\x00",
    "é ñ 😀 中文 ~ <|endoftext|>",
]


def documents(spark: SparkSession, rows: Iterable[tuple] | Mapping) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text[, lang[, source]])`` rows plus ``CONFLICTING_COLUMNS``."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    df = make_df(
        spark,
        rows_with_defaults,
        "doc_id bigint, text string, lang string, source string",
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any ``CONFLICTING_COLUMNS`` that the DataFrame does not already have."""
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def random_text(seed: object, n_words: int) -> str:
    """Generate a text of ``n_words`` random words, nearly all of them distinct."""
    rng = Random(str(seed))
    letters = "abcdefghijklmnopqrstuvwxyzäé"
    word_chars = (rng.choices(letters, k=rng.randint(3, 7)) for _ in range(n_words))
    return " ".join(map("".join, word_chars))


def replace_words(text: str, n_edits: int, seed: object) -> str:
    """Replace ``n_edits`` words of the text with random words."""
    words, rng = text.split(" "), Random(str(seed))
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text((seed, index), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(file: str = "word_bpe_49k.json") -> Tokenizer:
    """Load a tokenizer from ``TOKENIZER_DIR``."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def token_ids(text: str | None) -> list[int]:
    """Encode the full text directly with the tokenizer and append the EOS token ID."""
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1]
