"""Document quality filters with adaptive thresholds per language and source, in pure Spark SQL.

Text statistics vary by domain: prose differs from source code, and German words are longer than
English ones. Each document is therefore compared with the quartiles of its own language and source
instead of fixed cutoffs. Thresholds are interquartile range (IQR) fences rather than tail
percentiles, so no documents are dropped from a clean source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from armwise.functions.sql import (
    map_from_exprs,
    expr_columns,
    let,
    aliased_columns,
    quoted,
)
from armwise.llm import quantiles
from armwise.llm.skew import attach
from armwise.llm.words import WORD
from armwise.scratch import materialize_lookup_table, materialize_parquet

REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualitySignal:
    """A document metric used to detect outliers within a language and source.

    Attributes:
        name: The name reported in ``failed_rules``.
        formula: A non-negative SQL expression over the columns of ``text_statistics``.
        min_spread: Lower bound on the IQR. Needed when the IQR is very small, for example for a
            metric that is zero in most documents.
        two_sided: Whether low values fail as well as high ones.
    """

    name: str
    formula: str
    min_spread: float
    two_sided: bool = False


SIGNALS = (
    QualitySignal(
        "word_length", "try_divide(word_chars, n_words)", 0.35, two_sided=True
    ),
    QualitySignal("symbols", "try_divide(n_symbols, n_words)", 0.03),
    QualitySignal("capitals", "try_divide(n_capitals, word_chars)", 0.05),
    QualitySignal("letterless_words", "try_divide(n_letterless_words, n_words)", 0.07),
    QualitySignal("doubled_words", "try_divide(n_doubled_words, n_words)", 0.05),
    QualitySignal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.125),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for document quality filtering.

    Attributes:
        signals: The metrics that get adaptive thresholds.
        reach: The IQR multiplier that sets the distance from a quartile to its threshold.
        min_peers: Minimum number of documents per group. A smaller language and source group falls
            back to language-level thresholds, and a smaller language to corpus-level ones.
        min_words: Documents with fewer words always fail.
        max_repeat_percent: Documents with a higher percentage of words in repeated passages always
            fail.
    """

    signals: Sequence[QualitySignal] = SIGNALS
    reach: float = 4.0
    min_peers: int = 50
    min_words: int = 20
    max_repeat_percent: int = 30

    @property
    def base_failed(self) -> str:
        """SQL predicate for documents that fail the fixed, non-adaptive rules."""
        too_repetitive = f"100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        return f"(n_words < {self.min_words} OR {too_repetitive})"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute full-text counts per row, with ``doc_id``, ``lang``, ``source`` and ``text_hash``.

    Null text is treated as empty.
    """
    text_df = docs.selectExpr("doc_id", "lang", "source", "coalesce(text, '') AS text")
    tokenized_df = text_df.withColumns(
        expr_columns(
            words=f"regexp_extract_all(text, {WORD}, 0)",
            lines=rf"filter(split(text, '\n'), line -> line RLIKE {WORD})",
        )
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("words"),
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, '\\p{Lu}')",
        "n_letterless_words": r"size(filter(words, word -> word NOT RLIKE '\\p{L}'))",
        "n_doubled_words": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
    }
    count_cols = aliased_columns(
        **{name: f"bigint({expr})" for name, expr in count_exprs.items()}
    )
    return tokenized_df.select(
        "doc_id",
        "lang",
        "source",
        *aliased_columns(text_hash="xxhash64(text)"),
        *count_cols,
    )


def build_signal_sketches(
    stats_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build quantile sketches per ``lang``, ``source`` and ``signal``.

    Documents that fail the base rules are excluded.
    """
    signal_map = map_from_exprs(
        {signal.name: f"double({signal.formula})" for signal in rules.signals}
    )
    passing_df = stats_df.where(f"NOT {rules.base_failed}")
    signals_df = passing_df.selectExpr(
        "lang", "source", f"explode({signal_map}) AS (signal, value)"
    )
    return quantiles.build_sketches(signals_df, ["lang", "source", "signal"], "value")


def compute_adaptive_limits(
    sketches_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the ``low`` and ``high`` thresholds per ``lang``, ``source`` and ``signal``.

    ``sketches_df`` may be the union of several results of ``build_signal_sketches``.
    """
    scope_expr = "explode(array(array(lang, source), array(lang), array())) AS scope"
    scoped_df = sketches_df.selectExpr("*", scope_expr)
    keys = ["scope", "signal"]
    quartiles_df = quantiles.estimate_quantiles(
        quantiles.merge_sketches(scoped_df, keys), keys, lower=0.25, upper=0.75
    )
    narrowest_scope_df = (
        scoped_df.select("lang", "source", *keys)
        .distinct()
        .join(quartiles_df.where(f"n >= {rules.min_peers} OR size(scope) = 0"), keys)
        .groupBy("lang", "source", "signal")
        .agg(
            *aliased_columns(
                lower="max_by(lower, size(scope))", upper="max_by(upper, size(scope))"
            )
        )
    )
    min_spread = map_from_exprs(
        {signal.name: f"{signal.min_spread}D" for signal in rules.signals}
    )
    two_sided = map_from_exprs(
        {signal.name: str(signal.two_sided) for signal in rules.signals}
    )
    margin = f"{rules.reach}D * greatest(upper - lower, {min_spread}[signal])"
    limit_cols = aliased_columns(
        low=f"if({two_sided}[signal], lower - {margin}, 0D)", high=f"upper + {margin}"
    )
    return narrowest_scope_df.select("lang", "source", "signal", *limit_cols)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``text_statistics`` with ``base_failed``, ``failed_rules`` and ``kept``.

    A null language or source forms its own group. Duplicate rows are all counted and get the same
    result. Thresholds are inclusive. Null or empty text fails, and long text is not truncated.
    Null ids are preserved, empty input gives empty output, and extra columns are ignored.
    """
    stats_df = materialize_parquet(text_statistics(docs))
    group_cols = aliased_columns(peers="struct(lang, source)")
    limits_df = (
        compute_adaptive_limits(build_signal_sketches(stats_df, rules), rules)
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                limits="map_from_entries(collect_list(struct(signal, struct(low, high))))"
            )
        )
    )

    def build_failure_expr(signal: QualitySignal) -> str:
        name = quoted(signal.name)
        within_limits = (
            f"({signal.formula}) BETWEEN limits[{name}].low AND limits[{name}].high"
        )
        return f"if(NOT ({within_limits}), {name}, NULL)"

    failed_rules = (
        f"array_compact(array({', '.join(map(build_failure_expr, rules.signals))}))"
    )
    return (
        attach(stats_df.select("*", *group_cols), limits_df, "peers", "left")
        .withColumns(
            expr_columns(base_failed=rules.base_failed, failed_rules=failed_rules)
        )
        .withColumns(expr_columns(kept="NOT base_failed AND size(failed_rules) = 0"))
        .drop("peers", "limits")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    rejected_df = evaluate_quality(docs, rules).where("NOT kept")
    rejected_keys_df = rejected_df.selectExpr(
        "struct(doc_id, lang, source, text_hash) AS identity"
    )
    join_key_expr = "struct(doc_id, lang, source, xxhash64(coalesce(text, '')) AS text_hash) AS identity"
    keyed_df = docs.selectExpr(join_key_expr, "struct(*) AS row")
    return keyed_df.join(
        materialize_lookup_table(rejected_keys_df), "identity", "anti"
    ).select("row.*")


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words covered by n-grams occurring more than once in a text.

    Most texts have no repeated n-gram, which a cheap hash check detects. Only the remaining texts
    need their n-grams sorted and compared.
    """
    starts = f"sequence(1, size({words}) - {REPEAT_WINDOW - 1})"
    ngram_hashes = (
        f"transform({starts}, i -> xxhash64(slice(hashes, i, {REPEAT_WINDOW})))"
    )
    word_hashes = f"transform({words}, word -> xxhash64(word))"
    n_distinct = let("hashes", word_hashes, f"size(array_distinct({ngram_hashes}))")

    ngram = f"struct(array_join(slice({words}, i, {REPEAT_WINDOW}), ' ') AS passage, i AS start)"
    is_duplicate = (
        "one.passage IN (get(windows, i - 1).passage, get(windows, i + 1).passage)"
    )
    duplicate_starts = let(
        "windows",
        f"sort_array(transform({starts}, i -> {ngram}))",
        f"sort_array(transform(filter(windows, (one, i) -> {is_duplicate}), one -> one.start))",
    )
    covered_lengths = f"transform(found, (start, i) -> least({REPEAT_WINDOW}, get(found, i + 1) - start))"
    n_covered = let(
        "found",
        duplicate_starts,
        f"aggregate({covered_lengths}, 0, (so_far, gain) -> so_far + gain)",
    )
    return f"""CASE
        WHEN size({words}) <= {REPEAT_WINDOW} THEN 0
        WHEN {n_distinct} = size({words}) - {REPEAT_WINDOW - 1} THEN 0
        ELSE {n_covered} END"""
