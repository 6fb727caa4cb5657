"""Gradient-boosted span classifier, trained with Spark ML and applied as a SQL expression."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from armwise.functions.sql import map_from_exprs, expr_columns, let, aliased_columns
from armwise.llm.pii.candidates import find_candidates, extract_features
from armwise.llm.pii.examples import generate_synthetic_examples
from armwise.scratch import materialize

# Minimum intersection over union with a labelled span of the same kind for a positive label.
_MIN_OVERLAP = 0.8


@dataclass(frozen=True)
class SpanModel:
    """A SQL scoring expression over the feature array ``x``, with per-kind redaction thresholds.

    For a kind without a threshold, only ``certain`` (format-validated) spans are redacted.
    """

    score: str
    thresholds: Mapping[str, float]

    def accepts(self) -> str:
        """Return a SQL predicate for whether to redact the candidate ``span``."""
        if not self.thresholds:
            return "span.certain"
        threshold_map = map_from_exprs(
            {kind: f"{value!r}D" for kind, value in self.thresholds.items()}
        )
        return f"(span.certain OR {let('x', extract_features(), self.score)} >= {threshold_map}[span.kind])"


def fit_model(
    examples: DataFrame,
    precision: float = 0.98,
    max_candidates: int = 100_000,
    n_trees: int = 10,
    depth: int = 7,
) -> SpanModel:
    """Train on texts with labelled ``spans`` (``kind``, ``start``, ``end``), and set thresholds.

    Args:
        precision: Target precision for each kind, measured on a 25% holdout of the texts. The
            lowest threshold that achieves it is used.
        max_candidates: Maximum number of candidates to sample at random.
    """
    sample = materialize(
        label_candidates(examples).orderBy("lot").limit(max_candidates).drop("lot")
    )
    train_df = materialize(sample.where("NOT held_out").groupBy("x", "label").count())
    if train_df.isEmpty():
        return SpanModel("0D", {})
    classifier = GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.4, seed=0)
    model = classifier.setWeightCol("count").fit(
        train_df.withColumn("features", array_to_vector("x"))
    )
    terms = [
        f"{weight!r}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights)
    ]
    score = f"({' + '.join(terms)})"
    # A lambda forces interpreted evaluation. Codegen would exceed the JVM method size limit.
    scored = sample.where("held_out").select(
        "kind", "label", *aliased_columns(score=let("x", "x", score))
    )
    return SpanModel(score, calibrate_thresholds(scored, precision))


@cache
def default_model(spark: SparkSession) -> SpanModel:
    """Return the default model, trained on synthetic examples once per session."""
    return fit_model(generate_synthetic_examples(spark))


def label_candidates(examples: DataFrame) -> DataFrame:
    """Return ``kind``, features ``x`` and a ``label`` for each candidate that is not ``certain``."""
    intersection = "least(span.end, truth.end) - greatest(span.start, truth.start)"
    union = "greatest(span.end, truth.end) - least(span.start, truth.start)"
    is_match = (
        f"truth.kind = span.kind AND {intersection} >= {_MIN_OVERLAP} * ({union})"
    )
    candidates = examples.selectExpr(
        "xxhash64(text) AS text_hash",
        "spans",
        f"explode({find_candidates('text')}) AS span",
    )
    return candidates.where("NOT span.certain").select(
        "span.kind",
        *aliased_columns(
            x=extract_features(),
            label=f"double(exists(spans, truth -> {is_match}) IS TRUE)",
            held_out="pmod(text_hash, 4) = 0",
            lot="xxhash64(text_hash, span.generator, span.start)",
        ),
    )


def calibrate_thresholds(scored: DataFrame, precision: float) -> dict[str, float]:
    """Return the ``score`` threshold for each kind that maximizes recall at the target precision.

    The threshold is halfway between the lowest-scoring true positive and the next lower score.
    """
    window = "OVER (PARTITION BY kind ORDER BY score DESC)"
    score_counts = scored.groupBy("kind", "score").agg(
        *aliased_columns(n_right="sum(label)", n="count(*)")
    )
    thresholds = score_counts.withColumns(
        expr_columns(
            achieved=f"sum(n_right) {window} / sum(n) {window}",
            cut=f"(score + coalesce(lead(score) {window}, least(score, 0D))) / 2",
        )
    )
    eligible = thresholds.where(f"n_right > 0 AND achieved >= {precision}D")
    return dict(sorted(eligible.groupBy("kind").min("cut").collect()))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of a Spark ML tree's debug string into nested SQL conditionals."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_branch = _tree_to_sql(lines)
    next(lines)
    return f"if(x[{feature}] <= {threshold}D, {left_branch}, {_tree_to_sql(lines)})"
