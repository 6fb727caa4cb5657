"""Detect or redact PII in document text."""

from pyspark.sql import DataFrame

from armwise.functions.sql import expr_columns, let
from armwise.llm.pii.candidates import find_candidates
from armwise.llm.pii.model import SpanModel, default_model
from armwise.llm.scans import prefix_scan


def detect_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start and then generator order.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and is ``certain``
    if accepted on format alone. ``certain`` spans may overlap; any other span is dropped if it is
    contained in another. Null or empty text has no spans, and long texts are not truncated. Null
    ids and duplicate rows are preserved, empty input gives empty output, and other columns are
    ignored.
    """
    fields = ["start", "generator", "end", "kind", "certain"]
    selected = _select_spans("text", model or default_model(docs.sparkSession))
    ordered = f"sort_array(transform({selected}, span -> {_span_struct(fields)}))"
    spans = f"transform({ordered}, span -> {_span_struct(['kind', 'start', 'end', 'certain'])})"
    return docs.selectExpr("doc_id", f"{spans} AS spans")


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder, taken from the earliest span (the longest on ties).
    All rows and columns are preserved, and null text stays null.
    """
    # Slicing by byte offset takes constant time per span; code point offsets would need a rescan.
    prev_end = "coalesce(get(reached, i - 1), 0)"
    gap = f"string(substr(bytes, {prev_end} + 1, span.byte_start - {prev_end}))"
    segment = f"if(span.byte_start >= {prev_end}, {gap} || '[' || upper(span.kind) || ']', '')"
    suffix = "string(substr(bytes, element_at(reached, -1) + 1))"
    rebuilt = f"array_join(transform(spans, (span, i) -> {segment}), '') || {suffix}"
    replaced = let(
        "bytes", "binary(text)", let("reached", _cumulative_max_end("spans"), rebuilt)
    )
    selected = _select_spans("text", model or default_model(docs.sparkSession))
    redacted = let("spans", selected, f"if(size(spans) = 0, text, {replaced})")
    return docs.withColumns(expr_columns(text=redacted))


def _select_spans(text: str, model: SpanModel) -> str:
    """Return SQL for the spans to redact, sorted by start, then longest, then ``certain`` first."""
    accepted = f"filter({find_candidates(text)}, span -> {model.accepts()})"
    sort_key = "struct(span.start, -span.end, NOT span.certain, span.generator)"
    keyed = f"transform({accepted}, span -> named_struct('order', {sort_key}, 'span', span))"
    should_keep = "span.certain OR span.byte_end > coalesce(get(reached, i - 1), 0)"
    filtered = let(
        "reached",
        _cumulative_max_end("ordered"),
        f"filter(ordered, (span, i) -> {should_keep})",
    )
    return let("ordered", f"transform(sort_array({keyed}), one -> one.span)", filtered)


def _cumulative_max_end(spans: str) -> str:
    return prefix_scan(
        f"transform({spans}, span -> span.byte_end)", "greatest(x, earlier)"
    )


def _span_struct(fields: list[str]) -> str:
    return f"struct({', '.join(f'span.{name} AS {name}' for name in fields)})"
