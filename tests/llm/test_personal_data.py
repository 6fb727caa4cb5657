"""Test PII detection and redaction against Python regexes. All addresses, numbers and keys are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from armwise.llm import queries
from armwise.llm.pii.examples import generate_synthetic_examples
from armwise.llm.pii.model import SpanModel, calibrate_thresholds, fit_model
from armwise.llm.pii.redaction import detect_pii, redact_personal_data
from tests.llm.documents import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, make_df, collect_by_key, records

FORMATS_ONLY_MODEL = SpanModel("0D", {})


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_card(text):
    luhn_terms = [
        sum(divmod(digit << position % 2, 10))
        for position, digit in enumerate(extract_digits(text)[::-1])
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_format_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_marked_certain_match_reference_regexes(spark):
    parts = [
        "a",
        "@",
        "b.c",
        ".",
        "_",
        "+",
        "-",
        " ",
        "😀",
        "é",
        "1",
        "25",
        "0256",
        "(",
        ")",
        "\n",
    ]
    parts += [
        "x@y.z",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 555 010 0199",
        "0" * 14,
        "000255.",
    ]
    rng = Random(4)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=n % 25)) for n in range(1500)
    ]
    rows_by_id = collect_by_key(
        detect_pii(documents(spark, enumerate(texts))), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        spans = [tuple(span.values()) for span in rows_by_id[doc_id]["spans"]]
        assert [span[:3] for span in spans if span[3]] == find_format_spans(text), text


def test_ambiguous_candidates_are_classified_by_format_and_context(spark):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    cases = {
        "Schreib an jo.doe@example.org, ja? 😀 10.0.0.1!": "Schreib an [EMAIL], ja? 😀 [IP]!",
        "Please call (202) 555-0143 today": "Please call [PHONE] today",
        "Paid with 1234567812345678 twice": "Paid with [CARD] twice",
        "Reach jane [at] example [dot] org soon": "Reach [EMAIL] soon",
        "Their SSN is 000-12-3456.": "Their SSN is [NATIONAL_ID].",
        "Send it to XX00 1234 5678 9012 3456 78 now": "Send it to [IBAN] now",
        f'token = "{key}"': 'token = "[SECRET]"',
        "so +1 (202) 555-0143 192.0.2.77 ran": "so [PHONE] [IP] ran",
        "x 10.0.0.1@example.org y": "x [EMAIL] y",
    }
    non_pii_texts = [
        f"Fixed in commit {key} last week",
        "Your order number 1234567812345678 has shipped",
        "Use part no. 202-555-0143 instead",
        "Between 2019-03-14 12:30:45 and 1998-2004 it grew by 1 250 000 units",
        "Pi is near 3.1415926535897932 and build 10.0.19041.1288 knows it",
    ]
    cases |= {text: text for text in non_pii_texts + EDGE_CASE_TEXTS}
    redacted_df = redact_personal_data(documents(spark, enumerate(cases)))
    assert_same_rows(redacted_df, documents(spark, enumerate(cases.values())))


def test_handles_long_character_runs_and_many_spans(spark):
    runs = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "1." * 3 + "9" * 100_000,
    ]
    texts = [*runs, "é a@b.cd " * 20_000, "a@b" + ".c" * 100_000]
    expected = [*runs, "é [EMAIL] " * 20_000, "[EMAIL]"]
    redacted_df = redact_personal_data(
        documents(spark, enumerate(texts)), FORMATS_ONLY_MODEL
    )
    assert_same_rows(redacted_df.select("doc_id", "text"), enumerate(expected))


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    detected_df = detect_pii(
        documents(spark, [(None, "a@b.cd")] * 2), FORMATS_ONLY_MODEL
    )
    assert_same_rows(detected_df.select("doc_id", "spans.end"), [(None, [6])] * 2)
    assert records(redact_personal_data(documents(spark, []), FORMATS_ONLY_MODEL)) == []
    assert fit_model(generate_synthetic_examples(spark, 0)) == FORMATS_ONLY_MODEL


def test_default_model_precision_and_recall_on_holdout_set(spark):
    holdout_df = generate_synthetic_examples(spark, 14_000).subtract(
        generate_synthetic_examples(spark)
    )
    detected_df = detect_pii(holdout_df.selectExpr("spans AS doc_id", "text"))
    confusion_matrix = Counter(
        (bool(row["doc_id"]), bool(row["spans"]))
        for row in records(detected_df)
        if not any(span["certain"] for span in row["spans"])
    )
    assert confusion_matrix[True, True] > 0.95 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
    assert confusion_matrix[True, True] > 0.95 * (
        confusion_matrix[True, True] + confusion_matrix[False, True]
    )


def test_training_succeeds_without_codegen_fallback(spark, configure):
    configure("spark.sql.codegen.fallback", False)
    assert fit_model(generate_synthetic_examples(spark)).thresholds.keys() >= {
        "card",
        "phone",
        "secret",
    }


@pytest.mark.parametrize(("precision", "threshold"), [(1.0, 2.5), (0.75, 0.5)])
def test_calibration_selects_lowest_threshold_meeting_target_precision(
    spark, precision, threshold
):
    rows = [("card", label, 4.0 - n) for n, label in enumerate([1, 1, 0, 1, 0])] + [
        ("ip", 0, 9.0)
    ]
    scored_df = make_df(spark, rows, "kind string, label int, score double")
    assert calibrate_thresholds(scored_df, precision) == {"card": threshold}


def test_report_includes_all_format_matches_and_does_not_flag_prose(
    spark, corpus_dir, corpus
):
    rows_by_id = collect_by_key(queries.report_pii(spark, corpus_dir), "doc_id")
    for doc_id, text in corpus.items():
        row, spans = rows_by_id[doc_id], find_format_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert Counter({kind: row[f"n_{kind}"] for kind in FORMATS}) == Counter(
            s[0] for s in spans
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert bool(row["spans"]) == bool(
            spans or re.search(r"\d{16}|[0-9a-fA-F]{40}", text)
        )
