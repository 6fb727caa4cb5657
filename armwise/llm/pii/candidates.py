"""Generate candidate PII spans and the features used to classify them."""

from dataclasses import dataclass

from armwise.functions.sql import let, quoted
from armwise.llm.scans import prefix_scan

CONTEXT_CHARS = 32

_DIGITS = "regexp_replace(span.value, '[^0-9]', '')"
_LUHN_TERMS = (
    f"transform(regexp_extract_all(reverse({_DIGITS}), '.', 0), "
    "(digit, i) -> int(if(i % 2 = 0, digit, translate(digit, '0123456789', '0246813579'))))"
)
_PASSES_LUHN = f"aggregate({_LUHN_TERMS}, 0, (so_far, term) -> so_far + term) % 10 = 0"
_HAS_VALID_OCTETS = "forall(split(span.value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of a pattern.

    Attributes:
        kind: The PII type of a match.
        pattern: A Java regular expression. Possessive quantifiers and guards against starting
            mid-run keep matching time linear and stack depth constant on very long runs.
        certain: A SQL predicate on ``span.value`` that accepts a match without model scoring.
    """

    kind: str
    pattern: str
    certain: str = "false"


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _HAS_VALID_OCTETS
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS}) BETWEEN 14 AND 19 AND {_PASSES_LUHN}",
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 10 AND 15"
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card", r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3})(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3} )?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
    ),
    CandidateGenerator(
        "national_id", r"(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+"
    ),
)

# Every candidate contains a match for this pattern, so texts without one are skipped.
_PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]|:[A-Fa-f]"
# Minimum length of a candidate scored by the model.
_MIN_CHARS = 7

# Typical (min, max) digit count for each PII type.
_EXPECTED_DIGIT_RANGES = {
    "card": (15, 16),
    "iban": (12, 32),
    "national_id": (9, 9),
    "phone": (10, 15),
}

# Context keywords that indicate PII (private) or other numbers and codes (public).
PRIVATE_CUES = (
    "account address amex bearer call card carte contact fax iban ip karte key login mail "
    "mastercard mobile password phone secret ssn tarjeta tel telefon token visa"
).split()
PUBLIC_CUES = (
    "article barcode bestellung build checksum commande commit doi ean hash invoice isbn item "
    "model order part pedido release revision section serial sha sku ticket tracking version"
).split()


def _field_matches(field: str, pattern: str) -> str:
    return f"span.{field} RLIKE {quoted(pattern)}"


def _preceded_by_cue(cues: list[str]) -> str:
    pattern = rf"(?i)(?<![a-z])(?:{'|'.join(cues)})(?![a-z])\W*(?:\w+\W+){{0,2}}\z"
    return _field_matches("before", pattern)


def _has_unusual_digits() -> str:
    return " OR ".join(
        f"span.kind = '{kind}' AND length({_DIGITS}) NOT BETWEEN {min_digits} AND {max_digits}"
        for kind, (min_digits, max_digits) in _EXPECTED_DIGIT_RANGES.items()
    )


FEATURES = {
    **{f"generator_{n}": f"span.generator = {n}" for n in range(len(GENERATORS))},
    "length": "length(span.value)",
    "n_digits": f"length({_DIGITS})",
    "unusual_digits": _has_unusual_digits(),
    "n_letters": "regexp_count(span.value, '[A-Za-z]')",
    "n_groups": "regexp_count(span.value, '[A-Za-z0-9]+')",
    "first_group": "length(regexp_extract(span.value, '[A-Za-z0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(span.value), '[A-Za-z0-9]+', 0))",
    "mixed_case": "span.value RLIKE '[a-z]' AND span.value RLIKE '[A-Z]'",
    "bracketed": "contains(span.value, '(')",
    "hyphenated": "contains(span.value, '-')",
    "spaced": "contains(span.value, ' ')",
    "in_fours": _field_matches(
        "value", r"\A[0-9]{4}([ .-]?)[0-9]{4}(?:\1[0-9]{4})*+\z"
    ),
    "dated": _field_matches("value", r"\A(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]"),
    "joined_before": _field_matches("before", r"(?:[\w/+-]|[0-9][.,])\z"),
    "joined_after": _field_matches("after", r"\A(?:\w|[/-]\w|[.,:][0-9])"),
    "assigned": _field_matches("before", r"""[=:] ?["']?\z"""),
    "private_cue": _preceded_by_cue(PRIVATE_CUES),
    "public_cue": _preceded_by_cue(PUBLIC_CUES),
}


def extract_features() -> str:
    """Return SQL that computes ``FEATURES`` for the candidate ``span`` as an array of doubles."""
    return f"array({', '.join(f'double({expr})' for expr in FEATURES.values())})"


def find_candidates(text: str) -> str:
    """Return SQL for the array of candidate spans in a text column. Null text gives an empty array.

    Each span has ``start`` and ``end`` in code points, ``byte_start`` and ``byte_end``, its
    ``kind`` and ``generator``, a ``certain`` flag, its ``value``, and the context ``before`` and
    ``after`` it.
    """
    prefiltered = (
        f"if({text} RLIKE {quoted(_PREFILTER_PATTERN)}, array({text}), array())"
    )
    span_arrays = ", ".join(
        _generate_spans("body", *entry) for entry in enumerate(GENERATORS)
    )
    return f"flatten(transform({prefiltered}, body -> concat({span_arrays})))"


def _generate_spans(text: str, generator_id: int, generator: CandidateGenerator) -> str:
    """Return SQL for one generator's spans.

    Matches alternate with gaps, so offsets are the prefix sums of their combined lengths.
    """
    pattern = quoted(generator.pattern)

    def end_offsets(length_fn: str) -> str:
        lengths = (
            f"transform(found, (value, i) -> {length_fn}(gaps[i]) + {length_fn}(value))"
        )
        return prefix_scan(lengths, "x + earlier")

    certain = let("span", "named_struct('value', value)", generator.certain)
    span = f"""named_struct(
        'start', ends[i] - length(value), 'end', ends[i],
        'byte_start', byte_ends[i] - octet_length(value), 'byte_end', byte_ends[i],
        'kind', {quoted(generator.kind)}, 'generator', {generator_id}, 'certain', {certain},
        'value', value,
        'before', right(gaps[i], {CONTEXT_CHARS}), 'after', left(gaps[i + 1], {CONTEXT_CHARS}))"""
    spans = f"transform(found, (value, i) -> {span})"
    with_offsets = let(
        "ends",
        end_offsets("length"),
        let("byte_ends", end_offsets("octet_length"), spans),
    )
    matches = f"filter(array(regexp_extract_all({text}, {pattern}, 0)), found -> size(found) > 0)"
    with_gaps = let("gaps", f"split({text}, {pattern})", with_offsets)
    nested_spans = f"transform({matches}, found -> {with_gaps})"
    return f"filter(flatten({nested_spans}), one -> one.certain OR length(one.value) >= {_MIN_CHARS})"
