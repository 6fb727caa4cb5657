"""Parse flags and experiment arms from a snapshot's loosely quoted JSON properties.

Single quotes are treated as double quotes, and the result must be exactly one strict JSON object.
A flag's name is its key with leading and trailing ``$`` stripped. If several keys map to the same
name, the last one is kept.

Most jobs need only the experiments, and shuffle them as an *assignment*: a compact string such as
``exp_a=1,exp_b=f,exp_c=,``. It lists URL-encoded names in source order, each with an arm code:
``0`` or ``f`` for control, empty for no valid value, and anything else for treatment. Decoding is
deferred until snapshots have been aggregated by user.
"""

from armwise.functions.sql import let, quoted

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_flags(text: str, prefix: str = "") -> str:
    """Parse the flags whose names start with ``prefix`` into ``array<struct<name, value>>``.

    Returns null for malformed text. Booleans are unchanged, numbers are true if their absolute
    value is at least 1, integer strings are true if nonzero, and all other values are null.
    """
    return _extract_flags(text, prefix, f"{_parse_boolean('member.value')} AS value")


def parse_variants(text: str, prefix: str) -> str:
    """Build an assignment that treats each variant as its own experiment, such as ``2:exp_a``.

    The variant is the flag's integer value. It is left blank if it overflows a bigint.
    """
    fields = f"{_parse_boolean('member.value')} AS value, {_parse_variant('member.value')} AS variant"
    valid_flags = f"filter({_extract_flags(text, prefix, fields)}, flag -> flag.value IS NOT NULL)"
    item = "url_encode(concat_ws('', flag.variant, ':', flag.name)) || '=1,'"
    return f"array_join(transform({valid_flags}, flag -> {item}), '')"


def parse_assignment(text: str, prefix: str) -> str:
    """Parse a snapshot's assignment, returning null if the text is malformed.

    Nearly all inputs are flat objects with simple values. A regex fast path validates and rewrites
    those in less than half the JSON parser's time; all other inputs fall back to the parser.
    """
    item = "concat_ws('', url_encode(flag.name), '=', string(int(flag.value)), ',')"
    fallback = f"array_join(transform({parse_flags(text, prefix)}, flag -> {item}), '')"
    is_full_match = f"endswith({text}, '}}') AND endswith(rewritten, '=,')"
    trimmed = "string(left(binary(rewritten), octet_length(rewritten) - 2))"
    return let(
        "rewritten",
        f"regexp_replace({text}, {quoted(_flat_object_pattern(prefix))}, '$1=$2$3,')",
        f"if({is_full_match}, {trimmed}, {fallback})",
    )


def is_enrolled(assignment: str) -> str:
    """Check whether any experiment in the assignment has a valid arm."""
    return f"if(contains({assignment}, '=,'), size({extract_arms(assignment)}) > 0, {assignment} <> '')"


def encoded_experiment_names(assignment: str) -> str:
    """Return the distinct URL-encoded experiment names, including those without a valid arm."""
    items = f"array_remove(split({assignment}, ','), '')"
    return f"array_distinct(transform({items}, item -> substring_index(item, '=', 1)))"


def extract_arms(assignment: str) -> str:
    """Return the valid arms as ``array<struct<experiment, arm>>``: 0 is control, 1 is treatment."""
    return f"filter({_decode_assignment(assignment)}, entry -> entry.arm IS NOT NULL)"


def intersect_arms(assignments: str) -> str:
    """Return the arms common to all assignments in an array."""
    return f"""aggregate(
        transform({assignments}, one -> {extract_arms("one")}),
        cast(NULL AS array<struct<experiment: string, arm: int>>),
        (common, own) -> coalesce(array_intersect(common, own), own)
    )"""


def flatten_arms(assignments: str) -> str:
    """Return the arms of all assignments in an array, keeping duplicates."""
    return f"flatten(transform({assignments}, one -> {extract_arms('one')}))"


def arm_labels(arms: str) -> str:
    """Format arms as labels such as ``exp_a=1``, sorted by experiment name."""
    return (
        f"transform(sort_array({arms}), entry -> entry.experiment || '=' || entry.arm)"
    )


def format_assignment(assignment: str) -> str:
    """Format an assignment for display, such as ``exp_a=1,exp_b=0``."""
    return f"array_join({arm_labels(extract_arms(assignment))}, ',')"


def _extract_flags(text: str, prefix: str, fields: str) -> str:
    name = "btrim(substr(member.key, 2), '$')"
    members = _parse_json_members(text)
    if prefix:
        members = f"filter({members}, member -> startswith({name}, {quoted(prefix)}))"
    return _deduplicate_keep_last(
        f"transform({members}, member -> ({name} AS name, {fields}))", "name"
    )


def _parse_json_members(text: str) -> str:
    """Parse an object into string key-value pairs, prefixing every JSON string with a space.

    Spark's parser returns the same result for ``1.0`` and ``"1.0"``, and ignores trailing content.
    Inserting a space after every unescaped quote distinguishes strings from other values. It also
    prevents the input from producing the key ``end``, so a sentinel object with that key confirms
    that there was no trailing content.
    """
    for old, new in (('"', '" '), ("'", '" '), ('\\" ', '\\"')):
        text = f"replace({text}, {quoted(old)}, {quoted(new)})"
    document = f"""'[' || {text} || ',{{"end":""}}]'"""
    return let(
        "objects",
        f"from_json({document}, 'array<map<string, string>>', {_STRICT_JSON_OPTIONS})",
        "if(get(objects, 1)['end'] IS NULL, NULL, map_entries(get(objects, 0)))",
    )


def _parse_boolean(value: str) -> str:
    # The JSON parser returns a number that overflows a double as "Infinity", including the quotes.
    return rf"""CASE
        WHEN {value} IN ('true', 'false') THEN {value} = 'true'
        WHEN NOT startswith({value}, ' ') THEN abs(try_cast(btrim({value}, '"') AS double)) >= 1
        WHEN {value} RLIKE r'\A\s*+[+-]?[0-9]++\s*+\z' THEN {value} RLIKE '[1-9]'
    END"""


def _parse_variant(value: str) -> str:
    """Convert a value accepted by ``_parse_boolean`` to an integer, truncating toward zero."""
    return f"""CASE
        WHEN {value} IN ('true', 'false') THEN bigint({value} = 'true')
        WHEN {value} NOT RLIKE '[.eE]'
            THEN try_cast(regexp_extract({value}, '-?[0-9]+', 0) AS bigint)
        ELSE try_cast(nullif(try_cast({value} AS double), {2**63}D) AS bigint)
    END"""


def _flat_object_pattern(prefix: str) -> str:
    """Build a regex whose successive matches end at each experiment, then at the closing brace."""
    quote = "[\"']"
    key_start = rf"(?:\A\{{|(?!\A), ?){quote}\$*"
    rest_of_string = rf"""[^"'\\\x00-\x1f]*{quote}"""
    integer = "0|[1-9][0-9]*"
    value = rf"{quote}{rest_of_string}|-?(?:{integer})(?:\.[0-9]+)?|true|false|null"
    other_member = rf"{key_start}(?!\$|\Q{prefix}\E){rest_of_string}: ?(?:{value})"
    arm_code = (
        rf"{quote}(?:([0-9])|[A-Za-z]*){quote}|null|(?=(.))(?:{integer}|true|false)"
    )
    experiment_member = rf"{key_start}(?=\Q{prefix}\E)(\w+){quote}: ?(?:{arm_code})"
    return rf"\G(?:{other_member})*+(?:{experiment_member}|(?!\A)\}}\z)"


def _decode_assignment(assignment: str) -> str:
    entry = """struct(
        url_decode(substring_index(item, '=', 1)) AS experiment,
        if(item LIKE '%=', NULL, if(item LIKE '%=0' OR item LIKE '%=f', 0, 1)) AS arm
    )"""
    items = f"array_remove(split({assignment}, ','), '')"
    return _deduplicate_keep_last(f"transform({items}, item -> {entry})", "experiment")


def _deduplicate_keep_last(structs: str, key: str) -> str:
    """Deduplicate an array of structs by the ``key`` field, keeping the last occurrence."""
    keys = f"structs.{key}"
    is_last = (
        f"NOT array_contains(slice({keys}, place + 2, size(structs)), candidate.{key})"
    )
    deduplicated = f"filter(structs, (candidate, place) -> {is_last})"
    are_unique = f"size(array_distinct({keys})) = size(structs)"
    return let("structs", structs, f"if({are_unique}, structs, {deduplicated})")
