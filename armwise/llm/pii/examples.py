"""Synthetic labelled sentences used to train the default model.

They cover formats and context keywords but do not reflect the distribution of any real corpus. If
annotated documents are available, pass those to ``fit_model`` instead.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from armwise.functions.sql import map_from_exprs, expr_columns, quoted, quoted_array
from armwise.llm.pii.candidates import PRIVATE_CUES, PUBLIC_CUES

# Each wildcard in a template is replaced by a random character from its alphabet.
_WILDCARDS = {
    "#": digits,
    "%": digits + "abcdef",
    "~": ascii_lowercase,
    "^": ascii_uppercase,
    "*": digits + ascii_letters,
}

# PII unless preceded by a cue such as "order".
_PII_TEMPLATES = {
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ],
    "iban": [
        "^^## #### #### #### #### ##",
        "^^####################",
        "^^##^^^^##############",
    ],
    "ip": ["2###:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%", "2###:%%%::%%%%:%%%:%%%%"],
    "national_id": ["###-##-####"],
    "phone": [
        "(###) ###-####",
        "+# (###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
    ],
    "secret": [
        "~~_~~~~_^#**********************",
        "~~~_^#**********************************",
    ],
}
# PII regardless of context.
_ALWAYS_PII_TEMPLATES = {
    "email": [
        "~~~~~ [at] ~~~~~~ [dot] ~~~",
        "~~~.~~~~##(at)~~~~~.~~",
        "~~~~[at]~~~~.~~~",
    ]
}
# PII only when preceded by a cue such as "token".
_BENIGN_TEMPLATES = {
    "national_id": ["### ## ####"],
    "secret": ["%" * 32, "%" * 40, "%" * 64],
}
# Never PII: dates, times, amounts, versions, product codes and slugs.
_NEVER_PII_TEMPLATES = [
    "20##-0#-1#",
    "20##-0#-1# 1#:3#:2#",
    "1#:3#:2#",
    "19##-20##",
    "19## 19## 20##",
    "# ### ###",
    "## ### ###",
    "###.###.###",
    "#.###.###.9##",
    "1#.#.####.###",
    "0.################",
    "#######",
    "##########",
    "1############",
    "########################",
    "978-#-###-#####-#",
    "## ## ## ## ## ## ## ##",
    "# # # # # # # # # #",
    "+#.######",
    "+## ### ###",
    "^^##^^^^####",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~~~~~-~~~-~~~~~~~-20##-~~~~",
    "~~~~~~_~~~~~~~~_~~~~_v#",
]
_CUE_SEPARATORS = [" ", ": ", " no. ", " number ", " is ", ' = "', "=", " #"]
# The last two make permissive patterns overmatch into an adjacent number.
_SUFFIXES = [" ", " ", ". ", ", ", '" ', "\n", "! ", " 9##.##.###.##", " ##########"]


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 12_000
) -> DataFrame:
    """Generate deterministic example sentences as ``text``, with their labelled PII ``spans``."""
    cases = [
        (template, None, cue)
        for template in _NEVER_PII_TEMPLATES
        for cue in ["none", "private", "public"]
    ]
    for templates, positive_cues in [
        (_ALWAYS_PII_TEMPLATES, {"none", "private", "public"}),
        (_PII_TEMPLATES, {"none", "private"}),
        (_BENIGN_TEMPLATES, {"private"}),
    ]:
        cases += [
            (template, kind if cue in positive_cues else None, cue)
            for kind in templates
            for template in templates[kind]
            for cue in ["none", "private", "public"]
        ]
    templates, kinds, cues = (
        [value or "" for value in column] for column in zip(*cases)
    )

    def get_case_value(values: list[str]) -> str:
        return f"{quoted_array(values)}[int(id % {len(cases)})]"

    def sample_value(values: list[str], salt: str) -> str:
        return f"{quoted_array(values)}[pmod(hash(id, '{salt}'), {len(values)})]"

    def fill_template(template: str, salt: str) -> str:
        alphabet = f"{map_from_exprs({wildcard: quoted(chars) for wildcard, chars in _WILDCARDS.items()})}[sign]"
        random_char = f"substr({alphabet}, 1 + pmod(hash(id, i, '{salt}'), length({alphabet})), 1)"
        return f"array_join(transform(split({template}, ''), (sign, i) -> nvl({random_char}, sign)), '')"

    cue = f"""CASE {get_case_value(cues)}
        WHEN 'private' THEN {sample_value(PRIVATE_CUES, "cue")} || {sample_value(_CUE_SEPARATORS, "link")}
        WHEN 'public' THEN {sample_value(PUBLIC_CUES, "cue")} || {sample_value(_CUE_SEPARATORS, "link")}
        ELSE '' END"""
    prefix = sample_value(
        ["", "^~~~~ ~~ ~~~~~~ ", "~~~~~~, ~~~~. ", "~~~~~: ", "~~ ~~~~~\n"], "opening"
    )
    parts = spark.range(0, n_examples, numPartitions=2).withColumns(
        expr_columns(
            kind=get_case_value(kinds),
            before=f"{fill_template(prefix, 'before')} || {cue}",
            value=fill_template(get_case_value(templates), "value"),
            after=fill_template(
                f"{sample_value(_SUFFIXES, 'ending')} || ' ~~~~ ~~~~~~.'", "after"
            ),
        )
    )
    span = "named_struct('kind', kind, 'start', length(before), 'end', length(before || value))"
    return parts.selectExpr(
        "before || value || after AS text",
        f"filter(array({span}), one -> one.kind <> '') AS spans",
    )
