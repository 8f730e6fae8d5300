"""Generate synthetic labelled sentences to train the personal data detector when no annotated text is available.

Every value is generated from a format template, where ``#`` is a digit, ``?`` is a letter, ``^``
is a hexadecimal digit, and a trailing ``~`` is the Luhn check digit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from sortroom.llm.columns import nested_literal
from sortroom.llm.personal_data import luhn_remainder

DEFAULT_EXAMPLE_COUNT = 6_000

# Formats that count as personal data unless the preceding context indicates otherwise.
DISTINCTIVE_FORMATS = {
    "mailbox": (
        "????.?????@?????.com",
        "é???ü??.##@????#.?????.org",
        "????? [at] ????? [dot] com",
        "???(at)????.net",
    ),
    "network": (
        "1##.##.#.##",
        "1##[.]##[.]#[.]##",
        "2001:^^^:^^^^::^^^^",
        "2^^^:^^^^:^^:^^^^:^^^:^^^^:^^^^:^^^^",
    ),
    "payment": (
        "4##############~",
        "5### #### #### ###~",
        "4###-####-####-###~",
        "4###.####.####.###~",
        "37## ###### ####~",
        "################",
        "5### #### #### ####",
    ),
    "telephone": (
        "+1 (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ### #######",
    ),
    "identity": ("###-##-####",),
    "bank": (
        "DE## #### #### #### #### ##",
        "GB##BANK##############",
        "FR## #### #### #### #### #### ###",
    ),
}
# Formats that count as personal data only after a context cue.
AMBIGUOUS_FORMATS = {
    "mailbox": ("????? @ ?????.com",),
    "telephone": (
        "##########",
        "0## #### ####",
        "###-####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    "identity": ("#########", "### ## ####"),
    "birthday": ("19##-0#-1#", "1#/0#/19##", "#.#.20##"),
}
# Hard negatives that resemble personal data: times, amounts, years, versions, ISBNs and file names.
NEGATIVE_FORMATS = (
    "##:##:##",
    "^^::^^^",
    "9##.###.9##.###",
    "#.###.###",
    "#.#######",
    "0.################",
    "##.#########",
    "19##-20##",
    "19## 19## 20## 20##",
    "#######",
    "############",
    "###############",
    "## ## ## ### ## #",
    "978-#-###-#####-#",
    "?????@#x.png",
    "?????@#.#.#",
    "???? @ #.##",
    "20##-0#-1# 1#:##",
    "#.#.####.####",
)
CONTEXT_CUES = {
    "mailbox": ("mail me: ", "Contact ", "write to "),
    "network": ("IP ", "client address ", "logged in from "),
    "payment": ("card ", "Visa: ", "credit card number ", "Karte "),
    "telephone": (
        "call ",
        "Tel. ",
        "phone number: ",
        "my mobile is ",
        "Fax ",
        "téléphone ",
    ),
    "identity": ("SSN ", "social security number: ", "passport "),
    "bank": ("IBAN ", "account: ", "Konto "),
    "birthday": ("born ", "date of birth: ", "DOB ", "geboren am "),
}
NEGATIVE_CUES = (
    "order ",
    "Invoice no. ",
    "tracking number ",
    "ISBN ",
    "serial: ",
    "SKU ",
    "version ",
    "ticket #",
    "$",
)
UNITS = (" km", " USD", "%", " bytes", " EUR")
PREFIXES = (
    "",
    "Some ?????? ???? ",
    "??? ????? ????, ",
    "???? ????????.\n",
    "???????? ?? ??? ?????? ",
    "?? ## ???? (",
)
SUFFIXES = ("", ".", " ???? ??????", ", ??? ??", ".\n?????", ") ???", " ?? ##")
EXPIRY_DATES = (" 0#/2#", " 1# 2#", " 0#/20## ###")

_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.hexdigits[:16],
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = DEFAULT_EXAMPLE_COUNT
) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` and ``spans``, each with at most one personal data span."""

    def choose(options: Column, salt: str) -> Column:
        return options[pmod(xxhash64("id", lit(salt)), size(options)).cast("int")]

    cases = nested_literal(
        _build_cases(),
        "array<struct<kind string, format string, cues array<string>, tails array<string>>>",
    )
    case = col("case")
    samples = (
        spark.range(count)
        .withColumn("case", choose(cases, "case"))
        .select(
            case.kind.alias("kind"),
            _fill_template(choose(lit(list(PREFIXES)), "lead"), "lead").alias("lead"),
            choose(case.cues, "cue").alias("cue"),
            _fill_template(case.format, "value").alias("value"),
            _fill_template(choose(case.tails, "tail"), "tail").alias("tail"),
        )
    )
    check_digit = pmod(-luhn_remainder(translate("value", "~", "0")), lit(10)).cast(
        "string"
    )
    start = length("lead") + length("cue")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return samples.select(
        concat("lead", "cue", replace("value", lit("~"), check_digit), "tail").alias(
            "text"
        ),
        array_compact(array(when(col("kind").isNotNull(), span))).alias("spans"),
    )


def _build_cases() -> list[dict]:
    def make_case(
        kind: str | None,
        template: str,
        cues: tuple[str, ...] = ("",),
        suffixes: tuple[str, ...] = SUFFIXES,
    ) -> dict:
        return {"kind": kind, "format": template, "cues": cues, "tails": suffixes}

    cases = [
        make_case(None, template, cues)
        for template in NEGATIVE_FORMATS
        for cues in (("",), NEGATIVE_CUES)
    ]
    for kind, templates in DISTINCTIVE_FORMATS.items():
        for template in templates:
            resembles_order_id = kind in (
                "payment",
                "telephone",
                "identity",
            ) and not set(template) & set("~+(")
            cases += [
                make_case(kind, template),
                make_case(kind, template, CONTEXT_CUES[kind]),
            ]
            cases.append(
                make_case(None if resembles_order_id else kind, template, NEGATIVE_CUES)
            )
    valid_card_templates = (
        template for template in DISTINCTIVE_FORMATS["payment"] if "~" in template
    )
    cases += [
        make_case("payment", template, ("", *CONTEXT_CUES["payment"]), EXPIRY_DATES)
        for template in valid_card_templates
    ]
    for kind, templates in AMBIGUOUS_FORMATS.items():
        for template in templates:
            cases.append(make_case(kind, template, CONTEXT_CUES[kind]))
            cases += [
                make_case(None, template, suffixes=SUFFIXES + UNITS),
                make_case(None, template, NEGATIVE_CUES),
            ]
    return cases


def _fill_template(template: Column, salt: str) -> Column:
    alphabets = nested_literal(_ALPHABETS, "map<string, string>")

    def fill_placeholder(char: Column, index: Column) -> Column:
        alphabet = try_element_at(alphabets, char)
        offset = pmod(xxhash64("id", lit(salt), index), length(alphabet)).cast("int")
        return coalesce(substring(alphabet, offset + 1, lit(1)), char)

    return array_join(transform(split(template, ""), fill_placeholder), "")
