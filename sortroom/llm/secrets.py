"""Find and mask credentials, by fixed patterns and by the entropy of strings that look random.

Everything is one native expression on the text, so a scan needs neither a shuffle nor Python.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    get,
    instr,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from sortroom.llm import spans
from sortroom.llm.columns import nested_literal, index_range, let, empty_if_null


@dataclass(frozen=True)
class SecretPattern:
    """A match is a secret if its group ``value_group``, which ends the match, has ``least_length`` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    least_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A run of ``alphabet`` is a secret if some ``window`` characters of it have ``least_bits`` of entropy each."""

    alphabet: str
    window: int
    least_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
ENTROPY = "entropy"
KINDS = (*(known.kind for known in PATTERNS), ENTROPY)

# Hexadecimal, base32 and base64. Each limit is about two standard deviations below a random window's entropy.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=24, least_bits=3.1),
    CharacterClass(string.ascii_uppercase + "234567", window=24, least_bits=3.6),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, least_bits=3.95
    ),
)

# Strings that are varied without being secret: numbers, UUIDs, names or paths made of words,
# integrity digests, placeholders and spelled-out alphabets.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(?:[A-Z]?[a-z]{2,}+|(?:[A-Z]++|[a-z]?[0-9]++|[a-z])(?![A-Za-z])|[+/_-])++$",
    r"^sha(256|384|512)-",
    r"(?i)example|placeholder|changeme|dummy|xxxxxx",
    r"(?i)abcdefgh|01234567",
)

MASK = "[SECRET]"


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: the spans of ``text`` that hold one, by start and then in the order of ``KINDS``.

    A span has ``kind``, ``start``, ``end``, and ``value_start``, where the secret begins after a
    name such as ``token =``. Pattern spans are always reported. An entropy span is reported unless
    another span covers it or a regular expression of ``allow_list`` is found in its string.

    Every row is kept, repeats included. A null or empty text has no spans, a long one is scanned
    whole, and an existing column ``secrets`` is replaced.
    """
    return docs.withColumn(
        "secrets", _find_secret_spans(empty_if_null("text"), classes, allow_list)
    )


def mask_secrets(
    docs: DataFrame,
    mask: str = MASK,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace in ``text`` the values that ``find_secrets`` finds. All else stays, null texts included."""
    values = transform(
        _find_secret_spans(empty_if_null("text"), classes, allow_list),
        lambda span: struct(span.value_start.alias("start"), span.end.alias("end")),
    )
    return docs.withColumn("text", spans.replace_spans(col("text"), values, mask))


def max_window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """The highest Shannon entropy, in bits a character, among the windows of a string of ``alphabet``.

    With counts c the entropy is log2(window) - sum(c log2 c) / window. A step changes two counts,
    so the sum is corrected instead of being recomputed. Null for a string shorter than the window.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 2)]
    gain = nested_literal(
        [after - before for before, after in zip(terms, terms[1:])], "array<double>"
    )

    def state(counts: Column, total: Column, least: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), least.alias("least")
        )

    def slide_over(symbols: Column) -> Column:
        def step(before: Column, at: Column) -> Column:
            entering = symbols[at]
            leaving = coalesce(get(symbols, at - window), lit(-1))
            lost = when(leaving < 0, 0.0).otherwise(gain[before.counts[leaving] - 1])
            total = before.total + when(entering == leaving, 0.0).otherwise(
                gain[before.counts[entering]] - lost
            )
            counts = transform(
                before.counts,
                lambda count, symbol: count
                + (symbol == entering).cast("int")
                - (symbol == leaving).cast("int"),
            )
            return state(
                counts, total, when(at >= window - 1, F.least(before.least, total))
            )

        empty = state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None).cast("double")
        )
        return aggregate(
            index_range(size(symbols)),
            empty,
            step,
            lambda last: math.log2(window) - last.least / window,
        )

    return let(
        transform(split(value, ""), lambda letter: instr(lit(alphabet), letter) - 1),
        slide_over,
    )


def _find_secret_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    found = [_find_pattern_spans(text, known) for known in PATTERNS]
    if classes:
        found.append(_find_entropy_spans(text, classes, allow_list))
    distinct = spans.drop_contained(
        concat(*found), is_firm=lambda span: span.kind != ENTROPY
    )
    return spans.sort_by(
        distinct, lambda span: [span.start, array_position(lit(list(KINDS)), span.kind)]
    )


def _find_pattern_spans(text: Column, known: SecretPattern) -> Column:
    def as_span(match: Column) -> Column:
        value_length = length(
            regexp_extract(match.value, known.pattern, known.value_group)
        )
        return _make_span(known.kind, match.start, match.end, match.end - value_length)

    found = transform(spans.matches(text, known.pattern), as_span)
    return F.filter(
        found, lambda span: span.end - span.value_start >= known.least_length
    )


def _find_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """The text is searched once, for runs of any class. Each class then looks only at those candidates."""

    def runs(within: Column, alphabet: str, least_length: int) -> Column:
        letters = re.escape("".join(sorted(set(alphabet))))
        found = spans.matches(within, f"[{letters}]{{{least_length},}}")
        allowed = "|".join(f"(?:{pattern})" for pattern in allow_list)
        return (
            F.filter(found, lambda run: ~run.value.rlike(allowed))
            if allow_list
            else found
        )

    def random_runs(candidate: Column, kind: CharacterClass) -> Column:
        varied = F.filter(
            runs(candidate.value, kind.alphabet, kind.window),
            lambda run: max_window_entropy(run.value, kind.alphabet, kind.window)
            >= kind.least_bits,
        )
        offset = candidate.start
        return transform(
            varied,
            lambda run: _make_span(
                ENTROPY, offset + run.start, offset + run.end, offset + run.start
            ),
        )

    candidates = runs(
        text,
        "".join(kind.alphabet for kind in classes),
        min(kind.window for kind in classes),
    )
    return flatten(
        transform(
            candidates,
            lambda found: concat(*(random_runs(found, kind) for kind in classes)),
        )
    )


def _make_span(kind: str, start: Column, end: Column, value_start: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        start.alias("start"),
        end.alias("end"),
        value_start.alias("value_start"),
    )
