"""Detect and redact personal data (PII) using strict patterns and candidates scored by boosted trees.

Strict pattern matches are always reported. Broader candidate patterns produce many more spans, which
may overlap. The trees score each candidate on its format and context, and a calibrated threshold
per kind filters them. Inference is a single native Spark expression, with no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    forall,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from sortroom.llm import spans
from sortroom.llm.boosting import BoostedTrees
from sortroom.llm.columns import nested_literal, let, empty_if_null

# Quantifiers are possessive and matches are anchored to the start of a character run, so each pattern
# takes linear time and constant stack space on any input.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE_PATTERNS = (
    (
        "mailbox",
        r"(?i)(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++\x20?(?:@|[\[(]at[\])])\x20?"
        r"[\p{L}\p{N}-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\p{L}\p{N}-]++)++",
    ),
    ("network", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    ("network", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"),
    ("payment", r"(?<![0-9])[0-9]{4}([\x20.-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"),
    ("payment", r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{6}\1[0-9]{5}(?![0-9])"),
    (
        "telephone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    ),
    ("telephone", r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,14}(?![0-9])"),
    ("identity", r"(?<![0-9])[0-9]{3}([\x20-]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    (
        "bank",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[0-9]{1,3})?(?!\w)",
    ),
    (
        "birthday",
        r"(?<![0-9])(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])",
    ),
)
LEARNT_KINDS = tuple(dict.fromkeys(kind for kind, _ in CANDIDATE_PATTERNS))
KINDS = (*STRICT_PATTERNS, *LEARNT_KINDS)

# Each feature is a regex match count over the candidate, its preceding context or its following context.
FORMAT_FEATURES = (
    r"(?s).",
    r"[0-9]",
    r"[0-9]+",
    r"\p{L}",
    r"\x20",
    r"\.",
    r"-",
    r":",
    r"[+(]",
    r"^0",
    r"^[3-6]",
    r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])",
    r"(?<![0-9])(?:[3-9][0-9]{2}|2[6-9][0-9])(?![0-9])",
    r"(?:[0-9]|\.(?:png|jpe?g|gif|svg|webp))$",
)
BEFORE_FEATURES = (
    r"(?i)mail|contact|write to",
    r"(?i)\b(?:card|visa|amex|karte|carte|tarjeta)",
    r"(?i)\b(?:call|t[eé]l\b|t[eé]l[eé](?:ph|f)on|phone|mobil|fax)",
    r"(?i)\b(?:ssn|social security|passport|tax id)",
    r"(?i)\b(?:born|birth|dob\b|geboren|née? le|nacid[oa])",
    r"(?i)\b(?:order|invoice|tracking|isbn|serial|sku|version|ticket)\b\W*(?:(?:no|number|id)\W*)?\z",
    r"[#$€£]\z",
    r"[0-9][.,:/-]\z",
    r"[0-9]\)?\x20\z",
)
AFTER_FEATURES = (
    r"^[.,:/-][0-9]",
    r"^\x20[0-9]",
    r"^(?:%|\x20(?:km|kg|bytes|USD|EUR)\b)",
)

CONTEXT_LENGTH = 32
MASK = "[PERSONAL]"
MAX_TRAINING_CANDIDATES = 50_000

# Every strict and candidate pattern requires at least one of these characters.
_PREFILTER_PATTERN = r"[0-9@:\[(]"
_TREES, _TREE_DEPTH = 50, 6
_THRESHOLDS = np.linspace(0.1, 0.9, 17)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and the minimum probability for redacting a candidate of each of ``LEARNT_KINDS``."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_span_model(
    examples: DataFrame,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
    false_negative_cost: float = 2.0,
) -> SpanModel:
    """Train on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Candidates and their features are computed in Spark, and at most ``max_candidates`` are collected.
    Three quarters of the texts are used to fit the trees. The rest are held out for calibration and
    per-kind threshold tuning, where a false negative costs ``false_negative_cost`` times a false
    positive. A kind with no positive examples is never selected. Null texts and null spans are
    treated as empty.
    """

    def matches_candidate(span: Column) -> Column:
        return (
            (span.kind == col("kind"))
            & (span.start == col("start"))
            & (span.end == col("end"))
        )

    candidates = examples.select(
        xxhash64("text").alias("text_hash"),
        "spans",
        inline(_generate_candidates(empty_if_null("text"))),
    )
    labelled = candidates.withColumn(
        "label", coalesce(exists("spans", matches_candidate), lit(False))
    ).drop("spans")
    rows = (
        labelled.orderBy("text_hash", "start", "end", "kind", "label")
        .limit(max_candidates)
        .collect()
    )
    if not rows:
        return SpanModel(BoostedTrees([]), {})

    features = np.array([row.features for row in rows])
    labels = np.array([row.label for row in rows])
    kinds = np.array([row.kind for row in rows])
    held_out = np.array([row.text_hash % 4 == 0 for row in rows])
    trees = BoostedTrees.fit(
        features[~held_out], labels[~held_out], _TREES, _TREE_DEPTH
    )
    trees = trees.calibrated(features[held_out], labels[held_out])
    predictions = trees.predict(features)[:, None] >= _THRESHOLDS
    costs = np.where(labels[:, None], false_negative_cost * ~predictions, predictions)
    # Break ties by distance to the optimal threshold for a perfectly calibrated model.
    tiebreaker = np.abs(_THRESHOLDS - 1 / (1 + false_negative_cost))
    thresholds = {}
    for kind in sorted(set(kinds[labels])):
        kind_costs = costs[held_out & (kinds == kind)].sum(axis=0)
        thresholds[str(kind)] = float(
            _THRESHOLDS[np.lexsort((tiebreaker, kind_costs))[0]]
        )
    return SpanModel(trees, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``personal_data`` column with the spans detected in ``text``, sorted by ``KINDS`` order, then by start.

    Each span has ``kind``, ``start``, ``end`` and ``probability``. Strict spans are always reported,
    with probability 1. A selected candidate is reported unless it is contained in another span.

    All rows are preserved, including duplicates. Null or empty texts have no spans, and long texts
    are not truncated. An existing ``personal_data`` column is overwritten.
    """
    return docs.withColumn(
        "personal_data", _find_personal_data_spans(empty_if_null("text"), model)
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel, mask: str = MASK
) -> DataFrame:
    """Mask the spans that ``find_personal_data`` detects in ``text``. All other data, including null texts, is unchanged."""
    return docs.withColumn(
        "text",
        spans.replace_spans(
            col("text"), _find_personal_data_spans(empty_if_null("text"), model), mask
        ),
    )


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn checksum (mod 10) of the digits in a string, which is 0 for a valid number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit > 4, 2 * digit - 9)
            .otherwise(2 * digit)
        )

    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0)).cast("array<int>")
    return aggregate(
        transform(digits, luhn_term), lit(0), lambda acc, x: (acc + x) % 10
    )


def _find_personal_data_spans(text: Column, model: SpanModel) -> Column:
    thresholds = nested_literal(model.thresholds, "map<string, double>")
    scored = transform(
        _generate_candidates(text),
        lambda span: _make_span(
            span.kind, span, model.trees.probability(span.features)
        ),
    )
    selected = F.filter(
        scored, lambda span: span.probability >= try_element_at(thresholds, span.kind)
    )
    all_spans = concat(
        *(_find_strict_spans(text, kind) for kind in STRICT_PATTERNS), selected
    )
    deduplicated = spans.drop_contained(
        all_spans, is_firm=lambda span: span.kind.isin(*STRICT_PATTERNS)
    )
    sorted_spans = spans.sort_by(
        deduplicated,
        lambda span: [array_position(lit(list(KINDS)), span.kind), span.start],
    )
    return when(text.rlike(_PREFILTER_PATTERN), sorted_spans).otherwise(array())


def _find_strict_spans(text: Column, kind: str) -> Column:
    def is_valid(match: Column) -> Column:
        num_digits = length(regexp_replace(match.value, "[^0-9]", ""))
        if kind == "ip":
            return forall(
                split(match.value, r"\."), lambda octet: octet.try_cast("int") <= 255
            )
        if kind == "card":
            return num_digits.between(13, 19) & (luhn_remainder(match.value) == 0)
        return num_digits.between(9, 15) if kind == "phone" else lit(True)

    valid_matches = F.filter(spans.matches(text, STRICT_PATTERNS[kind]), is_valid)
    return transform(
        valid_matches, lambda match: _make_span(lit(kind), match, lit(1.0))
    )


def _generate_candidates(text: Column) -> Column:
    """Return an array of candidate spans, each with ``kind``, ``start``, ``end`` and ``features``."""

    def find_matches(spec: Column) -> Column:
        matches = spans.matches(text, spec.pattern)
        return transform(matches, lambda match: match.withField("kind", spec.kind))

    def add_features(matches: Column) -> Column:
        def extract_with_context(
            slice_text: Callable[[Column, Column], Column],
        ) -> Column:
            return transform(
                matches, lambda match: _extract_features(match, slice_text)
            )

        return when(
            size(matches) > 0, spans.with_text_slicer(text, extract_with_context)
        ).otherwise(array())

    pattern_specs = [
        {"kind": kind, "pattern": pattern} for kind, pattern in CANDIDATE_PATTERNS
    ]
    matches_by_pattern = transform(
        nested_literal(pattern_specs, "array<struct<kind string, pattern string>>"),
        find_matches,
    )
    return let(flatten(matches_by_pattern), add_features)


def _extract_features(
    match: Column, slice_text: Callable[[Column, Column], Column]
) -> Column:
    def count_matches(patterns: tuple[str, ...]) -> Callable[[Column], Column]:
        return lambda text: array(
            *(regexp_count(text, lit(pattern)) for pattern in patterns)
        )

    flags = [
        *(match.kind == kind for kind in LEARNT_KINDS),
        luhn_remainder(match.value) == 0,
    ]
    features = concat(
        array(*flags).cast("array<int>"),
        let(match.value, count_matches(FORMAT_FEATURES)),
        let(
            slice_text(match.start - CONTEXT_LENGTH, match.start),
            count_matches(BEFORE_FEATURES),
        ),
        let(
            slice_text(match.end, match.end + CONTEXT_LENGTH),
            count_matches(AFTER_FEATURES),
        ),
    )
    fields = {
        "kind": match.kind,
        "start": match.start,
        "end": match.end,
        "features": features.cast("array<double>"),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _make_span(kind: Column, match: Column, probability: Column) -> Column:
    bounds = match.start.alias("start"), match.end.alias("end")
    return struct(kind.alias("kind"), *bounds, probability.alias("probability"))
