"""Classify pages by URL using host and path rules, falling back to a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    size,
    when,
)

from sortroom.llm.batches import decode_utf8, map_texts
from sortroom.llm.columns import (
    ascii_lower,
    nested_literal,
    empty_if_null,
    unique_column_name,
)

ALLOW, BLOCK = "allow", "block"

# Pornography, gambling, drug spam and piracy terms that rarely appear in other URLs.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirl",
    "camgirls",
    "casino",
    "casinos",
    "sportsbook",
    "viagra",
    "cialis",
    "warez",
    "keygen",
)
# Terms used by those sites and link farms, but also by legitimate sites. No single weight reaches the threshold.
SOFT_TERMS = {
    "adult": 1.5,
    "sex": 1.5,
    "nude": 1.5,
    "escort": 1.5,
    "dating": 1.0,
    "webcam": 1.0,
    "hot": 0.5,
    "x": 0.5,
    "bet": 1.5,
    "bets": 1.5,
    "betting": 1.5,
    "poker": 1.5,
    "slots": 1.5,
    "jackpot": 1.5,
    "bonus": 1.0,
    "win": 0.5,
    "pills": 1.5,
    "pharmacy": 1.0,
    "payday": 1.5,
    "loans": 1.0,
    "replica": 1.0,
    "cheap": 1.0,
    "free": 0.5,
    "crack": 1.5,
    "torrent": 1.5,
    "download": 0.5,
    "spam": 1.5,
    "ads": 1.0,
    "track": 1.0,
    "click": 1.0,
    "farm": 0.5,
}

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms that block a URL: any strict term, or two or more soft terms whose weights total at least ``soft_limit``."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    soft_limit: float = 2.0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``strict_terms``, ``soft_terms``, ``soft_weight`` and ``verdict``.

    The longest rule matching ``url`` sets the verdict, and block rules win ties. If no rule matches,
    the vocabulary is used. Terms count once each and are matched case-insensitively after percent-decoding.
    A match must not be adjacent to a letter, so ``sex`` does not match ``essex``.

    All rows are preserved, including duplicates, with no shuffle. A URL that is null or has no ``://``
    gets an empty host and path, and null or empty URLs are allowed. Long URLs are not truncated.
    Existing columns with the names above are overwritten.
    """
    vocabulary = vocabulary or UrlVocabulary()
    url = empty_if_null("url")
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    url_cols = {"host": ascii_lower(host), "path": path}
    rule_col_name = unique_column_name(pages, "fitting")
    terms_col_name = unique_column_name(pages, "terms")
    term_matches = map_texts(
        url,
        lambda: _build_term_matcher(vocabulary),
        "strict array<string>, soft array<string>, weight double",
    )

    rule = col(rule_col_name)
    terms = col(terms_col_name)
    blocked_by_terms = (size(terms.strict) > 0) | (
        (size(terms.soft) > 1) & (terms.weight >= vocabulary.soft_limit)
    )
    result_cols = {
        "rule": concat(rule.host, rule.path),
        "strict_terms": terms.strict,
        "soft_terms": terms.soft,
        "soft_weight": terms.weight,
        "verdict": coalesce(
            rule.verdict, when(blocked_by_terms, BLOCK).otherwise(ALLOW)
        ),
    }
    temp_cols = {
        rule_col_name: _longest_matching_rule(col("host"), col("path"), rules),
        terms_col_name: term_matches,
    }
    return (
        pages.withColumns(url_cols)
        .withColumns(temp_cols)
        .withColumns(result_cols)
        .drop(*temp_cols)
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    def matches_url(rule: Column) -> Column:
        host_matches = (host == rule.host) | host.endswith(concat(lit("."), rule.host))
        return host_matches & path.startswith(rule.path)

    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    records = [
        {"verdict": rule.verdict, "host": rule.host.lower(), "path": rule.path}
        for rule in sorted_rules
    ]
    return get(
        F.filter(
            nested_literal(
                records, "array<struct<verdict string, host string, path string>>"
            ),
            matches_url,
        ),
        0,
    )


def _build_term_matcher(
    vocabulary: UrlVocabulary,
) -> Callable[[list[bytes]], list[dict]]:
    """Build an Aho-Corasick matcher that finds all terms in one pass over a URL, regardless of vocabulary size."""
    strict_terms = {term.lower() for term in vocabulary.strict}
    weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}
    automaton = ahocorasick.Automaton()
    for term in strict_terms | weights.keys():
        automaton.add_word(term, term)
    automaton.make_automaton()

    def match_terms(url: bytes) -> dict:
        padded = f" {unquote(decode_utf8(url)).lower()} "
        matches = automaton.iter(padded, 1, len(padded) - 1) if len(automaton) else ()
        whole_words = {
            term
            for end, term in matches
            if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
        }
        soft_terms = sorted(whole_words - strict_terms)
        return {
            "strict": sorted(whole_words & strict_terms),
            "soft": soft_terms,
            "weight": sum(weights[term] for term in soft_terms),
        }

    return lambda urls: [match_terms(url) for url in urls]
