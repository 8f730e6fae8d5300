"""Expressions that extract report links from email bodies and derive their ledger keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    exists,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring_index,
    transform,
)

from sortroom.functions.text import strip

# Matches a whitespace-delimited token containing an HTTP(S) scheme. The lookbehind anchors the
# search at the start of each token, which keeps it linear in the length of the body.
_LINK_TOKEN_PATTERN = r"(?U)(?<!\S)\S*?https?:\S*"


def extract_link_tokens(body: Column) -> Column:
    """Extract all whitespace-delimited tokens that contain ``http:`` or ``https:``."""
    return regexp_extract_all(body, lit(_LINK_TOKEN_PATTERN), 0)


def without_angle_brackets(token: Column) -> Column:
    return regexp_replace(token, r"\A<+|(?<!>)>++\z", "")


def extract_body_links(body: Column) -> Column:
    """Extract all links from a body, preserving order and duplicates."""
    return transform(extract_link_tokens(body), without_angle_brackets)


def first_text_link(text: Column) -> Column:
    """Return the first link in a plain-text body, or null."""
    return without_angle_brackets(regexp_substr(text, lit(_LINK_TOKEN_PATTERN)))


def extract_html_link(html: Column, pattern: Column) -> Column:
    """Extract the quoted URL from the first link token that contains the trimmed pattern, or null."""
    matching_tokens = F.filter(
        extract_link_tokens(html), lambda token: contains(token, strip(pattern))
    )
    return get(split(get(matching_tokens, 0), '"'), 1)


def bare_url(token: Column) -> Column:
    """Extract the URL from a link token, without the surrounding markup."""
    return regexp_substr(token, lit("""https?:[^"'<>]*"""))


def unwrap_body(html: Column) -> Column:
    """Remove the soft line breaks and ``<br>`` tags that mailers insert into long links."""
    return replace(replace(html, lit("=\r\n")), lit("<br>"))


def contains_any(text: Column, substrings: Column) -> Column:
    """Check whether ``text`` contains any element of the ``substrings`` array (case-sensitive)."""
    return coalesce(
        exists(substrings, lambda substring: contains(text, substring)), lit(False)
    )


def bundle_link(unwrapped: Column) -> Column:
    """Return the first space-separated link token that contains ``file``, or null."""
    tokens = split(unwrapped, " ")
    return get(
        F.filter(tokens, lambda token: token.contains("file") & token.rlike("https?:")),
        0,
    )


def url_file_key(url: Column) -> Column:
    """Return the text after the last slash as the file key.

    The query string is kept because it is often all that distinguishes one day's file from another.
    """
    return substring_index(url, "/", -1)


def dated_file_key(pattern: Column, sent_text: Column) -> Column:
    """Build a file key from the pattern and message timestamp, for URLs that do not identify the file."""
    return strip(concat(pattern, sent_text))


def drive_file_key(pattern: Column, sent_text: Column) -> Column:
    return concat(lower(pattern), sent_text)
