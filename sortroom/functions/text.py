"""String and numeric expressions. Invalid input returns null, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat,
    contains,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_substr,
    size,
    transform,
    translate,
    when,
)

MISSING_TEXT = "nan"

_WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def quoted(name: str) -> str:
    """Quote a column name as an identifier that can safely contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes the space character."""
    return btrim(text, lit(_WHITESPACE))


def empty_if_null(text: Column) -> Column:
    return coalesce(text, lit(""))


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return ``text`` if it fully matches ``pattern``, otherwise null."""
    return regexp_substr(text, lit(rf"\A(?:{pattern})\z"))


def contains_ignoring_case(text: Column, substring: Column) -> Column:
    """Check for a literal substring, ignoring case. ``_`` and ``%`` are not wildcards; null never matches."""
    return coalesce(contains(lower(text), lower(substring)), lit(False))


def are_unique_ignoring_case(names: Column, reserved: str) -> Column:
    """Check that the lowercased names are non-empty, unique and different from the reserved name."""
    all_names = concat(transform(names, lambda name: lower(name)), lit(["", reserved]))
    return size(array_distinct(all_names)) == size(all_names)


def parse_count(text: Column) -> Column:
    """Parse an integer, including one exported as a float such as ``12.0``."""
    return regexp_extract(text, r"\A(-?[0-9]{1,18})(?:\.0)?\z", 1).try_cast("bigint")


def parse_amount(text: Column) -> Column:
    """Parse an amount such as ``1,204.50``, rounding half away from zero to two decimal places."""
    without_commas = translate(text, ",", "")
    # Rounding depends only on the third decimal place, so drop any further digits before the cast.
    number_text = regexp_extract(
        without_commas, r"\A(-?[0-9]++(?:\.[0-9]{1,3})?)[0-9]*\z", 1
    )
    return number_text.try_cast("decimal(18,2)")


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning null unless the divisor is positive."""
    return when(divisor > 0, dividend.cast("double") / divisor)
