"""Expressions that derive table and column names from archive paths and raw headers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    transform,
    translate,
    when,
)

from sortroom.functions.text import empty_if_null, strip

# The column that stores the message timestamp in every destination table.
TIMESTAMP_COLUMN = "updated_datetime"

# Sanitization rules for bundle member headers: characters to remove, digits to spell out, the
# header of an exported row index, and the substring that identifies free-text columns.
DELETED_CHARACTERS = "!#$%^&*()[]-:₹,'/"
DIGIT_WORDS = {"1": "one", "2": "two"}
INDEX_HEADER = "Unnamed: 0"
FREE_TEXT_MARKER = "Message"


def member_source_name(path: Column) -> Column:
    """Derive an archive member's table name, or an empty string if its file name has no underscore.

    For example, ``flows/Cart_-_Drop_EMAIL_20240110.csv`` becomes ``Cart_Drop_EMAIL``.
    """
    base_name = substring_index(replace(path, lit("-_")), "/", -1)
    return regexp_extract(substring_index(base_name, ".", 1), r"(?s)\A(.*)_", 1)


def sanitized_name(raw_name: Column, spell_digits: bool = True) -> Column:
    """A warehouse column name: ``30 Day Sales (₹)`` gives ``_30_Day_Sales_``."""
    name = translate(strip(raw_name), " " + DELETED_CHARACTERS, "_")
    for digit, word in DIGIT_WORDS.items() if spell_digits else ():
        name = replace(name, lit(digit), lit(word))
    return regexp_replace(name, r"\A(?=\p{Nd})", "_")


def sanitize_member_column_names(header: Column, spell_digits: bool = True) -> Column:
    """The sanitized name of each header cell; null for index and free-text columns."""

    def sanitize_header_cell(cell: Column, index: Column) -> Column:
        raw_name = empty_if_null(cell)
        is_index = ((index == 0) & (raw_name == "")) | (raw_name == INDEX_HEADER)
        should_keep = ~is_index & ~raw_name.contains(FREE_TEXT_MARKER)
        return when(should_keep, sanitized_name(raw_name, spell_digits))

    return transform(header, sanitize_header_cell)


def make_names_unique(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Resolve case-insensitive column name collisions by appending numeric suffixes.

    ``a, A, a`` becomes ``a, A_2, a_3``. Appending more names never changes the earlier ones.
    """
    used_names = {name.lower() for name in reserved}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
