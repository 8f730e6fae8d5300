"""Expressions that parse the top-level headers of a raw email message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    substring_index,
    when,
)

from sortroom.functions.text import null_if_empty, empty_if_null, strip

_HEADER_LINE_PATTERN = r"(?:[!-9;-~]*+:|[ \t]|From )[^\n]*+\n"
_QUOTED_NAME_OR_COMMENT = r'(?<!\\)"(?:[^"\\]++|\\.)*+"(?!@)|\([^()]*+\)'


def extract_header_block(raw_message: Column) -> Column:
    """Extract the text before the first empty line. The body is removed bytewise, before any regex runs."""
    return substring_index(
        substring_index(raw_message.cast("string"), "\n\r\n", 1), "\n\n", 1
    )


def extract_header_value(header_block: Column, name: str) -> Column:
    """Extract the unfolded value of the first header called ``name``, or an empty string if absent.

    ``header_block`` is the output of ``extract_header_block``. The search is case-insensitive,
    proceeds line by line and stops at the first non-header line.
    """
    name_pattern = f"(?i:{name}):"
    folded_value = regexp_extract(
        header_block,
        rf"\A(?:(?!{name_pattern}){_HEADER_LINE_PATTERN})*+{name_pattern}([^\n]*+(?:\n[ \t][^\n]*+)*+)",
        1,
    )
    return replace(replace(folded_value, lit("\r\n")), lit("\n"))


def bare_address(sender: Column) -> Column:
    """Extract the lowercased email address from a From header, without display name or comments."""
    cleaned_sender = regexp_replace(sender, _QUOTED_NAME_OR_COMMENT, "")
    bracketed = regexp_substr(cleaned_sender, lit(r"(?<=<)[^<>]*+(?=>[^<]*+\z)"))
    unbracketed = regexp_substr(
        cleaned_sender, lit(r"(?<![^\s,;<>])[^\s,;<>@]*+@[^\s,;<>]*")
    )
    local_part = when(~cleaned_sender.contains("<"), cleaned_sender)
    return null_if_empty(lower(strip(coalesce(bracketed, unbracketed, local_part))))


def extract_address_domain(address: Column) -> Column:
    """Extract the domain after the last ``@``, or an empty string if there is none."""
    return empty_if_null(when(address.contains("@"), substring_index(address, "@", -1)))
