"""Expressions for cohort names and messaging spend."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, regexp_extract, struct, translate, when

# Matches type:week&day, with exactly one colon and exactly one ampersand after it.
_COHORT_NAME_PATTERN = r"\A[^:]*:([^:&]*)&([^:&]*)\z"


def is_cohort_name(name: Column) -> Column:
    return name.rlike(_COHORT_NAME_PATTERN)


def cohort_week(name: Column) -> Column:
    """Extract the week from a cohort name, preserving spaces."""
    return regexp_extract(name, _COHORT_NAME_PATTERN, 1)


def cohort_day(name: Column) -> Column:
    """Extract the day from a cohort name, removing all spaces."""
    return translate(regexp_extract(name, _COHORT_NAME_PATTERN, 2), " ", "")


def parse_cohort_name(name: Column) -> Column:
    """Parse a cohort name into ``week`` and ``day`` with a generator that emits no row for other names.

    Unlike a filter on the name, a generator is never pushed down below an aggregation. When applied
    after one, the regex therefore runs once per campaign instead of once per input row.
    """
    cohort_struct = struct(
        cohort_week(name).alias("week"), cohort_day(name).alias("day")
    )
    return inline(when(is_cohort_name(name), array(cohort_struct)))


def first_number(text: Column) -> Column:
    """Extract the first sequence of ASCII digits as an int, or null if absent or longer than nine digits."""
    return regexp_extract(text, r"\A[^0-9]*+([0-9]{1,9}+)(?![0-9])", 1).try_cast("int")


def compute_spend(volume: Column, unit_cost: Column) -> Column:
    """Multiply message volume by an exact decimal unit cost, truncating toward zero."""
    return (volume * unit_cost).cast("bigint")
