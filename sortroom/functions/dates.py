"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    convert_timezone,
    date_format,
    expr,
    floor,
    format_string,
    from_csv,
    lit,
    map_from_arrays,
    minute,
    regexp_replace,
    second,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    try_element_at,
    try_make_timestamp_ntz,
    unix_micros,
    unix_seconds,
    upper,
    when,
    zeroifnull,
)

from sortroom.functions.text import full_match_or_null

MONTHS = [
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
]

# UTC offsets in hours for the zone names in RFC 2822 section 4.3. Other names are treated as UTC.
ZONE_OFFSET_HOURS = {
    "EDT": -4,
    "EST": -5,
    "CDT": -5,
    "CST": -6,
    "MDT": -6,
    "MST": -7,
    "PDT": -7,
    "PST": -8,
}

# Possessive quantifiers prevent catastrophic backtracking on long headers.
_MAIL_DATE_PATTERN = (
    r"(?s)\A\s*+(?:[A-Z]++\s*+,?\s*+)?"
    r"([0-9]{1,2})[\s-]++([A-Z]{3})[A-Z]*+[\s-]++([0-9]{4}|[0-9]{2})\s++"
    r"([0-9]{1,2}):([0-9]{2})(?::([0-5][0-9]))?\s*+"
    r"(?:([+-])([01][0-9]|2[0-3]):?([0-5][0-9]))?\s*+([A-Z]*+)\s*+\z"
)
_MAIL_DATE_FIELDS = (
    "day int, month string, year int, hour int, minute int, second int,"
    " sign string, offset_hours int, offset_minutes int, zone string"
)


def iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return full_match_or_null(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}").try_cast(
        "date"
    )


def parse_iso_or_day_first_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``dd/MM/yyyy`` date, returning null if it is invalid."""
    return iso_date(
        regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    )


def format_month(date: Column) -> Column:
    return date_format(date, "yyyy-MM")


def parse_mail_date(header: Column) -> Column:
    """Parse an RFC 2822 date into a struct whose fields are all null if parsing fails.

    Weekday, seconds, zone and comments are optional.
    """
    normalized = upper(regexp_replace(header, r"\([^()]*\)", " "))
    fields_csv = regexp_replace(
        normalized, rf"{_MAIL_DATE_PATTERN}|\A.+", "$1,$2,$3,$4,$5,$6,$7,$8,$9,$10"
    )
    return from_csv(fields_csv, _MAIL_DATE_FIELDS)


def mail_local_timestamp(fields: Column) -> Column:
    """Build the sender's local timestamp from a ``parse_mail_date`` struct, or null if the date is invalid."""
    year = fields["year"]
    century = when(year < 50, 2000).when(year < 100, 1900).otherwise(0)
    month = array_position(lit(MONTHS), fields["month"]).cast("int")
    return try_make_timestamp_ntz(
        year + century,
        month,
        fields["day"],
        fields["hour"],
        fields["minute"],
        zeroifnull(fields["second"]),
    )


def mail_offset_minutes(fields: Column) -> Column:
    """Return the UTC offset in minutes from a ``parse_mail_date`` struct; ``-0000`` or no zone means UTC."""
    abs_offset = fields["offset_hours"] * 60 + fields["offset_minutes"]
    hours_by_zone = map_from_arrays(
        lit(list(ZONE_OFFSET_HOURS)), lit(list(ZONE_OFFSET_HOURS.values()))
    )
    signed_offset = when(fields["sign"] == "-", -abs_offset).otherwise(abs_offset)
    return coalesce(
        signed_offset, try_element_at(hours_by_zone, fields["zone"]) * 60, lit(0)
    )


def to_instant(local_timestamp: Column, offset_minutes: Column) -> Column:
    seconds = (local_timestamp - _epoch()).cast("bigint")
    return timestamp_seconds(seconds - offset_minutes * 60)


def format_with_offset(local_timestamp: Column, offset_minutes: Column) -> Column:
    """A clock reading with its offset, like ``2024-01-10 01:30:00+05:30``."""
    abs_offset = F.abs(offset_minutes)
    return concat(
        local_timestamp.cast("string"),
        when(offset_minutes < 0, "-").otherwise("+"),
        format_string("%02d:%02d", floor(abs_offset / 60), abs_offset % 60),
    )


def local_time(instant: Column, zone: str) -> Column:
    """Convert an instant to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    utc_timestamp = timestamp_add("MICROSECOND", unix_micros(instant), _epoch())
    return convert_timezone(lit("UTC"), lit(zone), utc_timestamp)


def local_date(instant: Column, zone: str) -> Column:
    return local_time(instant, zone).cast("date")


def local_hour_start(instant: Column, zone: str) -> Column:
    """Truncate an instant to the start of its local hour, including in zones with half-hour offsets."""
    local_timestamp = local_time(instant, zone)
    return timestamp_seconds(
        unix_seconds(instant) - minute(local_timestamp) * 60 - second(local_timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end``, rounded down to whole seconds."""
    micros = unix_micros(end) - unix_micros(start)
    return unix_seconds(timestamp_micros(micros))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
