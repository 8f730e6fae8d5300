"""Stretches of a text as native arrays of structs, with ``start`` and ``end`` in code points.

Positions count from 0 and the end is exclusive. No expression here takes more than n log n steps
for a text with n spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from sortroom.llm.columns import index_range, let, prefix_scan

_BYTES_PER_CODE_POINT = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def matches(text: Column, pattern: Column | str) -> Column:
    """The leftmost non-overlapping matches of a pattern that cannot be empty: ``start``, ``end``, ``value``."""

    def locate(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            lambda a, b: a + b,
        )
        located = zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(values) > 0, located).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """``body(excerpt)``, where ``excerpt(start, end)`` cuts the text without walking it from the beginning."""

    def cut(fixed_width: Column, start: Column, end: Column) -> Column:
        start = greatest(start, lit(0))
        piece = substring(
            fixed_width,
            start * _BYTES_PER_CODE_POINT + 1,
            (end - start) * _BYTES_PER_CODE_POINT,
        )
        return decode(concat(lit(_BYTE_ORDER_MARK), piece), "UTF-32")

    encoded = encode(make_valid_utf8(text), "UTF-32")
    return let(
        encoded,
        lambda fixed_width: body(lambda start, end: cut(fixed_width, start, end)),
    )


def sort_by(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    def keyed(span: Column) -> Column:
        return struct(
            *(part.alias(f"key{at}") for at, part in enumerate(key(span))),
            span.alias("span"),
        )

    return sort_array(transform(spans, keyed))["span"]


def drop_contained(spans: Column, is_firm: Callable[[Column], Column]) -> Column:
    """Drop the spans that lie within another one, unless they are firm. Of equal spans a firm one covers the rest."""

    def uncovered(ordered: Column) -> Column:
        def beyond(reach: Column) -> Column:
            return F.filter(
                ordered,
                lambda span, at: is_firm(span)
                | (at == 0)
                | (span.end > get(reach, at - 1)),
            )

        return let(prefix_scan(ordered["end"], greatest), beyond)

    return let(
        sort_by(spans, lambda span: [span.start, -span.end, ~is_firm(span)]), uncovered
    )


def merge_overlapping(spans: Column) -> Column:
    """The ``start`` and ``end`` of the stretches that the spans cover, in order. Spans that touch are joined."""

    def stretches(starts: Column, ends: Column) -> Column:
        # With both lists sorted, a gap opens exactly where a start lies beyond the end before it.
        firsts = F.filter(
            starts, lambda start, at: (at == 0) | (start > get(ends, at - 1))
        )
        lasts = F.filter(
            ends, lambda end, at: (at == size(ends) - 1) | (end < get(starts, at + 1))
        )
        return zip_with(
            firsts,
            lasts,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    def sort_bounds(found: Column) -> Column:
        bounds = struct(
            sort_array(found["start"]).alias("starts"),
            sort_array(found["end"]).alias("ends"),
        )
        return let(bounds, lambda both: stretches(both.starts, both.ends))

    return let(spans, sort_bounds)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """The text with every covered stretch replaced. Without spans it is returned as it is, also if null."""

    def rewrite(cuts: Column) -> Column:
        def kept_pieces(excerpt: Callable[[Column, Column], Column]) -> Column:
            return transform(
                index_range(size(cuts) + 1),
                lambda at: excerpt(
                    get(cuts, at - 1)["end"],
                    coalesce(get(cuts, at)["start"], length(text)),
                ),
            )

        return when(
            size(cuts) > 0, array_join(with_text_slicer(text, kept_pieces), replacement)
        ).otherwise(text)

    return let(merge_overlapping(spans), rewrite)


def format_spans(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
