"""Extract headers and MIME parts from raw messages in batch or streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline

from sortroom.formats.mime import decode_encoded_words, leaves
from sortroom.functions import dates
from sortroom.functions.headers import extract_header_block, extract_header_value
from sortroom.functions.text import null_if_empty, strip
from sortroom.operators.python_steps import flat_map

# Maps each output column to its header name.
HEADERS = {
    "sender": "from",
    "subject": "subject",
    "header_id": "message-id",
    "reply_to_id": "in-reply-to",
    "date_header": "date",
}

_PART_FIELDS = "part_no int, content_type string, disposition string, file_name string, in_alternative boolean"


def with_header_columns(mail: DataFrame, *columns: str) -> DataFrame:
    """Add the requested ``HEADERS`` columns, unfolded, decoded and trimmed; null if absent or empty.

    Headers are extracted in the JVM. Only their values are passed to the Python UDF, which decodes
    the few containing RFC 2047 encoded words, whose charsets Spark does not support.
    """
    # Mark as nondeterministic so the optimizer evaluates it once instead of inlining it into downstream filters.
    decode_udf = arrow_udf(_decode_encoded_values, "string").asNondeterministic()
    values = {
        name: strip(decode_udf(extract_header_value(col("_block"), HEADERS[name])))
        for name in columns
    }
    return (
        mail.withColumn("_block", extract_header_block(col("raw_message")))
        .withColumns(values)
        .withColumns({name: null_if_empty(col(name)) for name in columns})
        .drop("_block")
    )


def with_sent_time(messages: DataFrame) -> DataFrame:
    """Parse ``date_header`` into the ``sent_at`` timestamp and ``sent_text``, which keeps the original UTC offset."""
    fields = col("_fields")
    local_ts = col("_clock")
    offset = col("_offset")
    return (
        messages.withColumn("_fields", dates.parse_mail_date(col("date_header")))
        .withColumns(
            {
                "_clock": dates.mail_local_timestamp(fields),
                "_offset": dates.mail_offset_minutes(fields),
            }
        )
        .withColumns(
            {
                "sent_at": dates.to_instant(local_ts, offset),
                "sent_text": dates.format_with_offset(local_ts, offset),
            }
        )
        .drop("_fields", "_clock", "_offset")
    )


def with_mime_parts(
    mail: DataFrame, content: bool = True, body_text: bool = True
) -> DataFrame:
    """Replace ``raw_message`` with ``parts``, an array of its leaf MIME parts in depth-first order.

    Spark cannot prune columns through a Python operator, so callers specify which large fields they need.
    """
    fields = [
        _PART_FIELDS,
        "size_bytes bigint",
        *["content binary"] * content,
        *["body_text string"] * body_text,
    ]
    schema = f"parts array<struct<{', '.join(fields)}>>"
    return flat_map(mail, _parts_of, ["raw_message"], schema, drop=["raw_message"])


def explode_mime_parts(
    mail: DataFrame, content: bool = True, body_text: bool = True
) -> DataFrame:
    """Return one row per leaf MIME part, preserving the message's other columns."""
    return (
        with_mime_parts(mail, content, body_text)
        .select("*", inline("parts"))
        .drop("parts")
    )


def _parts_of(raw_message: bytes | None) -> Iterator[dict]:
    yield (
        {}
        if raw_message is None
        else {"parts": list(leaves(raw_message)), "weight": len(raw_message)}
    )


def _decode_encoded_values(values: pa.Array) -> pa.Array:
    is_encoded = pc.match_substring(values, "=?").fill_null(False)
    decoded = [
        decode_encoded_words(value) for value in values.filter(is_encoded).to_pylist()
    ]
    return pc.replace_with_mask(values, is_encoded, pa.array(decoded, values.type))
