"""Batch and streaming readers for raw mail stored in a table or a folder of ``.eml`` files."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from sortroom.functions import dates
from sortroom.functions.headers import extract_header_block, extract_header_value
from sortroom.operators.sizing import repartition_if_small
from sortroom.sources.tables import (
    BYTES_PER_MICRO_BATCH,
    NO_AGE_LIMIT,
    parquet_path,
    read_table,
    stream_table,
)
from sortroom.storage import exists, qualify_path

MAIL_TABLE = "mail_messages"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``mail_messages`` table, falling back to a folder of ``.eml`` files with the same name."""
    if folder := _find_eml_folder(spark, data_dir):
        return read_eml_folder(spark, folder)
    return repartition_if_small(read_table(spark, data_dir, MAIL_TABLE))


def stream_mail(
    spark: SparkSession, data_dir: str, batch_bytes: int = BYTES_PER_MICRO_BATCH
) -> DataFrame:
    """Stream new files from the same location as ``read_mail``, in micro-batches of about ``batch_bytes``."""
    if folder := _find_eml_folder(spark, data_dir):
        return read_eml_folder(
            spark,
            folder,
            spark.readStream.options(**NO_AGE_LIMIT, maxBytesPerTrigger=batch_bytes),
        )
    return stream_table(spark, data_dir, MAIL_TABLE, batch_bytes)


def read_eml_folder(
    spark: SparkSession, path: str, reader: DataStreamReader | None = None
) -> DataFrame:
    """Recursively read the ``.eml`` files under ``<path>/<mailbox>`` into the mail table schema.

    Files have no arrival time, so ``received_at`` comes from the topmost Received header, falling back to
    the Date header and then the file modification time. ``message_id`` is a hash of the path relative to
    ``path``. ``filed_on`` is parsed from an arrival-date folder named ``yyyy-MM-dd``. Filters on
    ``filed_on`` and ``mailbox`` prune files without opening them.
    """
    files = (
        (reader or spark.read)
        .format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(pathGlobFilter="*.eml", recursiveFileLookup=True)
        .load(path)
    )
    root_depth = len(re.findall("[^/]+", qualify_path(spark, path)))
    encoded_path = regexp_replace(
        "_metadata.file_path", f"^(?:[^/]+/+){{{root_depth}}}", ""
    )
    relative_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    files_with_dates = files.withColumn(
        "block", extract_header_block(col("content"))
    ).withColumns(
        {
            "received": dates.parse_mail_date(
                substring_index(extract_header_value(col("block"), "received"), ";", -1)
            ),
            "sent": dates.parse_mail_date(extract_header_value(col("block"), "date")),
        }
    )
    return files_with_dates.select(
        xxhash64(relative_path).alias("message_id"),
        substring_index(relative_path, "/", 1).alias("mailbox"),
        coalesce(
            _parse_mail_timestamp(col("received")),
            _parse_mail_timestamp(col("sent")),
            "modificationTime",
        ).alias("received_at"),
        col("content").alias("raw_message"),
        dates.iso_date(
            regexp_extract(relative_path, r"/(\d{4}-\d{2}-\d{2})/", 1)
        ).alias("filed_on"),
    )


def _find_eml_folder(spark: SparkSession, data_dir: str) -> str | None:
    folder = f"{data_dir}/{MAIL_TABLE}"
    return (
        folder
        if not exists(spark, parquet_path(data_dir, MAIL_TABLE))
        and exists(spark, folder)
        else None
    )


def _parse_mail_timestamp(date_fields: Column) -> Column:
    return dates.to_instant(
        dates.mail_local_timestamp(date_fields), dates.mail_offset_minutes(date_fields)
    )
