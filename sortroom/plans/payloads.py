"""Jobs that download and decode files in bulk.

Unreadable files are recorded in the ``quarantine`` table under ``output_dir`` and do not fail the job.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    posexplode,
    sha2,
)

from sortroom.functions.names import sanitize_member_column_names
from sortroom.operators.discovery import discover_files
from sortroom.operators.inspection import is_valid_header
from sortroom.operators.payloads import decode, explode_records
from sortroom.operators.sizing import repartition_if_small
from sortroom.sinks.tables import write_table
from sortroom.sources.feeds import BUNDLE, LINK, read_feeds
from sortroom.sources.mail import read_mail
from sortroom.sources.tables import read_table
from sortroom.sources.web import LiveWeb, WebClient, create_stored_web_client
from sortroom.storage import resolve_output_folder, staged

CSV_MEDIA_TYPE = "text/csv"
ZIP_MEDIA_TYPE = "application/zip"
WORKBOOK_MEDIA_TYPE_SUFFIX = "spreadsheetml.sheet"


def fetch_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    web: WebClient | None = None,
) -> DataFrame:
    """Fetch each distinct report URL, write the responses to ``downloads``, and return the status per URL."""
    root = resolve_output_folder(spark, output_dir, "links")
    if isinstance(web, LiveWeb) and not web.large_files_dir:
        web = replace(web, large_files_dir=f"{root}/large_files")
    files = discover_files(
        read_mail(spark, data_dir), read_feeds(spark, data_dir).of_kind(LINK, BUNDLE)
    )
    url_counts = (
        files.where(col("url").isNotNull())
        .groupBy("url")
        .agg(count("*").alias("use_count"))
    )
    requests = staged(url_counts, "requests")
    responses = (web or create_stored_web_client(spark, data_dir)).fetch(
        requests.select("url")
    )
    size_bytes = coalesce(length("content"), "large_file.size_bytes")
    sha256 = coalesce(sha2("content", 256), "large_file.sha256")
    downloads = write_table(
        responses.withColumns({"size_bytes": size_bytes, "sha256": sha256}),
        f"{root}/downloads",
    )
    return requests.join(downloads, "url", "left").select(
        "url",
        "use_count",
        "http_status",
        col("sha256").isNotNull().alias("fetched"),
        "size_bytes",
        "sha256",
    )


def read_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the records of all hosted CSV files as strings. Row 0 is each file's header."""
    blocks = decode(
        _read_hosted_files(spark, data_dir, col("media_type") == CSV_MEDIA_TYPE, "csv")
    )
    return explode_records(
        _stage_and_quarantine(blocks, output_dir), with_header=True
    ).select("url", "row_no", "cells")


def read_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the first worksheet of each hosted workbook as strings. Row 0 is the header."""
    blocks = decode(
        _read_hosted_files(
            spark,
            data_dir,
            col("media_type").endswith(WORKBOOK_MEDIA_TYPE_SUFFIX),
            "excel",
        )
    )
    return explode_records(
        _stage_and_quarantine(blocks, output_dir), with_header=True
    ).select("url", "row_no", "cells")


def read_zip_first_member(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the first member of each hosted ZIP archive as CSV. Row 0 is the header."""
    blocks = decode(
        _read_hosted_files(spark, data_dir, col("media_type") == ZIP_MEDIA_TYPE, "zip")
    )
    records = explode_records(
        _stage_and_quarantine(blocks, output_dir), with_header=True
    )
    return records.select("url", "row_no", "member_name", "cells")


def unpack_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the members of all hosted ZIP archives with their size, detected format and row count."""
    members = decode(
        _read_hosted_files(
            spark, data_dir, col("media_type") == ZIP_MEDIA_TYPE, "bundle"
        ),
        keep_rows=False,
    )
    members = members.withColumn(
        "error", expr("IF(member_format = 'folder', NULL, error)")
    )
    return (
        _stage_and_quarantine(members, output_dir)
        .where(col("member_no").isNotNull())
        .selectExpr(
            "url",
            "member_no",
            "member_name",
            "member_bytes AS size_bytes",
            "member_format",
            "row_count",
        )
    )


def sanitize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each archive member's header cells to sanitized column names, or null for dropped columns."""
    members = decode(
        _read_hosted_files(
            spark, data_dir, col("media_type") == ZIP_MEDIA_TYPE, "bundle"
        ),
        keep_rows=False,
    )
    return (
        members.withColumn("names", sanitize_member_column_names(col("header")))
        .withColumn("header_ok", is_valid_header(array_compact("names")))
        .select("*", posexplode("header").alias("index", "cell"))
        .selectExpr(
            "url",
            "member_no",
            "index + 1 AS column_no",
            "coalesce(cell, '') AS raw_name",
            "names[index] AS column_name",
            "header_ok",
        )
    )


def _read_hosted_files(
    spark: SparkSession, data_dir: str, is_wanted: Column, file_format: str
) -> DataFrame:
    hosted_files = repartition_if_small(
        read_table(spark, data_dir, "hosted_files")
    ).where((col("http_status") == 200) & is_wanted)
    return hosted_files.select(
        "url", col("payload").alias("content"), lit(file_format).alias("file_format")
    )


def _stage_and_quarantine(blocks: DataFrame, output_dir: str | None) -> DataFrame:
    """Materialize the blocks so files are decoded only once, and write errors to the quarantine table."""
    folder = resolve_output_folder(blocks.sparkSession, output_dir, "decoded")
    staged_blocks = write_table(blocks, f"{folder}/blocks")
    errors = staged_blocks.where(col("error").isNotNull()).select(
        "url", "member_no", "member_name", "error"
    )
    write_table(errors, f"{folder}/quarantine")
    return staged_blocks
