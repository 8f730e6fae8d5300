"""Data quality jobs that check every file in the archive, regardless of the ledger or schedule."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lead,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    percentile,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from sortroom.clock import DEFAULT_ZONE
from sortroom.functions.dates import iso_date, local_date
from sortroom.functions.headers import bare_address
from sortroom.functions.names import TIMESTAMP_COLUMN
from sortroom.operators.components import with_connected_components
from sortroom.operators.discovery import ARRIVAL_ORDER, FILE_ID, discover_files
from sortroom.operators.inspection import NamingConfig, conform_rows, inspect_mail
from sortroom.operators.matching import match_mail
from sortroom.operators.similarity import find_similar_sets
from sortroom.operators.skew import (
    with_group_sequence,
    salted_left_join,
    with_group_aggregates,
)
from sortroom.sources.feeds import ATTACHMENT, BUNDLE, read_feeds
from sortroom.sources.mail import read_mail
from sortroom.sources.tables import read_optional_table
from sortroom.sources.web import WebClient, create_stored_web_client
from sortroom.storage import staged

PLAIN_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?\z"
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def inspect_archive(
    spark: SparkSession,
    data_dir: str,
    web: WebClient | None,
    destination: str | None = None,
    keep_rows: bool = True,
) -> DataFrame:
    """Return the inspected blocks of all attached and linked files, optionally filtered by destination."""
    feeds = read_feeds(spark, data_dir).single_file()
    if destination is not None:
        feeds = feeds.where(col("destination") == destination)
    if web is None and feeds.has_links:
        web = create_stored_web_client(spark, data_dir)
    return inspect_mail(read_mail(spark, data_dir), feeds, web, keep_rows=keep_rows)


def validate_feed_files(
    spark: SparkSession, data_dir: str, web: WebClient | None = None
) -> DataFrame:
    """Validate each file against its feed's format and columns and count its rows, without loading it."""
    files = inspect_archive(spark, data_dir, web, keep_rows=False)
    return files.selectExpr(
        *FILE_ID,
        "file_key",
        "status",
        "IF(status = 'ok', row_count, NULL) AS row_count",
    )


def conform_feed_rows(
    spark: SparkSession, data_dir: str, web: WebClient | None = None
) -> DataFrame:
    """Return all versions of each row, conformed to the feed's schema, with the message timestamp."""
    rows = conform_rows(inspect_archive(spark, data_dir, web))
    return rows.select(*FILE_ID, "row_no", "destination", "cells", TIMESTAMP_COLUMN)


def route_bundle_members(
    spark: SparkSession, data_dir: str, web: WebClient | None = None
) -> DataFrame:
    """Return the target table and validation status of each bundle member, without loading it.

    A bundle-level failure produces a single row with ``member_no`` -1.
    """
    feeds = read_feeds(spark, data_dir).of_kind(BUNDLE)
    mail = read_mail(spark, data_dir)
    naming = NamingConfig(read_optional_table(spark, data_dir, "table_name_map"))
    members = inspect_mail(
        mail,
        feeds,
        web or create_stored_web_client(spark, data_dir),
        naming=naming,
        keep_rows=False,
    )
    return members.selectExpr(
        "feed_id",
        "message_id",
        "item_no AS member_no",
        "source_name",
        "table_name",
        "status",
    )


def header_versions(
    spark: SparkSession, data_dir: str, web: WebClient | None = None
) -> DataFrame:
    """List each feed's distinct headers, when they were seen, and their schema drift from the config."""
    files = inspect_archive(spark, data_dir, web, keep_rows=False).where(
        "status IN ('ok', 'missing_columns')"
    )
    header = expr("transform(header, cell -> coalesce(cell, '')) AS header")
    versions = files.groupBy("feed_id", "input_columns", header).agg(
        count("*").alias("file_count"),
        F.min(struct(*ARRIVAL_ORDER)).alias("first_file"),
        F.max("received_at").alias("last_seen"),
    )
    return with_group_sequence(versions, ["feed_id"], ["first_file"]).select(
        "feed_id",
        col("position").cast("int").alias("version_no"),
        "header",
        "file_count",
        col("first_file.received_at").alias("first_seen"),
        "last_seen",
        array_except("input_columns", "header").alias("missing_columns"),
        array_except("header", "input_columns").alias("extra_columns"),
    )


def _read_column_cells(
    spark: SparkSession, data_dir: str, web: WebClient | None
) -> DataFrame:
    rows = conform_rows(inspect_archive(spark, data_dir, web))
    cells = rows.select(
        "destination", "columns", posexplode("cells").alias("index", "cell")
    )
    return cells.selectExpr("destination", "columns[index] AS column_name", "cell")


def column_profile(
    spark: SparkSession, data_dir: str, web: WebClient | None = None
) -> DataFrame:
    """Profile the string-typed destination columns and suggest a type each can be cast to losslessly."""
    cell = col("cell")
    profile = (
        _read_column_cells(spark, data_dir, web)
        .groupBy("destination", "column_name")
        .agg(
            count("*").alias("row_count"),
            count_if(cell.isNull()).alias("null_count"),
            count_if(cell.rlike(PLAIN_NUMBER_PATTERN)).alias("number_count"),
            count(iso_date(cell)).alias("date_count"),
            F.max(length(cell)).alias("max_length"),
        )
    )
    suggested_type = """CASE row_count - null_count
                          WHEN 0 THEN 'empty' WHEN number_count THEN 'number' WHEN date_count THEN 'date' ELSE 'text'
                        END"""
    return profile.withColumn("suggested_type", expr(suggested_type))


def approx_column_cardinality(
    spark: SparkSession, data_dir: str, web: WebClient | None = None
) -> DataFrame:
    """Estimate the distinct count of each destination column to find candidate merge keys."""
    estimate = hll_sketch_estimate(hll_sketch_agg("cell", SKETCH_BITS))
    cells_by_column = _read_column_cells(spark, data_dir, web).groupBy(
        "destination", "column_name"
    )
    return cells_by_column.agg(
        count("cell").alias("value_count"), estimate.alias("distinct_estimate")
    )


def file_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    web: WebClient | None = None,
    least_files: int = 5,
    deviations: float = 5.0,
) -> DataFrame:
    """Flag files whose row count is an outlier for their sender, using median absolute deviation (MAD).

    The median and MAD are exact. Both are computed from a histogram of row counts, which stays
    small regardless of how many files a sender has.
    """
    sender_keys = ["feed_id", "sender_address"]
    valid_files = inspect_archive(spark, data_dir, web, keep_rows=False).where(
        "status = 'ok'"
    )
    files = staged(
        valid_files.select(
            *FILE_ID, bare_address(col("sender")).alias("sender_address"), "row_count"
        ),
        "volumes",
    )
    abs_deviation = F.abs(col("row_count") - col("median_rows"))

    def weighted_median(value: Column) -> Column:
        return percentile(value, 0.5, col("count"))

    sender_stats = (
        files.groupBy(*sender_keys, "row_count")
        .count()
        .withColumn(
            "median_rows",
            weighted_median(col("row_count")).over(Window.partitionBy(*sender_keys)),
        )
        .groupBy(*sender_keys, "median_rows")
        .agg(
            weighted_median(abs_deviation).alias("median_deviation"),
            F.sum("count").alias("files"),
        )
    )
    files_with_stats = salted_left_join(
        files, sender_stats, sender_keys, spread_by=["message_id"]
    )
    is_anomaly = abs_deviation > deviations * greatest("median_deviation", lit(1.0))
    return files_with_stats.where(col("files") >= least_files).select(
        *FILE_ID,
        "sender_address",
        "row_count",
        "median_rows",
        "median_deviation",
        is_anomaly.alias("is_anomaly"),
    )


def feed_delivery_gaps(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Find gaps between a sender's delivery dates that are longer than the feed's schedule allows."""
    feeds = read_feeds(spark, data_dir).where("run_type IN ('Daily', 'Hourly')")
    arrivals = match_mail(
        read_mail(spark, data_dir), feeds, "run_type", "run_gap", sent_time=False
    ).select(
        "feed_id",
        bare_address(col("sender")).alias("sender_address"),
        local_date(col("received_at"), zone).alias("last_arrival"),
        expr("IF(run_type = 'Daily', greatest(run_gap, 1), 1) AS allowed_days"),
    )
    arrival_window = Window.partitionBy("feed_id", "sender_address").orderBy(
        "last_arrival"
    )
    return (
        arrivals.distinct()
        .withColumn("next_arrival", lead("last_arrival").over(arrival_window))
        .withColumn(
            "days_overdue",
            datediff("next_arrival", "last_arrival") - col("allowed_days"),
        )
        .where("days_overdue > 0 AND sender_address IS NOT NULL")
        .drop("allowed_days")
    )


def _read_attachments_with_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attachment that matches a feed with its SHA-256 ``digest``, or null if it has no content."""
    files = discover_files(
        read_mail(spark, data_dir), read_feeds(spark, data_dir).of_kind(ATTACHMENT)
    )
    digest = when(length("content") > 0, sha2("content", 256))
    return files.select(*FILE_ID, "received_at", "file_key", digest.alias("digest"))


def file_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attachments that reuse a name with different content, or duplicate content under a new name."""
    files = staged(_read_attachments_with_digest(spark, data_dir), "digests").where(
        col("digest").isNotNull()
    )
    conflict_keys_sql = """inline(array(
        struct('reused_name' AS conflict_kind, file_key AS shared, digest AS differing),
        struct('renamed_copy' AS conflict_kind, digest AS shared, file_key AS differing)))"""
    candidates = with_group_aggregates(
        files.selectExpr("*", conflict_keys_sql),
        ["feed_id", "conflict_kind", "shared"],
        F.min(struct(*ARRIVAL_ORDER, "file_key", "differing")).alias("first"),
        spread_by=["message_id"],
    )
    return candidates.where("differing != first.differing").selectExpr(
        *FILE_ID,
        "conflict_kind",
        "file_key",
        "first.message_id AS first_message_id",
        "first.file_key AS first_file_key",
    )


def file_version_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group a feed's attachments transitively by shared name or content, and number versions by arrival."""
    link_keys = expr(
        "array(feed_id || ' name ' || file_key, feed_id || ' bytes ' || digest)"
    )
    files = _read_attachments_with_digest(spark, data_dir).select(
        *FILE_ID,
        "received_at",
        link_keys.alias("links"),
        monotonically_increasing_id().alias("file_no"),
    )
    components = with_connected_components(
        staged(files, "versions"), "file_no", "links"
    ).drop("links", "file_no")
    return with_group_sequence(components, ["group_id"], ARRIVAL_ORDER).selectExpr(
        *FILE_ID,
        "first.message_id AS first_message_id",
        "first.part_no AS first_part_no",
        "position AS version_no",
        "group_size AS family_size",
    )


def near_duplicate_files(
    spark: SparkSession,
    data_dir: str,
    web: WebClient | None = None,
    threshold: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Find all pairs of files in a feed that share most of their rows and would create duplicates on append."""
    rows = conform_rows(inspect_archive(spark, data_dir, web))
    row_hashes = rows.select(*FILE_ID, unhex(md5(to_json("cells"))).alias("element"))
    return find_similar_sets(
        row_hashes, "feed_id", ["message_id", "part_no"], threshold
    ).selectExpr(
        "feed_id",
        "a.message_id AS message_id_a",
        "a.part_no AS part_no_a",
        "b.message_id AS message_id_b",
        "b.part_no AS part_no_b",
        "similarity",
    )
