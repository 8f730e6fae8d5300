"""Jobs that index a mail archive and discover the feeds' files without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    length,
    percentile_approx,
    posexplode,
    sha2,
    struct,
)

from sortroom.clock import DEFAULT_CLOCK, DEFAULT_ZONE, RunClock
from sortroom.functions.dates import local_date, local_time, seconds_between
from sortroom.functions.headers import extract_address_domain, bare_address
from sortroom.operators.components import with_connected_components
from sortroom.operators.discovery import (
    FILE_ID,
    discover_files,
    is_attachment,
    list_drive_links,
)
from sortroom.operators.matching import match_mail, find_unmatched_mail
from sortroom.operators.messages import (
    HEADERS,
    explode_mime_parts,
    with_header_columns,
    with_mime_parts,
    with_sent_time,
)
from sortroom.operators.skew import with_group_aggregates
from sortroom.sources.feeds import ATTACHMENT, BUNDLE, LINK, read_feeds
from sortroom.sources.mail import read_mail
from sortroom.storage import staged

DATA_FILE_NAME_PATTERN = r"(?i)\.(csv|xlsx|zip)\z"


def read_feed_config(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each feed's parsed column and report lists, its cursor, and whether it is valid and due."""
    return read_feeds(spark, data_dir, clock).frame.select(
        "feed_id",
        "input_columns",
        "output_columns",
        "report_names",
        "cursor_date",
        "is_valid",
        "is_due",
    )


def mail_headers(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Index all messages, including malformed ones, by sender, subject, thread headers and message time."""
    return with_sent_time(
        with_header_columns(read_mail(spark, data_dir), *HEADERS)
    ).select(
        "message_id",
        "mailbox",
        local_date(col("received_at"), zone).alias("arrival_date"),
        "sender",
        bare_address(col("sender")).alias("sender_address"),
        "subject",
        "header_id",
        "reply_to_id",
        "sent_at",
        "sent_text",
        local_time(col("sent_at"), zone).cast("string").alias("sent_local"),
    )


def mail_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every MIME tree into its decoded bodies and attachments, with sizes and SHA-256 digests."""
    return explode_mime_parts(
        read_mail(spark, data_dir).select("message_id", "raw_message")
    ).select(
        "message_id",
        "part_no",
        "content_type",
        "disposition",
        "file_name",
        "size_bytes",
        sha2("content", 256).alias("sha256"),
        "body_text",
    )


def match_feeds(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Match messages in all mailboxes to feeds, and flag the matches that a run at ``clock`` would include."""
    feeds = read_feeds(spark, data_dir, clock)
    matches = match_mail(
        read_mail(spark, data_dir), feeds, "is_due", "cursor_date", sent_time=False
    )
    is_in_window = col("cursor_date").isNull() | (
        col("cursor_date") <= local_date(col("received_at"), clock.zone)
    )
    return matches.select(
        "feed_id",
        "message_id",
        "received_at",
        (col("is_due") & is_in_window).alias("in_run"),
    )


def attachment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attachments that match each feed across the full archive."""
    files = discover_files(
        read_mail(spark, data_dir), read_feeds(spark, data_dir).of_kind(ATTACHMENT)
    )
    size_bytes = length("content").cast("bigint").alias("size_bytes")
    return files.select(
        *FILE_ID, "file_key", size_bytes, sha2("content", 256).alias("sha256")
    )


def link_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report URL and ledger keys of each link feed message, preferring the text body over HTML."""
    files = discover_files(
        read_mail(spark, data_dir), read_feeds(spark, data_dir).of_kind(LINK)
    )
    return files.select("feed_id", "message_id", "url", "file_key", "other_key")


def bundle_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export notifications that name a configured report, each with its bundle URL."""
    files = discover_files(
        read_mail(spark, data_dir), read_feeds(spark, data_dir).of_kind(BUNDLE)
    )
    return files.select("feed_id", "message_id", "url", "file_key")


def drive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all links in shared-drive notifications, with each notification's ledger key."""
    return list_drive_links(read_mail(spark, data_dir), read_feeds(spark, data_dir))


def mail_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group messages, replies and redeliveries into threads, each identified by its minimum ``message_id``."""
    messages = with_header_columns(
        read_mail(spark, data_dir), "header_id", "reply_to_id"
    ).select(
        "message_id",
        "received_at",
        array("header_id", "reply_to_id").alias("header_ids"),
    )
    threads = with_group_aggregates(
        with_connected_components(
            staged(messages, "threads"), "message_id", "header_ids"
        ),
        ["group_id"],
        F.min("message_id").alias("thread_id"),
        count("*").alias("thread_size"),
        F.max(struct("received_at", "message_id")).alias("latest"),
        spread_by=["message_id"],
    )
    is_latest = col("message_id") == col("latest.message_id")
    return threads.select(
        "message_id", "thread_id", "thread_size", is_latest.alias("is_latest")
    )


def unclaimed_report_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize senders of data files whose mail matches no feed, e.g. after a subject or address change."""
    messages = find_unmatched_mail(
        read_mail(spark, data_dir), read_feeds(spark, data_dir)
    ).select(
        "mailbox",
        "received_at",
        "raw_message",
        extract_address_domain(bare_address(col("sender"))).alias("sender_domain"),
    )
    data_files = F.filter(
        "parts",
        lambda part: is_attachment(part)
        & part["file_name"].rlike(DATA_FILE_NAME_PATTERN),
    )
    files = with_mime_parts(messages, content=False, body_text=False).select(
        "mailbox",
        "sender_domain",
        "received_at",
        posexplode(data_files).alias("file_no", "file"),
    )
    return files.groupBy("mailbox", "sender_domain").agg(
        count_if(col("file_no") == 0).alias("message_count"),
        count("*").alias("file_count"),
        F.sum("file.size_bytes").alias("total_bytes"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-feed quantiles of the delay from Date header to arrival, for sizing a lookback window."""
    matches = match_mail(read_mail(spark, data_dir), read_feeds(spark, data_dir))
    delays = matches.select(
        "feed_id", seconds_between(col("sent_at"), col("received_at")).alias("delay")
    )
    return (
        delays.groupBy("feed_id")
        .agg(
            count("delay").alias("message_count"),
            F.max("delay").alias("max_seconds"),
            percentile_approx("delay", [0.5, 0.9, 0.99], 10_000).alias("quantiles"),
        )
        .where(col("message_count") > 0)
        .selectExpr(
            "feed_id",
            "message_count",
            "max_seconds",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )
