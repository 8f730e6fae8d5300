"""Streaming jobs that maintain monitoring tables: feed arrivals, spend, deduplicated mail and load latency.

The ``build_*_writer`` and ``keep_*`` functions take streaming DataFrames and return a writer that is
ready to start. Each ``stream_*`` job runs the stored input tables through one of them and returns the
output table. Tables and checkpoints are stored under ``output_dir``, so each run resumes from the last.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    length,
    lit,
    pmod,
    row_number,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from sortroom.functions.campaigns import compute_spend
from sortroom.functions.dates import local_hour_start, seconds_between
from sortroom.operators.discovery import FILE_ID, discover_files
from sortroom.operators.matching import match_mail, prefilter_mail
from sortroom.operators.messages import with_header_columns
from sortroom.operators.sizing import prefilter_by_keys
from sortroom.sinks.keyed import KeyedTable
from sortroom.sinks.tables import BatchTable
from sortroom.sources.feeds import ATTACHMENT, Feeds, read_feeds
from sortroom.sources.mail import read_mail, stream_mail
from sortroom.sources.stats import EMAIL, SMS, to_facts, get_unit_cost
from sortroom.sources.tables import (
    BYTES_PER_MICRO_BATCH,
    SCHEMAS,
    read_optional_table,
    stream_table,
)
from sortroom.storage import resolve_output_folder
from sortroom.streaming.replay import (
    REPLAY_BATCHES,
    ReplaySource,
    replay,
    run_available_now,
)

LATE_AFTER_SECONDS = 3600
MAX_LOAD_LATENCY_HOURS = 96
BATCHES_PER_KEY_BASE, KEY_BUCKETS = 50, 4096
LATENCY_SCHEMA = "feed_id bigint, message_id bigint, part_no int, loaded_at timestamp, file_key string, latency_seconds bigint"


def arrivals_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "feed_id bigint, hour_start timestamp, message_count bigint, total_bytes bigint, late_count bigint"
    return KeyedTable(
        spark,
        path,
        schema,
        ["feed_id", "hour_start"],
        "unix_seconds(hour_start) DIV (30 * 86400)",
    )


def build_feed_arrivals_writer(
    mail: DataFrame, feeds: Feeds, table: KeyedTable
) -> DataStreamWriter:
    """Build a writer that counts messages, bytes and late arrivals per feed and local hour of ``sent_at``.

    No watermark is set, because it would drop the late messages being counted. The state is one
    small row per feed and hour.
    """
    matches = match_mail(mail, feeds).where(col("sent_at").isNotNull())
    is_late = (
        unix_micros("received_at") - unix_micros("sent_at")
        > LATE_AFTER_SECONDS * 1_000_000
    )
    hourly_counts = matches.groupBy(
        "feed_id",
        local_hour_start(col("sent_at"), feeds.clock.zone).alias("hour_start"),
    ).agg(
        count("*").alias("message_count"),
        F.sum(length("raw_message")).alias("total_bytes"),
        count_if(is_late).alias("late_count"),
    )
    return _build_upsert_writer(hourly_counts, table)


def spend_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "channel string, journey string, report_date date, sent bigint, conversions bigint, daily_spent bigint"
    return KeyedTable(
        spark,
        path,
        schema,
        ["channel", "journey", "report_date"],
        "date_format(report_date, 'yyyy-MM')",
    )


def build_daily_spend_writer(
    email_stats: DataFrame, sms_stats: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Build a writer that aggregates daily sends, conversions and spend. Spend is truncated after aggregation."""
    facts = to_facts(email_stats, EMAIL).unionByName(to_facts(sms_stats, SMS))
    daily_totals = facts.groupBy(*table.keys).agg(
        F.sum("volume").alias("sent"), F.sum("conversions").alias("conversions")
    )
    return _build_upsert_writer(
        daily_totals.withColumn(
            "daily_spent", compute_spend(col("sent"), get_unit_cost(col("channel")))
        ),
        table,
    )


def _build_upsert_writer(totals: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts aggregates. Update mode emits totals, not deltas, so retries are idempotent."""
    return totals.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )


def deduplicated_mail_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, f"{SCHEMAS['mail_messages']}, header_id string")


def keep_first_deliveries(mail: DataFrame, table: BatchTable) -> DataStreamWriter:
    """Build a writer that deduplicates mail by mailbox and Message-ID. Messages without one are always kept.

    Spark's streaming deduplication would keep an arbitrary duplicate within a micro-batch, not the earliest.
    Seen keys are therefore read from the table's recent batches plus a compacted snapshot of all older keys.
    The snapshot is sorted by hash bucket, so each micro-batch reads only the buckets containing its keys.
    """
    dedup_columns = ["bucket", "mailbox", "copy_key"]
    key_snapshots = BatchTable(
        table.spark,
        f"{table.path}.state/keys",
        "bucket int, mailbox string, copy_key string",
    )
    dedup_window = Window.partitionBy(*dedup_columns).orderBy(
        "received_at", "message_id"
    )

    def with_dedup_columns(messages: DataFrame) -> DataFrame:
        # Messages without a Message-ID get a unique key, which also avoids skew on null keys.
        keyed_messages = messages.selectExpr(
            "*", "coalesce('id ' || header_id, 'number ' || message_id) AS copy_key"
        )
        return keyed_messages.selectExpr(
            "*", f"pmod(hash(mailbox, copy_key), {KEY_BUCKETS}) AS bucket"
        )

    def read_seen_keys(batch_id: int) -> DataFrame:
        snapshot_batch_id = key_snapshots.last_batch()
        recent_messages = table.read(since=snapshot_batch_id).where(
            col("batch") < batch_id
        )
        return (
            with_dedup_columns(recent_messages)
            .select(dedup_columns)
            .union(key_snapshots.read_batch(snapshot_batch_id))
        )

    def append_new_messages(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id - key_snapshots.last_batch() > BATCHES_PER_KEY_BASE:
            key_snapshots.write(
                read_seen_keys(batch_id)
                .repartitionByRange("bucket")
                .sortWithinPartitions("bucket"),
                batch_id,
            )
        messages = with_dedup_columns(with_header_columns(batch_df, "header_id"))
        seen_keys = read_seen_keys(batch_id)
        if key_snapshots.last_batch() >= 0:
            (buckets,) = messages.agg(collect_set("bucket")).first()
            seen_keys = seen_keys.where(
                f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
            )
        # Spark also applies this rank limit within each input partition, dropping duplicates before the shuffle.
        first_deliveries = messages.withColumn(
            "rank", row_number().over(dedup_window)
        ).where("rank = 1")
        table.write(
            first_deliveries.join(
                prefilter_by_keys(seen_keys, messages.select(dedup_columns)),
                dedup_columns,
                "left_anti",
            ),
            batch_id,
        )

    return mail.writeStream.foreachBatch(append_new_messages)


def keep_load_latencies(
    mail: DataFrame,
    ledger: DataFrame,
    feeds: Feeds,
    path: str,
    disorder: str = "1 day",
    salts: int = 8,
) -> DataStreamWriter:
    """Build a writer that joins attachments to their ledger entries within ``MAX_LOAD_LATENCY_HOURS`` of arrival.

    Both streams must arrive in event-time order, up to the watermark delay ``disorder``, so the join can
    evict old state. Attachments are salted and ledger entries are replicated across all salts, so a
    frequently recurring file name does not skew one state partition.
    """
    attachments = (
        discover_files(mail, feeds.of_kind(ATTACHMENT), content=False)
        .select(
            *FILE_ID,
            "file_key",
            "received_at",
            pmod(F.hash("message_id"), lit(salts)).alias("salt"),
        )
        .withWatermark("received_at", disorder)
    )
    ledger_entries = (
        ledger.select("feed_id", "file_key", "loaded_at")
        .dropna()
        .withWatermark("loaded_at", disorder)
        .dropDuplicates()
        .selectExpr(
            "feed_id AS entry_feed",
            "file_key AS entry_key",
            "loaded_at",
            f"explode(sequence(0, {salts - 1})) AS entry_salt",
        )
    )
    # The interval bounds the join state. Spark adds it in the session time zone, so it includes an extra
    # hour for DST transitions. The exact limit is checked in epoch microseconds.
    join_condition = expr(
        "feed_id = entry_feed AND file_key = entry_key AND salt = entry_salt"
        f" AND loaded_at >= received_at AND loaded_at <= received_at + INTERVAL {MAX_LOAD_LATENCY_HOURS + 1} HOURS"
        f" AND unix_micros(loaded_at) - unix_micros(received_at) <= {MAX_LOAD_LATENCY_HOURS * 3600 * 1_000_000}"
    )
    latency = seconds_between(col("received_at"), col("loaded_at")).alias(
        "latency_seconds"
    )
    load_latencies = attachments.join(ledger_entries, join_condition).select(
        *FILE_ID, "loaded_at", "file_key", latency
    )
    return load_latencies.writeStream.format("parquet").option("path", path)


def stream_feed_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Stream the archive into a table of message counts, bytes and late arrivals per feed and hour."""
    path = f"{resolve_output_folder(spark, output_dir, 'monitors')}/feed_arrivals"
    table = arrivals_table(spark, path)
    writer = build_feed_arrivals_writer(
        stream_mail(spark, data_dir, batch_bytes), read_feeds(spark, data_dir), table
    )
    run_available_now(spark, writer, f"{path}.state/checkpoint", stateful=True)
    return table.read()


def stream_daily_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Stream the email and SMS statistics into a table of daily spend."""
    path = f"{resolve_output_folder(spark, output_dir, 'monitors')}/daily_spend"
    table = spend_table(spark, path)
    email_stats, sms_stats = (
        stream_table(spark, data_dir, channel.table, batch_bytes)
        for channel in (EMAIL, SMS)
    )
    run_available_now(
        spark,
        build_daily_spend_writer(email_stats, sms_stats, table),
        f"{path}.state/checkpoint",
        stateful=True,
    )
    return table.read()


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the archive in arrival order into a deduplicated mail table."""
    path = f"{resolve_output_folder(spark, output_dir, 'monitors')}/first_deliveries"
    table = deduplicated_mail_table(spark, path)
    mail_source = ReplaySource(
        read_mail(spark, data_dir), "received_at", ["message_id"]
    )
    replay(
        [mail_source],
        partial(keep_first_deliveries, table=table),
        f"{path}.state",
        batches,
    )
    return table.read().select("message_id", "mailbox", "header_id", "received_at")


def stream_load_latency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the mail and ledger tables together in event-time order into a table of load latencies."""
    path = f"{resolve_output_folder(spark, output_dir, 'monitors')}/load_latency"
    feeds = read_feeds(spark, data_dir)
    ledger = read_optional_table(spark, data_dir, "ingest_ledger")
    mail = prefilter_mail(read_mail(spark, data_dir), feeds.of_kind(ATTACHMENT))
    sources = [
        ReplaySource(mail, "received_at", ["message_id"]),
        ReplaySource(ledger, "loaded_at", ledger.columns),
    ]
    replay(
        sources,
        partial(keep_load_latencies, feeds=feeds, path=path),
        f"{path}.state",
        batches,
        stateful=True,
    )
    return spark.read.schema(LATENCY_SCHEMA).parquet(path)
