"""Load files continuously as mail arrives. Streaming ingestion does not use schedules or cursors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import DataStreamWriter

from sortroom.clock import DEFAULT_CLOCK, RunClock
from sortroom.loader import Loader
from sortroom.operators.matching import prefilter_mail
from sortroom.operators.sizing import repartition_if_small
from sortroom.plans.ingestion import build_loader, rows_held
from sortroom.sinks.batches import Batch, recover_incomplete_batch
from sortroom.sinks.warehouse import Warehouse
from sortroom.sources.feeds import ATTACHMENT, BUNDLE, LINK, read_feeds
from sortroom.sources.mail import read_mail, stream_mail
from sortroom.sources.tables import BYTES_PER_MICRO_BATCH
from sortroom.sources.web import WebClient
from sortroom.storage import resolve_output_folder
from sortroom.streaming.replay import (
    REPLAY_BATCHES,
    ReplaySource,
    replay,
    run_available_now,
)


def ingest_stream(
    mail: DataFrame, loader_factory: Callable[[], Loader]
) -> DataStreamWriter:
    """Build a writer that loads each micro-batch of a mail stream as one warehouse batch.

    ``loader_factory`` is called per micro-batch, so a long-running stream picks up config changes and
    the current time. Loaded files are tracked in the ledger rather than in streaming state: a watermark
    would evict old keys, and duplicates can arrive arbitrarily late. If Spark retries a micro-batch after
    a restart, the warehouse batch already recorded for it is completed instead of being planned again.
    """

    def load_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        loader = replace(loader_factory(), advance_cursors=False, skip_refused=True)
        warehouse = loader.warehouse
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        run_id = f"{query_id}/{batch_id}"
        last_warehouse_batch = warehouse.audit.last_batch()
        if (
            last_warehouse_batch >= 0
            and Batch.stored(warehouse, last_warehouse_batch).run_id == run_id
        ):
            recover_incomplete_batch(warehouse)
        else:
            loader.load(repartition_if_small(batch_df), run_id)

    return mail.writeStream.foreachBatch(load_micro_batch)


def watch_mail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
    every_seconds: int = 0,
    batch_bytes: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Incrementally load the mail files that have arrived since the last run, for all feed kinds.

    If ``every_seconds`` is set, the job keeps running with that trigger interval and refreshes its clock
    for each micro-batch. A backlog is processed ``batch_bytes`` at a time, oldest files first. Returns the
    warehouse's cumulative item and row counts per feed, destination and outcome.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))

    def create_loader() -> Loader:
        batch_clock = RunClock.now(clock.zone) if every_seconds else clock
        return build_loader(
            data_dir, warehouse, read_feeds(spark, data_dir, batch_clock), web
        )

    writer = ingest_stream(stream_mail(spark, data_dir, batch_bytes), create_loader)
    checkpoint_dir = f"{warehouse.root}/checkpoint"
    if every_seconds:
        query = writer.trigger(processingTime=f"{every_seconds} seconds").start(
            checkpointLocation=checkpoint_dir
        )
        query.awaitTermination()
    else:
        run_available_now(spark, writer, checkpoint_dir)
    return (
        warehouse.audit.read()
        .groupBy("feed_id", "destination", "outcome")
        .agg(
            count("*").alias("item_count"),
            expr("sum(IF(target_table IS NULL, 0, row_count)) AS rows_written"),
        )
    )


def _replay_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    clock: RunClock,
    web: WebClient | None,
    kind: str,
    batches: int,
) -> Loader:
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    loader = build_loader(
        data_dir, warehouse, read_feeds(spark, data_dir, clock).of_kind(kind), web
    )
    mail_source = ReplaySource(
        prefilter_mail(read_mail(spark, data_dir), loader.feeds),
        "received_at",
        ["message_id"],
    )
    replay(
        [mail_source],
        lambda mail: ingest_stream(mail, lambda: loader),
        f"{warehouse.root}/replay/{kind}",
        batches,
    )
    return loader


def stream_ingest_attachments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the archive in arrival order, load each attachment once, and return the currently stored rows."""
    return rows_held(
        _replay_archive(spark, data_dir, output_dir, clock, None, ATTACHMENT, batches)
    )


def stream_ingest_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the archive in arrival order, load each linked report once, and return the currently stored rows."""
    return rows_held(
        _replay_archive(spark, data_dir, output_dir, clock, web, LINK, batches)
    )


def stream_ingest_bundles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the archive in arrival order, route bundle members, and return the currently stored members."""
    loader = _replay_archive(spark, data_dir, output_dir, clock, web, BUNDLE, batches)
    return (
        loader.warehouse.held_items()
        .where(f"kind = '{BUNDLE}'")
        .selectExpr(
            "feed_id",
            "message_id",
            "int(item_no) AS member_no",
            "target_table AS table_name",
            "outcome = 'diverted' AS diverted",
            "rows_held AS row_count",
        )
    )
