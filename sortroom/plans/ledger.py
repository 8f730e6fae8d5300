"""Jobs that query, reconcile and repair the ledger of loaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sortroom.clock import DEFAULT_CLOCK, RunClock
from sortroom.operators.discovery import FILE_ID, discover_files
from sortroom.operators.inspection import inspect_links
from sortroom.operators.ledger import (
    derive_cursors_from_ledger,
    mark_known,
    merge_keys,
    parse_ledger_files,
    reconcile,
    with_key_flags,
)
from sortroom.operators.sizing import repartition_if_small
from sortroom.session import run_together
from sortroom.sinks.batches import recover_incomplete_batch
from sortroom.sinks.warehouse import Warehouse
from sortroom.sources.feeds import ATTACHMENT, BUNDLE, LINK, read_feeds
from sortroom.sources.mail import read_mail
from sortroom.sources.tables import read_optional_table, read_table
from sortroom.sources.web import WebClient, create_stored_web_client
from sortroom.storage import resolve_output_folder, staged


def _ledger(spark: SparkSession, data_dir: str, warehouse_dir: str | None) -> DataFrame:
    """Read the ``ingest_ledger`` table, unioned with the warehouse's ledger if ``warehouse_dir`` is given."""
    ledger = read_optional_table(spark, data_dir, "ingest_ledger")
    if warehouse_dir is None:
        return ledger
    return (
        Warehouse(spark, warehouse_dir)
        .ledger()
        .unionByName(ledger, allowMissingColumns=True)
    )


def pending_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
) -> DataFrame:
    """List the files pending for a run at ``clock``, including unreadable ones. Nothing is written."""
    cursors = Warehouse(spark, warehouse_dir).cursors() if warehouse_dir else None
    feeds = (
        read_feeds(spark, data_dir, clock, cursors)
        .of_kind(ATTACHMENT, LINK, BUNDLE)
        .scheduled()
    )
    files = discover_files(read_mail(spark, data_dir), feeds, content=False)
    flagged_files = mark_known(files, _ledger(spark, data_dir, warehouse_dir))
    return flagged_files.where(~col("is_known")).select(*FILE_ID, "kind", "file_key")


def reconcile_ledger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the ledger with the archive to find files never loaded, orphaned entries and duplicate keys."""
    feeds = read_feeds(spark, data_dir).of_kind(ATTACHMENT, LINK, BUNDLE)
    files = discover_files(read_mail(spark, data_dir), feeds, content=False)
    return reconcile(files, _ledger(spark, data_dir, warehouse_dir))


def double_loaded_links(
    spark: SparkSession, data_dir: str, web: WebClient | None = None
) -> DataFrame:
    """Find linked reports recorded in the ledger under both their keys, and count the duplicate rows.

    Only those files are downloaded; ``surplus_rows`` is null if a file can no longer be read.
    """
    feeds = read_feeds(spark, data_dir).of_kind(LINK)
    links = discover_files(read_mail(spark, data_dir), feeds).where(
        "file_key != other_key"
    )
    duplicates = with_key_flags(links, _ledger(spark, data_dir, None)).where(
        "has_key AND has_other_key"
    )
    return inspect_links(
        duplicates,
        feeds,
        web or create_stored_web_client(spark, data_dir),
        keep_rows=False,
    ).selectExpr(
        "feed_id",
        "message_id",
        "file_key",
        "other_key",
        "destination",
        "sent_at AS updated_datetime",
        "IF(status = 'ok', row_count, NULL) AS surplus_rows",
    )


def import_ledger_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the legacy per-feed CSV ledgers and ``ingest_ledger`` into a warehouse's ledger.

    Only missing keys are inserted, and corrupt files are recorded in the failures table. Returns all keys
    from both sources; ``inserted`` flags those found only in the CSV files.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    batch = recover_incomplete_batch(warehouse)
    legacy_keys, corrupt_files = parse_ledger_files(
        repartition_if_small(read_table(spark, data_dir, "ledger_files"))
    )
    merged = staged(
        merge_keys(_ledger(spark, data_dir, None), legacy_keys), "merged-ledger"
    )
    new_entries = merged.join(warehouse.ledger(), ["feed_id", "file_key"], "left_anti")
    failures = corrupt_files.selectExpr(
        "feed_id",
        "'corrupt_ledger' AS reason",
        "'ledger file ' || ledger_file_id || ': ' || error AS error_text",
    )
    run_together(
        spark,
        [
            lambda: warehouse.failures.write(failures, batch),
            lambda: warehouse.ledger_entries.write(new_entries, batch),
        ],
    )
    return merged


def rebuild_cursors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
) -> DataFrame:
    """Advance each feed's cursor to its latest load in the ledger, and persist it in the feed state."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    feeds = read_feeds(spark, data_dir, clock, warehouse.cursors())
    cursors = staged(
        derive_cursors_from_ledger(feeds, _ledger(spark, data_dir, output_dir)),
        "cursors",
    )
    warehouse.merge_cursors(cursors)
    return cursors
