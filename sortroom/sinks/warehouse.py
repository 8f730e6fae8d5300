"""The warehouse directory, which holds the destination tables and ingestion control tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from sortroom.operators.outcomes import RETAINED_OUTCOMES
from sortroom.operators.sizing import broadcast_if_small
from sortroom.sinks.destinations import Destinations
from sortroom.sinks.tables import BatchTable

ITEM_KEY = ("feed_id", "message_id", "item_no")

_ITEM_FIELDS = "feed_id bigint, message_id bigint, item_no bigint, file_key string, destination string"
RUN_SCHEMA = (
    "run_id string, local_time string, zone string, work_folder string, advance_cursors boolean,"
    " rebuilt_feeds array<bigint>, rebuilt_tables array<string>"
)
AUDIT_SCHEMA = (
    f"{_ITEM_FIELDS}, kind string, part_no int, received_at timestamp, if_exists string, table_name string,"
    " columns array<string>, row_count bigint, is_first_copy boolean, outcome string, target_table string,"
    " error_text string"
)
FAILURE_SCHEMA = f"{_ITEM_FIELDS}, reason string, error_text string"
LEDGER_SCHEMA = "feed_id bigint, file_key string, loaded_at timestamp, message_id bigint, destination string, row_count bigint"
CURSOR_SCHEMA = "feed_id bigint, last_run_date date, last_run_hour int"


class Warehouse:
    """All ingestion data and state under one root. Only one run may write to it at a time.

    * ``destinations``: the loaded rows, stored as Parquet under the root by default.
    * ``runs``: the clock and options of each batch.
    * ``audit``: the outcome of every file in each batch.
    * ``failures``: the dead-letter table.
    * ``ledger_entries``: the file keys loaded by each batch.
    * ``ledger_bases``: compacted snapshots of the entries still valid before a batch, so ``ledger()`` opens few files.
    * ``feed_state``: the feed cursors, stored separately from the read-only config.
    """

    def __init__(
        self, spark: SparkSession, root: str, destinations: Destinations | None = None
    ) -> None:
        self.spark, self.root = spark, root
        self.work_root = f"{root}/work"
        self.destinations = destinations or Destinations(spark, root)
        self.runs = BatchTable(spark, f"{root}/runs", RUN_SCHEMA)
        self.audit = BatchTable(spark, f"{root}/audit", AUDIT_SCHEMA)
        self.failures = BatchTable(spark, f"{root}/failures", FAILURE_SCHEMA)
        self.ledger_entries = BatchTable(spark, f"{root}/ledger", LEDGER_SCHEMA)
        self.ledger_bases = BatchTable(spark, f"{root}/ledger_base", LEDGER_SCHEMA)
        self.feed_state = BatchTable(spark, f"{root}/feed_state", CURSOR_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return the latest compacted ledger snapshot plus all entries written since."""
        base_batch = self.ledger_bases.last_batch()
        recent_df = self.ledger_entries.read(since=base_batch).drop("batch")
        return (
            recent_df
            if base_batch < 0
            else recent_df.unionByName(self.ledger_bases.read_batch(base_batch))
        )

    def cursors(self) -> DataFrame | None:
        """Return the latest cursor snapshot, or ``None`` if no run has written one."""
        last_batch = self.feed_state.last_batch()
        return None if last_batch < 0 else self.feed_state.read_batch(last_batch)

    def merge_cursors(self, cursors_df: DataFrame) -> None:
        """Upsert cursors into a new feed state snapshot. A cursor never moves backward."""
        last_batch = self.feed_state.last_batch()
        existing_df = self.feed_state.read_batch(last_batch)
        max_cursor = F.max(struct("last_run_date", "last_run_hour")).alias("cursor")
        merged_df = (
            existing_df.unionByName(cursors_df.select(existing_df.columns))
            .groupBy("feed_id")
            .agg(max_cursor)
        )
        self.feed_state.write(merged_df.select("feed_id", "cursor.*"), last_batch + 1)

    def held_files(self) -> DataFrame:
        """Return the audit rows of retained items that no later batch has overwritten."""
        tables_df = self.destinations.catalog.read_last().selectExpr(
            "table_name AS target_table", "since_batch"
        )
        retained_df = (
            self.audit.read()
            .where(col("outcome").isin(*RETAINED_OUTCOMES))
            .join(broadcast_if_small(tables_df), "target_table")
        )
        return retained_df.where(col("batch") >= col("since_batch")).drop("since_batch")

    def held_items(self) -> DataFrame:
        """Return ``held_files`` with ``rows_held``, each item's actual row count in the destination tables."""
        counts_df = (
            self.destinations.read_all()
            .groupBy(*ITEM_KEY)
            .agg(count("*").alias("rows_held"))
        )
        return (
            self.held_files()
            .join(counts_df, list(ITEM_KEY), "left")
            .fillna({"rows_held": 0})
        )
