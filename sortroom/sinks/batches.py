"""Apply a prepared batch to the warehouse idempotently, so a crash never loses or duplicates data.

A batch is prepared once its decoded files and audit rows are persisted. Later steps read only those
two inputs and overwrite only the batch's own partitions, so an incomplete batch can be replayed
without rereading the mail or fetching links that may have expired. The catalog marks the data as
written; the ledger marks the batch as committed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, unix_micros

from sortroom.clock import RunClock
from sortroom.operators.outcomes import (
    FAILED_OUTCOMES,
    RETAINED_OUTCOMES,
    LOAD_ORDER,
    WRITTEN_OUTCOMES,
)
from sortroom.operators.sizing import (
    MAX_BROADCAST_BYTES,
    estimate_size_bytes,
    create_local_dataframe,
)
from sortroom.session import run_together
from sortroom.sinks.destinations import TableWrite, Table
from sortroom.sinks.warehouse import ITEM_KEY, RUN_SCHEMA, Warehouse

BATCHES_PER_LEDGER_BASE = 100

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """A single load into a warehouse.

    A rebuild lists the feeds whose ledger entries it supersedes and the tables it recreates.
    """

    warehouse: Warehouse
    number: int
    run_id: str
    clock: RunClock
    work_folder: str
    advance_cursors: bool = True
    rebuilt_feeds: tuple[int, ...] = ()
    rebuilt_tables: tuple[str, ...] = ()

    @classmethod
    def stored(cls, warehouse: Warehouse, number: int) -> Batch:
        run = warehouse.runs.read_batch(number).first()
        clock = RunClock(datetime.fromisoformat(run.local_time), run.zone)
        rebuild_args = tuple(run.rebuilt_feeds), tuple(run.rebuilt_tables)
        return cls(
            warehouse,
            number,
            run.run_id,
            clock,
            run.work_folder,
            run.advance_cursors,
            *rebuild_args,
        )

    @property
    def blocks_path(self) -> str:
        return f"{self.warehouse.work_root}/{self.work_folder}"

    def outcomes(self, *wanted: str) -> DataFrame:
        """Return the batch's audit rows, optionally filtered to the given outcomes."""
        audit_df = self.warehouse.audit.read_batch(self.number)
        return audit_df.where(col("outcome").isin(*wanted)) if wanted else audit_df

    def failures(self) -> DataFrame:
        return self.warehouse.failures.read_batch(self.number)

    def record_run(self) -> None:
        run = {
            **vars(self),
            "local_time": self.clock.local_time.isoformat(),
            "zone": self.clock.zone,
        }
        self.warehouse.runs.write(
            create_local_dataframe(self.warehouse.spark, [run], RUN_SCHEMA), self.number
        )

    def write_data(self) -> None:
        """Write the destination tables and failure records, then publish the catalog."""
        warehouse = self.warehouse
        if warehouse.destinations.catalog.has(self.number):
            return
        failures_df = self.outcomes(*FAILED_OUTCOMES).withColumnRenamed(
            "outcome", "reason"
        )
        tables, _ = run_together(
            warehouse.spark,
            [
                self._write_tables,
                lambda: warehouse.failures.write(failures_df, self.number),
            ],
        )
        warehouse.destinations.publish(tables, self.number)

    def commit(self) -> None:
        """Record the loaded files in the ledger and advance their feeds' cursors."""
        warehouse = self.warehouse
        written_df = self.outcomes(*WRITTEN_OUTCOMES)
        batches_since_compaction = self.number - warehouse.ledger_bases.last_batch()
        if batches_since_compaction > (
            0 if self.rebuilt_feeds else BATCHES_PER_LEDGER_BASE
        ):
            retained_df = warehouse.ledger().where(
                ~col("feed_id").isin(list(self.rebuilt_feeds))
            )
            warehouse.ledger_bases.write(retained_df.hint("rebalance"), self.number)
        entries_df = written_df.groupBy(
            "feed_id", "file_key", "message_id", "destination"
        ).agg(
            F.sum("row_count").alias("row_count"),
            lit(self.clock.instant).alias("loaded_at"),
        )
        cursors_df = written_df.select(
            "feed_id",
            lit(self.clock.today).alias("last_run_date"),
            lit(self.clock.hour).alias("last_run_hour"),
        )
        actions = [lambda: warehouse.ledger_entries.write(entries_df, self.number)]
        if self.advance_cursors:
            actions.append(lambda: warehouse.merge_cursors(cursors_df))
        run_together(warehouse.spark, actions)

    def _write_tables(self) -> list[Table]:
        """Write the batch to each affected table and return the updated metadata for all tables."""
        destinations = self.warehouse.destinations
        retained_df = self.outcomes(*RETAINED_OUTCOMES)
        headers = retained_df.groupBy("target_table", "table_name", "columns").agg(
            F.min(struct(unix_micros("received_at"), *LOAD_ORDER[1:])).alias(
                "first_load"
            ),
            bool_or(col("if_exists") == "replace").alias("replaces"),
            F.sum("row_count").alias("row_count"),
        )
        spark = self.warehouse.spark
        headers, blocks_df = run_together(
            spark, [headers.collect, lambda: spark.read.parquet(self.blocks_path)]
        )
        tables = destinations.tables(also={header.target_table for header in headers})

        replaced = {header.target_table for header in headers if header.replaces} | set(
            self.rebuilt_tables
        )
        writes = {
            name: TableWrite(Table(name, (), self.number), replaces=True)
            for name in replaced & tables.keys()
        }
        for header in sorted(headers, key=lambda header: header.first_load):
            name = header.target_table
            write = writes.setdefault(
                name, TableWrite(tables.get(name, Table(name, (), self.number)))
            )
            write.add(header.table_name, header.columns, header.row_count)

        # Decoded rows are shuffled only once: by the join for a large batch, otherwise by a rebalance.
        targets_df = retained_df.select(*ITEM_KEY, "table_name", "target_table")
        is_small = estimate_size_bytes(targets_df) <= MAX_BROADCAST_BYTES
        routed_df = blocks_df.join(
            targets_df.hint("broadcast" if is_small else "shuffle_hash"),
            [*ITEM_KEY, "table_name"],
        )
        destinations.write(routed_df, writes.values(), self.number, is_small)
        for name, write in writes.items():
            tables[name] = write.table
            logger.info(
                "batch %d wrote %d rows to %s", self.number, write.row_count, name
            )
            for original_target in write.routed_as - {name}:
                logger.info(
                    "members with columns that %s lacks were diverted to %s",
                    original_target,
                    name,
                )
        # A rebuilt table that received no files has no columns and is treated as dropped.
        return [table for table in tables.values() if table.columns]


def recover_incomplete_batch(warehouse: Warehouse) -> int:
    """Complete any batch left by an interrupted run and return the next available batch number."""
    warehouse.destinations.restore()
    last_prepared = warehouse.audit.last_batch()
    last_committed = warehouse.ledger_entries.last_batch()
    if last_prepared > last_committed:
        batch = Batch.stored(warehouse, last_prepared)
        batch.write_data()
        batch.commit()
        logger.info(
            "finished batch %d of a stopped run; %s is no longer needed",
            last_prepared,
            batch.blocks_path,
        )
    return (
        max(last_prepared, last_committed, warehouse.destinations.catalog.last_batch())
        + 1
    )
