"""The ingestion pipeline shared by all transports, in both batch and streaming mode."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from sortroom.operators.discovery import Mail, ParsedMail
from sortroom.operators.inspection import NamingConfig, inspect_mail
from sortroom.operators.outcomes import assign_outcomes
from sortroom.operators.payloads import get_table_metadata
from sortroom.operators.sizing import split_scans_by_file
from sortroom.session import run_together
from sortroom.sinks.batches import Batch, recover_incomplete_batch
from sortroom.sinks.warehouse import ITEM_KEY, Warehouse
from sortroom.sources.feeds import ATTACHMENT, BUNDLE, Feeds
from sortroom.sources.web import WebClient
from sortroom.storage import WorkFolder, staging_scope

BLOCKS_PER_PAGE = 100

_STAGED_COLUMNS = (
    *ITEM_KEY,
    *(
        "part_no",
        "file_key",
        "kind",
        "received_at",
        "sent_at",
        "destination",
        "if_exists",
    ),
    *("status", "error_text", "is_unmapped", "has_usable_name"),
    *("table_name", "columns", "positions", "row_count", "rows_before"),
)


@dataclass(frozen=True)
class Loader:
    """Loads files for the given feeds from mail into a warehouse, each file only once.

    ``earlier_ledger`` holds keys that were loaded outside this warehouse. With ``rebuild``, ledgers
    and existing tables are ignored, and the feeds' tables and ledger entries are recreated. With
    ``skip_refused``, the key of a bundle whose members were all refused is treated as processed, as it
    is within a single batch; otherwise a later bundle with the same key and different members would load.
    For ``fail_per_kind``, see ``assign_outcomes``.
    """

    warehouse: Warehouse
    feeds: Feeds
    web: WebClient | None = None
    earlier_ledger: DataFrame | None = None
    naming: NamingConfig = NamingConfig()
    advance_cursors: bool = True
    rebuild: bool = False
    skip_refused: bool = False
    fail_per_kind: bool = False

    def load(
        self, mail: Mail, run_id: str | None = None, keep_in: WorkFolder | None = None
    ) -> Batch:
        """Recover any incomplete batch, then load the new files in ``mail`` as a single batch.

        To retain the decoded files, set ``keep_in`` to a new folder under the warehouse's ``work_root``.
        """
        work_folder = keep_in or WorkFolder(
            self.warehouse.spark, self.warehouse.work_root
        )
        batch = self.prepare(mail, work_folder, run_id)
        batch.write_data()
        batch.commit()
        if keep_in is None:
            work_folder.discard()
        return batch

    def prepare(
        self, mail: Mail, work_folder: WorkFolder, run_id: str | None = None
    ) -> Batch:
        """Stage the decoded mail in ``work_folder`` and record each file's outcome, without loading any data."""
        warehouse = self.warehouse
        spark = self.warehouse.spark
        batch_number = recover_incomplete_batch(warehouse)
        batch = Batch(
            warehouse,
            batch_number,
            run_id or work_folder.name,
            self.feeds.clock,
            work_folder.name,
            self.advance_cursors,
            *self._rebuilt(),
        )

        with staging_scope(spark):
            inspected_df = inspect_mail(
                mail, self.feeds, self.web, self._ledger(), self.naming
            )
            inspected_df = warehouse.destinations.admit(inspected_df)
            valid_rows = when(col("status") == "ok", col("rows")).alias("rows")
            # Sort and write small Parquet pages so that jobs filtering on table or status can skip unrelated pages.
            blocks_df = inspected_df.select(
                *_STAGED_COLUMNS, valid_rows
            ).sortWithinPartitions("table_name", "status")
            writer = blocks_df.write.option(
                "parquet.page.row.count.limit", BLOCKS_PER_PAGE
            )
            # Stored attachments are more compact than raw mail, so a full input split gives a task more data to sort.
            has_stored_attachments = (
                isinstance(mail, ParsedMail) and ATTACHMENT in self.feeds.kinds
            )
            with (
                split_scans_by_file(mail.files)
                if has_stored_attachments
                else nullcontext()
            ):
                run_together(
                    spark, [lambda: writer.parquet(work_folder.path), batch.record_run]
                )

        items_df = get_table_metadata(
            spark.read.schema(blocks_df.schema).parquet(work_folder.path)
        )
        existing_tables_df = warehouse.destinations.existing(self.feeds).where(
            lit(not self.rebuild)
        )
        warehouse.audit.write(
            assign_outcomes(
                items_df, existing_tables_df, self.feeds, self.fail_per_kind
            ),
            batch_number,
        )
        return batch

    def _ledger(self) -> DataFrame | None:
        if self.rebuild:
            return None
        ledger_df = self.warehouse.ledger().select("feed_id", "file_key", "message_id")
        if self.skip_refused and BUNDLE in self.feeds.where("if_exists = 'fail'").kinds:
            ledger_df = ledger_df.union(
                self.warehouse.failures.read()
                .where("reason = 'refused'")
                .select(ledger_df.columns)
            )
        if self.earlier_ledger is None:
            return ledger_df
        return ledger_df.unionByName(self.earlier_ledger, allowMissingColumns=True)

    def _rebuilt(self) -> tuple[tuple[int, ...], tuple[str, ...]]:
        if not self.rebuild:
            return (), ()
        feeds = self.feeds.frame.select("feed_id", "destination").collect()
        return tuple(feed.feed_id for feed in feeds), tuple(
            sorted({feed.destination for feed in feeds})
        )
