"""Destination tables for files ingested from email."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sortroom.functions.names import TIMESTAMP_COLUMN, make_names_unique
from sortroom.functions.text import quoted
from sortroom.operators.sizing import broadcast_if_small, create_local_dataframe
from sortroom.session import run_together
from sortroom.sinks.swaps import SwapJournal
from sortroom.sinks.tables import BatchTable
from sortroom.sources.feeds import Feeds
from sortroom.storage import exists, encode_folder_name

LEAST_ROWS_PER_PIECE, MOST_PIECES = 20_000, 32

CATALOG_SCHEMA = "table_name string, columns array<string>, since_batch bigint"

_SOURCE_TYPE = "struct<feed_id: bigint, message_id: bigint, item_no: bigint, file_key: string, row_no: bigint>"
_METADATA_COLUMNS = (TIMESTAMP_COLUMN, "load_source", "load_table", "load_batch")


@dataclass(frozen=True)
class Table:
    """Destination table metadata: exact column names and the batch that created or last replaced it."""

    table_name: str
    columns: tuple[str, ...]
    since_batch: int

    @property
    def stored_columns(self) -> list[str]:
        """The physical column names, which must be unique ignoring case."""
        return make_names_unique(self.columns, reserved=_METADATA_COLUMNS)

    @property
    def folder(self) -> str:
        return encode_folder_name(self.table_name)


@dataclass
class TableWrite:
    """A batch's planned write to one table. If ``replaces`` is set, it overwrites earlier batches.

    ``routed_as`` holds the items' original target tables, which differ from ``table`` for rerouted items.
    """

    table: Table
    replaces: bool = False
    row_count: int = 0
    routed_as: set[str] = field(default_factory=set)

    def add(self, original_target: str, columns: Sequence[str], row_count: int) -> None:
        """Add items to this write, extending the table schema with any new columns."""
        self.table = replace(
            self.table, columns=tuple(dict.fromkeys([*self.table.columns, *columns]))
        )
        self.row_count += row_count
        self.routed_as.add(original_target)


class Destinations:
    """Plain Parquet tables at ``<root>/tables/load_table=<name>/load_batch=<number>``.

    Each table has its string columns, followed by ``updated_datetime`` and ``load_source``, which
    records each row's source file and row number. ``<root>/catalog`` lists the tables and their
    columns, so a run can look up any schema without opening a data file.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.path = f"{root}/tables"
        self.catalog = BatchTable(spark, f"{root}/catalog", CATALOG_SCHEMA)
        self._journal = SwapJournal(spark, f"{root}/journal")

    def admit(self, items_df: DataFrame) -> DataFrame:
        """Normalize inspected items' names and add ``has_usable_name``. This sink accepts any name as is."""
        return items_df.withColumn("has_usable_name", lit(True))

    def restore(self) -> None:
        """Recover the tables by completing any interrupted partition swap."""
        self._journal.finish()

    def existing(self, feeds: Feeds) -> DataFrame:
        """Return ``table_name`` and ``columns`` for at least the existing tables that ``feeds`` may write to."""
        return self.catalog.read_last()

    def tables(self, also: Iterable[str] = ()) -> dict[str, Table]:
        """Return the loaded tables by name. ``also`` lists possible external tables; this sink has none."""
        rows = self.catalog.read_last().collect()
        return {
            row.table_name: Table(row.table_name, tuple(row.columns), row.since_batch)
            for row in rows
        }

    def table_path(self, table_name: str) -> str:
        return f"{self.path}/load_table={encode_folder_name(table_name)}"

    def read(self, table_name: str, with_source: bool = False) -> DataFrame:
        """Read one table. A column is null in rows written before it was added."""
        df = self.stored_rows(self.tables()[table_name]).drop("load_batch")
        return df if with_source else df.drop("load_source")

    def stored_rows(self, table: Table) -> DataFrame:
        """Read a table with its physical schema, including ``load_source`` and ``load_batch``."""
        df = self._scan([table], self.catalog.last_batch())
        return df.where(f"load_batch >= {table.since_batch}").drop("load_table")

    def read_all(self, feeds: Feeds | None = None) -> DataFrame:
        """Read all tables, or those of ``feeds``, as lineage fields, ``table_name``, ``columns`` and ``cells``.

        Tables with the same columns share one scan.
        """
        tables = [
            table
            for table in self.tables().values()
            if feeds is None or feeds.may_load(table.table_name)
        ]
        tables_by_schema = defaultdict(list)
        last_batch = self.catalog.last_batch()
        for table in tables:
            tables_by_schema[table.columns].append(table)

        def read_cells(group: Sequence[Table]) -> DataFrame:
            cells_expr = f"CAST(array({', '.join(map(quoted, group[0].stored_columns))}) AS array<string>) AS cells"
            return self._scan(group, last_batch).selectExpr(
                *_METADATA_COLUMNS, cells_expr
            )

        catalog_rows = ({**vars(table), "load_table": table.folder} for table in tables)
        catalog_df = create_local_dataframe(
            self.spark, catalog_rows, f"load_table string, {CATALOG_SCHEMA}"
        )
        return (
            reduce(
                DataFrame.union,
                map(read_cells, tables_by_schema.values() or [[Table("", (), 0)]]),
            )
            .join(broadcast_if_small(catalog_df), "load_table")
            .where("load_batch >= since_batch")
            .select("load_source.*", "table_name", "columns", "cells", TIMESTAMP_COLUMN)
        )

    def rewrite(self, table: Table, batches: Iterable[int], df: DataFrame) -> None:
        """Replace the given batch partitions of a table with ``df``, which has the ``stored_rows`` schema."""
        self._journal.replace(
            self.table_path(table.table_name), "load_batch", df, list(map(str, batches))
        )

    def clear(self, table: Table) -> None:
        """Truncate a table that is no longer in the catalog."""
        empty_df = create_local_dataframe(
            self.spark, [], f"{_build_file_schema(())}, load_batch bigint"
        )
        writer = empty_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.table_path(table.table_name), "overwrite", ["load_batch"])

    def write(
        self,
        blocks_df: DataFrame,
        writes: Collection[TableWrite],
        batch: int,
        rebalance: bool = True,
    ) -> None:
        """Idempotently write one batch of decoded blocks to their ``target_table``.

        Cells are aligned to their table's columns by name. Tables with the same columns share one
        job, which reads only the blocks routed to them; each replaced table gets its own job. A
        table that receives no rows gets a schema-only file.

        ``rebalance`` shuffles whole blocks, so a small table is written as one file and a larger one
        is salted into buckets, which adaptive query execution splits if they are still too large.
        """
        write_groups = defaultdict(list)
        for write in writes:
            if write.row_count or write.replaces:
                write_groups[
                    write.table.table_name if write.replaces else write.table.columns
                ].append(write)
        targets = (
            {
                "target_table": write.table.table_name,
                "load_table": write.table.folder,
                "wanted": write.table.columns,
                "pieces": min(MOST_PIECES, write.row_count // LEAST_ROWS_PER_PIECE + 1),
                "job": job_index,
            }
            for job_index, group in enumerate(write_groups.values())
            for write in group
        )
        targets_df = create_local_dataframe(
            self.spark,
            targets,
            "target_table string, load_table string, wanted array<string>, pieces int, job int",
        )
        aligned_df = blocks_df.join(
            broadcast_if_small(targets_df), "target_table"
        ).selectExpr(
            "*",
            "transform(wanted, name -> get(positions, int(array_position(columns, name)) - 1)) AS picks",
        )

        def write_rows(job_index: int, group: Sequence[TableWrite]) -> None:
            original_targets = sorted(
                {name for write in group for name in write.routed_as}
            )
            job_blocks_df = aligned_df.where(f"job = {job_index}").where(
                col("table_name").isin(original_targets)
            )
            if rebalance:
                salt_expr = "pmod(hash(message_id, rows_before), pieces) AS piece"
                job_blocks_df = job_blocks_df.selectExpr("*", salt_expr).hint(
                    "rebalance", "load_table", "piece"
                )
            output_df = _blocks_to_table_rows(job_blocks_df, group[0].table, batch)
            if group[0].replaces:
                writer = output_df.drop("load_table").write.option(
                    "partitionOverwriteMode", "static"
                )
                writer.parquet(
                    self.table_path(group[0].table.table_name),
                    "overwrite",
                    ["load_batch"],
                )
            else:
                writer = output_df.write.option("partitionOverwriteMode", "dynamic")
                writer.parquet(self.path, "overwrite", ["load_table", "load_batch"])

        def write_schema(table: Table) -> None:
            empty_df = create_local_dataframe(
                self.spark, [], _build_file_schema(table.stored_columns)
            )
            empty_df.write.parquet(
                f"{self.table_path(table.table_name)}/load_batch={batch}",
                mode="overwrite",
            )

        actions = [
            partial(write_rows, *job_args)
            for job_args in enumerate(write_groups.values())
        ]
        actions += [
            partial(write_schema, write.table)
            for write in writes
            if not write.row_count
        ]
        run_together(self.spark, actions)

    def publish(self, tables: Iterable[Table], batch: int) -> None:
        """Write the catalog snapshot for a batch, making its rows visible to ``read``."""
        self.catalog.write(
            create_local_dataframe(
                self.spark, map(vars, tables), CATALOG_SCHEMA
            ).coalesce(1),
            batch,
        )

    def _scan(self, tables: Sequence[Table], last_batch: int) -> DataFrame:
        schema = f"{_build_file_schema(tables[0].stored_columns)}, load_table string, load_batch bigint"
        paths = [
            path
            for table in tables
            if exists(self.spark, path := self.table_path(table.table_name))
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).where(f"load_batch <= {last_batch}")


def _build_file_schema(stored_columns: Iterable[str]) -> str:
    string_fields = (f"{quoted(name)} string" for name in stored_columns)
    return ", ".join(
        [*string_fields, f"{TIMESTAMP_COLUMN} timestamp", f"load_source {_SOURCE_TYPE}"]
    )


def _blocks_to_table_rows(aligned_df: DataFrame, table: Table, batch: int) -> DataFrame:
    """Explode aligned blocks into rows with the table's physical schema."""
    return (
        aligned_df.selectExpr("*", "posexplode(rows) AS (row_index, cells)")
        .selectExpr(
            *(f"get(cells, picks[{index}])" for index in range(len(table.columns))),
            "sent_at",
            "struct(feed_id, message_id, bigint(item_no) AS item_no, file_key, rows_before + row_index + 1 AS row_no)",
            "load_table",
            f"bigint({batch})",
        )
        .toDF(*table.stored_columns, *_METADATA_COLUMNS)
    )
