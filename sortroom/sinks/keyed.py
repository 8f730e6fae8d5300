"""Upserts into partitioned Parquet."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sortroom.operators.sizing import create_local_dataframe
from sortroom.sinks.swaps import SwapJournal
from sortroom.storage import (
    list_partition_values,
    read_json_metadata,
    staged,
    staging_scope,
    write_json_metadata,
)

# Above this limit, a merge selects the affected partitions with a semi join instead of an IN list.
MAX_LISTED_PARTITIONS = 10_000
WRITE_SALT_BUCKETS = 8


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, where a merge rewrites only the affected partitions.

    ``partition`` is a non-null SQL expression over the keys. It is stored in ``<path>.state``, and a
    table written with a different expression is repartitioned before a merge. That directory also
    holds the journal used to recover an interrupted merge.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition: str

    def exists(self) -> bool:
        self._journal.finish()
        return bool(
            list_partition_values(self.spark, self.path, "part")
        ) and not self._layout().get("is_being_created")

    def stored_partition(self) -> str | None:
        """Return the partition expression of the stored data, if known."""
        return self._layout().get("partition")

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` unless it already contains data."""
        if not self.exists():
            self._set_layout(is_being_created=True)
            writer = self._placed(rows).write.option("partitionOverwriteMode", "static")
            writer.parquet(self.path, "overwrite", ["part"])
            self._set_layout(partition=self.partition)

    def read(self) -> DataFrame:
        return self._scan().drop("part")

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(affected_df, updates_df)``, which must keep every key.

        ``updates_df`` is evaluated twice, so stage it first if it is expensive to compute.
        """
        if not self.exists():
            self.create(merge_fn(self.read(), updates_df))
            return
        if self.stored_partition() != self.partition:
            self._set_layout()
            self._journal.replace(
                self.path, "part", self._placed(self.read()), touched=None
            )
            self._set_layout(partition=self.partition)

        partitions_df = updates_df.selectExpr(
            f"string({self.partition}) AS part"
        ).distinct()
        partition_values = [
            row.part for row in partitions_df.limit(MAX_LISTED_PARTITIONS + 1).collect()
        ]
        if not partition_values:
            return
        if len(partition_values) > MAX_LISTED_PARTITIONS:
            affected_df = self._scan().join(partitions_df, "part", "left_semi")
        else:
            affected_df = self._scan().where(col("part").isin(partition_values))
        self._journal.replace(
            self.path,
            "part",
            self._placed(merge_fn(affected_df.drop("part"), updates_df)),
            touched=(),
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key."""

        def replace_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df, list(self.keys), "left_anti"
            ).unionByName(updates_df)

        if not self.exists():
            self.create(rows)
            return
        with staging_scope(self.spark):
            self.merge(staged(rows, "changes"), replace_rows)

    @property
    def _journal(self) -> SwapJournal:
        return SwapJournal(self.spark, f"{self.path}.state")

    def _layout(self) -> dict:
        return read_json_metadata(self.spark, f"{self.path}.state/layout.json")

    def _set_layout(self, **layout: object) -> None:
        write_json_metadata(self.spark, f"{self.path}.state/layout.json", layout)

    def _scan(self) -> DataFrame:
        schema = f"{self.schema}, part string"
        if not self.exists():
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def _placed(self, rows: DataFrame) -> DataFrame:
        # Salt and rebalance to spread skewed partitions across tasks and write each small one as a single file.
        salt_expr = f"pmod(hash({', '.join(self.keys)}), {WRITE_SALT_BUCKETS}) AS _salt"
        salted_df = rows.selectExpr(
            *StructType.fromDDL(self.schema).names,
            f"string({self.partition}) AS part",
            salt_expr,
        )
        return salted_df.hint("rebalance", "part", "_salt").drop("_salt")
