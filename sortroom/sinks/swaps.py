"""Crash-safe partition replacement for Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sortroom.storage import (
    list_partition_values,
    read_json_metadata,
    write_json_metadata,
)


@dataclass(frozen=True)
class SwapJournal:
    """A write-ahead journal that stages new partitions in ``folder`` before overwriting existing ones.

    After staging, a journal entry records the target and is cleared once the copy completes.
    Recovery replays the copy for any pending entry.
    """

    spark: SparkSession
    folder: str

    def replace(
        self,
        path: str,
        partition_col: str,
        df: DataFrame,
        touched: Sequence[str] | None,
    ) -> None:
        """Overwrite the partitions present in ``df`` or listed in ``touched``; ``None`` overwrites all."""
        self.finish()
        df.write.option("partitionOverwriteMode", "static").parquet(
            f"{self.folder}/rows", "overwrite", [partition_col]
        )
        swap = {
            "path": path,
            "column": partition_col,
            "touched": touched,
            "schema": df.schema.jsonValue(),
        }
        write_json_metadata(self.spark, f"{self.folder}/swap.json", swap)
        self.finish()

    def finish(self) -> None:
        """Complete the pending swap, if any."""
        if swap := read_json_metadata(self.spark, f"{self.folder}/swap.json"):
            self._copy(
                swap["path"],
                swap["column"],
                swap["touched"],
                StructType.fromJson(swap["schema"]),
            )
            write_json_metadata(self.spark, f"{self.folder}/swap.json", {})

    def _copy(
        self,
        path: str,
        partition_col: str,
        touched: Sequence[str] | None,
        schema: StructType,
    ) -> None:
        staged_df = self.spark.read.schema(schema).parquet(f"{self.folder}/rows")
        writer = staged_df.write.option(
            "partitionOverwriteMode", "static" if touched is None else "dynamic"
        )
        writer.parquet(path, "overwrite", [partition_col])
        for empty_partition in set(touched or ()) - set(
            list_partition_values(self.spark, f"{self.folder}/rows", partition_col)
        ):
            staged_df.drop(partition_col).limit(0).write.parquet(
                f"{path}/{partition_col}={empty_partition}", "overwrite"
            )
