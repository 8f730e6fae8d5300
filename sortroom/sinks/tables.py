"""A generic table writer and a table partitioned by batch number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sortroom.operators.sizing import create_local_dataframe
from sortroom.storage import exists, list_partition_values

SAVE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def write_table(
    frame: DataFrame,
    path: str,
    if_exists: str = "replace",
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Write a DataFrame in append, replace or fail mode and return the resulting table.

    ``file_format`` and ``options`` can select any data source available to the session.
    """
    frame.write.format(file_format).options(**options).mode(SAVE_MODES[if_exists]).save(
        path
    )
    return (
        frame.sparkSession.read.format(file_format)
        .options(**options)
        .schema(frame.schema)
        .load(path)
    )


class BatchTable:
    """A Parquet table partitioned by the ``batch`` column.

    Rewriting a batch overwrites its partition, so retries are idempotent. A single writer writes
    batches in ascending order, so only the latest can be incomplete, in which case readers skip it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, frame: DataFrame, batch: int) -> None:
        """Write one batch, casting it to the table schema and filling missing columns with nulls."""
        types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        cast_exprs = (
            f"CAST({name if name in frame.columns else 'NULL'} AS {types[name]}) AS {name}"
            for name in types
        )
        writer = frame.selectExpr(*cast_exprs).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._folder(batch), mode="overwrite")

    def has(self, batch: int) -> bool:
        return exists(self.spark, f"{self._folder(batch)}/_SUCCESS")

    def last_batch(self) -> int:
        """Return the latest completed batch number, or -1 if there is none."""
        return max(self._finished(), default=-1)

    def read(self, since: int = 0) -> DataFrame:
        """Read completed batches from ``since`` onward, returning an empty DataFrame if there are none."""
        schema = f"{self.schema}, batch bigint"
        batches = [batch for batch in self._finished() if batch >= since]
        if not batches:
            return create_local_dataframe(self.spark, [], schema)
        paths = map(self._folder, batches) if since > 0 else [self.path]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).where(col("batch") <= batches[-1])

    def read_batch(self, batch: int) -> DataFrame:
        if batch < 0:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(batch))

    def read_last(self) -> DataFrame:
        """Read only the latest batch, for tables where each batch is a full snapshot."""
        return self.read_batch(self.last_batch())

    def _finished(self) -> list[int]:
        batches = sorted(
            map(int, list_partition_values(self.spark, self.path, "batch"))
        )
        while batches and not self.has(batches[-1]):
            batches.pop()
        return batches

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"
