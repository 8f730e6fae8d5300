"""Size checks for data that is broadcast or collected to the driver."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sortroom.session import session_settings
from sortroom.storage import staged

MAX_BROADCAST_BYTES = 8 << 20
MAX_CONFIG_ROWS = 10_000

# Approximate on-disk bytes per core above which Spark parallelizes a scan across all cores.
_FULL_SCAN_BYTES_PER_CORE = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate: exact for local relations, based on file sizes for stored tables."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small lookup table. Larger tables fall back to a shuffle join."""
    return (
        broadcast(frame) if estimate_size_bytes(frame) <= MAX_BROADCAST_BYTES else frame
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Check whether a table that grows with the data is still within the session's auto-broadcast threshold."""
    return (
        estimate_size_bytes(frame)
        <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def prefilter_by_keys(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table to a small batch's keys, so that a later join does not shuffle all of it.

    The table is returned unchanged if it is already small or the keys are too large to broadcast.
    """
    if fits_broadcast(history) or not fits_broadcast(keys):
        return history
    return history.join(broadcast(keys), keys.columns, "left_semi")


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition a small scan to parallelize expensive row decoding. A large scan is never shuffled."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(frame)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        frame.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _FULL_SCAN_BYTES_PER_CORE
        else frame
    )


def split_scans_by_file(staged_table: DataFrame) -> AbstractContextManager[None]:
    """Temporarily cap scan partitions at about one file of a staged table, i.e. the output of one write task."""
    spark = staged_table.sparkSession
    conf = staged_table.sparkSession._jconf
    file_bytes = (
        estimate_size_bytes(staged_table) // max(1, len(staged_table.inputFiles()))
        + conf.filesOpenCostInBytes()
    )
    split_bytes = min(conf.filesMaxPartitionBytes(), file_bytes)
    return session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    )


def snapshot_config(config: DataFrame) -> DataFrame:
    """Snapshot a configuration table so that every step of a run sees the same rows.

    Tables of up to ``MAX_CONFIG_ROWS`` rows are inlined in the query plan; larger ones are staged.
    """
    rows = config.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        return staged(config, "config")
    return create_local_dataframe(
        config.sparkSession, (row.asDict() for row in rows), config.schema
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that it can be read without a Python worker."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect values used to build a schema, raising ``ValueError`` if there are more than ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows
