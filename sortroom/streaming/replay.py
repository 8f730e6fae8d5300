"""Run a streaming job on all available data, or replay stored tables through it in event-time order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from sortroom.operators.sizing import estimate_size_bytes
from sortroom.session import run_together, session_settings
from sortroom.sources.tables import BYTES_PER_MICRO_BATCH, NO_AGE_LIMIT
from sortroom.storage import exists

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class ReplaySource:
    """A stored table to replay, with its event-time column and the key columns that identify a row."""

    rows: DataFrame
    time_column: str
    keys: Sequence[str]


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    stateful: bool = False,
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop.

    A ``stateful`` query's shuffle partition count is fixed at its first start and AQE cannot adjust it,
    so it is set to one per core. No job here emits rows on a watermark advance alone, so no-data
    micro-batches are disabled; expired state is evicted by the next micro-batch with data.
    """
    stateful_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    with session_settings(spark, stateful_settings if stateful else {}):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def replay(
    sources: Sequence[ReplaySource],
    writer_factory: Callable[..., DataStreamWriter],
    root: str,
    min_batches: int = REPLAY_BATCHES,
    stateful: bool = False,
) -> None:
    """Replay stored tables through a streaming job in event-time order, regardless of their file order.

    The tables are split into ``min_batches`` time ranges, or more if the batches would be too large.
    Each range is written in turn to landing folders under ``root``, after which the job resumes from its
    checkpoint, processes it and stops. A later call with the same root writes only rows not yet replayed.
    """
    spark = sources[0].rows.sparkSession
    landing_dirs = [f"{root}/landing-{index}" for index in range(len(sources))]
    pending_dfs = [
        _find_unreplayed_rows(source, landing_dir)
        for source, landing_dir in zip(sources, landing_dirs)
    ]
    num_batches = max(
        min_batches, estimate_size_bytes(sources[0].rows) // BYTES_PER_MICRO_BATCH + 1
    )
    event_times = pending_dfs[0].select(
        unix_seconds(sources[0].time_column).alias("at")
    )
    probabilities = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        sorted(set(event_times.approxQuantile("at", probabilities, 0.03 / num_batches)))
        if probabilities
        else []
    )

    def write_time_range(
        source: ReplaySource,
        df: DataFrame,
        landing_dir: str,
        start: float | None,
        end: float | None,
    ) -> None:
        event_time = col(source.time_column)
        if start is not None:
            df = df.where(event_time >= timestamp_seconds(lit(start)))
        if end is not None:
            df = df.where(
                event_time.isNull() | (event_time < timestamp_seconds(lit(end)))
            )
        if boundaries or not (exists(spark, landing_dir) and df.isEmpty()):
            df.write.parquet(landing_dir, mode="append")

    writer = None
    for start, end in zip([None, *boundaries], [*boundaries, None]):
        run_together(
            spark,
            [
                partial(write_time_range, *args, start, end)
                for args in zip(sources, pending_dfs, landing_dirs)
            ],
        )
        if writer is None:
            readers = (
                spark.readStream.schema(df.schema).options(**NO_AGE_LIMIT)
                for df in pending_dfs
            )
            writer = writer_factory(
                *(
                    reader.parquet(landing_dir)
                    for reader, landing_dir in zip(readers, landing_dirs)
                )
            )
        run_available_now(spark, writer, f"{root}/checkpoint", stateful)


def _find_unreplayed_rows(source: ReplaySource, landing_dir: str) -> DataFrame:
    df, join_key = source.rows, struct(*source.keys)
    if not exists(df.sparkSession, landing_dir):
        return df
    replayed_keys = (
        df.sparkSession.read.schema(df.schema)
        .parquet(landing_dir)
        .select(join_key.alias("_landed"))
        .distinct()
    )
    return df.join(replayed_keys, join_key == col("_landed"), "left_anti")
