"""A ``mapInArrow`` wrapper for the few steps that need Python workers: decoding and downloading."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import sortroom

MAX_INPUT_BATCH_BYTES = 1 << 20
FLUSH_ROWS = 1_000
FLUSH_BYTES = 2 << 20
MAX_CACHED_BYTES = 16 << 20

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sortroom)


def flat_map(
    frame: DataFrame,
    func: Callable[..., Iterable[dict]],
    input_columns: Sequence[str],
    output_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` on each row's ``input_columns`` and flatten the results, using Arrow batches.

    ``func`` yields dicts matching the ``output_ddl`` schema; missing keys become null. Existing
    columns not listed in ``drop`` are passed through without conversion to Python objects. A dict's
    optional ``weight``, its estimated size in bytes, bounds output batch size regardless of fan-out.
    Input batches end at the first row past ``MAX_INPUT_BATCH_BYTES``; an oversized row is never split.
    """
    _limit_arrow_batch_size(frame.sparkSession)
    added_schema = StructType.fromDDL(output_ddl)
    passthrough_fields = [
        field for field in frame.schema.toNullable() if field.name not in drop
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    output_names = passthrough_names + added_schema.names
    row_type = pa.struct(to_arrow_schema(added_schema))

    def build_output_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[dict]
    ) -> pa.RecordBatch:
        columns = batch.select(passthrough_names).take(source_indices).columns
        return pa.RecordBatch.from_arrays(
            columns + pa.array(rows, row_type).flatten(), output_names
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memoized_func = _memoize_last(func)
        for batch in batches:
            source_indices, rows, size_bytes = [], [], 0
            for source_index, args in enumerate(
                zip(*(batch[name].to_pylist() for name in input_columns))
            ):
                for row in memoized_func(args):
                    source_indices.append(source_index)
                    rows.append(row)
                    size_bytes += row.get("weight", 0)
                    if size_bytes >= FLUSH_BYTES or len(rows) >= FLUSH_ROWS:
                        yield build_output_batch(batch, source_indices, rows)
                        source_indices, rows, size_bytes = [], [], 0
            if rows:
                yield build_output_batch(batch, source_indices, rows)
        # Workers are reused across tasks, and Arrow would otherwise retain freed buffers while one is idle.
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(
        process_batches, StructType(passthrough_fields + added_schema.fields)
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size. The setting is not restored, as Spark reads it at execution time.

    A worker uses about three times the batch size in memory, and each core runs one worker per Python step in a task.
    """
    if spark._jconf.arrowMaxBytesPerBatch() > MAX_INPUT_BATCH_BYTES:
        spark.conf.set(
            "spark.sql.execution.arrow.maxBytesPerBatch", MAX_INPUT_BATCH_BYTES
        )


def _memoize_last(
    func: Callable[..., Iterable[dict]],
) -> Callable[[tuple], Iterator[dict]]:
    """Cache the most recent result of ``func`` if it is smaller than ``MAX_CACHED_BYTES``.

    Feeds that share a message produce adjacent rows, so this avoids decoding it again for each feed.
    """
    cached_args, cached_rows = None, []

    def memoized_func(args: tuple) -> Iterator[dict]:
        nonlocal cached_args, cached_rows
        if args == cached_args:
            yield from cached_rows
            return
        cached_rows, size_bytes = [], 0
        for row in func(*args):
            size_bytes += row.get("weight", 0)
            if size_bytes < MAX_CACHED_BYTES:
                cached_rows.append(row)
            yield row
        cached_args = args if size_bytes < MAX_CACHED_BYTES else None

    return memoized_func
