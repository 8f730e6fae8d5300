"""Skew-resistant aggregations, joins and window operations for data with hot keys.

A plain window, or a join back to an aggregate, sends an entire group to one task. These operators
first split each group across partitions, then combine just one summary row per split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from sortroom.operators.sizing import fits_broadcast
from sortroom.storage import staged

NUM_SALT_BUCKETS = 1024


def aggregate_by(
    frame: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimized for the sort-based aggregation Spark uses for structs and arrays.

    Sorting is fast on the first key's eight-byte prefix and slow on the rest. Grouping first by a hash
    of all keys lets the prefix comparison decide, even when the keys share a common prefix.
    """
    return (
        frame.groupBy(xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def with_group_aggregates(
    frame: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: Sequence[str],
    extend: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add group-level columns to every row. Rows with a null key get nulls.

    The columns are ``aggregates`` plus any that ``extend`` joins to the aggregated DataFrame.
    Rows are salted by ``spread_by``, and each group's values are replicated only to the salt buckets
    its rows use. A hot key is thus spread over many tasks, while a single-row group needs one copy.
    ``frame`` is scanned twice, so it should be materialized.
    """
    salted = frame.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(NUM_SALT_BUCKETS))
    )
    groups = aggregate_by(
        salted, keys, collect_set("_salt").alias("_salt"), *aggregates
    )
    if extend:
        groups = extend(groups)
    replicated = groups.withColumn("_salt", explode("_salt"))
    return salted.join(replicated, ["_salt", *keys], "left").drop("_salt")


def salted_left_join(
    frame: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join a table of any size with unique join keys, salting to avoid skew. ``frame`` is scanned twice."""
    return with_group_aggregates(
        frame,
        keys,
        spread_by=spread_by,
        extend=lambda groups: groups.join(table, list(keys)),
    )


def join_lookup(
    frame: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join a materialized table with unique join keys: a broadcast join if it fits, otherwise a salted join."""
    if fits_broadcast(table):
        return frame.join(broadcast(table), list(keys), "left")
    return salted_left_join(frame, table, keys, spread_by)


def with_group_sequence(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Number the rows in each group by ``order_by``, which must have no ties. Null keys are grouped normally.

    Adds ``position`` (1-based), ``group_size``, and the structs ``first``, ``previous`` and
    ``following`` with the ``order_by`` and ``carry`` columns of those rows. The input is evenly
    range-partitioned and windows run within each partition, so only groups that span a partition
    boundary need a correction.
    """
    partitioned = frame.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    keyed_rows = staged(partitioned, "ranges").withColumns(
        {
            "_key": xxhash64(*keys),
            "_group": struct(*keys),
            "_item": struct(*order_by, *carry),
        }
    )

    segment_keys = ["_key", "_group", "_range"]
    group_window = Window.partitionBy("_key", "_group")
    ordered_group_window = group_window.orderBy("_range")
    boundary_corrections = (
        keyed_rows.groupBy(*segment_keys)
        .agg(
            count("*").alias("rows"),
            F.min("_item").alias("head"),
            F.max("_item").alias("tail"),
        )
        .select(
            *segment_keys,
            (F.sum("rows").over(ordered_group_window) - col("rows")).alias("_before"),
            (F.sum("rows").over(group_window) - col("rows")).alias("_elsewhere"),
            F.min("head").over(group_window).alias("_first"),
            lag("tail").over(ordered_group_window).alias("_previous"),
            lead("head").over(ordered_group_window).alias("_following"),
        )
        .where(col("_elsewhere") > 0)
    )

    segment_window = Window.partitionBy(*segment_keys).orderBy(*order_by)
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return keyed_rows.join(boundary_corrections, segment_keys, "left").select(
        *frame.columns,
        (row_number().over(segment_window) + zeroifnull("_before")).alias("position"),
        (count("*").over(full_segment_window) + zeroifnull("_elsewhere")).alias(
            "group_size"
        ),
        coalesce("_first", first("_item").over(full_segment_window)).alias("first"),
        coalesce(lag("_item").over(segment_window), "_previous").alias("previous"),
        coalesce(lead("_item").over(segment_window), "_following").alias("following"),
    )
