"""Idempotent deduplication and upsert operations for merging new rows into stored ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from sortroom.operators.skew import aggregate_by


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the highest-ranked row per key, ordered by the ``precedence`` columns with nulls lowest."""
    return aggregate_by(df, keys, F.max(struct(*precedence)).alias("winner")).select(
        *keys, "winner.*"
    )


def keep_newest(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Upsert ``changes`` into ``stored``, never overwriting a newer row version with a stale one.

    ``merge_action`` records the last action applied to the row: inserted or updated. Unchanged
    rows retain their previous action.
    """
    version = struct(*precedence)
    is_stored = col("merge_action").isNotNull()
    merged = aggregate_by(
        stored.unionByName(changes, allowMissingColumns=True),
        keys,
        F.max(version).alias("winner"),
        F.max(when(is_stored, version)).alias("before"),
        F.max("merge_action").alias("merge_action"),
    )
    action = "CASE WHEN before IS NULL THEN 'inserted' WHEN winner > before THEN 'updated' ELSE merge_action END"
    return merged.selectExpr(*keys, "winner.*", f"{action} AS merge_action").select(
        stored.columns
    )
