"""General-purpose DataFrame transformations for tables and reports."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when, zeroifnull

from sortroom.functions.text import MISSING_TEXT, quoted

# Separators replaced with an underscore in report column names. Consecutive matches are not collapsed.
_REPORT_NAME_SEPARATORS = re.compile(": |[-: ]")


def report_column_name(prefix: str, value: str) -> str:
    """Build a pivot column name: ``Sent`` and ``Flow: Cart - D1`` give ``Sent_Flow_Cart___D1``."""
    return _REPORT_NAME_SEPARATORS.sub("_", f"{prefix}_{value}")


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    metric: str,
    values: Sequence[str],
) -> DataFrame:
    """Group by ``keys`` and sum ``metric`` into one ``<metric>_<value>`` column per pivot value.

    Null metrics count as 0, and a cell with no matching rows is null. Since the values are known,
    conditional aggregation needs one shuffle, whereas ``pivot`` plans two.
    """
    aggregates = (
        F.sum(when(col(pivot_column) == value, zeroifnull(metric))).alias(
            report_column_name(metric, value)
        )
        for value in values
    )
    return df.dropna(subset=[*keys, pivot_column]).groupBy(*keys).agg(*aggregates)


def fill_zero(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace nulls with 0 in the non-key columns of a pivot."""
    return df.withColumns(
        {name: zeroifnull(quoted(name)) for name in df.columns if name not in keys}
    )


def with_row_total(df: DataFrame, keys: Sequence[str], total_column: str) -> DataFrame:
    """Insert a row total between a pivot's key columns and value columns."""
    value_columns = [quoted(column) for column in df.columns if column not in keys]
    total_sql = f"aggregate(array({', '.join(value_columns)}), 0L, (total, cell) -> total + coalesce(cell, 0))"
    return df.select(*keys, expr(total_sql).alias(total_column), *value_columns)


def join_column_blocks(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner join the DataFrames on ``keys``."""
    return reduce(lambda left, right: left.join(right, list(keys)), dfs)


def stringify(
    df: DataFrame, keep: Sequence[str] = (), null_text: str = MISSING_TEXT
) -> DataFrame:
    """Cast all columns except ``keep`` to string, for consumers that expect string-only tables."""
    return df.withColumns(
        {
            name: coalesce(col(quoted(name)).cast("string"), lit(null_text))
            for name in df.columns
            if name not in keep
        }
    )
