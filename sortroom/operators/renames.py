"""Detect renamed columns by comparing them with the columns in a feed's earlier files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_size,
    array_union,
    avg,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    row_number,
    when,
    zeroifnull,
)

from sortroom.functions.text import safe_divide
from sortroom.operators.discovery import FILE_ID
from sortroom.operators.payloads import get_table_metadata
from sortroom.operators.sizing import broadcast_if_small, snapshot_config
from sortroom.operators.skew import salted_left_join
from sortroom.storage import staged

COLUMN_FEATURES = ("position", "value", "pattern", "outline")
# Weight of each feature in the confidence score.
FEATURE_WEIGHTS = {
    "name": 0.25,
    "position": 0.15,
    "value": 0.15,
    "pattern": 0.25,
    "outline": 0.2,
}
# A header below both thresholds more likely comes from an unrelated file, such as a sign-in page.
LEAST_CONFIDENCE, LEAST_NAME_SCORE = 0.3, 0.5


def suggest_renames(blocks: DataFrame) -> DataFrame:
    """Return one row per inspected file and missing configured column, with the best-matching header.

    Each unmatched header is scored on name similarity, whether it is in the missing column's former
    position, and the fraction of its cells whose value, pattern or outline appeared in that column in
    the feed's earlier readable files. A header is suggested for at most one column.
    """
    required_columns = (
        *FILE_ID,
        "file_key",
        "received_at",
        "status",
        "input_columns",
        "header",
        "rows_before",
        "rows",
    )
    blocks = staged(
        blocks.where("status IN ('ok', 'missing_columns')").select(*required_columns),
        "columns",
    )
    failed_blocks = blocks.where("status != 'ok'").withColumn(
        "missing", array_except("input_columns", "header")
    )
    missing_columns = get_table_metadata(failed_blocks).select(
        *FILE_ID, "file_key", explode("missing").alias("missing_column")
    )

    feature_keys = ["feed_id", "missing_column", "trait", "trait_value"]
    # One row per feed with a subset of its configured columns, so this is no larger than the config itself.
    missing_by_feed = snapshot_config(
        missing_columns.groupBy("feed_id").agg(
            collect_set("missing_column").alias("ever_missing")
        )
    )
    valid_blocks = blocks.where("status = 'ok'").join(
        broadcast_if_small(missing_by_feed), "feed_id"
    )
    feature_history = (
        _extract_column_features(
            valid_blocks, array_intersect("ever_missing", "header"), "missing_column"
        )
        .groupBy(*feature_keys)
        .agg(F.min("received_at").alias("known_since"))
    )

    unmatched_headers = array_compact(array_except("header", "input_columns"))
    candidate_features = _extract_column_features(
        failed_blocks, unmatched_headers, "suggested_header"
    ).withColumn("missing_column", explode("missing"))
    joined = salted_left_join(
        candidate_features, feature_history, feature_keys, spread_by=["message_id"]
    )
    was_seen = zeroifnull((col("known_since") < col("received_at")).cast("double"))
    feature_scores = (
        zeroifnull(avg(when(col("trait") == name, was_seen))).alias(f"{name}_score")
        for name in COLUMN_FEATURES
    )
    scored = (
        joined.groupBy(*FILE_ID, "missing_column", "suggested_header")
        .agg(*feature_scores)
        .withColumn(
            "name_score",
            _name_similarity(col("missing_column"), col("suggested_header")),
        )
        .withColumn(
            "confidence",
            sum(
                weight * col(f"{name}_score")
                for name, weight in FEATURE_WEIGHTS.items()
            ),
        )
        .where(
            (col("confidence") >= LEAST_CONFIDENCE)
            | (col("name_score") >= LEAST_NAME_SCORE)
        )
    )
    for partition_key, tiebreaker in (
        ("suggested_header", "missing_column"),
        ("missing_column", "suggested_header"),
    ):
        rank_window = Window.partitionBy(*FILE_ID, partition_key).orderBy(
            desc("confidence"), tiebreaker
        )
        scored = (
            scored.withColumn("rank", row_number().over(rank_window))
            .where("rank = 1")
            .drop("rank")
        )
    return missing_columns.join(scored, [*FILE_ID, "missing_column"], "left")


def _name_similarity(left: Column, right: Column) -> Column:
    """Return the greater of word Jaccard and Levenshtein similarity (0 to 1), ignoring case and punctuation."""
    tokenized = [
        regexp_extract_all(lower(name), lit(r"[\p{L}\p{N}]+"), 0)
        for name in (left, right)
    ]
    normalized = [array_join(tokens, "") for tokens in tokenized]
    jaccard = safe_divide(
        array_size(array_intersect(*tokenized)), array_size(array_union(*tokenized))
    )
    edit_distance_ratio = safe_divide(
        levenshtein(*normalized), greatest(*map(length, normalized))
    )
    return greatest(jaccard, 1 - edit_distance_ratio, lit(0.0))


def _extract_column_features(
    blocks: DataFrame, header_names: Column, name_column: str
) -> DataFrame:
    """Extract the position of each column in ``header_names``, and the value, pattern and outline of its cells.

    For example, ``OD-1204`` has the pattern ``AA-9999`` and the outline ``A-9``.
    """
    columns = blocks.withColumn(name_column, explode(header_names)).withColumn(
        "index", array_position("header", col(name_column)) - 1
    )
    position_features = get_table_metadata(columns).selectExpr(
        "*", "'position' AS trait", "index AS trait_value"
    )
    pattern = col("value")
    for char_class, replacement in ((r"\p{Lu}", "A"), (r"\p{Ll}", "a"), ("[0-9]", "9")):
        pattern = regexp_replace(pattern, char_class, replacement)
    stack_args = ", ".join(
        f"'{name}', xxhash64({name})" for name in COLUMN_FEATURES[1:]
    )
    cell_features = (
        columns.selectExpr(
            "*",
            "explode(array_compact(transform(rows, cells -> get(cells, int(index))))) AS value",
        )
        .withColumn("pattern", pattern)
        .withColumn("outline", regexp_replace("pattern", r"([Aa9])\1++", "$1"))
        .selectExpr(
            "*",
            f"stack({len(COLUMN_FEATURES) - 1}, {stack_args}) AS (trait, trait_value)",
        )
    )
    return position_features.union(cell_features.select(position_features.columns))
