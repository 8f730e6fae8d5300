"""Operations on the ledger, which records the file keys that each feed has loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    hour,
    lit,
    when,
)

from sortroom.functions.dates import local_time
from sortroom.operators.payloads import decode, explode_records, get_table_metadata
from sortroom.operators.sizing import fits_broadcast, prefilter_by_keys
from sortroom.operators.skew import salted_left_join
from sortroom.sources.feeds import Feeds
from sortroom.storage import staged

LEDGER_FILE_HEADER = "filename"


def with_key_flags(
    files: DataFrame,
    ledger: DataFrame,
    second_key: bool = True,
    is_stored: bool = False,
) -> DataFrame:
    """Add ``has_key`` and ``has_other_key``, indicating which of a file's keys are in its feed's ledger.

    Keys must match exactly, and nulls never match. Legacy tools recorded a link under either of
    its keys. Entries with a ``message_id`` were written by this pipeline, always under ``file_key``,
    and are matched on that key only, so the result does not depend on how the mail is batched.

    A small ledger is broadcast. A large one uses a salted join, since a frequently resent file name
    can cause skew; in that case ``files`` is staged first unless ``is_stored`` is set.
    """
    valid_entries = ledger.where(col("file_key").isNotNull())
    lookups = {
        "file_key": valid_entries.selectExpr("feed_id", "file_key", "true AS has_key")
    }
    if second_key:
        legacy_entries = (
            valid_entries.where(col("message_id").isNull())
            if "message_id" in valid_entries.columns
            else valid_entries
        )
        lookups["other_key"] = legacy_entries.selectExpr(
            "feed_id", "file_key AS other_key", "true AS has_other_key"
        )

    can_broadcast = fits_broadcast(valid_entries)
    flagged = files = files if can_broadcast or is_stored else staged(files, "files")
    for join_key, entries in lookups.items():
        if can_broadcast:
            flagged = flagged.join(
                broadcast(entries.distinct()), ["feed_id", join_key], "left"
            )
        else:
            filtered_entries = prefilter_by_keys(
                entries, files.select("feed_id", join_key)
            ).distinct()
            flagged = salted_left_join(
                flagged,
                filtered_entries,
                ["feed_id", join_key],
                spread_by=["message_id"],
            )
    has_other_key = col("has_other_key").isNotNull() if second_key else lit(False)
    return flagged.withColumns(
        {"has_key": col("has_key").isNotNull(), "has_other_key": has_other_key}
    )


def mark_known(
    files: DataFrame,
    ledger: DataFrame | None,
    second_key: bool = True,
    is_stored: bool = False,
) -> DataFrame:
    """Add ``is_known``, indicating whether the file was already loaded under either key."""
    if ledger is None:
        return files.withColumn("is_known", lit(False))
    flagged = with_key_flags(files, ledger, second_key, is_stored)
    return flagged.withColumn("is_known", expr("has_key OR has_other_key")).drop(
        "has_key", "has_other_key"
    )


def parse_ledger_files(ledger_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse single-column CSV ledgers and return their keys, including duplicates, and the corrupt files."""
    files = ledger_files.withColumnRenamed("payload", "content").withColumn(
        "file_format", lit("ledger")
    )
    header_error = when(
        col("header") != lit([LEDGER_FILE_HEADER]),
        f"the header is not just {LEDGER_FILE_HEADER!r}",
    )
    blocks = staged(
        decode(files).withColumn("error", coalesce("error", header_error)),
        "ledger-files",
    )
    keys = explode_records(blocks.where(col("error").isNull())).select(
        "feed_id", col("cells")[0].alias("file_key")
    )
    corrupt = (
        get_table_metadata(blocks)
        .where(col("error").isNotNull())
        .select("ledger_file_id", "feed_id", "error")
    )
    return keys.where(col("file_key").isNotNull()), corrupt


def merge_keys(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Merge ledger entries and imported keys into one row per feed and file key, tracking their source."""
    combined = ledger.selectExpr(
        "feed_id", "file_key", "loaded_at", "false AS is_imported"
    ).unionByName(keys.withColumn("is_imported", lit(True)), allowMissingColumns=True)
    return (
        combined.where(col("file_key").isNotNull())
        .groupBy("feed_id", "file_key")
        .agg(
            bool_and("is_imported").alias("inserted"),
            F.min("loaded_at").alias("loaded_at"),
            count_if("is_imported").alias("csv_lines"),
        )
    )


def reconcile(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count each key's occurrences in the mail and in the ledger. Links are counted under their recorded key."""
    mail_keys = with_key_flags(files, ledger).selectExpr(
        "feed_id",
        "IF(has_other_key AND NOT has_key, other_key, file_key) AS file_key",
        "received_at",
        "true AS is_mail",
    )
    ledger_keys = ledger.selectExpr("feed_id", "file_key", "false AS is_mail")
    counts = (
        mail_keys.unionByName(ledger_keys, allowMissingColumns=True)
        .where(col("file_key").isNotNull())
        .groupBy("feed_id", "file_key")
        .agg(
            count_if("is_mail").alias("mail_files"),
            count_if(~col("is_mail")).alias("ledger_entries"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    found_in = "CASE WHEN ledger_entries = 0 THEN 'mail_only' WHEN mail_files = 0 THEN 'ledger_only' ELSE 'both' END"
    return counts.selectExpr(
        "feed_id",
        "file_key",
        f"{found_in} AS found_in",
        "mail_files",
        "ledger_entries",
        "first_received_at",
    )


def derive_cursors_from_ledger(feeds: Feeds, ledger: DataFrame) -> DataFrame:
    """Return each feed's cursor, ``advanced`` to its latest load in the ledger if that is more recent."""
    last_load = local_time(F.max("loaded_at"), feeds.clock.zone)
    loads = ledger.groupBy("feed_id").agg(
        last_load.cast("date").alias("day"), hour(last_load).alias("hour")
    )
    should_advance = expr(
        "day IS NOT NULL AND (cursor_date IS NULL OR day > cursor_date"
        " OR (day = cursor_date AND hour > coalesce(last_run_hour, -1)))"
    )
    return feeds.frame.join(loads, "feed_id", "left").select(
        "feed_id",
        when(should_advance, col("day"))
        .otherwise(col("cursor_date"))
        .alias("last_run_date"),
        when(should_advance, col("hour"))
        .otherwise(col("last_run_hour"))
        .alias("last_run_hour"),
        should_advance.alias("advanced"),
    )
