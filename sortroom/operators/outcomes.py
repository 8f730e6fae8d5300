"""Determine each item's load outcome as if the items were processed sequentially in arrival order.

No sequential processing is needed. A file's outcome depends only on the first file with its key, the first
item of its table and the items that replace that table, all of which are aggregates over metadata.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, struct, when

from sortroom.operators.discovery import ARRIVAL_ORDER
from sortroom.operators.sizing import broadcast_if_small
from sortroom.operators.skew import with_group_aggregates
from sortroom.sources.feeds import BUNDLE, Feeds

LOAD_ORDER = (*ARRIVAL_ORDER, "feed_id", "item_no")

# Outcome groups: rows remain in a table after the batch, the item counts as loaded, or the item failed.
RETAINED_OUTCOMES = ("loaded", "diverted")
WRITTEN_OUTCOMES = (*RETAINED_OUTCOMES, "replaced")
UNUSABLE_STATUSES = (
    "no_date",
    "no_link",
    "fetch_failed",
    "unreadable",
    "bad_header",
    "missing_columns",
)
FAILED_OUTCOMES = (
    *UNUSABLE_STATUSES,
    "bad_config",
    "unmapped",
    "bad_table_name",
    "refused",
)


def flag_first_copies(items: DataFrame) -> DataFrame:
    """Add ``is_first_copy``, true for items in the earliest readable file for each feed and file key."""
    arrival = struct(*ARRIVAL_ORDER)
    first_readable = F.min(when(col("status") == "ok", arrival)).alias("_first")
    enriched = with_group_aggregates(
        items, ["feed_id", "file_key"], first_readable, spread_by=["message_id"]
    )
    return enriched.withColumn("is_first_copy", arrival.eqNullSafe(col("_first"))).drop(
        "_first"
    )


def assign_outcomes(
    items: DataFrame, tables: DataFrame, feeds: Feeds, fail_per_kind: bool = False
) -> DataFrame:
    """Add each inspected item's ``outcome`` and the ``target_table`` it is written to.

    ``tables`` lists the ``table_name`` and ``columns`` of existing tables. An item that is not ok
    uses its status as its outcome. An ok item gets the first matching outcome:

    * repeat: an earlier readable file has the same key (a bad file never blocks its resend);
    * unmapped: the member is missing from a strict name map;
    * bad_table_name: the table name is not valid for the destinations;
    * refused: the feed's write mode is fail and the table already exists at that point;
    * diverted: an appended bundle member has a column missing from the table's schema at that point,
      so it is written to the table name suffixed with the run date;
    * replaced: a later item overwrites the table, so its rows need not be written;
    * loaded.

    All kinds share one load order. With ``fail_per_kind``, however, a table created in this batch rejects
    only items of the kind that created it, as if attachments, links and bundles were loaded separately.
    """
    # Already loaded files affect no other outcome. Split them off so they skip the shuffles and are written to separate files.
    is_known = col("status") == "known"
    known_items = items.where(is_known).selectExpr(
        "*", "false AS is_first_copy", "status AS outcome"
    )
    table = ["table_name"]
    is_loadable = expr(
        "status = 'ok' AND is_first_copy AND NOT is_unmapped AND has_usable_name"
    )
    load_event = when(is_loadable, struct(*LOAD_ORDER, "columns"))
    replace_event = when(col("if_exists") == "replace", load_event)
    loads = flag_first_copies(items.where(~is_known)).withColumns(
        {"_load": load_event, "_replace": replace_event}
    )
    if feeds.mixes_bundle_modes:
        loads = _with_columns_of_last_replace(loads, table)
    else:
        loads = loads.withColumn(
            "_replaced_columns", expr("CAST(NULL AS array<string>)")
        )
    table_aggs = F.min("_load").alias("_first_load"), F.max("_replace").alias(
        "_last_replace"
    )
    kinds = sorted(feeds.kinds) if fail_per_kind else []
    kind_aggs = (
        F.min(when(col("kind") == kind, col("_load"))).alias(f"_first_{kind}")
        for kind in kinds
    )
    first_load_by_kind_sql = "".join(
        f"IF(kind = '{kind}', _first_{kind}, NULL), " for kind in kinds
    )
    enriched = with_group_aggregates(
        loads, table, *table_aggs, *kind_aggs, spread_by=["message_id"]
    )
    enriched = enriched.withColumn(
        "_rival", expr(f"coalesce({first_load_by_kind_sql}_first_load)")
    )
    existing_schemas = broadcast_if_small(
        tables.selectExpr("table_name", "columns AS _stored_columns")
    )
    enriched = enriched.join(existing_schemas, "table_name", "left")
    new_columns = "array_except(columns, coalesce(_replaced_columns, _stored_columns, _first_load.columns))"
    outcome = expr(f"""CASE
              WHEN status != 'ok' THEN status
              WHEN NOT is_first_copy THEN 'repeat'
              WHEN is_unmapped THEN 'unmapped'
              WHEN NOT has_usable_name THEN 'bad_table_name'
              WHEN if_exists = 'fail' AND (_stored_columns IS NOT NULL OR _load > _rival) THEN 'refused'
              WHEN kind = '{BUNDLE}' AND if_exists = 'append' AND size({new_columns}) > 0 THEN 'diverted'
              WHEN _load < _last_replace THEN 'replaced'
              ELSE 'loaded'
            END""")
    classified = enriched.withColumn("outcome", outcome).select(
        *(name for name in items.columns if name != "error_text"),
        "is_first_copy",
        "outcome",
        when(
            col("outcome") == "diverted",
            concat("table_name", lit(f"{feeds.clock.today:%Y_%m_%d}")),
        )
        .when(col("outcome").isin(*WRITTEN_OUTCOMES), col("table_name"))
        .alias("target_table"),
        expr(f"""CASE outcome
                 WHEN 'unmapped' THEN 'the name map has no entry for ' || table_name
                 WHEN 'bad_table_name' THEN table_name || ' is not of the form dataset.table'
                 WHEN 'refused' THEN table_name || ' exists and the write mode is fail'
                 WHEN 'diverted' THEN table_name || ' lacks ' || array_join({new_columns}, ', ')
                 ELSE error_text
               END AS error_text"""),
    )
    return classified.unionByName(known_items, allowMissingColumns=True)


def _with_columns_of_last_replace(loads: DataFrame, table: Sequence[str]) -> DataFrame:
    """Add ``_replaced_columns``, the table's columns as of the latest replace before each item.

    One table may receive most files, so items are bucketed by arrival minute to limit skew. The table-wide
    window processes only one summary row per minute. Non-loadable items are distributed by hash.
    """
    bucketed = loads.selectExpr(
        "*",
        "coalesce(unix_seconds(_load.received_at) DIV 60, xxhash64(message_id)) AS _slot",
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    last_in_prior_buckets = F.max("last").over(
        preceding_rows.partitionBy(*table).orderBy("_slot")
    )
    last_in_bucket = F.max("_replace").over(
        preceding_rows.partitionBy(*table, "_slot").orderBy(*LOAD_ORDER)
    )
    bucket_summaries = (
        bucketed.where(col("_load").isNotNull())
        .groupBy(*table, "_slot")
        .agg(F.max("_replace").alias("last"))
        .select(*table, "_slot", last_in_prior_buckets.alias("_carried"))
    )
    joined = bucketed.join(bucket_summaries, [*table, "_slot"], "left")
    return joined.withColumn(
        "_replaced_columns", coalesce(last_in_bucket, "_carried")["columns"]
    )
