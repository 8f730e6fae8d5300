"""Post-load repair jobs that reconcile schema drift and apply corrected files to warehouse tables."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    struct,
)

from sortroom.clock import DEFAULT_CLOCK, RunClock
from sortroom.functions.names import TIMESTAMP_COLUMN
from sortroom.functions.text import quoted
from sortroom.operators.discovery import ARRIVAL_ORDER
from sortroom.operators.inspection import (
    BLOCK_COLUMNS,
    cell,
    conform_rows,
    inspect_mail,
)
from sortroom.operators.payloads import get_table_metadata
from sortroom.operators.sizing import (
    broadcast_if_small,
    prefilter_by_keys,
    snapshot_config,
)
from sortroom.operators.skew import aggregate_by
from sortroom.plans.ingestion import backfill_destinations, run_scheduled
from sortroom.session import run_together
from sortroom.sinks.batches import recover_incomplete_batch
from sortroom.sinks.destinations import Destinations, Table
from sortroom.sinks.tables import BatchTable
from sortroom.sinks.warehouse import ITEM_KEY, Warehouse
from sortroom.sources.feeds import BUNDLE, Feeds, read_feeds
from sortroom.sources.mail import read_mail
from sortroom.sources.web import WebClient, create_stored_web_client
from sortroom.storage import WorkFolder, resolve_output_folder, staged

FILE_KEY = ("feed_id", "file_key")
CORRECTION_SCHEMA = (
    "feed_id bigint, file_key string, destination string, old_message_id bigint, message_id bigint, part_no int,"
    " updated_datetime timestamp, rows_removed bigint, rows_added bigint, received_at timestamp, load_batch bigint"
)

_VERSION_KEY = (*FILE_KEY, "message_id", "part_no")
_LOWERCASE_COLUMNS_SQL = "transform(columns, name -> lower(name))"


def merge_dated_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
) -> DataFrame:
    """Load the bundles that are due, then merge each dated table into the main table it was diverted from.

    Returns one row per column of each remaining table, with its non-null count and whether the merge added it.
    """
    warehouse = run_scheduled(spark, data_dir, output_dir, clock, web, BUNDLE)[
        0
    ].warehouse
    consolidate_dated_tables(warehouse)

    tables = warehouse.destinations.catalog.read_last()
    audit_items = warehouse.audit.read().join(
        broadcast_if_small(tables.drop("columns")), "table_name"
    )
    original_columns = (
        audit_items.where("outcome = 'loaded' AND batch >= since_batch")
        .selectExpr(
            "table_name",
            f"explode({_LOWERCASE_COLUMNS_SQL}) AS column_name",
            "false AS added",
        )
        .distinct()
    )
    diverted_items = (
        audit_items.where("outcome = 'diverted'")
        .selectExpr(*ITEM_KEY, "true AS is_moved")
        .distinct()
    )
    counts = (
        warehouse.destinations.read_all()
        .selectExpr("table_name", *ITEM_KEY, "posexplode(cells) AS (position, cell)")
        .groupBy("table_name", "position", *ITEM_KEY)
        .agg(count("*").alias("row_count"), count("cell").alias("filled_cells"))
        .join(diverted_items, list(ITEM_KEY), "left")
        .withColumn("moved_rows", expr("IF(is_moved, row_count, 0)"))
        .groupBy("table_name", "position")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "moved_rows", "filled_cells")
            )
        )
    )
    return (
        tables.selectExpr(
            "table_name",
            f"posexplode({_LOWERCASE_COLUMNS_SQL}) AS (position, column_name)",
        )
        .join(original_columns, ["table_name", "column_name"], "left")
        .join(counts, ["table_name", "position"], "left")
        .fillna({"added": True, "row_count": 0, "moved_rows": 0, "filled_cells": 0})
        .drop("position")
    )


def consolidate_dated_tables(warehouse: Warehouse) -> None:
    """Evolve each main table's schema and append its dated tables' rows before dropping the dated tables.

    Columns are matched by name, case-insensitively. Only the moved rows are written, and items already
    in the main table are skipped, so the merge is idempotent and can be rerun after any interruption.
    """
    spark = warehouse.spark
    destinations = warehouse.destinations
    batch = recover_incomplete_batch(warehouse)
    tables = destinations.tables()
    diversions = (
        warehouse.audit.read()
        .where("outcome = 'diverted'")
        .select("table_name", "target_table")
        .distinct()
    )
    dated_by_main = defaultdict(list)
    for main, dated in sorted(diversions.collect()):
        if dated in tables:
            dated_by_main[tables.get(main, Table(main, (), batch))].append(
                tables[dated]
            )
    if not dated_by_main:
        return
    merge_actions = [
        partial(_merge_into_main_table, destinations, main, dated, batch)
        for main, dated in dated_by_main.items()
    ]
    tables |= {table.table_name: table for table in run_together(spark, merge_actions)}
    tables_to_drop = [
        tables.pop(table.table_name)
        for dated in dated_by_main.values()
        for table in dated
    ]
    destinations.publish(tables.values(), batch)
    run_together(
        spark, [partial(destinations.clear, table) for table in tables_to_drop]
    )


def _merge_into_main_table(
    destinations: Destinations, main: Table, dated: list[Table], batch: int
) -> Table:
    canonical_names = {}
    for name in [*main.columns, *(name for table in dated for name in table.columns)]:
        canonical_names.setdefault(name.lower(), name)
    merged_table = replace(
        main, columns=tuple(dict.fromkeys([*main.columns, *canonical_names.values()]))
    )

    def resolve_column(name: str, table: Table) -> Column:
        source_columns = [
            stored
            for logical, stored in zip(table.columns, table.stored_columns)
            if canonical_names[logical.lower()] == name
        ]
        return coalesce(*map(quoted, source_columns), lit(None).cast("string"))

    def with_item_key(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "load_table",
            struct(*(col("load_source")[name].alias(name) for name in ITEM_KEY)),
        )

    dated_rows = destinations.stored_rows(merged_table).drop("load_batch").limit(0)
    for table in dated:
        aligned_columns = (resolve_column(name, table) for name in merged_table.columns)
        dated_rows = dated_rows.union(
            destinations.stored_rows(table).select(
                *aligned_columns, TIMESTAMP_COLUMN, "load_source"
            )
        )
    existing_keys = (
        with_item_key(destinations.stored_rows(main)).select("load_table").distinct()
    )
    new_rows = (
        with_item_key(dated_rows)
        .join(existing_keys, "load_table", "left_anti")
        .drop("load_table")
    )
    new_rows.write.parquet(
        f"{destinations.table_path(main.table_name)}/load_batch={batch}", "overwrite"
    )
    return merged_table


def reload_corrected_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
) -> DataFrame:
    """Replace each loaded file's rows with those of the latest readable file of the same name, if they differ.

    Regular loads skip these corrections because the file name is already in the ledger. Only append-only
    destinations are corrected, and a new warehouse is backfilled first. Returns the active corrections.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    correction_log = BatchTable(
        spark, f"{warehouse.root}/corrections", CORRECTION_SCHEMA
    )
    feeds = _filter_append_only_feeds(read_feeds(spark, data_dir, clock)).single_file()
    if recover_incomplete_batch(warehouse) == 0:
        # The backfill decodes every version of every file. If it is interrupted, the next run needs its work folder.
        work_folder = WorkFolder(spark, warehouse.work_root)
        backfill_destinations(
            spark, data_dir, warehouse.root, clock, web, keep_in=work_folder
        )
        try:
            inspected = spark.read.parquet(work_folder.path).join(
                feeds.settings(), "feed_id", "left_semi"
            )
            _apply_corrections(
                warehouse,
                correction_log,
                feeds,
                _select_readable_blocks(inspected),
                just_loaded=True,
            )
        finally:
            work_folder.discard()
    else:
        inspected = inspect_mail(
            read_mail(spark, data_dir),
            feeds,
            web or create_stored_web_client(spark, data_dir),
        )
        _apply_corrections(
            warehouse,
            correction_log,
            feeds,
            staged(_select_readable_blocks(inspected), "versions"),
            just_loaded=False,
        )

    corrected_files = prefilter_by_keys(
        warehouse.held_files(), correction_log.read().select(*FILE_KEY)
    )
    active_corrections = correction_log.read().join(
        _get_loaded_versions(corrected_files, correction_log),
        [*_VERSION_KEY, "load_batch"],
        "left_semi",
    )
    row_counts = (
        warehouse.destinations.read_all(feeds)
        .groupBy("table_name")
        .count()
        .toDF("destination", "destination_rows")
    )
    summary = active_corrections.join(row_counts, "destination", "left").fillna(
        {"destination_rows": 0}
    )
    return summary.select(*correction_log.read().columns, "destination_rows").drop(
        "received_at", "load_batch", "batch"
    )


def _select_readable_blocks(inspected: DataFrame) -> DataFrame:
    return inspected.where("status = 'ok'").select(
        *FILE_KEY, *ARRIVAL_ORDER, "item_no", "row_count", *BLOCK_COLUMNS
    )


def _apply_corrections(
    warehouse: Warehouse,
    correction_log: BatchTable,
    feeds: Feeds,
    blocks: DataFrame,
    just_loaded: bool,
) -> None:
    """Apply the latest file versions in the readable ``blocks``, and log them only after they are written.

    If the tables were ``just_loaded`` from these blocks, old versions are read from the blocks to avoid a table scan.
    """
    destinations = warehouse.destinations
    resent_files = staged(
        _find_resent_files(
            _get_loaded_versions(warehouse.held_files(), correction_log),
            get_table_metadata(blocks),
        ),
        "resent",
    )
    old_items = resent_files.selectExpr(
        "feed_id", "old_message_id AS message_id", "old_part_no AS item_no"
    )
    if just_loaded:
        old_rows = conform_rows(
            blocks.join(broadcast_if_small(old_items), list(ITEM_KEY), "left_semi")
        )
    else:
        old_rows = destinations.read_all(feeds).join(
            broadcast_if_small(old_items), list(ITEM_KEY), "left_semi"
        )
    changed_files = _find_changed_files(
        resent_files, old_rows, conform_rows(_get_version_blocks(resent_files, blocks))
    )
    corrections = staged(
        resent_files.join(changed_files, list(FILE_KEY), "left_semi"), "corrections"
    )

    tables = destinations.tables()
    if (
        affected_tables := corrections.groupBy("destination")
        .agg(collect_set("load_batch"))
        .collect()
    ):
        new_rows = conform_rows(
            staged(_get_version_blocks(corrections, blocks), "corrected-blocks")
        )
        for name, batches in affected_tables:
            matches_destination = col("destination") == name
            _rewrite_corrected_batches(
                destinations,
                tables[name],
                batches,
                corrections.where(matches_destination),
                new_rows.where(matches_destination),
            )
        correction_log.write(corrections, correction_log.last_batch() + 1)


def _get_version_blocks(versions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the blocks of the given file versions, with their destination table and load batch."""
    return blocks.join(
        broadcast_if_small(versions.select(*_VERSION_KEY, "destination", "load_batch")),
        list(_VERSION_KEY),
    )


def _filter_append_only_feeds(feeds: Feeds) -> Feeds:
    non_append_destinations = feeds.frame.where(
        "is_valid AND if_exists != 'append'"
    ).select("destination")
    return replace(
        feeds,
        frame=snapshot_config(
            feeds.frame.join(non_append_destinations, "destination", "left_anti")
        ),
    )


def _get_loaded_versions(
    loaded_files: DataFrame, correction_log: BatchTable
) -> DataFrame:
    """Return the current version of each loaded file: its latest correction, or else the original."""
    group_keys = [*FILE_KEY, "destination", "load_batch"]
    originals = loaded_files.selectExpr(
        *FILE_KEY,
        "target_table AS destination",
        "batch AS load_batch",
        *ARRIVAL_ORDER,
        "row_count",
    )
    corrections = (
        correction_log.read()
        .withColumnRenamed("rows_added", "row_count")
        .select(originals.columns)
    )
    versions = originals.withColumn("is_held", lit(True)).union(
        corrections.withColumn("is_held", lit(False))
    )
    latest_version = F.max(struct(*ARRIVAL_ORDER, "row_count")).alias("version")
    files = aggregate_by(
        versions, group_keys, latest_version, bool_or("is_held").alias("is_held")
    )
    return files.where("is_held").select(*group_keys, "version.*")


def _find_resent_files(loaded_versions: DataFrame, files: DataFrame) -> DataFrame:
    """Find loaded files that have a later readable file of the same name, as rows in the correction schema."""
    latest_versions = aggregate_by(
        files,
        FILE_KEY,
        F.max(struct(*ARRIVAL_ORDER, "row_count", "sent_at")).alias("last"),
    )
    is_later = struct(
        *(col("last")[name].alias(name) for name in ARRIVAL_ORDER)
    ) > struct(*ARRIVAL_ORDER)
    return (
        loaded_versions.join(latest_versions, list(FILE_KEY))
        .where(is_later)
        .selectExpr(
            *(*FILE_KEY, "destination", "load_batch"),
            *(
                "message_id AS old_message_id",
                "part_no AS old_part_no",
                "row_count AS rows_removed",
            ),
            *(f"last.{name}" for name in ARRIVAL_ORDER),
            *("last.row_count AS rows_added", f"last.sent_at AS {TIMESTAMP_COLUMN}"),
        )
    )


def _find_changed_files(
    resent_files: DataFrame, old_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Return the keys of files whose old and new versions differ, comparing rows by position."""
    non_null_cells_sql = "sort_array(filter(zip_with(columns, cells, (name, cell) -> (name, cell)), pair -> pair.cell IS NOT NULL))"
    old, new = (
        rows.selectExpr(*FILE_KEY, "row_no", f"{non_null_cells_sql} AS filled")
        for rows in (old_rows, new_rows)
    )
    unmatched = (
        old.union(new).groupBy(old.columns).count().where("count = 1").select(*FILE_KEY)
    )
    return unmatched.union(
        resent_files.where("rows_removed != rows_added").select(*FILE_KEY)
    ).distinct()


def _rewrite_corrected_batches(
    destinations: Destinations,
    table: Table,
    batches: list[int],
    files: DataFrame,
    new_rows: DataFrame,
) -> None:
    """Rewrite only the ``load_batch`` partitions of a table that contain corrected files."""
    corrected_keys = broadcast_if_small(
        files.select(struct(*FILE_KEY).alias("load_table"))
    )
    stored_rows = destinations.stored_rows(table).where(col("load_batch").isin(batches))
    stored_key = struct(*(col("load_source")[name].alias(name) for name in FILE_KEY))
    replacement_rows = new_rows.join(
        corrected_keys, struct(*FILE_KEY) == col("load_table"), "left_semi"
    ).select(
        *map(cell, table.columns),
        TIMESTAMP_COLUMN,
        expr(
            "struct(feed_id, message_id, bigint(part_no) AS item_no, file_key, row_no)"
        ),
        "load_batch",
    )
    unchanged_rows = stored_rows.join(
        corrected_keys, stored_key == col("load_table"), "left_anti"
    )
    destinations.rewrite(table, batches, unchanged_rows.union(replacement_rows))
