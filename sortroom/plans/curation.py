"""Jobs that turn orders and catalogs into typed, keyed or history tables under ``output_dir``."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, struct

from sortroom.functions.dates import parse_iso_or_day_first_date
from sortroom.functions.headers import bare_address
from sortroom.functions.names import TIMESTAMP_COLUMN
from sortroom.functions.text import MISSING_TEXT, parse_amount
from sortroom.operators.discovery import ARRIVAL_ORDER, FILE_ID
from sortroom.operators.inspection import BLOCK_COLUMNS, cell, conform_rows
from sortroom.operators.merges import keep_newest, get_latest_per_key
from sortroom.operators.payloads import get_table_metadata
from sortroom.operators.sizing import estimate_size_bytes
from sortroom.operators.skew import aggregate_by, with_group_sequence
from sortroom.plans.quality import inspect_archive
from sortroom.session import run_together
from sortroom.sinks.keyed import KeyedTable
from sortroom.sinks.tables import write_table
from sortroom.sources.tables import SCHEMAS, read_table
from sortroom.sources.web import WebClient
from sortroom.storage import resolve_output_folder, staged

ORDER_FIELDS = ("customer_ref", "status", "total", "order_date", "priority")
LEAST_BUCKETS, BYTES_PER_BUCKET = 8, 64 << 20


def repair_loaded_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate orders that were loaded as strings, and parse their amounts and dates.

    ``copies`` counts each row's occurrences. Invalid values become null, and their rows are kept.
    """
    orders = read_table(spark, data_dir, "loaded_orders")
    deduplicated = orders.groupBy(*orders.columns).agg(count("*").alias("copies"))
    typed_orders = deduplicated.replace([MISSING_TEXT, ""], None).withColumns(
        {
            "total": parse_amount(col("total")),
            "order_date": parse_iso_or_day_first_date(col("order_date")),
        }
    )
    return write_table(
        typed_orders,
        f"{resolve_output_folder(spark, output_dir, 'curated')}/typed_orders",
    )


def upsert_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    web: WebClient | None = None,
    destination: str = "raw.orders",
    buckets: int = 0,
) -> DataFrame:
    """Upsert emailed order files into the loaded orders, keeping the latest version of each order.

    The ``orders`` table has ``buckets`` hash partitions, and is repartitioned if that count changes.
    By default an existing table keeps its count and a new one derives it from the data size, so that small
    updates rewrite only a fraction of the table. Rows with a null ``order_id`` go to ``unkeyed_orders``.
    """
    root = resolve_output_folder(spark, output_dir, "curated")
    schema = f"{SCHEMAS['loaded_orders']}, merge_action string"
    loaded_orders = read_table(spark, data_dir, "loaded_orders").replace(
        MISSING_TEXT, None
    )
    num_buckets = buckets or max(
        LEAST_BUCKETS, estimate_size_bytes(loaded_orders) // BYTES_PER_BUCKET
    )
    table = KeyedTable(
        spark,
        f"{root}/orders",
        schema,
        ["order_id"],
        f"pmod(xxhash64(order_id), {num_buckets})",
    )
    if not buckets:
        table = replace(table, partition=table.stored_partition() or table.partition)
    precedence = (TIMESTAMP_COLUMN, *ORDER_FIELDS)
    has_id = col("order_id").isNotNull()

    initial_load = get_latest_per_key(
        loaded_orders.where(has_id), table.keys, precedence
    )
    create_table = partial(
        table.create, initial_load.withColumn("merge_action", lit("unchanged"))
    )

    def read_updates() -> DataFrame:
        rows = conform_rows(inspect_archive(spark, data_dir, web, destination))
        order_columns = (cell(name).alias(name) for name in ("order_id", *ORDER_FIELDS))
        return staged(rows.select(*order_columns, TIMESTAMP_COLUMN), "orders")

    updates, _ = run_together(spark, [read_updates, create_table])
    merge = partial(
        table.merge,
        updates.where(has_id),
        partial(keep_newest, keys=table.keys, precedence=precedence),
    )
    write_unkeyed = partial(
        write_table,
        loaded_orders.unionByName(updates).where(~has_id),
        f"{root}/unkeyed_orders",
    )
    run_together(spark, [merge, write_unkeyed])
    return table.read()


def catalog_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    web: WebClient | None = None,
    destination: str = "raw.catalog",
) -> DataFrame:
    """Return the products added, removed or changed between each sender's consecutive catalog snapshots.

    Each row is exploded into the new state for its own file and the old state for the next file,
    so a single aggregation compares all consecutive snapshots.
    """
    valid_blocks = inspect_archive(spark, data_dir, web, destination).where(
        "status = 'ok'"
    )
    blocks = staged(
        valid_blocks.select(*FILE_ID, "received_at", "sender", *BLOCK_COLUMNS),
        "catalogs",
    )
    files = get_table_metadata(blocks).select(
        *FILE_ID, "received_at", bare_address(col("sender")).alias("address")
    )
    file_order = with_group_sequence(
        files, ["feed_id", "address"], ARRIVAL_ORDER
    ).select(*FILE_ID, "position", "following")
    role_expr = """explode(array(
        IF(position > 1, struct(message_id, part_no, true AS is_new), NULL),
        IF(following IS NULL, NULL, struct(following.message_id, following.part_no, false AS is_new)))) AS role"""
    product = struct(
        "row_no", cell("price").alias("price"), cell("stock").alias("stock")
    )
    product_states = conform_rows(
        blocks.join(file_order, list(FILE_ID), "left")
    ).select(
        "feed_id", expr(role_expr), cell("sku").alias("sku"), product.alias("product")
    )
    state_pairs = aggregate_by(
        product_states.where("role IS NOT NULL AND sku IS NOT NULL").select(
            "feed_id", "role.*", "sku", "product"
        ),
        [*FILE_ID, "sku"],
        expr("max(IF(is_new, NULL, product)) AS old"),
        expr("max(IF(is_new, product, NULL)) AS new"),
    )
    change_kind = """CASE
                       WHEN old IS NULL THEN 'added'
                       WHEN new IS NULL THEN 'removed'
                       WHEN NOT (old.price <=> new.price AND old.stock <=> new.stock) THEN 'changed'
                     END AS change_kind"""
    value_exprs = (
        f"{side}.{field} AS {side}_{field}"
        for field in ("price", "stock")
        for side in ("old", "new")
    )
    return state_pairs.selectExpr(*FILE_ID, "sku", change_kind, *value_exprs).where(
        "change_kind IS NOT NULL"
    )


def catalog_price_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    web: WebClient | None = None,
    destination: str = "raw.catalog",
) -> DataFrame:
    """Write an SCD Type 2 history of product prices to ``price_history``, effective by message time."""
    rows = conform_rows(inspect_archive(spark, data_dir, web, destination))
    prices = rows.withColumns({"sku": cell("sku"), "price": cell("price")}).where(
        col("sku").isNotNull()
    )
    deduplicated = get_latest_per_key(
        prices,
        ["sku", TIMESTAMP_COLUMN],
        ["message_id", "part_no", "feed_id", "row_no", "price"],
    )
    observations = deduplicated.selectExpr(
        "sku", f"{TIMESTAMP_COLUMN} AS valid_from", "price"
    )
    period_starts = (
        with_group_sequence(observations, ["sku"], ["valid_from"], carry=["price"])
        .where("position = 1 OR NOT price <=> previous.price")
        .selectExpr(
            "sku",
            "valid_from",
            "price",
            "position AS begins_at",
            "group_size AS observation_count",
        )
    )
    periods = with_group_sequence(
        period_starts, ["sku"], ["valid_from"], carry=["begins_at"]
    ).selectExpr(
        "sku",
        "valid_from",
        "following.valid_from AS valid_to",
        "price",
        "coalesce(following.begins_at, observation_count + 1) - begins_at AS observations",
    )
    return write_table(
        periods, f"{resolve_output_folder(spark, output_dir, 'curated')}/price_history"
    )
