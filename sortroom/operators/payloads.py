"""Download and decode files in parallel, where each file has its own header."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    count,
    expr,
    posexplode,
    size,
    when,
    zeroifnull,
)

from sortroom.formats.tabular import read_tables, estimate_record_bytes
from sortroom.operators.python_steps import flat_map
from sortroom.operators.skew import salted_left_join
from sortroom.sources.large_files import open_large_file
from sortroom.sources.web import WebClient
from sortroom.storage import staged

BLOCK_BYTES = 1 << 20
HOT_LINK_USES = 1_000
SMALL_BATCH_LINKS_PER_CORE = 2_000

_TABLE_FIELDS = (
    "member_no int, member_name string, member_bytes bigint, member_format string,"
    " header array<string>, row_count bigint, error string, rows_before bigint"
)


def download(files: DataFrame, web: WebClient) -> DataFrame:
    """Fetch each distinct ``url`` once and join the responses back to the input rows.

    ``files`` is scanned several times, so it should be materialized. Response bodies are shuffled
    once for the join. Salting costs a second shuffle, so it is used only when there is a hot URL.
    Small batches are repartitioned across all cores, because Spark sizes tasks by bytes and would
    otherwise process a few thousand small files on a single core.
    """
    spark = files.sparkSession
    files = files.drop("content")
    url_counts = files.where(col("url").isNotNull()).groupBy("url").count()
    requests = staged(url_counts, "requests")
    num_urls, max_rows_per_url = requests.agg(
        count("*"), zeroifnull(F.max("count"))
    ).first()
    responses = web.fetch(requests.select("url"))
    if max_rows_per_url > HOT_LINK_USES:
        return salted_left_join(files, responses, ["url"], spread_by=["message_id"])

    # Replace null URLs with non-matching join keys to avoid skewing one partition.
    keyed_files = files.withColumn("url", expr("coalesce(url, ' ' || message_id)"))
    num_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    if num_urls < num_partitions * SMALL_BATCH_LINKS_PER_CORE:
        keyed_files = keyed_files.repartition(num_partitions, "url")
    return keyed_files.hint("shuffle_hash").join(responses, "url", "left")


def decode(files: DataFrame, keep_rows: bool = True) -> DataFrame:
    """Replace ``content`` or a downloaded ``large_file`` with its tables, parsed as ``file_format``.

    Tables are emitted in blocks so that a long file is never held in memory in full. Each block has
    the ``header``, the table's total ``row_count``, a chunk of ``rows`` and their offset, ``rows_before``.
    Rows may be shorter than the header. Every table yields at least one block, and exactly one if
    ``keep_rows`` is false. Unreadable input yields a single block with an ``error``. Tables from an
    archive also populate the ``member_*`` columns.
    """

    def read_blocks(
        file_format: str, content: bytes | None, large_file: dict | None = None
    ) -> Iterator[dict]:
        source = partial(open_large_file, large_file["path"]) if large_file else content
        tables = (
            [{"error": "there is no content"}]
            if source is None
            else read_tables(file_format, source, keep_rows)
        )
        for table in tables:
            rows = table.pop("rows", ())
            block, size_bytes, rows_before = [], 0, 0
            for record in rows if keep_rows else ():
                if size_bytes >= BLOCK_BYTES:
                    yield {
                        **table,
                        "rows_before": rows_before,
                        "rows": block,
                        "weight": size_bytes,
                    }
                    block, size_bytes, rows_before = [], 0, rows_before + len(block)
                block.append(record)
                size_bytes += estimate_record_bytes(record)
            yield {
                **table,
                "rows_before": rows_before,
                "rows": block,
                "weight": size_bytes,
            }

    output_ddl = _TABLE_FIELDS + (", rows array<array<string>>" if keep_rows else "")
    payload_columns = [
        name for name in ("content", "large_file") if name in files.columns
    ]
    return flat_map(
        files,
        read_blocks,
        ["file_format", *payload_columns],
        output_ddl,
        drop=payload_columns,
    )


def get_table_metadata(blocks: DataFrame) -> DataFrame:
    """Return one metadata row per decoded table, without its records."""
    return blocks.where(col("rows_before") == 0).drop("rows", "rows_before")


def explode_records(blocks: DataFrame, with_header: bool = False) -> DataFrame:
    """Explode decoded blocks into one row per record, with ``cells`` and ``row_no``.

    If ``with_header`` is set, the header is included as row 0 and all records are padded to its length.
    """
    records = col("rows")
    first_row_no = col("rows_before") + 1
    cells = col("cells")
    if with_header:
        needs_header = (col("rows_before") == 0) & col("header").isNotNull()
        records = when(needs_header, array_prepend(records, col("header"))).otherwise(
            records
        )
        first_row_no = when(needs_header, 0).otherwise(first_row_no)
        blocks = blocks.withColumn("_width", size("header"))
        cells = expr(
            "IF(size(cells) = _width, cells, cells || array_repeat(string(NULL), _width - size(cells)))"
        )
    exploded = blocks.select("*", posexplode(records).alias("_index", "cells"))
    numbered = exploded.withColumns(
        {"cells": cells, "row_no": first_row_no + col("_index")}
    )
    return numbered.drop("rows", "rows_before", "_index", "_width")
