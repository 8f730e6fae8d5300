"""Decode the discovered files and validate each against its feed's configuration."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    get,
    lit,
    when,
)

from sortroom.functions.names import (
    TIMESTAMP_COLUMN,
    sanitize_member_column_names,
    member_source_name,
)
from sortroom.functions.text import are_unique_ignoring_case
from sortroom.operators.discovery import FILE_ID, Mail, ParsedMail, discover_files
from sortroom.operators.ledger import mark_known
from sortroom.operators.payloads import decode, download, explode_records
from sortroom.operators.sizing import broadcast_if_small, fits_broadcast
from sortroom.sources.drive import SharedDrive
from sortroom.sources.feeds import ATTACHMENT, BUNDLE, DRIVE, INVALID, LINK, Feeds
from sortroom.sources.large_files import NULL_LARGE_FILE_SQL
from sortroom.sources.web import WebClient
from sortroom.storage import staged

# Columns of an inspected block that ``conform_rows`` requires.
BLOCK_COLUMNS = ("status", "sent_at", "columns", "positions", "rows_before", "rows")


@dataclass(frozen=True)
class NamingConfig:
    """Table and column naming options for bundle members.

    ``name_map`` (``source_name``, ``mapped_name``) renames the tables of feeds that opt in. With
    ``strict``, members of those feeds are rejected if they are missing from the map. Without
    ``spell_digits``, ``Goal 1`` becomes ``Goal_1`` instead of ``Goal_one``.
    """

    name_map: DataFrame | None = None
    strict: bool = False
    spell_digits: bool = True


def inspect_mail(
    mail: Mail,
    feeds: Feeds,
    web: WebClient | None = None,
    ledger: DataFrame | None = None,
    naming: NamingConfig = NamingConfig(),
    keep_rows: bool = True,
) -> DataFrame:
    """Discover, fetch and decode the feeds' files, and return their blocks, each with a status.

    An item is an attachment, a linked file or a bundle member; ``item_no`` identifies it within its
    message, and is -1 when an entire bundle fails. Its ``status`` is the first match among
    bad_config, known, no_date, no_link, fetch_failed, skipped, unreadable, bad_header,
    missing_columns and ok. An ok item targets ``table_name``, with the cells at ``positions``
    mapped to ``columns``. Files already in the ``ledger`` are neither downloaded nor decoded.
    """
    file_dfs = []
    if feeds.has_links:
        link_feeds = feeds.of_kind(LINK, BUNDLE, DRIVE)
        file_dfs.append(
            _fetch_linked_files(
                discover_files(mail, link_feeds), link_feeds, web, ledger
            )
        )
    if not file_dfs or feeds.kinds & {ATTACHMENT, INVALID}:
        file_dfs.append(
            _extract_attached_files(mail, feeds.of_kind(ATTACHMENT, INVALID), ledger)
        )
    return _inspect(reduce(DataFrame.unionByName, file_dfs), feeds, naming, keep_rows)


def inspect_links(
    links: DataFrame, feeds: Feeds, web: WebClient, keep_rows: bool = True
) -> DataFrame:
    """Fetch and inspect previously discovered links. See ``inspect_mail`` for the output."""
    return _inspect(
        _fetch_linked_files(links, feeds, web, None), feeds, NamingConfig(), keep_rows
    )


def _inspect(
    files: DataFrame, feeds: Feeds, naming: NamingConfig, keep_rows: bool
) -> DataFrame:
    should_decode = ~col("is_known") & col("sent_at").isNotNull()
    is_fetched = expr("content IS NOT NULL OR large_file IS NOT NULL")
    decode_input = files.withColumns(
        {"is_fetched": is_fetched, "content": when(should_decode, col("content"))}
    )
    blocks = decode(decode_input, keep_rows)
    settings = feeds.settings(
        "destination",
        "if_exists",
        "input_columns",
        "output_columns",
        "has_usable_columns",
        "use_name_map",
    )
    blocks = _with_configured_columns(blocks.join(settings, "feed_id"))
    if feeds.kinds & {BUNDLE, DRIVE}:
        blocks = _with_own_columns(_with_member_tables(blocks, naming), naming)
    return blocks.withColumn("status", _status()).withColumn(
        "error_text", _error_text()
    )


def conform_rows(blocks: DataFrame) -> DataFrame:
    """Explode ok items into one row per record, with ``cells`` in ``columns`` order and the sent timestamp."""
    records = explode_records(blocks.where(col("status") == "ok"))
    return records.withColumns(
        {
            "cells": expr("transform(positions, position -> get(cells, position))"),
            TIMESTAMP_COLUMN: col("sent_at"),
        }
    )


def cell(column_name: str | Column, among: str = "columns") -> Column:
    """Return a conformed row's value for a destination column, or null if its feed has no such column."""
    return get("cells", (array_position(among, column_name) - 1).cast("int"))


def is_valid_header(column_names: Column) -> Column:
    """Return whether there is at least one column name and no case-insensitive name collision."""
    return (array_size(column_names) > 0) & are_unique_ignoring_case(
        column_names, TIMESTAMP_COLUMN
    )


def _extract_attached_files(
    mail: Mail, feeds: Feeds, ledger: DataFrame | None
) -> DataFrame:
    """Return attachments with their content, which is never staged for a single load.

    If the ledger is too large to broadcast, it is joined to attachment metadata only, in a separate pass.
    """
    files = discover_files(mail, feeds)
    if ledger is None or fits_broadcast(ledger):
        flagged = mark_known(files, ledger, second_key=False)
    else:
        metadata = discover_files(mail, feeds, content=False)
        metadata = mark_known(
            metadata, ledger, second_key=False, is_stored=isinstance(mail, ParsedMail)
        )
        known_files = staged(
            metadata.where("is_known").select(*FILE_ID, "is_known"), "known"
        )
        flagged = files.join(
            broadcast_if_small(known_files), list(FILE_ID), "left"
        ).fillna({"is_known": False})
    null_download_columns = (
        "int(NULL) AS http_status",
        NULL_LARGE_FILE_SQL,
        "string(NULL) AS fetch_error",
    )
    return flagged.selectExpr("*", *null_download_columns, "true AS has_link")


def _fetch_linked_files(
    links: DataFrame, feeds: Feeds, web: WebClient | None, ledger: DataFrame | None
) -> DataFrame:
    """Download linked files, skipping those already in the ledger or without a sent time."""
    if web is None:
        raise ValueError("feeds with links need a web to download from")
    # Links are read several times, to build requests and join responses; stage them so mail is parsed once.
    links = staged(
        web.list_files(links) if isinstance(web, SharedDrive) else links, "links"
    )
    flagged = mark_known(
        links, ledger, second_key=bool(feeds.kinds & {LINK, DRIVE}), is_stored=True
    )
    url_to_fetch = when(~col("is_known") & col("sent_at").isNotNull(), col("url"))
    return download(
        flagged.withColumns({"has_link": col("url").isNotNull(), "url": url_to_fetch}),
        web,
    )


def _with_configured_columns(blocks: DataFrame) -> DataFrame:
    """Map configured columns to header positions, using the first match for duplicates and -1 if missing."""
    return blocks.selectExpr(
        "*",
        "destination AS table_name",
        "output_columns AS columns",
        "transform(input_columns, name -> int(array_position(header, name)) - 1) AS positions",
        "string(NULL) AS source_name",
        "false AS is_unmapped",
        "true AS has_usable_header",
    )


def _with_member_tables(blocks: DataFrame, naming: NamingConfig) -> DataFrame:
    is_bundle = col("kind") == BUNDLE
    members = blocks.withColumn(
        "source_name", when(is_bundle, member_source_name(col("member_name")))
    )
    if naming.name_map is None:
        members = members.withColumn("mapped_name", expr("string(NULL)"))
    else:
        members = members.join(
            broadcast_if_small(naming.name_map), "source_name", "left"
        )
    member_table = expr(
        "destination || '.' || coalesce(IF(use_name_map, mapped_name, NULL), source_name)"
    )
    return members.withColumns(
        {
            "item_no": when(is_bundle, coalesce("member_no", lit(-1))).otherwise(
                col("item_no")
            ),
            "table_name": when(~is_bundle, col("table_name")).when(
                col("source_name") != "", member_table
            ),
            "is_unmapped": is_bundle
            & expr(f"{naming.strict} AND use_name_map IS TRUE AND mapped_name IS NULL"),
        }
    )


def _with_own_columns(blocks: DataFrame, naming: NamingConfig) -> DataFrame:
    """Infer column names from the header for bundle members and for drive files without configured columns."""
    should_infer_columns = (col("kind") == BUNDLE) | (
        (col("kind") == DRIVE) & ~col("has_usable_columns")
    )
    sanitized_names = when(
        should_infer_columns,
        sanitize_member_column_names(col("header"), naming.spell_digits),
    )
    non_null_names = array_compact("_names")
    positions = expr(
        "array_compact(transform(_names, (name, index) -> IF(name IS NULL, NULL, index)))"
    )
    return (
        blocks.withColumn("_names", sanitized_names)
        .withColumns(
            {
                "columns": coalesce(non_null_names, "columns"),
                "positions": coalesce(positions, "positions"),
                "has_usable_header": col("_names").isNull()
                | is_valid_header(non_null_names),
            }
        )
        .drop("_names")
    )


def _status() -> Column:
    return expr(f"""CASE
              WHEN kind = '{INVALID}' THEN 'bad_config'
              WHEN is_known THEN 'known'
              WHEN sent_at IS NULL THEN 'no_date'
              WHEN NOT has_link THEN 'no_link'
              WHEN NOT is_fetched THEN 'fetch_failed'
              WHEN source_name = '' THEN 'skipped'
              WHEN error IS NOT NULL THEN 'unreadable'
              WHEN NOT has_usable_header THEN 'bad_header'
              WHEN array_contains(positions, -1) THEN 'missing_columns'
              ELSE 'ok'
            END""")


def _error_text() -> Column:
    return expr("""CASE status
             WHEN 'bad_config' THEN 'the settings of the feed are incomplete or contradictory'
             WHEN 'no_date' THEN 'the message has no readable Date header'
             WHEN 'no_link' THEN 'the message holds no matching link'
             WHEN 'fetch_failed' THEN coalesce(fetch_error, 'no file came, HTTP status ' || http_status, 'no answer')
             WHEN 'unreadable' THEN concat_ws(': ', member_name, error)
             WHEN 'bad_header' THEN concat_ws(': ', member_name, 'column names are empty or clash')
             WHEN 'missing_columns' THEN 'the header lacks ' || array_join(array_except(input_columns, header), ', ')
           END""")
