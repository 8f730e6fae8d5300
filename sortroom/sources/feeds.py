"""Feed configuration: mail search criteria, schedules and destinations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    lit,
    split,
    struct,
    when,
)

from sortroom.clock import DEFAULT_CLOCK, RunClock
from sortroom.functions.dates import iso_date
from sortroom.functions.names import TIMESTAMP_COLUMN
from sortroom.functions.text import are_unique_ignoring_case, empty_if_null
from sortroom.operators.sizing import (
    MAX_CONFIG_ROWS,
    broadcast_if_small,
    snapshot_config,
)
from sortroom.sources.tables import read_table

# How a feed's files are delivered. Feeds that fail validation have kind INVALID.
ATTACHMENT, LINK, BUNDLE, DRIVE, INVALID = KINDS = (
    "attachment",
    "link",
    "bundle",
    "drive",
    "invalid",
)

# Maps each file type to its kind and the format used to decode it. File extensions are ignored.
FILE_TYPES = {
    "csv": (ATTACHMENT, "csv"),
    "excel": (ATTACHMENT, "excel"),
    "zip": (ATTACHMENT, "zip"),
    "url_csv": (LINK, "csv"),
    "url_excel": (LINK, "excel"),
    "url_zip": (LINK, "zip"),
    "url_zip_files": (BUNDLE, "bundle"),
    "url_drive": (DRIVE, "any"),
}
WRITE_MODES = ("append", "replace", "fail")


@dataclass(frozen=True)
class Feeds:
    """Validated feeds, each with the window of local arrival dates that a job searches.

    ``window_start`` is inclusive, ``window_end`` is exclusive, and null means unbounded.
    """

    frame: DataFrame
    clock: RunClock

    def where(self, condition: Column | str) -> Feeds:
        return Feeds(self.frame.where(condition), self.clock)

    def of_kind(self, *kinds: str) -> Feeds:
        return self.where(col("kind").isin(*kinds))

    def single_file(self) -> Feeds:
        """Return the feeds whose files each contain one table with configured columns."""
        return self.of_kind(ATTACHMENT, LINK)

    def scheduled(self) -> Feeds:
        """Return the feeds that are due, with each window starting at the feed's cursor date."""
        return self.where("is_due")._bounded("window_start", col("cursor_date"))

    def looking_back(self, days: int) -> Feeds:
        """Return all feeds, due or not, with a lookback window starting ``days`` days before the run."""
        return self._bounded(
            "window_start", lit(self.clock.today - timedelta(days=days))
        )

    def behind_cursor(self) -> Feeds:
        """Return feeds that have a cursor, ending each window there to cover mail that scheduled runs skip."""
        return self.where("cursor_date IS NOT NULL")._bounded(
            "window_end", col("cursor_date")
        )

    def settings(self, *columns: str | Column) -> DataFrame:
        """Return ``feed_id`` and the given columns as a lookup table, broadcast if small."""
        return broadcast_if_small(self.frame.select("feed_id", *columns))

    @cached_property
    def searches(self) -> list[Row] | None:
        """The per-feed settings used for query planning, or ``None`` if there are too many to collect."""
        searches_df = self.frame.select(
            "kind", "mailbox", "window_start", "window_end", "destination", "if_exists"
        )
        rows = searches_df.limit(MAX_CONFIG_ROWS + 1).collect()
        return rows if len(rows) <= MAX_CONFIG_ROWS else None

    @property
    def kinds(self) -> set[str]:
        """The feed kinds that may be present, so a query plan can skip the steps for other kinds."""
        return (
            set(KINDS)
            if self.searches is None
            else {search.kind for search in self.searches}
        )

    @property
    def has_links(self) -> bool:
        return bool(self.kinds & {LINK, BUNDLE, DRIVE})

    @property
    def mixes_bundle_modes(self) -> bool:
        """Whether any feed may overwrite a table that another feed's bundles append to."""
        if self.searches is None:
            return True

        def get_datasets(mode: str, *kinds: str) -> set[str]:
            matching_feeds = (
                feed
                for feed in self.searches
                if feed.if_exists == mode and feed.kind in kinds
            )
            return {feed.destination.split(".")[0].lower() for feed in matching_feeds}

        return bool(
            get_datasets("replace", ATTACHMENT, LINK, BUNDLE, DRIVE)
            & get_datasets("append", BUNDLE)
        )

    def may_load(self, table_name: str) -> bool:
        """Return whether any feed may write to the given table."""
        return self.searches is None or any(
            (
                table_name.startswith(f"{feed.destination}.")
                if feed.kind == BUNDLE
                else table_name == feed.destination
            )
            for feed in self.searches
        )

    def _bounded(self, bound_name: str, bound_date: Column) -> Feeds:
        return Feeds(self.frame.withColumn(bound_name, bound_date), self.clock)


def read_feeds(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    cursors_df: DataFrame | None = None,
) -> Feeds:
    return parse_feeds(read_table(spark, data_dir, "feeds"), clock, cursors_df)


def parse_feeds(
    config_df: DataFrame, clock: RunClock, cursors_df: DataFrame | None = None
) -> Feeds:
    """Parse a config sheet's comma-separated lists, validate each feed and determine whether it is due.

    ``cursors_df`` holds the cursors saved by earlier runs, which override those in the sheet.
    """
    feeds_df = config_df.withColumns(
        {
            **{
                name: split(name, ",")
                for name in ("input_columns", "output_columns", "report_names")
            },
            "file_pattern": empty_if_null(col("file_pattern")),
            "cursor_date": iso_date(col("last_run_date")),
        }
    ).drop("last_run_date")
    if cursors_df is not None:
        stored_df = cursors_df.select(
            "feed_id", struct("last_run_date", "last_run_hour").alias("stored")
        )
        cursor = coalesce(
            "stored", struct(col("cursor_date").alias("last_run_date"), "last_run_hour")
        )
        feeds_df = (
            feeds_df.join(stored_df, "feed_id", "left")
            .withColumns(
                {
                    "cursor_date": cursor["last_run_date"],
                    "last_run_hour": cursor["last_run_hour"],
                }
            )
            .drop("stored")
        )
    feeds_df = feeds_df.withColumn("has_usable_columns", _has_usable_columns())
    validated_df = feeds_df.withColumns(
        {"is_valid": _is_valid(), "is_due": _is_due(clock)}
    ).withColumns(
        {
            "kind": when(col("is_valid"), _map_file_type(0)).otherwise(INVALID),
            "file_format": _map_file_type(1),
            "window_start": lit(None).cast("date"),
            "window_end": lit(None).cast("date"),
        }
    )
    return Feeds(snapshot_config(validated_df), clock)


def _map_file_type(index: int) -> Column:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{values[index]}'" for name, values in FILE_TYPES.items()
    )
    return expr(f"CASE file_type {when_clauses} END")


def _has_usable_columns() -> Column:
    lengths_match = array_size("input_columns") == array_size("output_columns")
    return coalesce(
        lengths_match
        & are_unique_ignoring_case(col("output_columns"), TIMESTAMP_COLUMN),
        lit(False),
    )


def _is_valid() -> Column:
    kind = _map_file_type(0)
    is_valid = (
        (col("destination") != "")
        & col("if_exists").isin(*WRITE_MODES)
        & (
            kind.isin(BUNDLE, DRIVE)
            | (kind.isin(ATTACHMENT, LINK) & col("has_usable_columns"))
        )
    )
    return coalesce(is_valid, lit(False))


def _is_due(clock: RunClock) -> Column:
    """Return whether each feed is due to run.

    Daily feeds wait for their scheduled hour even when overdue; hourly intervals reset at midnight.
    """
    days_since_last_run = f"datediff(DATE '{clock.today}', cursor_date)"
    return expr(f"""coalesce(CASE run_type
              WHEN 'Daily' THEN cursor_date IS NULL
                OR ({days_since_last_run} >= run_gap AND time_to_run <= {clock.hour})
              WHEN 'Hourly' THEN cursor_date IS NULL OR {days_since_last_run} > 0
                OR ({days_since_last_run} = 0 AND bigint(last_run_hour) + run_gap <= {clock.hour})
            END, false)""")
