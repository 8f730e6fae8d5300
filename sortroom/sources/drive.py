"""Shared drive source that resolves folder links to files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from sortroom.operators.sizing import broadcast_if_small
from sortroom.sources.feeds import DRIVE
from sortroom.sources.web import StoredWebClient, WebClient

# This prefix plus the file ID forms both a drive file's URL and its ledger key.
FILE_PREFIX = "drive:"


@dataclass(frozen=True)
class SharedDrive:
    """A client that serves a drive's ``files`` as of ``now`` and delegates other links to ``web``.

    ``files`` has ``file_id``, the folder ``url``, ``http_status``, ``payload`` and ``available_at``.
    Requests made before ``available_at`` fail.
    """

    files: DataFrame
    now: datetime
    web: WebClient

    def list_files(self, links_df: DataFrame) -> DataFrame:
        """Expand each notification's folder link into one link per file, leaving other links unchanged."""
        listing_df = self.files.select("url", lit(DRIVE).alias("kind"), "file_id")
        file_url = concat(lit(FILE_PREFIX), col("file_id").cast("string"))
        overrides = {
            "url": file_url,
            "file_key": file_url,
            "item_no": col("file_id"),
            "part_no": lit(0),
        }
        is_drive_file = col("file_id").isNotNull()
        joined_df = links_df.join(
            broadcast_if_small(listing_df), ["url", "kind"], "left"
        )
        updated_cols = {
            name: when(is_drive_file, value).otherwise(col(name))
            for name, value in overrides.items()
        }
        return joined_df.withColumns(updated_cols).drop("file_id")

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        responses_df = self.files.select(
            concat(lit(FILE_PREFIX), col("file_id").cast("string")).alias("url"),
            when(col("available_at") > lit(self.now), 503)
            .otherwise(col("http_status"))
            .alias("http_status"),
            "payload",
        )
        is_drive_file = col("url").startswith(FILE_PREFIX)
        return (
            StoredWebClient(responses_df)
            .fetch(requests_df.where(is_drive_file))
            .unionByName(self.web.fetch(requests_df.where(~is_drive_file)))
        )
