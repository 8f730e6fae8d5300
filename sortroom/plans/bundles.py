"""Jobs that build facts, spend and reports directly from emailed bundles of campaign statistics.

They use the first readable copy of every bundle in the archive, regardless of the ledger or schedule.
Unreadable bundles and members are written to ``quarantine`` under ``output_dir``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    get,
    lower,
    transform,
    when,
    zeroifnull,
)

from sortroom.functions.campaigns import compute_spend
from sortroom.functions.dates import iso_date
from sortroom.functions.names import TIMESTAMP_COLUMN
from sortroom.functions.text import parse_count
from sortroom.operators.inspection import (
    BLOCK_COLUMNS,
    NamingConfig,
    cell,
    conform_rows,
    inspect_mail,
)
from sortroom.operators.outcomes import UNUSABLE_STATUSES, flag_first_copies
from sortroom.operators.payloads import get_table_metadata
from sortroom.operators.sizing import broadcast_if_small, create_local_dataframe
from sortroom.plans.reports import read_catalogue
from sortroom.session import run_together
from sortroom.sinks.publishing import publish
from sortroom.sinks.tables import write_table
from sortroom.sinks.warehouse import ITEM_KEY
from sortroom.sources.feeds import BUNDLE, read_feeds
from sortroom.sources.mail import read_mail
from sortroom.sources.stats import CHANNELS, Channel, filter_reportable, get_unit_cost
from sortroom.sources.tables import read_optional_table
from sortroom.sources.web import WebClient, create_stored_web_client
from sortroom.storage import resolve_output_folder, staged

CONVERSIONS_PREFIX = "Goal_one_"

_MEMBER_COLUMNS = (*ITEM_KEY, "file_key", "source_name")


def bundle_campaign_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    web: WebClient | None = None,
) -> DataFrame:
    """Parse the email, push and SMS bundle members into typed rows and write them to ``campaign_facts``."""
    root = resolve_output_folder(spark, output_dir, "bundles")
    return write_table(
        _build_campaign_facts(spark, data_dir, root, web), f"{root}/campaign_facts"
    )


def mail_to_daily_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    web: WebClient | None = None,
) -> DataFrame:
    """Compute totals and spend per source and day from raw export notifications, overwriting ``daily_spend``."""
    root = resolve_output_folder(spark, output_dir, "bundles")
    facts = filter_reportable(_build_campaign_facts(spark, data_dir, root, web))
    daily_totals = facts.groupBy("source_name", "report_date", "channel").agg(
        count_distinct("campaign_name").alias("campaign_count"),
        zeroifnull(F.sum("volume")).alias("volume"),
        zeroifnull(F.sum("conversions")).alias("conversions"),
    )
    daily_spend = daily_totals.withColumn(
        "daily_spent", compute_spend(col("volume"), get_unit_cost(col("channel")))
    )
    return write_table(daily_spend, f"{root}/daily_spend")


def mail_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    web: WebClient | None = None,
) -> DataFrame:
    """Publish the catalogue's reports from emailed bundles, without precomputed statistics tables.

    Each member is matched to a report by its mapped name, falling back to its source name, and takes
    that report's journey and channel. Members are deduplicated across feeds that share a message, and
    unmatched members are quarantined. A report with no members keeps its existing tab and table.
    Returns the size and totals of each published report.
    """
    root = resolve_output_folder(spark, output_dir, "bundles")
    catalogue = read_catalogue(spark, data_dir)
    report_lookup = (
        {**vars(report), "channel": report.channel.name} for report in catalogue
    )
    report_lookup = create_local_dataframe(
        spark, report_lookup, "report_name string, journey string, channel string"
    )
    blocks, first_copies = _read_bundle_members(
        spark, data_dir, web, NamingConfig(spell_digits=False)
    )
    routed = staged(
        _deduplicate_across_feeds(first_copies.select(*_MEMBER_COLUMNS))
        .join(
            broadcast_if_small(read_optional_table(spark, data_dir, "table_name_map")),
            "source_name",
            "left",
        )
        .withColumn("report_name", coalesce("mapped_name", "source_name"))
        .join(broadcast_if_small(report_lookup), "report_name", "left"),
        "routes",
    )
    error_expr = "'no report is named ' || report_name"
    unmatched = routed.where("journey IS NULL").selectExpr(
        *_MEMBER_COLUMNS, "'no_report'", error_expr
    )
    write_table(
        _deduplicate_across_feeds(_select_failures(blocks)).union(unmatched),
        f"{root}/quarantine",
    )

    matched = routed.where("journey IS NOT NULL").select(
        *ITEM_KEY, "journey", "channel"
    )
    members = blocks.join(broadcast_if_small(matched), list(ITEM_KEY))
    rows = conform_rows(
        members.withColumn(
            "lower_columns", transform("columns", lambda name: lower(name))
        )
    )
    measures = (
        parse_count(cell(name, "lower_columns")).alias(name)
        for c in CHANNELS
        for name in c.columns
    )
    campaign_stats = rows.select(
        "channel", "journey", *_date_and_campaign_columns(), *measures, TIMESTAMP_COLUMN
    )
    campaign_stats = write_table(campaign_stats, f"{root}/campaign_stats")

    def get_channel_stats(channel: Channel) -> DataFrame:
        channel_stats = campaign_stats.where(col("channel") == channel.name)
        return channel_stats.select(
            "journey",
            "report_date",
            "campaign_name",
            *channel.columns,
            TIMESTAMP_COLUMN,
        )

    matched_keys = set(matched.select("journey", "channel").distinct().collect())
    reports = [
        report
        for report in catalogue
        if (report.journey, report.channel.name) in matched_keys
    ]
    return publish({c: get_channel_stats(c) for c in CHANNELS}, reports, root).summary()


def _build_campaign_facts(
    spark: SparkSession, data_dir: str, root: str, web: WebClient | None
) -> DataFrame:
    blocks, first_copies = _read_bundle_members(spark, data_dir, web, NamingConfig())
    write_quarantine = partial(
        write_table, _select_failures(blocks), f"{root}/quarantine"
    )
    first_copies, _ = run_together(
        spark,
        [
            partial(staged, first_copies.select(*ITEM_KEY), "first-copies"),
            write_quarantine,
        ],
    )
    source_name = col("source_name")
    channel = coalesce(
        *(when(source_name.endswith(f"_{c.name.upper()}"), c.name) for c in CHANNELS)
    )
    volume_column = coalesce(
        *(when(col("channel") == c.name, c.measures[0].cell_prefix) for c in CHANNELS)
    )
    conversions_column = get(
        F.filter("columns", lambda name: name.startswith(CONVERSIONS_PREFIX)), 0
    )
    members = (
        blocks.join(broadcast_if_small(first_copies), list(ITEM_KEY), "left_semi")
        .withColumn("channel", channel)
        .where(col("channel").isNotNull())
        .withColumns(
            {"volume_column": volume_column, "conversions_column": conversions_column}
        )
    )
    return conform_rows(members).select(
        "feed_id",
        "message_id",
        col("item_no").alias("member_no"),
        "row_no",
        "source_name",
        "channel",
        *_date_and_campaign_columns(),
        parse_count(cell(col("volume_column"))).alias("volume"),
        parse_count(cell(col("conversions_column"))).alias("conversions"),
        TIMESTAMP_COLUMN,
    )


def _deduplicate_across_feeds(members: DataFrame) -> DataFrame:
    """Deduplicate members that several feeds ingested from the same message, keeping the lowest ``feed_id``."""
    dedup_keys = [name for name in members.columns if name != "feed_id"]
    return (
        members.groupBy(dedup_keys)
        .agg(F.min("feed_id").alias("feed_id"))
        .select(members.columns)
    )


def _date_and_campaign_columns() -> list[Column]:
    return [
        iso_date(cell("Date")).alias("report_date"),
        cell("Campaign_Name").alias("campaign_name"),
    ]


def _read_bundle_members(
    spark: SparkSession, data_dir: str, web: WebClient | None, naming: NamingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks of all members, and metadata for the ``ok`` members of each bundle's first readable copy."""
    feeds = read_feeds(spark, data_dir).of_kind(BUNDLE)
    inspected = inspect_mail(
        read_mail(spark, data_dir),
        feeds,
        web or create_stored_web_client(spark, data_dir),
        naming=naming,
    )
    blocks = staged(
        inspected.select(
            *_MEMBER_COLUMNS, "received_at", "part_no", "error_text", *BLOCK_COLUMNS
        ),
        "members",
    )
    return blocks, flag_first_copies(
        get_table_metadata(blocks).where("status = 'ok'")
    ).where("is_first_copy")


def _select_failures(blocks: DataFrame) -> DataFrame:
    return blocks.where(col("status").isin(*UNUSABLE_STATUSES)).selectExpr(
        *_MEMBER_COLUMNS, "status AS reason", "error_text"
    )
