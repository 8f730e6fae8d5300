"""Jobs that publish the catalogue of wide reports as tabs and tables under ``output_dir``.

A report's schema depends on the data, so most jobs return it in long format, with one row per cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sortroom.functions.campaigns import parse_cohort_name
from sortroom.functions.names import make_names_unique
from sortroom.operators.frames import fill_zero, pivot_sum, with_row_total
from sortroom.operators.reports import (
    CAMPAIGN,
    COHORT,
    LAYOUTS,
    ReportSpec,
    build_reports,
)
from sortroom.operators.sizing import broadcast_if_small
from sortroom.session import run_together
from sortroom.sinks.publishing import (
    publish,
    build_tab_export_actions,
    assign_tab_folders,
)
from sortroom.sinks.tabs import read_tabs
from sortroom.sources.stats import (
    CHANNELS,
    EMAIL,
    PUSH,
    SMS,
    Channel,
    filter_reportable,
)
from sortroom.sources.tables import read_table
from sortroom.storage import resolve_output_folder

DASHBOARD_DAYS = ("Day1", "Day10", "Day2", "Day3", "Day7")


def read_specs(spark: SparkSession, data_dir: str) -> list[Row]:
    """Collect ``report_specs``, sorted by report name. Each row configures a separate query plan."""
    return sorted(
        read_table(spark, data_dir, "report_specs").collect(),
        key=lambda spec: spec.report_name,
    )


def read_catalogue(
    spark: SparkSession,
    data_dir: str,
    channels: Sequence[Channel] = CHANNELS,
    layouts: Sequence[str] = LAYOUTS,
) -> list[ReportSpec]:
    """Return the ``report_specs`` entries that match the given channels and layouts, sorted by name."""
    channels_by_name = {channel.name: channel for channel in channels}
    return [
        ReportSpec(**{**spec.asDict(), "channel": channels_by_name[spec.channel]})
        for spec in read_specs(spark, data_dir)
        if spec.channel in channels_by_name and spec.layout in layouts
    ]


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    channels: Sequence[Channel] = CHANNELS,
    text_tables: bool = False,
) -> DataFrame:
    """Fully refresh every report in the catalogue, and return the size and grand totals of each.

    If ``text_tables`` is set, all table columns except Date are stored as strings, matching the tabs.
    """
    stats = _read_validated_stats(spark, data_dir, channels)
    reports = read_catalogue(spark, data_dir, channels)
    return publish(
        stats, reports, resolve_output_folder(spark, output_dir, "reports"), text_tables
    ).summary()


def export_report_tabs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every report's tab, and return the text lines as they appear in the spreadsheet."""
    root = resolve_output_folder(spark, output_dir, "reports")
    built_reports = build_reports(
        _read_validated_stats(spark, data_dir, CHANNELS),
        read_catalogue(spark, data_dir),
    )
    run_together(spark, build_tab_export_actions(built_reports, root))
    lines = read_tabs(spark, f"{root}/tabs", assign_tab_folders(built_reports.reports))
    return lines.join(
        broadcast_if_small(built_reports.layouts()), "report_name"
    ).select("report_name", "line_no", "journey", "tab_name", "cells")


def campaign_email_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish email sends, opens, clicks and conversions by date and campaign, with totals and spend."""
    return _publish_cells(spark, data_dir, output_dir, EMAIL, CAMPAIGN).drop("week")


def campaign_push_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish push impressions, clicks and conversions by date and campaign, with totals."""
    return _publish_cells(spark, data_dir, output_dir, PUSH, CAMPAIGN).drop("week")


def campaign_sms_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish SMS sends and conversions by date and campaign, with totals and spend."""
    return _publish_cells(spark, data_dir, output_dir, SMS, CAMPAIGN).drop("week")


def cohort_email_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish email sends, opens, clicks and conversions by date, cohort week and cohort day."""
    return _publish_cells(spark, data_dir, output_dir, EMAIL, COHORT)


def cohort_push_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish push impressions, clicks and conversions by date, cohort week and cohort day."""
    return _publish_cells(spark, data_dir, output_dir, PUSH, COHORT)


def cohort_sms_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish SMS sends and conversions by date, cohort week and cohort day."""
    return _publish_cells(spark, data_dir, output_dir, SMS, COHORT)


def cohort_fixed_day_pivot(
    spark: SparkSession, data_dir: str, days: Sequence[str] = DASHBOARD_DAYS
) -> DataFrame:
    """Pivot SMS sends on a fixed list of cohort days to give dashboards a stable schema.

    Unlisted days are summed into ``sent_other``.
    """
    group_keys = ["journey", "report_date", "week"]
    stats = filter_reportable(read_table(spark, data_dir, SMS.table))
    totals = stats.groupBy("journey", "report_date", "campaign_name").agg(
        F.sum("sent").alias("sent")
    )
    day_label = when(col("day").isin(list(days)), col("day")).otherwise("other")
    cohorts = totals.select("*", parse_cohort_name(col("campaign_name"))).withColumn(
        "day", day_label
    )
    pivoted = fill_zero(
        pivot_sum(cohorts, group_keys, "day", "sent", [*days, "other"]), group_keys
    )
    report = with_row_total(pivoted, group_keys, "total_sent")
    return report.toDF(*make_names_unique(column.lower() for column in report.columns))


def _read_validated_stats(
    spark: SparkSession, data_dir: str, channels: Sequence[Channel]
) -> dict[Channel, DataFrame]:
    return {
        channel: read_table(spark, data_dir, channel.table, check_columns=True)
        for channel in channels
    }


def _publish_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    channel: Channel,
    layout: str,
) -> DataFrame:
    stats = _read_validated_stats(spark, data_dir, [channel])
    reports = read_catalogue(spark, data_dir, [channel], [layout])
    return publish(
        stats, reports, resolve_output_folder(spark, output_dir, "reports")
    ).long()
