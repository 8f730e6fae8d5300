"""Pivot campaign statistics into wide reports whose columns depend on the data.

A campaign report has one row per date, pivoted by campaign. A cohort report has one row per date and
cohort week, pivoted by cohort day. All reports share a single scan and aggregation of each channel's
statistics. Later steps process only the aggregates, whose row count depends on the number of dates
and campaigns rather than on the input size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
)

from sortroom.functions.campaigns import (
    cohort_day,
    cohort_week,
    is_cohort_name,
    compute_spend,
)
from sortroom.functions.names import make_names_unique
from sortroom.operators.frames import report_column_name
from sortroom.operators.sizing import (
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
)
from sortroom.sources.stats import UNIT_COST_TYPE, Channel, filter_reportable
from sortroom.storage import staged

CAMPAIGN, COHORT = LAYOUTS = ("campaign", "cohort")
SPEND_COLUMN = "Daily_Spent"


@dataclass(frozen=True)
class ReportSpec:
    """A report catalogue entry. ``labels`` holds its pivot values (campaigns or cohort days), once known."""

    report_name: str
    journey: str
    channel: Channel
    layout: str
    tab_name: str = ""
    destination: str | None = None
    labels: tuple[str, ...] = ()

    @property
    def is_cohort(self) -> bool:
        return self.layout == COHORT

    @property
    def unit_cost(self) -> Decimal | None:
        return None if self.is_cohort else self.channel.unit_cost

    @property
    def keys(self) -> list[str]:
        return ["Date", "Week"] if self.is_cohort else ["Date"]

    @property
    def amount_names(self) -> list[str]:
        """Names of each measure's total and pivot columns, followed by spend, if any. May contain duplicates."""
        names = []
        for measure in self.channel.measures:
            names.append((self.is_cohort and measure.cohort_total) or measure.total)
            names.extend(
                report_column_name(measure.cell_prefix, label) for label in self.labels
            )
        return names if self.unit_cost is None else [*names, SPEND_COLUMN]


@dataclass(frozen=True)
class BuiltReports:
    """Report specs and their computed rows: ``report_name``, ``report_date``, ``week`` and ``amounts``."""

    reports: Sequence[ReportSpec]
    rows: DataFrame

    def wide(self, report: ReportSpec, unique_names: bool = True) -> DataFrame:
        """Return one report in wide format with typed columns. ``unique_names`` numbers duplicate column names."""
        names = report.keys + report.amount_names
        keys = ["report_date", "week"][: len(report.keys)]
        amount_exprs = (
            f"get(amounts, {index})" for index in range(len(report.amount_names))
        )
        rows = self.rows.where(col("report_name") == report.report_name)
        return rows.selectExpr(*keys, *amount_exprs).toDF(
            *(make_names_unique(names) if unique_names else names)
        )

    def long(self) -> DataFrame:
        """Return all reports in long format, one row per cell or total. ``column_no`` counts Date as column 1."""
        rows = self.rows.join(broadcast_if_small(self.layouts()), "report_name")
        return rows.selectExpr(
            "*", "posexplode(amounts) AS (index, amount)"
        ).selectExpr(
            "report_name",
            "report_date",
            "week",
            "size(keys) + index + 1 AS column_no",
            "amount_names[index] AS column_name",
            "amount",
        )

    def summary(self) -> DataFrame:
        """Return each report's row and column counts and its volume, conversion and spend totals."""
        rows = self.layouts().join(self.rows, "report_name", "left")
        conversions_expr = "amounts[(measure_count - 1) * (size(labels) + 1)]"
        return rows.groupBy("report_name", "destination").agg(
            expr("count(report_date) AS row_count"),
            expr("max(size(keys) + size(amount_names)) AS column_count"),
            expr("sum(coalesce(amounts[0], 0)) AS volume_total"),
            expr(f"sum(coalesce({conversions_expr}, 0)) AS conversion_total"),
            expr(
                "sum(IF(unit_cost IS NULL, NULL, coalesce(element_at(amounts, -1), 0))) AS spend_total"
            ),
        )

    def layouts(self) -> DataFrame:
        return _build_layouts(self.rows.sparkSession, self.reports)


def build_wide_report(
    stats: DataFrame, channel: Channel, layout: str, date_column: str = "report_date"
) -> DataFrame:
    """Build a wide report from a table with a date, ``campaign_name`` and the channel's measures."""
    report = ReportSpec("report", "all", channel, layout)
    key_columns = {
        "journey": lit(report.journey),
        "report_date": col(date_column).try_cast("date"),
    }
    built = build_reports({channel: stats.withColumns(key_columns)}, [report])
    return built.wide(built.reports[0]).orderBy(report.keys)


def build_reports(
    stats: Mapping[Channel, DataFrame], reports: Sequence[ReportSpec]
) -> BuiltReports:
    """Aggregate the statistics, collect each report's pivot labels, and pivot the cells on them.

    Labels are sorted by code point, so ``Day10`` precedes ``Day2``. A cell with no input rows is 0 in a
    cohort report and null in a campaign report.
    """
    cells = staged(
        reduce(
            DataFrame.union,
            (_aggregate_cells(*item, reports) for item in stats.items()),
        ),
        "cells",
    )
    max_pivot_values = int(
        cells.sparkSession.conf.get("spark.sql.pivotMaxValues")
    ) * len(reports)
    labels_by_report = defaultdict(list)
    for row in collect_bounded(
        cells.select("report_name", "label").distinct(),
        max_pivot_values,
        "pivot values",
    ):
        labels_by_report[row.report_name].append(row.label)
    reports = [
        replace(report, labels=tuple(sorted(labels_by_report[report.report_name])))
        for report in reports
    ]

    cells_by_measure_expr = """transform(sequence(0, measure_count - 1), measure ->
                  transform(lined_up, sums -> coalesce(sums[measure], IF(is_cohort, 0L, NULL))))"""
    amounts_expr = """flatten(transform(blocks, cells ->
                       array_prepend(cells, aggregate(cells, 0L, (total, cell) -> total + coalesce(cell, 0)))))"""
    daily_spend = array_compact(
        array(compute_spend(col("amounts")[0], col("unit_cost")))
    )
    rows = (
        cells.groupBy("report_name", "report_date", "week")
        .agg(map_from_entries(collect_list(struct("label", "sums"))).alias("by_label"))
        .join(
            broadcast_if_small(_build_layouts(cells.sparkSession, reports)),
            "report_name",
        )
        .withColumn(
            "lined_up",
            expr("transform(labels, label -> try_element_at(by_label, label))"),
        )
        .withColumn("blocks", expr(cells_by_measure_expr))
        .withColumn("amounts", expr(amounts_expr))
        .select(
            "report_name",
            "report_date",
            "week",
            concat("amounts", daily_spend).alias("amounts"),
        )
    )
    return BuiltReports(reports, staged(rows, "reports"))


def find_malformed_cohort_rows(stats: DataFrame, journeys: Sequence[str]) -> DataFrame:
    """Return rows excluded from cohort reports because their campaign name does not match ``type:week&day``."""
    return stats.where(
        col("journey").isin(list(journeys)) & ~is_cohort_name(col("campaign_name"))
    )


def _aggregate_cells(
    channel: Channel, stats: DataFrame, reports: Sequence[ReportSpec]
) -> DataFrame:
    """Sum a channel's measures into ``sums`` per report, row and label. Campaign names are parsed after aggregation."""
    channel_reports = [report for report in reports if report.channel == channel]
    sum_exprs = [
        expr(f"coalesce(sum({column}), 0) AS {column}") for column in channel.columns
    ]
    totals = (
        filter_reportable(stats)
        .where(
            col("journey").isin(sorted({report.journey for report in channel_reports}))
        )
        .groupBy("journey", "report_date", "campaign_name")
        .agg(*sum_exprs)
    )
    campaign_name = col("campaign_name")
    is_cohort = col("is_cohort")
    return (
        totals.join(
            broadcast_if_small(_build_layouts(stats.sparkSession, channel_reports)),
            "journey",
        )
        .where(~is_cohort | is_cohort_name(campaign_name))
        .groupBy(
            "report_name",
            "report_date",
            when(is_cohort, cohort_week(campaign_name)).alias("week"),
            when(is_cohort, cohort_day(campaign_name))
            .otherwise(campaign_name)
            .alias("label"),
        )
        .agg(array(*map(F.sum, channel.columns)).alias("sums"))
    )


def _build_layouts(spark: SparkSession, reports: Sequence[ReportSpec]) -> DataFrame:
    fields = {
        "report_name": "string",
        "journey": "string",
        "tab_name": "string",
        "destination": "string",
        "is_cohort": "boolean",
        "unit_cost": UNIT_COST_TYPE,
        "labels": "array<string>",
        "keys": "array<string>",
        "amount_names": "array<string>",
    }
    rows = (
        {
            **{name: getattr(report, name) for name in fields},
            "measure_count": len(report.channel.measures),
        }
        for report in reports
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return create_local_dataframe(spark, rows, f"{schema}, measure_count int")
