"""Publish built reports as tabs and tables.

Under a shared root, each report overwrites its tab at ``tabs/<journey>/<tab name>`` and, if it has a
destination, the table at ``reports/<destination>``. Malformed input rows for cohort reports are
written to ``rejects/<channel>``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from sortroom.functions.names import make_names_unique
from sortroom.operators.frames import stringify
from sortroom.operators.reports import (
    BuiltReports,
    ReportSpec,
    build_reports,
    find_malformed_cohort_rows,
)
from sortroom.session import run_together
from sortroom.sinks.tables import write_table
from sortroom.sinks.tabs import export_tab
from sortroom.sources.stats import Channel
from sortroom.storage import encode_folder_name


def publish(
    stats: Mapping[Channel, DataFrame],
    reports: Sequence[ReportSpec],
    root: str,
    text_tables: bool = False,
) -> BuiltReports:
    """Build the reports once and write each tab and table from the same rows.

    With ``text_tables``, all table columns except Date are written as strings, matching the tabs.
    """
    built_reports = build_reports(stats, reports)

    def overwrite_table(report: ReportSpec) -> None:
        wide_df = (
            stringify(built_reports.wide(report), keep=["Date"])
            if text_tables
            else built_reports.wide(report)
        )
        write_table(wide_df, f"{root}/reports/{encode_folder_name(report.destination)}")

    def write_rejects(channel: Channel) -> None:
        if journeys := [
            report.journey
            for report in reports
            if report.is_cohort and report.channel == channel
        ]:
            write_table(
                find_malformed_cohort_rows(stats[channel], journeys),
                f"{root}/rejects/{channel.name}",
            )

    # If reports share a destination, keep the last one, as if they were written sequentially.
    reports_by_destination = {
        report.destination: report
        for report in built_reports.reports
        if report.destination
    }
    run_together(
        built_reports.rows.sparkSession,
        [
            *(partial(write_rejects, channel) for channel in stats),
            *build_tab_export_actions(built_reports, root),
            *(
                partial(overwrite_table, report)
                for report in reports_by_destination.values()
            ),
        ],
    )
    return built_reports


def build_tab_export_actions(
    built_reports: BuiltReports, root: str
) -> list[Callable[[], None]]:
    """Return one callable per report that exports its tab."""
    folders = assign_tab_folders(built_reports.reports)

    def export(report: ReportSpec) -> None:
        export_tab(
            built_reports.wide(report, unique_names=False),
            report.keys,
            f"{root}/tabs/{folders[report.report_name]}",
        )

    return [partial(export, report) for report in built_reports.reports]


def assign_tab_folders(reports: Sequence[ReportSpec]) -> dict[str, str]:
    """Map each report name to its ``<journey>/<tab name>`` folder, adding a numeric suffix on collisions."""
    folders = make_names_unique(
        f"{encode_folder_name(report.journey)}/{encode_folder_name(report.tab_name)}"
        for report in reports
    )
    return {report.report_name: folder for report, folder in zip(reports, folders)}
