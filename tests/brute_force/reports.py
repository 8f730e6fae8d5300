"""Pure-Python reference implementations of the wide (pivoted) reports."""

import re
from collections import Counter
from decimal import Decimal
from functools import partial
from types import SimpleNamespace

from tests.brute_force.files import parse_strict_date, whole_number
from tests.brute_force.loading import Run

# Metrics per channel, as (source column, total column, pivot column prefix).
CHANNEL_METRICS = {
    "email": [
        ("total_sent", "Sent_Total", "Total_Sent"),
        ("total_open", "Open_Total", "Total_Open"),
        ("total_clicks", "Clicks_Total", "Total_clicks"),
        ("goal_1_click_through_converted_users", "CTR_Total", "CTCR"),
    ],
    "push": [
        ("all_platform_impressions", "Total_Impressions", "All_Platform_Impressions"),
        ("all_platform_clicks", "Total_Clicks", "All_Platform_Clicks"),
        ("goal_1_click_through_converted_users_all_platform", "Total_CTR", "CTR"),
    ],
    "sms": [
        ("sent", "Total_Sent", "Sent"),
        ("goal_1_conversions", "Total_Conversions", "Goal_1_Conversions"),
    ],
}
COST_PER_MESSAGE = {"email": Decimal("0.02"), "sms": Decimal("0.14")}


def build_wide_reports(archive, stats=None):
    """Yield (spec, header, sorted rows) for each publishable report spec."""
    stats = stats or {
        channel: archive.table(f"{channel}_stats") for channel in CHANNEL_METRICS
    }
    for spec in archive.table("report_specs"):
        if spec.channel in CHANNEL_METRICS and spec.layout in ("cohort", "campaign"):
            yield spec, *_pivot_report(
                spec,
                [row for row in stats[spec.channel] if row.journey == spec.journey],
            )


def _pivot_report(spec, stats):
    is_cohort = spec.layout == "cohort"
    metrics = CHANNEL_METRICS[spec.channel]
    sums = Counter()
    for row in stats:
        key, label = (row.report_date,), row.campaign_name
        if row.report_date is None or label is None:
            continue
        if is_cohort:
            if label.count(":") != 1 or label.partition(":")[2].count("&") != 1:
                continue
            week, _, day = label.partition(":")[2].partition("&")
            key, label = (row.report_date, week), "".join(day.split(" "))
        for column, _, _ in metrics:
            sums[key, label, column] += getattr(row, column) or 0

    labels = sorted({label for _, label, _ in sums})
    header = ["Date", "Week"] if is_cohort else ["Date"]
    rows = {key: list(key) for key in sorted({key for key, _, _ in sums})}
    for column, total_column, prefix in metrics:
        header.append(
            "Total_Goal_1_Conversions"
            if is_cohort and total_column == "Total_Conversions"
            else total_column
        )
        header += [
            re.sub("[:\\- ]", "_", re.sub(": ", "_", f"{prefix}_{label}"))
            for label in labels
        ]
        for key, row in rows.items():
            cells = [
                sums.get((key, label, column), 0 if is_cohort else None)
                for label in labels
            ]
            row += [sum(filter(None, cells)), *cells]
    if not is_cohort and spec.channel in COST_PER_MESSAGE:
        header.append("Daily_Spent")
        for row in rows.values():
            row.append(int(row[1] * COST_PER_MESSAGE[spec.channel]))
    return header, list(rows.values())


def _unpivot_reports(layout, channel, archive):
    n_key_columns = 2 if layout == "cohort" else 1
    for spec, header, rows in build_wide_reports(archive):
        if (spec.layout, spec.channel) == (layout, channel):
            for row in rows:
                for index in range(n_key_columns, len(header)):
                    yield spec.report_name, *row[:n_key_columns], index + 1, header[
                        index
                    ], row[index]


campaign_email_report = partial(_unpivot_reports, "campaign", "email")
campaign_push_report = partial(_unpivot_reports, "campaign", "push")
campaign_sms_report = partial(_unpivot_reports, "campaign", "sms")
cohort_email_report = partial(_unpivot_reports, "cohort", "email")
cohort_push_report = partial(_unpivot_reports, "cohort", "push")
cohort_sms_report = partial(_unpivot_reports, "cohort", "sms")


def mail_to_reports(archive):
    specs = {spec.report_name: spec for spec in archive.table("report_specs")}
    name_map = {
        row.source_name: row.mapped_name for row in archive.table("table_name_map")
    }
    stats = {channel: [] for channel in CHANNEL_METRICS}
    loaded_keys = set()
    for member in {
        member.ids[1:]: member for member in Run(archive.bundles).kept
    }.values():
        if member.status == "ok" and (
            spec := specs.get(name_map.get(member.source_name, member.source_name))
        ):
            loaded_keys.add((spec.journey, spec.channel))
            for cells in member.rows:
                row = {
                    name.lower().replace("goal_one", "goal_1"): cell
                    for name, cell in zip(member.columns, cells)
                }
                counts = {
                    column: whole_number(row.get(column))
                    for column, _, _ in CHANNEL_METRICS[spec.channel]
                }
                keys = {
                    "report_date": parse_strict_date(row.get("date")),
                    "campaign_name": row.get("campaign_name"),
                }
                stats[spec.channel].append(
                    SimpleNamespace(journey=spec.journey, **keys, **counts)
                )
    return [
        row
        for row in publish_reports(archive, stats)
        if (specs[row[0]].journey, specs[row[0]].channel) in loaded_keys
    ]


def publish_reports(archive, stats=None):
    for spec, header, rows in build_wide_reports(archive, stats):
        totals = {
            name: sum(row[header.index(name)] or 0 for row in rows)
            for name in header
            if name not in ("Date", "Week")
        }
        volume_column, *_, conversion_column = (
            total_column for _, total_column, _ in CHANNEL_METRICS[spec.channel]
        )
        conversion_total = totals.get(
            conversion_column, totals.get("Total_Goal_1_Conversions")
        )
        shape = len(rows), len(header)
        yield spec.report_name, spec.destination, *shape, totals[
            volume_column
        ], conversion_total, totals.get("Daily_Spent")


def export_report_tabs(archive):
    for spec, header, rows in build_wide_reports(archive):
        for line_no, line in enumerate([header, *rows]):
            cells = ["nan" if cell is None else str(cell) for cell in line]
            yield spec.report_name, line_no, spec.journey, spec.tab_name, cells
