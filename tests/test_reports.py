"""Tests for wide report layouts, report publishing and upserts."""

import csv
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from sortroom.operators.reports import build_wide_report
from sortroom.operators.sizing import create_local_dataframe
from sortroom.plans import bundles, curation, reports
from sortroom.sinks import keyed
from sortroom.sinks.swaps import SwapJournal
from sortroom.sources.stats import SMS
from tests.builders import NOON, feed, hosted, message, write_tables, zip_bytes
from tests.comparing import assert_rows_equal, collect_rows

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def make_sms_stats_row(
    report_date,
    campaign_name,
    sent,
    conversions=None,
    updated_at=datetime(2024, 1, 3, tzinfo=UTC),
):
    measures = {"sent": sent, "goal_1_conversions": conversions}
    return {
        "journey": "j",
        "report_date": report_date,
        "campaign_name": campaign_name,
        **measures,
        "updated_datetime": updated_at,
    }


def make_report_spec(layout, destination=None):
    return {
        "report_name": layout,
        "journey": "j",
        "channel": "sms",
        "layout": layout,
        "tab_name": layout,
        "destination": destination,
    }


STATS = [
    make_sms_stats_row(SECOND, "A:W2&Day 2", 7, 2),
    make_sms_stats_row(FIRST, "A:W1&Day 2", 100, 3),
    make_sms_stats_row(FIRST, "A:W1&Day 2", 20, 1),
    make_sms_stats_row(FIRST, "A:W1&Day 10", 50),
]


@pytest.fixture
def stats(spark):
    return create_local_dataframe(
        spark,
        STATS,
        "report_date date, campaign_name string, sent bigint, goal_1_conversions bigint",
    )


def test_cohort_report_sorts_days_lexicographically_and_fills_nulls(stats):
    report_df = build_wide_report(stats, SMS, "cohort")
    assert ",".join(report_df.columns) == (
        "Date,Week,Total_Sent,Sent_Day10,Sent_Day2,"
        "Total_Goal_1_Conversions,Goal_1_Conversions_Day10,Goal_1_Conversions_Day2"
    )
    assert collect_rows(report_df) == [
        (FIRST, "W1", 170, 50, 120, 4, 0, 4),
        (SECOND, "W2", 7, 0, 7, 2, 0, 2),
    ]


def test_campaign_report_preserves_nulls_and_truncates_spend(stats):
    exported_df = stats.selectExpr(
        "string(report_date) AS Date", "Campaign_Name", "Sent", "Goal_1_Conversions"
    )
    report_df = build_wide_report(exported_df, SMS, "campaign", date_column="Date")
    assert report_df.columns[:3] + report_df.columns[-1:] == [
        "Date",
        "Total_Sent",
        "Sent_A_W1&Day_10",
        "Daily_Spent",
    ]
    assert collect_rows(report_df) == [
        (FIRST, 170, 50, 120, None, 4, 0, 4, None, 23),
        (SECOND, 7, None, None, 7, 2, None, None, 2, 0),
    ]


def test_republishing_overwrites_tab_and_table_with_matching_values(spark, tmp_path):
    output_dir = tmp_path / "out"
    specs = [make_report_spec("campaign", "a.sms"), make_report_spec("cohort")]
    reports.publish_reports(
        spark,
        write_tables(tmp_path / "a", sms_stats=STATS, report_specs=specs),
        str(output_dir),
    )
    colliding_rows = [
        make_sms_stats_row(FIRST, "x y", 1),
        make_sms_stats_row(FIRST, "x-y", 2),
        make_sms_stats_row(SECOND, "X Y", 4),
    ]
    reports.publish_reports(
        spark,
        write_tables(tmp_path / "b", sms_stats=colliding_rows, report_specs=specs),
        str(output_dir),
    )

    (tab_path,) = (output_dir / "tabs" / "j" / "campaign").glob("*.csv")
    header, *csv_rows = csv.reader(tab_path.read_text().splitlines())
    table = pq.read_table(output_dir / "reports" / "a.sms").sort_by("Date")
    assert header[2:5] == ["Sent_X_Y", "Sent_x_y", "Sent_x_y"]
    assert table.column_names[2:5] == ["Sent_X_Y", "Sent_x_y_2", "Sent_x_y_3"]
    assert csv_rows == [
        ["nan" if cell is None else str(cell) for cell in row]
        for row in collect_rows(table)
    ]
    assert csv_rows[0][:5] == ["2024-01-01", "3", "nan", "1", "2"]
    assert sorted(
        pq.read_table(output_dir / "rejects" / "sms")["campaign_name"].to_pylist()
    ) == ["X Y", "x y", "x-y"]


def test_text_tables_store_measures_as_strings(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        sms_stats=STATS,
        report_specs=[make_report_spec("campaign", "a.sms")],
    )
    reports.publish_reports(spark, input_dir, str(tmp_path / "out"), text_tables=True)
    table = pq.read_table(tmp_path / "out" / "reports" / "a.sms").sort_by("Date")
    assert collect_rows(table)[0][:5] == (FIRST, "170", "50", "120", "nan")


def test_source_missing_required_column_raises(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, sms_stats=STATS, report_specs=[make_report_spec("campaign")]
    )
    pq.write_table(
        pq.read_table(tmp_path / "sms_stats.parquet").drop_columns("sent"),
        tmp_path / "sms_stats.parquet",
    )
    with pytest.raises(ValueError, match="sms_stats lacks the columns sent"):
        reports.publish_reports(spark, input_dir)


@pytest.mark.parametrize(
    ("merge", "rejects"),
    [
        (curation.upsert_orders, "unkeyed_orders"),
    ],
)
def test_merge_is_idempotent(spark, tmp_path, awkward_dir, merge, rejects):
    first_run_rows = collect_rows(merge(spark, awkward_dir(), str(tmp_path)))
    assert_rows_equal(merge(spark, awkward_dir(), str(tmp_path)), first_run_rows)
    assert rejects is None or pq.read_table(tmp_path / rejects).num_rows > 0


def test_changing_bucket_count_does_not_duplicate_orders(spark, tmp_path):
    existing_orders = [
        {"order_id": str(order_id), "updated_datetime": NOON.replace(day=1)}
        for order_id in range(40)
    ]
    attachment_csv = "Id,Total\n" + "".join(f"{order_id},1\n" for order_id in range(10))
    input_dir = write_tables(
        tmp_path / "in",
        feeds=[feed(destination="raw.orders", output_columns="order_id,total")],
        mail_messages=[message(1, [("a.csv", attachment_csv.encode())])],
        loaded_orders=existing_orders,
    )
    for num_buckets in (2, 16, 0):
        orders_df = curation.upsert_orders(
            spark, input_dir, str(tmp_path / "out"), buckets=num_buckets
        )
        assert_rows_equal(
            orders_df.groupBy("merge_action").count(),
            [("updated", 10), ("unchanged", 30)],
        )
    assert len(list((tmp_path / "out" / "orders").glob("part=*"))) > 8


@pytest.mark.parametrize("max_listed", [0, 10])
def test_interrupted_partition_swap_does_not_lose_data(
    spark, tmp_path, monkeypatch, max_listed
):
    def clear_partition_and_raise(*_):
        for file in (tmp_path / "table" / "part=1").iterdir():
            file.unlink()
        raise InterruptedError

    monkeypatch.setattr(keyed, "MAX_LISTED_PARTITIONS", max_listed)
    table = keyed.KeyedTable(
        spark, str(tmp_path / "table"), "id bigint, state string", ["id"], "id % 2"
    )
    table.create(spark.range(4).selectExpr("id", "'old' AS state"))
    unaffected_files = sorted((tmp_path / "table" / "part=0").iterdir())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SwapJournal, "_copy", clear_partition_and_raise)
        table.upsert(spark.range(3, 4).selectExpr("id", "'new' AS state"))
    assert_rows_equal(table.read(), [(0, "old"), (1, "old"), (2, "old"), (3, "new")])
    assert sorted((tmp_path / "table" / "part=0").iterdir()) == unaffected_files


def test_zip_members_are_reported_or_quarantined_and_other_reports_are_preserved(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    url = "https://dl.example/file/1.zip"
    member_csv = b"Date,Campaign Name,Sent,Goal 1 Conversions\n2024-01-01,c,100,3"
    input_dir = write_tables(
        tmp_path / "in",
        feeds=[
            feed(1, file_type="url_zip_files", use_name_map=False),
            feed(2, file_type="url_zip_files", use_name_map=True),
        ],
        mail_messages=[message(1, html=f"Nightly {url} ")],
        hosted_files=[
            hosted(
                url,
                zip_bytes(
                    ("Cart_SMS_1", member_csv),
                    ("campaign_1", member_csv),
                    ("Lost_SMS_1", member_csv),
                    ("Bad_1", b""),
                ),
            )
        ],
        table_name_map=[{"source_name": "Cart_SMS", "mapped_name": "campaign"}],
        report_specs=[
            make_report_spec("campaign", "a.mailed"),
            {**make_report_spec("cohort", "a.other"), "journey": "k"},
        ],
        sms_stats=[{**row, "journey": "k"} for row in STATS],
    )
    reports.publish_reports(spark, input_dir, str(output_dir))
    assert_rows_equal(
        bundles.mail_to_reports(spark, input_dir, str(output_dir)),
        [("campaign", "a.mailed", 1, 6, 200, 6, 28)],
    )
    assert_rows_equal(
        pq.read_table(output_dir / "quarantine", columns=["source_name", "reason"]),
        [("Lost_SMS", "no_report"), ("Bad", "unreadable")],
    )
    assert pq.read_table(output_dir / "reports" / "a.other").num_rows == 2
