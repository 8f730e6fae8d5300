"""Test that multi-step jobs parse each message only once. All test mail is synthetic."""

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from sortroom.operators import messages
from sortroom.operators.discovery import discover_files, stage_parsed_mail
from sortroom.operators.sizing import split_scans_by_file
from sortroom.plans import ingestion, repairs
from sortroom.session import session_settings
from sortroom.sinks.destinations import Destinations
from sortroom.sinks.warehouse import Warehouse
from sortroom.sources.feeds import read_feeds
from sortroom.sources.mail import read_mail
from sortroom.storage import staged
from tests.builders import NOON, feed, hosted, message, write_tables, zip_bytes
from tests.comparing import assert_rows_equal, collect_rows

LONG_AGO = NOON - timedelta(days=100)


@pytest.fixture
def parsed_messages(monkeypatch, tmp_path):
    """Return a callable that reports how many times the workers have parsed a message into MIME parts."""
    original_parts_of = messages._parts_of
    counter_path = tmp_path / "parsed"

    def count_and_parse(raw_message):
        with counter_path.open("a") as counter_file:
            counter_file.write("|")
        return original_parts_of(raw_message)

    monkeypatch.setattr(messages, "_parts_of", count_and_parse)
    return lambda: len(counter_path.read_text())


def make_report_message(message_id, filename, *lines, **kwargs):
    return message(
        message_id, [(filename, "\n".join(["Id,Total", *lines]).encode())], **kwargs
    )


def test_corrections_reuse_files_decoded_by_backfill(spark, tmp_path, parsed_messages):
    old_url = "https://dl.example/1/b.csv"
    new_url = "https://dl.example/2/b.csv"
    mail = [
        make_report_message(1, "a.csv", "1,x"),
        make_report_message(2, "a.csv", "1,y"),
    ]
    mail += [
        message(3, text=old_url, Subject="link"),
        message(4, text=new_url, Subject="link"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        feeds=[feed(1), feed(2, file_type="url_csv", subject="link")],
        mail_messages=mail,
        hosted_files=[
            hosted(old_url, b"Id,Total\n2,x"),
            hosted(new_url, b"Id,Total\n2,y"),
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    corrections_df = repairs.reload_corrected_files(spark, data_dir, warehouse.root)
    assert_rows_equal(
        corrections_df.select("old_message_id", "message_id"), [(1, 2), (3, 4)]
    )
    assert_rows_equal(
        warehouse.destinations.read("raw.sales").select("id", "total"),
        [("1", "y"), ("2", "y")],
    )
    assert os.listdir(warehouse.work_root) == []
    assert parsed_messages() == len(mail)


def test_edge_case_corrections_match_after_complete_and_interrupted_backfills(
    spark, tmp_path, monkeypatch
):
    mail = [
        *(
            make_report_message(1, "same.csv", "1,"),
            make_report_message(2, "same.csv", "1,"),
        ),
        *(
            make_report_message(3, "filled.csv", "2,"),
            make_report_message(4, "filled.csv", "2,x"),
            make_report_message(5, "filled.csv", "2,y", Date=None),
        ),
        *(
            make_report_message(6, "empty.csv"),
            make_report_message(7, "empty.csv", "3,x", "3,x"),
        ),
        *[
            make_report_message(8, "twice.csv", "4,x"),
            make_report_message(9, "twice.csv"),
        ]
        * 2,
        {**message(10), "raw_message": None},
    ]
    data_dir = write_tables(tmp_path / "in", feeds=[feed()], mail_messages=mail)
    interrupted_root = str(tmp_path / "out")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Destinations, "write", raise_interrupted)
        repairs.reload_corrected_files(spark, data_dir, interrupted_root)
    for root in (None, interrupted_root):
        corrections_df = repairs.reload_corrected_files(spark, data_dir, root)
        assert_rows_equal(
            corrections_df.select(
                "file_key",
                "message_id",
                "rows_removed",
                "rows_added",
                "destination_rows",
            ),
            [
                ("filled.csv", 4, 1, 1, 4),
                ("empty.csv", 7, 0, 2, 4),
                ("twice.csv", 9, 1, 0, 4),
            ],
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_resumed_run_reuses_parsed_mail(
    spark, tmp_path, parsed_messages, broadcast_limit
):
    mail = [
        *(
            make_report_message(1, "early.csv", "1,x", received_at=LONG_AGO),
            make_report_message(2, "early.csv", "1,y"),
        ),
        *(
            make_report_message(3, "late.csv", "2,", "2,"),
            make_report_message(4, "empty.csv"),
            make_report_message(5, "undated.csv", "3,x", Date=None),
        ),
        make_report_message(6, "known.csv", "4,x"),
    ]
    ledger = [
        {"feed_id": 1, "file_key": key} for key in ("known.csv", "known.csv", None)
    ]
    data_dir = write_tables(
        tmp_path / "in", feeds=[feed()], mail_messages=mail, ingest_ledger=ledger
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        entries_df = ingestion.resume_stopped_run(
            spark, data_dir, str(tmp_path / "out")
        )
        assert_rows_equal(
            entries_df.select("message_id", "rows_held"), [(1, 1), (3, 2), (4, 0)]
        )
    assert parsed_messages() == len(mail)

    audit_files = (tmp_path / "out" / "audit" / "batch=1").glob("*.parquet")
    assert ["known"] * 3 in [
        pq.read_table(file)["outcome"].to_pylist() for file in audit_files
    ]


@pytest.mark.parametrize("ids", [(1, 2, 3), (1, 1, 1), (None, 2, 3)])
def test_parsed_and_raw_mail_yield_same_files_for_feed_subsets(spark, tmp_path, ids):
    feed_configs = [
        {"last_run_date": "2024-01-09", "last_run_hour": 0},
        {"run_type": None},
        {"file_pattern": "a"},
    ]
    mail = [
        make_report_message(1, "a.csv", received_at=LONG_AGO),
        *[make_report_message(2, "a.csv")] * 2,
        make_report_message(None, "b.csv"),
    ]
    mail += [
        {**make_report_message(3, "c.csv"), "received_at": None},
        {**message(4), "raw_message": None},
    ]
    data_dir = write_tables(
        tmp_path,
        feeds=[feed(feed_id, **config) for feed_id, config in zip(ids, feed_configs)],
        mail_messages=mail,
    )
    feeds = read_feeds(spark, data_dir)
    raw_mail = read_mail(spark, data_dir)
    parsed_mail = stage_parsed_mail(raw_mail, feeds)
    for selected_feeds, with_content in (
        (feeds, False),
        (feeds.scheduled(), True),
        (feeds.behind_cursor(), True),
    ):
        assert_rows_equal(
            discover_files(parsed_mail, selected_feeds, with_content),
            collect_rows(discover_files(raw_mail, selected_feeds, with_content)),
        )


def test_split_scans_by_file_preserves_staged_partition_count(spark):
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    staged_df = staged(
        spark.range(num_partitions, numPartitions=num_partitions), "numbers"
    )
    with split_scans_by_file(staged_df):
        assert (
            staged_df.select(spark_partition_id()).distinct().count() == num_partitions
        )
    assert staged_df.select(spark_partition_id()).distinct().count() < num_partitions


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_download_retry_reuses_parsed_notifications(
    spark, tmp_path, parsed_messages, broadcast_limit
):
    missed_url = "https://dl.example/file/1.zip"
    due_url = "https://dl.example/file/2.zip"
    drive_url = "https://drive.example/f"
    bundle_config = {"file_type": "url_zip_files", "last_run_date": "2024-01-08"}
    feeds = [
        feed(1, destination="crm", **bundle_config),
        feed(
            2,
            destination="latest",
            subject="latest",
            if_exists="replace",
            **bundle_config,
        ),
        feed(3, file_type="url_drive", subject="drive"),
    ]
    eligible_messages = [
        message(1, html=f"Nightly {missed_url} ", received_at=LONG_AGO),
        message(2, html=f"Nightly {due_url} "),
        message(3, html=f"Nightly {due_url} ", Subject="latest"),
        message(4, text=drive_url, Subject="drive"),
        message(5, html="Nightly, without a link"),
    ]
    excluded_message = message(
        6, html=f"Nightly {missed_url} ", Subject="latest", received_at=LONG_AGO
    )
    drive_file = {"url": drive_url, "http_status": 200, "payload": b"Id,Total\n1,x"}
    data_dir = write_tables(
        tmp_path / "in",
        feeds=feeds,
        mail_messages=[
            *eligible_messages,
            excluded_message,
            {**message(7), "raw_message": None},
        ],
        hosted_files=[
            hosted(url, zip_bytes(("cart_1", b"id\n1")))
            for url in (missed_url, due_url)
        ],
        drive_files=[
            {**drive_file, "file_id": n, "available_at": NOON + timedelta(days=n)}
            for n in (0, 1, 2)
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        retried_df = ingestion.retry_missed_downloads(spark, data_dir, warehouse.root)
    outcomes_df = retried_df.select("message_id", "outcome", "rows_loaded")
    assert_rows_equal(
        outcomes_df,
        [(1, "loaded", 1), (4, "loaded", 1), (4, "fetch_failed", 0), (5, "no_link", 0)],
    )
    assert_rows_equal(
        warehouse.ledger().select("feed_id", "message_id"),
        [(1, 1), (1, 2), (2, 3), (3, 4), (3, 4)],
    )
    assert parsed_messages() == len(eligible_messages)
