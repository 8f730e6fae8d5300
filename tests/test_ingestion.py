"""Test warehouse state after ingestion, including repeated and interrupted runs."""

import hashlib
import os
import re
from datetime import date, timedelta
from email.message import Message
from io import BytesIO
from urllib.request import BaseHandler
from urllib.response import addinfourl

import pyarrow.parquet as pq
import pytest

from sortroom.clock import DEFAULT_CLOCK
from sortroom.operators import inspection
from sortroom.operators import ledger as ledger_steps
from sortroom.operators import payloads as payload_steps
from sortroom.plans import ingestion, ledger, payloads, quality, repairs
from sortroom.session import session_settings
from sortroom.sinks import batches
from sortroom.sinks.destinations import Destinations
from sortroom.sinks.swaps import SwapJournal
from sortroom.sinks.tables import BatchTable, write_table
from sortroom.sinks.warehouse import Warehouse
from sortroom.sources.web import LiveWeb, create_stored_web_client
from sortroom.storage import get_shared_root, staged
from tests.brute_force import analysis, loading
from tests.brute_force.archive import Archive
from tests.builders import (
    NOON,
    csv_bytes,
    feed,
    hosted,
    message,
    workbook_bytes,
    write_tables,
    zip_bytes,
)
from tests.comparing import assert_rows_equal, collect_rows

TODAY_MORNING = NOON + timedelta(hours=15)
WRITE_MODE_FEEDS = [
    feed(1, destination="all"),
    feed(2, destination="last", if_exists="replace"),
    feed(3, destination="first", if_exists="fail"),
]


def make_sales_message(message_id, name=None, received_at=TODAY_MORNING):
    content = csv_bytes(["Total", "Id"], ["9", str(message_id)])
    return message(
        message_id, [(name or f"{message_id}.csv", content)], received_at=received_at
    )


def read_ids_by_table(warehouse):
    """Return each table's sorted IDs, reading Parquet directly to expose stale or duplicate files."""
    destinations = warehouse.destinations
    return {
        name: sorted(pq.read_table(destinations.table_path(name))["id"].to_pylist())
        for name in destinations.tables()
    }


def test_run_writes_tables_ledger_failures_and_cursors(spark, tmp_path):
    feeds = [
        feed(1),
        feed(2, subject="empty", destination="raw.empty"),
        feed(3, subject="broken", last_run_date="2024-01-01"),
    ]
    messages = [
        make_sales_message(1),
        message(2, [("none.csv", b"Id,Total")], Subject="empty"),
        message(3, [("bad.csv", b"Id")], Subject="broken"),
    ]
    data_dir = write_tables(tmp_path / "in", feeds=feeds, mail_messages=messages)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    ingestion.ingest_attachments(spark, data_dir, warehouse.root)

    sales_df = warehouse.destinations.read("raw.sales")
    assert sales_df.dtypes == [
        ("id", "string"),
        ("total", "string"),
        ("updated_datetime", "timestamp"),
    ]
    assert_rows_equal(sales_df, [("1", "9", TODAY_MORNING)])
    empty_df = spark.read.parquet(warehouse.destinations.table_path("raw.empty"))
    assert (empty_df.columns[:3], empty_df.count()) == (sales_df.columns, 0)
    now = DEFAULT_CLOCK.instant
    assert_rows_equal(
        warehouse.ledger(),
        [(1, "1.csv", now, 1, "raw.sales", 1), (2, "none.csv", now, 2, "raw.empty", 0)],
    )
    expected_failure = (
        3,
        3,
        1,
        "bad.csv",
        "raw.sales",
        "missing_columns",
        "the header lacks Total",
        0,
    )
    assert_rows_equal(warehouse.failures.read(), [expected_failure])
    assert_rows_equal(
        warehouse.cursors(), [(1, date(2024, 1, 10), 10), (2, date(2024, 1, 10), 10)]
    )
    assert_rows_equal(
        ledger.pending_files(spark, data_dir, warehouse.root).select("file_key"),
        [("bad.csv",)],
    )
    assert os.listdir(warehouse.work_root) == []


def test_incremental_runs_respect_ledger_cursor_and_write_modes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_LEDGER_BASE", 1)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    initial_messages = [make_sales_message(1), make_sales_message(2)]
    all_messages = [
        *initial_messages,
        make_sales_message(3),
        make_sales_message(4, name="1.csv"),
        make_sales_message(5, received_at=NOON - timedelta(days=3)),
    ]
    for run_index, messages in enumerate(
        [initial_messages, all_messages, all_messages]
    ):
        data_dir = write_tables(
            tmp_path / str(run_index), feeds=WRITE_MODE_FEEDS, mail_messages=messages
        )
        summary_df = ingestion.run_due_feeds(spark, data_dir, warehouse.root)
    assert read_ids_by_table(warehouse) == {
        "all": ["1", "2", "3"],
        "last": ["3"],
        "first": ["1"],
    }
    assert_rows_equal(
        summary_df.select("feed_id", "files_loaded", "failures"),
        [(1, 0, 0), (2, 0, 0), (3, 0, 2)],
    )

    cursors = collect_rows(warehouse.cursors())
    assert_rows_equal(
        ingestion.retry_missed_files(spark, data_dir, warehouse.root),
        [(1, 5, 1, "5.csv", "loaded", 1)],
    )
    assert read_ids_by_table(warehouse) == {
        "all": ["1", "2", "3", "5"],
        "last": ["3"],
        "first": ["1"],
    }
    assert_rows_equal(warehouse.cursors(), cursors)
    assert (warehouse.ledger_bases.last_batch(), warehouse.ledger().count()) == (3, 8)


@pytest.mark.parametrize("stop_at", ["audit", "tables", "catalog", "ledger"])
def test_interrupted_run_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, stop_at
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))

    def run_ingestion(label, *messages):
        ingestion.ingest_attachments(
            spark,
            write_tables(
                tmp_path / label, feeds=WRITE_MODE_FEEDS, mail_messages=messages
            ),
            warehouse.root,
        )

    def inject_interruption(write):
        def write_or_raise(table, *args):
            if table.path.endswith(stop_at):
                raise InterruptedError
            write(table, *args)

        return write_or_raise

    run_ingestion("before", make_sales_message(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        for sink in (BatchTable, Destinations):
            patch.setattr(sink, "write", inject_interruption(sink.write))
        run_ingestion("stopped", make_sales_message(2))
    # Once a batch's audit is written, the batch can be completed without its source mail.
    run_ingestion("after", *([make_sales_message(2)] if stop_at == "audit" else []))

    assert read_ids_by_table(warehouse) == {
        "all": ["1", "2"],
        "last": ["2"],
        "first": ["1"],
    }
    assert_rows_equal(
        warehouse.ledger().select("feed_id", "message_id"),
        [(1, 1), (2, 1), (3, 1), (1, 2), (2, 2)],
    )
    assert_rows_equal(
        warehouse.failures.read().select("feed_id", "reason"), [(3, "refused")]
    )


def test_backfill_overwrites_tables_and_ledger_but_preserves_bundles(spark, tmp_path):
    url = "https://dl.example/file/1.zip"
    tables = {
        "feeds": [
            *WRITE_MODE_FEEDS,
            feed(4, file_type="url_zip_files", destination="crm"),
            feed(5, file_pattern="gone", destination="gone"),
        ],
        "hosted_files": [hosted(url, zip_bytes(("cart_1.csv", b"id\n7")))],
    }
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    initial_messages = [
        make_sales_message(1, name="gone.csv"),
        message(9, html=f"Nightly {url} "),
    ]
    ingestion.run_due_feeds(
        spark,
        write_tables(tmp_path / "a", **tables, mail_messages=initial_messages),
        warehouse.root,
    )
    data_dir = write_tables(
        tmp_path / "b",
        **tables,
        mail_messages=[make_sales_message(2), make_sales_message(3)],
    )
    for _ in range(2):
        ingestion.backfill_destinations(spark, data_dir, warehouse.root)
        assert read_ids_by_table(warehouse) == {
            "all": ["2", "3"],
            "last": ["3"],
            "first": ["2"],
            "crm.cart": ["7"],
        }
        assert_rows_equal(
            warehouse.ledger().select("feed_id", "message_id"),
            [(1, 2), (1, 3), (2, 2), (2, 3), (3, 2), (4, 9)],
        )


def test_link_requests_are_deduplicated_and_skip_loaded_files(spark, tmp_path):
    old_url = "https://dl.example/old.csv"
    new_url = "https://dl.example/new.csv"
    data_dir = write_tables(
        tmp_path,
        feeds=[
            feed(1, file_type="url_csv"),
            feed(2, file_type="url_csv", file_pattern="new"),
        ],
        mail_messages=[
            message(1, text=old_url),
            message(2, text=new_url),
            message(3, text=new_url),
        ],
        hosted_files=[hosted(url, b"Id,Total\n1,2") for url in (old_url, new_url)],
        ingest_ledger=[{"feed_id": 1, "file_key": "old.csv"}],
    )
    requested_urls = []

    class SpyWebClient:
        def fetch(self, requests_df):
            requested_urls.extend(row.url for row in requests_df.collect())
            return create_stored_web_client(spark, data_dir).fetch(requests_df)

    assert_rows_equal(
        ingestion.ingest_links(spark, data_dir, web=SpyWebClient()).select(
            "feed_id", "message_id"
        ),
        [(1, 2), (2, 2)],
    )
    assert requested_urls == [new_url]


def test_drive_ingestion_detects_format_from_content_and_loads_files_once(
    spark, tmp_path
):
    files = {
        "https://drive.example/a": csv_bytes(["Id", "Total"], ["1", "x"]),
        "https://drive.example/b": workbook_bytes(["Total", "Id"], ["x", "2"]),
        "https://drive.example/c": zip_bytes(("c.csv", b"Id,Total\n3,x")),
    }
    html = " ".join(
        f'{url} <a href="{url}">open</a>'
        for url in [*files, "https://drive.example/help"]
    )
    data_dir = write_tables(
        tmp_path / "in",
        feeds=[
            feed(1, file_type="url_drive"),
            feed(2, file_type="url_drive", input_columns=None, destination="as_sent"),
        ],
        mail_messages=[
            *(message(n, html=html, received_at=TODAY_MORNING) for n in (1, 2)),
            message(3),
        ],
        hosted_files=[hosted(*item) for item in files.items()],
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    outcomes_df = (
        ingestion.ingest_drive_files(spark, data_dir, warehouse.root)
        .where("feed_id = 1")
        .groupBy("outcome")
        .count()
    )
    assert_rows_equal(
        outcomes_df, [("loaded", 3), ("repeat", 3), ("fetch_failed", 2), ("no_link", 1)]
    )
    rerun_outcomes_df = (
        ingestion.ingest_drive_files(spark, data_dir, warehouse.root)
        .where("feed_id = 1")
        .groupBy("outcome")
        .count()
    )
    assert_rows_equal(rerun_outcomes_df, [("known", 6), ("fetch_failed", 2)])
    for name, columns in (("raw.sales", ["id", "total"]), ("as_sent", ["Id", "Total"])):
        df = warehouse.destinations.read(name).drop("updated_datetime")
        assert df.columns == columns
        assert_rows_equal(df, [("1", "x"), ("2", "x"), ("3", "x")])


def test_recovers_failed_downloads_even_behind_cursor(spark, tmp_path):
    files = {
        "https://drive.example/a": b"Id,Total\n1,x",
        "https://dl.example/file/1.zip": zip_bytes(("cart_1", b"id\n1")),
        "https://drive.example/b": b"Id,Total\n2,x",
        "https://dl.example/file/2.zip": zip_bytes(("cart_1", b"id\n2")),
    }
    drive_url_a, bundle_url_1, drive_url_b, bundle_url_2 = files
    tables = {
        "feeds": [
            feed(1, file_type="url_drive", subject="drive"),
            feed(2, file_type="url_zip_files", destination="crm"),
        ],
        "mail_messages": [
            message(1, text=f"{drive_url_a} {drive_url_b}", Subject="drive"),
            message(2, html=f"Nightly {bundle_url_1} "),
            message(3, html=f"Nightly {bundle_url_2} "),
        ],
    }
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    outage_responses = [
        hosted(url, payload, 200 if url in (drive_url_a, bundle_url_1) else 503)
        for url, payload in files.items()
    ]
    ingestion.run_scheduled(
        spark,
        write_tables(tmp_path / "a", **tables, hosted_files=outage_responses),
        warehouse.root,
        DEFAULT_CLOCK,
        None,
        "bundle",
        "drive",
    )
    assert read_ids_by_table(warehouse) == {"raw.sales": ["1"], "crm.cart": ["1"]}

    cursors = collect_rows(warehouse.cursors())
    ok_responses = [hosted(*item) for item in files.items()]
    for _ in range(2):
        recovered_df = ingestion.recover_downloads(
            spark,
            write_tables(tmp_path / "b", **tables, hosted_files=ok_responses),
            warehouse.root,
        )
        assert read_ids_by_table(warehouse) == {
            "raw.sales": ["1", "2"],
            "crm.cart": ["1", "2"],
        }
    assert recovered_df.isEmpty() and collect_rows(warehouse.cursors()) == cursors


def test_replace_and_fail_modes_apply_across_transports(spark, tmp_path):
    url = "https://dl.example/sales.csv"
    feeds = [
        *WRITE_MODE_FEEDS[1:],
        *(
            {**config, "feed_id": config["feed_id"] + 2, "file_type": "url_csv"}
            for config in WRITE_MODE_FEEDS[1:]
        ),
    ]
    messages = [make_sales_message(1), message(2, text=url, received_at=TODAY_MORNING)]
    data_dir = write_tables(
        tmp_path / "in",
        feeds=feeds,
        mail_messages=messages,
        hosted_files=[hosted(url, b"Id,Total\n2,9")],
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    summary_df = ingestion.run_due_feeds(spark, data_dir, warehouse.root)
    assert read_ids_by_table(warehouse) == {"last": ["2"], "first": ["1"]}
    assert_rows_equal(
        summary_df.select("feed_id", "files_loaded"), [(2, 1), (3, 1), (4, 1), (5, 0)]
    )


def test_file_content_is_shuffled_once_and_never_staged(spark, tmp_path, monkeypatch):
    url = "https://dl.example/sales.csv"
    data_dir = write_tables(
        tmp_path,
        feeds=[feed(1), feed(2, file_type="url_csv")],
        mail_messages=[
            make_sales_message(1),
            make_sales_message(2),
            message(3, text=url),
            message(4, text=url),
        ],
        hosted_files=[hosted(url, b"Id,Total\n3")],
        ingest_ledger=[{"feed_id": 1, "file_key": "1.csv"}],
    )

    def assert_no_content_and_stage(df, label):
        assert "content" not in df.columns or df.where("content IS NOT NULL").isEmpty()
        return staged(df, label)

    for module in (inspection, ledger_steps, payload_steps):
        monkeypatch.setattr(module, "staged", assert_no_content_and_stage)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            ingestion.run_due_feeds(spark, data_dir).select("files_loaded"),
            [(1,), (1,)],
        )
        conformed_df = quality.conform_feed_rows(spark, data_dir)
        plan = spark._jvm.PythonSQLUtils.explainString(
            conformed_df._jdf.queryExecution(), "formatted"
        )
    assert len(re.findall(r"\) Exchange\nInput .*(?:content|payload|rows)#", plan)) == 1
    monkeypatch.setattr(payload_steps, "HOT_LINK_USES", 1)
    assert_rows_equal(
        quality.conform_feed_rows(spark, data_dir), collect_rows(conformed_df)
    )


def test_downloads_over_inline_limit_are_streamed_through_shared_storage(
    spark, tmp_path
):
    bodies = {
        "https://dl.example/small": b"Id,Total\n1,x",
        "https://dl.example/csv": b"Id,Total\n2," + b"x" * 2_500_000,
        "https://dl.example/workbook": workbook_bytes(["Id", "Total"], ["3", "x"]),
        "https://dl.example/zip": zip_bytes(("a.csv", b"Id,Total\n4,x")),
    }

    class StubHTTPSHandler(BaseHandler):
        handler_order = 100

        def https_open(self, request):
            response = addinfourl(
                BytesIO(bodies[request.full_url]), Message(), request.full_url, 200
            )
            response.msg = "canned"
            return response

    web_client = LiveWeb(
        ("dl.example",), handlers=(StubHTTPSHandler(),), inline_bytes=50
    )
    feeds = [feed(1, file_type="url_drive"), feed(2, file_type="url_csv")]
    messages = [message(message_id, text=url) for message_id, url in enumerate(bodies)]
    data_dir = write_tables(tmp_path / "in", feeds=feeds, mail_messages=messages)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    initial_shared_entries = os.listdir(get_shared_root(spark))
    ingestion.ingest_drive_files(spark, data_dir, warehouse.root, web=web_client)
    assert read_ids_by_table(warehouse) == {"raw.sales": ["1", "2", "3", "4"]}
    assert sorted(os.listdir(get_shared_root(spark))) == sorted(initial_shared_entries)

    fetched_df = payloads.fetch_links(
        spark, data_dir, str(tmp_path / "kept é"), web_client
    ).select("url", "size_bytes", "sha256")
    assert_rows_equal(
        fetched_df,
        [
            (url, len(body), hashlib.sha256(body).hexdigest())
            for url, body in bodies.items()
        ],
    )
    stored_bodies = {
        file.read_bytes() for file in (tmp_path / "kept é" / "large_files").iterdir()
    }
    assert stored_bodies == {body for body in bodies.values() if len(body) > 50}


def test_batch_over_broadcast_limit_loads_same_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MAX_BROADCAST_BYTES", 0)
    data_dir = write_tables(
        tmp_path / "in",
        feeds=WRITE_MODE_FEEDS,
        mail_messages=[
            make_sales_message(1),
            make_sales_message(2),
            make_sales_message(3, "1.csv"),
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    ingestion.ingest_attachments(spark, data_dir, warehouse.root)
    assert read_ids_by_table(warehouse) == {
        "all": ["1", "2"],
        "last": ["2"],
        "first": ["1"],
    }


def interrupted(*_):
    raise InterruptedError


def test_interrupted_dated_table_merge_resumes_without_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    url = "https://dl.example/file/1.zip"
    members = [
        ("cart_1", b"id\n1"),
        ("cart_2", b"ID,new\n2,x\n2,x"),
        ("cart_3", b"id,NEW,blank\n3,y"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        feeds=[feed(file_type="url_zip_files", destination="crm")],
        mail_messages=[message(1, html=f"Nightly {url} ")],
        hosted_files=[hosted(url, zip_bytes(*members))],
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            repairs,
            "run_together",
            lambda _, steps: interrupted([step() for step in steps]),
        )
        repairs.merge_dated_tables(spark, data_dir, warehouse.root)
    merge_summary_df = repairs.merge_dated_tables(spark, data_dir, warehouse.root)
    assert_rows_equal(
        merge_summary_df.drop("table_name"),
        [("id", False, 4, 3, 4), ("new", True, 4, 3, 3), ("blank", True, 4, 3, 0)],
    )
    repairs.consolidate_dated_tables(warehouse)
    assert read_ids_by_table(warehouse) == {"crm.cart": ["1", "2", "2", "3"]}
    assert not list(
        (tmp_path / "out" / "tables" / "load_table=crm.cart2024_01_10").rglob(
            "*.parquet"
        )
    )


def test_corrections_resume_after_interruption_and_are_idempotent(
    spark, tmp_path, monkeypatch
):
    empty_correction = message(4, [("2.csv", b"Id,Total")], received_at=TODAY_MORNING)
    invalid_correction = message(5, [("1.csv", b"Id")], received_at=TODAY_MORNING)
    resent_message = {**make_sales_message(6), "message_id": 7}
    data_dir = write_tables(
        tmp_path / "in",
        feeds=WRITE_MODE_FEEDS,
        mail_messages=[
            make_sales_message(1),
            make_sales_message(2),
            make_sales_message(3, "1.csv"),
            empty_correction,
            invalid_correction,
            make_sales_message(6),
            resent_message,
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SwapJournal, "_copy", interrupted)
        repairs.reload_corrected_files(spark, data_dir, warehouse.root)
    for _ in range(2):
        corrections_df = repairs.reload_corrected_files(
            spark, data_dir, warehouse.root
        ).drop("updated_datetime")
        assert_rows_equal(
            corrections_df,
            [
                (1, "1.csv", "all", 1, 3, 1, 1, 1, 2),
                (1, "2.csv", "all", 2, 4, 1, 1, 0, 2),
            ],
        )
        assert read_ids_by_table(warehouse) == {
            "all": ["3", "6"],
            "last": ["6"],
            "first": ["1"],
        }


def test_ledger_joins_match_reference_with_auto_broadcast_disabled(spark, awkward_dir):
    data_dir = awkward_dir()
    archive = Archive(data_dir)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            ingestion.load_audit(spark, data_dir), loading.load_audit(archive)
        )
        assert_rows_equal(
            ledger.reconcile_ledger(spark, data_dir), analysis.reconcile_ledger(archive)
        )


def test_pending_files_checks_small_batch_against_large_ledger(spark, tmp_path):
    entries = [{"feed_id": 1, "file_key": f"{n}.csv"} for n in range(2, 200_000)]
    data_dir = write_tables(
        tmp_path,
        feeds=[feed()],
        mail_messages=[make_sales_message(1), make_sales_message(2)],
        ingest_ledger=entries,
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert_rows_equal(
            ledger.pending_files(spark, data_dir).select("file_key"), [("1.csv",)]
        )


def test_missing_ledger_reads_as_empty_and_corrupt_ledger_raises(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        feeds=[feed()],
        mail_messages=[make_sales_message(1)],
        ingest_ledger=None,
    )
    assert ledger.pending_files(spark, data_dir).count() == 1
    (tmp_path / "ingest_ledger.parquet").write_bytes(b"made up: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        ledger.pending_files(spark, data_dir).count()


def test_ledger_import_reports_corrupt_files_and_deduplicates_entries(spark, tmp_path):
    ledger_payloads = [b"filename\r\r\n1.csv\n1.csv", b"wrong header\n2.csv"]
    files = [
        {"ledger_file_id": n, "feed_id": 1, "payload": payload}
        for n, payload in enumerate(ledger_payloads)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        feeds=[feed()],
        mail_messages=[make_sales_message(1), make_sales_message(2)],
        ledger_files=files,
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    for _ in range(2):
        ledger.import_ledger_files(spark, data_dir, warehouse.root)
        assert_rows_equal(
            warehouse.ledger().select("feed_id", "file_key"), [(1, "1.csv")]
        )
        assert_rows_equal(
            warehouse.failures.read_last().select("feed_id", "reason"),
            [(1, "corrupt_ledger")],
        )
    assert_rows_equal(
        ledger.pending_files(spark, data_dir, warehouse.root).select("file_key"),
        [("2.csv",)],
    )


def test_rebuilt_cursors_are_persisted_and_monotonic(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    for offset_days in (0, -5):
        entry = {"feed_id": 1, "loaded_at": NOON + timedelta(days=offset_days)}
        ledger.rebuild_cursors(
            spark,
            write_tables(
                tmp_path / str(offset_days), feeds=[feed()], ingest_ledger=[entry]
            ),
            warehouse.root,
        )
        assert_rows_equal(warehouse.cursors(), [(1, date(2024, 1, 9), 17)])


def test_unreadable_payloads_are_quarantined(spark, tmp_path):
    bundle = zip_bytes(("f/", b""), ("good", b"a"), ("bad", b"\xff"))
    files = [
        hosted("bundle", bundle, media_type="application/zip"),
        hosted("cut", bundle[:40], media_type="application/zip"),
    ]
    payloads.unpack_archives(
        spark, write_tables(tmp_path / "in", hosted_files=files), str(tmp_path / "out")
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_rows_equal(
        quarantine_df.select("url", "member_name"), [("bundle", "bad"), ("cut", None)]
    )


def test_write_modes(spark, tmp_path):
    path = str(tmp_path / "table")
    assert [
        write_table(spark.range(2), path, mode).count()
        for mode in ("fail", "append", "replace")
    ] == [2, 4, 2]
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(2), path, "fail")
