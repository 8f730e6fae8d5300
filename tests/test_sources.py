"""Tests for mail directories, config sheets and downloads. No test opens a network connection."""

import os
from datetime import UTC, datetime
from email import message_from_string
from io import BytesIO
from types import SimpleNamespace
from urllib.request import BaseHandler
from urllib.response import addinfourl

import pytest

from sortroom.operators.matching import prefilter_mail
from sortroom.operators.sizing import create_local_dataframe
from sortroom.sources.feeds import read_feeds
from sortroom.sources.mail import read_mail
from sortroom.sources.tables import SCHEMAS
from sortroom.sources.web import LiveWeb
from sortroom.storage import get_shared_root, staged, staging_scope
from tests.builders import NOON, csv_bytes, feed, message, write_tables
from tests.comparing import assert_rows_equal


def test_read_mail_derives_mailbox_and_received_at_from_eml_files(spark, tmp_path):
    received_header = (
        "from relay.example by inbox.example; Wed, 10 Jan 2024 01:30:00 +0530"
    )
    for mailbox, headers in (("a", {"Received": received_header}), ("b c", {})):
        (tmp_path / "mail_messages" / mailbox).mkdir(parents=True)
        (tmp_path / "mail_messages" / mailbox / "1.eml").write_bytes(
            message(0, **headers)["raw_message"]
        )
        (tmp_path / "mail_messages" / mailbox / "notes.txt").write_text("not mail")
    mail_df = read_mail(spark, str(tmp_path))
    assert_rows_equal(
        mail_df.select("mailbox", "received_at"),
        [("a", datetime(2024, 1, 9, 20, tzinfo=UTC)), ("b c", NOON)],
    )
    assert mail_df.select("message_id").distinct().count() == 2


def test_nested_eml_directories_preserve_mailbox_and_are_pruned_before_reading(
    spark, tmp_path
):
    root = tmp_path / "in + 100%"
    relative_paths = [
        "reports/2024/2024-01-09/9.eml",
        "reports/2024/9.eml",
        "a+b é/2024/9.eml",
        "reports/2023/2023-05-01/9.eml",
    ]
    for path in (
        root / "mail_messages" / relative_path for relative_path in relative_paths
    ):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(message(0)["raw_message"])
    mail_df = read_mail(spark, str(root))
    assert_rows_equal(
        mail_df.groupBy("mailbox").count(), [("reports", 3), ("a+b é", 1)]
    )
    assert mail_df.select("message_id").distinct().count() == 4

    # Spark has already listed these files, so deleting them fails the read unless they are pruned.
    for relative_path in relative_paths[2:]:
        (root / "mail_messages" / relative_path).unlink()
    feeds = read_feeds(
        spark,
        write_tables(tmp_path / "config", feeds=[feed(last_run_date="2024-01-09")]),
    )
    assert len(prefilter_mail(mail_df, feeds.scheduled()).collect()) == 2


def test_feed_config_is_read_from_csv_by_column_name(spark, tmp_path):
    columns = sorted(field.split()[0] for field in SCHEMAS["feeds"].split(","))
    feed_config = feed(
        7, input_columns="Id, Total (₹)", run_gap="soon", use_name_map="TRUE"
    )
    (tmp_path / "feeds.csv").write_bytes(
        csv_bytes([*columns, "notes"], [*map(feed_config.get, columns), "two\nlines"])
    )
    feeds_df = read_feeds(spark, str(tmp_path)).frame
    assert_rows_equal(
        feeds_df.select(
            "feed_id",
            "input_columns",
            "run_gap",
            "use_name_map",
            "feed_name",
            "is_valid",
        ),
        [(7, ["Id", " Total (₹)"], None, True, None, True)],
    )


def test_live_web_client_validates_urls_retries_and_never_raises(spark):
    class StubHTTPSHandler(BaseHandler):
        """Return stub responses without network access. The signed URL is fake test data."""

        handler_order = 100
        seen = []

        def https_open(self, request):
            endpoint = request.selector.strip("/").partition("?")[0]
            self.seen.append(endpoint)
            if endpoint == "down":
                raise TimeoutError(request.full_url)
            status, headers, body = {
                "expired": (403, "", b""),
                "flaky": (503 if self.seen.count("flaky") < 3 else 200, "", b"third"),
                "moved": (302, "Location: https://cdn.shop.example/ok", b""),
                "lure": (302, "Location: https://intranet.example/ok", b""),
                "huge": (200, "", b"x" * 3_000_000),
                "cut": (200, "Content-Length: 9", b"x"),
            }.get(endpoint, (200, "", b"data"))
            response = addinfourl(
                BytesIO(body), message_from_string(headers), request.full_url, status
            )
            response.msg = "canned"
            return response

    rejected_response = (
        None,
        None,
        "the link is malformed or outside the allowed domains",
    )
    expected = {
        "https://shop.example/ok": (200, b"data", None),
        "https://shop.example/moved": (200, b"data", None),
        "https://shop.example/flaky": (200, b"third", None),
        "https://shop.example/expired": (403, None, None),
        "https://shop.example/down?signature=made-up": (None, None, "TimeoutError"),
        "https://shop.example/huge": (200, b"x" * 3_000_000, None),
        "https://shop.example/cut": (200, None, "the download was cut off"),
        "https://shop.example/lure": rejected_response,
        "https://myshop.example/ok": rejected_response,
        "https://shop.example@other.example/ok": rejected_response,
        "file://shop.example/etc/hostname": rejected_response,
        "(https://shop.example/ok": rejected_response,
    }
    client = LiveWeb(("shop.example",), pause_seconds=0, handlers=(StubHTTPSHandler(),))
    responses_df = client.fetch(
        create_local_dataframe(spark, [{"url": url} for url in expected], "url string")
    )
    assert_rows_equal(
        responses_df.drop("large_file"),
        [(url, *response) for url, response in expected.items()],
    )


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged(spark.range(3), "test").inputFiles()
    )


def test_staging_scope_removes_only_its_own_tables(spark):
    outer_df = staged(spark.range(3), "kept")
    entries_before = set(os.listdir(get_shared_root(spark)))
    with staging_scope(spark):
        assert staged(outer_df, "passing").count() == 3
    assert set(os.listdir(get_shared_root(spark))) == entries_before
    assert outer_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
