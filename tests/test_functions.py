"""Test column expressions against hand-picked values."""

import time
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from sortroom.functions import campaigns, dates, headers, links, names, text
from sortroom.operators.frames import report_column_name, stringify
from sortroom.operators.messages import with_header_columns, with_sent_time
from sortroom.operators.sizing import create_local_dataframe
from tests.comparing import assert_rows_equal, collect_rows

CASES = {
    "first text link": (
        links.first_text_link,
        {
            "Get <https://example.com/a.csv> or http://example.com/b": "https://example.com/a.csv",
            "x\u00a0(http://example.com)\u2003y": "(http://example.com)",
            "no link, HTTP://example.com": None,
        },
    ),
    "html link": (
        lambda html: links.extract_html_link(html, lit(" ads ")),
        {
            '<a href="https://example.com/x">x</a> <a href="https://example.com/ads">y</a>': "https://example.com/ads",
            'https://example.com/ads <a href="https://example.com/ads">': None,
            '<a href="https://example.com/ADS">': None,
        },
    ),
    "unwrap": (links.unwrap_body, {"a=\r\nb<br>c": "abc", "<b=\r\nr>=\n": "=\n"}),
    "bundle link": (
        links.bundle_link,
        {
            "Your profile https://example.com/help https://example.com/file/1.zip": "https://example.com/file/1.zip",
            "file": None,
        },
    ),
    "url key": (
        links.url_file_key,
        {
            "https://example.com/r/%20ads.xlsx?sig=a%2Fb": "%20ads.xlsx?sig=a%2Fb",
            "a/": "",
        },
    ),
    "source name": (
        names.member_source_name,
        {
            "flows/Cart_-_Drop_EMAIL_20240110.csv": "Cart_Drop_EMAIL",
            "a_b.v2_c.csv": "a",
            "summary.csv": "",
            "a_b/": "",
        },
    ),
    "sanitized name": (
        names.sanitized_name,
        {
            "\t Goal 1 Conversions ": "Goal_one_Conversions",
            "30 Day Sales (₹)": "_30_Day_Sales_",
            "12-Month Avg.": "onetwoMonth_Avg.",
            "(7) days": "_7_days",
            "!#$%^&*()[]-:₹,'/": "",
        },
    ),
    "digits left alone": (
        lambda name: names.sanitized_name(name, False),
        {"Goal 1": "Goal_1", "12 days": "_12_days"},
    ),
    "cohort week": (
        campaigns.cohort_week,
        {"Active: Week 1 & Day 10": " Week 1 ", "a&b:&": ""},
    ),
    "cohort day": (campaigns.cohort_day, {"Active: Week 1 & Day 10": "Day10"}),
    "cohort name": (
        campaigns.is_cohort_name,
        {"a&b:\n&": True, "a:b": False, "a:b:c&d": False, "a:b&c&d": False},
    ),
    "first number": (
        campaigns.first_number,
        {"Week 007, 2": 7, "999999999x": 999999999, "1234567890 1": None, "٣": None},
    ),
    "count": (
        text.parse_count,
        {"12.0": 12, "-3": -3, "12.00": None, "nan": None, "1\n": None, "1" * 19: None},
    ),
    "amount": (
        text.parse_amount,
        {
            "1,204.505": Decimal("1204.51"),
            "-0.005": Decimal("-0.01"),
            "1.": None,
            "9" * 17: None,
        },
    ),
    "iso date": (
        dates.iso_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "2023-02-29": None,
            "2024-1-5": None,
            " 2024-01-05": None,
        },
    ),
    "address": (
        headers.bare_address,
        {
            '"Desk <x@y>, Inc" <Desk@Shop.example>': "desk@shop.example",
            "desk@shop.example (The desk)": "desk@shop.example",
            "postmaster": "postmaster",
            "Nobody <>": None,
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    expression, expected = CASES[case]
    df = create_local_dataframe(
        spark, [{"value": value} for value in [*expected, None]], "value string"
    )
    assert_rows_equal(
        df.select("value", expression(col("value"))), [*expected.items(), (None, None)]
    )


def test_parses_date_headers(spark):
    expected = {
        "Wed, 10 Jan 2024 01:30:00 +0530 (IST)": "2024-01-10 01:30:00+05:30",
        "9 jan 2024 15:00 EST": "2024-01-09 15:00:00-05:00",
        "Tue,9 January 24 20:00:07 -0000": "2024-01-09 20:00:07+00:00",
        "9 Jan 99 20:00:00": "1999-01-09 20:00:00+00:00",
        "9 Jan 2024 20:00:00 XYZ": "2024-01-09 20:00:00+00:00",
        "10 Mar 2024 02:30:00 -0030 GMT": "2024-03-10 02:30:00-00:30",
        **dict.fromkeys(
            [
                "31 Nov 2023 10:00 +0530",
                "1 Foo 2023 10:00",
                "1 Nov 2023 24:00",
                "1 Nov 2023 10:00 +9900",
            ]
        ),
        **dict.fromkeys(["unknown", "", None]),
    }
    parsed_df = with_sent_time(
        create_local_dataframe(
            spark,
            [{"date_header": header} for header in expected],
            "date_header string",
        )
    )
    assert_rows_equal(
        parsed_df,
        [
            (header, iso_time and datetime.fromisoformat(iso_time), iso_time)
            for header, iso_time in expected.items()
        ],
    )


def test_local_time_and_rounding(spark):
    start = datetime(2024, 1, 9, 20, 0, 0, 1, UTC)
    end = datetime(2024, 1, 9, 20, tzinfo=UTC)
    result = create_local_dataframe(
        spark, [{"start": start, "end": end}], "start timestamp, end timestamp"
    ).select(
        dates.local_date(col("start"), "Asia/Kolkata"),
        dates.local_hour_start(col("start"), "Asia/Kolkata"),
        dates.seconds_between(col("start"), col("end")),
    )
    assert collect_rows(result) == [
        (date(2024, 1, 10), datetime(2024, 1, 9, 19, 30, tzinfo=UTC), -1)
    ]


def test_extracts_headers_from_malformed_messages(spark):
    # Synthetic messages, deliberately malformed for this test.
    expected_subjects = {
        b"X-Subject: no\r\nSUBJECT:\r\n a\r\n\tb \r\nSubject: second\r\n\r\nSubject: body": "a\tb",
        b"From someone Tue Jan  9 20:00:00 2024\nsubject: =?utf-8?q?_=C3=A9_?=\n\n": "é",
        b"Subject: caf\xe9 \xe2\x82\xb9": "caf\ufffd ₹",
        b"Received: x\r\n" * 20_000 + b"Subject: far down": "far down",
        **dict.fromkeys(
            [
                b"Subject: \r\nSubject: b",
                b"\r\nSubject: a",
                b"no header\r\nSubject: a",
                b"",
                b"\xff\x00",
            ]
        ),
    }
    mail_df = create_local_dataframe(
        spark, [{"raw_message": raw} for raw in expected_subjects], "raw_message binary"
    )
    assert_rows_equal(
        with_header_columns(mail_df, "subject"), expected_subjects.items()
    )


def test_header_regexes_avoid_catastrophic_backtracking(spark):
    # Each synthetic header would take minutes to search with a backtracking regex.
    adversarial_headers = [
        '"x\\' * 200_000,
        "A" * 200_000 + " " * 200_000,
        "1 Jan 2024 10:00" + " " * 200_000 + "?",
        "(<" * 200_000,
    ]
    df = create_local_dataframe(
        spark,
        [{"date_header": value} for value in adversarial_headers],
        "date_header string",
    )
    start = time.monotonic()
    parsed_rows = (
        with_sent_time(df)
        .select("sent_at", headers.bare_address(col("date_header")))
        .collect()
    )
    assert [row.sent_at for row in parsed_rows] == [None] * 4
    assert time.monotonic() - start < 60


def test_report_column_name():
    assert report_column_name("Sent", "Flow: Cart - D1:x") == "Sent_Flow_Cart___D1_x"


def test_stringify(spark):
    df = create_local_dataframe(
        spark, [{"key": 1, "a.b": 2, "c": None}], "key int, `a.b` int, c int"
    )
    assert collect_rows(stringify(df, keep=["key"])) == [(1, "2", "nan")]
