"""A small set of synthetic input tables covering edge cases.

Includes feeds with different file types, write modes and schemas that share a destination,
case-insensitive name collisions, low-cardinality keys, tied arrival timestamps and corrupt files.
"""

import random
from datetime import UTC, date, datetime, timedelta, timezone
from email.utils import format_datetime

from tests.builders import (
    csv_bytes,
    feed,
    hosted,
    message,
    workbook_bytes,
    write_tables,
    zip_bytes,
)

ORDERS = {
    "input_columns": "Id,Total,Status",
    "output_columns": "order_id,total,status",
    "destination": "raw.orders",
}
CATALOG = {
    "input_columns": "Id,Total,Status",
    "output_columns": "sku,price,stock",
    "destination": "raw.catalog",
}
BUNDLES = {
    "mailbox": "crm",
    "file_type": "url_zip_files",
    "destination": "crm",
    "report_names": "Nightly, Weekly",
}

FEEDS = [
    feed(1, subject="alpha", **ORDERS, last_run_date="2023-10-30", last_run_hour=3),
    feed(
        2,
        subject="ALPHA",
        input_columns="Total,Id",
        output_columns="Total,order_id",
        destination="raw.orders",
    ),
    feed(
        3,
        subject="beta",
        **CATALOG,
        file_pattern="S_",
        run_type="Daily",
        run_gap=2,
        time_to_run=10,
    ),
    feed(
        4,
        subject="beta",
        destination="../odd name/ü",
        output_columns="a.b,load_batch",
        if_exists="replace",
    ),
    feed(5, subject="gamma", destination="../odd name/ü", output_columns="a.b,`x` y"),
    feed(6, subject="gamma", sender="", destination="once", if_exists="fail"),
    feed(7, subject="résumé", file_type="excel", **CATALOG, last_run_date="2024-02-30"),
    feed(
        8,
        subject="packed",
        file_type="zip",
        run_type="Weekly",
        last_run_date="2024-01-08",
    ),
    feed(9, subject="alpha", output_columns="id,ID"),
    feed(10, subject=None, file_type=None, if_exists=None, run_gap=None),
    feed(
        11,
        mailbox="links",
        subject="alpha",
        file_type="url_csv",
        file_pattern="sales ",
        **ORDERS,
    ),
    feed(
        12,
        mailbox="links",
        subject="",
        file_type="url_csv",
        file_pattern="sales",
        last_run_date="2023-10-30",
    ),
    feed(
        13,
        mailbox="links",
        subject="beta",
        file_type="url_csv",
        destination="once",
        if_exists="fail",
    ),
    feed(
        14,
        mailbox="links",
        subject="gamma",
        file_type="url_csv",
        destination="latest",
        if_exists="replace",
    ),
    feed(
        15,
        mailbox="links",
        subject="gamma",
        file_type="url_drive",
        file_pattern=" Shared",
    ),
    feed(16, subject="alpha", **BUNDLES, use_name_map=True),
    feed(17, subject="beta", **BUNDLES, use_name_map=True, if_exists="replace"),
    feed(18, subject="gamma", **BUNDLES, if_exists="fail"),
]
DAYS = [
    datetime(2023, 10, 28, tzinfo=UTC) + timedelta(days=n)
    for n in (0, 1, 3, 4, 20, 40, 69, 70, 72, 73)
]
TIMES = [timedelta(hours=18, minutes=30, seconds=n) for n in (-1, 0, 0.5, 20, 4000)]
DELAYS = [timedelta(seconds=n) for n in (0, 0, -5, 3600, 3601, 200_000)]
ZONES = [timezone(timedelta(minutes=n)) for n in (0, 0, 330, -210)]
CORRUPT_PAYLOADS = [
    b"",
    b'Id,Total\n1,"open',
    "Id,Total\n1,2".encode("utf-16"),
    b"Id\n1,2",
    b"PK\x03\x04cut off",
]
CAMPAIGNS = [
    *(
        None,
        "",
        "A: Week 1 & Day 2",
        "A: Week 1 & Day 10",
        "B:Week 1&day 2",
        "a & b:&",
        "A: W 2 & Day 1-b",
        "A: W 2 &Day 1_b",
    ),
    *(
        "A:W:1&2",
        "A:W1&2&3",
        'Say "hi", v2.1 🎁',
        "two\nlines",
        "ｚ:Week 1234567890&Day 1",
        "a: week 1 & day 2",
        "back`tick\\",
    ),
]


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)
    web, messages = {}, []
    for message_id in rng.sample(range(-50, 5000), 330):
        mailbox = rng.choice(["reports", "reports", "links", "crm"])
        received_at = rng.choice(DAYS) + rng.choice(TIMES)
        content = {
            "reports": _random_attachment_mail,
            "links": _random_link_mail,
            "crm": _random_bundle_mail,
        }[mailbox](rng, web)
        headers = _random_headers(rng, received_at)
        messages.append(
            message(
                message_id,
                received_at=received_at,
                mailbox=mailbox,
                **{**headers, **content},
            )
        )
    return write_tables(
        data_dir,
        feeds=FEEDS,
        mail_messages=messages,
        hosted_files=list(web.values()),
        table_name_map=[
            {"source_name": name, "mapped_name": "report 5"}
            for name in ("Cart_EMAIL", "Cart_SMS")
        ],
        **_random_ledgers(rng, web),
        loaded_orders=[_random_order(rng) for _ in range(150)] * 2,
        **_random_statistics(rng),
        drive_files=[_random_drive_file(rng, 2**40 + index) for index in range(80)],
    )


def _random_headers(rng, received_at):
    sent_at = received_at - rng.choice(DELAYS)
    zone = rng.choice(ZONES)
    return {
        "From": rng.choice(
            [
                "a@shop.example",
                '"Shop, B" <B@Shop.example>',
                "Çà <a@shop.example>",
                "x@else.example",
                None,
            ]
        ),
        "Subject": rng.choice(["Alpha report", "alpha", "Re: beta", "gamma"]),
        "Date": (
            format_datetime(sent_at.astimezone(zone)) if rng.random() < 0.93 else None
        ),
        "Message_ID": rng.choice([f"<{rng.randrange(400)}@shop.example>"] * 5 + [None]),
        "In_Reply_To": rng.choice([f"<{rng.randrange(500)}@shop.example>", None]),
    }


def _random_records(rng):
    headers = [["Id", "Total", "Status"]] * 5 + [
        ["Status", "", "Total", "Id", "Id"],
        ["Id", "Sum", "Status"],
    ]
    header = rng.choice(headers)
    ids = rng.choice(
        [
            [],
            ["1"],
            ["1", "1", "", "007"],
            *[list("12345"), list("123456"), list("123456789")] * 2,
        ]
    )
    cells = {"Total": rng.choice(["1.5", "1.5", "1.5", ""]), "Status": 'new,\n"x"'}
    return [
        header,
        *(
            [row_id if name == "Id" else cells.get(name, "2") for name in header]
            for row_id in ids
        ),
    ]


def _random_payload(rng, serialize=csv_bytes):
    return (
        rng.choice(CORRUPT_PAYLOADS)
        if rng.random() < 0.15
        else serialize(*_random_records(rng))
    )


def _random_attachment_mail(rng, _):
    subject = rng.choice(
        ["Alpha", "beta", "beta", "gamma", "Résumé", "packed", "other"]
    )
    serializers = {
        "Résumé": workbook_bytes,
        "packed": lambda *rows: zip_bytes(("x", csv_bytes(*rows)), ("y", b"z")),
    }
    file_names = [
        f"{rng.choice(['sales_', 'Sales_', 'dépôt '])}{rng.randrange(9)}.csv"
        for _ in range(rng.randrange(4))
    ]
    return {
        "Subject": subject,
        "files": [
            (name, _random_payload(rng, serializers.get(subject, csv_bytes)))
            for name in file_names
        ],
    }


def _maybe_host_file(rng, web, url, payload, media_type):
    if rng.random() < 0.93:
        web.setdefault(
            url,
            hosted(
                url,
                rng.choice([payload] * 20 + [None]),
                rng.choice([200] * 12 + [403]),
                media_type,
            ),
        )


def _random_link_mail(rng, web):
    url = f"https://dl.example/{rng.randrange(2)}/sales.csv?day={rng.randrange(25)}"
    _maybe_host_file(rng, web, url, _random_payload(rng), "text/csv")
    _maybe_host_file(
        rng,
        web,
        f"{url}&as=xlsx",
        _random_payload(rng, workbook_bytes),
        "application/x.spreadsheetml.sheet",
    )
    text = rng.choice(
        [f"Get <{url}> now", url, url, "none", f"http://help.example/ {url}"]
    )
    return {
        "text": text,
        "html": rng.choice(
            [f'<a href="http://help.example/">x</a> <a href="{url}">y</a>', url, None]
        ),
    }


def _random_bundle_mail(rng, web):
    def random_member_payload():
        base_columns = ["Date", "Campaign Name", "Total Sent", "Sent", "Goal 1 Users"]
        extra_columns = [
            [],
            [],
            ["Clicks"],
            ["clicks"],
            ["Message Body", "30 Day (₹)"],
            ["sent"],
            ["%"],
            ["load table"],
        ]
        header = (
            rng.choice([[], [""], ["Unnamed: 0"]])
            + base_columns[: rng.choice([3, 5, 5])]
            + rng.choice(extra_columns)
        )
        values = {
            "Date": ["2024-01-05", "2024-01-06", "2024-1-6"],
            "Campaign Name": ["A", "a", ""],
        }
        rows = [
            [
                rng.choice(values.get(name, ["120.0", "-75", "nan", ""]))
                for name in header
            ]
            for _ in range(rng.randrange(4))
        ]
        return rng.choice(
            [csv_bytes(header, *rows)] * 5
            + [workbook_bytes(header, *rows), CORRUPT_PAYLOADS[1]]
        )

    paths = [
        "x/",
        "x/Cart_-_EMAIL_1.csv",
        "Cart_SMS_1.v2_b.csv",
        "v1.0/Win_PUSH_2",
        "summary.csv",
        "é =%_SMS_1.csv",
    ]
    url = f"https://dl.example/{rng.randrange(3)}/file/{rng.randrange(40)}.zip"
    members = [
        (path, b"" if path == "x/" else random_member_payload())
        for path in rng.sample(paths, rng.randrange(6))
    ]
    _maybe_host_file(
        rng,
        web,
        url,
        rng.choice([zip_bytes(*members)] * 12 + [CORRUPT_PAYLOADS[-1]]),
        "application/zip",
    )
    return {
        "html": rng.choice(
            [f"Your profile: Nightly <br>{url}<br> ok"] * 8
            + ["Nightly, no link", f"Weekly {url} x"]
        )
    }


def _random_drive_file(rng, file_id):
    availability_times = [
        None,
        None,
        *(
            datetime(2024, 1, day, 4, 30, second, tzinfo=UTC)
            for day in (10, 11)
            for second in (0, 1)
        ),
    ]
    folder_url = (
        f"https://dl.example/{rng.randrange(2)}/sales.csv?day={rng.randrange(25)}"
    )
    return {
        **hosted(folder_url, _random_payload(rng), rng.choice([200] * 9 + [403])),
        "file_id": file_id,
        "available_at": rng.choice(availability_times),
    }


def _random_ledgers(rng, web):
    link_keys = [url.rpartition("/")[2] for url in web if not url.endswith("xlsx")]
    sent_times = [
        day + time - delay
        for day in DAYS[::2]
        for time in TIMES
        for delay in DELAYS[1:]
    ]
    entries = [
        *(
            (
                rng.randrange(1, 9),
                rng.choice([f"sales_{rng.randrange(9)}.csv", "sales_1.csv ", None]),
            )
            for _ in range(40)
        ),
        *(
            (rng.choice([11, 12, 12, 16, 17, 99]), key)
            for key in rng.sample(link_keys, 40)
        ),
        *(
            (12, f"sales{sent_at.astimezone(zone)}")
            for sent_at in sent_times
            for zone in ZONES[1:]
        ),
        *((12, f"sales.csv?day={day}") for day in range(10)),
    ]
    load_times = [
        None,
        *(day + TIMES[1] + timedelta(hours=hours) for day in DAYS for hours in (0, 96)),
    ]
    ledger = [
        {"feed_id": feed_id, "file_key": key, "loaded_at": rng.choice(load_times)}
        for feed_id, key in entries * 3
    ]
    payloads = [
        b'\xef\xbb\xbffilename\r\r\nsales_1.csv\r\n\r\n"a,""b""\nc"\r""\nsales_1.csv\n x ',
        *(
            b"filename",
            b"",
            b"file\nx",
            b"filename\nx,y",
            b'filename\n"open',
            b"filename\n\xff",
        ),
    ]
    files = [
        {"ledger_file_id": n, "feed_id": n % 3, "payload": payload}
        for n, payload in enumerate(payloads * 4)
    ]
    return {"ingest_ledger": ledger + ledger[:30], "ledger_files": files}


def _random_order(rng):
    choices = {
        "order_id": ["1", "2", "007", "7", "old", "nan", "", None],
        "customer_ref": ["GUEST", "nan", None],
        "status": ["new", "New", ""],
        "total": [
            "48.0",
            "1,204.505",
            "-0.005",
            "0.004999",
            "1e3",
            " 1",
            "1.",
            "9" * 16 + ".995",
            "0" * 50 + "1." + "4" * 50,
        ],
        "order_date": [
            "2024-01-05",
            "05/01/2024",
            "31/02/2024",
            "2024-1-5",
            "2024-01-05\n",
            "nan",
        ],
        "priority": ["low", None],
        "updated_datetime": [
            DAYS[0],
            DAYS[-1] + timedelta(days=rng.choice([0, 0, 0, 0, 9])),
        ],
    }
    return {name: rng.choice(values) for name, values in choices.items()}


def _random_statistics(rng):
    def random_rows(*measures):
        rows = [
            {
                "campaign_name": rng.choice(CAMPAIGNS),
                "journey": rng.choice(["base", "all", "a/b"]),
                "variant_id": rng.choice([1, 2, None]),
                "report_date": rng.choice(
                    [
                        None,
                        *(
                            date(2023, 11, 25) + timedelta(days=n)
                            for n in (0, 1, 6, 7, 13, 14, 35)
                        ),
                    ]
                ),
                "updated_datetime": datetime(2023, 12, 1, tzinfo=UTC)
                + timedelta(days=rng.choice([-2, -1, 0, 9])),
                **{name: rng.choice([None, 0, -70, 49, 50, 1234]) for name in measures},
            }
            for _ in range(400)
        ]
        return rows + rows[:20]

    channel_layouts = [
        (channel, layout)
        for channel in ("email", "push", "sms")
        for layout in ("cohort", "campaign")
    ]
    specs = [
        *(
            ("base", channel, layout, f"{layout}.{channel}")
            for channel, layout in channel_layouts
        ),
        *(
            ("a/b", "sms", "campaign", "../x"),
            ("a/b", "push", "cohort", None),
            ("", "email", "campaign", "empty"),
        ),
        *(
            ("unused", "sms", "cohort", None),
            ("base", "fax", "cohort", None),
            ("base", "sms", "Cohort", None),
        ),
    ]
    return {
        "email_stats": random_rows(
            "total_sent",
            "total_open",
            "total_clicks",
            "goal_1_click_through_converted_users",
        ),
        "push_stats": random_rows(
            "all_platform_impressions",
            "all_platform_clicks",
            "goal_1_click_through_converted_users_all_platform",
        ),
        "sms_stats": random_rows("sent", "goal_1_conversions"),
        "report_specs": [
            {
                "report_name": f"report {n}",
                "tab_name": spec[1],
                **dict(zip(("journey", "channel", "layout", "destination"), spec)),
            }
            for n, spec in enumerate(specs)
        ],
    }
