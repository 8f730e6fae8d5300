"""Test the low-level parsing and encoding helpers. All malformed input is synthetic."""

import email
import tracemalloc
from email.message import EmailMessage
from email.policy import SMTP, default

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sortroom.formats import tabular, workbook
from sortroom.formats.mime import decode_encoded_words, leaves
from sortroom.formats.tabular import read_tables
from sortroom.functions.names import make_names_unique
from sortroom.storage import encode_folder_name
from tests.builders import (
    csv_bytes,
    message,
    workbook_bytes,
    workbook_from_xml,
    zip_bytes,
)

property_test_settings = settings(deadline=None, database=None, derandomize=True)


def padded_records(table):
    return [
        record + [None] * (len(table["header"]) - len(record))
        for record in [table["header"], *table["rows"]]
    ]


def csv_records(content):
    return padded_records(*read_tables("csv", content))


def workbook_records(content):
    return padded_records(*read_tables("excel", content))


@pytest.mark.parametrize(
    ("content", "records"),
    [
        (
            b'\xef\xbb\xbfa,b\r\n\r\n007,NA\n"x,""y""\r\nz", \n',
            [["a", "b"], ["007", "NA"], ['x,"y"\r\nz', " "]],
        ),
        (b'a,b\n,\n""\n1', [["a", "b"], [None, None], [None, None], ["1", None]]),
        (b"a\nlone\rreturn\n", [["a"], ["lone\rreturn"]]),
        (b'a\n5" nail\n', [["a"], ['5" nail']]),
        (b",a", [[None, "a"]]),
        pytest.param(
            b"a\n" + b"x" * 500_000, [["a"], ["x" * 500_000]], id="long field"
        ),
    ],
)
def test_csv_preserves_raw_text(content, records):
    assert csv_records(content) == records


@pytest.mark.parametrize(
    "content",
    [b"", b"\r\n\n", b'a\n"open\n', b"a\n1,2", b"a\n\xff", "a".encode("utf-16")],
)
def test_unreadable_csv_returns_single_error(content):
    (table,) = read_tables("csv", content)
    assert table.keys() == {"error"}


@property_test_settings
@given(st.lists(st.lists(st.text(), min_size=2, max_size=2)))
def test_csv_round_trip(rows):
    expected = [["a", "b"], *([cell or None for cell in row] for row in rows)]
    assert csv_records(csv_bytes(["a", "b"], *rows)) == expected


@pytest.mark.parametrize("stream_from_bytes", [0, 1 << 20])
def test_workbook_parses_cell_types(monkeypatch, stream_from_bytes):
    monkeypatch.setattr(workbook, "STREAM_FROM_BYTES", stream_from_bytes)
    shared_strings = "<si><t>Id</t></si><si><r><t> ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows_xml = """
        <row><c r="A1" t="s"><v>2</v></c></row>
        <row><c r="B2" t="s"><v>0</v></c><c r="C2" t="inlineStr"><is><t>a&amp;b</t></is></c><c r="D2" s="4"/></row>
        <row><c t="s"><v>1</v></c><c s="4"><v>1.50</v></c><c t="b"><v>0</v></c><c><v>9</v></c></row>
        <row><c s="1"><v>45301</v></c><c s="2"><v>59</v></c><c s="3"><v>45301.75001</v></c></row>
        <row><c t="e"><v>#N/A</v></c><c t="str"><f>A1</f><v>x</v></c><c s="1"><v>45301.999999</v></c></row>
        <row><c r="AA9"><v>1</v></c></row>"""
    assert workbook_records(workbook_from_xml(rows_xml, shared_strings)) == [
        [None, "Id", "a&b"],
        [" rich ", "1.50", "False"],
        ["2024-01-10", "1900-02-28", "2024-01-10 18:00:01"],
        [None, "x", "2024-01-11"],
        [None, None, None],
    ]


def test_workbook_supports_1904_date_system():
    content = workbook_from_xml(
        '<row><c s="1"><v>1</v></c></row>', properties='<workbookPr date1904="1"/>'
    )
    assert workbook_records(content) == [["1904-01-02"]]


@pytest.mark.parametrize(
    "content",
    [b"a,b", zip_bytes(("a", b"b")), workbook_from_xml(""), workbook_from_xml("<row>")],
)
def test_unreadable_workbook_returns_single_error(content):
    (table,) = read_tables("excel", content)
    assert table.keys() == {"error"}


def test_zip_does_not_fall_back_to_later_entries():
    for archive in (zip_bytes(("folder/", b""), ("a.csv", b"a")), zip_bytes()):
        (table,) = read_tables("zip", archive)
        assert "rows" not in table


def test_bundle_member_formats_are_detected_from_content():
    bundle = zip_bytes(
        ("f/", b""),
        ("a.csv", workbook_bytes(["a"])),
        ("b.xlsx", b"b"),
        ("c.csv", b"\xff"),
    )
    formats = [table["member_format"] for table in read_tables("bundle", bundle)]
    assert formats == ["folder", "workbook", "csv", "unreadable"]


@pytest.mark.parametrize(
    "content", [b"a", workbook_bytes(["a"]), zip_bytes(("x", b"a"))]
)
def test_file_format_is_auto_detected(content):
    assert [padded_records(table) for table in read_tables("any", content)] == [[["a"]]]


def test_short_rows_are_not_padded_to_header_width():
    (table,) = read_tables("csv", b"," * 100_000 + b"\nx" * 100_000)
    assert len(table["header"]) == 100_001 and list(table["rows"]) == [["x"]] * 100_000


def test_out_of_bounds_cell_reference_returns_error():
    (table,) = read_tables(
        "excel", workbook_from_xml('<row><c r="ZZZZZZZZ1"><v>1</v></c></row>')
    )
    assert "outside the sheet" in table["error"]


@pytest.mark.parametrize("file_format", ["csv", "excel", "zip", "bundle"])
def test_large_table_streams_all_rows_with_bounded_memory(monkeypatch, file_format):
    monkeypatch.setattr(tabular, "KEPT_BYTES", 1 << 16)
    records = [["a", "b"], *([str(number), "é\nx" * 60] for number in range(15_000))]
    content = (
        workbook_bytes(*records)
        if file_format in ("excel", "bundle")
        else csv_bytes(*records)
    )
    content = (
        zip_bytes(("member", content)) if file_format in ("zip", "bundle") else content
    )
    tracemalloc.start()
    (table,) = read_tables(file_format, content)
    match_count = sum(
        row == records[row_no] for row_no, row in enumerate(table["rows"], 1)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert match_count == table["row_count"] == 15_000 and peak_bytes < 2 << 20


@pytest.mark.parametrize("file_format", ["csv", "excel", "zip", "bundle"])
def test_count_only_read_does_not_buffer_rows(file_format):
    records = [["a", "b"], *([str(number), "x" * 180] for number in range(10_000))]
    content = (
        workbook_bytes(*records)
        if file_format in ("excel", "bundle")
        else csv_bytes(*records)
    )
    content = (
        zip_bytes(("member", content)) if file_format in ("zip", "bundle") else content
    )
    tracemalloc.start()
    (table,) = read_tables(file_format, content, keep_rows=False)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (table["header"], table["row_count"]) == (
        ["a", "b"],
        10_000,
    ) and peak_bytes < 2 << 20


def test_large_member_with_malformed_last_record_fails_without_affecting_others(
    monkeypatch,
):
    monkeypatch.setattr(tabular, "KEPT_BYTES", 1 << 16)
    large_table, small_table = read_tables(
        "bundle", zip_bytes(("a", b"a\n" * 100_000 + b"1,2"), ("b", b"b"))
    )
    assert (
        "2 fields" in large_table["error"]
        and "rows" not in large_table
        and padded_records(small_table) == [["b"]]
    )


@property_test_settings
@given(
    st.sampled_from(["csv", "excel", "zip", "bundle", "any"]),
    st.integers(0, 2500),
    st.binary(max_size=8),
)
def test_corrupt_files_never_raise(file_format, offset, corrupt_bytes):
    content = workbook_bytes(["a"], ["1"])
    for table in read_tables(
        file_format,
        content[:offset] + corrupt_bytes + content[offset + len(corrupt_bytes) :],
    ):
        assert ("rows" in table) != ("error" in table)


@pytest.mark.parametrize(
    ("header", "text"),
    [
        ("=?utf-8?q?r=C3=A9sum=C3=A9_?= =?UTF-8?B?4oK5?= due", "résumé ₹ due"),
        ("=?utf-8?q?=C3?= =?utf-8?q?=A9?=", "é"),
        ("a =?windows-1252?Q?=80?= =?koi8-r?B?xME?=", "a €да"),
        ("=?made-up?q?x?= =?broken", "x =?broken"),
    ],
)
def test_decodes_mime_encoded_words(header, text):
    assert decode_encoded_words(header) == text


file_names = st.text("aé₹ ;,'()%_.", min_size=1, max_size=120).map(
    lambda name: f"f{name}x"
)


@property_test_settings
@given(
    st.lists(st.tuples(file_names, st.binary(max_size=300)), max_size=3),
    st.booleans(),
    st.sampled_from([SMTP, default]),
)
def test_attachments_round_trip(files, is_forwarded, policy):
    mail = email.message_from_bytes(
        message(1, files, html="<p>é</p>")["raw_message"], policy=policy
    )
    if is_forwarded:
        inner, mail = mail, EmailMessage(policy)
        mail.add_attachment(inner)
    parts = list(leaves(mail.as_bytes()))
    assert [part["in_alternative"] for part in parts] == [True, True] + [False] * len(
        files
    )
    assert [(part["file_name"], part["content"]) for part in parts[2:]] == files


@pytest.mark.parametrize(
    "body",
    [
        b"preamble\r\n--b \r\n\r\none\r\n--bb\r\n--b-- no\r\n--b\r\nX: y\r\n\r\n\r\n--b--\r\nepilogue",
        b"--b\r\n\r\nnever closed\r\n",
        b"--b\nno header at all\n\n--b\nContent-Transfer-Encoding: BASE64\n\nYWJjZA\n--b--",
        b"no boundary occurs",
    ],
)
def test_multipart_edge_cases_match_stdlib_parser(body):
    raw = b'Content-Type: Multipart/Mixed;\r\n\tBoundary="b"\r\n\r\n' + body
    expected = [
        part.get_payload(decode=True)
        for part in email.message_from_bytes(raw).walk()
        if not part.is_multipart()
    ]
    assert [part["content"] for part in leaves(raw)] == expected


def test_file_name_sources_and_charsets():
    def parse_single_part(headers):
        (part,) = leaves(headers + b"\r\n\r\ncaf\xe9")
        return part["disposition"], part["file_name"], part["body_text"]

    assert parse_single_part(
        b'Content-Type: text/plain; charset=latin-1; name="=?utf-8?q?=C3=A9?="'
    ) == (None, "é", "café")
    assert parse_single_part(
        b'Content-Disposition: INLINE; filename="a \\"b\\"; c"'
    ) == ("inline", 'a "b"; c', "caf\ufffd")
    assert (
        parse_single_part(
            b"Content-Disposition: attachment; filename=e; filename*=utf-8''%C3%A9"
        )[1]
        == "é"
    )
    assert parse_single_part(b"Content-Type: text/html; charset=made-up") == (
        None,
        None,
        "caf\ufffd",
    )


@property_test_settings
@given(st.integers(0, 900), st.integers(0, 60), st.binary(max_size=6))
def test_corrupt_messages_never_raise(offset, length, corrupt_bytes):
    raw = message(1, [("é.csv", b"a,b")], html="x")["raw_message"]
    for part in leaves(raw[:offset] + corrupt_bytes + raw[offset + length :]):
        assert all(
            value.encode() is not None
            for value in part.values()
            if isinstance(value, str)
        )


@property_test_settings
@given(
    st.text(max_size=300) | st.sampled_from(["..", ".", "_x", "a/../b", "~2F", "/"]),
    st.text(max_size=5),
)
def test_folder_names_are_safe_and_distinct(name, other_name):
    encoded = encode_folder_name(name)
    assert (
        encoded.isascii()
        and "/" not in encoded
        and encoded[0] not in "._"
        and len(encoded) < 200
    )
    assert (encoded == encode_folder_name(other_name)) == (name == other_name)


def test_duplicate_names_get_numeric_suffixes():
    assert make_names_unique(["a", "A", "a_2", "b"], reserved=["B"]) == [
        "a",
        "A_2",
        "a_2_2",
        "b_2",
    ]
