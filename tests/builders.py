"""Test data builders. All generated addresses, links and numbers are synthetic."""

import csv
import io
import zipfile
from datetime import UTC, datetime
from email.message import EmailMessage
from email.policy import SMTP
from email.utils import format_datetime
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from sortroom.sources.tables import SCHEMAS

NOON = datetime(2024, 1, 9, 12, tzinfo=UTC)
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(folder, **tables):
    """Write the input tables to ``folder`` as Parquet. Omitted tables are empty; tables set to None are skipped."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        fields = [
            (column, ARROW_TYPES[data_type])
            for column, data_type in map(str.split, schema.split(","))
        ]
        if (rows := tables.get(name, [])) is not None:
            pq.write_table(
                pa.Table.from_pylist(rows, pa.schema(fields)),
                folder / f"{name}.parquet",
            )
    return str(folder)


def feed(feed_id=1, **overrides):
    return {
        "feed_id": feed_id,
        "mailbox": "reports",
        "sender": "@shop.example",
        "subject": "report",
        "file_type": "csv",
        "input_columns": "Id,Total",
        "output_columns": "id,total",
        "report_names": "Nightly",
        "destination": "raw.sales",
        "if_exists": "append",
        "run_type": "Hourly",
        "run_gap": 0,
        **overrides,
    }


def message(
    message_id,
    files=(),
    text="See the files.",
    html=None,
    received_at=NOON,
    mailbox="reports",
    **headers,
):
    """Build a mail table row. ``files`` holds (name, bytes) attachments; headers set to None are omitted."""
    mail = EmailMessage(SMTP)
    defaults = {
        "From": "Desk <desk@shop.example>",
        "Subject": "Daily report",
        "Date": format_datetime(received_at),
    }
    for name, value in {**defaults, **headers}.items():
        if value is not None:
            mail[name.replace("_", "-")] = value
    mail.set_content(text)
    if html is not None:
        mail.add_alternative(html, subtype="html", cte="quoted-printable")
    for name, content in files:
        mail.add_attachment(content, "application", "octet-stream", filename=name)
    return {
        "message_id": message_id,
        "mailbox": mailbox,
        "received_at": received_at,
        "raw_message": mail.as_bytes(),
    }


def hosted(url, payload, http_status=200, media_type=None):
    return {
        "url": url,
        "http_status": http_status,
        "media_type": media_type,
        "payload": payload,
    }


def csv_bytes(*records):
    text = io.StringIO()
    csv.writer(text).writerows(records)
    return text.getvalue().encode()


def zip_bytes(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def workbook_from_xml(rows, shared_strings="", properties=""):
    """Build an XLSX workbook whose first sheet is sheet2.xml. Styles 1-3 are date formats; style 4 is numeric."""

    def build_relationships_xml(*targets):
        elements = (
            f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
            for n, (rel_type, path) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    notes_rows = '<row><c r="A1"><v>1</v></c></row>'
    sheets = (
        '<sheets><sheet name="Data" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets>'
    )
    formats = '<numFmt numFmtId="164" formatCode="dd\\-mmm\\-yyyy"/>'
    formats += '<numFmt numFmtId="165" formatCode="0 &quot;days&quot;;[Red]0"/>'
    styles = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 22, 165)
    )
    return zip_bytes(
        ("[Content_Types].xml", "<Types/>"),
        ("_rels/.rels", build_relationships_xml(("officeDocument", "xl/workbook.xml"))),
        (
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}{sheets}</workbook>',
        ),
        (
            "xl/_rels/workbook.xml.rels",
            build_relationships_xml(
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "worksheets/sheet2.xml"),
                ("styles", "styles.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ),
        ),
        (
            "xl/worksheets/sheet1.xml",
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{notes_rows}</sheetData></worksheet>',
        ),
        (
            "xl/worksheets/sheet2.xml",
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>',
        ),
        (
            "xl/styles.xml",
            f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>',
        ),
        (
            "xl/sharedStrings.xml",
            f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
        ),
    )


def workbook_bytes(*records):
    def build_cells_xml(row_no, cells):
        non_empty = (
            (chr(65 + index), cell) for index, cell in enumerate(cells) if cell
        )
        return "".join(
            f'<c r="{column}{row_no}" t="inlineStr"><is><t>{escape(cell)}</t></is></c>'
            for column, cell in non_empty
        )

    return workbook_from_xml(
        "".join(
            f"<row>{build_cells_xml(*indexed_row)}</row>"
            for indexed_row in enumerate(records, 1)
        )
    )
