"""Reference readers for the test data files. Readers return ``None`` for unreadable input."""

import csv
import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom

csv.field_size_limit(1 << 30)


def read_csv(payload):
    try:
        text = payload.decode("utf-8-sig")
        records = [
            record
            for record in csv.reader(io.StringIO(text, newline=""), strict=True)
            if record
        ]
    except (AttributeError, UnicodeDecodeError, csv.Error):
        return None
    if not records or any(len(record) > len(records[0]) for record in records):
        return None
    return [
        [field or None for field in record] + [None] * (len(records[0]) - len(record))
        for record in records
    ]


def read_zip(payload):
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
    except zipfile.BadZipFile:
        return None
    return [(entry.filename, archive.read(entry)) for entry in archive.infolist()]


def read_first_member(payload):
    entries = read_zip(payload)
    return (
        read_csv(entries[0][1]) if entries and not entries[0][0].endswith("/") else None
    )


def read_workbook(payload):
    parts = dict(read_zip(payload) or [])
    if "xl/workbook.xml" not in parts:
        return None

    def find_elements(part, tag):
        return (
            minidom.parseString(parts[part]).getElementsByTagName(tag)
            if part in parts
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    sheet_path = next(
        "xl/" + rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == sheet_rel_id
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    number_format_ids = [
        style.getAttribute("numFmtId") for style in find_elements("xl/styles.xml", "xf")
    ]

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type == "inlineStr":
            return get_text(cell, "t")
        if cell_type == "e" or not raw_value:
            return None
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        if cell_type == "b":
            return "True" if raw_value == "1" else "False"
        if not cell_type and number_format_ids[int(cell.getAttribute("s") or 0)] in (
            "14",
            "22",
            "164",
        ):
            timestamp = datetime(1899, 12, 30) + timedelta(
                days=float(raw_value), milliseconds=500
            )
            return timestamp.strftime("%Y-%m-%d %H:%M:%S").replace(" 00:00:00", "")
        return raw_value

    rows = []
    for row in find_elements(sheet_path, "row"):
        cells = {
            ord(cell.getAttribute("r")[0]) - 65: parse_cell(cell)
            for cell in row.getElementsByTagName("c")
        }
        if non_empty_cells := {column: cell for column, cell in cells.items() if cell}:
            rows.append(non_empty_cells)
    return [
        [row.get(column) for column in range(max(rows[0]) + 1)] for row in rows
    ] or None


def read_member(name, payload):
    """Return the file format and records of an archive entry."""
    if name.endswith("/"):
        return "folder", None
    file_format, reader = (
        ("workbook", read_workbook)
        if payload.startswith(b"PK\x03\x04")
        else ("csv", read_csv)
    )
    records = reader(payload)
    return (file_format if records else "unreadable"), records


READERS = {"csv": read_csv, "excel": read_workbook, "zip": read_first_member}


def column_names(header):
    names = []
    for index, raw_name in enumerate(cell or "" for cell in header):
        if (
            (index == 0 and not raw_name)
            or raw_name == "Unnamed: 0"
            or "Message" in raw_name
        ):
            names.append(None)
            continue
        name = "".join(
            char for char in raw_name.strip() if char not in "!#$%^&*()[]-:₹,'/"
        )
        name = "".join(
            {" ": "_", "1": "one", "2": "two"}.get(char, char) for char in name
        )
        names.append("_" + name if name[:1].isdigit() else name)
    return names


def are_valid_column_names(names):
    lowercase_names = [name.lower() for name in names if name is not None]
    return (
        bool(lowercase_names)
        and all(lowercase_names)
        and len({*lowercase_names, "updated_datetime"}) == len(lowercase_names) + 1
    )


def parse_strict_date(text, pattern=r"\d{4}-\d\d-\d\d", date_format="%Y-%m-%d"):
    try:
        return (
            datetime.strptime(text, date_format).date()
            if re.fullmatch(pattern, text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def whole_number(text):
    return (
        int(text.removesuffix(".0"))
        if re.fullmatch(r"-?\d{1,18}(\.0)?", text or "", re.ASCII)
        else None
    )
