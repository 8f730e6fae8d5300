"""Streaming record readers for CSV files, workbooks and ZIP archives.

Every reader yields the header followed by the data rows as strings, with ``None`` for empty cells.
There is no type inference, so values like ``007`` and ``NA`` are preserved. A row may be shorter
than the header; it is padded only when Spark reads its cells.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Callable, Iterator
from functools import partial
from io import BytesIO, StringIO, TextIOWrapper
from itertools import chain, islice
from typing import BinaryIO
from zipfile import ZipFile, ZipInfo

from sortroom.formats.workbook import read_first_sheet_records

Record = list[str | None]
Opener = Callable[[], BinaryIO]

ZIP_SIGNATURE = b"PK\x03\x04"
WORKBOOK_MANIFEST = "[Content_Types].xml"
# Buffer limit for the validation pass. Larger tables are re-read instead of being served from memory.
KEPT_BYTES = 16 << 20

_CHUNK_LENGTH = 1 << 16
# Valid UTF-8 never decodes to lone surrogates, so they are safe to use as sentinels.
_END_MARKER = "\ud800"
_CARRIAGE_RETURN_MARKER = "\ud801"
_LONE_CARRIAGE_RETURN = re.compile("\r(?!\n)")


def read_csv_records(
    stream: BinaryIO, cr_ends_record: bool = False
) -> Iterator[Record]:
    """Read UTF-8 CSV with RFC 4180 quoting, skipping empty lines."""
    text_stream, escaped_cr_count = TextIOWrapper(stream, "utf-8-sig", newline="\n"), 0

    def iter_chunks() -> Iterator[StringIO]:
        nonlocal escaped_cr_count
        while chunk := text_stream.read(_CHUNK_LENGTH) + text_stream.readline():
            if not cr_ends_record:
                chunk, replacement_count = _LONE_CARRIAGE_RETURN.subn(
                    _CARRIAGE_RETURN_MARKER, chunk
                )
                escaped_cr_count += replacement_count
            yield StringIO(chunk, newline="")
        yield StringIO(f"\n{_END_MARKER}")

    csv.field_size_limit(sys.maxsize)
    column_count = 0
    for row_no, record in enumerate(
        filter(None, csv.reader(chain.from_iterable(iter_chunks())))
    ):
        if record[-1].endswith(_END_MARKER):
            if record != [_END_MARKER]:
                raise ValueError("a quote is left open")
            break
        column_count = column_count or len(record)
        if len(record) > column_count:
            raise ValueError(
                f"row {row_no} has {len(record)} fields, the header {column_count}"
            )
        if escaped_cr_count or "" in record:
            record = [
                field.replace(_CARRIAGE_RETURN_MARKER, "\r") or None for field in record
            ]
        yield record
    if not column_count:
        raise ValueError("the file has no header")


def read_workbook_records(stream: BinaryIO) -> Iterator[Record]:
    return read_first_sheet_records(ZipFile(stream))


def estimate_record_bytes(record: Record) -> int:
    """Estimate a record's Python memory footprint in bytes."""
    return 64 * (len(record) + 1) + sum(map(len, filter(None, record)))


def read_tables(
    file_format: str, content: bytes | Opener, keep_rows: bool = True
) -> Iterator[dict]:
    """Yield each table in a file with its ``header``, ``row_count`` and lazy ``rows``, or with an ``error``.

    ``csv``, ``excel`` and ``ledger`` files contain one table. ``zip`` reads only the first entry,
    as CSV. ``bundle`` reads every entry, as CSV or a workbook depending on its magic bytes.
    ``any`` auto-detects ``csv``, ``excel`` or ``zip`` from the content.

    ``content`` is either the file's bytes or a callable that opens it. If ``keep_rows`` is false,
    rows are validated and counted but not buffered, so iterating over ``rows`` re-reads the table.
    """
    open_file = content if callable(content) else partial(BytesIO, content)
    if file_format == "any":
        file_format = _try_read(_detect_zip_format, open_file).get("file_format", "zip")
    if file_format in ("zip", "bundle"):
        yield from _read_archive_tables(
            open_file, first_only=file_format == "zip", keep_rows=keep_rows
        )
    elif file_format == "excel":
        yield _try_read(
            _read_validated_table, lambda: read_workbook_records(open_file()), keep_rows
        )
    elif file_format in ("csv", "ledger"):
        yield _try_read(
            _read_validated_table,
            lambda: read_csv_records(open_file(), file_format == "ledger"),
            keep_rows,
        )
    else:
        yield {"error": f"unknown file format {file_format!r}"}


def _detect_zip_format(open_file: Opener) -> dict:
    if open_file().read(len(ZIP_SIGNATURE)) != ZIP_SIGNATURE:
        return {"file_format": "csv"}
    return {
        "file_format": (
            "excel" if WORKBOOK_MANIFEST in ZipFile(open_file()).namelist() else "zip"
        )
    }


def _read_validated_table(
    read: Callable[[], Iterator[Record]], keep_rows: bool
) -> dict:
    """Validate the whole table before returning any rows, since even a malformed last record invalidates it."""
    records = read()
    header = next(records)
    buffered_rows = []
    row_count = 0
    buffered_bytes = 0
    for record in records:
        row_count += 1
        if keep_rows:
            buffered_bytes += estimate_record_bytes(record)
            buffered_rows.append(record)
            keep_rows = buffered_bytes <= KEPT_BYTES
    return {
        "header": header,
        "row_count": row_count,
        "rows": buffered_rows if keep_rows else islice(read(), 1, None),
    }


def _read_archive_tables(
    open_file: Opener, first_only: bool, keep_rows: bool
) -> Iterator[dict]:
    open_result = _try_read(lambda: {"archive": ZipFile(open_file())})
    if "error" in open_result:
        yield open_result
        return
    archive = open_result["archive"]
    entries = archive.infolist()[:1] if first_only else archive.infolist()
    if first_only and not entries:
        yield {"error": "the archive has no entry"}

    def read(entry: ZipInfo) -> dict:
        if entry.filename.endswith("/"):
            return {"member_format": "folder", "error": "the entry is a folder"}
        if (
            not first_only
            and archive.open(entry).read(len(ZIP_SIGNATURE)) == ZIP_SIGNATURE
        ):
            workbook_bytes = archive.read(entry)
            return {
                "member_format": "workbook",
                **_read_validated_table(
                    lambda: read_workbook_records(BytesIO(workbook_bytes)), keep_rows
                ),
            }
        return {
            "member_format": "csv",
            **_read_validated_table(
                lambda: read_csv_records(archive.open(entry)), keep_rows
            ),
        }

    for member_no, entry in enumerate(entries):
        # Clamp the declared size so that a forged value cannot overflow a bigint.
        size = min(entry.file_size, 2**63 - 1)
        member_metadata = {
            "member_no": member_no,
            "member_name": entry.filename,
            "member_bytes": size,
        }
        yield {
            **member_metadata,
            "member_format": "unreadable",
            **_try_read(read, entry),
        }


def _try_read(read: Callable[..., dict], *args) -> dict:
    """Call ``read`` and return any exception as an ``error``, so corrupt data fails only the affected table."""
    try:
        return read(*args)
    except Exception as error:
        return {"error": f"{type(error).__name__}: {error}"}
