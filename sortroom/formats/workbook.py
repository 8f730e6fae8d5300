"""Read the first worksheet of an XLSX workbook as rows of strings."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache, partial
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# Built-in date and time number formats (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
STREAM_FROM_BYTES = 1 << 20

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\[\]]*\]|[\\_*].')
_DATE_CODE = re.compile("[dmyhs]", re.IGNORECASE)


def read_first_sheet_records(archive: ZipFile) -> Iterator[list[str | None]]:
    """Yield the non-empty rows of the first worksheet in tab order, truncated to the header width."""
    workbook_path = _read_relationship_targets(archive, "", "officeDocument").popitem()[
        1
    ]
    workbook = fromstring(archive.read(workbook_path))
    namespace = workbook.tag.removesuffix("workbook")
    targets = _read_relationship_targets(
        archive, workbook_path, "worksheet", "sharedStrings", "styles"
    )
    tab_ids = [
        value
        for tab in workbook.iter(f"{namespace}sheet")
        for key, value in tab.items()
        if key.endswith("}id")
    ]
    sheet_path = [
        targets[key] for tab in tab_ids if (key := ("worksheet", tab)) in targets
    ][0]

    shared_strings, date_styles = [], set()
    for (rel_type, _), path in targets.items():
        if rel_type == "sharedStrings":
            shared_strings = [
                _extract_text(item, namespace)
                for item in _iter_elements(archive, path, f"{namespace}si")
            ]
        elif rel_type == "styles":
            date_styles = _find_date_styles(fromstring(archive.read(path)), namespace)
    from_1904 = any(
        item.get("date1904") in ("1", "true")
        for item in workbook.iter(f"{namespace}workbookPr")
    )

    cell_tag = f"{namespace}c"
    value_tag = f"{namespace}v"
    get_column_index = cache(_column_index)
    format_date = cache(partial(_format_date_serial, from_1904=from_1904))

    def read_cell_text(cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join([_extract_text(item, namespace) for item in cell])
        stored = cell.findtext(value_tag)
        if not stored or cell_type == "e":
            return None
        if cell_type == "s":
            return shared_strings[int(stored)]
        if cell_type == "b":
            return str(stored in ("1", "true"))
        is_date = cell_type == "n" and cell.get("s", "0") in date_styles
        return format_date(stored) if is_date else stored

    column_count = 0
    for row in _iter_elements(archive, sheet_path, f"{namespace}row"):
        values, column_index = {}, -1
        for cell in row.iter(cell_tag):
            letters = cell.get("r", "").rstrip("0123456789")
            column_index = get_column_index(letters) if letters else column_index + 1
            if text := read_cell_text(cell):
                values[column_index] = text
        if values:
            column_count = column_count or max(values) + 1
            yield [
                values.get(index) for index in range(min(column_count, max(values) + 1))
            ]
    if not column_count:
        raise ValueError("the first worksheet has no header")


def _read_relationship_targets(
    archive: ZipFile, part_path: str, *rel_types: str
) -> dict[tuple[str, str], str]:
    """Return the target paths of a part's relationships, keyed by relationship type and id."""
    directory, name = posixpath.split(part_path)
    targets = {}
    for relationship in fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    ):
        rel_type = relationship.get("Type", "").rpartition("/")[2]
        if rel_type in rel_types:
            path = posixpath.normpath(
                posixpath.join(directory, relationship.get("Target", ""))
            )
            targets[rel_type, relationship.get("Id")] = path.lstrip("/")
    return targets


def _iter_elements(archive: ZipFile, path: str, tag: str) -> Iterator[Element]:
    """Yield the XML elements matching ``tag``. Large parts are streamed, releasing each element after use."""
    if archive.getinfo(path).file_size < STREAM_FROM_BYTES:
        yield from fromstring(archive.read(path)).iter(tag)
        return
    ancestors = []
    for event, element in iterparse(archive.open(path), ("start", "end")):
        if event == "start":
            ancestors.append(element)
        elif ancestors.pop().tag == tag and ancestors:
            yield element
            ancestors[-1].clear()


def _extract_text(item: Element, namespace: str) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic hints."""
    runs = [item, *item.findall(f"{namespace}r")]
    return "".join([run.findtext(f"{namespace}t", "") for run in runs])


def _find_date_styles(styles: Element, namespace: str) -> set[str]:
    is_date_format = {str(format_id): True for format_id in DATE_FORMAT_IDS}
    for custom_format in styles.iterfind(f"{namespace}numFmts/{namespace}numFmt"):
        format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[custom_format.get("numFmtId")] = bool(
            _DATE_CODE.search(format_code)
        )
    cell_styles = styles.iterfind(f"{namespace}cellXfs/{namespace}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if is_date_format.get(style.get("numFmtId"))
    }


def _column_index(letters: str) -> int:
    if len(letters) > len("XFD"):
        raise ValueError("a cell lies outside the sheet")
    column_number = 0
    for letter in letters.upper():
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _format_date_serial(stored: str, from_1904: bool) -> str:
    """Format an Excel date serial as an ISO date and time, omitting the time at midnight."""
    try:
        days = float(stored)
        # Excel treats 1900 as a leap year, so serials from March 1900 onward are off by one day.
        epoch = (
            datetime(1904, 1, 1)
            if from_1904
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        timestamp = epoch + timedelta(seconds=round(days * 86400))
    except (OverflowError, ValueError):
        return stored
    return timestamp.isoformat(" ").removesuffix(" 00:00:00")
