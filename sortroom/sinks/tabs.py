"""Read and write reports as spreadsheet tabs, each a single CSV file with a header and sorted rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sortroom.functions.text import MISSING_TEXT
from sortroom.operators.payloads import decode, explode_records
from sortroom.operators.sizing import broadcast_if_small, create_local_dataframe
from sortroom.sources.mail import BINARY_FILE_SCHEMA

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_tab(
    report_df: DataFrame, keys: Sequence[str], path: str, null_text: str = MISSING_TEXT
) -> None:
    """Overwrite a tab with a built report, sorted by ``keys``.

    A tab is a single file so it can be opened as a spreadsheet. This is intended for reports with one
    row per day, whose size is bounded by the date range; use ``write_table`` for output that scales
    with data volume.
    """
    sorted_df = report_df.coalesce(1).sortWithinPartitions(*keys)
    sorted_df.write.options(**_CSV_OPTIONS, nullValue=null_text).csv(
        path, mode="overwrite"
    )


def read_typed_tab(
    spark: SparkSession, path: str, schema: StructType, null_text: str = MISSING_TEXT
) -> DataFrame:
    """Read an exported tab using the original report's schema."""
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue=null_text, multiLine=True, maxColumns=len(schema) + 1
    )
    return reader.csv(path, schema)


def read_tabs(spark: SparkSession, root: str, folders: Mapping[str, str]) -> DataFrame:
    """Read exported tabs as ``report_name``, ``line_no`` and ``cells``; line 0 is the header.

    ``folders`` maps each report name to its ``<workbook>/<tab>`` folder under ``root``.
    """
    if not folders:
        return create_local_dataframe(
            spark, [], "report_name string, line_no bigint, cells array<string>"
        )
    lookup_rows = (
        {"report_name": name, "folder": folder} for name, folder in folders.items()
    )
    reader = spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    files_df = reader.load(
        [f"{root}/{folder}" for folder in folders.values()]
    ).selectExpr(
        "substring_index(substring_index(path, '/', -3), '/', 2) AS folder",
        "content",
        "'csv' AS file_format",
    )
    lookup_df = broadcast_if_small(
        create_local_dataframe(spark, lookup_rows, "report_name string, folder string")
    )
    lines_df = explode_records(decode(files_df), with_header=True).join(
        lookup_df, "folder"
    )
    return lines_df.selectExpr(
        "report_name",
        "row_no AS line_no",
        "transform(cells, cell -> coalesce(cell, '')) AS cells",
    )
