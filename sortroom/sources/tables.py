"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sortroom.operators.sizing import create_local_dataframe
from sortroom.storage import exists, is_file

BYTES_PER_MICRO_BATCH = 64 << 30
# By default, the file stream source ignores files whose timestamp is over a week older than the latest file's.
NO_AGE_LIMIT = {"maxFileAge": "1000000d"}

_STATS_SCHEMA_TEMPLATE = "campaign_name string, journey string, variant_id bigint, report_date date, {}, updated_datetime timestamp"

SCHEMAS = {
    "mail_messages": "message_id bigint, mailbox string, received_at timestamp, raw_message binary",
    "hosted_files": "url string, http_status int, media_type string, payload binary",
    "drive_files": (
        "file_id bigint, url string, file_name string, http_status int, available_at timestamp, payload binary"
    ),
    "feeds": (
        "feed_id bigint, feed_name string, mailbox string, sender string, subject string,"
        " file_type string, file_pattern string, use_name_map boolean, report_names string,"
        " input_columns string, output_columns string, destination string, if_exists string,"
        " run_type string, run_gap int, time_to_run int, last_run_date string, last_run_hour int"
    ),
    "table_name_map": "source_name string, mapped_name string",
    "ingest_ledger": "feed_id bigint, file_key string, loaded_at timestamp",
    "ledger_files": "ledger_file_id bigint, feed_id bigint, payload binary",
    "loaded_orders": (
        "order_id string, customer_ref string, status string, total string, order_date string,"
        " priority string, updated_datetime timestamp"
    ),
    "report_specs": (
        "report_name string, journey string, channel string, layout string, tab_name string,"
        " destination string"
    ),
    "email_stats": _STATS_SCHEMA_TEMPLATE.format(
        "total_sent bigint, total_open bigint, total_clicks bigint,"
        " goal_1_click_through_converted_users bigint"
    ),
    "push_stats": _STATS_SCHEMA_TEMPLATE.format(
        "all_platform_impressions bigint, all_platform_clicks bigint,"
        " goal_1_click_through_converted_users_all_platform bigint"
    ),
    "sms_stats": _STATS_SCHEMA_TEMPLATE.format(
        "sent bigint, goal_1_conversions bigint"
    ),
}


def parquet_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, check_columns: bool = False
) -> DataFrame:
    """Read ``<table_name>.parquet`` with the declared schema, falling back to ``<table_name>.csv`` with a header.

    Columns missing from Parquet are read as null; set ``check_columns`` to raise an error instead.
    """
    path = parquet_path(data_dir, table_name)
    csv_path = f"{data_dir}/{table_name}.csv"
    if not exists(spark, path) and exists(spark, csv_path):
        return read_csv_table(spark, csv_path, SCHEMAS[table_name])
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    if check_columns:
        require_columns(spark.read.parquet(path), df.columns, table_name)
    return df


def read_optional_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like ``read_table``, but return an empty DataFrame if the table is missing. Unreadable tables still fail."""
    if exists(spark, parquet_path(data_dir, table_name)) or exists(
        spark, f"{data_dir}/{table_name}.csv"
    ):
        return read_table(spark, data_dir, table_name, check_columns=True)
    return create_local_dataframe(spark, [], SCHEMAS[table_name])


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batch_bytes: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Stream the files of ``<table_name>.parquet`` in place, in micro-batches of about ``batch_bytes``."""
    path = parquet_path(data_dir, table_name)
    if is_file(spark, path):
        # The file stream source requires a directory or a glob, so pass a single-file table as a glob.
        path = parquet_path(data_dir, f"{{{table_name}}}")
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**NO_AGE_LIMIT, maxBytesPerTrigger=batch_bytes)
        .parquet(path)
    )


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a manually maintained CSV, matching columns by name. Values that fail to cast become null.

    An empty field is read as null and ``""`` as an empty string.
    """
    raw_df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', nullValue="\0"
    )
    expected_schema = StructType.fromDDL(schema)
    require_columns(raw_df, expected_schema.names, path)
    return raw_df.select(
        [
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in expected_schema
        ]
    )


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source_name: str
) -> None:
    actual_columns = {name.lower() for name in df.columns}
    if missing_columns := [
        name for name in required_columns if name.lower() not in actual_columns
    ]:
        raise ValueError(
            f"{source_name} lacks the columns {', '.join(missing_columns)}"
        )
