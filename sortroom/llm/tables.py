"""Read corpus tables and validate their required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortroom.sources.tables import parquet_path, require_columns

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id",),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``<table_name>.parquet`` and check that the required ones are present."""
    df = spark.read.parquet(parquet_path(data_dir, table_name))
    require_columns(df, REQUIRED_COLUMNS[table_name], table_name)
    return df
