"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage passes extra
columns through unchanged regardless of their names, processes texts without truncation, and returns
an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from sortroom.llm.columns import unique_column_name
from sortroom.llm.decontamination import drop_contaminated
from sortroom.llm.mixing import cyclic_weights, mix_sources
from sortroom.llm.near_duplicates import drop_near_duplicates
from sortroom.llm.quality import filter_by_quality
from sortroom.llm.queries import train_quality_model
from sortroom.llm.secrets import mask_secrets
from sortroom.llm.tables import read_corpus_table
from sortroom.storage import staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id per group.

    Rows with no id or no words are kept. Rows with the same id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars`` for modified texts. All rows are kept; null texts stay null."""
    if "n_chars" not in docs.columns:
        return mask_secrets(docs)
    original_text_col = unique_column_name(docs, "original")
    masked_df = mask_secrets(docs.withColumn(original_text_col, col("text")))
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop(original_text_col)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 5, 2, 1, ... to 150% of the input word count and add ``copy_no``.

    Null is treated as a separate source, texts with no words are dropped, and duplicate rows are
    sampled together.
    """
    return mix_sources(docs, cyclic_weights(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
