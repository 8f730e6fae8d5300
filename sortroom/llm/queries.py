"""Queries that apply the corpus operators to full input tables, given a Spark session and a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from sortroom.llm import (
    decontamination,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    secrets,
    spans,
    token_counts,
    toxicity,
    url_filter,
)
from sortroom.llm.personal_examples import generate_synthetic_examples
from sortroom.llm.tables import read_corpus_table
from sortroom.llm.url_filter import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus all detected spans."""
    scanned = secrets.find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        *_span_report_columns(
            col("secrets"), [pattern.kind for pattern in secrets.PATTERNS]
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    contamination = decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a SentencePiece model's vocabulary."""
    vocabulary = token_counts.UnigramVocabulary.load(model_path)
    with_counts = token_counts.with_token_counts(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return with_counts.select("doc_id", "n_tokens")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a third of the labels held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    scored = quality.score_quality(docs, train_quality_model(spark, data_dir))
    return _select_predictions(scored, held_out, quality.THRESHOLD)


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the model used by ``quality_scores``."""
    labels = _read_training_labels(
        spark, data_dir, "quality", held_out=_in_fold(1, of=3)
    )
    return quality.fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = toxicity.fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), held_out, toxicity.THRESHOLD
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a word bigram Jaccard similarity of at least 0.8, and flag one to keep per cluster."""
    return near_duplicates.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=2
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data per document: counts and a digest of the strict matches, plus all detected spans."""
    model = personal_data.fit_span_model(generate_synthetic_examples(spark))
    scanned = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    return scanned.select(
        "doc_id",
        *_span_report_columns(
            col("personal_data"), list(personal_data.STRICT_PATTERNS)
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule or terms."""
    classified = url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )
    terms = [
        array_join(name, ",").alias(name) for name in ("strict_terms", "soft_terms")
    ]
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", *terms, "soft_weight"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix of 150% of the corpus, with source weights 5, 2, 1, ..."""
    sizes = mixing.document_sizes(read_corpus_table(spark, data_dir, "documents"))
    mixed = mixing.with_copy_counts(
        sizes, mixing.build_mix_plan(sizes, mixing.cyclic_weights(sizes))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _read_training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", col(column).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _span_report_columns(found: Column, base_kinds: Sequence[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(found, lambda span: span.kind.isin(*kinds))

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(spans.format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        spans.format_spans(found).alias("spans"),
    ]
