"""Test the pipeline on a corpus with injected data quality issues. The credential is fake."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, length, lit, when

import corpus_pipeline
from sortroom.storage import staged
from tests.llm.corpus import (
    assert_input_columns_preserved,
    create_documents_df,
    labels,
    prose,
    with_conflicting_columns,
    words,
)

BENCHMARK_QUESTION = prose("question", 3)
CLEAN_ROWS = [(n, prose(n, 12)) for n in range(40)] + [
    (40, prose("long", 3000)),
    (None, prose("no id", 12)),
    (5, prose(5, 12)),
]
LOW_QUALITY_ROWS = [
    (100 + n, "$$$ ".join(words(random.Random(n), 80))) for n in range(10)
] + [(110, None), (111, "")]
DUPLICATE_ROWS = [(200, prose(0, 12)), (201, prose(1, 12) + " Ti.")]
CONTAMINATED_ROWS = [(300, f"{prose(300, 12)}\n{BENCHMARK_QUESTION}")]
ROWS_WITH_SECRETS = [
    (400, f'{prose(400, 9)} Da token = "hunter2hunter2" el. {prose(401, 9)}')
]


def write_corpus(spark, corpus_dir, rows):
    source = when(col("doc_id") % 4 > 0, concat(lit("source "), col("doc_id") % 4))
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "source": source,
        "n_chars": length("text").cast("long"),
    }
    tables = {
        "documents": with_conflicting_columns(
            create_documents_df(spark, rows).withColumns(metadata_columns)
        ),
        "labels": labels(spark, [1] * 40 + [None] * 60 + [0] * 10).toDF(
            "doc_id", "quality"
        ),
        "benchmark": create_documents_df(spark, [BENCHMARK_QUESTION, None]).toDF(
            "item_id", "text"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_issue(spark, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_ROWS
        + LOW_QUALITY_ROWS
        + DUPLICATE_ROWS
        + CONTAMINATED_ROWS
        + ROWS_WITH_SECRETS,
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    redacted_rows = [
        (doc_id, text.replace("hunter2hunter2", "[SECRET]"))
        for doc_id, text in ROWS_WITH_SECRETS
    ]
    for (name, stage), remaining_rows in zip(
        filter_stages,
        [
            DUPLICATE_ROWS + CONTAMINATED_ROWS + ROWS_WITH_SECRETS,
            CONTAMINATED_ROWS + ROWS_WITH_SECRETS,
            ROWS_WITH_SECRETS,
            redacted_rows,
        ],
        strict=True,
    ):
        input_df = docs_df
        docs_df = staged(stage(spark, docs_df, corpus_dir), name)
        rows = docs_df.collect()
        assert docs_df.dtypes == input_df.dtypes and Counter(
            row[:2] for row in rows
        ) == Counter(CLEAN_ROWS + remaining_rows), name
        assert all(row.n_chars == len(row.text) for row in rows)
        assert_input_columns_preserved(rows)

    mixed_rows = mix_stage(
        spark, docs_df.where("doc_id IS DISTINCT FROM 40"), corpus_dir
    ).collect()
    input_word_count = sum(len(row.text.split()) for row in rows if row.doc_id != 40)
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * input_word_count, rel=0.05
    )
    assert {row[:-1] for row in mixed_rows} <= set(map(tuple, rows)) and {
        row.copy_no for row in mixed_rows
    } == {0, 1}


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
