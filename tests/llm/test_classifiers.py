"""Tests for the quality and toxicity classifiers. The low-quality text and toxic words are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from sortroom.llm import quality, toxicity
from sortroom.llm.line_features import FEATURE_COLUMNS, LineFeatureExtractor
from sortroom.llm.queries import quality_scores, toxicity_scores
from sortroom.llm.training import sample_training_data
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    create_documents_df,
    collect_ordered_column,
    labels,
    prose,
    read_column_by_id,
    with_conflicting_columns,
    words,
)

TOXIC_WORDS = ("zworgle", "quaxpit", "vylethwack")


def make_low_quality_text(seed):
    return " | ".join(words(random.Random(seed), 60)).upper()


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        (
            prose(n, 12)
            if n % 3
            else f"{prose(n, 1)}\n{make_low_quality_text(n)}\n{prose(-n, 1)}"
        )
        for n in range(120)
    ]
    return quality.fit_quality_model(
        create_documents_df(spark, texts),
        labels(spark, [int(n % 3 > 0) for n in range(120)]),
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        f"{prose(n)} {TOXIC_WORDS[n % 3] if n % 5 == 0 else ''} {prose(n + 999)}"
        for n in range(300)
    ]
    return toxicity.fit_toxicity_model(
        create_documents_df(spark, texts),
        labels(spark, [int(n % 5 == 0) for n in range(300)]),
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(9)
    line_counts = [1, 0, 7, 2, 5]
    emissions = rng.normal(0, 2, sum(line_counts))
    transitions = rng.normal(0, 1, (2, 2))
    allowed = np.array(
        [np.arange(sum(line_counts)) % 5 != 2, np.arange(sum(line_counts)) % 5 != 4]
    )
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_z = 0
    for indices in filter(
        len, np.split(np.arange(sum(line_counts)), np.cumsum(line_counts))
    ):
        paths = np.array(
            [
                path
                for path in product((0, 1), repeat=len(indices))
                if allowed[path, indices].all()
            ]
        )
        weights = np.exp(
            paths @ emissions[indices]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals.extend(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
        log_z += np.log(weights.sum())
    lines = quality.LineBatch(
        [np.ones((count, len(FEATURE_COLUMNS))) for count in line_counts]
    )
    posterior = quality.forward_backward(lines, emissions, transitions, allowed)
    assert (posterior.good, posterior.moves, posterior.log_total) == tuple(
        map(pytest.approx, (marginals, transition_counts, log_z))
    )


def test_line_features_are_computed_independently():
    extractor = LineFeatureExtractor()
    empty, features = extractor(
        [b"", "Éa ab ab ab 12 !!\r\n \nÉa ab ab ab 12 !!".encode()]
    )
    row = dict(zip(FEATURE_COLUMNS, features[0]))
    assert (
        empty.shape == (0, len(FEATURE_COLUMNS))
        and (features[0] == features[1]).all()
        and row["length"] == 17
    )
    ratios = [
        row[name] ** 2
        for name in (
            "upper",
            "digits",
            "letterless_words",
            "repeated_words",
            "repeated_pairs",
        )
    ]
    assert ratios == pytest.approx([1 / 17, 2 / 17, 2 / 6, 2 / 6, 1 / 6])


def test_quality_score_is_length_weighted_mean_of_line_scores(spark, quality_model):
    lines = [
        prose(500, 9).replace("\n", " "),
        make_low_quality_text(501),
        make_low_quality_text(502),
        prose(503, 1),
    ]
    (row,) = quality.score_quality(
        create_documents_df(spark, ["\n\n".join(lines)]), quality_model
    ).collect()
    assert np.round(row.line_scores).tolist() == [1, 0, 0, 1]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_ngrams_are_extracted_within_padded_words():
    texts = ["Abc, ABC abcd", "", "é-x", "abcdefghijk"]
    doc_indices, _ = toxicity.NgramHasher()([text.encode() for text in texts])
    padded = [
        [
            f" {word} "
            for word in text.lower().replace(",", " ").replace("-", " ").split()
        ]
        for text in texts
    ]
    expected = [
        {
            word[i : i + n]
            for word in doc_words
            for n in toxicity.NGRAM_LENGTHS
            for i in range(len(word) - n + 1)
        }
        for doc_words in padded
    ]
    assert np.bincount(doc_indices).tolist() == list(map(len, expected))


def test_detects_toxicity_in_inflected_words_and_at_end_of_long_text(
    spark, toxicity_model
):
    long_text = prose(600, 4000)
    docs_df = create_documents_df(
        spark,
        [long_text, f"{long_text} ZWORGLES!", "What quaxpitty nonsense", prose(601)],
    )
    scores = collect_ordered_column(
        toxicity.score_toxicity(docs_df, toxicity_model), "score"
    )
    assert [score >= toxicity.THRESHOLD for score in scores] == [
        False,
        True,
        True,
        False,
    ]
    assert toxicity_model.ratios.max() == pytest.approx(np.log((21 / 62) / (1 / 242)))


@pytest.mark.parametrize(
    ("query", "column", "folds", "fold", "least_balanced_accuracy"),
    [(quality_scores, "quality", 3, 1, 0.98), (toxicity_scores, "toxic", 4, 2, 0.94)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, column, folds, fold, least_balanced_accuracy
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    data_dir = sample_dir("sf0.1")
    rows = query(spark, data_dir).collect()
    true_labels = read_column_by_id(data_dir, "labels", column)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    recalls = [
        np.mean(
            [
                row.predicted == label
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    ]
    assert np.mean(recalls) >= least_balanced_accuracy

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped = when(
        col("doc_id").isin(list(filter(is_held_out, true_labels))), 1 - col(column)
    ).otherwise(col(column))
    spark.read.parquet(f"{data_dir}/labels.parquet").withColumn(
        column, flipped
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows_equal(query(spark, str(tmp_path)), rows)


def test_training_sample_is_bounded_and_deduplicated(spark):
    original = prose(700, 40)
    texts = [
        "disputed",
        "disputed",
        "unlabelled",
        None,
        original,
        original,
        f"{original} More.",
        *map(prose, range(20)),
    ]
    docs_df = create_documents_df(spark, texts)
    labels_df = labels(spark, [0, 1, None, *[1] * 24])
    sampled = [
        row.text
        for row in sample_training_data(
            docs_df.union(docs_df), labels_df, 100, 10**6
        ).collect()
    ]
    assert sorted(text[:50] for text in sampled) == sorted(
        text[:50] for text in ["", original, *texts[7:]]
    )
    bounded = [
        row.text.encode()
        for row in sample_training_data(docs_df, labels_df, 6, 1500).collect()
    ]
    assert 0 < len(bounded) <= 6 and sum(map(len, bounded)) <= 1500


def test_scores_edge_case_rows(spark, quality_model, toxicity_model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (20, "Ti.\n" * 50_000)])
    )
    for score_fn, model in (
        (quality.score_quality, quality_model),
        (toxicity.score_toxicity, toxicity_model),
    ):
        rows = score_fn(docs_df, model).collect()
        assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
            0 <= row.score <= 1 for row in rows
        )
        assert (
            rows[0].score == rows[1].score == rows[2].score < 0.3
            and rows[6].score == rows[7].score
        )
        assert_input_columns_preserved(rows, replaced=["score"])
        assert score_fn(create_documents_df(spark, []), model).collect() == []
    assert_input_columns_preserved(
        quality.filter_by_quality(docs_df, quality_model).collect()
    )


def test_models_trained_without_labels_reject_nothing(spark):
    docs_df = create_documents_df(spark, [prose(1)])
    empty_labels_df = labels(spark, [])
    assert (
        quality.filter_by_quality(
            docs_df, quality.fit_quality_model(docs_df, empty_labels_df)
        ).count()
        == 1
    )
    assert (
        toxicity.score_toxicity(
            docs_df, toxicity.fit_toxicity_model(docs_df, empty_labels_df)
        )
        .first()
        .score
        < toxicity.THRESHOLD
    )
