"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from sortroom.llm import near_duplicates
from sortroom.llm.chosen_path import ChosenPathForest
from sortroom.llm.leaves import find_candidate_probes
from sortroom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from sortroom.llm.shingles import SKETCH_LENGTH, Shingling
from sortroom.operators.sizing import create_local_dataframe
from sortroom.session import session_settings
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)


def reference_duplicate_clusters(texts, shingle_size):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and left
            and 9 * len(left & right) >= 4 * (len(left) + len(right))
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_id, cluster_id == doc_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def make_adversarial_corpus():
    rng = random.Random(10)

    def make_text(prefix, start, stop):
        return " ".join(f"{prefix}{number}" for number in range(start, stop))

    def replace_random_words(text, num_edits):
        words = text.split()
        for i in rng.sample(range(len(words)), num_edits):
            words[i] = f"new{rng.random()}"
        return " ".join(words)

    texts = [
        *EDGE_CASE_TEXTS,
        *("ONE", " one\x0b", "É", "é", "a\xa0b", "a b", "a b a b a b", "b a b"),
        *(make_text("chain", step * 4, step * 4 + 60) for step in range(40)),
        *(
            make_text(f"edge{n}_", 0, stop)
            for n in range(20)
            for stop in (41, 51 + n % 2)
        ),
        *(
            replace_random_words(
                make_text("dense", 0, 100), rng.choice([1, 1, 2, 3, 4, 5, 6, 8])
            )
            for _ in range(250)
        ),
        *(
            f"{make_text('boilerplate', 0, 40)} {make_text(f'own{n // 2}_', 0, 12 + n % 2)}"
            for n in range(200)
        ),
        *[make_text("copy", 0, 30)] * 200,
    ]
    return rng.sample(texts, len(texts))


def test_clusters_match_all_pairs_reference(spark):
    texts = make_adversarial_corpus()
    assert_rows_equal(
        find_near_duplicates(create_documents_df(spark, texts)),
        reference_duplicate_clusters(texts, 5),
    )


def test_clusters_match_reference_with_deep_trees_small_blocks_and_salted_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_BYTES", 0)
    texts = make_adversarial_corpus()
    clusters_df = find_near_duplicates(
        create_documents_df(spark, texts),
        shingle_words=2,
        leaf_size=2,
        block_bytes=8_000,
    )
    assert_rows_equal(clusters_df, reference_duplicate_clusters(texts, 2))


@pytest.mark.parametrize("piece_size", [4, 100])
def test_candidate_probes_match_similar_pairs_within_each_leaf(spark, piece_size):
    rng, members = random.Random(12), []
    for node, (size, majority_count) in enumerate([(2, 1), (5, 4), (9, 1), (40, 25)]):
        for doc in range(100 * node, 100 * node + size):
            doc_fields = {
                "doc": doc,
                "label": -1 if doc % 100 < majority_count else doc,
                "block": doc,
                "load": 1.0,
            }
            sketch = bytes(rng.choices([0, 1], k=SKETCH_LENGTH))
            members.append(
                {
                    "node": node,
                    "size": size,
                    "alike": majority_count,
                    "major": -1,
                    **doc_fields,
                    "sketch": sketch,
                }
            )
    expected = [
        (left["doc"], right["doc"])
        for left, right in combinations(members, 2)
        if left["node"] == right["node"] and left["label"] != right["label"]
        if sum(a == b for a, b in zip(left["sketch"], right["sketch"])) >= 128
    ]
    schema = "node long, size long, alike long, major long, doc long, label long, block long, load double"
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        probes_df = find_candidate_probes(
            create_local_dataframe(spark, members, f"{schema}, sketch binary"),
            piece_size,
            least_agreement=128,
        )
        assert_rows_equal(
            probes_df.selectExpr("least(doc, block) AS a", "greatest(doc, block) AS b"),
            expected,
        )


@pytest.mark.parametrize("recall", [0.7, 0.99])
def test_pairs_at_similarity_threshold_achieve_target_recall(recall):
    forest = ChosenPathForest(0.8, recall)
    num_pairs = 500
    texts = [
        " ".join(f"{pair}_{n}" for n in range(start, start + 45)).encode()
        for pair in range(num_pairs)
        for start in (0, 5)
    ]
    sketches = np.array(
        [
            list(record["sketch"])
            for record in Shingling(1, Fraction(4, 5)).sketches(texts)
        ],
        np.uint8,
    )
    doc_indices, nodes = np.divmod(
        np.arange(len(texts) * forest.trees()), forest.trees()
    )
    # Use separate trees for each pair, since the recall guarantee is an average over all possible trees.
    nodes = (nodes + doc_indices // 2 * forest.trees()).astype(np.uint64)
    for descent in (forest.first, forest.later, forest.later):
        doc_indices, nodes = descent.walk(sketches, doc_indices, nodes)
    is_first = doc_indices % 2 == 0
    recalled_pairs = np.unique(
        doc_indices[is_first][np.isin(nodes[is_first], nodes[~is_first])]
    )
    assert (
        len(recalled_pairs) / num_pairs
        >= recall - 2 * (recall * (1 - recall) / num_pairs) ** 0.5
    )


def test_removes_only_duplicates_from_edge_case_rows(spark):
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    ).collect()
    assert sorted(map(str, (row[:2] for row in deduplicated_rows))) == sorted(
        str(row) for row in EDGE_CASE_ROWS if row[0] != 7
    )
    assert_input_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
