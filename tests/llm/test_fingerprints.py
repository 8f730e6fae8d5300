"""Tests that Order MinHash matches its definition and is sensitive to edits, reordering and repetition."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sortroom.llm.batches import permutation_multipliers, splitmix64
from sortroom.llm.fingerprints import (
    OrderMinHash,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    create_documents_df,
    collect_ordered_column,
    prose,
    with_conflicting_columns,
)


def reference_fingerprint(text, hasher):
    def hash64(value):
        return int(splitmix64(np.array([value], np.uint64))[0])

    kmer_counts, occurrences = Counter(), []
    for position in range(max(len(text) - hasher.kmer_length + 1, 1)):
        kmer = 0
        for character in text[position : position + hasher.kmer_length]:
            kmer = (kmer + ord(character) + 1) * 0x9E3779B97F4A7C15 % 2**64
        kmer >>= 32
        occurrences.append((position, kmer, hash64(kmer << 32 | kmer_counts[kmer])))
        kmer_counts[kmer] += 1
    slots = []
    for multiplier in permutation_multipliers(hasher.slots).ravel().tolist():
        slot = multiplier << 32
        for _, kmer, _ in sorted(
            sorted(
                occurrences, key=lambda occurrence: occurrence[2] * multiplier % 2**32
            )[: hasher.picks]
        ):
            slot = hash64(slot ^ kmer)
        slots.append(f"{slot % 2**32:08x}")
    return "".join(slots)


def compute_similarities(spark, original, candidates, hasher):
    similarity = fingerprint_similarity(
        fingerprint("text", hasher), fingerprint(lit(original), hasher)
    )
    return collect_ordered_column(
        create_documents_df(spark, candidates).withColumn("alike", similarity), "alike"
    )


@pytest.mark.parametrize(
    "text", ["", "a", "é😀", "abcd", "ab" * 40, prose(1), prose(2, 200)], ids=len
)
def test_fingerprints_match_reference(text):
    hasher = OrderMinHash(kmer_length=3, picks=3, slots=8)
    assert hasher.of_texts([text.encode()]) == [reference_fingerprint(text, hasher)]


def test_similarity_decreases_with_edit_rate(spark):
    rng, text = random.Random(8), prose(3, 40)
    edited = [
        "".join("#" if rng.random() < rate else char for char in text)
        for rate in (0, 0.005, 0.03, 0.1)
    ]
    similarities = compute_similarities(
        spark, text, [*edited, prose(4, 40)], OrderMinHash(slots=256)
    )
    assert (
        similarities == sorted(set(similarities), reverse=True)
        and similarities[0] == 1
        and similarities[-1] < 0.05
    )


def test_reordering_and_repetition_reduce_similarity_despite_shared_kmers(spark):
    first, second = prose(5, 30), prose(6, 30)
    swapped, doubled = compute_similarities(
        spark,
        first + second,
        [second + first, (first + second) * 2],
        OrderMinHash(slots=256),
    )
    assert 0.35 < swapped < 0.65 and 0.1 < doubled < 0.45


def test_computes_fingerprints_for_edge_case_rows(spark):
    rows = with_fingerprints(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {
        len(row.fingerprint) for row in rows
    } == {512}
    texts = {row.text or "" for row in rows}
    assert (
        len({(row.text or "", row.fingerprint) for row in rows})
        == len({row.fingerprint for row in rows})
        == len(texts)
    )
    assert_input_columns_preserved(rows, replaced=["fingerprint"])
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []
