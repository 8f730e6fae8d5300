"""Tests for source mixing: target sizes against a reference, sampling rate optimality conditions, and rounding."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from sortroom.llm.mixing import cyclic_weights, mix_sources
from sortroom.llm.queries import source_mix
from sortroom.operators.sizing import create_local_dataframe
from sortroom.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    get_physical_plan,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def reference_target_sizes(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source, weight in uncapped.items()
            if weight * scale > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * scale for source, weight in uncapped.items()
            }
        targets |= capped


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(11)
    sources = ["hot"] * 6 + ["Z", "Z", "a", "a", "\uff5e", "😀", "😀", "", None]
    rows = [
        {
            "doc_id": n,
            "text": "w\x0b" * int(rng.lognormvariate(3, 1.2)),
            "source": rng.choice(sources),
        }
        for n in range(4000)
    ]
    rows += [
        {"doc_id": -1, "text": None, "source": "silent"},
        {"doc_id": -2, "text": "a\xa0b " * 50_000, "source": "single"},
    ]
    return create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def mixed(spark, corpus, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("mix")
    corpus.write.parquet(str(data_dir / "documents.parquet"))
    result_df = source_mix(spark, str(data_dir))
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
    rows_by_source = defaultdict(list)
    for row in result_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_targets_are_capped_and_excess_is_redistributed(corpus, mixed):
    sizes = Counter()
    for row in corpus.collect():
        sizes[row.source] += len((row.text or "").encode().split())
    assert {source: rows[0].source_size for source, rows in mixed.items()} == sizes
    assert {source: rows[0].target for source, rows in mixed.items()} == pytest.approx(
        reference_target_sizes(sizes)
    )


def test_sampling_rates_meet_targets_with_one_logit_slope_per_source(mixed):
    assert (
        0
        < sum(rows[0].target < 2 * rows[0].source_size for rows in mixed.values())
        < len(mixed)
    )
    for rows in mixed.values():
        assert sum(row.rate * row["size"] for row in rows) == pytest.approx(
            rows[0].target, rel=1e-5
        )
        slopes = [
            math.log(row.rate / (2 - row.rate)) / row["size"]
            for row in rows
            if 1e-6 < row.rate < 2 - 1e-6
        ]
        assert slopes == pytest.approx(slopes[:1] * len(slopes), rel=1e-6)


def test_rounding_error_is_at_most_half_of_largest_document(mixed):
    for rows in mixed.values():
        assert all(
            abs(row.copies - row.rate) < 1 and row.taken == row.copies * row["size"]
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row["size"] for row in rows) / 2
        )


def test_mix_is_independent_of_partitioning_and_join_strategy(spark, corpus, mixed):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sampled_rows = (
            mix_sources(corpus.repartition(3), cyclic_weights(corpus))
            .select("doc_id", "copy_no")
            .collect()
        )
    assert sorted(sampled_rows) == sorted(
        (row.doc_id, n)
        for rows in mixed.values()
        for row in rows
        for n in range(row.copies)
    )


def test_handles_edge_case_rows_and_sources_without_weights(spark):
    rows = [
        {"doc_id": doc_id, "text": text, "source": "unwanted" if doc_id == 3 else None}
        for doc_id, text in EDGE_CASE_ROWS
    ]
    weights_df = create_local_dataframe(
        spark,
        [{"source": None, "weight": 1}, {"source": "absent", "weight": 9}],
        "source string, weight int",
    )
    sampled_rows = mix_sources(
        with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA)),
        weights_df,
        total_share=9,
        max_copies=3,
    ).collect()
    expected = [row for row in EDGE_CASE_ROWS if row[0] != 3 and (row[1] or "").split()]
    assert Counter(row[:2] for row in sampled_rows) == Counter(expected * 3)
    assert_input_columns_preserved(sampled_rows)
