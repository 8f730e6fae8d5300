"""Test the skew-resistant operators against reference implementations, using input with a hot key."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from sortroom.operators import payloads, python_steps, similarity, sizing
from sortroom.operators.components import with_connected_components
from sortroom.operators.sizing import collect_bounded, create_local_dataframe
from sortroom.operators.skew import (
    with_group_sequence,
    salted_left_join,
    with_group_aggregates,
)
from sortroom.session import session_settings
from tests.brute_force.analysis import find_connected_components, group_by
from tests.builders import csv_bytes
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs shuffle like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def rows(spark, many_partitions):
    rng = random.Random(1)
    records = [
        {
            "id": n,
            "key": rng.choice(["hot", "hot", None, str(n % 50)]),
            "value": rng.choice([1, None]),
        }
        for n in range(2000)
    ]
    return create_local_dataframe(spark, records, "id bigint, key string, value int")


def test_group_aggregates_match_window_and_avoid_partition_skew(rows):
    result = with_group_aggregates(
        rows, ["key"], F.min("id").alias("least"), spread_by=["id"]
    )
    expected_min = when(
        col("key").isNotNull(), F.min("id").over(Window.partitionBy("key"))
    )
    assert_rows_equal(
        result.select("id", "least"), collect_rows(rows.select("id", expected_min))
    )
    task_counts = (
        result.select("least", spark_partition_id().alias("task"))
        .groupBy("task")
        .agg(F.count("least"))
    )
    assert max(count for _, count in collect_rows(task_counts)) < 2000 / 5


def test_salted_left_join_matches_unsalted_join(spark, rows):
    lookup_df = create_local_dataframe(
        spark,
        [{"key": key, "found": 1} for key in ("hot", "7", "absent", None)],
        "key string, found int",
    )
    assert_rows_equal(
        salted_left_join(rows, lookup_df, ["key"], ["id"]),
        collect_rows(rows.join(lookup_df, "key", "left")),
    )


def test_group_sequence_matches_window_functions(rows):
    group_window = Window.partitionBy("key")
    row_struct = struct("id", "value")
    ordered_window = group_window.orderBy("id")
    expected = rows.select(
        "*",
        row_number().over(ordered_window),
        F.count("*").over(group_window),
        *(
            window_fn(row_struct).over(ordered_window)
            for window_fn in (first, lag, lead)
        ),
    )
    assert sorted(
        with_group_sequence(rows, ["key"], ["id"], ["value"]).collect()
    ) == sorted(expected.collect())


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(2)
    links = [
        *([f"chain {n}", f"chain {n + 1}"] for n in range(150)),
        *(["hub", None] for _ in range(200)),
        *([f"mesh {rng.randrange(300)}" for _ in range(2)] for _ in range(130)),
        *(["a", "b"], ["b", "a"], ["self", "self"], [None, None], [], None),
    ]
    nodes = [
        {"id": n, "links": link_keys}
        for n, link_keys in zip(rng.sample(range(-999, 999), len(links)), links)
    ]
    result = with_connected_components(
        create_local_dataframe(spark, nodes, "id bigint, links array<string>"),
        "id",
        "links",
    )
    actual = group_by(result.collect(), lambda row: row.group_id).values()
    expected = find_connected_components(
        nodes, lambda node: filter(None, node["links"] or [])
    )
    assert sorted(
        sorted(row.id for row in component) for component in actual
    ) == sorted(sorted(node["id"] for node in component) for component in expected)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_sets_are_exactly_the_similar_pairs(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 4)
    rng = random.Random(3)
    sets = {}
    for set_id in range(150):
        base = range(rng.choice([1, 4, 5, 12, 30]))
        sets[set_id % 2, set_id] = {
            str(n) for n in base if n == 0 or rng.random() < 0.9
        } | set(rng.sample("xyz", set_id % 3))
    elements = [
        {"scope": scope, "id": n, "element": e}
        for (scope, n), members in sets.items()
        for e in [*members, "0"]
    ]
    result = similarity.find_similar_sets(
        create_local_dataframe(spark, elements, "scope int, id int, element string"),
        "scope",
        ["id"],
        threshold,
    )
    expected = [
        (scope_a, id_a, id_b, len(set_a & set_b) / len(set_a | set_b))
        for ((scope_a, id_a), set_a), ((scope_b, id_b), set_b) in combinations(
            sets.items(), 2
        )
        if scope_a == scope_b
        and Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
    ]
    assert_rows_equal(
        result.select("scope", "a.id", "b.id", "similarity").toDF(*"sabv"), expected
    )


def test_similar_sets_are_exact_despite_hash_collisions(
    spark, monkeypatch, many_partitions
):
    xxhash64 = F.xxhash64

    def hash_with_collisions(*columns):
        return (
            xxhash64(*columns) % 7
            if list(map(str, columns)) == ["scope", "element"]
            else xxhash64(*columns)
        )

    monkeypatch.setattr(F, "xxhash64", hash_with_collisions)
    test_similar_sets_are_exactly_the_similar_pairs(spark, monkeypatch, Fraction(4, 5))


def test_similar_sets_stage_unmatched_elements_only_once(spark, monkeypatch):
    original_staged = similarity.staged
    staged_bytes = []

    def stage_and_record_size(df, label):
        staged_df = original_staged(df, label)
        staged_bytes.append(sizing.estimate_size_bytes(staged_df))
        return staged_df

    monkeypatch.setattr(similarity, "staged", stage_and_record_size)
    elements_df = spark.range(20_000).selectExpr(
        "1 AS scope", "id DIV 100 AS file", "md5(string(id % 19900)) AS element"
    )
    near_duplicate_df = elements_df.where("file < 199 OR element != md5('0')")
    result = similarity.find_similar_sets(
        near_duplicate_df, "scope", ["file"], Fraction(4, 5)
    )
    assert_rows_equal(
        result.select("a.file", "b.file", "similarity").toDF(*"abv"), [(0, 199, 0.99)]
    )
    assert sum(staged_bytes) < 2 * 32 * 20_000


def test_decode_splits_large_files_into_blocks_without_losing_rows(spark, monkeypatch):
    monkeypatch.setattr(payloads, "BLOCK_BYTES", 500)
    monkeypatch.setattr(python_steps, "FLUSH_BYTES", 1000)
    records = [["a", "b"], *([str(n), "x"] for n in range(20))]
    files = [
        {"id": n, "file_format": "csv", "content": content}
        for n, content in enumerate([csv_bytes(*records)] * 2 + [b"a"] * 2)
    ]
    blocks_df = payloads.decode(
        create_local_dataframe(
            spark, files, "id int, file_format string, content binary"
        ).coalesce(1)
    )
    assert_rows_equal(
        payloads.get_table_metadata(blocks_df).select("id", "row_count"),
        [(0, 20), (1, 20), (2, 0), (3, 0)],
    )
    assert blocks_df.count() == 16
    expected = [(n, *record) for n in (0, 1) for record in enumerate(records)] + [
        (2, 0, ["a"]),
        (3, 0, ["a"]),
    ]
    assert_rows_equal(
        payloads.explode_records(blocks_df, with_header=True).select(
            "id", "row_no", "cells"
        ),
        expected,
    )


def test_prefilter_applies_only_to_small_key_sets(spark):
    history_df = spark.range(10**7)
    assert_rows_equal(
        sizing.prefilter_by_keys(history_df, spark.range(-1, 2)), [(0,), (1,)]
    )
    assert sizing.prefilter_by_keys(history_df, spark.range(10**9)) is history_df


def test_oversized_tables_are_neither_broadcast_nor_collected(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_CONFIG_ROWS", 5)
    large_df = spark.range(10**9)
    config_df = spark.range(9)
    assert sizing.broadcast_if_small(large_df) is large_df
    assert (
        sizing.snapshot_config(config_df).inputFiles()
        and sizing.snapshot_config(config_df).count() == 9
    )
    with pytest.raises(ValueError, match="more than 5 names"):
        collect_bounded(config_df, 5, "names")
