"""Tests for benchmark decontamination against Python and SQL reference implementations."""

import random
import re
from importlib.resources import files

import duckdb
import pytest

from sortroom.llm.decontamination import (
    strip_contaminated_passages,
    drop_contaminated,
    find_contamination,
)
from sortroom.llm.queries import benchmark_contamination
from sortroom.session import session_settings
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    create_documents_df,
    collect_ordered_column,
    get_physical_plan,
    with_conflicting_columns,
)


def create_benchmark_df(spark, texts):
    return create_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def plain_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination_report(text, items, ngram_size):
    words = plain_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in enumerate(map(plain_words, items)):
        length = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + length]) in ngrams:
                matched_positions.update(range(i, i + length))
                item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(item_ids)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_contamination_matches_reference_with_and_without_broadcast(
    spark, max_broadcast_bytes
):
    rng = random.Random(7)

    def make_random_text(length):
        return "".join(
            rng.choice(["a", "A", "b", "é", "É", "7"])
            + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(length)
        )

    items = [
        None,
        "",
        "?!",
        "x",
        "É É",
        "b b 7",
        *map(make_random_text, [4, 5, 9, 30, 30]),
        EDGE_CASE_TEXTS[-1][-60:],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(make_random_text, [*range(12), 127, 128, 129, 131, 132, 256, 3000]),
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_contamination(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, items),
            4,
            max_broadcast_bytes,
        )
        assert ("BroadcastHashJoin" in get_physical_plan(result_df)) == (
            max_broadcast_bytes > 0
        )
        assert not re.search("Python|Arrow", get_physical_plan(result_df))
        expected = [
            (doc_id, *reference_contamination_report(text, items, 4))
            for doc_id, text in enumerate(texts)
        ]
        assert_rows_equal(
            result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
        )


def test_query_matches_sql_reference(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(
            files("sortroom.llm")
            .joinpath("sql/benchmark_contamination.sql")
            .read_text()
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_rows_equal(benchmark_contamination(spark, data_dir), collect_rows(expected))


def test_strips_contaminated_passages_and_preserves_remaining_text(spark):
    docs_df = create_documents_df(
        spark,
        ["😀 Keep: ONE, two three four! Keep too; two three four", "one two", None],
    )
    stripped_df = strip_contaminated_passages(
        docs_df, create_benchmark_df(spark, ["one two three four"]), window_words=3
    )
    assert collect_ordered_column(stripped_df, "text") == [
        "😀 Keep: ! Keep too; ",
        "one two",
        None,
    ]


def test_drops_edge_case_rows_only_if_contaminated(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    clean_rows = drop_contaminated(
        docs_df, create_benchmark_df(spark, [(None, "NO id"), (1, "x"), (1, "x")])
    ).collect()
    assert sorted(map(str, (row[:2] for row in clean_rows))) == sorted(
        str(row) for row in EDGE_CASE_ROWS if row[1] not in ("no id", "x")
    )
    assert_input_columns_preserved(clean_rows)
    assert drop_contaminated(docs_df, create_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_contamination(docs_df, create_benchmark_df(spark, [])).count() == len(
        set(EDGE_CASE_ROWS)
    )
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, ["x"])
        ).collect()
        == []
    )
