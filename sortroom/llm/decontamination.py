"""Find benchmark passages in training documents, and remove the passages or the documents.

The benchmark's word windows form a hash set that is broadcast. Every window of every document
probes it while the documents are scanned, and a hit is confirmed word by word. Only the hits and
one short row per document are shuffled. All of it is native.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sortroom.llm import spans
from sortroom.llm.columns import (
    ascii_lower,
    index_range,
    let,
    empty_if_null,
    unique_column_name,
)
from sortroom.operators.sizing import broadcast_if_small
from sortroom.storage import staged

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 128 << 20

# A word is a run of digits, ASCII letters and characters beyond ASCII.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# Documents are scanned in blocks of this many windows, so that no row of the scan holds a long text.
_WINDOWS_PER_BLOCK = 128
_VALUE_OVERHEAD_BYTES = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Report for every document which of its words also stand in a window of a benchmark item.

    A window is ``window_words`` consecutive words of an item, or the whole of a shorter item. Only
    A to Z are lower-cased. Returns ``doc_id``, ``text_hash``, ``n_words``, ``passages`` (the hit
    stretches, in word positions), ``n_hit`` (their words) and the sorted ``item_ids``. Windows that
    take more than ``max_broadcast_bytes`` are joined by a shuffle instead, with the same result.

    Null and empty texts have no words, on either side, and long ones are scanned whole. Rows with
    the same id and text give one row; a null id is an id like any other. An item with a null id
    hits words but is not listed. An empty benchmark hits nothing. Other columns are ignored.
    """
    windows = staged(_benchmark_windows(benchmark, window_words), "windows")
    lengths, size = windows.agg(
        collect_set(F.size("window")), F.sum(_estimate_memory_bytes())
    ).first()
    if (size or 0) <= max_broadcast_bytes:
        windows = broadcast(windows)

    # Written as a test of membership, the confirmation does not become part of the join's key.
    confirmed = (xxhash64("words") == col("hash")) & array_contains(
        array("window"), col("words")
    )
    probes = _document_windows(docs, sorted(lengths) or [window_words]).join(
        windows, confirmed, "left"
    )
    is_hit = col("hash").isNotNull()
    hit = when(is_hit, struct("start", (col("start") + F.size("window")).alias("end")))
    return (
        probes.where(is_hit | (col("start") == 0))
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(collect_set(hit).alias("hits"), collect_set("item_ids").alias("item_ids"))
        .withColumn("passages", spans.merge_overlapping(col("hits")))
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            "passages",
            aggregate(
                "passages",
                lit(0).cast("long"),
                lambda n, span: n + span.end - span.start,
            ).alias("n_hit"),
            sort_array(array_distinct(flatten("item_ids"))).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows in which ``find_contamination`` hits no word, unchanged and with their repeats."""
    marked, passages = _with_contaminated_passages(docs, benchmark, window_words)
    return marked.where(col(passages).isNull()).drop(passages)


def strip_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All rows, with each hit passage cut out of ``text`` from its first word to its last."""
    marked, passages = _with_contaminated_passages(docs, benchmark, window_words)

    def in_code_points(words: Column) -> Column:
        def bounds(span: Column) -> Column:
            return struct(
                words[span.start].start.alias("start"),
                words[span.end - 1].end.alias("end"),
            )

        return transform(passages, bounds)

    text = col("text")
    cut = spans.replace_spans(
        text, let(spans.matches(text, WORD_PATTERN), in_code_points), ""
    )
    return marked.withColumn(
        "text", when(col(passages).isNull(), text).otherwise(cut)
    ).drop(passages)


def _with_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, str]:
    """The documents with one more column, which is null for clean ones, and that column's name."""
    key = unique_column_name(docs, "key")
    passages = unique_column_name(docs, "passages")
    hit = find_contamination(docs, benchmark, window_words).where(
        F.size("passages") > 0
    )
    found = staged(
        hit.select(
            struct("doc_id", "text_hash").alias(key), col("passages").alias(passages)
        ),
        "hits",
    )
    own_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    return (
        docs.join(broadcast_if_small(found), own_key == col(key), "left").drop(key),
        passages,
    )


def _words(text: str) -> Column:
    return regexp_extract_all(ascii_lower(empty_if_null(text)), lit(WORD_PATTERN), 0)


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def windows_of(words: Column) -> Column:
        count = greatest(F.size(words) - window_words + 1, least(F.size(words), lit(1)))
        return transform(
            index_range(count), lambda start: F.slice(words, start + 1, window_words)
        )

    return (
        benchmark.select(
            "item_id", explode(let(_words("text"), windows_of)).alias("window")
        )
        .groupBy(xxhash64("window").alias("hash"), "window")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _estimate_memory_bytes() -> Column:
    values = concat("window", col("item_ids").cast("array<string>"))
    return octet_length(array_join(values, "")) + _VALUE_OVERHEAD_BYTES * F.size(values)


def _document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """A row for the ``words`` of each length at each ``start``; at least one for every document."""

    def blocks_of(words: Column) -> Column:
        return transform(
            sequence(
                lit(0), greatest(F.size(words) - 1, lit(0)), lit(_WINDOWS_PER_BLOCK)
            ),
            lambda first: struct(
                F.size(words).cast("long").alias("n_words"),
                first.alias("first"),
                F.slice(words, first + 1, _WINDOWS_PER_BLOCK + max(lengths) - 1).alias(
                    "block"
                ),
            ),
        )

    last_offset = greatest(least(F.size("block"), lit(_WINDOWS_PER_BLOCK)) - 1, lit(0))
    return (
        docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
        .select("doc_id", "text_hash", inline(let(_words("text"), blocks_of)))
        .withColumn("length", explode(lit(lengths)))
        .withColumn("offset", explode(sequence(lit(0), last_offset)))
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            (col("first") + col("offset")).alias("start"),
            F.slice("block", col("offset") + 1, col("length")).alias("words"),
        )
    )
