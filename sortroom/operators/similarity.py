"""An exact set similarity join that avoids an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from sortroom.operators.skew import join_lookup, with_group_aggregates
from sortroom.storage import staged

BLOCK_ROWS = 256

_DIGEST_COLUMNS = ("digest_1", "digest_2")


def find_similar_sets(
    elements: DataFrame, scope: str, owner_columns: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return all pairs of sets in the same ``scope`` with a Jaccard similarity of at least ``threshold``.

    ``elements`` has the ``owner_columns`` that identify a set, and a text or binary ``element``. The result
    has ``scope``, the owners as structs ``a`` and ``b`` with ``a < b``, and ``similarity``. Identical sets
    are deduplicated before the search, so duplicates cost no more than the output pairs they produce.
    Candidate generation shuffles only numeric values; actual elements are compared for candidate pairs only.
    """
    set_elements = staged(_assign_set_ids(elements, scope, owner_columns), "elements")
    digests = (
        bit_xor(xxhash64(lit(name), scope, "element")).alias(name)
        for name in _DIGEST_COLUMNS
    )
    owners = staged(
        set_elements.groupBy("set_id", scope, "owner").agg(
            *digests, count("*").alias("size")
        ),
        "owners",
    )
    dedup_aggregates = F.min("set_id").alias("set_id"), count("*").alias("copies")
    distinct_sets = staged(
        owners.groupBy(*_DIGEST_COLUMNS, scope, "size").agg(*dedup_aggregates), "sets"
    )
    hashed_elements = set_elements.select(
        "set_id", xxhash64(scope, "element").alias("token")
    )
    tokens = staged(
        hashed_elements.join(distinct_sets.select("set_id", scope, "size"), "set_id"),
        "tokens",
    )
    candidates = staged(
        _generate_candidate_pairs(tokens, scope, threshold), "candidates"
    )

    identical_pairs = distinct_sets.where("copies > 1").selectExpr(
        "set_id AS set_a", "set_id AS set_b", "1D AS similarity"
    )
    set_pairs = _verify_candidate_pairs(
        candidates, set_elements, threshold
    ).unionByName(identical_pairs)
    return _expand_to_owner_pairs(set_pairs, owners, distinct_sets, scope)


def _assign_set_ids(
    elements: DataFrame, scope: str, owner_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate each owner's elements and assign a ``set_id``, which is stable only once materialized.

    An owner's rows are co-located, so its columns compress well and its partial aggregates need no row per element.
    """
    keys = [*owner_columns, scope]
    distinct_elements = elements.select(*keys, "element").repartition(*keys).distinct()
    set_id = first("_row").over(
        Window.partitionBy(*keys)
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return distinct_elements.withColumn("_row", monotonically_increasing_id()).select(
        set_id.alias("set_id"), scope, struct(*owner_columns).alias("owner"), "element"
    )


def _generate_candidate_pairs(
    tokens: DataFrame, scope: str, threshold: Fraction
) -> DataFrame:
    """Return pairs that pass the prefix, length and position filters of PPJoin (Xiao et al., 2008).

    With elements sorted by ascending frequency, two similar sets must share an element in their
    prefixes. Only these rare prefix elements are joined, so frequent ones generate no candidates.
    Elements are matched by their hash, ``token``. Collisions can cause false positives but no false negatives.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    tokens_with_counts = with_group_aggregates(
        tokens, ["token"], count("*").alias("holders"), spread_by=["set_id"]
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("holders"), desc("token")
    )
    prefixes = staged(
        tokens_with_counts.where("holders > 1")
        .withColumn("remaining", row_number().over(frequency_window).cast("bigint"))
        .where(f"remaining * {denominator} >= size * {numerator}")
        .withColumn("blocks", ceil(col("holders") / BLOCK_ROWS)),
        "prefixes",
    )
    index_prefixes = prefixes.where(
        f"remaining * {numerator + denominator} >= 2 * size * {numerator}"
    ).selectExpr(
        scope,
        "token",
        "pmod(xxhash64(set_id), blocks) AS block",
        "struct(size, set_id, remaining) AS a",
    )
    probe_prefixes = prefixes.selectExpr(
        scope,
        "token",
        "explode(sequence(0L, blocks - 1)) AS block",
        "struct(size, set_id, remaining) AS b",
    )
    return (
        index_prefixes.join(probe_prefixes, ["token", scope, "block"])
        .where(
            f"a < b AND least(a.remaining, b.remaining) * {numerator + denominator} >= (a.size + b.size) * {numerator}"
        )
        .selectExpr(
            "a.set_id AS set_a",
            "b.set_id AS set_b",
            "a.size AS size_a",
            "b.size AS size_b",
        )
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, set_elements: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold.

    Intersections are counted per hash bucket, so no row holds an entire large set. Bucket counts are
    powers of two, so each bucket of the larger set can overlap with only one bucket of the smaller.
    """

    def bucket_count_expr(size_column: str) -> str:
        return f"shiftleft(1L, int(ceil(log2(ceil({size_column} / {BLOCK_ROWS})))))"

    sides = (
        struct(col(f"set_{side}").alias("set_id"), col(f"size_{side}").alias("size"))
        for side in "ab"
    )
    candidate_elements = set_elements.join(
        candidates.select(inline(array(*sides))).distinct(), "set_id"
    )
    bucket_id = expr(f"pmod(xxhash64(element), {bucket_count_expr('size')}) AS piece")
    buckets = staged(
        candidate_elements.groupBy("set_id", bucket_id).agg(
            collect_list("element").alias("elements")
        ),
        "pieces",
    )
    candidate_buckets = candidates.selectExpr(
        "*", f"explode(sequence(0L, {bucket_count_expr('size_b')} - 1)) AS piece_b"
    )
    bucket_pairs = _join_pair_sides(
        candidate_buckets.withColumn(
            "piece_a", expr(f"piece_b % {bucket_count_expr('size_a')}")
        ),
        buckets,
        "piece",
    )
    return (
        bucket_pairs.groupBy("set_a", "set_b", expr("size_a + size_b AS sizes"))
        .agg(
            expr(
                "coalesce(sum(array_size(array_intersect(elements_a, elements_b))), 0) AS shared"
            )
        )
        .where(
            f"shared * {threshold.denominator} >= (sizes - shared) * {threshold.numerator}"
        )
        .selectExpr("set_a", "set_b", "shared / (sizes - shared) AS similarity")
    )


def _expand_to_owner_pairs(
    set_pairs: DataFrame, owners: DataFrame, distinct_sets: DataFrame, scope: str
) -> DataFrame:
    """Expand set pairs to owner pairs block by block, so that no single task writes a large cross product."""
    block_counts = distinct_sets.selectExpr(
        *_DIGEST_COLUMNS, "set_id", f"ceil(copies / {BLOCK_ROWS}) AS blocks"
    )
    set_owners = join_lookup(
        owners.drop("set_id"), block_counts, _DIGEST_COLUMNS, spread_by=["owner"]
    )
    owners_by_block = set_owners.groupBy(
        "set_id", expr("pmod(xxhash64(owner), blocks) AS block"), scope
    )
    block_pairs = _join_pair_sides(set_pairs, block_counts.drop(*_DIGEST_COLUMNS))
    num_partitions = owners.sparkSession.sparkContext.defaultParallelism
    for side in "ab":
        block_pairs = block_pairs.selectExpr(
            "*", f"explode(sequence(0L, blocks_{side} - 1)) AS block_{side}"
        ).repartition(num_partitions)
    return (
        _join_pair_sides(
            block_pairs,
            staged(
                owners_by_block.agg(collect_list("owner").alias("owners")), "bundles"
            ),
            "block",
        )
        .selectExpr("*", "explode(owners_a) AS one")
        .selectExpr("*", "explode(owners_b) AS other")
        .where("set_a != set_b OR one < other")
        .selectExpr(
            f"{scope}_a AS {scope}",
            "least(one, other) AS a",
            "greatest(one, other) AS b",
            "similarity",
        )
    )


def _join_pair_sides(pairs: DataFrame, table: DataFrame, *extra_keys: str) -> DataFrame:
    """Join a materialized lookup table to both sets of each pair, suffixing its columns with ``_a`` and ``_b``."""
    table, pair_columns = table.withColumnRenamed("set_id", "set"), pairs.columns
    pairs = staged(pairs, "pairs")
    for side in "ab":
        side_lookup = table.toDF(*(f"{name}_{side}" for name in table.columns))
        pairs = join_lookup(
            pairs,
            side_lookup,
            [f"{name}_{side}" for name in ("set", *extra_keys)],
            spread_by=pair_columns,
        )
    return pairs
