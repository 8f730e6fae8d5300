"""Cluster near-duplicate documents with a Chosen Path set similarity join.

1. Compute a MinHash sketch for each text and deduplicate identical shingle sets.
2. Route the sketches through independent Chosen Path trees. Most documents share no node and are pruned.
3. Compare each remaining document with its pivot, the most central member of its nodes. This resolves
   a cluster of near duplicates with one comparison per document, regardless of cluster size.
4. Split nodes whose documents are not yet connected until they are small or too similar to split.
   Then compare their sketches pairwise, in tiles of bounded size.
5. Partition the texts into blocks. A document probes each block that contains a similar sketch.
6. Compute connected components over the resulting links.

Every link is verified on the full shingle sets. Tree nodes hold only ids, and only candidate texts
are shuffled.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sortroom.llm.batches import map_texts, encode_utf8
from sortroom.llm.chosen_path import ChosenPathForest
from sortroom.llm.leaves import find_candidate_probes
from sortroom.llm.shingles import Shingling
from sortroom.operators.components import label_components
from sortroom.operators.sizing import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    estimate_size_bytes,
)
from sortroom.operators.skew import salted_left_join
from sortroom.storage import staged

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
LEAF_SIZE = 512
BLOCK_BYTES = 2 << 20

_PLACEMENT_COLUMNS = ("doc", "label", "block", "load")
_MAX_BLOCK_DOCS = 512
_SKETCH_BYTES_PER_TASK = 2 << 20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    leaf_size: int = LEAF_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Two documents are linked if the
    Jaccard similarity of their shingles is at least ``threshold``. A pair exactly at the threshold
    is found with probability at least ``recall``, and more similar pairs with higher probability.
    ``component_id`` is the minimum id in the connected component, and that document is marked
    ``kept``. ``leaf_size`` and ``block_bytes`` only tune performance.

    Null, empty or blank texts have no shingles and no links. Long texts are not truncated. Rows
    with the same integer ``doc_id`` are treated as one document, with the links of all their texts.
    A row with a null id has no links and no component, and is kept. Other columns are ignored.
    """
    shingling = Shingling(shingle_words, Fraction(threshold).limit_denominator())
    forest = ChosenPathForest(threshold, recall)
    docs = docs.select(
        col("doc_id").cast("long").alias("doc"), encode_utf8("text").alias("text")
    )
    sketch_struct = map_texts(
        "text",
        lambda: shingling.sketches,
        "n_shingles bigint, digest binary, sketch binary",
    )
    sketched = staged(
        docs.select("doc", sketch_struct.alias("set")).select("doc", "set.*"),
        "sketches",
    )
    grouped_by_set = sketched.where("n_shingles > 0 AND doc IS NOT NULL").groupBy(
        "digest", "sketch"
    )
    distinct_sets = staged(
        grouped_by_set.agg(F.min("doc").alias("doc"), F.max("doc").alias("last_copy")),
        "sets",
    )

    nodes = _find_shared_nodes(distinct_sets, forest)
    pivots = _select_pivots(nodes)
    texts = staged(docs.join(broadcast_if_small(pivots), "doc"), "candidates")
    placements = _assign_blocks(_label_by_pivot(texts, shingling), block_bytes)
    sketches = distinct_sets.select("doc", "sketch")
    leaves = _find_unresolved_leaves(
        nodes.join(broadcast_if_small(placements), "doc"), sketches, forest, leaf_size
    )
    probes = staged(
        find_candidate_probes(
            leaves.join(sketches, "doc"), leaf_size, forest.least_agreement
        ),
        "visits",
    )

    duplicate_sets = staged(
        distinct_sets.where("doc < last_copy").select(
            "digest", col("doc").alias("original")
        ),
        "copies",
    )
    exact_links = _join_lookup(
        sketched.select("doc", "digest"), duplicate_sets, "digest"
    ).select("doc", "original")
    links = exact_links.union(placements.select("doc", "label")).union(
        _verify_candidate_probes(probes, placements, texts, shingling)
    )
    return _with_components(
        sketched.select("doc", "n_shingles"), links.toDF("a", "b").where("a != b")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` keeps. Rows with the same id are kept or dropped together."""
    components = find_near_duplicates(docs, shingle_words, threshold, recall)
    duplicate_ids = broadcast_if_small(
        staged(components.where(~col("kept")).select("doc_id"), "dropped")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _join_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join a materialized lookup table with unique keys. Broadcast it if small, otherwise salt by document."""
    if estimate_size_bytes(table) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(table), key, "left")
    return salted_left_join(rows, table, [key], spread_by=["doc"])


def _find_shared_nodes(distinct_sets: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return ``node``, ``doc`` and node ``size`` for nodes with at least two documents after the first descent.

    Nearly all nodes are singletons, so the descent is computed twice rather than materialized.
    """
    num_partitions = max(
        distinct_sets.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(distinct_sets) // _SKETCH_BYTES_PER_TASK,
    )
    roots = sequence(lit(1), lit(forest.trees())).cast("array<bigint>")
    members = forest.first.apply(
        distinct_sets.select("doc", "sketch")
        .repartition(num_partitions)
        .withColumn("nodes", roots)
    )
    shared_nodes = staged(
        members.groupBy("node").agg(count("*").alias("size")).where("size > 1"), "nodes"
    )
    return staged(members.join(broadcast_if_small(shared_nodes), "node"), "members")


def _select_pivots(nodes: DataFrame) -> DataFrame:
    """Select the most frequent leader of each ``doc``'s nodes as its ``pivot``.

    A node's leader is the member whose nodes have the largest total size.
    """
    total_node_size = F.sum("size").over(Window.partitionBy("doc"))
    ranked = nodes.withColumn(
        "rank", total_node_size + pmod(xxhash64("doc"), lit(1 << 20)) / (1 << 20)
    )
    leaders = staged(
        ranked.groupBy("node").agg(max_by("doc", "rank").alias("leader")), "leaders"
    )
    leader_counts = (
        _join_lookup(nodes.select("node", "doc"), leaders, "node")
        .groupBy("doc", "leader")
        .count()
    )
    return staged(
        leader_counts.groupBy("doc").agg(max_by("leader", "count").alias("pivot")),
        "pivots",
    )


def _label_by_pivot(texts: DataFrame, shingling: Shingling) -> DataFrame:
    """Return ``doc``, ``pivot``, ``bytes`` and ``label``: the pivot's id if the two are linked, else the document's id."""

    @arrow_udf("boolean")
    def are_linked(left: pa.Array, right: pa.Array) -> pa.Array:
        return shingling.are_linked(left, right)

    pivot_texts = texts.select(
        col("doc").alias("pivot"), col("text").alias("pivot_text")
    )
    pairs = salted_left_join(
        texts.where("doc != pivot"), pivot_texts, ["pivot"], spread_by=["doc"]
    )
    compared = pairs.withColumn("is_linked", are_linked("text", "pivot_text")).drop(
        "pivot_text"
    )
    label = when(bool_or("is_linked"), col("pivot")).otherwise(col("doc"))
    all_candidates = compared.unionByName(
        texts.where("doc = pivot").withColumn("is_linked", lit(True))
    )
    with_sizes = all_candidates.withColumn("bytes", octet_length("text"))
    return staged(
        with_sizes.groupBy("doc", "pivot").agg(
            label.alias("label"), F.sum("bytes").alias("bytes")
        ),
        "labels",
    )


def _assign_blocks(labelled: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``doc``, ``label``, ``block`` and ``load``, the fraction of a block's capacity that the document uses.

    Documents with the same pivot share a block. Oversized groups are split across several blocks,
    with the linked documents separated from the rest because they need no comparison with each other.
    """
    with_load = labelled.withColumn(
        "load", greatest(col("bytes") / block_bytes, lit(1 / _MAX_BLOCK_DOCS))
    )
    is_linked = col("label") == col("pivot")
    pivot_loads = with_load.groupBy("pivot").agg(
        F.sum(when(is_linked, col("load")).otherwise(0)).alias("linked"),
        F.sum(when(~is_linked, col("load")).otherwise(0)).alias("loose"),
    )
    oversized_groups = staged(pivot_loads.where("linked + loose > 1"), "families")
    num_blocks = ceil(when(is_linked, col("linked")).otherwise(col("loose")))
    block = xxhash64(
        "pivot", pmod(xxhash64("doc"), num_blocks) * 2 + is_linked.cast("int")
    )
    return staged(
        _join_lookup(with_load, oversized_groups, "pivot")
        .withColumn("block", block)
        .select(*_PLACEMENT_COLUMNS),
        "blocks",
    )


def _find_unresolved_leaves(
    members: DataFrame, sketches: DataFrame, forest: ChosenPathForest, leaf_size: int
) -> DataFrame:
    """Split nodes until each is resolved or a leaf, and return the leaves as input for ``find_candidate_probes``.

    A node is resolved if all its members have the same label, and a leaf if at most ``leaf_size``
    lack its most common label. Only nodes much smaller than their ancestor are split again, which
    keeps the number of iterations low.
    """
    size = col("size")
    majority_count = col("alike")
    is_inseparable = coalesce(
        size > col("ancestor_size") * forest.inseparable_share, lit(False)
    )
    is_leaf = (size - majority_count <= leaf_size) | is_inseparable
    node_aggs = (
        F.sum("count").alias("size"),
        F.max("count").alias("alike"),
        max_by("label", "count").alias("major"),
    )

    leaves = []
    members = members.select(
        "node", *_PLACEMENT_COLUMNS, lit(None).cast("long").alias("ancestor_size")
    )
    while True:
        nodes = (
            members.groupBy("node", "ancestor_size", "label")
            .count()
            .groupBy("node", "ancestor_size")
            .agg(*node_aggs)
        )
        nodes = staged(
            nodes.where(majority_count < size)
            .withColumn("is_leaf", is_leaf)
            .drop("ancestor_size"),
            "nodes",
        )
        unresolved = members.join(broadcast_if_small(nodes), "node")
        if nodes.where("NOT is_leaf").isEmpty():
            return reduce(DataFrame.unionByName, leaves, unresolved)
        unresolved = staged(unresolved, "members")
        leaves.append(unresolved.where("is_leaf"))
        to_split = unresolved.where("NOT is_leaf").groupBy(
            *_PLACEMENT_COLUMNS, size.alias("ancestor_size")
        )
        members = forest.later.apply(
            to_split.agg(collect_set("node").alias("nodes")).join(sketches, "doc")
        )


def _verify_candidate_probes(
    probes: DataFrame, placements: DataFrame, texts: DataFrame, shingling: Shingling
) -> DataFrame:
    """Verify probes on the full shingle sets and return the links between labels.

    A tile pairs one block with about one block's worth of the documents that probe it.
    """
    tile_counts = staged(
        probes.groupBy("block").agg(ceil(F.sum("load")).alias("tiles")), "tiles"
    )
    hashed_tile = "pmod(xxhash64(doc, block), tiles) AS tile"
    all_tiles = "explode(sequence(0, tiles - 1)) AS tile"
    probe_side = _join_lookup(probes, tile_counts, "block").selectExpr(
        "*", hashed_tile, "true AS is_guest"
    )
    build_side = placements.join(broadcast_if_small(tile_counts), "block").selectExpr(
        "*", all_tiles, "false AS is_guest"
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return shingling.links_in_tile(tile)

    return (
        probe_side.unionByName(build_side)
        .join(texts.select("doc", "text"), "doc")
        .select("block", "tile", "is_guest", "label", "text")
        .groupBy("block", "tile")
        .applyInArrow(find_tile_links, "a bigint, b bigint")
    )


def _with_components(docs: DataFrame, links: DataFrame) -> DataFrame:
    labels = label_components(staged(links, "links")).withColumnRenamed("node", "doc")
    canonical_ids = staged(
        labels.groupBy("label").agg(F.min("doc").alias("first")), "components"
    )
    duplicates = staged(
        _join_lookup(labels, canonical_ids, "label")
        .where("doc != first")
        .select("doc", "first"),
        "members",
    )
    return docs.join(broadcast_if_small(duplicates), "doc", "left").selectExpr(
        "doc AS doc_id",
        "n_shingles",
        "coalesce(first, doc) AS component_id",
        "first IS NULL AS kept",
    )
