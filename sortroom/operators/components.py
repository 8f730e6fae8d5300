"""Connected components of rows that share a value, directly or transitively."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, min_by, when, xxhash64

from sortroom.operators.skew import join_lookup, with_group_aggregates
from sortroom.storage import staged


def with_connected_components(
    df: DataFrame, id_column: str, links_column: str
) -> DataFrame:
    """Add ``group_id``, which identifies each row's connected component over shared link values.

    ``id_column`` is a unique bigint and ``links_column`` is an array whose null elements are ignored.
    ``df`` is read several times, so it should be materialized. Rows that share a link are connected
    to the one with the minimum id rather than pairwise, which keeps the edge count linear in the row count.
    """
    node_links = df.select(
        col(id_column).alias("a"), explode(links_column).alias("link")
    ).dropna()
    edges = with_group_aggregates(
        node_links, ["link"], F.min("a").alias("b"), spread_by=["a"]
    )
    labels = label_components(staged(edges.where("a != b").select("a", "b"), "edges"))
    labelled = df.join(labels.withColumnRenamed("node", id_column), id_column, "left")
    return labelled.withColumn("group_id", coalesce("label", id_column)).drop("label")


def label_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the materialized edges ``a``-``b`` to a ``label``, its component's representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into a nearby node with a low hash. Each iteration removes a
    constant fraction of the nodes regardless of topology, and fully contracts a star of any size.
    """
    label_mappings = []
    while not label_mappings or not edges.isEmpty():
        mapping = staged(
            _min_within_two_hops(edges, seed=len(label_mappings)), "merges"
        )
        label_mappings.append(mapping)
        edges = staged(_contract_edges(edges, mapping), "edges")

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        resolved = join_lookup(
            mapping, labels.toDF("label", "final_label"), ["label"], spread_by=["node"]
        )
        labels = staged(
            resolved.selectExpr("node", "coalesce(final_label, label) AS label"),
            "labels",
        )
    return labels


def _min_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its min-hash neighbour, or that node's min-hash neighbour if its hash is lower."""

    def node_hash(column_name: str) -> Column:
        return xxhash64(lit(seed), column_name)

    adjacency = edges.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    first_hops = staged(
        adjacency.groupBy("node").agg(
            min_by("other", node_hash("other")).alias("near")
        ),
        "steps",
    )
    two_hops = join_lookup(
        first_hops, first_hops.toDF("near", "far"), ["near"], spread_by=["node"]
    )
    label = when(node_hash("far") < node_hash("near"), col("far")).otherwise(
        col("near")
    )
    return two_hops.select("node", label.alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its label, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = join_lookup(
            edges,
            labels.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            spread_by=["a", "b"],
        )
    remaining = edges.where("new_a != new_b")
    return remaining.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
