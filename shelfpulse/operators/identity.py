"""Entity resolution for items that represent the same product under different SKUs and barcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from shelfpulse.functions.identifiers import is_valid_barcode
from shelfpulse.operators.joins import lookup_join
from shelfpulse.schemas import ITEM_KEY
from shelfpulse.session import new_work_path
from shelfpulse.sources.exports import export_table


def assign_identity_groups(products: DataFrame) -> DataFrame:
    """Label each item with the minimum key and the size of its identity group.

    Items are linked transitively by a shared SKU or a shared valid barcode. Each SKU gets an edge only to the
    minimum SKU of each of its barcodes, so a widely shared barcode does not create a quadratic number of edges.
    """
    items = products.select(*ITEM_KEY)
    barcoded_items = items.where(is_valid_barcode())
    min_skus = barcoded_items.groupBy("ean").agg(F.min("sku").alias("lower"))
    edges = (
        lookup_join(barcoded_items, min_skus, ["ean"])
        .where("sku <> lower")
        .select(col("sku").alias("node"), "lower")
    )
    roots = connected_components(edges).withColumnRenamed("node", "sku")
    members = lookup_join(items, roots, ["sku"], "left").select(
        *ITEM_KEY, coalesce("lower", "sku").alias("group_sku")
    )
    groups = members.groupBy("group_sku").agg(
        F.min(struct(*ITEM_KEY))["ean"].alias("group_ean"),
        count("*").alias("group_size"),
    )
    return lookup_join(members, groups, ["group_sku"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce `node` -> `lower` edges to one edge from each non-root node to the minimum node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (SoCC 2014). The edge count never grows, and the number of iterations grows logarithmically with path length.
    """

    # A checkpoint would propagate Spark's size estimate, whose digit count multiplies each iteration until planning stalls.
    def truncate_lineage(df: DataFrame) -> DataFrame:
        return export_table(df, new_work_path(df.sparkSession, "edges"))

    edges = truncate_lineage(edges.distinct())
    while not _is_star_forest(edges):
        edges = truncate_lineage(_small_star(_large_star(edges)))
    return edges


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Incrementally update `connected_components` output with new `edges`, iterating only over cross-component edges."""

    def replace_with_root(df: DataFrame, endpoint: str, roots: DataFrame) -> DataFrame:
        joined = lookup_join(
            df,
            roots.select(col("node").alias(endpoint), col("lower").alias("root")),
            [endpoint],
            "left",
        )
        return joined.withColumn(endpoint, coalesce("root", endpoint)).drop("root")

    cross_edges = replace_with_root(
        replace_with_root(edges, "node", components), "lower", components
    ).where("node <> lower")
    merged = connected_components(
        cross_edges.selectExpr(
            "greatest(node, lower) AS node", "least(node, lower) AS lower"
        )
    )
    return (
        components
        if merged.isEmpty()
        else replace_with_root(components, "lower", merged).unionByName(merged)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, lower, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("pointing"), count("*").alias("degree")
    )
    return degrees.where("pointing > 0 AND degree > 1").isEmpty()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `lower` endpoint with that endpoint's lowest neighbour, if it has a lower one."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("node", "lower")
    return lookup_join(edges, min_neighbours, ["lower"], "left").select(
        "node", coalesce("lowest", "lower").alias("lower")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its lowest neighbour."""
    source_node = when(col("lower") == col("lowest"), col("node")).otherwise(
        col("lower")
    )
    joined = lookup_join(edges, _lowest_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("lowest").alias("lower")
    ).distinct()
