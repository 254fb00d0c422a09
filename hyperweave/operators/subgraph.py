"""Neighbourhoods, induced subgraphs and within-side ranks.

Node sets come as any table. A caller that has checked a set's size passes it
with a broadcast hint, as :func:`~hyperweave.operators.scalars.bounded_frame`
gives it; then the incidence table is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hyperweave.operators.model import HYPEREDGE_SIDE, VERTEX_SIDE


def neighbors_of(incidence: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, neighbor)``: the hyperedges of each vertex in the set ``ids``."""
    chosen = ids.select(F.col("id").alias("vertex_id"))
    return incidence.join(chosen, "vertex_id", "left_semi").select(
        F.col("vertex_id").alias("id"), F.col("hyperedge_id").alias("neighbor")
    )


def first_k_neighbors(neighbors: DataFrame, k: int = 4) -> DataFrame:
    """At most ``k`` neighbours per id, the smallest first (binary order).

    ``row_number() <= k`` is planned as a per-group limit applied before the
    shuffle, so a vertex with many hyperedges sends only ``k`` rows per task.
    """
    w = Window.partitionBy("id").orderBy("neighbor")
    return neighbors.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).drop("_n")


def union_nodes(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct ids of two node sets."""
    return a.select("id").union(b.select("id")).distinct()


def except_nodes(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` whose id is not in ``b``."""
    return a.join(b.select("id"), "id", "left_anti")


def induced_links(incidence: DataFrame, node_ids: DataFrame) -> DataFrame:
    """``(vertex_id, hyperedge_id)``: links with both ends in a node set."""
    n = node_ids.select("id")
    return incidence.join(
        n.select(F.col("id").alias("vertex_id")), "vertex_id", "left_semi"
    ).join(n.select(F.col("id").alias("hyperedge_id")), "hyperedge_id", "left_semi").select(
        "vertex_id", "hyperedge_id"
    )


def side_rank(top_ids: DataFrame, chosen: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, side, degree, rank, position)`` of a hub subgraph's nodes.

    Nodes are the top vertices (side 0) and the chosen hyperedges (side 1);
    degree counts subgraph links; rank is 1-based by degree descending, ties
    to the smallest id; position = (rank - 1) / max(n - 1, 1) per side. The
    subgraph is bounded by the top-k size, so the two window partitions are small.
    """
    nodes = top_ids.select("id", F.lit(VERTEX_SIDE).alias("side")).union(
        chosen.select(F.col("neighbor").alias("id"), F.lit(HYPEREDGE_SIDE).alias("side"))
    ).distinct()
    ends = links.select(F.col("vertex_id").alias("id"), F.lit(VERTEX_SIDE).alias("side")).union(
        links.select(F.col("hyperedge_id").alias("id"), F.lit(HYPEREDGE_SIDE).alias("side"))
    )
    deg = ends.groupBy("id", "side").agg(F.count("*").alias("degree"))
    ranked = nodes.join(deg, ["id", "side"], "left").select(
        "id", F.col("side").cast("int").alias("side"), F.coalesce("degree", F.lit(0)).cast("long").alias("degree")
    )
    by_side = Window.partitionBy("side").orderBy(F.desc("degree"), F.asc("id"))
    whole_side = Window.partitionBy("side")
    return ranked.select(
        "id",
        "side",
        "degree",
        F.row_number().over(by_side).alias("rank"),
        F.count("*").over(whole_side).alias("_n"),
    ).select(
        "id",
        "side",
        "degree",
        F.col("rank").cast("int").alias("rank"),
        ((F.col("rank") - 1) / F.greatest(F.col("_n") - 1, F.lit(1))).cast("double").alias("position"),
    )
