"""Connected components by alternating large-star and small-star rounds.

Plain label propagation needs one round per hop of the deepest component.
Large-star / small-star (Kiveris et al., "Connected components in MapReduce
and beyond", SoCC 2014) rewires the edge set towards a star around each
component's smallest node and converges in a number of rounds logarithmic in
the size, whatever the depth.

Every step is one ``groupBy().min()`` whose result is written as a table,
followed by one join of two written tables. Both join sides are then plain
shuffles of scans, so adaptive execution can split the label that the giant
component's edges share. Written tables also keep the lineage one step long:
a lost executor costs part of one step, not the loop. Tables are deleted once
the next round no longer reads them.

Both steps leave an edge set unchanged exactly when it is a star forest
(every node links to at most one smaller node, and no such centre has a
smaller neighbour itself), so the loop stops when one aggregation over the
edges finds no node breaking that shape. It raises at the round limit instead
of returning partial labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperweave.session import remove_scratch, scratch_dir

DEFAULT_MAX_ROUNDS = 64


class ComponentsDidNotConverge(RuntimeError):
    """Raised when the round limit is reached before the edge set is stable."""


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).where(F.col("a") != F.col("b")).distinct()


def smaller_min(e: DataFrame) -> DataFrame:
    """``(b, m)``: for every node with a smaller neighbour, the smallest one."""
    return e.groupBy("b").agg(F.min("a").alias("m"))


def large_star(e: DataFrame, m: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to m(u) = min(u, its neighbours)."""
    return (
        e.join(m.select(F.col("b").alias("a"), "m"), "a", "left")
        .select(F.coalesce("m", "a").alias("a"), "b")
        .distinct()
    )


def small_star(e: DataFrame, m: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    linked = e.join(m, "b").select(
        F.explode(
            F.array(
                F.struct(F.col("m").alias("a"), F.col("a").alias("b")),
                F.struct(F.col("m").alias("a"), F.col("b").alias("b")),
            )
        ).alias("e")
    )
    return linked.select("e.a", "e.b").where(F.col("a") != F.col("b")).distinct()


def is_star_forest(e: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour and centres have none."""
    roles = e.select(F.col("a").alias("id"), F.lit(1).alias("centre"), F.lit(0).alias("leaf")).unionByName(
        e.select(F.col("b").alias("id"), F.lit(0).alias("centre"), F.lit(1).alias("leaf"))
    )
    per_node = roles.groupBy("id").agg(F.max("centre").alias("centre"), F.sum("leaf").alias("leaf"))
    broken = per_node.where((F.col("leaf") > 1) | ((F.col("centre") == 1) & (F.col("leaf") > 0)))
    return broken.isEmpty()


def component_labels(
    nodes: DataFrame, edges: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS
) -> DataFrame:
    """``(id, component)`` for every node: the smallest id of its component.

    ``nodes`` has an ``id`` column; ``edges`` has ``src, dst`` (undirected).
    Nodes without edges are their own component.
    """
    spark = nodes.sparkSession
    base = scratch_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    e, edge_table = written(_canonical(edges), "edges"), "edges"
    rounds = 0
    while not is_star_forest(e):
        if rounds == max_rounds:
            raise ComponentsDidNotConverge(f"edge set still changing after {max_rounds} rounds")
        rounds += 1
        used = [edge_table]
        for step, rewire in (("large", large_star), ("small", small_star)):
            least, edge_table = f"{step}-min-{rounds}", f"{step}-{rounds}"
            e = written(rewire(e, written(smaller_min(e), least)), edge_table)
            used += [least, edge_table]
        for table in used[:-1]:
            remove_scratch(f"{base}/{table}")
    labels = smaller_min(e).select(F.col("b").alias("id"), F.col("m").alias("_label"))
    return (
        nodes.select("id")
        .join(labels, "id", "left")
        .select("id", F.coalesce("_label", "id").alias("component"))
    )


def induced_components(nodes: DataFrame, edges: DataFrame, ids: DataFrame) -> DataFrame:
    """One row ``components``: components of the subgraph induced by the node set ``ids``."""
    keep = ids.select("id").distinct()
    sub_nodes = nodes.select("id").join(keep, "id", "left_semi")
    sub_edges = edges.join(keep.select(F.col("id").alias("src")), "src", "left_semi").join(
        keep.select(F.col("id").alias("dst")), "dst", "left_semi"
    )
    return component_labels(sub_nodes, sub_edges).agg(F.count_distinct("component").alias("components"))
