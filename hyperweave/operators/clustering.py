"""Triangles and clustering coefficients of the projection.

Triangles use degree ordering: each projection edge points from its lower to
its higher ``(degree, id)`` end, and a pair of out-edges of one vertex is a
triangle when its two far ends are linked. Each triangle is found exactly once
and a vertex's out-degree is at most sqrt(2m), which bounds the work of hubs
(Suri and Vassilvitskii, WWW 2011).

Every edge names a hyperedge in which its ends meet. Far ends that the vertex
meets in the same one are linked by it, so only those from different ones have to
be looked up among the edges. Large hyperedges make nearly all triangles and none
of these lookups. Triangles may span three different hyperedges, so they are
counted on the projection, never derived from hyperedge sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hyperweave.operators.projection import DEFAULT_HOT_SIZE, member_pairs


def oriented_edges(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """``(u, v, du, dv, met)``: each pair of ``src, dst, met`` once, from lower to higher ``(degree, id)``."""
    ds = degrees.select(F.col("id").alias("src"), F.col("degree").alias("_ds"))
    dd = degrees.select(F.col("id").alias("dst"), F.col("degree").alias("_dd"))
    e = pairs.join(ds, "src").join(dd, "dst")
    src_first = F.struct(F.col("_ds"), F.col("src")) < F.struct(F.col("_dd"), F.col("dst"))
    return e.select(
        F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("u"),
        F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("v"),
        F.when(src_first, F.col("_ds")).otherwise(F.col("_dd")).alias("du"),
        F.when(src_first, F.col("_dd")).otherwise(F.col("_ds")).alias("dv"),
        "met",
    )


def triangles(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """``(a, b, c)``: every triangle of the projection, once."""
    return triangles_of_oriented(oriented_edges(pairs, degrees))


def triangles_of_oriented(e: DataFrame, hot_size: int = DEFAULT_HOT_SIZE) -> DataFrame:
    """Triangles ``(a, b, c)`` from degree-oriented edges ``(u, v, du, dv, met)``.

    They come from the salted pair generator, so a vertex with many out-edges
    spreads its triangles over several tasks.
    """
    out = e.select(F.struct("u", "met").alias("at"), F.struct("dv", "v").alias("far"))
    together = member_pairs(out, group="at", member="far", hot_size=hot_size).select(
        F.col("at.u").alias("a"), F.col("src.v").alias("b"), F.col("dst.v").alias("c")
    )
    return together.unionByName(spread_triangles(e))


def spread_triangles(e: DataFrame) -> DataFrame:
    """``(a, b, c)``: the triangles whose ``a`` meets the other two in different hyperedges.

    At least one of these two is outside the hyperedge in which ``a`` meets the
    most far ends, so pairs from within that one are never formed.
    """
    met = e.groupBy("u", "met").agg(F.count("*").alias("n")).groupBy("u")
    main = met.agg(F.max(F.struct("n", "met")).alias("_main"), F.count("*").alias("_met")).where("_met > 1").select("u", F.col("_main.met").alias("main"))
    far = F.struct("dv", "v")
    aside = e.join(main, "u").where("met != main").select("u", "main", F.col("met").alias("_met"), far.alias("x"))
    wedges = aside.join(e.select("u", "met", far.alias("y")), "u").where("met != _met and (met = main or x < y)")
    ends = wedges.select("u", F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).select(F.col("u").alias("a"), F.col("x.v").alias("b"), F.col("y.v").alias("c"))
    closing = e.select(F.col("u").alias("b"), F.col("v").alias("c"))
    return ends.join(closing, ["b", "c"], "left_semi").select("a", "b", "c")


def triangle_counts(e: DataFrame) -> DataFrame:
    """``(id, triangles)`` for vertices in at least one triangle of degree-oriented edges.

    The n far ends that a vertex meets in one hyperedge make n(n - 1)/2 triangles
    with it, each far end being in n - 1 of them; these are not listed one by one.
    """
    others = F.count("*").over(Window.partitionBy("u", "met")) - 1
    met = e.select("u", "v", "met").repartition("u").select("u", "v", others.alias("n")).where("n > 0")
    # Each triangle of u shows at two of its far ends, so all counts are doubled until the end.
    near = met.select(F.explode(F.array(F.struct(F.col("u").alias("id"), "n"), F.struct(F.col("v").alias("id"), (2 * F.col("n")).alias("n")))).alias("_c")).select("_c.id", "_c.n")
    spread = spread_triangles(e).select(F.explode(F.array("a", "b", "c")).alias("id"), F.lit(2).cast("long").alias("n"))
    return near.unionByName(spread).groupBy("id").agg(F.expr("sum(n) div 2").alias("triangles"))


def local_clustering(vertices: DataFrame, proj_degrees: DataFrame, counts: DataFrame) -> DataFrame:
    """``(id, degree, triangles, coefficient)`` for every vertex; 0 when degree < 2."""
    d = F.col("degree").cast("double")
    return (
        vertices.select("id")
        .join(proj_degrees, "id", "left")
        .join(counts, "id", "left")
        .select(
            "id",
            F.coalesce("degree", F.lit(0)).cast("long").alias("degree"),
            F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"),
        )
        .withColumn(
            "coefficient",
            F.when(F.col("degree") < 2, F.lit(0.0)).otherwise(2.0 * F.col("triangles") / (d * (d - 1.0))),
        )
    )


def bipartite_clustering(vertices: DataFrame, overlap: DataFrame) -> DataFrame:
    """``(id, coefficient)``: mean Jaccard overlap with each co-member; 0 with none.

    This is Latapy, Magnien and Del Vecchio's 'dot' coefficient for the vertex
    side of a two-mode network (Social Networks, 2008).
    """
    both = overlap.select(F.explode(F.array("src", "dst")).alias("id"), "jaccard")
    mean = both.groupBy("id").agg(F.avg("jaccard").alias("coefficient"))
    return (
        vertices.select("id")
        .join(mean, "id", "left")
        .select("id", F.coalesce("coefficient", F.lit(0.0)).alias("coefficient"))
    )
