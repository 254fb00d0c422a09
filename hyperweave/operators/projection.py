"""Clique expansion of a hypergraph and the measures built on it.

Every pair of members of a group (vertices of a hyperedge) becomes an edge of
the projection. A group of size k yields k(k - 1)/2 pairs, so one very large
group can dominate a whole job. The pair generator therefore salts large
groups: a group above ``hot_size`` members is split into ``ceil(size /
hot_size)`` buckets on its left side and its right side is replicated to each
bucket, so its pairs are produced by that many tasks instead of one. Nothing
is dropped or capped; small groups take a single bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hyperweave.operators.scalars import bounded_frame, side_by_side

DEFAULT_HOT_SIZE = 1024


def member_pairs(
    links: DataFrame,
    group: str = "hyperedge_id",
    member: str = "vertex_id",
    hot_size: int = DEFAULT_HOT_SIZE,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``(group, src, dst, *carry)`` for every group and pair of its members, ``src < dst``.

    ``links`` must hold each (group, member) once. A pair sharing several
    groups appears once per group; callers aggregate it as they need.
    ``carry`` columns must be constant within a group.
    """
    sizes = links.groupBy(group).agg(F.count("*").alias("_size"))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(hot_size))).cast("int")
    sized = links.join(sizes, group).withColumn("_buckets", buckets)
    left = sized.select(
        F.col(group),
        F.col(member).alias("src"),
        F.pmod(F.xxhash64(member), F.col("_buckets")).cast("int").alias("_salt"),
        *carry,
    )
    right = sized.select(
        F.col(group),
        F.col(member).alias("dst"),
        F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_salt"),
    )
    return (
        left.join(right, [group, "_salt"])
        .where(F.col("src") < F.col("dst"))
        .select(group, "src", "dst", *carry)
    )


def project_pairs(incidence: DataFrame, hot_size: int = DEFAULT_HOT_SIZE) -> DataFrame:
    """``(src, dst)``: one row per unordered pair of vertices sharing a hyperedge."""
    return member_pairs(incidence, hot_size=hot_size).select("src", "dst").distinct()


def shared_counts(incidence: DataFrame, hot_size: int = DEFAULT_HOT_SIZE) -> DataFrame:
    """``(src, dst, shared)``: hyperedges each co-member pair has in common."""
    return member_pairs(incidence, hot_size=hot_size).groupBy("src", "dst").agg(F.count("*").alias("shared"))


def meeting_pairs(incidence: DataFrame, hot_size: int = DEFAULT_HOT_SIZE) -> DataFrame:
    """``(src, dst, shared, met)``: :func:`shared_counts` with one of the hyperedges that each pair shares."""
    pairs = member_pairs(incidence, hot_size=hot_size).groupBy("src", "dst")
    return pairs.agg(F.count("*").alias("shared"), F.min("hyperedge_id").alias("met"))


def strongest_pairs(incidence: DataFrame, vertex_degrees: DataFrame, k: int, probe: int = 500) -> DataFrame:
    """``(src, dst, shared)`` of all pairs that share as many hyperedges as the ``k``-th strongest, or more.

    The pairs among the ``probe`` vertices of highest degree give a bound t: at
    least ``k`` pairs share t hyperedges. Two vertices that do so meet in one of
    their first d - t + 1 hyperedges, d being a vertex's degree, whatever common
    order the hyperedges have. With small ones first, only those few are expanded
    to pairs; large hyperedges, which make the most pairs, are hardly touched.
    """
    best = bounded_frame(vertex_degrees.orderBy(F.desc("degree"), "id").limit(probe).select(F.col("id").alias("vertex_id")), probe)
    known = shared_counts(incidence.join(best, "vertex_id", "left_semi")).orderBy(F.desc("shared")).limit(k).agg(F.min("shared"), F.count("*")).first()
    least = known[0] if known[1] == k else 1
    return verified_pairs(incidence, candidate_pairs(incidence, vertex_degrees, least), least)


def candidate_pairs(incidence: DataFrame, vertex_degrees: DataFrame, least: int) -> DataFrame:
    """``(src, dst)``: pairs that may share ``least`` hyperedges, no such pair left out."""
    sizes = incidence.groupBy("hyperedge_id").agg(F.count("*").alias("size"))
    degrees = vertex_degrees.where(F.col("degree") >= least).select(F.col("id").alias("vertex_id"), "degree")
    place = F.row_number().over(Window.partitionBy("vertex_id").orderBy("size", "hyperedge_id"))
    placed = incidence.join(degrees, "vertex_id").join(sizes, "hyperedge_id").withColumn("place", place)
    first = placed.where(F.col("place") <= F.col("degree") - least + 1).select("vertex_id", "hyperedge_id")
    return member_pairs(first).select("src", "dst").distinct()


def verified_pairs(incidence: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """``(src, dst, shared)`` of the given pairs that share at least ``least`` hyperedges."""
    of_src = incidence.select(F.col("vertex_id").alias("src"), "hyperedge_id")
    of_dst = incidence.select(F.col("vertex_id").alias("dst"), "hyperedge_id")
    common = pairs.join(of_src, "src").join(of_dst, ["dst", "hyperedge_id"])
    return common.groupBy("src", "dst").agg(F.count("*").alias("shared")).where(F.col("shared") >= least)


def linked_hyperedges(incidence: DataFrame) -> DataFrame:
    """One row ``pairs``: how many pairs of hyperedges have a vertex in common, none of them listed.

    A vertex of degree d joins d(d - 1)/2 pairs. That counts a pair once for every
    vertex it has in common, so the pairs with two or more, which are few even where
    some vertices are in very many hyperedges, are found and taken off again.
    """
    dual = incidence.select(F.col("hyperedge_id").alias("vertex_id"), F.col("vertex_id").alias("hyperedge_id"))
    sizes = dual.groupBy(F.col("vertex_id").alias("id")).agg(F.count("*").alias("degree"))
    closer = verified_pairs(dual, candidate_pairs(dual, sizes, 2), 2)
    none = F.lit(0).cast("long")
    joined = incidence.groupBy("vertex_id").agg(F.count("*").alias("d")).agg(F.coalesce(F.sum(F.expr("d * (d - 1) div 2")), none).alias("joined"))
    again = closer.agg(F.coalesce(F.sum(F.col("shared") - 1), none).alias("again"))
    return side_by_side(joined, again).select((F.col("joined") - F.col("again")).alias("pairs"))


def pair_overlap(incidence: DataFrame, vertex_degrees: DataFrame, hot_size: int = DEFAULT_HOT_SIZE) -> DataFrame:
    """``(src, dst, shared, jaccard)`` with jaccard = shared / (deg src + deg dst - shared)."""
    return with_jaccard(shared_counts(incidence, hot_size), vertex_degrees)


def with_jaccard(shared: DataFrame, vertex_degrees: DataFrame) -> DataFrame:
    """Add the Jaccard overlap of the two vertices' hyperedge sets to ``(src, dst, shared)``."""
    deg = vertex_degrees.select("id", "degree")
    s = deg.select(F.col("id").alias("src"), F.col("degree").alias("_ds"))
    d = deg.select(F.col("id").alias("dst"), F.col("degree").alias("_dd"))
    return (
        shared
        .join(s, "src")
        .join(d, "dst")
        .select(
            "src",
            "dst",
            "shared",
            (F.col("shared") / (F.col("_ds") + F.col("_dd") - F.col("shared"))).alias("jaccard"),
        )
    )


def endpoint_counts(pairs: DataFrame) -> DataFrame:
    """``(id, degree)`` for every vertex that is an end of some pair."""
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count("*").alias("degree"))


def projection_degrees(pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(id, degree)``: distinct co-members of every vertex, 0 when isolated."""
    return (
        vertices.select("id")
        .join(endpoint_counts(pairs), "id", "left")
        .select("id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))
    )


def density(n: DataFrame, m: DataFrame) -> DataFrame:
    """``(n, m, density)`` from one-row counts: 2m / (n(n - 1)), 0 when n <= 1."""
    both = side_by_side(n, m)
    nn = F.col("n").cast("double")
    return both.select(
        "n", "m", F.when(F.col("n") <= 1, F.lit(0.0)).otherwise(2.0 * F.col("m") / (nn * (nn - 1.0))).alias("density")
    )
