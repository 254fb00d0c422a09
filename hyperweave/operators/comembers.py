"""Measures of the projection that don't list every pair of members.

A vertex of a single hyperedge meets exactly the other members of that one, and all
of them meet each other. What it adds to anybody's co-members, triangles and overlaps
follows from how many such vertices a hyperedge has. Most vertices of large sparse
hypergraphs are of this kind. So pairs are formed only among vertices of several
hyperedges, which can meet more than once or close triangles across hyperedges.

These vertices are numbered by how many members they meet, repeats counted. Each pair
then points from the lower to the higher number as triangles need it, and no vertex
has more than sqrt(2m) pairs that start there, m being all meetings.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hyperweave.operators import clustering as cl
from hyperweave.operators.numbering import NumberedGraph, numbered
from hyperweave.operators.projection import endpoint_counts, meeting_pairs, member_pairs, with_jaccard
from hyperweave.session import written


class CoMembers:
    """Co-members, triangles and clustering of every vertex of a numbered graph."""

    def __init__(self, h: NumberedGraph):
        self.h = h
        self.vertices = h.vertices()
        links = h.incidence.join(self.vertices.select(F.col("id").alias("vertex_id"), "degree"), "vertex_id")
        once = F.col("degree") == 1
        sizes = links.groupBy("hyperedge_id").agg(
            (F.count("*") - 1).alias("others"), F.count_if(once).alias("single"), F.sum(F.when(~once, 1 / F.col("degree")).otherwise(0.0)).alias("several")
        )
        members = written(links.join(sizes, "hyperedge_id"), "members")
        closed = F.expr("others * (others - 1) div 2")
        apart = F.expr("(others - single) * (others - single - 1) div 2")
        self.known = written(
            members.groupBy(F.col("vertex_id").alias("id")).agg(
                F.sum("others").alias("meetings"),
                F.sum(F.when(once, F.col("others")).otherwise(F.col("single"))).alias("met"),
                F.sum(F.when(once, closed).otherwise(closed - apart)).alias("closed"),
                F.sum(F.when(once, F.col("single") - 1 + F.col("several")).otherwise(F.col("single") / F.col("degree"))).alias("overlap"),
                F.first("degree").alias("degree"),
            ),
            "known-members",
        )
        self.numbers = numbered(self.known.where("degree > 1").select("id", "degree", "meetings"), "meetings", "id")
        several = members.where(~once).join(self.numbers.select(F.col("id").alias("vertex_id"), "number"), "vertex_id")
        self.pairs = written(meeting_pairs(several.select(F.col("number").alias("vertex_id"), "hyperedge_id")), "pairs")

    def _with(self, column: str, more: DataFrame) -> DataFrame:
        """``(id, column)``: what is known of each vertex plus what its ``number`` has in ``more``."""
        found = self.numbers.select("id", "number").join(more.withColumnRenamed("id", "number"), "number").drop("number")
        return self.known.select("id", column).unionByName(found).groupBy("id").agg(F.sum(column).alias(column))

    @cached_property
    def degrees(self) -> DataFrame:
        """``(id, degree)``: distinct co-members of every vertex, 0 when isolated."""
        met = self._with("met", endpoint_counts(self.pairs).withColumnRenamed("degree", "met"))
        return written(self.vertices.select("id").join(met, "id", "left").select("id", F.coalesce("met", F.lit(0)).cast("long").alias("degree")), "projection-degrees")

    def pair_count(self) -> DataFrame:
        """One row ``pairs``; each pair is counted at both ends."""
        return self.degrees.agg(F.expr("coalesce(sum(degree), 0L) div 2").alias("pairs"))

    def triangle_counts(self) -> DataFrame:
        """``(id, triangles)`` for every vertex of some hyperedge."""
        e = self.pairs.select(F.col("src").alias("u"), F.col("dst").alias("v"), F.col("dst").alias("dv"), F.col("met"))
        return self._with("closed", cl.triangle_counts(e).withColumnRenamed("triangles", "closed")).withColumnRenamed("closed", "triangles")

    def local_clustering(self) -> DataFrame:
        return cl.local_clustering(self.vertices, self.degrees, self.triangle_counts())

    def bipartite_clustering(self) -> DataFrame:
        """``(id, coefficient)``: mean Jaccard overlap with each co-member; 0 with none."""
        overlap = with_jaccard(self.pairs, self.numbers.select(F.col("number").alias("id"), "degree"))
        ends = overlap.select(F.explode(F.array("src", "dst")).alias("id"), "jaccard").groupBy("id").agg(F.sum("jaccard").alias("overlap"))
        sums = self._with("overlap", ends)
        return self.degrees.join(sums, "id", "left").select("id", F.coalesce(F.try_divide("overlap", "degree"), F.lit(0.0)).alias("coefficient"))


def meetings_by_time(links: DataFrame, time: str, within: tuple[str, ...] = (), records: str | None = None) -> tuple[DataFrame, DataFrame]:
    """What members meet at each ``time``: ``(member, time, met)`` by formula, and ``(src, dst, time, before)`` as pairs.

    ``links`` has ``member, record`` and the record's ``time``, never null, each link once. A
    member of one record only, or of one for each value of ``within``, meets everybody
    there once. The first table has every member at each of its times and counts the
    meetings that have such a member on either side, and the member's records if they
    are given a column name. The second has the other pairs, once for each time, with
    the last time ``before`` that, null where the two first meet.
    """
    lone = links.groupBy("member", *within).agg((F.count("*") == 1).alias("_once"))
    placed = written(links.join(lone, ["member", *within]).select("member", "record", time, "_once"), "placed-members")
    sizes = placed.groupBy("record").agg((F.count("*") - 1).alias("_others"), F.count_if("_once").alias("_single"))
    met = F.sum(F.when(F.col("_once"), F.col("_others")).otherwise(F.col("_single"))).alias("met")
    counts = [F.count("*").alias(records)] if records else []
    known = placed.join(sizes, "record").groupBy("member", time).agg(*counts, met)
    pairs = member_pairs(placed.where(~F.col("_once")), group="record", member="member", carry=(time,)).select("src", "dst", time)
    # Repeated meetings of a pair are neighbours in this order, so no table of all pairs is held to find them.
    before = F.lag(time).over(Window.partitionBy("src", "dst").orderBy(time))
    return known, pairs.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col(time)))
