"""The hypergraph data model and its construction.

A :class:`Hypergraph` is three DataFrames:

* ``vertex_rows``   ``(id, name)``  listed vertices, possibly repeated rows
* ``hyperedge_rows`` ``(id, title)`` listed hyperedges, possibly repeated rows
* ``incidence``     ``(vertex_id, hyperedge_id)`` distinct links

Its node sets are the listed ids plus every link endpoint, so a dangling link
adds an unlisted node instead of being lost. Degrees, names and the ``listed``
flag of each node come from one aggregation over the union of node rows and
links, which costs a single shuffle per side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperweave.functions.ids import HYPEREDGE_PREFIX, VERTEX_PREFIX, content_id, incidence_id
from hyperweave.operators.cleaning import cap_records, clean_publications
from hyperweave.session import written

VERTEX_SIDE = 0
HYPEREDGE_SIDE = 1


@dataclass(frozen=True)
class Hypergraph:
    vertex_rows: DataFrame
    hyperedge_rows: DataFrame
    incidence: DataFrame

    def stored(self) -> Hypergraph:
        """The same graph with its distinct links computed once, for several uses."""
        return Hypergraph(self.vertex_rows, self.hyperedge_rows, written(self.incidence, "incidence"))

    def vertices(self) -> DataFrame:
        """``(id, name, listed, degree)`` for every vertex, unlinked ones with degree 0."""
        return _side_table(self.vertex_rows, "name", self.incidence, "vertex_id")

    def hyperedges(self) -> DataFrame:
        """``(id, title, listed, degree)`` for every hyperedge; degree = distinct members."""
        return _side_table(self.hyperedge_rows, "title", self.incidence, "hyperedge_id")

    def nodes(self) -> DataFrame:
        """Both sides as ``(id, side, name, title, listed, degree)``."""
        v = self.vertices().select(
            "id", F.lit(VERTEX_SIDE).alias("side"), "name", F.lit(None).cast("string").alias("title"), "listed", "degree"
        )
        h = self.hyperedges().select(
            "id", F.lit(HYPEREDGE_SIDE).alias("side"), F.lit(None).cast("string").alias("name"), "title", "listed", "degree"
        )
        return v.unionByName(h)


def _side_table(rows: DataFrame, attr: str, incidence: DataFrame, link_col: str) -> DataFrame:
    listed = rows.select(
        F.col("id"), F.col(attr), F.lit(True).alias("listed"), F.lit(0).cast("long").alias("n")
    )
    linked = incidence.select(
        F.col(link_col).alias("id"), F.lit(None).cast("string").alias(attr), F.lit(False).alias("listed"), F.lit(1).cast("long").alias("n")
    )
    return (
        listed.unionByName(linked)
        .groupBy("id")
        .agg(F.min(attr).alias(attr), F.max("listed").alias("listed"), F.sum("n").alias("degree"))
    )


def from_property_tables(author_nodes: DataFrame, paper_nodes: DataFrame, authored_edges: DataFrame) -> Hypergraph:
    """The graph H of an exported property graph.

    Repeated node rows and repeated links collapse; edge ids and labels are
    ignored, so an ``authors`` label counts as ``author``; link endpoints missing
    from the node tables become unlisted nodes. Links are dealt out by vertex, so
    that joining them with vertices afterwards doesn't move them again.
    """
    return Hypergraph(
        vertex_rows=author_nodes.select(F.col("node_id").alias("id"), "name"),
        hyperedge_rows=paper_nodes.select(F.col("node_id").alias("id"), "title"),
        incidence=authored_edges.select(
            F.col("from_id").alias("vertex_id"), F.col("to_id").alias("hyperedge_id")
        ).repartition("vertex_id").distinct(),
    )


def explode_members(records: DataFrame) -> DataFrame:
    """One row per record and member occurrence: ``hyperedge_id, key, vertex_id, name``."""
    return records.select(
        content_id(HYPEREDGE_PREFIX, "key").alias("hyperedge_id"),
        "key",
        F.explode("members").alias("name"),
    ).select("hyperedge_id", "key", content_id(VERTEX_PREFIX, "name").alias("vertex_id"), "name")


def build_vertices(records: DataFrame, *also: str) -> DataFrame:
    """``(id, name)``: one row per distinct member name (exact, case-sensitive).

    Columns of the records named in ``also`` stay with the rows, here and in the other tables.
    """
    names = records.select(F.explode("members").alias("name"), *also).distinct()
    return names.select(content_id(VERTEX_PREFIX, "name").alias("id"), "name", *also)


def build_hyperedges(records: DataFrame, *also: str) -> DataFrame:
    """``(id, key, title, year, venue)``: one row per record (keys are unique)."""
    return records.select(
        content_id(HYPEREDGE_PREFIX, "key").alias("id"), "key", "title", "year", "venue", *also
    )


def build_incidence(records: DataFrame, *also: str) -> DataFrame:
    """``(id, vertex_id, hyperedge_id)``: one row per distinct member-record link.

    Keys are unique after cleaning, so de-duplicating names inside each record
    is enough: no shuffle is needed.
    """
    links = records.select(
        content_id(HYPEREDGE_PREFIX, "key").alias("hyperedge_id"),
        F.explode(F.array_distinct("members")).alias("name"),
        *also,
    ).select(content_id(VERTEX_PREFIX, "name").alias("vertex_id"), "hyperedge_id", *also)
    return links.select(incidence_id("vertex_id", "hyperedge_id").alias("id"), "vertex_id", "hyperedge_id", *also)


def from_records(records: DataFrame) -> Hypergraph:
    """Hypergraph of clean records: members are vertices, records are hyperedges."""
    vertices = build_vertices(records)
    hyperedges = build_hyperedges(records)
    return Hypergraph(
        vertex_rows=vertices.select("id", "name"),
        hyperedge_rows=hyperedges.select("id", "title"),
        incidence=build_incidence(records).select("vertex_id", "hyperedge_id"),
    )


def build_hypergraph(
    rows: DataFrame,
    years: tuple[int, int] | None = (2022, 2025),
    min_members: int = 2,
    max_records: int | None = None,
) -> tuple[DataFrame, Hypergraph]:
    """Raw publication rows to ``(records, hypergraph)`` in one call.

    Cleans, optionally keeps the ``max_records`` smallest keys, and writes the
    records once so the vertex, hyperedge and incidence tables share one scan.
    """
    records = written(cap_records(clean_publications(rows, years, min_members), max_records), "records")
    return records, from_records(records)
