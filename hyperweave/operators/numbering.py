"""Dense numbers in place of text ids, for jobs that shuffle ids many times.

Numbers follow the sort order of what they stand for, so the smallest number of a
group is that of its smallest id. Ids come back in one join at a job's end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperweave.operators.model import HYPEREDGE_SIDE, VERTEX_SIDE, Hypergraph
from hyperweave.session import written


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``number``: 0, 1, 2 and so on by ``order``, equal rows in any order.

    Rows are sorted in ranges; each range then starts after all rows before it.
    Only the size of each range reaches the driver. Without ``order`` rows are numbered where they are.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order) if order else rows
    at = written(ranges.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", 33).cast("int")
    first, starts = 0, []
    for r in at.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((r.part, first - (r.part << 33)))
        first += r["count"]
    shifts = F.broadcast(rows.sparkSession.createDataFrame(starts, "_part int, _shift long"))
    joined = at.join(shifts, part == F.col("_part"))
    return joined.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("number"))


@dataclass(frozen=True)
class NumberedGraph:
    """A hypergraph with numbers as node ids: vertices, hyperedges and incidence as in :class:`Hypergraph`.

    ``table`` holds every node once with its ``number`` and its own ``id``.
    """

    table: DataFrame
    incidence: DataFrame

    def nodes(self) -> DataFrame:
        return self.table.drop("id").withColumnRenamed("number", "id")

    def vertices(self) -> DataFrame:
        return self.nodes().where(F.col("side") == VERTEX_SIDE).select("id", "name", "listed", "degree")

    def hyperedges(self) -> DataFrame:
        return self.nodes().where(F.col("side") == HYPEREDGE_SIDE).select("id", "title", "listed", "degree")

    def named(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Put the nodes' own ids in place of their numbers in ``columns``."""
        for column in columns:
            names = self.table.select(F.col("number").alias(column), F.col("id").alias("_id"))
            joined = rows.join(names, column)
            rows = joined.select(*[F.col("_id").alias(c) if c == column else F.col(c) for c in rows.columns])
        return rows


def number_graph(h: Hypergraph, ordered: bool = True) -> NumberedGraph:
    """Number the nodes of both sides together by id, so an id on both sides stands for two nodes.

    Figures on the whole graph don't depend on the order and can do without that sort.
    """
    table = numbered(h.nodes(), *(("id", "side") if ordered else ()))

    def side(which: int, link: str) -> DataFrame:
        return table.where(F.col("side") == which).select(F.col("id").alias(link), F.col("number").alias(f"{link}_number"))

    links = h.incidence.join(side(VERTEX_SIDE, "vertex_id"), "vertex_id").join(side(HYPEREDGE_SIDE, "hyperedge_id"), "hyperedge_id")
    links = links.select(F.col("vertex_id_number").alias("vertex_id"), F.col("hyperedge_id_number").alias("hyperedge_id"))
    return NumberedGraph(table, written(links, "numbered-links"))
