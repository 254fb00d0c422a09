"""The exported property graph: author nodes, paper nodes and authored edges.

Exports arrive as Parquet tables of a data folder or as bulk-load CSV folders
(see :mod:`hyperweave.sources.graph_csv`). They and the graphs that this library
builds become a :class:`~hyperweave.operators.model.Hypergraph`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperweave.operators.model import HYPEREDGE_SIDE, VERTEX_SIDE, Hypergraph, from_property_tables
from hyperweave.session import exists
from hyperweave.sources.graph_csv import read_graph_csv
from hyperweave.sources.tables import read_table


def property_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(author_nodes, paper_nodes, authored_edges)`` read from a data folder."""
    return (
        read_table(spark, root, "author_nodes"),
        read_table(spark, root, "paper_nodes"),
        read_table(spark, root, "authored_edges"),
    )


def raw_links(spark: SparkSession, root: str) -> DataFrame:
    """``(vertex_id, hyperedge_id)`` of every link row stored in ``root``, repeated ones included."""
    tables = _exported(spark, root.rstrip("/"))
    return tables[2].select(F.col("from_id").alias("vertex_id"), F.col("to_id").alias("hyperedge_id")) if tables else load_hypergraph(spark, root).incidence


def _exported(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """The node and edge tables of an exported graph, if ``root`` holds one."""
    if exists(spark, f"{root}/authored_edges.parquet"):
        return property_tables(spark, root)
    return read_graph_csv(spark, root) if exists(spark, f"{root}/edges") else None


def save_graph(h: Hypergraph, path: str) -> None:
    """Write H as ``nodes`` and ``incidence`` Parquet tables under ``path``, replacing them."""
    h.nodes().write.mode("overwrite").parquet(f"{path}/nodes")
    h.incidence.write.mode("overwrite").parquet(f"{path}/incidence")


def load_graph(spark: SparkSession, path: str) -> Hypergraph:
    """Read a graph written by :func:`save_graph`."""
    nodes = spark.read.parquet(f"{path}/nodes")
    return Hypergraph(
        vertex_rows=nodes.where((F.col("side") == VERTEX_SIDE) & F.col("listed")).select("id", "name"),
        hyperedge_rows=nodes.where((F.col("side") == HYPEREDGE_SIDE) & F.col("listed")).select("id", "title"),
        incidence=spark.read.parquet(f"{path}/incidence"),
    )


def load_hypergraph(spark: SparkSession, root: str) -> Hypergraph:
    """The graph H stored in ``root``, in any form that this library reads or writes.

    These are the exported Parquet tables, bulk-load CSV folders, the
    ``vertices``, ``hyperedges`` and ``incidence`` tables of a graph build, and
    a snapshot of H.
    """
    root = root.rstrip("/")
    if tables := _exported(spark, root):
        return from_property_tables(*tables)
    if exists(spark, f"{root}/vertices"):
        return Hypergraph(
            vertex_rows=spark.read.parquet(f"{root}/vertices").select("id", "name"),
            hyperedge_rows=spark.read.parquet(f"{root}/hyperedges").select("id", "title"),
            incidence=spark.read.parquet(f"{root}/incidence").select("vertex_id", "hyperedge_id"),
        )
    return load_graph(spark, root)
