"""Property-graph CSV in bulk-load form: ``author_nodes/``, ``paper_nodes/``, ``edges/``.

Headers carry the loader's typed names (``~id``, ``~label``, ``name:String``
and so on). Quotes are escaped by doubling and multi-line values are read with
``multiLine``, so titles holding commas, quotes or newlines round-trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_graph_csv(
    vertices: DataFrame,
    hyperedges: DataFrame,
    incidence: DataFrame,
    path: str,
    single_file: bool = False,
    author_label: str = "author",
    with_venue: bool = False,
) -> None:
    """Write the three tables under ``path``, replacing earlier output.

    ``single_file`` asks for one part file per table (the upstream work stays
    parallel; only the final write runs in one task).
    """
    authors = vertices.select(
        F.col("id").alias("~id"), F.lit(author_label).alias("~label"), F.col("name").alias("name:String")
    )
    paper_cols = [
        F.col("id").alias("~id"), F.lit("paper").alias("~label"),
        F.col("title").alias("title:String"), F.col("year").alias("year:String"),
    ]
    if with_venue:
        paper_cols.append(F.col("venue").alias("venue:String"))
    papers = hyperedges.select(*paper_cols, F.col("key").alias("dblp_key:String"))
    edges = incidence.select(
        F.col("id").alias("~id"), F.col("vertex_id").alias("~from"),
        F.col("hyperedge_id").alias("~to"), F.lit("authored").alias("~label"),
    )
    for name, table in (("author_nodes", authors), ("paper_nodes", papers), ("edges", edges)):
        if single_file:
            table = table.repartition(1)
        table.write.mode("overwrite").options(**_WRITE).csv(f"{path}/{name}")


def read_graph_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(author_nodes, paper_nodes, authored_edges)`` with the canonical column names.

    Columns are bound by header name, so extra columns such as a venue are optional.
    """
    def load(name: str) -> DataFrame:
        return spark.read.options(**_READ).csv(f"{path}/{name}")

    a = load("author_nodes")
    p = load("paper_nodes")
    e = load("edges")
    authors = a.select(F.col("`~id`").alias("node_id"), F.col("`~label`").alias("node_label"), F.col("`name:String`").alias("name"))
    venue = F.col("`venue:String`") if "venue:String" in p.columns else F.lit(None).cast("string")
    papers = p.select(
        F.col("`~id`").alias("node_id"), F.col("`~label`").alias("node_label"),
        F.col("`title:String`").alias("title"), F.col("`year:String`").alias("year"),
        venue.alias("venue"), F.col("`dblp_key:String`").alias("dblp_key"),
    )
    edges = e.select(
        F.col("`~id`").alias("edge_id"), F.col("`~from`").alias("from_id"),
        F.col("`~to`").alias("to_id"), F.col("`~label`").alias("edge_label"),
    )
    return authors, papers, edges
