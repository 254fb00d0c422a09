"""Jobs about single authors: communities, importance, distances, yearly activity, a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperweave.operators import spreading
from hyperweave.operators.comembers import meetings_by_time
from hyperweave.operators.model import HYPEREDGE_SIDE, VERTEX_SIDE
from hyperweave.operators.numbering import number_graph
from hyperweave.plans import components as comp
from hyperweave.plans.graph import H_CTES, top_vertices_of
from hyperweave.plans.projection import Projection
from hyperweave.plans.publications import ALL_YEARS_CTE, RECORDS_CTE, build_graph_tables, numbered_authorships
from hyperweave.session import output_dir, written
from hyperweave.sources.property_graph import load_hypergraph
from hyperweave.sources.tables import publications

COMMUNITY_ROUNDS = 10


def author_communities(spark: SparkSession, root: str) -> DataFrame:
    """``(id, community)``: authors who publish together, by ten rounds of label propagation."""
    graph = number_graph(load_hypergraph(spark, root))
    labels = spreading.spread_labels(graph.incidence, COMMUNITY_ROUNDS).select(F.col("vertex_id").alias("id"), "label")
    found = graph.vertices().join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("community"))
    return graph.named(found, "id", "community")


def author_importance(spark: SparkSession, root: str, jump: float = 0.15) -> DataFrame:
    """``(id, score)``: share of time that a random walker over papers and authors spends at each author.

    The walker moves on through a random paper of its author, or to any author
    with probability ``jump``; from an author without papers it always jumps.
    """
    graph = number_graph(load_hypergraph(spark, root))
    rates = spreading.visit_rates(graph.incidence, jump).select(F.col("vertex_id").alias("id"), "rate")
    visits = written(
        graph.vertices().join(rates, "id", "left").select("id", F.coalesce(F.col("rate") * F.col("degree"), F.lit(1.0)).alias("visits")),
        "visits",
    )
    return graph.named(visits.select("id", (F.col("visits") / visits.agg(F.sum("visits")).scalar()).alias("score")), "id")


def collaboration_distance(spark: SparkSession, root: str) -> DataFrame:
    """``(id, distance)``: co-authorship steps from the author with the most papers; null if out of reach."""
    graph = number_graph(load_hypergraph(spark, root))
    steps = spreading.steps_from(graph.incidence, top_vertices_of(graph, 1).select(F.col("id").alias("vertex_id")))
    return graph.named(graph.vertices().join(steps.withColumnRenamed("vertex_id", "id"), "id", "left").select("id", "distance"), "id")


def author_year_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per author and year: ``papers``, distinct ``coauthors`` and the ``new_coauthors`` of no earlier year."""
    names, links = numbered_authorships(spark, root)
    known, again = meetings_by_time(links, "year", records="papers")
    ends = again.select(F.explode(F.array("src", "dst")).alias("member"), "year", F.col("before").isNull().alias("new"))
    met = ends.groupBy("member", "year").agg(F.count("*").alias("more"), F.count_if("new").alias("more_new"))
    # Whoever is on one paper only is met for the first time there.
    counts = known.join(met, ["member", "year"], "left").select(
        "member",
        "year",
        "papers",
        (F.col("met") + F.coalesce("more", F.lit(0))).alias("coauthors"),
        (F.col("met") + F.coalesce("more_new", F.lit(0))).alias("new_coauthors"),
    )
    named = counts.join(names.withColumnRenamed("number", "member"), "member")
    return named.select(F.col("name").alias("author"), "year", "papers", "coauthors", "new_coauthors")


def author_cores(spark: SparkSession, root: str) -> DataFrame:
    """``(id, core)``: how deep each author sits in groups whose members all publish much with each other."""
    graph = number_graph(load_hypergraph(spark, root))
    cores = spreading.core_numbers(graph.incidence).withColumnRenamed("vertex_id", "id")
    every = graph.vertices().select("id").join(cores, "id", "left")
    return graph.named(every.select("id", F.coalesce("core", F.lit(0)).cast("long").alias("core")), "id")


def paper_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(id, line, papers, authors)``: papers in chains where each shares two authors or more with the next.

    ``line`` is the smallest paper id of the chain; papers and distinct authors are counted over all of it.
    """
    graph = number_graph(load_hypergraph(spark, root))
    lines = written(spreading.lines_of_work(graph.hyperedges(), graph.incidence), "paper-lines")
    named = graph.incidence.join(lines.withColumnRenamed("id", "hyperedge_id"), "hyperedge_id")
    authors = named.groupBy("component").agg(F.count_distinct("vertex_id").alias("authors"))
    sizes = lines.groupBy("component").agg(F.count("*").alias("papers")).join(authors, "component", "left")
    found = lines.join(sizes, "component").select("id", F.col("component").alias("line"), "papers", F.coalesce("authors", F.lit(0)).alias("authors"))
    return graph.named(found, "id", "line")


def publications_to_author_directory(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build the graph tables of the raw publications and describe every author from them.

    Columns: ``id, name, papers, coauthors, first_year, last_year`` and
    ``network_authors``, the authors joined to this one by chains of common papers.
    """
    path = path or output_dir(spark, "publication_graph")
    build_graph_tables(publications(spark, root), path)
    graph = number_graph(load_hypergraph(spark, path))
    papers = graph.table.where(F.col("side") == HYPEREDGE_SIDE).select("id", F.col("number").alias("hyperedge_id"))
    years = spark.read.parquet(f"{path}/hyperedges").select("id", F.col("year").cast("int").alias("year")).join(papers, "id")
    active = (
        graph.incidence.join(years.drop("id"), "hyperedge_id")
        .groupBy(F.col("vertex_id").alias("id"))
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )
    # Both sides are written: the join on the largest network's label can then be split.
    labels = written(comp.numbered_labels(graph).where(F.col("side") == VERTEX_SIDE).select("id", "component"), "networks")
    sizes = written(labels.groupBy("component").agg(F.count("*").alias("network_authors")), "network-sizes")
    p = Projection(graph, reuse=False, meetings=False)
    found = (
        p.vertices.select("id", "name", F.col("degree").alias("papers"))
        .join(p.degrees.select("id", F.col("degree").alias("coauthors")), "id")
        .join(active, "id")
        .join(labels.join(sizes, "component").select("id", "network_authors"), "id")
    )
    return graph.named(found, "id")


# Reference SQL (DuckDB dialect) over the same tables.
_COMMUNITY_ROUND = """
g{n} AS MATERIALIZED (
  SELECT h, label FROM (
    SELECT i.h, l.label, row_number() OVER (PARTITION BY i.h ORDER BY count(*) DESC, l.label) AS rn
    FROM inc i JOIN l{before} l ON l.v = i.v GROUP BY i.h, l.label) t WHERE rn = 1),
l{n} AS MATERIALIZED (
  SELECT v, label FROM (
    SELECT i.v, g.label, row_number() OVER (PARTITION BY i.v ORDER BY count(*) DESC, g.label) AS rn
    FROM inc i JOIN g{n} g ON g.h = i.h GROUP BY i.v, g.label) t WHERE rn = 1)"""

AUTHOR_COMMUNITIES_SQL = f"""
WITH {H_CTES},
l0 AS (SELECT DISTINCT v, v AS label FROM inc),
{",".join(_COMMUNITY_ROUND.format(n=n, before=n - 1) for n in range(1, COMMUNITY_ROUNDS + 1))}
SELECT verts.id, coalesce(l.label, verts.id) AS community FROM verts LEFT JOIN l{COMMUNITY_ROUNDS} l ON l.v = verts.id
"""

COLLABORATION_DISTANCE_SQL = f"""
WITH RECURSIVE {H_CTES},
met AS (SELECT DISTINCT a.v AS a, b.v AS b FROM inc a JOIN inc b ON a.h = b.h AND a.v <> b.v),
reached(id, distance) USING KEY (id) AS (
  SELECT id, 0::BIGINT FROM (SELECT id FROM vdeg ORDER BY degree DESC, id LIMIT 1) s
  UNION
  SELECT met.b, min(r.distance) + 1 FROM reached r JOIN met ON met.a = r.id
  WHERE met.b NOT IN (SELECT id FROM recurring.reached) GROUP BY met.b
)
SELECT verts.id, reached.distance FROM verts LEFT JOIN reached USING (id)
"""

AUTHOR_YEAR_ACTIVITY_SQL = f"""
WITH {ALL_YEARS_CTE},
links AS (SELECT DISTINCT CAST(year AS INTEGER) AS year, key, name
          FROM (SELECT year, key, unnest(members) AS name FROM records) t),
met AS (SELECT DISTINCT a.name AS author, b.name AS other, a.year
        FROM links a JOIN links b ON a.key = b.key AND a.name <> b.name),
aged AS (SELECT author, year, year = min(year) OVER (PARTITION BY author, other) AS new FROM met),
per_year AS (SELECT author, year, count(*) AS coauthors, count(*) FILTER (WHERE new) AS new_coauthors FROM aged GROUP BY ALL),
papers AS (SELECT name AS author, year, count(*) AS papers FROM links GROUP BY ALL)
SELECT author, year, papers, coalesce(coauthors, 0) AS coauthors, coalesce(new_coauthors, 0) AS new_coauthors
FROM papers LEFT JOIN per_year USING (author, year)
"""

PUBLICATIONS_TO_AUTHOR_DIRECTORY_SQL = f"""
WITH RECURSIVE {RECORDS_CTE},
links AS (SELECT DISTINCT CAST(year AS INTEGER) AS year, key, name
          FROM (SELECT year, key, unnest(members) AS name FROM records) t),
met AS (SELECT DISTINCT a.name AS a, b.name AS b FROM links a JOIN links b ON a.key = b.key),
network(name, label) USING KEY (name) AS (
  SELECT DISTINCT name, name FROM links
  UNION
  SELECT met.b, min(n.label) FROM network n JOIN met ON met.a = n.name JOIN recurring.network r ON r.name = met.b
  GROUP BY met.b, r.label HAVING min(n.label) < r.label
),
sizes AS (SELECT label, count(*) AS network_authors FROM network GROUP BY label)
SELECT 'a_' || md5(l.name) AS id, l.name, count(*) AS papers,
       (SELECT count(*) - 1 FROM met WHERE met.a = l.name) AS coauthors,
       min(year) AS first_year, max(year) AS last_year, any_value(sizes.network_authors) AS network_authors
FROM links l JOIN network USING (name) JOIN sizes USING (label) GROUP BY l.name
"""
