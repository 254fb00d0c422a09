"""Jobs over the graph H of an exported property graph: nodes, degrees, hubs, ids.

Every job reads ``author_nodes``, ``paper_nodes`` and ``authored_edges`` from
the data folder it is given and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperweave.functions.ids import HYPEREDGE_PREFIX, content_id, incidence_id
from hyperweave.functions.text import abbreviate_name
from hyperweave.operators import charts
from hyperweave.operators import degrees as deg
from hyperweave.operators import subgraph as sub
from hyperweave.operators.model import HYPEREDGE_SIDE, VERTEX_SIDE, Hypergraph
from hyperweave.operators.numbering import NumberedGraph
from hyperweave.operators.scalars import bounded_frame, side_by_side
from hyperweave.session import output_dir
from hyperweave.sources.property_graph import load_graph, load_hypergraph, property_tables, raw_links, save_graph
from hyperweave.sources.tables import read_table

TOP_K = 30
PER_VERTEX = 4


def load_property_graph(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every node of H: ``node_id, side, listed, degree``.

    Repeated links collapse, link endpoints missing from the node tables are
    added with ``listed = false``, and unlinked listed nodes have degree 0. The
    links that were repeated and the endpoints that were missing are written as
    ``repeated_links`` and ``dangling_endpoints``.
    """
    path = path or output_dir(spark, "property_graph")
    links = raw_links(spark, root).groupBy("vertex_id", "hyperedge_id").agg(F.count("*").alias("rows"))
    links.where("rows > 1").write.mode("overwrite").parquet(f"{path}/repeated_links")
    nodes = load_hypergraph(spark, root).nodes().select(F.col("id").alias("node_id"), F.col("side").cast("int").alias("side"), "listed", "degree")
    nodes.where(~F.col("listed")).write.mode("overwrite").parquet(f"{path}/dangling_endpoints")
    return nodes


def graph_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """One row of export defects: repeated rows and links, dangling ends, unlinked nodes."""
    authors, papers, edges = property_tables(spark, root)
    h = load_hypergraph(spark, root)
    a = authors.agg((F.count("*") - F.count_distinct("node_id")).alias("repeated_author_rows"))
    p = papers.agg((F.count("*") - F.count_distinct("node_id")).alias("repeated_paper_rows"))
    e = edges.agg((F.count("*") - F.count_distinct("from_id", "to_id")).alias("repeated_links"))
    v = h.vertices().agg(
        F.count_if(~F.col("listed")).alias("unlisted_authors"),
        F.count_if(F.col("listed") & (F.col("degree") == 0)).alias("unlinked_authors"),
    )
    hy = h.hyperedges().agg(
        F.count_if(~F.col("listed")).alias("unlisted_papers"),
        F.count_if(F.col("listed") & (F.col("degree") == 0)).alias("unlinked_papers"),
    )
    cols = [
        "repeated_author_rows", "repeated_paper_rows", "repeated_links", "unlisted_authors",
        "unlisted_papers", "unlinked_authors", "unlinked_papers",
    ]
    return side_by_side(a, p, e, v, hy).select(*[F.col(c).cast("long") for c in cols])


def snapshot_graph(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save H as tables, reload it, and return the reloaded links ``vertex_id, hyperedge_id``."""
    path = path or output_dir(spark, "graph_snapshot")
    save_graph(load_hypergraph(spark, root), path)
    return load_graph(spark, path).incidence.select("vertex_id", "hyperedge_id")


def bipartite_graph(spark: SparkSession, root: str) -> DataFrame:
    """Node table of H: ``id, side, name, title`` (attributes null when unlisted)."""
    return load_hypergraph(spark, root).nodes().select("id", F.col("side").cast("int"), "name", "title")


def nodes_of_side(spark: SparkSession, root: str, side: int = VERTEX_SIDE) -> DataFrame:
    """Ids of one side of H, unlisted endpoints and unlinked nodes included."""
    h = load_hypergraph(spark, root)
    table = h.vertices() if side == VERTEX_SIDE else h.hyperedges()
    return table.select("id")


def graph_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row: vertices, hyperedges, nodes and distinct incidences of H."""
    h = load_hypergraph(spark, root)
    v = h.vertices().agg(F.count("*").alias("vertices"))
    e = h.hyperedges().agg(F.count("*").alias("hyperedges"))
    i = h.incidence.agg(F.count("*").alias("incidences"))
    return side_by_side(v, e, i).select(
        "vertices", "hyperedges", (F.col("vertices") + F.col("hyperedges")).alias("nodes"), "incidences"
    )


def hyperedge_sizes(spark: SparkSession, root: str) -> DataFrame:
    """``(id, degree)``: distinct members of each hyperedge, 0 when unlinked."""
    return load_hypergraph(spark, root).hyperedges().select("id", "degree")


def vertex_degrees(spark: SparkSession, root: str) -> DataFrame:
    """``(id, degree)``: hyperedges of each vertex, 0 when unlinked."""
    return load_hypergraph(spark, root).vertices().select("id", "degree")


def hyperedge_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """``(degree, freq)`` over hyperedge sizes."""
    return deg.degree_distribution(hyperedge_sizes(spark, root))


def vertex_degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """``(degree, freq)`` over vertex degrees."""
    return deg.degree_distribution(vertex_degrees(spark, root))


def degree_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Vertex degrees in ``bins`` equal-width bins, empty bins kept."""
    return deg.degree_histogram(vertex_degrees(spark, root), bins)


def top_vertices_of(h: Hypergraph | NumberedGraph, k: int = TOP_K) -> DataFrame:
    return deg.top_by_degree(h.vertices(), k)


def top_vertices(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """``(id, name, degree)`` of the ``k`` vertices in the most hyperedges."""
    return top_vertices_of(load_hypergraph(spark, root), k)


def _chosen_nodes(h: Hypergraph, k: int, per_vertex: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Top vertices, the hyperedges chosen for them, and the ids of both.

    Their numbers are bounded by ``k`` and ``per_vertex``, so each is computed once
    and carried as rows; every later step joins them against the full tables.
    """
    top = bounded_frame(top_vertices_of(h, k), k)
    chosen = bounded_frame(sub.first_k_neighbors(sub.neighbors_of(h.incidence, top), per_vertex), k * per_vertex)
    return top, chosen, sub.union_nodes(top, chosen.select(F.col("neighbor").alias("id")))


def _hub_parts(h: Hypergraph, k: int, per_vertex: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Top vertices, chosen hyperedges and the links among them."""
    top, chosen, ids = _chosen_nodes(h, k, per_vertex)
    both = bounded_frame(ids, k + k * per_vertex)
    return top, chosen, bounded_frame(sub.induced_links(h.incidence, both), (k + k * per_vertex) ** 2)


def neighbors_of(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """``(id, neighbor)``: hyperedges of each of the top ``k`` vertices."""
    h = load_hypergraph(spark, root)
    return sub.neighbors_of(h.incidence, bounded_frame(top_vertices_of(h, k), k))


def first_k_neighbors(spark: SparkSession, root: str, k: int = TOP_K, per_vertex: int = PER_VERTEX) -> DataFrame:
    """At most ``per_vertex`` smallest hyperedge ids of each top vertex."""
    return _chosen_nodes(load_hypergraph(spark, root), k, per_vertex)[1]


def union_nodes(spark: SparkSession, root: str, k: int = TOP_K, per_vertex: int = PER_VERTEX) -> DataFrame:
    """Distinct ids of the top vertices and their chosen hyperedges."""
    return _chosen_nodes(load_hypergraph(spark, root), k, per_vertex)[2]


def induced_subgraph(spark: SparkSession, root: str, k: int = TOP_K, per_vertex: int = PER_VERTEX) -> DataFrame:
    """Links of H with both ends among the top vertices and their chosen hyperedges."""
    return _hub_parts(load_hypergraph(spark, root), k, per_vertex)[2]


def side_rank(spark: SparkSession, root: str, k: int = TOP_K, per_vertex: int = PER_VERTEX) -> DataFrame:
    """Within-side degree rank and position of every hub-subgraph node."""
    top, chosen, links = _hub_parts(load_hypergraph(spark, root), k, per_vertex)
    return sub.side_rank(top, chosen, links)


def hub_view(h: Hypergraph, k: int = TOP_K, per_vertex: int = PER_VERTEX) -> tuple[DataFrame, DataFrame]:
    """``(nodes, links)`` of the hub subgraph, nodes ranked and labelled."""
    top, chosen, links = _hub_parts(h, k, per_vertex)
    ranked = sub.side_rank(top, chosen, links)
    names = _labels_of(h.vertex_rows, "name", ranked, VERTEX_SIDE).select(
        "id", "side", abbreviate_name("label").alias("label")
    )
    labels = names.unionByName(_labels_of(h.hyperedge_rows, "title", ranked, HYPEREDGE_SIDE))
    nodes = ranked.join(labels, ["id", "side"], "left").select("id", "side", "degree", "rank", "position", "label")
    return nodes, links


def _labels_of(rows: DataFrame, attr: str, ranked: DataFrame, side: int) -> DataFrame:
    """``(id, side, label)``: the smallest ``attr`` of each ranked node of ``side``."""
    ids = F.broadcast(ranked.where(F.col("side") == side).select("id"))
    return (
        rows.join(ids, "id", "left_semi")
        .groupBy("id")
        .agg(F.min(attr).alias("label"))
        .select("id", F.lit(side).alias("side"), "label")
    )


def hub_subgraph(
    spark: SparkSession, root: str, k: int = TOP_K, per_vertex: int = PER_VERTEX, path: str | None = None
) -> DataFrame:
    """Hub view nodes: ``id, side, degree, rank, position, label``.

    Nodes and their links are written together as ``nodes`` and ``links``.
    """
    path = path or output_dir(spark, "hub_subgraph")
    nodes, links = hub_view(load_hypergraph(spark, root), k, per_vertex)
    nodes.write.mode("overwrite").parquet(f"{path}/nodes")
    links.write.mode("overwrite").parquet(f"{path}/links")
    return spark.read.parquet(f"{path}/nodes")


def hub_subgraph_links(spark: SparkSession, root: str, k: int = TOP_K, per_vertex: int = PER_VERTEX) -> DataFrame:
    """Links of the hub view, to draw or export next to its ranked nodes."""
    return hub_view(load_hypergraph(spark, root), k, per_vertex)[1]


def chart_marks(h: Hypergraph, bins: int = 30, k: int = TOP_K, per_vertex: int = PER_VERTEX) -> DataFrame:
    """The marks of the three report charts: two degree histograms and the hub view."""
    nodes, links = hub_view(h, k, per_vertex)
    return (
        charts.histogram_marks(
            deg.degree_histogram(h.vertices(), bins), "vertex_degrees", "Vertex degrees (papers per author)"
        )
        .unionByName(
            charts.histogram_marks(
                deg.degree_histogram(h.hyperedges(), bins), "hyperedge_sizes", "Hyperedge sizes (authors per paper)"
            )
        )
        .unionByName(charts.hub_marks(nodes, links, "hub_view", f"Top {k} authors and their first {per_vertex} papers"))
    )


def degree_charts(
    spark: SparkSession, root: str, bins: int = 30, k: int = TOP_K, per_vertex: int = PER_VERTEX
) -> DataFrame:
    """``(chart, format, width, height, image)``: SVG images of the degree and size
    histograms and of the hub view, for a report; ``charts.write_charts`` saves them."""
    return charts.draw_charts(chart_marks(load_hypergraph(spark, root), bins, k, per_vertex))


def abbreviate_names(spark: SparkSession, root: str) -> DataFrame:
    """``(id, name, short_name)`` per distinct author node."""
    authors = read_table(spark, root, "author_nodes")
    one = authors.groupBy(F.col("node_id").alias("id")).agg(F.min("name").alias("name"))
    return one.select("id", "name", abbreviate_name("name").alias("short_name"))


def hyperedge_ids(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed paper ids from keys, with a match flag, per paper row."""
    papers = read_table(spark, root, "paper_nodes")
    expected = content_id(HYPEREDGE_PREFIX, "dblp_key")
    return papers.select("node_id", "dblp_key", expected.alias("expected_id")).withColumn(
        "matches", F.col("node_id") == F.col("expected_id")
    )


def incidence_ids(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed link ids from endpoints, with a match flag, per edge row."""
    edges = read_table(spark, root, "authored_edges")
    return edges.select(
        "edge_id", "from_id", "to_id", incidence_id("from_id", "to_id").alias("expected_id")
    ).withColumn("matches", F.col("edge_id") == F.col("expected_id"))


# Reference SQL (DuckDB dialect) over author_nodes, paper_nodes and
# authored_edges, used by the tests as an independent formulation of H.
H_CTES = """
inc AS (SELECT DISTINCT from_id AS v, to_id AS h FROM authored_edges),
verts AS (SELECT node_id AS id FROM author_nodes UNION SELECT from_id FROM authored_edges),
hyps AS (SELECT node_id AS id FROM paper_nodes UNION SELECT to_id FROM authored_edges),
vdeg AS (SELECT verts.id, count(inc.h) AS degree FROM verts LEFT JOIN inc ON inc.v = verts.id GROUP BY verts.id),
hdeg AS (SELECT hyps.id, count(inc.v) AS degree FROM hyps LEFT JOIN inc ON inc.h = hyps.id GROUP BY hyps.id),
vname AS (SELECT node_id AS id, min(name) AS name FROM author_nodes GROUP BY node_id),
top AS (SELECT vdeg.id, vname.name, vdeg.degree FROM vdeg LEFT JOIN vname USING (id)
        ORDER BY degree DESC, id LIMIT 30),
near AS (SELECT inc.v AS id, inc.h AS neighbor FROM inc JOIN top ON top.id = inc.v),
chosen AS (SELECT id, neighbor FROM (
             SELECT *, row_number() OVER (PARTITION BY id ORDER BY neighbor) AS rn FROM near) t WHERE rn <= 4),
hubnodes AS (SELECT id FROM top UNION SELECT neighbor FROM chosen),
hublinks AS (SELECT inc.v AS vertex_id, inc.h AS hyperedge_id FROM inc
             WHERE inc.v IN (SELECT id FROM hubnodes) AND inc.h IN (SELECT id FROM hubnodes))"""

LOAD_PROPERTY_GRAPH_SQL = f"""
WITH {H_CTES}
SELECT id AS node_id, 0 AS side, id IN (SELECT node_id FROM author_nodes) AS listed, degree FROM vdeg
UNION ALL
SELECT id, 1, id IN (SELECT node_id FROM paper_nodes), degree FROM hdeg
"""

GRAPH_CONSISTENCY_CHECK_SQL = f"""
WITH {H_CTES}
SELECT (SELECT count(*) - count(DISTINCT node_id) FROM author_nodes) AS repeated_author_rows,
       (SELECT count(*) - count(DISTINCT node_id) FROM paper_nodes) AS repeated_paper_rows,
       (SELECT count(*) FROM authored_edges) - (SELECT count(*) FROM inc) AS repeated_links,
       (SELECT count(DISTINCT from_id) FROM authored_edges WHERE from_id NOT IN (SELECT node_id FROM author_nodes)) AS unlisted_authors,
       (SELECT count(DISTINCT to_id) FROM authored_edges WHERE to_id NOT IN (SELECT node_id FROM paper_nodes)) AS unlisted_papers,
       (SELECT count(DISTINCT node_id) FROM author_nodes WHERE node_id NOT IN (SELECT from_id FROM authored_edges)) AS unlinked_authors,
       (SELECT count(DISTINCT node_id) FROM paper_nodes WHERE node_id NOT IN (SELECT to_id FROM authored_edges)) AS unlinked_papers
"""

SNAPSHOT_GRAPH_SQL = f"WITH {H_CTES} SELECT v AS vertex_id, h AS hyperedge_id FROM inc"

NODES_OF_SIDE_SQL = f"WITH {H_CTES} SELECT id FROM verts"

GRAPH_COUNTS_SQL = f"""
WITH {H_CTES}
SELECT (SELECT count(*) FROM verts) AS vertices, (SELECT count(*) FROM hyps) AS hyperedges,
       (SELECT count(*) FROM verts) + (SELECT count(*) FROM hyps) AS nodes, (SELECT count(*) FROM inc) AS incidences
"""

HYPEREDGE_SIZES_SQL = f"WITH {H_CTES} SELECT id, degree FROM hdeg"

VERTEX_DEGREES_SQL = f"WITH {H_CTES} SELECT id, degree FROM vdeg"

HYPEREDGE_SIZE_DISTRIBUTION_SQL = f"WITH {H_CTES} SELECT degree, count(*) AS freq FROM hdeg GROUP BY degree"

VERTEX_DEGREE_DISTRIBUTION_SQL = f"WITH {H_CTES} SELECT degree, count(*) AS freq FROM vdeg GROUP BY degree"

DEGREE_HISTOGRAM_SQL = f"""
WITH {H_CTES},
s AS (SELECT min(degree) AS lo, max(degree) AS hi FROM vdeg),
b AS (SELECT CASE WHEN s.lo = s.hi THEN 15 ELSE least((v.degree - s.lo) * 30 // (s.hi - s.lo), 29) END AS bin
      FROM vdeg v, s),
grid AS (SELECT CAST(g.bin AS INTEGER) AS bin,
           CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS l, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS u
         FROM range(30) g(bin), s WHERE s.lo IS NOT NULL)
SELECT grid.bin, l + grid.bin * (u - l) / 30 AS lower, l + (grid.bin + 1) * (u - l) / 30 AS upper,
       (SELECT count(*) FROM b WHERE b.bin = grid.bin) AS freq
FROM grid
"""

TOP_VERTICES_SQL = f"WITH {H_CTES} SELECT id, name, degree FROM top"

NEIGHBORS_OF_SQL = f"WITH {H_CTES} SELECT id, neighbor FROM near"

FIRST_K_NEIGHBORS_SQL = f"WITH {H_CTES} SELECT id, neighbor FROM chosen"

UNION_NODES_SQL = f"WITH {H_CTES} SELECT id FROM hubnodes"

INDUCED_SUBGRAPH_SQL = f"WITH {H_CTES} SELECT vertex_id, hyperedge_id FROM hublinks"

SIDE_RANK_SQL = f"""
WITH {H_CTES},
sided AS (SELECT id, 0 AS side FROM top UNION SELECT neighbor, 1 FROM chosen),
d AS (SELECT s.id, s.side,
        (SELECT count(*) FROM hublinks l WHERE (s.side = 0 AND l.vertex_id = s.id) OR (s.side = 1 AND l.hyperedge_id = s.id)) AS degree
      FROM sided s),
r AS (SELECT *, row_number() OVER (PARTITION BY side ORDER BY degree DESC, id) AS rank,
             count(*) OVER (PARTITION BY side) AS n FROM d)
SELECT id, side, degree, CAST(rank AS INTEGER) AS rank, (rank - 1) / greatest(n - 1, 1) AS position FROM r
"""

HYPEREDGE_IDS_SQL = """
SELECT node_id, dblp_key, 'p_' || md5(dblp_key) AS expected_id, node_id = 'p_' || md5(dblp_key) AS matches
FROM paper_nodes
"""

INCIDENCE_IDS_SQL = """
SELECT edge_id, from_id, to_id, 'e_' || md5(from_id || '|' || to_id) AS expected_id,
       edge_id = 'e_' || md5(from_id || '|' || to_id) AS matches
FROM authored_edges
"""

HUB_SUBGRAPH_LINKS_SQL = INDUCED_SUBGRAPH_SQL
