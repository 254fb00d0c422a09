"""Jobs over the pairwise projection P of H: pairs, overlaps, triangles, clustering.

P's nodes are all vertices of H, isolated ones included; an edge joins two
vertices that share a hyperedge. Pairs are generated by a salted self-join of
the incidence table (see :mod:`hyperweave.operators.projection`) and reduced
with partial aggregation, so no hyperedge is ever collected into one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperweave.operators import charts
from hyperweave.operators import clustering as cl
from hyperweave.operators import degrees as deg
from hyperweave.operators import projection as pr
from hyperweave.operators.comembers import CoMembers
from hyperweave.operators.model import Hypergraph
from hyperweave.operators.numbering import NumberedGraph, number_graph
from hyperweave.operators.scalars import bounded_frame, side_by_side
from hyperweave.operators.subgraph import except_nodes
from hyperweave.plans.graph import H_CTES
from hyperweave.session import written
from hyperweave.sources.property_graph import load_hypergraph

TOP_PROJECTION_K = 500
TOP_PAIRS_K = 100
QUANTILES = (0.5, 0.9, 0.99, 0.999)


class Projection:
    """Pieces of P for one hypergraph.

    The per-pair counts, the projection degrees and the degree-oriented edges
    feed several branches of some queries (degrees, triangles, overlaps), which
    prune different columns, so Spark could not share their shuffles by itself.
    With ``reuse`` each piece is therefore written once to a table of this run.
    Over a numbered graph pairs take two numbers instead of two long ids.
    Only with ``meetings`` do pairs keep a hyperedge they share, which triangles need.
    """

    def __init__(self, h: Hypergraph | NumberedGraph, hot_size: int = pr.DEFAULT_HOT_SIZE, reuse: bool = True, meetings: bool = True):
        self.h = h
        self.hot_size = hot_size
        self.keep = written if reuse else (lambda piece, name: piece)
        self.vertices = h.vertices() if isinstance(h, NumberedGraph) else self.keep(h.vertices(), "vertices")
        self.shared = self.keep((pr.meeting_pairs if meetings else pr.shared_counts)(h.incidence, hot_size), "pairs")
        self.pairs = self.shared.select("src", "dst")
        self.degrees = self.keep(pr.projection_degrees(self.pairs, self.vertices), "projection-degrees")

    def pair_count(self) -> DataFrame:
        return self.pairs.agg(F.count("*").alias("pairs"))

    def overlap(self) -> DataFrame:
        return pr.with_jaccard(self.shared, self.vertices)

    def oriented(self) -> DataFrame:
        return self.keep(cl.oriented_edges(self.shared, self.degrees), "oriented-pairs")

    def triangles(self) -> DataFrame:
        return cl.triangles_of_oriented(self.oriented(), self.hot_size)

    def triangle_counts(self) -> DataFrame:
        return cl.triangle_counts(self.oriented())

    def local_clustering(self) -> DataFrame:
        return cl.local_clustering(self.vertices, self.degrees, self.triangle_counts())

    def bipartite_clustering(self) -> DataFrame:
        return cl.bipartite_clustering(self.vertices, self.overlap())


def _p(spark: SparkSession, root: str, reuse: bool = False) -> Projection:
    return Projection(load_hypergraph(spark, root), reuse=reuse, meetings=False)


def project_pairs(spark: SparkSession, root: str) -> DataFrame:
    """``(src, dst)``: every unordered co-member pair once, ``src < dst``."""
    return _p(spark, root).pairs


def pair_overlap(spark: SparkSession, root: str) -> DataFrame:
    """``(src, dst, shared, jaccard)`` for every co-member pair."""
    return _p(spark, root).overlap()


def projection_degrees(spark: SparkSession, root: str) -> DataFrame:
    """``(id, degree)``: distinct co-members of every vertex, 0 when isolated."""
    return _p(spark, root).degrees


def projection_degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """``(degree, freq)`` over projection degrees."""
    return deg.degree_distribution(_p(spark, root).degrees)


def degree_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and max of hyperedge sizes, vertex degrees and projection degrees."""
    p = _p(spark, root)
    parts = [
        ("hyperedge_size", p.h.hyperedges()),
        ("vertex_degree", p.vertices),
        ("projection_degree", p.degrees),
    ]
    out = None
    for name, table in parts:
        one = deg.degree_summary(table).select(F.lit(name).alias("measure"), "mean", "median", "max")
        out = one if out is None else out.unionByName(one)
    return out


def edge_inflation_of(p: Projection | CoMembers) -> DataFrame:
    i = p.h.incidence.agg(F.count("*").alias("incidences"))
    return side_by_side(i, p.pair_count()).select(
        "incidences", "pairs", F.try_divide(F.col("pairs").cast("double"), F.col("incidences")).alias("inflation")
    )


def edge_inflation(spark: SparkSession, root: str) -> DataFrame:
    """One row: incidences, pairs and pairs / incidences (null with no incidences)."""
    return edge_inflation_of(_p(spark, root))


def density_of(p: Projection | CoMembers) -> DataFrame:
    n = p.vertices.agg(F.count("*").alias("n"))
    m = p.pair_count().withColumnRenamed("pairs", "m")
    return pr.density(n, m)


def projection_density(spark: SparkSession, root: str) -> DataFrame:
    """One row: n vertices, m pairs and density 2m / (n(n - 1))."""
    return density_of(_p(spark, root))


def top_projection_vertices_of(p: Projection, k: int = TOP_PROJECTION_K) -> DataFrame:
    named = p.degrees.join(p.vertices.select("id", "name"), "id")
    return deg.top_by_degree(named, k)


def top_projection_vertices(spark: SparkSession, root: str, k: int = TOP_PROJECTION_K) -> DataFrame:
    """``(id, name, degree)`` of the ``k`` vertices with the most co-members."""
    return top_projection_vertices_of(_p(spark, root), k)


def top_projection_subgraph(spark: SparkSession, root: str, k: int = TOP_PROJECTION_K) -> DataFrame:
    """Pairs among the top ``k`` projection vertices, plus ``(id, null)`` for members without one.

    The top set is bounded by ``k``: it is computed once, checked against that
    bound and broadcast against the pairs.
    """
    return top_subgraph_of(_p(spark, root, reuse=True), k)


def top_subgraph_of(p: Projection, k: int) -> DataFrame:
    top = bounded_frame(top_projection_vertices_of(p, k).select("id"), k)
    inside = p.pairs.join(top.select(F.col("id").alias("src")), "src", "left_semi").join(
        top.select(F.col("id").alias("dst")), "dst", "left_semi"
    ).select("src", "dst")
    ends = inside.select(F.explode(F.array("src", "dst")).alias("id"))
    alone = top.join(ends, "id", "left_anti").select(F.col("id").alias("src"), F.lit(None).cast("string").alias("dst"))
    return inside.unionByName(alone)


def projection_charts(spark: SparkSession, root: str, k: int = TOP_PROJECTION_K) -> DataFrame:
    """``(chart, marks, links, mean, image)``: author degrees, projection degrees and the top ``k`` as SVG."""
    p = _p(spark, root, reuse=True)
    marks = (
        charts.degree_marks(p.vertices, "vertex_degree", "Papers per author")
        .unionByName(charts.degree_marks(p.degrees, "projection_degree", "Co-authors per author"))
        .unionByName(charts.network_marks(top_subgraph_of(p, k), "top_projection", f"Co-authorship among the top {k} authors"))
    )
    return charts.draw_projection_charts(marks)


def isolated_projection_vertices(spark: SparkSession, root: str) -> DataFrame:
    """``(id, degree)``: vertices with no co-member, with their hyperedge count."""
    p = _p(spark, root)
    ends = p.pairs.select(F.explode(F.array("src", "dst")).alias("id"))
    return except_nodes(p.vertices, ends).select("id", "degree")


def top_coauthor_pairs(spark: SparkSession, root: str, k: int = TOP_PAIRS_K) -> DataFrame:
    """The ``k`` pairs sharing the most hyperedges; ties by jaccard, then ids."""
    graph = number_graph(load_hypergraph(spark, root))
    shared = pr.strongest_pairs(graph.incidence, graph.vertices(), k)
    ranked = pr.with_jaccard(shared, graph.vertices()).orderBy(F.desc("shared"), F.desc("jaccard"), F.asc("src"), F.asc("dst"))
    return graph.named(ranked.limit(k), "src", "dst")


def dual_projection_size(spark: SparkSession, root: str) -> DataFrame:
    """One row: hyperedge pairs sharing a vertex, incidences and their ratio."""
    h = load_hypergraph(spark, root).stored()
    m = pr.linked_hyperedges(h.incidence)
    i = h.incidence.agg(F.count("*").alias("incidences"))
    return side_by_side(m, i).select(
        "pairs", "incidences", F.try_divide(F.col("pairs").cast("double"), F.col("incidences")).alias("inflation")
    )


def approx_pair_count(spark: SparkSession, root: str, lg_config: int = 12) -> DataFrame:
    """One row: estimate of the pair count and its exact upper bound.

    No pair is built: each hyperedge's members become a sketch, a vertex's
    sketches are merged, and half the sum of what they estimate, less the
    vertex itself, counts every pair once. The estimate is clipped to the bound
    sum of size * (size - 1) / 2.
    """
    links = load_hypergraph(spark, root).incidence
    groups = links.groupBy("hyperedge_id").agg(F.hll_sketch_agg("vertex_id", lg_config).alias("_members"), F.count("*").alias("k"))
    met = (
        links.join(groups, "hyperedge_id")
        .groupBy("vertex_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("_members")).alias("_met"))
        .agg(F.coalesce(F.sum(F.greatest(F.col("_met") - 1, F.lit(0))), F.lit(0)).alias("_ends"))
    )
    bound = groups.agg(F.coalesce(F.sum(F.col("k") * (F.col("k") - 1) / 2), F.lit(0)).cast("long").alias("upper_bound"))
    return side_by_side(met, bound).select(
        F.least(F.round(F.col("_ends") / 2), F.col("upper_bound")).cast("long").alias("pairs_estimate"), "upper_bound"
    )


def approx_degree_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error 1/accuracy) of vertex and projection degrees."""
    p = _p(spark, root)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    out = None
    for name, table in (("vertex_degree", p.vertices), ("projection_degree", p.degrees)):
        vals = table.agg(F.percentile_approx("degree", qs, accuracy).alias("v"))
        one = vals.select(
            F.lit(name).alias("measure"),
            F.posexplode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("_i", "_z"),
        ).select("measure", F.col("_z.q").cast("double").alias("q"), F.col("_z.value").cast("long").alias("value"))
        out = one if out is None else out.unionByName(one)
    return out


def local_clustering(spark: SparkSession, root: str) -> DataFrame:
    """``(id, degree, triangles, coefficient)`` for every vertex of H."""
    graph = number_graph(load_hypergraph(spark, root))
    return graph.named(CoMembers(graph).local_clustering(), "id")


def average_clustering_of(p: Projection | CoMembers) -> DataFrame:
    return p.local_clustering().agg(F.avg("coefficient").alias("average_clustering"))


def average_clustering(spark: SparkSession, root: str) -> DataFrame:
    """One row: mean local clustering over all vertices, zeros included."""
    return average_clustering_of(CoMembers(number_graph(load_hypergraph(spark, root), ordered=False)))


def projection_triangles(spark: SparkSession, root: str) -> DataFrame:
    """One row: the number of triangles of P, each being counted at its three corners."""
    p = CoMembers(number_graph(load_hypergraph(spark, root), ordered=False))
    return p.triangle_counts().agg(F.expr("coalesce(sum(triangles), 0L) div 3").alias("triangles"))


def bipartite_clustering(spark: SparkSession, root: str) -> DataFrame:
    """``(id, coefficient)``: mean Jaccard overlap with co-members, per vertex."""
    graph = number_graph(load_hypergraph(spark, root), ordered=False)
    return graph.named(Projection(graph, reuse=False, meetings=False).bipartite_clustering(), "id")


def average_bipartite_clustering_of(p: Projection | CoMembers) -> DataFrame:
    return p.bipartite_clustering().agg(F.avg("coefficient").alias("average_bipartite_clustering"))


def average_bipartite_clustering(spark: SparkSession, root: str) -> DataFrame:
    """One row: mean bipartite clustering over the vertex side, zeros included."""
    graph = number_graph(load_hypergraph(spark, root), ordered=False)
    return average_bipartite_clustering_of(Projection(graph, reuse=False, meetings=False))


# Reference SQL (DuckDB dialect) for the projection jobs, brute force over
# the same tables; H's common definitions come from the graph jobs.
P_CTES = H_CTES + """,
pairs AS (SELECT DISTINCT a.v AS src, b.v AS dst FROM inc a JOIN inc b ON a.h = b.h AND a.v < b.v),
ends AS (SELECT src AS id, dst AS other FROM pairs UNION ALL SELECT dst, src FROM pairs),
pdeg AS (SELECT verts.id, count(ends.other) AS degree FROM verts LEFT JOIN ends ON ends.id = verts.id GROUP BY verts.id),
shared AS (SELECT a.v AS src, b.v AS dst, count(*) AS shared FROM inc a JOIN inc b ON a.h = b.h AND a.v < b.v
           GROUP BY a.v, b.v),
overlap AS (SELECT s.src, s.dst, s.shared, s.shared / (d1.degree + d2.degree - s.shared) AS jaccard
            FROM shared s JOIN vdeg d1 ON d1.id = s.src JOIN vdeg d2 ON d2.id = s.dst),
tri AS (SELECT p1.src AS a, p1.dst AS b, p2.dst AS c FROM pairs p1
        JOIN pairs p2 ON p2.src = p1.dst JOIN pairs p3 ON p3.src = p1.src AND p3.dst = p2.dst),
tcount AS (SELECT id, count(*) AS t FROM (SELECT a AS id FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) x
           GROUP BY id),
local AS (SELECT pdeg.id, pdeg.degree, coalesce(tcount.t, 0) AS triangles,
            CASE WHEN pdeg.degree < 2 THEN 0.0 ELSE 2.0 * coalesce(tcount.t, 0) / (pdeg.degree * (pdeg.degree - 1)) END
              AS coefficient
          FROM pdeg LEFT JOIN tcount USING (id)),
bip AS (SELECT verts.id, coalesce(avg(x.jaccard), 0.0) AS coefficient FROM verts LEFT JOIN
          (SELECT src AS id, jaccard FROM overlap UNION ALL SELECT dst, jaccard FROM overlap) x USING (id)
        GROUP BY verts.id)"""

PROJECT_PAIRS_SQL = f"WITH {P_CTES} SELECT src, dst FROM pairs"

PAIR_OVERLAP_SQL = f"WITH {P_CTES} SELECT src, dst, shared, jaccard FROM overlap"

PROJECTION_DEGREES_SQL = f"WITH {P_CTES} SELECT id, degree FROM pdeg"

PROJECTION_DEGREE_DISTRIBUTION_SQL = f"WITH {P_CTES} SELECT degree, count(*) AS freq FROM pdeg GROUP BY degree"

DEGREE_SUMMARY_SQL = f"""
WITH {P_CTES}
SELECT 'hyperedge_size' AS measure, avg(degree) AS mean, median(degree) AS median, max(degree) AS max FROM hdeg
UNION ALL SELECT 'vertex_degree', avg(degree), median(degree), max(degree) FROM vdeg
UNION ALL SELECT 'projection_degree', avg(degree), median(degree), max(degree) FROM pdeg
"""

EDGE_INFLATION_SQL = f"""
WITH {P_CTES}
SELECT (SELECT count(*) FROM inc) AS incidences, (SELECT count(*) FROM pairs) AS pairs,
       (SELECT count(*) FROM pairs) / nullif((SELECT count(*) FROM inc), 0) AS inflation
"""

PROJECTION_DENSITY_SQL = f"""
WITH {P_CTES}, c AS (SELECT (SELECT count(*) FROM verts) AS n, (SELECT count(*) FROM pairs) AS m)
SELECT n, m, CASE WHEN n <= 1 THEN 0.0 ELSE 2.0 * m / (n * (n - 1.0)) END AS density FROM c
"""

TOP_PROJECTION_VERTICES_SQL = f"""
WITH {P_CTES}
SELECT pdeg.id, vname.name, pdeg.degree FROM pdeg LEFT JOIN vname USING (id) ORDER BY degree DESC, id LIMIT 500
"""

TOP_PROJECTION_SUBGRAPH_SQL = f"""
WITH {P_CTES}, s AS (SELECT id FROM pdeg ORDER BY degree DESC, id LIMIT 500),
inside AS (SELECT src, dst FROM pairs WHERE src IN (SELECT id FROM s) AND dst IN (SELECT id FROM s))
SELECT src, dst FROM inside
UNION ALL
SELECT id, NULL FROM s WHERE id NOT IN (SELECT src FROM inside UNION SELECT dst FROM inside)
"""

ISOLATED_PROJECTION_VERTICES_SQL = f"""
WITH {P_CTES} SELECT vdeg.id, vdeg.degree FROM vdeg JOIN pdeg USING (id) WHERE pdeg.degree = 0
"""

TOP_COAUTHOR_PAIRS_SQL = f"""
WITH {P_CTES} SELECT src, dst, shared, jaccard FROM overlap ORDER BY shared DESC, jaccard DESC, src, dst LIMIT 100
"""

DUAL_PROJECTION_SIZE_SQL = f"""
WITH {H_CTES},
dual AS (SELECT DISTINCT a.h AS x, b.h AS y FROM inc a JOIN inc b ON a.v = b.v AND a.h < b.h)
SELECT (SELECT count(*) FROM dual) AS pairs, (SELECT count(*) FROM inc) AS incidences,
       (SELECT count(*) FROM dual) / nullif((SELECT count(*) FROM inc), 0) AS inflation
"""

LOCAL_CLUSTERING_SQL = f"WITH {P_CTES} SELECT id, degree, triangles, coefficient FROM local"

AVERAGE_CLUSTERING_SQL = f"WITH {P_CTES} SELECT avg(coefficient) AS average_clustering FROM local"

PROJECTION_TRIANGLES_SQL = f"WITH {P_CTES} SELECT count(*) AS triangles FROM tri"

BIPARTITE_CLUSTERING_SQL = f"WITH {P_CTES} SELECT id, coefficient FROM bip"

AVERAGE_BIPARTITE_CLUSTERING_SQL = f"WITH {P_CTES} SELECT avg(coefficient) AS average_bipartite_clustering FROM bip"
