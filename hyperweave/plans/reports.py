"""One-screen reports that combine the measures of H and its projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperweave.operators import degrees as deg
from hyperweave.operators.comembers import CoMembers
from hyperweave.operators.numbering import number_graph
from hyperweave.operators.scalars import side_by_side
from hyperweave.plans import components as comp
from hyperweave.plans import projection as proj
from hyperweave.plans.ingest import write_dump_graph
from hyperweave.session import output_dir
from hyperweave.sources.property_graph import load_hypergraph


def graph_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row: sizes, mean size and degree, components, largest share, pairs, clustering."""
    h = number_graph(load_hypergraph(spark, root), ordered=False)
    p = CoMembers(h)
    return side_by_side(
        h.vertices().agg(F.count("*").alias("vertices"), F.avg("degree").alias("mean_degree")),
        h.hyperedges().agg(F.count("*").alias("hyperedges"), F.avg("degree").alias("mean_size")),
        h.incidence.agg(F.count("*").alias("incidences")),
        comp.summary_of(comp.numbered_labels(h)),
        p.pair_count(),
        proj.average_clustering_of(p),
    ).select(
        "vertices", "hyperedges", "incidences",
        F.col("mean_size").cast("double"), F.col("mean_degree").cast("double"),
        "components", "largest_share", "pairs", "average_clustering",
    )


def dump_to_graph_figures(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """From raw dump elements to one row of figures on the hypergraph and its projection.

    The graph is written as bulk-load CSV and analysed as read back from there.
    """
    path = path or output_dir(spark, "dump_graph_csv")
    write_dump_graph(spark, root, path)
    h = number_graph(load_hypergraph(spark, path), ordered=False)
    p = CoMembers(h)
    return side_by_side(
        p.vertices.agg(F.count("*").alias("vertices")),
        h.hyperedges().agg(F.count("*").alias("hyperedges"), F.avg("degree").alias("mean_size")),
        p.vertices.agg(F.avg("degree").alias("mean_degree"), F.max("degree").alias("max_degree")),
        comp.summary_of(comp.numbered_labels(h)).select("components", "largest_share"),
        proj.edge_inflation_of(p),
        p.degrees.agg(F.avg("degree").alias("mean_projection_degree"), F.max("degree").alias("max_projection_degree")),
        proj.average_clustering_of(p),
    ).select(
        "vertices", "hyperedges", "incidences", "mean_size", "mean_degree", "max_degree", "components", "largest_share",
        "pairs", "inflation", "mean_projection_degree", "max_projection_degree", "average_clustering",
    )


def compare_representations(spark: SparkSession, root: str) -> DataFrame:
    """Two rows, hypergraph and projection: edges, degrees, clustering, components, inflation, density."""
    h = number_graph(load_hypergraph(spark, root), ordered=False)
    p = CoMembers(h)
    labels = comp.numbered_labels(h)
    vdeg = deg.degree_summary(p.vertices)
    pdeg = deg.degree_summary(p.degrees)
    hyper = (
        side_by_side(
            h.incidence.agg(F.count("*").alias("edges")),
            vdeg,
            proj.average_bipartite_clustering_of(p).select(F.col("average_bipartite_clustering").alias("clustering")),
            comp.summary_of(labels).select("components"),
            p.vertices.agg(F.count("*").alias("side_induced_components")),
        )
        .select(
            F.lit("hypergraph").alias("representation"), "edges",
            F.col("mean").alias("mean_degree"), F.col("median").alias("median_degree"), F.col("max").alias("max_degree"),
            "clustering", "components", "side_induced_components",
            F.lit(None).cast("double").alias("inflation"), F.lit(None).cast("double").alias("density"),
        )
    )
    flat = (
        side_by_side(
            proj.edge_inflation_of(p),
            pdeg,
            proj.average_clustering_of(p),
            comp.projection_components_of(labels),
            proj.density_of(p).select("density"),
        )
        .select(
            F.lit("projection").alias("representation"), F.col("pairs").alias("edges"),
            F.col("mean").alias("mean_degree"), F.col("median").alias("median_degree"), F.col("max").alias("max_degree"),
            F.col("average_clustering").alias("clustering"), "components",
            F.lit(None).cast("long").alias("side_induced_components"), "inflation", "density",
        )
    )
    return hyper.unionByName(flat)


def vertex_report(spark: SparkSession, root: str) -> DataFrame:
    """Per vertex: degree, co-members, triangles, both clustering coefficients, component."""
    h = number_graph(load_hypergraph(spark, root))
    p = CoMembers(h)
    local = p.local_clustering().select(
        "id", F.col("degree").alias("projection_degree"), "triangles", F.col("coefficient").alias("local_clustering")
    )
    bip = p.bipartite_clustering().select("id", F.col("coefficient").alias("bipartite_clustering"))
    labels = comp.numbered_labels(h).where(F.col("side") == 0).select("id", "component")
    report = (
        p.vertices.select("id", "degree")
        .join(local, "id")
        .join(bip, "id")
        .join(labels, "id")
        .select("id", "degree", "projection_degree", "triangles", "local_clustering", "bipartite_clustering", "component")
    )
    return h.named(report, "id", "component")


# Reference SQL (DuckDB dialect) combining the projection and component
# formulations of the other jobs.
R_CTES = proj.P_CTES + comp.C_CTES[len(comp.H_CTES):]

GRAPH_PROFILE_SQL = f"""
WITH RECURSIVE {R_CTES}
SELECT (SELECT count(*) FROM verts) AS vertices, (SELECT count(*) FROM hyps) AS hyperedges,
       (SELECT count(*) FROM inc) AS incidences, (SELECT avg(degree) FROM hdeg) AS mean_size,
       (SELECT avg(degree) FROM vdeg) AS mean_degree, (SELECT count(*) FROM sizes) AS components,
       (SELECT max(size) / sum(size) FROM sizes) AS largest_share, (SELECT count(*) FROM pairs) AS pairs,
       (SELECT avg(coefficient) FROM local) AS average_clustering
"""

COMPARE_REPRESENTATIONS_SQL = f"""
WITH RECURSIVE {R_CTES}
SELECT 'hypergraph' AS representation, (SELECT count(*) FROM inc) AS edges,
       (SELECT avg(degree) FROM vdeg) AS mean_degree, (SELECT median(degree) FROM vdeg) AS median_degree,
       (SELECT max(degree) FROM vdeg) AS max_degree, (SELECT avg(coefficient) FROM bip) AS clustering,
       (SELECT count(*) FROM sizes) AS components, (SELECT count(*) FROM verts) AS side_induced_components,
       CAST(NULL AS DOUBLE) AS inflation, CAST(NULL AS DOUBLE) AS density
UNION ALL
SELECT 'projection', (SELECT count(*) FROM pairs),
       (SELECT avg(degree) FROM pdeg), (SELECT median(degree) FROM pdeg), (SELECT max(degree) FROM pdeg),
       (SELECT avg(coefficient) FROM local),
       (SELECT count(DISTINCT component) FROM labels WHERE side = 0), NULL,
       (SELECT count(*) FROM pairs) / nullif((SELECT count(*) FROM inc), 0),
       (SELECT CASE WHEN n <= 1 THEN 0.0 ELSE 2.0 * m / (n * (n - 1.0)) END
          FROM (SELECT (SELECT count(*) FROM verts) AS n, (SELECT count(*) FROM pairs) AS m) c)
"""

VERTEX_REPORT_SQL = f"""
WITH RECURSIVE {R_CTES}
SELECT vdeg.id, vdeg.degree, local.degree AS projection_degree, local.triangles,
       local.coefficient AS local_clustering, bip.coefficient AS bipartite_clustering, labels.component
FROM vdeg JOIN local USING (id) JOIN bip USING (id) JOIN labels ON labels.id = vdeg.id AND labels.side = 0
"""
