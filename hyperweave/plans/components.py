"""Jobs over the connected components of H's bipartite graph.

Nodes are vertices and hyperedges, edges are incidences. Labels come from the
checkpointed large-star / small-star loop in
:mod:`hyperweave.operators.components`; the label of a component is its
smallest node id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperweave.operators import components as cc
from hyperweave.operators import projection as pr
from hyperweave.operators.diameters import diameters
from hyperweave.operators.model import HYPEREDGE_SIDE, VERTEX_SIDE, Hypergraph
from hyperweave.operators.numbering import NumberedGraph, number_graph
from hyperweave.operators.scalars import side_by_side
from hyperweave.plans.graph import H_CTES
from hyperweave.session import written
from hyperweave.sources.property_graph import load_hypergraph


def labels_of(h: Hypergraph, max_rounds: int = cc.DEFAULT_MAX_ROUNDS) -> DataFrame:
    """``(id, side, component)`` for every node of H.

    An id that occurs on both sides stands for two nodes.
    """
    graph = number_graph(h)
    return graph.named(numbered_labels(graph, max_rounds), "id", "component")


def numbered_labels(graph: NumberedGraph, max_rounds: int = cc.DEFAULT_MAX_ROUNDS) -> DataFrame:
    """``(id, side, component)`` by number: a component's label is its smallest node.

    Each vertex ties its hyperedges to the first of them and then takes that one's
    label. So only hyperedges are searched, with fewer links than there are incidences.
    """
    nodes = graph.nodes().select("id", F.col("side").cast("int").alias("side"))
    first = graph.incidence.groupBy("vertex_id").agg(F.min("hyperedge_id").alias("first"))
    ties = graph.incidence.join(first, "vertex_id").where("hyperedge_id != first").select(F.col("first").alias("src"), F.col("hyperedge_id").alias("dst"))
    found = written(cc.component_labels(nodes.where(F.col("side") == HYPEREDGE_SIDE), ties, max_rounds), "hyperedge-labels")
    member = first.join(found.select(F.col("id").alias("first"), "component"), "first").select(F.col("vertex_id").alias("id"), "component")
    # Both sides are written: the join on the largest component's label can then be split.
    labels = written(nodes.join(found.unionByName(member), "id", "left").select("id", "side", F.coalesce("component", "id").alias("_found")), "labels")
    least = written(labels.groupBy("_found").agg(F.min("id").alias("component")), "smallest-nodes")
    return labels.join(least, "_found").select("id", "side", "component")


def component_depths(spark: SparkSession, root: str) -> DataFrame:
    """``(component, nodes, diameter)``: size and longest shortest path of every component of H.

    Distance counts incidences. Chain-like components, with a large diameter for
    their size, are those that step-by-step algorithms need many rounds for.
    """
    graph = number_graph(load_hypergraph(spark, root))
    labels = written(numbered_labels(graph), "labels")
    component = labels.select(F.col("id").alias("a"), "component")
    links = graph.incidence.select(F.col("vertex_id").alias("a"), F.col("hyperedge_id").alias("b")).join(component, "a")
    sizes = labels.groupBy("component").agg(F.count("*").alias("nodes"))
    depths = sizes.join(diameters(written(links.select("component", "a", "b"), "component-links")), "component", "left")
    depths = depths.select("component", "nodes", F.coalesce("diameter", F.lit(0)).cast("long").alias("diameter"))
    return graph.named(depths, "component")


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    """``(id, side, component)``: each node of H labelled by its component's smallest id."""
    return labels_of(load_hypergraph(spark, root))


def _sizes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("component").agg(
        F.count("*").alias("size"), F.count_if(F.col("side") == VERTEX_SIDE).alias("vertices")
    )


def summary_of(labels: DataFrame) -> DataFrame:
    sizes = _sizes(labels)
    return sizes.agg(
        F.count("*").alias("components"),
        F.max("size").cast("long").alias("largest"),
        F.try_divide(F.max("size").cast("double"), F.sum("size")).alias("largest_share"),
    )


def component_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: number of components, largest size and its share of all nodes."""
    return summary_of(connected_components(spark, root))


def component_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """``(size, freq, vertices)``: components per node count and their vertices."""
    sizes = _sizes(connected_components(spark, root))
    return sizes.groupBy("size").agg(
        F.count("*").alias("freq"), F.sum("vertices").cast("long").alias("vertices")
    ).select(F.col("size").cast("long"), "freq", "vertices")


def largest_of(labels: DataFrame) -> DataFrame:
    """Nodes of the biggest component; equal sizes go to the smallest label."""
    best = _sizes(labels).orderBy(F.desc("size"), F.asc("component")).limit(1).select("component")
    return labels.join(F.broadcast(best), "component", "left_semi").select("id", "side")


def largest_component(spark: SparkSession, root: str) -> DataFrame:
    """``(id, side)`` of every node in the largest component of H."""
    return largest_of(connected_components(spark, root))


def largest_component_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row: size, links, pairs and mean degrees of the largest component.

    A component is closed under links, so the links of its vertices are all
    inside it; pairs are generated only from those links.
    """
    h = load_hypergraph(spark, root)
    nodes = largest_of(labels_of(h))
    verts = nodes.where(F.col("side") == VERTEX_SIDE).select(F.col("id").alias("vertex_id"))
    links = h.incidence.join(verts, "vertex_id", "left_semi")
    counts = nodes.agg(
        F.count_if(F.col("side") == VERTEX_SIDE).alias("vertices"),
        F.count_if(F.col("side") != VERTEX_SIDE).alias("hyperedges"),
    )
    inc = links.agg(F.count("*").alias("incidences"))
    pairs = pr.project_pairs(links).agg(F.count("*").alias("pairs"))
    v = F.col("vertices").cast("double")
    return side_by_side(counts, inc, pairs).select(
        F.col("vertices").cast("long"),
        F.col("hyperedges").cast("long"),
        "incidences",
        "pairs",
        F.when(F.col("vertices") > 0, F.col("incidences") / v).alias("mean_vertex_degree"),
        F.when(F.col("vertices") > 0, 2.0 * F.col("pairs") / v).alias("mean_projection_degree"),
    )


def projection_components_of(labels: DataFrame) -> DataFrame:
    """Components of P: components of H holding at least one vertex (no pairs needed)."""
    return labels.where(F.col("side") == VERTEX_SIDE).agg(F.count_distinct("component").alias("components"))


def projection_components(spark: SparkSession, root: str) -> DataFrame:
    """One row: number of components of the projection, isolated vertices included."""
    return projection_components_of(connected_components(spark, root))


def side_induced_components(spark: SparkSession, root: str) -> DataFrame:
    """One row: components of the vertex-only induced subgraph, which has no edges.

    The result always equals the vertex count; it is kept because that figure
    was once quoted as the projection's component count, and computing it the
    honest way shows why it is not.
    """
    h = load_hypergraph(spark, root)
    edges = h.incidence.select(F.col("vertex_id").alias("src"), F.col("hyperedge_id").alias("dst"))
    return cc.induced_components(h.nodes().select("id"), edges, h.vertices().select("id"))


# Reference SQL (DuckDB dialect): labels by keyed recursion, each round
# offering every node the smallest label of a neighbour updated last round.
C_CTES = H_CTES + """,
edges AS (SELECT v AS a, h AS b FROM inc UNION ALL SELECT h, v FROM inc),
nodes AS (SELECT id, 0 AS side FROM verts UNION ALL SELECT id, 1 FROM hyps),
cc(id, comp) USING KEY (id) AS (
  SELECT DISTINCT id, id FROM nodes
  UNION
  SELECT e.b, min(c.comp) FROM cc c JOIN edges e ON e.a = c.id JOIN recurring.cc r ON r.id = e.b
  GROUP BY e.b, r.comp HAVING min(c.comp) < r.comp
),
labels AS (SELECT nodes.id, nodes.side, cc.comp AS component FROM nodes JOIN cc USING (id)),
sizes AS (SELECT component, count(*) AS size, count(*) FILTER (WHERE side = 0) AS vertices FROM labels GROUP BY component),
big AS (SELECT component FROM sizes ORDER BY size DESC, component LIMIT 1),
bignodes AS (SELECT id, side FROM labels WHERE component IN (SELECT component FROM big))"""

CONNECTED_COMPONENTS_SQL = f"WITH RECURSIVE {C_CTES} SELECT id, side, component FROM labels"

COMPONENT_SUMMARY_SQL = f"""
WITH RECURSIVE {C_CTES}
SELECT count(*) AS components, max(size) AS largest, max(size) / sum(size) AS largest_share FROM sizes
"""

COMPONENT_SIZE_DISTRIBUTION_SQL = f"""
WITH RECURSIVE {C_CTES}
SELECT size, count(*) AS freq, sum(vertices) AS vertices FROM sizes GROUP BY size
"""

LARGEST_COMPONENT_SQL = f"WITH RECURSIVE {C_CTES} SELECT id, side FROM bignodes"

LARGEST_COMPONENT_PROFILE_SQL = f"""
WITH RECURSIVE {C_CTES},
bv AS (SELECT id FROM bignodes WHERE side = 0),
binc AS (SELECT * FROM inc WHERE v IN (SELECT id FROM bv)),
bpairs AS (SELECT DISTINCT a.v, b.v FROM binc a JOIN binc b ON a.h = b.h AND a.v < b.v),
c AS (SELECT (SELECT count(*) FROM bv) AS vertices,
             (SELECT count(*) FROM bignodes WHERE side = 1) AS hyperedges,
             (SELECT count(*) FROM binc) AS incidences, (SELECT count(*) FROM bpairs) AS pairs)
SELECT vertices, hyperedges, incidences, pairs,
       CASE WHEN vertices > 0 THEN incidences / vertices END AS mean_vertex_degree,
       CASE WHEN vertices > 0 THEN 2.0 * pairs / vertices END AS mean_projection_degree
FROM c
"""

PROJECTION_COMPONENTS_SQL = f"""
WITH RECURSIVE {C_CTES} SELECT count(DISTINCT component) AS components FROM labels WHERE side = 0
"""

SIDE_INDUCED_COMPONENTS_SQL = f"WITH {H_CTES} SELECT count(*) AS components FROM verts"
