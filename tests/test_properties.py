"""Random small hypergraphs checked against a set-based brute force."""

from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hyperweave.operators import clustering
from hyperweave.operators import components as cc
from hyperweave.operators import projection as pr
from hyperweave.operators.model import Hypergraph
from hyperweave.plans import projection
from tests.brute import measures

LINK_SCHEMA = "vertex_id string, hyperedge_id string"

links_strategy = st.sets(
    st.tuples(st.sampled_from([f"a_{i:02d}" for i in range(14)]), st.sampled_from([f"p_{i:02d}" for i in range(8)])),
    max_size=40,
)


def graph_of(spark, links, extra_vertices=("a_99",)):
    inc = spark.createDataFrame(sorted(links), LINK_SCHEMA).repartition(3)
    vrows = spark.createDataFrame([(v, v) for v in sorted({v for v, _ in links} | set(extra_vertices))], "id string, name string")
    hrows = spark.createDataFrame([(h, h) for h in sorted({h for _, h in links})], "id string, title string")
    return Hypergraph(vrows, hrows, inc)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(links=links_strategy)
def test_projection_measures_match_brute_force(spark, links):
    h = graph_of(spark, links)
    vertices = {v for v, _ in links} | {"a_99"}
    want = measures(set(links), vertices)
    p = projection.Projection(h, hot_size=2)
    assert {(r.src, r.dst) for r in p.pairs.collect()} == want["pairs"]
    assert {r.id: r.degree for r in p.degrees.collect()} == want["proj_degree"]
    local = {r.id: r for r in p.local_clustering().collect()}
    assert {v: r.triangles for v, r in local.items()} == want["triangles"]
    assert all(abs(r.coefficient - want["local"][v]) < 1e-12 for v, r in local.items())
    bip = {r.id: r.coefficient for r in p.bipartite_clustering().collect()}
    assert all(abs(bip[v] - want["bipartite"][v]) < 1e-12 for v in vertices)
    assert {r.id: r.degree for r in h.vertices().collect()} == want["degree"]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(links=links_strategy)
def test_components_match_brute_force(spark, links):
    h = graph_of(spark, links)
    want = measures(set(links), {v for v, _ in links} | {"a_99"})
    nodes = h.nodes().select("id")
    edges = h.incidence.selectExpr("vertex_id as src", "hyperedge_id as dst")
    got = {r.id: r.component for r in cc.component_labels(nodes, edges).collect()}
    assert got == want["label"]


def test_salting_keeps_every_pair(spark):
    # one hot hyperedge of 40 members next to small ones
    links = {(f"a_{i:02d}", "p_hot") for i in range(40)} | {("a_00", "p_x"), ("a_41", "p_x"), ("a_42", "p_y")}
    inc = spark.createDataFrame(sorted(links), LINK_SCHEMA)
    plain = {(r.src, r.dst) for r in pr.project_pairs(inc, hot_size=10_000).collect()}
    salted = {(r.src, r.dst) for r in pr.project_pairs(inc, hot_size=3).collect()}
    assert plain == salted == measures(links, {v for v, _ in links})["pairs"]
    assert len(salted) == 40 * 39 // 2 + 1
    shared = {(r.src, r.dst): r.shared for r in pr.shared_counts(inc, hot_size=3).collect()}
    assert shared[("a_00", "a_41")] == 1 and sum(shared.values()) == 40 * 39 // 2 + 1


def test_large_hyperedge_closes_its_triangles_itself(spark):
    # 30 members meet in one hyperedge; a_00, a_01 and a_30 meet in three different ones
    links = {(f"a_{i:02d}", "p_large") for i in range(30)} | {(a, f"p_{x}") for x, ends in (("x", (0, 30)), ("y", (1, 30))) for a in (f"a_{i:02d}" for i in ends)}
    p = projection.Projection(graph_of(spark, links))
    want = measures(links, {v for v, _ in links})["triangles"]
    assert {r.id: r.triangles for r in p.triangle_counts().collect()} == want
    assert p.triangles().distinct().count() == p.triangles().count() == sum(want.values()) // 3 == 30 * 29 * 28 // 6 + 1
    assert [sorted(r) for r in clustering.spread_triangles(p.oriented()).collect()] == [["a_00", "a_01", "a_30"]]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(links=links_strategy)
def test_linked_hyperedges_match_brute_force(spark, links):
    members = {h: {v for v, g in links if g == h} for _, h in links}
    want = sum(1 for a, b in combinations(members.values(), 2) if a & b)
    assert pr.linked_hyperedges(graph_of(spark, links).incidence).first().pairs == want


def test_frequent_vertex_needs_no_list_of_pairs(spark):
    links = [("a_hub", f"p_{i}") for i in range(300)] + [(f"a_{i // 2}", f"p_{i}") for i in range(0, 300, 3)]
    inc = spark.createDataFrame(links, LINK_SCHEMA)
    assert pr.linked_hyperedges(inc).first().pairs == 300 * 299 // 2
    dual = inc.selectExpr("hyperedge_id as vertex_id", "vertex_id as hyperedge_id")
    assert pr.candidate_pairs(dual, dual.groupBy("vertex_id").count().toDF("id", "degree"), 2).isEmpty()
