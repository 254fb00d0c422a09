"""Projection measures, yearly meetings and cores on small hypergraphs, without listing all pairs."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from hyperweave.operators import spreading
from hyperweave.operators.comembers import CoMembers, meetings_by_time
from hyperweave.operators.model import Hypergraph
from hyperweave.operators.numbering import number_graph
from hyperweave.plans import components, projection
from tests.brute import measures


def numbered_graph(spark, links, vertices=(), ordered=True):
    rows = spark.createDataFrame([(v, v) for v in sorted({v for v, _ in links} | set(vertices))], "id string, name string")
    hyperedges = spark.createDataFrame([(h, h) for h in sorted({h for _, h in links})], "id string, title string")
    return number_graph(Hypergraph(rows, hyperedges, spark.createDataFrame(sorted(links), "vertex_id string, hyperedge_id string")), ordered)


@pytest.mark.parametrize("ordered", [True, False])
def test_measures_equal_those_of_all_pairs(spark, ordered):
    random = Random(5)
    links = {(f"a_{random.choice([random.randrange(9), random.randrange(60)]):02d}", f"p_{h:02d}") for h in range(18) for _ in range(random.randrange(1, 9))}
    graph = numbered_graph(spark, links, ["a_99"], ordered)
    want, p = measures(links, {v for v, _ in links} | {"a_99"}), CoMembers(graph)
    local = {r.id: r for r in graph.named(p.local_clustering(), "id").collect()}
    assert {v: r.degree for v, r in local.items()} == want["proj_degree"]
    assert {v: r.triangles for v, r in local.items()} == want["triangles"]
    assert {v: r.coefficient for v, r in local.items()} == pytest.approx(want["local"])
    assert {r.id: r.coefficient for r in graph.named(p.bipartite_clustering(), "id").collect()} == pytest.approx(want["bipartite"])
    assert p.pair_count().first().pairs == len(want["pairs"])
    if ordered:
        labels = graph.named(components.numbered_labels(graph), "id", "component").collect()
        assert {r.id: r.component for r in labels} == want["label"]


@pytest.fixture()
def odd_graph(spark, tmp_path, monkeypatch):
    """A made-up export with repeated rows, missing names and ends, ends that no node table lists and unlinked nodes.

    Gives its folder, the coefficients of its vertices, and the types of the pairs that overlaps are taken of.
    """
    links = [(v, p) for p, members in {"p_1": "abc", "p_2": "ab", "p_3": "cd", "p_4": "e"}.items() for v in members]
    tables = {
        "author_nodes": ([("a", "Ann"), ("a", None), ("b", None), ("c", ""), ("z", "Zed")], "node_id string, name string"),
        "paper_nodes": ([("p_1", None), ("p_1", None), ("p_9", "Unlinked")], "node_id string, title string"),
        "authored_edges": ([*links, links[0], (None, "p_1"), ("a", None), ("d", None)], "from_id string, to_id string"),
    }
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}.parquet")
    types = set()

    def clustering(vertices, overlap, keep=projection.cl.bipartite_clustering):
        types.update(kind for end, kind in overlap.dtypes if end in ("src", "dst"))
        return keep(vertices, overlap)

    monkeypatch.setattr(projection.cl, "bipartite_clustering", clustering)
    # A missing paper counts among those of an author, but nobody meets there.
    means = {"a": (2 / 3 + 1 / 4) / 2, "b": (2 / 3 + 1 / 3) / 2, "c": (1 / 4 + 1 / 3 + 1 / 3) / 3, "d": 1 / 3, "e": 0, "z": 0, None: 0}
    return str(tmp_path), means, types


def test_bipartite_clustering_pairs_numbers(spark, odd_graph):
    folder, means, types = odd_graph
    found = projection.bipartite_clustering(spark, folder).collect()
    assert len(found) == len(means) and {r.id: r.coefficient for r in found} == pytest.approx(means)
    assert types == {"bigint"}


def test_average_bipartite_clustering_pairs_numbers(spark, odd_graph):
    folder, means, types = odd_graph
    assert projection.average_bipartite_clustering(spark, folder).first()[0] == pytest.approx(sum(means.values()) / len(means))
    assert types == {"bigint"}


def test_members_of_one_hyperedge_are_not_paired(spark):
    links = {(f"a_{i:03d}", "p_1") for i in range(200)} | {("a_000", "p_2"), ("a_001", "p_2")}
    p = CoMembers(numbered_graph(spark, links))
    assert p.pair_count().first().pairs == 200 * 199 // 2
    assert p.pairs.count() == 1


def test_meetings_by_year_list_only_pairs_that_may_recur(spark):
    papers = {0: (2001, range(50)), 1: (2001, [0, 1, 60]), 2: (2002, [0, 1, 2]), 3: (2003, [70])}
    links = spark.createDataFrame([(r, y, m) for r, (y, ms) in papers.items() for m in ms], "record long, year int, member long")
    known, again = meetings_by_time(links, "year")
    assert again.count() == len({(a, b, y) for y, ms in papers.values() for a, b in combinations([m for m in ms if m < 3], 2)})
    ends = again.select(F.explode(F.array("src", "dst")).alias("member"), "year", F.lit(1).alias("met"))
    got = {(r.member, r.year): r.met for r in known.unionByName(ends).groupBy("member", "year").agg(F.sum("met").alias("met")).collect()}
    want = {}
    for year, members in papers.values():
        for m in members:
            want.setdefault((m, year), set()).update(set(members) - {m})
    assert got == {k: len(v) for k, v in want.items()}


def test_members_are_placed_once_for_both_tables_of_meetings(spark):
    papers = {0: (2001, [0, 1, 2]), 1: (2001, [0, 1]), 2: (2002, [0, 3]), 3: (2003, [4])}
    links = spark.createDataFrame([(r, y, m) for r, (y, ms) in papers.items() for m in ms], "record long, year int, member long")
    known, again = meetings_by_time(links, "year", records="papers")
    assert {(r.member, r.year): r.papers for r in known.collect()} == {(0, 2001): 2, (0, 2002): 1, (1, 2001): 2, (2, 2001): 1, (3, 2002): 1, (4, 2003): 1}
    assert known.inputFiles() and set(known.inputFiles()) == set(again.inputFiles())


def test_pairs_say_when_they_met_before(spark):
    papers = {0: (2004, [0, 1]), 1: (2001, [0, 1]), 2: (2001, [0, 1, 2]), 3: (2002, [0, 3]), 4: (2002, [1, 3])}
    links = spark.createDataFrame([(r, y, m) for r, (y, ms) in papers.items() for m in ms], "record long, year int, member long")
    again = meetings_by_time(links, "year")[1]
    assert sorted(tuple(r) for r in again.collect() if r.src == 0 and r.dst == 1) == [(0, 1, 2001, None), (0, 1, 2004, 2001)]
    assert {tuple(r) for r in again.collect() if r.dst == 3} == {(0, 3, 2002, None), (1, 3, 2002, None)}
    # Repeats are told apart in sorted order, not by a table of all pairs in memory.
    assert "Aggregate [src" not in again._jdf.queryExecution().optimizedPlan().toString()


def test_cores_broadcast_nothing(spark, monkeypatch):
    plans = []

    def written(df, name, keep=spreading.written):
        if name == "cores":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, name)

    monkeypatch.setattr(spreading, "written", written)
    links = spark.createDataFrame([(1, 1), (2, 1), (1, 2), (2, 2), (3, 2)], "vertex_id long, hyperedge_id long")
    assert {tuple(r) for r in spreading.core_numbers(links).collect()} == {(1, 2), (2, 2), (3, 1)}
    assert len(plans) > 1 and not any("Broadcast" in p for p in plans)
