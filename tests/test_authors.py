"""Measures of single authors, changes between two graphs, and member columns of several types."""

import datetime
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import functions as F

from hyperweave.operators import charts, spreading
from hyperweave.operators.cleaning import normalize_members
from hyperweave.plans import authors
from hyperweave.plans.publications import graph_changes
from tests.fixtures import TINY_ROWS, publications, tiny

# A path of papers joined by single authors, a pair apart from it, and a paper of one author.
LINKS = [("a", "p"), ("b", "p"), ("b", "q"), ("c", "q"), ("c", "r"), ("d", "r"), ("x", "s"), ("y", "s"), ("z", "t")]


@pytest.fixture()
def links(spark):
    return spark.createDataFrame(LINKS, "vertex_id string, hyperedge_id string")


def test_visit_rates_follow_the_walker(links):
    got = {r.vertex_id: r.rate for r in spreading.visit_rates(links, precision=1e-9).collect()}
    names, papers = sorted({v for v, _ in LINKS}), sorted({p for _, p in LINKS})
    member = np.array([[(v, p) in LINKS for p in papers] for v in names], float)
    move = member / member.sum(1, keepdims=True) @ (member / member.sum(0)).T
    visits = np.ones(len(names))
    for _ in range(300):
        visits = 1 + 0.85 * visits @ move
    assert np.allclose([got[v] for v in names], visits / member.sum(1), rtol=1e-8)


def random_hypergraph(seed, vertices=14, hyperedges=18):
    rng = np.random.default_rng(seed)
    return {f"p{i:02}": {f"a{v:02}" for v in rng.choice(vertices, rng.integers(1, 6))} for i in range(hyperedges)}


def plain_cores(papers):
    """Take away everybody with fewer than k shared papers, again and again, for each k."""
    core, k, left = {v: 0 for members in papers.values() for v in members}, 1, None
    while left is None or left:
        left = set(core)
        while weak := {v for v in left if sum(v in m and len(m & left) > 1 for m in papers.values()) < k}:
            left -= weak
        core |= dict.fromkeys(left, k)
        k += 1
    return {v: c for v, c in core.items() if c}


def plain_lines(papers):
    line = {p: p for p in papers}
    for _ in papers:
        for p in papers:
            line[p] = min(line[q] for q in papers if p == q or len(papers[p] & papers[q]) > 1)
    return line


@pytest.mark.parametrize("seed", [1, 2])
def test_cores_and_lines_equal_plain_computations(spark, seed):
    papers = random_hypergraph(seed)
    links = spark.createDataFrame([(v, p) for p, members in papers.items() for v in members], "vertex_id string, hyperedge_id string")
    assert {r.vertex_id: r.core for r in spreading.core_numbers(links).collect()} == plain_cores(papers)
    ids = spark.createDataFrame([(p,) for p in papers], "id string")
    assert {r.id: r.component for r in spreading.lines_of_work(ids, links).collect()} == plain_lines(papers)


def test_lines_and_cores_of_a_graph(spark, tmp_path):
    papers = {"p_1": "ab", "p_2": "abc", "p_3": "cd", "p_4": ""}
    links = [(f"e{i}", f"a_{v}", p, "authored") for i, (p, members) in enumerate(papers.items()) for v in members]
    tables = {
        "author_nodes": ([("a_z", "author", "Z")], "node_id string, node_label string, name string"),
        "paper_nodes": ([(p, "paper", p, None, None, p) for p in papers], "node_id string, node_label string, title string, year string, venue string, dblp_key string"),
        "authored_edges": (links + links[:1], "edge_id string, from_id string, to_id string, edge_label string"),
    }
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}.parquet")
    lines = sorted(map(tuple, authors.paper_lines(spark, str(tmp_path)).collect()))
    assert lines == [("p_1", "p_1", 2, 3), ("p_2", "p_1", 2, 3), ("p_3", "p_3", 1, 2), ("p_4", "p_4", 1, 0)]
    cores = dict(map(tuple, authors.author_cores(spark, str(tmp_path)).collect()))
    assert cores == {"a_a": 2, "a_b": 2, "a_c": 1, "a_d": 1, "a_z": 0}


def test_steps_go_on_to_the_end_of_a_chain(spark, links):
    source = spark.createDataFrame([("a",)], "vertex_id string")
    got = {r.vertex_id: r.distance for r in spreading.steps_from(links, source).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3}


def test_labels_stay_within_a_component(links):
    got = {r.vertex_id: r.label for r in spreading.spread_labels(links, 4).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "z"}


def test_no_links(links):
    none = links.where("vertex_id is null")
    assert spreading.visit_rates(none).collect() == []
    assert spreading.spread_labels(none, 2).collect() == []


def test_activity_by_year(spark, tmp_path):
    # Made-up rows: teams that meet again in the same or a later year, repeated names and keys, missing values.
    more = [
        ("m1", "Eta", "2022", None, ["Ann Lee", "Bo Chen", None]),
        ("m2", None, "2021", "V2", ["Bo Chen", "Ann Lee", "Ann Lee"]),
        ("m3", "Iota", None, "V2", ["Ann Lee", "Gus"]),
        ("m4", "", "2026", "V2", []),
    ]
    publications(spark, [*TINY_ROWS, *more, more[0]]).write.parquet(f"{tmp_path}/publications.parquet")
    names = {"A": "Ann Lee", "B": "Bo Chen", "C": "Cy Diaz", "D": "Di Eze", "E": "Ed Fox", "F": "Flo Gill", "G": "Gus", "H": "Hal Ito", "Z": "Zed"}
    teams = [(2021, "AZ"), (2021, "AB"), (2022, "ABC"), (2022, "AB"), (2023, "AB"), (2023, "FG"), (2023, "H"), (2024, "CD"), (2025, "DEA"), (2026, "AZ")]
    want, met = set(), {n: set() for n in names}
    for year in range(2021, 2027):
        now = {n: [set(team) - {n} for y, team in teams if y == year and n in team] for n in names}
        for n, others in ((n, set().union(*papers)) for n, papers in now.items() if papers):
            want.add((names[n], year, len(now[n]), len(others), len(others - met[n])))
            met[n] |= others
    assert sorted(map(tuple, authors.author_year_activity(spark, str(tmp_path)).collect())) == sorted(want)


def test_graph_changes(spark):
    # Made-up revisions: one paper changes its title and an author, another an author only.
    later = publications(
        spark,
        [("k1", "Alpha 2", "2022", "V1", ["Ann Lee", "Bo Chen", "Joy Kim"]), ("k5", "Epsilon", "2023", "V1", ["Flo Gill", "Hal Ito"])],
        loaded_at=datetime.datetime(2025, 8, 1),
    )
    before = tiny(spark)
    got = {tuple(r) for r in graph_changes(before, before.unionByName(later)).collect()}

    def name(kind, text):
        return f"{kind}_{md5(text.encode()).hexdigest()}"

    def link(author, key):
        return name("e", f"{name('a', author)}|{name('p', key)}")

    assert got == {
        ("hyperedge", name("p", "k1"), "changed"),
        ("vertex", name("a", "Joy Kim"), "added"),
        ("vertex", name("a", "Gus"), "removed"),
        ("incidence", link("Joy Kim", "k1"), "added"),
        ("incidence", link("Cy Diaz", "k1"), "removed"),
        ("incidence", link("Hal Ito", "k5"), "added"),
        ("incidence", link("Gus", "k5"), "removed"),
    }
    assert graph_changes(before, before).isEmpty()


@pytest.mark.parametrize(
    ("kind", "values", "want"),
    [
        ("string", ["Ann", None], [["Ann"], None]),
        ("struct<_VALUE: string, _orcid: string>", [("Ann", None), None], [["Ann"], None]),
        ("array<string>", [["Bo", None, "Bo"], [], None], [["Bo", None, "Bo"], [], None]),
        ("array<struct<_VALUE: string, _orcid: string>>", [[("Bo", "1"), None], [], None], [["Bo", None], [], None]),
    ],
)
def test_members_of_any_type(spark, kind, values, want):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"n int, authors {kind}")
    got = normalize_members(rows)
    assert got.columns == ["n", "members"]
    assert [r.members for r in got.orderBy("n").collect()] == want


def test_projection_charts(spark):
    degrees = spark.createDataFrame([("a", 2), ("b", 2), ("c", 5)], "id string, degree long")
    pairs = spark.createDataFrame([("a", "b"), ("c", None)], "src string, dst string")
    marks = charts.degree_marks(degrees, "bars", "T").unionByName(charts.network_marks(pairs, "net", "T"))
    marks = marks.unionByName(charts.degree_marks(degrees.where(F.lit(False)), "none", "T"))
    marks = marks.unionByName(charts.network_marks(pairs.where(F.lit(False)), "nobody", "T"))
    got = {r.chart: r for r in charts.draw_projection_charts(marks).collect()}
    assert {k: (r.marks, r.links, r.mean) for k, r in got.items()} == {
        "bars": (2, None, 3.0), "net": (3, 1, None), "none": (0, None, None), "nobody": (0, 0, None)
    }
    assert got["bars"].image.count('class="bar"') == 2
    assert got["net"].image.count('class="node"') == 3


def test_distances_between_numbered_vertices(spark):
    links = spark.createDataFrame([(7, 1), (8, 1), (8, 2), (9, 2), (5, 3)], "vertex_id long, hyperedge_id long")
    steps = spreading.steps_from(links, links.where("vertex_id = 7").select("vertex_id"))
    assert sorted(map(tuple, steps.collect())) == [(7, 0), (8, 1), (9, 2)]
    assert steps.schema["vertex_id"].dataType.simpleString() == "bigint"
