"""Components, their diameters and their growth against plain searches of small graphs."""

import random
from collections import defaultdict, deque

import numpy as np
import pytest

from hyperweave.operators.diameters import diameters, local_diameters
from hyperweave.operators.growth import components_over_time, lifted, linked_down
from hyperweave.operators.model import Hypergraph
from hyperweave.plans.components import component_depths, labels_of
from hyperweave.plans.publications import component_growth
from tests.fixtures import publications


def searched(links, start):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    distance, queue = {start: 0}, deque([start])
    while queue:
        x = queue.popleft()
        for y in near[x] - distance.keys():
            distance[y] = distance[x] + 1
            queue.append(y)
    return distance


def plain_diameters(links):
    """``(smallest node, diameter)`` of each component."""
    out = {}
    for node in {x for link in links for x in link}:
        distance = searched(links, node)
        out[min(distance)] = max(out.get(min(distance), 0), max(distance.values()))
    return out


def random_links(seed, n, m):
    rng = random.Random(seed)
    return sorted({tuple(sorted(rng.sample(range(n), 2))) for _ in range(m)})


def with_components(links):
    smallest = {node: min(searched(links, node)) for node in {x for link in links for x in link}}
    return [(smallest[a], a, b) for a, b in links]


CHAIN = [(i, i + 1) for i in range(1000)]
CYCLE = [(i, (i + 1) % 150) for i in range(150)]


@pytest.mark.parametrize("links", [CHAIN, CYCLE, *(random_links(s, 60, 30 + 6 * s) for s in range(12))])
def test_diameters_within_a_task(links):
    rows = np.array(with_components(links) if len(links) < 900 else [(0, a, b) for a, b in links])
    names, found = local_diameters(rows[:, 1], rows[:, 2], rows[:, 0])
    expected = plain_diameters(links) if len(links) < 900 else {0: 1000}
    assert dict(zip(names.tolist(), found.tolist(), strict=True)) == expected


@pytest.mark.parametrize("small", [3, 50_000])
def test_diameters_of_large_and_small_components(spark, small):
    shifted = [(a + 100, b + 100) for a, b in random_links(7, 12, 12)]
    links = [(i, i + 1) for i in range(6)] + shifted + [(200, 201)]
    rows = spark.createDataFrame(with_components(links), "component long, a long, b long").repartition(3)
    assert {r.component: r.diameter for r in diameters(rows, small).collect()} == plain_diameters(links)


def graph(spark, vertices, hyperedges, links):
    return Hypergraph(
        spark.createDataFrame([(v, "n") for v in vertices], "id string, name string"),
        spark.createDataFrame([(h, "t") for h in hyperedges], "id string, title string"),
        spark.createDataFrame(links, "vertex_id string, hyperedge_id string"),
    )


def test_an_id_on_both_sides_is_two_nodes(spark):
    h = graph(spark, ["x", "a"], ["x", "p"], [("x", "p"), ("a", "x")])
    got = {(r.id, r.side): r.component for r in labels_of(h).collect()}
    assert got == {("x", 0): "p", ("p", 1): "p", ("a", 0): "a", ("x", 1): "a"}


def test_depths_count_unlinked_nodes(spark, workdir):
    rows = {
        "author_nodes": [("a_1", "author", "n"), ("a_9", "author", "n")],
        "paper_nodes": [("p_1", "paper", "t", None, None, "k")],
        "authored_edges": [("e", "a_1", "p_1", "authored"), ("e", "a_1", "p_1", "authored"), ("f", "a_1", "p_2", "authored")],
    }
    columns = {
        "author_nodes": "node_id string, node_label string, name string",
        "paper_nodes": "node_id string, node_label string, title string, year string, venue string, dblp_key string",
        "authored_edges": "edge_id string, from_id string, to_id string, edge_label string",
    }
    for name, table in rows.items():
        spark.createDataFrame(table, columns[name]).write.parquet(f"{workdir}/{name}.parquet")
    assert sorted(map(tuple, component_depths(spark, workdir).collect())) == [("a_1", 3, 2), ("a_9", 1, 0)]


@pytest.mark.parametrize("times", [1, 2, 7, 30])
def test_growth_equals_searching_each_time(spark, times):
    rng = random.Random(times)
    first = [rng.randrange(times) for _ in range(40)]
    links = [(a, b, rng.randrange(max(first[a], first[b]), times)) for a, b in random_links(times, 40, 45)]
    nodes = spark.createDataFrame([(i, 2000 + t) for i, t in enumerate(first)], "number long, year int")
    rows = spark.createDataFrame([(a, b, 2000 + max(first[a], first[b])) for a, b, _ in links], "a long, b long, year int")
    expected = []
    for now in sorted(set(first)):
        there = [i for i in range(40) if first[i] <= now]
        own = [(a, b) for a, b, _ in links if max(first[a], first[b]) <= now]
        parts = {frozenset(searched(own, i)) for i in there}
        expected.append((2000 + now, len(parts), max(map(len, parts))))
    assert sorted(map(tuple, components_over_time(rows, nodes, "year").collect())) == expected


def test_growth_search_holds_each_link_once(spark):
    rng = random.Random(5)
    links = [(a, b, rng.randrange(30)) for a, b in random_links(5, 40, 80)]
    now = spark.createDataFrame([(min(a, b), max(a, b), at, False) for a, b, at in links], "a long, b long, at int, settled boolean")
    before = len(links)
    for _ in range(3):
        now = spark.createDataFrame(linked_down(now).collect(), "a long, b long, at int, parent boolean, settled boolean")
        now = spark.createDataFrame(lifted(now).collect(), "a long, b long, at int, settled boolean")
        assert now.count() <= before
        before = now.count()


def test_growth_counts_nodes_by_size(spark):
    nodes = spark.createDataFrame([(5, 2001, 4), (7, 2001, 1), (2, 2003, 1), (9, 2003, 4)], "number long, year int, size int")
    links = spark.createDataFrame([(7, 2, 2003), (9, 2, 2003), (2, 9, 2003), (5, 5, 2003)], "a long, b long, year int")
    assert sorted(map(tuple, components_over_time(links, nodes, "year", "size").collect())) == [(2001, 2, 4), (2003, 2, 6)]


def test_growth_of_publications(spark, workdir):
    table = [("k1", "t", "2001", "v", ["A", "B"]), ("k2", "t", "2001", "v", ["C", "D"]), ("k3", "t", "2004", "v", ["B", "C"]), ("k4", "t", "2004", "v", ["E", "E"])]
    publications(spark, table).write.parquet(f"{workdir}/publications.parquet")
    assert sorted(map(tuple, component_growth(spark, workdir).collect())) == [(2001, 2, 4, 2, 3, 0.5), (2004, 4, 5, 2, 7, 7 / 9)]


def test_growth_numbers_outgrow_an_int(spark, workdir):
    table = [("k1", "t", "2000000000", "v", ["A", "B"]), ("k2", "t", "2000000000", "v", ["B", "C"])]
    publications(spark, table).write.parquet(f"{workdir}/publications.parquet")
    assert list(map(tuple, component_growth(spark, workdir).collect())) == [(2_000_000_000, 2, 3, 1, 5, 1.0)]
