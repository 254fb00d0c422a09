"""The tiny hypergraph, whose every measure is an exact fraction worked out by hand."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hyperweave.operators import cleaning, degrees, model
from hyperweave.plans import components, projection
from tests.fixtures import tiny

NAMES = ["Ann Lee", "Bo Chen", "Cy Diaz", "Di Eze", "Ed Fox", "Flo Gill", "Gus", "Hal Ito"]
# name: (degree, projection degree, triangles, local clustering, bipartite clustering)
EXPECTED = {
    "Ann Lee": (3, 4, 3, Fraction(1, 2), Fraction(3, 8)),
    "Bo Chen": (2, 2, 1, Fraction(1), Fraction(1, 2)),
    "Cy Diaz": (2, 3, 2, Fraction(2, 3), Fraction(11, 36)),
    "Di Eze": (2, 3, 2, Fraction(2, 3), Fraction(13, 36)),
    "Ed Fox": (1, 2, 1, Fraction(1), Fraction(5, 12)),
    "Flo Gill": (1, 1, 0, Fraction(0), Fraction(1)),
    "Gus": (1, 1, 0, Fraction(0), Fraction(1)),
    "Hal Ito": (1, 0, 0, Fraction(0), Fraction(0)),
}


@pytest.fixture(scope="module")
def graph(spark):
    records = cleaning.clean_publications(tiny(spark))
    h = model.from_records(records)
    return records, h, projection.Projection(h)


def close(a, b):
    return abs(float(a) - float(b)) < 1e-12


def test_records(graph):
    records, _, _ = graph
    got = {r.key: (r.title, list(r.members)) for r in records.collect()}
    assert sorted(got) == ["k1", "k2", "k3", "k4", "k5", "k6"]
    assert got["k2"] == ("Beta", ["Ann Lee", "Bo Chen"])
    assert got["k6"][1] == ["Hal Ito", "Hal Ito"]


def test_ids(graph):
    _, h, _ = graph
    names = {r.name: r.id for r in h.vertices().collect()}
    assert names["Ann Lee"] == "a_6d6c7882fe3fd5c973772bafa2a18731"
    ids = {r.id for r in h.hyperedges().collect()}
    assert "p_b637b17af08aced8850c18cccde915da" in ids
    links = model.build_incidence(cleaning.clean_publications(tiny(h.incidence.sparkSession)))
    assert links.where(F.col("id") == "e_99b4e3ed03d24f19258bcd718cf983e4").count() == 1


def test_per_vertex(graph):
    _, h, p = graph
    name = {r.id: r.name for r in h.vertices().collect()}
    deg = {name[r.id]: r.degree for r in h.vertices().collect()}
    local = {name[r.id]: r for r in p.local_clustering().collect()}
    bip = {name[r.id]: r.coefficient for r in p.bipartite_clustering().collect()}
    assert sorted(deg) == sorted(NAMES)
    for n, (d, pd, t, lc, bc) in EXPECTED.items():
        assert deg[n] == d, n
        assert local[n].degree == pd, n
        assert local[n].triangles == t, n
        assert close(local[n].coefficient, lc), n
        assert close(bip[n], bc), n


def test_overall(graph):
    _, h, p = graph
    assert h.vertices().count() == 8
    assert h.hyperedges().count() == 6
    assert h.incidence.count() == 13
    assert p.pairs.count() == 8
    assert p.triangles().count() == 3
    infl = projection.edge_inflation_of(p).first()
    assert close(infl.inflation, Fraction(8, 13))
    assert close(projection.density_of(p).first().density, Fraction(2, 7))
    assert close(projection.average_clustering_of(p).first()[0], Fraction(23, 48))
    assert close(projection.average_bipartite_clustering_of(p).first()[0], Fraction(95, 192))
    sizes = {r.degree: r.freq for r in degrees.degree_distribution(h.hyperedges()).collect()}
    assert sizes == {1: 1, 2: 3, 3: 2}
    assert degrees.degree_summary(h.vertices()).first().median == 1.5
    assert degrees.degree_summary(p.degrees).first().median == 2.0


def test_components(graph):
    _, h, _ = graph
    labels = components.labels_of(h)
    sizes = sorted(r["count"] for r in labels.groupBy("component").count().collect())
    assert sizes == [2, 3, 9]
    s = components.summary_of(labels).first()
    assert (s.components, s.largest) == (3, 9)
    assert close(s.largest_share, Fraction(9, 14))
    assert components.projection_components_of(labels).first().components == 3
    smallest = labels.groupBy("component").agg(F.min("id").alias("m")).collect()
    assert all(r.component == r.m for r in smallest)
