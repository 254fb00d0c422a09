"""Edge cases of cleaning, degrees, components and text handling."""

import datetime

import pytest
from pyspark.sql import functions as F

from hyperweave.functions.ids import content_id
from hyperweave.functions.text import abbreviate_name, casefold, decode_named_entities, parse_year, strip_ws
from hyperweave.operators import cleaning, degrees, model
from hyperweave.operators import components as cc
from hyperweave.operators.scalars import bounded_frame
from hyperweave.plans import projection
from tests.fixtures import T0, publications


def test_whitespace_variants_give_one_id(spark):
    names = ["Ann Lee", "\tAnn Lee", "Ann Lee ", " Ann Lee\n", "　Ann Lee\x1f"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    ids = {r[0] for r in df.select(content_id("a_", strip_ws("n"))).collect()}
    assert len(ids) == 1


def test_year_parsing(spark):
    df = spark.createDataFrame([(" 2019",), ("2023",), ("n/a",), ("",), (None,), ("20x3",), ("+2024",)], "y string")
    assert [r[0] for r in df.select(parse_year("y")).collect()] == [2019, 2023, None, None, None, None, 2024]


def test_abbreviation(spark):
    df = spark.createDataFrame(
        [("Ann Lee",), ("Wei Wang 0001",), ("Gus",), ("",), ("  Émile  Zola ",)], "n string"
    )
    got = [r[0] for r in df.select(abbreviate_name("n")).collect()]
    assert got == ["A. Lee", "W. W. 0001", "Gus", "", "É. Zola"]


def test_entities_and_casefold(spark):
    df = spark.createDataFrame([("J&ouml;rg &amp; D&apos;Art &unknown; &#246;",), ("plain",)], "x string")
    assert [r[0] for r in df.select(decode_named_entities("x")).collect()] == [
        "J&#246;rg &#38; D&apos;Art &unknown; &#246;",
        "plain",
    ]
    names = spark.createDataFrame([("Straße",), ("STRASSE",)], "n string")
    assert {r[0] for r in names.select(casefold("n")).collect()} == {"strasse"}


def test_latest_load_wins_and_rejections_add_up(spark):
    later = T0 + datetime.timedelta(days=30)
    rows = [
        ("k1", "Old", "2023", "V", ["A B", "C D"], "dump", T0),
        ("k1", "New", "2023", "V", ["A B", "C D", "E F"], "import", later),
        ("k2", "Same", "2024", None, ["A B", "C D"], "dump", T0),
        ("k2", "Same", "2024", None, ["A B", "C D"], "dump", T0),
        ("", "Blank key", "2024", "V", ["A B", "C D"], "dump", T0),
        ("k3", "Old year", "1999", "V", ["A B", "C D"], "dump", T0),
        ("k4", "Alone", "2024", "V", ["A B", "  "], "dump", T0),
    ]
    raw = publications(spark, rows)
    recs = {r.key: r for r in cleaning.clean_publications(raw).collect()}
    assert recs["k1"].title == "New" and len(recs["k1"].members) == 3
    assert set(recs) == {"k1", "k2"}
    counts = {r.rule: r.rows for r in cleaning.rejection_counts(raw).collect()}
    assert counts == {"no_key": 1, "bad_year": 1, "few_members": 1, "duplicate_key": 2}
    assert sum(counts.values()) + len(recs) == len(rows)


def test_empty_input(spark):
    raw = publications(spark, [])
    h = model.from_records(cleaning.clean_publications(raw))
    p = projection.Projection(h)
    assert projection.density_of(p).first().density == 0.0
    assert projection.edge_inflation_of(p).first().inflation is None
    s = degrees.degree_summary(h.vertices()).first()
    assert (s.mean, s.median, s.max) == (None, None, None)
    assert degrees.degree_histogram(h.vertices()).count() == 0


def test_flat_histogram(spark):
    d = spark.createDataFrame([(f"v{i}", 3) for i in range(5)], "id string, degree long")
    rows = degrees.degree_histogram(d).collect()
    assert len(rows) == 30
    assert {r.bin: r.freq for r in rows if r.freq} == {15: 5}
    assert rows[0].lower == 2.5 and abs(rows[-1].upper - 3.5) < 1e-12


def test_histogram_puts_max_in_last_bin(spark):
    d = spark.createDataFrame([(f"v{i}", i) for i in range(1, 68)], "id string, degree long")
    got = {r.bin: r.freq for r in degrees.degree_histogram(d).collect()}
    assert sum(got.values()) == 67 and got[29] >= 1 and got[0] >= 1


def test_chain_is_one_component_and_limit_raises(spark):
    links = [(f"a_{i:04d}", f"p_{i:04d}") for i in range(300)] + [(f"a_{i + 1:04d}", f"p_{i:04d}") for i in range(300)]
    edges = spark.createDataFrame(links, "src string, dst string")
    nodes = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    labels = cc.component_labels(nodes, edges)
    assert labels.select("component").distinct().collect()[0][0] == "a_0000"
    with pytest.raises(cc.ComponentsDidNotConverge):
        cc.component_labels(nodes, edges, max_rounds=1)


def test_star_and_clique(spark):
    star = [(f"a_{i:02d}", f"p_{i:02d}") for i in range(10)] + [("a_hub", f"p_{i:02d}") for i in range(10)]
    clique = [(f"b_{i}", "p_big") for i in range(5)]
    inc = spark.createDataFrame(star + clique, "vertex_id string, hyperedge_id string")
    vrows = inc.select(F.col("vertex_id").alias("id"), F.col("vertex_id").alias("name")).distinct()
    hrows = inc.select(F.col("hyperedge_id").alias("id"), F.col("hyperedge_id").alias("title")).distinct()
    p = projection.Projection(model.Hypergraph(vrows, hrows, inc))
    local = {r.id: r for r in p.local_clustering().collect()}
    bip = {r.id: r.coefficient for r in p.bipartite_clustering().collect()}
    assert local["a_hub"].degree == 10 and local["a_hub"].coefficient == 0.0
    assert abs(bip["a_03"] - 0.1) < 1e-12 and abs(bip["a_hub"] - 0.1) < 1e-12
    assert all(local[f"b_{i}"].triangles == 6 and local[f"b_{i}"].coefficient == 1.0 for i in range(5))


def test_bounded_frame_keeps_rows_and_checks_its_bound(spark):
    df = spark.range(5).select(F.col("id"), (F.col("id") * 2).alias("twice"))
    held = bounded_frame(df, 5)
    assert held.schema == df.schema
    assert sorted(tuple(r) for r in held.collect()) == [(i, 2 * i) for i in range(5)]
    assert bounded_frame(df.where("id > 9"), 0).count() == 0
    with pytest.raises(ValueError):
        bounded_frame(df, 4)

