"""Raw dump files, ordered batch merges and the one-call build."""

from hyperweave.operators import cleaning, model
from hyperweave.operators import components as cc
from hyperweave.sources.records_xml import read_records_xml, write_records_xml
from tests.fixtures import TINY_ROWS, publications

# A made-up dump file: a header, two kinds of element, a named entity, an
# attribute on an author, inline markup in a title, and a cut-off element.
DUMP = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE dblp SYSTEM "dblp.dtd">
<dblp>
<inproceedings mdate="2024-01-01" key="conf/x/1"><author>J&ouml;rg Lee</author><author orcid="0000">Bo Chen</author><title>On <i>k</i>-means.</title><year>2023</year><booktitle>X</booktitle></inproceedings>
<article mdate="2024-01-01" key="journals/y/2"><author>Cy Diaz</author><title>Skipped</title></article>
<inproceedings mdate="2024-02-01" key="conf/x/1"><author>J&ouml;rg Lee</author><author>Bo Chen</author><author>Di Eze</author><title>On <i>k</i>-means, revised.</title><year>2023</year><booktitle>X</booktitle></inproceedings>
<inproceedings mdate="2024-01-01" key="conf/x/3"><author>Ed Fox</author><title>Cut off
</dblp>
"""


def test_records_without_title_or_venue_come_back_null(spark, workdir):
    rows = [("k1", None, "2023", "", ["A", "B & <C>"]), ("k2", "", "2023", None, [" A "]), ("k3", " x\n", "2023", "v", [])]
    records = spark.createDataFrame(rows, "key string, title string, year string, venue string, members array<string>")
    write_records_xml(records, f"{workdir}/xml")
    assert spark.read.text(f"{workdir}/xml").where("value like '%<title%'").count() == 3
    got = {r.key: (r.title, r.venue, r.members) for r in read_records_xml(spark, f"{workdir}/xml").collect()}
    assert got == {"k1": (None, None, ["A", "B & <C>"]), "k2": (None, None, [" A "]), "k3": (" x\n", "v", [])}


def test_merge_batches_first_batch_wins(spark):
    a = spark.createDataFrame([("k1", 0, "a0"), ("k2", 1, "a1")], "key string, pos int, v string")
    b = spark.createDataFrame([("k1", 0, "b0"), ("k3", 5, "b5")], "key string, pos int, v string")
    got = {r.key: (r.batch, r.v) for r in cleaning.merge_batches([a, b]).collect()}
    assert got == {"k1": (0, "a0"), "k2": (0, "a1"), "k3": (1, "b5")}


def test_build_with_cap_and_induced_components(spark):
    records, h = model.build_hypergraph(publications(spark, TINY_ROWS), max_records=3)
    assert sorted(r.key for r in records.collect()) == ["k1", "k2", "k3"]
    assert h.incidence.count() == 7
    nodes = h.nodes().select("id")
    edges = h.incidence.selectExpr("vertex_id as src", "hyperedge_id as dst")
    assert cc.induced_components(nodes, edges, h.vertices().select("id")).first().components == 4
    assert cc.induced_components(nodes, edges, nodes).first().components == 1
