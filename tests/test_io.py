"""Round trips through the CSV, XML and snapshot formats."""

from pyspark.sql import functions as F

from hyperweave.operators import cleaning, model
from hyperweave.plans import graph
from hyperweave.sources.graph_csv import read_graph_csv, write_graph_csv
from hyperweave.sources.property_graph import load_hypergraph
from hyperweave.sources.records_xml import read_records_xml, write_records_xml
from tests.fixtures import publications

# Made-up records whose text exercises quoting and markup.
ODD_ROWS = [
    ("k/1", 'Comma, "quotes" and\na newline', "2023", None, ["Ann Lee", "Bo <b>Chen</b>"]),
    ("k/2", "On <i>k</i>-means & more", "2024", "V&V", ["Jürg Ö", "  Tab\tName "]),
    ("k/3", "  padded title  ", "2022", "", ["X Y", "X Y"]),
]


def records(spark):
    return cleaning.clean_publications(publications(spark, ODD_ROWS))


def test_graph_csv_round_trip(spark, workdir):
    recs = records(spark)
    v, h, i = model.build_vertices(recs), model.build_hyperedges(recs), model.build_incidence(recs)
    write_graph_csv(v, h, i, workdir, single_file=True)
    a, p, e = read_graph_csv(spark, workdir)
    assert sorted(a.select("node_id", "name").collect()) == sorted(v.collect())
    assert sorted(p.select("node_id", "title", "year", "dblp_key").collect()) == sorted(
        h.select("id", "title", "year", "key").collect()
    )
    assert sorted(e.select("edge_id", "from_id", "to_id").collect()) == sorted(i.collect())
    write_graph_csv(v, h, i, workdir)
    assert read_graph_csv(spark, workdir)[2].count() == i.count()


def test_records_xml_round_trip(spark, workdir):
    recs = records(spark)
    write_records_xml(recs, workdir)
    back = read_records_xml(spark, workdir)
    want = recs.withColumn("venue", F.when(F.col("venue") != "", F.col("venue")))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))


def test_snapshot_round_trip(spark, data_root, workdir):
    root = f"{data_root}/odd"
    h = load_hypergraph(spark, root)
    graph.save_graph(h, workdir)
    again = graph.load_graph(spark, workdir)
    assert sorted(again.incidence.collect()) == sorted(h.incidence.collect())
    assert sorted(again.vertices().collect()) == sorted(h.vertices().collect())
    assert sorted(again.hyperedges().collect()) == sorted(h.hyperedges().collect())
