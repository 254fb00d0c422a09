"""Search responses against expected rows written by hand. All responses are made up."""

from datetime import datetime, timezone

from hyperweave.plans import graph, publications
from tests.fixtures import publications as publication_table

COLUMNS = "response_id long, batch_no long, query_text string, first_hit int, fetched_at timestamp, http_status int, body string"


def hit(key, title="T", authors=("A &amp; B", "J&ouml;rg"), venues=("V", "W")):
    names = "".join(f"<author>{a}</author>" for a in authors)
    return f"<hit><info><authors>{names}</authors><title>{title}</title>{''.join(f'<venue>{v}</venue>' for v in venues)}<year>2024</year><key>{key}</key></info></hit>"


def body(*hits):
    return f"<result><hits>{''.join(hits)}</hits></result>"


def responses(spark, folder):
    def at(hour):
        return datetime(2025, 1, 1, hour, tzinfo=timezone.utc)

    rows = [
        (1, 1, "q", 0, at(1), 503, "<html>busy"),
        (2, 1, "q", 100, at(2), 200, body(hit("k3", "from page 2"), hit("k1", "too late"))),
        (3, 1, "q", 0, at(3), 200, body("<hit></hit>", hit("k1", "first"), hit("k2", authors=("Solo",)), hit(""), hit("k4", title=""))),
        (4, 2, "r", 0, at(0), 200, body(hit("k1", "other batch"), hit("k5", venues=()))),
        (5, 2, "r", 100, at(4), 200, body(hit("k6"))[:-30]),
        (6, 3, "s", 0, at(5), 503, "<html>busy"),
    ]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/search_responses.parquet")


def test_bipartite_graph_and_name_variants(spark, data_root, workdir):
    nodes = graph.bipartite_graph(spark, f"{data_root}/odd")
    ids = graph.load_property_graph(spark, f"{data_root}/odd", path=f"{workdir}/graph")
    assert sorted((r.id, r.side) for r in nodes.collect()) == sorted((r.node_id, r.side) for r in ids.collect())
    assert nodes.where("(side = 0 and title is not null) or (side = 1 and name is not null)").isEmpty()
    rows = [("k1", "t", "2024", "v", ["Ann Lee", " ANN LEE", "Stra\u00dfe"]), ("k2", "t", "2024", "v", ["STRASSE", "Bo", "Bo"])]
    publication_table(spark, rows).write.parquet(f"{workdir}/publications.parquet")
    found = sorted(tuple(r) for r in publications.name_variants(spark, workdir).collect())
    assert found == [("ann lee", ["ANN LEE", "Ann Lee"], 2), ("strasse", ["STRASSE", "Stra\u00dfe"], 2)]
