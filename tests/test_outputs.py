"""What jobs write beside the rows they return, and tables that are published as versions."""

from datetime import datetime, timedelta, timezone
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperweave.operators import model
from hyperweave.operators import projection as pr
from hyperweave.operators.cleaning import clean_publications
from hyperweave.plans import graph, publications, versions
from hyperweave.plans.versions import graph_versions
from hyperweave.sources.property_graph import load_hypergraph
from hyperweave.sources.versions import manifests, publish, put_manifest, read_published
from tests.fixtures import TINY_ROWS
from tests.fixtures import publications as table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_clean_records_come_with_counts_of_rejected_rows(spark, workdir):
    table(spark, TINY_ROWS).write.parquet(f"{workdir}/publications.parquet")
    got = publications.clean_publications(spark, workdir, path=f"{workdir}/out")
    assert rows(got) == rows(spark.read.parquet(f"{workdir}/out/records")) and got.count() == 6
    rejected = dict(rows(spark.read.parquet(f"{workdir}/out/rejected")))
    assert rejected == {"no_key": 1, "bad_year": 3, "few_members": 2, "duplicate_key": 1}


def test_graph_jobs_report_defects_and_links(spark, data_root, workdir):
    root = f"{data_root}/odd"
    graph.load_property_graph(spark, root, path=f"{workdir}/graph")
    checked = graph.graph_consistency_check(spark, root).first()
    repeated = spark.read.parquet(f"{workdir}/graph/repeated_links")
    assert repeated.agg(F.sum(F.col("rows") - 1)).first()[0] == checked.repeated_links > 0
    assert spark.read.parquet(f"{workdir}/graph/dangling_endpoints").count() == checked.unlisted_authors + checked.unlisted_papers > 0
    nodes = graph.hub_subgraph(spark, root, path=f"{workdir}/hubs")
    links = spark.read.parquet(f"{workdir}/hubs/links")
    assert rows(links) == rows(graph.hub_subgraph_links(spark, root))
    assert nodes.agg(F.sum("degree")).first()[0] == 2 * links.count()


@pytest.mark.parametrize("k", [3, 100])
def test_strongest_pairs_form_few_others(spark, data_root, k):
    h = load_hypergraph(spark, f"{data_root}/sf0.001").stored()
    every = sorted((-r.shared for r in pr.shared_counts(h.incidence).collect()))
    least = -every[k - 1]
    got = pr.strongest_pairs(h.incidence, h.vertices(), k)
    assert sorted(-r.shared for r in got.collect()) == [s for s in every if -s >= least]
    assert pr.candidate_pairs(h.incidence, h.vertices(), least).count() < len(every) / (2 if least > 1 else 0.9)


def test_versions_are_whole_and_unchanging(spark, workdir):
    one, two = (spark.createDataFrame([(x,)], "a int") for x in (1, 2))
    publish(spark, workdir, {"t": one, "u": one}, {"note": "first"})
    spark.createDataFrame([(9,)], "a int").write.parquet(f"{workdir}/tables/00000002-stopped/t")  # a run that never finished
    publish(spark, workdir, {"t": two, "u": two}, {"note": "second"})
    found = manifests(spark, workdir)
    assert [(m["number"], m["note"]) for m in found] == [(1, "first"), (2, "second")]
    assert [rows(read_published(spark, m, "t")) for m in found] == [[(1,)], [(2,)]]


def test_a_version_per_month_whatever_the_number_of_runs(spark, workdir):
    start = datetime(2025, 1, 31, 23, 30, tzinfo=timezone.utc)
    loads = [
        [("k1", "t", "2023", "v", ["A", "B"]), ("k2", "t", "2023", "v", ["C", "D"])],
        [("k1", "t", "2023", "v", ["A", "E"])],  # a revision takes a member away
        [("k9", "t", "1900", "v", ["A", "B"])],  # nothing that counts
        [("k3", "t", "2024", "v", ["A", "B", "C"])],
    ]
    steps = [timedelta(0), timedelta(hours=1), timedelta(days=40), timedelta(days=41)]
    tables = [table(spark, new, loaded_at=start + step) for new, step in zip(loads, steps, strict=True)]
    for upto in (2, 3, 4):  # the third run adds to a month that was published already
        everything = tables[0]
        for further in tables[1:upto]:
            everything = everything.unionByName(further)
        everything.write.mode("overwrite").parquet(f"{workdir}/publications.parquet")
        got = graph_versions(spark, workdir, path=f"{workdir}/versions")
    assert rows(graph_versions(spark, workdir)) == rows(got)
    assert [tuple(r)[1:] for r in got.orderBy("version").collect()] == [(4, 2, 4, 4, 0), (4, 2, 4, 1, 1), (5, 3, 7, 3, 0)]
    last = manifests(spark, f"{workdir}/versions")[-1]
    assert rows(read_published(spark, last, "incidence")) == rows(model.build_incidence(clean_publications(everything)))


def test_months_share_what_stays_the_same(spark, workdir):
    loads = {  # made up for the test
        1: [("k1", "t", "2023", "v", ["A", "B", "B"]), ("k2", "t", "2023", "v", ["C", "D"])],
        2: [("k1", "t2", "2023", "v", ["B", "E"]), ("k1", "t3", "2023", "v", ["B", "E"])],  # A goes
        3: [("k3", "t", "2024", "v", ["E", "F"])],
        5: [("k2", "t", "2024", "v", ["A", "D"])],  # A comes back, C goes
        6: [("k4", "t", "2024", "v", ["G", "H"])],
    }
    tables = {month: table(spark, new, loaded_at=datetime(2025, month, 3, tzinfo=timezone.utc)) for month, new in loads.items()}
    everything = {month: reduce(DataFrame.unionByName, [t for m, t in tables.items() if m <= month]) for month in tables}
    for upto in (5, 6):
        everything[upto].write.mode("overwrite").parquet(f"{workdir}/publications.parquet")
        graph_versions(spark, workdir, path=f"{workdir}/versions")
    found = manifests(spark, f"{workdir}/versions")
    assert [(m["month"], m["added"], m["removed"]) for m in found] == [
        ("2025-01-01", 4, 0), ("2025-02-01", 1, 1), ("2025-03-01", 2, 0), ("2025-05-01", 1, 1), ("2025-06-01", 2, 0)
    ]
    for m, rows_then in zip(found, everything.values(), strict=True):
        records = clean_publications(rows_then)
        for name, build in (("vertices", model.build_vertices), ("hyperedges", model.build_hyperedges), ("incidence", model.build_incidence)):
            expected = rows(build(records))
            assert rows(read_published(spark, m, name)) == expected
            assert m["incidences" if name == "incidence" else name] == len(expected)
    first_run = spark.read.parquet(f"{found[0]['folder']}/hyperedges")
    assert {m["folder"] for m in found[:4]} == {found[0]["folder"]} and first_run.count() == 5  # one row per record, not per month


def test_late_rows_reach_all_later_months_after_a_stop(spark, workdir, monkeypatch):
    first, second, late = (
        table(spark, [(key, "t", "2023", "v", [key, "A"])], loaded_at=datetime(2025, month, 3, tzinfo=timezone.utc))
        for key, month in (("k1", 1), ("k2", 2), ("k3", 1))
    )
    versions.publish_months(first.unionByName(second), f"{workdir}/versions")
    everything = first.unionByName(second).unionByName(late)

    def stops_after_january(spark, path, manifest):
        if manifest["month"] > "2025-01-01":
            raise InterruptedError
        return put_manifest(spark, path, manifest)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(versions, "put_manifest", stops_after_january)
        versions.publish_months(everything, f"{workdir}/versions")
    versions.publish_months(everything, f"{workdir}/versions")
    assert [(m["month"], m["hyperedges"]) for m in manifests(spark, f"{workdir}/versions")] == [
        ("2025-01-01", 1), ("2025-02-01", 2), ("2025-01-01", 2), ("2025-02-01", 3)
    ]
