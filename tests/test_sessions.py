"""Jobs in one session: changed sources are seen, runs don't disturb each other, built graphs can be analysed."""

import shutil

import pytest

from hyperweave.plans import components, graph, projection, publications, reports
from hyperweave.session import located, remove_intermediate_tables, shared_dir


def write_graph(spark, path, links):
    spark.createDataFrame([(a, "author", a) for a, _ in links], "node_id string, node_label string, name string").write.parquet(f"{path}/author_nodes.parquet")
    papers = "node_id string, node_label string, title string, year string, venue string, dblp_key string"
    spark.createDataFrame([(p, "paper", p, None, None, p) for _, p in links], papers).write.parquet(f"{path}/paper_nodes.parquet")
    edges = "edge_id string, from_id string, to_id string, edge_label string"
    spark.createDataFrame([(f"{a}{p}", a, p, "authored") for a, p in links], edges).write.parquet(f"{path}/authored_edges.parquet")


def test_jobs_follow_replaced_tables(spark, tmp_path):
    root = tmp_path / "graph"
    jobs = [projection.projection_degrees, projection.local_clustering, graph.vertex_degrees, reports.vertex_report]
    for links in ([("a1", "p1"), ("a2", "p1")], [("a1", "p1"), ("a2", "p1"), ("a3", "p1")]):
        if root.exists():
            shutil.rmtree(root)
        write_graph(spark, str(root), links)
        assert [job(spark, str(root)).count() for job in jobs] == [len(links)] * len(jobs)
        assert reports.compare_representations(spark, str(root)).where("representation = 'projection'").first().edges == len(links) * (len(links) - 1) // 2
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_no_intermediate_table_outlives_its_use(spark, data_root):
    remove_intermediate_tables()
    folder, files = located(spark, f"{shared_dir(spark)}/hyperweave/_scratch")
    before = len(files.listStatus(folder))
    assert reports.vertex_report(spark, f"{data_root}/sf0.001").count() > 0
    assert len(files.listStatus(folder)) > before
    remove_intermediate_tables()
    assert len(files.listStatus(folder)) == before


@pytest.mark.parametrize("job", [publications.write_records_xml, publications.publications_to_graph_tables, graph.snapshot_graph])
def test_a_second_run_leaves_the_first_result_readable(spark, data_root, job):
    first = job(spark, f"{data_root}/sf0.001")
    before = sorted(map(str, first.collect()))
    job(spark, f"{data_root}/odd").collect()
    assert sorted(map(str, first.collect())) == before


def test_pair_estimate_is_close(spark, data_root):
    root = f"{data_root}/sf0.01"
    estimate, exact = projection.approx_pair_count(spark, root).first(), projection.project_pairs(spark, root).count()
    assert abs(estimate.pairs_estimate - exact) <= 0.02 * exact and estimate.upper_bound >= exact


def test_cap_keeps_the_smallest_keys(spark, data_root):
    keys = sorted(r.key for r in publications.clean_publications(spark, f"{data_root}/sf0.001").collect())
    for n in (0, 1, 17, len(keys), len(keys) + 5):
        assert sorted(r.key for r in publications.cap_records(spark, f"{data_root}/sf0.001", n).collect()) == keys[:n]
