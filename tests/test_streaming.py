"""Streaming jobs stopped and restarted must end where one batch run over everything ends."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from hyperweave.operators import cleaning, model
from hyperweave.sources.versions import manifests
from hyperweave.streaming import daily_counts, graph_upsert


def _halves(spark, data_root, table, time_col, workdir):
    """Write the table as two single-file parts split at the median of ``time_col``."""
    src = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").withColumn("_t", F.unix_micros(time_col))
    cut = src.approxQuantile("_t", [0.5], 0.0)[0]
    for part, cond in (("early", F.col("_t") <= cut), ("late", F.col("_t") > cut)):
        src.where(cond).drop("_t").coalesce(1).write.parquet(f"{workdir}/{part}")


def _deliver(workdir, part, folder, table):
    """Drop one part into the watched folder as ``<table>[-part].parquet``."""
    os.makedirs(folder, exist_ok=True)
    (file,) = glob.glob(f"{workdir}/{part}/*.parquet")
    target = f"{folder}/{table}.parquet" if not glob.glob(f"{folder}/{table}*.parquet") else f"{folder}/{table}-{part}.parquet"
    shutil.copy(file, target)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_graph_upsert_across_runs_equals_rebuild(spark, data_root, workdir):
    _halves(spark, data_root, "publications", "loaded_at", workdir)
    folder, out = f"{workdir}/source", f"{workdir}/out"
    _deliver(workdir, "late", folder, "publications")
    graph_upsert.incremental_graph_upsert(spark, folder, out).count()
    _deliver(workdir, "early", folder, "publications")
    final = graph_upsert.incremental_graph_upsert(spark, folder, out)
    want = model.build_incidence(cleaning.clean_publications(spark.read.parquet(f"{data_root}/sf0.001/publications.parquet")))
    assert _rows(final) == _rows(want)
    before = manifests(spark, out)
    assert _rows(graph_upsert.incremental_graph_upsert(spark, folder, out)) == _rows(want) and manifests(spark, out) == before
    vertices = graph_upsert.published_tables(spark, out)["vertices"]
    assert _rows(vertices) == _rows(model.build_vertices(cleaning.clean_publications(
        spark.read.parquet(f"{data_root}/sf0.001/publications.parquet"))))


def test_daily_counts_count_late_rows_on_their_day(spark, data_root, workdir):
    _halves(spark, data_root, "publications", "loaded_at", workdir)
    folder, out = f"{workdir}/source", f"{workdir}/out"
    _deliver(workdir, "late", folder, "publications")
    daily_counts.stream_daily_ingest_counts(spark, folder, out).count()
    _deliver(workdir, "early", folder, "publications")
    final = daily_counts.stream_daily_ingest_counts(spark, folder, out)
    raw = spark.read.parquet(f"{data_root}/sf0.001/publications.parquet")
    want = raw.groupBy(daily_counts.utc_day("loaded_at").alias("day")).agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.when(F.col("pub_key") != "", F.col("pub_key"))).alias("keys"),
    )
    assert _rows(final) == _rows(want)
