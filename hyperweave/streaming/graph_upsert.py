"""Keep the graph tables current as publication rows arrive, without rebuilds.

Rows that pass the cleaning rules feed a stateful ``min`` per key (latest
load first, then the smallest payload), so a late or revised row replaces its
key's record whatever order rows arrive in. Each micro-batch writes only the
records whose winner changed into its own partition. When a run has caught up,
these changes are merged with the last version of the records and published as
the next one with all graph tables: links of a replaced record are gone there,
and so is a vertex whose last link went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperweave.operators.cleaning import DEFAULT_MIN_MEMBERS, DEFAULT_YEARS, kept_rows
from hyperweave.operators.model import build_hyperedges, build_incidence, build_vertices
from hyperweave.plans.publications import BUILD_INCIDENCE_SQL
from hyperweave.session import written
from hyperweave.sources.versions import manifests, publish, read_published
from hyperweave.streaming.common import read_batches, run_until_caught_up, state_dir, table_stream, write_batch

RECORD = ("key", "title", "year", "venue", "members")
_RECORD_SCHEMA = "key string, title string, year string, venue string, members array<string>"


def published_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The graph tables as last published: ``records``, ``vertices``, ``hyperedges`` and ``incidence``."""
    last = manifests(spark, path)[-1]
    return {name: read_published(spark, last, name) for name in ("records", "vertices", "hyperedges", "incidence")}


def publish_changes(spark: SparkSession, path: str) -> None:
    """Fold the batches since the last version into a new one; without any, the last one stays.

    A version holds all records, so only batches after it are read, however many came before.
    """
    last = next(iter(manifests(spark, path)[::-1]), None)
    batches = read_batches(spark, f"{path}/records", _RECORD_SCHEMA).where(F.col("batch_id") > (last["batch"] if last else -1))
    newest = batches.agg(F.max("batch_id")).first()[0]
    if newest is None and last:
        return
    versions = batches.select(*RECORD, "batch_id")
    if last:
        versions = versions.unionByName(read_published(spark, last, "records").withColumn("batch_id", F.lit(-1)))
    winner = versions.groupBy("key").agg(F.max_by(F.struct(*RECORD), "batch_id").alias("r")).select("r.*")
    records = written(winner, "records")
    tables = {"records": records, "vertices": build_vertices(records), "hyperedges": build_hyperedges(records), "incidence": build_incidence(records)}
    publish(spark, path, tables, {"batch": -1 if newest is None else newest})


def incremental_graph_upsert(
    spark: SparkSession,
    root: str,
    path: str | None = None,
    years: tuple[int, int] = DEFAULT_YEARS,
    min_members: int = DEFAULT_MIN_MEMBERS,
) -> DataFrame:
    """Fold newly arrived publication rows into the graph tables; return the incidence table.

    Vertices, hyperedges and incidence are published together as a new version.
    """
    path = path or state_dir(spark, "graph_upsert", root)
    kept = kept_rows(table_stream(spark, root, "publications"), years, min_members)
    winners = kept.groupBy("key").agg(
        F.min(F.struct((-F.unix_micros("loaded_at")).alias("neg_loaded"), "title", "year", "venue", "members")).alias("w")
    )
    q = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", f"{path}/_checkpoints/records")
        .foreachBatch(lambda df, batch_id: write_batch(df.select("key", "w.title", "w.year", "w.venue", "w.members"), f"{path}/records", batch_id))
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    publish_changes(spark, path)
    return published_tables(spark, path)["incidence"]

# Reference SQL (DuckDB dialect): after all rows are folded in, the incidence
# table equals that of a full rebuild.
INCREMENTAL_GRAPH_UPSERT_SQL = BUILD_INCIDENCE_SQL
