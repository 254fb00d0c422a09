"""Search responses as a stream; the first-wins record per key survives restarts.

The winner of a key is a ``min`` over the search order, kept in Spark's state
store, so it does not depend on the order responses arrive in: a late
response from an earlier batch simply replaces the winner it precedes. In
update mode each micro-batch emits only keys whose winner changed, and those
rows land in the batch's own partition of the records table. Reading the
table takes the smallest winner per key, which is the upserted state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperweave.sources.search_xml import ORDER, parse_responses
from hyperweave.streaming.common import read_batches, run_until_caught_up, state_dir, table_stream, write_batch

_WINNER_SCHEMA = (
    "key string, w struct<batch_no: bigint, first_hit: int, fetched_at: timestamp, response_id: bigint, pos: int, "
    "title: string, year: string, venue: string, members: array<string>>"
)


def current_records(spark: SparkSession, path: str) -> DataFrame:
    """The records table as of the last completed micro-batch."""
    rows = read_batches(spark, f"{path}/records", _WINNER_SCHEMA)
    best = rows.groupBy("key").agg(F.min("w").alias("w"))
    return best.select(
        "key", "w.title", "w.year", "w.venue", "w.members",
        F.col("w.batch_no").cast("long").alias("batch_no"),
        (F.col("w.first_hit") + F.col("w.pos")).cast("long").alias("hit_rank"),
    )


def stream_search_ingest(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Process newly arrived search responses, then return the records table."""
    path = path or state_dir(spark, "search_stream", root)
    hits = parse_responses(table_stream(spark, root, "search_responses"))
    kept = hits.candidates.where(F.col("skip").isNull())
    winners = kept.groupBy("key").agg(
        F.min(F.struct(*ORDER, "title", "year", "venue", "members")).alias("w")
    )
    records = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", f"{path}/_checkpoints/records")
        .foreachBatch(lambda df, batch_id: write_batch(df, f"{path}/records", batch_id))
        .trigger(availableNow=True)
        .start()
    )
    quarantine = (
        hits.quarantine.writeStream.format("parquet")
        .option("path", f"{path}/quarantine")
        .option("checkpointLocation", f"{path}/_checkpoints/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(records, quarantine)
    return current_records(spark, path)
