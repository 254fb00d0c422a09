"""Rows and distinct keys per load day, late rows counted on their own day.

Each micro-batch writes its per-day row counts and its distinct (day, key)
pairs into its own partition; no watermark drops anything, so a row that
arrives weeks late still counts toward its ``loaded_at`` day. The report sums
rows and counts distinct keys over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperweave.operators.cleaning import has_key
from hyperweave.streaming.common import read_batches, run_until_caught_up, state_dir, table_stream, write_batch

MICROS_PER_DAY = 86_400_000_000


def utc_day(col: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / MICROS_PER_DAY).cast("int"))


def _write(batch: DataFrame, path: str, batch_id: int) -> None:
    days = batch.select(utc_day("loaded_at").alias("day"), "pub_key")
    write_batch(days.groupBy("day").agg(F.count("*").alias("rows")), f"{path}/rows", batch_id)
    write_batch(days.where(has_key("pub_key")).distinct(), f"{path}/day_keys", batch_id)


def daily_counts(spark: SparkSession, path: str) -> DataFrame:
    rows = read_batches(spark, f"{path}/rows", "day date, rows long").groupBy("day").agg(
        F.sum("rows").cast("long").alias("rows")
    )
    keys = read_batches(spark, f"{path}/day_keys", "day date, pub_key string").groupBy("day").agg(
        F.count_distinct("pub_key").alias("keys")
    )
    return rows.join(keys, "day", "left").select("day", "rows", F.coalesce("keys", F.lit(0)).cast("long").alias("keys"))


def stream_daily_ingest_counts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Process newly arrived publication rows, then return ``(day, rows, keys)``."""
    path = path or state_dir(spark, "daily_ingest", root)
    q = (
        table_stream(spark, root, "publications")
        .writeStream.option("checkpointLocation", f"{path}/_checkpoints/days")
        .foreachBatch(lambda df, batch_id: _write(df, path, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return daily_counts(spark, path)


# Reference SQL (DuckDB dialect) over the whole ``publications`` table.
STREAM_DAILY_INGEST_COUNTS_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, count(*) AS rows,
       count(DISTINCT CASE WHEN pub_key <> '' THEN pub_key END) AS keys
FROM publications GROUP BY 1
"""
