"""Stream sources over table folders and idempotent per-batch sinks.

A job runs with ``trigger(availableNow=True)``: it processes whatever has
arrived since its last run and stops, and its checkpoint lets the next run
resume exactly there. Sinks write each micro-batch into its own
``batch_id=N`` partition with overwrite, so a batch replayed after a failure
replaces its earlier, possibly partial, output instead of doubling it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from hyperweave.session import exists, located, shared_dir

#: Files that one micro-batch takes, so that a first run over a backlog is many bounded batches.
FILES_PER_BATCH = 1_000


def _is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = located(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the rows of table ``name`` of a data folder as its files arrive.

    A table stored as a folder ``<name>.parquet/`` is streamed file by file.
    Otherwise the data folder itself is watched for ``<name>.parquet`` and
    later ``<name>-<anything>.parquet`` files, so new rows can be delivered as
    new files next to the first one.
    """
    root = root.rstrip("/")
    table = f"{root}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(table).schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}{{,-*}}.parquet").parquet(root)


def state_dir(spark: SparkSession, job: str, root: str) -> str:
    """Output and checkpoint folder of ``job`` for one source folder."""
    return f"{shared_dir(spark)}/hyperweave/{job}/{hashlib.md5(root.encode('utf-8')).hexdigest()}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id`` of ``path``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All partitions written by :func:`write_batch`; empty with ``schema`` if none yet."""
    if exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema + ", batch_id int")


def run_until_caught_up(*queries) -> None:
    """Wait for available-now queries and surface the first failure."""
    for q in queries:
        q.awaitTermination()
