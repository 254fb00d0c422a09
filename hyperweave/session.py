"""Where jobs keep checkpoints and intermediate tables.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that
publish tables write them under one shared folder. That folder is the
cluster's ``spark.checkpoint.dir``: it must be reachable from every executor,
so that a lost executor costs a recomputation, not the result. Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up once if unset in local mode."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="hyperweave-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for the tables that one run of a job publishes.

    No run writes over another's, so results read from there stay readable.
    Jobs take ``path`` for output that should have a lasting place.
    """
    return f"{shared_dir(spark)}/hyperweave/{name}/{uuid.uuid4().hex}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job's intermediate tables.

    Results are read from there when they are used, so it stays until
    :func:`remove_intermediate_tables` or the end of this Python process.
    """
    path = f"{shared_dir(spark)}/hyperweave/_scratch/{name}-{uuid.uuid4().hex}"
    if not _scratch:
        atexit.register(_remove_at_exit)
    _scratch[path] = located(spark, path)
    return path


#: Scratch folders that this process made and hasn't removed, with their file systems.
_scratch: dict[str, tuple[Any, Any]] = {}


def located(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """A path as Hadoop knows it, and the file system it lies in."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_intermediate_tables() -> None:
    """Delete all scratch tables that this process has written.

    For sessions that live long. Call it when the results returned so far have
    been used or written: those still to be read may need the tables.
    """
    while _scratch:
        p, files = _scratch.popitem()[1]
        files.delete(p, True)


def _remove_at_exit() -> None:
    try:
        remove_intermediate_tables()
    except (OSError, Py4JError):  # Spark's process ended first and can't be asked any more
        _scratch.clear()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into a scratch table and read back.

    For pieces that several branches of a job use. Unlike a cached frame the
    table belongs to this run alone: later jobs over the same source see the
    source as it is then, and executors keep nothing in memory.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    p, files = located(spark, path)
    return files.exists(p)


def remove_scratch(path: str) -> None:
    """Delete a folder from :func:`scratch_dir`, or a table in it, that is no longer read."""
    root = next((made for made in _scratch if path == made or path.startswith(f"{made}/")), None)
    if root is None:
        raise ValueError(f"not a scratch table of this process: {path}")
    p, files = _scratch[root] if path != root else _scratch.pop(root)
    files.delete(p if path == root else p.suffix(path[len(root) :]), True)
