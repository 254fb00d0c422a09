"""Tables published together as versions of a whole.

A version is a folder with one Parquet table per name. It counts as published once
its manifest file is there, which is put in place in one step after all tables are
written. Readers go by manifests, so they see all tables of a version or none, and
a run that stopped half-way leaves nothing to them. Published versions never change.

Versions of successive days can share their tables. Each row then says from which day
(``since``) to before which day (``until``, null if none) it holds, so rows that stay the
same are written once and not with every version.
"""

from __future__ import annotations

import json
import uuid
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperweave.session import exists, located


def publish(spark: SparkSession, path: str, tables: dict[str, DataFrame], about: dict[str, Any]) -> dict[str, Any]:
    """Write ``tables`` as the next version under ``path`` and return its manifest.

    ``about`` is kept in the manifest. If two runs publish at once, one fails
    and its tables stay unread.
    """
    return put_manifest(spark, path, store(spark, path, tables) | about)


def store(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> dict[str, Any]:
    """Write ``tables`` for the next version and return the ``number`` and ``folder`` of its manifest.

    Nobody reads them before :func:`put_manifest`.
    """
    number = 1 + max((m["number"] for m in manifests(spark, path)), default=0)
    folder = f"{path}/tables/{number:08d}-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    return {"number": number, "folder": folder}


def put_manifest(spark: SparkSession, path: str, manifest: dict[str, Any]) -> dict[str, Any]:
    """Publish stored tables as the version ``manifest["number"]``.

    With a day ``as_of``, written YYYY-MM-DD, the version has the rows that hold on that day.
    """
    number = manifest["number"]
    hidden, fs = located(spark, f"{path}/manifests/.{uuid.uuid4().hex}")
    out = fs.create(hidden)
    out.write(bytearray(json.dumps(manifest).encode()))
    out.close()
    if not fs.rename(hidden, located(spark, f"{path}/manifests/{number:08d}.json")[0]):
        raise RuntimeError(f"version {number} of {path} was published by another run")
    return manifest


def manifests(spark: SparkSession, path: str) -> list[dict[str, Any]]:
    """The manifests of all published versions, oldest first."""
    if not exists(spark, f"{path}/manifests"):
        return []
    rows = spark.read.option("wholetext", True).text(f"{path}/manifests").collect()
    return sorted((json.loads(r.value) for r in rows), key=lambda m: m["number"])


def read_published(spark: SparkSession, manifest: dict[str, Any], name: str) -> DataFrame:
    """One table of a published version."""
    table = spark.read.parquet(f"{manifest['folder']}/{name}")
    if "as_of" not in manifest:
        return table
    day = F.lit(date.fromisoformat(manifest["as_of"]))
    return table.where((F.col("since") <= day) & (F.col("until").isNull() | (F.col("until") > day))).drop("since", "until")
