"""Parquet tables of a data folder, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def publications(spark: SparkSession, root: str) -> DataFrame:
    """Raw publication rows: pub_key, title, year, venue, authors, source, loaded_at."""
    return read_table(spark, root, "publications")
