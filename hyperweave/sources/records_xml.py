"""Clean records as flat XML: ``<dblp><publication><key/>…<author/>…</publication></dblp>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_XML_SCHEMA = "key string, title string, year string, venue string, author array<string>"


def write_records_xml(records: DataFrame, path: str, root_tag: str = "dblp", row_tag: str = "publication") -> None:
    """Write one ``row_tag`` element per record: key, title, year, venue, then authors.

    A null title or venue is written as an empty element. Spark's XML writer escapes
    markup characters, so a reader gets every value back exactly. Each task
    writes its own part file; nothing is gathered on one machine.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("title", "venue")]
    out = records.select("key", texts[0], "year", texts[1], F.col("members").alias("author"))
    (
        out.write.mode("overwrite")
        .format("xml")
        .option("rootTag", root_tag)
        .option("rowTag", row_tag)
        .save(path)
    )


def read_records_xml(spark: SparkSession, path: str, row_tag: str = "publication") -> DataFrame:
    """Read flat XML records back as ``key, title, year, venue, members`` (an empty title or venue is null)."""
    raw = (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .schema(RECORD_XML_SCHEMA)
        .load(path)
    )
    return raw.select(
        "key",
        F.nullif(F.col("title"), F.lit("")).alias("title"),
        "year",
        F.nullif(F.col("venue"), F.lit("")).alias("venue"),
        F.coalesce("author", F.array().cast("array<string>")).alias("members"),
    )
