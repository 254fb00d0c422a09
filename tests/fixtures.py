"""Small hand-checkable inputs shared by the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

PUBLICATION_SCHEMA = (
    "pub_key string, title string, year string, venue string, authors array<string>, "
    "source string, loaded_at timestamp"
)

T0 = datetime.datetime(2025, 1, 1, 12, 0, 0)

# The "tiny" hypergraph: eight named people on six papers, with one padded
# name, one repeated key, a repeated name, and rows that cleaning must drop.
# All names, titles and keys are made up for the test.
TINY_ROWS = [
    ("k1", "Alpha", "2022", "V1", ["Ann Lee", "Bo Chen", "Cy Diaz"]),
    ("k2", "Beta", "2023", "V1", [" Ann Lee ", "Bo Chen"]),
    ("k2", "Beta copy", "2023", "V1", ["Ann Lee", "Zed"]),
    ("k3", "Gamma", "2024", "V1", ["Cy Diaz", "Di Eze"]),
    ("k4", "Delta", "2025", "V1", ["Di Eze", "Ed Fox", "Ann Lee"]),
    ("k5", "Epsilon", "2023", "V1", ["Flo Gill", "Gus"]),
    ("k6", "Zeta", "2023", "V1", ["Hal Ito", "Hal Ito"]),
    ("k7", "Solo", "2023", "V1", ["Zed", " "]),
    ("k8", "Early", "2021", "V1", ["Ann Lee", "Zed"]),
    ("k9", "Late", "2026", "V1", ["Ann Lee", "Zed"]),
    ("k10", "Undated", "n/a", "V1", ["Ann Lee", "Zed"]),
    ("k11", "Nobody", "2023", "V1", None),
    (None, "Keyless", "2023", "V1", ["Ann Lee", "Zed"]),
]


def publications(spark: SparkSession, rows, loaded_at=T0, source="dump") -> DataFrame:
    full = [r + (source, loaded_at) if len(r) == 5 else r for r in rows]
    return spark.createDataFrame(full, PUBLICATION_SCHEMA)


def tiny(spark: SparkSession) -> DataFrame:
    return publications(spark, TINY_ROWS)
