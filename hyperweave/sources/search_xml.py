"""Stored search-service responses: one XML page of ``<hit><info>…</info></hit>`` per row.

Each usable hit becomes a candidate record. Failed fetches and truncated
bodies are quarantined by response id; skipped hits are counted by reason.
Across pages and batches the first occurrence of a key wins, in the order
``batch_no, first_hit, fetched_at, response_id, position``; the choice is a
partially-aggregated ``min`` over that order, so a key seen in many responses
is combined map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperweave.functions.text import clean_members, decode_named_entities
from hyperweave.session import written

SEARCH_SCHEMA = (
    "hits struct<hit: array<struct<info: struct<authors: struct<author: array<string>>, "
    "key: string, title: string, year: string, venue: array<string>>>>>, _corrupt_record string"
)
_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
SKIP_REASONS = ("no_info", "no_authors", "few_authors", "empty_key", "empty_title")
ORDER = ("batch_no", "first_hit", "fetched_at", "response_id", "pos")


@dataclass(frozen=True)
class SearchHits:
    responses: DataFrame   # every response with an ``ok`` flag and its hit count
    candidates: DataFrame  # every hit of ok responses with ``skip`` (null when kept)
    quarantine: DataFrame  # response_id, batch_no, reason


def parse_responses(responses: DataFrame, min_members: int = 2, stored: bool = False) -> SearchHits:
    """Hits, skipped hits and failed responses; ``stored`` parses once into a table they share."""
    parsed = responses.select(
        "response_id", "batch_no", "first_hit", "fetched_at", "http_status",
        F.from_xml(decode_named_entities("body"), SEARCH_SCHEMA, _XML_OPTIONS).alias("x"),
    )
    if stored:
        parsed = written(parsed, "search-responses")
    well_formed = F.col("x").isNotNull() & F.col("x._corrupt_record").isNull()
    ok = (F.col("http_status") == 200) & well_formed
    resp = parsed.withColumn("ok", ok).withColumn(
        "hit_count", F.when(ok, F.coalesce(F.size(F.col("x.hits.hit")), F.lit(0))).otherwise(F.lit(0))
    )
    quarantine = resp.where(~F.col("ok")).select(
        "response_id", "batch_no",
        F.when(F.col("http_status") != 200, F.lit("failed_fetch")).otherwise(F.lit("malformed_body")).alias("reason"),
    )
    hits = resp.where(F.col("ok")).select(
        *[c for c in ORDER if c != "pos"],
        F.posexplode(F.col("x.hits.hit")).alias("pos", "hit"),
    )
    info = F.col("hit.info")
    members = clean_members(info["authors"]["author"])
    skip = (
        F.when(info.isNull(), "no_info")
        .when(info["authors"].isNull() | (F.coalesce(F.size(info["authors"]["author"]), F.lit(0)) <= 0), "no_authors")
        .when(F.size(members) < min_members, "few_authors")
        .when(info["key"].isNull() | (info["key"] == ""), "empty_key")
        .when(info["title"].isNull() | (info["title"] == ""), "empty_title")
    )
    candidates = hits.select(
        *ORDER,
        info["key"].alias("key"),
        info["title"].alias("title"),
        info["year"].alias("year"),
        F.get(info["venue"], 0).alias("venue"),
        members.alias("members"),
        skip.alias("skip"),
    )
    return SearchHits(resp.drop("x"), candidates, quarantine)


def first_wins(kept: DataFrame) -> DataFrame:
    """One row per key: the first candidate in search order, with ``hit_rank``."""
    best = kept.groupBy("key").agg(
        F.min(F.struct(*ORDER, "title", "year", "venue", "members")).alias("b"),
        F.count("*").alias("occurrences"),
    )
    return best.select(
        "key", "b.title", "b.year", "b.venue", "b.members",
        F.col("b.batch_no").cast("long").alias("batch_no"),
        (F.col("b.first_hit") + F.col("b.pos")).cast("long").alias("hit_rank"),
        "occurrences",
    )
