"""Cleaning raw publication rows into one record per key.

Raw rows carry ``pub_key, title, year, venue, authors, source, loaded_at``.
Clean records carry ``key, title, year, venue, members``: the key is present,
the year parses and lies in range, at least ``min_members`` stripped names
remain (repeats counted), and each key keeps one row, the latest loaded.
Every step is a projection or filter except the per-key choice, which is one
partially-aggregated ``min`` over a struct, so a key repeated many times is
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hyperweave.functions.text import clean_members, parse_year
from hyperweave.session import written

DEFAULT_YEARS = (2022, 2025)
DEFAULT_MIN_MEMBERS = 2
DEFAULT_CAP = 50_000

RULES = ("no_key", "bad_year", "few_members", "duplicate_key")


def has_key(col: str = "pub_key"):
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def filter_year_range(rows: DataFrame, start: int = 2022, end: int = 2025, col: str = "year") -> DataFrame:
    """Rows whose stripped year is an integer in ``start..end``; others drop silently."""
    return rows.filter(parse_year(col).between(start, end))


def require_fields(rows: DataFrame, key: str = "pub_key", members: str = "authors") -> DataFrame:
    """Rows with a non-empty key and a non-null member list (an empty list passes)."""
    return rows.filter(has_key(key) & F.col(members).isNotNull())


def normalize_members(rows: DataFrame, src: str = "authors", dst: str = "members", text: str = "_VALUE") -> DataFrame:
    """Replace ``src`` by ``dst``, one list of names, whatever form the names came in.

    ``src`` may be text, a struct that holds it in its field ``text`` (an XML
    element with attributes), or a list of either. A single value gives a list
    of one; null stays null, and lists keep their order, repeats and nulls.
    """
    kind, names = rows.schema[src].dataType, F.col(src)
    if not isinstance(kind, ArrayType):
        kind, names = ArrayType(kind), F.when(names.isNotNull(), F.array(names))
    if isinstance(kind.elementType, StructType):
        names = F.transform(names, lambda x: x[text])
    return rows.select(*[names.alias(dst) if c == src else F.col(c) for c in rows.columns])


def trim_members(rows: DataFrame, src: str = "authors", dst: str = "members") -> DataFrame:
    """Replace the raw name list with stripped, non-empty names, in place."""
    cols = [clean_members(src).alias(dst) if c == src else F.col(c) for c in rows.columns]
    return rows.select(*cols)


def filter_min_members(rows: DataFrame, n: int = DEFAULT_MIN_MEMBERS, col: str = "members") -> DataFrame:
    """Rows whose list holds at least ``n`` entries, repeats counted; null lists drop."""
    return rows.filter(F.col(col).isNotNull() & (F.size(col) >= n))


def latest_per_key(rows: DataFrame, key: str | tuple[str, ...], loaded_at: str, payload: list[str]) -> DataFrame:
    """One row per key, of one column or several: latest ``loaded_at``, ties to the smallest payload.

    The payload tuple is compared field by field with nulls first and lists
    element-wise, which is how Spark orders structs. ``min`` over a struct led
    by the negated load time is decomposable, so Spark combines map-side and a
    hot key never gathers its rows in one task.
    """
    keys = (key,) if isinstance(key, str) else key
    others = [c for c in rows.columns if c not in (*keys, loaded_at, *payload)]
    best = F.min(
        F.struct(
            (-F.unix_micros(loaded_at)).alias("_neg_loaded"),
            *[F.col(c) for c in payload],
            F.col(loaded_at),
            *[F.col(c) for c in others],
        )
    ).alias("_best")
    picked = rows.groupBy(*keys).agg(best)
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in rows.columns]
    )


def dedup_by_key(rows: DataFrame) -> DataFrame:
    """One raw publication row per non-null ``pub_key``, the latest load winning."""
    return latest_per_key(
        rows.filter(F.col("pub_key").isNotNull()),
        "pub_key",
        "loaded_at",
        ["title", "year", "venue", "authors"],
    )


def _prepared(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("pub_key").alias("key"),
        "title",
        parse_year("year").alias("_year"),
        "venue",
        clean_members("authors").alias("members"),
        "loaded_at",
    )


def _kept(prep: DataFrame, years, min_members: int):
    ok = has_key("key") & F.col("_year").isNotNull()
    if years is not None:
        ok = ok & F.col("_year").between(*years)
    return ok & F.col("members").isNotNull() & (F.size("members") >= min_members)


def kept_rows(
    rows: DataFrame, years: tuple[int, int] | None = DEFAULT_YEARS, min_members: int = DEFAULT_MIN_MEMBERS
) -> DataFrame:
    """Rows that pass every rule but the choice of one per key, as records with ``loaded_at``."""
    prep = _prepared(rows)
    return prep.filter(_kept(prep, years, min_members)).select(
        "key", "title", F.col("_year").cast("string").alias("year"), "venue", "members", "loaded_at"
    )


def latest_records(kept: DataFrame, *per: str) -> DataFrame:
    """One record per key of :func:`kept_rows`, ``loaded_at`` included; with columns ``per``, one for each of their values.

    Its result can be merged with later rows by taking the latest records of both.
    """
    return latest_per_key(kept, ("key", *per), "loaded_at", ["title", "year", "venue", "members"])


def clean_publications(
    rows: DataFrame, years: tuple[int, int] | None = DEFAULT_YEARS, min_members: int = DEFAULT_MIN_MEMBERS
) -> DataFrame:
    """Raw publication rows to clean records ``key, title, year, venue, members``.

    ``years=None`` keeps every parseable year.
    """
    return latest_records(kept_rows(rows, years, min_members)).drop("loaded_at")


def rejection_counts(
    rows: DataFrame,
    years: tuple[int, int] | None = DEFAULT_YEARS,
    min_members: int = DEFAULT_MIN_MEMBERS,
    records: int | None = None,
) -> DataFrame:
    """Rows removed by each cleaning rule, first failing rule counted, all four present.

    One pass over the input: the first three rules are conditional counts and
    the duplicates are kept rows minus distinct kept keys. Where the clean
    ``records`` have been counted, their number spares counting keys.
    """
    prep = _prepared(rows)
    bad_year = F.col("_year").isNull()
    if years is not None:
        bad_year = bad_year | ~F.col("_year").between(*years)
    rule = (
        F.when(~has_key("key"), "no_key")
        .when(bad_year, "bad_year")
        .when(F.col("members").isNull() | (F.size("members") < min_members), "few_members")
    )
    tagged = prep.select(rule.alias("rule"), "key")
    distinct = F.count_distinct(F.when(F.col("rule").isNull(), F.col("key"))) if records is None else F.lit(records)
    totals = tagged.agg(
        F.count_if(F.col("rule") == "no_key").alias("no_key"),
        F.count_if(F.col("rule") == "bad_year").alias("bad_year"),
        F.count_if(F.col("rule") == "few_members").alias("few_members"),
        (F.count_if(F.col("rule").isNull()) - distinct).alias("duplicate_key"),
    )
    pairs = ", ".join(f"'{r}', {r}" for r in RULES)
    return totals.selectExpr(f"stack({len(RULES)}, {pairs}) as (rule, rows)").select(
        "rule", F.col("rows").cast("long")
    )


def cap_records(records: DataFrame, n: int | None = DEFAULT_CAP) -> DataFrame:
    """The ``n`` records with the smallest keys (binary order); ``None`` keeps all.

    Keys alone are dealt into sorted ranges and counted per range. The n-th
    smallest lies in one of them; records up to it are then filtered, so no
    task gathers more than a range of keys. Keys must be unique.
    """
    if n is None:
        return records
    records = written(records, "records")
    ranges = written(
        records.select("key").repartitionByRange("key").select("key", F.spark_partition_id().alias("part")), "key-ranges"
    )
    before = 0
    for part, size in sorted((r.part, r["count"]) for r in ranges.groupBy("part").count().collect()):
        if before + size >= n > 0:
            last = ranges.where(F.col("part") == part).orderBy("key").offset(n - before - 1).limit(1).first().key
            return records.where(F.col("key") <= last)
        before += size
    return records if n > 0 else records.limit(0)


def record_counts(rows: DataFrame, by: str = "source") -> DataFrame:
    """Rows and distinct non-null keys per ``by`` value, plus a total row with ``by`` null."""
    out = rows.rollup(by).agg(
        F.count("*").alias("rows"),
        F.count_distinct("pub_key").alias("unique_keys"),
        F.grouping(by).alias("_total"),
    )
    return out.select(F.when(F.col("_total") == 0, F.col(by)).alias(by), "rows", "unique_keys")


def merge_batches(batches: list[DataFrame], key: str = "key", order_col: str = "pos") -> DataFrame:
    """Ordered union of batches: per key, the row of the earliest batch, then smallest ``order_col``.

    Adds ``batch`` (0-based position in ``batches``). The choice is a
    partially-aggregated ``min`` over ``(batch, order_col)``.
    """
    tagged = None
    for i, b in enumerate(batches):
        one = b.withColumn("batch", F.lit(i))
        tagged = one if tagged is None else tagged.unionByName(one)
    others = [c for c in tagged.columns if c not in (key, "batch", order_col)]
    best = tagged.groupBy(key).agg(F.min(F.struct("batch", order_col, *others)).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in ("batch", order_col, *others)])
