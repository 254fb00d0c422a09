"""Jobs over raw publication rows: cleaning, validation, the graph build, profiles.

Every job reads the ``publications`` table of the data folder it is given.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hyperweave.functions.text import casefold, clean_members
from hyperweave.operators import cleaning as cln
from hyperweave.operators import model
from hyperweave.operators.comembers import meetings_by_time
from hyperweave.operators.growth import components_over_time
from hyperweave.operators.numbering import numbered
from hyperweave.operators.projection import pair_overlap
from hyperweave.operators.scalars import side_by_side
from hyperweave.session import output_dir, written
from hyperweave.sources.records_xml import read_records_xml, write_records_xml as write_xml
from hyperweave.sources.tables import publications


#: Load time of the last full copy, from which changes are listed by default.
CHANGES_SINCE = datetime(2025, 7, 1, tzinfo=timezone.utc)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return cln.clean_publications(publications(spark, root))


def clean_publications(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Clean records ``key, title, year, venue, members``: one per key, years 2022-2025.

    They are written as table ``records`` for later jobs, beside the numbers of
    rows that each rule removed, as ``rejected``.
    """
    path = path or output_dir(spark, "clean_publications")
    _records(spark, root).write.mode("overwrite").parquet(f"{path}/records")
    records = spark.read.parquet(f"{path}/records")
    cln.rejection_counts(publications(spark, root), records=records.count()).write.mode("overwrite").parquet(f"{path}/rejected")
    return records


def rejected_publication_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(rule, rows)``: rows removed by each cleaning rule, first failing rule counted."""
    return cln.rejection_counts(publications(spark, root))


def filter_year_range(spark: SparkSession, root: str, start: int = 2022, end: int = 2025) -> DataFrame:
    """Raw rows whose stripped year is an integer in ``start..end``."""
    return cln.filter_year_range(publications(spark, root), start, end)


def require_fields(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with a non-empty key and a non-null author list."""
    return cln.require_fields(publications(spark, root))


def trim_members(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with ``authors`` replaced by stripped, non-empty ``members``."""
    return cln.trim_members(publications(spark, root))


def filter_min_members(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Trimmed rows with at least ``n`` names, repeats counted."""
    return cln.filter_min_members(cln.trim_members(publications(spark, root)), n)


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One raw row per key, the latest load winning."""
    return cln.dedup_by_key(publications(spark, root))


def cap_records(spark: SparkSession, root: str, n: int = cln.DEFAULT_CAP) -> DataFrame:
    """The ``n`` clean records with the smallest keys."""
    return cln.cap_records(_records(spark, root), n)


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(source, rows, unique_keys)`` per source plus a total row with source null."""
    return cln.record_counts(publications(spark, root))


def explode_members(spark: SparkSession, root: str) -> DataFrame:
    """``(hyperedge_id, key, vertex_id, name)`` per record and member occurrence."""
    return model.explode_members(_records(spark, root))


def build_vertices(spark: SparkSession, root: str) -> DataFrame:
    """``(id, name)`` per distinct member name of the clean records."""
    return model.build_vertices(_records(spark, root))


def build_hyperedges(spark: SparkSession, root: str) -> DataFrame:
    """``(id, key, title, year, venue)`` per clean record."""
    return model.build_hyperedges(_records(spark, root))


def build_incidence(spark: SparkSession, root: str) -> DataFrame:
    """``(id, vertex_id, hyperedge_id)`` per distinct member-record link."""
    return model.build_incidence(_records(spark, root))


def build_graph_tables(rows: DataFrame, path: str) -> DataFrame:
    """Clean ``rows``, write vertices, hyperedges, incidence and rejection counts under ``path``.

    The records are computed once and feed all three tables; each table is
    written with overwrite, so a rerun replaces it. Returns the row counts of
    the written tables, read back from storage.
    """
    spark = rows.sparkSession
    records = written(cln.clean_publications(rows), "records")
    model.build_vertices(records).write.mode("overwrite").parquet(f"{path}/vertices")
    model.build_hyperedges(records).write.mode("overwrite").parquet(f"{path}/hyperedges")
    model.build_incidence(records).write.mode("overwrite").parquet(f"{path}/incidence")
    cln.rejection_counts(rows, records=records.count()).write.mode("overwrite").parquet(f"{path}/rejected")
    counts = [
        spark.read.parquet(f"{path}/{t}").agg(F.count("*").alias(t)) for t in ("vertices", "hyperedges", "incidence")
    ]
    return side_by_side(*counts).select(
        "vertices", "hyperedges", F.col("incidence").alias("incidences")
    )


def publications_to_graph_tables(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Whole build from raw publications; returns ``(vertices, hyperedges, incidences)``."""
    return build_graph_tables(publications(spark, root), path or output_dir(spark, "publication_graph"))


def graph_changes_since(spark: SparkSession, root: str, since: datetime = CHANGES_SINCE) -> DataFrame:
    """``(kind, id, change)``: what rows loaded from ``since`` on change in the graph tables.

    A vertex, hyperedge or incidence is ``added`` or ``removed``; a hyperedge is
    ``changed`` if its title, year or venue differs. Applied to a copy of the
    graph as it was, the rows bring it up to date.
    """
    rows = publications(spark, root)
    return graph_changes(rows.where(F.col("loaded_at") < F.lit(since)), rows)


def graph_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Differences between the graphs built from two sets of raw publication rows."""

    def items(rows: DataFrame, new: bool) -> DataFrame:
        records = written(cln.clean_publications(rows), "records")
        attributes = F.struct("title", "year", "venue")
        none = F.lit(None).cast("struct<title:string,year:string,venue:string>")

        def of(kind: str, table: DataFrame, state) -> DataFrame:
            return table.select(F.lit(kind).alias("kind"), "id", state.alias("state"), F.lit(new).alias("new"))

        return (
            of("vertex", model.build_vertices(records), none)
            .unionByName(of("hyperedge", model.build_hyperedges(records), attributes))
            .unionByName(of("incidence", model.build_incidence(records), none))
        )

    both = items(before, False).unionByName(items(after, True)).groupBy("kind", "id").agg(
        F.bool_and("new").alias("only_new"),
        F.bool_or("new").alias("still"),
        F.max(F.when(~F.col("new"), F.col("state"))).alias("was"),
        F.max(F.when(F.col("new"), F.col("state"))).alias("now"),
    )
    change = (
        F.when(F.col("only_new"), "added").when(~F.col("still"), "removed").when(~F.col("was").eqNullSafe(F.col("now")), "changed")
    )
    return both.select("kind", "id", change.alias("change")).where("change is not null")


def write_records_xml(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write clean records as flat XML and return what reading it back yields."""
    path = path or output_dir(spark, "records_xml")
    write_xml(_records(spark, root), path)
    return read_records_xml(spark, path)


def numbered_authorships(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(name, number)`` and ``(record, year, member)`` of the clean records of any parseable year.

    Each member's number stands for its name, and a record's for its key.
    """
    clean = cln.clean_publications(publications(spark, root), years=None)
    records = clean.select(F.monotonically_increasing_id().alias("record"), F.col("year").cast("int").alias("year"), F.array_distinct("members").alias("members"))
    named = written(records, "records").select("record", "year", F.explode("members").alias("name"))
    names = numbered(named.select("name").distinct(), "name")
    return names, written(named.join(names, "name").select("record", "year", F.col("number").alias("member")), "authorships")


def yearly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per year of the clean records (any parseable year): records, members, links, mean size, pairs."""
    links = numbered_authorships(spark, root)[1]
    known, again = meetings_by_time(links, "year", within=("year",))
    records = links.groupBy("record", "year").agg(F.count("*").alias("size")).groupBy("year").agg(F.count("*").alias("records"), F.sum("size").alias("incidences"))
    # A pair counts at both ends.
    ends = known.select("year", "met", F.lit(1).alias("members")).unionByName(again.select("year", F.lit(2).cast("long").alias("met"), F.lit(0).alias("members")))
    return records.join(ends.groupBy("year").agg(F.sum("members").alias("members"), F.sum("met").alias("met")), "year").select(
        "year", "records", "members", "incidences",
        (F.col("incidences") / F.col("records")).alias("mean_size"),
        F.expr("met div 2").alias("pairs"),
    )


def component_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the components of the graph of all records up to then, any parseable year.

    ``year, records, members, components, largest, largest_share``: records and
    members are the graph's nodes, linked where a member is on a record.
    """
    clean = cln.clean_publications(publications(spark, root), years=None)
    numbers = numbered(clean.select(F.col("year").cast("int").alias("year"), F.array_distinct("members").alias("members")))
    # Numbers ascend with the years, so a member's smallest one is that of a first record.
    records = numbers.withColumn("number", F.col("year").cast("long") * numbers.count() + F.col("number"))
    named = records.select("number", "year", F.explode("members").alias("name"))
    names = written(named.groupBy("name").agg(F.min("number").alias("first"), F.count("*").alias("n")), "names")
    # A member links its first record to its others and counts as part of the first.
    links = named.join(names.where("n > 1").select("name", "first"), "name").where("number != first")
    first = names.groupBy(F.col("first").alias("number")).agg(F.count("*").alias("new"))
    nodes = written(records.select("number", "year").join(first, "number", "left").select("number", "year", F.coalesce("new", F.lit(0)).alias("new")), "nodes")
    growth = components_over_time(links.select(F.col("first").alias("a"), F.col("number").alias("b"), "year"), nodes.withColumn("size", F.col("new") + 1), "year", "size")
    by_year = Window.orderBy("year")
    new = nodes.groupBy("year").agg(F.count("*").alias("records"), F.sum("new").alias("members"))
    sums = new.select("year", F.sum("records").over(by_year).alias("records"), F.sum("members").over(by_year).alias("members"))
    return sums.join(growth, "year").select(
        "year", "records", "members", "components", "largest", (F.col("largest") / (F.col("records") + F.col("members"))).alias("largest_share")
    )


def venue_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per venue (null venues together): records, distinct members, mean distinct members per record."""
    records = _records(spark, root)
    per_record = records.select("venue", "members", F.size(F.array_distinct("members")).alias("k"))
    stats = per_record.groupBy("venue").agg(F.count("*").alias("records"), F.avg("k").alias("mean_size"))
    names = (
        records.select("venue", F.explode("members").alias("name"))
        .groupBy("venue")
        .agg(F.count_distinct("name").alias("members"))
    )
    return stats.join(names, stats.venue.eqNullSafe(names.venue)).select(
        stats.venue, "records", "members", F.col("mean_size").cast("double")
    )


def venue_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of venues with common authors: ``venue_a, venue_b, shared_authors, jaccard``.

    The venue-level projection of the hypergraph: authors group the venues they
    published in, and an author of very many venues is spread over several tasks.
    """
    links = (
        _records(spark, root)
        .where(F.col("venue") != "")
        .select(F.col("venue").alias("vertex_id"), F.explode("members").alias("hyperedge_id"))
        .distinct()
    )
    authors = links.groupBy(F.col("vertex_id").alias("id")).agg(F.count("*").alias("degree"))
    return pair_overlap(links, authors).select(
        F.col("src").alias("venue_a"), F.col("dst").alias("venue_b"), F.col("shared").alias("shared_authors"), "jaccard"
    )


def _author_names(rows: DataFrame, *keep: str) -> DataFrame:
    return rows.select(*keep, F.explode(clean_members("authors")).alias("name"))


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Stripped names equal under full case folding, grouped, where a group has 2+ spellings.

    Names are first counted per spelling (partial aggregation), so the Python
    case folding runs once per distinct spelling, in Arrow batches.
    """
    per_name = _author_names(publications(spark, root)).groupBy("name").agg(F.count("*").alias("n"))
    folded = per_name.withColumn("folded", casefold("name"))
    groups = folded.groupBy("folded").agg(
        F.array_sort(F.collect_list("name")).alias("variants"), F.sum("n").cast("long").alias("occurrences")
    )
    return groups.where(F.size("variants") >= 2)


def approx_distinct_authors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog count of distinct stripped names per source, plus an all-rows row."""
    names = _author_names(publications(spark, root), "source")
    out = names.rollup("source").agg(
        F.approx_count_distinct("name", rsd).alias("names"), F.grouping("source").alias("_total")
    )
    return out.select(F.when(F.col("_total") == 0, F.col("source")).alias("source"), F.col("names").cast("long"))




# Reference SQL (DuckDB dialect) over the raw ``publications`` table, used by
# the tests to check the jobs above against an independent formulation.
_WS = r"[\pZ\t\n\x0B\f\r\x1c-\x1f\x85]"
_STRIP = "regexp_replace({x}, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
_MEMBERS = (
    "list_filter(list_transform(authors, lambda x: " + _STRIP.format(x="x") + "), lambda x: x IS NOT NULL AND x <> '')"
)
_YEAR = (
    "CASE WHEN regexp_full_match(" + _STRIP.format(x="year") + ", '[+-]?[0-9]+') "
    "THEN TRY_CAST(" + _STRIP.format(x="year") + " AS INTEGER) END"
)
_RECORDS_CTE = f"""
prep AS (
  SELECT pub_key AS key, title, {_YEAR} AS y, venue, {_MEMBERS} AS members, loaded_at, authors
  FROM publications
),
kept AS (
  SELECT * FROM prep
  WHERE key IS NOT NULL AND key <> '' AND y BETWEEN {{lo}} AND {{hi}} AND len(members) >= 2
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY key ORDER BY loaded_at DESC, title NULLS FIRST, CAST(y AS VARCHAR) NULLS FIRST,
    venue NULLS FIRST, members NULLS FIRST) AS rn
  FROM kept
),
records AS (
  SELECT key, title, CAST(y AS VARCHAR) AS year, venue, members FROM ranked WHERE rn = 1
)"""
RECORDS_CTE = _RECORDS_CTE.format(lo=2022, hi=2025)
ALL_YEARS_CTE = _RECORDS_CTE.format(lo=-2147483648, hi=2147483647)

CLEAN_PUBLICATIONS_SQL = f"WITH {RECORDS_CTE} SELECT * FROM records"

REJECTED_PUBLICATION_COUNTS_SQL = f"""
WITH {RECORDS_CTE},
tagged AS (
  SELECT CASE WHEN key IS NULL OR key = '' THEN 'no_key'
              WHEN y IS NULL OR y NOT BETWEEN 2022 AND 2025 THEN 'bad_year'
              WHEN members IS NULL OR len(members) < 2 THEN 'few_members' END AS rule
  FROM prep
),
counts AS (
  SELECT rule, count(*) AS n FROM tagged WHERE rule IS NOT NULL GROUP BY rule
  UNION ALL
  SELECT 'duplicate_key', (SELECT count(*) FROM kept) - (SELECT count(*) FROM records)
),
rules(rule) AS (VALUES ('no_key'), ('bad_year'), ('few_members'), ('duplicate_key'))
SELECT rules.rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows
FROM rules LEFT JOIN counts USING (rule) GROUP BY rules.rule
"""

FILTER_YEAR_RANGE_SQL = f"SELECT * FROM publications WHERE ({_YEAR}) BETWEEN 2022 AND 2025"

REQUIRE_FIELDS_SQL = "SELECT * FROM publications WHERE pub_key IS NOT NULL AND pub_key <> '' AND authors IS NOT NULL"

TRIM_MEMBERS_SQL = f"SELECT pub_key, title, year, venue, {_MEMBERS} AS members, source, loaded_at FROM publications"

FILTER_MIN_MEMBERS_SQL = f"SELECT * FROM ({TRIM_MEMBERS_SQL}) t WHERE len(members) >= 2"

DEDUP_BY_KEY_SQL = """
SELECT pub_key, title, year, venue, authors, source, loaded_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY pub_key ORDER BY loaded_at DESC, title NULLS FIRST, year NULLS FIRST,
    venue NULLS FIRST, authors NULLS FIRST, source NULLS FIRST) AS rn
  FROM publications WHERE pub_key IS NOT NULL
) t WHERE rn = 1
"""

CAP_RECORDS_SQL = f"WITH {RECORDS_CTE} SELECT * FROM records ORDER BY key LIMIT 50000"

RECORD_COUNTS_SQL = """
SELECT source, count(*) AS rows, count(DISTINCT pub_key) AS unique_keys FROM publications GROUP BY source
UNION ALL
SELECT NULL, count(*), count(DISTINCT pub_key) FROM publications
"""

EXPLODE_MEMBERS_SQL = f"""
WITH {RECORDS_CTE}
SELECT 'p_' || md5(key) AS hyperedge_id, key, 'a_' || md5(name) AS vertex_id, name
FROM (SELECT key, unnest(members) AS name FROM records) t
"""

BUILD_VERTICES_SQL = f"""
WITH {RECORDS_CTE}
SELECT DISTINCT 'a_' || md5(name) AS id, name FROM (SELECT unnest(members) AS name FROM records) t
"""

BUILD_HYPEREDGES_SQL = f"WITH {RECORDS_CTE} SELECT 'p_' || md5(key) AS id, key, title, year, venue FROM records"

BUILD_INCIDENCE_SQL = f"""
WITH {RECORDS_CTE},
links AS (SELECT DISTINCT 'a_' || md5(name) AS vertex_id, 'p_' || md5(key) AS hyperedge_id
          FROM (SELECT key, unnest(members) AS name FROM records) t)
SELECT 'e_' || md5(vertex_id || '|' || hyperedge_id) AS id, vertex_id, hyperedge_id FROM links
"""

PUBLICATIONS_TO_GRAPH_TABLES_SQL = f"""
WITH {RECORDS_CTE},
names AS (SELECT key, unnest(members) AS name FROM records)
SELECT (SELECT count(DISTINCT name) FROM names) AS vertices,
       (SELECT count(*) FROM records) AS hyperedges,
       (SELECT count(*) FROM (SELECT DISTINCT key, name FROM names) t) AS incidences
"""

WRITE_RECORDS_XML_SQL = CLEAN_PUBLICATIONS_SQL

YEARLY_PROFILE_SQL = f"""
WITH {ALL_YEARS_CTE},
links AS (SELECT DISTINCT CAST(year AS INTEGER) AS year, key, name
          FROM (SELECT year, key, unnest(members) AS name FROM records) t),
pairs AS (SELECT a.year, count(*) AS pairs FROM (
            SELECT DISTINCT a.year, a.name AS src, b.name AS dst
            FROM links a JOIN links b ON a.key = b.key AND a.name < b.name) a GROUP BY a.year)
SELECT l.year, count(DISTINCT key) AS records, count(DISTINCT name) AS members, count(*) AS incidences,
       count(*) / count(DISTINCT key) AS mean_size, CAST(coalesce(any_value(p.pairs), 0) AS BIGINT) AS pairs
FROM links l LEFT JOIN pairs p ON p.year = l.year GROUP BY l.year
"""

VENUE_PROFILE_SQL = f"""
WITH {RECORDS_CTE}
SELECT venue, count(*) AS records,
       (SELECT count(DISTINCT n) FROM (SELECT unnest(r2.members) AS n FROM records r2
         WHERE r2.venue IS NOT DISTINCT FROM r.venue) t) AS members,
       avg(len(list_distinct(members))) AS mean_size
FROM records r GROUP BY venue
"""

VENUE_OVERLAP_SQL = f"""
WITH {RECORDS_CTE},
va AS (SELECT DISTINCT venue, unnest(members) AS name FROM records WHERE venue <> ''),
n AS (SELECT venue, count(*) AS k FROM va GROUP BY venue),
s AS (SELECT a.venue AS x, b.venue AS y, count(*) AS k FROM va a JOIN va b ON a.name = b.name AND a.venue < b.venue GROUP BY 1, 2)
SELECT x AS venue_a, y AS venue_b, s.k AS shared_authors, s.k / (a.k + b.k - s.k) AS jaccard
FROM s JOIN n a ON a.venue = x JOIN n b ON b.venue = y
"""
