"""The publication graph as it stood after each month of loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperweave.functions.text import utc_month
from hyperweave.operators import model
from hyperweave.operators.cleaning import kept_rows
from hyperweave.operators.history import record_history, united_spans
from hyperweave.session import output_dir, written
from hyperweave.sources.tables import publications
from hyperweave.sources.versions import manifests, put_manifest, read_published, store

COUNTS = ("vertices", "hyperedges", "incidences", "added", "removed")
SPAN = ("since", "until")


def publish_months(rows: DataFrame, path: str) -> None:
    """Publish a version for each month of ``loaded_at`` that has none yet, or more rows than it had.

    Later months are then published anew as well. All these versions are built in
    one pass over their months' rows and the records of the last version before
    them, and share their tables: what many months have in common is computed and
    written once. After a stop the next run goes on with the first month that
    isn't published.
    """
    spark = rows.sparkSession
    month_of = utc_month("loaded_at")
    known = {m["month"]: m for m in manifests(spark, path)}
    before, due = None, {}
    for month, n in sorted((r[0], r[1]) for r in rows.groupBy(month_of).count().collect()):
        version = known.get(month.isoformat())
        # A version older than that of the month before it lacks late rows: a run stopped before its turn.
        if not due and version and version["rows"] == n and (not before or version["number"] > before["number"]):
            before = version
        else:
            due[month] = n
    if not due:
        return
    kept = kept_rows(rows.where(month_of >= F.lit(min(due))))
    if before:
        kept = kept.unionByName(read_published(spark, before, "records"))
    records = written(record_history(kept), "records")
    tables = {
        "vertices": united_spans(model.build_vertices(records, *SPAN)),
        "hyperedges": model.build_hyperedges(records, *SPAN),
        "incidence": model.build_incidence(records, *SPAN),
    }
    stored = store(spark, path, {"records": records.drop("added", "removed"), **tables})
    spans = {name: spark.read.parquet(f"{stored['folder']}/{name}").groupBy(*SPAN).count().collect() for name in tables}
    changes = {r.since: r for r in records.groupBy("since").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed")).collect()}
    for number, (month, n) in enumerate(due.items(), stored["number"]):
        sizes = [sum(r["count"] for r in spans[name] if r.since <= month and (r.until is None or r.until > month)) for name in tables]
        changed = (changes[month].added, changes[month].removed) if month in changes else (0, 0)
        counts = dict(zip(COUNTS, (*sizes, *changed), strict=True))
        about = {"number": number, "month": month.isoformat(), "as_of": month.isoformat(), "rows": n}
        put_manifest(spark, path, stored | about | counts)


def graph_versions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """``(version, vertices, hyperedges, incidences, added, removed)``: the graph after each month of loads.

    With a lasting ``path`` a later run only adds what has arrived since. Any
    version's tables can be read with :func:`hyperweave.sources.versions.read_published`.
    """
    path = path or output_dir(spark, "graph_versions")
    publish_months(publications(spark, root), path)
    latest = {m["month"]: m for m in manifests(spark, path)}
    rows = [(date.fromisoformat(month), *(m[c] for c in COUNTS)) for month, m in sorted(latest.items())]
    return spark.createDataFrame(rows, "version date, " + ", ".join(f"{c} long" for c in COUNTS))
