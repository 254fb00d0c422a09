"""Every job that has reference SQL returns what DuckDB computes from the same tables."""

import datetime

import duckdb
import pytest

from hyperweave.plans import authors, components, graph, projection, publications, reports
from hyperweave.streaming import daily_counts, graph_upsert

TABLES = ["publications", "author_nodes", "paper_nodes", "authored_edges"]

CASES = {
    name: (getattr(mod, name), getattr(mod, name.upper() + "_SQL"))
    for mod in (authors, publications, graph, projection, components, reports, daily_counts, graph_upsert)
    for name in dir(mod)
    if name.upper() + "_SQL" in dir(mod)
    and callable(getattr(mod, name))
    and getattr(getattr(mod, name), "__module__", None) == mod.__name__
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd"])
def tables(request, data_root):
    root = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


def test_cases_found():
    assert len(CASES) >= 60


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name, tmp_path):
    root, con = tables
    job, sql = CASES[name]
    kwargs = {"path": str(tmp_path / name)} if "path" in job.__code__.co_varnames else {}
    got = _sorted(job(spark, root, **kwargs).collect())
    want = _sorted(con.sql(sql).fetchall())
    assert got == want
