"""Small results: global aggregates side by side, and parameter-bounded sets held as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast


def side_by_side(*frames: DataFrame) -> DataFrame:
    """One row holding every column of several one-row global aggregates.

    Each column becomes a scalar subquery. Spark merges subqueries over the
    same plan into one job and reuses repeated ones, so every aggregate is
    computed once and nothing is joined. An input with more than one row is
    an error rather than a product of rows.
    """
    spark = frames[0].sparkSession
    return spark.range(1).select(*[f.select(c).scalar().alias(c) for f in frames for c in f.columns])


def bounded_frame(df: DataFrame, bound: int) -> DataFrame:
    """``df`` computed once and carried as local rows; more than ``bound`` rows is an error.

    For results whose size a parameter fixes (a top-k set and what is chosen
    from it) that several branches of a plan reuse: the plan then holds the
    rows instead of re-deriving them from the full tables at every use. As its
    size is checked here, the frame carries a broadcast hint for joins.
    """
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError(f"expected at most {bound} rows, got more")
    return broadcast(df.sparkSession.createDataFrame(rows, df.schema))
