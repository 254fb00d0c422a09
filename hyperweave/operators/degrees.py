"""Degree tables, summaries, distributions and equal-width histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def degree_distribution(degrees: DataFrame, col: str = "degree") -> DataFrame:
    """``(degree, freq)``: how many rows carry each occurring value."""
    return degrees.groupBy(F.col(col).alias("degree")).agg(F.count("*").alias("freq"))


def degree_summary(degrees: DataFrame, col: str = "degree") -> DataFrame:
    """One row ``(mean, median, max)``; all null on no rows.

    ``median`` is Spark's exact percentile, which keeps one counter per
    distinct value: for integer degrees that is small however many rows.
    """
    return degrees.agg(
        F.avg(col).cast("double").alias("mean"),
        F.median(col).cast("double").alias("median"),
        F.max(col).cast("long").alias("max"),
    )


def degree_histogram(degrees: DataFrame, bins: int = 30, col: str = "degree") -> DataFrame:
    """``(bin, lower, upper, freq)`` over ``bins`` equal-width bins from min to max.

    A value goes to ``min((x - lo) * bins div (hi - lo), bins - 1)``, exact in
    integers, so the maximum lands in the last bin. When all values are equal
    the range widens by 0.5 each way and everything is in the middle bin.
    Empty bins are kept; no input rows gives no bins. Min and max are one
    small aggregate read once, so the bin plan carries them as literals.
    """
    spark = degrees.sparkSession
    lo_v, hi_v = degrees.agg(F.min(col).cast("long"), F.max(col).cast("long")).first()
    if lo_v is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, freq long")
    flat = lo_v == hi_v
    if flat:
        bin_of = F.lit(bins // 2)
        lo, hi = lo_v - 0.5, hi_v + 0.5
    else:
        scaled, span = (F.col(col).cast("long") - F.lit(lo_v)) * bins, F.lit(hi_v - lo_v)
        whole = F.try_divide(scaled - F.pmod(scaled, span), span).cast("long")
        bin_of = F.least(whole, F.lit(bins - 1))
        lo, hi = float(lo_v), float(hi_v)
    counts = degrees.groupBy(bin_of.cast("int").alias("bin")).agg(F.count("*").alias("freq"))
    width = (F.lit(hi) - F.lit(lo)) / bins
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).select(
        "bin", (F.lit(lo) + F.col("bin") * width).alias("lower"), (F.lit(lo) + (F.col("bin") + 1) * width).alias("upper")
    )
    return (
        grid.join(counts, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce("freq", F.lit(0)).cast("long").alias("freq"))
        .orderBy("bin")
    )


def top_by_degree(table: DataFrame, k: int, cols=("id", "name", "degree")) -> DataFrame:
    """The ``k`` rows of largest degree, ties to the smallest id (binary order).

    Planned as a bounded per-task top-k and one merge of at most ``k`` rows per
    task, never a global sort.
    """
    return table.orderBy(F.desc("degree"), F.asc("id")).limit(k).select(*cols)
