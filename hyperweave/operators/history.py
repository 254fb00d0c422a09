"""Rows with the time they hold: from the month ``since`` to before the month ``until``.

``until`` is null for what still holds. A table of such rows has every month's
state in it, while what doesn't change from month to month is there once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hyperweave.functions.text import utc_month
from hyperweave.operators.cleaning import latest_records


def record_history(kept: DataFrame) -> DataFrame:
    """The latest records of :func:`~hyperweave.operators.cleaning.kept_rows` after each month of ``loaded_at``.

    A key has one row for each month that brought it a record. ``added`` and
    ``removed`` count the distinct members that came and went with it.
    Rows are combined per key and month first, so a key never gathers more
    rows in a task than there are months.
    """
    monthly = latest_records(kept.withColumn("since", utc_month("loaded_at")), "since")
    in_order = Window.partitionBy("key").orderBy("since")
    before = F.coalesce(F.lag("members").over(in_order), F.array().cast("array<string>"))
    return monthly.withColumns({"until": F.lead("since").over(in_order), "_before": before}).select(
        *monthly.columns,
        "until",
        F.size(F.array_except("members", "_before")).alias("added"),
        F.size(F.array_except("_before", "members")).alias("removed"),
    )


def united_spans(rows: DataFrame) -> DataFrame:
    """Rows that are equal but for their time, with times that overlap or touch made one."""
    same = [c for c in rows.columns if c not in ("since", "until")]
    in_order = Window.partitionBy(*same).orderBy("since")
    never = F.lit(date.max)
    ends = rows.withColumn("until", F.coalesce("until", never))
    earlier = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ends.withColumn("_starts", F.when(F.col("since") <= earlier, 0).otherwise(1))
    spans = starts.withColumn("_span", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    united = spans.groupBy(*same, "_span").agg(F.min("since").alias("since"), F.max("until").alias("until"))
    return united.select(*same, "since", F.nullif("until", never).alias("until"))
