"""Connected components of a growing graph, as they stood at every point in time.

Searching the graph of each year by itself repeats the work of all years before.
Here one search serves all times together. It rewires links towards smaller nodes, as
a search for plain components does, but every link keeps its time and a node is only
passed over by links that are no earlier than its own, so the graph up to any time
stays connected as it was. What is left are merges: a component, named by its smallest
node, becomes part of another at some time. The other one joins only later ones from
then on, so the merges form a forest whose paths ascend in time, from which every size
at every time follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hyperweave.session import remove_scratch, scratch_dir, written


def linked_down(links: DataFrame) -> DataFrame:
    """Leave every node ``b`` its earliest link to a smaller one, its ``parent``.

    Its further smaller neighbours are linked to the smallest of those before them.
    A link is ``settled`` if it was a parent's already and hasn't moved.
    """
    before = F.min("a").over(Window.partitionBy("b").orderBy("at", "a").rowsBetween(Window.unboundedPreceding, -1))
    seen = links.withColumn("m", before).where("m is null or m != a")
    return seen.select(
        F.least("a", "m").alias("a"),
        F.when(F.col("m").isNull(), F.col("b")).otherwise(F.greatest("a", "m")).alias("b"),
        "at",
        F.col("m").isNull().alias("parent"),
        (F.col("settled") & F.col("m").isNull()).alias("settled"),
    )


def lifted(links: DataFrame) -> DataFrame:
    """Move each link's smaller end on to that node's parent, if they were linked by then."""
    up = links.where("parent").select(F.col("b").alias("_node"), F.col("a").alias("_up"), F.col("at").alias("_since"))
    found = links.join(up, (F.col("a") == F.col("_node")) & (F.col("_since") <= F.col("at")), "left")
    return found.select(F.coalesce("_up", "a").alias("a"), "b", "at", (F.col("parent") & F.col("_up").isNull()).alias("settled"))


def merges(links: DataFrame) -> DataFrame:
    """``(child, parent, at)``: components that became part of another, and when.

    ``links`` has ``a, b, at``. Each round moves links to smaller nodes only, so the rounds end.
    """
    spark = links.sparkSession
    base = scratch_dir(spark, "merges")
    ends = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "at", F.lit(False).alias("settled"))
    following, rounds = linked_down(ends), 0
    while True:
        following.write.parquet(f"{base}/{rounds}")
        now = spark.read.schema(following.schema).parquet(f"{base}/{rounds}")
        if rounds:
            remove_scratch(f"{base}/{rounds - 1}")
        if now.where("not settled").isEmpty():
            return now.select(F.col("b").alias("child"), F.col("a").alias("parent"), "at")
        following, rounds = linked_down(lifted(now)), rounds + 1


def largest_over_time(joins: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(at, largest)``: the largest component that appeared or grew at each time.

    ``nodes`` has ``number, at, size``: when each node appears and what it counts for.
    """
    own = written(joins.join(nodes.select(F.col("number").alias("child"), "size"), "child"), "sizes")
    moving = written(own.groupBy(F.col("parent").alias("child")).agg(F.sum("size").alias("size")), "moving")
    onward = written(joins.join(moving.select("child"), "child", "left_semi"), "onward")
    grown = nodes.select("number", "at", "size").unionByName(own.select(F.col("parent").alias("number"), "at", "size"))
    # Every component passes what it was joined by on to all that it later became part of.
    while True:
        passed = written(moving.join(onward, "child").select("parent", "at", "size"), "passed")
        if passed.isEmpty():
            break
        grown = grown.unionByName(passed.withColumnRenamed("parent", "number"))
        moving = passed.groupBy(F.col("parent").alias("child")).agg(F.sum("size").alias("size"))
    steps = grown.groupBy("number", "at").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("number").orderBy("at"))
    return steps.select("at", upto.alias("size")).groupBy("at").agg(F.max("size").alias("largest"))


def components_over_time(links: DataFrame, nodes: DataFrame, time: str, size: str | None = None) -> DataFrame:
    """``(time, components, largest)`` for every value of ``time`` at which nodes appear.

    ``links`` has ``a, b`` and ``time``; ``nodes`` has ``number``, the ``time`` each
    first appears and, if named, the ``size`` it counts for in ``largest``, else 1.
    A link never precedes its nodes. The search is quickest if early nodes have small numbers.
    The values of ``time`` themselves are gathered on the driver: years or days, not moments.
    """
    new = {r[time]: r.n for r in nodes.groupBy(time).agg(F.count("*").alias("n")).collect()}
    if not new:
        return nodes.select(time, F.lit(0).cast("long").alias("components"), F.lit(0).cast("long").alias("largest"))
    spark, kind = nodes.sparkSession, nodes.schema[time].dataType.simpleString()
    places = spark.createDataFrame([(t, i, new[t]) for i, t in enumerate(sorted(new))], f"{time} {kind}, at int, new long")
    joins = merges(links.join(F.broadcast(places), time).select("a", "b", "at"))
    placed = nodes.join(F.broadcast(places), time).select("number", "at", (F.col(size) if size else F.lit(1)).cast("long").alias("size"))
    fewer = joins.groupBy("at").agg(F.count("*").alias("fewer"))
    upto = Window.orderBy("at")
    return places.join(fewer, "at", "left").join(largest_over_time(joins, placed), "at").select(
        time,
        F.sum(F.col("new") - F.coalesce("fewer", F.lit(0))).over(upto).alias("components"),
        F.max("largest").over(upto).alias("largest"),
    )
