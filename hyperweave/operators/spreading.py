"""Iterations over H in which values pass from vertices to their hyperedges and back.

Each but the last takes ``links``, the distinct ``(vertex_id, hyperedge_id)`` pairs of H, and
never forms pairs of vertices: what a vertex hears from its co-members arrives
through one partial aggregate per hyperedge. Every step is written as a table,
so a lost executor costs one step and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hyperweave.operators.components import component_labels
from hyperweave.operators.projection import member_pairs
from hyperweave.session import scratch_dir, written


def majority(links: DataFrame, labels: DataFrame, source: str, target: str) -> DataFrame:
    """``(target, label)``: the most frequent label among the linked sources; ties go to the smallest."""
    return (
        links.join(labels, source)
        .groupBy(target, "label")
        .agg(F.count("*").alias("n"))
        .groupBy(target)
        .agg(F.min(F.struct((-F.col("n")).alias("n"), "label")).alias("best"))
        .select(target, F.col("best.label").alias("label"))
    )


def spread_labels(links: DataFrame, rounds: int = 10) -> DataFrame:
    """``(vertex_id, label)`` after label propagation that starts with each vertex's own id.

    In a round every hyperedge takes the label most frequent among its members,
    then every vertex the one most frequent among its hyperedges.
    """
    labels = links.select("vertex_id", F.col("vertex_id").alias("label")).distinct()
    for _ in range(rounds):
        heard = majority(links, labels, "vertex_id", "hyperedge_id")
        labels = written(majority(links, heard, "hyperedge_id", "vertex_id"), "labels")
    return labels


def steps_from(links: DataFrame, source: DataFrame) -> DataFrame:
    """``(vertex_id, distance)`` of every vertex that a chain of shared hyperedges joins to ``source``.

    ``source`` has a ``vertex_id`` column. The search goes on until a step meets
    no new vertex, so chains may be as long as they are.
    """
    spark, base, step = links.sparkSession, scratch_dir(links.sparkSession, "distances"), 0
    kind = links.schema["vertex_id"].dataType.simpleString()
    source.select("vertex_id").write.parquet(f"{base}/distance=0")
    while True:
        reached = spark.read.schema(f"vertex_id {kind}, distance long").parquet(base)
        last = reached.where(F.col("distance") == step).select("vertex_id")
        if last.isEmpty():
            return reached
        shared = links.join(last, "vertex_id", "left_semi").select("hyperedge_id").distinct()
        met = links.join(shared, "hyperedge_id", "left_semi").select("vertex_id").distinct()
        step += 1
        met.join(reached.select("vertex_id"), "vertex_id", "left_anti").write.parquet(f"{base}/distance={step}")


def visit_rates(links: DataFrame, jump: float = 0.15, precision: float = 1e-4, max_steps: int = 200) -> DataFrame:
    """``(vertex_id, rate)``: how often a random walker comes to a vertex, per hyperedge of it.

    The walker picks one of its vertex's hyperedges, then one of that
    hyperedge's members, and with probability ``jump`` any vertex instead. Rates
    are relative to the visits that such jumps alone bring to a vertex.

    The rates r solve ``r = (1 - jump) P r + 1 / degree``, where P takes the mean
    over a vertex's hyperedges of the mean over their members. P is an average
    with eigenvalues from 0 to 1. So Chebyshev steps for the range ``jump`` to 1
    need far fewer rounds than following the walker, and the largest residual
    divided by ``jump`` bounds every error. It ends at the relative
    ``precision``, and raises if that takes more than ``max_steps``.
    """
    centre, half = (1 + jump) / 2, (1 - jump) / 2
    weight = half / centre
    own = 1 / F.count("*")
    state = links.groupBy("vertex_id").agg(
        F.lit(0.0).alias("rate"), own.alias("residual"), (own / centre).alias("step")
    )
    for _ in range(max_steps):
        heard = links.join(state.select("vertex_id", "step"), "vertex_id").groupBy("hyperedge_id").agg(F.avg("step").alias("mean"))
        passed = links.join(heard, "hyperedge_id").groupBy("vertex_id").agg(F.avg("mean").alias("mean"))
        following = 1 / (2 * centre / half - weight)
        left = F.col("residual") - F.col("step") + (1 - jump) * F.col("mean")
        state = written(
            state.join(passed, "vertex_id").select(
                "vertex_id",
                (F.col("rate") + F.col("step")).alias("rate"),
                left.alias("residual"),
                (following * weight * F.col("step") + 2 * following / half * left).alias("step"),
            ),
            "visit-rates",
        )
        weight = following
        error, least = state.agg(F.max(F.abs("residual")) / jump, F.min("rate")).first()
        if error is None or error <= precision * least:
            return state.select("vertex_id", "rate")
    raise RuntimeError(f"visit rates not precise after {max_steps} steps")


def core_numbers(links: DataFrame) -> DataFrame:
    """``(vertex_id, core)``: the largest k for which a vertex is in a group where everybody shares k hyperedges with others of it.

    A hyperedge counts for a vertex as long as any other member is in the group.
    Every vertex starts with its degree as a bound and hears from each hyperedge
    the largest bound among the other members. Its own becomes the largest k for
    which k hyperedges say k or more. Bounds only fall, and where none falls any more
    they are the core numbers (as in Lü and others, "The H-index of a network node
    and its relation to degree and coreness", Nature Communications 2016). Vertices
    that share no hyperedge are left out. Joins shuffle both sides: a broadcast of
    the bounds in every round would add up on the driver.
    """
    several = links.groupBy("hyperedge_id").agg(F.count("*").alias("n")).where("n > 1").select("hyperedge_id")
    links = written(links.join(several, "hyperedge_id").select("vertex_id", "hyperedge_id"), "shared-links")
    cores = written(links.groupBy("vertex_id").agg(F.count("*").alias("core")), "cores")
    total = cores.agg(F.sum("core")).first()[0]
    falling = Window.partitionBy("vertex_id").orderBy(F.desc("heard"))
    while total:
        own = links.join(cores.hint("merge"), "vertex_id")
        # Of the two largest bounds of a hyperedge, each member hears the one that isn't its own.
        first = own.groupBy("hyperedge_id").agg(F.max(F.struct("core", "vertex_id")).alias("first"))
        told = own.join(first.hint("merge"), "hyperedge_id").withColumn("leads", F.col("vertex_id") == F.col("first.vertex_id"))
        second = told.where(~F.col("leads")).groupBy("hyperedge_id").agg(F.max("core").alias("second"))
        heard = told.join(second.hint("merge"), "hyperedge_id").select("vertex_id", F.when(F.col("leads"), F.col("second")).otherwise(F.col("first.core")).alias("heard"))
        upto = heard.groupBy("vertex_id", "heard").agg(F.count("*").alias("n")).withColumn("upto", F.sum("n").over(falling))
        cores = written(upto.groupBy("vertex_id").agg(F.max(F.least("heard", "upto")).alias("core")), "cores")
        before, total = total, cores.agg(F.sum("core")).first()[0]
        if total == before:
            break
    return cores


def lines_of_work(hyperedges: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, component)``: hyperedges joined by chains in which each shares two members with the next.

    Hyperedges that hold the same two vertices are linked to the first of them,
    so a pair that meets often makes as many links as it has hyperedges, not their square.
    """
    pairs = written(member_pairs(links), "member-pairs")
    first = pairs.groupBy("src", "dst").agg(F.min("hyperedge_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    edges = pairs.join(first, ["src", "dst"]).select(F.col("first").alias("src"), F.col("hyperedge_id").alias("dst"))
    return component_labels(hyperedges.select("id"), edges)
