"""Exact diameters of all components of a graph.

A node's eccentricity is its largest distance to any other, and the diameter is the
largest eccentricity. A search from node w finds that of w, which bounds the diameter
from below, and that of every other node v from above: it is at most d(v, w) + ecc(w)
(after Takes and Kosters, "Determining the diameter of small world networks", CIKM
2011). Searches start where the bounds say most, until no node can exceed the largest
eccentricity found. Up to 64 searches advance together, each as one bit of a mask per
node.

Components of up to ``small`` links are searched inside tasks, many in one go; their
number of steps then costs little however long their chains are. Larger components
are searched by joins over all executors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hyperweave.session import written

SEARCHES = 64
SMALL = 50_000


def ranks_within(groups: np.ndarray) -> np.ndarray:
    """The place of each element among those before it in the same run of equal groups."""
    at = np.arange(len(groups))
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    return at - np.repeat(starts, np.diff(starts, append=len(groups)))


def local_diameters(a: np.ndarray, b: np.ndarray, component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Components of the links ``a - b`` and their diameters; ``component`` names each link's."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    of = np.zeros(len(ids), component.dtype)
    of[ends] = np.concatenate([component, component])
    order = np.argsort(of, kind="stable")  # nodes by component
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    names, group = np.unique(of[order], return_inverse=True)
    first = np.searchsorted(group, np.arange(len(names)))
    source, target = place[ends], place[np.concatenate([ends[len(a) :], ends[: len(a)]])]
    by_source = np.argsort(source, kind="stable")
    target, degree = target[by_source], np.bincount(source, minlength=len(ids))
    rows = np.cumsum(degree) - degree

    most, best = np.full(len(ids), len(ids)), np.zeros(len(names), np.int64)
    score = degree  # the first search starts at each component's best linked node
    width = 1
    while (alive := most > best[group]).any():
        chosen = np.flatnonzero(alive)
        chosen = chosen[np.lexsort([-score[chosen], group[chosen]])]
        rank = ranks_within(group[chosen])
        chosen, bit = chosen[rank < width], rank[rank < width]
        distance = search(chosen, bit, rows, target, len(ids), width)
        far = np.maximum.reduceat(distance, first, axis=0)  # eccentricity of each search's start
        best = np.maximum(best, far.max(axis=1))
        most = np.minimum(most, np.where(distance >= 0, distance + far[group], len(ids)).min(axis=1))
        most[chosen] = far[group[chosen], bit]
        # Next come nodes that may be far from others, and some that may be central.
        score, width = np.where(np.arange(len(ids)) % 4 > 0, most, -most), SEARCHES
    return names, best


def search(starts: np.ndarray, bit: np.ndarray, rows: np.ndarray, target: np.ndarray, n: int, width: int) -> np.ndarray:
    """Distances of all nodes from the starts of their component, -1 where there is no such start."""
    distance = np.full((n, width), -1, np.int32)
    seen = np.zeros(n, np.uint64)
    seen[starts] = np.uint64(1) << bit.astype(np.uint64)
    distance[starts, bit] = 0
    frontier, step = seen.copy(), 0
    while frontier.any():
        step += 1
        met = np.bitwise_or.reduceat(frontier[target], rows) & ~seen
        seen |= met
        new = np.flatnonzero(met)
        at, bits = np.nonzero(met[new, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1))
        distance[new[at], bits] = step
        frontier = met
    return distance


def diameters(links: DataFrame, small: int = SMALL) -> DataFrame:
    """``(component, diameter)`` from ``links``: ``component, a, b`` as numbers, each link once.

    Components of more than ``small`` links are searched by all executors together.
    """
    sizes = written(links.groupBy("component").agg(F.count("*").alias("n")), "component-links")
    total = sizes.where(F.col("n") <= small).agg(F.sum("n")).first()[0] or 0
    tasks = -(-total // small)
    size = sizes.withColumnRenamed("component", "_component")
    sized = links.join(size, F.col("component") == F.col("_component")).select(*links.columns, "n")

    def of_many(table: pa.Table) -> pa.Table:
        names, found = local_diameters(*(table.column(c).to_numpy() for c in ("a", "b", "component")))
        return pa.table({"component": names, "diameter": found})

    several = sized.where(F.col("n") <= small).groupBy(F.pmod(F.xxhash64("component"), F.lit(max(tasks, 1))))
    found = several.applyInArrow(of_many, "component long, diameter long")
    if sizes.where(F.col("n") > small).isEmpty():
        return found
    return found.unionByName(wide_diameters(sized.where(F.col("n") > small).select("component", "a", "b")))


def wide_diameters(links: DataFrame) -> DataFrame:
    """As :func:`diameters`, with every step of all searches as one join over all links."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("to")), F.struct(F.col("b").alias("id"), F.col("a").alias("to"))))
    ways = written(links.select("component", ends.alias("e")).select("component", "e.id", "e.to"), "ways")
    far = F.lit((1 << 62)).alias("most")
    nodes = written(ways.groupBy("component", "id").agg(F.count("*").alias("score"), F.lit(0).cast("long").alias("best"), far), "bounds")
    width = 1
    while not (alive := nodes.where("most > best")).isEmpty():
        rank = F.row_number().over(Window.partitionBy("component").orderBy(F.desc("score"), "id"))
        starts = alive.withColumn("rank", rank).where(F.col("rank") <= width)
        step, fresh = 0, starts.select("component", "id", F.expr("shiftleft(1L, rank - 1)").alias("fresh"))
        seen = written(fresh.select("component", "id", F.col("fresh").alias("seen"), "fresh"), "searched")
        reached = []
        while not (frontier := seen.where("fresh != 0")).isEmpty():
            reached.append(frontier.select("component", "id", "fresh", F.lit(step).cast("long").alias("step")))
            step += 1
            met = ways.join(frontier.select("id", "fresh"), "id").select("component", F.col("to").alias("id"), F.lit(0).cast("long").alias("seen"), "fresh")
            both = seen.withColumn("fresh", F.lit(0).cast("long")).unionByName(met).groupBy("component", "id")
            masks = both.agg(F.bit_or("seen").alias("seen"), F.bit_or("fresh").alias("met"))
            seen = written(masks.selectExpr("component", "id", "seen | met as seen", "met & ~seen as fresh"), "searched")
        nodes, width = written(narrowed(nodes, reached), "bounds"), SEARCHES
    return nodes.groupBy("component").agg(F.max("best").alias("diameter"))


def narrowed(nodes: DataFrame, reached: list[DataFrame]) -> DataFrame:
    """Bounds after searches that met each node, for each bit of ``fresh``, after ``step`` steps."""
    steps = reached[0]
    for further in reached[1:]:
        steps = steps.unionByName(further)
    ends = steps.groupBy("component", "step").agg(F.bit_or("fresh").alias("fresh"))
    bits = F.posexplode(F.expr(f"transform(sequence(0, {SEARCHES - 1}), b -> if(getbit(fresh, b) = 1, step, null))"))
    ecc = ends.select("component", bits.alias("bit", "ecc")).groupBy("component", "bit").agg(F.max("ecc").alias("ecc"))
    eccs = ecc.groupBy("component").agg(F.sort_array(F.collect_list(F.struct("bit", "ecc")))["ecc"].alias("eccs"))
    most = F.expr("array_min(transform(eccs, (e, b) -> if(getbit(fresh, b) = 1, step + e, null)))")
    bound = steps.join(eccs, "component").groupBy("id").agg(F.min(most).alias("upto"), F.max(F.array_max("eccs")).alias("far"))
    joined = nodes.join(bound, "id", "left").withColumn("best", F.greatest("best", "far")).withColumn("most", F.least("most", "upto"))
    # Next come nodes that may be far from others, and some that may be central.
    score = F.when(F.xxhash64("id") % 4 != 0, F.col("most")).otherwise(-F.col("most"))
    return joined.select("component", "id", score.alias("score"), "best", "most")
