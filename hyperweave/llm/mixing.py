"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words. Among all document rates that meet
the targets, entropy balancing takes those closest to 1 in relative entropy:
rates tilted exponentially by document size, one multiplier per source. The
multipliers solve a convex dual, here by Newton steps whose sums Spark takes
over a table of (source, size) counts. The rates are then rounded to whole
copies. All of it is DataFrame code; the driver sees a few numbers per source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hyperweave.llm.tables import word_count, written

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Sums are taken in whole units of this part of a word, so that their order doesn't matter.
UNIT = 1 / 1024


def target_words(sizes: dict[str | None, int], weights: tuple[float, ...], most: float) -> dict[str | None, float]:
    """Share the words of all sources out by weight, none above ``most`` times its own.

    Sources take the weights in turn by code point, a null source last. What a
    source at its limit leaves is shared again by weight among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    rest, free = float(sum(sizes.values())), list(names)
    while free:
        share = rest / sum(weight[s] for s in free)
        full = [s for s in free if share * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: share * weight[s] for s in free}
        for s in full:
            targets[s] = float(most * sizes[s])
            rest -= targets[s]
        free = [s for s in free if s not in full]
    return targets


def _by_source(values: dict[str | None, float]) -> Column:
    """The value of each row's ``source``."""
    named = [F.lit(x) for s, v in values.items() if s is not None for x in (s, float(v))]
    found = F.create_map(*named)[F.col("source")] if named else F.lit(None).cast("double")
    return F.when(F.col("source").isNull(), F.lit(float(values.get(None, 0.0)))).otherwise(found)


def _rate(multiplier: Column, mean: Column, most: int) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(multiplier * F.col("size") / mean, F.lit(50.0))))


def solve_multipliers(
    counts: DataFrame, targets: dict[str | None, float], means: dict[str | None, float], most: int, steps: int = 200
) -> dict[str | None, float]:
    """Newton steps on the dual, kept between bounds that each step narrows.

    ``counts`` has ``source, size, n``. Ends when every source's expected words
    are within a millionth of its target, or no double lies between its bounds.
    Raises if that takes more than ``steps``.
    """
    found = {s: 0.0 for s in targets}
    low, high = {s: -math.inf for s in targets}, {s: math.inf for s in targets}
    open_ = set(targets)
    for _ in range(steps):
        if not open_:
            return found
        rate = _rate(_by_source(found), _by_source(means), most)
        words = F.col("n") * F.col("size") * rate
        slope = F.when(rate < most, words * F.col("size") / _by_source(means)).otherwise(0.0)
        sums = counts.groupBy("source").agg(
            F.sum((words / UNIT).cast("long")).alias("words"), F.sum((slope / UNIT).cast("long")).alias("slope")
        )
        for r in sums.collect():
            s, now, rise = r.source, r.words * UNIT, r.slope * UNIT
            if s not in open_:
                continue
            if abs(now - targets[s]) <= max(1e-6 * targets[s], 0.01):
                open_.discard(s)
                continue
            (low if now < targets[s] else high)[s] = found[s]
            step = found[s] - math.log(max(now, UNIT) / targets[s]) * now / rise if rise > 0 else math.nan
            if not low[s] < step < high[s]:  # also if there is no slope
                if math.isinf(low[s]):
                    step = high[s] * 2 - 1
                elif math.isinf(high[s]):
                    step = low[s] * 2 + 1
                else:
                    step = (low[s] + high[s]) / 2
            if step == found[s]:
                open_.discard(s)
            found[s] = step
    if open_:
        raise RuntimeError(f"no multipliers within {steps} steps for {len(open_)} sources")
    return found


def _settle(cells: DataFrame, targets: dict[str | None, float], most: int) -> DataFrame:
    """Give or take one copy per source, of a document about as long as the source is off its target."""
    taken = cells.groupBy("source").agg(F.sum(F.col("k") * F.col("size")).alias("words")).collect()
    off = {r.source: targets[r.source] - r.words for r in taken}
    short = _by_source(off)
    usable = F.when(short > 0, F.col("k") < most * F.col("n")).otherwise(F.col("k") > 0)
    better = F.abs(F.abs(short) - F.col("size")) < F.abs(short)
    nearest = (
        cells.where(usable & better)
        .groupBy("source")
        .agg(F.min(F.struct(F.abs(F.abs(short) - F.col("size")).alias("left"), "size", "salt")).alias("best"))
        .collect()
    )
    size, salt = _by_source({r.source: r.best["size"] for r in nearest}), _by_source({r.source: r.best["salt"] for r in nearest})
    chosen = (F.col("size") == size) & (F.col("salt") == salt) & (F.col("size") > 0)
    return cells.withColumn("k", F.col("k") + F.when(chosen, F.signum(short).cast("long")).otherwise(0))


def mix_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    most: int = MOST_COPIES,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    spread: int = 64,
) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, rate, copies, taken``.

    ``size`` counts words, ``taken`` is ``copies * size``. A document without
    words weighs nothing and keeps one copy. A null source is a source of its
    own, the last. Which of several equally long documents of a source get the
    extra copy is decided by a hash of their ids, so reruns agree. ``spread``
    splits the documents of one source and length over that many tasks.
    """
    rows = written(
        docs.select(
            F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size")
        ).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(spread)).cast("int")),
        "mix-sizes",
    )
    counts = written(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-counts")
    per_source = counts.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("words"), F.sum("n").alias("docs")
    ).collect()
    sizes = {r.source: r.words for r in per_source}
    means = {r.source: max(r.words / r.docs, 1.0) for r in per_source}
    targets = target_words(sizes, weights, most)
    full = {s for s in sizes if targets[s] >= most * sizes[s]}
    multipliers = solve_multipliers(counts, {s: t for s, t in targets.items() if s not in full}, means, most)
    multipliers |= {s: 1e9 for s in full}

    rate = F.when(F.col("size") == 0, 1.0).otherwise(_rate(_by_source(multipliers), _by_source(means), most))
    # Copies follow the running sum of rates from long to short documents, so rounding errors cancel.
    # The sum runs over the lengths of a source; each length then shares its copies out.
    down = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    own = F.round(F.col("n") * F.col("rate") * 1e6).cast("long")
    lengths = written(
        counts.withColumn("rate", rate)
        .withColumn("own", own)
        .withColumn("upto", F.sum("own").over(down) + 500_000)
        .withColumn("all_k", F.floor(F.col("upto") / 1e6) - F.floor((F.col("upto") - F.col("own")) / 1e6))
        .select(F.col("source").alias("_source"), F.col("size").alias("_size"), "rate", F.col("n").alias("all_n"), "all_k"),
        "mix-lengths",
    )
    along = Window.partitionBy("source", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, 0)

    def share(upto: Column) -> Column:
        return F.floor(F.col("all_k") * upto / F.col("all_n"))

    cells = written(
        rows.groupBy("source", "size", "salt")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("upto", F.sum("n").over(along))
        .join(lengths, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
        .withColumn("k", share(F.col("upto")) - share(F.col("upto") - F.col("n")))
        .select("source", "size", "salt", "rate", "n", "k"),
        "mix-cells",
    )
    cells = _settle(cells, targets, most).select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("salt").alias("_salt"), "rate", "n", "k"
    )
    place = Window.partitionBy("source", "size", "salt").orderBy(F.xxhash64("doc_id", "salt"), "doc_id")
    copies = F.floor(F.col("k") / F.col("n")) + F.when(F.col("place") <= F.col("k") % F.col("n"), 1).otherwise(0)
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("salt") == F.col("_salt"))
    return (
        rows.withColumn("place", F.row_number().over(place))
        .join(cells, same)
        .select(
            "doc_id",
            "source",
            "size",
            _by_source(sizes).cast("long").alias("source_size"),
            _by_source(targets).alias("target"),
            "rate",
            copies.cast("int").alias("copies"),
            (copies * F.col("size")).cast("long").alias("taken"),
        )
    )
