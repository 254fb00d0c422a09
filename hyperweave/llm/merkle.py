"""Merkle manifest of a dataset: digests that show which rows are still as they were.

Every row is a leaf. Within its group (a source, say) runs of ``fanout`` leaves are
hashed together, then runs of those digests, up to one subroot; the subroots of all
groups lead to the root in the same way. A row with the digests beside its way to
the root, its siblings, proves that it belongs to a dataset of which only the root
is known.

A node is labelled with the interval of leaf ranks that it covers, ``[lo, hi)``.
What lies above a node is found by joining intervals that contain it, level by
level on the rank divided by the level's span, and its siblings are what its
parent's interval holds besides its own. Trees are built in blocks of
``BLOCK_LEVELS`` levels, so no task sees more than a block of any group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hyperweave.llm.tables import written

BLOCK_LEVELS = 6


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as text behind its length in bytes and a colon, ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``group`` from 0 as ``lo`` and add the group's size as ``total``.

    Rows are sorted by ranges, and each range learns how many of its group come before it.
    """
    keys = ["group", *order]
    sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = written(sorted_rows.withColumn("at", F.monotonically_increasing_id()), "merkle-leaves").withColumn("part", F.shiftright("at", 33))
    runs = placed.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    shift = F.sum("n").over(group.orderBy("part")) - F.col("n") - F.col("first")
    shifts = runs.select(F.col("group").alias("g"), F.col("part").alias("p"), shift.alias("shift"), F.sum("n").over(group).alias("total"))
    joined = placed.join(written(shifts, "merkle-shifts"), F.col("group").eqNullSafe(F.col("g")) & (F.col("part") == F.col("p")))
    return joined.select(*rows.columns, "total", (F.col("at") + F.col("shift")).alias("lo"))


def quotient(value: Column, by: int) -> Column:
    return F.call_function("div", value, F.lit(by))


def hashed_runs(digests: Column, fanout: int) -> Column:
    """The digest of each run of ``fanout`` digests."""
    runs = F.sequence(F.lit(1), F.size(digests), F.lit(fanout))
    return F.transform(runs, lambda at: F.sha2(F.array_join(F.slice(digests, at, fanout), ""), 256))


def blocks(nodes: DataFrame, level: int, fanout: int) -> DataFrame:
    """Gather nodes of one level in blocks and add the digests of the levels above them.

    ``level0`` to ``level6`` hold a block's digests in order; a level above the group's top is null.
    """
    others = [c for c in nodes.columns if c not in ("group", "total", "lo")]
    start = F.col("lo") - F.col("lo") % fanout ** (level + BLOCK_LEVELS)
    members = F.sort_array(F.collect_list(F.struct("lo", *others)))
    out = nodes.groupBy("group", "total", start.alias("start")).agg(members.alias("members"))
    out = out.withColumnRenamed("start", "lo").withColumn("level0", F.col("members.digest"))
    for j in range(BLOCK_LEVELS):
        parents = hashed_runs(F.col(f"level{j}"), fanout)
        out = out.withColumn(f"level{j + 1}", F.when(F.col("total") > fanout ** (level + j), parents))
    return out


def top() -> Column:
    """The single digest at the top of a block that holds its group's root."""
    return F.get(F.coalesce(*(F.col(f"level{j}") for j in range(BLOCK_LEVELS, -1, -1))), F.lit(0))


def build_tree(leaves: DataFrame, fanout: int = 3) -> list[DataFrame]:
    """Blocks of the trees of all groups, from the leaves up; each table holds six more levels."""
    largest = leaves.agg(F.max("total")).first()[0] or 0
    tree = [written(blocks(leaves, 0, fanout), "merkle-blocks")]
    while (covered := fanout ** (BLOCK_LEVELS * len(tree))) < largest:
        roots = tree[-1].where(F.col("total") > covered)
        nodes = roots.select("group", "total", "lo", F.get(f"level{BLOCK_LEVELS}", F.lit(0)).alias("digest"))
        tree.append(written(blocks(nodes, BLOCK_LEVELS * len(tree), fanout), "merkle-blocks"))
    return tree


def tree_nodes(tree: list[DataFrame], fanout: int = 3, lowest: int = 0) -> DataFrame:
    """All nodes from a block boundary up: ``group, level, lo, hi, parent, digest``.

    ``parent`` is the place of a node's parent among those of the next level.
    """
    parts = []
    for table, first in zip(tree, range(0, BLOCK_LEVELS * len(tree), BLOCK_LEVELS), strict=True):
        for j in range(BLOCK_LEVELS + (table is tree[-1])) if first >= lowest else []:
            span = fanout ** (first + j)
            lo = F.col("start") + F.col("pos") * F.lit(span).cast("long")
            nodes = table.select("group", "total", F.col("lo").alias("start"), F.posexplode(f"level{j}").alias("pos", "digest"))
            parent = quotient(lo, span * fanout).alias("parent")
            parts.append(nodes.select("group", F.lit(first + j).alias("level"), lo.alias("lo"), F.least(lo + span, "total").alias("hi"), parent, "digest"))
    return reduce(DataFrame.unionByName, parts)


def subroots(tree: list[DataFrame], fanout: int = 3) -> DataFrame:
    """The digest at the top of each group."""
    parts = []
    for i, table in enumerate(tree):
        reach = F.col("total") <= fanout ** (BLOCK_LEVELS * (i + 1))
        own = table.where(reach & (F.col("total") > (fanout ** (BLOCK_LEVELS * i) if i else 0)))
        parts.append(own.select("group", top().alias("digest")))
    return reduce(DataFrame.unionByName, parts)


def siblings_above(tree: list[DataFrame], fanout: int) -> DataFrame:
    """For each lowest block, the digests before and after its way up, one step a level: ``g, at, above``."""
    levels = range(BLOCK_LEVELS, BLOCK_LEVELS * len(tree))
    steps = F.explode(F.array(*(F.struct(F.lit(n).alias("level"), F.lit(fanout ** (n + 1)).cast("long").alias("span")) for n in levels)))
    under = tree[0].select(F.col("group").alias("g"), F.col("lo").alias("at"), "total", steps.alias("step")).where(F.col("total") * fanout > F.col("step.span"))
    under = under.select("g", "at", F.col("step.level").alias("l"), F.expr("at div step.span").alias("p"))
    nodes = tree_nodes(tree, fanout, BLOCK_LEVELS)
    same = F.col("g").eqNullSafe(F.col("group")) & (F.col("l") == F.col("level")) & (F.col("p") == F.col("parent"))
    left = F.sort_array(F.collect_list(F.when(F.col("hi") <= F.col("at"), F.struct("lo", "digest"))))
    right = F.sort_array(F.collect_list(F.when(F.col("lo") > F.col("at"), F.struct("lo", "digest"))))
    step = under.join(nodes, same).groupBy("g", "at", "l").agg(
        F.array_join(left["digest"], "").alias("before"), F.array_join(right["digest"], "").alias("after")
    )
    path = F.sort_array(F.collect_list(F.struct("l", "before", "after")))
    return step.groupBy("g", "at").agg(F.transform(path, lambda s: F.struct(s["before"], s["after"])).alias("above"))


def sibling_paths(tree: list[DataFrame], fanout: int = 3) -> DataFrame:
    """Every leaf with its siblings on each level up to its group's root.

    ``path`` is an array of ``before`` and ``after``, the joined digests on either side of the way up.
    """
    nothing = F.array().cast("array<struct<before: string, after: string>>")
    whole = tree[0].withColumn("above", nothing)
    if len(tree) > 1:
        above = written(siblings_above(tree, fanout), "merkle-siblings")
        joined = tree[0].join(above, F.col("group").eqNullSafe(F.col("g")) & (F.col("lo") == F.col("at")), "left")
        whole = joined.withColumn("above", F.coalesce("above", nothing))

    def with_path(member: Column, i: Column) -> Column:
        steps = []
        for j in range(BLOCK_LEVELS):
            own = quotient(i, fanout**j)
            place = (own % fanout).cast("int")
            first = (own - own % fanout + 1).cast("int")
            before = F.slice(f"level{j}", first, place)
            after = F.slice(f"level{j}", first + place + 1, F.lit(fanout - 1) - place)
            step = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
            steps.append(F.when(F.col("total") > fanout**j, step))
        return F.struct(member.alias("leaf"), F.concat(F.array_compact(F.array(*steps)), F.col("above")).alias("path"))

    return whole.select("group", F.inline(F.transform("members", with_path))).select("group", "leaf.*", "path")


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def prove_rows(rows: DataFrame, fanout: int = 3) -> DataFrame:
    """Build the manifest of ``rows`` and check every row against its root.

    Takes ``group, id, digest, claimed``: the digest a row had when the manifest
    was made and the one it has now. Adds ``subroot``, ``root``, ``proof_sha256``
    (the digest of its joined siblings), ``folded_root`` (what ``claimed`` and the
    siblings lead to) and ``verified``. Leaves ascend by id, null first, rows of
    one id by digest; groups ascend by name, null first.
    """
    tree = build_tree(ranked(rows, ["id", "digest", "claimed"]), fanout)
    named = subroots(tree, fanout).select(F.lit(0).alias("group"), F.col("group").alias("name"), "digest")
    crown = build_tree(ranked(named, ["name"]), fanout)
    groups = sibling_paths(crown, fanout).select("name", F.col("digest").alias("subroot"), F.col("path").alias("rest"))
    groups = written(groups.withColumn("root", fold(F.col("subroot"), F.col("rest"))), "merkle-groups")
    proofs = sibling_paths(tree, fanout).join(groups, F.col("group").eqNullSafe(F.col("name")))
    proofs = proofs.withColumn("path", F.concat("path", "rest"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    folded = fold(F.col("claimed"), F.col("path"))
    out = proofs.select("group", "id", "digest", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
