"""Digests, proofs and folded roots equal those of a plain tree built in memory."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hyperweave.llm import merkle

COLUMNS = "group string, id long, digest string, claimed string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, fanout):
    """The root of some digests and, for each, its siblings as (before, after) per level."""
    paths, level = [[] for _ in leaves], list(leaves)
    own = list(range(len(leaves)))
    while len(level) > 1:
        for i, at in enumerate(own):
            first = at - at % fanout
            paths[i].append(("".join(level[first:at]), "".join(level[at + 1 : first + fanout])))
            own[i] = at // fanout
        level = [h(*level[i : i + fanout]) for i in range(0, len(level), fanout)]
    return level[0], paths


def plain_proofs(rows, fanout):
    def order(x):
        return tuple((v is not None, v.encode() if isinstance(v, str) else v or 0) for v in x)

    groups = sorted({r[0] for r in rows}, key=lambda g: order([g]))
    trees = {g: sorted((r for r in rows if r[0] == g), key=lambda r: order(r[1:])) for g in groups}
    built = {g: plain_tree([r[2] for r in own], fanout) for g, own in trees.items()}
    root, beyond = plain_tree([built[g][0] for g in groups], fanout)
    out = []
    for g, rest in zip(groups, beyond, strict=True):
        for (_, i, digest, claimed), path in zip(trees[g], built[g][1], strict=True):
            node = claimed
            for before, after in path + rest:
                node = h(before, node, after)
            out.append((g, i, digest, built[g][0], root, h(*(b + a for b, a in path + rest)), node, node == root))
    return sorted(out, key=str)


def proofs(spark, rows, fanout):
    table = spark.createDataFrame(rows, COLUMNS).repartition(5)
    return sorted(map(tuple, merkle.prove_rows(table, fanout).collect()), key=str)


@pytest.mark.parametrize("fanout", [2, 3])
def test_equals_plain_tree(spark, fanout):
    rng = random.Random(fanout)
    sizes = {None: 3, "a": 1, "b": 2, "B": 3 ** 3, "é": 10, "z": 1700, "zz": 64}
    rows = [(g, i * 7, h(str(g), str(i)), h(str(g), str(i), "x" * rng.randint(0, 1))) for g, n in sizes.items() for i in range(n)]
    rows += [("b", None, h("no id"), h("no id")), ("b", 0, h("same id"), h("same id")), ("b", 0, h("same id"), h("same id"))]
    assert proofs(spark, rows, fanout) == plain_proofs(rows, fanout)


def test_one_row_and_no_rows(spark):
    assert proofs(spark, [("a", 1, "d", "d"), ], 3) == [("a", 1, "d", "d", "d", h(), "d", True)]
    assert proofs(spark, [], 3) == []


def test_digest_of_a_row(spark):
    row = spark.sql("select 12L a, 'é\n' b, cast(null as string) c, '' d")
    assert row.select(merkle.record_digest(*map(F.col, "abcd"))).first()[0] == h("2:12", "3:é\n", "-", "0:")


def test_nodes_cover_their_children(spark):
    rows = [("a", i, h(str(i)), "") for i in range(100)]
    tree = merkle.build_tree(merkle.ranked(spark.createDataFrame(rows, COLUMNS), ["id"]), 3)
    nodes = {(r.level, r.lo): r for r in merkle.tree_nodes(tree, 3).collect()}
    assert max(level for level, _ in nodes) == 5 and nodes[5, 0].hi == 100
    for (level, lo), node in nodes.items():
        below = [nodes[level - 1, at] for at in range(lo, node.hi, 3 ** (level - 1))] if level else []
        assert not level or (h(*(n.digest for n in below)) == node.digest and below[-1].hi == node.hi)
