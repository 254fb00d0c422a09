"""Near-duplicate embeddings by tiled comparison in the order of principal axes.

Vectors are rotated so that their leading dimensions carry most of their
length. Two blocks of vectors meet in one task, a tile. There the products of
the leading dimensions are summed first; what the rest can add is at most the
product of the rests' norms, so a pair that can't reach the threshold is
dropped after a few dimensions. Blocks follow the first axis, and tiles whose
blocks lie too far apart on it are never formed.

A tile returns numbers of links and a local root per vector, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperweave.llm.tables import written
from hyperweave.llm.vectors import local_roots, matrix, rows_by_length, usable_vectors
from hyperweave.operators.components import component_labels

#: More than rounding of single-precision products can take from a bound.
SLACK = 1e-4
PAIRS_AT_ONCE = 200_000


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Axes of the unit vectors of column ``v``, as columns, the one with most of their length first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("v"))
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "p": total.ravel()})

    sums = vectors.select("v").mapInArrow(products, "at long, p double").groupBy("at").agg(F.sum("p").alias("p"))
    found = sums.toPandas().sort_values("at").p.to_numpy()
    d = math.isqrt(len(found))
    return np.linalg.eigh(found.reshape(d, d))[1][:, ::-1]


def linked_pairs(
    x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float, same: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs with cosine >= threshold, each once; ``same``: x and y are one block."""
    d, nx, ny = x.shape[1], np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    px, py = ((v / n[:, None]) @ axes for v, n in ((x, nx), (y, ny)))
    steps = [s for s in (max(4, d // 4), max(8, d // 2)) if s < d]
    rest = {s: (np.linalg.norm(px[:, s:], axis=1), np.linalg.norm(py[:, s:], axis=1)) for s in steps}
    lead = steps[0] if steps else d
    # The rests' norms as one more dimension make the product itself the bound.
    bx, by = (
        np.column_stack([p[:, :lead], *[rest[s][k] for s in steps[:1]]]).astype(np.float32) for k, p in enumerate((px, py))
    )
    for at in range(0, len(x), 1024):
        first = at if same else 0
        i, j = np.nonzero(bx[at : at + 1024] @ by[first:].T >= threshold - SLACK)
        i, j = i + at, j + first
        if same:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[k : k + PAIRS_AT_ONCE], j[k : k + PAIRS_AT_ONCE]
            for s in steps[1:]:
                upto = np.einsum("ij,ij->i", px[a, :s], py[b, :s])
                near = upto + rest[s][0][a] * rest[s][1][b] >= threshold - SLACK
                a, b = a[near], b[near]
            near = np.einsum("ij,ij->i", x[a], y[b]) / (nx[a] * ny[b]) >= threshold
            if near.any():
                yield a[near], b[near]


def _links(classes: DataFrame, total: int, threshold: float, block_rows: int) -> DataFrame:
    """``id, links, root``: links of each of ``total`` different vectors of one length, and an id they reach, by tile."""
    axes = principal_axes(classes)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    first = F.array(*[F.lit(float(a)) for a in axes[:, 0]])
    along = F.aggregate(F.zip_with("v", first, lambda x, a: x * a), F.lit(0.0), lambda s, x: s + x) / norm
    placed = classes.withColumn("angle", F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), along))))

    # Blocks of equal size along the first axis, and the range of blocks each can have links with.
    blocks = max(1, -(-total // max(1024, min(block_rows, total // 10))))
    cuts = placed.approxQuantile("angle", [k / blocks for k in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    lows, highs, reach = np.array([-2.0, *cuts]), np.array([*cuts, 2.0]), math.acos(threshold) + 1e-6
    from_block, to_block = np.searchsorted(highs, lows - reach), np.searchsorted(lows, highs + reach, "right") - 1
    block = F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda c: c <= F.col("angle"))) if cuts else F.lit(0)
    partner = F.explode(
        F.sequence(
            F.element_at(F.array(*[F.lit(int(k)) for k in from_block]), F.col("block") + 1),
            F.element_at(F.array(*[F.lit(int(k)) for k in to_block]), F.col("block") + 1),
        )
    )
    dealt = (
        placed.withColumn("block", block)
        .select("id", "n", "v", "block", partner.alias("partner"))
        .select("id", "n", "v", "block", F.least("block", "partner").alias("a"), F.greatest("block", "partner").alias("b"))
    )

    def compare(tile: pa.Table) -> pa.Table:
        a, b = tile.column("a")[0].as_py(), tile.column("b")[0].as_py()
        own, v, n = tile.column("block").to_numpy(), matrix(tile.column("v")), tile.column("n").to_numpy()
        left, right = np.flatnonzero(own == a), np.flatnonzero(own == b)
        order = np.argsort(tile.column("id").to_numpy())
        rank = np.argsort(order)
        links, pairs = np.zeros(len(v), np.int64), []
        root = np.arange(len(v))
        for i, j in linked_pairs(v[left], v[right], axes, threshold, a == b):
            i, j = left[i], right[j]
            np.add.at(links, i, n[j])
            np.add.at(links, j, n[i])
            pairs.append((i, j))
            if sum(len(p[0]) for p in pairs) > 2_000_000:  # keep one link per vector instead
                root = local_roots(len(v), *(np.concatenate([*(rank[p[k]] for p in pairs), (np.arange(len(v)), root)[k]]) for k in (0, 1)))
                pairs = []
        root = local_roots(len(v), *(np.concatenate([*(rank[p[k]] for p in pairs), (np.arange(len(v)), root)[k]]) for k in (0, 1)))
        linked = np.flatnonzero(links)
        ids = tile.column("id").to_numpy()
        return pa.table({"id": ids[linked], "links": links[linked], "root": ids[order[root[rank[linked]]]]})

    return written(dealt.groupBy("a", "b").applyInArrow(compare, "id long, links long, root long"), "vector-links")


def near_vectors(
    rows: DataFrame,
    threshold: float = 0.95,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    block_rows: int = 8192,
) -> DataFrame:
    """One row per row of ``rows``: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``
    (above 0), ``component_id`` is the smallest id reachable over links and
    ``kept`` says whether that is the vector's own. Equal vectors are compared
    once for all, and vectors of different length never link. Rows without a
    usable vector link with nothing.
    """
    usable = usable_vectors(rows, vec_id, embedding)
    classes = written(usable.groupBy("v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")), "vector-classes")
    lengths = rows_by_length(classes)
    ids = rows.select(F.col(vec_id).cast("long").alias("vec_id"))
    if not lengths:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = [_links(classes.where(F.size("v") == d), n, threshold, block_rows) for d, n in lengths.items() if n > 1]
    found = reduce(DataFrame.unionByName, links, rows.sparkSession.createDataFrame([], "id long, links long, root long"))
    labels = component_labels(classes.select("id"), found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    per_class = (
        classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(labels, "id")
        .select("v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component")
    )
    linked = usable.join(per_class, "v").groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    component = F.coalesce("component", "vec_id")
    return ids.join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
