"""Approximate nearest neighbours with balanced posting lists.

Vectors are kept in posting lists around centroids that a bounded sample
trains; lists that would grow large are given more centroids. A vector near a
boundary is copied to every list almost as close as its nearest. A query walks
a neighbour graph of the centroids in memory and reads the lists whose
distance is within a ratio of the nearest one. Lists that still are large,
such as those of many equal vectors, are searched in blocks by several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hyperweave.llm.tables import written
from hyperweave.llm.vectors import matrix, rows_by_length, usable_vectors


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of x to all rows of y."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0)


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """k-means in which the smallest clusters' centroids move into clusters over twice the mean size."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), lists, replace=False)].copy()
    for turn in range(rounds):
        nearest = np.concatenate([_distances(sample[i : i + 4096], centroids).argmin(1) for i in range(0, len(sample), 4096)])
        counts = np.bincount(nearest, minlength=lists)
        order = np.argsort(nearest, kind="stable")
        filled = np.flatnonzero(counts)
        starts = np.cumsum(counts) - counts
        centroids[filled] = np.add.reduceat(sample[order], starts[filled]) / counts[filled, None]
        if turn < rounds - 3:
            large = np.argsort(-counts)[: int((counts > 2 * counts.mean()).sum())]
            for small, big in zip(np.argsort(counts, kind="stable")[: len(large)], large, strict=True):
                members = order[starts[big] : starts[big] + counts[big]]
                centroids[small] = sample[rng.choice(members)]
    return centroids


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids and, for each, its nearest others and a few far ones."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @staticmethod
    def build(centroids: np.ndarray, near: int = 16, far: int = 4, seed: int = 7) -> CentroidGraph:
        k = len(centroids)
        close = np.concatenate(
            [np.argsort(_distances(centroids[i : i + 512], centroids), axis=1, kind="stable")[:, : near + 1] for i in range(0, k, 512)]
        )
        return CentroidGraph(centroids, np.hstack([close, np.random.default_rng(seed).integers(0, k, (k, far))]))

    def search(
        self, x: np.ndarray, ratio: float, most: int | None = None, held: np.ndarray | None = None, least: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """``(row, list)`` of the lists within ``ratio`` of each row's nearest, at most ``most`` of them.

        If ``held`` tells how many rows each list holds, further lists follow
        until a row has at least ``least`` of them.
        """
        k = len(self.centroids)
        found = np.full((len(x), k), np.inf)
        done = np.zeros((len(x), k), bool)
        rows, nodes = np.repeat(np.arange(len(x)), min(8, k)), np.tile(np.linspace(0, k - 1, min(8, k)).astype(int), len(x))
        while len(rows):
            found[rows, nodes] = np.linalg.norm(x[rows] - self.centroids[nodes], axis=1)
            rows, nodes = np.nonzero((found <= found.min(axis=1, keepdims=True) * ratio) & ~done)
            done[rows, nodes] = True
            reached = np.zeros((len(x), k), bool)
            reached[np.repeat(rows, self.neighbours.shape[1]), self.neighbours[nodes].ravel()] = True
            rows, nodes = np.nonzero(reached & np.isinf(found))
        near = found <= found.min(axis=1, keepdims=True) * ratio
        if most:
            near &= np.argsort(np.argsort(found, axis=1, kind="stable"), axis=1) < most
        if held is not None:
            short = np.flatnonzero(near @ held < least)
            order = np.argsort(_distances(x[short], self.centroids), axis=1, kind="stable")
            before = np.cumsum(held[order], axis=1) - held[order]
            more = np.zeros(order.shape, bool)
            np.put_along_axis(more, order, before < least, axis=1)
            near[short] |= more
        return np.nonzero(near)


def _into_lists(vectors: DataFrame, search: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``list, vec_id, v``: a row for every list that takes or is searched for a vector."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                rows, lists = search(matrix(part.column("v")))
                out = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists.astype(np.int32)), out.column("vec_id"), out.column("v")], names=["list", "vec_id", "v"]
                )

    return vectors.select("vec_id", "v").mapInArrow(place, "list int, vec_id long, v array<double>")


def _candidates(
    base: DataFrame,
    asked: DataFrame,
    total: int,
    k: int,
    list_rows: int,
    max_lists: int,
    sample_per_list: int,
    copy_ratio: float,
    copies: int,
    search_ratio: float,
    block_rows: int,
) -> DataFrame:
    """``query_id, vec_id, score``: the nearest of ``total`` rows in each block searched; all vectors have one length."""
    lists = int(min(max_lists, max(1, total // list_rows)))
    share = min(1.0, lists * sample_per_list * 4 / total)
    hashed = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = base.where(hashed < share).orderBy(hashed, "vec_id").limit(max_lists * sample_per_list).select("v").toArrow()
    points = matrix(sample.column("v")) if sample.num_rows else matrix(base.limit(1).select("v").toArrow().column("v"))
    graph = CentroidGraph.build(balanced_centroids(points, min(lists, len(points))))

    def rows_of_lists(table: DataFrame) -> np.ndarray:
        counts = {r.list: r["count"] for r in table.groupBy("list").count().collect()}
        return np.array([counts.get(i, 0) for i in range(len(graph.centroids))])

    indexed = written(_into_lists(base, lambda x: graph.search(x, copy_ratio, copies)), "ann-lists")
    held = rows_of_lists(indexed)
    # A row is in `copies` lists at most, so these hold k rows besides the query's own.
    enough = copies * (k + 1)
    searched = written(_into_lists(asked, lambda x: graph.search(x, search_ratio, held=held, least=enough)), "ann-searches")
    row_blocks, query_blocks = ([max(1, -(-int(n) // block_rows)) for n in counts] for counts in (held, rows_of_lists(searched)))

    def dealt(table: DataFrame, own: list[int], other: list[int], names: tuple[str, str]) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        of = [F.element_at(F.array(*[F.lit(n) for n in cuts]), F.col("list") + 1) for cuts in (own, other)]
        return table.select(
            "list", "vec_id", "v", F.pmod(F.hash("vec_id"), of[0]).alias(names[0]), F.explode(F.sequence(F.lit(0), of[1] - 1)).alias(names[1])
        )

    both = (
        dealt(indexed, row_blocks, query_blocks, ("rb", "qb"))
        .withColumn("asks", F.lit(False))
        .unionByName(dealt(searched, query_blocks, row_blocks, ("qb", "rb")).withColumn("asks", F.lit(True)))
    )

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        ids, v = group.column("vec_id").to_numpy(), matrix(group.column("v"))
        order = np.argsort(ids[~asks], kind="stable")
        there, points = ids[~asks][order], v[~asks][order]
        first = np.flatnonzero(np.append(True, there[1:] != there[:-1])) if len(there) else order
        rows_of = np.diff(first, append=len(there))
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for q, x in zip(ids[asks], v[asks], strict=True) if len(there) else ():
            rough = _distances(x[None], points)[0]
            rough[there == q] = np.inf
            if len(first) < len(there):  # of rows that share an id only the nearest counts
                nearest = np.lexsort([rough, np.repeat(first, rows_of)])[first]
                other = np.ones(len(there), bool)
                other[nearest] = False
                rough[other] = np.inf
            limit = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
            near = np.flatnonzero((rough <= limit * (1 + 1e-9) + 1e-9 * (x @ x)) & np.isfinite(rough))
            exact = np.sqrt(((points[near] - x) ** 2).sum(1))
            best = np.argsort(exact, kind="stable")[:k]
            out.append((np.full(len(best), q), there[near[best]], exact[best]))
        q, i, s = (np.concatenate(x) for x in zip(*out, strict=True)) if out else ([], [], [])
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(i, pa.int64()), "score": pa.array(s, pa.float64())})

    return both.groupBy("list", "rb", "qb").applyInArrow(search, "query_id long, vec_id long, score double")


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    list_rows: int = 1000,
    max_lists: int = 4096,
    sample_per_list: int = 32,
    copy_ratio: float = 1.1,
    copies: int = 4,
    search_ratio: float = 1.12,
    block_rows: int = 20_000,
) -> DataFrame:
    """The k nearest rows found for each query: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id, and a query never finds its own id. Rows and queries without a
    usable vector take no part, and a query finds rows of its own length only.
    Rows that share an id count as one, the nearest.
    Every row that a query can find is indexed; the centroids of a length come from at most
    ``max_lists * sample_per_list`` of them, chosen by a hash of their ids.
    """
    base = written(usable_vectors(rows, vec_id, embedding), "ann-rows")
    asked = written(usable_vectors(queries, vec_id, embedding).dropDuplicates(["vec_id"]), "ann-queries")
    wanted = rows_by_length(asked)
    options = (k, list_rows, max_lists, sample_per_list, copy_ratio, copies, search_ratio, block_rows)
    parts = [
        _candidates(base.where(F.size("v") == d), asked.where(F.size("v") == d), total, *options)
        for d, total in rows_by_length(base).items()
        if d in wanted
    ]
    if not parts:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = reduce(DataFrame.unionByName, parts)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
