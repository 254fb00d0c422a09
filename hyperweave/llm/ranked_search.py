"""Ranked lexical search: the documents that match a query's terms best.

``build_index`` reads every document once and writes posting lists in shards of
consecutive documents; ``search`` ranks all documents for any number of queries.

A term is a run of letters, digits and characters beyond ASCII, with only A-Z
lower-cased, kept as a 64-bit hash. A shard's list of a term is cut into blocks.
Each block carries limits on what it can add to a score that hold whatever
documents other shards have, so an index stays valid beside new ones.

Within a shard the terms of a query are taken by falling bound (Block-Max
MaxScore). As soon as the remaining lists together can't lift a new document
into the best ``k``, they are only consulted for documents already found, and
only those blocks are decoded whose maximum could still matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hyperweave.llm.shingles import PrefixHash, word_bounds
from hyperweave.llm.tables import text_slices, written

#: A row is a list of one term in one shard, or, where ``term`` is null, the shard's documents.
INDEX = (
    "shard long, term long, n_docs long, n_terms long, first array<int>, most array<long>, "
    "least array<double>, packed binary, doc_ids array<long>, lengths array<long>"
)
#: Postings per block; documents and postings after which a shard is closed.
BLOCK = 128
SHARD_DOCS = 1 << 16
SHARD_POSTINGS = 2_000_000
#: Terms of queries that one search job takes; more queries go into further jobs.
QUERY_TERMS = 100_000
#: Bytes of text that are cut into terms at once.
PIECE = 1_000_000

NO_TERM = np.ones(256, bool)
NO_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def text_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All terms of the texts in order: (row of each, hash of each), in pieces.

    A long text is cut between terms, so memory doesn't grow with its length.
    """
    for first, data, ends in text_slices(texts, PIECE):
        start = 0
        while start < len(data):
            stop = min(start + PIECE, len(data))
            while stop < len(data) and not NO_TERM[data[stop]]:
                stop += 1
            piece, cuts = LOWER[data[start:stop]], np.clip(ends - start, 0, stop - start)
            begins, closes = word_bounds(piece, cuts, NO_TERM)
            yield first + np.searchsorted(cuts, begins, "right") - 1, PrefixHash(piece).of(begins, closes).view(np.int64)
            start = stop


def counted(terms: np.ndarray, places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up the counts of equal (term, place); ``places`` must not fall within a term's rows."""
    order = np.argsort(terms, kind="stable")
    terms, places, counts = terms[order], places[order], counts[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (places[1:] != places[:-1])
    at = np.flatnonzero(new)
    return terms[at], places[at], np.add.reduceat(counts, at) if len(at) else counts


class Shard:
    """Documents and postings of one shard while it is filled."""

    def __init__(self) -> None:
        self.ids: list[np.ndarray] = []
        self.n_docs = self.pending = 0
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, places: np.ndarray, terms: np.ndarray) -> None:
        self.parts.append((terms, places, np.ones(len(terms), np.int64)))
        self.pending += len(terms)
        if self.pending > 2 * SHARD_POSTINGS:
            self.compact()

    def compact(self) -> int:
        """Count repeated terms of a document once; returns the number of postings."""
        if self.parts:
            self.parts = [counted(*(np.concatenate(x) for x in zip(*self.parts, strict=True)))]
            self.pending = 0
        return len(self.parts[0][0]) if self.parts else 0


def index_rows(shard: int, ids: np.ndarray, terms: np.ndarray, places: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The index rows of a full shard: its documents by ascending id, then a list per term."""
    order = np.argsort(ids, kind="stable")
    moved = np.empty(len(ids), np.int64)
    moved[order] = np.arange(len(ids))
    lengths = np.bincount(moved[places], counts, len(ids)).astype(np.int64)
    by_term = np.lexsort([moved[places], terms])
    terms, places, counts = terms[by_term], moved[places][by_term], counts[by_term]

    def rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
        names = [f.split()[0] for f in INDEX.split(", ")]
        types = {"first": pa.list_(pa.int32()), "least": pa.list_(pa.float64()), "packed": pa.binary()}
        types |= {name: pa.list_(pa.int64()) for name in ("most", "doc_ids", "lengths")}
        columns["shard"] = pa.array(np.full(n, shard))
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(n, types.get(c, pa.int64()))) for c in names], names=names)

    def lists(ends: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    whole = np.array([0, len(ids)])
    n_docs, n_terms = int((lengths > 0).sum()), int(lengths.sum())
    yield rows(1, n_docs=pa.array([n_docs]), n_terms=pa.array([n_terms]), doc_ids=lists(whole, ids[order]), lengths=lists(whole, lengths))
    if not len(terms):
        return
    starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
    sizes = np.diff(starts, append=len(terms))
    within = np.arange(len(terms)) - np.repeat(starts, sizes)
    blocks = np.flatnonzero(within % BLOCK == 0)
    filled = np.diff(blocks, append=len(terms))
    most = np.maximum.reduceat(counts, blocks)
    width = count_width(most)
    ends = np.concatenate([[0], np.cumsum(filled * (2 + width))])
    # A block holds the places of its documents as 2 bytes each, then its counts in as few bytes as they need.
    packed = np.zeros(ends[-1], np.uint8)
    base, j = np.repeat(ends[:-1], filled), within % BLOCK
    for byte in range(2):
        packed[base + 2 * j + byte] = places >> 8 * byte & 255
    wide, base = np.repeat(width, filled), base + 2 * np.repeat(filled, filled)
    for byte in range(int(width.max())):
        own = wide > byte
        packed[(base + wide * j + byte)[own]] = counts[own] >> 8 * byte & 255
    upto = np.append(np.searchsorted(blocks, starts), len(blocks))
    step = 100_000
    for a in range(0, len(starts), step):
        b = min(a + step, len(starts))
        own, cuts = slice(upto[a], upto[b]), upto[a : b + 1] - upto[a]
        edges = (ends[upto[a : b + 1]] - ends[upto[a]]).astype(np.int32)
        data = packed[ends[upto[a]] : ends[upto[b]]]
        yield rows(
            b - a,
            term=pa.array(terms[starts[a:b]]),
            n_docs=pa.array(sizes[a:b]),
            first=lists(cuts, places[blocks[own]].astype(np.int32)),
            most=lists(cuts, most[own]),
            least=lists(cuts, np.minimum.reduceat(lengths[places] / counts, blocks)[own]),
            packed=pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(edges), pa.py_buffer(data.tobytes())]),
        )


def count_width(most: np.ndarray) -> np.ndarray:
    """Bytes for each count of a block whose largest is ``most``."""
    return np.select([most < 1 << 8, most < 1 << 16, most < 1 << 32], [1, 2, 4], 8)


def build_index(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """Index every whole text and write the index to ``path``.

    A null text has no terms. Rows without id are left out; rows that repeat an
    id count as documents of their own. Other columns play no part.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 32, Shard()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                for rows, terms in text_terms(part.column("text")):
                    shard.add(shard.n_docs + rows, terms)
                shard.ids.append(part.column("id").to_numpy())
                shard.n_docs += part.num_rows
                if shard.n_docs > SHARD_DOCS - 256 or (shard.pending > shard_postings and shard.compact() > shard_postings):
                    yield from closed(number, shard)
                    number, shard = number + 1, Shard()
        if shard.n_docs:
            yield from closed(number, shard)

    def closed(number: int, shard: Shard) -> Iterator[pa.RecordBatch]:
        shard.compact()
        none = np.zeros(0, np.int64)
        yield from index_rows(number, np.concatenate(shard.ids), *(shard.parts[0] if shard.parts else (none, none, none)))

    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    texts.mapInArrow(shards, INDEX).write.option("compression", "zstd").parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(path)


def length_norm(lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """How a document's length weighs on its counts: 100 at average length, 50 for the shortest."""
    if len(lengths) and int(lengths.max()) * 50 * n_docs >= 1 << 63:
        lengths = lengths.astype(object)  # exact beyond 64 bits
    return (50 + 50 * lengths * n_docs // n_terms).astype(np.int64)


class PostingList:
    """One term's list in a shard; blocks are decoded when first needed."""

    def __init__(self, first: np.ndarray, most: np.ndarray, least: np.ndarray, packed: np.ndarray, size: int, average: float) -> None:
        self.first, self.most, self.packed = first, most, packed
        self.filled = np.full(len(first), BLOCK)
        self.filled[-1] = size - BLOCK * (len(first) - 1)
        self.width = count_width(most)
        self.ends = np.cumsum(self.filled * (2 + self.width))
        # length_norm / count is above this, as rounding takes less than 1 off the former
        norm = 49 / most + 50 * least * (1 - 1e-9) / average
        self.bounds = np.floor(1e9 / (1000 + 20 * norm)).astype(np.int64) + 1
        self.bound = int(self.bounds.max())
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.all: tuple[np.ndarray, np.ndarray] | None = None

    def block(self, b: int, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of a block's documents and what the term adds to each, before its weight."""
        if b not in self.known:
            n, width = int(self.filled[b]), int(self.width[b])
            raw = self.packed[self.ends[b] - n * (2 + width) : self.ends[b]]
            places = raw[: 2 * n].view("<u2").astype(np.int64)
            counts = raw[2 * n :].view(f"<u{width}").astype(np.int64)
            self.known[b] = places, 1_000_000_000 * counts // (1000 * counts + 20 * norms[places])
        return self.known[b]

    def whole(self, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.all is None:
            parts = [self.block(b, norms) for b in range(len(self.first))]
            self.all = np.concatenate([p for p, _ in parts]), np.concatenate([s for _, s in parts])
        return self.all


def best_in_shard(lists: list[tuple[int, PostingList]], norms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best documents for weighted lists, ties to the earlier place."""
    lists = sorted(lists, key=lambda x: -x[0] * x[1].bound)
    rest = np.append(np.cumsum([w * p.bound for w, p in lists][::-1])[::-1], 0)  # bound on all lists from here on
    scores, least, done = np.zeros(len(norms), np.int64), 1, 0
    while done < len(lists) and rest[done] >= least:
        weight, postings = lists[done]
        places, parts = postings.whole(norms)
        scores[places] += weight * parts
        done += 1
        if len(scores) > k:
            least = max(least, int(np.partition(scores, -k)[-k]))
    found = np.flatnonzero((scores > 0) & (scores + rest[done] >= least))
    blocks = np.array([np.searchsorted(p.first, found, "right") - 1 for _, p in lists[done:]], np.int64).reshape(len(lists) - done, len(found))
    limits = np.array([np.where(b >= 0, w * p.bounds[b], 0) for b, (w, p) in zip(blocks, lists[done:], strict=True)], np.int64).reshape(blocks.shape)
    for i, (weight, postings) in enumerate(lists[done:]):
        alive = scores[found] + limits[i:].sum(0) >= least
        found, blocks, limits = found[alive], blocks[:, alive], limits[:, alive]
        for b in np.unique(blocks[i][blocks[i] >= 0]).tolist():
            places, parts = postings.block(b, norms)
            own = found[blocks[i] == b]
            at = np.minimum(np.searchsorted(places, own), len(places) - 1)
            scores[own] += np.where(places[at] == own, weight * parts[at], 0)
        if len(found) > k:
            least = max(least, int(np.partition(scores[found], -k)[-k]))
    found = found[scores[found] >= least]
    order = np.lexsort([found, -scores[found]])[:k]
    return found[order], scores[found[order]]


def query_terms(queries: DataFrame, item_id: str, text: str) -> DataFrame:
    """The distinct terms of each query as ``item, term``."""
    item = queries.schema[item_id].dataType.simpleString()

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in text_terms(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(rows)), pa.array(found)], names=["item", "term"])

    texts = queries.select(F.col(item_id).alias("item"), F.col(text).alias("text"))
    return texts.mapInArrow(terms, f"item {item}, term long").distinct()


def search(index: DataFrame, queries: DataFrame, k: int = 50, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents of each query as ``item_id, rank, doc_id, score``.

    With N documents that have a term, L terms in all and df documents holding
    a term, it weighs w = floor(1000 ln((2N + 2) / (2 df + 1))). A document of n
    terms scores the sum of w * (10^9 tf div (1000 tf + 20 m)) over the query's
    terms, each once, where m = 50 + 50 n N div L. Scores are exact; equal ones
    rank by id, and documents that score 0 are left out. Rows that share an id
    make one query; one without a known term has no result.
    """
    spark = index.sparkSession
    asked = written(query_terms(queries, item_id, text), "query-terms")
    totals = index.where("term is null").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = totals[0] or 0, totals[1] or 0
    item = asked.schema["item"].dataType.simpleString()
    jobs = -(-asked.count() // QUERY_TERMS)
    found = spark.createDataFrame([], f"item {item}, doc_id long, score long")
    for job in range(jobs if n_terms else 0):
        part = asked.where(F.pmod(F.xxhash64("item"), F.lit(jobs)) == job)
        found = found.unionByName(best_per_shard(index, part, n_docs, n_terms, k))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_id), "rank", "doc_id", "score")


def best_per_shard(index: DataFrame, asked: DataFrame, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of every shard for each of a bounded number of queries."""
    terms = F.broadcast(asked.select("term").distinct())
    df = {r.term: r.df for r in index.join(terms, "term").groupBy("term").agg(F.sum("n_docs").alias("df")).collect()}
    rows = asked.toArrow()
    items = rows.column("item").combine_chunks().dictionary_encode("encode")
    queries: dict[int, list[tuple[int, int]]] = {}
    for query, term in zip(items.indices.to_pylist(), rows.column("term").to_pylist(), strict=True):
        if term in df and (weight := floor(1000 * log((2 * n_docs + 2) / (2 * df[term] + 1)))) > 0:
            queries.setdefault(query, []).append((weight, term))
    names = items.dictionary

    def best(table: pa.Table) -> pa.Table:
        documents = table.filter(pc.is_null(table.column("term")))
        ids, lengths = (documents.column(c)[0].values.to_numpy() for c in ("doc_ids", "lengths"))
        norms = length_norm(lengths, n_docs, n_terms)
        lists = {}
        for batch in table.filter(pc.is_valid(table.column("term"))).to_batches():
            for i, term in enumerate(batch.column("term").to_pylist()):
                first, most, least = (batch.column(c)[i].values.to_numpy() for c in ("first", "most", "least"))
                packed = np.frombuffer(batch.column("packed")[i].as_buffer(), np.uint8)
                lists[term] = PostingList(first, most, least, packed, batch.column("n_docs")[i].as_py(), n_terms / n_docs)
        out = []
        for query, weighted in queries.items():
            own = [(w, lists[t]) for w, t in weighted if t in lists]
            if own:
                places, scores = best_in_shard(own, norms, k)
                out.append((np.full(len(places), query), ids[places], scores))
        query, doc, score = (np.concatenate(x) for x in zip(*out, strict=True)) if out else [np.zeros(0, np.int64)] * 3
        return pa.table({"item": names.take(pa.array(query)), "doc_id": doc, "score": score})

    item = asked.schema["item"].dataType.simpleString()
    lists = index.join(terms, "term", "left_semi").select(*index.columns).unionByName(index.where("term is null"))
    return lists.groupBy("shard").applyInArrow(best, f"item {item}, doc_id long, score long")
