"""Near-copies of texts: a Jaccard join on word n-grams with MinHash banding.

Texts with the same n-grams are joined as one class. Each class gets a MinHash
signature whose bands are its keys: two classes that agree in a band are
compared on their full n-gram sets. The number of bands and of rows in each
follow from the similarity and recall asked for.

A key shared by many texts isn't turned into pairs. Its members are compared in
blocks, as products of set membership matrices, and each block returns a
number of links and a local group per text. A pair that agrees in several bands
counts in the first of them only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperweave.llm.shingles import mixed, word_grams
from hyperweave.llm.tables import written
from hyperweave.llm.vectors import local_roots, matrix
from hyperweave.operators.components import component_labels

BLOCK = 1024
COLUMNS = 4096


def choose_bands(similarity: float, recall: float, most: int = 160) -> tuple[int, int]:
    """``(bands, rows)``: most rows, so fewest chance pairs, that find ``recall`` of the pairs at ``similarity``."""
    for rows in range(most, 0, -1):
        if similarity**rows < 1:
            bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(similarity**rows))))
            if bands * rows <= most:
                return bands, rows
    return 1, 1


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``id, k1, k2, bands`` of each text; bands are null for a text without words or id.

    Equal ``k1, k2`` mean equal n-grams, each as often as in the other text.
    """
    multipliers = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, grams, counts in word_grams(batch.column("text"), n):
                ids = batch.column("id").slice(first, len(counts))
                full = np.flatnonzero(counts)
                keys = np.zeros((2, len(counts)), np.uint64)
                found = np.zeros((len(full), bands), np.uint64)
                if len(full):
                    starts = (np.cumsum(counts) - counts)[full]
                    keys[0, full] = np.add.reduceat(grams, starts)
                    keys[1, full] = np.add.reduceat(mixed(grams), starts)
                    for k, m in enumerate(multipliers):
                        found[:, k // rows] = mixed(found[:, k // rows] + np.minimum.reduceat(grams * m, starts))
                offsets = np.concatenate([[0], np.cumsum((counts > 0) * bands)])
                lists = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(found.ravel().view(np.int64)), mask=pa.array(counts == 0)
                )
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(k.view(np.int64)) for k in keys), lists], names=["id", "k1", "k2", "bands"]
                )

    signed = docs.mapInArrow(sign, "id long, k1 long, k2 long, bands array<long>")
    return signed.withColumn("bands", F.when(F.col("id").isNotNull(), F.col("bands")))


def gram_sets(docs: DataFrame, n: int) -> DataFrame:
    """``id, grams``: the distinct n-grams of each text, sorted, as 32-bit numbers."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, grams, counts in word_grams(batch.column("text"), n):
                short, ends = (grams >> np.uint64(32)).astype("<u4"), np.cumsum(counts)
                sets = [np.unique(short[e - c : e]).tobytes() for e, c in zip(ends, counts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(counts)), pa.array(sets, pa.binary())], names=["id", "grams"]
                )

    return docs.mapInArrow(collect, "id long, grams binary")


def shared_grams(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many n-grams the sets of each pair (left[i], right[i]) share."""
    if len(left) <= 4 * len(sets):
        return np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(left, right, strict=True)], np.int64)
    grams, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.cumsum(uses > 1) - 1
    owner, column = owner[uses[column] > 1], common[column[uses[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int((uses > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        member = np.zeros((len(sets), COLUMNS), np.float32)
        member[owner[a:b], column[a:b] - at] = 1
        total += member @ member.T
    return total[left, right].astype(np.int64)


def _compare(similarity: float):
    """A function from members of several keys to the links found among each key's."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([(c, "ascending") for c in ("band", "value", "a", "b", "id")])
        key = np.column_stack([group.column(c).to_numpy() for c in ("band", "value", "a", "b")])
        cuts = np.concatenate([[0], np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1, [len(key)]])
        ids, copies, block = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
        bands, grams = matrix(group.column("bands")), group.column("grams")
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for start, end in zip(cuts, cuts[1:], strict=False):
            i, j = np.triu_indices(end - start, 1)
            if key[start, 2] != key[start, 3]:
                across = block[start:end][i] != block[start:end][j]
                i, j = i[across], j[across]
            own, band = bands[start:end], key[start, 0]
            for earlier in range(band):
                new = own[i, earlier] != own[j, earlier]
                i, j = i[new], j[new]
            if not len(i):
                continue
            sets = [np.frombuffer(grams[int(r)].as_buffer(), "<u4") for r in range(start, end)]
            sizes = np.array([len(s) for s in sets])
            near = np.minimum(sizes[i], sizes[j]) >= similarity * np.maximum(sizes[i], sizes[j]) - 1e-9
            i, j = i[near], j[near]
            both = shared_grams(sets, i, j) if len(i) else np.zeros(0, np.int64)
            near = both >= similarity * (sizes[i] + sizes[j] - both) - 1e-9
            i, j = i[near], j[near]
            if len(i):
                n = copies[start:end]
                links = np.bincount(i, n[j], end - start) + np.bincount(j, n[i], end - start)
                linked = np.flatnonzero(links)
                root = local_roots(end - start, i, j)
                out.append((ids[start + linked], links[linked].astype(np.int64), ids[start + root[linked]]))
        found = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("id", "links", "root"), found, strict=True)))

    return compare


def ngram_join(
    docs: DataFrame,
    similarity: float = 0.8,
    n: int = 5,
    recall: float = 0.999,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, class_id, n_links``.

    Two documents are linked if the sets of their word n-grams have a Jaccard
    similarity of at least ``similarity``. ``n_links`` counts a document's links,
    exact copies included, and ``class_id`` is the smallest id reachable over
    links. Words are lower-cased and end at white space. A text that is null or
    has no words links with nothing, nor does a row without id. Rows that share
    an id count as copies if their texts agree; otherwise they are one document
    with the text that sorts first.
    ``recall`` is the expected share of pairs found right at ``similarity``;
    more similar ones are found more surely.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    bands, rows = choose_bands(similarity, recall)
    signed = written(signatures(texts, n, bands, rows), "ngram-signatures")
    keys = F.struct("k1", "k2")
    torn = signed.where("id is not null").groupBy("id").agg(F.min(keys).alias("a"), F.max(keys).alias("b")).where("a != b").select("id")
    if not (torn := written(torn, "ngram-torn-ids")).isEmpty():
        one = texts.join(torn, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
        once = ngram_join(texts.join(torn, "id", "left_anti").unionByName(one), similarity, n, recall, "id", "text")
        per_id = once.where("doc_id is not null").groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
        return texts.select(F.col("id").alias("doc_id")).join(per_id, "doc_id", "left").select(
            "doc_id", "class_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
        )
    classes = written(
        signed.where("bands is not null")
        .groupBy("k1", "k2")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands")),
        "ngram-classes",
    )
    keyed = classes.select("id", F.posexplode("bands").alias("band", "value"))
    # Keys with the same members would compare the same pairs: the first band's stays.
    shared = (
        keyed.groupBy("band", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.min("id").alias("low"), F.max("id").alias("high"))
        .where("n > 1")
        .groupBy("n", "x", "low", "high")
        .agg(F.min(F.struct("band", "value")).alias("key"))
        .select("key.band", "key.value", "n")
    )
    members = written(keyed.join(shared, ["band", "value"]), "ngram-members")
    groups = max(1, members.count() // 2000)
    # These ids grow with the corpus, so they are never broadcast, however few they are.
    compared = members.select("id").distinct().hint("shuffle_hash")
    sets = gram_sets(texts.join(compared, "id", "left_semi"), n).dropDuplicates(["id"])
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (
        members.withColumn("block", F.pmod(F.hash("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("a", F.least("block", "other"))
        .withColumn("b", F.greatest("block", "other"))
        .withColumn(
            "task",
            F.when(blocks == 1, F.pmod(F.xxhash64("band", "value"), F.lit(groups))).otherwise(F.xxhash64("band", "value", "a", "b")),
        )
        .drop("other", "n")
        .join(classes.select("id", "copies", "bands"), "id")
        .join(sets, "id")
    )
    found = written(dealt.groupBy("task").applyInArrow(_compare(similarity), "id long, links long, root long"), "ngram-links")
    labels = component_labels(found.select("id").distinct(), found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(labels, "id")
    per_class = classes.join(linked, "id", "left").select(
        "k1",
        "k2",
        F.coalesce("component", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    alone = F.col("bands").isNull()
    return signed.join(per_class, ["k1", "k2"], "left").select(
        F.col("id").alias("doc_id"),
        F.when(alone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
    )
