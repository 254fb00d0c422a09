"""Language identification with language-bitmask n-gram filters.

Every language has a Bloom filter of the byte 4-grams that are common in its
texts. The filters are bit-sliced: one table holds, per filter position, a
bitmask of the languages whose filter has that position set. Looking an n-gram
up reads a few positions and ANDs their masks, which returns all languages
that contain it at once. A text's score for a language is the number of its
n-grams found there, less what the filter's false-positive rate explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperweave.llm.tables import text_slices

UNDETERMINED = "und"
GRAM = 4
#: Odd multipliers of the filter's hash functions.
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
LANGUAGES_PER_TABLE = 64
#: Fewer n-grams of letters than this, or a smaller share of all n-grams, tell too little of a text's language.
LEAST_GRAMS = 20
LEAST_GRAM_SHARE = 0.1


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced filters: ``tables[t][position]`` masks languages 64t to 64t + 63."""

    languages: list[str]
    tables: list[np.ndarray]
    false_positive: np.ndarray
    commonest: int
    bits: int

    def masks(self, grams: np.ndarray, table: np.ndarray) -> np.ndarray:
        """For each n-gram, the bitmask of the languages that contain it."""
        found = None
        for m in MULTIPLIERS:
            at = (grams * m) >> np.uint64(64 - self.bits)
            found = table[at] if found is None else found & table[at]
        return found


def _grams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte 4-grams of consecutive texts, where each text's start in them, and their numbers."""
    long = data.astype(np.uint64)
    codes = long[:-3] | long[1:-2] << np.uint64(8) | long[2:-1] << np.uint64(16) | long[3:] << np.uint64(24)
    counts = np.maximum(np.diff(ends) - (GRAM - 1), 0)
    inside = np.zeros(len(data) + 1, np.int8)
    has = counts > 0
    np.add.at(inside, ends[:-1][has], 1)
    np.add.at(inside, (ends[:-1] + counts)[has], -1)
    codes = codes[np.cumsum(inside[: len(codes)]).astype(bool)] if len(data) >= GRAM else codes[:0]
    return codes, np.concatenate([[0], np.cumsum(counts)[:-1]]), counts


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts)


def fit_language_filters(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    order: str = "doc_id",
    max_docs: int = 4_000,
    min_share: float = 0.02,
) -> LanguageFilters:
    """Build the filters from texts whose language is known.

    ``max_docs`` bounds the sample of labelled texts that is read in full,
    shared evenly by the languages and chosen by a hash of ``order``, so every
    run picks the same texts. An n-gram enters a language's filter if at least
    ``min_share`` of that language's sampled texts hold it. Rows without text
    or language teach nothing; without any labelled row no language is known.
    """
    rows = labelled.select(
        F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"), F.xxhash64(F.col(order)).alias("h")
    ).where("text is not null and lang is not null")
    totals = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not totals:
        return LanguageFilters([], [], np.zeros(0), 0, 10)
    languages = sorted(totals)
    per_language = max(1, max_docs // len(languages))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / totals[k]))])
    sample = rows.where(F.abs(F.col("h") % 1_000_000) < share[F.col("lang")] * 1_000_000)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").to_pylist()
            grams, texts_of = [], []
            for first, data, ends in text_slices(_lower(batch.column("text"))):
                codes, starts, counts = _grams(data, ends)
                for i, (at, n) in enumerate(zip(starts, counts, strict=True)):
                    own = np.unique(codes[at : at + n])
                    grams.append(own)
                    texts_of.append((names[first + i], len(own)))
            if grams:
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array([k for k, n in texts_of for _ in range(n)], pa.string()),
                        "gram": pa.array(np.concatenate(grams).astype(np.int64)),
                    }
                )

    sampled = {r.lang: r.n for r in sample.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    common = F.create_map(*[F.lit(x) for k in languages for x in (k, max(1.0, min_share * sampled.get(k, 0)))])
    grams = (
        sample.select("text", "lang")
        .mapInArrow(held, "lang string, gram long")
        .groupBy("lang", "gram")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= common[F.col("lang")])
        .select("lang", "gram")
        .toPandas()
    )
    most = int(grams.groupby("lang").size().max()) if len(grams) else 1
    bits = max(12, int(np.ceil(np.log2(8 * most))))
    tables, rates = [], np.zeros(len(languages))
    for t in range(0, len(languages), LANGUAGES_PER_TABLE):
        block = languages[t : t + LANGUAGES_PER_TABLE]
        kind = np.uint8 if len(block) <= 8 else np.uint64
        table = np.zeros(1 << bits, kind)
        for i, name in enumerate(block):
            codes = grams.gram[grams.lang == name].to_numpy().astype(np.uint64)
            for m in MULTIPLIERS:
                table[np.unique((codes * m) >> np.uint64(64 - bits))] |= kind(1 << i)
            rates[t + i] = np.mean(table >> kind(i) & kind(1)) ** len(MULTIPLIERS)
        tables.append(table)
    commonest = max(range(len(languages)), key=lambda i: totals[languages[i]])
    return LanguageFilters(languages, tables, rates, commonest, bits)


def _of_letters(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams without digits, ASCII signs and white space, as ``_grams`` gives them."""
    letters = np.ones(len(codes), bool)
    for k in range(GRAM):
        byte = codes >> np.uint64(8 * k) & np.uint64(255)
        letters &= (byte >= 0x80) | (byte >= ord("a")) & (byte <= ord("z"))
    counts = np.bincount(np.repeat(np.arange(len(counts)), counts)[letters], minlength=len(counts))
    return codes[letters], np.cumsum(counts) - counts, counts


def _scores(filters: LanguageFilters, texts: pa.Array, letters_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the best language's number and the share of n-grams it explains."""
    best, score = np.full(len(texts), filters.commonest), np.full(len(texts), float(letters_only))
    for first, data, ends in text_slices(_lower(texts)):
        codes, starts, counts = _grams(data, ends)
        enough = np.ones(len(counts), bool)
        if letters_only:
            least = np.maximum(LEAST_GRAMS, LEAST_GRAM_SHARE * counts)
            codes, starts, counts = _of_letters(codes, counts)
            enough = counts >= least
        rows = np.flatnonzero(counts)
        if not len(rows):
            continue
        found = []
        for t, table in enumerate(filters.tables):
            masks = filters.masks(codes, table)
            for i in range(min(LANGUAGES_PER_TABLE, len(filters.languages) - t * LANGUAGES_PER_TABLE)):
                bit = (masks >> masks.dtype.type(i) & masks.dtype.type(1)).astype(np.uint8)
                found.append(np.add.reduceat(bit, starts[rows], dtype=np.int64))
        n, rate = counts[rows].astype(float), filters.false_positive[:, None]
        real = np.maximum(np.array(found) - n * rate, 0) / np.maximum(1 - rate, 1e-9)
        top = real.max(axis=0)
        best[first + rows] = np.where(top > 0, real.argmax(axis=0), filters.commonest)
        score[first + rows] = np.where(enough[rows], np.minimum(top / n, 1.0), 1.0)
    return best, score


def identify_language(docs: DataFrame, filters: LanguageFilters, text: str = "text", letters_only: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    A text that is null, empty or without a letter gets ``und`` and score 0, as
    does every text when no language was learnt. A text too short for an n-gram
    gets the commonest language with score 0. Columns of ``docs`` that already
    bear one of the two names are replaced.

    With ``letters_only``, only n-grams made of letters count, so numbers and
    codes don't lower the score. A text with fewer than ``LEAST_GRAMS`` of them, or
    in which they are less than ``LEAST_GRAM_SHARE`` of all, has score 1: so little
    can't show that its language is unknown.
    """
    kept = docs.drop("lang_pred", "score")
    at = kept.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
            if filters.languages:
                best, score = _scores(filters, texts, letters_only)
                names = pa.array(filters.languages, pa.string()).take(pa.array(best))
            else:
                letters, score = pa.array(np.zeros(len(texts), bool)), np.zeros(len(texts))
                names = pa.nulls(len(texts), pa.string())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pc.if_else(letters, names, UNDETERMINED), pc.if_else(letters, pa.array(score), 0.0)],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return kept.mapInArrow(predict, schema)
