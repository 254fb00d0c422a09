"""Exact removal of long passages that occur more than once in a corpus.

A passage is a window of so many bytes or words, and counts as repeated if the
same ones also start anywhere else. Words are compared by their hashes, so the
steps below are the same for both; they speak of either as symbols. To bring
equal passages together without sorting the whole corpus in one place:

1. Every window names an anchor, the run of a quarter of its symbols with the
   smallest hash. Equal windows have equal anchors in equal places. The windows
   around one anchor form a context.
2. Contexts that occur twice are repeated as a whole. Of the rest, only those
   whose anchor occurs in other contexts too are compared.
3. A task gets all contexts of an anchor, cuts them into blocks aligned to it and
   sorts the block strings' suffixes. Neighbours in that order tell how many
   blocks from each place on also occur in another context. That accepts or
   rejects all windows but those that end within a block at the edge of a
   repeat; these few are compared by hashes of their symbols.

Anchors with very many contexts skip the third step: their windows' hashes are
counted by Spark instead, so no task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hyperweave.llm.shingles import PrefixHash, mixed, word_bounds, word_hashes
from hyperweave.llm.suffix_array import suffix_array
from hyperweave.llm.tables import text_slices, written

LENGTH = 400
#: Window starts looked at together; each also reads the window behind them.
PIECE = 1_000_000
LOW_HALF = np.uint64(0xFFFFFFFF)
CONTEXT = "doc long, sum long, at long, anchor long, context long, low int, high int"


@dataclass(frozen=True)
class Passage:
    """What counts as a passage: ``length`` bytes, or words if ``words`` is set.

    ``most_begun`` leaves out passages of bytes in which more words begin after
    the first byte. They hold at least ``most_begun`` whole words.
    """

    length: int = LENGTH
    words: bool = False
    most_begun: int | None = None

    @property
    def anchor(self) -> int:
        return max(1, self.length // 4)

    @property
    def block(self) -> int:
        return max(1, self.length // 10)

    @property
    def least_bytes(self) -> int:
        """No shorter text holds such a passage."""
        return 2 * self.length - 1 if self.words else self.length

    def symbols(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of consecutive texts and their offsets."""
        if not self.words:
            return data, ends
        words, counts = word_hashes(data, ends)
        return words, np.concatenate([[0], np.cumsum(counts)])

    def stored(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols that were written as bytes, and their offsets."""
        return (data.view(np.uint64), ends // 8) if self.words else (data, ends)

    def wanted(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray | None:
        """Which windows to look at, by their start; None: all."""
        if self.most_begun is None:
            return None
        begun = np.zeros(len(data) + 1, np.int64)
        begun[word_bounds(data, ends)[0] + 1] = 1
        np.cumsum(begun, out=begun)
        windows = max(len(data) - self.length + 1, 0)
        return begun[self.length :][:windows] - begun[1:][:windows] <= self.most_begun

    def spans(self, text: bytes, first: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, int]]:
        """The bytes covered by the windows that start in each of the given ranges."""
        if self.words:
            starts, stops = word_bounds(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
            return zip(starts[first].tolist(), stops[last + self.length - 1].tolist(), strict=True)
        return zip(first.tolist(), (last + self.length).tolist(), strict=True)


def _anchors(data: np.ndarray, ends: np.ndarray, passage: Passage, wanted: np.ndarray | None) -> Iterator[dict[str, np.ndarray]]:
    """The contexts of consecutive texts: text number, place in the buffer, hashes and window range.

    ``low`` and ``high`` say how far before the anchor the context's windows start.
    """
    length, size = passage.length, passage.anchor
    for first in range(0, max(len(data) - length + 1, 0), PIECE):
        if wanted is not None and not wanted[first : first + PIECE].any():
            continue
        part = data[first : first + PIECE + length - 1]
        hashes = PrefixHash(part)
        places = np.arange(len(part) - size + 1, dtype=np.uint64)
        least = hashes.of(slice(0, len(places)), slice(size, len(part) + 1)) & ~LOW_HALF | places
        width, window = 1, length - size + 1
        while width < window:
            step = min(width, window - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        starts = np.arange(first, first + len(least))
        text = np.searchsorted(ends, starts, "right") - 1
        inside = starts + length <= ends[text + 1]
        if wanted is not None:
            inside &= wanted[first : first + PIECE]
        starts, text, at = starts[inside] - first, text[inside], (least[inside] & LOW_HALF).astype(np.int64)
        if not len(starts):
            continue
        cuts = np.flatnonzero(np.diff(at)) + 1
        lo, hi = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(at)]]) - 1
        at, low, high = at[lo], at[lo] - starts[hi], at[lo] - starts[lo]
        sides = (low * length + high).astype(np.uint64)
        yield {
            "text": text[lo],
            "at": at + first,
            "anchor": hashes.of(at, at + size),
            "context": mixed(hashes.of(at - high, at - low + length) + sides),
            "low": low,
            "high": high,
        }


def contexts(texts: DataFrame, passage: Passage) -> DataFrame:
    """All contexts of ``doc, sum, text``; ``at`` is the anchor's place in its text, in symbols."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, ends in text_slices(batch.column("text"), PIECE):
                wanted = passage.wanted(data, ends)
                data, ends = passage.symbols(data, ends)
                for c in _anchors(data, ends, passage, wanted):
                    of = pa.array(c["text"] + row)
                    columns = [batch.column("doc").take(of), batch.column("sum").take(of), pa.array(c["at"] - ends[c["text"]])]
                    columns += [pa.array(c[k].view(np.int64)) for k in ("anchor", "context")]
                    columns += [pa.array(c[k].astype(np.int32)) for k in ("low", "high")]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc", "sum", "at", "anchor", "context", "low", "high"])

    return texts.mapInArrow(find, CONTEXT)


def _blocks_repeated(symbols: np.ndarray) -> np.ndarray:
    """For each block (contexts in rows, 0: none): how many blocks from it on another row has in the same columns."""
    rows, columns = symbols.shape
    flat = np.column_stack([symbols, np.zeros(rows, symbols.dtype)]).ravel()
    order = np.array(suffix_array(flat.tolist()))
    a, b = order[:-1], order[1:]
    same, alike = np.zeros(len(a), np.int64), np.ones(len(a), bool)
    padded = np.concatenate([flat, np.zeros(columns + 1, flat.dtype)])
    for k in range(columns):
        alike &= (padded[a + k] == padded[b + k]) & (padded[a + k] > 0)
        if not alike.any():
            break
        same += alike
    found = np.zeros(len(flat), np.int64)
    found[a] = same
    np.maximum.at(found, b, same)
    return found.reshape(rows, columns + 1)[:, :columns]


def _windows_repeated(
    passage: Passage, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, data: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Which windows of some contexts occur in another one: a row per context, a column per distance to the anchor."""
    length, block = passage.length, passage.block
    hashes, reach = PrefixHash(data), length - passage.anchor
    # Column j holds the symbols from (j - before) * block on, counted from the anchor.
    before = -(-reach // block)
    columns = before + length // block
    offsets = (np.arange(columns) - before) * block
    whole = (offsets >= -high[:, None]) & (offsets + block <= length - low[:, None])
    row, column = np.nonzero(whole)
    at = (starts + high)[row] + offsets[column]
    names = mixed(hashes.of(at, at + block) + anchor.view(np.uint64)[row] + column.astype(np.uint64))
    _, names, uses = np.unique(names, return_inverse=True, return_counts=True)
    symbols = np.zeros(whole.shape, np.int64)
    symbols[row, column] = np.where(uses[names] > 1, names + 1, 0)
    run = np.column_stack([_blocks_repeated(symbols), np.zeros(len(low), np.int64)])

    back = np.arange(reach + 1)  # a window starts so many symbols before the anchor
    own = (back >= low[:, None]) & (back <= high[:, None])
    inner_first, inner_end = before - back // block, before + (length - back) // block
    outer_first, outer_end = before - -(-back // block), before + -(-(length - back) // block)
    possible = own & (run[:, inner_first] >= inner_end - inner_first)
    sure = possible & (run[:, outer_first] >= outer_end - outer_first)
    row, column = np.nonzero(possible)
    at = (starts + high)[row] - column
    names = mixed(hashes.of(at, at + length) + anchor.view(np.uint64)[row] + column.astype(np.uint64))
    _, names, uses = np.unique(names, return_inverse=True, return_counts=True)
    sure[row, column] |= uses[names] > 1
    return sure


def _compare(group: pa.Table, passage: Passage) -> pa.Table:
    """Repeated windows among contexts of some anchors, as ranges of distances to the anchor."""
    group = group.combine_chunks()
    first = np.unique(group.column("context").to_numpy(), return_index=True)[1]
    group = group.take(pa.array(first)).combine_chunks()
    anchor, context = group.column("anchor").to_numpy(), group.column("context").to_numpy()
    low, high = (group.column(c).to_numpy().astype(np.int64) for c in ("low", "high"))
    out = []
    for at in _cut_by_size(anchor, high - low + passage.length):
        part = pa.chunked_array([group.column("bytes").combine_chunks().take(pa.array(at))]).combine_chunks()
        _, data, ends = next(text_slices(part, 1 << 62))
        data, ends = passage.stored(data, ends)
        found = _windows_repeated(passage, anchor[at], low[at], high[at], data, ends[:-1])
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, begin), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        out.append((anchor[at][row], context[at][row], begin.astype(np.int32), (stop - 1).astype(np.int32)))
    return pa.table(dict(zip(("anchor", "context", "low", "high"), (np.concatenate(x) for x in zip(*out, strict=True)), strict=True)))


def _cut_by_size(anchor: np.ndarray, sizes: np.ndarray, most: int = 4_000_000) -> Iterator[np.ndarray]:
    """Row numbers in runs of about ``most`` symbols that keep an anchor's contexts together."""
    order = np.argsort(anchor, kind="stable")
    size = np.cumsum(sizes[order])
    last = np.concatenate([np.flatnonzero(np.diff(anchor[order])), [len(order) - 1]])
    start = 0
    while start < len(order):
        done = size[start - 1] if start else 0
        fits = last[(last >= start) & (size[last] <= done + most)]
        stop = (fits[-1] if len(fits) else last[last >= start][0]) + 1
        yield order[start:stop]
        start = stop


def _window_hashes(batches: Iterator[pa.RecordBatch], passage: Passage) -> Iterator[pa.RecordBatch]:
    """Every window of the contexts by its hash."""
    for batch in batches:
        for row, data, ends in text_slices(batch.column("bytes"), PIECE // 4):
            part = batch.slice(row, len(ends) - 1)
            data, ends = passage.stored(data, ends)
            low, high = (part.column(c).to_numpy().astype(np.int64) for c in ("low", "high"))
            n = high - low + 1
            of = np.repeat(np.arange(len(n)), n)
            back = high[of] - (np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n))
            at = ends[:-1][of] + high[of] - back
            names = mixed(PrefixHash(data).of(at, at + passage.length) + part.column("anchor").to_numpy().view(np.uint64)[of] + back.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).take(pa.array(of)) for c in ("anchor", "context")), pa.array(back.astype(np.int32)), pa.array(names.view(np.int64))],
                names=["anchor", "context", "low", "window"],
            )


def _cut_contexts(batches: Iterator[pa.RecordBatch], passage: Passage) -> Iterator[pa.RecordBatch]:
    """The symbols of the contexts listed beside each text, as bytes."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for row, wanted in enumerate(batch.column("wanted")):
            text, rows = np.frombuffer(texts[row].as_buffer(), np.uint8), wanted.values
            symbols, _ = passage.symbols(text, np.array([0, len(text)]))
            fields = {k: rows.field(k) for k in ("anchor", "context", "low", "high", "at")}
            at, low, high = (fields[k].to_numpy() for k in ("at", "low", "high"))
            cut = [symbols[a:b].tobytes() for a, b in zip((at - high).tolist(), (at - low + passage.length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(fields[k] for k in ("anchor", "context", "low", "high")), pa.array(cut, pa.binary())],
                names=["anchor", "context", "low", "high", "bytes"],
            )


def _without(text: bytes, covered: list[tuple[int, int]]) -> tuple[list[dict[str, int]], bytes]:
    """The covered ranges, joined where they touch, and the bytes outside them."""
    spans: list[dict[str, int]] = []
    for a, b in sorted(covered):
        if spans and a <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], b)
        else:
            spans.append({"start": a, "end": b})
    edges = [0, *(e for s in spans for e in (s["start"], s["end"])), len(text)]
    return spans, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _repeated_starts(texts: DataFrame, passage: Passage, many: int, group_rows: int) -> DataFrame:
    """``doc, sum, first, last``: ranges of places in a text of ``doc, sum, text`` where repeated passages start."""
    long = texts.where(F.octet_length("text") >= passage.least_bytes)
    found = written(contexts(long, passage), "repeat-contexts")
    distinct = written(
        found.groupBy("anchor", "context").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "sum", "at", "low", "high")).alias("one")
        ).join(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1"), "anchor"),
        "repeat-distinct",
    )
    several = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    wanted = (
        distinct.join(several, "anchor")
        .select("one.doc", "one.sum", F.struct("anchor", "context", "one.low", "one.high", "one.at").alias("c"))
        .groupBy("doc", "sum")
        .agg(F.collect_list("c").alias("wanted"))
    )
    cut = written(
        long.join(wanted, ["doc", "sum"])
        .select("text", "wanted")
        .mapInArrow(lambda batches: _cut_contexts(batches, passage), "anchor long, context long, low int, high int, bytes binary"),
        "repeat-bytes",
    ).join(several, "anchor")
    groups = max(1, distinct.count() // group_rows)
    sorted_ = (
        cut.where(F.col("variants") <= many)
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("task"))
        .applyInArrow(lambda group: _compare(group, passage), "anchor long, context long, low int, high int")
    )
    windows = (
        cut.where(F.col("variants") > many)
        .select("anchor", "context", "low", "high", "bytes")
        .mapInArrow(lambda batches: _window_hashes(batches, passage), "anchor long, context long, low int, window long")
        .distinct()
    )
    counted = windows.join(windows.groupBy("window").count().where("count > 1"), "window").select(
        "anchor", "context", "low", F.col("low").alias("high")
    )
    copied = distinct.where("n > 1").select("anchor", "context", "one.low", "one.high")
    repeated = copied.unionByName(sorted_).unionByName(counted)
    return (
        found.select("doc", "sum", "at", "anchor", "context")
        .join(repeated, ["anchor", "context"])
        .select("doc", "sum", (F.col("at") - F.col("high")).alias("first"), (F.col("at") - F.col("low")).alias("last"))
    )


def kept_text(kept: Column) -> Column:
    """Remaining bytes as text; a character of which a cut leaves only some bytes is dropped."""
    text = kept.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))


def remove_repeats(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    many: int = 50_000,
    group_rows: int = 4_000,
    passages: Sequence[Passage] = (Passage(),),
) -> DataFrame:
    """Add ``spans`` and ``kept`` to every row of ``docs``, replacing columns of these names.

    ``spans`` lists the byte ranges removed, ``kept`` holds the text's other
    bytes. Removed is every byte within a passage that also starts anywhere else in
    the corpus, in the same text or another; all copies go. ``passages`` says what
    counts as one, by default ``LENGTH`` bytes. Passages of words are equal
    whatever white space is between the words; that around them stays. Nothing
    matches across texts, and a null text counts as empty. Rows without id or with
    the same one are texts of their own. An anchor with more than ``many``
    contexts is counted by Spark instead of sorted by one task.
    """
    others = docs.drop("spans", "kept")
    named = others.select(
        F.struct(*others.columns).alias("row"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)).alias("doc"),
        F.xxhash64(F.col(text)).alias("sum"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    texts = named.select("doc", "sum", "text")
    starts = [_repeated_starts(texts, p, many, group_rows).withColumn("kind", F.lit(k)) for k, p in enumerate(passages)]
    ranges = (
        reduce(DataFrame.unionByName, starts)
        .groupBy("doc", "sum")
        .agg(F.collect_set(F.struct("kind", "first", "last")).alias("starts"))
    )

    added = [F.expr("cast(null as array<struct<start: bigint, end: bigint>>)").alias("spans"), F.expr("cast(null as binary)").alias("kept")]
    schema = others.select("*", *added).schema
    names = schema.names

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for whole, starts in zip(batch.column("text").cast(pa.binary()), batch.column("starts"), strict=True):
                content, covered = whole.as_py(), []
                for kind, passage in enumerate(passages):
                    own = [(x["first"], x["last"]) for x in starts.as_py() or [] if x["kind"] == kind]
                    if own:
                        covered += passage.spans(content, *np.array(own).T)
                s, k = _without(content, covered)
                spans.append(s)
                kept.append(k)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.column("row").flatten(),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.binary()),
                ],
                names=names,
            )

    return (
        named.join(ranges, ["doc", "sum"], "left")
        .select("row", "text", "starts")
        .mapInArrow(remove, schema)
    )
