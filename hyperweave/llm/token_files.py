"""Token files: whole texts as token ids, in document order, Simple-8b coded.

A token file is a Parquet table, so any store that Spark writes to can hold it
and a lost task is simply run again. Each row is a block of consecutive
documents: ``part`` and ``block`` number it in document order, ``doc_ids`` and
``lengths`` list its documents, ``words``, ``run_starts`` and ``wide`` hold the ids.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hyperweave.llm import simple8b
from hyperweave.llm.tables import text_slices

BLOCKS = (
    "part int, block int, n_ids long, doc_ids array<long>, lengths array<long>, "
    "words binary, run_starts binary, wide binary"
)
#: Text bytes per block, but for a single longer text.
BLOCK_BYTES = 4_000_000
#: Distinct words that a worker keeps the ids of before it starts anew.
KNOWN_WORDS = 400_000
#: New words that the tokenizer gets in one string.
LINE = 256


class TextEncoder:
    """Encodes texts with a tokenizer, each distinct word once if that gives the same ids."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        self.ignores_case = self._ids([upper]) == self._ids([upper.lower()])
        model = json.loads(tokenizer_json)["model"]
        suffix, size = model.get("end_of_word_suffix"), self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.closing = np.zeros(size, bool)  # ids that end a word
        if suffix:
            self.closing[[i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(suffix)]] = True
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Texts with these go whole: special tokens keep their case, and a sign that
        # combines with a small letter need not combine with the capital.
        self.whole = "|".join([*(f"(?i:\\Q{s}\\E)" for s in special), r"[A-Z]\pM"])
        samples = ["it's so.  Well\n\tdone, 42 times", " a\n b ", "One (two) 3.14 ...\r\nfive! Six's; dogs' é?! $$$ ß$$$ ", " ".join([*special, "x."])]
        self.by_word = all(self._ids([x])[0] == [i for ids in self._ids(self._words(pa.array([x])).flatten().to_pylist()) for i in ids] for x in samples)
        self._forget()

    def _words(self, texts: pa.Array) -> pa.Array:
        """The words of each text. Marks behind a word come as words of their own, so that far fewer words differ.

        Only behind letters that stay one letter when normalised: others may end in
        a combining sign, which the tokenizer joins with the mark.
        """
        apart = pc.replace_substring_regex(texts, r"""([A-Za-zÀ-ÖØ-öø-ÿ])([!"#$%&'()*+,\-./:;=?]+)([ \n])""", r"\1 \2\3")
        return pc.ascii_split_whitespace(pc.ascii_lower(apart) if self.ignores_case else apart)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several words one after the other, and how many each has.

        Words of letters alone are encoded many at a time; the ids that end a
        word tell them apart. If those aren't as many as the words, each goes alone.
        """
        if self.closing.any() and "".join(words).isalpha():
            lines = ["\n".join(words[i : i + LINE]) for i in range(0, len(words), LINE)]
            ids = np.fromiter(chain.from_iterable(self._ids(lines)), np.uint32)
            closed = np.flatnonzero(self.closing[ids])
            if len(closed) == len(words) and closed[-1] == len(ids) - 1:
                return ids, np.diff(closed, prepend=-1)
        each = self._ids(words)
        return np.fromiter(chain.from_iterable(each), np.uint32), np.fromiter(map(len, each), np.int64, len(each))

    def _learn(self, words: list[str]) -> None:
        """Append the ids of new words to the store."""
        for alike in ([w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]):
            if alike:
                ids, counts = self._ids_of(alike)
                self.known.update(zip(alike, range(len(self.known), len(self.known) + len(alike)), strict=True))
                self.ids = np.concatenate([self.ids, ids])
                self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and how many each text has."""
        if not self.by_word:
            return self._encode_whole(texts)
        apart = pc.fill_null(pc.match_substring_regex(texts, self.whole), False).to_numpy(zero_copy_only=False)
        if not apart.any():
            return self._encode_words(texts)
        runs = [0, *(np.flatnonzero(np.diff(apart)) + 1).tolist(), len(apart)]
        parts = [(self._encode_whole if apart[i] else self._encode_words)(texts.slice(i, j - i)) for i, j in zip(runs, runs[1:], strict=False)]
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([counts for _, counts in parts])

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        each = self._ids(texts.to_pylist())
        counts = np.fromiter(map(len, each), np.int64, len(each))
        return np.fromiter(chain.from_iterable(each), np.uint32, int(counts.sum())), counts

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = self._words(texts)
        words = lists.flatten().dictionary_encode()
        # Words hold no line feed, so one string carries them all.
        one = pa.ListArray.from_arrays(pa.array([0, len(words.dictionary)], pa.int32()), words.dictionary.cast(pa.string()))
        names = pc.binary_join(one, "\n")[0].as_py().split("\n") if len(words.dictionary) else []
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        codes = np.fromiter(map(self.known.get, names, repeat(-1)), np.int64, len(names))
        if len(new := np.flatnonzero(codes < 0)):
            unknown = [names[i] for i in new.tolist()]
            self._learn(unknown)
            codes[new] = np.fromiter(map(self.known.get, unknown), np.int64, len(unknown))
        codes = codes[words.indices.to_numpy()]
        starts, counts = self.starts[codes], np.diff(self.starts)[codes]
        upto = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(starts - upto[:-1], counts) + np.arange(upto[-1])]
        per_text = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
        return ids, np.diff(upto[per_text])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Encode every whole text, add ``end_id`` and write the ids to ``path`` in document order.

    Documents come by ascending id, a null id first, rows of one id by text. A
    null text is empty, so the document is its end id alone. The tokenizer is
    read on the driver and sent along.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = _encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for first, _, ends in text_slices(batch.column("text"), BLOCK_BYTES):
                n = len(ends) - 1
                ids, counts = encoder.encode(batch.column("text").slice(first, n))
                places = np.cumsum(counts + 1) - 1
                with_ends = np.insert(ids, np.cumsum(counts), end_id)
                assert (with_ends[places] == end_id).all()
                words, starts, wide = simple8b.encode(with_ends)
                row = [part, block, len(with_ends), names[first : first + n], (counts + 1).tolist()]
                row += [words.astype("<u8").tobytes(), starts.astype("<i4").tobytes(), wide.astype("<u8").tobytes()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([x], t)
                        for x, t in zip(
                            row,
                            [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 2, *[pa.binary()] * 3],
                            strict=True,
                        )
                    ],
                    names=["part", "block", "n_ids", "doc_ids", "lengths", "words", "run_starts", "wide"],
                )
                block += 1

    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files; per document ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` is the number of ids of all documents before it; the checksum
    covers the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {name: batch.column(name)[row] for name in batch.schema.names}
                words, wide = (np.frombuffer(b[k].as_buffer(), "<u8") for k in ("words", "wide"))
                ids = memoryview(simple8b.decode(words, wide).astype("<u4").tobytes())
                lengths = b["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([b["part"].as_py()] * n, pa.int32()),
                        pa.array([b["block"].as_py()] * n, pa.int32()),
                        b["doc_ids"].values,
                        pa.array(ends - lengths),
                        pa.array(lengths),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["part", "block", "doc_id", "offset", "n_tokens", "ids_crc32"],
                )

    decoded = blocks.mapInArrow(
        documents, "part int, block int, doc_id long, offset long, n_tokens long, ids_crc32 long"
    )
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before_part = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    before_block = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = (
        blocks.select("part", "block", "n_ids")
        .withColumn("in_part", before_block)
        .join(parts.select("part", before_part.alias("before")), "part")
        .select("part", "block", (F.col("before") + F.col("in_part")).alias("first"))
    )
    return decoded.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
