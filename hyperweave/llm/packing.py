"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are dealt by hash into groups of bounded size; within a group they
are placed longest first into the open sequence they fit most tightly. When
none fits, a new sequence opens at the length that costs least per word it can
expect to hold. In the end each sequence shrinks to the shortest permitted
length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperweave.llm.tables import word_count

LENGTHS = (512, 1024, 2048, 4096)
PACKED = "doc_id long, piece int, piece_start long, piece_size int, bin long, bin_offset int, bin_length int"


def sequence_cost(length: int) -> float:
    """Cost of one sequence: its length, a tenth more per 4,096 for attention, and a fixed 16."""
    return length * (1 + 0.1 * length / 4096) + 16


def best_fit(
    sizes: np.ndarray, lengths: Sequence[int], cost: Callable[[int], float] = sequence_cost
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place items of the given sizes: per item its bin and offset, per bin its length.

    Sizes are at least 1 and at most the longest permitted length. Items of
    equal size keep their order.
    """
    lengths = sorted(lengths)
    bins, offsets, filled = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    free: dict[int, list[int]] = {}  # bins by the room they have left
    rooms = 0  # bit r is set if some bin has r words of room
    rest = int(sizes.sum())
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            at = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room = min((x for x in lengths if x >= size), key=lambda x: (cost(x) / min(x, rest), x))
            at = len(filled)
            filled.append(0)
        bins[i], offsets[i] = at, filled[at]
        filled[at] += size
        rest -= size
        if room > size:
            free.setdefault(room - size, []).append(at)
            rooms |= 1 << (room - size)
    closed = np.array(lengths)[np.searchsorted(lengths, filled)] if filled else np.zeros(0, np.int64)
    return bins, offsets, closed


def pack_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lengths: Sequence[int] = LENGTHS,
    group_rows: int = 50_000,
) -> DataFrame:
    """Pack whole documents into sequences; one row per document piece.

    A document takes its words and one end mark, so a null or empty text still
    takes 1. A document longer than the longest permitted length is cut into
    pieces of that length and a rest; ``piece_start`` counts from its first
    word. ``bin`` names the sequence, ``bin_offset`` the piece's place in it
    and ``bin_length`` the sequence's final length. Repeated rows are packed as
    often as they occur. ``group_rows`` is the mean number of documents packed
    together, which bounds a task's memory.
    """
    longest = max(lengths)
    sized = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        (word_count(F.col(text)) + 1).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("crc"),
    )
    groups = max(1, -(-docs.count() // group_rows))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "size", "crc"], kind="stable", ignore_index=True)
        pieces = -(-rows["size"].to_numpy() // longest)
        out = rows.loc[np.repeat(rows.index, pieces), ["doc_id", "size"]].reset_index(drop=True)
        out["piece"] = np.arange(len(out)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        out["piece_start"] = out.piece * longest
        out["piece_size"] = np.minimum(out["size"] - out.piece_start, longest)
        bins, out["bin_offset"], closed = best_fit(out.piece_size.to_numpy(), lengths)
        out["bin"], out["bin_length"] = bins * groups + key[0], closed[bins]
        return out[["doc_id", "piece", "piece_start", "piece_size", "bin", "bin_offset", "bin_length"]]

    group = F.pmod(F.xxhash64("doc_id", "size", "crc"), F.lit(groups))
    return sized.withColumn("group", group).groupBy("group").applyInPandas(pack, PACKED)
