"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Documents and shards are hashed onto one ring; a document belongs to the next
virtual node clockwise. A shard takes no more than its bounded share: what
overflows a full shard continues clockwise to the next one with room. Balance
is thus guaranteed, and when documents or shards are added only few move.

Only row counts per ring segment reach the driver, at most ``2 ** ring_bits``
of them whatever the number of documents.
"""

from __future__ import annotations

import bisect
import hashlib
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ring_nodes(shards: int, virtual_nodes: int, segments: int) -> list[tuple[int, int]]:
    """``(segment, shard)`` of every virtual node, clockwise."""

    def place(shard: int, copy: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{copy}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") % segments

    return sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def bounded_loads(
    counts: dict[int, int], nodes: list[tuple[int, int]], capacity: list[int]
) -> list[tuple[int, int, int, int, int]]:
    """Share segments out: ``(segment, first row, end row, shard, first slot)``.

    Every shard first takes its own segments' rows, as far as it has room; then
    each segment's overflow walks clockwise to the next shards with room.
    """
    room, used, pieces, over = list(capacity), [0] * len(capacity), [], []

    def take(segment: int, first: int, rows: int, shard: int) -> int:
        n = min(rows, room[shard])
        if n:
            pieces.append((segment, first, first + n, shard, used[shard]))
            used[shard] += n
            room[shard] -= n
        return n

    for segment, rows in sorted(counts.items()):
        at = bisect.bisect_left(nodes, (segment, -1)) % len(nodes)
        n = take(segment, 0, rows, nodes[at][1])
        if n < rows:
            over.append((segment, n, rows, at))
    for segment, first, rows, at in over:
        while first < rows:
            at = (at + 1) % len(nodes)
            first += take(segment, first, rows - first, nodes[at][1])
    return pieces


def shard_documents(
    docs: DataFrame,
    shards: int = 8,
    slack: float = 0.0,
    virtual_nodes: int = 64,
    ring_bits: int = 14,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    No shard holds more than ``(1 + slack)`` times the mean number of
    documents; without slack the shards' counts differ by one at most. ``slot``
    numbers a shard's documents from 0 without gaps. ``size`` is the text's
    UTF-8 length plus 1; a null text counts as empty. Rows that share an id, or
    have none, start at the same place on the ring and are placed one by one.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(F.coalesce(F.col(text), F.lit(""))) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"),
        F.xxhash64(F.col(doc_id)).alias("place"),
    ).withColumn("segment", (F.shiftright("place", 64 - ring_bits) + (1 << (ring_bits - 1))).cast("int"))
    counts = {
        r.segment: r.n
        for r in docs.select(F.xxhash64(F.col(doc_id)).alias("place"))
        .groupBy((F.shiftright("place", 64 - ring_bits) + (1 << (ring_bits - 1))).cast("int").alias("segment"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    total = sum(counts.values())
    if slack:
        capacity = [math.ceil((1 + slack) * total / shards)] * shards
    else:
        capacity = [total // shards + (s < total % shards) for s in range(shards)]
    pieces = bounded_loads(counts, ring_nodes(shards, virtual_nodes, 1 << ring_bits), capacity)
    plan = docs.sparkSession.createDataFrame(
        pieces, "segment int, first_row long, end_row long, shard int, first_slot long"
    )
    order = Window.partitionBy("segment").orderBy("place", "doc_id", "text_crc32", "size")
    return (
        rows.withColumn("row", F.row_number().over(order) - 1)
        .join(F.broadcast(plan), "segment")
        .where("row >= first_row and row < end_row")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("row") - F.col("first_row")).alias("slot"))
    )
