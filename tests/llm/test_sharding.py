"""Shards are balanced, slots gapless, and few documents move when shards are added."""

import random
import zlib
from collections import Counter

from hyperweave.llm.sharding import bounded_loads, ring_nodes, shard_documents


def table(spark, texts):
    rows = [(i, t, 1, "x", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int, place string, segment int").repartition(3)


def test_counts_differ_by_one_at_most_and_slots_have_no_gaps(spark):
    texts = [None, "", "é", *(["same text"] * 300), *(f"text {i}" for i in range(700))]
    got = shard_documents(table(spark, texts)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    counts = Counter(r.shard for r in got)
    assert len(counts) == 8 and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    for r in got:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))


def test_one_more_shard_moves_few_documents(spark):
    docs = table(spark, [f"text {i}" for i in range(4000)])
    before, after = ({r.doc_id: r.shard for r in shard_documents(docs, n, slack=0.25).collect()} for n in (8, 9))
    assert max(Counter(before.values()).values()) <= 1.25 * 500 + 1
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 0.3 * 4000  # dealing by a remainder would move eight ninths


def test_repeated_and_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (5, "a"), (5, "a"), (5, None)], "doc_id long, text string")
    got = shard_documents(docs, shards=2).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert shard_documents(docs.limit(0)).count() == 0


def test_overflow_walks_clockwise_row_by_row():
    """Every row by itself looks for the next shard with room, those in their own segment first."""
    rng = random.Random(6)
    for _ in range(60):
        shards, segments = rng.randint(1, 6), 50
        nodes = ring_nodes(shards, 3, segments)
        counts = {s: rng.randint(1, 9) for s in rng.sample(range(segments), rng.randint(1, 30))}
        total = sum(counts.values())
        room = [total // shards + (s < total % shards) for s in range(shards)]
        got = bounded_loads(counts, nodes, room)
        left, expected, over = list(room), {}, []
        for segment in sorted(counts):
            at = next((i for i, (place, _) in enumerate(nodes) if place >= segment), 0)
            for row in range(counts[segment]):
                shard = nodes[at][1]
                if left[shard]:
                    left[shard] -= 1
                    expected[segment, row] = shard
                else:
                    over.append((segment, row, at))
        for segment, row, at in over:
            while not left[nodes[at][1]]:
                at = (at + 1) % len(nodes)
            left[nodes[at][1]] -= 1
            expected[segment, row] = nodes[at][1]
        assert {(s, r): shard for s, first, end, shard, _ in got for r in range(first, end)} == expected
