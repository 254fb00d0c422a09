"""Packed sequences hold every piece once, within their lengths, and waste little."""

import random

import numpy as np

from hyperweave.llm.packing import LENGTHS, best_fit, pack_documents, sequence_cost


def packed(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, bin int, piece string")
    return pack_documents(docs.repartition(3), **options).toPandas()


def test_every_word_is_packed_once_without_overlap(spark):
    rng = random.Random(1)
    sizes = [0, 0, 1, 511, 512, 4095, 4096, 4097, 13_000] + [int(rng.lognormvariate(5.5, 1.2)) for _ in range(600)]
    got = packed(spark, [None, *("w " * n for n in sizes[1:])], group_rows=200)
    assert got.groupby("doc_id").piece_size.sum().tolist() == [n + 1 for n in sizes]
    assert (got.piece_start == got.piece * max(LENGTHS)).all()
    for _, own in got.groupby("bin"):
        own = own.sort_values("bin_offset")
        ends = own.bin_offset + own.piece_size
        assert own.bin_offset.tolist() == [0, *ends[:-1]]
        assert own.bin_length.nunique() == 1
        # Downsized to the shortest length that holds the contents.
        assert own.bin_length.iloc[0] == min(x for x in LENGTHS if x >= ends.iloc[-1])
    lengths = got.groupby("bin").bin_length.first()
    assert got.piece_size.sum() >= 0.93 * lengths.sum()


def test_items_go_where_they_fit_most_tightly():
    # 900 and 700 open sequences of 1024; 300 fits only the second, 120 the first most tightly.
    bins, offsets, lengths = best_fit(np.array([120, 300, 700, 900]), (1024,), lambda n: n)
    assert bins.tolist() == [0, 1, 1, 0] and offsets.tolist() == [900, 700, 0, 0] and lengths.tolist() == [1024, 1024]


def plain_best_fit(sizes, lengths):
    """Look through all open sequences for each item, longest items first."""
    rest, opened, filled, placed = sum(sizes), [], [], {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [(opened[b] - filled[b], b) for b in range(len(opened)) if opened[b] - filled[b] >= sizes[i]]
        if fits:
            at = min(fits)[1]
        else:
            at = len(opened)
            opened.append(min((x for x in lengths if x >= sizes[i]), key=lambda x: (sequence_cost(x) / min(x, rest), x)))
            filled.append(0)
        placed[i] = (at, filled[at])
        filled[at] += sizes[i]
        rest -= sizes[i]
    return placed, [min(x for x in lengths if x >= n) for n in filled]


def test_fills_sequences_as_looking_through_all_of_them_does():
    rng = random.Random(4)
    for _ in range(40):
        lengths = sorted(rng.sample(range(20, 200), 3))
        sizes = [rng.randint(1, lengths[-1]) for _ in range(rng.randint(1, 80))]
        bins, offsets, closed = best_fit(np.array(sizes), lengths)
        _, expected = plain_best_fit(sizes, lengths)
        # Sequences with equal room may swap their items, so contents are compared by length.
        assert sorted(closed.tolist()) == sorted(expected)
        for b in set(bins.tolist()):
            own = sorted((offsets[i], sizes[i]) for i in np.flatnonzero(bins == b))
            assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]


def test_rows_that_repeat_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    got = pack_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.piece_size) for r in got) == [(0, 2), (1, 3), (1, 3)]
    assert pack_documents(docs.limit(0)).count() == 0
