"""Suffix sorting against sorted suffixes, repeat removal against a table of all windows."""

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from hyperweave.llm.repeats import LENGTH, Passage, remove_repeats
from hyperweave.llm.suffix_array import suffix_array


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_is_sorted(text):
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffix_array_of_long_regular_texts():
    for text in ([1] * 500, [1, 2] * 250, [2, 1, 1] * 170, list(range(400)), list(range(400))[::-1]):
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def expected(texts):
    """What is left of every text and how many spans go."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + LENGTH] for t in raw for i in range(len(t) - LENGTH + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        out.append((bytes(b for b, g in zip(t, gone, strict=True) if not g), sum(a and not b for a, b in zip(gone, [*gone[1:], 0], strict=False))))
    return out


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


WORDS = [f"{a}{b}" for a in ("lo", "mé", "ta", "ri", "su") for b in ("n", "ka", "vi", "der", "o")]


def cases():
    rng = random.Random(5)
    passage, other = prose(rng, 150), prose(rng, 90)
    texts = [prose(rng, rng.choice([0, 3, 90, 400])) for _ in range(20)]
    texts += [prose(rng, 60) + passage + prose(rng, 50), passage + prose(rng, 70), prose(rng, 30) + passage[37:]]
    texts += [other + " x " + other, other[:450], other[:399], other[1:401]]
    texts += ["ab" * 700, "ab" * 300 + "c", "a" * 401, "a" * 400, "b" * 400, "é" * 300]
    texts += [passage, passage, None, "", None]
    # Passages around one core that differ at their edges.
    texts += [prose(rng, 40)[i:] + passage[200:720] + prose(rng, 40) for i in range(25)]
    return texts


def removed(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, i, "x", 1.5) for i, t in enumerate(texts)], "doc_id long, text string, _doc long, _text string, kept double")
    rows = remove_repeats(docs.repartition(4), **options).collect()
    assert all(r._doc == r.doc_id and r._text == "x" for r in rows)
    return [(bytes(r.kept), len(r.spans)) for r in sorted(rows, key=lambda r: r.doc_id)]


def test_removed_bytes_match_a_table_of_all_windows(spark):
    texts = cases()
    assert removed(spark, texts) == expected(texts)


def test_frequent_anchors_are_counted_to_the_same_result(spark):
    texts = cases()
    assert removed(spark, texts, many=2) == expected(texts)


def expected_by_words(texts, n):
    """What is left of every text if repeated runs of n words go."""
    raw = [(t or "").encode() for t in texts]
    words = [list(re.finditer(rb"[^ \t-\r]+", t)) for t in raw]
    runs = [[tuple(w.group() for w in own[i : i + n]) for i in range(len(own) - n + 1)] for own in words]
    seen = Counter(run for own in runs for run in own)
    out = []
    for t, own, of in zip(raw, words, runs, strict=True):
        gone = bytearray(len(t))
        for i, run in enumerate(of):
            if seen[run] > 1:
                a, b = own[i].start(), own[i + n - 1].end()
                gone[a:b] = b"\1" * (b - a)
        out.append(bytes(b for b, g in zip(t, gone, strict=True) if not g))
    return out


def test_passages_of_words_match_a_table_of_all_runs(spark):
    rng = random.Random(7)
    run = prose(rng, 51)
    texts = [*cases(), prose(rng, 9) + f" {run} " + prose(rng, 9), run.replace(" ", "\n ") + " end", run.rsplit(" ", 1)[0]]
    texts += ["a " * 51, "a " * 50, "b " * 52]
    for many in (50_000, 2):
        got = removed(spark, texts, many=many, passages=[Passage(51, words=True)])
        assert [kept for kept, _ in got] == expected_by_words(texts, 51)


def test_null_and_repeated_ids_and_no_rows(spark):
    text = prose(random.Random(6), 120)
    rows = [(None, text), (3, text), (3, "short"), (3, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(bytes(r.kept) for r in got) == [b"", b"", b"", b"short"]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_without_id_whose_short_checksums_collide_stay_apart(spark):
    repeated, single = (" ".join(f"{mark}{i}" for i in range(120)) for mark in "wv")
    texts = ["48897 " + repeated, "23474 " + single, repeated]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    assert docs.where("text like '%v0%' or text like '48897%'").selectExpr("hash(text) h").distinct().count() == 1
    assert sorted(bytes(r.kept) for r in remove_repeats(docs).collect()) == [b"", texts[1].encode(), b"48897 "]
