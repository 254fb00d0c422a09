"""Ranked search gives exactly the scores of a plain computation over all documents."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest

from hyperweave.llm import ranked_search as rs
from hyperweave.session import scratch_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [f"w{i}" for i in range(300)] + ["Ünder", "日本", "ét", "x1"]


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, queries, k):
    """Score every document for every query."""
    counts = {i: Counter(terms(t)) for i, t in docs}
    n_docs, n_terms = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in queries:
        weights = {t: floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in set(terms(text)) if t in df}
        scored = []
        for i, c in counts.items():
            m = 50 + 50 * c.total() * n_docs // n_terms if n_terms else 0
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items() if t in c)
            scored += [(-score, i)] if score > 0 else []
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)}
    return out


def found(spark, docs, queries, k, **options):
    columns = "doc_id long, text string, term int, score string"
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], columns).repartition(3)
    asked = spark.createDataFrame([(i, t, "x") for i, t in queries], "item_id long, text string, term string")
    index = rs.build_index(table, scratch_dir(spark, "search-test"), **options)
    return {(r.item_id, r["rank"], r.doc_id, r.score) for r in rs.search(index, asked, k).collect()}


def corpus(seed, n):
    rng = random.Random(seed)
    weights = [1 / (i + 1) for i in range(len(WORDS))]
    docs = [(i, " ".join(rng.choices(WORDS, weights, k=int(rng.paretovariate(0.7)) % 900 + 1))) for i in range(n)]
    docs += [(1000, None), (1001, ""), (1002, " .,-\n"), (1003, "w7 " * 70_000), (1004, docs[3][1]), (1005, docs[3][1])]
    queries = [(i, "; ".join(rng.choices(WORDS, k=rng.randint(1, 40)))) for i in range(25)]
    return docs, queries + [(30, None), (31, ""), (32, "unknown"), (33, "W0 w0 W1"), (34, docs[3][1]), (35, "w7")]


def test_equals_scoring_all_documents(spark, monkeypatch):
    docs, queries = corpus(5, 900)
    monkeypatch.setattr(rs, "QUERY_TERMS", 250)  # several search jobs
    assert found(spark, docs, queries, 10, shard_postings=20_000) == plain_search(docs, queries, 10)


@pytest.mark.parametrize("block", [1, 4, 128])
def test_skipped_blocks_never_hold_a_better_document(monkeypatch, block):
    monkeypatch.setattr(rs, "BLOCK", block)
    docs, queries = corpus(block, 500)
    rows, hashes = (np.concatenate(x) for x in zip(*rs.text_terms(pa.array([t for _, t in docs])), strict=True))
    counted = rs.counted(hashes, rows, np.ones(len(rows), np.int64))
    index = [r for batch in rs.index_rows(0, np.array([i for i, _ in docs]), *counted) for r in batch.to_pylist()]
    lengths = np.array(index[0]["lengths"])
    n_docs, n_terms = int((lengths > 0).sum()), int(lengths.sum())
    norms, got = rs.length_norm(lengths, n_docs, n_terms), set()
    by_term = {r["term"]: r for r in index[1:]}
    for item, text in queries:
        asked = {h for _, t in rs.text_terms(pa.array([text])) for h in t.tolist()} & by_term.keys()
        lists = []
        for r in (by_term[h] for h in sorted(asked)):
            packed = np.frombuffer(r["packed"], np.uint8)
            columns = (np.array(r[c]) for c in ("first", "most", "least"))
            weight = floor(1000 * log((2 * n_docs + 2) / (2 * r["n_docs"] + 1)))
            lists.append((weight, rs.PostingList(*columns, packed, r["n_docs"], n_terms / n_docs)))
        places, scores = rs.best_in_shard(lists, norms, 5)
        ids = np.array(index[0]["doc_ids"])[places]
        got |= {(item, rank, i, s) for rank, (i, s) in enumerate(zip(ids.tolist(), scores.tolist(), strict=True), 1)}
    assert got == plain_search(docs, queries, 5)


def test_no_documents_no_queries_no_ids(spark):
    assert found(spark, [], [(1, "a")], 5) == set()
    assert found(spark, [(1, "a")], [], 5) == set()
    assert found(spark, [(None, "a"), (1, None)], [(1, "a")], 5) == set()


def test_repeated_ids_are_documents_of_their_own(spark):
    got = found(spark, [(4, "a b"), (4, "a b"), (5, "c c"), (6, "c")], [(1, "a"), (None, "b")], 5)
    assert {(q, rank, i) for q, rank, i, _ in got} == {(1, 1, 4), (1, 2, 4), (None, 1, 4), (None, 2, 4)}


def test_long_texts_are_cut_between_terms(monkeypatch):
    text = "ab cdé  fg" * 40
    whole = [h for _, t in rs.text_terms(pa.array([text])) for h in t.tolist()]
    monkeypatch.setattr(rs, "PIECE", 7)
    assert [h for _, t in rs.text_terms(pa.array([text])) for h in t.tolist()] == whole
    rows = np.concatenate([r for r, _ in rs.text_terms(pa.array(["a b", None, "", "c", text]))])
    assert Counter(rows.tolist()) == {0: 2, 3: 1, 4: len(whole)}
