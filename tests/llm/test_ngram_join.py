"""The n-gram join against a comparison of all pairs of n-gram sets."""

import random

from hyperweave.llm.ngram_join import choose_bands, ngram_join

SCHEMA = "doc_id long, text string, id long, band string, k1 int"


def gram_set(text, n=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, similarity=0.8):
    """Links and smallest reachable id of every row, by comparing all pairs."""
    sets = [gram_set(t) for _, t in rows]
    links, root = [0] * len(rows), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and both >= similarity * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted((doc, least[find(i)], links[i]) for i, (doc, _) in enumerate(rows))


def joined(spark, rows):
    docs = spark.createDataFrame([(d, t, 5, "x", None) for d, t in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in ngram_join(docs).select("doc_id", "class_id", "n_links").collect())


def test_links_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([7, 40, 120]))]
        for _ in range(rng.choice([1, 2, 8])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows) * 3 + 1, " ".join(text)))
    rows += [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "One"), (905, "one two"), (906, "Ünï ÇÖ"), (907, "ünï çö")]
    assert joined(spark, rows) == expected(rows)


def test_many_copies_and_near_copies_of_one_text(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(80)]
    # More near-copies than a block holds, so that blocks are compared with each other.
    near = [" ".join([*base[: i % 80], f"x{i}", *base[i % 80 + 1 :]]) for i in range(1300)]
    rows = list(enumerate([*near, *[" ".join(base)] * 500]))
    got = joined(spark, rows)
    sets = [gram_set(t) for t in near] + [gram_set(" ".join(base))]
    some = {0, 4, 79, 640, 1299}
    for i in some:
        links = sum(len(sets[i] & s) >= 0.8 * len(sets[i] | s) for s in sets[:1300]) - 1
        links += 500 * (len(sets[i] & sets[1300]) >= 0.8 * len(sets[i] | sets[1300]))
        assert got[i] == (i, 0, links)
    assert {c for _, c, _ in got} == {0}


def test_null_and_repeated_ids_and_no_rows(spark):
    text = "a b c d e f g h"
    got = ngram_join(spark.createDataFrame([(None, text), (7, text), (7, text), (8, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.class_id or -1, r.n_links) for r in got) == [(-1, -1, 0), (7, 7, 2), (7, 7, 2), (8, 7, 2)]
    assert ngram_join(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bands_reach_the_recall_asked_for():
    for similarity, recall in ((0.8, 0.999), (0.5, 0.9), (0.95, 0.99)):
        bands, rows = choose_bands(similarity, recall)
        assert 1 - (1 - similarity**rows) ** bands >= recall


def test_rows_of_one_id_with_different_texts_are_one_document(spark):
    a, b, c = (" ".join(f"{mark}{i}" for i in range(60)) for mark in "abc")
    rows = [(5, b), (5, a), (7, a), (8, b), (9, c), (9, c), (None, a)]
    for order in (rows, rows[::-1]):
        got = ngram_join(spark.createDataFrame(order, "doc_id long, text string").repartition(2)).collect()
        assert sorted((r.doc_id or -1, r.class_id or -1, r.n_links) for r in got) == [(-1, -1, 0), (5, 5, 1), (5, 5, 1), (7, 5, 1), (8, 8, 0), (9, 9, 1), (9, 9, 1)]
