"""Held-out accuracy on texts of known language. The languages are made up for the tests."""

import random

from hyperweave.llm.language import fit_language_filters, identify_language

SOUNDS = {"aa": "aeilmnrs", "bb": "ouktwzch", "cc": "äöüßgnbd", "dd": "аеионтск"}


def texts(n, seed):
    """Each language has its own words of its own letters, and all share a few."""
    rng, out = random.Random(seed), []
    words = {k: [("".join(random.Random(f"{k}{i}").choices(s, k=2 + i % 6))) for i in range(200)] for k, s in SOUNDS.items()}
    for i in range(n):
        lang = list(SOUNDS)[i % 4]
        out.append((i, " ".join(rng.choice(words[lang] + ["data", "spark"] * 10) for _ in range(rng.choice([4, 20, 200]))), lang))
    return out


def test_held_out_accuracy_and_odd_texts(spark):
    schema = "doc_id long, text string, lang string"
    filters = fit_language_filters(spark.createDataFrame(texts(400, 1), schema))
    assert filters.languages == sorted(SOUNDS)
    fresh = texts(400, 2)
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 .. 3", "aa"), (1003, "a", None), (1004, "zq " * 200_000, None)]
    docs = spark.createDataFrame([(*r, "x", 9) for r in fresh + odd], schema + ", lang_pred string, score int")
    got = {r.doc_id: r for r in identify_language(docs.repartition(3), filters).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in fresh) >= 0.98 * len(fresh)
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert got[1003].lang_pred in SOUNDS and got[1004].lang_pred in SOUNDS
    assert all(0 <= r.score <= 1 for r in got.values()) and got[0].lang == "aa"


def test_nothing_learnt_and_no_rows(spark):
    empty = spark.createDataFrame([(1, None, "aa"), (2, "text", None)], "doc_id long, text string, lang string")
    filters = fit_language_filters(empty)
    assert filters.languages == []
    assert {r.lang_pred for r in identify_language(empty, filters).collect()} == {"und"}
    known = fit_language_filters(spark.createDataFrame(texts(40, 1), "doc_id long, text string, lang string"))
    assert identify_language(empty.limit(0), known).count() == 0


def test_more_languages_than_a_mask_has_bits(spark):
    rows = [(i, f"{chr(0x4E00 + i)}{chr(0x5E00 + i)} " * 5, f"l{i:02d}") for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_language(docs, fit_language_filters(docs, max_docs=7000)).collect()
    assert all(r.lang_pred == r.lang for r in got)


def test_scores_count_the_grams_that_most_texts_of_a_language_share(spark):
    learnt = [(i, " ".join(w for w in "north south east west".split() if (i + len(w)) % 3), "aa") for i in range(9)]
    learnt += [(10 + i, "nord sud est ouest", "bb") for i in range(9)]
    schema = "doc_id long, text string, lang string"
    filters = fit_language_filters(spark.createDataFrame(learnt, schema), min_share=0.5)

    def grams(text):
        raw = text.lower().encode()
        return [raw[i : i + 4] for i in range(len(raw) - 3)]

    common = {}
    for lang in ("aa", "bb"):
        own = [set(grams(t)) for _, t, k in learnt if k == lang]
        common[lang] = {g for g in set().union(*own) if sum(g in o for o in own) >= len(own) / 2}
    texts = ["North by west", "nord ouest!", "south est", "something else"]
    got = {r.doc_id: r for r in identify_language(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], schema), filters).collect()}
    for i, text in enumerate(texts):
        shares = {k: sum(g in c for g in grams(text)) / len(grams(text)) for k, c in common.items()}
        assert abs(got[i].score - max(shares.values())) < 0.1  # the filters' false positives
        assert max(shares.values()) == 0 or got[i].lang_pred == max(shares, key=shares.get)
