"""Every stage keeps clean documents and takes effect, whatever odd rows the table holds."""

import random

import corpus_pipeline
from hyperweave.llm.packing import pack_documents

WORDS = {"en": [f"the{i}" for i in range(400)], "de": [f"über{i}" for i in range(400)]}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, class_id int"


def documents(spark):
    rng = random.Random(8)
    rows = []
    for i in range(200):
        lang = "en" if i % 2 else "de"
        rows.append((i, " ".join(rng.choice(WORDS[lang]) for _ in range(150)), lang, f"s{i % 3}"))
    rows += [(300 + i, rows[0][1], "de", "s0") for i in range(30)]
    rows += [(400, None, None, None), (401, "", "en", "s1"), (402, "12 34", "en", None), (None, rows[1][1] + " without id", "en", "s1")]
    rows += [(2, rows[2][1], "de", "s2")] * 2
    rows = [(a, b, c, d, len(b or ""), "x", 1) for a, b, c, d in rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    docs = documents(spark)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.schema.simpleString() == docs.schema.simpleString()
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    assert set(range(200)) <= set(kept["language"]) and not {400, 401, 402} & set(kept["language"])
    assert sorted(i for i in kept["near-copies"] if i is not None) == list(range(200)) and None in kept["near-copies"]
    assert set(range(200)) - set(kept["repeated-passages"]) <= {1}  # the row without id repeats its text
    assert max(kept["mixing"].count(i) for i in range(200)) <= 3
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.count() == len(kept["mixing"]) and packed.columns == pack_documents(docs).columns


def test_passages_of_over_50_words_go_however_short_they_are(spark):
    rng = random.Random(9)
    words = [" ".join(f"{rng.randrange(10**4)}" for _ in range(n)) for n in (51, 50)]
    unspaced = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(140))
    assert len(words[0]) < 400 < len(unspaced.encode())
    texts = [f"{mark}{i} {passage} end{i}" for mark, passage in zip("abc", [*words, unspaced], strict=True) for i in range(2)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert [got[i].split() for i in (0, 1)] == [["a0", "end0"], ["a1", "end1"]]
    assert [got[4], got[5]] == ["c00", "c11"]  # by bytes, the equal ends of the words around go too
    assert [got[2], got[3]] == texts[2:4]


def test_numbers_do_not_make_a_text_foreign(spark):
    rng = random.Random(10)
    texts = [" ".join(rng.choices(["grano", "velta", "morisu", "kelad"], k=30)) for _ in range(40)]
    # Made up for the test: a text of mostly numbers, and one in no known language.
    texts += ["grano velta " + " ".join(str(rng.randrange(10**15, 10**16)) for _ in range(5)), "zhuqi xobuc wipyj " * 4]
    docs = spark.createDataFrame([(i, t, "en" if i < 40 else None, "s", len(t), "x", 1) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(41))


def test_few_unknown_words_do_not_make_a_text_foreign(spark):
    rng = random.Random(11)
    known = [" ".join(rng.choices(["grano", "velta", "morisu", "kelad"], k=30)) for _ in range(40)]
    codes = " ".join(f"the{rng.randrange(1000)}" for _ in range(150))
    # Made up for the test: one unknown word among codes or known words stays, a long unknown text goes.
    texts = [*known, codes + " without", known[0] + " xobucwipyj", "zhuqi xobuc wipyj " * 200]
    docs = spark.createDataFrame([(i, t, "en" if i < 40 else None, "s", len(t), "x", 1) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == list(range(42))


def test_stages_take_a_table_without_rows(spark, tmp_path):
    docs = documents(spark).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
