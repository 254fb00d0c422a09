"""Sources meet their targets, no document exceeds its limit and reruns agree."""

import random
import re

from hyperweave.llm.mixing import mix_documents, target_words


def table(spark, rows):
    return spark.createDataFrame([(i, s, t, 7, "x") for i, (s, t) in enumerate(rows)], "doc_id long, source string, text string, size int, salt string")


def test_targets_share_out_all_words_up_to_the_limit():
    got = target_words({"b": 100, "a": 1000, None: 500, "c": 400}, (5.0, 2.0, 1.0), 3)
    # b is full at 300; the other 1700 go by 5 : 1 : 5.
    assert got["b"] == 300 and abs(sum(got.values()) - 2000) < 1e-6
    assert abs(got["a"] - 1700 * 5 / 11) < 1e-6 and abs(got["c"] - 1700 / 11) < 1e-6 and abs(got[None] - 1700 * 5 / 11) < 1e-6
    assert target_words({}, (1.0,), 3) == {}


def test_taken_words_meet_targets_and_reruns_agree(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", "b", "b", "b", "c", None]), " ".join(["w"] * int(rng.lognormvariate(3, 1)))) for _ in range(1500)]
    rows += [("d", "a\x0bb\fc \x1d d"), ("e", None), ("e", ""), (None, "\xa0 x"), ("a", "w " * 3000)]
    got = mix_documents(table(spark, rows).repartition(5)).collect()
    assert len(got) == len(rows)
    for r in got:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", rows[r.doc_id][1] or ""))
        assert r.size == size and r.taken == r.copies * size and 0 <= r.copies <= 3
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(0.001 * own[0].target, 4), source
    again = mix_documents(table(spark, rows).repartition(2)).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in again)


def test_rates_are_tilted_exponentially_by_size(spark):
    import math

    rows = [(s, "w " * n) for s, k in (("a", 200), ("b", 40)) for n in range(1, k)]
    got = [r for r in mix_documents(table(spark, rows)).collect() if r.source == "a"]
    tilts = [math.log(r.rate) / r.size for r in got if r.rate < 3]
    assert max(tilts) - min(tilts) < 1e-9


def test_no_rows_and_repeated_rows(spark):
    assert mix_documents(table(spark, [])).count() == 0
    docs = spark.createDataFrame([(1, "a", "x y")] * 5 + [(None, None, None)], "doc_id long, source string, text string")
    assert mix_documents(docs).count() == 6
