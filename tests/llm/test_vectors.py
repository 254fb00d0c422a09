"""Nearest neighbours and near-duplicate vectors against comparisons of all pairs."""

import numpy as np

from hyperweave.llm.near_vectors import near_vectors
from hyperweave.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, v int, list string"
ODD = [None, [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [float("inf")] * 12, [1.0, 2.0], []]


def table(spark, vectors, odd=ODD):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1, "x") for i, v in enumerate([*vectors, *odd])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def clustered(n, seed, d=12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, d))
    return centres[rng.integers(0, 20, n)] + 0.25 * rng.normal(size=(n, d))


def test_neighbours_are_exact_within_one_list_and_ties_go_to_small_ids(spark):
    x = clustered(300, 1)
    x[200:230] = x[5]
    docs = table(spark, x)
    got = nearest_neighbours(docs, docs.where("vec_id % 10 = 0")).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 300, 10))
    for q, near in found.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = sorted((d, i) for i, d in enumerate(distance) if i != q)[:10]
        assert [i for i, _ in near] == [i for _, i in best]
        assert np.allclose([s for _, s in near], [d for d, _ in best], rtol=1e-12, atol=0)


def test_recall_with_many_lists_and_every_query_gets_all_its_neighbours(spark):
    x = clustered(6000, 2)
    x[:3] += 50  # a few vectors far from all others
    docs = table(spark, x)
    got = nearest_neighbours(docs, docs.where("vec_id % 100 < 2"), list_rows=100, block_rows=64).toPandas()
    assert (got.groupby("query_id").size() == 10).all() and got.query_id.nunique() == 120
    hits = 0
    for q, near in got.groupby("query_id"):
        distance = ((x - x[q]) ** 2).sum(1)
        distance[q] = np.inf
        hits += len(set(near.vec_id) & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 10 * 120


def test_few_or_no_candidates(spark):
    docs = table(spark, clustered(4, 3))
    got = nearest_neighbours(docs, docs).toPandas()
    assert (got.groupby("query_id").size() == 3).all() and got.query_id.nunique() == 4
    nothing = table(spark, [])
    assert nearest_neighbours(nothing, nothing).count() == 0
    assert {(r.vec_id, r.n_links, r.kept) for r in near_vectors(nothing).collect()} == {(i, 0, True) for i in range(len(ODD))}


def test_links_match_all_pairs(spark):
    x = clustered(2600, 4) * np.random.default_rng(5).uniform(0.1, 9, (2600, 1))
    x[100:400] = x[7]
    got = {r.vec_id: r for r in near_vectors(table(spark, x), threshold=0.95, block_rows=1024).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    assert [got[i].n_links for i in range(len(x))] == near.sum(1).tolist()
    label = np.arange(len(x))
    while True:
        new = np.minimum(label, np.where(near, label, len(x)).min(1))
        if (new == label).all():
            break
        label = new
    assert [got[i].component_id for i in range(len(x))] == label.tolist()
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())
    assert all(got[len(x) + k].n_links == 0 and got[len(x) + k].kept for k in range(len(ODD)))


def test_vectors_of_each_length_are_compared_among_themselves(spark):
    short, long = clustered(40, 6, d=5), clustered(90, 7)
    docs = table(spark, [*short, *long], odd=[])
    near = {r.vec_id: r.n_links for r in near_vectors(docs, threshold=0.95).collect()}
    found = {}
    for r in nearest_neighbours(docs, docs, k=3).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    for first, x in ((0, short), (40, long)):
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        assert [near[first + i] for i in range(len(x))] == ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()
        for i in range(len(x)):
            distance = ((x - x[i]) ** 2).sum(1)
            distance[i] = np.inf
            assert [found[first + i][k] - first for k in (1, 2, 3)] == np.argsort(distance)[:3].tolist()


def test_rows_that_share_an_id_fill_one_place(spark):
    x = clustered(60, 4)
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    rows += [rows[7]] * 13 + [(8, rows[7][1]), (9, [float(c) + 1e-9 for c in x[7]])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = nearest_neighbours(docs, docs.where("vec_id = 0")).collect()
    least = {i: min(np.sqrt(((np.array(v) - x[0]) ** 2).sum()) for j, v in rows if j == i) for i in range(1, 60)}
    best = sorted((d, i) for i, d in least.items())[:10]
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"])] == [i for _, i in best]
