"""Vector search against all inner products."""

import numpy as np

from regframe.llm.nearest_vectors import hilbert_keys, nearest_vectors


def test_neighbouring_keys_are_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_and_exact_scores(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(1500, 16)) * draw.uniform(0.5, 2, size=(1500, 1))
    x[100:400] = x[100]  # many equal vectors
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0], []]
    rows += [(2000 + 10 * k, v, "clash") for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, keys string")
    got = {}
    for r in nearest_vectors(table, "vec_id % 10 = 0").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 10))
    found = []
    for q, own in got.items():
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != q][:20]
        own.sort()
        assert [r for r, _, _ in own] == list(range(1, 21))
        assert np.allclose([s for _, _, s in own], scores[[v for _, v, _ in own]], atol=1e-12)
        assert [(-s, v) for _, v, s in own] == sorted((-s, v) for _, v, s in own)
        found.append(len({v for _, v, _ in own} & set(order)) / 20)
    assert np.mean(found) >= 0.9


def test_few_vectors_give_all_candidates(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(1, 5)], "vec_id bigint, embedding array<double>")
    got = nearest_vectors(table, "vec_id = 2").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 4, 9.0), (2, 3, 7.0), (3, 1, 3.0)]
    assert nearest_vectors(table.unionAll(spark.createDataFrame([(None, [9.0, 9.0])], table.schema)), "vec_id = 2").count() == 3
    assert nearest_vectors(table.limit(0), "true").collect() == []
    assert nearest_vectors(table.filter("vec_id = 1"), "true").collect() == []


def test_few_unit_vectors_meet_all_others(spark):
    turns = np.linspace(0, 3, 10)
    table = spark.createDataFrame([(i, [float(np.cos(t)), float(np.sin(t))]) for i, t in enumerate(turns)], "vec_id bigint, embedding array<double>")
    got = {}
    for r in nearest_vectors(table, "true").collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert got == {i: set(range(10)) - {i} for i in range(10)}


def test_queries_beside_many_equal_vectors_meet_them(spark):
    draw = np.random.default_rng(7)
    x = draw.normal(size=(900, 8))
    x[:300] = x[0]
    x[300:400] = x[0] + draw.normal(size=(100, 8)) * 0.05
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = nearest_vectors(table, "vec_id BETWEEN 300 AND 399", count=5, curves=2).collect()
    assert len(got) == 500
    assert all(r.score >= x[r.query_id] @ x[0] - 1e-9 for r in got)
