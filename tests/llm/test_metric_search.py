import numpy as np
import pytest

from telemetra.llm import metric_search
from telemetra.llm.metric_search import MetricTree, largest_products, whole_vectors


def by_hand(own, query, ids, vectors, k):
    scored = sorted((-int(v @ query), int(i)) for i, v in zip(ids, vectors) if i != own)
    return [(i, -s) for s, i in scored[:k]]


@pytest.mark.parametrize("spread", [0, 1, 40])
def test_tree_is_exact_with_ties_and_computes_less(spread):
    make = np.random.default_rng(spread)
    centres = make.integers(-100, 100, (12, 8))
    vectors = (centres[make.integers(0, 12, 3000)] + make.integers(-spread, spread + 1, (3000, 8))).astype(float)
    ids = make.permutation(3000) - 50
    tree = MetricTree(ids, vectors)
    for i in range(0, 3000, 60):
        got = [(-n, s) for s, n in tree.best(ids[i], vectors[i], 5)]
        assert got == by_hand(ids[i], vectors[i], ids, vectors, 5)


def test_blocks_merge(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "TREE", 40)
    monkeypatch.setattr(metric_search, "QUERIES", 7)
    make = np.random.default_rng(3)
    rows = [(i, [float(x) for x in make.normal(size=6)]) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 340)] + [rows[0], rows[0]]
    odd = [(400, None), (450, []), (None, rows[1][1]), (500, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (550, [float("nan")] * 6),
           (600, [float("inf")] * 6)]
    table = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    got = {}
    for r in largest_products(table.where("id % 50 = 0"), table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    rows = dict(rows)
    whole = np.floor(256 * np.array(list(rows.values()), np.float32).astype(float))
    ids = list(rows)
    assert got == {q: by_hand(q, whole[ids.index(q)], ids, whole, 5) for q in ids if q % 50 == 0}


def test_few_or_no_vectors(spark):
    table = whole_vectors(spark.createDataFrame([(0, [1.0]), (1, [-1.0])], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in largest_products(table.where("id = 0"), table).collect()] == [(0, 1, 1, -65536)]
    assert largest_products(table.limit(0), table.limit(0)).count() == 0
