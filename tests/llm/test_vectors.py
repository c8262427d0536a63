"""Vector searches against brute force on made-up vectors."""

import numpy as np
import pytest

from cohortkit.llm.covertree import exact_top_products
from cohortkit.llm.crosspolytope import near_neighbours
from cohortkit.llm.eliasfano import EliasFano, encode

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(700, 24)).astype(np.float32)
    x[100:300] = x[100]  # a large group of copies
    rows = [(i, v.tolist(), "mine") for i, v in enumerate(x)]
    odd = [(900, None, ""), (901, [], ""), (902, [None] * 24, ""), (903, [float("nan")] * 24, ""), (None, rows[0][1], "")]
    return spark.createDataFrame([*rows, rows[5], *odd], SCHEMA), x.astype(float)


def _best(scores, query, k=5):
    order = [int(j) for j in np.lexsort((np.arange(len(scores)), -scores)) if j != query]
    return order[:k]


def test_exact_products(vectors):
    table, x = vectors
    found = exact_top_products(table, lambda key: key % 20 == 0).orderBy("query_id", "rank").collect()
    whole = np.floor(x * 256).astype(int)
    expected = [(q, n + 1, j, int(whole[q] @ whole[j])) for q in range(0, 700, 20) for n, j in enumerate(_best(whole @ whole[q], q))]
    assert [tuple(r) for r in found] == expected


def test_near_neighbours(vectors):
    table, x = vectors
    found = near_neighbours(table, lambda key: key % 20 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    pairs = {(r["query_id"], r["id"]) for r in found}
    true = {(q, j) for q in range(0, 700, 20) for j in _best((unit @ unit[q]).round(12), q)}
    assert len(pairs & true) >= 0.9 * len(true) and len(pairs) == len(true)
    assert all(abs(unit[r["query_id"]] @ unit[r["id"]] - r["score"]) < 1e-9 for r in found)


def test_few_and_no_vectors(spark, vectors):
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [-1.0, 0.0], ""), (2, [0.0, 0.0], "")], SCHEMA)
    assert [(r["id"], r["score"]) for r in near_neighbours(few, lambda key: key == 0).collect()] == [(1, -1.0)]
    assert exact_top_products(few, lambda key: key == 0).count() == 2
    for search in (near_neighbours, exact_top_products):
        assert search(vectors[0].limit(0), lambda key: key == 0).count() == 0


def test_elias_fano():
    rng = np.random.default_rng(1)
    for n, universe in ((0, 5), (5, 10**6), (3000, 4000), (5000, 2**60)):
        values = np.unique(rng.integers(0, universe, n))
        coded = EliasFano(encode(values, universe))
        asked = np.concatenate([values, rng.integers(0, universe, 200)])
        at = coded.find(asked)
        assert ((at >= 0) == np.isin(asked, values)).all()
        assert (values[at[at >= 0]] == asked[at >= 0]).all()
        assert not n or (coded.value(np.arange(len(values))) == values).all()
