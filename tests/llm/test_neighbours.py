"""Nearest vectors against comparison with all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import neighbours

# Made up for the tests: vectors without a direction, of another length, or without an id.
ODD = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [1.0, None]), (904, []), (None, [1.0] * 12)]


def table(spark, x, odd=ODD):
    rows = [(i, v.tolist(), 0, "own") for i, v in enumerate(x)] + [(i, v, 0, "own") for i, v in odd]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, list int, query string").repartition(3)


def truth(x, queries, k):
    out = {}
    for q in queries:
        score = x @ x[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -score.round(12))) if i != q]
        out[q] = order[:k]
    return out


@pytest.mark.parametrize("list_rows, cell_rows", [(100_000, 10_000), (100, 40)])
def test_neighbours_equal_brute_force(spark, monkeypatch, list_rows, cell_rows):
    """One list, then probed lists that are cut into cells; lengths differ and a vector has 90 copies."""
    monkeypatch.setattr(neighbours, "LIST_ROWS", list_rows)
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(700, 12)) * rng.uniform(0.5, 2, size=(700, 1))
    x[100:190] = x[0]
    got = {}
    for r in neighbours.nearest_vectors(table(spark, x), F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(x[r.query_id] @ x[r.vec_id], rel=1e-12)
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = truth(x, range(0, 700, 20), 5)
    assert got.keys() == want.keys()
    same = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert same >= (0.95 if list_rows == 100 else 1) * 5 * len(want)
    assert got[0] == [100, 101, 102, 103, 104] and got[100] == [0, 101, 102, 103, 104]


def test_few_and_no_vectors(spark):
    few = neighbours.nearest_vectors(table(spark, np.eye(12)[:3]), F.col("vec_id") == 1, k=5)
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in few.orderBy("rank").collect()] == [(1, 1, 0, 0.0), (1, 2, 2, 0.0)]
    for rows in ([], ODD):
        assert neighbours.nearest_vectors(table(spark, np.empty((0, 12)), rows), F.lit(True)).count() == 0
    assert neighbours.nearest_vectors(table(spark, np.eye(12)), F.lit(None).cast("boolean")).count() == 0
