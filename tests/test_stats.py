import random

import numpy as np
import pytest
from mercato.operators.stats import exact_quantiles, grouped_exact_quantiles


def test_exact_quantiles_match_numpy_with_ties_and_nulls(spark):
    rnd = random.Random(7)
    vals = [rnd.choice([None, 1.0, 2.0, 2.0, 3.5]) if i % 5 == 0 else round(rnd.uniform(-50, 500), 2)
            for i in range(997)]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(7)
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, "x", qs).first()
    want = np.quantile([v for v in vals if v is not None], qs)
    for i, w in enumerate(want):
        assert got[f"q{i}"] == pytest.approx(w)


def test_grouped_exact_quantiles_match_numpy_per_group(spark):
    # Group "a" holds most rows; group "c" has one value; group "d" only NULLs.
    rnd = random.Random(11)
    rows = [("a" if i % 5 else rnd.choice(["b", "c"]), rnd.choice([None, round(rnd.uniform(0, 90), 1), 7.0]))
            for i in range(800)]
    rows = [r for r in rows if r[0] != "c"] + [("c", 4.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(6)
    qs = [0.25, 0.5, 0.75]
    got = {r.g: r for r in grouped_exact_quantiles(df, "g", "x", qs).collect()}
    assert set(got) == {"a", "b", "c"}
    for g in got:
        want = np.quantile([v for k, v in rows if k == g and v is not None], qs)
        for i, w in enumerate(want):
            assert got[g][f"q{i}"] == pytest.approx(w)


def test_exact_quantiles_of_empty_and_single(spark):
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(empty, "x", [0.5]).first().q0 is None
    one = spark.createDataFrame([(4.0,)], "x double")
    assert exact_quantiles(one, "x", [0.25, 0.75]).first().asDict() == {"q0": 4.0, "q1": 4.0}
