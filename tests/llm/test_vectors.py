"""Vector groups against comparison of all pairs."""

import numpy as np

from mercato.llm import vectors


def test_groups_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(700, 16))
    x[100:160] = x[0] + 0.02 * rng.normal(size=(60, 16))   # a dense group
    x[200:230] = x[5]                                      # equal copies
    rows = [(i, v.tolist(), i % 2 if i >= 230 else 0) for i, v in enumerate(x)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, x[5].tolist(), None), (904, [1.0, None], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:700]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    group = np.arange(700)
    for _ in range(20):
        group = np.where(near, group[None, :], 700).min(1)
    for shard_rows in (20_000, 150):  # one shard, then several that search each other
        monkeypatch.setattr(vectors, "SHARD_ROWS", shard_rows)
        got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.vector_groups(table).collect()}
        assert [got[i] for i in range(700)] == [(int(near[i].sum()) - 1, int(group[i])) for i in range(700)]
        assert all(got[i] == (0, i) for i in range(900, 905))
