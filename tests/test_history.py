"""Set-based histories equal a load-by-load simulation."""

import datetime as dt
import random

from mercato.operators.scd2 import (check_versions, merge_timestamp_versions, timestamp_versions, value_ranges,
                                    versions_with_deletes)

T = dt.datetime


def simulate_timestamp(runs):
    """runs: list of (key, run, ts, payload) -> versions {(key, valid_from): (valid_to, payload)}."""
    open_v, out = {}, {}
    for key, run, ts, payload in sorted(runs, key=lambda r: r[1]):
        cur = open_v.get(key)
        if cur is None or ts > cur[0]:
            if cur is not None:
                out[(key, cur[0])] = (ts, cur[1])
            open_v[key] = (ts, payload)
    for key, (ts, payload) in open_v.items():
        out[(key, ts)] = (None, payload)
    return out


def random_runs(seed, keys=6, runs=12):
    rnd = random.Random(seed)
    rows = []
    for r in range(runs):
        for k in range(keys):
            if rnd.random() < 0.6:
                rows.append((f"k{k}", f"run{r:02d}", T(2020, 1, 1) + dt.timedelta(hours=rnd.randint(0, 30)),
                             rnd.choice(["a", "b", None])))
    return rows


def test_timestamp_versions_match_simulation(spark):
    for seed in range(3):
        runs = random_runs(seed)
        df = spark.createDataFrame(runs, "k string, run string, ts timestamp, p string")
        got = {(r.k, r.valid_from): (r.valid_to, r.p) for r in timestamp_versions(df, ["k"], "ts", "run").collect()}
        assert got == simulate_timestamp(runs)


def test_incremental_merge_equals_one_pass(spark):
    runs = random_runs(11)
    schema = "k string, run string, ts timestamp, p string"
    early = [r for r in runs if r[1] < "run06"]
    late = [r for r in runs if r[1] >= "run06"]
    h1 = merge_timestamp_versions(None, spark.createDataFrame(early, schema), ["k"], "ts", "run")
    h2 = merge_timestamp_versions(h1, spark.createDataFrame(late, schema), ["k"], "ts", "run")
    once = merge_timestamp_versions(None, spark.createDataFrame(runs, schema), ["k"], "ts", "run")
    assert sorted(h2.collect()) == sorted(once.select(*h2.columns).collect())
    assert h2.filter("is_current").groupBy("k").count().filter("count <> 1").count() == 0


def test_check_versions_null_safe(spark):
    rows = [("p", "r1", T(2020, 1, 1), None), ("p", "r2", T(2020, 1, 2), None),   # NULL = NULL: no change
            ("p", "r3", T(2020, 1, 3), 5), ("p", "r4", T(2020, 1, 4), 5), ("p", "r5", T(2020, 1, 5), None)]
    df = spark.createDataFrame(rows, "k string, run string, rt timestamp, w int")
    got = [(r.valid_from.day, r.valid_to.day if r.valid_to else None, r.w)
           for r in check_versions(df, ["k"], ["w"], "run", "rt").orderBy("valid_from").collect()]
    assert got == [(1, 3, None), (3, 5, 5), (5, None, None)]


def test_deletion_closes_and_reinsert_reopens(spark):
    rows = [("c", T(2020, 1, 1), False, 1), ("c", T(2020, 1, 2), True, 1), ("c", T(2020, 1, 3), True, 1),
            ("c", T(2020, 1, 4), False, 2), ("d", T(2020, 1, 1), False, 7), ("d", T(2020, 1, 5), True, 7)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, is_deleted boolean, z int")
    got = sorted((r.k, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current)
                 for r in versions_with_deletes(df, ["k"], "ts", "is_deleted").collect())
    assert got == [("c", 1, 2, False), ("c", 4, None, True), ("d", 1, 5, False)]


def test_value_ranges_merge_consecutive_equal_values(spark):
    rows = [("r", T(2020, 1, d), s) for d, s in [(1, 5), (2, 5), (3, 3), (4, 5), (5, 5)]]
    df = spark.createDataFrame(rows, "k string, ts timestamp, s int")
    got = [(r.s, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.first_s, r.last_s)
           for r in value_ranges(df, ["k"], "ts", "s").orderBy("valid_from").collect()]
    assert got == [(5, 1, 3, 5, 5), (3, 3, 4, 5, 5), (5, 4, None, 5, 5)]
