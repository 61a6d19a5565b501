"""Backfill replays equal applying the loads one by one."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from mercato.sources.incremental import (apply_load, replay_bookmark_loads, replay_upserts_keep_created,
                                         upsert_keep_created)

T = dt.datetime
SCHEMA = ("k string, v string, created_at timestamp, updated_at timestamp, batch_name string, "
          "_sdc_sequence bigint, is_deleted boolean")


def loads(seed):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for b in range(8):
        for _ in range(rnd.randint(2, 6)):
            seq += 1
            k = f"k{rnd.randint(0, 4)}"
            upd = T(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 12))   # some rows arrive late
            rows.append((k, rnd.choice(["x", "y", None]), T(2019, 12, 1) + dt.timedelta(days=b), upd,
                         f"nightly_{b:02d}", seq, False))
        if rows and rnd.random() < 0.5:
            rows.append(rows[-1])                                        # exact copy of a row
    return rows


def test_bookmark_replay_equals_sequential_loads(spark, tmp_path):
    for seed in range(2):
        rows = loads(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        target, marks = replay_bookmark_loads(df, ["k"])
        state = str(tmp_path / f"state{seed}")
        last = None
        for b in sorted({r[4] for r in rows}):
            last = apply_load(spark, state, df.filter(F.col("batch_name") == b), ["k"])
        assert sorted(target.collect()) == sorted(last.select(*target.columns).collect())
        assert marks.count() == len({r[4] for r in rows})


def test_upsert_keep_created_replay_equals_sequential(spark):
    rows = loads(5)
    df = spark.createDataFrame(rows, SCHEMA)
    t = None
    for b in sorted({r[4] for r in rows}):
        t = upsert_keep_created(t, df.filter(F.col("batch_name") == b), ["k"])
    once = replay_upserts_keep_created(df, ["k"])
    assert sorted(once.collect()) == sorted(t.select(*once.columns).collect())
    twice = upsert_keep_created(t, df.filter(F.col("batch_name") == "nightly_07"), ["k"])
    assert sorted(twice.collect()) == sorted(t.collect())
