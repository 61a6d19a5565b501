"""Incremental extraction by replication key, upserts and append-only history.

Nightly loads can be applied one at a time (``apply_load``, ``upsert``,
``upsert_keep_created``) or, for a backfill of many loads, all at once
(``replay_bookmark_loads``, ``replay_upserts_keep_created``): the sequential
rules are rewritten as aggregates over (key, load), which yields the same
table as applying the loads in order but in one distributed pass.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.operators.dedup import CHANGE_ORDER, latest
from mercato.session import stored_versions


# ---- one load at a time -----------------------------------------------------------
def select_since(batch: DataFrame, bookmark, key: str = "updated_at") -> DataFrame:
    """Rows at or after the bookmark (all rows when there is none)."""
    return batch if bookmark is None else batch.filter(F.col(key) >= F.lit(bookmark))


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
           order: Sequence[str] = CHANGE_ORDER) -> DataFrame:
    """Reduce ``batch`` to one row per key and let it replace stored rows."""
    b = latest(batch, keys, order)
    if target is None:
        return b
    return target.join(b.select(*keys), list(keys), "left_anti").unionByName(b)


def upsert_keep_created(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                        keep: Sequence[str] = ("created_at",)) -> DataFrame:
    """Upsert that overwrites every column except ``keep``, which stays as first stored."""
    validate_keys(batch, keys)
    b = latest(batch, keys)
    if target is None:
        return b
    kept = target.select(*keys, *[F.col(c).alias(f"_kept_{c}") for c in keep])
    merged = b.join(kept, list(keys), "left").select(
        *[F.coalesce(F.col(f"_kept_{c}"), F.col(c)).alias(c) if c in keep else F.col(c) for c in b.columns])
    return target.join(b.select(*keys), list(keys), "left_anti").unionByName(merged)


def validate_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Fail when a key column is missing or holds NULLs."""
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns not found: {missing}")
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    if df.filter(cond).limit(1).count():
        raise ValueError(f"NULL values in key columns {list(keys)}")


def apply_load(spark: SparkSession, state_dir: str, batch: DataFrame, keys: Sequence[str],
               key: str = "updated_at") -> DataFrame:
    """Run one nightly load against a stored target and bookmark.

    Reads the bookmark, extracts batch rows at or after it, upserts them into
    the target, and writes the new target and bookmark as the next version
    folder (earlier versions are never touched, so a failed run leaves the
    previous version intact).
    """
    versions = stored_versions(spark, state_dir, "bookmark/_SUCCESS")
    prev = versions[-1] if versions else None
    target = spark.read.parquet(os.path.join(state_dir, str(prev), "target")) if prev is not None else None
    bookmark = None
    if prev is not None:
        row = spark.read.parquet(os.path.join(state_dir, str(prev), "bookmark")).first()
        bookmark = row[0] if row else None
    selected = select_since(batch, bookmark, key)
    new_target = upsert(target, selected, keys)
    nxt = os.path.join(state_dir, str((prev or 0) + 1))
    new_target.write.parquet(os.path.join(nxt, "target"))
    mark = selected.agg(F.max(key).alias("bookmark"))
    if bookmark is not None:
        mark = mark.select(F.greatest("bookmark", F.lit(bookmark)).alias("bookmark"))
    mark.write.parquet(os.path.join(nxt, "bookmark"))
    return spark.read.parquet(os.path.join(nxt, "target"))


# ---- many loads at once ----------------------------------------------------------
def bookmarks(df: DataFrame, load: str = "batch_name", key: str = "updated_at") -> DataFrame:
    """Bookmark in force before and after each load.

    A load selects rows at or after the bookmark; the new bookmark is the
    greatest value selected so far, i.e. the running maximum of the per-load
    maxima. The table has one row per load, so its window is small.
    """
    per_load = df.groupBy(load).agg(F.max(key).alias("_load_max"))
    w = Window.orderBy(load)
    return (per_load
            .withColumn("bookmark_before", F.max("_load_max").over(w.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("bookmark_after", F.max("_load_max").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_load_max"))


def replay_bookmark_loads(df: DataFrame, keys: Sequence[str], load: str = "batch_name",
                          key: str = "updated_at") -> tuple[DataFrame, DataFrame]:
    """Target after applying every load in order, and the bookmark per load.

    Each load keeps its rows at or after its bookmark; within a load the
    latest row per key wins and later loads replace earlier ones, so the
    survivor per key is the greatest (load, change time, sequence, row).
    """
    marks = bookmarks(df, load, key)
    selected = (df.join(F.broadcast(marks.select(load, "bookmark_before")), load, "inner")
                  .filter(F.col("bookmark_before").isNull() | (F.col(key) >= F.col("bookmark_before")))
                  .select(*df.columns))
    return latest(selected, keys, [load, *CHANGE_ORDER]), marks


def replay_upserts_keep_created(df: DataFrame, keys: Sequence[str], load: str = "batch_name",
                                keep: Sequence[str] = ("created_at",)) -> DataFrame:
    """Table after upserting every load in order, ``keep`` columns from the
    first load that held the key."""
    validate_keys(df, keys)
    per_load = latest(df, [*keys, load])
    last = latest(per_load, keys, [load])
    first = (per_load.groupBy(*keys)
                     .agg(F.min_by(F.struct(*keep), F.col(load)).alias("_first")))
    return (last.join(first, list(keys), "inner")
                .select(*[F.col(f"_first.{c}").alias(c) if c in keep else F.col(c) for c in df.columns]))


def append_history(df: DataFrame, path: str, load: str = "batch_name") -> None:
    """Append rows to an append-only history table partitioned by load id."""
    df.write.mode("append").partitionBy(load).parquet(path)
