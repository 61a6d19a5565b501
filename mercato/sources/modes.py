"""One loader for all raw tables with the modes append, replace and upsert.

A target is a folder of numbered generations, of which readers take the last.
Appending adds files to it. Replacing and upserting write the next one, so a
load that fails leaves the stored rows as they were.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession

from mercato.operators.dedup import latest
from mercato.session import materialise, stored_versions
from mercato.sources.raw import KEYS

MODES = ("append", "replace", "upsert")
# A review may answer for several orders, so its stored rows are told apart by both ids.
LOAD_KEYS = KEYS | {"order_reviews": ("review_id", "order_id")}


def check_request(table: str, mode: str) -> None:
    """Refuse an unknown table or mode."""
    if table not in LOAD_KEYS:
        raise ValueError(f"unknown table {table!r}; known: {sorted(LOAD_KEYS)}")
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; known: {MODES}")


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(os.path.join(target, str(stored_versions(spark, target)[-1])))


def load(spark: SparkSession, batch: DataFrame, table: str, mode: str, target: str) -> tuple[str, int, int]:
    """Load ``batch`` of ``table`` into ``target``.

    Returns the applied mode (a table without key is appended instead of
    upserted), the number of inserted rows and the number of stored rows that
    were overwritten. NULL key parts equal each other.
    """
    check_request(table, mode)
    keys, last = LOAD_KEYS[table], max(stored_versions(spark, target), default=0)
    applied = "append" if mode == "upsert" and not keys else mode
    following = os.path.join(target, str(last + 1))
    if applied != "upsert":
        batch.write.mode("append").parquet(os.path.join(target, str(last)) if last and applied == "append" else following)
        return applied, batch.count(), 0
    fresh = materialise(spark, latest(batch, keys), "load", table)
    if not last:
        fresh.write.parquet(following)
        return applied, fresh.count(), 0
    stored = read_target(spark, target)
    same = reduce(and_, [stored[k].eqNullSafe(fresh[k]) for k in keys])
    stored.join(fresh, same, "left_anti").unionByName(fresh).write.parquet(following)
    updated = fresh.join(stored, same, "left_semi").count()
    return applied, fresh.count() - updated, updated
