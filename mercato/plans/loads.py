"""Load jobs over the raw tables: incremental replay, upserts and load history."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans.warehouse import collapse_geolocation
from mercato.session import run_dir
from mercato.sources.incremental import append_history, replay_bookmark_loads, replay_upserts_keep_created
from mercato.sources.modes import MODES, check_request, load, read_target
from mercato.sources.raw import RAW_TABLES, read_raw


def incremental_bookmark_load(spark: SparkSession, base: str) -> DataFrame:
    """Replay shop_orders as nightly bookmark extracts upserted by order_id.

    Writes the bookmark after every load and the final target table.
    """
    target, marks = replay_bookmark_loads(read_raw(spark, base, "shop_orders"), ["order_id"])
    folder = run_dir(spark, "incremental_bookmark_load")
    marks.write.parquet(os.path.join(folder, "bookmarks"))
    target.write.parquet(os.path.join(folder, "target"))
    return spark.read.parquet(os.path.join(folder, "target"))


def upsert_keep_created(spark: SparkSession, base: str) -> DataFrame:
    """Upsert buyer loads by customer_id, keeping the first-loaded created_at."""
    t = replay_upserts_keep_created(read_raw(spark, base, "buyers"), ["customer_id"])
    path = os.path.join(run_dir(spark, "upsert_keep_created"), "buyers")
    t.write.parquet(path)
    return spark.read.parquet(path)


def geolocation_append_history(spark: SparkSession, base: str) -> DataFrame:
    """Append geolocation loads to a history partitioned by load, then collapse
    it to the latest point per zip prefix."""
    g = read_raw(spark, base, "geolocation")
    path = os.path.join(run_dir(spark, "geolocation_append_history"), "history")
    append_history(g, path)
    hist = spark.read.parquet(path).select(*g.columns)
    return collapse_geolocation(hist)


def load_by_mode(spark: SparkSession, base: str, modes=MODES,
                 tables=tuple(t for t in RAW_TABLES if t != "category_translation")) -> DataFrame:
    """Load every raw table year by year in every mode, each into its own target.

    Returns the applied mode, the rows inserted and overwritten over all loads
    and the rows that the target holds in the end.
    """
    requests = [(table, mode) for table in tables for mode in modes]
    for request in requests:
        check_request(*request)
    folder, year = run_dir(spark, "load_by_mode"), F.regexp_extract("batch_name", r"_(\d{4})", 1)

    def load_years(request: tuple[str, str]) -> tuple[str, str, str, int, int, int]:
        table, mode = request
        raw, target = read_raw(spark, base, table), os.path.join(folder, table, mode)
        years = sorted(r.year for r in raw.select(year.alias("year")).distinct().collect())
        done = [load(spark, raw.filter(year == y), table, mode, target) for y in years]
        rows = read_target(spark, target).count() if done else 0
        return table, mode, done[-1][0] if done else mode, sum(d[1] for d in done), sum(d[2] for d in done), rows

    with ThreadPoolExecutor(8) as pool:  # the targets are independent of each other
        report = list(pool.map(load_years, requests))
    return spark.createDataFrame(report, "table_name string, mode string, applied_mode string, "
                                         "inserted_rows bigint, updated_rows bigint, target_rows bigint")
