"""Nightly refresh: raw tables -> bronze -> stage -> dimensions, history, facts, marts.

Every model is written to the run folder, read back and gated by its quality
checks before anything downstream reads it; an error-severity failure stops
the run. Every raw log is reduced to its latest versions once, and all gold models
read those, except for the two that need another order or all versions. The run
returns one report row per written model.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.quality import Check, any_null, gate, run_checks
from mercato.plans import business, history, metrics, staging, warehouse
from mercato.plans.model import LatestVersions, Shop
from mercato.plans.quality import ORDER_STATUSES, PAYMENT_TYPES
from mercato.session import run_dir
from mercato.sources.raw import KEYS, RAW_TABLES, read_raw


def key_checks(df: DataFrame, keys: Sequence[str], table: str) -> list[Check]:
    """Unique and not-null checks of a key, as failing-row predicates.

    Uniqueness is evaluated with a per-key count joined back (NULL parts equal).
    """
    return [Check(f"{table}.not_null.{'+'.join(keys)}", any_null(keys))]


def unique_failures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint")
                   .alias("failed_rows")))


def publish(spark: SparkSession, df: DataFrame, folder: str, name: str, keys: Sequence[str] | None,
            extra: Sequence[Check] = (), nullable: Sequence[str] = ()) -> tuple[DataFrame, list[dict]]:
    """Write ``df`` as ``folder/name.parquet``, read it back and gate it.

    ``keys`` must be unique (NULL parts equal) and not NULL except the
    ``nullable`` parts.
    """
    path = os.path.join(folder, f"{name}.parquet")
    df.write.mode("errorifexists").parquet(path)
    out = spark.read.parquet(path)
    required = [k for k in keys or [] if k not in nullable]
    checks = list(extra) + (key_checks(out, required, name) if required else [])
    results = run_checks(out, checks, name) if checks else None
    if keys:
        uniq = unique_failures(out, keys).select(
            F.lit(f"{name}.unique.{'+'.join(keys)}").alias("check_name"), F.lit(name).alias("table_name"),
            F.lit("error").alias("severity"), "failed_rows", (F.col("failed_rows") == 0).alias("passed"))
        results = uniq if results is None else results.unionByName(uniq)
    rows = [r.asDict() for r in results.collect()] if results is not None else []
    if results is not None:
        gate(spark.createDataFrame(rows, results.schema) if rows else results)
    return out, rows


def nightly_full_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole chain from the raw tables in ``base``; one report row per model."""
    run = run_dir(spark, "nightly_full_refresh")
    folders = {layer: os.path.join(run, layer) for layer in ("bronze", "current", "stage", "gold")}
    report: list[tuple[str, str, int, int, int]] = []

    def step(layer: str, name: str, df: DataFrame, keys, extra=(), nullable=(), model: str | None = None):
        out, rows = publish(spark, df, folders[layer], name, keys, extra, nullable)
        n = out.count()
        report.append((layer, model or name, n, len(rows), sum(1 for r in rows if not r["passed"])))
        return out

    # Land: copy every raw table with a lineage stamp, then reconcile counts.
    for t in RAW_TABLES:
        src = read_raw(spark, base, t)
        if step("bronze", t, src.withColumn("_landed_at", F.current_timestamp()), None).count() != src.count():
            raise AssertionError(f"landing of {t} lost or added rows")

    # Latest versions of every keyed table, under the raw tables' names so that jobs find them; keyless
    # and static tables are taken as they landed. For three tables these are the stage models.
    staged = {"order_items": "stg_order_items", "order_payments": "stg_order_payments", "products": "stg_products"}
    landed = Shop(spark, folders["bronze"])
    for t in RAW_TABLES:
        keys = KEYS[t] if t != "category_translation" else None
        step("current", t, landed.latest(t) if keys else landed.raw(t), keys, nullable=["order_item_id"], model=staged.get(t))
    versions = LatestVersions(folders["current"])

    # These keep another version than the latest change: the latest purchase, answer or load.
    stored_orders = step("stage", "stg_orders", staging.stage_orders(spark, folders["bronze"]), ["order_id"])
    step("stage", "stg_reviews", staging.stage_reviews(spark, folders["bronze"]), ["review_id"])
    step("stage", "stg_buyers", staging.stage_buyers(spark, folders["bronze"]), ["customer_id"])

    step("gold", "dim_customers", warehouse.dim_customers(spark, versions), ["id"])
    step("gold", "dim_products", warehouse.dim_products(spark, versions), ["product_id"])
    step("gold", "dim_sellers", warehouse.dim_sellers(spark, versions), ["seller_id"])
    step("gold", "dim_location", warehouse.dim_location(spark, versions), ["zip_code_prefix"],
         [Check("dim_location.lat_range", ~F.col("lat").between(-90, 90))])
    step("gold", "dim_date", warehouse.dim_date(spark, folders["bronze"]), ["date_key"])
    step("gold", "dim_reviews", history.review_history(landed.raw("order_reviews")),
         ["review_id", "order_id", "valid_from"])
    fact_checks = [
        Check("fact_orders.accepted.order_status", ~F.col("order_status").isin(ORDER_STATUSES), "warn"),
        Check("fact_orders.accepted.payment_type", ~F.col("payment_type").isin(PAYMENT_TYPES), "warn"),
    ]
    step("gold", "fact_orders", warehouse.build_fact_orders(spark, versions, orders=stored_orders), ["id", "order_item_id"], fact_checks,
         nullable=["order_item_id"])
    step("gold", "fact_sales", warehouse.fact_sales(spark, versions), ["order_id", "order_item_id"],
         nullable=["order_item_id"])
    step("gold", "mart_monthly_revenue", business.mart_monthly_revenue(spark, versions), ["month", "category"])
    step("gold", "mart_customer_360", metrics.mart_customer_360(spark, versions), ["customer_unique_id"],
         [Check("mart_customer_360.lifetime_value_non_negative", F.col("lifetime_value") < 0)])
    return spark.createDataFrame(report, "layer string, model string, rows bigint, checks int, failed_checks int")


def fact_orders(spark: SparkSession, base: str) -> DataFrame:
    """Build the line-grain order fact, write it and gate it with its checks."""
    fact_checks = [
        Check("fact_orders.accepted.order_status", ~F.col("order_status").isin(ORDER_STATUSES), "warn"),
        Check("fact_orders.accepted.payment_type", ~F.col("payment_type").isin(PAYMENT_TYPES), "warn"),
        Check("fact_orders.not_null.customer_id", F.col("customer_id").isNull()),
    ]
    out, _ = publish(spark, warehouse.build_fact_orders(spark, base), run_dir(spark, "fact_orders"),
                     "fact_orders", ["id", "order_item_id"], fact_checks, nullable=["order_item_id"])
    return out
