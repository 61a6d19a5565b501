"""Change-history tables built from the raw version logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators.dedup import current, latest
from mercato.operators.scd2 import (check_versions, current_over_runs, merge_timestamp_versions, timestamp_versions, value_ranges,
                                    versions_with_deletes)
from mercato.plans.model import Shop
from mercato.session import materialise, run_dir
from mercato.sources.raw import KEYS, read_raw

REVIEW_KEY = ["review_id", "order_id"]


def _two(x):
    return F.lpad(x.cast("string"), 2, "0")


def utc_text(ts) -> F.Column:
    """'yyyy-MM-dd HH:mm:ss.SSSSSS' rendering of a UTC instant (zone independent)."""
    m = F.pmod(C.micros(ts), F.lit(C.MICROS_PER_DAY))
    hh = (m / F.lit(3_600_000_000)).cast("int")
    mm = (F.pmod(m, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    ss = (F.pmod(m, F.lit(60_000_000)) / F.lit(1_000_000)).cast("int")
    us = F.pmod(m, F.lit(1_000_000))
    return F.concat(F.date_format(C.utc_date(ts), "yyyy-MM-dd"), F.lit(" "), _two(hh), F.lit(":"),
                    _two(mm), F.lit(":"), _two(ss), F.lit("."), F.lpad(us.cast("string"), 6, "0"))


def per_run(df: DataFrame, keys, run: str = "batch_name") -> DataFrame:
    """Reduce each run (load) to one row per key: latest change, then load
    sequence, then greatest row."""
    return latest(df, [*keys, run])


def review_history(reviews: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Type-2 history of reviews keyed by (review_id, order_id), versioned by
    the answer timestamp; ``history`` is an already stored history to extend."""
    runs = per_run(reviews, REVIEW_KEY)
    runs = runs.select(*REVIEW_KEY, "review_score", "review_comment_title", "review_comment_message",
                       "review_creation_date", "review_answer_timestamp", "batch_name")
    return merge_timestamp_versions(history, runs, REVIEW_KEY, "review_answer_timestamp", "batch_name")


def scd2_reviews_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """Review history with a version id per version; written as a table."""
    h = review_history(read_raw(spark, base, "order_reviews"))
    h = h.select(C.md5_key("review_id", "order_id", utc_text("valid_from")).alias("version_id"),
                 "review_id", "order_id", "review_score", "review_comment_message",
                 "review_answer_timestamp", "valid_from", "valid_to", "is_current")
    path = run_dir(spark, "scd2_reviews_timestamp")
    h.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


PRODUCT_TRACKED = ["product_category_name", "product_photos_qty", "product_weight_g",
                   "product_length_cm", "product_height_cm", "product_width_cm"]


def scd2_products_check(spark: SparkSession, base: str) -> DataFrame:
    """Product history by the check strategy; a run is a load, timed by its
    earliest load timestamp."""
    p = read_raw(spark, base, "products")
    run_time = p.groupBy("batch_name").agg(F.min("_sdc_batched_at").alias("_run_time"))
    runs = per_run(p, ["product_id"]).join(run_time, "batch_name", "inner")
    v = check_versions(runs, ["product_id"], PRODUCT_TRACKED, "batch_name", "_run_time")
    return v.select("product_id", *PRODUCT_TRACKED, "valid_from", "valid_to", "is_current")


def scd2_buyers_invalidate_deleted(spark: SparkSession, base: str) -> DataFrame:
    """Buyer history by change time where deletions close the open version."""
    b = read_raw(spark, base, "buyers")
    rows = latest(b, ["customer_id", "updated_at"], ["_sdc_sequence"])
    v = versions_with_deletes(rows, ["customer_id"], "updated_at", "is_deleted")
    return v.select("customer_id", "customer_zip_code_prefix", "customer_city", "customer_state",
                    "valid_from", "valid_to", "is_current")


def review_score_history(spark: SparkSession, base: str) -> DataFrame:
    """Ranges of equal review_score per review_id from the raw log."""
    r = (read_raw(spark, base, "order_reviews").filter(F.col("review_score").isNotNull())
         .groupBy("review_id", "updated_at").agg(F.max("review_score").alias("review_score")))
    v = value_ranges(r, ["review_id"], "updated_at", "review_score")
    return v.select("review_id", "review_score", "valid_from", "valid_to", "is_current",
                    F.col("first_review_score").alias("first_score"),
                    F.col("last_review_score").alias("last_score"))


def dim_geolocation_history(spark: SparkSession, base: str) -> DataFrame:
    """Versions of every zip prefix's current point, written as a table.

    Each load offers its latest point of a zip prefix; one that is newer than all
    points of earlier loads opens a version. Late, repeated and re-read points
    change nothing.
    """
    zip_code = "geolocation_zip_code_prefix"
    offered = latest(read_raw(spark, base, "geolocation"), [zip_code, "batch_name"],
                     ["updated_at", "_sdc_batched_at", "_sdc_sequence"])
    versions = timestamp_versions(offered, [zip_code], "updated_at", "batch_name")
    return materialise(spark, versions.select(
        C.md5_key(zip_code, utc_text("valid_from")).alias("id"), zip_code, "geolocation_lat", "geolocation_lng",
        "geolocation_city", "geolocation_state", "valid_from", "valid_to", "is_current"), "dim_geolocation_history")


def sales_as_sold(spark: SparkSession, base: str) -> DataFrame:
    """Sales lines with their product's category and weight as of the purchase.

    Every product version holds from its change to the next one, the first also
    before its change. So each line meets exactly one version of its product.
    """
    shop = Shop(spark, base)
    changes = Window.partitionBy("product_id").orderBy("updated_at")
    versions = latest(shop.raw("products"), ["product_id", "updated_at"], ["_sdc_sequence"]).select(
        "product_id", F.col("product_category_name").alias("category_as_sold"),
        F.col("product_weight_g").alias("weight_as_sold"),
        F.when(F.row_number().over(changes) > 1, F.col("updated_at")).alias("holds_from"),
        F.lead("updated_at").over(changes).alias("holds_to"),
        F.last("product_category_name").over(changes.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)).alias("category_now"))
    sold = F.col("order_purchase_timestamp")
    started = F.col("holds_from").isNull() | (F.col("holds_from") <= sold)
    ended = F.coalesce(F.col("holds_to") <= sold, F.lit(False))
    lines = shop.order_lines.withColumnRenamed("product_id", "sold_id")
    return lines.join(versions, (F.col("sold_id") == F.col("product_id")) & started & ~ended, "left").select(
        "order_id", "order_item_id", F.col("sold_id").alias("product_id"), "price", "category_as_sold",
        "weight_as_sold", "category_now",
        C.null_safe_changed("category_as_sold", "category_now").alias("recategorised"))


def order_snapshot(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """The cleaned order fact: one row per current order with its status ('unavailable'
    if NULL), delivery, number of lines, and summed prices and payments (NULL as 0)."""
    def summed(rows: DataFrame, keys, value: str, total: str) -> DataFrame:
        return current(rows, keys).groupBy("order_id").agg(F.count("*").alias(f"{total}_rows"), F.sum(value).alias(total))

    return (current(orders, KEYS["shop_orders"])
            .join(summed(lines, KEYS["order_items"], "price", "price_total"), "order_id", "left")
            .join(summed(payments, KEYS["order_payments"], "payment_value", "payment_total"), "order_id", "left")
            .select("order_id", F.coalesce(C.lower_trim("order_status"), F.lit("unavailable")).alias("order_status"),
                    F.col("order_delivered_customer_date").alias("delivered_at"),
                    F.coalesce("price_total_rows", F.lit(0)).cast("bigint").alias("line_count"),
                    *[F.coalesce(F.col(c).cast("decimal(22,2)"), C.zero_money()).alias(c) for c in ("price_total", "payment_total")]))


def line_movements(rows: DataFrame, keys, value: str, total: str, load: str) -> DataFrame:
    """What each load adds to an order's number of current rows (``<total>_rows``) and to
    their summed ``value`` (NULL as 0), taking back what replaced or deleted rows had added."""
    def live(version: str, amount: Column) -> Column:
        present = F.col(version).isNotNull() & ~F.coalesce(F.col(f"{version}.is_deleted"), F.lit(False))
        return F.when(present, F.coalesce(amount, F.lit(0))).otherwise(0)

    return current_over_runs(rows, keys, load).groupBy("order_id", load).agg(
        F.sum(live("now", F.lit(1)) - live("before", F.lit(1))).alias(f"{total}_rows"),
        F.sum(live("now", F.col(f"now.{value}")) - live("before", F.col(f"before.{value}"))).cast("decimal(22,2)").alias(total))


def replay_order_snapshots(orders: DataFrame, lines: DataFrame, payments: DataFrame, load: str = "batch_name") -> DataFrame:
    """History of :func:`order_snapshot` over all loads, as if it were rebuilt and compared after each.

    An order's fact only moves in loads that change one of its rows. So every
    load's changes are reduced to differences per order, whose running sums give
    the fact after each of them, in one pass for all loads.
    """
    own = current_over_runs(orders, KEYS["shop_orders"], load).select("order_id", load, F.struct(
        F.coalesce(C.lower_trim("now.order_status"), F.lit("unavailable")).alias("order_status"),
        F.col("now.order_delivered_customer_date").alias("delivered_at"),
        F.coalesce("now.is_deleted", F.lit(False)).alias("gone")).alias("own"))
    events = (own.unionByName(line_movements(lines, KEYS["order_items"], "price", "price_total", load), allowMissingColumns=True)
                 .unionByName(line_movements(payments, KEYS["order_payments"], "payment_value", "payment_total", load), allowMissingColumns=True)
                 .groupBy("order_id", load).agg(F.max("own").alias("own"), *[F.sum(c).alias(c) for c in ("price_total_rows", "price_total", "payment_total")]))
    in_order = Window.partitionBy("order_id").orderBy(load)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    own_now = F.last("own", ignorenulls=True).over(so_far)
    fact = events.select("order_id", load, own_now.alias("own"), *[
        F.coalesce(F.sum(c).over(so_far).cast(t), F.lit(0).cast(t)).alias(name) for c, name, t in (
            ("price_total_rows", "line_count", "bigint"), ("price_total", "price_total", "decimal(22,2)"), ("payment_total", "payment_total", "decimal(22,2)"))])
    present = F.col("own").isNotNull() & ~F.col("own.gone")
    values = F.when(present, F.struct("own.order_status", "own.delivered_at", "line_count", "price_total", "payment_total"))
    fact = fact.select("order_id", F.col(load).alias("opened_by"), values.alias("fact"))
    by_load = Window.partitionBy("order_id").orderBy("opened_by")
    changed = fact.withColumn("last", F.lag("fact").over(by_load)).filter(~F.col("fact").eqNullSafe(F.col("last")))
    return (changed.withColumn("closed_by", F.lead("opened_by").over(by_load)).filter("fact IS NOT NULL")
                   .select("order_id", "fact.*", "opened_by", "closed_by"))


def fact_order_history(spark: SparkSession, base: str) -> DataFrame:
    """History of the cleaned order fact over all loads; written as a table."""
    tables = [read_raw(spark, base, t) for t in ("shop_orders", "order_items", "order_payments")]
    return materialise(spark, replay_order_snapshots(*tables), "fact_order_history")


def revenue_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Revenue of each purchase month as it stood at every later month end.

    Late rows, corrections and deletions restate a month after it was reported.
    Every order's changes are booked in the month they became known, against the
    purchase month they concern, and running sums per purchase month give what a
    report would have shown. All months come from one pass over the logs.
    """
    orders, lines = (read_raw(spark, base, t).withColumn("known_month", C.utc_month("_sdc_batched_at")) for t in ("shop_orders", "order_items"))
    month = F.when(~F.coalesce(F.col("now.is_deleted"), F.lit(False)), C.utc_month("now.order_purchase_timestamp"))
    own = current_over_runs(orders, KEYS["shop_orders"], "known_month").select("order_id", "known_month", F.struct(month.alias("month")).alias("own"))
    events = (own.unionByName(line_movements(lines, KEYS["order_items"], "price", "gmv", "known_month"), allowMissingColumns=True)
                 .groupBy("order_id", "known_month").agg(F.max("own").alias("own"), F.sum("gmv_rows").alias("n"), F.sum("gmv").alias("gmv")))
    in_order = Window.partitionBy("order_id").orderBy("known_month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    state = F.struct(F.last("own", ignorenulls=True).over(so_far)["month"].alias("month"), F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("n"),
                     F.coalesce(F.sum("gmv").over(so_far).cast("decimal(22,2)"), C.zero_money()).alias("gmv"))
    moved = events.select("order_id", "known_month", state.alias("now")).withColumn("before", F.lag("now").over(in_order))
    back = F.struct(F.col("before.month").alias("month"), (-F.col("before.n")).alias("n"), (-F.col("before.gmv")).cast("decimal(22,2)").alias("gmv"))
    booked = (moved.select("known_month", F.inline(F.array("now", back))).filter("month IS NOT NULL")
                   .groupBy(F.col("month").alias("purchase_month"), "known_month").agg(F.sum("n").alias("n"), F.sum("gmv").alias("gmv")))
    # From here on there is a row per pair of months.
    latest_month = orders.select("known_month").union(lines.select("known_month")).agg(F.max("known_month").alias("last"))
    spans = C.with_scalars(booked.groupBy("purchase_month").agg(F.min("known_month").alias("first")), latest_month)
    grid = spans.select("purchase_month", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("known_month"))
    by_month = Window.partitionBy("purchase_month").orderBy("known_month")
    running = by_month.rowsBetween(Window.unboundedPreceding, 0)
    shown = (grid.join(booked, ["purchase_month", "known_month"], "left")
                 .select("purchase_month", "known_month", F.coalesce(F.sum("n").over(running), F.lit(0)).cast("bigint").alias("line_count"),
                         F.coalesce(F.sum("gmv").over(running).cast("decimal(22,2)"), C.zero_money()).alias("gmv"))
                 .withColumn("begun", F.max(F.col("line_count") > 0).over(running)).filter("begun").drop("begun"))
    return shown.withColumn("restated", (F.col("gmv") - F.lag("gmv").over(by_month)).cast("decimal(22,2)"))
