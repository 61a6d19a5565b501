"""Quality gates over raw and current tables."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.functions.text import without_accents
from mercato.operators.dedup import top_value
from mercato.operators.quality import Check, any_null, coverage, run_checks, store_failures, unique_key_failures
from mercato.plans.business import mart_monthly_revenue
from mercato.plans.model import Shop
from mercato.session import materialise, run_dir
from mercato.sources.raw import SCHEMAS, read_raw

AS_OF = dt.datetime(2018, 11, 1, tzinfo=dt.timezone.utc)

# Business keys gated on the raw tables.
GATED_KEYS = [
    ("shop_orders", ["order_id"]),
    ("order_items", ["order_id", "order_item_id"]),
    ("order_payments", ["order_id", "payment_sequential"]),
    ("order_reviews", ["review_id"]),
    ("buyers", ["customer_id"]),
    ("products", ["product_id"]),
    ("sellers", ["seller_id"]),
]

# Accepted domains.
ORDER_STATUSES = ["approved", "canceled", "created", "delivered", "invoiced",
                  "processing", "shipped", "unavailable"]
PAYMENT_TYPES = ["boleto", "credit_card", "debit_card", "voucher", "not_defined"]
LAT_RANGE = (-33.75, 5.27)
LNG_RANGE = (-73.98, -34.79)


def dq_key_checks(spark: SparkSession, base: str, store: bool = True) -> DataFrame:
    """Unique and not-null checks of each raw table's key; failing rows stored per check."""
    folder = run_dir(spark, "dq_key_checks") if store else None
    parts = []
    for table, keys in GATED_KEYS:
        raw = read_raw(spark, base, table)
        key_txt = "+".join(keys)
        uname, nname = f"{table}.unique.{key_txt}", f"{table}.not_null.{key_txt}"
        dups = unique_key_failures(raw, keys)
        nulls = raw.filter(any_null(keys))
        if store:
            dups.write.mode("overwrite").parquet(os.path.join(folder, uname))
            nulls.write.mode("overwrite").parquet(os.path.join(folder, nname))
            dups = spark.read.parquet(os.path.join(folder, uname))
            nulls = spark.read.parquet(os.path.join(folder, nname))
        counts = C.with_scalars(dups.agg(F.count(F.lit(1)).alias("u")), nulls.agg(F.count(F.lit(1)).alias("n")))
        parts.append(counts.select(F.explode(F.array(
            F.struct(F.lit(uname).alias("check_name"), F.col("u").alias("failed_rows")),
            F.struct(F.lit(nname).alias("check_name"), F.col("n").alias("failed_rows")))).alias("r"))
            .select("r.check_name", F.lit(table).alias("table_name"), F.lit("error").alias("severity"),
                    F.col("r.failed_rows").cast("bigint").alias("failed_rows")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failed_rows") == 0)


# child table, fk, parent table, pk, severity
RELATIONS = [
    ("order_items", "order_id", "shop_orders", "order_id", "error"),
    ("order_items", "product_id", "products", "product_id", "warn"),
    ("order_items", "seller_id", "sellers", "seller_id", "warn"),
    ("order_payments", "order_id", "shop_orders", "order_id", "error"),
    ("order_reviews", "order_id", "shop_orders", "order_id", "error"),
    ("shop_orders", "customer_id", "buyers", "customer_id", "error"),
]


def dq_orphan_keys(spark: SparkSession, base: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key."""
    parts = []
    for child, fk, parent, pk, sev in RELATIONS:
        c = read_raw(spark, base, child).select(F.col(fk).alias("_k")).filter(F.col("_k").isNotNull())
        p = read_raw(spark, base, parent).select(F.col(pk).alias("_k")).distinct()
        orphans = c.join(p, "_k", "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("failed_rows"),
                                 F.count_distinct("_k").alias("distinct_orphans"))
                     .select(F.lit(f"{child}.{fk} -> {parent}.{pk}").alias("relation"),
                             F.lit(sev).alias("severity"), "failed_rows", "distinct_orphans"))
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failed_rows") == 0)


def dq_domain_checks(spark: SparkSession, base: str) -> DataFrame:
    """Accepted statuses and payment types, score range, coordinate box, zip
    pattern and product size ranges on the rows as landed."""
    per_table = [
        ("shop_orders", [Check("status_accepted",
                               C.lower_trim("order_status").isNotNull()
                               & ~C.lower_trim("order_status").isin(ORDER_STATUSES))]),
        ("order_payments", [Check("payment_type_accepted",
                                  C.lower_trim("payment_type").isNotNull()
                                  & ~C.lower_trim("payment_type").isin(PAYMENT_TYPES))]),
        ("order_reviews", [Check("review_score_range", ~F.col("review_score").between(1, 5))]),
        ("geolocation", [Check("lat_range", ~F.col("geolocation_lat").between(*LAT_RANGE)),
                         Check("lng_range", ~F.col("geolocation_lng").between(*LNG_RANGE))]),
        ("buyers", [Check("zip_pattern", ~F.col("customer_zip_code_prefix").cast("string").rlike(r"^\d{5}$"))]),
        ("products", [Check("weight_range", ~F.col("product_weight_g").between(0, 50000)),
                      Check("length_range", ~F.col("product_length_cm").between(0, 200))]),
    ]
    parts = [run_checks(read_raw(spark, base, t), checks, t) for t, checks in per_table]
    return reduce(DataFrame.unionByName, parts).select("check_name", "failed_rows", "passed")


def dq_business_rules(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Singular checks on current orders, counted in failing orders."""
    shop = Shop(spark, base)
    price = shop.items.groupBy("order_id").agg(F.sum("price").alias("_price"))
    paid = shop.payments.select("order_id").distinct().withColumn("_paid", F.lit(True))
    o = shop.orders.join(price, "order_id", "left").join(paid, "order_id", "left")
    purchase, approved = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    carrier, delivered = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    as_of_ts = F.timestamp_micros(F.lit(int(as_of.timestamp() * 1_000_000)))
    checks = [
        Check("delivered_has_date", (F.col("order_status") == "delivered") & delivered.isNull()),
        Check("no_future_purchase", purchase > as_of_ts),
        Check("high_value_has_payment", (F.col("_price") > 1000) & F.col("_paid").isNull()),
        Check("lead_time_non_negative", delivered < purchase),
        Check("timeline_invalid", F.coalesce(approved < purchase, F.lit(False))
              | F.coalesce(carrier < approved, F.lit(False)) | F.coalesce(delivered < carrier, F.lit(False))),
    ]
    return run_checks(o, checks).select("check_name", F.col("failed_rows").alias("failed_orders"), "passed")


def dq_reconcile_totals(spark: SparkSession, base: str) -> DataFrame:
    """Monthly GMV of the category mart against the line-level total per month."""
    shop = Shop(spark, base)
    fact = (shop.order_lines.groupBy(C.utc_month("order_purchase_timestamp").alias("month"))
                .agg(F.sum("price").alias("fact_gmv")))
    mart = mart_monthly_revenue(spark, base).groupBy("month").agg(F.sum("gmv").alias("mart_gmv"))
    zero = F.lit(0).cast("decimal(22,2)")
    return (fact.join(mart, "month", "full")
                .select("month", F.coalesce(F.col("fact_gmv").cast("decimal(22,2)"), zero).alias("fact_gmv"),
                        F.coalesce(F.col("mart_gmv").cast("decimal(22,2)"), zero).alias("mart_gmv"))
                .withColumn("difference", (F.col("mart_gmv") - F.col("fact_gmv")).cast("decimal(23,2)"))
                .withColumn("passed", F.col("difference") == 0))


TYPED_COLUMNS = [("shop_orders", c) for c in (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date")] + [
    ("order_items", "price"), ("order_items", "freight_value"), ("order_payments", "payment_value")]


def latest_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row: the last purchase month with lines, its share of lines without a
    price and mean order value, and the range of both over all earlier months."""
    per_order = (items.join(orders.select("order_id", C.utc_month("order_purchase_timestamp").alias("month")), "order_id")
                      .filter(F.col("month").isNotNull()).groupBy("month", "order_id")
                      .agg(F.count("*").alias("lines"), F.count("price").alias("priced"),
                           F.coalesce(C.money_sum("price"), C.zero_money()).alias("value")))
    months = per_order.groupBy("month").agg(
        (F.sum(F.col("lines") - F.col("priced")) / F.sum("lines")).alias("null_rate"),
        (F.sum("value").cast("double") / F.count("*")).alias("mean_value"))
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # one row per month
    ranges = months.select("month", "null_rate", "mean_value", F.max("null_rate").over(earlier).alias("highest_rate"),
                           F.min("mean_value").over(earlier).alias("lowest_mean"),
                           F.max("mean_value").over(earlier).alias("highest_mean"))
    return ranges.agg(F.max(F.struct(*ranges.columns)).alias("m")).select("m.*")


def gold_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Checks of the current sales data: rules for some rows only, column pairs,
    declared types, and the last month against its history.

    The failing rows of each check are stored below the shared folder.
    """
    shop = Shop(spark, base)
    tables = {name: shop.current(name) for name in ("shop_orders", "order_items", "order_payments")}
    types = spark.createDataFrame(
        [(t, c, SCHEMAS[t][c].dataType.simpleString(), tables[t].schema[c].dataType.simpleString()) for t, c in TYPED_COLUMNS],
        "table_name string, column_name string, declared string, found string")
    orders, items, payments = (materialise(spark, df, "gold_quality_report", name) for name, df in tables.items())
    bought, approved, delivered = map(F.col, ("order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date"))
    month = materialise(spark, latest_month(orders, items), "gold_quality_report", "latest_month")
    checks = [
        (orders, [Check("delivered_after_purchase", ~F.coalesce(delivered > bought, F.lit(False)), applies=delivered.isNotNull()),
                  Check("approved_from_purchase", ~F.coalesce(approved >= bought, F.lit(False)), applies=approved.isNotNull())]),
        (payments, [Check("payment_not_negative", F.col("payment_value") < 0, applies=F.col("payment_value").isNotNull())]),
        (items, [Check("product_known", F.col("product_id").isNull(), applies=F.col("order_item_id").isNotNull())]),
        (types, [Check("declared_types", F.col("declared") != F.col("found"))]),
        (month, [Check("price_null_rate", F.col("null_rate") > F.col("highest_rate")),
                 Check("mean_order_value", ~F.col("mean_value").between(F.col("lowest_mean"), F.col("highest_mean")))]),
    ]
    failures = run_dir(spark, "gold_quality_report")
    for df, of_table in checks:
        store_failures(df, of_table, failures)
    return reduce(DataFrame.unionByName, [coverage(df, of_table) for df, of_table in checks])


def address_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Buyers and sellers whose city or state contradicts their zip prefix, with the place to correct it to.

    A prefix's place is the most frequent city and state among its distinct
    points (ties: the smallest). Spellings that differ in case, accents or white
    space only are the same city. A prefix without points contradicts nothing.
    """
    def plain_city(c: str) -> Column:
        city = F.trim(F.regexp_replace(without_accents(F.col(c)), r"\s+", " "))
        return F.when(city != "", city)

    def plain_state(c: str) -> Column:
        state = C.upper_trim(c)
        return F.when(state != "", state)

    shop = Shop(spark, base)
    point = ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"]
    places = shop.raw("geolocation").select(*point).distinct().select(
        F.col("geolocation_zip_code_prefix").alias("zip"), plain_city("geolocation_city").alias("zip_city"), plain_state("geolocation_state").alias("zip_state"))
    cities, states = (top_value(places, ["zip"], c).select("zip", c) for c in ("zip_city", "zip_state"))

    def parties(rows: DataFrame, party: str, key: str, prefix: str) -> DataFrame:
        return rows.select(F.lit(party).alias("party"), F.col(key).alias("party_id"), F.col(f"{prefix}_zip_code_prefix").alias("zip"),
                           F.col(f"{prefix}_city").alias("city"), F.col(f"{prefix}_state").alias("state"))

    both = parties(shop.buyers, "buyer", "customer_id", "customer").unionByName(parties(shop.sellers, "seller", "seller_id", "seller"))
    checked = (both.withColumn("own_city", plain_city("city")).join(cities, "zip", "left").join(states, "zip", "left")
                   .withColumn("city_differs", F.col("zip_city").isNotNull() & ~F.col("own_city").eqNullSafe(F.col("zip_city")))
                   .withColumn("state_differs", F.col("zip_state").isNotNull() & ~plain_state("state").eqNullSafe(F.col("zip_state"))))
    return checked.filter("city_differs OR state_differs").select(
        "party", "party_id", "city", "state", "zip_city", "zip_state", "city_differs", "state_differs")
