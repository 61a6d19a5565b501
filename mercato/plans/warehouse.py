"""Gold star schema: dimensions and facts.

Facts reduce payments and reviews to order grain before any join, so an order
with several payments or reviews never multiplies its lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators.dedup import CHANGE_ORDER, latest, top_value
from mercato.plans.model import Shop
from mercato.sources.raw import read_raw

AS_OF = dt.datetime(2018, 11, 1, tzinfo=dt.timezone.utc)


def _ts(value: dt.datetime):
    """Timestamp literal for a UTC instant, independent of the session zone."""
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


# ---- dimensions --------------------------------------------------------------
def dim_customers(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer_id from its current buyer record (deleted kept)."""
    b = Shop(spark, base).latest("buyers")
    return b.select(F.col("customer_id").alias("id"), "customer_unique_id",
                    F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
                    F.col("customer_city").alias("city"), F.col("customer_state").alias("state"),
                    "is_deleted")


def dim_products(spark: SparkSession, base: str) -> DataFrame:
    """Current, not-deleted products with the English category (fallback: original)."""
    shop = Shop(spark, base)
    return (shop.products.join(shop.translation, "product_category_name", "left")
                .select("product_id", "product_category_name",
                        F.coalesce("product_category_name_english", "product_category_name")
                        .alias("category_english"),
                        "product_weight_g", "product_length_cm", "product_height_cm",
                        "product_width_cm", "product_photos_qty"))


def collapse_geolocation(geo: DataFrame) -> DataFrame:
    """One point per zip prefix: latest change, then latest load, then load
    sequence, then greatest row."""
    return latest(geo, ["geolocation_zip_code_prefix"],
                  ["updated_at", "_sdc_batched_at", "_sdc_sequence"])


def dim_sellers(spark: SparkSession, base: str) -> DataFrame:
    """Current seller rows with the collapsed point of their zip prefix; the
    point's city is preferred when the zip matches."""
    shop = Shop(spark, base)
    geo = collapse_geolocation(shop.raw("geolocation")).select(
        F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"),
        F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"),
        F.col("geolocation_city").alias("geo_city"), F.col("geolocation_state").alias("geo_state"))
    s = shop.latest("sellers")
    return (s.join(geo, "seller_zip_code_prefix", "left")
             .select("seller_id", "seller_zip_code_prefix",
                     F.coalesce("geo_city", "seller_city").alias("city"), "seller_state",
                     "lat", "lng", "geo_city", "geo_state"))


def dim_location(spark: SparkSession, base: str) -> DataFrame:
    """Centroid, point count and most frequent city and state per zip prefix."""
    g = read_raw(spark, base, "geolocation").withColumn("_city", C.lower_trim("geolocation_city"))
    zip_ = "geolocation_zip_code_prefix"
    centre = g.groupBy(zip_).agg(F.avg("geolocation_lat").alias("lat"),
                                 F.avg("geolocation_lng").alias("lng"),
                                 F.count(F.lit(1)).alias("points"))
    city = top_value(g, [zip_], "_city", name="city").drop("city_count")
    state = top_value(g, [zip_], "geolocation_state", name="state").drop("state_count")
    return (centre.join(city, zip_, "left").join(state, zip_, "left")
                  .select(F.col(zip_).alias("zip_code_prefix"), "lat", "lng", "points", "city", "state"))


def dim_date(spark: SparkSession, base: str) -> DataFrame:
    """One row per calendar day from the first to the last UTC purchase date.

    The span is one row per day, bounded by the calendar, not by the data.
    """
    o = read_raw(spark, base, "shop_orders")
    d = C.utc_date("order_purchase_timestamp")
    span = o.agg(F.min(d).alias("lo"), F.max(d).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("full_date"))
    fd = F.col("full_date")
    return days.select(
        F.date_format(fd, "yyyyMMdd").cast("int").alias("date_key"), fd,
        F.year(fd).alias("year"), F.quarter(fd).alias("quarter"), F.month(fd).alias("month"),
        F.date_format(fd, "MMMM").alias("month_name"), C.sunday_week(fd).alias("week_of_year"),
        F.dayofmonth(fd).alias("day_of_month"), F.dayofweek(fd).alias("day_of_week"),
        F.date_format(fd, "EEEE").alias("day_name"), F.dayofweek(fd).isin(1, 7).alias("is_weekend"))


# ---- facts ------------------------------------------------------------------
def _fact_inputs(shop: Shop, orders: DataFrame | None = None):
    """Orders by latest purchase (deleted kept, as staged) unless given; lines and payments
    by latest version; lines without item, product or seller id dropped."""
    if orders is None:
        orders = latest(shop.raw("shop_orders"), ["order_id"], ["order_purchase_timestamp", *CHANGE_ORDER])
    lines = (shop.latest("order_items")
                 .filter(F.col("order_item_id").isNotNull() & F.col("product_id").isNotNull()
                         & F.col("seller_id").isNotNull()))
    return orders, lines, shop.latest("order_payments")


def last_payment(payments: DataFrame) -> DataFrame:
    """Each order's payment with the greatest payment_sequential."""
    return latest(payments.select("order_id", "payment_sequential", "payment_type",
                                  "payment_installments", "payment_value"),
                  ["order_id"], ["payment_sequential"])


def _fact_base(orders: DataFrame, lines: DataFrame, pay: DataFrame) -> DataFrame:
    line_cols = lines.select("order_id", "order_item_id", "product_id", "seller_id",
                             "shipping_limit_date", "price", "freight_value")
    return (orders.join(line_cols, "order_id", "left").join(pay, "order_id", "left")
                  .withColumn("has_no_items", F.col("order_item_id").isNull())
                  .withColumn("order_status", F.lower(F.coalesce("order_status", F.lit("unavailable"))))
                  .withColumn("price", F.when(F.col("price") > 0, F.col("price")))
                  .withColumn("freight_value", F.when(F.col("freight_value") >= 0, F.col("freight_value"))))


def build_fact_orders(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF, orders: DataFrame | None = None) -> DataFrame:
    """Line-grain order fact with defaulted status, validated money, the
    order's last payment and seven never-NULL quality flags as of ``as_of``.
    ``orders`` are staged orders, if they are written already."""
    orders, lines, payments = _fact_inputs(Shop(spark, base), orders)
    f = _fact_base(orders, lines, last_payment(payments)).withColumn(
        "payment_type", F.lower(F.coalesce("payment_type", F.lit("not_defined"))))
    purchase, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    flags = {
        "has_invalid_delivery_date": delivered < purchase,
        "is_overdue_delivery": (_ts(as_of) > F.col("order_estimated_delivery_date")) & delivered.isNull(),
        "is_high_value_product": F.col("price") > 10000,
        "has_missing_delivery_date": (F.col("order_status") == "delivered") & delivered.isNull(),
        "is_long_delivery": C.days_truncated(delivered, purchase) > 30,
        "has_missing_payment_info": (F.col("payment_type") == "not_defined") | F.col("payment_value").isNull(),
        "has_no_items": F.col("has_no_items"),
    }
    return f.select(
        F.col("order_id").alias("id"), "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value", "payment_sequential", "payment_type",
        "payment_installments", "payment_value",
        *[F.coalesce(cond, F.lit(False)).alias(name) for name, cond in flags.items()])


def fact_orders_last_payment(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Order fact that fixes each order's payment to its last attempt before
    joining, stamped with the cleaning time."""
    shop = Shop(spark, base)
    orders, lines, payments = _fact_inputs(shop)
    pay = last_payment(payments).withColumn(
        "payment_type", F.coalesce(C.lower_trim("payment_type"), F.lit("not_defined")))
    f = _fact_base(orders, lines, pay)
    return f.select(
        F.col("order_id").alias("id"), "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date", "order_item_id",
        "product_id", "seller_id", "price", "freight_value", "payment_sequential", "payment_type",
        "payment_installments", "payment_value",
        ((F.col("payment_type") == "not_defined") | F.col("payment_value").isNull()).alias(
            "has_missing_payment_info"),
        _ts(as_of).alias("cleaned_at"))


def fact_sales(spark: SparkSession, base: str) -> DataFrame:
    """Line-grain sales fact: order-level payment and review summaries, payment
    allocated to lines by line value, date key and late flag."""
    shop = Shop(spark, base)
    pay = (shop.payments.groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("payment_count"),
                    C.money_sum("payment_value").alias("total_payment"),
                    F.expr("listagg(DISTINCT lower(trim(payment_type)), ', ') "
                           "WITHIN GROUP (ORDER BY lower(trim(payment_type)))").alias("payment_types")))
    rev = (shop.reviews.groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("review_count"),
                    F.avg(F.col("review_score").cast("double")).alias("avg_review_score")))
    lines = (shop.items.join(shop.orders.select("order_id", "order_purchase_timestamp",
                                                "order_delivered_customer_date",
                                                "order_estimated_delivery_date"), "order_id", "inner")
                 .withColumn("line_total", (F.col("price") + F.col("freight_value")).cast("decimal(13,2)")))
    order_total = lines.groupBy("order_id").agg(F.sum("line_total").alias("_order_total"))
    share = F.when(F.col("_order_total") > 0,
                   F.col("total_payment").cast("double") * F.col("line_total").cast("double")
                   / F.col("_order_total").cast("double"))
    return (lines.join(order_total, "order_id", "left").join(pay, "order_id", "left")
                 .join(rev, "order_id", "left")
                 .select(C.md5_key("order_id", "order_item_id").alias("sales_key"), "order_id",
                         "order_item_id", "line_total",
                         "payment_count",
                         "total_payment", "payment_types", share.alias("allocated_payment"),
                         "review_count",
                         "avg_review_score",
                         F.date_format(C.utc_date("order_purchase_timestamp"), "yyyyMMdd").cast("int")
                         .alias("purchase_date_key"),
                         (F.col("order_delivered_customer_date")
                          > F.col("order_estimated_delivery_date")).alias("is_late")))


def fact_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Review fact at order grain for joining reviews to orders.

    One row per current order with at least one current review. The order's
    review is the one with the latest answer (ties: greatest review_id), the
    same rule every order-level review score uses. Columns: the review, its
    score, whether title and message hold text, creation and answer times,
    hours to answer, the number of current reviews on the order, the order's
    delivery time and whole UTC calendar days from delivery to review
    creation (NULL when the order is not delivered; negative when the review
    came first).
    """
    shop = Shop(spark, base)
    r = shop.reviews
    best = F.max(F.struct("review_answer_timestamp", "review_id", "review_score", "review_comment_title",
                          "review_comment_message", "review_creation_date"))
    per_order = (r.groupBy("order_id")
                  .agg(best.alias("_r"), F.count(F.lit(1)).alias("reviews_on_order")))
    orders = shop.orders.select("order_id", "order_status",
                                F.col("order_delivered_customer_date").alias("delivered_at"))
    created, answered = F.col("_r.review_creation_date"), F.col("_r.review_answer_timestamp")
    return (per_order.join(orders, "order_id", "inner")
                     .select("order_id", F.col("_r.review_id").alias("review_id"),
                             F.col("_r.review_score").alias("review_score"),
                             C.blank_to_null("_r.review_comment_title").isNotNull().alias("has_title"),
                             C.blank_to_null("_r.review_comment_message").isNotNull().alias("has_message"),
                             created.alias("review_creation_date"), answered.alias("review_answer_timestamp"),
                             C.hours_fraction(answered, created).alias("answer_hours"),
                             "reviews_on_order", "order_status", "delivered_at",
                             C.calendar_days(created, "delivered_at").alias("days_delivery_to_review")))
