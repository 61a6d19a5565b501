"""The marketplace model: current versions of every raw table and the order frame.

``Shop`` wraps a folder of raw tables and exposes lazily planned DataFrames.
"Current" means the latest version per business key (latest ``updated_at``,
then greatest ``_sdc_sequence``, then greatest row), and keys whose current
version is soft-deleted are left out. Nothing here triggers a Spark job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators.dedup import latest, not_deleted
from mercato.sources.raw import KEYS, read_raw


class LatestVersions(str):
    """A folder whose tables hold the latest version of every key already, deleted ones included.

    Jobs take it like any folder of raw tables, but don't deduplicate again.
    """


class Shop:
    """Raw and current marketplace tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base, name)

    def latest(self, name: str) -> DataFrame:
        """Latest version per key, deleted versions kept."""
        return self.raw(name) if isinstance(self.base, LatestVersions) else latest(self.raw(name), KEYS[name])

    def current(self, name: str) -> DataFrame:
        """Latest version per key, keys whose latest version is deleted dropped."""
        return not_deleted(self.latest(name))

    # ---- current tables -------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        """Current orders with the status lower-cased and trimmed."""
        return self.current("shop_orders").withColumn("order_status", C.lower_trim("order_status"))

    @cached_property
    def items(self) -> DataFrame:
        return self.current("order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self.current("order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.current("order_reviews")

    @cached_property
    def buyers(self) -> DataFrame:
        return self.current("buyers")

    @cached_property
    def products(self) -> DataFrame:
        return self.current("products")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.current("sellers")

    @cached_property
    def translation(self) -> DataFrame:
        """Category dictionary: a static seed of a few dozen rows."""
        return self.raw("category_translation").select("product_category_name", "product_category_name_english")

    # ---- derived lookups -----------------------------------------------
    @cached_property
    def order_review(self) -> DataFrame:
        """One score per order: its current review with the latest answer
        (ties: greatest review_id)."""
        r = self.reviews
        best = F.max(F.struct("review_answer_timestamp", "review_id", "review_score"))
        return (r.groupBy("order_id").agg(best.alias("_r"))
                 .select("order_id", F.col("_r.review_score").alias("review_score")))

    @cached_property
    def buyer_person(self) -> DataFrame:
        """customer_id -> person and upper-trimmed state of the current buyer record."""
        return self.buyers.select("customer_id", "customer_unique_id",
                                  C.upper_trim("customer_state").alias("customer_state"))

    @cached_property
    def product_category(self) -> DataFrame:
        """product_id -> English category, else original name (NULL if neither)."""
        p = self.products.select("product_id", "product_category_name")
        return (p.join(self.translation, "product_category_name", "left")
                 .select("product_id", F.coalesce("product_category_name_english",
                                                    "product_category_name").alias("category")))

    @cached_property
    def order_lines(self) -> DataFrame:
        """Current lines inner-joined to their current order (lines of dropped
        orders go too). Order columns: status, purchase, delivery, estimate, customer."""
        o = self.orders.select("order_id", "customer_id", "order_status",
                               "order_purchase_timestamp", "order_delivered_customer_date",
                               "order_estimated_delivery_date")
        return self.items.join(o, "order_id", "inner")

    @cached_property
    def order_totals(self) -> DataFrame:
        """Per order with current lines: GMV (price sum, NULL as 0) and line count."""
        return (self.items.groupBy("order_id")
                    .agg(F.coalesce(C.money_sum("price"), F.lit(0).cast("decimal(22,2)")).alias("gmv"),
                         F.count(F.lit(1)).alias("n_items")))

    @cached_property
    def order_frame(self) -> DataFrame:
        """One row per current order that has a buyer record and a purchase time.

        Columns: order_id, order_status, customer_id, customer_unique_id,
        customer_state, order_purchase_timestamp, delivered, estimated,
        order_month, gmv, n_items, review_score, delivery_days, days_vs_estimate.
        """
        o = self.orders.filter(F.col("order_purchase_timestamp").isNotNull())
        zero = F.lit(0).cast("decimal(22,2)")
        return (o.join(self.buyer_person, "customer_id", "inner")
                 .join(self.order_totals, "order_id", "left")
                 .join(self.order_review, "order_id", "left")
                 .select(
                     "order_id", "order_status", "customer_id", "customer_unique_id",
                     "customer_state", "order_purchase_timestamp",
                     F.col("order_delivered_customer_date").alias("delivered"),
                     F.col("order_estimated_delivery_date").alias("estimated"),
                     C.utc_month("order_purchase_timestamp").alias("order_month"),
                     F.coalesce("gmv", zero).alias("gmv"),
                     F.coalesce("n_items", F.lit(0).cast("bigint")).alias("n_items"),
                     "review_score",
                     C.calendar_days("order_delivered_customer_date",
                                     "order_purchase_timestamp").alias("delivery_days"),
                     C.calendar_days("order_delivered_customer_date",
                                     "order_estimated_delivery_date").alias("days_vs_estimate")))


def person_summary(frame: DataFrame) -> DataFrame:
    """Per person: order count, first and last order (purchase time, then
    order_id), cohort month and last purchase."""
    first_last = F.struct("order_purchase_timestamp", "order_id")
    return (frame.groupBy("customer_unique_id")
                 .agg(F.count(F.lit(1)).alias("person_orders"),
                      F.min(first_last).alias("_first"),
                      F.max(first_last).alias("_last"),
                      F.min("order_month").alias("cohort_month")))


def enrich(frame: DataFrame) -> DataFrame:
    """Add the person's order count, cohort month and the flags
    ``is_repeat`` (not the person's first order, by purchase time then
    order_id) and ``has_next`` (not the person's last order).

    The per-person facts come from an aggregate joined back on the person, not
    from a window, so a person with a huge order history is combined map-side
    and the join can be split by adaptive skew handling. They cover the full
    history; month or state filters belong after this step.
    """
    s = person_summary(frame)
    return (frame.join(s, "customer_unique_id", "inner")
                 .withColumn("is_repeat", F.col("order_id") != F.col("_first.order_id"))
                 .withColumn("has_next", F.col("order_id") != F.col("_last.order_id"))
                 .drop("_first", "_last"))


def order_frame(spark: SparkSession, base: str) -> DataFrame:
    """Order-grain analytics frame (one row per order)."""
    f = Shop(spark, base).order_frame
    return f.select("order_id", "order_status", "order_month", "gmv", "n_items",
                    "customer_unique_id", "customer_state", "review_score",
                    "delivery_days", "days_vs_estimate")
