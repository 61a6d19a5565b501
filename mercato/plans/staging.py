"""Stage models: one row per business key out of the raw version log.

Stage tables keep every column unchanged (soft-deleted rows included) and
only pick the surviving version of each key with a total, deterministic order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators.dedup import CHANGE_ORDER, current, latest
from mercato.operators.stats import grouped_exact_quantiles
from mercato.plans.model import Shop
from mercato.sources.raw import SINGER_COLUMNS, read_raw


def stage_orders(spark: SparkSession, base: str) -> DataFrame:
    """One row per order_id: latest purchase time, then change time, then load sequence."""
    return latest(read_raw(spark, base, "shop_orders"), ["order_id"],
                  ["order_purchase_timestamp", *CHANGE_ORDER])


def stage_order_items(spark: SparkSession, base: str) -> DataFrame:
    """One row per (order_id, order_item_id); NULL item numbers group per order."""
    return latest(read_raw(spark, base, "order_items"), ["order_id", "order_item_id"])


def stage_order_payments(spark: SparkSession, base: str) -> DataFrame:
    """One row per (order_id, payment_sequential)."""
    return latest(read_raw(spark, base, "order_payments"), ["order_id", "payment_sequential"])


def stage_reviews(spark: SparkSession, base: str) -> DataFrame:
    """One row per review_id keeping the latest answer (a review_id shared by
    two orders keeps one of them)."""
    return latest(read_raw(spark, base, "order_reviews"), ["review_id"],
                  ["review_answer_timestamp", *CHANGE_ORDER])


def stage_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Latest buyer record per customer_id by load sequence; loader metadata dropped."""
    b = latest(read_raw(spark, base, "buyers"), ["customer_id"], ["_sdc_sequence", "updated_at"])
    return b.drop(*SINGER_COLUMNS)


def stage_products(spark: SparkSession, base: str) -> DataFrame:
    """One row per product_id, latest version (source spellings and sentinels kept)."""
    return latest(read_raw(spark, base, "products"), ["product_id"])


def conformed_locations(spark: SparkSession, base: str) -> DataFrame:
    """Buyer and seller locations: city lower-cased with white space tidied,
    state upper-cased and trimmed; soft-deleted records removed."""
    def tidy_city(c):
        t = F.lower(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")))
        return F.when(F.length(t) > 0, t)

    def tidy_state(c):
        t = F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))
        return F.when(F.length(t) > 0, t)

    b = current(read_raw(spark, base, "buyers"), ["customer_id"]).select(
        F.lit("buyer").alias("party"), F.col("customer_id").alias("party_id"),
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        tidy_city("customer_city").alias("city"), tidy_state("customer_state").alias("state"))
    s = current(read_raw(spark, base, "sellers"), ["seller_id"]).select(
        F.lit("seller").alias("party"), F.col("seller_id").alias("party_id"),
        F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        tidy_city("seller_city").alias("city"), tidy_state("seller_state").alias("state"))
    return b.unionByName(s)


# Plausible ranges of product attributes (inclusive); values outside become NULL.
PRODUCT_RANGES = {
    "product_name_lenght": (0, 100),
    "product_description_lenght": (0, 5000),
    "product_photos_qty": (0, 100),
    "product_weight_g": (0, 50000),
    "product_length_cm": (0, 200),
    "product_height_cm": (0, 200),
    "product_width_cm": (0, 200),
}
WEIGHT_SENTINEL = -999


def clean_numeric(c: str, lo=None, hi=None, sentinel=WEIGHT_SENTINEL):
    """NULL for the sentinel, negatives and values outside [lo, hi]; bounds
    apply whenever they are given (0 included)."""
    x = F.col(c)
    bad = (x == sentinel) | (x < 0)
    if lo is not None:
        bad = bad | (x < lo)
    if hi is not None:
        bad = bad | (x > hi)
    return F.when(~bad, x)


def clean_products(spark: SparkSession, base: str) -> DataFrame:
    """Current products with implausible sizes nulled, sizes median-filled,
    category mode-filled and flags for what was missing."""
    p = Shop(spark, base).products
    cleaned = p.select("product_id", C.blank_to_null("product_category_name").alias("product_category_name"),
                       *[clean_numeric(c, lo, hi).cast("double").alias(c)
                         for c, (lo, hi) in PRODUCT_RANGES.items()])
    sizes = list(PRODUCT_RANGES)
    # Exact medians of all sizes in one pass over the distributed value distribution, not one buffer.
    values = cleaned.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("size"), F.col(c).alias("value")) for c in sizes])).alias("s")).select("s.*")
    medians = grouped_exact_quantiles(values, "size", "value", [0.5]).agg(*[
        F.max(F.when(F.col("size") == c, F.col("q0"))).alias(f"_med_{c}") for c in sizes])
    mode = (cleaned.filter(F.col("product_category_name").isNotNull())
                   .groupBy("product_category_name").agg(F.count(F.lit(1)).alias("_n"))
                   .agg(F.min_by("product_category_name",
                                 F.struct(-F.col("_n"), F.col("product_category_name"))).alias("_mode")))
    return (C.with_scalars(cleaned, medians, mode).select(
        "product_id",
        F.coalesce("product_category_name", "_mode").alias("product_category_name"),
        *[F.coalesce(F.col(c), F.col(f"_med_{c}")).alias(c) for c in sizes],
        F.col("product_category_name").isNull().alias("category_was_missing"),
        F.col("product_weight_g").isNull().alias("weight_was_missing")))
