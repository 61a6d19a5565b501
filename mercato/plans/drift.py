"""How far each month's orders differ from all earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.plans.model import Shop


def drift(values: DataFrame, measured: tuple[str, ...] = ()) -> DataFrame:
    """Compare every month's values with those of all earlier months together.

    ``values`` has ``purchase_month``, ``feature``, ``value`` (text, NULL a value of
    its own) and, for the ``measured`` features, ``number``. Their drift is the
    largest gap between both cumulative distributions; that of others is half the sum of
    the differences between the shares of their values. Months with nothing before them
    are left out.

    Rows are counted per value first. What follows grows with distinct values and
    months, not with rows.
    """
    counts = values.groupBy("feature", "purchase_month", "value", "number").agg(F.count("*").alias("n"))
    months = counts.agg(F.array_sort(F.collect_set("purchase_month")).alias("months"))
    # Every count belongs to its own month and to the past of all later ones.
    seen_from = F.filter("months", lambda m: m >= F.col("purchase_month"))
    own = F.col("month") == F.col("purchase_month")
    sides = (C.with_scalars(counts, months).withColumn("month", F.explode(seen_from))
              .groupBy("feature", "month", "value", "number")
              .agg(F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias("now"),
                   F.coalesce(F.sum(F.when(~own, F.col("n"))), F.lit(0)).alias("before")))
    month = Window.partitionBy("feature", "month")
    up_to = month.orderBy("number").rangeBetween(Window.unboundedPreceding, 0)

    def gap(window) -> Column:
        return F.abs(F.try_divide(F.sum("now").over(window), F.sum("now").over(month))
                     - F.try_divide(F.sum("before").over(window), F.sum("before").over(month)))

    share_gap = F.abs(F.try_divide(F.col("now"), F.sum("now").over(month)) - F.try_divide(F.col("before"), F.sum("before").over(month)))
    gaps = sides.select("feature", "month", "now", "before", share_gap.alias("share_gap"), gap(up_to).alias("curve_gap"))
    return (gaps.groupBy(F.col("month").alias("purchase_month"), "feature")
                .agg(F.sum("now").alias("month_values"), F.sum("before").alias("earlier_values"),
                     F.when(F.col("feature").isin(*measured), F.max("curve_gap")).otherwise(F.sum("share_gap") / 2).alias("drift"))
                .filter((F.col("month_values") > 0) & (F.col("earlier_values") > 0)))


def order_drift(spark: SparkSession, base: str) -> DataFrame:
    """Drift of what the late-delivery model relies on: buyer state, category, freight and the label."""
    shop = Shop(spark, base)
    month = C.utc_month("order_purchase_timestamp").alias("purchase_month")
    number = F.lit(None).cast("decimal(12,2)")
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    finished = (F.col("order_status") == "delivered") & delivered.isNotNull() & estimated.isNotNull()

    def feature(name: str, value, number=number):
        return F.struct(F.lit(name).alias("feature"), value.cast("string").alias("value"), number.alias("number"))

    orders = shop.orders.join(shop.buyer_person, "customer_id", "left").select(month, F.explode(F.array_compact(F.array(
        feature("customer_state", F.col("customer_state")),
        F.when(finished, feature("late", delivered > estimated))))).alias("v"))
    stored = shop.products.select("product_id", "product_category_name")
    lines = shop.order_lines.join(stored, "product_id", "left").select(month, F.explode(F.array_compact(F.array(
        feature("product_category", F.col("product_category_name")),
        F.when(F.col("freight_value").isNotNull(), feature("freight_value", F.lit(None), F.col("freight_value")))))).alias("v"))
    return drift(orders.unionByName(lines).select("purchase_month", "v.*"), measured=("freight_value",))
