"""What a late first delivery does to repeat purchases, among comparable persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators.dedup import top_value
from mercato.plans.model import Shop


def adjusted_rates(persons: DataFrame, strata: list[str], outcome: str, repeats: str) -> DataFrame:
    """Rate of ``repeats`` per ``outcome``, plain and adjusted for ``strata``.

    Only strata that hold both outcomes are compared. Their rates are weighted by
    all persons of the stratum, so both outcomes are judged on the same mix.
    """
    groups = persons.groupBy(*strata, outcome).agg(F.count("*").alias("n"), F.count_if(repeats).alias("again"))
    both = groups.groupBy(*strata).agg(F.sum("n").alias("weight"), F.count("*").alias("outcomes")).filter("outcomes = 2")
    alike = F.lit(True)
    for c in strata:
        alike = alike & F.col(f"g.{c}").eqNullSafe(F.col(f"b.{c}"))
    compared = groups.alias("g").join(both.alias("b"), alike, "left").select("g.*", "b.weight")
    rate = F.col("again") / F.col("n")
    return compared.groupBy(outcome).agg(
        F.sum("n").alias("persons"), (F.sum("again") / F.sum("n")).alias("repeat_rate"),
        F.coalesce(F.sum(F.when(F.col("weight").isNotNull(), F.col("n"))), F.lit(0)).alias("compared_persons"),
        F.try_divide(F.sum(rate * F.col("weight")), F.sum("weight")).alias("adjusted_rate"))


def late_effect_on_repeat(spark: SparkSession, base: str) -> DataFrame:
    """Persons who buy again after a late and after a punctual first delivery.

    Persons are comparable if they live in the same state and their first order
    is of the same product category.
    """
    shop = Shop(spark, base)
    first = F.min(F.struct("order_purchase_timestamp", "order_id", "order_status", "customer_state",
                           F.col("order_delivered_customer_date").alias("delivered"), F.col("order_estimated_delivery_date").alias("estimated")))
    firsts = (shop.orders.join(shop.buyer_person, "customer_id").groupBy("customer_unique_id")
                  .agg(first.alias("first"), (F.count("*") > 1).alias("repeats")).select("repeats", "first.*")
                  .filter("order_status = 'delivered' AND delivered IS NOT NULL AND estimated IS NOT NULL"))
    lines = (shop.items.select("order_id", "product_id").join(firsts.select("order_id"), "order_id", "left_semi")
                 .join(shop.products.select("product_id", F.col("product_category_name").alias("category")), "product_id"))
    persons = firsts.join(top_value(lines, ["order_id"], "category"), "order_id", "left").withColumn(
        "outcome", F.when(F.col("delivered") > F.col("estimated"), "late").otherwise("on_time"))
    return adjusted_rates(persons, ["customer_state", "category"], "outcome", "repeats")
