"""The late-delivery model, retrained for every month on what was known by then.

The model adds up evidence: each value of a feature shifts the log-odds of a late
delivery by how its own late rate differs from the overall rate. It needs nothing but
counts, and the counts known before a month are sums over earlier months. So one pass
over the orders trains the models of all months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.plans.ml import late_frame
from mercato.plans.model import Shop
from mercato.session import run_dir

# Orders of either label that a month's model needs.
LEAST_ORDERS = 10
# A value counts as if it had been seen this often at the overall rate besides, so rare values say little.
PRIOR_ORDERS = 50
# The feature that all orders share: its evidence is the overall rate.
OVERALL = "overall"


def feature_values() -> Column:
    """(feature, value) pairs of an order as known at purchase; numbers are put in steps."""
    values = {
        OVERALL: F.lit(""),
        "customer_state": F.col("customer_state"),
        "seller_state": F.col("seller_state"),
        "same_state": F.col("same_state"),
        "product_category": F.col("product_category"),
        "calendar_month": F.month("purchase_month"),
        "lead_days": F.floor(F.col("estimated_lead_days") / 3),
        "weight": F.floor(F.log2(F.col("total_weight_g") + 1)),
        "freight": F.floor(2 * F.log2(F.col("order_freight").cast("double") + 1)),
        "sellers": F.col("seller_count"),
    }
    return F.array(*[F.struct(F.lit(name).alias("feature"), F.coalesce(value.cast("string"), F.lit("none")).alias("value"))
                     for name, value in values.items()])


def monthly_models(orders: DataFrame) -> DataFrame:
    """Evidence (log-odds) per ``purchase_month``, feature and value.

    ``orders`` has ``purchase_month``, ``known_month`` (the month by whose end both
    purchase and delivery had happened), ``label`` and ``features``. A month's model rests on
    orders known in earlier months only. Months with too few of either label have none.
    """
    months = orders.agg(F.array_sort(F.collect_set("purchase_month")).alias("months"))
    counts = (orders.select("known_month", "label", F.explode("features").alias("f"))
                    .groupBy("known_month", "f.feature", "f.value").agg(F.count("*").alias("n"), F.sum("label").alias("late")))
    known = (C.with_scalars(counts, months)
              .withColumn("purchase_month", F.explode(F.filter("months", lambda m: m > F.col("known_month"))))
              .groupBy("purchase_month", "feature", "value").agg(F.sum("n").alias("n"), F.sum("late").alias("late")))
    overall = (known.filter(F.col("feature") == OVERALL)
                    .filter((F.col("late") >= LEAST_ORDERS) & (F.col("n") - F.col("late") >= LEAST_ORDERS))
                    .select("purchase_month", (F.col("late") / F.col("n")).alias("rate")))
    rate = (F.col("late") + PRIOR_ORDERS * F.col("rate")) / (F.col("n") + PRIOR_ORDERS)
    base = F.ln(F.col("rate") / (1 - F.col("rate")))
    evidence = F.when(F.col("feature") == OVERALL, base).otherwise(F.ln(rate / (1 - rate)) - base)
    return known.join(overall, "purchase_month").select("purchase_month", "feature", "value", "n", evidence.alias("evidence"))


def scores(orders: DataFrame, models: DataFrame) -> DataFrame:
    """Probability of late delivery by each order's own month's model. A value the model has not seen says nothing."""
    values = orders.select("order_id", "purchase_month", "label", F.explode("features").alias("f")).select("*", "f.*").drop("f")
    return (values.join(models.drop("n"), ["purchase_month", "feature", "value"])
                  .groupBy("order_id", "purchase_month", "label").agg(F.sum("evidence").alias("odds"))
                  .select("order_id", "purchase_month", "label", (1 / (1 + F.exp(-F.col("odds")))).alias("score")))


def monthly_precision(scored: DataFrame) -> DataFrame:
    """Average precision per month, with scores rounded to three digits, so a month has 1,001 of them at most."""
    counts = scored.groupBy("purchase_month", F.round("score", 3).alias("score")).agg(F.count("*").alias("n"), F.sum("label").alias("late"))
    month = Window.partitionBy("purchase_month")
    so_far = month.orderBy(F.desc("score"))
    term = F.try_divide(F.col("late"), F.sum("late").over(month)) * F.sum("late").over(so_far) / F.sum("n").over(so_far)
    return (counts.withColumn("term", term).groupBy("purchase_month")
                  .agg(F.sum("n").alias("orders"), F.sum("late").alias("late_orders"), F.sum("term").alias("average_precision")))


def backtest(orders: DataFrame, folder: str) -> DataFrame:
    """Write ``models`` by month, ``scores`` and ``average_precision`` below ``folder``; returns the scores."""
    spark = orders.sparkSession
    orders.write.parquet(f"{folder}/orders")
    orders = spark.read.parquet(f"{folder}/orders")
    monthly_models(orders).repartition("purchase_month").write.partitionBy("purchase_month").parquet(f"{folder}/models")
    models = spark.read.schema("feature string, value string, n long, evidence double, purchase_month date").parquet(f"{folder}/models")
    scores(orders, models).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    monthly_precision(scored).write.parquet(f"{folder}/average_precision")
    return scored


def late_model_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered order scored by a model that knew only what was known when its month began."""
    purchased, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    orders = (late_frame(Shop(spark, base)).withColumn("purchase_month", C.utc_month(purchased))
              .select("order_id", "purchase_month", C.utc_month(F.greatest(purchased, delivered)).alias("known_month"), "label",
                      feature_values().alias("features")))
    return backtest(orders, run_dir(spark, "late_model_backtest"))
