"""Business reports over current lines, orders, payments, reviews, sellers and buyers.

Each report reduces lines to the grain it needs (per order, per seller and
order, per category and order) before joining lookups, so joins see
pre-aggregated rows and no line fans out against several reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.plans.model import Shop



def _category_or_unknown(shop: Shop, lines: DataFrame) -> DataFrame:
    """Add ``category``: English name, else original, else 'unknown' (also for
    products missing from the catalogue)."""
    return (lines.join(shop.product_category, "product_id", "left")
                 .withColumn("category", F.coalesce("category", F.lit("unknown"))))


def seller_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, delivered orders, late share and average review per seller."""
    shop = Shop(spark, base)
    lines = shop.order_lines.filter(F.col("order_status") == "delivered")
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    per_order = (lines.groupBy("seller_id", "order_id")
                      .agg(F.sum("price").alias("revenue"), F.max(late).alias("late")))
    sellers = shop.sellers.select("seller_id", C.upper_trim("seller_state").alias("seller_state"))
    return (per_order.join(shop.order_review, "order_id", "left")
                     .groupBy("seller_id")
                     .agg(F.count(F.lit(1)).alias("orders"),
                          F.coalesce(C.money_sum("revenue"), C.zero_money()).alias("revenue"),
                          F.count_if(F.coalesce("late", F.lit(False))).alias("late_orders"),
                          F.avg(F.col("review_score").cast("double")).alias("avg_review"))
                     .join(sellers, "seller_id", "left")
                     .select("seller_id", "seller_state", "orders", "revenue", "late_orders",
                             C.ratio("late_orders", "orders").alias("late_rate"), "avg_review"))


def _category_orders(shop: Shop) -> DataFrame:
    """Per (category, order): price sum, price count, freight sum."""
    lines = _category_or_unknown(shop, shop.order_lines)
    return (lines.groupBy("category", "order_id")
                 .agg(F.sum("price").alias("price_sum"), F.count("price").alias("price_n"),
                      F.sum("freight_value").alias("freight_sum")))


def category_performance(spark: SparkSession, base: str) -> DataFrame:
    """Orders, revenue, average price, freight as % of price and average review per category."""
    shop = Shop(spark, base)
    co = _category_orders(shop).join(shop.order_review, "order_id", "left")
    agg = co.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(C.money_sum("price_sum"), C.zero_money()).alias("revenue"),
        F.sum("price_n").alias("_n"),
        F.sum("freight_sum").alias("_freight"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review"))
    return agg.select(
        "category", "orders", "revenue",
        C.ratio("revenue", "_n").alias("avg_price"),
        (F.lit(100.0) * C.ratio("_freight", "revenue")).alias("freight_pct"),
        "avg_review")


def category_by_score(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue per category and review score (orders with a score)."""
    shop = Shop(spark, base)
    co = _category_orders(shop).join(shop.order_review, "order_id", "inner")
    return (co.filter(F.col("review_score").isNotNull())
              .groupBy("category", "review_score")
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.coalesce(C.money_sum("price_sum"), C.zero_money()).alias("revenue")))


def payment_behaviour(spark: SparkSession, base: str) -> DataFrame:
    """Payments, orders, total and average value per payment type and installments."""
    p = Shop(spark, base).payments.withColumn(
        "payment_type", F.coalesce(C.lower_trim("payment_type"), F.lit("not_defined")))
    return (p.groupBy("payment_type", "payment_installments")
             .agg(F.count(F.lit(1)).alias("payments"),
                  F.count_distinct("order_id").alias("orders"),
                  F.coalesce(C.money_sum("payment_value"), C.zero_money()).alias("total_value"),
                  F.avg(F.col("payment_value").cast("double")).alias("avg_value")))


def delivery_sla_by_seller_state(spark: SparkSession, base: str) -> DataFrame:
    """Average delivery days and overdue share per seller state (delivered orders)."""
    shop = Shop(spark, base)
    lines = shop.order_lines.filter((F.col("order_status") == "delivered")
                                    & F.col("order_delivered_customer_date").isNotNull())
    sellers = shop.sellers.select("seller_id", C.upper_trim("seller_state").alias("seller_state"))
    pairs = (lines.join(sellers, "seller_id", "left")
                  .withColumn("seller_state", F.coalesce("seller_state", F.lit("unknown")))
                  .select("order_id", "seller_state",
                          C.days_truncated("order_delivered_customer_date",
                                           "order_purchase_timestamp").alias("days"),
                          (F.col("order_delivered_customer_date")
                           > F.col("order_estimated_delivery_date")).alias("overdue"))
                  .distinct())
    return (pairs.groupBy("seller_state")
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.avg(F.col("days").cast("double")).alias("avg_days"),
                      F.count_if(F.coalesce("overdue", F.lit(False))).alias("overdue"))
                 .withColumn("overdue_pct", F.lit(100.0) * C.ratio("overdue", "orders")))


def geo_revenue_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Persons, orders, revenue, orders per person and average review per customer state."""
    shop = Shop(spark, base)
    per_order = (shop.order_lines.groupBy("order_id", "customer_id")
                     .agg(F.sum("price").alias("revenue")))
    rows = (per_order.join(shop.buyer_person, "customer_id", "left")
                     .join(shop.order_review, "order_id", "left")
                     .withColumn("customer_state", F.coalesce("customer_state", F.lit("unknown"))))
    return (rows.groupBy("customer_state")
                .agg(F.count_distinct("customer_unique_id").alias("customers"),
                     F.count(F.lit(1)).alias("orders"),
                     F.coalesce(C.money_sum("revenue"), C.zero_money()).alias("revenue"),
                     F.avg(F.col("review_score").cast("double")).alias("avg_review"))
                .select("customer_state", "customers", "orders", "revenue",
                        C.ratio("orders", "customers").alias("orders_per_customer"), "avg_review"))


def vip_customers(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top ``n`` persons by total payment with modal payment type, products and items.

    Totals are ranked first; the per-person detail (product set, modal type)
    is only built for the ``n`` winners.
    """
    shop = Shop(spark, base)
    person = shop.orders.select("order_id", "customer_id").join(
        shop.buyer_person.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    pay = shop.payments.join(person, "order_id", "inner")
    totals = (pay.groupBy("customer_unique_id").agg(C.money_sum("payment_value").alias("total_paid"))
                 .filter(F.col("total_paid").isNotNull()))
    top = (totals.orderBy(F.col("total_paid").desc(), F.col("customer_unique_id")).limit(n)
                 .withColumn("rank", F.row_number().over(
                     Window.orderBy(F.col("total_paid").desc(), F.col("customer_unique_id")))))
    top = F.broadcast(top)  # at most n rows
    types = (pay.join(top.select("customer_unique_id"), "customer_unique_id", "left_semi")
                .withColumn("t", C.lower_trim("payment_type")).filter(F.col("t").isNotNull())
                .groupBy("customer_unique_id", "t").agg(F.count(F.lit(1)).alias("c"))
                .groupBy("customer_unique_id")
                .agg(F.min_by("t", F.struct(-F.col("c"), F.col("t"))).alias("modal_type")))
    lines = (shop.items.join(person.join(top.select("customer_unique_id"), "customer_unique_id", "left_semi"),
                             "order_id", "inner")
                 .groupBy("customer_unique_id")
                 .agg(F.array_sort(F.collect_set("product_id")).alias("products"),
                      F.count(F.lit(1)).alias("items")))
    return (top.join(types, "customer_unique_id", "left").join(lines, "customer_unique_id", "left")
               .select(F.col("rank").cast("int"), "customer_unique_id", "total_paid", "modal_type",
                       F.coalesce("products", F.array().cast("array<string>")).alias("products"),
                       F.coalesce("items", F.lit(0).cast("bigint")).alias("items")))


def sales_by_time_part(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue by UTC hour, weekday and season of purchase."""
    shop = Shop(spark, base)
    rev = shop.items.groupBy("order_id").agg(F.sum("price").alias("revenue"))
    o = (shop.orders.select("order_id", "order_purchase_timestamp")
             .join(rev, "order_id", "left")
             .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(22,2)"))))
    ts = F.col("order_purchase_timestamp")
    day = C.utc_date(ts)
    parts = F.array(
        F.struct(F.lit("hour").alias("part"), C.utc_hour(ts).cast("string").alias("value")),
        F.struct(F.lit("weekday").alias("part"), F.date_format(day, "EEEE").alias("value")),
        F.struct(F.lit("season").alias("part"), C.season(F.month(day)).alias("value")))
    return (o.select("order_id", "revenue", F.explode(parts).alias("p"))
             .filter(F.col("p.value").isNotNull())
             .groupBy(F.col("p.part").alias("part"), F.col("p.value").alias("value"))
             .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(C.money_sum("revenue"), C.zero_money()).alias("revenue")))


def stage_durations(spark: SparkSession, base: str) -> DataFrame:
    """Approval hours, carrier handling days, delivery days and difference to estimate per order."""
    o = Shop(spark, base).current("shop_orders")
    return o.select(
        "order_id",
        C.hours_fraction("order_approved_at", "order_purchase_timestamp").alias("approval_hours"),
        C.days_floor("order_delivered_carrier_date", "order_approved_at").alias("carrier_days"),
        C.days_floor("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
        C.days_floor("order_estimated_delivery_date", "order_delivered_customer_date").alias("estimate_diff_days"))


def local_shipping_share(spark: SparkSession, base: str) -> DataFrame:
    """Same-state versus cross-state lines: count, freight and mean freight ratio."""
    shop = Shop(spark, base)
    sellers = shop.sellers.select("seller_id", C.upper_trim("seller_state").alias("s_state"))
    buyers = shop.buyers.select("customer_id", C.upper_trim("customer_state").alias("c_state"))
    lines = (shop.order_lines.join(sellers, "seller_id", "inner").join(buyers, "customer_id", "inner")
                 .filter(F.col("s_state").isNotNull() & F.col("c_state").isNotNull()))
    fr = F.when(F.col("price") > 0, C.ratio("freight_value", "price"))
    return (lines.groupBy((F.col("s_state") == F.col("c_state")).alias("local"))
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.coalesce(C.money_sum("freight_value"), C.zero_money()).alias("freight"),
                      F.avg(fr).alias("avg_freight_ratio")))


def freight_over_price(spark: SparkSession, base: str) -> DataFrame:
    """Order lines whose freight exceeds the item price."""
    i = Shop(spark, base).items
    return (i.filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull()
                     & (F.col("freight_value") > F.col("price")))
             .select("order_id", "order_item_id", "price", "freight_value",
                     C.ratio("freight_value", "price").alias("ratio")))


def top_categories(spark: SparkSession, base: str, start: str = "2017-01-01", end: str = "2018-08-01",
                   states: tuple[str, ...] = ("SP", "RJ", "MG"), n: int = 12) -> DataFrame:
    """Top ``n`` categories by GMV within a purchase-month range and a state filter."""
    shop = Shop(spark, base)
    month = C.utc_month("order_purchase_timestamp")
    lines = (shop.order_lines.filter(month.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
                 .join(shop.buyer_person.select("customer_id", "customer_state"), "customer_id", "inner")
                 .filter(F.col("customer_state").isin(list(states))))
    agg = (_category_or_unknown(shop, lines).groupBy("category")
           .agg(F.coalesce(C.money_sum("price"), C.zero_money()).alias("gmv"),
                F.count_distinct("order_id").alias("orders")))
    order = [F.col("gmv").desc(), F.col("category")]
    top = agg.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "category", "gmv", "orders")


def category_state_heatmap(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """GMV for each pair of the top ``n`` categories and top ``n`` customer states.

    The grid is the product of two ``n``-row top lists (n x n rows), so its
    size is fixed by ``n``, not by the data.
    """
    shop = Shop(spark, base)
    lines = (shop.order_lines.join(shop.buyer_person.select("customer_id", "customer_state"),
                                   "customer_id", "left")
                 .withColumn("customer_state", F.coalesce("customer_state", F.lit("unknown"))))
    pairs = (_category_or_unknown(shop, lines).groupBy("category", "customer_state")
             .agg(F.sum("price").alias("gmv")))

    def top(c):
        t = pairs.groupBy(c).agg(F.sum("gmv").alias("_t"))
        return t.orderBy(F.col("_t").desc_nulls_last(), F.col(c)).limit(n).select(c)

    # At most n states, carried as one array and exploded beside each top category.
    states = top("customer_state").agg(F.collect_list("customer_state").alias("_states"))
    grid = top("category").select("category", F.explode(C.scalars(states)[0]).alias("customer_state"))
    return (grid.join(pairs, ["category", "customer_state"], "left")
                .select("category", "customer_state",
                        F.coalesce(F.col("gmv").cast("decimal(22,2)"), C.zero_money()).alias("gmv")))


def gmv_trend_growth(spark: SparkSession, base: str, start: str = "2017-01-01",
                     end: str = "2018-08-01") -> DataFrame:
    """Monthly GMV of delivered orders in a window and growth from first to last month."""
    shop = Shop(spark, base)
    month = C.utc_month("order_purchase_timestamp")
    o = (shop.orders.filter(F.col("order_status") == "delivered")
             .select("order_id", month.alias("order_month"))
             .filter(F.col("order_month").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    rev = shop.items.groupBy("order_id").agg(F.sum("price").alias("gmv"))
    m = (o.join(rev, "order_id", "left").groupBy("order_month")
          .agg(F.coalesce(C.money_sum("gmv"), C.zero_money()).alias("gmv"), F.count(F.lit(1)).alias("orders")))
    ends = m.agg(F.min(F.struct("order_month", "gmv")).alias("_f"),
                 F.max(F.struct("order_month", "gmv")).alias("_l"))
    growth = F.lit(100.0) * (C.ratio("_l.gmv", "_f.gmv") - F.lit(1.0))
    return C.with_scalars(m, ends).select("order_month", "gmv", "orders", growth.alias("growth_pct"))


def mart_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """GMV and distinct orders per purchase month and product category."""
    shop = Shop(spark, base)
    lines = _category_or_unknown(shop, shop.order_lines).withColumn(
        "month", C.utc_month("order_purchase_timestamp"))
    return (lines.groupBy("month", "category")
                 .agg(F.coalesce(C.money_sum("price"), C.zero_money()).alias("gmv"),
                      F.count_distinct("order_id").alias("order_count")))


def approx_modal_category(spark: SparkSession, base: str) -> DataFrame:
    """Modal product category per order with an approximate top-count sketch."""
    shop = Shop(spark, base)
    cats = shop.products.select("product_id", "product_category_name")
    lines = (shop.items.join(cats, "product_id", "left")
                 .filter(F.col("product_category_name").isNotNull()))
    top = lines.groupBy("order_id").agg(
        F.expr("approx_top_k(product_category_name, 1)").alias("_top"))
    return top.select("order_id", F.col("_top")[0]["item"].alias("top_category"),
                      F.col("_top")[0]["count"].cast("bigint").alias("top_count"))


def gmv_month_state_category(spark: SparkSession, base: str) -> DataFrame:
    """GMV and lines per purchase month, customer state and product category
    together, the cube behind the dashboard's category filters."""
    shop = Shop(spark, base)
    lines = _category_or_unknown(shop, shop.order_lines.join(
        shop.buyer_person.select("customer_id", "customer_state"), "customer_id", "left"))
    return (lines.groupBy(C.utc_month("order_purchase_timestamp").alias("month"), "customer_state", "category")
                 .agg(F.coalesce(C.money_sum("price"), C.zero_money()).alias("gmv"), F.count("*").alias("n_items")))


def freight_by_items_trend(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of an order's freight on its number of items: do
    larger baskets ship dearer?"""
    orders = Shop(spark, base).order_lines.groupBy("order_id").agg(
        F.count("*").cast("double").alias("items"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast("double").alias("freight"))
    varied = F.min("items") < F.max("items")
    return orders.agg(F.count("*").alias("orders"), F.when(varied, F.regr_slope("freight", "items")).alias("slope"),
                      F.when(varied, F.regr_intercept("freight", "items")).alias("intercept"),
                      F.when(varied & (F.min("freight") < F.max("freight")),
                             F.pow(F.corr("freight", "items"), F.lit(2))).alias("r_squared"))


def seller_churn_risk(spark: SparkSession, base: str) -> DataFrame:
    """Months in which a seller's lines fell below half of their mean over the
    three months before, with the monthly revenue of those months. Months
    without lines count, so sellers who stopped selling show up."""
    shop = Shop(spark, base)
    sold = (shop.order_lines.groupBy("seller_id", C.utc_month("order_purchase_timestamp").alias("month"))
                .agg(F.count("*").alias("lines"), F.sum("price").alias("revenue")))
    last = shop.orders.agg(F.max(C.utc_month("order_purchase_timestamp")).alias("last"))
    months = C.with_scalars(sold.groupBy("seller_id").agg(F.min("month").alias("first")), last).select(
        "seller_id", "first", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    before = Window.partitionBy("seller_id").orderBy("month").rowsBetween(-3, -1)
    filled = months.join(sold, ["seller_id", "month"], "left").select(
        "seller_id", "month", "first", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))
    return (filled.withColumn("trailing_mean_lines", F.avg("lines").over(before))
                  .withColumn("revenue_at_risk", F.avg("revenue").over(before))
                  .filter((F.col("month") >= F.add_months("first", 3)) & (F.col("lines") * 2 < F.col("trailing_mean_lines")))
                  .select("seller_id", "month", "lines", "trailing_mean_lines", "revenue_at_risk"))


def category_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Categories bought together in one order, with support, confidence and lift.

    An order counts once for each of its distinct categories. Pairs are formed
    inside an order's category set, which the catalogue bounds, and are counted
    before any shuffle. The pair of a category with itself counts its orders.
    """
    shop = Shop(spark, base)
    baskets = (shop.order_lines.join(shop.product_category, "product_id").filter(F.col("category").isNotNull())
                   .groupBy("order_id").agg(F.collect_set("category").alias("held")))
    pairs = (baskets.select("held", F.explode("held").alias("category"))
                    .select("category", F.explode("held").alias("other_category"))
                    .groupBy("category", "other_category").agg(F.count("*").alias("orders_together")))
    alone = pairs.filter("category = other_category")
    orders = alone.select("category", F.col("orders_together").alias("a"))
    other_orders = alone.select("other_category", F.col("orders_together").alias("b"))
    together = pairs.filter("category <> other_category").join(orders, "category").join(other_orders, "other_category")
    n, both = F.col("n"), F.col("orders_together")
    return C.with_scalars(together, baskets.agg(F.count("*").alias("n"))).select(
        "category", "other_category", "orders_together", (both / n).alias("support"),
        (both / F.col("a")).alias("confidence"),
        (both.cast("double") * n / (F.col("a").cast("double") * F.col("b"))).alias("lift"))
