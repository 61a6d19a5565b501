"""Further dashboard and analysis reports: distributions, rankings, a named
metric registry, unit economics and diagnosis gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators.ranking import rank_within
from mercato.plans.model import Shop, enrich


def _share(df: DataFrame, count: str = "count") -> DataFrame:
    """Add share of the total of ``count`` over a small aggregate."""
    total = df.agg(F.sum(count).alias("_total"))
    return C.with_scalars(df, total).withColumn("share", C.ratio(count, "_total")).drop("_total")


def order_status_share(spark: SparkSession, base: str) -> DataFrame:
    """Orders per lower-cased, trimmed status with the share of all orders."""
    o = Shop(spark, base).orders
    return _share(o.groupBy("order_status").agg(F.count(F.lit(1)).alias("count")))


def review_score_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Orders per review score (one current review per order) with shares."""
    f = Shop(spark, base).order_frame.filter(F.col("review_score").isNotNull())
    return _share(f.groupBy("review_score").agg(F.count(F.lit(1)).alias("count")))


def payment_distributions(spark: SparkSession, base: str) -> DataFrame:
    """Share of payments by sequence number, type and installments, in long form."""
    p = Shop(spark, base).payments.withColumn(
        "payment_type", F.coalesce(C.lower_trim("payment_type"), F.lit("not_defined")))
    parts = F.array(
        F.struct(F.lit("payment_sequential").alias("attribute"), F.col("payment_sequential").cast("string").alias("value")),
        F.struct(F.lit("payment_type").alias("attribute"), F.col("payment_type").alias("value")),
        F.struct(F.lit("payment_installments").alias("attribute"),
                 F.col("payment_installments").cast("string").alias("value")))
    counts = (p.select(F.explode(parts).alias("a")).groupBy("a.attribute", "a.value")
               .agg(F.count(F.lit(1)).alias("count")))
    totals = counts.groupBy("attribute").agg(F.sum("count").alias("_t"))
    return counts.join(F.broadcast(totals), "attribute").withColumn("share", C.ratio("count", "_t")).drop("_t")


def sales_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Orders, revenue and freight per customer state and per customer city."""
    shop = Shop(spark, base)
    lines = shop.order_lines.join(
        shop.buyers.select("customer_id", C.upper_trim("customer_state").alias("state"),
                           C.lower_trim("customer_city").alias("city")), "customer_id", "left")
    levels = F.array(F.struct(F.lit("state").alias("level"), F.col("state").alias("place")),
                     F.struct(F.lit("city").alias("level"), F.col("city").alias("place")))
    return (lines.select("order_id", "price", "freight_value", F.explode(levels).alias("l"))
                 .groupBy("l.level", "l.place")
                 .agg(F.count_distinct("order_id").alias("orders"),
                      F.coalesce(C.money_sum("price"), C.zero_money()).alias("revenue"),
                      F.coalesce(C.money_sum("freight_value"), C.zero_money()).alias("freight")))


def yearly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, freight and freight ratio per UTC purchase year."""
    lines = Shop(spark, base).order_lines.withColumn("year", F.year(C.utc_date("order_purchase_timestamp")))
    return (lines.groupBy("year")
                 .agg(F.coalesce(C.money_sum("price"), C.zero_money()).alias("revenue"),
                      F.coalesce(C.money_sum("freight_value"), C.zero_money()).alias("freight"),
                      F.count_distinct("order_id").alias("orders"))
                 .withColumn("freight_ratio", C.ratio("freight", "revenue")))


def seller_revenue_top(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top ``n`` sellers, seller states and seller cities by line revenue."""
    shop = Shop(spark, base)
    sellers = shop.sellers.select("seller_id", C.upper_trim("seller_state").alias("state"),
                                  C.lower_trim("seller_city").alias("city"))
    lines = shop.order_lines.join(sellers, "seller_id", "left")
    levels = F.array(F.struct(F.lit("seller").alias("level"), F.col("seller_id").alias("name")),
                     F.struct(F.lit("state").alias("level"), F.col("state").alias("name")),
                     F.struct(F.lit("city").alias("level"), F.col("city").alias("name")))
    agg = (lines.select("price", F.explode(levels).alias("l")).groupBy("l.level", "l.name")
                .agg(F.coalesce(C.money_sum("price"), C.zero_money()).alias("revenue")))
    order = [F.col("revenue").desc(), F.col("name").asc_nulls_last()]
    return reduce(DataFrame.unionByName, [_top(agg.filter(F.col("level") == lv), order, n)
                                          for lv in ["seller", "state", "city"]])


def _top(df: DataFrame, order, n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with their 1-based rank.

    Sort-then-limit is planned as a per-partition top ``n`` merged at the
    end, so no task ever sorts the whole input; the rank window only sees
    the ``n`` survivors.
    """
    return df.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def category_extremes(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` most and least ordered product categories by line count."""
    shop = Shop(spark, base)
    lines = shop.order_lines.join(shop.product_category, "product_id", "left").withColumn(
        "category", F.coalesce("category", F.lit("unknown")))
    agg = lines.groupBy("category").agg(F.count(F.lit(1)).alias("lines"))
    top = _top(agg.withColumn("end", F.lit("top")), [F.col("lines").desc(), F.col("category")], n)
    bottom = _top(agg.withColumn("end", F.lit("bottom")), [F.col("lines").asc(), F.col("category")], n)
    return top.unionByName(bottom)


def review_composition(spark: SparkSession, base: str) -> DataFrame:
    """Share of each review score within on-time and late delivered orders."""
    f = Shop(spark, base).order_frame.filter(
        (F.col("order_status") == "delivered") & F.col("delivered").isNotNull()
        & F.col("estimated").isNotNull() & F.col("review_score").isNotNull())
    f = f.withColumn("outcome", F.when(F.col("delivered") > F.col("estimated"), "late").otherwise("on_time"))
    counts = f.groupBy("outcome", "review_score").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("outcome").agg(F.sum("count").alias("_t"))
    return counts.join(F.broadcast(totals), "outcome").withColumn("share", C.ratio("count", "_t")).drop("_t")


# Named metrics over the order frame, which has one row per order; each is an aggregate expression.
def metric_registry() -> dict[str, Column]:
    delivered = F.col("order_status") == "delivered"
    dve = F.col("days_vs_estimate")
    return {
        "gmv_total": F.coalesce(C.money_sum("gmv"), C.zero_money()),
        "order_count": F.count("*"),
        "aov": F.try_divide(F.sum(F.col("gmv").cast("double")), F.count("*").cast("double")),
        "avg_review": F.avg(F.col("review_score").cast("double")),
        "avg_lead_days": F.avg(F.col("delivery_days").cast("double")),
        "on_time_rate": F.avg(F.when(delivered & dve.isNotNull(), (dve <= 0).cast("double"))),
        "late_rate": F.avg(F.when(delivered & dve.isNotNull(), (dve > 0).cast("double"))),
        "reorder_rate": F.avg(F.col("has_next").cast("double")),
        "repeat_order_share": F.avg(F.col("is_repeat").cast("double")),
        "customer_count": F.count_distinct("customer_unique_id"),
        "repeat_customer_rate": F.try_divide(
            F.count_distinct(F.when(F.col("person_orders") >= 2, F.col("customer_unique_id"))).cast("double"),
            F.count_distinct("customer_unique_id").cast("double")),
        "items": F.sum("n_items"),
    }


def metric_table(spark: SparkSession, base: str, names=None, by=("order_month",)) -> DataFrame:
    """Named metrics grouped by the given order-frame dimensions."""
    reg = metric_registry()
    names = list(names or reg)
    e = enrich(Shop(spark, base).order_frame)
    return e.groupBy(*by).agg(*[reg[n].alias(n) for n in names])


def metrics_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Every named metric per customer state."""
    return metric_table(spark, base, by=("customer_state",))


def unit_economics(spark: SparkSession, base: str, spend: float = 50_000.0, target_cac: float = 25.0,
                   uplift_pp: float = 1.0) -> DataFrame:
    """Acquisition cost scenario from the headline KPIs: CAC for a marketing
    spend, customers needed at a target CAC, and GMV gained by lifting the
    repeat rate by ``uplift_pp`` points."""
    from mercato.plans.metrics import headline_kpis
    k = headline_kpis(spark, base)
    return k.select(
        F.lit(spend).alias("spend"),
        F.try_divide(F.lit(spend), F.col("customers").cast("double")).alias("cac"),
        F.lit(spend / target_cac).alias("customers_at_target_cac"),
        (F.col("customers") * F.lit(uplift_pp / 100.0) * F.col("aov")).alias("gmv_from_repeat_uplift"),
        "aov", "repeat_rate")


def diagnosis_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Reorder-rate gap between on-time and late orders, and between promoters and detractors."""
    e = enrich(Shop(spark, base).order_frame)
    dve = F.col("days_vs_estimate")
    s = F.col("review_score")
    return e.agg(
        F.avg(F.when(dve <= 0, F.col("has_next").cast("double"))).alias("reorder_on_time"),
        F.avg(F.when(dve > 0, F.col("has_next").cast("double"))).alias("reorder_late"),
        F.avg(F.when(s >= 4, F.col("has_next").cast("double"))).alias("reorder_promoter"),
        F.avg(F.when(s <= 2, F.col("has_next").cast("double"))).alias("reorder_detractor"),
    ).select("*", (F.col("reorder_on_time") - F.col("reorder_late")).alias("delivery_gap"),
             (F.col("reorder_promoter") - F.col("reorder_detractor")).alias("review_gap"))


def repeat_gmv_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of GMV from repeat orders and the mean monthly repeat-order share."""
    e = enrich(Shop(spark, base).order_frame)
    monthly = e.groupBy("order_month").agg(F.avg(F.col("is_repeat").cast("double")).alias("m"))
    total = e.agg(C.ratio(F.sum(F.when(F.col("is_repeat"), F.col("gmv"))), F.sum("gmv")).alias("repeat_gmv_share"))
    return C.with_scalars(total, monthly.agg(F.avg("m").alias("mean_monthly_repeat_share")))


def monthly_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Every named metric per purchase month."""
    return metric_table(spark, base, by=("order_month",))


def seller_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Per seller: orders, cancellation share, delivered orders, on-time rate,
    mean review, delivered revenue and the revenue rank inside the seller state.

    Orders are the current orders holding at least one current line of the
    seller. On time means delivered on or before the estimated calendar day
    (delivered orders with both dates). The mean review is the order-level
    score over the seller's orders that have one. Rank 1 is the highest
    revenue in the (upper-cased, trimmed) seller state, ties by seller_id.
    """
    shop = Shop(spark, base)
    per_order = (shop.order_lines.groupBy("seller_id", "order_id")
                     .agg(F.max("order_status").alias("status"),
                          F.sum("price").alias("revenue"),
                          F.max(C.calendar_days("order_delivered_customer_date",
                                                "order_estimated_delivery_date")).alias("vs_estimate")))
    delivered = F.col("status") == "delivered"
    timed = delivered & F.col("vs_estimate").isNotNull()
    per_seller = (per_order.join(shop.order_review, "order_id", "left")
                  .groupBy("seller_id")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.count_if(F.col("status") == "canceled").alias("canceled_orders"),
                       F.count_if(delivered).alias("delivered_orders"),
                       F.avg(F.when(timed, (F.col("vs_estimate") <= 0).cast("double"))).alias("on_time_rate"),
                       F.avg(F.col("review_score").cast("double")).alias("avg_review"),
                       F.coalesce(C.money_sum(F.when(delivered, F.col("revenue"))), C.zero_money())
                       .alias("revenue")))
    sellers = shop.sellers.select("seller_id", C.upper_trim("seller_state").alias("seller_state"))
    scored = (per_seller.join(sellers, "seller_id", "left")
                        .withColumn("_neg_revenue", -F.col("revenue")))
    ranked = rank_within(scored, ["seller_state"], ["_neg_revenue", "seller_id"], "state_rank")
    return ranked.select("seller_id", "seller_state", "orders", "canceled_orders",
                         C.ratio("canceled_orders", "orders").alias("cancel_share"),
                         "delivered_orders", "on_time_rate", "avg_review", "revenue", "state_rank")


def basket_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Orders by basket size, measured as lines, distinct products and
    distinct sellers per order, with each size's share and the share of
    orders with two or more (multi-line, multi-product, multi-seller).

    Covers current orders with at least one current line; sizes are exact
    counts, not capped buckets.
    """
    shop = Shop(spark, base)
    per_order = (shop.order_lines.groupBy("order_id")
                     .agg(F.count(F.lit(1)).alias("lines"),
                          F.count_distinct("product_id").alias("products"),
                          F.count_distinct("seller_id").alias("sellers")))
    long = per_order.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("size"))
        for m in ["lines", "products", "sellers"]])).alias("m")).select("m.*")
    counts = long.groupBy("measure", "size").agg(F.count(F.lit(1)).alias("orders"))
    totals = counts.groupBy("measure").agg(F.sum("orders").alias("_all"),
                                           F.sum(F.when(F.col("size") >= 2, F.col("orders")).otherwise(0))
                                           .alias("_multi"))
    return (counts.join(totals, "measure")
                  .select("measure", "size", "orders", C.ratio("orders", "_all").alias("share"),
                          C.ratio("_multi", "_all").alias("multi_share")))


def review_response_lag(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of whole hours from review creation to answer, per review score.

    One row per (review_score, lag_hours) over current reviews with both
    times: reviews, share within the score and cumulative share up to that
    hour. Lags are floored to the hour (an answer before creation gives a
    negative hour). Counting per hour first keeps the per-score step to one
    row per distinct hour, however many reviews a score holds.
    """
    r = Shop(spark, base).reviews.filter(F.col("review_creation_date").isNotNull()
                                         & F.col("review_answer_timestamp").isNotNull())
    lag = F.floor(C.hours_fraction("review_answer_timestamp", "review_creation_date")).cast("bigint")
    counts = (r.groupBy("review_score", lag.alias("lag_hours"))
               .agg(F.count(F.lit(1)).alias("reviews")))
    w = Window.partitionBy("review_score")
    return counts.select("review_score", "lag_hours", "reviews",
                         C.ratio("reviews", F.sum("reviews").over(w)).alias("share"),
                         C.ratio(F.sum("reviews").over(w.orderBy("lag_hours")), F.sum("reviews").over(w))
                         .alias("cumulative_share"))


def category_seasonality(spark: SparkSession, base: str) -> DataFrame:
    """Monthly GMV of each product category against its own yearly mean.

    One row per (category, purchase month) with sales, over current lines
    of current orders: the category's GMV, its share of all GMV that month,
    the category's mean monthly GMV over its selling months of that calendar
    year and the seasonal index (GMV / that mean; above 1 is a strong month).
    Categories are English names where a translation exists, else the
    original name, else 'unknown'.
    """
    shop = Shop(spark, base)
    lines = (shop.order_lines.join(shop.product_category, "product_id", "left")
                 .select(F.coalesce("category", F.lit("unknown")).alias("category"), "price",
                         C.utc_month("order_purchase_timestamp").alias("order_month"))
                 .filter(F.col("order_month").isNotNull()))
    monthly = (lines.groupBy("category", "order_month")
                    .agg(F.coalesce(C.money_sum("price"), C.zero_money()).alias("gmv")))
    month_total = monthly.groupBy("order_month").agg(F.sum("gmv").alias("_month_gmv"))
    # At most twelve rows per (category, year): the window works on aggregates only.
    year = Window.partitionBy("category", F.year("order_month"))
    mean = F.avg(F.col("gmv").cast("double")).over(year)
    return (monthly.join(month_total, "order_month")
                   .select("category", "order_month", "gmv",
                           C.ratio("gmv", "_month_gmv").alias("month_share"),
                           mean.alias("year_mean_gmv"),
                           C.ratio(F.col("gmv").cast("double"), mean).alias("seasonal_index")))


# Straight-line distance bands in km (lower bound inclusive), in report order.
DISTANCE_BANDS = [(0, "0-50"), (50, "50-200"), (200, "200-500"), (500, "500-1000"), (1000, "1000-2000"),
                  (2000, "2000+")]
EARTH_RADIUS_KM = 6371.0


def zip_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Mean latitude and longitude per zip prefix over all geolocation points.

    One row per prefix, so the table is bounded by the number of prefixes,
    not by the number of points.
    """
    g = Shop(spark, base).raw("geolocation")
    return g.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def freight_by_distance(spark: SparkSession, base: str) -> DataFrame:
    """Freight against the straight-line distance between seller and buyer.

    Current lines of current orders are placed at the centroid of the
    seller's and the buyer's zip prefix (current records). Per distance band
    ('unknown' when either centroid is missing): lines, mean distance, mean
    freight, freight per kg of product weight (lines with a positive weight)
    and freight as a share of price.
    """
    shop = Shop(spark, base)
    cent = zip_centroids(spark, base)
    seller_at = (shop.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip"))
                     .join(cent, "zip", "left").select("seller_id", F.col("lat").alias("s_lat"),
                                                       F.col("lng").alias("s_lng")))
    buyer_at = (shop.buyers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip"))
                    .join(cent, "zip", "left").select("customer_id", F.col("lat").alias("b_lat"),
                                                      F.col("lng").alias("b_lng")))
    weight = shop.products.select("product_id", F.when(F.col("product_weight_g") > 0, F.col("product_weight_g"))
                                  .cast("double").alias("weight_g"))
    lines = (shop.order_lines.select("order_id", "customer_id", "seller_id", "product_id", "price", "freight_value")
                 .join(seller_at, "seller_id", "left").join(buyer_at, "customer_id", "left")
                 .join(weight, "product_id", "left")
                 .withColumn("km", haversine_km("s_lat", "s_lng", "b_lat", "b_lng")))
    # Each higher band wraps the lower ones; a NULL distance falls through to 'unknown'.
    band, order = F.lit("unknown"), F.lit(len(DISTANCE_BANDS))
    for i, (lo, name) in enumerate(DISTANCE_BANDS):
        band = F.when(F.col("km") >= lo, F.lit(name)).otherwise(band)
        order = F.when(F.col("km") >= lo, F.lit(i)).otherwise(order)
    freight = F.col("freight_value").cast("double")
    weighed = F.col("weight_g").isNotNull() & F.col("freight_value").isNotNull()
    return (lines.groupBy(band.alias("distance_band"), order.alias("band_order"))
                 .agg(F.count(F.lit(1)).alias("lines"), F.avg("km").alias("mean_km"),
                      F.avg(freight).alias("mean_freight"),
                      C.ratio(F.sum(F.when(weighed, freight)), F.sum(F.when(weighed, F.col("weight_g") / 1000.0)))
                      .alias("freight_per_kg"),
                      C.ratio(F.sum(freight), F.sum(F.col("price").cast("double"))).alias("freight_share_of_price")))


# Order value bands (lower bound inclusive, by the order's line price sum), in report order.
VALUE_BANDS = [(0, "0-50"), (50, "50-100"), (100, "100-200"), (200, "200-500"), (500, "500+")]


def installment_uptake_by_value(spark: SparkSession, base: str) -> DataFrame:
    """How often card payments are split into installments, by order value and month.

    Current credit-card payments (type lower-cased and trimmed) of current
    orders with a purchase time, grouped by the order's purchase month and
    value band (line price sum; orders without lines count as 0): card
    payments, those with more than one installment, their share and the mean
    installment count.
    """
    shop = Shop(spark, base)
    orders = (shop.orders.filter(F.col("order_purchase_timestamp").isNotNull())
                  .select("order_id", C.utc_month("order_purchase_timestamp").alias("order_month"))
                  .join(shop.order_totals.select("order_id", "gmv"), "order_id", "left")
                  .withColumn("gmv", F.coalesce("gmv", C.zero_money())))
    band, order = F.lit(VALUE_BANDS[0][1]), F.lit(0)
    for i, (lo, name) in enumerate(VALUE_BANDS[1:], start=1):
        band = F.when(F.col("gmv") >= lo, F.lit(name)).otherwise(band)
        order = F.when(F.col("gmv") >= lo, F.lit(i)).otherwise(order)
    cards = (shop.payments.filter(C.lower_trim("payment_type") == "credit_card")
                 .select("order_id", "payment_installments"))
    split = F.coalesce(F.col("payment_installments") > 1, F.lit(False))
    return (cards.join(orders, "order_id", "inner")
                 .groupBy("order_month", band.alias("value_band"), order.alias("band_order"))
                 .agg(F.count(F.lit(1)).alias("card_payments"), F.count_if(split).alias("installment_payments"),
                      F.avg(F.col("payment_installments").cast("double")).alias("mean_installments"))
                 .withColumn("installment_share", C.ratio("installment_payments", "card_payments")))


def lane_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Delivery lanes from seller state to customer state, to see where orders run late and why.

    Delivered orders with a delivery and an estimate count once in every lane
    that their lines use. Per lane: orders, late orders and their share, late
    orders whose seller handed a line over after its shipping limit, and the
    price of the late orders' lines. A missing state is 'unknown'.
    """
    shop = Shop(spark, base)
    delivered = F.col("order_status") == "delivered"
    orders = shop.orders.filter(delivered & F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull())
    orders = orders.select("order_id", "customer_id", F.col("order_delivered_carrier_date").alias("handed_over"),
                           (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"))
    states = [F.coalesce(C.upper_trim(c), F.lit("unknown")).alias(c) for c in ("seller_state", "customer_state")]
    # One row per order and lane first, so that orders are counted without collecting their ids.
    per_order = (shop.items.join(orders, "order_id").join(shop.sellers.select("seller_id", "seller_state"), "seller_id", "left")
                     .join(shop.buyer_person.select("customer_id", "customer_state"), "customer_id", "left")
                     .groupBy("order_id", "late", *states)
                     .agg(F.sum("price").alias("price"), F.coalesce(F.max(F.col("handed_over") > F.col("shipping_limit_date")), F.lit(False)).alias("held")))
    lanes = per_order.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("orders"), F.count_if("late").alias("late_orders"), F.count_if(F.col("late") & F.col("held")).alias("late_handovers"),
        F.coalesce(C.money_sum(F.when(F.col("late"), F.col("price"))), C.zero_money()).alias("late_revenue"))
    return lanes.select("seller_state", "customer_state", "orders", "late_orders", C.ratio("late_orders", "orders").alias("late_rate"),
                        "late_handovers", "late_revenue")
