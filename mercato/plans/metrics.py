"""Dashboard metrics over the order-grain frame.

Every function takes ``(spark, base)`` and returns a lazily planned DataFrame.
Per-person facts (sequence, cohort) are derived on the full history before any
filtering. Metrics that need a global scalar (snapshot date, totals) join a
one-row aggregate, which is the only thing broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators.ranking import global_rank, rank_quantile_score, value_quantile_bin
from mercato.operators.stats import exact_quantiles
from mercato.plans.model import Shop, enrich, person_summary
from mercato.session import materialise



def _frame(spark, base) -> DataFrame:
    return Shop(spark, base).order_frame


# ---- headline ------------------------------------------------------------
def headline_kpis(spark: SparkSession, base: str) -> DataFrame:
    """GMV, orders, persons, AOV, repeat rate, on-time rate, average review and lead days."""
    f = _frame(spark, base)
    persons = person_summary(f).agg(
        F.avg((F.col("person_orders") >= 2).cast("double")).alias("repeat_rate"))
    delivered = F.col("order_status") == "delivered"
    on_time = F.when(delivered & F.col("days_vs_estimate").isNotNull(),
                     (F.col("days_vs_estimate") <= 0).cast("double"))
    kpi = f.agg(F.coalesce(C.money_sum("gmv"), C.zero_money()).alias("gmv"),
                F.count_distinct("order_id").alias("orders"),
                F.count_distinct("customer_unique_id").alias("customers"),
                F.avg(on_time).alias("on_time_rate"),
                F.avg(F.col("review_score").cast("double")).alias("avg_review"),
                F.avg(F.col("delivery_days").cast("double")).alias("avg_lead_days"))
    return (C.with_scalars(kpi, persons)
               .select("gmv", "orders", "customers",
                       C.ratio("gmv", "orders").alias("aov"), "repeat_rate",
                       "on_time_rate", "avg_review", "avg_lead_days"))


def gmv_monthly_new_vs_repeat(spark: SparkSession, base: str) -> DataFrame:
    """Monthly GMV of first orders versus repeat orders, with order counts."""
    e = enrich(_frame(spark, base))
    return (e.groupBy("order_month")
             .agg(F.coalesce(C.money_sum(F.when(~F.col("is_repeat"), F.col("gmv"))), C.zero_money()).alias("new_gmv"),
                  F.coalesce(C.money_sum(F.when(F.col("is_repeat"), F.col("gmv"))), C.zero_money()).alias("repeat_gmv"),
                  F.count(F.lit(1)).alias("orders")))


def repeat_rate_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly share of orders that are repeat orders of their person."""
    e = enrich(_frame(spark, base))
    return (e.groupBy("order_month")
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.count_if("is_repeat").alias("repeat_orders"))
             .withColumn("repeat_share", C.ratio("repeat_orders", "orders")))


# ---- cohorts ---------------------------------------------------------------
def _cohort_activity(spark, base) -> DataFrame:
    e = enrich(_frame(spark, base))
    months = ((F.year("order_month") - F.year("cohort_month")) * 12
              + F.month("order_month") - F.month("cohort_month")).cast("int")
    # Distinct persons per (cohort, offset): pre-reduce to one row per person
    # and offset so the count is a plain count.
    active = (e.select("cohort_month", months.alias("months_since"), "customer_unique_id")
                .distinct()
                .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active")))
    sizes = (e.select("customer_unique_id", "cohort_month").distinct()
              .groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")))
    return active.join(sizes, "cohort_month")


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Persons active per months since their first order month, over cohort size."""
    a = _cohort_activity(spark, base)
    return a.select("cohort_month", "months_since", "active", "cohort_size",
                    C.ratio("active", "cohort_size").alias("retention"))


def seller_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Sellers selling per months since their first sale month, over cohort size.

    The seller-side view of cohort retention: a seller is active in a month
    when a current line of a current order purchased that month is theirs;
    the cohort is the first such month. Lines without a seller are left out.
    Seller-months are made distinct before anything else, so a seller with
    a huge share of all lines is reduced map-side to one row per month.
    """
    lines = Shop(spark, base).order_lines.filter(F.col("order_purchase_timestamp").isNotNull()
                                                 & F.col("seller_id").isNotNull())
    act = lines.select("seller_id", C.utc_month("order_purchase_timestamp").alias("sale_month")).distinct()
    first = act.groupBy("seller_id").agg(F.min("sale_month").alias("cohort_month"))
    months = ((F.year("sale_month") - F.year("cohort_month")) * 12
              + F.month("sale_month") - F.month("cohort_month")).cast("int")
    active = (act.join(first, "seller_id")
                 .groupBy("cohort_month", months.alias("months_since")).agg(F.count(F.lit(1)).alias("active")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(sizes, "cohort_month")
                  .select("cohort_month", "months_since", "active", "cohort_size",
                          C.ratio("active", "cohort_size").alias("retention")))


def cohort_matrix(spark: SparkSession, base: str) -> DataFrame:
    """One row per cohort month with retention at months 0..11 as columns."""
    a = _cohort_activity(spark, base).withColumn("retention", C.ratio("active", "cohort_size"))
    wide = (a.filter(F.col("months_since").between(0, 11))
             .groupBy("cohort_month", "cohort_size")
             .pivot("months_since", list(range(12)))
             .agg(F.first("retention")))
    sizes = a.select("cohort_month", "cohort_size").distinct()
    wide = sizes.join(wide, ["cohort_month", "cohort_size"], "left")
    return wide.select("cohort_month", "cohort_size",
                       *[F.col(str(i)).cast("double").alias(f"m{i}") for i in range(12)])


def orders_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """Persons by number of orders ('1'..'4', '5+') with the one-and-done share."""
    p = (_frame(spark, base).groupBy("customer_unique_id")
         .agg(F.count_distinct("order_id").alias("n")))
    bucket = F.when(F.col("n") >= 5, "5+").otherwise(F.col("n").cast("string"))
    counts = p.groupBy(bucket.alias("orders_bucket")).agg(F.count(F.lit(1)).alias("customers"))
    total = counts.agg(
        F.sum("customers").alias("_all"),
        F.sum(F.when(F.col("orders_bucket") == "1", F.col("customers")).otherwise(0)).alias("_one"))
    return (C.with_scalars(counts, total)
                  .select("orders_bucket", "customers", C.ratio("customers", "_all").alias("share"),
                          C.ratio("_one", "_all").alias("one_and_done_share")))


# ---- RFM -----------------------------------------------------------------
def _rfm_base(f: DataFrame) -> DataFrame:
    return (f.groupBy("customer_unique_id")
             .agg(F.max("order_purchase_timestamp").alias("last_purchase"),
                  F.count_distinct("order_id").alias("frequency"),
                  F.coalesce(C.money_sum("gmv"), C.zero_money()).alias("monetary")))


# Rule-based segments, checked in this order.
RFM_RULE_SEGMENTS = ["Champions / Loyal", "Lapsing repeat", "New / recent (one-off)",
                     "Cooling one-off", "Dormant one-off"]


def rfm_rule_segment(recency, frequency):
    r, f = C.col(recency), C.col(frequency)
    s = RFM_RULE_SEGMENTS
    return (F.when((f >= 2) & (r <= 120), s[0]).when(f >= 2, s[1])
             .when(r <= 90, s[2]).when(r <= 240, s[3]).otherwise(s[4]))


def rfm_rule_segments(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based RFM segments with person counts, monetary totals and shares.

    Recency is whole 24-hour days from the person's last purchase to the
    latest purchase in the data.
    """
    f = _frame(spark, base)
    snap = f.agg(F.max("order_purchase_timestamp").alias("_snap"))
    p = (C.with_scalars(_rfm_base(f), snap)
         .withColumn("recency", C.days_floor("_snap", "last_purchase"))
         .withColumn("segment", rfm_rule_segment("recency", "frequency")))
    seg = p.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                    F.coalesce(C.money_sum("monetary"), C.zero_money()).alias("monetary"))
    total = seg.agg(F.sum("customers").alias("_all"))
    return C.with_scalars(seg, total).select("segment", "customers", "monetary",
                                       C.ratio("customers", "_all").alias("share"))


def activity_segment(r, f, m, q: int):
    """Segment from 1..q scores along two questions that call for different
    campaigns: did the person buy lately (upper half of recency), and is the
    person worth more than most (frequency and value scores together above the
    middle)?"""
    lately, worth = C.col(r) * 2 > q, C.col(f) + C.col(m) > q + 1
    return (F.when(lately & worth, "Core").when(lately, "Developing")
             .when(worth, "Win back").otherwise("Inactive"))


def _scores(p: DataFrame, q: int, recency: str = "recency", job: str = "rfm_scores") -> DataFrame:
    """Add r_score / f_score / m_score (1..q) to a per-person frame.

    F and M rank persons by value, ties by person id, and cut ranks into equal
    groups. R cuts the recency values at their exact quantiles; the most
    recent bin scores q.

    The per-person frame is written once below the shared folder and read
    back: each range-partitioned rank samples its input before shuffling it,
    and the two ranks plus the count would otherwise recompute the whole
    order pipeline several times.
    """
    p = materialise(p.sparkSession, p, job, "persons")
    edges = exact_quantiles(p, recency, [k / q for k in range(q + 1)]).select(
        F.array(*[F.col(f"q{k}") for k in range(q + 1)]).alias("_edges"))
    n = C.with_scalars(p.agg(F.count(F.lit(1)).alias("_n")), edges)
    ranked = global_rank(p, ["frequency", "customer_unique_id"], "_frank")
    ranked = global_rank(ranked, ["monetary", "customer_unique_id"], "_mrank")
    return (C.with_scalars(ranked, n)
            .withColumn("r_score", (F.lit(q + 1) - value_quantile_bin(F.col(recency), F.col("_edges"), q)).cast("int"))
            .withColumn("f_score", rank_quantile_score(F.col("_frank"), F.col("_n"), q))
            .withColumn("m_score", rank_quantile_score(F.col("_mrank"), F.col("_n"), q))
            .drop("_n", "_edges", "_frank", "_mrank"))


def rfm_quartile_segments(spark: SparkSession, base: str) -> DataFrame:
    """RFM quartile scores per person, an R||F||M score string and a named segment.

    Recency is calendar days from the last purchase date to the day after
    the latest purchase date in the data.
    """
    f = _frame(spark, base)
    ref = f.agg(F.date_add(F.max(C.utc_date("order_purchase_timestamp")), 1).alias("_ref"))
    p = (C.with_scalars(_rfm_base(f), ref)
         .withColumn("recency", F.datediff("_ref", C.utc_date("last_purchase")))
         .drop("_ref", "last_purchase"))
    s = _scores(p, 4, job="rfm_quartile_segments")
    return s.select("customer_unique_id", "recency", "frequency", "monetary",
                    "r_score", "f_score", "m_score",
                    F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                             F.col("m_score").cast("string")).alias("rfm_score"),
                    activity_segment("r_score", "f_score", "m_score", 4).alias("segment"))


AS_OF = dt.date(2018, 11, 1)


def mart_customer_360(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per person: orders, lifetime value, first/last order, recency to ``as_of``
    and a segment from R/F/M quintile scores."""
    f = _frame(spark, base)
    p = (f.groupBy("customer_unique_id")
          .agg(F.count_distinct("order_id").alias("order_count"),
               F.coalesce(C.money_sum("gmv"), C.zero_money()).alias("lifetime_value"),
               F.min("order_purchase_timestamp").alias("first_order"),
               F.max("order_purchase_timestamp").alias("last_order"))
          .withColumn("recency_days", F.datediff(F.lit(as_of), C.utc_date("last_order"))))
    s = _scores(p.withColumnsRenamed({"order_count": "frequency", "lifetime_value": "monetary"}),
                5, "recency_days", job="mart_customer_360")
    return s.select("customer_unique_id", F.col("frequency").alias("order_count"),
                    F.col("monetary").alias("lifetime_value"), "first_order", "last_order",
                    "recency_days", activity_segment("r_score", "f_score", "m_score", 5).alias("segment"))


# ---- delivery --------------------------------------------------------------
def delivery_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Orders per lead day (delivered, lead >= 0) with shares and the median lead."""
    f = _frame(spark, base).filter((F.col("order_status") == "delivered")
                                   & F.col("delivered").isNotNull()
                                   & (F.col("delivery_days") >= 0))
    counts = f.groupBy(F.col("delivery_days").alias("lead_days")).agg(F.count(F.lit(1)).alias("orders"))
    stats = counts.agg(F.sum("orders").alias("_all"),
                               F.percentile("lead_days", F.lit(0.5), F.col("orders")).alias("median_lead"))
    return C.with_scalars(counts, stats).select("lead_days", "orders", C.ratio("orders", "_all").alias("share"),
                                          F.col("median_lead").cast("double"))


def _delivered_vs_estimate(spark, base) -> DataFrame:
    return _frame(spark, base).filter((F.col("order_status") == "delivered")
                                      & F.col("days_vs_estimate").isNotNull())


def late_rate_by_state(spark: SparkSession, base: str, min_orders: int = 500) -> DataFrame:
    """Late-delivery rate per customer state; states with enough orders flagged."""
    f = _delivered_vs_estimate(spark, base)
    return (f.groupBy("customer_state")
             .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("days_vs_estimate") > 0).alias("late"))
             .withColumn("late_rate", C.ratio("late", "orders"))
             .withColumn("min_volume", F.col("orders") >= min_orders))


def late_rate_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly late-delivery rate of delivered orders."""
    f = _delivered_vs_estimate(spark, base)
    return (f.groupBy("order_month")
             .agg(F.count(F.lit(1)).alias("delivered"), F.count_if(F.col("days_vs_estimate") > 0).alias("late"))
             .withColumn("late_rate", C.ratio("late", "delivered")))


def review_by_delivery_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Average review and orders per delivery-timeliness bucket."""
    f = _frame(spark, base).withColumn("delivery_bucket", C.delivery_bucket("days_vs_estimate"))
    return (f.filter(F.col("delivery_bucket").isNotNull()).groupBy("delivery_bucket")
             .agg(F.count(F.lit(1)).alias("orders"), F.avg(F.col("review_score").cast("double")).alias("avg_review"))
             .select("delivery_bucket", C.delivery_bucket_order("delivery_bucket").alias("sort_order"),
                     "orders", "avg_review"))


def reorder_by_delivery_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Share of orders followed by another order of the person, per delivery bucket."""
    e = enrich(_frame(spark, base)).withColumn("delivery_bucket", C.delivery_bucket("days_vs_estimate"))
    return (e.filter(F.col("delivery_bucket").isNotNull()).groupBy("delivery_bucket")
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.avg(F.col("has_next").cast("double")).alias("reorder_rate")))


def reorder_by_review_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Share of orders followed by another order of the person, per review bucket."""
    e = enrich(_frame(spark, base)).withColumn("review_bucket", C.review_bucket("review_score"))
    return (e.filter(F.col("review_bucket").isNotNull()).groupBy("review_bucket")
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.avg(F.col("has_next").cast("double")).alias("reorder_rate")))


def acquisition_treadmill(spark: SparkSession, base: str) -> DataFrame:
    """New versus returning persons per month."""
    e = enrich(_frame(spark, base)).select("order_month", "customer_unique_id", "cohort_month").distinct()
    is_new = F.col("cohort_month") == F.col("order_month")
    return (e.groupBy("order_month")
             .agg(F.count_if(is_new).alias("new_customers"),
                  F.count_if(~is_new).alias("returning_customers")))


def review_by_delivery_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean score, detractor and promoter shares for on-time versus late orders."""
    f = _frame(spark, base).filter((F.col("order_status") == "delivered") & F.col("delivered").isNotNull()
                                   & F.col("estimated").isNotNull() & F.col("review_score").isNotNull())
    outcome = F.when(F.col("delivered") > F.col("estimated"), "late").otherwise("on_time")
    s = F.col("review_score")
    return (f.groupBy(outcome.alias("outcome"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg(s.cast("double")).alias("avg_score"),
                  F.avg((s <= 2).cast("double")).alias("detractor_share"),
                  F.avg((s >= 4).cast("double")).alias("promoter_share")))


def repeat_by_first_experience(spark: SparkSession, base: str) -> DataFrame:
    """Repeat rate of persons by delivery outcome and score of their first order."""
    f = _frame(spark, base)
    first = (f.groupBy("customer_unique_id")
              .agg(F.min(F.struct("order_purchase_timestamp", "order_id", "delivered",
                                  "estimated", "review_score")).alias("_f"),
                   F.count_distinct("order_id").alias("_n")))
    late = F.col("_f.delivered") > F.col("_f.estimated")
    delivery = F.when(F.col("_f.delivered").isNotNull() & F.col("_f.estimated").isNotNull(),
                      F.when(late, "late").otherwise("on_time"))
    dims = F.array(F.struct(F.lit("delivery").alias("dimension"), delivery.alias("value")),
                   F.struct(F.lit("score").alias("dimension"),
                            F.col("_f.review_score").cast("string").alias("value")))
    rows = (first.select((F.col("_n") >= 2).cast("double").alias("_rep"), F.explode(dims).alias("d"))
                 .filter(F.col("d.value").isNotNull()))
    return (rows.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
                .agg(F.count(F.lit(1)).alias("persons"), F.avg("_rep").alias("repeat_rate")))


def revenue_rolling_3m(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue and orders of delivered orders with a trailing 3-month mean.

    The moving average runs over the monthly aggregate (one row per month).
    """
    f = _frame(spark, base).filter(F.col("order_status") == "delivered")
    m = f.groupBy("order_month").agg(F.coalesce(C.money_sum("gmv"), C.zero_money()).alias("revenue"),
                                     F.count(F.lit(1)).alias("orders"))
    w = Window.orderBy("order_month").rowsBetween(-2, 0)
    return m.withColumn("rolling_avg", F.avg(F.col("revenue").cast("double")).over(w))


def review_lateness_curve(spark: SparkSession, base: str, lo: int = -30, hi: int = 30) -> DataFrame:
    """Mean score per day versus estimate in [lo, hi] and a least-squares quadratic.

    The fit solves the 3x3 normal equations of the per-day means with
    Cramer's rule on a one-row aggregate.
    """
    f = _frame(spark, base).filter(F.col("review_score").isNotNull()
                                   & F.col("days_vs_estimate").between(lo, hi))
    per_day = (f.groupBy("days_vs_estimate")
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.avg(F.col("review_score").cast("double")).alias("mean_score")))
    d = F.col("days_vs_estimate").cast("double")
    y = F.col("mean_score")
    s = per_day.agg(F.count(F.lit(1)).cast("double").alias("s0"), F.sum(d).alias("s1"),
                    F.sum(d * d).alias("s2"), F.sum(d * d * d).alias("s3"), F.sum(d * d * d * d).alias("s4"),
                    F.sum(y).alias("t0"), F.sum(d * y).alias("t1"), F.sum(d * d * y).alias("t2"))
    g = {k: F.col(k) for k in ["s0", "s1", "s2", "s3", "s4", "t0", "t1", "t2"]}

    def det(a, b, c, d_, e, f_, g_, h, i):
        return a * (e * i - f_ * h) - b * (d_ * i - f_ * g_) + c * (d_ * h - e * g_)

    s0, s1, s2, s3, s4, t0, t1, t2 = (g[k] for k in ["s0", "s1", "s2", "s3", "s4", "t0", "t1", "t2"])
    D = det(s0, s1, s2, s1, s2, s3, s2, s3, s4)
    coef = s.select(
        F.try_divide(det(t0, s1, s2, t1, s2, s3, t2, s3, s4), D).alias("_a"),
        F.try_divide(det(s0, t0, s2, s1, t1, s3, s2, t2, s4), D).alias("_b"),
        F.try_divide(det(s0, s1, t0, s1, s2, t1, s2, s3, t2), D).alias("_c"))
    return (C.with_scalars(per_day, coef)
                   .select(F.col("days_vs_estimate").cast("int"), "orders", "mean_score",
                           (F.col("_a") + F.col("_b") * d + F.col("_c") * d * d).alias("fitted")))


# Business RFM segments, first matching rule wins.
def rfm_business_segment(recency, frequency, monetary):
    r, f, m = C.col(recency), C.col(frequency), C.col(monetary)
    return (F.when((r <= 90) & (f >= 3) & (m >= 500), "Champion")
             .when((r <= 180) & (f >= 2), "Loyal")
             .when(r <= 90, "Recent")
             .when(r > 365, "Churned")
             .otherwise("At Risk"))


def rfm_business_segments(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Business RFM per buyer record (customer_id) over delivered orders as of ``as_of``."""
    shop = Shop(spark, base)
    o = shop.orders.filter(F.col("order_status") == "delivered").select(
        "order_id", "customer_id", "order_purchase_timestamp")
    price = shop.items.groupBy("order_id").agg(F.sum("price").alias("_p"))
    p = (o.join(price, "order_id", "left").groupBy("customer_id")
          .agg(F.count_distinct("order_id").alias("frequency"),
               F.round(F.sum("_p"), 2).cast("decimal(22,2)").alias("monetary"),
               F.max("order_purchase_timestamp").alias("_last")))
    return p.select("customer_id", "frequency", "monetary",
                    F.datediff(F.lit(as_of), C.utc_date("_last")).alias("recency_days"),
                    rfm_business_segment(F.datediff(F.lit(as_of), C.utc_date("_last")), "frequency",
                                         "monetary").alias("segment"))
