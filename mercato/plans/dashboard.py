"""The executive dashboard: every chart from one set of named metrics.

Charts read one of four tables: orders, persons, cohort months and sold
categories. The order frame is worked out and written once, and persons and
cohorts are derived from it. Each table is then aggregated once for all of its
charts, with grouping sets, so another chart adds no pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.plans.metrics import rfm_rule_segment
from mercato.plans.model import Shop, enrich
from mercato.plans.reports import metric_registry
from mercato.session import materialise


@dataclass(frozen=True)
class Chart:
    """A metric of a table by up to two dimensions; ``top`` keeps the greatest values only."""

    table: str
    metric: str
    by: tuple[str, ...] = ()
    top: int | None = None


CHARTS = {
    "total_gmv": Chart("orders", "gmv_total"),
    "total_orders": Chart("orders", "order_count"),
    "average_order_value": Chart("orders", "aov"),
    "on_time_deliveries": Chart("orders", "on_time_rate"),
    "average_review": Chart("orders", "avg_review"),
    "average_lead_days": Chart("orders", "avg_lead_days"),
    "repeat_customers": Chart("persons", "repeat_customer_rate"),
    "customer_revenue": Chart("persons", "total_monetary"),
    "average_retention": Chart("cohorts", "avg_retention"),
    "monthly_gmv_new_and_repeat": Chart("orders", "gmv_total", ("order_month", "buyer")),
    "monthly_repeat_orders": Chart("orders", "repeat_order_share", ("order_month",)),
    "monthly_late_deliveries": Chart("orders", "late_rate", ("order_month",)),
    "orders_by_delivery": Chart("orders", "order_count", ("delivery_bucket",)),
    "review_by_delivery": Chart("orders", "avg_review", ("delivery_bucket",)),
    "reorders_by_delivery": Chart("orders", "reorder_rate", ("delivery_bucket",)),
    "reorders_by_review": Chart("orders", "reorder_rate", ("review_bucket",)),
    "late_deliveries_by_state": Chart("orders", "late_rate", ("customer_state",), top=27),
    "customers_by_orders": Chart("persons", "customer_count", ("orders_placed",)),
    "customers_by_segment": Chart("persons", "customer_count", ("segment",)),
    "revenue_by_segment": Chart("persons", "total_monetary", ("segment",)),
    "cohort_retention": Chart("cohorts", "avg_retention", ("cohort_month", "months_since")),
    "gmv_by_category": Chart("categories", "gmv_total", ("category",), top=12),
    "items_by_category": Chart("categories", "items", ("category",), top=12),
}


def metrics_by_table() -> dict[str, dict[str, Column]]:
    """Named metrics of every table. Persons and cohorts have a row each, so theirs are plain sums and means."""
    orders = metric_registry()
    return {
        "orders": {m: orders[m] for m in ("gmv_total", "order_count", "aov", "avg_review", "avg_lead_days", "on_time_rate",
                                          "late_rate", "reorder_rate", "repeat_order_share")},
        "persons": {"customer_count": F.count("*"), "total_monetary": F.sum("monetary"),
                    "repeat_customer_rate": F.avg((F.col("frequency") >= 2).cast("double"))},
        "cohorts": {"avg_retention": F.avg("retention")},
        "categories": {"gmv_total": orders["gmv_total"], "items": orders["items"]},
    }


def chart_values(data: DataFrame, metrics: dict[str, Column], charts: dict[str, Chart]) -> DataFrame:
    """Values of all ``charts`` over ``data`` in one aggregation.

    One row per chart and value: ``chart``, ``metric``, ``x`` and ``series`` (the
    dimensions as text, NULL where a chart has fewer) and ``value``.
    """
    dimensions = sorted({d for chart in charts.values() for d in chart.by})
    sets = sorted({chart.by for chart in charts.values()})
    used = sorted({chart.metric for chart in charts.values()})
    measures = [metrics[m].cast("double").alias(f"_{m}") for m in used]
    if dimensions:
        grouped = data.groupingSets([[F.col(d) for d in by] for by in sets], *dimensions).agg(F.grouping_id().alias("_set"), *measures)
    else:
        grouped = data.agg(F.lit(0).alias("_set"), *measures)

    def entry(name: str, chart: Chart) -> Column:
        # The grouping id has a bit for every dimension that a set leaves out, the first one highest.
        left_out = sum(1 << place for place, d in enumerate(reversed(dimensions)) if d not in chart.by)
        texts = [F.col(d).cast("string") for d in chart.by] + [F.lit(None).cast("string")] * 2
        return F.when(F.col("_set") == left_out, F.struct(F.lit(name).alias("chart"), F.lit(chart.metric).alias("metric"),
                                                          texts[0].alias("x"), texts[1].alias("series"), F.col(f"_{chart.metric}").alias("value")))

    entries = F.filter(F.array(*[entry(name, chart) for name, chart in charts.items()]), lambda e: e.isNotNull())
    return grouped.select(F.inline(entries))


def dashboard_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The four tables behind the charts."""
    shop = Shop(spark, base)
    frame = enrich(shop.order_frame)
    orders = materialise(spark, frame.select(
        "order_id", "order_status", "order_month", "cohort_month", "customer_unique_id", "customer_state", "gmv", "n_items", "review_score",
        "delivery_days", "days_vs_estimate", "order_purchase_timestamp", "is_repeat", "has_next", "person_orders",
        F.when(F.col("is_repeat"), "repeat").otherwise("new").alias("buyer"),
        C.delivery_bucket("days_vs_estimate").alias("delivery_bucket"), C.review_bucket("review_score").alias("review_bucket")), "dashboard", "orders")

    persons = orders.groupBy("customer_unique_id").agg(
        F.count("*").alias("frequency"), F.sum("gmv").alias("monetary"), F.max("order_purchase_timestamp").alias("last"))
    persons = C.with_scalars(persons, orders.agg(F.max("order_purchase_timestamp").alias("latest")))
    persons = persons.withColumn("segment", rfm_rule_segment(C.days_floor("latest", "last"), F.col("frequency"))).withColumn(
        "orders_placed", F.when(F.col("frequency") >= 5, "5+").otherwise(F.col("frequency").cast("string")))

    months = F.round(F.months_between("order_month", "cohort_month")).cast("int")
    active = (orders.select("cohort_month", months.alias("months_since"), "customer_unique_id").distinct()
                    .groupBy("cohort_month", "months_since").agg(F.count("*").alias("active")))
    # Every person is active in month 0, so that count is the cohort's size. The window holds a row a month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    cohorts = active.withColumn("retention", C.ratio("active", size))

    categories = (shop.items.join(orders.select("order_id"), "order_id", "left_semi").join(shop.product_category, "product_id", "left")
                      .select(F.coalesce("category", F.lit("unknown")).alias("category"), F.col("price").alias("gmv"), F.lit(1).alias("n_items")))
    return {"orders": orders, "persons": persons, "cohorts": cohorts, "categories": categories}


def dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Values of every dashboard chart, written as one table.

    One row per chart and value, with its ``place`` in the chart: by falling value
    where a chart shows the greatest only, else by its dimensions.
    """
    metrics, tables = metrics_by_table(), dashboard_tables(spark, base)
    values = None
    for name, data in tables.items():
        part = chart_values(data, metrics[name], {c: chart for c, chart in CHARTS.items() if chart.table == name})
        values = part if values is None else values.unionByName(part)
    tops = F.create_map(*[F.lit(v) for name, chart in CHARTS.items() if chart.top for v in (name, chart.top)])
    ranked = F.when(tops[F.col("chart")].isNotNull(), -F.col("value"))
    place = F.row_number().over(Window.partitionBy("chart").orderBy(ranked.asc_nulls_last(), "x", F.length("series"), "series"))
    shown = values.withColumn("place", place).filter(F.coalesce(F.col("place") <= tops[F.col("chart")], F.lit(True)))
    return materialise(spark, shown, "dashboard", "charts")
