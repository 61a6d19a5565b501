"""Dashboard charts against the jobs that report the same figures on their own."""

import os

import pytest
from pyspark.sql import functions as F

from mercato.plans import metrics
from mercato.plans.dashboard import CHARTS, Chart, chart_values, dashboard_refresh


def test_one_aggregation_serves_charts_with_different_dimensions(spark):
    data = spark.createDataFrame([("a", 1, 10.0), ("a", 2, 20.0), (None, 2, 5.0)], "kind string, size int, price double")
    charts = {"all": Chart("t", "total"), "kinds": Chart("t", "count", ("kind",)), "both": Chart("t", "total", ("size", "kind"))}
    got = {tuple(r) for r in chart_values(data, {"total": F.sum("price"), "count": F.count("*")}, charts).collect()}
    assert got == {("all", "total", None, None, 35.0), ("kinds", "count", "a", None, 2.0), ("kinds", "count", None, None, 1.0),
                   ("both", "total", "1", "a", 10.0), ("both", "total", "2", "a", 20.0), ("both", "total", "2", None, 5.0)}


def test_charts_agree_with_single_reports(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    charts = {}
    for r in dashboard_refresh(spark, base).orderBy("chart", "place").collect():
        charts.setdefault(r.chart, {})[(r.x, r.series)] = r.value
    assert charts.keys() == CHARTS.keys()
    total, kpi = {name: v.get((None, None)) for name, v in charts.items()}, metrics.headline_kpis(spark, base).first()
    for chart, figure in {"total_gmv": kpi.gmv, "customer_revenue": kpi.gmv, "total_orders": kpi.orders, "average_order_value": kpi.aov,
                          "repeat_customers": kpi.repeat_rate, "on_time_deliveries": kpi.on_time_rate, "average_review": kpi.avg_review,
                          "average_lead_days": kpi.avg_lead_days}.items():
        assert total[chart] == pytest.approx(float(figure)), chart
    retention = {(str(r.cohort_month), str(r.months_since)): r.retention for r in metrics.cohort_retention(spark, base).collect()}
    assert charts["cohort_retention"] == pytest.approx(retention)
    segments = {(r.segment, None): float(r.customers) for r in metrics.rfm_rule_segments(spark, base).filter("customers > 0").collect()}
    assert charts["customers_by_segment"] == segments
    monthly = {}
    for r in metrics.gmv_monthly_new_vs_repeat(spark, base).collect():
        monthly |= {(str(r.order_month), "new"): float(r.new_gmv), (str(r.order_month), "repeat"): float(r.repeat_gmv)}
    assert all(monthly[key] == pytest.approx(value) for key, value in charts["monthly_gmv_new_and_repeat"].items())
    top = list(charts["gmv_by_category"].values())
    assert len(top) == 12 and top == sorted(top, reverse=True)
