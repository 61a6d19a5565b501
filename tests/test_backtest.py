"""Monthly retraining on made-up orders."""

import datetime as dt
import os

from pyspark.sql import functions as F

from mercato.operators.evaluation import ranking_metrics
from mercato.plans.backtest import backtest, late_model_backtest

SCHEMA = "order_id string, purchase_month date, known_month date, label int, features array<struct<feature string, value string>>"


def orders(spark, last_label):
    """40 orders a month: state X is late in half of them, Y never; those of May are known in July."""
    rows = []
    for month in range(1, 8):
        for i in range(40):
            late = int(i % 4 == 0) if month < 5 else last_label
            known = dt.date(2018, 7 if month == 5 else month, 1)
            rows.append((f"{month}-{i}", dt.date(2018, month, 1), known, late, [("overall", ""), ("state", "XY"[i % 2])]))
    return spark.createDataFrame(rows, SCHEMA)


def by_month(scored):
    return {(r.order_id, round(r.score, 12)) for r in scored.collect() if r.purchase_month < dt.date(2018, 7, 1)}


def test_labels_known_later_change_nothing(spark, tmp_path):
    a, b = (backtest(orders(spark, label), str(tmp_path / str(label))) for label in (0, 1))
    before_june = [{x for x in by_month(s) if not x[0].startswith("7")} for s in (a, b)]
    assert before_june[0] == before_june[1] and before_june[0]
    assert a.agg(F.min("purchase_month")).first()[0] == dt.date(2018, 2, 1)
    means = dict(a.filter("purchase_month = '2018-04-01'").groupBy(F.substring_index("order_id", "-", -1).cast("int") % 2).agg(F.avg("score")).collect())
    assert means[0] > 0.25 > means[1]
    precision = spark.read.parquet(str(tmp_path / "0" / "average_precision")).filter("purchase_month = '2018-04-01'").first()
    assert (precision.orders, precision.late_orders, round(precision.average_precision, 6)) == (40, 10, 0.5)


def test_scores_of_real_months_rank_late_orders_higher(spark, data_dir):
    scored = late_model_backtest(spark, os.path.join(data_dir, "sf0.1"))
    assert scored.count() == scored.select("order_id").distinct().count() > 10_000
    assert ranking_metrics(scored).first().roc_auc > 0.6
