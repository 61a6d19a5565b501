"""Jobs that work load by load, on small made-up loads."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.operators.scd2 import compare_snapshot
from mercato.plans.history import order_snapshot, replay_order_snapshots
from mercato.plans.outliers import flag_prices, outlier_report, price_tables
from mercato.sources.raw import SCHEMAS

from .made_up import made_up

DAY = dt.datetime(2018, 1, 1)


def test_absent_changed_and_returning_keys_move_the_history(spark):
    schema = "k int, v string"
    history = spark.createDataFrame([], f"{schema}, opened_by string, closed_by string")
    loads = {"1": [(1, "a"), (2, None), (None, "n")], "2": [(1, "b"), (2, None), (None, "n")], "3": [(2, None)], "4": [(1, "b"), (2, "x")]}
    for load, rows in loads.items():
        history = compare_snapshot(history, spark.createDataFrame(rows, schema), ["k"], load)
    assert {tuple(r) for r in history.collect()} == {
        (1, "a", "1", "2"), (1, "b", "2", "3"), (1, "b", "4", None), (2, None, "1", "4"), (2, "x", "4", None), (None, "n", "1", "3")}


def test_replayed_order_history_equals_snapshots_after_every_load(spark):
    """Late, equal and deleted versions; a lost order comes back."""
    rng = random.Random(8)

    def rows(name, count, **choices):
        return [made_up(name, _sdc_sequence=rng.randint(1, 3), updated_at=DAY + dt.timedelta(days=rng.randint(0, 4)), is_deleted=rng.random() < 0.3,
                        batch_name=f"nightly_2018010{rng.randint(1, 4)}", order_id=f"o{rng.randint(1, 5)}",
                        **{c: rng.choice(v) for c, v in choices.items()}) for _ in range(count)]

    money = [None, Decimal("2.50"), Decimal("4.00")]
    data = {"shop_orders": rows("shop_orders", 30, order_status=[" Shipped", "delivered", None], order_delivered_customer_date=[None, DAY]),
            "order_items": rows("order_items", 40, order_item_id=[1, 2, None], price=money),
            "order_payments": rows("order_payments", 30, payment_sequential=[1, 2], payment_value=money)}
    tables = {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in data.items()}
    history = None
    for load in [f"nightly_2018010{day}" for day in range(1, 5)]:
        snapshot = order_snapshot(*[t.filter(t.batch_name <= load) for t in tables.values()])
        if history is None:
            history = snapshot.limit(0).withColumn("opened_by", F.lit("")).withColumn("closed_by", F.lit(None).cast("string"))
        found = compare_snapshot(history, snapshot, ["order_id"], load).collect()
        history = spark.createDataFrame(found, history.schema)
    got = replay_order_snapshots(*tables.values())
    assert got.columns == history.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, history.collect())) and len(found) > 8


def test_outliers_of_stored_loads_stay_and_sketches_are_near(spark, tmp_path):
    rng = random.Random(2)
    loads = [[Decimal(rng.randint(1, 100_000)) / 100 for _ in range(3_000)] for _ in range(4)]
    loads[1] += [None, Decimal(0), Decimal(-1)]
    tables, seen, reports = price_tables(spark, str(tmp_path), buckets=2), [], []
    frames = [spark.createDataFrame([made_up("order_items", order_id=str(i), price=p, batch_name=f"nightly_2018010{n}") for i, p in enumerate(prices)],
                                    SCHEMAS["order_items"]) for n, prices in enumerate(loads, 1)]
    for number, rows in enumerate([frames[0], frames[1].union(frames[2]), frames[3]]):
        for _ in range(2):  # a load that is run again changes nothing
            flag_prices(tables, rows, number)
        reports.append({r.batch_name: tuple(r) for r in outlier_report(tables).collect()})
    assert reports[0].items() <= reports[1].items() <= reports[2].items() and len(reports[2]) == 4
    for n, prices in enumerate(loads, 1):
        own = [float(p) for p in prices if p and p > 0]
        seen += own
        _, values, p99, outliers = reports[2][f"nightly_2018010{n}"]
        assert values == len(seen) and outliers == sum(v > p99 for v in own)
        assert sum(v <= p99 for v in seen) >= 0.985 * len(seen) and sum(v < p99 for v in seen) <= 0.995 * len(seen)
    assert tables.lines.read().count() == len(seen)


@pytest.mark.parametrize("prices", [[], [None, Decimal(0)]])
def test_loads_without_prices_leave_no_report(spark, tmp_path, prices):
    tables = price_tables(spark, str(tmp_path), buckets=2)
    flag_prices(tables, spark.createDataFrame([made_up("order_items", order_id="o", price=p) for p in prices], SCHEMAS["order_items"]), 0)
    assert outlier_report(tables).count() == 0
