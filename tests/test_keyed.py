"""Tables kept current by key, and the streams that keep them."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.plans.history import review_history
from mercato.sources.keyed import KeyedTable
from mercato.sources.raw import SCHEMAS
from mercato.streaming import reviews, sales

from .made_up import made_up

REVIEW = {c: i for i, c in enumerate(SCHEMAS["order_reviews"].names)}
SCHEMA = "id int, part string, updated_at int, _sdc_sequence int, value string"


@pytest.fixture
def table(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    return KeyedTable(spark, str(tmp_path / "table"), schema, ["id", "part"], buckets=4)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_versions_are_added_merged_and_repeated_without_harm(spark, table):
    rng, newest = random.Random(1), {}
    assert rows(table.current_rows()) == []
    for number in range(9):
        load = [(rng.randint(1, 12), rng.choice(["x", None]), rng.randint(1, 30), i, f"{number}.{i}") for i in range(10)]
        for r in load:
            newest[r[:2]] = max(newest.get(r[:2], r), r, key=lambda r: r[2:])
        for _ in range(2):  # a load that is run again changes nothing
            table.add_versions(number, spark.createDataFrame(load, SCHEMA), most_files=3)
        assert max(map(len, table.files().values())) <= 3
    assert rows(table.current_rows()) == sorted(newest.values(), key=str)
    assert table.versions() == list(range(9))


def test_only_touched_buckets_are_rewritten_and_readers_see_whole_loads(spark, table):
    table.commit(0, spark.createDataFrame([(i, "x", 1, 1, "old") for i in range(20)], SCHEMA))
    before, load = table.files(), spark.createDataFrame([(3, "x", 2, 1, "new")], SCHEMA)
    touched = table.touched(load)
    table.rewrite(1, load, lambda stored, new: stored.join(new, ["id", "part"], "left_anti").select(*new.columns).union(new))
    assert len(touched) == 1 and {b for b, f in table.files().items() if f != before[b]} == touched
    assert [r[0] for r in rows(table.read().filter("value = 'new'"))] == [3] and table.read().count() == 20
    assert table.read(before=1).filter("value = 'new'").count() == 0
    # A load that stopped before its list was complete stays unseen.
    load.withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(f"{table.path}/data/2-lost")
    with open(f"{table.path}/versions/2.lost.draft", "w") as draft:
        draft.write('{"0": ["2-lo')
    assert table.read().count() == 20 and table.versions() == [0, 1]


def land(spark, name, data, folder):
    """One file per call, as loads land."""
    spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("seed", [1, 2])
def test_sales_mart_follows_versions_in_any_order(spark, tmp_path, seed):
    """Orders change day, are deleted and come back; lines change price; files come twice; the stream stops between."""
    rng = random.Random(seed)
    start = dt.datetime(2018, 1, 1, 22)
    orders = [made_up("shop_orders", order_id=f"o{rng.randint(1, 8)}", order_purchase_timestamp=start + dt.timedelta(hours=rng.randint(0, 90)),
                      _sdc_sequence=i, updated_at=start + dt.timedelta(days=rng.randint(0, 5)), is_deleted=rng.random() < 0.2) for i in range(40)]
    lines = [made_up("order_items", order_id=f"o{rng.randint(1, 9)}", order_item_id=rng.choice([1, 2, None]), _sdc_sequence=i,
                     price=rng.choice([None, Decimal("1.10"), Decimal("7.00")]), updated_at=start + dt.timedelta(days=rng.randint(0, 5)),
                     is_deleted=rng.random() < 0.2) for i in range(60)]
    sources = {name: str(tmp_path / name) for name in sales.TABLES}
    tables = sales.sales_tables(spark, str(tmp_path / "tables"), buckets=3)
    for third in range(3):
        for name, data in (("shop_orders", orders), ("order_items", lines)):
            land(spark, name, data[third::3] + data[:5], sources[name])
        sales.run_sales_mart(spark, sources, tables, str(tmp_path / "checkpoint"))

    def newest(data, name, keys):
        """Current rows, compared as the tables' columns stand."""
        at, best = {c: i for i, c in enumerate(SCHEMAS[name].names)}, {}
        for r in data:
            key = tuple(r[at[k]] for k in keys)
            best[key] = max(best.get(key, r), r, key=lambda r: (r[at["updated_at"]], r[at["_sdc_sequence"]]))
        return [dict(zip(at, r)) for r in best.values() if not r[at["is_deleted"]]]

    want = {}
    kept = newest(lines, "order_items", ["order_id", "order_item_id"])
    for o in newest(orders, "shop_orders", ["order_id"]):
        day = want.setdefault(o["order_purchase_timestamp"].date(), [0, 0, Decimal(0)])
        own = [line for line in kept if line["order_id"] == o["order_id"]]
        day[0], day[1], day[2] = day[0] + 1, day[1] + len(own), day[2] + sum(line["price"] or 0 for line in own)
    assert {r[0]: list(r[1:]) for r in tables.mart.read().collect()} == want
    assert tables.bronze["shop_orders"].read().count() == len(orders) + 15


def test_review_streams_equal_one_pass(spark, tmp_path):
    rng, start = random.Random(5), dt.datetime(2018, 1, 1)
    loads = [[made_up("order_reviews", review_id=f"r{rng.randint(1, 6)}", order_id="o", review_score=rng.randint(1, 5), _sdc_sequence=i,
                      review_answer_timestamp=start + dt.timedelta(days=rng.randint(0, 9)), updated_at=start + dt.timedelta(days=rng.randint(0, 9)),
                      batch_name=f"nightly_2018010{load}") for i in range(6)] for load in range(3)]
    source, everything = str(tmp_path / "source"), spark.createDataFrame(sum(loads, []), reviews.REVIEWS)
    history = reviews.stored_history(spark, str(tmp_path / "history"), buckets=3)
    newest = reviews.newest_reviews(spark, str(tmp_path / "newest"), buckets=3)
    for load in loads:
        land(spark, "order_reviews", load, source)
        reviews.run_reviews_history(spark, source, history, str(tmp_path / "a"))
        reviews.run_reviews_upsert(spark, source, newest, str(tmp_path / "b"))
    assert rows(history.read()) == rows(review_history(everything).select(*reviews.HISTORY.names))
    best = {}
    for r in sum(loads, []):
        best[r[0]] = max(best.get(r[0], r), r, key=lambda r: (r[REVIEW["updated_at"]], r[REVIEW["_sdc_sequence"]], r[REVIEW["review_score"]]))
    at = [REVIEW[c] for c in ("review_id", "review_score", "updated_at", "review_answer_timestamp")]
    assert {tuple(r[i] for i in at) for r in newest.current_rows().collect()} == {tuple(r[i] for i in at) for r in best.values()}
