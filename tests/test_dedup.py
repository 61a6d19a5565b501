import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.operators.dedup import CHANGE_ORDER, current, latest, top_value

T = dt.datetime


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_orders_then_breaks_ties_on_the_rest_with_null_lowest(spark):
    df = spark.createDataFrame([
        ("a", T(2020, 1, 2), 1, "x", False),
        ("a", T(2020, 1, 2), 1, None, False),     # same order columns, NULL payload loses
        ("a", T(2020, 1, 1), 9, "z", False),      # older change, loses despite higher sequence
        ("b", T(2020, 1, 1), 1, "p", True),
        ("b", T(2020, 1, 1), 2, "q", False),      # higher sequence wins
        (None, T(2020, 1, 1), 1, "n1", False),    # NULL keys form one group
        (None, T(2020, 1, 1), 1, "n2", False),
    ], "k string, updated_at timestamp, _sdc_sequence int, v string, is_deleted boolean")
    got = {r.k: r.v for r in latest(df, ["k"]).collect()}
    assert got == {"a": "x", "b": "q", None: "n2"}


def test_latest_equals_row_number_form_and_is_idempotent(spark):
    data = [(f"k{i % 7}", T(2020, 1, 1 + i % 3), i % 4, f"v{i % 5}" if i % 6 else None, i % 2 == 0)
            for i in range(200)]
    df = spark.createDataFrame(data, "k string, updated_at timestamp, _sdc_sequence int, v string, is_deleted boolean")
    a = latest(df, ["k"])
    first = F.row_number().over(Window.partitionBy("k").orderBy(*[F.col(c).desc_nulls_last() for c in (*CHANGE_ORDER, "v", "is_deleted")]))
    b = df.withColumn("place", first).filter("place = 1").drop("place")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert latest(a, ["k"]).exceptAll(a).count() == 0


def test_latest_is_independent_of_partitioning(spark):
    data = [(f"k{i % 11}", T(2020, 1, 1), i % 3, f"v{i}") for i in range(300)]
    df = spark.createDataFrame(data, "k string, updated_at timestamp, _sdc_sequence int, v string")
    one = latest(df.repartition(1), ["k"]).collect()
    many = latest(df.repartition(13), ["k"]).collect()
    assert sorted(one) == sorted(many)


def test_current_drops_keys_whose_latest_version_is_deleted(spark):
    df = spark.createDataFrame([
        ("a", T(2020, 1, 1), 1, False), ("a", T(2020, 1, 2), 2, True),
        ("b", T(2020, 1, 1), 1, True), ("b", T(2020, 1, 2), 2, False),
    ], "k string, updated_at timestamp, _sdc_sequence int, is_deleted boolean")
    assert rows(current(df, ["k"]), "k") == [("b",)]


def test_top_value_prefers_count_then_smallest_value(spark):
    df = spark.createDataFrame([("o", "b"), ("o", "a"), ("o", "b"), ("o", "a"), ("o", None), ("p", "z")],
                               "k string, v string")
    got = {r.k: (r.v, r.v_count) for r in top_value(df, ["k"], "v").collect()}
    assert got == {"o": ("a", 2), "p": ("z", 1)}
