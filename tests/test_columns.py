import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercato.functions import columns as C

UTC = dt.timezone.utc


def one(spark, expr, **values):
    cols = ", ".join(f"{k} timestamp" for k in values)
    df = spark.createDataFrame([tuple(values.values())], cols)
    return df.select(expr.alias("x")).first().x


def test_day_differences_differ_around_midnight(spark):
    a = dt.datetime(2018, 1, 2, 0, 30, tzinfo=UTC)   # 1 hour after b, across midnight
    b = dt.datetime(2018, 1, 1, 23, 30, tzinfo=UTC)
    assert one(spark, C.calendar_days("a", "b"), a=a, b=b) == 1
    assert one(spark, C.days_truncated("a", "b"), a=a, b=b) == 0
    assert one(spark, C.days_truncated("b", "a"), a=a, b=b) == 0      # -1 h truncates to 0
    assert one(spark, C.days_floor("b", "a"), a=a, b=b) == -1         # -1 h floors to -1
    assert one(spark, C.days_fraction("a", "b"), a=a, b=b) == pytest.approx(1 / 24)


def test_utc_parts_do_not_depend_on_session_zone(spark):
    ts = dt.datetime(2018, 3, 31, 23, 30, tzinfo=UTC)
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert one(spark, C.utc_date("a"), a=ts) == dt.date(2018, 3, 31)
        assert one(spark, C.utc_month("a"), a=ts) == dt.date(2018, 3, 1)
        assert one(spark, C.utc_hour("a"), a=ts) == 23
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


@pytest.mark.parametrize("day, week", [(dt.date(2017, 1, 1), 1), (dt.date(2016, 1, 1), 0),
                                        (dt.date(2016, 1, 3), 1), (dt.date(2018, 12, 31), 52)])
def test_sunday_week(spark, day, week):
    df = spark.createDataFrame([(day,)], "d date")
    assert df.select(C.sunday_week("d").alias("w")).first().w == week == int(day.strftime("%U"))


def test_buckets_and_season(spark):
    df = spark.createDataFrame([(v,) for v in [-3, 0, 1, 3, 4, 7, 8, None]], "d int")
    got = [r.b for r in df.select(C.delivery_bucket("d").alias("b")).collect()]
    assert got == ["Early / on-time", "Early / on-time", "1-3 days late", "1-3 days late", "4-7 days late",
                   "4-7 days late", "8+ days late", None]
    s = spark.createDataFrame([(m,) for m in [12, 3, 6, 9]], "m int")
    assert [r.s for r in s.select(C.season("m").alias("s")).collect()] == ["summer", "autumn", "winter", "spring"]
    r = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5, None]], "s int")
    assert [x.b for x in r.select(C.review_bucket("s").alias("b")).collect()][:3] == [
        "1-2 ★ (detractor)", "1-2 ★ (detractor)", "3 ★ (passive)"]


def test_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    assert [r.x for r in df.select(C.ratio("a", "b").alias("x")).collect()] == [None, None, 1.5]
