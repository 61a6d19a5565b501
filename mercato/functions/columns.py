"""Column expressions shared by the jobs.

All calendar logic works on UTC instants through integer micro-second
arithmetic, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_trim(c) -> Column:
    return F.lower(F.trim(col(c)))


def upper_trim(c) -> Column:
    return F.upper(F.trim(col(c)))


def blank_to_null(c) -> Column:
    """NULL for NULL, empty or blank text; otherwise the trimmed text."""
    t = F.trim(col(c))
    return F.when(F.length(t) > 0, t)


def micros(c) -> Column:
    return F.unix_micros(col(c))


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC."""
    m = micros(c)
    days = (m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_month(c) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(c), "month")


def utc_hour(c) -> Column:
    return (F.pmod(micros(c), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def calendar_days(end, start) -> Column:
    """Whole UTC calendar days from ``start`` to ``end`` (date difference)."""
    return F.datediff(utc_date(end), utc_date(start))


def days_truncated(end, start) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    d = micros(end) - micros(start)
    return F.when(d >= 0, F.floor(d / F.lit(MICROS_PER_DAY))).otherwise(
        F.ceil(d / F.lit(MICROS_PER_DAY))).cast("bigint")


def days_floor(end, start) -> Column:
    """Whole days from ``start`` to ``end`` rounded down (negative spans go lower)."""
    d = micros(end) - micros(start)
    return ((d - F.pmod(d, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def days_fraction(end, start) -> Column:
    return (micros(end) - micros(start)) / F.lit(float(MICROS_PER_DAY))


def hours_fraction(end, start) -> Column:
    return (micros(end) - micros(start)) / F.lit(float(MICROS_PER_HOUR))


def sunday_week(d) -> Column:
    """Week of year with weeks starting Sunday; days before the first Sunday are week 0."""
    d = col(d)
    return F.floor((F.dayofyear(d) + 6 - (F.dayofweek(d) - 1)) / 7).cast("int")


def season(month) -> Column:
    """Southern-hemisphere season of a month number."""
    m = col(month)
    return (F.when(m.isin(12, 1, 2), "summer").when(m.isin(3, 4, 5), "autumn")
             .when(m.isin(6, 7, 8), "winter").when(m.isin(9, 10, 11), "spring"))


# Delivery-timeliness buckets by days versus the estimate, in display order.
DELIVERY_BUCKETS = ["Early / on-time", "1-3 days late", "4-7 days late", "8+ days late"]


def delivery_bucket(days) -> Column:
    d = col(days)
    return (F.when(d <= 0, DELIVERY_BUCKETS[0]).when(d <= 3, DELIVERY_BUCKETS[1])
             .when(d <= 7, DELIVERY_BUCKETS[2]).when(d.isNotNull(), DELIVERY_BUCKETS[3]))


def delivery_bucket_order(bucket) -> Column:
    b = col(bucket)
    out = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(DELIVERY_BUCKETS, 1))):
        out = F.when(b == name, F.lit(i)).otherwise(out)
    return out


# Review-score buckets.
REVIEW_BUCKETS = ["1-2 ★ (detractor)", "3 ★ (passive)", "4-5 ★ (promoter)"]


def review_bucket(score) -> Column:
    s = col(score)
    return (F.when(s <= 2, REVIEW_BUCKETS[0]).when(s == 3, REVIEW_BUCKETS[1])
             .when(s >= 4, REVIEW_BUCKETS[2]))


def md5_key(*parts, sep: str = "-") -> Column:
    """Lower-hex MD5 of the parts joined by ``sep`` (surrogate key); NULL if a part is NULL."""
    joined = [x for p in parts for x in (F.lit(sep), col(p).cast("string"))][1:]
    return F.md5(F.concat(*joined))


def ratio(num, den) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def money_sum(c) -> Column:
    """Sum of DECIMAL(12,2) money as DECIMAL(22,2)."""
    return F.sum(col(c)).cast("decimal(22,2)")


def null_safe_changed(a, b) -> Column:
    return ~col(a).eqNullSafe(col(b))


def zero_money() -> Column:
    """0 as DECIMAL(22,2), the type of money sums."""
    return F.lit(0).cast("decimal(22,2)")


def scalars(one_row: DataFrame, *names: str) -> list[Column]:
    """The columns of a one-row frame (a global aggregate) as scalar subqueries.

    Spark runs each subquery once, merges those over the same frame into one
    job and fails if the frame has more than one row, so attaching totals or
    fitted constants to a table never multiplies its rows.
    """
    return [one_row.select(n).scalar().alias(n) for n in (names or one_row.columns)]


def with_scalars(df: DataFrame, *one_rows: DataFrame) -> DataFrame:
    """``df`` with every column of the one-row frames appended."""
    return df.select("*", *[c for r in one_rows for c in scalars(r)])
