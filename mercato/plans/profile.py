"""Profiles of raw and current tables: counts, duplicates, missing values,
distribution summaries and outlier bounds."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators.stats import grouped_exact_quantiles
from mercato.plans.model import Shop
from mercato.sources.raw import KEYS, RAW_TABLES, read_raw


def _open_table(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """A table by catalog name, else the Parquet table below ``base``; None if absent."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    try:
        return read_raw(spark, base, name)
    except AnalysisException:
        return None


def table_count_report(spark: SparkSession, base: str, tables=tuple(RAW_TABLES)) -> DataFrame:
    """Row count per raw table; a missing table counts 0 with present = false."""
    parts = []
    for name in tables:
        df = _open_table(spark, base, name)
        if df is None:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"),
                                               F.lit(0).cast("bigint").alias("row_count"),
                                               F.lit(False).alias("present")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(True).alias("present")))
    return reduce(DataFrame.unionByName, parts)


def duplicate_audit(spark: SparkSession, base: str, tables=tuple(RAW_TABLES)) -> DataFrame:
    """Rows versus distinct key tuples and distinct whole rows per raw table."""
    parts = []
    for name in tables:
        df = read_raw(spark, base, name)
        keys = KEYS.get(name)
        key_cols = list(keys) if keys else df.columns
        total = df.agg(F.count(F.lit(1)).alias("total_rows"))
        # Distinct tuples via a grouped count: NULL parts are values of their own.
        distinct_keys = df.groupBy(*key_cols).count().agg(F.count(F.lit(1)).alias("distinct_keys"))
        distinct_rows = df.groupBy(*df.columns).count().agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(C.with_scalars(total, distinct_keys, distinct_rows).select(
            F.lit(name).alias("table_name"),
            F.lit(",".join(keys) if keys else "*").alias("key_columns"),
            "total_rows", "distinct_keys",
            (F.col("total_rows") - F.col("distinct_keys")).alias("duplicate_rows"),
            (F.col("total_rows") - F.col("distinct_rows")).alias("exact_copies")))
    return reduce(DataFrame.unionByName, parts)


def missing_value_profile(spark: SparkSession, base: str, tables=tuple(RAW_TABLES)) -> DataFrame:
    """Non-NULL count and NULL percentage of every column of every raw table,
    one pass per table."""
    parts = []
    for name in tables:
        df = read_raw(spark, base, name)
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}")
                                                        for i, c in enumerate(df.columns)])
        cols = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                  F.lit(f.dataType.simpleString()).alias("data_type"),
                                  F.col(f"_nn{i}").alias("non_null"))
                         for i, f in enumerate(df.schema.fields)])
        parts.append(agg.select("_rows", F.explode(cols).alias("c")).select(
            F.lit(name).alias("table_name"), "c.column_name", "c.data_type",
            F.col("c.non_null").cast("bigint").alias("non_null"),
            F.when(F.col("_rows") > 0, F.lit(100.0) * (F.col("_rows") - F.col("c.non_null")) / F.col("_rows"))
             .otherwise(F.lit(0.0)).alias("missing_pct")))
    return reduce(DataFrame.unionByName, parts)


def _long(df: DataFrame, columns) -> DataFrame:
    """(column_name, value) rows: every listed column of ``df`` as double."""
    return df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                  F.col(c).cast("double").alias("value"))
                                         for c in columns])).alias("_p")).select("_p.*")


def _names(spark: SparkSession, columns) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))


def describe(df: DataFrame, columns) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per numeric column.

    All columns are profiled in one pass over a long (column_name, value)
    table, so the moments and the quantiles cost one shuffle each however
    many columns there are.
    """
    long = _long(df, columns)
    v = F.col("value")
    moments = long.groupBy("column_name").agg(F.count(v).alias("count"), F.avg(v).alias("mean"),
                                              F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                                              F.max(v).alias("max"))
    q = grouped_exact_quantiles(long, "column_name", "value", [0.25, 0.5, 0.75])
    return (_names(df.sparkSession, columns).join(moments, "column_name", "left")
            .join(q, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min",
                    F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max"))


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Distribution summary of current line price and freight."""
    return describe(Shop(spark, base).items, ["price", "freight_value"])


def iqr_fences(long: DataFrame, k: float = 1.5) -> DataFrame:
    """Per column of a long (column_name, value) table: quartiles, IQR fences
    and the number of values outside them."""
    q = grouped_exact_quantiles(long, "column_name", "value", [0.25, 0.75])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("column_name", F.col("q0").alias("q1"), F.col("q1").alias("q3")).select(
        "column_name", "q1", "q3", (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"))
    # One fence row per profiled column: a small, bounded broadcast.
    outside = (long.join(F.broadcast(fences.select("column_name", "lower", "upper")), "column_name")
                   .groupBy("column_name")
                   .agg(F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
                        .alias("outliers")))
    return fences.join(outside, "column_name", "left").select(
        "column_name", "q1", "q3", "lower", "upper", F.coalesce("outliers", F.lit(0)).alias("outliers"))


def iqr_bounds(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Quartiles, IQR fences and the number of values outside them for one column."""
    return iqr_fences(_long(df, [column]), k)


def iqr_outliers(spark: SparkSession, base: str) -> DataFrame:
    """IQR outlier bounds and counts for line price, freight and payment value."""
    shop = Shop(spark, base)
    long = _long(shop.items, ["price", "freight_value"]).unionByName(_long(shop.payments, ["payment_value"]))
    return iqr_fences(long)


def load_health(spark: SparkSession, base: str, loads_before: int = 7, drop: float = 0.2, max_hours: float = 26) -> DataFrame:
    """Row count and age of every load of every table, with flags.

    ``volume_drop``: more than ``drop`` below the mean of the ``loads_before`` loads
    before it. ``was_stale``: more than ``max_hours`` after the load before it.
    """
    loads = reduce(DataFrame.unionByName, [
        read_raw(spark, base, name).groupBy("batch_name").agg(
            F.count("*").alias("load_rows"), F.max("_sdc_batched_at").alias("loaded_at"))
        .withColumn("table_name", F.lit(name)) for name in RAW_TABLES if name != "category_translation"])
    earlier = Window.partitionBy("table_name").orderBy("batch_name")
    rated = (loads.withColumn("trailing_mean", F.avg("load_rows").over(earlier.rowsBetween(-loads_before, -1)))
                  .withColumn("hours_since_previous", C.hours_fraction("loaded_at", F.lag("loaded_at").over(earlier))))
    return rated.select(
        "table_name", "batch_name", "load_rows", "trailing_mean",
        F.coalesce(F.col("load_rows") < F.col("trailing_mean") * (1 - drop), F.lit(False)).alias("volume_drop"),
        "loaded_at", "hours_since_previous",
        F.coalesce(F.col("hours_since_previous") > max_hours, F.lit(False)).alias("was_stale"))
