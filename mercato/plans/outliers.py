"""Prices far above those seen so far, flagged load by load.

Every load leaves a quantile sketch of all prices up to then. The next load
merges its own prices into the last sketch, so earlier loads are never read
again, and what was flagged once stays as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.session import run_dir
from mercato.sources.keyed import KeyedTable
from mercato.sources.raw import SCHEMAS, read_raw

PERCENTILE = 0.99
# Size of the sketches. Their quantiles are then off by about 0.1 % of all values.
SKETCH_SIZE = 4000
SUMMARY = T.StructType([T.StructField("batch_name", T.StringType()), T.StructField("values_so_far", T.LongType()),
                        T.StructField("p99", T.DoubleType()), T.StructField("sketch", T.BinaryType())])
FLAGGED = T.StructType(SCHEMAS["order_items"].fields + [T.StructField("p99", T.DoubleType()), T.StructField("is_outlier", T.BooleanType())])


@dataclass(frozen=True)
class PriceTables:
    """A summary per load, and all lines with a price and their flag."""

    summaries: KeyedTable
    lines: KeyedTable


def price_tables(spark: SparkSession, folder: str, buckets: int = 64) -> PriceTables:
    return PriceTables(KeyedTable(spark, f"{folder}/summaries", SUMMARY, ["batch_name"], 1),
                       KeyedTable(spark, f"{folder}/lines", FLAGGED, ["order_id"], buckets))


def flag_prices(tables: PriceTables, lines: DataFrame, number: int) -> None:
    """Add the loads in ``lines`` as version ``number``. Their names must follow those stored.

    Several loads can come at once; each is held against the lines up to its own
    end. Prices of zero, below or NULL are no values. A version that is there
    already stays as it is.
    """
    priced = lines.filter(F.col("price") > 0)
    own = priced.groupBy("batch_name").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double(F.col("price").cast("double"), F.lit(SKETCH_SIZE)).alias("own"))
    last = tables.summaries.read(before=number).orderBy(F.desc("batch_name")).limit(1)
    # One row per new load and one for all before, so the window stays small.
    so_far = Window.orderBy("batch_name").rowsBetween(Window.unboundedPreceding, 0)
    merged = (own.withColumn("new", F.lit(True)).union(last.select("batch_name", "values_so_far", "sketch", F.lit(False)))
                 .select("batch_name", "new", F.sum("n").over(so_far).alias("values_so_far"), F.kll_merge_agg_double("own").over(so_far).alias("sketch")))
    tables.summaries.commit(number, merged.filter("new").withColumn(
        "p99", F.kll_sketch_get_quantile_double("sketch", F.lit(PERCENTILE))))
    limits = tables.summaries.read().select("batch_name", "p99")
    tables.lines.commit(number, priced.join(limits, "batch_name").withColumn("is_outlier", F.col("price").cast("double") > F.col("p99")))


def outlier_report(tables: PriceTables) -> DataFrame:
    """Per load: values up to its end, their 99th percentile and the load's own values above it."""
    flagged = tables.lines.read().groupBy("batch_name").agg(F.count_if("is_outlier").alias("outliers"))
    return tables.summaries.read().drop("sketch").join(flagged, "batch_name").select("batch_name", "values_so_far", "p99", "outliers")


def price_outliers_by_load(spark: SparkSession, base: str) -> DataFrame:
    """All order lines flagged load by load, and the report."""
    tables = price_tables(spark, run_dir(spark, "price_outliers_by_load"), buckets=8)
    flag_prices(tables, read_raw(spark, base, "order_items"), 0)
    return outlier_report(tables)
