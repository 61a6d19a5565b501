"""A daily sales mart that follows order and line versions as they stream in.

Orders and lines arrive in any order, late by months and more than once. Each
micro-batch works out what its orders added to the mart before and what they
add now, and the mart takes the difference: a newer version that moves an order
to another day, changes a price or deletes a line takes back what the older one
had added. Only orders of the micro-batch are looked at, in the buckets that
hold them, so the cost follows the input and no late row is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import utc_date
from mercato.operators.dedup import latest, not_deleted
from mercato.sources.keyed import KeyedTable
from mercato.sources.raw import KEYS, SCHEMAS
from mercato.streaming.reviews import process_available, read_stream

TABLES = ("shop_orders", "order_items")
MEASURES = {"orders": T.LongType(), "lines": T.LongType(), "gmv": T.DecimalType(22, 2)}
MART = T.StructType([T.StructField("purchase_date", T.DateType())] + [T.StructField(m, t) for m, t in MEASURES.items()])


@dataclass(frozen=True)
class SalesTables:
    """Stored tables of the job: all landed rows, row versions by order, and the mart."""

    bronze: dict[str, KeyedTable]
    versions: dict[str, KeyedTable]
    mart: KeyedTable


def sales_tables(spark: SparkSession, folder: str, buckets: int = 64) -> SalesTables:
    """Both version tables are dealt by order, so an order and its lines share a bucket number.
    The mart has a row a day and one bucket."""
    def table(layer: str, name: str) -> KeyedTable:
        return KeyedTable(spark, f"{folder}/{layer}/{name}", SCHEMAS[name], KEYS[name], buckets, dealt_by=["order_id"])
    return SalesTables({t: table("bronze", t) for t in TABLES}, {t: table("versions", t) for t in TABLES},
                       KeyedTable(spark, f"{folder}/mart", MART, ["purchase_date"], 1))


def daily_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, their lines and summed prices (NULL as 0) per UTC purchase date, from row versions."""
    current = not_deleted(latest(orders, KEYS["shop_orders"])).filter(F.col("order_purchase_timestamp").isNotNull())
    per_order = not_deleted(latest(lines, KEYS["order_items"])).groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("price").alias("gmv"))
    return (current.join(per_order, "order_id", "left").groupBy(utc_date("order_purchase_timestamp").alias("purchase_date"))
                   .agg(F.count("*").alias("orders"), F.sum("lines").alias("lines"), F.sum("gmv").alias("gmv"))
                   .select("purchase_date", *[F.coalesce(F.col(m).cast(t), F.lit(0)).cast(t).alias(m) for m, t in MEASURES.items()]))


def apply_sales(tables: SalesTables, landed: dict[str, DataFrame], number: int) -> None:
    """Bring all tables from the version before ``number`` to ``number``.

    Everything is worked out from the versions before, so a run that stopped half
    way is repeated as a whole; tables that had got there stay as they are.
    """
    for name in TABLES:
        tables.bronze[name].commit(number, landed[name])
    orders = landed["shop_orders"].select("order_id").union(landed["order_items"].select("order_id")).distinct()
    touched = tables.versions["shop_orders"].touched(orders)
    stored = {t: tables.versions[t].read(touched, number).join(orders, "order_id", "left_semi") for t in TABLES}
    now = daily_totals(*[stored[t].unionByName(landed[t]) for t in TABLES])
    before = daily_totals(*[stored[t] for t in TABLES]).select("purchase_date", *[(-F.col(m)).alias(m) for m in MEASURES])
    mart = tables.mart.read(before=number).unionByName(now).unionByName(before).groupBy("purchase_date").agg(
        *[F.sum(m).cast(t).alias(m) for m, t in MEASURES.items()])
    tables.mart.commit(number, mart.filter("orders > 0"), replaced=[0])
    for name in TABLES:
        tables.versions[name].add_versions(number, landed[name])


def run_sales_mart(spark: SparkSession, sources: dict[str, str], tables: SalesTables, checkpoint: str,
                   files_per_trigger: int | None = None) -> None:
    """Process every landed file of both ``sources`` (table name to folder), then stop (restartable).

    Both inputs run as one stream, so a micro-batch holds rows of either or both
    and one checkpoint covers them.
    """
    def tagged(name: str) -> DataFrame:
        rows = read_stream(spark, sources[name], SCHEMAS[name], files_per_trigger)
        return rows.select(*[F.struct(*SCHEMAS[t].names).alias(t) if t == name else F.lit(None).cast(SCHEMAS[t]).alias(t) for t in TABLES])

    def write(batch: DataFrame, number: int) -> None:
        apply_sales(tables, {t: batch.filter(F.col(t).isNotNull()).select(f"{t}.*") for t in TABLES}, number)

    process_available(tagged(TABLES[0]).union(tagged(TABLES[1])), write, checkpoint)
