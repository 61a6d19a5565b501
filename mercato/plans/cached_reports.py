"""Dashboard figures that are asked for often and change only with a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mercato.operators.dedup import current
from mercato.sources.raw import KEYS, SCHEMAS
from mercato.sources.stored_results import Report, StoredResults

REPORTS = {
    "gmv": Report("SELECT CAST(sum(price) AS DOUBLE) AS value FROM {order_items} LEFT SEMI JOIN {shop_orders} USING (order_id)",
                  ["shop_orders", "order_items"]),
    "mean_score": Report("SELECT avg(review_score) AS value FROM {order_reviews}", ["order_reviews"]),
    "categories": Report("SELECT CAST(count(DISTINCT product_category_name) AS DOUBLE) AS value FROM {products}", ["products"]),
}
# A review that was given for two orders counts for both.
REPORT_KEYS = KEYS | {"order_reviews": ("review_id", "order_id")}
# Not read: they come last when versions are compared, so they only decide between rows that are equal in all other columns.
UNREAD = ("created_at", "source_file", "batch_name", "_sdc_batched_at")


def dashboard_results(spark: SparkSession, path: str) -> StoredResults:
    """Stored results over the current rows of landed raw tables."""
    def read(name: str, folders: Sequence[str]) -> DataFrame:
        schema = T.StructType([field for field in SCHEMAS[name] if field.name not in UNREAD])
        landed = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
        return current(landed, REPORT_KEYS[name])
    return StoredResults(spark, path, read)
