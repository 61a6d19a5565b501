"""Nested JSON documents as flat tables: objects become columns, arrays become child tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

ORDER_DOCUMENT = """
    order_id string, order_status string,
    customer struct<customer_unique_id: string, customer_city: string, customer_state: string>,
    lines array<struct<order_item_id: int, product_id: string, seller_id: string,
                       price: decimal(12,2), freight_value: decimal(12,2)>>"""


def flatten(documents: DataFrame) -> DataFrame:
    """Fields of objects as columns named ``object__field``; arrays are left out."""
    columns = []
    for field in documents.schema:
        if isinstance(field.dataType, StructType):
            columns += [F.col(field.name)[c].alias(f"{field.name}__{c}") for c in field.dataType.names]
        elif not isinstance(field.dataType, ArrayType):
            columns.append(F.col(field.name))
    return documents.select(*columns)


def children(documents: DataFrame, array: str, key: str) -> DataFrame:
    """One row per element of ``array`` with its document's ``key``."""
    return documents.select(key, F.explode(array).alias("child")).select(key, "child.*")


def load_order_documents(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Load order documents (one JSON object per line) into the tables ``orders``
    and ``lines`` below ``folder``.

    Returns the lines with their order's status and customer. A document that
    does not fit the declared schema stops the load.
    """
    documents = spark.read.schema(ORDER_DOCUMENT).option("mode", "FAILFAST").json(path)
    orders, lines = os.path.join(folder, "orders"), os.path.join(folder, "lines")
    flatten(documents).write.parquet(orders)
    children(documents, "lines", "order_id").write.parquet(lines)
    return spark.read.parquet(lines).join(spark.read.parquet(orders), "order_id")
