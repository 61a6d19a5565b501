"""Typed tables from all-text exports: malformed values become NULL and are kept aside."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercato.operators.dedup import latest
from mercato.sources.raw import SCHEMAS

POINT = ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"]
# Key of each staged table (None: distinct points) and the columns whose values are reported.
STAGED: dict[str, tuple[list[str] | None, list[str]]] = {
    "shop_orders": (["order_id"], [
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date"]),
    "order_items": (["order_id", "order_item_id"], ["shipping_limit_date", "price", "freight_value"]),
    "order_payments": (["order_id", "payment_sequential"], ["payment_installments", "payment_value"]),
    "order_reviews": (["review_id", "order_id"], ["review_score", "review_creation_date", "review_answer_timestamp"]),
    "products": (["product_id"], [
        "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm"]),
    "geolocation": (None, ["geolocation_lat", "geolocation_lng"]),
}


def typed(text: DataFrame, schema: StructType) -> DataFrame:
    """``text`` cast to ``schema``; a value that does not parse becomes NULL."""
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])


def malformed(text: DataFrame, schema: StructType, columns: Sequence[str]) -> DataFrame:
    """``column_name`` and ``original`` of every value in ``columns`` that does not parse."""
    found = [F.when(F.col(c).isNotNull() & F.col(c).try_cast(schema[c].dataType).isNull(),
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("original"))) for c in columns]
    return text.select(F.explode(F.array_compact(F.array(*found))).alias("found")).select("found.*")


def stage_typed(spark: SparkSession, exports: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Stage all-text ``exports`` (by table name) as typed tables below ``folder``.

    Writes ``<table>`` with one row per key (the last one loaded) and
    ``malformed/table_name=<table>`` with the values that did not parse. Returns
    for each reported column how many values were malformed, how many rows are
    staged and how many of them hold NULL.
    """
    reports = []
    for name, text in exports.items():
        (keys, columns), schema = STAGED[name], SCHEMAS[name]
        rows = typed(text, schema)
        staged = latest(rows, keys, ["_sdc_sequence"]) if keys else rows.select(*POINT).distinct()
        staged.write.parquet(os.path.join(folder, name))
        errors = os.path.join(folder, "malformed", f"table_name={name}")
        malformed(text, schema, columns).write.parquet(errors)
        nulls = spark.read.parquet(os.path.join(folder, name)).agg(
            F.count("*").alias("staged_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        per_column = nulls.select("staged_rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_values")) for c in columns])).alias("c"))
        counts = spark.read.parquet(errors).groupBy("column_name").agg(F.count("*").alias("malformed_values"))
        reports.append(per_column.select("staged_rows", "c.*").join(counts, "column_name", "left").select(
            F.lit(name).alias("table_name"), "column_name",
            F.coalesce("malformed_values", F.lit(0)).cast("bigint").alias("malformed_values"), "staged_rows", "null_values"))
    return reduce(DataFrame.unionByName, reports)
