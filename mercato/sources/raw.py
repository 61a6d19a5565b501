"""Raw (bronze) marketplace tables: names, business keys and declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Loader columns carried by every OLTP load.
LOADER_COLUMNS = ["is_deleted", "created_at", "updated_at", "source_file",
                  "batch_name", "_sdc_sequence", "_sdc_batched_at"]
SINGER_COLUMNS = ["_sdc_sequence", "_sdc_batched_at", "source_file", "batch_name"]

# Raw tables in load order, with their business keys (None: keyless table).
RAW_TABLES = ["shop_orders", "order_items", "order_payments", "order_reviews",
              "buyers", "products", "sellers", "geolocation", "category_translation"]

KEYS: dict[str, tuple[str, ...] | None] = {
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "buyers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "geolocation": None,
    "category_translation": ("product_category_name",),
}

_S, _I, _L, _D, _B, _TS = (T.StringType(), T.IntegerType(), T.LongType(),
                           T.DoubleType(), T.BooleanType(), T.TimestampType())
_MONEY = T.DecimalType(12, 2)


def _loader():
    return [("is_deleted", _B), ("created_at", _TS), ("updated_at", _TS),
            ("source_file", _S), ("batch_name", _S), ("_sdc_sequence", _L),
            ("_sdc_batched_at", _TS)]


def _schema(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema([
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS)] + _loader()),
    "order_items": _schema([
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", _MONEY), ("freight_value", _MONEY)]
        + _loader()),
    "order_payments": _schema([
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _MONEY)] + _loader()),
    "order_reviews": _schema([
        ("review_id", _S), ("order_id", _S), ("review_score", _I),
        ("review_comment_title", _S), ("review_comment_message", _S),
        ("review_creation_date", _TS), ("review_answer_timestamp", _TS)] + _loader()),
    "buyers": _schema([
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _I),
        ("customer_city", _S), ("customer_state", _S)] + _loader()),
    "products": _schema([
        ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _I),
        ("product_description_lenght", _I), ("product_photos_qty", _I),
        ("product_weight_g", _I), ("product_length_cm", _I), ("product_height_cm", _I),
        ("product_width_cm", _I)] + _loader()),
    "sellers": _schema([
        ("seller_id", _S), ("seller_zip_code_prefix", _I), ("seller_city", _S),
        ("seller_state", _S)] + _loader()),
    "geolocation": _schema([
        ("geolocation_zip_code_prefix", _I), ("geolocation_lat", _D),
        ("geolocation_lng", _D), ("geolocation_city", _S), ("geolocation_state", _S),
        ("updated_at", _TS), ("_sdc_sequence", _L), ("_sdc_batched_at", _TS),
        ("batch_name", _S), ("source_file", _S)]),
    "category_translation": _schema([
        ("product_category_name", _S), ("product_category_name_english", _S)]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))
