"""Data contracts: what a gold table must look like, enforced when it is written.

A table whose column names or types differ from the declared ones is refused as a
whole. Rows that break a rule go to quarantine with their reasons; all others
are written as they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import columns as C
from mercato.operators.dedup import current
from mercato.plans.quality import ORDER_STATUSES
from mercato.session import run_dir
from mercato.sources.raw import KEYS, SCHEMAS, read_raw


@dataclass(frozen=True)
class Contract:
    """Keys, declared columns and, by reason, the condition that puts a row in quarantine.

    ``parents`` names for a reason a column whose value must occur as the key
    of another table, given by name.
    """

    keys: Sequence[str]
    schema: T.StructType
    broken: dict[str, Column] = field(default_factory=dict)
    parents: dict[str, tuple[str, str]] = field(default_factory=dict)


def outside(column: str, lowest: int, highest: int) -> Column:
    """True for a value outside the bounds; NULL passes."""
    return ~F.col(column).between(lowest, highest)


def shop_contracts() -> dict[str, Contract]:
    sizes = {"product_name_lenght": 100, "product_photos_qty": 100, "product_description_lenght": 5_000, "product_weight_g": 50_000,
             "product_length_cm": 200, "product_height_cm": 200, "product_width_cm": 200}
    odd_size = reduce(Column.__or__, [F.coalesce(outside(c, 0, most), F.lit(False)) for c, most in sizes.items()])
    return {
        "shop_orders": Contract(KEYS["shop_orders"], SCHEMAS["shop_orders"],
                                {"status_unknown": ~C.lower_trim("order_status").isin(ORDER_STATUSES)},
                                {"customer_unknown": ("customer_id", "buyers")}),
        "buyers": Contract(KEYS["buyers"], SCHEMAS["buyers"],
                           {"city_missing": F.col("customer_city").isNull(), "state_missing": F.col("customer_state").isNull()}),
        "products": Contract(KEYS["products"], SCHEMAS["products"], {"size_out_of_range": odd_size}),
        "order_reviews": Contract(("review_id", "order_id"), SCHEMAS["order_reviews"],
                                  {"score_missing": F.col("review_score").isNull(), "score_out_of_range": outside("review_score", 1, 5)}),
    }


def check_columns(name: str, rows: DataFrame, schema: T.StructType) -> None:
    """Refuse a table with missing, unknown or differently typed columns. Their order is free."""
    declared, given = ({f.name: f.dataType.simpleString() for f in s.fields} for s in (schema, rows.schema))
    wrong = sorted(c for c in declared | given if declared.get(c) != given.get(c))
    if wrong:
        raise ValueError(f"{name} breaks its contract: " + ", ".join(
            f"{c} is {given.get(c, 'missing')}, declared {declared.get(c, 'nowhere')}" for c in wrong))


def write_contracted(tables: dict[str, DataFrame], contracts: dict[str, Contract], folder: str) -> None:
    """Write every table below ``folder``, good rows apart from quarantined ones.

    All tables are checked for their columns before anything is written. Each is
    then worked out and written once, in two partitions: ``accepted=true`` holds
    the good rows and ``accepted=false`` the others with their ``reasons``.
    """
    for name, rows in tables.items():
        check_columns(name, rows, contracts[name].schema)
    for name, rows in tables.items():
        contract, broken = contracts[name], dict(contracts[name].broken)
        for reason, (column, parent) in contract.parents.items():
            known = tables[parent].select(F.col(contracts[parent].keys[0]).alias("_key"), F.lit(True).alias(f"_{reason}"))
            rows = rows.join(known, rows[column] == known["_key"], "left").drop("_key")
            broken[reason] = F.col(f"_{reason}").isNull()
        reasons = F.array_compact(F.array(*[F.when(broken[reason], F.lit(reason)) for reason in sorted(broken)]))
        (rows.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)
             .select(*contract.schema.names, "reasons", "accepted").write.partitionBy("accepted").parquet(f"{folder}/{name}"))


def accepted_rows(spark: SparkSession, folder: str, name: str, contract: Contract) -> DataFrame:
    """The good rows of a written table."""
    return read_written(spark, folder, name, contract).filter("accepted").select(*contract.schema.names)


def read_written(spark: SparkSession, folder: str, name: str, contract: Contract) -> DataFrame:
    extra = [T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("accepted", T.BooleanType())]
    return spark.read.schema(T.StructType(contract.schema.fields + extra)).parquet(f"{folder}/{name}")


def quarantine(spark: SparkSession, folder: str, contracts: dict[str, Contract]) -> DataFrame:
    """Quarantined rows of all written tables: table, key (parts joined by '-') and reasons."""
    return reduce(DataFrame.unionByName, [
        read_written(spark, folder, name, contract).filter("NOT accepted").select(
            F.lit(name).alias("table_name"), F.concat_ws("-", *contract.keys).alias("row_key"), F.array_join("reasons", ", ").alias("reasons"))
        for name, contract in contracts.items()])


def contract_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write the current orders, buyers, products and reviews under their contracts; returns the quarantined rows."""
    contracts, folder = shop_contracts(), run_dir(spark, "contract_quarantine")
    tables = {name: current(read_raw(spark, base, name), contract.keys) for name, contract in contracts.items()}
    write_contracted(tables, contracts, folder)
    return quarantine(spark, folder, contracts)
