"""Land raw CSV exports as bronze tables.

Files are read with the table's declared schema (never inferred), as
multi-line CSV with doubled-quote escaping, failing on the first malformed
record. Each landed row is stamped with lineage columns. After landing, the
number of CSV records is reconciled with the rows in the written table.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.raw import SCHEMAS

# Timestamp text format of the exports: ISO-8601 with micro-seconds and offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
    # NULL is written as \N so that NULL and the empty string stay distinct.
    "nullValue": "\\N",
    # Padding is data (statuses, cities): keep it.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Lineage stamps added to every landed row.
LINEAGE = ["_landed_from", "_landed_batch", "_landed_at"]


def read_csv(spark: SparkSession, path: str, schema: T.StructType, fail_fast: bool = True) -> DataFrame:
    """Read CSV files with a declared schema (header skipped, BOM tolerated)."""
    opts = dict(CSV_OPTIONS)
    if not fail_fast:
        opts["mode"] = "PERMISSIVE"
    return spark.read.options(**opts).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV in the export format: header, every field quoted, inner quotes doubled."""
    (df.write.mode("errorifexists")
       .option("header", "true").option("quoteAll", "true").option("escape", '"')
       .option("timestampFormat", TIMESTAMP_FORMAT).option("encoding", "UTF-8")
       .option("nullValue", CSV_OPTIONS["nullValue"])
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def stamp(df: DataFrame, batch: str) -> DataFrame:
    """Add lineage: source file of each row, batch name and load time."""
    return df.select("*", F.col("_metadata.file_path").alias("_landed_from"),
                     F.lit(batch).alias("_landed_batch"), F.current_timestamp().alias("_landed_at"))


def reconcile(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Compare source and landed counts per table: exact / appended / missing."""
    j = source.join(landed, "table_name", "left")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0).cast("bigint"))
    status = (F.when(F.col("landed_rows").isNull(), "missing")
               .when(landed_rows == F.col("source_rows"), "exact")
               .when(landed_rows > F.col("source_rows"), "appended")
               .otherwise("missing"))
    return j.select("table_name", "source_rows", landed_rows.alias("landed_rows"), status.alias("status"))


def land_csv_tables(spark: SparkSession, csv_dir: str, bronze_dir: str, tables, batch: str) -> DataFrame:
    """Land ``<csv_dir>/<table>/`` CSV folders into ``<bronze_dir>/<table>`` Parquet
    (replace mode) and return the source-versus-landed reconciliation."""
    sources, landed = [], []
    for name in tables:
        src = read_csv(spark, os.path.join(csv_dir, name), SCHEMAS[name])
        sources.append(src.agg(F.count(F.lit(1)).alias("source_rows"))
                          .select(F.lit(name).alias("table_name"), "source_rows"))
        target = os.path.join(bronze_dir, name)
        stamp(src, batch).write.mode("overwrite").parquet(target)
        landed.append(spark.read.parquet(target).agg(F.count(F.lit(1)).alias("landed_rows"))
                           .select(F.lit(name).alias("table_name"), "landed_rows"))
    return reconcile(reduce(DataFrame.unionByName, sources), reduce(DataFrame.unionByName, landed))
