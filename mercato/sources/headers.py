"""All-text tables from CSV files that differ in their columns.

Spark matches CSV columns to a schema by position. Here every file's own header
decides: files with equal headers are read together, and their columns are then
matched to the table's by name, so the order in a file doesn't matter.
"""

from __future__ import annotations

import csv
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.session import storage
from mercato.sources.csv_records import read_records

FILES = "file string, reordered boolean, missing array<string>, unknown array<string>"


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """All files in ``folder`` and below, without hidden ones such as ``_SUCCESS``."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return sorted(r.path for r in listed.filter("length > 0").select("path").toLocalIterator())


def header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names in the first line of ``file``, without a byte-order mark."""
    path, fs = storage(spark, file)
    java = spark.sparkContext._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(fs.open(path), "UTF-8"))
    try:
        # Some writers put the mark inside the first name's quotes.
        names = next(csv.reader([reader.readLine().replace("\ufeff", "", 1)]))
    finally:
        reader.close()
    repeated = [name for name, n in Counter(names).items() if n > 1]
    if repeated:
        raise ValueError(f"{file} names columns twice: {', '.join(repeated)}")
    return tuple(names)


def headers(spark: SparkSession, folder: str, readers: int = 32) -> dict[str, tuple[str, ...]]:
    """The header of every file below ``folder``. Only first lines are read."""
    files = data_files(spark, folder)
    with ThreadPoolExecutor(readers) as pool:
        return dict(zip(files, pool.map(lambda file: header(spark, file), files)))


def compare_headers(spark: SparkSession, found: Mapping[str, Sequence[str]], columns: Sequence[str]) -> DataFrame:
    """Per file: whether the known columns come in another order, and which are missing or unknown."""
    rows = [(file, [c for c in names if c in columns] != [c for c in columns if c in names],
             [c for c in columns if c not in names], [c for c in names if c not in columns]) for file, names in found.items()]
    return spark.createDataFrame(rows, FILES)


def read_by_header(spark: SparkSession, found: Mapping[str, Sequence[str]], columns: Sequence[str]) -> DataFrame:
    """``columns`` of all files as text; a column that a file lacks is NULL there, others are left out."""
    alike = defaultdict(list)
    for file, names in found.items():
        alike[tuple(names)].append(file)
    parts = [read_records(spark, files, names)
             .select(*[F.col(f"`{c}`") if c in names else F.lit(None).cast("string").alias(c) for c in columns])
             for names, files in alike.items()]
    text = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], text))


def column_counts(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: all rows, those with a value, and distinct values."""
    # A row of no weight for each column, so that an empty table is reported as well.
    declared = table.sparkSession.createDataFrame([(c, None, 0) for c in table.columns], "column_name string, value string, n long")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in table.columns]))
    counts = table.select(values.alias("v")).groupBy("v.column_name", "v.value").agg(F.count("*").alias("n"))
    return counts.unionByName(declared).groupBy("column_name").agg(
        F.sum("n").alias("landed_rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled_values"),
        F.count("value").alias("distinct_values")).select(F.lit(name).alias("table_name"), "*")


def load_by_header(spark: SparkSession, source: str, target: str, tables: Mapping[str, Iterable[str]]) -> DataFrame:
    """Land the CSV files below ``source/<table>`` as all-text tables ``target/<table>``.

    ``tables`` names the columns of every table. How each file's header differs from
    them is written to ``target/files/table_name=<table>``. Returns :func:`column_counts`
    of all tables as landed.
    """
    reports = []
    for name, columns in tables.items():
        columns, found = list(columns), headers(spark, os.path.join(source, name))
        compare_headers(spark, found, columns).write.parquet(os.path.join(target, "files", f"table_name={name}"))
        read_by_header(spark, found, columns).write.parquet(os.path.join(target, name))
        reports.append(column_counts(spark.read.parquet(os.path.join(target, name)), name))
    return reduce(DataFrame.unionByName, reports)
