"""Data-quality checks.

A check is a predicate for *failing* rows plus a name and a severity. Running
checks produces one summary row per check (``failed_rows``, ``passed``), all
computed in a single aggregate per input table, and can store the failing
rows of each check as a table for inspection.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    name: str
    fails: Column            # TRUE for a failing row; NULL counts as passing
    severity: str = "error"
    applies: Column | None = None  # TRUE for the rows that the check covers; all if not given

    @property
    def covered(self) -> Column:
        return F.lit(True) if self.applies is None else F.coalesce(self.applies, F.lit(False))

    @property
    def failing(self) -> Column:
        return self.covered & F.coalesce(self.fails, F.lit(False))


def unique_key_failures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key tuple occurs more than once (NULL parts equal)."""
    dup = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"))
    cond = [df[k].eqNullSafe(dup[k]) for k in keys]
    return df.join(dup, cond, "left_semi")


def unique_key_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Aggregate expression over the per-key counts frame (see :func:`key_counts`)."""
    return F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint")


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def any_null(keys: Sequence[str]) -> Column:
    out = F.lit(False)
    for k in keys:
        out = out | F.col(k).isNull()
    return out


def run_checks(df: DataFrame, checks: Sequence[Check], table: str | None = None) -> DataFrame:
    """One summary row per check: check_name, table_name, severity, failed_rows, passed.

    All checks of one table are counted in a single pass over it.
    """
    agg = df.agg(*[F.count_if(c.failing).alias(f"_c{i}")
                   for i, c in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(c.name).alias("check_name"),
                              F.lit(table).cast("string").alias("table_name"),
                              F.lit(c.severity).alias("severity"),
                              F.col(f"_c{i}").cast("bigint").alias("failed_rows"))
                     for i, c in enumerate(checks)])
    return (agg.select(F.explode(rows).alias("r")).select("r.*")
               .withColumn("passed", F.col("failed_rows") == 0))


def coverage(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """check_name, ``checked`` (rows it covers), ``failed`` and ``passed`` of each
    check, counted in one pass over ``df``."""
    counts = df.agg(*[F.struct(F.lit(c.name).alias("check_name"), F.count_if(c.covered).alias("checked"),
                               F.count_if(c.failing).alias("failed")).alias(f"_c{i}") for i, c in enumerate(checks)])
    return (counts.select(F.explode(F.array(*counts.columns)).alias("r")).select("r.*")
                  .withColumn("passed", F.col("failed") == 0))


def store_failures(df: DataFrame, checks: Sequence[Check], folder: str) -> dict[str, str]:
    """Write the failing rows of each check to ``folder/<check name>``."""
    out = {}
    for c in checks:
        path = os.path.join(folder, c.name.replace("/", "_"))
        df.filter(c.failing).write.mode("overwrite").parquet(path)
        out[c.name] = path
    return out


def accepted_values(c: str, values: Sequence[str], normalise=None, severity="error") -> Column:
    x = F.col(c) if normalise is None else normalise(F.col(c))
    return x.isNotNull() & ~x.isin(list(values))


def outside(c: str, lo, hi) -> Column:
    """Value outside [lo, hi] (NULL passes)."""
    return ~F.col(c).between(lo, hi)


def gate(results: DataFrame) -> DataFrame:
    """Raise if any error-severity check failed; otherwise return the results.

    ``results`` is a small summary frame (one row per check).
    """
    failed = results.filter((F.col("severity") == "error") & ~F.col("passed")).select("check_name")
    names = [r.check_name for r in failed.collect()]
    if names:
        raise AssertionError(f"quality gate failed: {', '.join(names)}")
    return results
