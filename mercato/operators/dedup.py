"""Deterministic deduplication.

Every reduction to one row per key names its order columns and then breaks any
remaining tie by comparing the rest of the row, column by column in table
order, with NULL lowest.  That total order makes the survivor independent of
file layout, partitioning and task scheduling.

The survivor is taken with ``max(struct(order..., rest...))`` grouped by the
key rather than with a ``row_number`` window: the aggregate combines map-side,
so a key with millions of copies (a file loaded many times) is collapsed
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Version order of OLTP loads: source change time, then load sequence.
CHANGE_ORDER = ("updated_at", "_sdc_sequence")


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str] = CHANGE_ORDER) -> DataFrame:
    """One row per ``keys``: greatest ``order`` columns, then greatest remaining row.

    NULL key parts form a group of their own. Column order is preserved.
    """
    keys, order = list(keys), [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_row"))
              .select(*keys, *[F.col("_row")[c].alias(c) for c in order + rest])
              .select(*df.columns))


def not_deleted(df: DataFrame) -> DataFrame:
    """Drop soft-deleted rows (``is_deleted`` true)."""
    return df.filter(~F.coalesce(F.col("is_deleted"), F.lit(False)))


def current(df: DataFrame, keys: Sequence[str], order: Sequence[str] = CHANGE_ORDER,
            keep_deleted: bool = False) -> DataFrame:
    """Current version per key; keys whose current version is deleted are dropped."""
    out = latest(df, keys, order)
    return out if keep_deleted else not_deleted(out)


def top_value(df: DataFrame, keys: Sequence[str], value: str, weight: Column | None = None,
              name: str | None = None) -> DataFrame:
    """Most frequent non-NULL ``value`` per ``keys``; ties go to the smallest value.

    Counts are formed per (key, value) first, so the reduction per key only
    sees distinct values.
    """
    name = name or value
    counts = (df.filter(F.col(value).isNotNull())
                .groupBy(*keys, value)
                .agg((F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("_n")))
    # Greatest count, then smallest value: the minimum of (-count, value).
    return (counts.groupBy(*keys)
                  .agg(F.min_by(F.col(value), F.struct(-F.col("_n"), F.col(value))).alias(name),
                       F.max("_n").alias(f"{name}_count")))
