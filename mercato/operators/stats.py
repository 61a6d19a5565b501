"""Distributed exact statistics.

Exact quantiles are taken from the value distribution, not from one buffer:
values are counted per distinct value (map-side combined), the distinct
values are range-partitioned and numbered with running counts per partition
plus the counts of all earlier partitions, and the order statistics at the
wanted positions are picked out with a join against a handful of target
positions.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.session import materialise


def global_cumsum(df: DataFrame, order: Sequence[str], weight: str, name: str = "cum",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = running sum of ``weight`` in ascending ``order`` (inclusive).

    Rows are range-partitioned on ``order`` and sorted inside each partition;
    each partition computes its local running sum in one Arrow pass and the
    totals of earlier partitions are added from a per-partition table.
    """
    order = list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id()))
    schema = T.StructType(parts.schema.fields + [T.StructField("_local", T.DoubleType(), True)])

    def running(batches):
        total = 0.0
        for b in batches:
            w = pc.fill_null(pc.cast(b.column(weight), pa.float64()), 0.0)
            cs = pc.add(pc.cumulative_sum(w), total) if len(w) else w
            if len(w):
                total = cs[-1].as_py()
            yield pa.RecordBatch.from_arrays(b.columns + [cs], schema=pa.schema(
                list(b.schema) + [pa.field("_local", pa.float64())]))

    # Written once, so that the totals below see the same partitioning as the rows.
    local = materialise(df.sparkSession, parts.mapInArrow(running, schema), "global_cumsum")
    totals = local.groupBy("_pid").agg(F.sum(F.col(weight).cast("double")).alias("_t"))
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
                 .withColumn(name, F.col("_off") + F.col("_local"))
                 .drop("_pid", "_local", "_off"))


def grouped_exact_quantiles(df: DataFrame, group: str, value: str, qs: Sequence[float]) -> DataFrame:
    """One row per ``group`` value that has a non-NULL ``value``: the group
    and ``q<k>`` columns with the exact quantiles of ``value`` inside it.

    Linear interpolation between order statistics at position (n - 1) * q,
    as numpy / pandas / Spark ``percentile`` do. Values are counted per
    (group, value), numbered with one running count over (group, value), and
    the order statistics are picked by position inside their group. The probe
    table (2 x len(qs) rows per group) is broadcast, which suits grouping by a handful of
    column names, as the profiling jobs do.
    """
    counts = (df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v"))
                .filter(F.col("_v").isNotNull())
                .groupBy("_g", "_v").agg(F.count(F.lit(1)).cast("double").alias("_c")))
    cum = global_cumsum(counts, ["_g", "_v"], "_c", "_end")      # positions [end - c, end)
    cum = cum.withColumn("_start", F.col("_end") - F.col("_c"))
    spans = cum.groupBy("_g").agg(F.min("_start").alias("_off"), F.sum("_c").alias("_n"))
    targets = spans.select("_g", "_off", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_qi"), ((F.col("_n") - 1) * F.lit(float(q))).alias("_pos"))
        for i, q in enumerate(qs)])).alias("t")).select("_g", "_off", "t.*")
    probes = targets.select(F.col("_g").alias("_pg"), "_qi", "_pos", F.explode(F.array(
        F.struct(F.lit("lo").alias("_side"), (F.col("_off") + F.floor("_pos")).alias("_at")),
        F.struct(F.lit("hi").alias("_side"), (F.col("_off") + F.ceil("_pos")).alias("_at")))).alias("p")).select(
        "_pg", "_qi", "_pos", "p._side", "p._at")
    hit = cum.join(F.broadcast(probes), F.col("_g").eqNullSafe(F.col("_pg"))
                   & (F.col("_at") >= F.col("_start")) & (F.col("_at") < F.col("_end")))
    picked = (hit.groupBy("_pg", "_qi", "_pos")
                 .agg(F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_vlo"),
                      F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_vhi")))
    val = F.col("_vlo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_vhi") - F.col("_vlo"))
    return picked.groupBy(F.col("_pg").alias(group)).agg(
        *[F.max(F.when(F.col("_qi") == i, val)).alias(f"q{i}") for i in range(len(qs))])


def exact_quantiles(df: DataFrame, column: str, qs: Sequence[float], label: str | None = None) -> DataFrame:
    """One row: ``q<k>`` columns with exact quantiles of ``column`` (NULLs ignored).

    Returns NULLs for an empty column.
    """
    row = grouped_exact_quantiles(df.select(F.lit(0).alias("_one"), column), "_one", column, qs).drop("_one")
    # Keep one row even when the column is empty.
    empty = df.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(f"q{i}")
                                              for i in range(len(qs))])
    out = empty.unionByName(row).agg(*[F.max(f"q{i}").alias(f"q{i}") for i in range(len(qs))])
    return out.withColumn("column_name", F.lit(label or column)) if label else out
