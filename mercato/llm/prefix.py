"""Positions and running totals over a globally ordered table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import materialise


def prefix_sums(rows: DataFrame, order: Sequence[str], weight: str) -> DataFrame:
    """``rows`` with ``position`` (0-based place in ascending ``order``) and
    ``before`` (the sum of ``weight`` over all earlier rows).

    Rows are range-partitioned and sorted once. Every partition numbers its
    own rows, and the totals of earlier partitions are added afterwards. The
    numbered rows are written before their totals are taken, so both come
    from the same partitioning. ``weight`` must be a long without NULLs;
    NULLs in ``order`` come first and equal rows follow each other in any
    order. An empty table gives an empty result.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, position, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            n = batch.num_rows
            sums = np.cumsum(batch.column(weight).to_numpy(zero_copy_only=False), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(n, part, np.int32)), pa.array(np.arange(position, position + n)),
                 pa.array(before + np.concatenate(([0], sums[:-1])).astype(np.int64)[:n])],
                [*batch.schema.names, "part", "position", "before"])
            position, before = position + n, before + int(sums[-1]) if n else before

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialise(rows.sparkSession, ordered.mapInArrow(
        number, f"{fields}, part int, position bigint, before bigint"), "prefix_sums")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = numbered.groupBy("part").agg(F.count("*").alias("n"), F.sum(weight).alias("w"))
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0"),
                            F.coalesce(F.sum("w").over(earlier), F.lit(0)).alias("w0"))
    # One row per partition, so the broadcast side is as small as the partition count.
    return numbered.join(F.broadcast(offsets), "part").select(
        *rows.columns, (F.col("position") + F.col("n0")).alias("position"),
        (F.col("before") + F.col("w0")).alias("before"))
