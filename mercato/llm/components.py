"""Connected components of a graph given as links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (columns ``a`` and
    ``b``, longs); the component is its smallest node.

    Alternating large-star and small-star steps: every node hands its smallest
    neighbour first to its larger, then to its smaller neighbours, which halves
    distances until each component is a star. Only the smallest neighbour of a
    node is ever gathered, never its neighbourhood. Every step is written to
    shared storage, so a lost executor repeats one step at most. Self-links are
    ignored apart from naming their node, and an empty table gives an empty
    result.
    """
    spark = links.sparkSession
    nodes = materialise(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                        "components")
    stars, before = nodes.filter("a <> b"), None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("s"))
        stars = materialise(spark, small.select("s.*").filter("a <> b").distinct(), "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.groupBy("b").agg(F.min("b").alias("component"))
    alone = nodes.filter("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.toDF("node", "component"))
    return found.union(alone).groupBy("node").agg(F.min("component").alias("component"))


def forest(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """The smallest member that links ``a[i]`` - ``b[i]`` join to each of ``n``
    local items. A ``label`` from earlier links is extended in place."""
    label = np.arange(n) if label is None else label
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (up := label[label])).any():
            label[:] = up
    return label
