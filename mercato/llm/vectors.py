"""Near-duplicate vectors through small-world graphs per shard."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import connected_components, forest
from mercato.llm.hnsw import BATCH, Graph
from mercato.session import materialise

# Vectors in a shard: the unit that one task indexes and searches.
SHARD_ROWS = 20_000
# Share of the audited vectors whose links and nearest neighbour must be found.
RECALL = 0.99
FIRST_BEAM = 32


def near_pairs(graph: Graph, exact: np.ndarray, queries: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, vector) numbers with at least this cosine, in blocks.

    ``exact`` and ``queries`` are unit vectors in double precision. An audit
    compares some queries with the whole shard and doubles the beam until the
    search finds what it should. A query whose beam is full of near vectors has
    its beam widened too, and is compared with the whole shard once the beam
    would hold a large part of it.
    """
    audit = np.arange(0, len(queries), max(1, len(queries) // 256))
    truth = queries[audit] @ exact.T
    wanted = (truth >= cosine) | (truth == truth.max(1, keepdims=True))
    beam = FIRST_BEAM
    while beam < len(exact) // 8:
        ids, _ = graph.search(queries[audit].astype(np.float32), beam)
        hit = np.zeros((len(audit), len(exact) + 1), bool)
        hit[np.arange(len(audit))[:, None], ids] = True
        dense = wanted.sum(1) >= beam  # these get a wider beam below
        if ((hit[:, :-1] | ~wanted).all(1) | dense).mean() >= RECALL:
            break
        beam *= 2
    left = np.arange(len(queries))
    while beam < len(exact) // 8 and len(left):
        full = []
        for at in np.array_split(left, -(-len(left) // BATCH)):
            ids, sims = graph.search(queries[at].astype(np.float32), beam)
            more = sims[:, -1] >= cosine - 1e-3
            full.append(at[more])
            q, c = np.nonzero((sims >= cosine - 1e-3) & ~more[:, None])
            q, v = at[q], ids[q, c]
            near = np.einsum("ij,ij->i", queries[q], exact[v]) >= cosine
            yield q[near], v[near]
        left, beam = np.concatenate(full), 2 * beam
    for at in np.array_split(left, max(1, -(-len(left) // 64))):
        q, v = np.nonzero(queries[at] @ exact.T >= cosine)
        yield at[q], v


def vector_groups(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str = "label") -> DataFrame:
    """Id, ``n_links`` (other vectors of the label at this cosine or above) and
    ``component_id`` (smallest id reachable over links) of every vector.

    Equal vectors are joined first and count by their number. The rest of a
    label is dealt into shards; each shard gets its graph once, and every shard
    of the label is searched for it. Only link counts and one link per vector
    leave a task, however dense a group is.

    Vectors that are NULL, zero or hold a NULL, infinite or NaN component, and
    those without a label, link with nothing, and so do vectors of different
    length. Other columns are ignored. Ids must be longs; rows that repeat an id
    are told apart by their vectors only.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.transform(vector_col, lambda v: v.cast("double")).alias("v"))
    infinite = [float("inf"), float("-inf"), float("nan")]
    sound = F.coalesce(~F.exists("v", lambda v: v.isNull() | v.isin(infinite)) & F.exists("v", lambda v: v != 0), F.lit(False))
    usable = rows.filter(F.col("label").isNotNull() & F.col("id").isNotNull() & sound)
    classes = materialise(spark, usable.groupBy("label", "v").agg(F.min("id").alias("first"), F.count("*").alias("copies")),
                          "vectors", "classes")
    sizes = classes.groupBy("label", F.size("v").alias("dim")).agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = classes.withColumn("dim", F.size("v")).join(sizes, ["label", "dim"]).withColumn(
        "shard", F.pmod(F.xxhash64("first"), "shards"))

    def index(key: tuple, table: pa.Table) -> pa.Table:
        x = table.column("v").combine_chunks().values.to_numpy().reshape(table.num_rows, -1)
        x = x / np.abs(x).max(1, keepdims=True)  # keeps the squares in range
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        graph = Graph.build(x.astype(np.float32))
        shard = {"x": x, "id": table.column("first").to_numpy(), "copies": table.column("copies").to_numpy(),
                 "levels": [k.astype(np.int32) for k in graph.levels], "entry": graph.entry}
        return pa.table({"label": table.column("label")[:1], "dim": table.column("dim")[:1], "shard": table.column("shard")[:1],
                         "packed": pa.array([pickle.dumps(shard)], pa.binary())})

    label_type = vectors.schema[label_col].dataType.simpleString()
    shards = materialise(spark, dealt.select("label", "dim", "shard", "first", "copies", "v").groupBy("label", "dim", "shard")
                         .applyInArrow(index, f"label {label_type}, dim int, shard bigint, packed binary"), "vectors", "shards")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, other in zip(batch.column(0), batch.column(1)):
                a, b = pickle.loads(packed.as_py()), None if other.as_py() is None else pickle.loads(other.as_py())
                graph, own = Graph(a["x"].astype(np.float32), a["levels"], a["entry"]), b is None
                b, n = b or a, len(a["id"])
                ids = a["id"] if own else np.concatenate((a["id"], b["id"]))
                links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
                pairs = [] if not own else [np.empty((0, 2), np.int64)]
                for q, v in near_pairs(graph, a["x"], b["x"], cosine):
                    if own:
                        q, v = q[q != v], v[q != v]
                        np.add.at(links, q, a["copies"][v])
                    else:
                        np.add.at(links, v, b["copies"][q])
                        np.add.at(links, n + q, a["copies"][v])
                        q = n + q
                    label = forest(len(ids), q, v, label)
                linked = np.flatnonzero((links > 0) | (label != np.arange(len(ids))))
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[label[linked]])],
                                                 ["id", "n", "other"])

    one, two = shards.select("label", "dim", "shard", "packed"), shards.select(
        "label", "dim", F.col("shard").alias("shard2"), F.col("packed").alias("packed2"))
    across = one.join(two, ["label", "dim"]).filter("shard < shard2").select("packed", "packed2")
    tasks = one.select("packed", F.lit(None).cast("binary").alias("packed2")).union(across)
    found = materialise(spark, tasks.repartition(F.xxhash64("packed", "packed2")).mapInArrow(
        search, "id bigint, n bigint, other bigint"), "vectors", "links")
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counted = found.groupBy("id").agg(F.sum("n").alias("n"))
    known = (classes.join(counted.withColumnRenamed("id", "first"), "first", "left")
                    .join(joined.withColumnRenamed("node", "first"), "first", "left")
                    .select("label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "first").alias("component_id")))
    return (rows.withColumn("usable", F.when(sound & F.col("id").isNotNull(), F.col("v")))
                .join(known.withColumnRenamed("v", "usable"), ["label", "usable"], "left")
                .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("component_id", "id").alias("component_id")))
