"""Nearest vectors by inner product: probed lists, scanned a block of columns at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.arrays import array_column, finite_vectors, matrix
from mercato.session import materialise

# The lists' centres are fitted on about this many distinct vectors, at least 50 to a list.
SAMPLE_ROWS = 50_000
LIST_ROWS, MOST_LISTS = 2_000, SAMPLE_ROWS // 50
# Vectors and queries that meet in one task; longer lists are cut.
CELL_ROWS = 10_000
# Queries compared with all vectors, and the share of their neighbours to be found.
AUDITED, RECALL = 200, 0.97
BLOCK_COLUMNS = 16
# A candidate goes once its partial distance is this many deviations too long.
DEVIATIONS = 2.1
MANY_LEFT = 0.1


class Space:
    """Turns inner products into distances between randomly rotated unit vectors.

    One more column fills every vector up to the greatest length, so that the
    largest inner product has the smallest distance. After the rotation every
    block of columns holds a like share of a distance.
    """

    def __init__(self, dim: int, longest: float):
        self.longest = longest
        self.rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(dim + 1, dim + 1)))[0]

    def vectors(self, x: np.ndarray) -> np.ndarray:
        x = x / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (x * x).sum(1, keepdims=True)))
        return (np.hstack((x, rest)) @ self.rotation).astype(np.float32)

    def queries(self, x: np.ndarray) -> np.ndarray:
        x = x / np.abs(x).max(1, keepdims=True)  # keeps the squares in range
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        return (x @ self.rotation[:-1]).astype(np.float32)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``."""
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)


def fit_centres(x: np.ndarray, lists: int) -> np.ndarray:
    """k-means centres of the rows of ``x``."""
    centres = x[np.random.default_rng(7).choice(len(x), lists, replace=False)]
    for _ in range(10):
        nearest = np.concatenate([distances(part, centres).argmin(1) for part in np.array_split(x, -(-len(x) // 5_000))])
        order, counts = np.argsort(nearest, kind="stable"), np.bincount(nearest, minlength=lists)
        filled = counts > 0
        starts = (np.cumsum(counts) - counts)[filled]
        centres[filled] = np.add.reduceat(x[order], starts) / counts[filled, None]
    return centres


def best_rows(row: np.ndarray, score: np.ndarray, tie: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores of every row, in order; ties go to the smaller ``tie``."""
    order = np.lexsort((tie, -score, row))
    row = row[order]
    return order[np.arange(len(row)) - np.searchsorted(row, row) < k]


def scan(queries: np.ndarray, vectors: np.ndarray, k: int, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) numbers that may be among each query's ``k`` nearest.

    Blocks of columns are added one by one. A pair is given up once its partial
    distance, taken as a sample of the whole one, exceeds the query's limit
    significantly. That is the given ``limit``, or the greatest distance of the
    ``k`` that look best so far. Blocks are added for all pairs at once while many are left, then for
    the pairs left only.
    """
    dim, columns, partial = queries.shape[1], 0, np.float32(0)

    def bound() -> np.ndarray:
        slack = 1 if columns == dim else (1 + DEVIATIONS / np.sqrt(columns)) ** 2
        return limit * (slack * columns / dim) + 1e-5

    while True:
        block = slice(columns, columns + BLOCK_COLUMNS)
        partial, columns = partial + distances(queries[:, block], vectors[:, block]), min(columns + BLOCK_COLUMNS, dim)
        if len(vectors) > k:
            first = np.argpartition(partial, k - 1, axis=1)[:, :k]
            limit = np.minimum(limit, ((queries[:, None] - vectors[first]) ** 2).sum(2).max(1))
        left = partial <= bound()[:, None]
        if columns == dim or np.count_nonzero(left) < MANY_LEFT * left.size:
            break
    q, v = np.nonzero(left)
    sums = partial[q, v]
    while columns < dim:
        block = slice(columns, columns + BLOCK_COLUMNS)
        columns = min(columns + BLOCK_COLUMNS, dim)
        sums = sums + ((queries[q, block] - vectors[v, block]) ** 2).sum(1)
        left = sums <= bound()[q]
        q, v, sums = q[left], v[left], sums[left]
    return q, v


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``queries`` marks.

    Returns ``query_id``, ``rank`` (from 1), the row's id and ``score`` (the inner
    product in double precision). A row is not its own neighbour; ties go to the
    smaller id; with fewer other rows, all of them come back.

    Every vector lies in the list of its nearest centre. A query probes its
    nearest list first, and the other near lists then give only what is better than
    that. How many lists it probes follows from an audit, which compares some
    queries with all vectors and widens the search until it finds what it should.
    Long lists are cut into cells, so no task holds a whole one. Of equal vectors only
    the ``k + 1`` smallest ids can be anyone's neighbours, so only these are
    searched.

    Vectors that are NULL, empty, zero or hold a NULL, NaN or infinite entry take
    no part, nor do vectors of another length than most or rows without id. Rows
    that repeat an id and its vector count as one. An empty table, or one without
    queries, gives an empty result. Other columns are ignored. Ids must be longs.
    """
    spark, keep = vectors.sparkSession, k + 1
    asked = vectors.withColumn(id_col, F.struct(F.col(id_col).cast("long").alias("id"), F.coalesce(queries, F.lit(False)).alias("asks")))
    rows = (finite_vectors(asked, id_col, vector_col).select("id.id", "id.asks", "v")
            .filter(F.exists("v", lambda c: c != 0) & F.col("id").isNotNull()).distinct())
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    known = materialise(spark, rows.withColumn("place", place).filter(F.col("place") <= keep).groupBy("v").agg(
        F.sort_array(F.collect_list("id")).alias("ids")), "neighbours", "vectors")
    askers = materialise(spark, rows.filter("asks").select("id", "v"), "neighbours", "queries")
    wanted = materialise(spark, askers.groupBy("v").agg(F.min("id").alias("query")), "neighbours", "distinct")

    squares = F.aggregate("v", F.lit(0.0), lambda total, c: total + c * c)
    size = known.agg(F.count("*"), F.sqrt(F.max(squares)), F.max(F.size("v"))).first()
    space = Space(size[2] or 0, size[1] or 1.0)
    sample = known.sample(min(1.0, SAMPLE_ROWS / max(size[0], 1)), seed=7).select("v").toArrow().column("v")
    lists = max(1, min(len(sample), MOST_LISTS, size[0] // LIST_ROWS))
    centres = fit_centres(space.vectors(matrix(sample)), lists) if len(sample) else np.zeros((1, (size[2] or 0) + 1), np.float32)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest = distances(space.vectors(matrix(batch.column(0))), centres).argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype(np.int32))], ["v", "ids", "list"])

    dealt = materialise(spark, known.mapInArrow(deal, "v array<double>, ids array<bigint>, list int"), "neighbours", "lists")

    # The audit: the true neighbours of some queries, and how far down their lists these lie.
    audit = wanted.orderBy(F.xxhash64("query")).limit(AUDITED).toArrow()
    audited, numbers = matrix(audit.column("v")), audit.column("query").to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(numbers):
                score = audited @ matrix(batch.column(0)).T
                first = np.argpartition(-score, min(keep, batch.num_rows) - 1, axis=1)[:, :keep]
                row = np.repeat(np.arange(len(numbers)), first.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[row]), pa.array(score[row, first.ravel()]), batch.column(1).take(pa.array(first.ravel())),
                     batch.column(2).take(pa.array(first.ravel()))], ["query", "score", "ids", "list"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    truth = (dealt.mapInArrow(compare, "query bigint, score double, ids array<bigint>, list int")
                  .select("query", "score", "list", F.explode("ids").alias("id"))
                  .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= keep).toArrow())
    order = np.argsort(np.argsort(distances(space.queries(audited), centres), axis=1), axis=1) if len(numbers) else None
    at = {n: i for i, n in enumerate(numbers)}
    needed = [order[at[n], c] + 1 for n, c in zip(truth.column("query").to_pylist(), truth.column("list").to_pylist())]
    probes = int(np.quantile(needed, (1 + RECALL) / 2, method="higher")) if needed else 1
    true = set(zip(truth.column("query").to_pylist(), truth.column("id").to_pylist()))

    # The nearest list gives each query a score to beat in the others.
    found, done, upto = None, 0, 1
    while True:
        if found is None:
            met = search(wanted.withColumn("beat", F.lit(None).cast("double")), dealt, space, centres, done, upto, keep)
        else:
            last = F.when(F.size("near") == keep, F.element_at("near", -1)["score"])
            asking = wanted.join(found.select("query", last.alias("beat")), "query", "left")
            met = search(asking, dealt, space, centres, done, upto, keep).union(
                found.select("query", F.inline("near")).select("query", "score", "id"))
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        near = F.sort_array(F.collect_list(F.struct("place", "score", "id")))
        found = materialise(spark, met.withColumn("place", place).filter(F.col("place") <= keep).groupBy("query").agg(near.alias("near")),
                            "neighbours", "found")
        done = upto
        if done >= probes:
            got = found.filter(F.col("query").isin(numbers.tolist())).select("query", F.explode("near.id")).collect()
            if done >= lists or len(true & {tuple(r) for r in got}) >= RECALL * len(true):
                break
        upto = probes if done < probes else min(lists, 2 * done)
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    answers = askers.join(wanted, "v").select("id", "query").join(found, "query")
    return answers.select(F.col("id").alias("query_id"), F.posexplode(others).alias("rank", "near")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("near.id").alias(id_col), F.col("near.score").alias("score"))


def search(asking: DataFrame, dealt: DataFrame, space: Space, centres: np.ndarray, first: int, last: int, keep: int) -> DataFrame:
    """(``query``, ``score``, ``id``) of what may be among a query's ``keep`` nearest and has at
    least the score to ``beat``, from its nearest lists number ``first`` to ``last``."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = np.argsort(distances(space.queries(matrix(batch.column(0))), centres), axis=1)[:, first:last]
                yield pa.RecordBatch.from_arrays([*batch.columns, array_column(near.astype(np.int32))], ["v", "query", "beat", "lists"])

    def meet(asked: pa.Table, listed: pa.Table) -> pa.Table:
        queries, vectors = matrix(asked.column("v")), matrix(listed.column("v"))
        ids, parts = listed.column("ids").combine_chunks(), []
        if len(queries) and len(vectors):
            turned, numbers = space.vectors(vectors), asked.column("query").to_numpy()
            smallest = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
            beat = asked.column("beat").fill_null(-np.inf).to_numpy()
            limit = (2 - 2 * beat / (np.linalg.norm(queries, axis=1) * space.longest)).astype(np.float32)
            step = max(1, 4_000_000 // len(vectors))
            for at in range(0, len(queries), step):
                q, v = scan(space.queries(queries[at:at + step]), turned, keep, limit[at:at + step])
                score = np.einsum("ij,ij->i", queries[at + q], vectors[v])
                better = score >= beat[at + q]
                q, v, score = q[better], v[better], score[better]
                top = best_rows(q, score, smallest[v], keep)
                parts.append(pa.table({"query": numbers[at + q[top]], "score": score[top], "ids": ids.take(pa.array(v[top]))}))
        return pa.concat_tables(parts) if parts else pa.table(
            {"query": pa.array([], pa.int64()), "score": pa.array([], pa.float64()), "ids": pa.array([], ids.type)})

    probed = asking.select("v", "query", "beat").mapInArrow(probe, "v array<double>, query bigint, beat double, lists array<int>").select(
        "v", "query", "beat", F.explode("lists").alias("list"))
    cells = dealt.groupBy("list").agg(F.ceil(F.count("*") / CELL_ROWS).alias("parts")).join(
        probed.groupBy("list").agg(F.ceil(F.count("*") / CELL_ROWS).alias("turns")), "list")
    cells = F.broadcast(cells)  # one row a list, so MOST_LISTS rows at most
    count = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    part, turn = F.pmod(F.xxhash64("v"), "parts"), F.pmod(F.xxhash64("query"), "turns")
    asked = probed.join(cells, "list").select("list", "v", "query", "beat", turn.alias("turn"), count("parts").alias("part"))
    listed = dealt.join(cells, "list").select("list", "v", "ids", part.alias("part"), count("turns").alias("turn"))
    met = asked.groupBy("list", "part", "turn").cogroup(listed.groupBy("list", "part", "turn")).applyInArrow(
        meet, "query bigint, score double, ids array<bigint>")
    return met.select("query", "score", F.explode("ids").alias("id"))
