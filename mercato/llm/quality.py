"""Quality selection by importance resampling with hashed n-grams."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.prefix import prefix_sums
from mercato.session import materialise

# Words (letters, digits and all beyond ASCII) and single symbols.
TOKEN = re.compile(rb"[a-z0-9_\x80-\xff]+|[^\sa-z0-9_\x80-\xff]")
BUCKETS = 1 << 18
# Labelled documents that fit the target model and the share to keep.
LABELLED_ROWS = 20_000
# Tokens of average good text added to each document, so that a few words decide little.
AVERAGE_TOKENS = 10
# How many bad documents may pass to keep one good document more (as shares of their kinds).
GOOD_WEIGHT = 3
# Scale of the sampling noise, far below the distance between good and bad text.
TEMPERATURE = 0.002
# Lengths in bytes of the word beginnings by which toxic text is told, so that inflected words count too.
BEGINNINGS = (4, 5, 6)
# Standard errors by which a word must be more frequent in toxic than in good documents to count.
CERTAINTY = 3


def grams(text: str | None) -> np.ndarray:
    """Buckets of the words and word pairs of a text."""
    words = np.fromiter(map(crc32, TOKEN.findall((text or "").lower().encode())), np.uint32)
    pairs = words[:-1] * np.uint32(0x9E3779B1) + words[1:]  # a multiplicative hash keeps the order of the pair
    return np.concatenate((words, pairs)) >> np.uint32(14)


def beginnings(text: str | None) -> np.ndarray:
    """Buckets of the distinct words of a text and of their beginnings."""
    words = set(TOKEN.findall((text or "").lower().encode()))
    words |= {w[:k] for k in BEGINNINGS for w in words}
    return np.unique(np.fromiter(map(crc32, words), np.uint32) >> np.uint32(14))


def toxic_weights(toxic: np.ndarray, good: np.ndarray) -> np.ndarray:
    """How telling each bucket is of toxic text: the squared lower bound of its
    log ratio between toxic and good documents, 0 if it may be chance."""
    ratio = np.log((toxic + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / (good.sum() + 1))
    error = np.sqrt(1 / (toxic + 0.5) + 1 / (good + 0.5))
    return np.where(toxic > 0, np.maximum(ratio - CERTAINTY * error, 0) ** 2, 0)


def gram_counts(texts: DataFrame, grams: Callable[[str | None], np.ndarray] = grams) -> np.ndarray:
    """Occurrences of every bucket in a table of one text column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found = [grams(text.as_py()) for text in batch.column(0)[at:at + 256]]
                total += np.bincount(np.concatenate(found), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts, out = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")), np.zeros(BUCKETS)
    for bucket, n in counts.collect():  # one row per bucket at most
        out[bucket] = n
    return out


def best_cut(scores: np.ndarray, good: np.ndarray) -> float:
    """The score from which on documents are kept: least weighted
    share of good ones below plus bad ones above it. Keeps all if a class is
    missing."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(scores, kind="stable")
    lost = np.concatenate(([0], np.cumsum(good[order]))) / good.sum()
    passed = 1 - np.concatenate(([0], np.cumsum(~good[order]))) / (~good).sum()
    at = int(np.argmin(GOOD_WEIGHT * lost + passed))
    return -np.inf if at == 0 else float(scores[order[at - 1:at + 1]].mean())


def quality_selection(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      row_col: str | None = None) -> DataFrame:
    """Id, ``importance`` and ``kept`` of every document, and ``row_col`` if it is
    given: a long that tells apart rows whose ids are equal or NULL.

    Two models of hashed words and word pairs are counted: one of all documents
    and one of documents labelled good (``quality`` 1 and ``toxic`` 0 in
    ``labels``). The importance of a document is the log ratio of its
    probability under the two, per token. Gumbel noise drawn from the id is
    added and the top k stay; k is the number of documents above the cut that
    best parts the labelled documents not used for the target model.

    Toxic text is often well written, and a few words give it away. The words and
    word beginnings that are certainly more frequent in documents labelled toxic
    are added up apart, and documents beyond a second cut never stay.

    At most ``LABELLED_ROWS`` labels are used, chosen by hash. Without labels of
    both kinds every document stays. NULL and empty texts count as average good ones.
    Repeated rows and NULL ids stay separate rows; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        (F.col(row_col) if row_col else F.lit(0)).cast("long").alias("row"))
    sample = materialise(spark, labels.filter("doc_id is not null and quality is not null")
                         .groupBy(F.col("doc_id").alias("id"))
                         .agg(F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"),
                              F.max(F.coalesce("toxic", F.lit(0)) == 1).alias("toxic"))
                         .orderBy(F.xxhash64("id"), "id").limit(LABELLED_ROWS)
                         .withColumn("fits", F.pmod(F.xxhash64(F.lit("fold"), "id"), F.lit(2)) == 0), "quality", "labels")

    def labelled(kind: str) -> DataFrame:
        return texts.join(F.broadcast(sample.filter("fits").filter(kind)), "id", "left_semi").select("text")

    target = gram_counts(labelled("good"))
    telling = toxic_weights(gram_counts(labelled("toxic"), beginnings), gram_counts(labelled("good"), beginnings))
    raw = gram_counts(texts.select("text"))
    ratio = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))
    average = 2 * target @ ratio / max(target.sum(), 1)  # of a token, which counts as word and in a pair

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [(ratio[g].sum() + AVERAGE_TOKENS * average) / (len(g) / 2 + AVERAGE_TOKENS) for g in map(grams, texts)]
            clean = [-telling[b].sum() for b in map(beginnings, texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.float64()), pa.array(clean, pa.float64())],
                                             ["id", "row", "importance", "clean"])

    id_type = docs.schema[id_col].dataType.simpleString()
    scored = materialise(spark, texts.mapInArrow(score, f"id {id_type}, row bigint, importance double, clean double"), "quality", "scores")
    held_out = scored.join(F.broadcast(sample.filter("not fits")), "id").select("importance", "clean", "good", "toxic").toPandas()
    sure = held_out[held_out["good"] | held_out["toxic"]]
    clean_cut = best_cut(sure["clean"].to_numpy(float), sure["good"].to_numpy(bool))
    held_out = held_out[held_out["clean"] >= clean_cut]
    cut = best_cut(held_out["importance"].to_numpy(float), held_out["good"].to_numpy(bool))
    clean = F.col("clean") >= clean_cut
    k = scored.filter(clean & (F.col("importance") >= cut)).count()
    uniform = (F.xxhash64(F.lit("noise"), "id").cast("double") + 2.0 ** 63 + 0.5) / 2.0 ** 64
    uniform = F.least(F.greatest(uniform, F.lit(1e-18)), F.lit(1 - 1e-16))
    key = F.when(clean, -(F.col("importance") - TEMPERATURE * F.log(-F.log(uniform)))).otherwise(F.lit(float("inf")))
    noisy = scored.withColumn("key", key).withColumn("one", F.lit(1).cast("long"))
    return prefix_sums(noisy, ["key", "id", "row"], "one").select(
        F.col("id").alias(id_col), *([F.col("row").alias(row_col)] if row_col else []), "importance", (F.col("position") < k).alias("kept"))
