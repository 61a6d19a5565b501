"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mercato.llm.components import connected_components, forest
from mercato.session import materialise

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
HASH_SEED = 42
# How many of the 8 bits at each place the byte values 0 to 255 set.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    Words are runs of non-blank characters with A-Z in lower case. Fewer words
    than a shingle make one shingle; no words give 0. A bit is set if more than
    half of the shingles' hashes set it.
    """
    words = WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    line, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
    shingles = [line[s:e - 1] for s, e in zip([0, *ends], ends[shingle - 1:])] or [line]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles))
    bytes_ = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    set_bits = np.bincount(bytes_.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(2 * set_bits.ravel() > len(shingles), bitorder="little").tobytes(), "little")


def ball_keys(max_bits: int) -> list[tuple[int, int]]:
    """(mask, flip) pairs such that any two 64-bit values at most ``max_bits``
    apart share a value of ``(x & mask) ^ flip``.

    The bits are cut into blocks, and one block is masked out at a time. The
    block that holds most of the differing bits takes its share of the distance
    with it, and the two values meet in the middle of what is left: each flips
    up to half of the remaining distance.
    """
    blocks = max(2, max_bits // 2 + 1)
    left = max_bits - -(-max_bits // blocks)
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    keys = []
    for lo, hi in zip(cuts, cuts[1:]):
        free = [b for b in range(64) if not lo <= b < hi]
        flips = [sum(1 << b for b in c) for k in range((left + 1) // 2 + 1) for c in combinations(free, k)]
        keys += [(sum(1 << b for b in free), f) for f in flips]
    return keys


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def linked_runs(keys: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all ``values`` of an equal key that lie within
    ``max_bits`` of each other, directly or over others of that key.

    ``keys`` are sorted. Every pair of a run is compared, one distance in the
    run at a time, and at most one link per row comes back.
    """
    n, bits = len(keys), values.view(np.uint64)
    ends = np.searchsorted(keys, keys, side="right")
    label, at, step = np.arange(n), np.arange(n), 1
    while len(at := at[at + step < ends[at]]):
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= max_bits]
        label = forest(n, near, near + step, label)
        step += 1
    joined = np.flatnonzero(label != np.arange(n))
    return values[joined], values[label[joined]]


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``fingerprint`` (long) and ``component_id`` of every document: the
    smallest id reachable over fingerprints ``max_bits`` or fewer bits apart.

    Documents with equal fingerprints are joined first, so only distinct
    fingerprints emit their variants. Variants are shuffled and fingerprints
    that meet on one are verified by their full distance.

    NULL and blank texts have fingerprint 0, which links like any other.
    Repeated rows share their fingerprint and stay separate rows. A component of
    rows whose ids are all NULL has a NULL id. Other columns are ignored.
    """
    spark = docs.sparkSession

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [signed(fingerprint(t.as_py(), shingle)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys, values = np.append(keys, batch.column(0)), np.append(values, batch.column(1))
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last key may go on in the next batch
            yield link_batch(keys[:whole], values[:whole])
            keys, values = keys[whole:], values[whole:]
        yield link_batch(keys, values)

    def link_batch(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = linked_runs(keys, values, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    id_type = docs.schema[id_col].dataType.simpleString()
    prints = materialise(spark, docs.select(id_col, text_col).mapInArrow(
        fingerprints, f"id {id_type}, fingerprint bigint"), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    ball = F.array(*[F.struct(F.lit(signed(m)).alias("mask"), F.lit(signed(f)).alias("flip"))
                     for m, f in ball_keys(max_bits)])
    value = F.col("fingerprint")
    variants = distinct.select(F.explode(F.transform(
        ball, lambda k: value.bitwiseAND(k["mask"]).bitwiseXOR(k["flip"]))).alias("key"), value.alias("value"))
    found = variants.repartition("key").sortWithinPartitions("key").mapInArrow(links, "a bigint, b bigint")
    joined = connected_components(found).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(joined, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(classes.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
                  .select(F.col("id").alias(id_col), "fingerprint", "component_id"))
