"""Spelling variants: words of a corpus that one edited letter turns into a far more frequent word."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mercato.session import materialise

# Latin letters. With A-Z in lower case they make 90 * 90 pairs of letters at most.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
# Different words that a task counts before it hands them on.
HELD_WORDS = 300_000
# A key that more index rows share is split further.
SHARED_KEY = 100
# Rows that a task makes of such keys before it hands them on.
SPLIT_ROWS = 500_000


def lower_ascii(text: str) -> str:
    """A-Z in lower case; other letters stay."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts. NULL texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def handed_on() -> pa.RecordBatch:
            long = [w for w in held if len(w) >= least_letters]
            counted = pa.array([held[w] for w in long], pa.int64())
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(long, pa.string()), counted], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(WORD.findall(lower_ascii(text.as_py() or "")))
                if len(held) > HELD_WORDS:
                    yield handed_on()
        yield handed_on()

    return (docs.select(text_col).mapInArrow(count, "word string, n bigint")
                .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def pivotal_pairs(word: str, order: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Positions of the word's rarest letter pairs, and two disjoint ones among them.

    The first are its three rarest pairs and all others as rare as the third;
    ``order`` numbers the pairs of letters from the rarest. Of these, dynamic
    programming over positions picks the two pairs that are rarest together
    and share no letter: the cheapest pair that ended before is carried along.
    """
    ranks = [order[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[2]
    rare = [i for i, rank in enumerate(ranks) if rank <= last]
    single, pair, done = (float("inf"), -1), (float("inf"), -1, -1), 0
    for at in rare:
        while rare[done] <= at - 2:
            single, done = min(single, (ranks[rare[done]], rare[done])), done + 1
        pair = min(pair, (single[0] + ranks[at], single[1], at))
    return rare, pair[1:]


def one_letter_less(text: str) -> np.ndarray:
    """Hashes of the text and of every text that one deleted letter leaves."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.full(len(codes) + 1, 0x9E3779B97F4A7C15, np.uint64))
    whole = np.append(np.uint64(0), np.cumsum(codes * powers[:-1]))
    if not len(codes):
        return whole.view(np.int64)
    moved = np.append(np.uint64(0), np.cumsum(codes[1:] * powers[:-2]))  # every letter one place further left
    return np.unique(np.append(whole[:-1] + moved[-1] - moved, whole[-1])).view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) that one inserted, deleted or replaced
    letter turns into each other: ``a``, ``n_a``, ``b`` and ``n_b``, each pair once.

    Take two disjoint letter pairs of a word. An edit before the second leaves all
    text from the second on as it was; any other edit leaves all text up to the end
    of the first. So every word is listed under its rarest letter pairs, each with
    the word's length and the text on one side of it, which also fixes the place.
    The two chosen pairs of every word are looked up there for each length that
    the edit can give. Candidates are verified.

    Where many words share a key, the text on the other side, which holds the
    edit, splits it: two texts one edit apart share a text with one letter less.
    Words need four letters or more.
    """
    spark = words.sparkSession
    pairs = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, 2))).alias("pair"))
    order = {r["pair"]: i for i, r in enumerate(pairs.groupBy("pair").count().orderBy("count", "pair").collect())}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rare, (first, second) = pivotal_pairs(word, order)
                sides = [(False, len(word), side, i) for i in rare for side in "<>"]
                sides += [(True, len(word) + d, side, i) for side, i in (("<", first), (">", second)) for d in (-1, 0, 1)]
                for asks, length, side, i in sides:
                    same, rest = (word[:i + 2], word[i + 2:]) if side == "<" else (word[i:], word[:i])
                    rows.append((number, asks, xxh64_intdigest(f"{length}{side}{same}") - 2 ** 63, rest))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.int64(), pa.bool_(), pa.int64(), pa.string()))], ["id", "asks", "key", "rest"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rests, start = batch.column("rest").to_pylist(), 0
            while start < len(rests):  # a record batch of bounded size, however long the words are
                parts, size, end = [], 0, start
                while end < len(rests) and size < SPLIT_ROWS:
                    parts.append(one_letter_less(rests[end]))
                    size, end = size + len(parts[-1]), end + 1
                rows = batch.slice(start, end - start).select(["id", "key"])
                rows = rows.take(pa.array(np.repeat(np.arange(end - start), [len(p) for p in parts])))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.concatenate(parts))], ["id", "key", "part"])
                start = end

    numbered = words.select(F.xxhash64("word").alias("id"), "word", "n")
    listed = materialise(spark, numbered.select("id", "word").mapInArrow(
        index, "id bigint, asks boolean, key bigint, rest string"), "spelling", "index")
    shared = listed.groupBy("key").count().filter(F.col("count") > SHARED_KEY).select("key")

    def keyed(asks: bool, name: str) -> DataFrame:
        rows = listed.filter(F.col("asks") == asks).select("id", "key", "rest")
        crowded = rows.join(shared, "key", "left_semi").select("id", "key", "rest").mapInArrow(split, "id bigint, key bigint, part bigint")
        alone = rows.join(shared, "key", "left_anti").select("id", "key", F.lit(0).cast("long").alias("part"), "rest")
        return alone.unionByName(crowded.withColumn("rest", F.lit(""))).toDF(name, "key", "part", f"rest_{name}")

    close = (F.col("x") != F.col("y")) & (F.levenshtein("rest_x", "rest_y", 1) >= 0)
    met = keyed(True, "x").join(keyed(False, "y"), ["key", "part"]).filter(close).select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()
    return (met.join(numbered.toDF("x", "a", "n_a"), "x").join(numbered.toDF("y", "b", "n_b"), "y")
               .filter(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b"))


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """Every frequent word of the texts with the form it is a variant of.

    Words are runs of Latin letters, A-Z in lower case, with at least
    ``least_letters`` letters and ``least_count`` occurrences ``n``. ``form`` is the
    most frequent word one edited letter away (ties: the first in code-point
    order), if it occurs at least ``ratio`` times as often; else it is NULL, as is
    ``form_n``, its count. ``root`` follows forms to the last one, and ``n_near``
    counts all words one letter away.

    NULL and empty texts have no words, and a table without words gives an empty
    result. Repeated rows count as often as they occur. Other columns are ignored.
    ``least_letters`` must be four or more, and ``ratio`` two or more.
    """
    spark = docs.sparkSession
    words = materialise(spark, word_counts(docs, text_col, least_letters, least_count), "spelling", "words")
    near = near_words(words)
    both = near.union(near.select("b", "n_b", "a", "n_a"))
    best = F.min_by(F.struct("b", "n_b"), F.struct(-F.col("n_b"), F.col("b")))
    forms = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(forms, "word", "left")
    frequent = F.col("best.n_b") >= ratio * F.col("n")
    known = materialise(spark, known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                            F.when(frequent, F.col("best.b")).alias("form"),
                                            F.when(frequent, F.col("best.n_b")).alias("form_n")), "spelling", "forms")
    # Counts grow by the ratio at every step, which bounds the length of a chain. Every round doubles the steps taken.
    most = known.agg(F.max("n")).first()[0] or 1
    roots = known.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(1, log(most, ratio)))) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialise(spark, roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling", "roots")
    return known.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
