"""Log probabilities of texts under a model learnt from the corpus itself.

Texts are coded bit by bit. Several predictors, each with hashed context counts,
are mixed in the logistic domain with weights that a gate selects, and the mix is
refined by what came out at similar predictions before.

This happens twice. First the next word is chosen: words that training texts hold
repeatedly have binary codes, and the predictors know the two words before. All
other words share one code. Among them, a known word has its discounted frequency,
and the mass that discounting frees goes to words spelled by their bytes.

Whole lines that other training texts hold, or that the text has had already,
are one symbol where that is more probable than their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mercato.session import materialise

END = b"\n"             # stands for the end of a text; no word holds a line feed
SLOTS = 1 << 18         # bit counters of one predictor
ORDERS = (1, 2, 3, 5)   # preceding bytes that a speller's context holds; its last predictor holds the whole word
SPELLERS = len(ORDERS) + 1
CHOOSERS = 4            # contexts of a word's choice: none, the word before, the one before that, and both
CODE_BITS = 8           # of a word's code that are predicted; words alike in them are told apart by frequency
CONTEXT_WORDS = 1000    # most frequent words, told apart as contexts
GATES = 8               # weights are chosen by the place in the word
STEPS = 33              # predictions that the refinement tells apart
SPELLING_RATE, CHOICE_RATE = 0.02, 0.2
LONG_WORD = 256         # bytes that are spelled together; longer words continue with fresh contexts
COMMON_WORDS = 1 << 17  # most frequent words, sent to every task; all others are joined
WORDS_AT_ONCE = 20_000
TEXTS_AT_ONCE = 500
BLOCK = 4096            # counters that are added up together
HELD_WORDS = 300_000


Bits = Iterable[tuple[np.ndarray, int, np.ndarray, np.ndarray]]


def spelled(words: list[bytes]) -> Bits:
    """For each place and bit of the words, with their end: the numbers of the
    words that reach it, the gate, the predictors' slots and the bit."""
    parts = [(i, w[k:k + LONG_WORD] + (END if k + LONG_WORD >= len(w) else b""))
             for i, w in enumerate(words) for k in range(0, len(w), LONG_WORD)]
    parts.sort(key=lambda p: -len(p[1]))
    length = np.array([len(p) for _, p in parts])
    number = np.array([i for i, _ in parts])
    flat, begin = np.frombuffer(b"".join(p for _, p in parts), np.uint8).astype(np.uint64), np.concatenate(([0], np.cumsum(length)[:-1]))
    whole = np.zeros(len(parts), np.uint64)
    recent = np.zeros(len(parts), np.uint64)
    for place in range(length[0] if len(parts) else 0):
        n = int(np.searchsorted(-length, -place))  # parts longer than this place come first
        byte = flat[begin[:n] + place]
        contexts = [(recent[:n] & np.uint64((1 << 8 * k) - 1)) * np.uint64(2 * k + 1) for k in ORDERS] + [whole[:n]]
        node = np.ones(n, np.uint64)
        for bit in range(7, -1, -1):
            slots = np.stack([((c + node * np.uint64(0x2545F4914F6CDD1D) + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)
                              for k, c in enumerate(contexts)]).astype(np.int64)
            out = (byte >> np.uint64(bit)) & np.uint64(1)
            yield number[:n], min(place, GATES - 1), slots, out.astype(np.int64)
            node = node * np.uint64(2) + out
        whole[:n] = (whole[:n] + byte + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        recent[:n] = recent[:n] << np.uint64(8) | byte


class WordCode:
    """Binary codes of words by their counts, of which the last stands for all other words.

    Frequent words have short codes. ``within`` is the log10 share of a word among
    those with the same first ``CODE_BITS`` bits.
    """

    def __init__(self, counts: list[int]):
        total, before = sum(counts), 0
        self.size, self.code = np.zeros(len(counts), np.int8), np.zeros(len(counts), np.int64)
        for i in sorted(range(len(counts)), key=lambda i: -counts[i]):
            size = (-(-total // counts[i]) - 1).bit_length()
            self.size[i], self.code[i] = min(size, CODE_BITS), (before << size) // total >> max(size - CODE_BITS, 0)
            before += counts[i]
        alike = np.unique((1 << self.size.astype(np.int64)) | self.code, return_inverse=True)[1]
        self.within = np.log10(np.array(counts) / np.bincount(alike, counts)[alike])

    def chosen(self, words: np.ndarray, begin: np.ndarray, at_once: int) -> Iterator[Bits]:
        """Like :func:`spelled`, for the choice of every word, ``at_once`` words at a time.

        Words are numbered by falling count. Lines start at ``begin``, with no words before them.
        """
        words = np.minimum(words, len(self.size) - 1)
        last = np.roll(np.minimum(words, CONTEXT_WORDS), 1)
        last[begin] = CONTEXT_WORDS + 1
        older = np.roll(last, 1)
        older[begin] = CONTEXT_WORDS + 1
        for at in range(0, len(words), at_once):
            part = slice(at, at + at_once)
            yield self.bits(words[part], last[part].astype(np.uint64), older[part].astype(np.uint64))

    def bits(self, words: np.ndarray, last: np.ndarray, older: np.ndarray) -> Bits:
        number = np.argsort(-self.size[words], kind="stable")  # words with longer codes come first
        size, code = self.size[words[number]].astype(np.int64), self.code[words[number]]
        last, older = last[number] + np.uint64(1), (older[number] + np.uint64(1)) << np.uint64(20)
        contexts = [(c << np.uint64(CODE_BITS + 1)) * np.uint64(0xD6E8FEB86659FD93) for c in (last, older, last | older)]
        for place in range(size[0] if len(size) else 0):
            n = int(np.searchsorted(-size, -place))
            node = (1 << place | code[:n] >> (size[:n] - place)).astype(np.uint64)
            slots = np.stack([node, *(((c[:n] + node) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46) for c in contexts)])
            yield number[:n], min(place, GATES - 1), slots.astype(np.int64), code[:n] >> (size[:n] - place - 1) & 1


class Mixer:
    """Bit counters (predictor, slot, bit), mixing weights (gate, predictor) and
    refinement counts (gate, step, bit)."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None, seen: np.ndarray | None = None):
        # Each counter pair as a log-odds prediction, worked out once.
        self.predictions = np.log((counts[..., 1] + 0.2) / (counts[..., 0] + 0.2)).astype(np.float32)
        self.weights = np.full((GATES, len(counts)), 1.5 / len(counts)) if weights is None else weights
        self.seen = np.zeros((GATES, STEPS, 2)) if seen is None else seen

    def inputs(self, slots: np.ndarray) -> np.ndarray:
        return np.stack([p[s] for p, s in zip(self.predictions, slots)])

    def mixed(self, gate: int, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mixed prediction and its step in the refinement table."""
        x = np.clip(self.weights[gate].astype(np.float32) @ inputs, -12, 12)
        return 1 / (1 + np.exp(-x)), np.rint((np.clip(x, -8, 8) + 8) * ((STEPS - 1) / 16)).astype(np.int64)

    def learn(self, bits: Bits, rate: float) -> None:
        """Adapt weights and refinement online, one bit of all words at a time."""
        for _, gate, slots, bit in bits:
            inputs = self.inputs(slots)
            p, step = self.mixed(gate, inputs)
            self.weights[gate] += rate * (inputs @ (bit - p)) / len(bit)
            self.seen[gate] += np.bincount(2 * step + bit, minlength=2 * STEPS).reshape(STEPS, 2)

    def log10(self, bits: Bits, words: int) -> np.ndarray:
        """Log probability of each word's bits."""
        total = np.zeros(words)
        for number, gate, slots, bit in bits:
            p, step = self.mixed(gate, self.inputs(slots))
            ones, n = self.seen[gate, :, 1], self.seen[gate].sum(1)
            p = (p + (ones[step] + 20 * p) / (n[step] + 20)) / 2
            total += np.bincount(number, np.log10(np.where(bit == 1, p, 1 - p)), words)
        return total


def blocks(batches: Iterator[pa.RecordBatch], rows: int = WORDS_AT_ONCE) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part, part.column(0).to_pylist()


def fit_mixer(rows: DataFrame, predictors: int, rate: float, bits: Callable[[Iterator[pa.RecordBatch], int], Iterator[Bits]]) -> Mixer:
    """Learn the bits that ``bits`` makes of the only column of ``rows``, at most so many words at a time.

    Four fifths of the distinct values fill the counters. The rest, which the counters
    have not seen, trains the mixing: each task adapts its own copy online, and the
    copies are averaged by the words they saw.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(5))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((predictors, 2 * SLOTS), np.int32)
        for found in bits(batches, WORDS_AT_ONCE):
            for _, _, slots, bit in found:
                for k in range(predictors):
                    np.add.at(total[k], 2 * slots[k] + bit, np.int32(1))
        total = total.reshape(-1, BLOCK)
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.int32()))], ["block", "n"])

    def add(parts: pa.Table) -> pa.Table:
        n = parts.column("n").combine_chunks().flatten().to_numpy().reshape(-1, BLOCK).sum(0, dtype=np.int64)
        return pa.table([parts.column("block")[:1], pa.array([n], pa.list_(pa.int64()))], ["block", "n"])

    summed = rows.filter(part > 0).mapInArrow(count, "block bigint, n array<int>").groupBy("block").applyInArrow(add, "block bigint, n array<bigint>")
    counts = np.zeros((predictors * 2 * SLOTS // BLOCK, BLOCK), np.float32)
    for batch in summed.toArrow().to_batches():  # as many numbers as there are counters at most
        for block, n in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts[block] = n.values.to_numpy()
    counts = counts.reshape(predictors, SLOTS, 2)

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, n = Mixer(counts), 0
        for found in bits(batches, 500):
            mixer.learn(found, rate)
            n += 1
        yield pa.RecordBatch.from_arrays([pa.array([float(n)]), pa.array([(mixer.weights * n).ravel().tolist()]),
                                          pa.array([mixer.seen.ravel().tolist()])], ["n", "weights", "seen"])

    tuned = rows.filter(part == 0).mapInArrow(mix, "n double, weights array<double>, seen array<double>")
    parts = tuned.select("n", F.posexplode(F.concat("weights", "seen")).alias("at", "x")).groupBy("at").agg(F.sum("n"), F.sum("x"))
    sums = {at: (n, x) for at, n, x in parts.collect()}  # one row per weight or refinement count
    if not sums or not sums[0][0]:
        return Mixer(counts)
    flat = np.array([sums[at][1] for at in range(len(sums))])
    cut = GATES * predictors
    return Mixer(counts, (flat[:cut] / sums[0][0]).reshape(GATES, predictors), flat[cut:].reshape(GATES, STEPS, 2))


def spellings(batches: Iterator[pa.RecordBatch], at_once: int) -> Iterator[Bits]:
    return (spelled(words) for _, words in blocks(batches, at_once))


def lines_of(texts: list[str]) -> tuple[list[list[bytes]], np.ndarray]:
    """The words of every line that has any, each text's end as a line, and the number of each line's text."""
    lines = [[*filter(None, map(bytes.split, text.encode().lower().split(b"\n"))), [END]] for text in texts]
    return [line for text in lines for line in text], np.repeat(np.arange(len(texts)), [len(text) for text in lines])


def numbered(lines: list[list[bytes]], place: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' numbers, those not in ``place`` after all others, and the lines' beginnings and sizes."""
    size = np.array([len(line) for line in lines])
    words = (word for line in lines for word in line)
    return np.fromiter(map(place.get, words, repeat(len(place))), np.int64, size.sum()), np.cumsum(size) - size, size


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, learnt from the rows where ``training`` holds.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    the training texts hold), ``train_tokens``, ``base_score`` (token
    frequencies with half a count added), ``score`` and ``bits_per_byte``.

    Words are runs of non-blank characters with A-Z in lower case. All distinct
    words are counted and spelled once. The most frequent go to every task; a
    text's other words are joined with the word table.

    NULL and blank texts consist of their end. Without training rows every word
    is spelled. Repeated rows and NULL ids stay; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple[Counter, Counter] = Counter(), Counter()

        def found() -> pa.RecordBatch:
            total = np.array([*known[0].values(), *known[1].values()], np.int64)
            c = np.where(np.arange(len(total)) < len(known[0]), 0, total)
            return pa.RecordBatch.from_arrays([pa.array([*known[0], *known[1]], pa.binary()), pa.array(c), pa.array(total)], ["word", "c", "total"])

        for batch in batches:
            for text, trains in zip(batch.column(0), batch.column(1).to_pylist()):
                known[trains].update(text.as_py().encode().lower().split())
                known[trains][END] += 1
                if len(known[0]) + len(known[1]) > HELD_WORDS:
                    yield found()
                    known = Counter(), Counter()
        yield found()

    counted = materialise(spark, texts.select("text", "training").mapInArrow(count, "word binary, c bigint, total bigint")
                          .groupBy("word").agg(F.sum("c").alias("c"), F.sum("total").alias("total")), "language_model", "counts")
    tokens, distinct, once, twice = counted.filter("c > 0").agg(
        F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.count_if(F.col("c") == 1), F.count_if(F.col("c") == 2)).first()
    discount = (once + 1) / (once + 2 * twice + 2)
    spare = discount * distinct / tokens if tokens else 1.0
    speller = fit_mixer(counted.filter((F.col("c") > 0) & (F.col("word") != F.lit(END))).select("word"),
                        SPELLERS, SPELLING_RATE, spellings)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in blocks(batches):
            c = part.column(1).to_numpy()
            with np.errstate(divide="ignore"):  # a word without a count of its own is only spelled
                counted_ln = np.log(np.maximum(c - discount, 0) / max(tokens, 1))
            total = np.logaddexp(counted_ln, np.log(spare) + speller.log10(spelled(found), len(found)) * np.log(10)) / np.log(10)
            base = np.log10((c + 0.5) / (tokens + 0.5 * (distinct + 1)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(total), pa.array(base)],
                                             ["word", "c", "total", "score", "base"])

    words = materialise(spark, counted.mapInArrow(score, "word binary, c bigint, total bigint, score double, base double"),
                        "language_model", "words")
    common = words.orderBy(F.desc("c"), "word").limit(COMMON_WORDS).select("word", "c", "score", "base").toArrow()
    c, word_score, base = (np.append(common.column(k).to_numpy(), 0.0) for k in ("c", "score", "base"))
    coded = int((c > 1).sum())
    code = WordCode([*c[:coded].astype(int).tolist(), int(tokens - c[:coded].sum()) + 1])
    # Other words share what the coded ones leave; here they get their part of it.
    word_score[coded:] += code.within[-1] - np.log10(max(1 - (10 ** word_score[:coded]).sum(), 1e-12))
    word_score[:coded] = code.within[:-1]
    names = spark.sparkContext.broadcast(common.column("word").to_pylist())

    def choices(batches: Iterator[pa.RecordBatch], at_once: int) -> Iterator[Bits]:
        place = {w: i for i, w in enumerate(names.value)}
        for _, found in blocks(batches, TEXTS_AT_ONCE):
            words, begin, _ = numbered(lines_of(found)[0], place)
            yield from code.chosen(words, begin, at_once)

    chooser = spark.sparkContext.broadcast(fit_mixer(texts.filter("training").select("text"), CHOOSERS, CHOICE_RATE, choices))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, row = {w: i for i, w in enumerate(names.value)}, TaskContext.get().partitionId() << 33
        for batch, found in blocks(batches, TEXTS_AT_ONCE):
            lines, of = lines_of(found)
            at, begin, size = numbered(lines, place)
            score = word_score[at] + np.concatenate([
                chooser.value.log10(bits, min(WORDS_AT_ONCE, len(at) - k * WORDS_AT_ONCE))
                for k, bits in enumerate(code.chosen(at, begin, WORDS_AT_ONCE))])
            others: list[list[bytes]] = [[] for _ in lines]
            unknown = np.flatnonzero(at == len(place))
            line = np.searchsorted(begin, unknown, "right") - 1
            for i, k in zip(line.tolist(), (unknown - begin[line]).tolist()):
                others[i].append(lines[i][k])
            joined = [b" ".join(x) for x in lines]
            sums = [np.add.reduceat(x, begin) for x in ((c[at] > 0).astype(np.int64), score, base[at])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(of)), batch.column(2).take(pa.array(of)), pa.array(row + of),
                 pa.array([xxh64_intdigest(x) - (1 << 63) for x in joined]), pa.array([len(x) for x in joined]), pa.array(size),
                 *map(pa.array, sums), pa.array(others, pa.list_(pa.binary()))],
                ["id", "training", "row", "line", "bytes", "n_tokens", "known", "score", "base", "rare"])
            row += len(found)

    id_type = docs.schema[id_col].dataType.simpleString()
    fields = (f"id {id_type}, training boolean, row bigint, line bigint, bytes bigint, n_tokens bigint, known bigint, "
              "score double, base double, rare array<binary>")
    lines = materialise(spark, texts.select("text", "id", "training").mapInArrow(add_up, fields), "language_model", "lines")
    rest = (lines.select("row", "line", F.explode("rare").alias("word")).join(words, "word").groupBy("row", "line")
                 .agg(F.count_if(F.col("c") > 0).alias("known2"), F.sum("score").alias("score2"), F.sum("base").alias("base2")))
    # A line's sums are the same wherever it stands in a text, so its repeats are one row.
    repeats = (lines.groupBy("row", "line").agg(
        F.first("id").alias("id"), F.first("training").alias("training"), F.count("*").cast("long").alias("n"),
        *[F.sum(k).alias(k) for k in ("bytes", "n_tokens", "known", "score", "base")]).join(rest, ["row", "line"], "left"))
    held = repeats.filter("training").groupBy("line").agg(F.sum("n").alias("held"))
    all_lines, all_repeats = held.agg(F.coalesce(F.sum("held"), F.lit(0)), F.coalesce(F.sum(F.col("held") - 1), F.lit(0))).first()
    as_line = (all_repeats + 1) / (tokens + 2)  # how often a known line begins where a token could
    n, elsewhere = F.col("n"), F.coalesce("held", F.lit(0)) - F.when(F.col("training"), F.col("n")).otherwise(0)
    by_words = (F.col("score") + F.coalesce("score2", F.lit(0.0)) + F.col("n_tokens") * float(np.log10(1 - as_line))) / n

    def by_line(count: Column) -> Column:
        return F.when(count > 0, F.log10(count * as_line / (all_lines + 1))).otherwise(F.lit(float("-inf")))

    score_sum = F.greatest(by_words, by_line(elsewhere)) + (n - 1) * F.greatest(by_words, by_line(elsewhere + 1))
    total = repeats.join(held, "line", "left").groupBy("row").agg(
        F.first("id").alias(id_col), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.coalesce("known2", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + F.coalesce("base2", F.lit(0.0))).alias("base_score"), F.sum(score_sum).alias("score"),
        F.sum("bytes").alias("bytes"))
    return total.withColumn("bits_per_byte", -F.col("score") * float(np.log2(10)) / F.col("bytes")).drop("row", "bytes")
