"""Benchmark phrases against a plain search, on made-up texts of few different words."""

import random

from pyspark.sql import functions as F

from mercato.llm.phrases import covered_words, find_phrases


def plain_search(text, items, window=10):
    """Distinct (start, end, item) of every window that occurs in the text."""
    words, found = text.split(), set()
    for item, phrase in items:
        phrase = phrase.split()
        length = min(window, len(phrase))
        windows = {tuple(phrase[i:i + length]) for i in range(len(phrase) - length + 1)} if phrase else set()
        found |= {(i, i + length, item) for i in range(len(words) - length + 1) if tuple(words[i:i + length]) in windows}
    return found


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(5)

    def text(n, words):
        return " ".join(rng.choices(words, k=n))

    shared = [text(25, "abcdefgh") for _ in range(4)]
    items = [(i, text(rng.randrange(4), "ab") + " " + rng.choice(shared) + " " + text(rng.randrange(20), "ab")) for i in range(12)]
    items += [(20, "a b a"), (21, "h"), (22, ""), (23, "a " * 30), (24, "a " * 12 + "b " + "a " * 15), (25, "never seen " * 8)]
    docs = [(i, " ".join(rng.choice([*shared, text(15, "ab"), "a " * 14, text(6, "cdefg")]) for _ in range(6))) for i in range(40)]
    docs += [(50, "a " * 13), (51, "a a a a a a a a a"), (52, "b")]
    found = find_phrases(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    got = {r.doc_id: {(p["start"], p["end"], i) for p in r.phrases for i in p["items"]} for r in found.collect()}
    assert got == {i: plain_search(t, items) for i, t in docs}


def test_one_word_repeated_very_often(spark):
    docs = spark.createDataFrame([(1, "la " * 100_000), (2, "la " * 9 + "x")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "la " * 400), (2, "la " * 200 + "x")], "item_id int, text string")
    found = find_phrases(docs, items).select("doc_id", covered_words(F.col("phrases")), F.array_sort(F.array_distinct(F.flatten("phrases.items"))))
    assert {tuple(r[:2]) + (tuple(r[2]),) for r in found.collect()} == {(1, 100_000, (1, 2)), (2, 10, (2,))}


def test_every_window_with_one_changed_word_is_near(spark):
    words = [f"w{i}" for i in range(30)]
    # Words of the last document are frequent, so the rest are the rarest of their windows.
    docs = [(i, " ".join([*words[:i], "other", *words[i + 1:]])) for i in range(30)] + [(99, " ".join(words[::3] * 50))]
    found = find_phrases(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame([(1, " ".join(words))], "item_id int, text string"))
    for r in found.filter("doc_id < 99").collect():
        assert {p["start"] for p in r.near_phrases} == {s for s in range(21) if s <= r.doc_id < s + 10}
