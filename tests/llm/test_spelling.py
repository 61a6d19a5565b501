"""Spelling variants against comparison of all words."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mercato.llm import spelling


def one_edit(a, b):
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[start + 1:] == b[start + 1:] or a[start:] == b[start + 1:] or a[start + 1:] == b[start:])


def brute_force(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


@pytest.mark.parametrize("shared_key", [1_000, 2])
def test_variants_equal_brute_force(spark, monkeypatch, shared_key):
    """Few letters make many near words; a low limit splits nearly every key."""
    monkeypatch.setattr(spelling, "SHARED_KEY", shared_key)
    rng = random.Random(6)
    words = ["".join(rng.choices("abÉé", k=rng.randint(5, 8))) for _ in range(250)] + ["a" * 300, "a" * 299, "b" * 300]
    weights = Counter({w: 5 ** rng.randint(0, 4) + rng.randint(0, 5) for w in words})
    texts = [" ".join([w.upper() if w.isascii() else w] * n) for w, n in weights.items()]
    docs = spark.createDataFrame([(t, 1) for t in texts] + [(None, 1), ("", 1), ("12 --", 1)], "text string, word int")
    got = {tuple(r) for r in spelling.spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()}
    assert got == brute_force({w: n for w, n in weights.items() if len(w) >= 6 and n >= 5})


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("one two",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.filter(F.lit(False))).count() == 0
