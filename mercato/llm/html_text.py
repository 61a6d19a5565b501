"""The main text of web pages by boosted trees over their elements."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.dom import Page, consistent
from mercato.llm.sample_pages import sample_page

TRAINING_PAGES = 600
PAGES_AT_ONCE = 200


class Trees:
    """A fitted model's regression trees as arrays, to score elements by the batch.

    Inner nodes hold a feature, a threshold and two children; leaves point at
    themselves and hold their weighted value."""

    def __init__(self, model):
        self.trees, self.depth = [], model.getMaxDepth()
        for tree, weight in zip(model._java_obj.trees(), model.treeWeights):
            nodes, queue = [], [tree.rootNode()]
            for node in queue:  # grows while it is read
                if node.getClass().getSimpleName() == "InternalNode":
                    nodes.append((node.split().featureIndex(), node.split().threshold(), len(queue), len(queue) + 1, 0.0))
                    queue += [node.leftChild(), node.rightChild()]
                else:
                    nodes.append((0, 0.0, len(nodes), len(nodes), weight * node.prediction()))
            self.trees.append([np.array(column) for column in zip(*nodes)])

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, left, right, value in self.trees:
            at = np.zeros(len(x), int)
            for _ in range(self.depth):
                at = np.where(x[rows, feature[at]] <= threshold[at], left[at], right[at])
            total += value[at]
        return 2 * total


def training_elements(pages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all elements, and whether they are or hold marked main text."""
    features, labels = [], []
    for page in map(Page, pages):
        main = np.array([e.main for e in page.elements])
        for i in range(len(main) - 1, 0, -1):
            main[page.elements[i].parent] |= main[i]
        features.append(page.features())
        labels.append(main)
    return np.concatenate(features), np.concatenate(labels)


def fit_trees(spark: SparkSession, pages: int = TRAINING_PAGES, seed: int = 7) -> Trees:
    """Fit the model on ``pages`` random layouts."""
    rng = random.Random(seed)
    x, y = training_elements([sample_page(rng) for _ in range(pages)])
    rows = spark.createDataFrame(pd.DataFrame({"x": x.tolist(), "label": y.astype(float)}), "x array<double>, label double")
    rows = rows.select(array_to_vector("x").alias("features"), "label").coalesce(2).cache()
    try:
        return Trees(GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=seed).fit(rows))
    finally:
        rows.unpersist()


def extract(pages: list[str], trees: Trees) -> list[str]:
    """The main text of each page, its blocks joined by line feeds."""
    parsed = [Page(p) for p in pages]
    odds = trees.log_odds(np.concatenate([p.features() for p in parsed]))
    ends = np.cumsum([len(p.elements) for p in parsed])
    return ["\n".join(p.blocks(consistent(p, o))) for p, o in zip(parsed, np.split(odds, ends[:-1]))]


def main_text(pages: DataFrame, trees: Trees, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col``, the main text, in place of ``html_col``.

    A NULL or empty page, and one without main text, has an empty text. Pages
    that are cut off or wrongly nested give the text that they hold. A column
    already named ``text_col`` is replaced. Repeated rows stay.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(at, PAGES_AT_ONCE)
                texts = extract([h or "" for h in part.column(len(kept)).to_pylist()], trees)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*kept, text_col])

    fields = ", ".join([*(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept), f"`{text_col}` string"])
    return pages.select(*kept, html_col).mapInArrow(run, fields)
