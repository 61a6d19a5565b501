"""From raw documents to token ids: the corpus stages in their order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import queries
from mercato.llm.byte_bpe import encode_documents
from mercato.llm.lines import drop_shared_lines
from mercato.llm.phrases import find_phrases
from mercato.llm.quality import quality_selection
from mercato.llm.simhash import simhash_groups
from mercato.session import materialise


WINDOW = 10  # consecutive words of a benchmark item that a document may not repeat


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` as the column ``doc`` beside ``row``, a number of each row. Both are
    written, so rows keep their numbers however often they are read."""
    return materialise(spark, docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")),
                       "corpus_pipeline", "rows")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality selection takes, with or without an id."""
    rows = numbered(spark, docs)
    chosen = quality_selection(rows.select("row", "doc.doc_id", "doc.text"), queries.table(spark, sf_dir, "labels"), row_col="row")
    return rows.join(chosen.filter("kept").select("row"), "row", "left_semi").select("doc.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds; ``n_chars`` follows the text."""
    kept = drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: the one with the smallest id,
    and one without an id only where none has any."""
    rows = numbered(spark, docs)
    keyed = rows.select(F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row").alias("doc_id"), "doc.text")
    groups = simhash_groups(keyed, shingle=4, max_bits=4)
    first = groups.filter(F.col("doc_id.row") == F.col("component_id.row")).select("doc_id.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ``WINDOW`` consecutive words of a benchmark item.

    Items with fewer words drop no document: an item such as "yes" says nothing
    about where a text comes from."""
    found = find_phrases(docs, queries.table(spark, sf_dir, "benchmark"), window=WINDOW)
    return found.filter(~F.exists("phrases", lambda p: p["end"] - p["start"] >= WINDOW)).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return encode_documents(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", good_documents),
    ("line dedup", without_shared_lines),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``sf_dir``; each stage's result is
    written and the next one reads it."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, sf_dir), "corpus_pipeline", name.replace(" ", "_"))
    return docs
