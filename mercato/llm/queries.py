"""The corpus operators applied to a folder of tables, with production settings.

Every function takes the session and the folder that holds the tables
(``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``) and
returns one row per row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.arrays import is_finite
from mercato.llm.byte_bpe import decode_documents, encode_documents
from mercato.llm.html_text import fit_trees, main_text
from mercato.llm.language_model import score_texts
from mercato.llm.lines import drop_shared_lines
from mercato.llm.neighbours import nearest_vectors
from mercato.llm.phrases import covered_words, find_phrases
from mercato.llm.quality import quality_selection
from mercato.llm.shards import byte_shards
from mercato.llm.simhash import simhash_groups
from mercato.llm.token_files import token_index, write_tokens
from mercato.llm.vectors import vector_groups
from mercato.llm.whitening import apply_whitening, fit_whitening
from mercato.session import run_dir


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document in 40 contiguous shards of equal bytes."""
    return byte_shards(table(spark, base, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    groups = simhash_groups(table(spark, base, "documents"), shingle=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines per document, how many of them went as shared with an earlier
    document, and the digest of the text that stays."""
    kept = drop_shared_lines(table(spark, base, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_phrases(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document repeat ten consecutive words of a
    benchmark item, and which items occur."""
    found = find_phrases(table(spark, base, "documents"), table(spark, base, "benchmark"), window=10)
    items = F.array_distinct(F.flatten(F.col("phrases.items")))
    names = F.array_join(F.array_sort(F.transform(items, lambda i: i.cast("string"))), ",")
    n_hit = covered_words(F.col("phrases")).cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
                        F.size(F.array_distinct("near_phrases.start")).cast("long").alias("n_near"))


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of the token ids and the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = decode_documents(encode_documents(table(spark, base, "documents"), ranks), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Place, length and checksum of every document's tokens in the ORC files
    that hold the encoded corpus."""
    path = run_dir(spark, "token_files")
    write_tokens(table(spark, base, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_index(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def text_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document, learnt from four fifths of them."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    scores = score_texts(table(spark, base, "documents"), training=fold != 1)
    return scores.select("doc_id", (fold == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Importance of every document for good text, and whether it is kept."""
    return quality_selection(table(spark, base, "documents"), table(spark, base, "labels"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate component of every embedding among those of its label."""
    groups = vector_groups(table(spark, base, "embeddings"), cosine=0.98)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    texts = main_text(table(spark, base, "pages"), fit_trees(spark))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def vector_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth embedding."""
    return nearest_vectors(table(spark, base, "embeddings"), queries=F.col("vec_id") % 20 == 0, k=20)


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The first eight whitened components of every embedding, coded as whole
    numbers, and its exact squared distance from the mean of all."""
    vectors = table(spark, base, "embeddings").filter(is_finite("embedding"))
    codes = vectors.select("vec_id", F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000).alias("embedding"))
    fit = fit_whitening(codes, components=8)
    n, sums = fit.moments.n, F.lit([int(s) for s in fit.moments.sums]).cast("array<bigint>")
    offsets = F.zip_with("embedding", sums, lambda x, s: (n * x - s).cast("decimal(18,0)"))
    deviation = F.aggregate(offsets, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    named = codes.select(F.struct("vec_id", deviation.try_cast("long").alias("deviation")).alias("row"), "embedding")
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("component", "value")
    return apply_whitening(named, fit, id_col="row").select("row.*", "identity_error", each).select(
        "vec_id", (F.col("component") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.col("value.whitened").alias("whitened"), F.col("value.explained").alias("explained"), "identity_error")
