"""Review-text statistics.

Reviews are reduced to the current row per review_id (latest answer, then
change time, load sequence, greatest row; deleted dropped). Tokens are
exploded and counted with a grouped count, so the work spreads over the
tokens and no text is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import text as X
from mercato.functions.columns import blank_to_null
from mercato.operators.dedup import CHANGE_ORDER, current
from mercato.plans.model import Shop
from mercato.sources.raw import read_raw

HIST_BINS = 50
HIST_WIDTH = 10
CLIP = 500


def current_reviews(spark: SparkSession, base: str) -> DataFrame:
    return current(read_raw(spark, base, "order_reviews"), ["review_id"],
                   ["review_answer_timestamp", *CHANGE_ORDER])


def _token_counts(reviews: DataFrame, *by: str) -> DataFrame:
    toks = reviews.select(*by, F.explode(X.tokens("review_comment_message")).alias("token"))
    return toks.groupBy(*by, "token").agg(F.count(F.lit(1)).alias("count"))


def review_token_freq(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of every token over current review messages."""
    return _token_counts(current_reviews(spark, base))


def top_review_bigrams(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Top ``n`` adjacent token pairs (ties alphabetical)."""
    r = current_reviews(spark, base)
    pairs = (r.select(F.explode(X.bigrams(X.tokens("review_comment_message"))).alias("bigram"))
              .groupBy("bigram").agg(F.count(F.lit(1)).alias("count")))
    order = [F.col("count").desc(), F.col("bigram")]
    top = pairs.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "bigram", "count")


def comment_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Reviews, reviews with a comment, with a title, and the mean score."""
    r = current_reviews(spark, base)
    return r.agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(blank_to_null("review_comment_message")).alias("with_comment"),
                 F.count(blank_to_null("review_comment_title")).alias("with_title"),
                 F.avg(F.col("review_score").cast("double")).alias("avg_score"))


def comment_length_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per score: comments, mean length and a 50-bin histogram of lengths clipped at 500."""
    r = current_reviews(spark, base).withColumn("_t", blank_to_null("review_comment_message"))
    r = r.filter(F.col("_t").isNotNull()).withColumn("_len", F.char_length("_t"))
    binned = r.withColumn("_bin", F.least(F.floor(F.least("_len", F.lit(CLIP)) / HIST_WIDTH),
                                          F.lit(HIST_BINS - 1)).cast("int"))
    per_bin = binned.groupBy("review_score", "_bin").agg(F.count(F.lit(1)).alias("_c"))
    hist = (per_bin.groupBy("review_score")
                   .agg(F.map_from_entries(F.collect_list(F.struct("_bin", "_c"))).alias("_m"))
                   .select("review_score", F.transform(F.sequence(F.lit(0), F.lit(HIST_BINS - 1)),
                                                       lambda i: F.coalesce(F.col("_m")[i], F.lit(0).cast("bigint")))
                           .alias("hist")))
    stats = r.groupBy("review_score").agg(F.count(F.lit(1)).alias("comments"),
                                          F.avg(F.col("_len").cast("double")).alias("mean_length"))
    return stats.join(hist, stats["review_score"].eqNullSafe(hist["review_score"]), "inner").select(
        stats["review_score"], "comments", "mean_length", "hist")


def term_freq_by_score_band(spark: SparkSession, base: str) -> DataFrame:
    """Token counts for low-score (1-2) and high-score (4-5) reviews."""
    r = current_reviews(spark, base)
    s = F.col("review_score")
    band = F.when(s.between(1, 2), "low").when(s.between(4, 5), "high")
    return _token_counts(r.withColumn("band", band).filter(F.col("band").isNotNull()), "band")


def term_dictionary(spark: SparkSession) -> DataFrame:
    """Portuguese term -> English rendering, a static table of a few dozen rows."""
    return spark.createDataFrame(sorted(X.PT_EN_TERMS.items()), "term string, english string")


def translated_term_freq(spark: SparkSession, base: str, dictionary: DataFrame | None = None) -> DataFrame:
    """Token counts rendered in English; terms sharing a rendering are merged,
    terms missing from the dictionary keep their own spelling."""
    d = dictionary if dictionary is not None else term_dictionary(spark)
    freq = review_token_freq(spark, base)
    return (freq.join(d, freq["token"] == d["term"], "left")
                .groupBy(F.coalesce("english", "token").alias("term"))
                .agg(F.sum("count").alias("count"),
                     F.array_sort(F.collect_set("token")).alias("source_terms")))


# Portuguese function words that say nothing about a product.
FUNCTION_WORDS = """ainda ate com como das dos ela ele essa esse esta este foi isso mais mas meu minha muito nao nas nos
para pela pelo por que sem ser seu sua tambem tem uma voce""".split()


def review_topic_by_category(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` most used terms of 1 and 2 star reviews per product category.

    A review counts once for each category among its order's lines. Terms are
    counted before they are ranked, so a category holds one row per term.
    """
    shop = Shop(spark, base)
    bad = current(shop.raw("order_reviews"), ["review_id", "order_id"]).filter(F.col("review_score").isin(1, 2))
    terms = F.regexp_extract_all(X.without_accents("review_comment_message"), F.lit(r"(\p{L}{3,})"), F.lit(1))
    worded = bad.filter(F.col("review_comment_message").isNotNull()).select("order_id", terms.alias("terms"))
    ordered = (shop.items.join(shop.product_category, "product_id", "left")
                   .select("order_id", F.coalesce("category", F.lit("unknown")).alias("category")).distinct())
    uses = (worded.join(ordered, "order_id").select("category", F.explode("terms").alias("term"))
                  .filter(~F.col("term").isin(FUNCTION_WORDS))
                  .groupBy("category", "term").agg(F.count("*").alias("uses")))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.col("uses").desc(), "term"))
    return uses.withColumn("term_rank", rank).filter(F.col("term_rank") <= n).select("category", "term_rank", "term", "uses")
