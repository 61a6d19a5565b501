"""Binary-classifier evaluation from a distributed score distribution.

Scores are first counted per distinct score (positives, negatives), then
cumulative counts in descending score order are computed with a range-
partitioned running sum. Every threshold metric, average precision (step
sum) and ROC-AUC (ties count half) follows from that table, so no step ever
needs all scores in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import scalars, with_scalars
from mercato.operators.stats import global_cumsum


def score_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row per distinct score: pos, neg, tp / fp at threshold = score
    (predicted positive when score >= threshold), P and N totals."""
    counts = (scored.groupBy(F.col(score).cast("double").alias("threshold"))
                    .agg(F.sum(F.col(label).cast("double")).alias("pos"),
                         F.sum((1 - F.col(label)).cast("double")).alias("neg"))
                    .withColumn("_desc", -F.col("threshold")))
    cum = global_cumsum(counts, ["_desc"], "pos", "tp")
    cum = global_cumsum(cum, ["_desc"], "neg", "fp")
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return with_scalars(cum, totals).drop("_desc")


def with_rates(curve: DataFrame) -> DataFrame:
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp"), F.col("P"))
    f1 = F.try_divide(2 * precision * recall, precision + recall)
    return curve.withColumn("precision", precision).withColumn("recall", recall).withColumn("f1", f1)


def tune_threshold(scored: DataFrame, min_recall: float = 0.70, default: float = 0.5,
                   label: str = "label", score: str = "score") -> DataFrame:
    """Threshold with the best precision among those reaching ``min_recall``
    (ties: highest threshold), else ``default``; one row with precision,
    recall, f1 at that threshold and the number of candidates."""
    curve = with_rates(score_curve(scored, label, score))
    best = (curve.filter(F.col("recall") >= min_recall)
                 .agg(F.max(F.struct("precision", "threshold")).alias("_b")))
    n = curve.agg(F.count(F.lit(1)).alias("candidates"))
    chosen = with_scalars(best, n).select(F.coalesce(F.col("_b.threshold"), F.lit(default)).alias("threshold"),
                                      "candidates")
    at = confusion(scored, chosen, label, score)
    return at.select("threshold", "precision", "recall", "f1", "candidates")


def confusion(scored: DataFrame, threshold: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Counts tn, fp, fn, tp and rates at the threshold held by a one-row frame."""
    flags = scored.select((F.col(score) >= scalars(threshold, "threshold")[0]).alias("_pred"),
                          (F.col(label) == 1).alias("_y"))
    pred, y = F.col("_pred"), F.col("_y")
    counts = flags.agg(F.count_if(~pred & ~y).alias("tn"), F.count_if(pred & ~y).alias("fp"),
                        F.count_if(~pred & y).alias("fn"), F.count_if(pred & y).alias("tp"),
                        F.count(F.lit(1)).alias("_n"))
    c = with_scalars(counts, threshold).select(*threshold.columns, "tn", "fp", "fn", "tp", "_n")
    precision = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    recall = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    return (c.withColumn("precision", precision).withColumn("recall", recall)
             .withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"),
                                            F.col("precision") + F.col("recall")))
             .withColumn("positive_rate", F.try_divide((F.col("tp") + F.col("fp")).cast("double"),
                                                       F.col("_n").cast("double")))
             .drop("_n"))


def ranking_metrics(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: average_precision (step sum over distinct descending
    thresholds) and roc_auc (probability a positive outscores a negative,
    ties half)."""
    curve = score_curve(scored, label, score)
    ap_term = F.try_divide(F.col("pos"), F.col("P")) * F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    # Negatives scoring strictly lower than this threshold: N - fp (fp counts >= threshold).
    auc_term = F.col("pos") * ((F.col("N") - F.col("fp")) + 0.5 * F.col("neg"))
    return curve.agg(F.sum(ap_term).alias("average_precision"),
                     F.try_divide(F.sum(auc_term), F.first("P") * F.first("N")).alias("roc_auc"))


def evaluate(scored: DataFrame, threshold: float, label: str = "label", score: str = "score") -> DataFrame:
    """Ranking metrics plus threshold metrics and confusion counts in one row."""
    t = scored.sparkSession.range(1).select(F.lit(float(threshold)).alias("threshold"))
    cm = confusion(scored, t, label, score)
    return with_scalars(ranking_metrics(scored, label, score), cm).select(
        "average_precision", "roc_auc", "recall", "precision", "f1", "tn", "fp", "fn", "tp", "positive_rate")
