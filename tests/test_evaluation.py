"""Evaluation metrics equal brute-force computations on small scored sets."""

import random

import pytest

from mercato.operators.evaluation import evaluate, tune_threshold


def brute(scores, labels, t):
    tp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 1)
    fp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 0)
    P = sum(labels)
    return tp, fp, P


def brute_ap_auc(scores, labels):
    P, N = sum(labels), len(labels) - sum(labels)
    ap, prev_r = 0.0, 0.0
    for t in sorted(set(scores), reverse=True):
        tp, fp, _ = brute(scores, labels, t)
        r = tp / P
        ap += (r - prev_r) * tp / (tp + fp)
        prev_r = r
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (P * N)
    return ap, auc


def test_ranking_and_threshold_metrics(spark):
    rnd = random.Random(3)
    scores = [round(rnd.random(), 2) for _ in range(300)]          # rounding makes ties
    labels = [int(rnd.random() < s * 0.6) for s in scores]
    df = spark.createDataFrame(list(zip(scores, labels)), "score double, label int")
    row = evaluate(df, 0.4).first()
    ap, auc = brute_ap_auc(scores, labels)
    assert row.average_precision == pytest.approx(ap)
    assert row.roc_auc == pytest.approx(auc)
    tp, fp, P = brute(scores, labels, 0.4)
    assert (row.tp, row.fp, row.fn, row.tn) == (tp, fp, P - tp, len(scores) - P - fp)
    best = max(((brute(scores, labels, t)[0] / (brute(scores, labels, t)[0] + brute(scores, labels, t)[1]), t)
                for t in set(scores) if brute(scores, labels, t)[0] / P >= 0.7))
    got = tune_threshold(df).first()
    assert (got.precision, got.threshold) == pytest.approx(best)
    assert got.candidates == len(set(scores))


def test_threshold_falls_back_to_default(spark):
    # Made-up scores where no threshold reaches the recall floor except the lowest, which
    # includes everything; raise the floor above 1 to force the fallback.
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.8, 1), (0.1, 0), (0.1, 0), (0.3, 1)], "score double, label int")
    got = tune_threshold(df, min_recall=1.01).first()
    assert got.threshold == 0.5
    assert got.recall == pytest.approx(2 / 3)
