"""Metric operators on small hand-built prediction tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnrisk.functions import metrics as m

EXAMPLE = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.4), (0, 0.3), (0, 0.1)]


def _pred(spark, rows, version="v"):
    return spark.createDataFrame(
        [(version, i, float(p), int(y)) for i, (y, p) in enumerate(rows)],
        "model_version string, id_student bigint, p double, label int")


def test_example_metrics(spark):
    pred = _pred(spark, EXAMPLE)
    cm = m.confusion_matrix(pred).first()
    assert (cm.tp, cm.fp, cm.fn, cm.tn) == (2, 1, 1, 2)
    bm = {r.threshold_kind: r for r in m.binary_metrics(pred).collect()}
    d = bm["default"]
    assert d.accuracy == pytest.approx(2 / 3) and d.precision == pytest.approx(2 / 3)
    assert d.recall == pytest.approx(2 / 3) and d.f1 == pytest.approx(2 / 3)
    assert d.mcc == pytest.approx(1 / 3)
    assert d.auc == pytest.approx(0.833333, abs=1e-6)
    assert d.brier == pytest.approx(0.191667, abs=1e-6)
    assert m.youden_threshold(pred).first().threshold == pytest.approx(0.4)
    bins = sorted(r.bin for r in m.calibration_curve(pred).collect())
    assert bins == [0, 2, 3, 7, 8]


def test_auc_matches_pairs_with_ties(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 300)
    p = np.round(rng.random(300), 1)  # coarse scores force many ties
    pred = _pred(spark, list(zip(y.tolist(), p.tolist())))
    pos, neg = p[y == 1], p[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert m.roc_auc(pred).first().auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_one_class_auc_is_null(spark):
    pred = _pred(spark, [(1, 0.2), (1, 0.7)])
    assert m.roc_auc(pred).first().auc is None


def test_mcnemar_example(spark):
    # 25 students only version a gets right, 10 only version b, 5 both right.
    rows = []
    sid = 0
    for a_ok, b_ok, n in ((True, False, 25), (False, True, 10), (True, True, 5)):
        for _ in range(n):
            rows.append(("a", sid, 0.9 if a_ok else 0.1, 1))
            rows.append(("b", sid, 0.9 if b_ok else 0.1, 1))
            sid += 1
    pred = spark.createDataFrame(rows, "model_version string, id_student bigint, p double, label int")
    r = m.mcnemar(pred, "a", "b").first()
    assert (r.b_only, r.c_only, r.n) == (25, 10, 40)
    assert r.chi2 == pytest.approx(5.6)
    assert r.p_value == pytest.approx(0.017960, abs=1e-6)
    assert r.significant


def test_mcnemar_no_discordant_pairs(spark):
    pred = spark.createDataFrame([("a", 1, 0.9, 1), ("b", 1, 0.9, 1)],
                                 "model_version string, id_student bigint, p double, label int")
    r = m.mcnemar(pred, "a", "b").first()
    assert r.chi2 == 0.0 and r.p_value == 1.0 and not r.significant


def _exact_bootstrap(y, p, n_rep=4000, seed=0):
    rng = np.random.default_rng(seed)
    out = {k: [] for k in ("Accuracy", "Precision", "Recall", "F1", "MCC", "ROC-AUC")}
    n = len(y)
    for _ in range(n_rep):
        idx = rng.integers(0, n, n)
        yy, pp = y[idx], p[idx]
        if yy.min() == yy.max():
            continue
        yhat = pp >= 0.5
        tp = np.sum(yhat & (yy == 1)); fp = np.sum(yhat & (yy == 0))
        fn = np.sum(~yhat & (yy == 1)); tn = np.sum(~yhat & (yy == 0))
        out["Accuracy"].append((tp + tn) / n)
        out["Precision"].append(tp / (tp + fp) if tp + fp else 0.0)
        out["Recall"].append(tp / (tp + fn) if tp + fn else 0.0)
        out["F1"].append(2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else 0.0)
        den = np.sqrt(float((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)))
        out["MCC"].append((tp * tn - fp * fn) / den if den else 0.0)
        pos, neg = pp[yy == 1], pp[yy == 0]
        wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
        out["ROC-AUC"].append(wins / (len(pos) * len(neg)))
    return {k: (np.percentile(v, 2.5), np.percentile(v, 97.5)) for k, v in out.items()}


def test_bootstrap_close_to_exact_resampling(spark):
    rng = np.random.default_rng(7)
    n = 400
    y = rng.integers(0, 2, n)
    p = np.clip(0.5 + 0.35 * (2 * y - 1) + rng.normal(0, 0.25, n), 0, 1).round(3)
    pred = _pred(spark, list(zip(y.tolist(), p.tolist())))
    got = {r.metric: r for r in m.bootstrap_ci(pred).collect()}
    exact = _exact_bootstrap(y, p)
    assert set(got) == set(exact)
    for k, (lo, hi) in exact.items():
        assert abs(got[k].lower - lo) < 0.01, (k, got[k].lower, lo)
        assert abs(got[k].upper - hi) < 0.01, (k, got[k].upper, hi)
    acc = got["Accuracy"].estimate
    assert acc == pytest.approx(np.mean((p >= 0.5) == (y == 1)))


def test_bootstrap_is_deterministic(spark):
    pred = _pred(spark, EXAMPLE * 20)
    a = sorted(m.bootstrap_ci(pred, n_resamples=200).collect())
    b = sorted(m.bootstrap_ci(pred.repartition(5), n_resamples=200).collect())
    assert a == b


def test_histogram_single_value_class(spark):
    pred = _pred(spark, [(1, 0.4), (1, 0.4), (0, 0.1), (0, 0.7)])
    rows = {(r.label, r.bin): r for r in m.score_histogram(pred).collect()}
    assert len(rows) == 60
    assert rows[(1, 15)]["count"] == 2 and rows[(1, 15)].lower == pytest.approx(0.4)
    assert rows[(0, 29)]["count"] == 1 and rows[(0, 0)]["count"] == 1
