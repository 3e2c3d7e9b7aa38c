"""Calibrated probabilities: the known example, stretches of any size, and the laws of the fit."""

import numpy as np
import pytest

from learnrisk.functions import calibration


def _fit(spark, rows):
    found = calibration.calibrated_probabilities(spark.createDataFrame(rows, "model_version string, p double, label int"))
    return {(r.model_version, r.p): r for r in found.collect()}


def test_small_examples(spark):
    rows = [("a", 0.1, 0), ("a", 0.2, 1), ("a", 0.3, 0), ("a", 0.4, 1), ("b", 0.9, 0), ("b", 0.1, 1), (None, 0.5, 1)]
    found = _fit(spark, rows)
    assert [found["a", p].calibrated_p for p in (0.1, 0.2, 0.3, 0.4)] == [0, 0.5, 0.5, 1]
    assert [found["b", p].calibrated_p for p in (0.1, 0.9)] == [0.5, 0.5]
    assert _fit(spark, []) == {}


@pytest.mark.parametrize("stretch", [7, 1 << 16])
def test_best_fit_that_never_falls(spark, monkeypatch, stretch):
    monkeypatch.setattr(calibration, "STRETCH", stretch)
    rng = np.random.default_rng(4)
    scores = rng.random(400).round(2)
    labels = (rng.random(400) < scores ** 2).astype(int)
    found = _fit(spark, [("v", float(p), int(y)) for p, y in zip(scores, labels)])
    points = np.unique(scores)
    sums = [(labels[scores == p].sum(), (scores == p).sum()) for p in points]

    def mean(a, b):
        return sum(s for s, _ in sums[a:b + 1]) / sum(n for _, n in sums[a:b + 1])

    for i, p in enumerate(points):
        best = max(min(mean(a, b) for b in range(i, len(points))) for a in range(i + 1))
        assert found["v", p].calibrated_p == pytest.approx(best)
        assert (found["v", p].n_at_risk, found["v", p].n) == sums[i]
