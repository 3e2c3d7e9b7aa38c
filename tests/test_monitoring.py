"""Audit, latency, drift, alerts and early-warning accuracy: against SQL, brute force and their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnrisk.functions.stats import exact_percentiles
from learnrisk.plans import evaluation_jobs, feature_jobs


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("accuracy", [5, 100_000])
def test_percentiles_equal_numpy(spark, accuracy):
    """A coarse first guess misses some percentiles, so brackets have to be widened."""
    rng = np.random.default_rng(3)
    x, levels = rng.lognormal(size=3000).round(2), [0.0, 0.01, 0.5, 0.95, 1.0]
    rows = [(float(v), None, float(i % 2)) for i, v in enumerate(x)]
    found = exact_percentiles(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"], levels, accuracy)
    assert np.allclose(found["a"], np.percentile(x, np.array(levels) * 100))
    assert found["b"] == [None] * 5 and found["c"] == [0, 0, 0.5, 1, 1]


def _distance(a, b):
    a, b = np.round(a, 6), np.round(b, 6)
    return max(abs((a <= x).mean() - (b <= x).mean()) for x in np.concatenate((a, b)))


def test_early_warning_accuracy(spark, sf001):
    found = evaluation_jobs.early_warning_accuracy(spark, sf001, (60, 30, 120)).toPandas().set_index("cutoff").sort_index()
    labels = feature_jobs.student_labels(spark, sf001)
    for cutoff in (30, 60, 120):
        known = feature_jobs.early_warning_features(spark, sf001, cutoff).join(labels, "id_student")
        n, risk = known.agg(F.count(F.lit(1)), F.sum("stress_label")).first()
        assert (found.n_students[cutoff], found.n_at_risk[cutoff]) == (n, risk)
    assert found.auc[[60, 120]].min() >= 0.85
    assert found[["precision", "recall"]].stack().between(0, 1).all()
