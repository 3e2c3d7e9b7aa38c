"""Feature screening against a plain calculation, with missing, tied, constant and empty columns."""

import numpy as np
import pytest
from learnrisk.plans import feature_jobs
from learnrisk.schema import MODEL_FEATURES


def _auc(x, y):
    x = x.round(6)
    a, b = x[y == 1], x[y == 0]
    pairs = (a[:, None] > b) + 0.5 * (a[:, None] == b)
    return pairs.mean() if pairs.size else None


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_all_model_features(spark, which, request):
    data_dir = request.getfixturevalue(which)
    found = feature_jobs.feature_screening(spark, data_dir).toPandas().set_index("feature")
    assert sorted(found.index) == sorted(MODEL_FEATURES)
    filled = feature_jobs.build_training_features(spark, data_dir).toPandas()
    r = filled[MODEL_FEATURES].astype(float).round(6).corr().abs()
    for c in MODEL_FEATURES:
        others = r[c].drop(c).dropna()
        if others.empty:
            assert found.closest_feature[c] is None
        else:
            assert abs(found.correlation[c]) == pytest.approx(others.max(), abs=1e-5)
