"""Boosted trees count only what can change a tree."""

import numpy as np

from learnrisk.functions import boosting
from learnrisk.plans import models


def test_a_tree_counts_its_own_rows_and_features_only(monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2000, 10))
    counted, real = [], np.bincount

    def bincount(at, weights=None, minlength=0):
        counted.append(len(at) if minlength >= 16 else 0)
        return real(at, weights, minlength)

    monkeypatch.setattr(boosting.np, "bincount", bincount)
    trees = boosting.fit_trees(x, (x[:, 0] > 0).astype(float), 1, 1, 0.1, row_share=0.5, feature_share=0.5, bins=16)
    # 5 of 10 features and about half of the rows, for gradients and hessians
    assert 0.45 < sum(counted) / (2 * 5 * 2000) < 0.55
    assert trees.cover[0, 0] == 2000


def test_rows_are_scored_in_one_pass_by_the_fit_that_left_them_out(spark):
    def constant(p):
        odds = np.log(p / (1 - p))
        return boosting.BoostedTrees(np.zeros((1, 1), int), np.full((1, 1), np.inf), np.full((1, 2), odds), np.ones((1, 3)))

    learners = {"a": {0: constant(0.1), 3: constant(0.2)}, "b": {0: constant(0.3), 3: constant(0.4)}}
    rows = spark.createDataFrame([(i, 3 * (i % 2), float(i)) for i in range(10)], "id int, fold int, x double").repartition(3)
    scored = models.unseen_probabilities(learners, rows, ["x"])
    assert scored.rdd.getNumPartitions() == 3
    got = {r.id: (round(r.p_a, 9), round(r.p_b, 9)) for r in scored.collect()}
    assert got == {i: (0.2, 0.4) if i % 2 else (0.1, 0.3) for i in range(10)}
