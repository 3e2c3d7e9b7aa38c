"""The sequence network's gradients, and its distributed training and scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnrisk.functions import recurrent as nn
from learnrisk.plans import training
from learnrisk.plans.sequence_model import (fit_sequence_model, predict_frame, sequence_embedding,
                                            sequence_score)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    p = nn.init_params(rng, embed=4, hidden=3)
    x = rng.normal(size=(4, 5, 4))
    y = np.array([0, 1, 1, 0])
    cw = np.array([1.0, 1.7])
    logits, _, cache = nn.forward(p, x)
    _, d = nn.weighted_loss(logits, y, cw)
    g = nn.backward(p, cache, d)
    eps = 1e-6
    for k in p:
        flat = p[k].ravel()
        for idx in rng.choice(flat.size, size=min(4, flat.size), replace=False):
            old = flat[idx]
            flat[idx] = old + eps
            up = nn.weighted_loss(nn.forward(p, x)[0], y, cw)[0]
            flat[idx] = old - eps
            down = nn.weighted_loss(nn.forward(p, x)[0], y, cw)[0]
            flat[idx] = old
            num = (up - down) / (2 * eps)
            assert g[k].ravel()[idx] == pytest.approx(num, rel=1e-4, abs=1e-7), k


def _seqs(spark, n, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        y = int(rng.random() < 0.4)
        s = rng.normal(size=(30, 4))
        s[:, 0] += 1.5 if y else -1.5
        rows.append((i, y, s.tolist()))
    return spark.createDataFrame(rows, "id_student bigint, stress_label int, "
                                       "seq array<array<double>>")


def test_training_learns_and_scores(spark):
    train = _seqs(spark, 400, 1)
    val = _seqs(spark, 120, 2).withColumn("id_student", F.col("id_student") + 10_000)
    net, hist = fit_sequence_model(train, val, (1.0, 1.5), epochs=12, lr=1e-2, hidden=8, embed=8,
                                   batch=16, rows_per_shard=200)
    assert [h[0] for h in hist] == list(range(1, 13))
    assert sum(h[3] for h in hist) == 1
    assert hist[-1][1] < hist[0][1]
    assert max(h[2] for h in hist) > 0.8
    scored = sequence_score(net, val).toPandas()
    assert len(scored) == 120 and scored.LSTM_prob.between(0, 1).all()
    emb = sequence_embedding(net, val).toPandas()
    assert len(emb.embedding[0]) == 16
    # the classifier layers applied to the embedding give the probability
    p = net["params"]
    e = np.stack(emb.sort_values("id_student").embedding.to_numpy())
    z = np.maximum(e @ p["W1"] + p["b1"], 0) @ p["W2"] + p["b2"]
    prob = nn.softmax(z)[:, 1]
    assert np.allclose(prob, scored.sort_values("id_student").LSTM_prob.to_numpy())
    # equal sequences give equal probabilities regardless of batching
    x = np.stack([np.stack(s) for s in val.toPandas().seq])
    a, _ = predict_frame(p, x, chunk=7)
    b, _ = predict_frame(p, x, chunk=500)
    assert np.allclose(a, b)


def test_training_keeps_the_precision_of_its_weights():
    rng = np.random.default_rng(0)
    p = {k: v.astype(np.float32) for k, v in nn.init_params(rng, embed=4, hidden=3).items()}
    logits, _, cache = nn.forward(p, rng.normal(size=(4, 5, 4)), train=True, rng=rng)
    _, d = nn.weighted_loss(logits, np.array([0, 1, 1, 0]), np.array([1.0, 1.7]))
    grads = nn.clip_gradients(nn.backward(p, cache, d), 1e-3)
    assert {g.dtype for g in grads.values()} == {np.dtype(np.float32)}


def test_network_is_trained_without_the_feature_table(spark, sf0001, monkeypatch):
    def unused(*args, **kw):
        raise AssertionError("the network reads sequences only")

    monkeypatch.setattr(training, "build_training_features", unused)
    _, history = training.trained_network(spark, sf0001, epochs=1, hidden=4, embed=4)
    assert len(history) == 1
