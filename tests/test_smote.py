"""Neighbour search and oversampling against brute force on small tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from learnrisk.functions.knn import nearest_neighbours
from learnrisk.operators.smote import smote, smote_neighbours

COLS = [f"f{i}" for i in range(6)]


def _rows(spark, n_major=300, n_minor=90, seed=1):
    rng = np.random.default_rng(seed)
    data = []
    for i in range(n_major + n_minor):
        lab = int(i >= n_major)
        x = rng.normal(size=6) * [1, 5, 0.1, 3, 1, 1] + lab
        if i % 17 == 0:
            x = np.zeros(6)  # a cluster of identical rows
        data.append((i // 2 if lab else 10_000 + i, lab, *map(float, x)))
    # exact copies of some minority rows
    data += [d for d in data if d[1] == 1][:5]
    schema = "id_student bigint, stress_label int, " + ", ".join(f"{c} double" for c in COLS)
    return spark.createDataFrame(data, schema)


def _brute(minor, k=5):
    ids = minor["rid"].to_numpy()
    sid = minor["id_student"].to_numpy()
    X = minor[COLS].to_numpy()
    out = {}
    for i in range(len(X)):
        d2 = ((X - X[i]) ** 2).sum(1)
        order = sorted((d2[j], sid[j], ids[j]) for j in range(len(X)) if j != i)
        out[ids[i]] = order[:k]
    return out


@pytest.mark.parametrize("bucket_rows", [4, 64])
def test_exact_neighbours(spark, bucket_rows, monkeypatch):
    import learnrisk.functions.knn as knn
    orig = knn.nearest_neighbours
    monkeypatch.setattr("learnrisk.operators.smote.nearest_neighbours",
                        lambda *a, **kw: orig(*a, bucket_rows=bucket_rows, **kw))
    minor, nn = smote_neighbours(_rows(spark), COLS, k=5, exact=True)
    pdf = minor.toPandas()
    expected = _brute(pdf)
    got = {}
    for r in nn.collect():
        got.setdefault(r.rid, []).append((r.nn, r.d2))
    assert set(got) == set(expected)
    for rid, lst in got.items():
        d_got = [d for _, d in sorted(lst)]
        d_exp = [e[0] for e in expected[rid]]
        assert np.allclose(d_got, d_exp), (rid, d_got, d_exp)


def test_approximate_quality(spark):
    minor, nn = smote_neighbours(_rows(spark), COLS, k=5, exact=False)
    expected = _brute(minor.toPandas())
    hits = total = 0
    for r in nn.collect():
        exact = expected[r.rid]
        total += 1
        hits += r.d2 <= exact[-1][0] + 1e-12
        assert np.sqrt(r.d2) <= 2 * np.sqrt(exact[-1][0]) + 1e-9 or exact[-1][0] == 0
    assert hits / total >= 0.9


def test_smote_balances_and_interpolates(spark):
    rows = _rows(spark)
    out = smote(rows, COLS)
    counts = {r.stress_label: r["count"] for r in out.groupBy("stress_label").count().collect()}
    assert counts[0] == counts[1] == 300
    assert out.where(~F.col("synthetic")).count() == rows.count()
    synth = out.where("synthetic").toPandas()
    assert (synth.stress_label == 1).all()
    minor = rows.where("stress_label = 1").toPandas()
    X = minor[COLS].to_numpy()
    for _, s in synth.head(40).iterrows():
        src = minor[minor.id_student == s.id_student][COLS].to_numpy()
        v = s[COLS].to_numpy(dtype=float)
        # v lies on a segment from one of its source rows to some minority row
        ok = False
        for x in src:
            for y in X:
                d = y - x
                t = np.dot(v - x, d) / np.dot(d, d) if np.dot(d, d) > 0 else 0.0
                if -1e-9 <= t <= 1 + 1e-9 and np.allclose(x + t * d, v, atol=1e-7):
                    ok = True
                    break
            if ok:
                break
        assert ok
    again = smote(rows.repartition(3), COLS).where("synthetic").toPandas()
    key = lambda df: sorted(map(tuple, df[["id_student", *COLS]].round(9).to_numpy()))
    assert key(again) == key(synth)


def test_equal_classes_add_nothing(spark):
    rows = _rows(spark, n_major=50, n_minor=50)
    rows = rows.where("stress_label = 0").unionByName(
        rows.where("stress_label = 0").withColumn("stress_label", F.lit(1)))
    assert smote(rows, COLS).where("synthetic").count() == 0


def test_values_must_be_finite(spark):
    rows = _rows(spark).withColumn("f0", F.when(F.col("id_student") == 155, float("inf")).otherwise(F.col("f0")))
    with pytest.raises(ValueError, match="finite"):
        smote(rows, COLS)


def test_approximate_search_of_many_rows(spark):
    """50,000 rows in ten dimensions: most neighbours are the true ones, and none is far off."""
    rng = np.random.default_rng(5)
    n, width = 50_000, 10
    centres = rng.normal(size=(40, width)) * 3
    x = centres[rng.integers(0, 40, n)] + rng.normal(size=(n, width))
    x[:9000] = x[0]  # a large group of equal rows
    cols = [f"f{i}" for i in range(width)]
    frame = pd.DataFrame(x, columns=cols).assign(rid=np.arange(n), id_student=np.arange(n))
    found = nearest_neighbours(spark.createDataFrame(frame).repartition(16), cols, exact=False).toPandas()
    assert len(found) == 5 * n and not found.duplicated(["rid", "neighbour_rid"]).any()
    assert (found.rid != found.neighbour_rid).all()
    hits = []
    for rid in rng.choice(n, 400, replace=False):
        d2 = ((x - x[rid]) ** 2).sum(axis=1)
        d2[rid] = np.inf
        fifth = np.partition(d2, 4)[4]
        got = found[found.rid == rid].d2.to_numpy()
        assert (np.sqrt(got) <= 2 * np.sqrt(fifth) + 1e-9).all()
        hits += (got <= fifth + 1e-9).tolist()
    assert np.mean(hits) >= 0.9
