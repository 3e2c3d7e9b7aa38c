"""Sequences, splits, folds, scaling and class weights."""

import pytest
from pyspark.sql import functions as F

from learnrisk.operators import sampling as sm


def _labels(spark, n=1003):
    rows = [(i * 7 + 3, int(i % 3 == 0)) for i in range(n)]
    return spark.createDataFrame(rows, "id_student bigint, stress_label int")


def test_split_quota_and_determinism(spark):
    labels = _labels(spark)
    a = {r.id_student: r.split for r in sm.stratified_split(labels).collect()}
    b = {r.id_student: r.split for r in sm.stratified_split(labels.repartition(7)).collect()}
    assert a == b
    c = {r.id_student: r.split for r in sm.stratified_split(labels, seed=7).collect()}
    assert a != c
    counts = (sm.stratified_split(labels).groupBy("stress_label")
              .agg(F.count(F.when(F.col("split") == "test", 1)).alias("t"), F.count("*").alias("n"))
              .collect())
    for r in counts:
        assert abs(r.t - 0.2 * r.n) <= 1


def test_folds_balanced(spark):
    labels = _labels(spark)
    folds = sm.stratified_folds(labels)
    sizes = folds.groupBy("stress_label", "fold").count().collect()
    for lab in (0, 1):
        s = [r["count"] for r in sizes if r.stress_label == lab]
        assert len(s) == 5 and max(s) - min(s) <= 1
    again = {r.id_student: r.fold for r in sm.stratified_folds(labels.repartition(3)).collect()}
    assert again == {r.id_student: r.fold for r in folds.collect()}
