"""End-to-end training on the sample tables with small settings, and the bundle."""

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnrisk.functions.metrics import roc_auc
from learnrisk.functions.recurrent import init_params
from learnrisk.operators import features
from learnrisk.plans import models
from learnrisk.plans import training as tr
from learnrisk.schema import MODEL_FEATURES_WITH_SEQUENCE
from learnrisk.session import scratch_path

SMALL = {"maxIter": 8, "maxDepth": 3, "stepSize": 0.3}


@pytest.fixture(scope="module")
def trained(spark, sf001):
    path = scratch_path(spark, "bundle-test")
    pred = tr.train_risk_model(spark, sf001, path, preset=SMALL, sequence_epochs=3,
                               sequence_kw={"hidden": 8, "embed": 8}).toPandas()
    return path, pred


def test_held_out_predictions(spark, sf001, trained):
    path, pred = trained
    from learnrisk.operators.labels import student_labels
    split = tr.stratified_split(student_labels(
        spark.read.parquet(f"{sf001}/student_info.parquet")))
    test_ids = {r.id_student for r in split.where("split = 'test'").collect()}
    assert set(pred.id_student) <= test_ids
    assert pred.p.between(0, 1).all()
    t = pred.threshold.iloc[0]
    assert 0 < t < 1 and (pred.threshold == t).all()
    assert ((pred.p >= t).astype(int) == pred.predicted).all()
    df = spark.createDataFrame(pred.assign(model_version="m", label=pred.stress_label))
    assert roc_auc(df).first().auc >= 0.75


def test_bundle_reload_and_info(spark, sf001, trained):
    path, _ = trained
    info = models.bundle_info(spark, path).first()
    assert info.n_features == 38 and info.feature_names == MODEL_FEATURES_WITH_SEQUENCE
    assert 0 < info.threshold < 1 and info.has_sequence_model
    stack, extra = models.load_bundle(spark, path)
    rows = tr.scoring_features(spark, sf001, stack, extra)
    a = stack.predict(rows).select("id_student", "p").toPandas().sort_values(["id_student", "p"])
    again, _ = models.load_bundle(spark, path)
    b = again.predict(rows).select("id_student", "p").toPandas().sort_values(["id_student", "p"])
    assert np.allclose(a.p.to_numpy(), b.p.to_numpy())


def test_bundle_without_scaler_fails(spark, trained):
    path, _ = trained
    broken = scratch_path(spark, "broken-bundle")
    local = broken.removeprefix("file:")
    shutil.copytree(path.removeprefix("file:"), local)
    shutil.rmtree(f"{local}/scaler")
    with pytest.raises(models.BundleError):
        models.load_bundle(spark, broken)


def test_score_uploads_with_bundle(spark, sf001, trained):
    from learnrisk.plans import scoring
    from learnrisk.sources import uploads as up
    path, _ = trained
    stack, _ = models.load_bundle(spark, path)
    uploads = spark.read.parquet(f"{sf001}/feature_uploads.parquet")
    records, totals, rejected = scoring.score_uploads(stack, uploads, path)
    rec = records.toPandas()
    parsed = up.parse_feature_uploads(uploads)[0].toPandas()
    assert len(rec) == len(parsed)
    assert not rec.duplicated(["upload_id", "line_no"]).any()
    assert (rec.nInteractions == 0).all()
    tot = totals.toPandas().set_index("upload_id")
    per = rec.groupby("upload_id").agg(total=("riskLabel", "size"),
                                       high=("riskLabel", lambda s: (s == "High Risk").sum()))
    for uid, row in per.iterrows():
        assert tot.loc[uid, "total"] == row.total and tot.loc[uid, "highRiskCount"] == row.high
    assert (tot.lowRiskCount == tot.total - tot.highRiskCount).all()
    assert set(tot.index).isdisjoint(set(rejected.toPandas().upload_id))


def test_score_enrolments_with_bundle(spark, sf001, trained):
    from learnrisk.operators.labels import student_labels
    from learnrisk.plans import scoring
    from learnrisk.sources.tables import load_tables
    stack, extra = models.load_bundle(spark, trained[0])
    tables = load_tables(spark, sf001)
    found = scoring.score_enrolments(stack, extra, tables, scratch_path(spark, "enrolments")).checkpoint()
    got = found.toPandas()
    info = tables["student_info"].select(*scoring.ENROLMENT).distinct().toPandas()
    assert not got.duplicated(scoring.ENROLMENT).any()
    assert set(map(tuple, got[scoring.ENROLMENT].values)) == set(map(tuple, info.values))
    assert (got.riskThreshold == stack.threshold).all()
    clear = (got.stressProb - stack.threshold).abs() > 1e-4
    assert ((got.stressProb >= stack.threshold) == (got.riskLabel == "High Risk"))[clear].all()
    scored = found.join(student_labels(tables["student_info"]), "id_student").select(
        F.lit("m").alias("model_version"), F.col("stressProb").alias("p"), F.col("stress_label").alias("label"))
    assert roc_auc(scored).first().auc >= 0.75
    # The final result is no input: without any, medians and scores of the labelled rows aside, all are still scored.
    odd = {**tables, "student_info": tables["student_info"].withColumn(
        "final_result", F.when(F.col("id_student") % 2 == 0, F.col("final_result")))}
    assert scoring.score_enrolments(stack, extra, odd, scratch_path(spark, "enrolments")).count() == len(got)
