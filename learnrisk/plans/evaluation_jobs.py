"""Evaluation jobs over a folder of tables.

Studies that fit models (cross-validation, ablation, learning curve) use
the labelled feature rows of the folder with LSTM_prob from the sequence
network trained on the same tables. The results table and the intervals
read the log of served predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrisk.functions import metrics as m
from learnrisk.operators.features import early_warning_by_cutoff, enrolment_features
from learnrisk.operators.labels import outcome_labels, student_labels
from learnrisk.operators.sampling import apply_scaler
from learnrisk.plans import evaluation as ev
from learnrisk.plans import prediction_jobs
from learnrisk.plans import training as tr
from learnrisk.plans.attributions import attribution_arrays, long_attributions
from learnrisk.schema import MODEL_FEATURES, MODEL_FEATURES_WITH_SEQUENCE
from learnrisk.session import scratch_path
from learnrisk.sources.tables import load_tables


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold accuracy of both boosted learners (preset 'cv')."""
    return ev.cross_validate(ev.fold_rows(spark, data_dir), "cv")


def ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature family adds to five-fold accuracy, F1 and AUC (preset 'diag')."""
    return ev.ablation(ev.fold_rows(spark, data_dir), "diag")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out accuracy over growing training shares (preset 'diag')."""
    return ev.learning_curve(ev.feature_fold_rows(spark, data_dir), "diag", MODEL_FEATURES)


def results_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Bootstrap intervals of every served model version, written as a CSV table to ``out``."""
    ci = m.bootstrap_ci(prediction_jobs.latest(spark, data_dir))
    return ev.write_results_table(ci, out or scratch_path(spark, "results-table"))


def early_warning_accuracy(spark: SparkSession, data_dir: str,
                           cutoffs: tuple[int, ...] = (30, 60, 90, 120, 180, 240)) -> DataFrame:
    """How well at-risk students are recognised from what is known by each of several course days."""
    tables = load_tables(spark, data_dir)
    return ev.early_warning_accuracy(early_warning_by_cutoff(tables, list(cutoffs)), student_labels(tables["student_info"]))


def next_run_accuracy(spark: SparkSession, data_dir: str, cutoff: int = 60) -> DataFrame:
    """How well a model of past course runs recognises at-risk students early in the next one."""
    tables = load_tables(spark, data_dir)
    run = ["id_student", "code_module", "code_presentation"]
    enrolments = outcome_labels(tables["student_info"]).select(F.struct(*run).alias("id_student"), "stress_label").distinct()
    rows = enrolments.join(enrolment_features(tables, cutoff), "id_student", "left")
    return ev.next_run_accuracy(rows.withColumn("code_presentation", F.col("id_student.code_presentation")))


def evaluate_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full evaluation of the bundle trained on these tables.

    Writes each part below one output folder and returns one row per part:
    ablation, learning curve, McNemar test between the two most recent
    served versions, bootstrap intervals and the results table of the
    bundle's held-out predictions, their calibration curve and ROC AUC, and
    the global importance of the first learner's attributions.
    """
    out = scratch_path(spark, "evaluation")
    stack, extra, path = tr.trained_bundle(spark, data_dir)
    held = spark.read.parquet(f"{path}/held_out").select(
        F.lit("bundle").alias("model_version"), "id_student", "p",
        F.col("stress_label").cast("int").alias("label"))
    rows = ev.fold_rows(spark, data_dir)
    parts: dict[str, DataFrame] = {
        "ablation": ev.ablation(rows, "diag"),
        "learning_curve": ev.learning_curve(rows, "diag"),
        "bootstrap_ci": m.bootstrap_ci(held),
        "calibration_curve": m.calibration_curve(held),
        "roc_auc": m.roc_auc(held),
        "binary_metrics": m.binary_metrics(held),
    }
    latest = prediction_jobs.latest(spark, data_dir)
    versions = [r["model_version"] for r in latest.groupBy("model_version")
                .agg(F.max("scored_at").alias("t")).orderBy(F.desc("t")).limit(2).collect()]
    if len(versions) == 2:
        parts["mcnemar"] = m.mcnemar(latest, versions[1], versions[0])

    cols = MODEL_FEATURES_WITH_SEQUENCE
    scored_rows = tr.add_row_numbers(tr.scoring_features(spark, data_dir, stack, extra), cols)
    scaled = apply_scaler(scored_rows, stack.scaler).select("row_no", "id_student", *cols)
    arrays = attribution_arrays(scaled, stack.learners["boosted_a"], cols,
                                ["row_no", "id_student"])
    long = long_attributions(arrays, scaled, cols, ["row_no", "id_student"])
    parts["global_importance"] = long.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_attribution")) \
        .orderBy(F.desc("mean_abs_attribution"), "feature")

    summary = []
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        summary.append((name, spark.read.parquet(f"{out}/{name}").count(), f"{out}/{name}"))
    ci = spark.read.parquet(f"{out}/bootstrap_ci")
    table = ev.write_results_table(ci, f"{out}/results_table")
    summary.append(("results_table", table.count(), f"{out}/results_table"))
    return spark.createDataFrame(summary, "part string, n_rows bigint, location string")
