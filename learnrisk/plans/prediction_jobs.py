"""Jobs over the log of served predictions: reports, explanations and metrics.

All of them start from each student's latest prediction per model version,
joined to the student's true at-risk label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnrisk.functions import metrics as m
from learnrisk.functions.calibration import calibrated_probabilities
from learnrisk.operators import predictions as pr
from learnrisk.operators.labels import student_labels
from learnrisk.sources.tables import load_tables, read_table

LATEST_COLUMNS = ["model_version", "id_student", "prediction_id", "scored_at", "p",
                  "served_threshold", "label"]


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest predictions with labels, base values and attributions."""
    t = load_tables(spark, data_dir, ["prediction_log", "student_info"])
    return pr.latest_predictions(t["prediction_log"], student_labels(t["student_info"]))


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest predictions with labels alone, for jobs that don't explain them."""
    t = load_tables(spark, data_dir, ["prediction_log", "student_info"])
    return pr.latest_predictions(t["prediction_log"], student_labels(t["student_info"]), explained=False)


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_scores(spark, data_dir).select(*LATEST_COLUMNS)


def risk_labels(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    pr.check_threshold(threshold)
    return pr.risk_labels(latest_scores(spark, data_dir), threshold)


def confidence_bands(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return pr.confidence_bands(latest_scores(spark, data_dir), threshold)


def risk_summary(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return pr.risk_summary(latest_scores(spark, data_dir), threshold)


def top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return pr.top_features(latest(spark, data_dir), k)


def extreme_cases(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return pr.extreme_cases(latest_scores(spark, data_dir), k)


def global_importance(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return pr.global_importance(latest(spark, data_dir), k)


def waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    lp = latest(spark, data_dir)
    return pr.waterfall(lp, pr.extreme_cases(lp))


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.risk_report(latest(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return m.confusion_matrix(latest_scores(spark, data_dir), threshold)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.binary_metrics(latest_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.classification_report(latest_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.roc_curve(latest_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.roc_auc(latest_scores(spark, data_dir))


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.youden_threshold(latest_scores(spark, data_dir))


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.brier_score(latest_scores(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.calibration_curve(latest_scores(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.score_histogram(latest_scores(spark, data_dir))


def mcnemar(spark: SparkSession, data_dir: str, version_a: str = "stack-2026.03",
            version_b: str = "stack-2026.05") -> DataFrame:
    return m.mcnemar(latest_scores(spark, data_dir), version_a, version_b)


def bootstrap_ci(spark: SparkSession, data_dir: str, n_resamples: int = 2000) -> DataFrame:
    return m.bootstrap_ci(latest_scores(spark, data_dir), n_resamples=n_resamples)


def calibrated_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served probabilities corrected to how many students really were at risk."""
    return calibrated_probabilities(latest_scores(spark, data_dir))


def group_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the served models err more often for some groups of students."""
    return pr.group_error_rates(latest_scores(spark, data_dir), read_table(spark, data_dir, "student_info"))
