"""Feature jobs over a folder of learning tables.

Each function takes a session and the folder holding the tables
(``<name>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrisk.operators import activity as act
from learnrisk.operators import assessment as asm
from learnrisk.operators import labels as lab
from learnrisk.operators.audit import audit_summary, audited_rows
from learnrisk.operators.engagement import weekly_engagement_by_outcome as _weekly_engagement_by_outcome
from learnrisk.operators.features import (build_training_features as _build_training_features,
                                          early_warning_by_cutoff as _early_warning_by_cutoff,
                                          early_warning_features as _early_warning_features,
                                          enriched_log, labelled_features, submissions_with_due, vocabulary)
from learnrisk.operators.screening import feature_screening as _feature_screening
from learnrisk.schema import MODEL_FEATURES
from learnrisk.session import scratch_path
from learnrisk.sources.tables import load_tables, stored


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return load_tables(spark, data_dir)


def load_learning_tables_with_outputs(spark: SparkSession, data_dir: str):
    """Row and student counts per table, plus the enriched log and dated submissions."""
    t = _tables(spark, data_dir)
    parts = []
    for name in ("student_info", "student_vle", "vle", "student_assessment", "assessments"):
        df = t[name]
        students = (F.count_distinct("id_student") if "id_student" in df.columns
                    else F.lit(None).cast("bigint"))
        parts.append(df.agg(F.lit(name).alias("table_name"),
                            F.count(F.lit(1)).alias("n_rows"),
                            students.alias("n_students")))
    distinct = t["student_info"].agg(F.count_distinct("id_student").alias("n"))
    parts.append(distinct.select(F.lit("students").alias("table_name"),
                                 F.col("n").alias("n_rows"), F.col("n").alias("n_students")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report, enriched_log(t), submissions_with_due(t)


def load_learning_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Row count and distinct students per learning table.

    ``out`` gets the log with its activity types and the submissions with their due days.
    """
    out = out or scratch_path(spark, "learning-tables")
    report, log, submissions = load_learning_tables_with_outputs(spark, data_dir)
    log.write.mode("overwrite").parquet(f"{out}/log")
    submissions.write.mode("overwrite").parquet(f"{out}/submissions")
    return report


def audit_learning_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How many rows of each table break each rule; the rows themselves go to ``out``/failing."""
    t = _tables(spark, data_dir)
    failing = stored(audited_rows(t), f"{out or scratch_path(spark, 'audit')}/failing")
    return audit_summary(t, failing)


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.outcome_labels(_tables(spark, data_dir)["student_info"])


def student_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.student_labels(_tables(spark, data_dir)["student_info"])


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.class_balance(lab.student_labels(_tables(spark, data_dir)["student_info"]))


def label_encoding(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The code vocabularies, stored in ``out``/vocabulary for scoring."""
    return stored(vocabulary(_tables(spark, data_dir)), f"{out or scratch_path(spark, 'encoding')}/vocabulary")


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    vocab = lab.label_encoding(t["student_info"])
    return lab.profile_features(t["student_info"], vocab)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.calendar_features(_tables(spark, data_dir)["student_vle"])


def enrich_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_log(_tables(spark, data_dir))


def attach_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return submissions_with_due(_tables(spark, data_dir))


def _log(spark, data_dir):
    return enriched_log(_tables(spark, data_dir))


def click_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.click_stats(_log(spark, data_dir))


def gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.gap_stats(_log(spark, data_dir))


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.activity_span(_log(spark, data_dir))


def late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.late_drop(_log(spark, data_dir))


def activity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.activity_mix(_log(spark, data_dir))


def activity_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.activity_entropy(_log(spark, data_dir))


def abandon_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.abandon_rate(_log(spark, data_dir))


def weekly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.weekly_volatility(_log(spark, data_dir))


def click_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.click_slope(_log(spark, data_dir))


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.activity_features(_log(spark, data_dir))


def engagement_drop_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which students' engagement dropped most between the halves of their span."""
    return act.engagement_drop_ranking(_log(spark, data_dir))


def _subs(spark, data_dir):
    return submissions_with_due(_tables(spark, data_dir))


def score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return asm.score_stats(_subs(spark, data_dir))


def late_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    return asm.late_submit(_subs(spark, data_dir))


def score_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return asm.score_slope(_subs(spark, data_dir))


def assessment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return asm.assessment_features(_subs(spark, data_dir))


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled, median-filled feature table, written below the checkpoint folder."""
    return _build_training_features(_tables(spark, data_dir),
                                    out_path=scratch_path(spark, "training-features"))


def early_warning_features(spark: SparkSession, data_dir: str, cutoff: int = 60) -> DataFrame:
    return _early_warning_features(_tables(spark, data_dir), cutoff)


def early_warning_by_cutoff(spark: SparkSession, data_dir: str,
                            cutoffs: tuple[int, ...] = (30, 60, 90, 120, 180, 240)) -> DataFrame:
    """The early-warning features as known on each of several course days."""
    return _early_warning_by_cutoff(_tables(spark, data_dir), list(cutoffs))


def weekly_engagement_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week by week, how students who fail or withdraw depart from the others of their course run."""
    t = load_tables(spark, data_dir, ["student_info", "student_vle"])
    return _weekly_engagement_by_outcome(t["student_info"], t["student_vle"])


def missed_assessments(spark: SparkSession, data_dir: str, day: int = 60) -> DataFrame:
    """Work due by a course day that enrolled students have not handed in by then."""
    t = load_tables(spark, data_dir, ["student_info", "student_assessment", "assessments"])
    return asm.missed_assessments(t["student_info"], t["student_assessment"], t["assessments"], day)


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model features give the outcome away, repeat another one, or are often missing."""
    rows = stored(labelled_features(_tables(spark, data_dir)), f"{scratch_path(spark, 'screening')}/rows")
    return _feature_screening(rows, MODEL_FEATURES)
