"""The training feature table and early-warning features.

These jobs compose the label, activity, assessment and profile operators
into one lazy plan keyed by student.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrisk.functions.stats import median_impute
from learnrisk.operators.activity import (activity_features, activity_profile, activity_profile_by_cutoff,
                                          enrich_activity, for_cutoffs)
from learnrisk.operators.assessment import assessment_features, attach_due_date
from learnrisk.operators.labels import label_encoding, profile_features, student_labels
from learnrisk.schema import ACTIVITY_FEATURES, ASSESSMENT_FEATURES, MODEL_FEATURES


def enriched_log(tables: dict[str, DataFrame]) -> DataFrame:
    return enrich_activity(tables["student_vle"], tables["vle"])


def submissions_with_due(tables: dict[str, DataFrame]) -> DataFrame:
    return attach_due_date(tables["student_assessment"], tables["assessments"])


def vocabulary(tables: dict[str, DataFrame], log: DataFrame | None = None) -> DataFrame:
    """Code vocabularies of the profile columns and the log's activity type."""
    return label_encoding(tables["student_info"], log if log is not None else enriched_log(tables))


def merge_features(labels: DataFrame, activity: DataFrame, assessment: DataFrame,
                   profile: DataFrame) -> DataFrame:
    """Left-join the three feature tables to the labels, casting features to double.

    The profile table has one row per enrolment row, so a student with k
    enrolment rows gets k feature rows.
    """
    joined = (labels.join(activity, "id_student", "left")
              .join(assessment, "id_student", "left")
              .join(profile, "id_student", "left"))
    return joined.select("id_student", F.col("stress_label").cast("int"),
                         *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES])


def labelled_features(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled feature rows (one per enrolment row) with nulls where nothing is known."""
    log = enriched_log(tables)
    return merge_features(student_labels(tables["student_info"]),
                          activity_features(log),
                          assessment_features(submissions_with_due(tables)),
                          profile_features(tables["student_info"], vocabulary(tables, log)))


def build_training_features(tables: dict[str, DataFrame], out_path: str | None = None) -> DataFrame:
    """Labelled feature rows (one per enrolment row), nulls filled by column medians.

    When ``out_path`` is given the table is written there as Parquet and the
    written copy is returned, which also cuts the lineage for later stages.
    """
    merged = labelled_features(tables)
    if out_path is not None:
        merged.write.mode("overwrite").parquet(out_path + "/_unfilled")
        merged = merged.sparkSession.read.parquet(out_path + "/_unfilled")
    filled = median_impute(merged, MODEL_FEATURES)
    if out_path is None:
        return filled
    filled.write.mode("overwrite").parquet(out_path + "/features")
    return filled.sparkSession.read.parquet(out_path + "/features")


def student_feature_table(log: DataFrame, subs: DataFrame) -> DataFrame:
    """Activity and assessment features joined full outer on id_student.

    A student with only log rows or only scored submissions keeps a row
    with the other side null.
    """
    act = activity_profile(log).select("id_student", *ACTIVITY_FEATURES)
    asm = assessment_features(subs)
    return act.join(asm, "id_student", "full_outer").select(
        "id_student", *ACTIVITY_FEATURES, *ASSESSMENT_FEATURES)


def early_warning_features(tables: dict[str, DataFrame], cutoff: int = 60) -> DataFrame:
    """Features from only the log rows and submissions known by course day ``cutoff``.

    The day filters sit directly on the scans, so Parquet row groups outside
    the window are skipped.
    """
    log = enrich_activity(tables["student_vle"].where(F.col("date") <= cutoff), tables["vle"])
    subs = attach_due_date(
        tables["student_assessment"].where(F.col("date_submitted") <= cutoff),
        tables["assessments"])
    return student_feature_table(log, subs)


def enrolment_features(tables: dict[str, DataFrame], cutoff: int = 60) -> DataFrame:
    """:func:`early_warning_features` of each enrolment, from its own course run's rows alone.

    ``id_student`` is a struct of student, module and presentation.
    """
    def enrolled(rows: DataFrame) -> DataFrame:
        return rows.withColumn("id_student", F.struct("id_student", "code_module", "code_presentation"))

    runs = tables["assessments"].select("id_assessment", "code_module", "code_presentation")
    return early_warning_features({**tables, "student_vle": enrolled(tables["student_vle"]),
                                   "student_assessment": enrolled(tables["student_assessment"].join(runs, "id_assessment"))}, cutoff)


def early_warning_by_cutoff(tables: dict[str, DataFrame], cutoffs: list[int]) -> DataFrame:
    """:func:`early_warning_features` for each of several course days, reading the log once."""
    if not cutoffs:
        raise ValueError("at least one cut-off day is needed")
    log = enrich_activity(tables["student_vle"].where(F.col("date") <= max(cutoffs)), tables["vle"])
    subs = for_cutoffs(submissions_with_due(tables).where(F.col("date_submitted") <= max(cutoffs)),
                       F.col("date_submitted"), cutoffs)
    act = activity_profile_by_cutoff(log, cutoffs).select("who", *ACTIVITY_FEATURES)
    return act.join(assessment_features(subs, key="who"), "who", "full_outer").select(
        "who.cutoff", "who.id_student", *ACTIVITY_FEATURES, *ASSESSMENT_FEATURES)
