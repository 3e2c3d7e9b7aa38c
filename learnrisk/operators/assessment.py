"""Assessment features from submissions and due days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnrisk.schema import ASSESSMENT_FEATURES


def attach_due_date(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Left-join each submission to its assessment's due day (null if unknown)."""
    due = assessments.select("id_assessment", F.col("date").alias("due_date"))
    return (submissions.join(due, "id_assessment", "left")
            .select("submission_id", "id_student", "id_assessment", "date_submitted", "score",
                    "due_date"))


def assessment_profile(subs: DataFrame, key: str = "id_student",
                       order: str = "submission_id") -> DataFrame:
    """Score statistics, score trend and lateness per ``key``.

    ``subs`` has ``key``, ``order``, ``score``, ``date_submitted`` and
    ``due_date``. Scored rows are numbered 0..m-1 in ``order`` with a running
    count of non-null scores; the grouped aggregate then reuses the window's
    partitioning, so the whole table needs one shuffle. A student's
    submissions are bounded by the assessments they can take, so the window
    group stays small.
    """
    running = (Window.partitionBy(key).orderBy(order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    score = F.col("score")
    x = F.when(score.isNotNull(), F.count(score).over(running) - 1)
    late = (F.col("due_date").isNotNull() & (F.col("date_submitted") > F.col("due_date")))
    agg = (subs.withColumn("__x", x.cast("double"))
           .groupBy(key)
           .agg(F.avg(score).alias("mean_score"),
                F.stddev_pop(score).alias("std_score"),
                F.min(score).alias("min_score"),
                F.max(score).alias("max_score"),
                F.count(score).alias("n_submitted"),
                F.count(F.when(score < 40, 1)).alias("__fails"),
                F.regr_slope(score, F.col("__x")).alias("__slope"),
                F.avg(F.when(late, 1.0).otherwise(0.0)).alias("late_submit")))
    n = F.col("n_submitted")
    return agg.select(
        key, "mean_score", "std_score", "min_score", "max_score",
        n.cast("bigint").alias("n_submitted"),
        F.when(n > 0, F.col("__fails") / n).alias("fail_rate"),
        F.when(n > 2, F.col("__slope")).when(n > 0, F.lit(0.0)).alias("score_slope"),
        "late_submit")


def assessment_features(subs: DataFrame, key: str = "id_student",
                        order: str = "submission_id") -> DataFrame:
    """The 8 assessment features for keys with at least one scored submission."""
    return (assessment_profile(subs, key, order).where(F.col("n_submitted") > 0)
            .select(key, *ASSESSMENT_FEATURES))


def score_stats(subs: DataFrame) -> DataFrame:
    """Mean, population spread, extremes, count and fail share of scores."""
    return (assessment_profile(subs).where(F.col("n_submitted") > 0)
            .select("id_student", "mean_score", "std_score", "min_score", "max_score",
                    "n_submitted", "fail_rate"))


def late_submit(subs: DataFrame) -> DataFrame:
    """Share of all submission rows handed in after a known due day."""
    late = (F.col("due_date").isNotNull() & (F.col("date_submitted") > F.col("due_date")))
    return subs.groupBy("id_student").agg(
        F.avg(F.when(late, 1.0).otherwise(0.0)).alias("late_submit"))


def score_slope(subs: DataFrame) -> DataFrame:
    """Least-squares slope of scores over successive scored submissions."""
    return (assessment_profile(subs).where(F.col("n_submitted") > 0)
            .select("id_student", "score_slope"))


def missed_assessments(info: DataFrame, submissions: DataFrame, assessments: DataFrame, day: int = 60) -> DataFrame:
    """Work due by course day ``day`` that an enrolled student has not handed in by then.

    Late, banked and unscored submissions count as handed in. An assessment without a
    due day is never missed. Repeated rows in any table change nothing.
    """
    run = ["code_module", "code_presentation"]
    due = assessments.where(F.col("date") <= day).select(
        *run, "id_assessment", "assessment_type", "weight", F.col("date").cast("int").alias("due_date")).distinct()
    handed_in = submissions.where(F.col("date_submitted") <= day).select("id_student", "id_assessment")
    return (info.select("id_student", *run).distinct().join(due, run)
            .join(handed_in, ["id_student", "id_assessment"], "left_anti")
            .select("id_student", *run, "id_assessment", "assessment_type", "weight", "due_date",
                    (F.lit(day) - F.col("due_date")).cast("int").alias("days_overdue")))
