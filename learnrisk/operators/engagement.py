"""Weekly engagement of a course run, by how its students fared in the end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrisk.operators.activity import week_num
from learnrisk.operators.labels import outcome_labels

_RUN = ["code_module", "code_presentation"]
_ENROLMENT = ["id_student", *_RUN]


def weekly_engagement_by_outcome(info: DataFrame, log: DataFrame) -> DataFrame:
    """Per course run, week and label: enrolments, active ones, and their clicks.

    A log row counts once and only for the enrolment that it names. A week that has any
    such row in the run has a row for each label with enrolments there, active or not.
    The log is summed up by enrolment and week before it meets the labels.
    """
    enrolments = outcome_labels(info).select(*_ENROLMENT, "stress_label").distinct()
    weeks = (log.dropDuplicates(["log_id"]).groupBy(*_ENROLMENT, week_num().alias("week_num"))
             .agg(F.sum("sum_click").cast("long").alias("clicks")))
    active = (weeks.join(enrolments, _ENROLMENT).groupBy(*_RUN, "week_num")
              .agg(*[f(label).alias(f"{name}_{label}") for label in (0, 1) for name, f in (
                  ("active", lambda x: F.count_if(F.col("stress_label") == x)),
                  ("clicks", lambda x: F.sum(F.when(F.col("stress_label") == x, F.col("clicks")).otherwise(0))))]))
    sizes = enrolments.groupBy(*_RUN, "stress_label").agg(F.count(F.lit(1)).alias("n_students"))

    def of(name: str) -> F.Column:
        return F.when(F.col("stress_label") == 1, F.col(f"{name}_1")).otherwise(F.col(f"{name}_0"))

    return active.join(sizes, _RUN).select(
        *_RUN, "week_num", "stress_label", "n_students", of("active").alias("n_active"), of("clicks").alias("total_clicks"),
        (of("active") / F.col("n_students")).alias("active_share"),
        (of("clicks") / F.col("n_students")).alias("clicks_per_student"))
