"""Mergeable summaries of log ranges: heavy days, and features by cut-off day."""

import pytest
from pyspark.sql import functions as F

from learnrisk.operators import activity as act
from learnrisk.operators import sequences as sq


@pytest.fixture(scope="module")
def heavy_day(spark):
    """Made up: one account with most rows on one day."""
    rows = spark.range(4000).select(
        F.col("id").alias("log_id"), F.when(F.col("id") % 5 == 0, F.col("id") % 7).otherwise(1).alias("id_student"),
        F.when(F.col("id") % 9 < 8, 40).otherwise(F.col("id") % 90).cast("int").alias("date"),
        (F.pmod(F.xxhash64("id"), F.lit(50)) + 1).alias("sum_click"),
        F.when(F.col("id") % 3 == 0, "quiz").alias("activity_type"))
    return rows.checkpoint()


def test_summaries_are_sorted_twice_per_student(heavy_day):
    """By student, then by week and day: each further sort would hold all of a task's summaries again."""
    profile = act._day_profile(act.log_ranges(heavy_day).checkpoint(), "id_student")
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 2


def test_sequences_of_a_large_log_are_collected_in_as_many_tasks(heavy_day, monkeypatch):
    vocabulary = heavy_day.sparkSession.createDataFrame(
        [("activity_type", "nan", 0), ("activity_type", "quiz", 1)], "column_name string, value string, code int")
    expected = sq.build_sequences(heavy_day, vocabulary).collect()
    monkeypatch.setattr(act, "TASK_ROWS", 100)
    monkeypatch.setattr(sq, "RANGE", 50)
    sequences = sq.build_sequences(heavy_day, vocabulary)
    plan = sequences._jdf.queryExecution().executedPlan().toString()
    assert plan.count("40), REPARTITION_BY_NUM") == 2  # ranges of the log, then students
    assert sorted(sequences.collect()) == sorted(expected)
