"""Behavioural features of a click log.

The log is the largest input and one shared account can hold a large share
of it, so no per-student operator here sorts or buffers a student's raw rows
in one task. Rows are folded into one summary per student, day and range of
the order column. A range has a bounded number of positions, so neither a
heavy student nor a heavy day meets in one task. Summaries merge in order:
everything that needs a student's whole history (gaps, trends, halves, weekly
buckets) runs on them.

Order-dependent features are defined on rows ordered by ``(date, order)``;
``order`` is ``log_id`` for the training log and the list position for a
scoring request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnrisk.schema import ACTIVITY_FEATURES, EPS

ACTIVITY_TYPES = {
    "activity_features": [
        ("total_clicks", "bigint"), ("mean_clicks", "double"), ("std_clicks", "double"),
        ("max_clicks", "int"), ("min_clicks", "int"), ("n_sessions", "bigint"),
        ("mean_gap", "double"), ("std_gap", "double"), ("max_gap", "int"),
        ("engagement_cliff", "double"), ("first_access", "int"), ("last_access", "int"),
        ("active_span", "int"), ("activity_rate", "double"), ("late_drop", "double"),
        ("click_slope", "double"), ("cv_clicks", "double"), ("n_activity_types", "bigint"),
        ("activity_entropy", "double"), ("quiz_ratio", "double"), ("forum_ratio", "double"),
        ("abandon_rate", "double"), ("rolling_vol_7d", "double"),
    ],
}


def enrich_activity(log: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach each log row's site type.

    Sites are the distinct ``(id_site, activity_type)`` pairs, so a site
    listed with two types yields two rows and an unknown site a null type.
    The site table is small; Catalyst and AQE broadcast it by measured size.
    """
    pairs = sites.select("id_site", "activity_type").distinct()
    return (log.join(pairs, "id_site", "left")
            .select("log_id", "id_student", "id_site", "date", "sum_click", "activity_type"))


def week_num(date: str | F.Column = "date") -> F.Column:
    """Course week of a day: floor(date / 7) clipped to 0..52."""
    d = F.col(date) if isinstance(date, str) else date
    return F.least(F.lit(52), F.greatest(F.lit(0), F.floor(d / 7))).cast("int")


def day_of_week(date: str | F.Column = "date") -> F.Column:
    """Day of week of a course day, taken non-negative (-3 gives 4)."""
    d = F.col(date) if isinstance(date, str) else date
    return F.pmod(d, F.lit(7)).cast("int")


def calendar_features(log: DataFrame) -> DataFrame:
    """Week number and day of week per distinct log row."""
    return (log.dropDuplicates(["log_id"])
            .select("log_id", "id_student", "date", week_num().alias("week_num"),
                    day_of_week().alias("day_of_week")))


#: Positions of the order column that are summed up together.
RANGE = 1 << 20

#: Log rows that one task sorts, about.
TASK_ROWS = 1 << 20


def tasks_for(events: DataFrame) -> int:
    """How many tasks a large log needs so that each sorts about ``TASK_ROWS``; 0 if it is not large."""
    tasks = -(-events.count() // TASK_ROWS)
    return tasks if tasks > events.sparkSession.sparkContext.defaultParallelism else 0


def dealt(rows: DataFrame, tasks: int, *keys: str | F.Column) -> DataFrame:
    """Rows with equal ``keys`` together, in this number of tasks; as they are if it is 0.

    Left alone, Spark sizes tasks by compressed bytes. Log rows compress so well that a task
    would sort many millions of them at once.
    """
    return rows.repartition(tasks, *keys) if tasks else rows


def log_ranges(events: DataFrame, key: str = "id_student", order: str = "log_id", tasks: int = 0) -> DataFrame:
    """Fold a log into one row per ``(key, date)`` and range of ``order``.

    Columns: ``range``, ``n_d`` rows, ``s_d`` clicks, ``m2_d`` sum of squared deviations
    of clicks from their mean, ``mx_d`` / ``mn_d`` extremes, ``ab_d`` rows
    with at most one click, ``start`` the first position and ``w_d`` = sum of (position
    within the range) x clicks, positions counted in ``order``. Two neighbouring ranges merge with
    w = w1 + w2 + n1 x s2. Rows tied in ``(date, order)`` are copies with equal
    clicks, so their relative order does not matter. ``tasks`` deals a large log to that many tasks.
    """
    group = [key, "date", "range"]
    rows = events.select(key, "date", order, F.floor(F.col(order) / RANGE).alias("range"),
                         F.col("sum_click").cast("long").alias("c"))
    rows = (dealt(rows, tasks, *group)
            .withColumn("r", (F.row_number().over(Window.partitionBy(*group).orderBy(order)) - 1).cast("long")))
    return (rows.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n_d"),
                 F.sum("c").alias("s_d"),
                 (F.var_pop("c") * F.count(F.lit(1))).alias("m2_d"),
                 F.max("c").alias("mx_d"),
                 F.min("c").alias("mn_d"),
                 F.count(F.when(F.col("c") <= 1, 1)).alias("ab_d"),
                 F.min(order).alias("start"),
                 F.sum(F.col("r").cast("double") * F.col("c")).alias("w_d")))


def _day_profile(days: DataFrame, key: str) -> DataFrame:
    """Per-student aggregates of the range summaries.

    Windows partitioned by student run on summaries only; the 7-day
    buckets reuse the same partitioning (a student-hash partitioning
    satisfies the clustering on ``(student, bucket)``), so this adds a
    single shuffle of that small table. Buckets follow each other in time, so one
    sort by bucket and day serves the running sums and the bucket sums alike, and a
    task holds its summaries in few sorts at once.
    """
    student = Window.partitionBy(key)
    by_day = Window.partitionBy(key).orderBy("bucket", "date", "range")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    d = (days
         .withColumn("n", F.sum("n_d").over(student))
         .withColumn("total", F.sum("s_d").over(student))
         .withColumn("first", F.min("date").over(student))
         .withColumn("last", F.max("date").over(student))
         .withColumn("bucket", F.floor((F.col("date") - F.col("first")) / 7))
         .withColumn("offset", F.coalesce(F.sum("n_d").over(before), F.lit(0)))
         .withColumn("gap", F.col("date") - F.lag("date").over(by_day)))
    mean = F.col("total") / F.col("n")
    mean_gap = F.when(F.col("n") > 1, (F.col("last") - F.col("first")) / (F.col("n") - 1))
    mid = F.col("first") + (F.col("last") - F.col("first") + 1) / 2.0
    d = (d
         .withColumn("m2_part", F.col("m2_d")
                     + F.col("n_d") * F.pow(F.col("s_d") / F.col("n_d") - mean, 2))
         .withColumn("xy_part", F.col("offset").cast("double") * F.col("s_d") + F.col("w_d"))
         .withColumn("gap_m2_part", F.when(F.col("gap") > 0, F.pow(F.col("gap") - mean_gap, 2)))
         .withColumn("early_part", F.when(F.col("date") <= mid, F.col("s_d")).otherwise(0)))
    bucket = Window.partitionBy(key, "bucket")
    bucket_mean = F.sum("s_d").over(bucket) / F.sum("n_d").over(bucket)
    d = (d
         .withColumn("n_b", F.sum("n_d").over(bucket))
         .withColumn("m2_b", F.sum(F.col("m2_d") + F.col("n_d")
                                   * F.pow(F.col("s_d") / F.col("n_d") - bucket_mean, 2))
                     .over(bucket))
         .withColumn("bucket_first", F.row_number().over(bucket.orderBy("date")) == 1))
    return (d.groupBy(key)
            .agg(F.sum("s_d").alias("total_clicks"),
                 F.sum("n_d").alias("n_sessions"),
                 F.sum("m2_part").alias("m2"),
                 F.max("mx_d").alias("max_clicks"),
                 F.min("mn_d").alias("min_clicks"),
                 F.min("date").alias("first_access"),
                 F.max("date").alias("last_access"),
                 (1 + F.count(F.when(F.col("gap") > 0, 1))).alias("n_days"),
                 F.sum("xy_part").alias("sum_xy"),
                 F.max("gap").alias("max_gap_days"),
                 F.sum("gap_m2_part").alias("gap_m2_days"),
                 F.sum("early_part").alias("early_clicks"),
                 F.sum("ab_d").alias("abandon_rows"),
                 F.avg(F.when(F.col("bucket_first") & (F.col("n_b") >= 2),
                              F.sqrt(F.col("m2_b") / F.col("n_b")))).alias("vol")))


def type_counts(events: DataFrame, *keys: str) -> DataFrame:
    """Rows by activity type, as ``cnt``.

    The count runs with map-side partial aggregation, so a heavy student
    contributes one row per type and partition before the shuffle.
    """
    return events.groupBy(*keys, "activity_type").agg(F.count(F.lit(1)).alias("cnt"))


def _type_profile(counts: DataFrame, key: str) -> DataFrame:
    """Per-student activity-type mix from ``(student, type)`` counts."""
    typed = F.col("activity_type").isNotNull()
    typed_total = F.sum(F.when(typed, F.col("cnt"))).over(Window.partitionBy(key))
    p = F.col("cnt") / F.col("typed_total")
    return (counts.withColumn("typed_total", typed_total)
            .groupBy(key)
            .agg(F.count("activity_type").alias("n_activity_types"),
                 F.sum(F.when(typed, -p * F.log2(p + F.lit(1e-10)))).alias("entropy_sum"),
                 F.sum(F.when(F.col("activity_type") == "quiz", F.col("cnt"))).alias("quiz_rows"),
                 F.sum(F.when(F.col("activity_type") == "forumng", F.col("cnt")))
                 .alias("forum_rows"),
                 F.sum("cnt").alias("all_rows")))


def activity_profile(events: DataFrame, key: str = "id_student",
                     order: str = "log_id") -> DataFrame:
    """All activity features plus helper columns (early and late clicks).

    ``events`` has ``key``, ``order``, ``date``, ``sum_click`` and
    ``activity_type``; every row counts, repeated and fan-out rows included.
    """
    tasks = tasks_for(events)
    return profile_of(dealt(log_ranges(events, key, order, tasks), tasks, key), type_counts(events, key), key)


def activity_profile_by_cutoff(events: DataFrame, cutoffs: list[int]) -> DataFrame:
    """:func:`activity_profile` of what is known by each of several days, from one pass over the log.

    Each summary is handed to every cut-off day that it does not lie behind. The key is
    ``who``, a struct of ``cutoff`` and ``id_student``.
    """
    known = events.where(F.col("date") <= max(cutoffs))
    since = first_cutoff(F.col("date"), cutoffs).alias("since")
    types = type_counts(known.select("id_student", "activity_type", since), "id_student", "since")
    types = for_cutoffs(types, F.col("since"), cutoffs).groupBy("who", "activity_type").agg(F.sum("cnt").alias("cnt"))
    tasks = tasks_for(known)
    ranges = for_cutoffs(log_ranges(known, tasks=tasks), F.col("date"), cutoffs)
    return profile_of(dealt(ranges, tasks * len(set(cutoffs)), "who"), types, "who")


def first_cutoff(day: F.Column, cutoffs: list[int]) -> F.Column:
    return F.array_min(F.filter(F.array(*map(F.lit, sorted(set(cutoffs)))), lambda c: c >= day))


def for_cutoffs(rows: DataFrame, day: F.Column, cutoffs: list[int]) -> DataFrame:
    """Each row once for every cut-off that is not before ``day``, keyed by ``who``."""
    later = F.filter(F.array(*map(F.lit, sorted(set(cutoffs)))), lambda c: c >= day)
    return rows.withColumn("cutoff", F.explode(later)) \
        .withColumn("who", F.struct("cutoff", "id_student")).drop("cutoff", "id_student")


def profile_of(ranges: DataFrame, types: DataFrame, key: str = "id_student") -> DataFrame:
    """The activity profile from range summaries and type counts."""
    days = _day_profile(ranges, key)
    types = _type_profile(types, key)
    n = F.col("n_sessions")
    mean = F.col("total_clicks") / n
    std = F.sqrt(F.col("m2") / n)
    mean_gap = F.when(n > 1, (F.col("last_access") - F.col("first_access")) / (n - 1)) \
        .otherwise(F.lit(0.0))
    # Gaps are n - 1 values: n - n_days same-day zeros and n_days - 1 day steps.
    gap_m2 = (n - F.col("n_days")) * F.pow(mean_gap, 2) + F.coalesce(F.col("gap_m2_days"),
                                                                     F.lit(0.0))
    std_gap = F.when(n > 2, F.sqrt(gap_m2 / (n - 1))).otherwise(F.lit(0.0))
    max_gap = F.when(n > 1, F.coalesce(F.col("max_gap_days"), F.lit(0))).otherwise(F.lit(0))
    span = F.col("last_access") - F.col("first_access") + 1
    late = F.col("total_clicks") - F.col("early_clicks")
    xbar = (n - 1) / 2.0
    slope = F.when(n > 2, (F.col("sum_xy") - xbar * F.col("total_clicks"))
                   / (n * (F.pow(n.cast("double"), 2) - 1) / 12.0)).otherwise(F.lit(0.0))
    joined = days.join(types, key, "inner")
    out = joined.select(
        key,
        F.col("total_clicks").cast("bigint").alias("total_clicks"),
        mean.alias("mean_clicks"),
        std.alias("std_clicks"),
        F.col("max_clicks").cast("int").alias("max_clicks"),
        F.col("min_clicks").cast("int").alias("min_clicks"),
        n.cast("bigint").alias("n_sessions"),
        mean_gap.cast("double").alias("mean_gap"),
        std_gap.cast("double").alias("std_gap"),
        max_gap.cast("int").alias("max_gap"),
        (max_gap / (mean_gap + EPS)).alias("engagement_cliff"),
        F.col("first_access").cast("int").alias("first_access"),
        F.col("last_access").cast("int").alias("last_access"),
        span.cast("int").alias("active_span"),
        (n / (span + EPS)).alias("activity_rate"),
        ((F.col("early_clicks") - late) / (F.col("early_clicks") + EPS)).alias("late_drop"),
        slope.alias("click_slope"),
        (std / (mean + EPS)).alias("cv_clicks"),
        F.col("n_activity_types").cast("bigint").alias("n_activity_types"),
        (F.coalesce(F.col("entropy_sum"), F.lit(0.0)) + F.lit(0.0)).alias("activity_entropy"),
        (F.coalesce(F.col("quiz_rows"), F.lit(0)) / F.col("all_rows")).alias("quiz_ratio"),
        (F.coalesce(F.col("forum_rows"), F.lit(0)) / F.col("all_rows")).alias("forum_ratio"),
        (F.col("abandon_rows") / n).alias("abandon_rate"),
        F.coalesce(F.col("vol"), F.lit(0.0)).alias("rolling_vol_7d"),
        F.col("early_clicks").cast("bigint").alias("early_clicks"),
        late.cast("bigint").alias("late_clicks"),
    )
    return out


def activity_features(events: DataFrame, key: str = "id_student",
                      order: str = "log_id") -> DataFrame:
    """The 23 behavioural features per student, in model order."""
    return activity_profile(events, key, order).select(key, *ACTIVITY_FEATURES)


def click_stats(events: DataFrame) -> DataFrame:
    """Click totals, mean, population spread, extremes, row count, variation."""
    return activity_profile(events).select(
        "id_student", "total_clicks", "mean_clicks", "std_clicks", "max_clicks",
        "min_clicks", "n_sessions", "cv_clicks")


def gap_stats(events: DataFrame) -> DataFrame:
    """Statistics of day gaps between consecutive rows and the engagement cliff."""
    return activity_profile(events).select("id_student", "mean_gap", "std_gap", "max_gap",
                                           "engagement_cliff")


def activity_span(events: DataFrame) -> DataFrame:
    """First and last active day, span, and rows per day of span."""
    return activity_profile(events).select("id_student", "first_access", "last_access",
                                           "active_span", "activity_rate")


def late_drop(events: DataFrame) -> DataFrame:
    """Relative drop in clicks from the first to the second half of the span."""
    return activity_profile(events).select("id_student", "early_clicks", "late_clicks",
                                           "late_drop")


def activity_mix(events: DataFrame) -> DataFrame:
    """Distinct activity types and the shares of quiz and forum rows."""
    return activity_profile(events).select("id_student", "n_activity_types", "quiz_ratio",
                                           "forum_ratio")


def activity_entropy(events: DataFrame) -> DataFrame:
    """Shannon entropy in bits of the activity-type mix."""
    return activity_profile(events).select("id_student", "activity_entropy")


def abandon_rate(events: DataFrame) -> DataFrame:
    """Share of rows with at most one click."""
    return activity_profile(events).select("id_student", "abandon_rate")


def weekly_volatility(events: DataFrame) -> DataFrame:
    """Mean click spread over 7-day buckets anchored at the first active day."""
    return activity_profile(events).select("id_student", "rolling_vol_7d")


def click_slope(events: DataFrame) -> DataFrame:
    """Least-squares slope of clicks against row position."""
    return activity_profile(events).select("id_student", "click_slope")


def engagement_drop_ranking(events: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Students ranked by late_drop; near-ties within ``tolerance`` share a rank.

    drop_rank = 1 + the number of students whose late_drop is larger by more
    than ``tolerance``. The rank is computed with bucketed running counts
    rather than one global window, so no single task orders all students.
    """
    from learnrisk.functions.ranking import count_greater_than

    prof = activity_profile(events).select(
        "id_student", "total_clicks", "n_sessions", "first_access", "last_access",
        "active_span", "mean_gap", "late_drop")
    ranked = count_greater_than(prof, "late_drop", tolerance, out="n_greater")
    return (ranked.select("id_student", "total_clicks", "n_sessions", "first_access",
                          "last_access", "active_span", "mean_gap", "late_drop",
                          (F.col("n_greater") + 1).cast("int").alias("drop_rank"))
            .orderBy("drop_rank", "id_student"))
