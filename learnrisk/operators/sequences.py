"""Fixed-length event sequences for the sequence model.

A sequence is a student's last ``length`` log rows, oldest first, each a
step ``[clicks, day_of_week, week_num, activity_code]``; shorter histories
are left-padded with zero steps. ``row_number() <= length`` over a
descending order lets Spark keep only ``length`` rows per student in every
map task before the shuffle, so a heavy student never moves more than that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnrisk.operators.activity import RANGE, day_of_week, dealt, tasks_for, week_num
from learnrisk.operators.labels import encode_column
from learnrisk.schema import EPS, SEQUENCE_CHANNELS, SEQUENCE_LENGTH


def sequence_arrays(events: DataFrame, key: str, order: Sequence[str], click: str,
                    code: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``key``, ``n_steps`` and ``seq`` (``length`` x 4 doubles) per key."""
    newest_first = Window.partitionBy(key).orderBy(*[F.desc(c) for c in order])
    step = F.array(F.col(click).cast("double"), day_of_week("date").cast("double"),
                   week_num("date").cast("double"), F.col(code).cast("double"))
    last = (events.withColumn("__rn", F.row_number().over(newest_first))
            .where(F.col("__rn") <= length)
            .select(key, F.struct((-F.col("__rn")).alias("o"), step.alias("s")).alias("__e")))
    grouped = last.groupBy(key).agg(F.sort_array(F.collect_list("__e")).alias("__steps"))
    steps = F.transform(F.col("__steps"), lambda x: x["s"])
    pad = F.array_repeat(F.array(*[F.lit(0.0)] * 4), F.lit(length) - F.size("__steps"))
    return grouped.select(key, F.size("__steps").cast("int").alias("n_steps"),
                          F.concat(pad, steps).alias("seq"))


def build_sequences(enriched: DataFrame, vocabulary: DataFrame,
                    length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Training sequences: activity coded by the stored vocabulary, order (date, log_id, code)."""
    coded = encode_column(enriched, "activity_type", vocabulary, out="activity_enc")
    order = ["date", "log_id", "activity_enc"]
    tasks = tasks_for(enriched)
    if tasks:  # a student's last rows are among the last ones of each range of the log
        part = ["id_student", "__range"]
        newest_first = Window.partitionBy(*part).orderBy(*[F.desc(c) for c in order])
        ranges = dealt(coded.withColumn("__range", F.floor(F.col("log_id") / RANGE)), tasks, *part)
        last = ranges.withColumn("__rn", F.row_number().over(newest_first)).where(F.col("__rn") <= length)
        coded = dealt(last.drop("__rn", "__range"), tasks, "id_student")
    return sequence_arrays(coded, "id_student", order, "sum_click", "activity_enc", length)


def labelled_sequences(seqs: DataFrame, labels: DataFrame) -> DataFrame:
    """Sequences of labelled students with their label attached."""
    return seqs.join(labels.select("id_student", "stress_label"), "id_student", "inner")


def channel_stats(seqs: DataFrame) -> DataFrame:
    """Mean and population deviation of each channel over all steps, padding included."""
    steps = seqs.select(F.explode("seq").alias("s"))
    agg = steps.agg(*[x for c in range(4) for x in (
        F.avg(F.col("s")[c]).alias(f"m{c}"), F.stddev_pop(F.col("s")[c]).alias(f"d{c}"))])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.lit(SEQUENCE_CHANNELS[c]).alias("channel_name"),
                 F.col(f"m{c}").alias("mean"), F.col(f"d{c}").alias("std"))
        for c in range(4)])).alias("c")).select("c.*")


def normalize_sequences(seqs: DataFrame, stats: list[tuple[float, float]]) -> DataFrame:
    """Apply (x - mean) / (std + 1e-6) per channel with fitted statistics."""
    def norm(step):
        return F.array(*[(step[c] - F.lit(float(m))) / F.lit(float(s) + EPS)
                         for c, (m, s) in enumerate(stats)])
    return seqs.withColumn("seq", F.transform("seq", norm))


def self_normalize_sequences(seqs: DataFrame) -> DataFrame:
    """Normalise each sequence by its own channel statistics (no stored statistics)."""
    def channel(c):
        vals = F.transform("seq", lambda s: s[c])
        n = F.size(vals).cast("double")
        mean = F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / n
        var = F.aggregate(vals, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / n
        return mean, F.sqrt(var)

    moments = [channel(c) for c in range(4)]
    return seqs.withColumn("seq", F.transform("seq", lambda s: F.array(*[
        (s[c] - moments[c][0]) / (moments[c][1] + EPS) for c in range(4)])))


def stats_rows(stats_df: DataFrame) -> list[tuple[float, float]]:
    """Collect the four channel statistics (four small rows) to the driver."""
    rows = sorted(stats_df.collect(), key=lambda r: r["channel"])
    return [(float(r["mean"] or 0.0), float(r["std"] or 0.0)) for r in rows]
