"""Labels, class balance, vocabularies and profile features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnrisk.schema import CATEGORICAL_PROFILE, OUTCOME_LABELS


def outcome_labels(info: DataFrame, mapping: dict[str, int] | None = None) -> DataFrame:
    """Binary at-risk label per enrolment; unmapped or null results are dropped.

    Matching is exact (case and white space matter). Repeated enrolment rows
    stay repeated.
    """
    mapping = mapping or OUTCOME_LABELS
    label = F.try_element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]),
                             F.col("final_result"))
    return (info
            .select("id_student", "code_module", "code_presentation", "final_result",
                    label.cast("int").alias("stress_label"))
            .where(F.col("stress_label").isNotNull()))


def student_labels(info: DataFrame) -> DataFrame:
    """One label per student: at risk if any of their enrolments is."""
    return (outcome_labels(info)
            .groupBy("id_student")
            .agg(F.max("stress_label").alias("stress_label")))


def class_balance(labels: DataFrame, label_col: str = "stress_label") -> DataFrame:
    """Students per label with their share of the total.

    The grouped result has one row per label value, so the window that adds
    the total runs over a handful of rows.
    """
    counts = labels.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (counts
            .withColumn("total", total)
            .select(F.col(label_col).cast("int").alias("stress_label"), "n",
                    (F.lit(100.0) * F.col("n") / F.col("total")).alias("pct"), "total"))


def _null_as_nan(col: str) -> F.Column:
    return F.coalesce(F.col(col).cast("string"), F.lit("nan"))


def label_encoding(info: DataFrame, enriched_log: DataFrame | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """Code vocabularies: 0-based rank of each distinct value, nulls as 'nan'.

    Values sort by Unicode code point (Spark compares strings by UTF-8 bytes,
    which is the same order), so the vocabulary is case-sensitive and keeps
    white space. The distinct runs with partial aggregation, so only distinct
    values cross the shuffle; the ranking window then sees vocabulary rows
    only.
    """
    columns = columns or CATEGORICAL_PROFILE
    parts = [info.select(F.lit(c).alias("column_name"), _null_as_nan(c).alias("value"))
             for c in columns]
    if enriched_log is not None:
        parts.append(enriched_log.select(F.lit("activity_type").alias("column_name"),
                                         _null_as_nan("activity_type").alias("value")))
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    distinct = values.distinct()
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1
    return distinct.select("column_name", "value", rank.cast("int").alias("code"))


def encode_column(df: DataFrame, col: str, vocabulary: DataFrame,
                  vocab_name: str | None = None, out: str | None = None) -> DataFrame:
    """Replace ``col`` by its vocabulary code (null looked up as 'nan').

    The vocabulary holds distinct values only; Catalyst or AQE broadcasts it
    when its measured size is under the broadcast threshold.
    """
    vocab_name = vocab_name or col
    out = out or col
    codes = (vocabulary.where(F.col("column_name") == vocab_name)
             .select(F.col("value").alias(f"__v_{out}"), F.col("code").alias(f"__c_{out}")))
    keyed = df.withColumn(f"__k_{out}", _null_as_nan(col))
    joined = keyed.join(codes, keyed[f"__k_{out}"] == codes[f"__v_{out}"], "left")
    return (joined.drop(f"__k_{out}", f"__v_{out}")
            .withColumn(out, F.col(f"__c_{out}")).drop(f"__c_{out}"))


def profile_features(info: DataFrame, vocabulary: DataFrame, keys: tuple[str, ...] = ("id_student",)) -> DataFrame:
    """Six numeric profile features per enrolment row (repeats kept), after its ``keys``."""
    df = info.select(*keys, *CATEGORICAL_PROFILE, "num_of_prev_attempts",
                     "studied_credits")
    for col in CATEGORICAL_PROFILE:
        df = encode_column(df, col, vocabulary)
    return df.select(*keys, *[F.col(c).cast("int").alias(c) for c in
                              ["gender", "age_band", "highest_education"]],
                     F.col("num_of_prev_attempts").cast("int"),
                     F.col("studied_credits").cast("int"),
                     F.col("disability").cast("int"))
