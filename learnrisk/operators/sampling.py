"""Deterministic stratified splits and folds, scaling and class weights.

Splits are per student: every row of a student follows the student's draw.
Draws come from a hash of (seed, id), so they do not depend on partitioning,
and ranks within a class use bucketed running counts instead of one window
over the whole class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnrisk.functions.hashing import uniform
from learnrisk.functions.ranking import row_ranks


def _ranked(labels: DataFrame, seed: int, key: str, label: str) -> DataFrame:
    drawn = labels.select(key, label, uniform(seed, F.col(key)).alias("__u"))
    ranked = row_ranks(drawn, [label], ["__u", key], out="__rank")
    sizes = labels.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    return ranked.join(sizes, label)


def stratified_split(labels: DataFrame, test: float = 0.2, seed: int = 42,
                     key: str = "id_student", label: str = "stress_label") -> DataFrame:
    """Mark round(test x n_c) students of each class c as 'test', the rest 'train'."""
    r = _ranked(labels, seed, key, label)
    quota = F.round(F.col("__n") * float(test))
    return r.select(key, label, F.when(F.col("__rank") < quota, F.lit("test"))
                    .otherwise(F.lit("train")).alias("split"))


def stratified_folds(labels: DataFrame, k: int = 5, seed: int = 42,
                     key: str = "id_student", label: str = "stress_label") -> DataFrame:
    """Fold 0..k-1 per student; within a class fold sizes differ by at most one."""
    r = _ranked(labels, seed, key, label)
    return r.select(key, label, F.pmod(F.col("__rank"), F.lit(k)).cast("int").alias("fold"))


def fit_scaler(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per feature: mean and population deviation (0 replaced by 1)."""
    cols = list(cols)
    agg = train.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"),
                                                 F.stddev_pop(c).alias(f"s_{c}"))])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                 F.when((F.col(f"s_{c}") == 0) | F.col(f"s_{c}").isNull(), F.lit(1.0))
                 .otherwise(F.col(f"s_{c}")).alias("std"))
        for c in cols])).alias("f")).select("f.*")


def scaler_params(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Collect the per-feature statistics (one small row per feature)."""
    return {r["feature"]: (float(r["mean"]) if r["mean"] is not None else 0.0, float(r["std"]))
            for r in stats.collect()}


def apply_scaler(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / std for every fitted column; nulls stay null."""
    return df.select(*[
        ((F.col(c) - F.lit(params[c][0])) / F.lit(params[c][1])).alias(c) if c in params
        else F.col(c) for c in df.columns])


def standard_scale(train: DataFrame, df: DataFrame,
                   cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Scale ``df`` with statistics fitted on ``train``; returns (scaled, statistics)."""
    stats = fit_scaler(train, cols)
    return apply_scaler(df, scaler_params(stats)), stats


def class_weights(rows: DataFrame, label: str = "stress_label") -> DataFrame:
    """Class 0 weighs 1; class 1 weighs n0 / (n1 + 1e-6)."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # The grouped table has one row per class, so a window over all of it is tiny.
    everything = Window.partitionBy()
    n0 = F.sum(F.when(F.col(label) == 0, F.col("n")).otherwise(0)).over(everything)
    n1 = F.sum(F.when(F.col(label) == 1, F.col("n")).otherwise(0)).over(everything)
    return counts.select(F.col(label).cast("int").alias("stress_label"), "n",
                         F.when(F.col(label) == 1, n0 / (n1 + 1e-6))
                         .otherwise(F.lit(1.0)).alias("weight"))
