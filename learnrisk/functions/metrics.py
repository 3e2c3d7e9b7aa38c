"""Classification metrics over a predictions table ``(group, p, label)``.

Every metric is per group (model version, fold, replicate ...). Curves that
need scores in order use bucketed running totals, so a group with many
distinct scores is ranked by many tasks rather than one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnrisk.functions.ranking import running_totals


def _safe_div(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(pred: DataFrame, threshold: float | Column = 0.5,
                     group: str = "model_version", weight: Column | None = None) -> DataFrame:
    """tp, fp, fn, tn per group, predicting 1 when p >= threshold."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    w = weight if weight is not None else F.lit(1)
    yhat = F.col("p") >= t
    pos = F.col("label") == 1

    def total(cond):
        return F.sum(F.when(cond, w).otherwise(0)).cast("bigint")

    return pred.groupBy(group).agg(total(yhat & pos).alias("tp"), total(yhat & ~pos).alias("fp"),
                                   total(~yhat & pos).alias("fn"), total(~yhat & ~pos).alias("tn"))


def rates(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """Accuracy, precision, recall, F1 and MCC in doubles; 0 on a zero denominator."""
    tp, fp, fn, tn = (c.cast("double") for c in (tp, fp, fn, tn))
    n = tp + fp + fn + tn
    mcc_den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return {
        "accuracy": _safe_div(tp + tn, n),
        "precision": _safe_div(tp, tp + fp),
        "recall": _safe_div(tp, tp + fn),
        "f1": _safe_div(2 * tp, 2 * tp + fp + fn),
        "mcc": F.when(mcc_den > 0, (tp * tn - fp * fn) / mcc_den).otherwise(F.lit(0.0)),
    }


def confusion_matrix(pred: DataFrame, threshold: float = 0.5,
                     group: str = "model_version") -> DataFrame:
    return confusion_counts(pred, threshold, group).select(group, "tp", "fp", "fn", "tn")


def _score_counts(pred: DataFrame, group: str) -> DataFrame:
    return (pred.groupBy(group, "p")
            .agg(F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
                 F.count(F.when(F.col("label") != 1, 1)).alias("neg")))


def roc_points(pred: DataFrame, group: str = "model_version") -> DataFrame:
    """One row per group and distinct score: cumulative counts at score >= p.

    Columns: group, p, pos, neg, tp (positives with score >= p), fp, n_pos,
    n_neg, point_no (1 for the highest score).
    """
    counts = _score_counts(pred, group).withColumn("one", F.lit(1).cast("long"))
    counts = counts.withColumn("neg_p", -F.col("p"))
    cum = running_totals(counts, [group], ["neg_p"], ["pos", "neg", "one"], prefix="cum_")
    totals = pred.groupBy(group).agg(F.count(F.when(F.col("label") == 1, 1)).alias("n_pos"),
                                     F.count(F.when(F.col("label") != 1, 1)).alias("n_neg"))
    return (cum.join(totals, group)
            .select(group, "p", "pos", "neg", F.col("cum_pos").alias("tp"),
                    F.col("cum_neg").alias("fp"), "n_pos", "n_neg",
                    F.col("cum_one").cast("int").alias("point_no")))


def roc_curve(pred: DataFrame, group: str = "model_version") -> DataFrame:
    """FPR and TPR at every distinct score, descending, after an origin point."""
    pts = roc_points(pred, group)
    curve = pts.select(group, "point_no", F.col("p").alias("threshold"),
                       _safe_div(F.col("fp"), F.col("n_neg")).alias("fpr"),
                       _safe_div(F.col("tp"), F.col("n_pos")).alias("tpr"))
    origin = pred.select(group).distinct().select(
        group, F.lit(0).alias("point_no"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(curve)


def roc_auc(pred: DataFrame, group: str = "model_version") -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half."""
    pts = roc_points(pred, group)
    below = F.col("n_neg") - F.col("fp")
    return (pts.groupBy(group)
            .agg(F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("wins"),
                 F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"))
            .select(group,
                    F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                           F.col("wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))
                    .alias("auc"),
                    F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint")))


def youden_threshold(pred: DataFrame, group: str = "model_version") -> DataFrame:
    """The score with the largest TPR - FPR; ties go to the highest score.

    J is compared exactly as tp * n_neg - fp * n_pos in integers.
    """
    pts = roc_points(pred, group)
    tpr = _safe_div(F.col("tp"), F.col("n_pos"))
    fpr = _safe_div(F.col("fp"), F.col("n_neg"))
    exact_j = (F.col("tp") * F.col("n_neg") - F.col("fp") * F.col("n_pos")).cast("decimal(38,0)")
    best = (pts.groupBy(group)
            .agg(F.max_by(F.struct(F.col("p").alias("threshold"), tpr.alias("tpr"),
                                   fpr.alias("fpr")),
                          F.struct(exact_j, F.col("p"))).alias("b")))
    return best.select(group, "b.threshold", "b.tpr", "b.fpr",
                       (F.col("b.tpr") - F.col("b.fpr")).alias("j"))


def brier_score(pred: DataFrame, group: str = "model_version") -> DataFrame:
    return pred.groupBy(group).agg(F.avg(F.pow(F.col("p") - F.col("label"), 2)).alias("brier"),
                                   F.count(F.lit(1)).alias("n"))


def binary_metrics(pred: DataFrame, group: str = "model_version") -> DataFrame:
    """Threshold metrics at 0.5 and at the Youden threshold, with AUC and Brier."""
    youden = youden_threshold(pred, group).select(group, F.col("threshold").alias("t_youden"))
    scored = pred.join(youden, group, "left")
    w_default = F.col("p") >= F.lit(0.5)
    w_youden = F.col("p") >= F.col("t_youden")
    pos = F.col("label") == 1

    def cnt(cond):
        return F.count(F.when(cond, 1))

    cm = scored.groupBy(group).agg(
        F.first("t_youden").alias("t_youden"),
        cnt(w_default & pos).alias("tp_d"), cnt(w_default & ~pos).alias("fp_d"),
        cnt(~w_default & pos).alias("fn_d"), cnt(~w_default & ~pos).alias("tn_d"),
        cnt(w_youden & pos).alias("tp_y"), cnt(w_youden & ~pos).alias("fp_y"),
        cnt(~w_youden & pos).alias("fn_y"), cnt(~w_youden & ~pos).alias("tn_y"))
    extra = roc_auc(pred, group).select(group, "auc").join(brier_score(pred, group), group)
    rows = []
    for kind, sfx, t in (("default", "d", F.lit(0.5)), ("youden", "y", F.col("t_youden"))):
        r = rates(*(F.col(f"{c}_{sfx}") for c in ("tp", "fp", "fn", "tn")))
        rows.append(cm.select(group, F.lit(kind).alias("threshold_kind"),
                              t.cast("double").alias("threshold"),
                              *[r[m].alias(m) for m in ("accuracy", "precision", "recall", "f1",
                                                        "mcc")]))
    out = rows[0].unionByName(rows[1])
    return out.join(extra, group).select(group, "threshold_kind", "threshold", "accuracy",
                                         "precision", "recall", "f1", "mcc", "auc", "brier")


def classification_report(pred: DataFrame, threshold: float = 0.5,
                          group: str = "model_version") -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    cm = confusion_counts(pred, threshold, group)
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    f1_1 = _safe_div(2 * tp, 2 * tp + fp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f1_0 = _safe_div(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    acc = _safe_div(tp + tn, n)

    def row(label, p, r, f, s):
        return cm.select(group, F.lit(label).alias("row_label"), p.alias("precision"),
                         r.alias("recall"), f.alias("f1"), s.cast("bigint").alias("support"))

    parts = [
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", _safe_div(p0 * s0 + p1 * s1, n), _safe_div(r0 * s0 + r1 * s1, n),
            _safe_div(f1_0 * s0 + f1_1 * s1, n), n),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def calibration_curve(pred: DataFrame, bins: int = 10, group: str = "model_version") -> DataFrame:
    """Mean score and positive share per right-closed equal-width bin on [0, 1]."""
    b = F.greatest(F.ceil(F.col("p") * float(bins)) - 1, F.lit(0)).cast("int")
    return (pred.groupBy(group, b.alias("bin"))
            .agg(F.avg("p").alias("mean_p"),
                 F.avg(F.when(F.col("label") == 1, 1.0).otherwise(0.0)).alias("frac_pos"),
                 F.count(F.lit(1)).alias("n")))


def score_histogram(pred: DataFrame, bins: int = 30, group: str = "model_version") -> DataFrame:
    """Per group and true class, counts in ``bins`` equal bins over the class's own range.

    The last bin is closed; a class whose scores are all equal uses the range
    [p - 0.5, p + 0.5]. Empty bins are listed with count 0.
    """
    keys = [group, "label"]
    rng = (pred.groupBy(*keys).agg(F.min("p").alias("lo0"), F.max("p").alias("hi0"))
           .withColumn("lo", F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5)
                       .otherwise(F.col("lo0")))
           .withColumn("hi", F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5)
                       .otherwise(F.col("hi0")))
           .withColumn("w", (F.col("hi") - F.col("lo")) / float(bins)))
    binned = (pred.join(rng, keys)
              .withColumn("bin", F.least(F.lit(bins - 1),
                                         F.floor((F.col("p") - F.col("lo")) / F.col("w")))
                          .cast("int"))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select(*keys, "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
                      .alias("bin"))
    return (grid.join(binned, [*keys, "bin"], "left")
            .select(group, F.col("label").cast("int"), "bin",
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


@F.pandas_udf(T.DoubleType())
def chi2_upper_tail_1dof(chi2: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return chi2.map(lambda x: float("nan") if x is None or pd.isna(x)
                    else math.erfc(math.sqrt(max(x, 0.0) / 2.0)))


def mcnemar(pred: DataFrame, version_a: str, version_b: str, threshold: float = 0.5,
            alpha: float = 0.05) -> DataFrame:
    """McNemar's test on students scored by both versions (continuity corrected)."""
    correct = ((F.col("p") >= threshold) == (F.col("label") == 1))
    both = (pred.where(F.col("model_version").isin(version_a, version_b))
            .groupBy("id_student")
            .agg(F.max(F.when(F.col("model_version") == version_a, correct)).alias("a"),
                 F.max(F.when(F.col("model_version") == version_b, correct)).alias("b"))
            .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    counts = both.agg(F.count(F.lit(1)).alias("n"),
                      F.count(F.when(F.col("a") & ~F.col("b"), 1)).alias("b_only"),
                      F.count(F.when(~F.col("a") & F.col("b"), 1)).alias("c_only"),
                      F.avg(F.col("a").cast("double")).alias("acc_a"),
                      F.avg(F.col("b").cast("double")).alias("acc_b"))
    disc = F.col("b_only") + F.col("c_only")
    chi2 = F.when(disc > 0, F.pow(F.abs(F.col("b_only") - F.col("c_only")) - 1, 2) / disc) \
        .otherwise(F.lit(0.0))
    out = counts.withColumn("chi2", chi2.cast("double"))
    out = out.withColumn("p_value", F.when(disc > 0, chi2_upper_tail_1dof(F.col("chi2")))
                         .otherwise(F.lit(1.0)))
    return out.select("n", "b_only", "c_only", "chi2", "p_value",
                      (F.col("p_value") < alpha).alias("significant"),
                      F.coalesce("acc_a", F.lit(0.0)).alias("acc_a"),
                      F.coalesce("acc_b", F.lit(0.0)).alias("acc_b"),
                      (F.coalesce("acc_b", F.lit(0.0)) - F.coalesce("acc_a", F.lit(0.0)))
                      .alias("acc_diff"))


BOOTSTRAP_METRICS = ["Accuracy", "Precision", "Recall", "F1", "ROC-AUC", "MCC"]


def _metric_columns(tp, fp, fn, tn, auc) -> list[Column]:
    r = rates(tp, fp, fn, tn)
    return [r["accuracy"], r["precision"], r["recall"], r["f1"], auc, r["mcc"]]


#: Scores are resampled in so many bins of equal width. Ties within one move an interval by less than 0.001.
SCORE_BINS = 4096
_RESAMPLES = 100


def _resample(cells: np.ndarray, n_resamples: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Metrics of resamples of ``(bin, predicted, label, count)`` cells in order of score; one-class ones are left out."""
    _, predicted, label, n = cells.T.astype(np.int64)
    drawn = rng.multinomial(n.sum(), n / n.sum(), n_resamples).astype(float)
    drawn = drawn[((drawn @ label) > 0) & ((drawn @ (1 - label)) > 0)]
    tp, fp = drawn @ (predicted * label), drawn @ (predicted * (1 - label))
    pos, neg = drawn @ label, drawn @ (1 - label)
    fn, tn = pos - tp, neg - fp
    edges = np.flatnonzero(np.concatenate(([True], np.any(cells[1:, :2] != cells[:-1, :2], axis=1))))
    ups = np.add.reduceat(drawn * label, edges, axis=1)
    downs = np.add.reduceat(drawn * (1 - label), edges, axis=1)
    wins = (ups * (downs.cumsum(axis=1) - 0.5 * downs)).sum(axis=1)

    def share(part, whole):
        return np.divide(part, whole, out=np.zeros_like(part), where=whole > 0)

    return {"Accuracy": (tp + tn) / (pos + neg), "Precision": share(tp, tp + fp), "Recall": tp / pos,
            "F1": share(2 * tp, 2 * tp + fp + fn), "ROC-AUC": wins / (pos * neg),
            "MCC": share(tp * tn - fp * fn, np.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)))}


def bootstrap_ci(pred: DataFrame, threshold: float = 0.5, n_resamples: int = 2000,
                 seed: int = 42, group: str = "model_version", level: float = 0.95) -> DataFrame:
    """Bootstrap percentile intervals of six metrics per group.

    Rows with the same label and score are alike to every metric, so a resample draws
    how often each of these kinds occurs: the counts by score bin and label are drawn
    from one multinomial distribution. The work does not depend on the number of rows.
    Resamples with a single class are skipped.
    """
    lo_q, hi_q = (1 - level) / 2, 1 - (1 - level) / 2
    pos = F.col("label") == 1
    yhat = F.col("p") >= threshold
    cells = pred.groupBy(group, F.floor(F.col("p") * SCORE_BINS).alias("bin"), yhat.cast("long").alias("predicted"),
                         pos.cast("long").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    gathered = (cells.groupBy(group).agg(F.sort_array(F.collect_list(F.array("bin", "predicted", "label", "n"))).alias("cells"))
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit((n_resamples - 1) // _RESAMPLES))))
                .withColumn("draw", F.xxhash64(F.lit(seed), group, "part")).repartition(group, "part"))
    kind = pred.schema[group].dataType.simpleString()

    def resample(batches):
        for batch in batches:
            for name, cells, part, draw in batch.itertuples(index=False):
                size = min(_RESAMPLES, n_resamples - part * _RESAMPLES)
                found = _resample(np.stack(cells), size, np.random.default_rng(draw % (1 << 63)))
                for metric, values in found.items():
                    yield pd.DataFrame({group: name, "metric": metric, "value": values})

    bounds = (gathered.mapInPandas(resample, f"{group} {kind}, metric string, value double").groupBy(group, "metric")
              .agg(F.percentile("value", F.array(F.lit(lo_q), F.lit(hi_q))).alias("q"))
              .select(group, "metric", F.col("q")[0].alias("lower"), F.col("q")[1].alias("upper")))
    cm = pred.groupBy(group).agg(
        F.count(F.when(yhat & pos, 1)).alias("tp"), F.count(F.when(yhat & ~pos, 1)).alias("fp"),
        F.count(F.when(~yhat & pos, 1)).alias("fn"), F.count(F.when(~yhat & ~pos, 1)).alias("tn"))
    full = cm.join(roc_auc(pred, group).select(group, "auc"), group)
    est_vals = _metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"), F.col("auc"))
    est = full.select(group, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), v.cast("double").alias("estimate"))
        for m, v in zip(BOOTSTRAP_METRICS, est_vals)])).alias("m")).select(group, "m.*")
    return (est.join(bounds, [group, "metric"], "left")
            .select(group, "metric", "estimate", "lower", "upper"))
