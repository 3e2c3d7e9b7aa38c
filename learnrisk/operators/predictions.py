"""Served predictions: latest score per student, labels, bands and explanations.

A prediction row carries its whole attribution array (one entry per model
feature), so ranking features within a prediction is array work inside the
row and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_predictions(prediction_log: DataFrame, labels: DataFrame, explained: bool = True) -> DataFrame:
    """Each student's latest non-null prediction per model version, with the true label.

    ``max_by`` keeps the row with the greatest ``(scored_at, prediction_id)``
    and aggregates partially before the shuffle, so a student scored many
    times sends one row per partition. Columns: model_version, id_student,
    prediction_id, scored_at, p, served_threshold, label, base_value,
    attributions. Without ``explained`` the last two are left out, and so is their
    way through the shuffle.
    """
    rows = prediction_log.where(F.col("stress_prob").isNotNull())
    explanation = ["base_value", "attributions"] if explained else []
    payload = F.struct("prediction_id", "scored_at", "stress_prob", "risk_threshold", *explanation)
    latest = (rows.groupBy("model_version", "id_student")
              .agg(F.max_by(payload, F.struct("scored_at", "prediction_id")).alias("r")))
    return (latest.join(labels.select("id_student", F.col("stress_label").alias("label")),
                        "id_student", "inner")
            .select("model_version", "id_student", "r.prediction_id", "r.scored_at",
                    F.col("r.stress_prob").alias("p"),
                    F.col("r.risk_threshold").alias("served_threshold"),
                    F.col("label").cast("int").alias("label"),
                    *[f"r.{c}" for c in explanation]))


def check_threshold(t: float) -> float:
    if not (0.0 < float(t) < 1.0):
        raise ValueError(f"threshold must lie strictly between 0 and 1, got {t}")
    return float(t)


def risk_label(p: Column, t: Column) -> Column:
    return F.when(p >= t, F.lit("High Risk")).otherwise(F.lit("Low Risk"))


def confidence(p: Column, t: Column) -> Column:
    """'High' beyond 0.30 from the threshold, 'Medium' beyond 0.15, else 'Low'."""
    d = F.abs(p - t)
    return (F.when(d > F.lit(0.30), F.lit("High"))
            .when(d > F.lit(0.15), F.lit("Medium")).otherwise(F.lit("Low")))


def risk_labels(latest: DataFrame, threshold: float = 0.5) -> DataFrame:
    t = F.lit(check_threshold(threshold))
    return latest.select("model_version", "id_student",
                         F.bround("p", 4).alias("stress_prob"),
                         risk_label(F.col("p"), t).alias("risk_label"),
                         t.alias("risk_threshold"))


def confidence_bands(latest: DataFrame, threshold: float = 0.5) -> DataFrame:
    t = F.lit(float(threshold))
    return latest.select("model_version", "id_student", "p",
                         confidence(F.col("p"), t).alias("confidence"))


def risk_summary(latest: DataFrame, threshold: float = 0.5,
                 group: str = "model_version") -> DataFrame:
    t = F.lit(float(threshold))
    return (latest.groupBy(group)
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count(F.when(F.col("p") >= t, 1)).alias("high_risk"))
            .withColumn("low_risk", F.col("total") - F.col("high_risk")))


def ranked_attributions(attributions: Column, k: int | None = None) -> Column:
    """Attribution entries sorted by |shap| descending, ties by feature name.

    Returns an array of ``struct(feature, shap)``; entries with a null
    contribution sort last.
    """
    keyed = F.transform(attributions, lambda a: F.struct(
        F.when(a["shap"].isNull(), 1).otherwise(0).alias("nul"),
        (-F.abs(a["shap"])).alias("neg_abs"),
        a["feature"].alias("feature"),
        a["shap"].alias("shap")))
    ordered = F.transform(F.sort_array(keyed), lambda x: F.struct(
        x["feature"].alias("feature"), x["shap"].alias("shap")))
    return F.slice(ordered, 1, k) if k is not None else ordered


def direction(shap: Column) -> Column:
    return F.when(shap > 0, F.lit("Increases Risk")).otherwise(F.lit("Decreases Risk"))


def top_features(latest: DataFrame, k: int = 10,
                 keys: tuple[str, ...] = ("model_version", "id_student")) -> DataFrame:
    """The k largest absolute attributions of each prediction, ranked 1..k."""
    top = latest.select(*keys, F.posexplode(ranked_attributions(F.col("attributions"), k))
                        .alias("pos", "e"))
    return top.select(*keys, (F.col("pos") + 1).cast("int").alias("rank"),
                      F.col("e.feature").alias("feature"), F.col("e.shap").alias("shap"),
                      direction(F.col("e.shap")).alias("direction"))


def extreme_cases(latest: DataFrame, k: int = 3) -> DataFrame:
    """The k highest and k lowest scored students per model version.

    ``row_number() <= k`` lets Spark keep only k rows per version and
    partition before the shuffle (a partial window group limit).
    """
    high_w = Window.partitionBy("model_version").orderBy(F.desc("p"), F.asc("id_student"))
    low_w = Window.partitionBy("model_version").orderBy(F.asc("p"), F.asc("id_student"))
    cols = ["model_version", "id_student", "p", "label"]
    high = (latest.select(*cols).withColumn("rank", F.row_number().over(high_w))
            .where(F.col("rank") <= k).withColumn("tag", F.lit("HighRisk")))
    low = (latest.select(*cols).withColumn("rank", F.row_number().over(low_w))
           .where(F.col("rank") <= k).withColumn("tag", F.lit("LowRisk")))
    return (high.unionByName(low)
            .select("model_version", "tag", F.col("rank").cast("int"), "id_student", "p",
                    "label"))


def global_importance(latest: DataFrame, k: int = 20) -> DataFrame:
    """Features ranked by mean |attribution| per model version."""
    entries = latest.select("model_version", F.explode("attributions").alias("a"))
    means = (entries.groupBy("model_version", F.col("a.feature").alias("feature"))
             .agg(F.avg(F.abs(F.col("a.shap"))).alias("mean_abs_shap")))
    w = Window.partitionBy("model_version").orderBy(F.desc("mean_abs_shap"), F.asc("feature"))
    return (means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("model_version", F.col("rank").cast("int"), "feature", "mean_abs_shap"))


def waterfall(latest: DataFrame, cases: DataFrame, steps: int = 12) -> DataFrame:
    """Base value, the largest attributions and the remainder as cumulative steps.

    Positions 1..steps-1 are the largest |shap| entries; the last position
    sums the rest under the feature name 'N other features'.
    """
    head = steps - 1
    picked = cases.join(latest.select("model_version", "id_student", "base_value",
                                      "attributions"),
                        ["model_version", "id_student"], "inner")
    ordered = ranked_attributions(F.col("attributions"))
    rest = F.slice(ordered, steps, F.greatest(F.size(ordered) - head, F.lit(0)))
    other = F.struct(
        F.concat(F.greatest(F.size(ordered) - head, F.lit(0)).cast("string"),
                 F.lit(" other features")).alias("feature"),
        F.aggregate(rest, F.lit(0.0), lambda acc, x: acc + F.coalesce(x["shap"], F.lit(0.0)))
        .alias("shap"))
    items = F.concat(F.slice(ordered, 1, head), F.array(other))
    exploded = picked.select("model_version", "tag", "rank", "base_value",
                             F.posexplode(items).alias("pos", "e"))
    running = (Window.partitionBy("model_version", "tag", "rank").orderBy("pos")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return exploded.select(
        "model_version", "tag", "rank", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.feature").alias("feature"), F.col("e.shap").alias("shap"), "base_value",
        (F.col("base_value") + F.sum(F.coalesce(F.col("e.shap"), F.lit(0.0))).over(running))
        .alias("cumulative"))


def risk_report(latest: DataFrame, k: int = 10) -> DataFrame:
    """Served-style record per prediction at its own served threshold."""
    t = F.col("served_threshold")
    top = F.transform(ranked_attributions(F.col("attributions"), k), lambda e: F.struct(
        e["feature"].alias("feature"), e["shap"].alias("shap"),
        direction(e["shap"]).alias("direction")))
    return latest.select("model_version", "id_student",
                         F.bround("p", 4).alias("stress_prob"),
                         risk_label(F.col("p"), t).alias("risk_label"),
                         confidence(F.col("p"), t).alias("confidence"),
                         top.alias("top_features"))


GROUP_ATTRIBUTES = ["gender", "age_band", "highest_education", "imd_band", "region", "disability"]


def group_error_rates(latest: DataFrame, info: DataFrame, attributes: list[str] = GROUP_ATTRIBUTES) -> DataFrame:
    """How often each group of students is flagged, by whether they really were at risk.

    Flagged is a score at or above the threshold served with it. A student is in a group
    for each distinct value of an attribute in their enrolments, null being 'nan'. A rate
    over nobody is 0.
    """
    def named(attribute: str) -> Column:
        return F.transform(attribute, lambda v: F.struct(F.lit(attribute).alias("attribute"), v.alias("group_value")))

    # One row for each student, so that the predictions meet every attribute in one join.
    values = info.groupBy("id_student").agg(*[
        F.collect_set(F.coalesce(F.col(a).cast("string"), F.lit("nan"))).alias(a) for a in attributes])
    groups = values.select("id_student", F.flatten(F.array(*map(named, attributes))).alias("groups"))
    flagged, at_risk = F.col("p") >= F.col("served_threshold"), F.col("label") == 1
    counts = (latest.select("model_version", "id_student", flagged.alias("flagged"), at_risk.alias("at_risk"))
              .join(groups, "id_student").select("*", F.inline("groups"))
              .groupBy("model_version", "attribute", "group_value")
              .agg(F.count(F.lit(1)).alias("n_students"), F.count_if("at_risk").alias("n_at_risk"),
                   F.count_if("flagged").alias("n_flagged"), F.count_if(F.col("flagged") & F.col("at_risk")).alias("hits")))

    def rate(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    n, risk, flags, hits = (F.col(c) for c in ("n_students", "n_at_risk", "n_flagged", "hits"))
    return counts.select("model_version", "attribute", "group_value", n, risk, flags, (flags / n).alias("flagged_share"),
                         rate(hits, risk).alias("true_positive_rate"),
                         rate(flags - hits, n - risk).alias("false_positive_rate"))
