"""Serving: score scoring requests and uploaded feature files with a saved bundle.

A served record carries the stacked probability (rounded half-even to four
decimals), the risk label and confidence band against the bundle's
threshold, and the ten largest attributions of the first base learner.
Probability and attributions come from the same scaled rows in one pass:
the stacked probability rides along as a key of the attribution batches,
so no join is needed to put them back together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrisk.functions.stats import exact_medians, fill_with
from learnrisk.operators import requests as rq
from learnrisk.operators import sequences as sq
from learnrisk.operators.activity import activity_features
from learnrisk.operators.assessment import assessment_features
from learnrisk.operators.features import enriched_log, merge_features, submissions_with_due
from learnrisk.operators.labels import profile_features, student_labels
from learnrisk.operators.predictions import (confidence, direction, ranked_attributions,
                                             risk_label)
from learnrisk.operators.sampling import apply_scaler
from learnrisk.plans import models
from learnrisk.plans import sequence_model as seqm
from learnrisk.plans.attributions import as_attribution_structs, attribution_arrays
from learnrisk.schema import MODEL_FEATURES, MODEL_FEATURES_WITH_SEQUENCE, SEQUENCE_FEATURE
from learnrisk.sources import uploads as up
from learnrisk.sources.tables import stored

SERVED_COLUMNS = ["stressProb", "riskLabel", "riskThreshold", "confidence", "topFeatures",
                  "nInteractions", "processedAt"]


def served_records(stack: models.Stack, rows: DataFrame, keys: list[str],
                   bundle_path: str | None = None, k: int = 10) -> DataFrame:
    """Score feature rows (``keys`` plus the model's columns) into served records.

    Missing feature values are scored as 0, as the serving side fills them.
    """
    cols = stack.cols
    filled = rows.select(*keys, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                  for c in cols])
    scaled = apply_scaler(filled, stack.scaler)
    base = stack.base_probabilities(scaled)
    stacked = models.positive_probability(stack.stacker, base, ["p_boosted_a", "p_boosted_b"])
    first = next(iter(stack.learners))
    arrays = attribution_arrays(stacked.select(*keys, "p", *cols), stack.learners[first], cols,
                                [*keys, "p"])
    values = F.array(*[F.lit(None).cast("double")] * len(cols))
    top = F.transform(
        ranked_attributions(as_attribution_structs(F.col("contributions"), values, cols), k),
        lambda e: F.struct(e["feature"].alias("feature"), e["shap"].alias("SHAPValue"),
                           direction(e["shap"]).alias("direction")))
    t = F.lit(float(stack.threshold))
    return arrays.select(
        *keys,
        F.bround("p", 4).alias("stressProb"),
        risk_label(F.col("p"), t).alias("riskLabel"),
        t.alias("riskThreshold"),
        confidence(F.col("p"), t).alias("confidence"),
        top.alias("topFeatures"))


def request_rows(valid: DataFrame, extra: dict) -> DataFrame:
    """Model inputs of valid requests: the 37 features plus LSTM_prob, and nInteractions."""
    feats = rq.request_features(valid)
    net = extra.get("sequence")
    if net is not None:
        seqs = rq.request_sequences(valid)
        seqs = (sq.normalize_sequences(seqs, net["channel_stats"]) if net.get("channel_stats")
                else sq.self_normalize_sequences(seqs))
        scores = seqm.sequence_score(net, seqs, key="request_id")
        feats = feats.join(scores, "request_id", "left")
    else:
        feats = feats.withColumn(SEQUENCE_FEATURE, F.lit(0.0))
    meta = valid.select("request_id", "studentId",
                        F.coalesce(F.size("VLELogs"), F.lit(0)).cast("int").alias("nInteractions"))
    return meta.join(feats, "request_id")


def score_valid_requests(stack: models.Stack, extra: dict, valid: DataFrame,
                         bundle_path: str | None = None) -> DataFrame:
    """Served records of already validated, distinct requests."""
    rows = request_rows(valid, extra)
    out = served_records(stack, rows, ["request_id", "studentId", "nInteractions"], bundle_path)
    return out.select("request_id", "studentId", *SERVED_COLUMNS[:5], "nInteractions",
                      F.current_timestamp().alias("processedAt"))


def quarantine(invalid: DataFrame) -> DataFrame:
    return invalid.select("request_id", "received_at", "reasons")


def score_requests(stack: models.Stack, extra: dict, requests: DataFrame,
                   bundle_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(one served record per distinct valid request_id, invalid requests with reasons)."""
    valid, invalid = rq.split_valid(rq.distinct_requests(requests))
    return score_valid_requests(stack, extra, valid, bundle_path), quarantine(invalid)


def score_uploads(stack: models.Stack, uploads: DataFrame,
                  bundle_path: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(served record per data line, per-upload totals, rejected uploads with reason)."""
    parsed, rejected = up.parse_feature_uploads(uploads)
    aligned = up.align_features(parsed)
    cols = MODEL_FEATURES_WITH_SEQUENCE
    rows = aligned.select("upload_id", "line_no", "studentId",
                          *[F.col("x")[i].alias(c) for i, c in enumerate(cols)])
    records = served_records(stack, rows, ["upload_id", "line_no", "studentId"], bundle_path)
    records = records.select("upload_id", "line_no", "studentId", *SERVED_COLUMNS[:5],
                             F.lit(0).cast("int").alias("nInteractions"),
                             F.current_timestamp().alias("processedAt"))
    counts = (records.groupBy("upload_id")
              .agg(F.count(F.lit(1)).alias("total"),
                   F.count(F.when(F.col("riskLabel") == "High Risk", 1)).alias("highRiskCount")))
    accepted = up.check_uploads(uploads).where(F.col("accepted")).select("upload_id")
    totals = (accepted.join(counts, "upload_id", "left")
              .select("upload_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("total", "highRiskCount")])
              .withColumn("lowRiskCount", F.col("total") - F.col("highRiskCount")))
    return records, totals, rejected


ENROLMENT = ["id_student", "code_module", "code_presentation"]


def score_enrolments(stack: models.Stack, extra: dict, tables: dict[str, DataFrame], work: str) -> DataFrame:
    """The risk of every distinct enrolment, whatever its final result; ``work`` is a new folder for tables.

    Profile codes come from the bundle's vocabulary. What is not known of a student is
    filled as for training: with the medians of the labelled feature rows, and the median
    sequence score of all students with activity.
    """
    info, log, vocab = tables["student_info"], enriched_log(tables), extra["vocabulary"]
    activity = stored(activity_features(log), f"{work}/activity")
    assessment = stored(assessment_features(submissions_with_due(tables)), f"{work}/assessment")
    known = merge_features(student_labels(info), activity, assessment, profile_features(info, vocab))
    medians = exact_medians(stored(known, f"{work}/labelled"), MODEL_FEATURES)
    rows = (profile_features(info.dropDuplicates(ENROLMENT), vocab, tuple(ENROLMENT))
            .join(activity, "id_student", "left").join(assessment, "id_student", "left")
            .select(*ENROLMENT, *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES]))
    net = extra["sequence"]
    sequences = sq.normalize_sequences(sq.build_sequences(log, vocab), net["channel_stats"])
    scores = stored(seqm.sequence_score(net, sequences), f"{work}/sequence_scores")
    medians |= exact_medians(scores, [SEQUENCE_FEATURE])
    rows = fill_with(rows.join(scores.select("id_student", SEQUENCE_FEATURE), "id_student", "left"), medians)
    return served_records(stack, rows, ENROLMENT).select(*ENROLMENT, *SERVED_COLUMNS[:5])


def bundle_for(spark: SparkSession, data_dir: str):
    """The bundle trained on the learning tables in ``data_dir`` (trained on first use)."""
    from learnrisk.plans import training as tr
    return tr.trained_bundle(spark, data_dir)
