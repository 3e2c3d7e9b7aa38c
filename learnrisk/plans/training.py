"""Training the risk model end to end, and the jobs built on a trained bundle.

Students are split once (stratified, by student), so no student's
enrolment rows sit on both sides. The sequence model is trained on the
training students and validated on the held-out ones; its probability
becomes feature ``LSTM_prob``. Training rows are oversampled and then
scaled (the scaler is fitted on them), the stacked ensemble is fitted, and
the decision threshold is tuned on the held-out rows. The bundle stores the
ensemble, scaler, sequence network with its channel statistics, the
activity vocabulary and the threshold.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrisk.functions.metrics import youden_threshold
from learnrisk.functions.stats import exact_medians
from learnrisk.operators import sequences as sq
from learnrisk.operators.features import build_training_features, enriched_log, vocabulary
from learnrisk.operators.labels import student_labels
from learnrisk.operators.sampling import (apply_scaler, class_weights, fit_scaler, scaler_params,
                                          stratified_folds, stratified_split)
from learnrisk.operators.smote import smote
from learnrisk.plans import models
from learnrisk.plans import sequence_model as seqm
from learnrisk.schema import LEARNING_TABLES, MODEL_FEATURES_WITH_SEQUENCE, SEQUENCE_FEATURE
from learnrisk.session import checkpoint_root, path_exists, scratch_path
from learnrisk.sources.tables import load_tables, table_path

SEQUENCE_EPOCHS = 30


@dataclass
class Prepared:
    labels: DataFrame
    split: DataFrame
    features: DataFrame | None = None      # labelled feature rows with ``split``
    sequences: DataFrame | None = None     # raw sequences of labelled students, with label and split
    vocabulary: DataFrame | None = None


def prepare(spark: SparkSession, data_dir: str, out_root: str, seed: int = 42,
            features: bool = True, sequences: bool = True) -> Prepared:
    """Feature table and sequences, as far as wanted, with the student split stored beside them."""
    t = load_tables(spark, data_dir)
    labels = student_labels(t["student_info"])
    split = stratified_split(labels, seed=seed)
    split.write.mode("overwrite").parquet(f"{out_root}/split")
    split = spark.read.parquet(f"{out_root}/split")
    out = Prepared(labels, split)
    if features:
        feature_table(spark, data_dir).join(split.select("id_student", "split"), "id_student") \
            .write.mode("overwrite").parquet(f"{out_root}/features")
        out.features = spark.read.parquet(f"{out_root}/features")
    if not sequences:
        return out
    log = enriched_log(t)
    vocab = vocabulary(t, log)
    vocab.write.mode("overwrite").parquet(f"{out_root}/vocabulary")
    out.vocabulary = spark.read.parquet(f"{out_root}/vocabulary")
    seqs = sq.labelled_sequences(sq.build_sequences(log, out.vocabulary), labels) \
        .join(split.select("id_student", "split"), "id_student")
    seqs.write.mode("overwrite").parquet(f"{out_root}/sequences")
    out.sequences = spark.read.parquet(f"{out_root}/sequences")
    return out


def train_sequence_network(p: Prepared, epochs: int = SEQUENCE_EPOCHS, **kw):
    """Channel statistics from training students; network validated on held-out students."""
    train = p.sequences.where(F.col("split") == "train")
    stats = sq.stats_rows(sq.channel_stats(train))
    normed = sq.normalize_sequences(p.sequences, stats)
    weights = {r["stress_label"]: r["weight"] for r in class_weights(train).collect()}
    net, history = seqm.fit_sequence_model(
        normed.where(F.col("split") == "train"), normed.where(F.col("split") == "test"),
        (weights.get(0, 1.0), weights.get(1, 1.0)), epochs=epochs, **kw)
    net["channel_stats"] = stats
    return net, history, normed


def attach_sequence_score(features: DataFrame, scores: DataFrame,
                          missing: str = "drop") -> DataFrame:
    """Add LSTM_prob; drop rows without a score, or fill the exact median of the scored rows."""
    joined = features.join(scores.select("id_student", SEQUENCE_FEATURE), "id_student", "left")
    if missing == "drop":
        return joined.where(F.col(SEQUENCE_FEATURE).isNotNull())
    if missing != "median":
        raise ValueError("missing must be 'drop' or 'median'")
    med = exact_medians(joined, [SEQUENCE_FEATURE])[SEQUENCE_FEATURE]
    return joined.withColumn(SEQUENCE_FEATURE, F.coalesce(F.col(SEQUENCE_FEATURE),
                                                          F.lit(med if med is not None else 0.0)))


def oversampled_scaled(train_rows: DataFrame, cols: list[str], exact: bool = True):
    """SMOTE on the training rows, then a scaler fitted on the result."""
    balanced = smote(train_rows.select("id_student", "stress_label", *cols), cols, exact=exact)
    balanced = balanced.checkpoint()
    params = scaler_params(fit_scaler(balanced, cols))
    return apply_scaler(balanced, params), params


def train_risk_model(spark: SparkSession, data_dir: str, bundle_path: str,
                     preset: str | dict = "stack", sequence_epochs: int = SEQUENCE_EPOCHS,
                     sequence_kw: dict | None = None, seed: int = 42) -> DataFrame:
    """Train everything, write the bundle, return held-out predictions."""
    work = scratch_path(spark, "training")
    p = prepare(spark, data_dir, work, seed)
    net, history = trained_network(spark, data_dir, p, sequence_epochs, **(sequence_kw or {}))
    normed = sq.normalize_sequences(p.sequences, net["channel_stats"])
    scores = seqm.sequence_score(net, normed)
    scores.write.mode("overwrite").parquet(f"{work}/sequence_scores")
    scores = spark.read.parquet(f"{work}/sequence_scores")
    rows = attach_sequence_score(p.features, scores, "drop")
    cols = MODEL_FEATURES_WITH_SEQUENCE
    train_scaled, params = oversampled_scaled(rows.where(F.col("split") == "train"), cols)
    folds = stratified_folds(p.labels.join(p.split.where(F.col("split") == "train")
                                           .select("id_student"), "id_student"), seed=seed)
    stack = models.fit_stack(train_scaled, folds, cols, preset)
    stack.scaler = params
    held = rows.where(F.col("split") == "test")
    scored = stack.predict(held).select("id_student", "stress_label", "p")
    scored.write.mode("overwrite").parquet(f"{work}/held_out")
    scored = spark.read.parquet(f"{work}/held_out")
    t = youden_threshold(scored.withColumn("model_version", F.lit("m"))
                         .withColumn("label", F.col("stress_label"))).first()["threshold"]
    threshold = min(max(float(t), 1e-6), 1 - 1e-6)
    stack.threshold = threshold
    models.save_bundle(spark, stack, bundle_path, vocabulary=p.vocabulary, sequence=net)
    spark.createDataFrame(history, seqm.HISTORY_SCHEMA).write.mode("overwrite") \
        .parquet(f"{bundle_path}/sequence_history")
    scored.write.mode("overwrite").parquet(f"{bundle_path}/held_out")
    return scored.select("id_student", F.col("stress_label").cast("int"), "p",
                         (F.col("p") >= threshold).cast("int").alias("predicted"),
                         F.lit(threshold).alias("threshold"))


def _state_of(spark: SparkSession, data_dir: str) -> str:
    """A fingerprint of the learning tables' files: it changes when any is added or rewritten."""
    seen = []
    for name in LEARNING_TABLES:
        files = spark.read.parquet(table_path(data_dir, name)).select(
            "_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        seen.append(tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()))
    return str(seen)


def model_location(spark: SparkSession, data_dir: str, kind: str, **settings) -> str:
    """Where a model trained on these tables with these settings is kept, below the checkpoint folder."""
    key = json.dumps([data_dir.rstrip("/"), _state_of(spark, data_dir), settings], sort_keys=True)
    return f"{checkpoint_root(spark)}/{kind}/{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training feature rows of ``data_dir``, built once per state of the tables and kept like a model."""
    path = model_location(spark, data_dir, "feature-tables")
    if not path_exists(spark, f"{path}/features/_SUCCESS"):
        build_training_features(load_tables(spark, data_dir), out_path=path)
    return spark.read.parquet(f"{path}/features")


def trained_network(spark: SparkSession, data_dir: str, prepared: Prepared | None = None,
                    epochs: int = SEQUENCE_EPOCHS, **kw):
    """The sequence network trained on ``data_dir`` (kept below the checkpoint folder)."""
    path = model_location(spark, data_dir, "networks", epochs=epochs, **kw)
    if path_exists(spark, f"{path}/history/_SUCCESS"):
        hist = [(r["epoch"], r["train_loss"], r["val_accuracy"], r["best"])
                for r in spark.read.parquet(f"{path}/history").orderBy("epoch").collect()]
        return seqm.load_network(spark, path), hist
    p = prepared or prepare(spark, data_dir, scratch_path(spark, "network-data"), features=False)
    net, history, _ = train_sequence_network(p, epochs, **kw)
    seqm.save_network(spark, net, path)
    spark.createDataFrame(history, seqm.HISTORY_SCHEMA).write.mode("overwrite") \
        .parquet(f"{path}/history")
    return net, history


def cross_fitted_scores(p: Prepared, folds: DataFrame, epochs: int = SEQUENCE_EPOCHS, **kw) -> DataFrame:
    """LSTM_prob of every student by a network that was neither trained nor chosen on its fold.

    One network is trained for each fold. The next fold picks its best epoch.
    """
    sequences = p.sequences.drop("split").join(folds.select("id_student", "fold"), "id_student").checkpoint()
    k = 1 + sequences.agg(F.max("fold")).first()[0]

    def unseen(fold: int) -> DataFrame:
        role = F.when(F.col("fold") == fold, "unseen").when(F.col("fold") == (fold + 1) % k, "test").otherwise("train")
        marked = replace(p, sequences=sequences.withColumn("split", role))
        net, _, normed = train_sequence_network(marked, epochs, **kw)
        return seqm.sequence_score(net, normed.where(F.col("split") == "unseen"))

    return reduce(DataFrame.unionByName, models.parallel([lambda f=f: unseen(f) for f in range(k)]))


def trained_bundle(spark: SparkSession, data_dir: str, **kw):
    """Load the bundle trained on ``data_dir``, training and saving it first if absent."""
    path = model_location(spark, data_dir, "bundles", **kw)
    if not path_exists(spark, f"{path}/held_out/_SUCCESS"):
        train_risk_model(spark, data_dir, path, **kw)
    return models.load_bundle(spark, path) + (path,)


def scoring_features(spark: SparkSession, data_dir: str, stack: models.Stack,
                     extra: dict) -> DataFrame:
    """Feature rows with LSTM_prob from the bundle's network ('median' for the rest)."""
    feats = feature_table(spark, data_dir)
    net = extra.get("sequence")
    if net is None:
        return feats.withColumn(SEQUENCE_FEATURE, F.lit(0.0))
    t = load_tables(spark, data_dir)
    log = enriched_log(t)
    vocab = extra.get("vocabulary")
    if vocab is None:
        vocab = vocabulary(t, log)
    seqs = sq.build_sequences(log, vocab)
    seqs = sq.normalize_sequences(seqs, net["channel_stats"]) if net.get("channel_stats") \
        else sq.self_normalize_sequences(seqs)
    return attach_sequence_score(feats, seqm.sequence_score(net, seqs).checkpoint(), "median")


def add_row_numbers(df: DataFrame, cols: list[str]) -> DataFrame:
    from learnrisk.functions.ranking import row_ranks
    keyed = df.withColumn("__h", F.xxhash64("id_student", *cols))
    return row_ranks(keyed, [], ["id_student", "__h"], out="row_no").drop("__h")

