"""Boosted-tree learners, the stacked ensemble and the model bundle.

Each learner is fitted by histogram boosting in one task, on a sample of
bounded size; the stack feeds the two learners' out-of-fold probabilities to
an L2 logistic model. Independent fits (folds, learners) are submitted from a
thread pool, so their tasks run side by side. Only model parameters and
summary statistics reach the driver, and all rows are scored on the executors.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrisk.functions.boosting import BoostedTrees, fit_trees
from learnrisk.functions.hashing import uniform
from learnrisk.operators.sampling import apply_scaler
from learnrisk.session import path_exists

# Boosting presets: trees, depth, learning rate, row and feature sampling.
PRESETS = {
    "stack": {"maxIter": 500, "maxDepth": 6, "stepSize": 0.05, "subsamplingRate": 0.8,
              "featureShare": 0.8},
    "cv": {"maxIter": 300, "maxDepth": 5, "stepSize": 0.1},
    "diag": {"maxIter": 200, "maxDepth": 5, "stepSize": 0.1},
    "warning": {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "subsamplingRate": 0.8, "featureShare": 0.5},
}

# The two base learners differ in seed and in how finely features are binned.
LEARNERS = {"boosted_a": {"seed": 42, "maxBins": 32}, "boosted_b": {"seed": 7, "maxBins": 64}}

#: Fits submitted at once. Each is one task, so this many cores can be busy with a study.
FIT_THREADS = 32

#: Labelled rows that one learner is fitted on, about; more are sampled by a seeded hash.
FIT_ROWS = 50_000

_TREES = "number int, feature array<int>, threshold array<double>, value array<double>, cover array<double>"


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)


def fit_boosted(train: DataFrame, cols: list[str], preset: str | dict = "stack",
                learner: str = "boosted_a", label: str = "stress_label", all_rows: bool = False) -> BoostedTrees:
    """Fit one boosted-tree classifier on ``cols`` with a named preset, on a bounded sample.

    With ``all_rows`` nothing is sampled, for studies of how the number of rows matters:
    the rows are dealt into shards of about the sample's size, and the learner is the
    mean, in log odds, of one fitted on each. No task holds more than a shard.
    """
    params = dict(PRESETS[preset]) if isinstance(preset, str) else dict(preset)
    params.update(LEARNERS[learner])
    rows = train.select(*[F.col(c).cast("double") for c in cols], F.col(label).cast("double").alias("__y"))
    shards = max(1, -(-rows.count() // FIT_ROWS))
    if shards > 1 and not all_rows:
        rows = rows.where(uniform(params["seed"], *[F.col(c) for c in rows.columns]) < 1 / shards)
        shards = 1

    def fit(batches):
        batches = list(batches)
        if not batches and shards > 1:
            return
        data = pd.concat(batches).fillna(0.0).to_numpy() if batches else np.empty((0, len(cols) + 1))
        data = data[np.lexsort(data.T)]  # the same rows give the same model in any order
        trees = fit_trees(data[:, :-1], data[:, -1], params["maxIter"], params["maxDepth"], params["stepSize"],
                          params.get("subsamplingRate", 1.0), params.get("featureShare", 1.0),
                          params["maxBins"], params["seed"])
        yield _trees_frame(trees)

    trees = _trees(rows.repartition(shards).mapInPandas(fit, _TREES).toPandas())
    trees.value /= max(1, len(trees.value) // max(1, params["maxIter"]))
    return trees


def _trees_frame(trees: BoostedTrees) -> pd.DataFrame:
    """A row per tree."""
    return pd.DataFrame({"number": range(len(trees.value)), **{
        k: list(getattr(trees, k)) for k in ("feature", "threshold", "value", "cover")}})


def _trees(rows: pd.DataFrame) -> BoostedTrees:
    rows = rows.sort_values("number")
    return BoostedTrees(*[np.stack(rows[k].to_numpy()) for k in ("feature", "threshold", "value", "cover")])


def save_trees(spark: SparkSession, trees: BoostedTrees, path: str) -> None:
    arrays = [getattr(trees, k).tolist() for k in ("feature", "threshold", "value", "cover")]
    rows = list(zip(range(len(trees.value)), *arrays))
    spark.createDataFrame(rows, _TREES).coalesce(1).write.mode("overwrite").parquet(path)


def load_trees(spark: SparkSession, path: str) -> BoostedTrees:
    return _trees(spark.read.parquet(path).toPandas())


def positive_probability(model, df: DataFrame, cols: list[str], out: str = "p") -> DataFrame:
    """Add P(class 1) of boosted trees or a fitted MLlib classifier as column ``out``."""
    if isinstance(model, BoostedTrees):
        arrays = df.sparkSession.sparkContext.broadcast((model.feature, model.threshold, model.value, model.cover))

        @F.pandas_udf("double")
        def probability(rows: pd.Series) -> pd.Series:
            x = np.nan_to_num(np.stack(rows.to_numpy()).astype(float)) if len(rows) else np.empty((0, len(cols)))
            return pd.Series(BoostedTrees(*arrays.value).probability(x))

        return df.withColumn(out, probability(F.array(*[F.col(c).cast("double") for c in cols])))
    scored = model.transform(assemble(df, cols, "__features").withColumnRenamed(
        "__features", model.getFeaturesCol()))
    return scored.withColumn(out, vector_to_array(F.col(model.getProbabilityCol()))[1]).drop(
        model.getFeaturesCol(), model.getProbabilityCol(), model.getRawPredictionCol(),
        model.getPredictionCol())


def group_probabilities(learners: dict[str, tuple[BoostedTrees, list[str]]], df: DataFrame,
                        keep: list[str]) -> DataFrame:
    """P(class 1) by each of several learners in one pass: ``keep`` columns, group ``g`` and ``p``."""
    cols = sorted({c for _, used in learners.values() for c in used})
    shared = df.sparkSession.sparkContext.broadcast([
        (trees, [cols.index(c) for c in used]) for trees, used in learners.values()])

    @F.pandas_udf("array<double>")
    def probabilities(rows: pd.Series) -> pd.Series:
        x = np.nan_to_num(np.stack(rows.to_numpy()).astype(float)) if len(rows) else np.empty((0, len(cols)))
        return pd.Series(list(np.column_stack([trees.probability(x[:, at]) for trees, at in shared.value])))

    names = F.array(*[F.lit(g) for g in learners])
    scored = df.select(*keep, probabilities(F.array(*[F.col(c).cast("double") for c in cols])).alias("__ps"))
    return scored.select(*keep, F.explode(F.arrays_zip(names.alias("g"), F.col("__ps").alias("p"))).alias("__s")) \
        .select(*keep, "__s.g", "__s.p")


def unseen_probabilities(learners: dict[str, dict[int, BoostedTrees]], df: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``p_<name>`` of each learner: a row is scored by the fit that left out its ``fold``, in one pass."""
    shared = df.sparkSession.sparkContext.broadcast(learners)

    @F.pandas_udf("array<double>")
    def probabilities(rows: pd.Series, folds: pd.Series) -> pd.Series:
        x = np.nan_to_num(np.stack(rows.to_numpy()).astype(float)) if len(rows) else np.empty((0, len(cols)))
        out = np.empty((len(x), len(shared.value)))
        for fold in folds.unique():
            at = np.flatnonzero(folds == fold)
            for k, fits in enumerate(shared.value.values()):
                out[at, k] = fits[fold].probability(x[at])
        return pd.Series(list(out))

    scored = df.withColumn("__ps", probabilities(F.array(*[F.col(c).cast("double") for c in cols]), "fold"))
    return scored.select(*df.columns, *[F.col("__ps")[k].alias(f"p_{n}") for k, n in enumerate(learners)])


def parallel(fns):
    """Run independent fits from a thread pool so their Spark jobs overlap."""
    with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
        futures = [pool.submit(fn) for fn in fns]
        return [f.result() for f in futures]


@dataclass
class Stack:
    learners: dict[str, BoostedTrees]
    stacker: LogisticRegressionModel
    cols: list[str]
    scaler: dict[str, tuple[float, float]]
    threshold: float = 0.5
    extra: dict = field(default_factory=dict)

    def base_probabilities(self, scaled: DataFrame) -> DataFrame:
        out = scaled
        for name, model in self.learners.items():
            out = positive_probability(model, out, self.cols, out=f"p_{name}")
        return out

    def predict(self, df: DataFrame) -> DataFrame:
        """Scale, then add p_boosted_a, p_boosted_b, p (stacked) and predicted."""
        scaled = apply_scaler(df, self.scaler)
        base = self.base_probabilities(scaled)
        stacked = positive_probability(self.stacker, base, ["p_boosted_a", "p_boosted_b"])
        return stacked.withColumn("predicted", (F.col("p") >= self.threshold).cast("int"))


def fit_stack(train: DataFrame, folds: DataFrame, cols: list[str], preset: str | dict = "stack",
              label: str = "stress_label") -> Stack:
    """Two learners' 5-fold out-of-fold probabilities train an L2 logistic stacker.

    ``train`` holds scaled, oversampled training rows with ``id_student``;
    ``folds`` assigns each student a fold. The learners are then refitted on
    all rows.
    """
    from learnrisk.operators.smote import with_row_ids

    keyed = with_row_ids(train.select("id_student", F.col(label).alias("stress_label"), *cols),
                         cols)
    rows = keyed.join(folds.select("id_student", "fold"), "id_student").persist()
    fold_ids = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    names = list(LEARNERS)

    jobs = [(n, f) for n in names for f in [*fold_ids, None]]  # None: all rows
    fitted = dict(zip(jobs, parallel([
        lambda n=n, f=f: fit_boosted(rows if f is None else rows.where(F.col("fold") != f), cols, preset, n)
        for n, f in jobs])))
    full = {n: fitted[n, None] for n in names}
    level2 = unseen_probabilities({n: {f: fitted[n, f] for f in fold_ids} for n in names}, rows, cols).select(
        F.col("stress_label").cast("double").alias("label"), *[f"p_{n}" for n in names])
    # The logistic fit reads these few numbers many times, so in few tasks.
    level2 = level2.checkpoint().coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    n_rows = level2.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / n_rows,
                            elasticNetParam=0.0, standardization=False, maxIter=1000)
    stacker = lr.fit(assemble(level2, [f"p_{n}" for n in names]))
    rows.unpersist()
    return Stack(learners=full, stacker=stacker, cols=cols, scaler={})


# Bundle layout: a JSON manifest, Parquet tables and the MLlib stacker.
MANIFEST = "manifest.json"


def save_bundle(spark: SparkSession, stack: Stack, path: str, vocabulary: DataFrame | None = None,
                sequence: dict | None = None) -> None:
    for name, model in stack.learners.items():
        save_trees(spark, model, f"{path}/{name}")
    stack.stacker.write().overwrite().save(f"{path}/stacker")
    spark.createDataFrame([(k, float(m), float(s)) for k, (m, s) in stack.scaler.items()],
                          "feature string, mean double, std double") \
        .write.mode("overwrite").parquet(f"{path}/scaler")
    if vocabulary is not None:
        vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
    has_seq = sequence is not None
    if has_seq:
        from learnrisk.plans.sequence_model import save_network
        save_network(spark, sequence, f"{path}/sequence")
    manifest = {
        "model_type": "stacked ensemble: two boosted-tree learners and an L2 logistic stacker",
        "feature_names": stack.cols,
        "threshold": stack.threshold,
        "learners": list(stack.learners),
        "has_sequence_model": has_seq,
    }
    text = json.dumps(manifest, indent=2)
    spark.createDataFrame([(text,)], "manifest string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/{MANIFEST}")


def _read_manifest(spark: SparkSession, path: str) -> dict:
    lines = [r[0] for r in spark.read.text(f"{path}/{MANIFEST}").collect()]
    return json.loads("\n".join(lines))


class BundleError(FileNotFoundError):
    pass


def load_bundle(spark: SparkSession, path: str) -> tuple[Stack, dict]:
    """Load a saved bundle; the learners, stacker and scaler are required."""
    manifest = _read_manifest(spark, path)
    missing = [p for p in [*manifest["learners"], "stacker", "scaler"]
               if not path_exists(spark, f"{path}/{p}")]
    if missing:
        raise BundleError(f"bundle at {path} lacks {', '.join(missing)}")
    learners = {n: load_trees(spark, f"{path}/{n}") for n in manifest["learners"]}
    stacker = LogisticRegressionModel.load(f"{path}/stacker")
    scaler = {r["feature"]: (r["mean"], r["std"])
              for r in spark.read.parquet(f"{path}/scaler").collect()}
    stack = Stack(learners=learners, stacker=stacker, cols=manifest["feature_names"],
                  scaler=scaler, threshold=float(manifest["threshold"]))
    extra = {"manifest": manifest}
    if manifest.get("has_sequence_model") and path_exists(spark, f"{path}/sequence"):
        from learnrisk.plans.sequence_model import load_network
        extra["sequence"] = load_network(spark, f"{path}/sequence")
    if path_exists(spark, f"{path}/vocabulary"):
        extra["vocabulary"] = spark.read.parquet(f"{path}/vocabulary")
    stack.extra = extra
    return stack, extra


def bundle_info(spark: SparkSession, path: str) -> DataFrame:
    stack, extra = load_bundle(spark, path)
    m = extra["manifest"]
    return spark.createDataFrame(
        [(m["model_type"], list(m["feature_names"]), len(m["feature_names"]),
          float(m["threshold"]), bool(m.get("has_sequence_model")))],
        "model_type string, feature_names array<string>, n_features int, threshold double, "
        "has_sequence_model boolean")
