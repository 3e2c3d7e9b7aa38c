"""Data-parallel training and scoring of the attention sequence network.

Training sequences are hash-partitioned into fixed shards. Every epoch the
driver broadcasts the current weights and optimiser state; each task runs
one epoch of mini-batch Adam over its own shard (``mapInPandas``), and the
updated weights are averaged, weighted by shard size, with a tree
reduction on the executors (iterative parameter mixing). Scoring
broadcasts the weights and runs on Arrow batches. Only weights and
per-epoch numbers reach the driver. Training computes in single precision,
scoring in double.
"""

from __future__ import annotations

import io
import math

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrisk.functions import recurrent as nn
from learnrisk.schema import SEQUENCE_CHANNELS
from learnrisk.session import path_exists


def _pack(arrays: dict) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **{k: np.asarray(v) for k, v in arrays.items()})
    return buf.getvalue()


def _unpack(blob: bytes) -> dict:
    with np.load(io.BytesIO(blob)) as z:
        return {k: z[k] for k in z.files}


def _flat(df: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and each sequence as one list of numbers, which Arrow hands over as a block."""
    return df.select(*keep, F.flatten("seq").alias("seq"))


def _stack_seq(col: pd.Series) -> np.ndarray:
    return np.stack(col.to_numpy()).reshape(len(col), -1, len(SEQUENCE_CHANNELS))


def _shard_epoch(blob_b, epoch: int, seed: int, batch: int, lr: float, weight_decay: float,
                 clip: float, dropout: float, class_weight: np.ndarray):
    def run(batches):
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames)
        if pdf.empty:
            return
        x = _stack_seq(pdf["seq"])
        y = pdf["stress_label"].to_numpy().astype(int)
        packed = _unpack(blob_b.value)
        params = {k[2:]: v.copy() for k, v in packed.items() if k.startswith("p_")}
        state = {k[2:]: v.copy() for k, v in packed.items() if k.startswith("s_")}
        state["t"] = int(packed["t"])
        part = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, epoch, part])
        order = rng.permutation(len(y))
        losses = []
        for start in range(0, len(order), batch):
            idx = order[start:start + batch]
            logits, _, cache = nn.forward(params, x[idx], train=True, rng=rng, dropout=dropout)
            loss, dlogits = nn.weighted_loss(logits, y[idx], class_weight)
            grads = nn.clip_gradients(nn.backward(params, cache, dlogits), clip)
            nn.adam_step(params, grads, state, lr, weight_decay)
            losses.append(loss)
        n = float(len(y))
        out = {f"p_{k}": v for k, v in params.items()}
        out.update({f"s_{k}": v for k, v in state.items() if k != "t"})
        yield pd.DataFrame({"n": [n], "loss_sum": [float(np.sum(losses))],
                            "batches": [len(losses)], "steps": [len(losses)],
                            "blob": [_pack(out)]})
    return run


def _add(a, b):
    n = a[0] + b[0]
    merged = {k: a[1][k] + b[1][k] for k in a[1]}
    return (n, merged, a[2] + b[2], a[3] + b[3], max(a[4], b[4]))


def _weighted(r):
    return r["n"], {k: v.astype(float) * r["n"] for k, v in _unpack(bytes(r["blob"])).items()}, r["loss_sum"], r["batches"], r["steps"]


def _accuracy(val: DataFrame, params: dict) -> float:
    """Share of the rows of ``val`` whose label the network gives at 0.5; no row leaves its task."""
    shared = val.sparkSession.sparkContext.broadcast(_pack(params))

    def run(batches):
        p = _unpack(shared.value)
        for pdf in batches:
            if len(pdf):
                prob, _ = predict_frame(p, _stack_seq(pdf["seq"]))
                yield pd.DataFrame({"n": [len(pdf)], "right": [int(((prob >= 0.5) == pdf["stress_label"]).sum())]})

    n, right = val.mapInPandas(run, "n long, right long").agg(F.sum("n"), F.sum("right")).first()
    shared.unpersist()
    return right / n if n else 0.0


def predict_frame(params: dict, x: np.ndarray, chunk: int = 64):
    probs, embs = [], []
    for s in range(0, len(x), chunk):
        logits, ctx, _ = nn.forward(params, x[s:s + chunk], train=False)
        probs.append(nn.softmax(logits)[:, 1])
        embs.append(ctx)
    if not probs:
        return np.zeros(0), np.zeros((0, 0))
    return np.concatenate(probs), np.concatenate(embs)


def _score(df: DataFrame, params: dict, key: str, embedding: bool = False) -> DataFrame:
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(_pack(params))
    kind = df.schema[key].dataType.simpleString()
    schema = (f"{key} {kind}, embedding array<double>" if embedding
              else f"{key} {kind}, LSTM_prob double")

    def run(batches):
        p = _unpack(shared.value)
        for pdf in batches:
            if pdf.empty:
                continue
            prob, emb = predict_frame(p, _stack_seq(pdf["seq"]))
            out = pd.DataFrame({key: pdf[key].to_numpy()})
            if embedding:
                out["embedding"] = list(emb)
            else:
                out["LSTM_prob"] = prob
            yield out

    return _flat(df, key).mapInPandas(run, schema)


def sequence_score(network: dict, seqs: DataFrame, key: str = "id_student") -> DataFrame:
    """P(at risk) per sequence, dropout off."""
    return _score(seqs, network["params"], key)


def sequence_embedding(network: dict, seqs: DataFrame, key: str = "id_student") -> DataFrame:
    """The attention-pooled representation (2 x hidden values) per sequence."""
    return _score(seqs, network["params"], key, embedding=True)


def fit_sequence_model(train: DataFrame, val: DataFrame, class_weight: tuple[float, float],
                       epochs: int = 30, lr: float = 5e-4, weight_decay: float = 1e-4,
                       batch: int = 64, clip: float = 1.0, dropout: float = 0.3,
                       hidden: int = 64, embed: int = 64, seed: int = 42,
                       rows_per_shard: int = 2048):
    """Train on (id_student, stress_label, seq) rows; returns (network, history rows).

    The weights of the first epoch with the best validation accuracy are kept.
    """
    spark = train.sparkSession
    n_train = train.count()
    shards = max(1, math.ceil(n_train / rows_per_shard))
    data = (_flat(train, "id_student", "stress_label")
            .repartition(shards, F.xxhash64("id_student")).checkpoint())
    val = _flat(val, "stress_label").repartition(max(1, math.ceil(val.count() / rows_per_shard))).checkpoint()
    rng = np.random.default_rng(seed)
    params = {k: v.astype(np.float32) for k, v in nn.init_params(rng, embed, hidden).items()}
    state = {"t": 0}
    cw = np.array(class_weight, dtype=float)
    history = []
    best_acc, best_params = -1.0, None
    for epoch in range(epochs):
        lr_e = 0.5 * lr * (1 + math.cos(math.pi * epoch / epochs))
        packed = {f"p_{k}": v for k, v in params.items()}
        packed.update({f"s_{k}": v for k, v in state.items() if k != "t"})
        packed["t"] = np.array(state["t"])
        blob = spark.sparkContext.broadcast(_pack(packed))
        fn = _shard_epoch(blob, epoch, seed, batch, lr_e, weight_decay, clip, dropout, cw)
        results = data.mapInPandas(fn, "n double, loss_sum double, batches long, steps long, "
                                       "blob binary")
        n, total, loss_sum, batches, steps = results.rdd.map(_weighted).treeReduce(_add, depth=2)
        blob.unpersist()
        mean = {k: (v / n).astype(np.float32) for k, v in total.items()}
        params = {k[2:]: v for k, v in mean.items() if k.startswith("p_")}
        moments = {k[2:]: v for k, v in mean.items() if k.startswith("s_")}
        state = {**moments, "t": state["t"] + int(steps)}
        acc = _accuracy(val, params)
        history.append((epoch + 1, float(loss_sum / max(batches, 1)), float(acc)))
        if acc > best_acc:
            best_acc, best_params = acc, {k: v.astype(float) for k, v in params.items()}
    best_epoch = next(e for e, _, a in history if a == best_acc)
    rows = [(e, loss, a, e == best_epoch) for e, loss, a in history]
    network = {"params": best_params, "hidden": hidden, "embed": embed}
    return network, rows


HISTORY_SCHEMA = "epoch int, train_loss double, val_accuracy double, best boolean"


def save_network(spark: SparkSession, network: dict, path: str) -> None:
    rows = [(k, list(map(int, v.shape)), v.ravel().astype(float).tolist())
            for k, v in network["params"].items()]
    spark.createDataFrame(rows, "name string, shape array<int>, value array<double>") \
        .write.mode("overwrite").parquet(f"{path}/weights")
    stats = network.get("channel_stats")
    if stats is not None:
        spark.createDataFrame([(i, float(m), float(s)) for i, (m, s) in enumerate(stats)],
                              "channel int, mean double, std double") \
            .write.mode("overwrite").parquet(f"{path}/channel_stats")


def load_network(spark: SparkSession, path: str) -> dict:
    params = {r["name"]: np.array(r["value"], dtype=float).reshape(r["shape"])
              for r in spark.read.parquet(f"{path}/weights").collect()}
    net = {"params": params, "hidden": params["Wh0f"].shape[0], "embed": params["W_in"].shape[1]}
    net["channel_stats"] = None
    if path_exists(spark, f"{path}/channel_stats"):
        rows = spark.read.parquet(f"{path}/channel_stats").orderBy("channel").collect()
        net["channel_stats"] = [(r["mean"], r["std"]) for r in rows]
    return net
