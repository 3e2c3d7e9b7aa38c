"""Nearest neighbours by cells of a split tree, without comparing all pairs.

A tree of median splits, fitted on a bounded sample, deals the points into small
cells. Each point first meets its own cell. The distance of its k-th neighbour
there bounds the search: only cells whose bounding box is nearer can hold a better
one, so one more pass over these makes the result exact. Equal points are searched
once, and no more of them are compared than neighbours are wanted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnrisk.functions.hashing import uniform

#: The tree has at most so many cells, fitted on about SAMPLE points for each.
MAX_CELLS = 1 << 13
SAMPLE = 32
#: Points whose exact neighbours show how far an approximate search has to look, about,
#: and the share of neighbours it has to find.
PROBES, RECALL = 2000, 0.98
#: Searches that share a task with one cell, about.
VISITS = 20_000

_FOUND = "spot array<double>, near array<struct<d2: double, id: long, rid: long, reach: double>>"


def _fit_splits(sample: np.ndarray, depth: int) -> list[tuple[int, int, float]]:
    """Splits of a complete tree as (node, axis, cut): the widest axis at its median."""
    parts, splits = {0: sample}, []
    for node in range(2 ** depth - 1):
        x = parts.pop(node)
        axis = int(x.std(axis=0).argmax()) if len(x) else 0
        cut = float(np.median(x[:, axis])) if len(x) else 0.0
        left = x[:, axis] <= cut
        if left.all() and len(x):  # more than half share the largest value
            cut = float(np.nextafter(cut, -np.inf))
            left = x[:, axis] <= cut
        parts[2 * node + 1], parts[2 * node + 2] = x[left], x[~left]
        splits.append((node, axis, cut))
    return splits


def _closest(queries: np.ndarray, points: pd.DataFrame, k: int, reach: np.ndarray) -> list[list[tuple]]:
    """The k nearest ``points`` of every query, ties to the smaller id, then rid."""
    points = points.sort_values(["id", "rid"])
    x, ids, rids = np.stack(points["vec"].to_numpy()), points["id"].to_numpy(), points["rid"].to_numpy()
    out = []
    for low in range(0, len(queries), 256):
        some = queries[low:low + 256]
        d2 = np.zeros((len(some), len(x)))
        for j in range(x.shape[1]):
            d2 += np.square(some[:, j, None] - x[None, :, j])
        worst = np.partition(d2, k - 1, axis=1)[:, k - 1] if len(x) > k else np.full(len(some), np.inf)
        for row, limit, far in zip(d2, worst, reach[low:low + 256]):
            at = np.flatnonzero(row <= limit)
            at = at[np.argsort(row[at], kind="stable")][:k]
            out.append([(float(row[i]), int(ids[i]), int(rids[i]), float(far)) for i in at])
    return out


def _cells(points: DataFrame, bucket_rows: int) -> tuple[DataFrame, int]:
    """The points with their ``cell`` in a split tree, and the number of cells."""
    n = points.where("lead").count()
    depth = int(np.ceil(np.log2(min(MAX_CELLS, max(1, n / bucket_rows)))))
    if depth == 0:
        return points.withColumn("cell", F.lit(0)), 1
    share = min(1.0, SAMPLE * 2 ** depth / n)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vecs = [v for b in batches for v in b["vec"]]
        vecs = np.array(sorted(map(tuple, vecs)))  # the same sample gives the same tree in any order
        yield pd.DataFrame(_fit_splits(vecs, depth), columns=["node", "axis", "cut"])

    sample = points.where(F.col("lead") & (uniform(11, "rid") < share)).select("vec")
    splits = sample.repartition(1).mapInPandas(fit, "node int, axis int, cut double").orderBy("node").collect()
    axes, cuts = np.array([s["axis"] for s in splits]), np.array([s["cut"] for s in splits])

    @F.pandas_udf("int")
    def cell(vec: pd.Series) -> pd.Series:
        x = np.stack(vec.to_numpy()) if len(vec) else np.empty((0, 1))
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(depth):
            node = 2 * node + 1 + (x[rows, axes[node]] > cuts[node])
        return pd.Series(node - len(axes))

    return points.withColumn("cell", cell("vec")), 2 ** depth


def _search(searches: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """The nearest points of each search ``(spot, cell, reach)`` within its cell."""
    tasks = searches.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / VISITS).cast("int").alias("parts"))
    dealt = (searches.join(tasks, "cell")
             .withColumn("part", F.pmod(F.xxhash64("spot"), F.col("parts")).cast("int")).drop("parts"))
    spread = (points.select("vec", "id", "rid", "cell").join(tasks, "cell")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))

    def meet(here: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if here.empty or there.empty:
            return pd.DataFrame({"spot": [], "near": []})
        found = _closest(np.stack(here["spot"].to_numpy()), there, k, here["reach"].to_numpy())
        return pd.DataFrame({"spot": here["spot"], "near": found})

    keys = ["cell", "part"]
    there = spread.select("vec", "id", "rid", *[F.col(c).alias(f"to_{c}") for c in keys])
    return dealt.groupBy(*keys).cogroup(there.groupBy(*[f"to_{c}" for c in keys])).applyInPandas(meet, _FOUND)


def _further_cells(own: DataFrame, points: DataFrame, width: int, k: int, share: float) -> DataFrame:
    """Searches in other cells that may hold a point nearer than ``share`` of the k-th distance so far."""
    boxes = points.groupBy("cell").agg(
        F.array(*[F.min(F.col("vec")[i]) for i in range(width)]).alias("low"),
        F.array(*[F.max(F.col("vec")[i]) for i in range(width)]).alias("high")).orderBy("cell").collect()
    cells = np.array([b["cell"] for b in boxes])
    low, high = np.array([b["low"] for b in boxes]), np.array([b["high"] for b in boxes])
    shared = own.sparkSession.sparkContext.broadcast((cells, low, high))  # MAX_CELLS boxes at most

    @F.pandas_udf("array<struct<cell: int, reach: double>>")
    def visits(spot: pd.Series, cell: pd.Series, near: pd.Series) -> pd.Series:
        cells, low, high = shared.value
        out = []
        for x, home, found in zip(spot, cell, near):
            worst = found[-1]["d2"] if len(found) == k else np.inf
            gap = np.maximum(np.maximum(low - x, x - high), 0)
            gap = np.einsum("ij,ij->i", gap, gap)
            go = np.flatnonzero((gap <= share ** 2 * worst * (1 + 1e-9)) & (cells != home))
            reach = np.sqrt(gap[go] / worst) if worst > 0 else np.zeros(len(go))
            out.append([{"cell": int(c), "reach": float(r)} for c, r in zip(cells[go], reach)])
        return pd.Series(out)

    return own.select("spot", F.explode(visits("spot", "home", "near")).alias("v")).select("spot", "v.*")


def _merged(found: DataFrame, k: int) -> DataFrame:
    return found.groupBy("spot").agg(F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k).alias("near"))


def nearest_neighbours(points: DataFrame, cols: Sequence[str], k: int = 5,
                       bucket_rows: int = 512, exact: bool = True) -> DataFrame:
    """The k nearest other points of each point by Euclidean distance.

    ``points`` has a unique ``rid``, ``id_student`` and the feature columns; nulls
    count as 0 and values must be finite. Ties in distance go to the smaller
    ``id_student``, then ``rid``. Returns (rid, nn, neighbour_rid, d2), nn = 1..k.

    With ``exact=False`` the search stays nearer. How near is measured: a sample
    is searched exactly, and the bound is widened until it would have found 98 %
    of the sample's neighbours. No neighbour is ever more than twice as far as the
    exact one of its rank.
    """
    cols = list(cols)
    vec = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) + F.lit(0.0) for c in cols])
    base = points.select("rid", F.col("id_student").alias("id"), vec.alias("vec"))
    odd = F.exists("vec", lambda v: F.isnan(v) | (F.abs(v) == float("inf")))
    if base.where(odd).limit(1).count():
        raise ValueError("feature values must be finite")
    equal = Window.partitionBy("vec").orderBy("id", "rid")
    few = (base.withColumn("__n", F.row_number().over(equal)).where(F.col("__n") <= k + 1)
           .select("vec", "id", "rid", (F.col("__n") == 1).alias("lead")).checkpoint())
    few, n_cells = _cells(few, bucket_rows)
    few = few.checkpoint()

    spots = few.where("lead").select(F.col("vec").alias("spot"), F.col("cell"), F.lit(0.0).alias("reach"), "rid")
    found = _search(spots.drop("rid"), few, k + 1)
    if n_cells > 1:
        own = found.join(spots.select("spot", F.col("cell").alias("home"), "rid"), "spot").checkpoint()
        share = 1.0
        if not exact:
            probes = own.where(uniform(12, "rid") < PROBES / max(1, own.count()))
            true = _merged(probes.select("spot", "near").unionByName(
                _search(_further_cells(probes, few, len(cols), k + 1, 1.0), few, k + 1)), k + 1)
            reach = true.select(F.explode("near").alias("n")).agg(F.percentile("n.reach", F.lit(RECALL))).first()[0]
            share = min(1.0, max(0.5, reach if reach is not None else 1.0))
        more = _search(_further_cells(own, few, len(cols), k + 1, share), few, k + 1)
        found = _merged(own.select("spot", "near").unionByName(more), k + 1)
    others = F.slice(F.filter("near", lambda n: n["rid"] != F.col("rid")), 1, k)
    return (base.select("rid", F.col("vec").alias("spot")).join(found, "spot")
            .select("rid", F.posexplode(others).alias("nn", "n"))
            .select("rid", (F.col("nn") + 1).alias("nn"), F.col("n.rid").alias("neighbour_rid"), "n.d2"))
