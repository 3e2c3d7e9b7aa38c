"""Near duplicates by MinHash, confirmed on full shingle sets.

One-permutation hashing gives each document a signature in a single pass over
its shingles, and empty bins borrow from full ones (optimal densification).
Bands of the signature are bucket keys. Each bucket adds a star of edges around
its smallest document, so edges stay fewer than bucket entries. Documents that
such edges connect form a neighbourhood; any two that share a bucket are in the
same one. Neighbourhoods are then compared on whole shingle sets, in blocks of
bounded size, and only a spanning forest of the true links leaves a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrisk.llm.components import connected_components
from learnrisk.llm.membership import flag_members, key_bitmap
from learnrisk.llm.textbytes import mix, shingle_sets, text_slices

#: 64 bands of 8 bins: documents of similarity 0.85 miss each other in all bands
#: with probability 2e-9, those of 0.8 with 8e-6.
BANDS, ROWS = 64, 8
BINS = BANDS * ROWS
#: Documents in a block of the comparison.
BLOCK = 1000


def _donors() -> np.ndarray:
    """For each bin, all bins in a random order of its own: whom it asks when empty."""
    return np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=0).astype(np.int64)


def band_keys(sets: list[np.ndarray], donors: np.ndarray) -> np.ndarray:
    """Bucket keys of non-empty shingle sets: one row per set, one column per band."""
    shift = np.uint64(64 - (BINS.bit_length() - 1))
    signature = np.zeros((len(sets), BINS), np.uint64)
    full = np.zeros((len(sets), BINS), bool)
    for i, own in enumerate(sets):
        bins = (own >> shift).astype(np.int64)
        first = np.concatenate(([True], bins[1:] != bins[:-1]))
        signature[i, bins[first]] = own[first]
        full[i, bins[first]] = True
    doc, empty = np.nonzero(~full)
    for turn in range(BINS):
        if not len(doc):
            break
        donor = donors[turn, empty]
        found = full[doc, donor]
        signature[doc[found], empty[found]] = signature[doc[found], donor[found]]
        doc, empty = doc[~found], empty[~found]
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
    for row in range(ROWS):
        keys = mix(keys + signature[:, row::ROWS])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, size, 128 bits that name the shingle set, and the keys of its buckets."""
    donors = _donors()
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            sets = shingle_sets(offsets, data)
            some = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            for i, k in zip(some, band_keys([sets[i] for i in some], donors)):
                keys[i] = k
            names = np.array([(np.sum(mix(s)), np.sum(mix(s + np.uint64(1)))) for s in sets],
                             np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(names[:, 0]), pa.array(names[:, 1]), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "n", "s1", "s2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            sets = [s.tobytes() for s in shingle_sets(offsets, data)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), pa.array(sets, pa.binary())],
                                             names=["id", "shingles"])


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each left with each right set."""
    values, at = np.unique(np.concatenate(left + right), return_inverse=True)
    who = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    shared = np.bincount(at, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    keep = shared[at]
    at, who = column[at[keep]], who[keep]
    order = np.argsort(at, kind="stable")
    at, who = at[order], who[order]
    total = np.zeros((len(left), len(right)), np.float32)
    width = max(64, (1 << 22) // (len(left) + len(right)))
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(at, (low, low + width))
        has = np.zeros((len(left) + len(right), width), np.float32)
        has[who[a:b], at[a:b] - low] = 1
        total += has[:len(left)] @ has[len(left):].T
    return total


def _forest(ids: np.ndarray, linked: np.ndarray) -> list[tuple]:
    """Edges that connect what a symmetric link matrix connects, one per node at most."""
    edges, new = [], np.ones(len(ids), bool)
    for root in range(len(ids)):
        if new[root]:
            new[root] = False
            front = np.flatnonzero(linked[root] & new)
            while len(front):
                new[front] = False
                edges += [(ids[root], ids[i]) for i in front]
                front = np.flatnonzero(linked[front].any(axis=0) & new)
    return edges


def _confirm(percent: int):
    """Links of a block: between its two sides, or within each neighbourhood if it has one."""

    def confirm(block: pd.DataFrame) -> pd.DataFrame:
        edges = []
        for _, rows in block.groupby("area"):
            if len(rows) < 2:
                continue
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
            ids, side, size = rows["id"].to_numpy(), rows["side"].to_numpy(), np.array([len(s) for s in sets])
            left, right = np.flatnonzero(side <= 0), np.flatnonzero(side != 0)
            if not len(left) or not len(right):
                continue
            both = _overlaps([sets[i] for i in left], [sets[i] for i in right])
            either = size[left][:, None] + size[right][None, :] - both
            linked = np.zeros((len(ids), len(ids)), bool)
            linked[np.ix_(left, right)] = 100 * both.astype(np.int64) >= percent * either.astype(np.int64)
            edges += _forest(ids, linked | linked.T)
        return pd.DataFrame(edges, columns=["a", "b"])

    return confirm


def near_duplicates(documents: DataFrame, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: the group of near duplicates that it belongs to.

    Two documents are linked when their sets of five-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; a group is what links connect. Only A-Z
    are lower-cased, and words end at ASCII white space. A text of fewer words is
    one shingle; null texts and texts without words are linked with nothing.
    Returns ``id_col, n_shingles, component_id, kept``: the size of the set, the
    smallest id of the group, and whether the document is that one.

    Ids are unique integers; rows that repeat an id and a text stay together. A
    row without an id joins the group of equal texts and never leads one.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(_sign, "id long, n long, s1 long, s2 long, bands array<long>").checkpoint()
    equal = (signed.where("n > 0").groupBy("s1", "s2", "n").agg(F.min("id").alias("first")).where("first is not null"))
    leaders = (signed.join(equal.select(F.col("first").alias("id")), "id", "left_semi")
               .select("id", F.explode("bands").alias("bucket")).distinct())
    hubs = leaders.groupBy("bucket").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    star = leaders.join(hubs, "bucket").where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b"))
    areas = connected_components(star).withColumnRenamed("component", "area").checkpoint()

    links = _confirmed_links(texts, areas, percent)
    groups = connected_components(links).withColumnRenamed("node", "first")
    found = (equal.join(groups, "first", "left")
             .select("s1", "s2", F.col("n").alias("m"), F.coalesce("component", "first").alias("component")))
    same = (signed["s1"] == found["s1"]) & (signed["s2"] == found["s2"]) & (signed["n"] == found["m"])
    component = F.coalesce("component", "id")
    return signed.join(found, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def _confirmed_links(texts: DataFrame, areas: DataFrame, percent: int) -> DataFrame:
    """Links by full shingle sets within each neighbourhood.

    Small neighbourhoods share a block. A large one is cut into parts, and each
    pair of parts is a block of its own, so no task ever holds more than two.
    """
    sizes = areas.groupBy("area").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    n_packs = max(1, areas.count() // BLOCK)
    placed = (areas.join(sizes, "area")
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select(F.col("node"), "area",
                      F.when(F.col("parts") == 1, F.pmod(F.xxhash64("area"), F.lit(n_packs))).otherwise(F.col("area")).alias("pack"),
                      F.when(F.col("parts") == 1, -1).otherwise(F.least("part", "other")).alias("low"),
                      F.greatest("part", "other").alias("high"),
                      F.when(F.col("part") == F.col("other"), -1).when(F.col("part") < F.col("other"), 0)
                      .otherwise(1).alias("side")))
    opened = flag_members(texts, key_bitmap(areas, "node"), ["id"], "maybe").where("maybe").select("id", "text")
    sets = opened.mapInArrow(_sets, "id long, shingles binary")
    return (sets.join(placed, F.col("id") == F.col("node"))
            .select("pack", "low", "high", "area", "side", "id", "shingles")
            .groupBy("pack", "low", "high").applyInPandas(_confirm(percent), "a long, b long").checkpoint())
