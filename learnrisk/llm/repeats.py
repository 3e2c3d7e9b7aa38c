"""Repeated passages: bytes covered by a string of given length that starts elsewhere too.

Every window of that length is named by an anchor, the position in it whose short
byte string hashes lowest. Equal windows have equal anchors, so only passages
whose anchor occurs again can repeat. Of these, passages that are equal as a
whole repeat for certain. What is left are the ends of repeated passages and the
places where near copies differ; suffix arrays over them find the repeats inside.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrisk.llm.membership import flag_members, key_bitmap
from learnrisk.llm.suffix_array import suffix_array
from learnrisk.llm.textbytes import mix, powers, sliding_min, text_slices

LENGTH = 200
GRAM = 24
#: Bytes that share a suffix array, about. Passages around an anchor with more distinct ones
#: than fit are divided by what stands beside the anchor.
PACK_BYTES = 1 << 17

_BASE = np.uint64(0x8CB92BA72F3D8DD7)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACE = np.uint64((1 << 24) - 1)


class _Hashes:
    """Hashes of any substring of some bytes, by prefix sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=self.sums[1:])
        self.undo = powers(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.undo[start])


def passages(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, last window, anchor position, anchor name, passage name."""
    n = len(data) - length + 1
    if n < 1:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    hashes, parts = _Hashes(data), []
    for low in range(0, n, 1 << 20):  # positions fit the lower bits of a key
        high = min(n, low + (1 << 20))
        at = np.arange(low, high + length - GRAM)
        keys = (hashes.of(at, at + GRAM) & ~_PLACE) | (at - low).astype(np.uint64)
        parts.append((sliding_min(keys, length - GRAM + 1)[:high - low] & _PLACE).astype(np.int64) + low)
    anchors = np.concatenate(parts)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    last, anchor = np.append(first[1:], n) - 1, anchors[first]
    return first, last, anchor, hashes.of(anchor, anchor + GRAM), hashes.of(first, last + length)


def repeated_windows(snippets: list[bytes], length: int) -> list[np.ndarray]:
    """For each snippet, the starts of windows that occur again in any of them, by a suffix array."""
    data = np.frombuffer(b"\0".join(snippets), np.uint8)
    begin = np.cumsum([0] + [len(s) + 1 for s in snippets])
    symbols = data.astype(np.int64) + 1
    symbols[begin[1:-1] - 1] = 0
    order = np.array(suffix_array(symbols), np.int64)
    inside = np.zeros(len(data), bool)
    for a, b in zip(begin[:-1], begin[1:]):
        inside[a:max(a, b - length)] = True
    order = order[inside[order]]
    names = _Hashes(data).of(order, order + length)
    same = names[1:] == names[:-1]  # neighbours in the suffix array
    again = np.zeros(len(data), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return [np.flatnonzero(again[a:max(a, b - length)]) for a, b in zip(begin[:-1], begin[1:])]


def _spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Runs of window starts as covered byte ranges."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), (starts[np.append(cut, len(starts) - 1)] + length).tolist()))


def remove_repeats(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each text without its repeated passages.

    A byte goes if any ``length``-byte string that covers it starts anywhere else
    as well, in the same or another text; texts are judged as they are given.
    Returns ``id_col, n_bytes, n_removed, n_spans, kept_sha256`` and ``kept``, the
    remaining bytes. Null texts are empty. Ids are unique integers.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                found = [passages(data[a:b], length) for a, b in zip(offsets[:-1], offsets[1:])]
                ids = batch.column(0).slice(row, len(found)).to_numpy(zero_copy_only=False)
                first, last, anchor, name, whole = (np.concatenate(x) for x in zip(*found))
                columns = [np.repeat(ids, [len(f[0]) for f in found]), first, last, anchor, name.view(np.int64), whole.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "first", "last", "at", "anchor", "whole"])

    found = texts.mapInArrow(runs, "id long, first long, last long, at long, anchor long, whole long")
    again = key_bitmap(found.groupBy("anchor").count().where("count > 1"), "anchor")
    shape = ["anchor", "whole", "before", "width"]
    found = (flag_members(found, again, ["anchor"], "maybe").where("maybe")
             .select("id", F.col("first").cast("int").alias("first"), "anchor", "whole",
                     (F.col("at") - F.col("first")).cast("int").alias("before"),
                     (F.col("last") - F.col("first") + length).cast("int").alias("width")).checkpoint())
    kinds = found.groupBy(*shape).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "first")).alias("place")).checkpoint()
    equal = (found.join(kinds.where("n > 1").select(*shape), shape)
             .select("id", "first", (F.col("first") + F.col("width")).alias("end")))
    partial = _inside(texts, _differing(kinds.select("anchor", "before", "width", "place.*")), length)
    spans = equal.unionByName(partial).groupBy("id").agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    return _without(texts, spans).withColumnRenamed("id", id_col)


def _differing(kinds: DataFrame) -> DataFrame:
    """Distinct passages that share their anchor with others, and the ``bytes`` of all that do."""
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("width").alias("bytes")).where("kinds > 1")
    return kinds.join(several.select("anchor", "bytes"), "anchor")


def _inside(texts: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """Repeats inside passages that share an anchor but are not equal: ``id, first, end``."""
    wanted = kinds.groupBy("id").agg(F.collect_list(F.struct("anchor", "bytes", "first", "before", "width")).alias("wanted"))
    opened = flag_members(texts, key_bitmap(wanted, "id"), ["id"], "maybe").where("maybe").select("id", "text")
    cut = (opened.join(wanted, "id").select("id", F.col("text").cast("binary").alias("text"), F.explode("wanted").alias("w"))
           .select("id", "w.*", F.substring("text", F.col("w.first") + 1, F.col("w.width")).alias("snippet")).checkpoint())

    def by_suffixes(pack: pd.DataFrame) -> pd.DataFrame:
        rows = [(i, first + a, first + b) for i, first, starts in
                zip(pack["id"], pack["first"], repeated_windows(pack["snippet"].tolist(), length)) for a, b in _spans(starts, length)]
        return pd.DataFrame(rows, columns=["id", "first", "end"])

    small, large = F.col("bytes") <= PACK_BYTES, F.col("bytes") > PACK_BYTES
    fitting, equal, rest, shared = cut.where(small), [], cut.where(large), GRAM
    while shared < length and not rest.isEmpty():
        grown = (length - shared + 1) // 2
        halves = _halves(rest, shared, grown, length).checkpoint()
        shared += grown
        shape = ["anchor", "before", "content"]
        kinds = halves.groupBy(*shape).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "first", "width", "snippet")).alias("place"))
        kinds = kinds.checkpoint()
        equal.append(halves.join(kinds.where("n > 1").select(*shape), shape)
                     .select("id", "first", (F.col("first") + F.col("width")).alias("end")))
        rest = _differing(kinds.select("anchor", "before", "place.*")).checkpoint()
        fitting, rest = fitting.unionByName(rest.where(small)), rest.where(large)
    packs = max(1, int((fitting.agg(F.sum("width")).first()[0] or 0) // PACK_BYTES))
    found = (fitting.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(packs)).alias("pack"))
             .applyInPandas(by_suffixes, "id long, first int, end int"))
    return reduce(DataFrame.unionByName, equal, found)


def _halves(rows: DataFrame, shared: int, grown: int, length: int) -> DataFrame:
    """Passages around ``shared`` equal bytes, divided into windows that hold ``grown`` more before or behind these.

    Every window does one or the other, and equal windows do the same. So the halves with the
    same bytes there, named by a new ``anchor``, have all repeats among themselves, and what
    they share is longer. Once that is a whole window, they are equal.
    """
    last = F.col("width") - length                     # windows start at 0 to last
    reach = F.col("before") - grown                    # up to here they hold enough before
    ahead, behind = F.lit(0), F.greatest(F.lit(0), reach + 1)
    half = F.explode(F.filter(F.array(
        F.struct(F.lit(0).alias("side"), ahead.alias("from"), F.least(last, reach).alias("to")),
        F.struct(F.lit(1).alias("side"), behind.alias("from"), last.alias("to"))), lambda h: h["from"] <= h["to"]))
    start = F.when(F.col("h.side") == 0, reach).otherwise(F.col("before"))
    snippet = F.substring("snippet", F.col("h.from") + 1, F.col("h.to") - F.col("h.from") + length)
    return rows.withColumn("h", half).select(
        "id", F.xxhash64("anchor", "h.side", F.substring("snippet", start + 1, F.lit(shared + grown))).alias("anchor"),
        (F.col("first") + F.col("h.from")).alias("first"), (start - F.col("h.from")).alias("before"),
        F.length(snippet).alias("width"), F.md5(snippet).alias("content"), snippet.alias("snippet"))


def _without(texts: DataFrame, spans: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode()
                kept, done, n_spans, removed = [], 0, 0, 0
                for first, end in sorted((s["first"], s["end"]) for s in found.as_py() or ()):
                    if first > done or not n_spans:
                        kept.append(data[done:first])
                        n_spans, done = n_spans + 1, first
                    removed, done = removed + max(0, end - done), max(done, end)
                kept = b"".join((*kept, data[done:]))
                rows.append((len(data), removed, n_spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (texts.join(spans, "id", "left").select("id", "text", "spans")
            .mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
