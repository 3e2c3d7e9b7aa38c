"""Passages of many words that an earlier document holds already.

Seed and extend. Every window of the given length is named by an anchor, the run of a
few words in it that hashes lowest, so equal windows have equal anchors. Documents are
joined on anchors that occur again. Passages around an anchor that are equal as a whole
match for certain. Where they differ, all are extended both ways against the earliest
one: windows inside the common part are matched. The others go on where they depart
from it, in groups that share the differing word, until nothing is left to compare.
No group is ever compared pair by pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnrisk.llm.membership import flag_members, key_bitmap
from learnrisk.llm.textbytes import RunHashes, byte_set, find_words, mix, sliding_min, text_slices

LENGTH = 50
SEED_WORDS = 8

_GAPS = byte_set(0x20, *range(0x09, 0x0E))
_PLACE = np.uint64((1 << 24) - 1)
_SEEDS = "id long, first int, last int, at int, anchor long, whole long"
_MEMBERS = "id long, first int, low int, high int, group long, words binary, from int, to int"


def _word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, none of them 0, and where each text's words begin."""
    start, end = find_words(offsets, data, _GAPS)
    return RunHashes(data).of(start, end) | np.uint64(1), np.searchsorted(start, offsets)


def _anchored(words: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first and last window, anchor position, its name, and the name of all words."""
    n = len(words) - length + 1
    if n < 1:
        return (np.empty(0, np.int32),) * 3 + (np.empty(0, np.int64),) * 2
    runs, parts = RunHashes(words), []
    for low in range(0, n, 1 << 20):  # positions fit the lower bits of a key
        high = min(n, low + (1 << 20))
        at = np.arange(low, high + length - SEED_WORDS)
        keys = (runs.of(at, at + SEED_WORDS) & ~_PLACE) | (at - low).astype(np.uint64)
        parts.append((sliding_min(keys, length - SEED_WORDS + 1)[:high - low] & _PLACE).astype(np.int64) + low)
    anchors = np.concatenate(parts)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    last, place = np.append(first[1:], n) - 1, anchors[first]
    return (first.astype(np.int32), last.astype(np.int32), place.astype(np.int32),
            runs.of(place, place + SEED_WORDS).view(np.int64), runs.of(first, last + length).view(np.int64))


def _find_seeds(texts: DataFrame, length: int) -> DataFrame:
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                words, cuts = _word_hashes(offsets, data)
                found = [_anchored(words[a:b], length) for a, b in zip(cuts[:-1], cuts[1:])]
                ids = batch.column(0).slice(row, len(found)).to_numpy(zero_copy_only=False)
                columns = [np.repeat(ids, [len(f[0]) for f in found]), *(np.concatenate(x) for x in zip(*found))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                 names=["id", "first", "last", "at", "anchor", "whole"])

    return texts.mapInArrow(seeds, _SEEDS)


def repeated_passages(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Maximal runs of words covered by ``length``-word windows that an earlier document has too.

    Earlier means a smaller ``id_col``. Returns a row per document that has any, as
    ``id`` and ``spans``, an array of first word and end in order.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    seeds = _find_seeds(texts, length)
    again = key_bitmap(seeds.groupBy("anchor").count().where("count > 1"), "anchor")
    shape = ["anchor", "whole", "before", "width"]
    seeds = (flag_members(seeds, again, ["anchor"], "maybe").where("maybe")
             .select("id", "first", "anchor", "whole", (F.col("at") - F.col("first")).alias("before"),
                     (F.col("last") - F.col("first") + 1).alias("width")).checkpoint())
    kinds = seeds.groupBy(*shape).agg(F.min(F.struct("id", "first")).alias("place")).checkpoint()
    several = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    inside = _extend(_with_words(texts, kinds.join(several, "anchor"), length), length)

    placed = seeds.join(kinds, shape)
    equal = (placed.where(F.col("id") > F.col("place.id"))
             .select("id", "first", (F.col("first") + F.col("width") - 1 + length).alias("end")))
    partial = (placed.where(F.col("id") == F.col("place.id"))
               .select("id", (F.col("first") + F.col("before")).alias("anchor"), F.col("place.first").alias("first"))
               .join(inside, ["id", "first"])
               .select("id", (F.col("anchor") + F.col("from")).alias("first"),
                       (F.col("anchor") + F.col("to") + length).alias("end")))
    in_order = Window.partitionBy("id").orderBy("first")
    gap = F.col("first") > F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (equal.unionByName(partial).withColumn("gap", gap.cast("int"))
            .withColumn("run", F.coalesce(F.sum("gap").over(in_order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))))
    return (runs.groupBy("id", "run").agg(F.min("first").alias("first"), F.max("end").alias("end"))
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans")))


def remove_passages(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """What is left of each text without the passages that an earlier document has.

    Words are parted by ASCII white space and compared as they are; texts are judged as
    given, not by what is left of others. Null texts are empty. Ids are unique integers.
    Returns ``id_col, n_words, n_removed, kept_sha256`` and ``kept``, the remaining
    words joined by single blanks.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = repeated_passages(documents, length, id_col, text_col).checkpoint()
    marked = flag_members(texts, key_bitmap(spans, "id"), ["id"], "maybe")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()  # bytes split at ASCII white space only
                kept, done = [], 0
                for span in found.as_py() or ():
                    kept += words[done:span["first"]]
                    done = span["end"]
                kept += words[done:]
                left = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), left.decode()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in rows], t) for k, t in
                                    enumerate((pa.int64(), pa.int64(), pa.string(), pa.string())))],
                names=["id", "n_words", "n_removed", "kept_sha256", "kept"])

    shape = "id long, n_words long, n_removed long, kept_sha256 string, kept string"
    hit = marked.where("maybe").select("id", "text").join(spans, "id", "left").select("id", "text", "spans")
    clean = marked.where("not maybe").select("id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return (hit.mapInArrow(cut, shape).unionByName(clean.mapInArrow(cut, shape))
            .withColumnRenamed("id", id_col))


def _with_words(texts: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """Each kind of passage with the hashes of its words, the anchor always at the same place."""
    side = length - SEED_WORDS
    wanted = kinds.groupBy("place.id").agg(F.collect_list(F.struct(
        F.col("place.first").alias("first"), "anchor", "before", "width")).alias("wanted"))
    opened = flag_members(texts, key_bitmap(wanted, "id"), ["id"], "maybe").where("maybe").select("id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                words, cuts = _word_hashes(offsets, data)
                lists = batch.column(2).slice(row, len(offsets) - 1)
                first, anchor, before, width = (c.to_numpy() for c in lists.flatten().flatten())
                text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                at = np.arange(2 * side + SEED_WORDS)[None, :] + (cuts[text] + first + before - side)[:, None]
                low, high = cuts[text] + first, cuts[text] + first + width - 1 + length
                here = (at >= low[:, None]) & (at < high[:, None])
                around = np.where(here, words[np.where(here, at, 0)], np.uint64(0))
                ids = batch.column(0).slice(row, len(lists)).to_numpy()
                none = pa.nulls(len(first), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[text]), pa.array(first), pa.array(before - width + 1), pa.array(before), pa.array(anchor),
                     _binary(around), none, none], names=[f.split()[0] for f in _MEMBERS.split(", ")])

    return opened.join(wanted, "id").mapInArrow(cut, _MEMBERS)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(rows.shape[1] * 8), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]) \
        .cast(pa.binary())


def _extend(members: DataFrame, length: int) -> DataFrame:
    """Windows of each passage that an earlier document has: ``id, first, from, to``.

    A window is named by the words it has left of the anchor, from ``low`` to ``high``.
    ``from`` and ``to`` are where the first and last matched window begin, counted from the anchor.
    """
    side = length - SEED_WORDS

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, first, low, high, group, star = (batch.column(k).to_numpy() for k in (0, 1, 2, 3, 4, 6))
            x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint64).reshape(len(ids), -1) for k in (5, 7))
            differ = (x != y) | (x == 0)
            ends = np.ones((len(ids), 1), bool)
            left = np.concatenate((differ[:, :side][:, ::-1], ends), axis=1).argmax(axis=1)  # common words before the anchor
            right = np.concatenate((differ[:, side:], ends), axis=1).argmax(axis=1)  # and from it on
            a, b = np.maximum(low, length - right), np.minimum(high, left)
            hit = np.flatnonzero((a <= b) & (star < ids))
            rows = np.arange(len(ids))
            out = [(hit, low[hit], high[hit], group[hit], -b[hit], -a[hit])]
            # Windows that reach past the common part, to the left, then only to the right.
            for at, new_low, new_high, name, column in (
                    (left + 1 <= high, np.maximum(low, left + 1), high, left, side - 1 - left),
                    (right < length, low, np.minimum(np.minimum(high, left), length - 1 - right), right + length, side + right)):
                on = rows[at & (new_low <= new_high)]
                word = x[on, np.clip(column[on], 0, x.shape[1] - 1)]
                deeper = mix(mix(group[on].view(np.uint64) + name[on].astype(np.uint64)) + word).view(np.int64)
                out.append((on, new_low[on], new_high[on], deeper, None, None))
            for k, (on, new_low, new_high, new_group, start, end) in enumerate(out):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(on)), batch.column(1).take(pa.array(on)),
                     pa.array(new_low.astype(np.int32)), pa.array(new_high.astype(np.int32)), pa.array(new_group),
                     batch.column(5).take(pa.array(on)) if k else pa.nulls(len(on), pa.binary()),
                     *(pa.nulls(len(on), pa.int32()) if c is None else pa.array(c.astype(np.int32)) for c in (start, end))],
                    names=[f.split()[0] for f in _MEMBERS.split(", ")])

    members = members.checkpoint()
    found = None
    while True:
        stars = members.groupBy("group").agg(F.min(F.struct("id", "first", "words")).alias("star"), F.count(F.lit(1)).alias("n"))
        pairs = (members.join(stars.where("n > 1").select("group", "star"), "group")
                 .where((F.col("id") != F.col("star.id")) | (F.col("first") != F.col("star.first")))
                 .select("id", "first", "low", "high", "group", "words", F.col("star.id").alias("star"), F.col("star.words").alias("other")))
        done = pairs.mapInArrow(compare, _MEMBERS).checkpoint()
        spans = done.where("from is not null").select("id", "first", "from", "to")
        found = spans if found is None else found.unionByName(spans)
        members = done.where("from is null")
        if members.isEmpty():
            break
    return found
