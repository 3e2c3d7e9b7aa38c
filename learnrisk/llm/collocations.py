"""Phrases whose words occur together more often than by chance.

Texts are parsed into chunks that end where their content says so, so equal passages
give equal chunks wherever they stand. Each distinct chunk is stored once with the
number of its occurrences, and phrases are counted inside these chunks, weighted.
A chunk also holds the first words of the next one, to complete phrases that begin
before its end; every phrase counts in the chunk that it begins in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnrisk.llm.textbytes import (RunHashes, byte_set, cut_out, find_words, fold_case, mix, text_slices)

LONGEST = 5
#: One in so many word pairs ends a chunk.
CHUNK_WORDS = 32
#: Bits of the filter that tells which words or pairs can be part of a frequent phrase.
#: 8 MB; where more keys fill it up, more phrases are counted and results stay the same.
FILTER_BITS = 1 << 26
#: Shares of a language's phrases that are ranked apart before the best are ranked together.
SHARES = 256

_BLANKS = byte_set(0x20, 0x09)
_STOPS = byte_set(*b".,;:!?", *range(0x0A, 0x0E))
_GAPS = _BLANKS | _STOPS


class _Words:
    """Words of some texts, lower-cased: where they are, their hashes, and how long phrases can be from each."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray):
        self.data = fold_case(data)
        self.start, self.end = find_words(offsets, data, _GAPS)
        self.hashes = RunHashes(self.data).of(self.start, self.end)
        self.text = np.searchsorted(offsets, self.start, "right") - 1
        stops = np.concatenate(([0], np.cumsum(_STOPS[data])))[self.start]
        piece_ends = np.flatnonzero(np.append((stops[1:] != stops[:-1]) | (self.text[1:] != self.text[:-1]), True)) \
            if len(stops) else np.empty(0, np.int64)
        at = np.arange(len(stops))
        self.reach = piece_ends[np.searchsorted(piece_ends, at)] - at + 1  # words up to the end of the piece


def _chunk_ends(words: _Words) -> np.ndarray:
    """Whether a chunk ends with each word: by the hash of it and the word before, or at the end of a text."""
    ends = np.zeros(len(words.start), bool)
    if len(ends):
        pair = mix(words.hashes[1:] + mix(words.hashes[:-1]))
        ends[1:] = pair % np.uint64(CHUNK_WORDS) == 0
        ends[np.flatnonzero(words.text[1:] != words.text[:-1])] = True
        ends[-1] = True
    return ends


def parse_chunks(texts: DataFrame) -> DataFrame:
    """Distinct chunks of ``lang, text`` as ``lang, chunk, own, n``: the first ``own`` words are the chunk's own."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                words = _Words(offsets, data)
                last = np.flatnonzero(_chunk_ends(words))
                if not len(last):
                    continue
                first = np.concatenate(([0], last[:-1] + 1))
                text_ends = np.searchsorted(words.text, words.text[last], "right") - 1
                tail = np.minimum(last + LONGEST - 1, text_ends)
                # A stop behind the last word would part copies at the end of a text: leave it out.
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + words.text[first])),
                     cut_out(words.data, words.start[first], words.end[tail]).cast(pa.binary()),
                     pa.array((last - first + 1).astype(np.int32))], names=["lang", "chunk", "own"])

    parsed = texts.mapInArrow(parse, "lang string, chunk binary, own int")
    return parsed.groupBy("lang", "chunk", "own").agg(F.count(F.lit(1)).alias("n"))


class _Starts:
    """Where phrases can begin in a slice of chunks, with the hashes of all runs of words."""

    def __init__(self, batch: pa.RecordBatch, row: int, offsets: np.ndarray, data: np.ndarray):
        self.words = _Words(offsets, data)
        text = self.words.text
        place = np.arange(len(text)) - np.searchsorted(text, text)
        self.owned = place < batch.column(2).to_numpy()[row + text]
        self.weight = batch.column(3).to_numpy()[row + text]
        self.runs = RunHashes(self.words.hashes)

    def of(self, size: int) -> np.ndarray:
        return np.flatnonzero(self.owned & (self.words.reach >= size))


def _summed(names: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The position of one member of each group of equal names, and the group's weight."""
    order = names.argsort()
    names = names[order]
    first = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
    return order[first], np.add.reduceat(weight[order], first)


def _frequent(chunks: DataFrame, least: int, sizes: range, parts: int = 0, known: np.ndarray | None = None) -> np.ndarray:
    """A filter that all phrases of these sizes pass that occur ``least`` times, and few others.

    With ``known``, the filter for phrases of ``parts`` words, only phrases are counted
    whose every run of that many words passes it. Phrases are counted by 32 bits of their
    hashes: those that share them are counted together, which can only let more pass.
    """
    shared = chunks.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                starts = _Starts(batch, row, offsets, data)
                good = None
                if shared.value is not None:
                    at = np.arange(max(0, len(starts.owned) - parts + 1))
                    good = np.concatenate(([0], np.cumsum(_passes(shared.value, starts.runs.of(at, at + parts)))))
                for size in sizes:
                    at = starts.of(size)
                    if good is not None:
                        at = at[good[at + size - parts + 1] - good[at] == size - parts + 1]
                    if len(at):
                        names = starts.runs.of(at, at + size).astype(np.uint32)
                        some, n = _summed(names, starts.weight[at])
                        yield pa.RecordBatch.from_arrays([pa.array(names[some].view(np.int32)), pa.array(n)], names=["name", "n"])

    pages = (chunks.select("lang", "chunk", "own", "n").mapInArrow(count, "name int, n long")
             .groupBy("name").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
             .select(F.pmod("name", F.lit(FILTER_BITS)).alias("slot")).groupBy(F.shiftright("slot", 15).alias("page"))
             .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND((1 << 15) - 1)).alias("bits")).collect())
    passing = np.zeros(FILTER_BITS // 8, np.uint8)
    for page in pages:
        passing[page["page"] << 12:(page["page"] + 1) << 12] = np.frombuffer(page["bits"], np.uint8)
    return passing


def _passes(known: np.ndarray, names: np.ndarray) -> np.ndarray:
    slot = names % np.uint64(FILTER_BITS)
    return (known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _count_phrases(chunks: DataFrame, filters: dict[int, np.ndarray]) -> DataFrame:
    """Occurrences of phrases that pass the filter of their size: ``lang, phrase, size, n``."""
    shared = chunks.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes = langs.indices.to_numpy()
            for row, offsets, data in text_slices(batch.column(1)):
                starts = _Starts(batch, row, offsets, data)
                for size, known in shared.value.items():
                    at = starts.of(size)
                    names = starts.runs.of(at, at + size)
                    good = _passes(known, names)
                    at, names = at[good], names[good]
                    if len(at):
                        lang = codes[row + starts.words.text[at]]
                        some, n = _summed(names ^ mix(lang.astype(np.uint64)), starts.weight[at])
                        yield pa.RecordBatch.from_arrays(
                            [langs.dictionary.take(pa.array(lang[some])), _phrases(starts.words, at[some], size),
                             pa.array(np.full(len(some), size, np.int32)), pa.array(n)], names=["lang", "phrase", "size", "n"])

    counted = chunks.select("lang", "chunk", "own", "n").mapInArrow(count, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _phrases(words: _Words, at: np.ndarray, size: int) -> pa.Array:
    """The phrases that begin at the given words, joined by single blanks."""
    parts = [cut_out(words.data, words.start[at + k], words.end[at + k]).cast(pa.large_string()) for k in range(size)]
    joined = parts[0] if size == 1 else pa.compute.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
    return joined.cast(pa.string())


def _in_fewer_tasks(chunks: DataFrame) -> DataFrame:
    """The chunks dealt to a quarter of the tasks, but to no fewer than can run at once.

    What is frequent occurs in every task and is handed on once by each, so fewer tasks
    leave less to add up.
    """
    tasks = -(-chunks.rdd.getNumPartitions() // 4)
    return chunks.coalesce(max(chunks.sparkSession.sparkContext.defaultParallelism, tasks))


def frequent_phrases(documents: DataFrame, least: int, text_col: str = "text",
                     lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to 5 words with at least ``least`` occurrences in a language, and all words by language.

    Returns ``lang, phrase, size, n`` and ``lang, total``. No part of a frequent phrase
    is rarer than the phrase, so pairs are looked at only where both words are frequent,
    and longer phrases where all pairs are. What may be frequent is found by hashes, then
    counted as text.
    """
    texts = documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    chunks = parse_chunks(texts).checkpoint()
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("total"))
    joined = _in_fewer_tasks(chunks)
    words = _frequent(joined, least, range(1, 2))
    pairs = _frequent(chunks, least, range(2, 3), 1, words)  # most pairs are rare: a task has enough of them
    longer = _frequent(joined, least, range(3, LONGEST + 1), 2, pairs)
    filters = {1: words, 2: pairs, **{size: longer for size in range(3, LONGEST + 1)}}
    return _count_phrases(joined, filters).where(F.col("n") >= least).checkpoint(), totals


def collocations(documents: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language, by how much they exceed chance.

    Words are split at blanks and tabs, phrases never cross ``.,;:!?`` or a line break,
    and A-Z are lower-cased. A phrase that occurs a times among n words, cut into parts
    with l and r occurrences, scores floor(1000 a n / (l r)); its weakest cut counts.
    Phrases that occur only inside a longer frequent phrase are left out. Null texts
    are empty, and a null language is ``und``. Repeated rows count each time. Returns
    ``lang, rank, phrase, a, l, r, n, score``.
    """
    found, totals = frequent_phrases(documents, least, text_col, lang_col)
    phrases = found.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"),
                                             F.split("phrase", " ").alias("words"))

    def joined(start, size):
        return F.array_join(F.slice("words", start, size), " ")

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: joined(start, size)))))
    covered = phrases.where("size > 2").select("lang", inner.alias("phrase"), F.col("a").alias("longer")) \
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < a")

    cuts = kept.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"),
                joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    left = found.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = found.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
              .withColumn("score", F.expr("(cast(1000 * a as decimal(19, 0)) * cast(total as decimal(19, 0)))"
                                          " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")))
    weakest = scored.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = (weakest.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
              .withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))))
    for group in (["lang", "share"], ["lang"]):  # the best of each share first, so no task sorts a whole language
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
