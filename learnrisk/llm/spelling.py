"""Spelling variants: words that differ by one letter, and the frequent form behind a rare one.

The vocabulary is held as minimal finite-state acceptors. Composing one with a
transducer that makes exactly one edit, and with itself again, accepts the pairs of
words one edit apart. Such a pair shares either its first or its last half, so the
vocabulary is dealt by these halves: each names an initial state, and what follows it
is composed apart from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fewer letters than this make a half too short to tell words apart.
LEAST_CHARS = 7
_NEAR = "word string, near long, best struct<rank: long, word: string>"


def letter_runs(text: str | Column, least: int = LEAST_CHARS) -> Column:
    """The maximal runs of at least ``least`` Latin letters of a text, in order."""
    return F.regexp_extract_all(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
                                F.lit(rf"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))


def lower_ascii(text: str | Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Acceptor:
    """The minimal acceptor of some sorted distinct strings."""

    def __init__(self, strings: list[str]):
        self.steps: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        self._common: dict[tuple[int, int], list[str]] = {}
        self.start = self._state(strings, 0, 0, len(strings))

    def _state(self, strings: list[str], depth: int, low: int, high: int) -> int:
        """The state behind the first ``depth`` symbols that strings ``low`` to ``high`` share."""
        final = len(strings[low]) == depth
        low += final
        steps = {}
        while low < high:
            symbol, end = strings[low][depth], low + 1
            while end < high and strings[end][depth] == symbol:
                end += 1
            steps[symbol] = self._state(strings, depth + 1, low, end)
            low = end
        name = (final, *steps.items())
        if name not in self._known:  # states with equal futures are one
            self._known[name] = len(self.steps)
            self.steps.append(steps)
            self.final.append(final)
        return self._known[name]

    def common(self, p: int, q: int) -> list[str]:
        """Strings accepted from both states."""
        key = (p, q) if p < q else (q, p)
        if key not in self._common:
            out = [""] if self.final[p] and self.final[q] else []
            for symbol, after in self.steps[p].items():
                other = self.steps[q].get(symbol)
                if other is not None:
                    out += [symbol + rest for rest in self.common(after, other)]
            self._common[key] = out
        return self._common[key]

    def one_edit_apart(self) -> Iterator[tuple[str, str]]:
        """Each pair of accepted strings that differ by one replaced or inserted symbol, once."""
        open_states = [(self.start, "")]
        while open_states:
            state, read = open_states.pop()
            steps = list(self.steps[state].items())
            for k, (symbol, after) in enumerate(steps):
                for rest in self.common(after, state):
                    if rest[:1] != symbol:  # in a run of equal symbols the last one is the extra one
                        yield read + rest, read + symbol + rest
                for other, elsewhere in steps[k + 1:]:
                    for rest in self.common(after, elsewhere):
                        yield read + symbol + rest, read + other + rest
                open_states.append((after, read + symbol))


def _near_words(vocabulary: DataFrame) -> DataFrame:
    """Of each word with any near word: how many in each part, and the most frequent one."""
    size = F.length("word")
    # A pair is sought where the shorter word's length says; a word may be the shorter or the longer one.
    asked = vocabulary.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter")) \
        .withColumn("half", F.floor(F.col("shorter") / 2).cast("int"))
    tail = F.col("shorter") - F.col("half")

    def part(front: bool, shared: Column, rest: Column) -> Column:
        return F.struct(F.lit(front).alias("front"), shared.alias("shared"), rest.alias("rest"))

    dealt = asked.select("shorter", "n", F.explode(F.array(
        part(True, F.substring("word", F.lit(1), F.col("half")), F.substring("word", F.col("half") + 1, size)),
        part(False, F.substring("word", size - tail + 1, tail), F.substring("word", F.lit(1), size - tail)))).alias("s")) \
        .select("s.front", "shorter", "s.shared", "s.rest", "n")

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out: dict[str, list] = {}
        for (front, shorter, shared), group in groupby(rows, lambda row: row[:3]):
            times = {rest: n for _, _, _, rest, n in group}
            if len(times) > 1:
                left = shorter - len(shared)
                for a, b in Acceptor(list(times)).one_edit_apart():
                    if len(a) > left:
                        continue  # both are the longer kind
                    if not front and b[:left] == a:
                        continue  # they share the front half too, and are found there
                    for this, that in ((a, b), (b, a)):
                        word, near = (shared + this, shared + that) if front else (this + shared, that + shared)
                        best = (-times[that], near)
                        seen = out.setdefault(word, [0, best])
                        seen[0] += 1
                        seen[1] = min(seen[1], best)
            if len(out) > 50_000:
                yield _near_batch(out)
                out = {}
        yield _near_batch(out)

    keys = ["front", "shorter", "shared"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys, "rest").mapInArrow(compose, _NEAR)


def _near_batch(found: dict[str, list]) -> pa.RecordBatch:
    best = pa.StructArray.from_arrays([pa.array([b[0] for _, b in found.values()], pa.int64()),
                                       pa.array([b[1] for _, b in found.values()], pa.string())], ["rank", "word"])
    return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([k for k, _ in found.values()], pa.int64()),
                                       best], names=["word", "near", "best"])


def spelling_variants(words: DataFrame, word_col: str = "word", least_n: int = 2, ratio: int = 10) -> DataFrame:
    """Each word's near words and the form that it is a variant of.

    ``words`` has a row per occurrence. Words with fewer than 7 letters or ``least_n``
    occurrences and nulls are left out. Two words are near if one replaced or inserted
    letter parts them. The form of a word is its most frequent near word (ties go to the
    first by code points) where that has at least ``ratio`` times its occurrences.
    Returns ``word, form, root, n, n_near, form_n``; the root is where following forms ends.
    """
    vocabulary = (words.select(F.col(word_col).alias("word")).where(F.length("word") >= LEAST_CHARS)
                  .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_n).checkpoint())
    near = _near_words(vocabulary).groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    best_n = -F.col("best.rank")
    found = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(best_n >= ratio * F.col("n"), F.struct(F.col("best.word").alias("word"), best_n.alias("n"))).alias("form")).checkpoint()
    # Every step to a form multiplies the occurrences, so chains are short; each round doubles the steps taken.
    roots = found.where("form is not null").select("word", F.col("form.word").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                         F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("form.n").alias("form_n"))
