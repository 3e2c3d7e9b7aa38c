"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters the network by what its characters and the word itself say: the
evidence for the label of its first four to seven bytes, of the whole word, and
of the most telling five bytes anywhere in it, as counted on labelled texts. The network reads windows of words that overlap by
half, in both directions, and pools them by attention; a text scores as its worst
window. All of it is NumPy: fitted once on a bounded sample, then applied in
Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnrisk.llm.textbytes import mix, powers, text_slices

WINDOW, STEP = 64, 32
HIDDEN = 8
PREFIXES = (4, 5, 6, 7)
#: Bytes of the strings that are looked up at every position of a word.
GRAM = 5
SLOTS = 1 << 18
#: Labelled texts that a model is fitted on, about.
SAMPLE = 8000

_BASE = np.uint64(0xA0761D6478BD642F)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


@dataclass
class Words:
    """Hash slots of words: of prefixes and the word (a row each), and of the strings inside each word."""

    slots: np.ndarray
    grams: np.ndarray
    begin: np.ndarray  # where each word's strings begin, and the end

    def part(self, a: int, b: int) -> Words:
        return Words(self.slots[a:b], self.grams[self.begin[a]:self.begin[b]], self.begin[a:b + 1] - self.begin[a])


def word_slots(offsets: np.ndarray, data: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of all texts, and where each text's words start.

    Words are runs of letters. Case is ignored for ASCII and Latin-1 letters.
    """
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(np.empty((0, len(PREFIXES) + 1), np.int64), none, np.zeros(1, np.int64)), np.zeros(len(offsets), np.int64)
    lower = data.copy()
    lower[(data >= 65) & (data <= 90)] += 32
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    lower[after[(data[after] >= 0x80) & (data[after] <= 0x9E)]] += 32
    letter = _LETTER[data]
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges], last[edges - 1] = letter[edges], letter[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    undo = powers(_INVERSE, len(data))
    slots = np.empty((len(start), len(PREFIXES) + 1), np.int64)
    for k, width in enumerate((*PREFIXES, 1 << 40)):
        stop = np.minimum(start + width, end)
        slots[:, k] = (mix((sums[stop] - sums[start]) * undo[start] + np.uint64(k)) & np.uint64(SLOTS - 1)).astype(np.int64)
    count = np.maximum(end - start - GRAM, 0) + 1  # a shorter word is one string
    begin = np.concatenate(([0], np.cumsum(count)))
    at = np.arange(begin[-1]) + np.repeat(start - begin[:-1], count)
    stop = np.minimum(at + GRAM, np.repeat(end, count))
    grams = (mix((sums[stop] - sums[at]) * undo[at]) & np.uint64(SLOTS - 1)).astype(np.int64)
    return Words(slots, grams, begin), np.searchsorted(start, offsets)


def windows(cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all windows of all texts, and the text of each window; -1 pads short ones."""
    words = np.diff(cuts)
    count = np.maximum(1, -(-(words - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(words)), count)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = turn[:, None] * STEP + np.arange(WINDOW)
    return np.where(at < words[text][:, None], at + cuts[text][:, None], -1), text


def evidence(texts: list[Words], labels: np.ndarray) -> np.ndarray:
    """Smoothed log odds of the label for texts that have a slot, by kind of slot."""
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    table = np.zeros((len(PREFIXES) + 2, SLOTS), np.float32)
    for k in range(len(table)):
        seen = np.zeros((2, SLOTS), np.float32)
        for own, label in zip(texts, labels):
            seen[int(label), np.unique(own.slots[:, k] if k <= len(PREFIXES) else own.grams)] += 1
        table[k] = np.log((seen[1] + 4 * share) / (seen[0] + 4 * (1 - share)) * (1 - share) / share)
    return np.clip(table, -3, 6)


def look_up(table: np.ndarray, words: Words) -> np.ndarray:
    """Inputs of all words, with a neutral word at the end for padding."""
    out = np.zeros((len(words.slots) + 1, len(table)), np.float32)
    for k, own in enumerate(table[:-1]):
        out[:-1, k] = own[words.slots[:, k]]
    if len(words.slots):
        out[:-1, -1] = np.maximum.reduceat(table[-1][words.grams], words.begin[:-1])
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class GatedNetwork:
    """Two gated recurrent layers, one per direction, attention, and a logistic output."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, inputs: int, seed: int = 5) -> GatedNetwork:
        rng = np.random.default_rng(seed)
        shapes = {"x": (2, inputs, 3 * HIDDEN), "h": (2, HIDDEN, 3 * HIDDEN), "b": (2, 3 * HIDDEN),
                  "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
        return cls({k: (rng.standard_normal(s) * 0.3).astype(np.float32) for k, s in shapes.items()})

    def _states(self, inputs: np.ndarray, at: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States of both directions by window position, unit and window. Units come first, so rows are contiguous."""
        n, out = HIDDEN, np.empty((WINDOW, 2 * HIDDEN, len(at)), inputs.dtype)
        places = np.ascontiguousarray(at.T)
        for way in (0, 1):
            across = self.weights["h"][way].T.copy()
            projected = self.weights["x"][way].T @ inputs.T + self.weights["b"][way][:, None]
            state = np.zeros((n, len(at)), inputs.dtype)
            for t in (range(WINDOW) if way == 0 else reversed(range(WINDOW))):
                own, past = projected.take(places[t], axis=1), across @ state
                gates = _sigmoid(own[:2 * n] + past[:2 * n])
                new = np.tanh(own[2 * n:] + gates[n:] * past[2 * n:])
                if keep is not None:
                    keep.append((way, t, state, past, gates, new))
                state = new + gates[:n] * (state - new)
                out[t, way * n:(way + 1) * n] = state
        return out

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        notice = np.stack([self.weights["attend"] @ s for s in states])
        notice = np.exp(notice - notice.max(axis=0))
        notice /= notice.sum(axis=0)
        pooled = np.zeros(states.shape[1:], states.dtype)
        for share, state in zip(notice, states):
            pooled += share * state
        return notice, pooled

    def score(self, inputs: np.ndarray, at: np.ndarray) -> np.ndarray:
        out = np.empty(len(at), np.float32)
        for a in range(0, len(at), 1024):
            some = at[a:a + 1024]
            low, high = max(0, some[:, 0].min()), some.max() + 1  # these windows' words, and the padding
            own = np.concatenate((inputs[low:high], inputs[-1:]))
            _, pooled = self._pool(self._states(own, np.where(some < 0, len(own) - 1, some - low)))
            out[a:a + 1024] = _sigmoid(self.weights["out"] @ pooled + self.weights["bias"])
        return out

    def gradients(self, inputs: np.ndarray, at: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over windows."""
        w, n, kept = self.weights, HIDDEN, []
        states = self._states(inputs, at, kept)
        notice, pooled = self._pool(states)
        error = (_sigmoid(w["out"] @ pooled + w["bias"]) - labels) / len(labels)
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"], grads["bias"] = pooled @ error, error.sum(keepdims=True)
        d_pooled = w["out"][:, None] * error
        d_notice = notice * (np.einsum("thw,hw->tw", states, d_pooled) - (pooled * d_pooled).sum(axis=0))
        grads["attend"] = np.einsum("tw,thw->h", d_notice, states)
        d_states = notice[:, None] * d_pooled + d_notice[:, None] * w["attend"][:, None]
        d_state, last = 0, None
        for way, t, before, past, gates, new in reversed(kept):
            d_state = d_states[t, way * n:(way + 1) * n] + (d_state if way == last else 0)
            last, hold, reset = way, gates[:n], gates[n:]
            d_new = d_state * (1 - hold) * (1 - new ** 2)
            d_hold = d_state * (before - new) * hold * (1 - hold)
            d_reset = d_new * past[2 * n:] * reset * (1 - reset)
            d_own = np.concatenate((d_hold, d_reset, d_new))
            d_past = np.concatenate((d_hold, d_reset, d_new * reset))
            grads["x"][way] += (d_own @ inputs[at[:, t]]).T
            grads["h"][way] += before @ d_past.T
            grads["b"][way] += d_own.sum(axis=1)
            d_state = d_state * hold + w["h"][way] @ d_past
        return grads

    def train(self, inputs: np.ndarray, at: np.ndarray, labels: np.ndarray, seed: int = 3) -> None:
        """Adam over shuffled batches, in 20 epochs; in more if these are fewer than some 300 steps."""
        epochs = max(20, 300 * 256 // len(at))
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for epoch in range(epochs):
            order = rng.permutation(len(at))
            for a in range(0, len(at), 256):
                some, step = order[a:a + 256], step + 1
                own = inputs[at[some].ravel()]
                for k, g in self.gradients(own, np.arange(len(own)).reshape(-1, WINDOW), labels[some]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    rate = 0.02 * (1 - epoch / epochs) / (1 - 0.9 ** step)
                    self.weights[k] = self.weights[k] - rate * mean[k] / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)


@dataclass
class ToxicityModel:
    table: np.ndarray
    network: GatedNetwork | None  # none: nothing to learn from, every text scores 0

    def score(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The highest score of any window of each text."""
        worst = np.zeros(len(offsets) - 1)
        if self.network is not None:
            words, cuts = word_slots(offsets, data)
            at, text = windows(cuts)
            np.maximum.at(worst, text, self.network.score(look_up(self.table, words), at))
        return worst


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Fit evidence and network on labelled texts.

    Each half of the texts is described by evidence from the other half, so the
    network learns how far evidence can be trusted. It trains on the window of each
    text with the most evidence, and on one more of each text without the label.
    """
    words: list[Words] = []
    for _, offsets, data in text_slices(texts):
        own, cuts = word_slots(offsets, data)
        words += [own.part(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros((len(PREFIXES) + 2, SLOTS), np.float32), None)
    rng = np.random.default_rng(1)
    half = rng.permutation(len(words)) % 2
    found, marks = [], []
    for side in (0, 1):
        others = np.flatnonzero(half != side)
        table = evidence([words[i] for i in others], labels[others])
        for i in np.flatnonzero(half == side):
            inputs = look_up(table, words[i])
            at, _ = windows(np.array([0, len(words[i].slots)]))
            most = np.sort(inputs.max(axis=1)[at], axis=1)[:, -8:].sum(axis=1).argmax()
            for w in {most} if labels[i] else {most, rng.integers(len(at))}:
                found.append(inputs[at[w]])
                marks.append(labels[i])
    network = GatedNetwork.fresh(len(PREFIXES) + 2)
    network.train(np.concatenate(found), np.arange(len(found) * WINDOW).reshape(-1, WINDOW), np.array(marks, np.float32))
    return ToxicityModel(evidence(words, labels), network)


def fit_model(documents: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = SAMPLE,
              id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on about ``sample`` of the labelled documents for which ``usable`` holds.

    The sample is drawn by a hash of the id. Null labels are left out. One task fits the
    model; only its weights, some 7 MB, reach the driver.
    """
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label")).where("__label is not null")
    known = known.where(usable) if usable is not None else known
    share = min(1.0, sample / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(F.lit(29), "__id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = (documents.join(F.broadcast(drawn), F.col(id_col) == F.col("__id"))
            .select(F.col("__id").alias("id"), F.col(text_col).alias("text"), F.col("__label").alias("label")))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        known = pa.Table.from_batches(batches).sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        model = fit(known["text"].chunk(0), known["label"].to_numpy())
        arrays = {"": model.table, **(model.network.weights if model.network else {})}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(arrays)), pa.array([list(v.shape) for v in arrays.values()], pa.list_(pa.int32())),
             pa.array([v.astype(np.float32).tobytes() for v in arrays.values()], pa.binary())], names=["name", "shape", "value"])

    learned = rows.repartition(1).mapInArrow(learn, "name string, shape array<int>, value binary").collect()
    if not learned:  # no labelled document at all
        return fit(pa.array([], pa.string()), np.zeros(0, int))
    weights = {r["name"]: np.frombuffer(r["value"], np.float32).reshape(r["shape"]) for r in learned}
    return ToxicityModel(weights.pop(""), GatedNetwork(weights) if weights else None)


def score_texts(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every row: 0 to 1, higher where the text is likelier toxic.

    Null texts score as empty ones; repeated rows score alike.
    """
    scored = _scorer(documents, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in scored(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["id", "score"])

    kind = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col))


def drop_toxic(documents: DataFrame, model: ToxicityModel, limit: float, text_col: str = "text") -> DataFrame:
    """The rows that score below ``limit``, with all their columns."""
    scored, text = _scorer(documents, model), documents.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in scored(batches, text):
            yield batch.filter(pa.array(scores < limit))

    return documents.mapInArrow(keep, documents.schema)


def _scorer(documents: DataFrame, model: ToxicityModel):
    """A function for tasks: batches and the position of their texts to pairs of rows and scores."""
    shared = documents.sparkSession.sparkContext.broadcast((model.table, model.network and model.network.weights))

    def scored(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        table, weights = shared.value
        own = ToxicityModel(table, weights and GatedNetwork(weights))
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(text)):
                scores = own.score(offsets, data)
                yield batch.slice(row, len(scores)), scores

    return scored
