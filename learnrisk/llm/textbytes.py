"""NumPy passes over the UTF-8 bytes of many texts at once, for Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken together up to so many bytes; a longer one is taken alone.
SLICE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every bit of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column: first row, offsets from 0, and the bytes of all texts.

    Texts are taken together up to ``size`` bytes. Null texts are empty.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, at[row:end + 1] - at[row], data[at[row]:at[end]]
        row = end


def shingle_sets(offsets: np.ndarray, data: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles, A-Z lower-cased.

    A text with fewer than ``width`` words has one shingle of all its words.
    """
    n_texts = len(offsets) - 1
    if not len(data):
        return [np.empty(0, np.uint64)] * n_texts
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = word[edges]  # a word does not run on into the next text
    last[edges - 1] = word[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(start):
        return [np.empty(0, np.uint64)] * n_texts
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * powers(_INVERSE, len(data))[start])

    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        runs = mix(runs + hashes[k:k + len(runs)])
    cuts = np.searchsorted(start, offsets)
    out = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a >= width:
            own = np.sort(runs[a:b - width + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            whole = np.uint64([b - a])
            for h in hashes[a:b]:
                whole = mix(whole + h)
            out.append(whole)
        else:
            out.append(np.empty(0, np.uint64))
    return out


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def byte_set(*members: int) -> np.ndarray:
    """A table that tells for each byte value whether it is in the set."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def find_words(offsets: np.ndarray, data: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every run of bytes outside ``gaps``; none runs from one text into the next."""
    word = ~gaps[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = word[edges]
    closes[edges - 1] = word[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


class RunHashes:
    """64-bit hashes of any run of a sequence of numbers, by prefix sums."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(values)), out=self.sums[1:])
        self.undo = powers(_INVERSE, len(values) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.undo[start])


def cut_out(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given byte ranges, which may overlap, as a binary array."""
    sizes = end - start
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    at = np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.large_binary(), len(start), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])])


def sliding_min(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` keys in a row, by prefix and suffix minima of blocks."""
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
