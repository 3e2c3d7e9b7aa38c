"""Suffix arrays by prefix doubling, on whole arrays at a time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(symbols: Sequence[int] | np.ndarray) -> list[int]:
    """Start positions of all suffixes in lexicographic order; a suffix sorts after its own prefixes.

    A suffix's rank is the place where the group of suffixes that begin alike
    starts in the order. Ranks by the first ``width`` symbols give those by twice as
    many: within a group, suffixes are ordered by the rank of what follows
    these symbols. Only groups that still have several members are sorted again.
    """
    values = np.unique(np.asarray(symbols, np.int64), return_inverse=True)[1].astype(np.int64) + 1  # 0 is past the end
    n = len(values)
    bits = int(values.max(initial=1)).bit_length()
    width, key = 1, values
    while 2 * width * bits < 64:  # as many symbols as one number holds
        key = (key << (width * bits)) | np.append(key[width:], np.zeros(min(width, n), np.int64))
        width *= 2
    rank, open_ = np.zeros(n, np.int64), np.arange(n)
    while len(open_):
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        old, at = rank[open_], np.arange(len(open_))
        changed = np.append(True, key[1:] != key[:-1])
        regrouped = np.append(True, old[1:] != old[:-1])
        rank[open_] = old + np.maximum.accumulate(at * changed) - np.maximum.accumulate(at * regrouped)
        open_ = open_[~(changed & np.append(changed[1:], True))]
        after = open_ + width
        key = rank[open_] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        width *= 2
    out = np.empty(n, np.int64)
    out[rank] = np.arange(n)
    return out.tolist()
