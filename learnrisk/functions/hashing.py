"""Deterministic pseudo-random numbers from column values.

``rand(seed)`` depends on how rows fall into partitions, so splits, folds and
resamples use a hash of (seed, key, ...) instead: the same inputs give the same
draw on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, *cols: Column | str) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the given values."""
    parts = [F.lit(int(seed))] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / _TWO_53
