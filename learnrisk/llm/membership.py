"""A fixed-size bitmap that tells a scan which of its rows may be in a key set.

Joining a large text table to a key set would shuffle the texts. The keys are
hashed into one bitmap instead, small enough to broadcast whatever the number
of keys, and the scan tests its own rows against it. Members always pass; a few
other rows pass too, so callers confirm on the short rows that come out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2^26 bits are 8 MB. The bitmap thins out scans of up to some 50 million keys;
#: with more it fills up and lets more rows pass, and results stay the same.
SLOTS = 1 << 26
_PAGE = 15  # each bitmap row holds 2^15 bits


def _slot(keys: list[Column]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS))


def key_bitmap(keys: DataFrame, *cols: str | Column) -> DataFrame:
    """The bitmap of a key set: at most SLOTS / 2^15 rows of 4 KB."""
    slot = _slot([F.col(c) if isinstance(c, str) else c for c in cols])
    return (keys.select(slot.alias("slot"))
            .groupBy(F.shiftright("slot", _PAGE).alias("__page"))
            .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND((1 << _PAGE) - 1)).alias("__bits")))


def flag_members(rows: DataFrame, bitmap: DataFrame, keys: list[str | Column],
                 out: str) -> DataFrame:
    """Add boolean ``out``: false only where the row's key is not in the key set."""
    slotted = rows.withColumn("__slot", _slot([F.col(c) if isinstance(c, str) else c for c in keys]))
    joined = slotted.join(F.broadcast(bitmap), F.shiftright("__slot", _PAGE) == F.col("__page"), "left")
    at = F.col("__slot").bitwiseAND((1 << _PAGE) - 1).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("__bits"), F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.pmod(F.floor(byte / F.pow(F.lit(2), at.bitwiseAND(7))), F.lit(2)) == 1
    return joined.withColumn(out, F.coalesce(bit, F.lit(False))).drop("__slot", "__page", "__bits")
