"""Probabilities corrected to the share of cases that really happened.

The best non-decreasing fit to labels is the slope of the lower convex hull of the
running counts (rows, positive rows) in score order. Stretches of the order are
reduced to their own hulls in parallel; a hull over whole-number counts of N rows has
no more than some N^(2/3) corners, so what is left of a group fits in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrisk.functions.ranking import running_totals

#: Distinct scores whose hull one task builds at a time.
STRETCH = 1 << 16


def lower_hull(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Corners of the lower convex hull of points that are sorted by their first number."""
    hull: list[tuple[int, int]] = []
    for x, y in points:
        while len(hull) > 1:
            (x1, y1), (x2, y2) = hull[-2:]
            if (y2 - y1) * (x - x2) < (y - y2) * (x2 - x1):
                break
            hull.pop()
        hull.append((x, y))
    return hull


def calibrated_probabilities(pred: DataFrame, group: str = "model_version") -> DataFrame:
    """One row per group and distinct score ``p``: ``n``, ``n_at_risk`` and ``calibrated_p``.

    ``calibrated_p`` is the non-decreasing function of ``p`` with the least squared
    distance to ``label``. Only the order and ties of the scores matter.
    """
    counts = pred.groupBy(group, "p").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_at_risk"))
    sums = running_totals(counts.withColumn("one", F.lit(1).cast("long")), [group], ["p"],
                          ["n", "n_at_risk", "one"]).checkpoint()

    def corners(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cum_n")
        # Python's whole numbers, as the products may pass 64 bits.
        hull = lower_hull([(0, 0), *zip(rows["cum_n"].tolist(), rows["cum_n_at_risk"].tolist())])
        return pd.DataFrame({group: rows[group].iloc[0], "cum_n": [x for x, _ in hull[1:]],
                             "cum_n_at_risk": [y for _, y in hull[1:]]})

    kind = pred.schema[group].dataType.simpleString()
    schema = f"`{group}` {kind}, cum_n long, cum_n_at_risk long"
    hull = (sums.select(group, "cum_n", "cum_n_at_risk", F.floor(F.col("cum_one") / STRETCH).alias("stretch"))
            .groupBy(group, "stretch").applyInPandas(corners, schema)
            .groupBy(group).applyInPandas(corners, schema))
    # All scores up to a corner, and past the one before, share one probability.
    marked = sums.join(hull.select(group, "cum_n", F.lit(1).cast("long").alias("corner")), [group, "cum_n"], "left") \
        .withColumn("corner", F.coalesce("corner", F.lit(0)))
    blocks = running_totals(marked.select(group, "p", "n", "n_at_risk", "corner"), [group], ["p"], ["corner"]) \
        .withColumn("block", F.col("cum_corner") - F.col("corner"))
    means = blocks.groupBy(group, "block").agg((F.sum("n_at_risk") / F.sum("n")).alias("calibrated_p"))
    return blocks.join(means, [group, "block"]).select(group, "p", "n", "n_at_risk", "calibrated_p")
