"""Exact statistics computed without gathering a column into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, cols: Sequence[str], levels: Sequence[float],
                      accuracy: int = 100_000) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated percentiles of each column (nulls ignored).

    Pass one brackets each percentile between two approximate quantiles whose
    rank error is at most n / accuracy. Pass two counts the rows below the
    bracket and the distinct values inside it, then a running count over
    those few values picks the two order statistics around the percentile. A
    bracket that misses them is widened. Only one number per column and level
    reaches the driver.
    """
    wanted = [(c, q) for c in cols for q in levels]
    found: dict[tuple[str, float], float | None] = dict.fromkeys(wanted)
    margin = 3.0 / accuracy
    while wanted:
        first = df.agg(*[F.count(c).alias(f"n{i}") for i, (c, _) in enumerate(wanted)],
                       *[F.percentile_approx(F.col(c).cast("double"), [max(0.0, q - margin), min(1.0, q + margin)], accuracy)
                         .alias(f"q{i}") for i, (c, q) in enumerate(wanted)]).first()
        live = {}
        for i, (c, q) in enumerate(wanted):
            if first[f"n{i}"]:
                low, high = map(float, first[f"q{i}"])
                live[i] = (c, q, low if q > margin else float("-inf"), high if q + margin < 1 else float("inf"))
        if not live:
            break
        below = df.agg(*[F.count(F.when(F.col(c).cast("double") < low, 1)).alias(f"b{i}")
                         for i, (c, _, low, _) in live.items()]).first()
        # Order statistics around each percentile, counted from the bracket's lower end.
        rank = {i: (first[f"n{i}"] - 1) * q for i, (_, q, _, _) in live.items()}
        at = {i: (int(rank[i]) - below[f"b{i}"], min(int(rank[i]) + 1, first[f"n{i}"] - 1) - below[f"b{i}"]) for i in live}
        inside = F.lit(False)
        for i, (_, _, low, high) in live.items():
            inside = inside | ((F.col("__i") == i) & (F.col("__v") >= low) & (F.col("__v") <= high))
        long = (df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("__i"), F.col(c).cast("double").alias("__v")) for i, (c, *_) in live.items()])).alias("__e"))
            .select("__e.*"))
        counts = long.where(inside).groupBy("__i", "__v").agg(F.count(F.lit(1)).alias("__c"))
        cum = F.sum("__c").over(Window.partitionBy("__i").orderBy("__v")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        places = [F.create_map(*[x for i in live for x in (F.lit(i), F.lit(at[i][k]))]) for k in (0, 1)]
        picked = {r["__i"]: (r["a"], r["b"]) for r in counts.withColumn("__cum", cum).groupBy("__i").agg(*[
            F.min(F.when(F.col("__cum") > place[F.col("__i")], F.col("__v"))).alias(name)
            for name, place in zip("ab", places)]).collect()}
        missed = []
        for i, (c, q, _, _) in live.items():
            a, b = picked.get(i, (None, None))
            if at[i][0] < 0 or a is None or b is None:
                missed.append((c, q))
            else:
                found[c, q] = a + (b - a) * (rank[i] - int(rank[i]))
        wanted, margin = missed, margin * 30
    return {c: [found[c, q] for q in levels] for c in cols}


def exact_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 100_000) -> dict[str, float | None]:
    """Exact, interpolated median of each column (nulls ignored)."""
    return {c: found[0] for c, found in exact_percentiles(df, cols, [0.5], accuracy).items()} if cols else {}


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace nulls in each column by its given value (skipped when None)."""
    return df.select(*[
        (F.coalesce(F.col(c), F.lit(values[c]).cast(df.schema[c].dataType)).alias(c)
         if values.get(c) is not None else F.col(c))
        for c in df.columns])


def median_impute(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls of ``cols`` with each column's exact median over ``df``."""
    return fill_with(df, exact_medians(df, cols))
