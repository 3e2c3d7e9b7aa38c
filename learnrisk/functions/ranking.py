"""Ranks and running totals over a global order, without a single-task window.

A window with no (or a low-cardinality) partition key sends every row to one
task. Here the order is cut into buckets at approximate quantiles of the
leading order key: each bucket is ranked by its own window task, bucket
totals (a few hundred rows per group) are turned into offsets, and the
offsets are added back. Buckets are monotone in the order key, so the result
is exact; only the bucket sizes depend on the approximation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket_column(df: DataFrame, group_cols: list[str], key: str, buckets: int) -> DataFrame:
    qs = [i / buckets for i in range(1, buckets)]
    edges = (df.groupBy(*group_cols) if group_cols else df.groupBy())
    edges = edges.agg(F.percentile_approx(F.col(key), qs, 10000).alias("__edges"))
    count_le = F.aggregate(F.col("__edges"), F.lit(0),
                           lambda acc, e: acc + F.when(e <= F.col(key), 1).otherwise(0))
    if group_cols:
        joined = df.join(edges, group_cols, "left")
    else:
        # A global aggregate is exactly one row of quantile edges: broadcast it.
        joined = (df.withColumn("__jk", F.lit(1))
                  .join(F.broadcast(edges.withColumn("__jk", F.lit(1))), "__jk")
                  .drop("__jk"))
    return joined.withColumn("__b", count_le).drop("__edges")


def running_totals(df: DataFrame, group_cols: Sequence[str], order: Sequence[str],
                   sum_cols: Sequence[str], prefix: str = "cum_",
                   buckets: int = 128) -> DataFrame:
    """Add ``prefix + c`` = sum of ``c`` over rows up to and including this one.

    Rows are ordered ascending by ``order`` within ``group_cols``; ties in
    the full order key are broken arbitrarily, so callers make the order
    unique (or aggregate ties away first). ``order[0]`` must be numeric.
    """
    group_cols = list(group_cols)
    order = list(order)
    x = _bucket_column(df, group_cols, order[0], buckets)
    within = (Window.partitionBy(*group_cols, "__b").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for c in sum_cols:
        x = x.withColumn(f"__in_{c}", F.sum(c).over(within))
    totals = x.groupBy(*group_cols, "__b").agg(*[F.sum(c).alias(f"__t_{c}") for c in sum_cols])
    prior = (Window.partitionBy(*group_cols).orderBy("__b")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*group_cols, "__b", *[
        F.coalesce(F.sum(f"__t_{c}").over(prior), F.lit(0)).alias(f"__o_{c}") for c in sum_cols])
    out = x.join(offsets, [*group_cols, "__b"], "left")
    for c in sum_cols:
        out = out.withColumn(prefix + c, F.col(f"__o_{c}") + F.col(f"__in_{c}"))
    return out.drop("__b", *[f"__in_{c}" for c in sum_cols], *[f"__o_{c}" for c in sum_cols])


def row_ranks(df: DataFrame, group_cols: Sequence[str], order: Sequence[str],
              out: str = "rank0", buckets: int = 128) -> DataFrame:
    """0-based position of each row within its group, ascending by ``order``."""
    x = df.withColumn("__one", F.lit(1).cast("long"))
    ranked = running_totals(x, group_cols, order, ["__one"], prefix="__cum", buckets=buckets)
    return ranked.withColumn(out, F.col("__cum__one") - 1).drop("__one", "__cum__one")


def count_greater_than(df: DataFrame, col: str, tolerance: float = 0.0,
                       out: str = "n_greater", buckets: int = 128) -> DataFrame:
    """Add ``out`` = number of rows whose ``col`` exceeds this row's by more than ``tolerance``.

    Distinct values are counted first; each distinct value v sends a probe
    at v + tolerance into the same descending order, placed before equal
    data values, so the running count at the probe is the number of rows
    strictly above v + tolerance.
    """
    values = df.groupBy(col).agg(F.count(F.lit(1)).alias("__cnt"))
    data = values.select((-F.col(col).cast("double")).alias("__key"), F.lit(1).alias("__tie"),
                         F.col("__cnt"), F.lit(None).cast("double").alias("__probe_of"))
    probes = values.select((-(F.col(col).cast("double") + F.lit(tolerance))).alias("__key"),
                           F.lit(0).alias("__tie"), F.lit(0).cast("long").alias("__cnt"),
                           F.col(col).cast("double").alias("__probe_of"))
    cum = running_totals(data.unionByName(probes), [], ["__key", "__tie"], ["__cnt"],
                         prefix="__cum", buckets=buckets)
    found = (cum.where(F.col("__tie") == 0)
             .select(F.col("__probe_of"), F.col("__cum__cnt").alias(out)))
    return (df.join(found, df[col].cast("double") == found["__probe_of"], "left")
            .drop("__probe_of"))
