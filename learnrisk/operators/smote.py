"""Minority oversampling with synthetic rows between minority neighbours.

Every minority row x is given q or q + 1 synthetic rows (q = need // m,
the first need % m rows in a seeded hash order get one more), so exactly
``need`` rows are added. Each synthetic row takes one of x's k nearest
minority neighbours y and a gap u in [0, 1), both drawn from a hash of
(seed, row, sample), and is x + u * (y - x). Neighbours come from
projection-band search, exact or approximate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrisk.functions.hashing import uniform
from learnrisk.functions.knn import nearest_neighbours
from learnrisk.functions.ranking import row_ranks
from learnrisk.schema import MODEL_FEATURES


def with_row_ids(rows: DataFrame, cols: Sequence[str], chunk: int = 10_000) -> DataFrame:
    """The same rows, each with a stable id from its content and a copy number.

    Exact copies are counted with a partial aggregation and re-expanded, so
    a row repeated very many times is never gathered into one task: the
    copies are emitted in chunks that are spread over tasks before they
    are expanded.
    """
    keys = ["id_student", "stress_label", *cols]
    counted = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__c"))
               .withColumn("__h", F.xxhash64(*keys)))
    chunks = counted.withColumn("__chunk", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("__c") - 1) / chunk).cast("long"))))
    spread = chunks.repartition("__h", "__chunk")
    copies = spread.withColumn("__copy", F.explode(F.sequence(
        F.col("__chunk") * chunk + 1, F.least(F.col("__c"), (F.col("__chunk") + 1) * chunk))))
    return (copies.withColumn("rid", F.xxhash64("__h", "__copy"))
            .drop("__c", "__h", "__chunk", "__copy"))


def smote(rows: DataFrame, cols: Sequence[str] = MODEL_FEATURES, k: int = 5, seed: int = 42,
          label: str = "stress_label", exact: bool = True) -> DataFrame:
    """Input rows (synthetic = false) plus synthetic minority rows until classes are equal."""
    cols = list(cols)
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count("*").alias("n")).collect()}
    base = rows.select("id_student", F.col(label).cast("int").alias("stress_label"), *cols)
    original = base.withColumn("synthetic", F.lit(False))
    out_cols = ["id_student", "stress_label", "synthetic", *cols]
    if len(counts) < 2 or len(set(counts.values())) == 1:
        return original.select(*out_cols)
    minority = min(counts, key=lambda c: (counts[c], c))
    majority_n = max(counts.values())
    m = counts[minority]
    need = majority_n - m
    q, rem = divmod(need, m)

    minor = with_row_ids(base.where(F.col("stress_label") == minority), cols).checkpoint()
    nn = nearest_neighbours(minor, cols, k=k, exact=exact)
    n_nn = nn.groupBy("rid").agg(F.count("*").alias("n_nn"))

    ranked = row_ranks(minor.select("rid", uniform(seed, F.col("rid")).alias("__u")),
                       [], ["__u", "rid"], out="__rank")
    quota = ranked.select("rid", (F.lit(q) + F.when(F.col("__rank") < rem, 1).otherwise(0))
                          .alias("n_new")).where(F.col("n_new") > 0)
    samples = (quota.join(n_nn, "rid")
               .select("rid", "n_nn", F.explode(F.sequence(F.lit(1), F.col("n_new")))
                       .alias("j")))
    pick = (F.floor(uniform(seed + 1, F.col("rid"), F.col("j")) * F.col("n_nn")) + 1).cast("int")
    samples = samples.withColumn("nn", pick) \
        .withColumn("gap", uniform(seed + 2, F.col("rid"), F.col("j")))
    with_y = samples.join(nn.select("rid", "nn", "neighbour_rid"), ["rid", "nn"])
    x = minor.select("rid", "id_student", *[F.col(c).alias(f"x_{c}") for c in cols])
    y = minor.select(F.col("rid").alias("neighbour_rid"), *[F.col(c).alias(f"y_{c}") for c in cols])
    synth = (with_y.join(x, "rid").join(y, "neighbour_rid")
             .select("id_student", F.lit(minority).cast("int").alias("stress_label"),
                     F.lit(True).alias("synthetic"),
                     *[(F.col(f"x_{c}") + F.col("gap") * (F.col(f"y_{c}") - F.col(f"x_{c}")))
                       .alias(c) for c in cols]))
    return original.select(*out_cols).unionByName(synth.select(*out_cols))


def smote_neighbours(rows: DataFrame, cols: Sequence[str] = MODEL_FEATURES, k: int = 5,
                     exact: bool = True, label: str = "stress_label") -> DataFrame:
    """The minority rows with ids and their k neighbour ids (for inspection and tests)."""
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count("*").alias("n")).collect()}
    minority = min(counts, key=lambda c: (counts[c], c))
    base = rows.select("id_student", F.col(label).cast("int").alias("stress_label"), *cols)
    minor = with_row_ids(base.where(F.col("stress_label") == minority), list(cols)).checkpoint()
    return minor, nearest_neighbours(minor, list(cols), k=k, exact=exact)
