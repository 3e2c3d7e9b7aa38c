"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the mixture by its weight. No source is repeated
more than a given number of times: what it cannot fill goes to the others by
their weights, until every target can be met. A target is met by whole
repetitions of the source and a seeded draw of its documents for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrisk.functions.ranking import running_totals
from learnrisk.llm.words import full_text, word_count


def water_level(sources: DataFrame, total: float, max_epochs: float) -> float:
    """The level L at which the targets ``min(max_epochs * size, L * weight)`` add up to ``total``.

    ``sources`` has ``size`` and ``weight``, a row each. Each round clamps the
    sources below the level and shares the rest anew; it is one small aggregate.
    Where all sources together cannot fill ``total``, the level is infinite.
    """
    level, cap = 0.0, F.col("size") * F.lit(float(max_epochs))
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        fixed, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight").cast("double"))), F.lit(0.0))).first()
        if open_weight <= 0:
            return float("inf")
        raised = (total - fixed) / open_weight
        if raised <= level * (1 + 1e-12):
            return level
        level = raised


def mix_sources(documents: DataFrame, weights: DataFrame, epochs: float = 1.5, max_epochs: float = 2.0,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per document: how many of its words the mixture takes.

    ``weights`` has ``source_col`` and ``weight`` (positive) for every source, null
    included. The mixture has ``epochs`` times the words of all documents. Returns
    ``id_col, size, source_size, target, taken``: words of the document and of its
    source, the source's target, and the words taken, repetitions counted. The
    words taken of a source differ from its target by rounding only: after the
    whole repetitions, documents are drawn in a seeded order, and the last one
    drawn gives as many words as are still missing.

    Null texts have no words. Documents without a listed source are not taken
    and have null targets. Repeated rows are drawn together and share evenly.
    The draw depends on seed and id alone, so reruns agree.
    """
    sized = _sized(documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    full_text(text_col).alias("text")), seed).drop("text").checkpoint()
    drawn = _drawn(sized, _plan(sized, weights.select(F.col(source_col).alias("__s"), "weight"), epochs, max_epochs))
    return drawn.select(F.col("id").alias(id_col), F.col("__size").alias("size"), "source_size", "target", "taken")


def upsample(documents: DataFrame, power: float = 0.7, max_epochs: float = 2.0, seed: int = 17,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Documents of small sources repeated, so that sources weigh size to the ``power``.

    The largest source is taken once and others up to ``max_epochs`` times. Every
    document stays at least once, with its own columns and whole text; one that
    the draw cuts is repeated if at least half of it is drawn.
    """
    keyed = documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), full_text(text_col).alias("text"))
    sized = _sized(keyed, seed).drop("text").checkpoint()
    sources = sized.groupBy("source").agg(F.sum("__size").alias("n")).where("n > 0")
    weights = sources.select(F.col("source").alias("__s"), F.pow("n", F.lit(power)).alias("weight"), "n").checkpoint()
    level = F.lit(weights.agg(F.max(F.col("n") / F.col("weight"))).first()[0])
    mixture, words = weights.agg(F.sum(F.least(F.col("n") * max_epochs, F.col("weight") * level)), F.sum("n")).first()
    plan = _plan(sized, weights.drop("n"), (mixture or 0) / (words or 1), max_epochs)

    rows = _sized(documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                   full_text(text_col).alias("text")), seed)
    copies = F.greatest(F.floor(F.col("taken") / F.greatest("__size", F.lit(1)) + 0.5), F.lit(1)).cast("int")
    return (_drawn(rows, plan).select("row", copies.alias("copies"))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def _sized(rows: DataFrame, seed: int) -> DataFrame:
    """Words of each document, and its place in the seeded order."""
    return rows.withColumns({"__size": word_count(F.col("text")), "__draw": F.xxhash64(F.lit(seed), "id")})


def _plan(sized: DataFrame, weights: DataFrame, epochs: float, max_epochs: float) -> DataFrame:
    """For each source: its target, whole repetitions, and where the draw for the rest ends."""
    sources = (sized.groupBy("source").agg(F.sum("__size").alias("size"))
               .join(weights, F.col("source").eqNullSafe(F.col("__s"))).drop("source")
               .withColumn("number", F.xxhash64(F.coalesce("__s", F.lit("")), F.col("__s").isNull()))
               .checkpoint())
    words = sources.agg(F.sum("size")).first()[0] or 0
    level = water_level(sources, words * epochs, max_epochs)
    cap = F.col("size") * F.lit(float(max_epochs))
    target = cap if level == float("inf") else F.least(cap, F.col("weight") * F.lit(level))
    plan = sources.withColumn("target", target).select(
        "__s", "number", F.col("size").alias("source_size"), "target",
        F.floor(F.col("target") / F.greatest("size", F.lit(1)) + 1e-9).alias("whole"))
    rest = F.greatest(F.round(F.col("target") - F.col("whole") * F.col("source_size")), F.lit(0)).cast("long")
    plan = plan.withColumn("rest", rest)

    drawn = (sized.join(plan, F.col("source").eqNullSafe(F.col("__s")))
             .groupBy("number", F.col("__draw").alias("draw"))
             .agg(F.sum("__size").alias("words"), F.first("rest").alias("rest")))
    last = (running_totals(drawn, ["number"], ["draw"], ["words"])
            .where("cum_words >= rest and cum_words - words < rest")
            .select("number", F.col("draw").alias("last_draw"), F.col("words").alias("last_words"),
                    (F.col("rest") - F.col("cum_words") + F.col("words")).alias("last_taken")))
    return plan.join(last, "number", "left").drop("number", "rest").checkpoint()


def _drawn(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with their source's plan and ``taken``, the words that the mixture takes."""
    extra = (F.when(F.col("last_draw").isNull() | (F.col("__draw") > F.col("last_draw")), F.lit(0))
             .when(F.col("__draw") < F.col("last_draw"), F.col("__size"))
             .otherwise(F.expr("__size * last_taken div last_words")))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("__s")), "left")
            .withColumn("taken", F.coalesce(F.col("__size") * F.col("whole") + extra, F.lit(0)).cast("long")))
