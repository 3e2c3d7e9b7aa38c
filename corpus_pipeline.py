"""From a raw document table to token files for training.

Each stage takes ``(spark, documents, folder)``. Its result is written as Parquet and
read again as the next stage's documents, so a stage can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrisk.llm import corpus_jobs, decontaminate, mixing, near_dedup, toxicity
from learnrisk.session import scratch_path


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that don't score as toxic by a model fitted on the labelled ones."""
    model = toxicity.fit_model(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.drop_toxic(documents, model, corpus_jobs.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts share 80 % of their word shingles.

    Repeated rows leave one. Documents without an id cannot be told apart and all stay.
    """
    groups = near_dedup.near_duplicates(documents).where("kept").select(F.col("doc_id").alias("__kept"))
    kept = documents.join(groups, F.col("doc_id").eqNullSafe(F.col("__kept")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.clean_documents(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Small sources repeated, up to twice, and every document at least once."""
    return mixing.upsample(documents)


def write_tokens(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents as they stand in the token files, in order."""
    return corpus_jobs.tokenized(spark, documents)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns what the last one does."""
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    written = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, kept, folder).write.parquet(f"{written}/stage-{number}")
        kept = spark.read.parquet(f"{written}/stage-{number}")
    return kept
