"""Jobs over the corpus tables: each applies one operator to a whole table.

Every job takes ``(spark, folder)``. The folder holds the tables as
``<name>.parquet``: ``documents``, ``pages``, ``benchmark``, ``labels`` and
``conversations``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrisk.llm import (chat_format, collocations, decontaminate, exact_dedup, mixing, near_dedup, page_text,
                           passages, repeats, secret_scan, token_files, toxicity)
from learnrisk.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal texts stays, with the digest of every text."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"), digest_all=True)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the share they contain."""
    return decontaminate.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


#: Documents that score as much or more count as toxic.
TOXIC_SCORE = 0.3


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out to test the model."""
    documents = _table(spark, folder, "documents")
    model = toxicity.fit_model(documents, _table(spark, folder, "labels"), ~_held_out("__id"))
    return toxicity.score_texts(documents, model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def _held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stays without passages of 200 bytes that occur elsewhere."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).drop("kept")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two to five words of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def removed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stays without passages of 50 words that an earlier one has."""
    return passages.remove_passages(_table(spark, folder, "documents")).drop("kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    return page_text.extract_text(_table(spark, folder, "pages"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document for a mixture of one and a half epochs.

    Sources weigh 3, 1 and 2 in turn, by name, and none is repeated more than twice.
    """
    documents = _table(spark, folder, "documents")
    return mixing.mix_sources(documents, turn_weights(documents), epochs=1.5, max_epochs=2.0)


def turn_weights(documents: DataFrame, turn: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Weights given to the sources in turn: by name, null last. One row per source."""
    place = F.expr(f"(row_number() over (order by source nulls last) - 1) % {len(turn)}")
    return (documents.select("source").distinct()
            .select("source", F.element_at(F.array(*map(F.lit, turn)), place.cast("int") + 1).alias("weight")))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets by document: a count for each kind, and where they are."""
    documents = _table(spark, folder, "documents")
    paths, findings = secret_scan.scan_secrets(documents, scratch_path(spark, "secret-ledger"), path_col="doc_id")
    kinds = [rule.kind for rule in secret_scan.RULES]
    place = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    listed = F.transform(F.sort_array(F.collect_list(F.struct("start", place, "kind", "end"))),
                         lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    by_blob = findings.groupBy("blob").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds],
        F.array_join(listed, ",").alias("spans"))
    spans = F.coalesce("spans", F.lit(""))
    return paths.join(by_blob, "blob", "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format text-only conversations, and sum up what can be read back from them."""
    parts = chat_format.text_part(F.coalesce("text", F.lit("")))
    chats = chat_format.format_chats(turns.withColumn("parts", parts))
    said = chat_format.read_turns(F.col("formatted"))
    trained = chat_format.trained_text(F.col("segments"))
    return (chats.select("conv_id", "formatted", said.alias("said"), trained.alias("trained"))
            .select("conv_id", F.size("said").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("said", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


#: The id that ends a document in token files.
END_ID = 2


def token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, and read them back."""
    return tokenized(spark, _table(spark, folder, "documents"))


def tokenized(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents as they stand in new token files below the checkpoint folder.

    ``tokenizer`` is the path of a tokenizer file; the default is the 50,000-token
    byte-level one in the folder that TOKENIZER_DIR names.
    """
    path = Path(tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    files = scratch_path(spark, "tokens")
    token_files.write_token_files(documents, files, path.read_text(), END_ID)
    return token_files.read_documents(spark, files)
