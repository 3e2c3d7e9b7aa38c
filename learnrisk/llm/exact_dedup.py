"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Each pass over the texts looks further into them, and only into those that the
pass before could not tell apart from every other text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrisk.llm.membership import flag_members, key_bitmap
from learnrisk.llm.words import SPACE_CLASS, full_text

PREFIX_CHARS = 256


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest_all: bool = False) -> DataFrame:
    """One row per document: which equal text stays, and how many there are.

    Texts are equal when they are identical without ASCII white space. The row
    with the most characters stays, then the one with the smallest id. Returns
    ``id_col, keep_id, group_size, kept, text_sha256``.

    ``text_sha256`` is the digest of the text without white space. Texts that
    length or prefix already single out are not hashed and have a null digest,
    unless ``digest_all`` asks for it. A null text is an empty text, and empty
    texts equal each other. Rows that repeat an id and a text are
    indistinguishable and get the same flags. An empty table gives an empty
    result; other columns are ignored.
    """
    bare = F.regexp_replace("text", f"[{SPACE_CLASS}]+", "")
    texts = (documents.select(F.col(id_col).alias("id"), full_text(text_col).alias("text"))
             .select("id", F.length("text").cast("long").alias("chars"), bare.alias("bare"))
             .withColumn("size", F.length("bare")))
    by_length = _repeated(texts, "size")

    prefix = F.when(F.col("same_length"), F.xxhash64(F.substring("bare", 1, PREFIX_CHARS)))
    opened = flag_members(texts, by_length, ["size"], "same_length").withColumn("prefix", prefix)
    by_prefix = _repeated(opened.where("same_length"), "size", "prefix")

    hashed = flag_members(opened, by_prefix, ["size", "prefix"], "same_prefix")
    open_still = F.col("same_length") & F.col("same_prefix")
    signed = hashed.select("id", "chars", open_still.alias("open"), F.when(
        open_still | F.lit(digest_all), F.sha2("bare", 256)).alias("digest")).checkpoint()

    groups = (signed.where("open").groupBy("digest")
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(-F.col("chars"), "id")).alias("first"))
              .where("n > 1")
              .select(F.col("digest").alias("group"), "n", F.col("first.id").alias("keep"),
                      (-F.col("first.col1")).alias("keep_chars")))
    found = signed.join(groups, F.col("digest") == F.col("group"), "left")
    alone = F.col("n").isNull()
    return found.select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("id").eqNullSafe(F.col("keep")) & (F.col("chars") == F.col("keep_chars")))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def _repeated(rows: DataFrame, *cols: str) -> DataFrame:
    """Bitmap of the values of ``cols`` that more than one row has."""
    return key_bitmap(rows.groupBy(*cols).count().where("count > 1"), *cols)
