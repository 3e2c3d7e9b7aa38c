"""Benchmark decontamination: find short test items inside documents of any length.

Containment is one-sided: the share of an item's word shingles that a document
has. Items are partitioned by size, and each partition keeps the MinHash sketch
that its sizes need: if an item of n shingles may miss m of them, its m + 1
smallest hashes cannot all be missing. A document that has none of them is
ruled out; the others are compared by their full shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnrisk.llm.membership import flag_members, key_bitmap
from learnrisk.llm.words import SHINGLE_WORDS, full_text, shingles, word_list

THRESHOLD = 0.8
#: Sketches of up to so many hashes are broadcast (some 100 MB); beyond it, a
#: bitmap thins out the documents' shingles before a shuffled join.
BROADCAST_HASHES = 2_000_000


def contained_items(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of a document and an item of which it has at least ``threshold``.

    Words are lower-cased and split at ASCII white space; shingles are runs of
    five words. An item with fewer words is looked up as a run of its own length,
    so an item of one common word is in most documents. Returns ``id_col, item_col, n_item, n_found,
    containment``, one row per pair. Null and empty texts contain nothing and
    are contained nowhere; repeated rows count once; where an id is repeated
    with several texts, its best match counts.
    """
    items = (benchmark.select(F.col(item_col).alias("item"), word_list(F.lower(full_text(item_text_col))).alias("words"))
             .select("item", F.size("words").alias("n_words"), F.array_distinct(_phrases("words")).alias("phrases"))
             .withColumn("n", F.size("phrases")).where("n > 0")
             .withColumn("size_class", F.floor(F.log2("n"))).checkpoint())
    short = sorted(r.n_words for r in items.where(F.col("n_words") < SHINGLE_WORDS).select("n_words").distinct().collect())
    largest = F.pow(F.lit(2), F.col("size_class") + 1) - 1
    sketch = (items.withColumn("keep", (largest - F.ceil(largest * threshold) + 1).cast("int"))
              .withColumn("hashes", F.sort_array(F.transform("phrases", lambda p: F.xxhash64(p))))
              .select("item", F.explode(F.slice("hashes", F.lit(1), F.col("keep"))).alias("hash")).checkpoint())

    words = documents.select(F.col(id_col).alias("doc"), word_list(F.lower(full_text(text_col))).alias("words"))
    hashed = words.select("doc", F.explode(F.transform(_phrases("words", short), lambda p: F.xxhash64(p))).alias("hash"))
    if sketch.count() <= BROADCAST_HASHES:
        sketch = F.broadcast(sketch)
    else:
        hashed = flag_members(hashed, key_bitmap(sketch, "hash"), ["hash"], "maybe").where("maybe").drop("maybe")
    candidates = hashed.join(sketch, "hash").select("doc", "item").distinct().checkpoint()

    opened = flag_members(words, key_bitmap(candidates, "doc"), ["doc"], "maybe").where("maybe")
    phrases = opened.select("doc", F.array_distinct(_phrases("words", short)).alias("has"))
    compared = (phrases.join(candidates.groupBy("doc").agg(F.collect_list("item").alias("items")), "doc")
                .select("doc", "has", F.explode("items").alias("item"))
                .join(items, "item")
                .select("doc", "item", "n", F.size(F.array_intersect("phrases", "has")).alias("found")))
    return (compared.groupBy("doc", "item", "n").agg(F.max("found").alias("found"))
            .where(F.col("found") >= F.ceil(F.col("n") * F.lit(threshold) - 1e-9))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), F.col("n").cast("long").alias("n_item"),
                    F.col("found").cast("long").alias("n_found"), (F.col("found") / F.col("n")).alias("containment")))


def _phrases(words: str, short: list[int] | None = None) -> Column:
    """All runs of five words, and of each length in ``short``."""
    found = shingles(F.col(words), lambda run: F.array_join(run, " "))
    for n in short or []:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(1)))
        found = F.concat(found, F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " ")))
    return found


def clean_documents(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaked = contained_items(documents, benchmark, id_col, text_col).select(F.col(id_col).alias("__leaked")).distinct()
    return documents.join(leaked, F.col(id_col) == F.col("__leaked"), "left_anti")
