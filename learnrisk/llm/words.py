"""Column expressions for words and word shingles, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ASCII white space between words: blank, tab and the line and page breaks.
SPACE_CLASS = r"\x20\x09-\x0D"
SHINGLE_WORDS = 5


def full_text(text: str | Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_list(text: Column) -> Column:
    """The words of a text in order; white space at either end makes no word."""
    return F.filter(F.split(text, f"[{SPACE_CLASS}]+"), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[^{SPACE_CLASS}]+")).cast("long")


def shingles(words: Column, make) -> Column:
    """``make`` of every run of five words; of all words together where there are fewer.

    No words give an empty array.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))
    return F.when(F.size(words) > 0,
                  F.transform(starts, lambda i: make(F.slice(words, i, SHINGLE_WORDS)))
                  ).otherwise(F.array().cast("array<string>"))
