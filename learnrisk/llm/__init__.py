"""Preparation of text corpora for language-model training.

Deduplication, filtering, extraction, formatting, mixing and token output for
document tables. Nothing else in the package depends on these modules.
"""
