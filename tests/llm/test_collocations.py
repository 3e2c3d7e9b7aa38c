"""Frequent phrases and their scores, against counts over all phrases."""

import random
import re
from collections import Counter, defaultdict

from learnrisk.llm.collocations import _in_fewer_tasks, collocations, parse_chunks


def _expected(rows, least, top):
    totals, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for k in range(len(words) - size + 1):
                    counts[lang][tuple(words[k:k + size])] += 1
    out = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                for k in range(len(phrase) - size + 1):
                    inside[phrase[k:k + size]] = max(inside[phrase[k:k + size]], a)
        ranked = []
        for p, a in frequent.items():
            if inside[p] < a:
                score, k = min((1000 * a * totals[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _rows():
    """Made up: prose from a small vocabulary, with copies, odd characters and missing values."""
    draw = random.Random(2)
    words = ["Red", "red", "ÉTÉ", "été", "house", "of", "the", "king", "x y", "New", "York", "日本"]
    rows = []
    for _ in range(150):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n", "!"])
                       for _ in range(draw.randrange(120)))
        rows += [(draw.choice(["en", "de", None]), text)] * draw.choice([1, 1, 1, 4])
    return rows + [("en", None), ("en", ""), ("fr", " .,"), ("de", "new york " * 3000), (None, "one")]


def test_equals_counts_over_all_phrases(spark):
    rows = _rows()
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(6)
    for least, top in ((5, 2000), (30, 7)):
        got = sorted(map(tuple, collocations(frame, least, top).collect()))
        assert got == _expected(rows, least, top) and got


def test_equal_passages_share_chunks(spark):
    """Made up: one long passage behind different openings."""
    draw = random.Random(3)
    passage = " ".join(f"p{draw.randrange(900)}" for _ in range(2000))
    rows = [("en", f"opening {k} " * k + passage) for k in range(20)]
    chunks = parse_chunks(spark.createDataFrame(rows, "lang string, text string")).toPandas()
    shared = chunks[chunks.n == 20]
    assert shared.own.sum() > 1800 and len(chunks) < 2 * len(shared) + 40


def test_other_columns_and_no_rows(spark):
    frame = spark.createDataFrame([("a b", "en", 1, "z")], "text string, lang string, n int, phrase string")
    assert [r.phrase for r in collocations(frame, least=1).collect()] == ["a b"]
    assert collocations(frame.limit(0)).count() == 0


def test_frequent_phrases_are_added_up_from_few_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    assert _in_fewer_tasks(spark.range(100).repartition(cores * 12)).rdd.getNumPartitions() == cores * 3
    assert _in_fewer_tasks(spark.range(100).repartition(cores * 2)).rdd.getNumPartitions() == cores
