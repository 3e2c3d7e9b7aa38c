"""Near words, forms and roots, against a comparison of all words."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from learnrisk.llm.spelling import Acceptor, letter_runs, spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def _expected(counts):
    words = {w: n for w, n in counts.items() if w and len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    forms = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * n:
            forms[w] = best
    out = {}
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        out[w] = forms.get(w), root, n, len(near[w]), words[forms[w]] if w in forms else None
    return out


def _found(frame):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(frame).collect()}


def test_equals_comparison_of_all_words(spark):
    """Made up: words of few letters, so many are near, in chains of rising frequency."""
    draw = random.Random(1)
    counts = Counter()
    for _ in range(1500):
        word = "".join(draw.choice("abé") for _ in range(draw.randrange(5, 11)))
        counts[word] = draw.choice([1, 2, 3, 25, 30, 400])
    counts |= {"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 200, "aaaaaaaaaa": 2000, None: 9, "": 3, "𝒳aaaaaa": 2, "ÿaaaaaa": 2}
    frame = spark.createDataFrame(list(counts.items()), "word string, times int") \
        .selectExpr("word", "explode(sequence(1, times)) as n", "'x' as form")
    assert _found(frame.repartition(7)) == _expected(counts)
    assert _found(frame.limit(0)) == {}


def test_runs_of_letters(spark):
    text = "Straßen-Übergang, x1234567 naïveté̀ ABCDEFGHIJ abcdefg7hijklmn"
    frame = spark.createDataFrame([(text,), (None,)], "text string")
    assert [r[0] for r in frame.select(letter_runs("text")).collect()] == [
        ["Straßen", "Übergang", "naïveté", "ABCDEFGHIJ", "abcdefg", "hijklmn"], []]


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("abc", max_size=6), min_size=1))
def test_composition_accepts_each_pair_once(words):
    pairs = [frozenset(p) for p in Acceptor(sorted(words)).one_edit_apart()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {frozenset((a, b)) for a in words for b in words if _near(a, b)}
