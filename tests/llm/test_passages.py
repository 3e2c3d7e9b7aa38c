"""Passages of 50 words that an earlier document has, against a search over all windows."""

import random

import pytest

from learnrisk.llm.passages import remove_passages, repeated_passages


def _expected(docs: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, int, str]]:
    first_in, out = {}, {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - length + 1):
            window = tuple(words[k:k + length])
            if first_in.setdefault(window, doc_id) < doc_id:
                gone.update(range(k, k + length))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out[doc_id] = len(words), len(gone), kept.decode()
    return out


def _removed(frame, length):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_passages(frame, length).collect()}


@pytest.fixture(scope="module")
def documents():
    """Made up: texts that share passages, whole or with a changed word, and odd ones."""
    draw = random.Random(4)
    vocabulary = [f"w{k}é" for k in range(300)]

    def prose(n):
        return [draw.choice(vocabulary) for _ in range(n)]

    shared = prose(120)
    docs = []
    for doc_id in range(10, 70):
        passage = shared[draw.randrange(40):draw.randrange(70, 120)]
        for _ in range(draw.randrange(4)):
            passage[draw.randrange(len(passage))] = draw.choice(vocabulary)
        docs.append((doc_id, "  ".join(prose(draw.randrange(30)) + passage + prose(draw.randrange(30)))))
    again = " ".join(prose(60))
    docs += [(1, None), (2, ""), (3, " \t\n"), (4, again), (5, f"{again}\n{again}"), (6, "a " * 400), (7, "a " * 90),
             (8, "b " * 400), (9, " ".join(prose(80))), (90, " ".join(shared * 30)), (91, docs[5][1])]
    return docs


@pytest.mark.parametrize("length", [50, 20])
def test_equals_search_over_all_windows(spark, documents, length):
    frame = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    assert _removed(frame, length) == _expected(documents, length)


def test_many_copies_with_single_changes(spark):
    """Made up: copies of one text, each with another word changed, around one anchor."""
    draw = random.Random(9)
    base = [f"v{draw.randrange(500)}" for _ in range(95)]
    docs = []
    for doc_id in range(250):
        words = list(base)
        words[draw.randrange(len(words))] = f"x{doc_id % 40}"
        docs.append((doc_id, " ".join(words)))
    assert _removed(spark.createDataFrame(docs, "doc_id long, text string"), 50) == _expected(docs, 50)


def test_spans_are_maximal(spark):
    words = [f"u{k}" for k in range(200)]
    docs = [(1, " ".join(words)), (2, "x " + " ".join(words[20:150]) + " y " + " ".join(words[100:160]))]
    found = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r.id, [tuple(s) for s in r.spans]) for r in found] == [(2, [(1, 131), (132, 192)])]


def test_other_columns_and_no_rows(spark):
    frame = spark.createDataFrame([(1, "a b", 5, "s")], "doc_id long, text string, id int, spans string")
    assert _removed(frame, 50) == {1: (2, 0, "a b")}
    assert _removed(frame.limit(0), 50) == {}
