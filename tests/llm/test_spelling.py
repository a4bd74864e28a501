"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import random
from collections import Counter

from shopflow.llm.spelling import variants, words_of


def near(a: str, b: str) -> bool:
    """Whether exactly one letter is inserted, left out or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def slow_variants(words: list[str], letters: int, least: int, times: int) -> set[tuple]:
    count = {w: n for w, n in Counter(words).items() if len(w) >= letters and n >= least}
    around = {w: [v for v in count if near(v, w)] for w in count}
    form = {}
    for word, others in around.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form[word] = best if best and count[best] >= times * count[word] else None
    rows = set()
    for word in count:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, count[word], len(around[word]), count.get(form[word])))
    return rows


def test_every_near_pair_is_found(spark):
    rng = random.Random(7)
    words = []
    for _ in range(700):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(1, 8)))
        words += [word] * rng.choice([1, 2, 3, 10, 60])
    long = "ab" * 3000  # a made-up word far longer than any real one
    words += [long] * 50 + [long[:4001] + long[4002:]] * 3 + [long[:-1] + "c"] * 2
    rows = variants(spark.createDataFrame([(w,) for w in words], "word string").repartition(5), 3, 2, 3).collect()
    assert len(rows) == len({r.word for r in rows})
    assert {tuple(r) for r in rows} == slow_variants(words, 3, 2, 3)


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "ÄRGER Don't x2y", "x"), (3, "ÄRGER Don't x2y", "x")], "doc_id long, text string, word string")
    assert sorted(tuple(r) for r in words_of(docs).collect()) == sorted([(3, w) for w in ("Ärger", "don", "t", "x", "y")] * 2)
    assert variants(words_of(docs)).collect() == []
    assert variants(spark.createDataFrame([(None,)] * 9, "word string")).collect() == []
