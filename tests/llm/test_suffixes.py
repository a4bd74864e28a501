"""Repeated passages against a brute-force search of every word window."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shopflow.llm import suffixes
from shopflow.llm.suffixes import repeated_spans, without_repeats

SCHEMA = "doc_id long, text string, spans string, start int"


def slow_spans(docs: dict[int, str], words: int) -> dict[int, set[int]]:
    """Repeated word positions of each document."""
    seen, found = {}, {}
    for doc in sorted(docs):
        run = docs[doc].encode().split()
        for i in range(len(run) - words + 1):
            first = seen.setdefault(tuple(run[i:i + words]), (doc, i))
            if first[0] != doc or i >= first[1] + words:
                found.setdefault(doc, set()).update(range(i, i + words))
    return found


@pytest.mark.parametrize("block", [1, 3000, 8 << 20])
def test_spans_match_every_window(spark, monkeypatch, block):
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", block)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["ñandú", "x\x1cy"]
    passages = [[rng.choice(words) for _ in range(n)] for n in (24, 25, 26, 40, 90, 200)]
    docs = {}
    for doc in range(80):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randrange(40))]
                 for _ in range(rng.randrange(5))]
        docs[doc * 3] = rng.choice([" ", "\n", " \t "]).join(w for part in parts for w in part)
    docs[900] = "again and " * 400
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs.items()], SCHEMA)
    got = {}
    for r in repeated_spans(frame, 25).collect():
        got.setdefault(r.doc_id, set()).update(range(r.start, r.stop))
    want = slow_spans(docs, 25)
    assert got == want
    kept = {r.doc_id: r.text for r in without_repeats(frame, 25).collect()}
    for doc, text in docs.items():
        run = text.encode().split()
        assert kept[doc].encode().split() == [w for i, w in enumerate(run) if i not in want.get(doc, ())]
        assert doc in want or kept[doc] == text


def test_odd_rows(spark):
    long = " ".join(f"n{i}" for i in range(60))
    rows = [(1, long, "a", 1), (1, long, "a", 1), (2, None, None, None), (3, "", "", 0), (None, long, "n", 1), (4, long, "b", 2)]
    out = without_repeats(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "spans", "start"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(rows[:-1] + [(4, "", "b", 2)], key=str)
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_hash_alike_in_any_stretch(monkeypatch):
    data = np.frombuffer(b" a bb  a a-word-longer-than-a-stretch bb a\nbb", np.uint8)
    bounds = suffixes.word_bounds(data)
    whole = suffixes.range_hashes(data, *bounds)
    monkeypatch.setattr(suffixes, "HASHED_BYTES", 5)
    assert suffixes._word_hashes(data, *bounds).tolist() == whole.tolist()


def test_common_suffixes_are_compared_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "MOST_RUNS", 5)
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", 1)
    passage = " ".join(f"p{i}" for i in range(70))
    docs = {i: f"{' '.join(f'a{i}x{k}' for k in range(i))} {passage} {passage if i % 7 == 0 else ''} b{i}" for i in range(40)}
    got = {}
    for r in repeated_spans(spark.createDataFrame([(i, t, "", 0) for i, t in docs.items()], SCHEMA), 25).collect():
        got.setdefault(r.doc_id, set()).update(range(r.start, r.stop))
    assert got == slow_spans(docs, 25)


def test_documents_that_share_one_phrase_keep_their_text(spark):
    rng = random.Random(8)
    phrase = "this phrase of ten words is in each made up document".split()[:10]
    rows = []
    for doc in range(60_000):
        own = [f"{rng.getrandbits(40):x}" for _ in range(60)]
        rows.append((doc, " ".join(own[:30] + phrase + own[30:]), "x", 1))
    assert repeated_spans(spark.createDataFrame(rows, SCHEMA), 50).count() == 0
