"""Ids by merge replay are those of the tiktoken library, and decode to the text."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import tiktoken

from shopflow.llm.merges import PATTERN, merged_ids, round_trip

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, ids_sha256 string, n_tokens int"


def library(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN.pattern, mergeable_ranks=known, special_tokens={})


def random_texts(count: int) -> list[str]:
    rng = random.Random(6)
    parts = ["the", "tion", "aaaa", "ababab", "Ünder", " ", "  ", "\n", "'re", "1234", "!!", "\t", "é", "日本", "\x1c", "zq", "."]
    return ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(count)]


def test_vocabulary_where_a_merge_makes_a_pair_of_lower_rank(tmp_path):
    # Made up: "xab" and "xaba" rank before "ab", which ranks before "xa".
    tokens = [bytes([b]) for b in range(256)] + [b"xaba", b"xab", b"ab", b"xa", b"aba", b"abab"]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    rng = random.Random(1)
    words = ["".join(rng.choices("xab", k=rng.randrange(1, 14))) for _ in range(2000)]
    want = library(str(path))
    assert [np.frombuffer(i, "<u4").tolist() for i in merged_ids(str(path), words)] == [want.encode_ordinary(w) for w in words]


def test_words_of_a_million_letters():
    rng = random.Random(2)
    words = ["the" * 330_000, "".join(rng.choices("etaoinsh", k=1_000_000))]
    want = library(RANKS)
    for word, ids in zip(words, merged_ids(RANKS, words), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == want.encode_ordinary(word)


def test_documents(spark):
    texts = [None, "", *random_texts(400), "long" * 5000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(0, None, "x", 1), (None, "nul\0", None, None)]
    want = library(RANKS)
    expected = []
    for doc, text, *_ in rows:
        ids = want.encode_ordinary(text or "")
        assert want.decode(ids) == (text or "")
        expected.append((doc, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    got = map(tuple, round_trip(spark.createDataFrame(rows, SCHEMA), RANKS).collect())
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert round_trip(spark.createDataFrame([], SCHEMA), RANKS).count() == 0
