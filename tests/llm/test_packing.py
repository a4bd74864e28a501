"""Packed sequences hold every document once, without gaps, and are nearly full."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopflow.llm import packing
from shopflow.llm.packing import best_fit, packed_documents
from shopflow.llm.tokens import encode

SCHEMA = "doc_id long, text string, length string, offset int"
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", "one", " a  b\n\n c \t\nd ", "x  \n y  z", "nul\0 in it", "it's\x1c \x85 ok! <|endoftext|> é é\n", "\n", "  ", "a\n b" * 9]


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_ids_are_those_of_whole_texts(path):
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices(["a", "The", " ", "\n", "é", "\t", "'s", "1", "\x1d", "　", ", "], k=40)) for _ in range(500)]
    for texts in (texts, [t for t in texts if "\0" not in t]):
        ids, ends = encode(pa.array(texts, pa.string()), path)
        for text, start, stop in zip(texts, [0, *ends], ends):
            assert ids[start:stop].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_best_fit_fills_bins():
    sizes = np.random.default_rng(1).integers(1, 101, 2000)
    bins, offsets = best_fit(sizes, 100)
    for b in set(bins):
        at, size = offsets[bins == b], sizes[bins == b]
        order = np.argsort(at)
        assert (at[order] == np.cumsum(size[order]) - size[order]).all() and size.sum() <= 100
    assert bins.max() + 1 <= 1.05 * sizes.sum() / 100


# Tasks of only twenty documents each have little choice, so they may waste a little more.
@pytest.mark.parametrize(("tasks", "waste"), [(1, 1.02), (30, 1.05)])
def test_documents_are_packed_whole(spark, monkeypatch, tasks, waste):
    monkeypatch.setattr(packing, "FAN_IN", 3)
    rng = random.Random(4)
    texts = [None, *ODD, *(" ".join(rng.choices(["tea", "house", "Ωmega", "run"], k=rng.choice([3, 50, 200]))) for _ in range(600))]
    docs = [(i // 2 if i < 4 else i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None)]
    got = packed_documents(spark.createDataFrame(docs, SCHEMA).repartition(tasks), WORDS, 1, 128).collect()
    plain = Tokenizer.from_file(WORDS)
    plain.encode_special_tokens = True
    want = []
    for doc, text, *_ in docs:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(doc, i, at, len(ids[at:at + 128]), zlib.crc32(ids[at:at + 128])) for i, at in enumerate(range(0, len(ids), 128))]
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    assert len(sequences) <= waste * sum(r.length for r in got) / 128 + 2


def test_no_documents(spark):
    assert packed_documents(spark.createDataFrame([], SCHEMA), WORDS).count() == 0
