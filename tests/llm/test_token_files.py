"""Token files give back every document's ids, in order, and single documents."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopflow.llm import token_files
from shopflow.llm.token_files import read_tokens, stretches, write_tokens

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, start string, part int"


@pytest.mark.parametrize("block", [400, 12 << 20])
def test_round_trip(spark, monkeypatch, tmp_path, block):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", block)
    rng = random.Random(8)
    texts = [None, "", *(" ".join(rng.choices(["tea", "house", "Ωmega", "\nrun"], k=rng.randrange(200))) for _ in range(300))]
    rows = [(7 * (500 - i), t, "x", 1) for i, t in enumerate(texts)]
    folder = str(tmp_path / "tokens")
    write_tokens(spark.createDataFrame(rows, SCHEMA), folder, BYTES, 0)
    plain, start, want = Tokenizer.from_file(BYTES), 0, {}
    for doc, text, *_ in sorted(rows):
        want[doc] = (start, [*plain.encode(text or "", add_special_tokens=False).ids, 0])
        start += len(want[doc][1])
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_tokens(spark, folder).collect()}
    assert got == want
    some = read_tokens(spark, folder, [rows[5][0], rows[100][0], -1]).collect()
    assert {r.doc_id: r.start for r in some} == {rows[i][0]: want[rows[i][0]][0] for i in (5, 100)}


def test_no_documents(spark, tmp_path):
    write_tokens(spark.createDataFrame([], SCHEMA), str(tmp_path / "tokens"), BYTES, 0)
    assert read_tokens(spark, str(tmp_path / "tokens")).count() == 0


def test_single_documents_open_their_own_blocks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 10)
    folder = str(tmp_path / "tokens")
    write_tokens(spark.createDataFrame([(i, "ten letters", "x", 1) for i in range(50)], SCHEMA), folder, BYTES, 0)
    plan = read_tokens(spark, folder, [7])._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(first,7)" in plan and "GreaterThanOrEqual(last,7)" in plan
    assert [r.doc_id for r in read_tokens(spark, folder, [7]).collect()] == [7]
    assert read_tokens(spark, folder, []).count() == 0


def test_the_dictionary_learns_from_whole_documents():
    short, long = bytes(range(200)) * 50, b"a" * 5_000_000 + b"z" * 5_000
    assert b"".join(stretches(short)) == short and stretches(b"") == []
    assert len(stretches(long)) == token_files.STRETCHES and b"z" in stretches(long)[-1]
