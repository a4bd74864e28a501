"""Scores against a direct context-tree weighting, and against word counts on held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from shopflow.llm import context_tree
from shopflow.llm.context_tree import DEPTH, normal_form, scores

SCHEMA = "doc_id long, text string, score string, shard int"


class SlowTree:
    """Context-tree weighting of one binary choice, by recursion over contexts."""

    def __init__(self):
        self.count = defaultdict(lambda: [0, 0])
        self.longer = defaultdict(set)
        self.known = {}

    def learn(self, context: bytes, bit: int):
        for n in range(DEPTH + 1):
            self.count[context[:n]][bit] += 1
            if n:
                self.longer[context[:n - 1]].add(context[:n])

    def own(self, node: bytes) -> float:
        a, b = self.count[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def log(self, node: bytes) -> float:
        if node not in self.known:
            own = self.own(node)
            if len(node) < DEPTH:
                below = sum(map(self.log, self.longer[node]))
                high = max(own, below)
                own = high + math.log(0.5 * math.exp(own - high) + 0.5 * math.exp(below - high))
            self.known[node] = own
        return self.known[node]

    def chance(self, context: bytes, n: int = 0) -> float:
        node = context[:n]
        a, b = self.count[node] if node in self.count else (0, 0)
        one = (b + 0.5) / (a + b + 1)
        if n == DEPTH or context[:n + 1] not in self.count:
            return one
        below = sum(map(self.log, self.longer[node]))
        share = 1 / (1 + math.exp(min(700, below - self.own(node))))
        return share * one + (1 - share) * self.chance(context, n + 1)


def steps(data: bytes):
    for i, byte in enumerate(data):
        context = bytes(data[i - 1 - n] if n < i else 10 for n in range(DEPTH))
        for bit in range(8):
            yield (bit, byte >> (8 - bit)), context, byte >> (7 - bit) & 1


def held_out(doc: int) -> bool:
    return zlib.crc32(str(doc).encode()) % 10 == 0


def test_scores_match_a_direct_tree(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "CHUNK_BYTES", 500)
    rng = random.Random(7)
    docs = {i: " ".join(rng.choices(["The", "cat", "çat", "sat", "on\n", "x" * 9, "17"], k=rng.randrange(12))) for i in range(60)}
    docs |= {60: "zebra unheard", 61: "", 62: None, 63: " \t\x1c É"}
    trees, words = defaultdict(SlowTree), Counter()
    for doc, text in docs.items():
        if not held_out(doc):
            words.update([*(text or "").encode().lower().split(), None])
            for tree, context, bit in steps(normal_form(text or "")):
                trees[tree].learn(context, bit)
    got = scores(spark.createDataFrame([(i, t, "x", 1) for i, t in docs.items()], SCHEMA)).collect()
    assert len(got) == len(docs) and any(r.held_out for r in got)
    for r in got:
        text = docs[r.doc_id] or ""
        tokens = [*text.encode().lower().split(), None]
        want = sum(math.log10(trees[t].chance(c) if bit else 1 - trees[t].chance(c)) for t, c, bit in steps(normal_form(text)))
        base = sum(math.log10((words[t] + 0.1) / (words.total() + 0.1 * (len(words) + 1))) for t in tokens)
        assert (r.held_out, r.n_tokens, r.n_known) == (held_out(r.doc_id), len(tokens), sum(t in words for t in tokens))
        assert r.train_tokens == words.total() and abs(r.base_score - base) < 1e-9 * abs(base) + 1e-9
        assert abs(r.score - want) < 1e-6 * abs(want) + 1e-6


def test_no_documents(spark):
    assert scores(spark.createDataFrame([], SCHEMA)).count() == 0


def test_questions_of_many_chunks_are_summed_in_parts(monkeypatch):
    monkeypatch.setattr(context_tree, "MERGED_KEYS", 40)
    rng, want, batches = random.Random(2), defaultdict(Counter), []
    for shard in (3, 4):
        for chunk in range(30):
            keys = np.array(sorted(rng.sample(range(90), rng.randrange(1, 20))), np.uint64)
            want[shard].update({int(k): chunk for k in keys})
            batches.append(pa.RecordBatch.from_arrays([
                pa.array([chunk]), pa.array([shard], pa.int32()), pa.array([context_tree._packed(keys)]),
                pa.array([context_tree._packed(np.full(len(keys), chunk, np.uint32))])], ["chunk", "shard", "keys", "counts"]))
    for batch in context_tree._totalled(iter(batches)):
        keys, counts = (context_tree._unpacked(batch[name][0], kind) for name, kind in (("keys", "<u8"), ("counts", "<f8")))
        assert dict(zip(keys.tolist(), counts.tolist(), strict=True)) == want.pop(batch["shard"][0].as_py())
    assert not want
