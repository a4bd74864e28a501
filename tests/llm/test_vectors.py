"""Linked and nearest vectors against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest

from shopflow.llm import codes, postings
from shopflow.llm.tables import table

SCHEMA = "vec_id long, embedding array<float>, label int, links string, rank int, node int"
ODD = [None, [], [0.0] * 8, [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0, 2.0]]


@pytest.mark.parametrize("block", [40, 8000])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(codes, "BLOCK", block)
    rng = np.random.default_rng(block)
    heads = rng.standard_normal((12, 8))
    vectors = [(heads[rng.integers(12)] + 0.25 * rng.standard_normal(8)).astype(np.float32) for _ in range(400)]
    vectors += [vectors[3]] * 9 + [2 * vectors[3]]
    rows = [(3 * i, v.tolist(), int(rng.integers(2)), "x", 1, 2) for i, v in enumerate(vectors)]
    rows += [(5000 + i, v, 1, None, None, None) for i, v in enumerate(ODD)] + [(6000, vectors[3].tolist(), None, "", 0, 0)]
    unit = np.array([np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64)) for _, v, *_ in rows[:410]])
    label = np.array([r[2] for r in rows[:410]])
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    group = np.arange(410)
    while (new := np.where(close, group, 999).min(1)).tolist() != group.tolist():
        group = new
    want = {3 * i: (int(close[i].sum()) - 1, 3 * int(group[i]), bool(group[i] == i)) for i in range(410)}
    want |= {r[0]: (0, r[0], True) for r in rows[410:]}
    got = codes.near_duplicates(spark.createDataFrame(rows, SCHEMA), 0.93).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want
    assert codes.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", [False, True])
def test_recall(spark, scale):
    data = table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "embeddings").toPandas()
    vectors = np.array(data["embedding"].tolist(), np.float64)
    if scale:
        vectors = (vectors * np.random.default_rng(1).uniform(0.5, 2, (len(vectors), 1))).astype(np.float32).astype(np.float64)
    rows = [(int(i), v.tolist(), 0, "x", 1, 2) for i, v in zip(data["vec_id"], vectors)]
    rows += [(20 * (10_000 + i), v, 1, None, None, None) for i, v in enumerate(ODD[:-1])]
    got = {}
    for r in postings.nearest(spark.createDataFrame(rows, SCHEMA)).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    ids = data["vec_id"].to_numpy()
    hits = 0
    assert set(got) == set(ids[ids % 20 == 0].tolist())
    for query, found in got.items():
        score = vectors @ vectors[ids == query][0]
        score[ids == query] = -np.inf
        hits += len({v for v, _ in found.values()} & set(ids[np.argsort(-score)[:20]].tolist()))
        assert sorted(found) == list(range(1, 21))
        assert [v for _, v in sorted(found.items())] == sorted(found.values(), key=lambda x: (-x[1], x[0]))
        assert all(abs(score[ids == v][0] - s) < 1e-12 for v, s in found.values())
    assert hits >= 0.9 * 20 * len(got)


def test_few_and_equal_vectors(spark):
    rows = [(i, [1.0, 0.0], 0, "", 0, 0) for i in range(45)] + [(45, [-1.0, 0.0], 0, "", 0, 0)]
    got = [tuple(r)[:3] for r in postings.nearest(spark.createDataFrame(rows, SCHEMA)).orderBy("query_id", "rank").collect()]
    assert got == [(q, n + 1, v) for q in (0, 20, 40) for n, v in enumerate([i for i in range(45) if i != q][:20])]
    few = postings.nearest(spark.createDataFrame(rows[:3], SCHEMA)).orderBy("rank").collect()
    assert [r.vec_id for r in few] == [1, 2]
    assert postings.nearest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_of_other_lengths_are_searched_apart(spark):
    rows = [(i, [1.0, float(i)], 0, "", 0, 0) for i in range(1, 42)] + [(i, [1.0, 0.0, float(i)], 0, "", 0, 0) for i in (100, 101)]
    rows.append((200, [1.0] * 9, 0, "", 0, 0))
    got = {}
    for r in postings.nearest(spark.createDataFrame(rows, SCHEMA)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {20: [i for i in range(41, 20, -1)][:20], 40: [41, *range(39, 20, -1)], 100: [101]}
