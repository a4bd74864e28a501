"""SimHash groups against a brute-force comparison of every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from shopflow.llm.components import components, local_roots
from shopflow.llm.simhash import _gray_rank, fingerprint, near_duplicates, near_links

SCHEMA = "doc_id long, text string, fingerprint int"


def slow_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    runs = [words[i:i + 3] for i in range(len(words) - 2)] if len(words) >= 3 else [words] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(nodes: dict[int, int], bits: int) -> dict[int, int]:
    group = {n: n for n in nodes}
    while True:
        before = dict(group)
        for a in nodes:
            for b in nodes:
                if (nodes[a] ^ nodes[b]).bit_count() <= bits:
                    group[a] = min(group[a], group[b])
        if group == before:
            return group


@pytest.mark.parametrize("spread", [1, 2, 64])
def test_hierarchy_links_what_all_pairs_link(spread):
    rng = random.Random(spread)
    heads = [rng.getrandbits(64) for _ in range(5)]
    codes = sorted({rng.choice(heads) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(spread + 1)))
                    & (1 << 64) - 1 for _ in range(150)})
    codes = np.array(codes, np.uint64)
    codes = codes[np.argsort(_gray_rank(codes))]
    a, b = near_links(np.zeros(len(codes), np.int64), codes, 3)
    got = local_roots(len(codes), a, b)
    assert dict(enumerate(got)) == slow_groups(dict(enumerate(map(int, codes))), 3)


def test_documents_group_as_by_brute_force(spark):
    rng = random.Random(1)
    words = [f"Word{i}" for i in range(300)]
    rows = []
    for i in range(60):
        base = [rng.choice(words) for _ in range(rng.choice([1, 2, 3, 40, 300]))]
        rows += [" ".join(base)] * rng.randrange(1, 3)
        base[rng.randrange(len(base))] = "changed"
        rows.append("\n".join(base))
    rows += ["", None, "  \t", "Ünï code\x1cx y z", "a " * 300_000]
    docs = [(1000 - i, text, i) for i, text in enumerate(rows)] + [(1000, rows[0], 7)]
    got = near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(got) == len(docs)
    prints = {i: slow_fingerprint(t or "") if len(t or "") < 9999 else fingerprint(t) for i, t, _ in docs}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == slow_groups(prints, 3)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 400), (500, 400), (7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {500: 400}
