"""The divergence of sources against sums over every term."""

from __future__ import annotations

import random
import re
from collections import Counter

from shopflow.llm.divergence import audit

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def slow_audit(docs: list[tuple], least: int, top: int) -> set[tuple]:
    rows = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for _, text, lang, source, *_ in docs]
    rows = [(lang, source, [t.encode().lower() for t in terms]) for lang, source, terms in rows]
    out = set()
    for lang in {r[0] for r in rows}:
        held = Counter(t for l, _, terms in rows if l == lang for t in set(terms))
        kept = sorted(t for t, n in held.items() if n >= least)
        counts = {s: Counter(t for l, source, terms in rows if (l, source) == (lang, s) for t in terms if t in set(kept))
                  for s in {r[1] for r in rows if r[0] == lang}}
        whole = sum(counts.values(), Counter())

        def share(count: Counter) -> dict:
            return {t: 1 + 10**9 * (count[t] + 1) // (sum(count.values()) + len(kept)) for t in kept}

        shares, usual = {s: share(c) for s, c in counts.items()}, share(whole)
        for source, p in shares.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in shares.items() if other != source]
            terms = [((p[t] - usual[t]) ** 2 // usual[t], t) for t in kept if counts[source][t] and p[t] > usual[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                for rank, (value, item) in enumerate(sorted(found, key=lambda f: (-f[0], f[1]))[:most], 1):
                    out.add((lang, source, part, item.decode(), value, rank))
    return out


def test_ranks_and_sums_are_exact(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcÄé文") for _ in range(rng.randrange(1, 5))) for _ in range(250)]
    docs = []
    for i in range(300):
        liked = words[rng.randrange(200):]
        text = "-".join(rng.choice(liked[:rng.choice([3, 50])]) for _ in range(rng.randrange(60)))
        docs.append((i, text.upper() if i % 7 == 0 and text.isascii() else text, rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", None]), "x", 1))
    docs += [(900, None, "en", "silent", "x", 1), (901, "only once here", "fr", "a", "x", 1), (902, None, "fr", "b", "x", 1)] + docs[:20]
    docs.append((903, "ab ac " * 400_000, "en", "long", "x", 1))
    rows = [tuple(r) for r in audit(spark.createDataFrame(docs, SCHEMA).repartition(6), 3, 15).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == slow_audit(docs, 3, 15)
    assert audit(spark.createDataFrame([], SCHEMA)).collect() == []
