"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

A document's fingerprint has 64 bits, each set when more than half of its
shingle hashes have it set.  Fingerprints that differ in few bits link their
documents.  To find all such pairs without comparing every pair:

* fingerprints are dealt out by masked bit patterns: cut into ``bits + 2``
  segments, two fingerprints within ``bits`` differences agree on at least
  two whole segments, so they meet under that pair of segments;
* within a pattern they are sorted by Gray rank and indexed by a hierarchy of
  nodes, each holding the bits that all fingerprints below it share;
* the search goes down pairs of nodes: a pair whose shared bits already differ
  too much is dropped with all below it, and one whose bits cannot differ too
  much is linked as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import components, local_roots
from shopflow.llm.tables import stored, texts_of

FAN_OUT = 16
SEED = 42
# Shingles whose bits are counted at once, and node pairs compared at once.
SHINGLES_AT_ONCE = 1 << 15
PAIRS_AT_ONCE = 1 << 21
# Fingerprints of one pattern searched in one task; more are split into blocks.
BLOCK = 20_000


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of a text's ``shingle``-word sequences, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space.  Fewer
    words than ``shingle`` count as one sequence; no words give 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    form = b" ".join([b"%b"] * min(shingle, len(words)))
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        part = words[at:min(at + SHINGLES_AT_ONCE, count) + shingle - 1]
        runs = zip(*(part[i:] for i in range(min(shingle, len(words)))), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(form % run, SEED) for run in runs], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the fingerprint as a signed long."""
    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return texts_of(docs).mapInArrow(printed, "doc_id long, fingerprint long")


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _spans(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each span, its number and every index in it."""
    size = stop - start
    owner = np.repeat(np.arange(len(size)), size)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + start[owner]


def _hierarchy(group: np.ndarray, codes: np.ndarray) -> list[tuple]:
    """Levels from single fingerprints up to one node a group.

    A level holds, for each node, the bits its fingerprints share, their
    values, the group, and the span of its children one level down.
    """
    every = np.full(len(codes), ~np.uint64(0))
    at = np.arange(len(codes))
    levels = [(every, codes, group, at, at + 1)]
    while len(np.unique(levels[-1][2])) < len(levels[-1][2]):
        shared, value, group, *_ = levels[-1]
        first = np.r_[True, group[1:] != group[:-1]]
        place = np.arange(len(group)) - np.maximum.accumulate(np.where(first, np.arange(len(group)), 0))
        start = np.flatnonzero(place % FAN_OUT == 0)
        ones = np.bitwise_and.reduceat(value & shared, start)
        zeros = np.bitwise_and.reduceat(~value & shared, start)
        levels.append((ones | zeros, ones, group[start], start, np.r_[start[1:], len(group)]))
    return levels


def near_links(group: np.ndarray, codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect all codes of a group within ``bits`` differences.

    ``group`` is sorted, and ``codes`` by Gray rank within it.  The pairs
    join the same codes as all close pairs would, without listing them all.
    """
    levels = _hierarchy(group, codes)
    first = [np.arange(len(codes))]
    for _, _, _, start, _ in levels[1:]:
        first.append(first[-1][start])
    last = [np.r_[f[1:], len(codes)] for f in first]
    root = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, root, root)]
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while todo:
        level, a, b = todo.pop()
        if len(a) > PAIRS_AT_ONCE:
            todo += [(level, a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        shared, value = levels[level][:2]
        both = shared[a] & shared[b]
        differ = np.bitwise_count((value[a] ^ value[b]) & both)
        near = differ <= bits
        whole = near & (differ + np.bitwise_count(~both) <= bits)
        for side in (a, b):
            owner, member = _spans(first[level][side[whole]], last[level][side[whole]])
            left.append(first[level][a[whole]][owner])
            right.append(member)
        a, b = a[near & ~whole], b[near & ~whole]
        if level and len(a):
            start, stop = levels[level][3:]
            pair, x = _spans(start[a], stop[a])
            again, y = _spans(np.where(a[pair] == b[pair], x, start[b[pair]]), stop[b[pair]])
            todo.append((level - 1, x[again], y))
    return np.concatenate(left), np.concatenate(right)


def _patterns(bits: int) -> list[int]:
    """Masks of two of ``bits + 2`` segments of 64 bits."""
    edges = [64 * i // (bits + 2) for i in range(bits + 3)]
    segments = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(segments, 2)]


def _searched(bits: int):
    """Task side: link the fingerprints of each pattern and block pair."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        whole = pa.Table.from_batches(parts)
        key, code, node = (whole[c].to_numpy() for c in ("key", "fingerprint", "node"))
        code = code.view(np.uint64)
        order = np.lexsort((_gray_rank(code), key))
        key, code, node = key[order], code[order], node[order]
        a, b = near_links(key, code, bits)
        root = local_roots(len(node), a, b)
        moved = root != np.arange(len(node))
        yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[root[moved]])], ["a", "b"])

    return search


def near_edges(prints: DataFrame, bits: int) -> DataFrame:
    """Edges ``(a, b)`` between the nodes of distinct fingerprints within ``bits`` differences.

    ``prints`` has one row a fingerprint with its ``node``.  A pattern with
    over ``BLOCK`` fingerprints is split into blocks, and every two of its
    blocks are searched by a task of their own.
    """
    keyed = prints.select("fingerprint", "node", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)))
        for i, mask in enumerate(_patterns(bits))))).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        keyed.join(large, "key", "left").select("fingerprint", "node", "key", blocks.alias("blocks"))
        .select("*", own.alias("own"), other.alias("other"))
        .select("fingerprint", "node", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
    )
    return dealt.repartition("key").mapInArrow(_searched(bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    Documents link when their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest document reachable by links, itself
    included.  Null and empty texts have fingerprint 0 and link like any
    other; repeated rows stay; a null ``doc_id`` counts for no component and
    takes the one of its fingerprint.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    joined = components(near_edges(nodes.where("node is not null"), bits))
    named = nodes.join(joined, "node", "left").select(
        F.col("fingerprint"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
