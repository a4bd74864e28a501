"""Byte-level BPE by merge replay over all distinct pieces of a block of text.

Instead of merging word by word, an inverted index holds, for each merge, the
positions of its token pair in all pieces.  The merges are applied in rank
order, each to all its positions, and only the pairs beside a merged token are
looked up again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shopflow.llm.tables import text_blocks, texts_of
from shopflow.llm.tokens import encode

# How byte-level vocabularies of this family split text before merging.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
BLOCK_BYTES = 16 << 20
NEVER = np.iinfo(np.int32).max


class Ranks:
    """A vocabulary of byte strings by rank, and every token pair that merges into one of them."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = pa.array([token for token, _ in sorted(self.rank.items(), key=lambda x: x[1])], pa.binary())
        pairs = {self.rank[t[:i]] << 32 | self.rank[t[i:]]: r for t, r in self.rank.items()
                 for i in range(1, len(t)) if t[:i] in self.rank and t[i:] in self.rank}
        self.pairs = np.array(sorted(pairs))
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        self.of_byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int64)

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or ``NEVER``."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NEVER)


ranks = cache(Ranks)


def replay(pieces: list[bytes], vocabulary: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``pieces`` in a row, and where each piece's end."""
    size = np.array([len(piece) for piece in pieces])
    piece = np.repeat(np.arange(len(pieces)), size)
    token = vocabulary.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    count = len(token)
    after, before = np.arange(1, count + 1), np.arange(-1, count - 1)
    rank = np.full(count + 1, NEVER, np.int32)  # of the pair that starts at a position
    inside = np.flatnonzero(piece[1:] == piece[:-1])
    rank[inside] = vocabulary.of_pairs(token[inside], token[inside + 1])
    piece = np.append(piece, -1)
    index: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def enter(at: np.ndarray) -> None:
        at = at[rank[at] != NEVER]
        at = at[np.argsort(rank[at], kind="stable")]
        cuts = np.flatnonzero(np.diff(rank[at])) + 1
        for part in np.split(at, cuts) if len(at) else ():
            key = int(rank[part[0]])
            if key not in index:
                index[key] = []
                heappush(waiting, key)
            index[key].append(part)

    enter(inside)
    heapify(waiting)
    while waiting:
        merge = heappop(waiting)
        parts = index.pop(merge)
        at = parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))
        at = at[rank[at] == merge]
        if not len(at):
            continue
        again = np.r_[False, piece[at[1:]] == piece[at[:-1]]]
        if again.any():
            # Pairs of one piece merge together, every second one where they overlap ...
            overlap = np.r_[False, after[at[:-1]] == at[1:]]
            place = np.arange(len(at))
            second = (place - np.maximum.accumulate(np.where(overlap, 0, place))) % 2 == 1
            # ... unless the first merge may make a pair of lower rank, which would come before the others.
            before_at, beyond = before[at], after[after[at]]
            made = np.full(len(at), merge)
            lowest = np.minimum(vocabulary.of_pairs(token[before_at], made), vocabulary.of_pairs(made, token[np.minimum(beyond, count - 1)]))
            risky = np.minimum(lowest, vocabulary.of_pairs(made, made)) < merge
            later = again & np.isin(piece[at], piece[at[risky]]) if risky.any() else np.zeros(len(at), bool)
            enter(at[later])
            at = at[~later & ~(second & ~later)]
        gone = after[at]
        token[at] = merge
        rank[gone] = NEVER
        after[at] = beyond = after[gone]
        right = piece[np.minimum(beyond, count)] == piece[at]
        rank[at] = NEVER
        before[beyond[right]] = at[right]
        rank[at[right]] = vocabulary.of_pairs(token[at[right]], token[beyond[right]])
        left = before[at]
        has = (left >= 0) & (piece[left] == piece[at])
        rank[left[has]] = vocabulary.of_pairs(token[left[has]], token[at[has]])
        token[gone] = -1
        enter(np.concatenate([at[right], left[has]]))
    kept = token >= 0
    return token[kept].astype(np.uint32), np.cumsum(np.bincount(piece[:-1][kept], minlength=len(pieces)))


def merged_ids(path: str, words: list[str]) -> list[bytes]:
    """The ids of each word by the ranks in a file, every match of ``PATTERN`` apart."""
    vocabulary = ranks(path)
    split = [[piece.encode() for piece in PATTERN.findall(word)] for word in words]
    known = {piece: vocabulary.rank.get(piece) for word in split for piece in word}
    new = [piece for piece, rank in known.items() if rank is None]
    coded = {piece: np.uint32(rank).tobytes() for piece, rank in known.items() if rank is not None}
    if new:
        ids, ends = replay(new, vocabulary)
        raw, last = ids.tobytes(), 0
        for piece, end in zip(new, (4 * ends).tolist(), strict=True):
            coded[piece], last = raw[last:end], end
    return [b"".join(map(coded.__getitem__, word)) for word in split]


def decode(ids: np.ndarray, ends: np.ndarray, path: str) -> list[memoryview]:
    """The bytes of each text whose ids end at ``ends``."""
    tokens = ranks(path).tokens.take(pa.array(ids))
    if not len(tokens):
        return [memoryview(b"")] * len(ends)
    _, offsets, data = tokens.buffers()
    offsets = np.frombuffer(offsets, np.int32)[:len(ids) + 1]
    cuts = offsets[np.r_[0, ends]].tolist()
    return [memoryview(data)[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of every document.

    The hashes are of the ids as unsigned 32-bit little-endian integers and of
    the bytes decoded from them.  Null texts count as empty.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, BLOCK_BYTES):
                ids, ends = encode(block["text"], path, merged_ids)
                starts = np.r_[0, ends[:-1]]
                raw = memoryview(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([
                    block["doc_id"], pa.array((ends - starts).astype(np.int64)),
                    pa.array([hashlib.sha256(raw[4 * a:4 * b]).hexdigest() for a, b in zip(starts, ends, strict=True)], pa.string()),
                    pa.array([hashlib.sha256(text).hexdigest() for text in decode(ids, ends, path)], pa.string()),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return texts_of(docs).mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
