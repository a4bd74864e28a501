"""Pack documents into training sequences by hierarchical best fit.

Each task packs its own pieces, largest first, each into the fullest sequence
that still has room.  Nearly full sequences are final.  The others are passed
on as items of their own to fewer tasks, which pack them again, and so on up
the tree.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import stored, text_blocks, texts_of
from shopflow.llm.tokens import encode

# Tokens that a final sequence may lack; tasks that pass their rest to one; pieces packed in one task.
SLACK = 8
FAN_IN = 8
PIECES = 500_000
# Bytes of text encoded at once; a longer document counts as one.
BLOCK_BYTES = 12 << 20

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "final"]
PLACED = f"{PIECE}, sequence_id long, offset long, final boolean"


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, taken largest first into the fullest bin with room."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms: some bin has r tokens left
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, place, count = capacity, count, count + 1
        bins[item], offsets[item] = place, capacity - room
        if left := room - size:
            by_room[left].append(place)
            rooms |= 1 << left
    return bins, offsets


def pieces_of(tokenizer: str, end: int, capacity: int, block_bytes: int = BLOCK_BYTES):
    """Task side: the pieces of each document's ids, ``end`` added."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, block_bytes):
                ids, ends = encode(block["text"], tokenizer)
                rows, last = [], 0
                for doc, stop in zip(block["doc_id"].to_pylist(), ends.tolist(), strict=True):
                    whole = np.append(ids[last:stop], np.uint32(end)).astype("<u4")
                    rows += [(doc, i, at, min(capacity, len(whole) - at), zlib.crc32(whole[at:at + capacity]))
                             for i, at in enumerate(range(0, len(whole), capacity))]
                    last = stop
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                    NAMES[:5])

    return cut


def _packed(capacity: int, level: int):
    """Task side: pack what this task holds; pieces already placed together stay so."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        held = pa.Table.from_batches(parts)
        length = held["length"].to_numpy()
        if level:
            _, item = np.unique(held["sequence_id"].to_numpy(), return_inverse=True)
            offset = held["offset"].to_numpy()
        else:
            item, offset = np.arange(len(length)), np.zeros(len(length), np.int64)
        place, base = best_fit(np.bincount(item, length).astype(np.int64), capacity)
        place, offset = place[item], offset + base[item]
        final = np.bincount(place, length)[place] >= capacity - SLACK
        first = (level << 56) + (TaskContext.get().partitionId() << 28)
        placed = [*(held[c].combine_chunks() for c in NAMES[:5]), *map(pa.array, (first + place, offset, final))]
        yield from pa.Table.from_arrays(placed, NAMES).to_batches()

    return pack


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Place ``pieces`` of at most ``capacity`` tokens: their columns, ``sequence_id`` and ``offset``.

    The offsets of a sequence run from 0 without gaps.  Sequence numbers are
    unique but not consecutive.  No pieces give no rows.
    """
    level, done = 0, []
    placed = stored(pieces.mapInArrow(_packed(capacity, 0), PLACED), "packed")
    tasks = placed.select(F.shiftright("sequence_id", 28)).distinct().count()
    while True:
        done.append(placed.where("final"))
        rest = placed.where("not final")
        fewer = max(-(-tasks // FAN_IN), -(-rest.count() // PIECES))
        if tasks <= 1 or fewer >= tasks:
            done.append(rest)
            break
        level, tasks = level + 1, fewer
        placed = stored(rest.repartition(tasks, "sequence_id").mapInArrow(_packed(capacity, level), PLACED), "packed")
    whole = done[0]
    for part in done[1:]:
        whole = whole.union(part)
    return whole.drop("final")


def packed_documents(docs: DataFrame, tokenizer: str, end: int = 1, capacity: int = 4096,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokenize ``docs``, close each with the id ``end`` and pack them.

    Only documents over ``capacity`` tokens are cut, into pieces of that size
    and a rest.  A piece has its number, the tokens before it, its length and
    the CRC-32 of its ids.  Null and empty texts hold the end id alone.
    ``block_bytes`` of text are encoded at once: fewer take less memory and more time.
    """
    return pack(texts_of(docs).mapInArrow(pieces_of(tokenizer, end, capacity, block_bytes), PIECE), capacity)
