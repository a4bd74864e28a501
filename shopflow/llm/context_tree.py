"""Code length of texts under context-tree weighting.

A byte is coded as eight binary choices, each in the context of the choices
before it and of the last ``DEPTH`` bytes.  For every length of context a
Krichevsky-Trofimov estimate is kept, and the estimates of all lengths are mixed
by the weights that context-tree weighting gives them.

The counts of a large corpus fit no single machine.  So texts are cut into
chunks, each chunk asks for its distinct byte runs and words only, and the
questions are dealt out by their latest two bytes.  Whoever gets these has the
whole subtree of contexts below, and answers all chunks, one after the other: a
task holds the distinct runs of one part, however many chunks ask for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.suffixes import range_hashes, word_bounds
from shopflow.llm.tables import stored, text_blocks, texts_of

DEPTH = 5
CHUNK_BYTES = 8 << 20
# Parts that questions about byte runs, and those about words, are dealt to.
SHARDS = 512
CHUNK = "chunk long, shard int, doc_ids array<long>, learned array<boolean>, data binary"
ASKED = "chunk long, shard int, keys binary, counts binary"
HALF = np.log(0.5)
# Rows of the statistics that hold no node of the tree.
TOKENS, WORDS = -1, -2
# Stands for all chunks together, and comes before each of them.
ALL = -1
# Keys gathered before they are merged, and answers sent at once.
MERGED_KEYS = 1 << 20
ANSWERS = 64


def _packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes())


def _unpacked(data: pa.Scalar, kind: str) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data.as_buffer()), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def normal_form(text: str) -> bytes:
    """The text as it is scored: lower-case words, a space between them, and an end."""
    return b" ".join(text.encode().lower().split()) + b"\n"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 24
    for batch in batches:
        for block in text_blocks(batch, CHUNK_BYTES):
            data = b"".join(map(normal_form, block["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([
                pa.array([number]), pa.array([-1], pa.int32()), pa.array([block["doc_id"].to_pylist()], pa.list_(pa.int64())),
                pa.array([block["learned"].to_pylist()], pa.list_(pa.bool_())),
                pa.array([zstandard.ZstdCompressor(level=1).compress(data)]),
            ], ["chunk", "shard", "doc_ids", "learned", "data"])
            number += 1


def byte_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte with the ``DEPTH`` before it, the latest first; line ends stand before a text."""
    run, at = np.zeros(len(data), np.uint64), np.arange(len(data)) - np.repeat(starts, np.diff(np.r_[starts, len(data)]))
    for back in range(1, DEPTH + 1):
        before = np.full(len(data), 10, np.uint8)
        before[back:] = np.where(at[back:] >= back, data[:-back], 10)
        run = run << np.uint64(8) | before
    return run << np.uint64(8) | data


def _questions(data: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Keys of the byte runs and of the tokens of a chunk, each with the text they are in."""
    stops = np.flatnonzero(data == 10) + 1
    starts = np.r_[0, stops[:-1]]
    begin, end = word_bounds(data)
    # The end of a text is a token too, with a key that no word has.
    tokens = np.r_[range_hashes(data, begin, end) | np.uint64(1), np.zeros(len(stops), np.uint64)]
    owner = np.r_[np.searchsorted(stops, begin, "right"), np.arange(len(stops))]
    return (byte_runs(data, starts), np.repeat(np.arange(len(stops)), stops - starts)), (tokens, owner)


def _shard(keys: np.ndarray, words: bool) -> np.ndarray:
    """Where a question goes: byte runs by their latest two bytes, words by their hash."""
    if words:
        return (SHARDS + (keys >> np.uint64(32)) % np.uint64(SHARDS)).astype(np.int64)
    return ((keys >> np.uint64(8 * DEPTH - 8)) * np.uint64(40503) % np.uint64(SHARDS)).astype(np.int64)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.diff(np.r_[first, len(keys)])


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct keys of each chunk, with how often texts to learn from have them."""
    for batch in batches:
        for row in range(batch.num_rows):
            data = np.frombuffer(zstandard.ZstdDecompressor().decompress(batch["data"][row].as_buffer()), np.uint8)
            learned = np.array(batch["learned"][row].as_py())
            for words, (keys, owner) in enumerate(_questions(data)):
                known, counts = _distinct(keys[learned[owner]])
                keys, _ = _distinct(keys)
                count = np.zeros(len(keys), np.uint32)
                count[np.searchsorted(keys, known)] = counts
                shard = _shard(keys, bool(words))
                order = np.argsort(shard, kind="stable")
                cuts = np.flatnonzero(np.diff(shard[order])) + 1
                parts = np.split(order, cuts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(parts), batch["chunk"][row].as_py())), pa.array([int(shard[p[0]]) for p in parts], pa.int32()),
                    pa.array([_packed(keys[p]) for p in parts], pa.binary()), pa.array([_packed(count[p]) for p in parts], pa.binary()),
                ], ["chunk", "shard", "keys", "counts"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for ``x`` of 0.5 or more."""
    y = x + 6
    low = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - np.log(low)


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def weights(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of a node's own estimate in its mix with longer contexts, and the mix's log probability."""
    return 1 / (1 + np.exp(np.clip(below - own, -700, 700))), np.logaddexp(own, below) + HALF


def spread(above: tuple, share: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> tuple:
    """Pass the mix of estimates down one level.

    ``above`` holds, of the next shorter context, the chance of a one that is
    settled, the weight left to longer contexts, and its own estimate.  A
    context never seen leaves that weight to the shorter one.
    """
    settled, left, last = above
    seen = zeros + ones > 0
    own = (ones + 0.5) / (zeros + ones + 1)
    return settled + left * np.where(seen, share * own, last), np.where(seen, left * (1 - share), 0), own


def _levels(runs: np.ndarray, counts: np.ndarray, bit: int) -> list[tuple]:
    """Nodes of one binary choice for contexts of ``DEPTH`` down to 2 bytes.

    Each level has the counts of both outcomes, the share of the own
    estimate, the log probability, and which node each one below belongs to.
    """
    choice = (runs >> np.uint64(7 - bit)).astype(np.int64) & 1
    prefix = runs & np.uint64(255)
    keys, levels = runs, []
    zeros, ones = counts * (1 - choice), counts * choice
    below = None
    for length in range(DEPTH, 1, -1):
        keys = (keys >> np.uint64(8 if length == DEPTH else 8 + bit)) << np.uint64(bit) | prefix >> np.uint64(8 - bit)
        keys, first, member = np.unique(keys, return_index=True, return_inverse=True)
        prefix = prefix[first]
        zeros, ones = (np.bincount(member, x, len(keys)) for x in (zeros, ones))
        own = estimate(zeros, ones)
        if below is None:
            share, below = np.ones(len(keys)), own
        else:
            share, below = weights(own, np.bincount(member, below, len(keys)))
        levels.append((keys, zeros, ones, share, below, member))
    return levels


def _rows_by(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple[int, Iterator[dict[str, pa.Scalar]]]]:
    """The rows of a sorted partition, one at a time, in groups of equal ``name``."""
    rows = ({c: batch[c][i] for c in batch.schema.names} for batch in batches for i in range(batch.num_rows))
    return groupby(rows, lambda row: row[name].as_py())


def _totalled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct keys of each shard over all chunks, with their counts."""
    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, member = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(member, np.concatenate([c for _, c in parts]), len(keys))

    for shard, rows in _rows_by(batches, "shard"):
        parts, held = [], 0
        for row in rows:
            parts.append((_unpacked(row["keys"], "<u8"), _unpacked(row["counts"], "<u4")))
            held += len(parts[-1][0])
            if held > max(MERGED_KEYS, len(parts[0][0])):
                parts, held = [merged(parts)], 0
        keys, counts = merged(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([ALL]), pa.array([shard], pa.int32()), pa.array([_packed(keys)], pa.binary()), pa.array([_packed(counts)], pa.binary())],
            ["chunk", "shard", "keys", "counts"])


def _summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What contexts of one byte need to know of longer ones, and how many tokens and words there are."""
    for shard, rows in _rows_by(batches, "shard"):
        total = next(rows)
        keys, counts = _unpacked(total["keys"], "<u8"), _unpacked(total["counts"], "<f8")
        node, zeros, ones, below = [np.array([TOKENS, WORDS])], [np.array([counts.sum(), (counts > 0).sum()])], [np.zeros(2)], [np.zeros(2)]
        if shard < SHARDS:
            node, zeros, ones, below = [], [], [], []
            for bit in range(8):
                found, no, yes, _, log, _ = _levels(keys, counts, bit)[-1]
                latest, prefix = found >> np.uint64(8 + bit), found & np.uint64((1 << bit) - 1)
                node.append((latest << np.uint64(8) | np.uint64(1 << bit) | prefix).astype(np.int64))
                zeros.append(no)
                ones.append(yes)
                below.append(log)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (node, zeros, ones, below)], ["node", "zeros", "ones", "below"])


def _roots(summary) -> np.ndarray:
    """The mix passed down to contexts of one byte, for each such byte and binary choice."""
    zeros, ones, below = (np.zeros((256, 256)) for _ in range(3))
    node = summary["node"].to_numpy()
    for values, name in ((zeros, "zeros"), (ones, "ones"), (below, "below")):
        values.ravel()[node] = summary[name]
    share, log = weights(estimate(zeros, ones), below)
    top = zeros.sum(0), ones.sum(0)
    start = np.zeros(256), np.ones(256), np.full(256, 0.5)
    above = spread(start, weights(estimate(*top), log.sum(0))[0], *top)
    return np.stack(np.broadcast_arrays(*spread(tuple(x[None] for x in above), share, zeros, ones)))


def _log_chances(keys: np.ndarray, counts: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """The log10 probability of the last byte of each run after those before it."""
    values = np.zeros(len(keys))
    for bit in range(8):
        levels = _levels(keys, counts, bit)
        found = levels[-1][0]
        above = tuple(x[(found >> np.uint64(8 + bit)).astype(np.int64), (found & np.uint64((1 << bit) - 1)).astype(np.int64) | 1 << bit] for x in roots)
        for level, (_, zeros, ones, share, _, _) in reversed(list(enumerate(levels))):
            above = spread(above, share, zeros, ones)
            above = tuple(x[levels[level][5]] for x in above)
        one = (keys >> np.uint64(7 - bit)) & np.uint64(1) == 1
        values += np.log10(np.where(one, above[0], 1 - above[0]))
    return values


def _answered(roots: np.ndarray):
    """Task side: the log10 probability of each byte run asked for, and the count of each word."""
    def batch(shard: int, answers: list[tuple[int, bytes]]) -> pa.RecordBatch:
        chunks, data = zip(*answers, strict=True)
        return pa.RecordBatch.from_arrays([
            pa.array(chunks), pa.array([shard] * len(chunks), pa.int32()), pa.nulls(len(chunks), pa.list_(pa.int64())),
            pa.nulls(len(chunks), pa.list_(pa.bool_())), pa.array(data, pa.binary()),
        ], ["chunk", "shard", "doc_ids", "learned", "data"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _rows_by(batches, "shard"):
            total = next(rows)
            keys, values = _unpacked(total["keys"], "<u8"), _unpacked(total["counts"], "<f8")
            if shard < SHARDS:
                values = _log_chances(keys, values, roots)
            answers = []
            for row in rows:
                answers.append((row["chunk"].as_py(), _packed(values[np.searchsorted(keys, _unpacked(row["keys"], "<u8"))])))
                if len(answers) == ANSWERS:
                    yield batch(shard, answers)
                    answers = []
            if answers:
                yield batch(shard, answers)

    return answer


def _scored(tokens: float, words: float):
    """Task side: add up the answers for each text of a chunk."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _rows_by(batches, "chunk"):
            chunk, *answers = group
            data = np.frombuffer(zstandard.ZstdDecompressor().decompress(chunk["data"].as_buffer()), np.uint8)
            ids, learned = chunk["doc_ids"].values, chunk["learned"].values
            sums = []
            for kind, (keys, owner) in enumerate(_questions(data)):
                known, _ = _distinct(keys)
                order = np.argsort(_shard(known, bool(kind)), kind="stable")
                values = np.zeros(len(known))
                values[order] = np.concatenate([_unpacked(a["data"], "<f8") for a in answers if (a["shard"].as_py() >= SHARDS) == bool(kind)])
                found = values[np.searchsorted(known, keys)]
                if kind:
                    sums += [np.bincount(owner, minlength=len(ids)), np.bincount(owner, found > 0, len(ids)).astype(np.int64)]
                    found = np.log10((found + 0.1) / (tokens + 0.1 * (words + 1)))
                sums.append(np.bincount(owner, found, len(ids)))
            logs, count, seen, base = sums
            size = np.diff(np.r_[0, np.flatnonzero(data == 10) + 1])
            yield pa.RecordBatch.from_arrays(
                [ids, pc.invert(learned), *map(pa.array, (count, seen, np.full(len(ids), int(tokens)), base, logs, -logs / np.log10(2) / size))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])

    return score


def scores(docs: DataFrame) -> DataFrame:
    """Log10 probability of every document, learned from nine in ten of them.

    Documents whose ``crc32`` of the ``doc_id`` as text is divisible by 10 are held
    out.  A text is scored as its lower-case words and an end.  ``base_score`` is
    the same under smoothed word counts, ``n_known`` counts the tokens that
    occur in the texts learned from.  Null texts count as empty; a null
    ``doc_id`` is held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(True))
    chunks = stored(texts_of(docs).withColumn("learned", ~held_out).mapInArrow(_chunks, CHUNK), "text-chunks")
    asked = stored(chunks.mapInArrow(_ask, ASKED), "questions")
    totals = stored(asked.repartition("shard").sortWithinPartitions("shard").mapInArrow(_totalled, ASKED), "totals")
    summary = totals.mapInArrow(_summarised, "node long, zeros double, ones double, below double").groupBy("node").agg(
        *(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toPandas()  # 65,282 rows at most
    total = summary.set_index("node")["zeros"]
    roots = _roots(summary[summary["node"] >= 0])
    answers = asked.union(totals).repartition("shard").sortWithinPartitions("shard", "chunk").mapInArrow(_answered(roots), CHUNK)
    return chunks.union(answers).repartition("chunk").sortWithinPartitions("chunk", "shard").mapInArrow(
        _scored(total.get(TOKENS, 0.0), total.get(WORDS, 0.0)),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
