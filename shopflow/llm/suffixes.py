"""Passages that repeat across documents, found with a sparse suffix array.

Only suffixes at content-selected positions are kept: the word run whose hash
is smallest within each window of ``words`` words.  Equal passages select equal
positions, so their suffixes meet.  Suffixes that start alike are sorted next
to each other and compared, and each match is extended to the left and right,
window by window, as far as the texts agree.  Where very many suffixes start
alike, their windows are dealt out one by one, so that no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopflow.llm.tables import stored, texts_of

# Words hashed to choose a suffix position.
ANCHOR = 10
# Bytes of text worked on at once in a task; a longer document counts as one.
BLOCK_BYTES = 2 << 20
# Bytes whose words are hashed at once, since each takes many times its size then.
HASHED_BYTES = 1 << 18
# Runs at one suffix position that a single task compares; the windows of more are compared by Spark.
MOST_RUNS = 10_000
BASE = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
RUNS = "key long, doc_id long, start long, windows int, hashes binary"
FOUND = ["doc_id", "start", "stop", "kind"]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in UTF-8 bytes; words end at ASCII white space."""
    edge = np.diff(np.r_[True, SPACE[data], True].astype(np.int8))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(count, base, np.uint64)])


def range_hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:stop]``, from one running sum."""
    total = np.r_[np.uint64(0), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(values))[:-1])]
    return _mixed((total[stop] - total[start]) * _powers(pow(BASE, -1, 1 << 64), len(values))[start])


def _word_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the words of a text, a stretch of it at a time."""
    parts, at = [], 0
    while at < len(start):
        first = start[at]
        to = max(at + 1, int(np.searchsorted(stop, first + HASHED_BYTES, "right")))
        parts.append(range_hashes(data[first:stop[to - 1]], start[at:to] - first, stop[at:to] - first))
        at = to
    return np.concatenate(parts)


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - width + span], x[width - span:])


def _repeats(order: np.ndarray, same: np.ndarray, doc: np.ndarray, at: np.ndarray, words: int) -> np.ndarray:
    """Which entries repeat the first of their kind, in another document or clear of it in the same.

    ``order`` sorts by kind, then document and position; ``same`` says where
    the next in that order is of the same kind.
    """
    first = order[np.maximum.accumulate(np.where(np.r_[False, same], 0, np.arange(len(order))))]
    found = np.zeros(len(order), bool)
    found[order] = (doc[order] != doc[first]) | (at[order] >= at[first] + words)
    return found


def _runs(ids: np.ndarray, texts: list[bytes], words: int) -> pa.RecordBatch | None:
    """Runs of windows that share a suffix position; those seen before in this block lose their hashes."""
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    start, stop = word_bounds(data)
    count = len(start) - words + 1
    if count < 1:
        return None
    ends = np.cumsum([len(text) + 1 for text in texts])
    owner = np.searchsorted(ends, start, "right")
    word = _word_hashes(data, start, stop)
    at = np.arange(len(word) - ANCHOR + 1)
    anchor = _least(range_hashes(word, at, at + ANCHOR), words - ANCHOR + 1)
    at = np.arange(count)
    window = range_hashes(word, at, at + words)
    at = np.flatnonzero(owner[:count] == owner[words - 1:])
    if not len(at):
        return None
    owner, anchor, window = owner[at], anchor[at], window[at]
    run = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(anchor) != 0)])
    end = np.r_[run[1:], len(at)]
    doc = ids[owner[run]]
    begin = at[run] - np.searchsorted(start, np.r_[0, ends])[owner[run]]
    key = anchor[run]
    kind = _mixed(range_hashes(window, run, end) ^ key)
    order = np.lexsort((begin, doc, kind))
    known = _repeats(order, kind[order][1:] == kind[order][:-1], doc, begin, words)
    # Known repeats need no partner: deal them out by document, not by content.
    key = np.where(known, _mixed(doc.astype(np.uint64) + begin.astype(np.uint64)), key)
    hashes = [None if k else window[a:b].tobytes() for k, a, b in zip(known, run, end, strict=True)]
    columns = [key.view(np.int64), doc, begin, (end - run).astype(np.int32)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(hashes, pa.binary())],
                                      ["key", "doc_id", "start", "windows", "hashes"])


def _cut_runs(words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc)
                texts.append(text.as_py().encode())
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    if (out := _runs(np.array(ids), texts, words)) is not None:
                        yield out
                    ids, texts, size = [], [], 0
        if texts and (out := _runs(np.array(ids), texts, words)) is not None:
            yield out

    return cut


def _matched(words: int):
    """Task side: compare the windows of suffixes that start alike.

    Repeats have a null ``kind``.  Windows of ``common`` runs are passed on
    with theirs, to be compared with those of other tasks.
    """
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        runs = pa.Table.from_batches(parts).sort_by([("doc_id", "ascending"), ("start", "ascending")])
        known = runs["hashes"].is_null().to_numpy()
        key, doc, start, windows = (runs[c].to_numpy() for c in ("key", "doc_id", "start", "windows"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (doc[known], start[known], start[known] + windows[known] + words - 1)] + [pa.nulls(int(known.sum()), pa.int64())], FOUND)
        window = np.frombuffer(b"".join(runs["hashes"].drop_null().to_pylist()), np.uint64)
        common = runs["common"].to_numpy()[~known]
        key, doc, start, windows = key[~known], doc[~known], start[~known], windows[~known]
        if not len(key):
            return
        run = np.repeat(np.arange(len(key)), windows)
        at = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows) + start[run]
        kind = _mixed(key.view(np.uint64))[run] ^ window
        if common.any():
            passed = common[run]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (doc[run[passed]], at[passed], at[passed] + words, kind[passed].view(np.int64))], FOUND)
            run, at, kind = run[~passed], at[~passed], kind[~passed]
            if not len(run):
                return
        order = np.argsort(kind, kind="stable")
        found = np.flatnonzero(_repeats(order, kind[order][1:] == kind[order][:-1], doc[run], at, words))
        if len(found):
            first = np.r_[True, (np.diff(found) != 1) | (np.diff(run[found]) != 0)]
            last = np.r_[first[1:], True]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (doc[run[found[first]]], at[found[first]], at[found[last]] + words)] + [pa.nulls(int(first.sum()), pa.int64())], FOUND)

    return match


def repeated_spans(docs: DataFrame, words: int = 50) -> DataFrame:
    """``(doc_id, start, stop)``: word spans whose every ``words``-word window occurs earlier.

    Earlier means in a document of smaller ``doc_id``, or at least ``words``
    words before in the same one.  Spans of a document may touch or overlap.
    Rows with a null ``doc_id`` and texts under ``words`` words have none.
    """
    if words < 2 * ANCHOR:
        raise ValueError(f"words must be at least {2 * ANCHOR}")
    runs = texts_of(docs).where("doc_id is not null").mapInArrow(_cut_runs(words), RUNS)
    common = stored(runs.where("hashes is not null").groupBy(F.col("key").alias("common_key")).agg(F.count("*").alias("n")).where(
        F.col("n") > MOST_RUNS).select("common_key"), "common-suffixes")
    marked = runs.join(common, F.col("key") == F.col("common_key"), "left").withColumn("common", F.col("common_key").isNotNull()).drop("common_key")
    place = F.when(F.col("common"), F.xxhash64("key", "doc_id", "start")).otherwise(F.col("key"))
    found = stored(marked.withColumn("place", place).repartition("place").drop("place").mapInArrow(
        _matched(words), "doc_id long, start long, stop long, kind long"), "repeats")
    windows = found.where("kind is not null")
    first = stored(windows.groupBy(F.col("kind").alias("first_kind")).agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where(
        "n > 1").select("first_kind", "first"), "first-windows")
    again = windows.join(first, F.col("kind") == F.col("first_kind")).where(
        (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") >= F.col("first.start") + words))
    return found.where("kind is null").select("doc_id", "start", "stop").union(again.select("doc_id", "start", "stop"))


def cut_words(text: str, spans: np.ndarray) -> str:
    """``text`` without the words in ``spans`` (pairs of start and stop, flat) and the space after each."""
    raw = text.encode()
    start, _ = word_bounds(np.frombuffer(raw, np.uint8))
    start = np.r_[start, len(raw)]
    kept, at = [], 0
    for a, b in sorted(zip(spans[::2], spans[1::2], strict=True)):
        kept.append(raw[at:max(at, start[a])])
        at = max(at, start[b])
    return b"".join([*kept, raw[at:]]).decode()


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([text if cut is None else cut_words(text, cut) for text, cut in zip(texts, spans, strict=True)], dtype=object)


def without_repeats(docs: DataFrame, words: int = 50) -> DataFrame:
    """``docs`` with every repeated passage cut from ``text`` but for its first occurrence.

    All rows and columns stay.  Null texts stay null; a document that only
    repeats others is left with an empty text; copies of one row stay alike.
    """
    spans = repeated_spans(docs, words).groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.array("start", "stop"))).alias("spans"))
    joined = docs.join(spans, docs["doc_id"] == spans["doc_id"], "left")
    return joined.select(*(
        _without(docs[c], spans["spans"]).alias(c) if c == "text" else docs[c] for c in docs.columns))
