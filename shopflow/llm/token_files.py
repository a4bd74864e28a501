"""Token files: every document compressed apart with one shared dictionary.

A folder holds two tables.  ``dictionary`` has the zstandard dictionary, trained
on serialized ids of some documents, and its hash.  ``blocks`` has the
documents in ascending order: a row keeps the ids of some neighbouring
documents, each compressed alone, with an index of where each ends and the hash
of the dictionary it needs.  So a short document is read without its neighbours,
and the least and greatest ``doc_id`` of a row tell which rows to open for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.tables import text_blocks, texts_of
from shopflow.llm.tokens import encode, tokenizer

# Documents the dictionary is trained on, and its size.
SAMPLES = 2_000
DICTIONARY_BYTES = 64 << 10
# Bytes of ids in a stretch of a document, and the most stretches learned from, spread over all of it.
STRETCH_BYTES = 4 << 10
STRETCHES = 8
# Text in one row of blocks; a longer document has a row of its own.
BLOCK_BYTES = 14 << 20
BLOCKS = ("part int, skipped long, ids long, first long, last long, dictionary string, width int, doc_ids array<long>, "
          "counts array<long>, ends array<long>, data binary")


def _width(path: str) -> int:
    """Bytes that hold any id of a tokenizer."""
    return 2 if tokenizer(path).get_vocab_size() <= 1 << 16 else 4


def _serialized(block: pa.RecordBatch, path: str, end: int) -> Iterator[bytes]:
    """The ids of each document of a block, closed with ``end``."""
    ids, ends = encode(block["text"], path)
    kind = f"<u{_width(path)}"
    ids, last, last_id = ids.astype(kind), 0, np.array(end, kind).tobytes()
    for stop in ends.tolist():
        yield ids[last:stop].tobytes() + last_id
        last = stop


def stretches(raw: bytes) -> list[bytes]:
    """The ids of a document as samples: all of them or, if they are many, stretches from start to end."""
    count = -(-len(raw) // STRETCH_BYTES)
    chosen = range(count) if count <= STRETCHES else np.linspace(0, count - 1, STRETCHES).astype(int)
    return [raw[i * STRETCH_BYTES:(i + 1) * STRETCH_BYTES] for i in chosen]


def train_dictionary(docs: DataFrame, path: str, end: int) -> bytes:
    """A zstandard dictionary from the ids of ``SAMPLES`` documents, or nothing if they are too few."""
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, BLOCK_BYTES):
                samples = [stretches(raw) for raw in _serialized(block, path, end)]
                yield pa.RecordBatch.from_arrays([pa.array(samples, pa.list_(pa.binary()))], ["samples"])

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLES).select(F.col("doc_id").alias("chosen"))
    some = texts_of(docs).join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen"), "left_semi")
    samples = [bytes(part) for row in some.mapInArrow(sampled, "samples array<binary>").limit(SAMPLES).collect() for part in row.samples]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little to learn from
        return b""


def write_tokens(docs: DataFrame, folder: str, path: str, end: int) -> None:
    """Encode every document with the tokenizer in ``path``, close it with the id ``end``, and write ``folder``.

    A null or empty text has the id ``end`` alone.  Repeated rows are written as often as they come.
    """
    spark = docs.sparkSession
    shared = train_dictionary(docs, path, end)
    name = hashlib.sha256(shared).hexdigest()
    spark.createDataFrame([(name, bytearray(shared))], "dictionary string, bytes binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(shared) if shared else None,
                                         write_content_size=True, write_checksum=False)
        skipped, width = 0, _width(path)
        for batch in batches:
            for block in text_blocks(batch, BLOCK_BYTES):
                parts, counts = [], []
                for raw in _serialized(block, path, end):
                    counts.append(len(raw) // width)
                    parts.append(coder.compress(raw))
                known = pc.min_max(block["doc_id"]).as_py()
                row = {"part": TaskContext.get().partitionId(), "skipped": skipped, "ids": sum(counts), "first": known["min"], "last": known["max"],
                       "dictionary": name, "width": width, "doc_ids": block["doc_id"].to_pylist(), "counts": counts,
                       "ends": np.cumsum([len(part) for part in parts]).tolist(), "data": b"".join(parts)}
                yield pa.RecordBatch.from_pylist([row], SCHEMA)
                skipped += row["ids"]

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(packed, BLOCKS).write.parquet(f"{folder}/blocks")


SCHEMA = pa.schema([("part", pa.int32()), *((name, pa.int64()) for name in ("skipped", "ids", "first", "last")),
                    ("dictionary", pa.string()), ("width", pa.int32()),
                    *((name, pa.list_(pa.int64())) for name in ("doc_ids", "counts", "ends")), ("data", pa.binary())])


def read_tokens(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``(doc_id, start, ids)`` of the documents in ``folder``, or of ``doc_ids`` alone.

    ``start`` is the number of ids in all documents before, ``ids`` are unsigned
    32-bit little-endian integers.
    """
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    shared = bytes(stored["bytes"])
    wanted = None if doc_ids is None else set(doc_ids)
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row for each task that wrote: blocks know how many ids their own task wrote before them.
    parts = blocks.groupBy("part").agg(F.sum("ids").alias("total")).select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    if wanted is not None:
        blocks = blocks.where(reduce(or_, ((F.col("first") <= doc) & (F.col("last") >= doc) for doc in wanted), F.lit(False)))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch[name][row] for name in ("dictionary", "width", "before", "skipped", "data", "doc_ids", "counts", "ends")}
                if block["dictionary"].as_py() != stored["dictionary"]:
                    raise ValueError("these blocks were written with another dictionary")
                data, docs = memoryview(block["data"].as_buffer()), block["doc_ids"].as_py()
                counts, ends = (np.array(block[name].values) for name in ("counts", "ends"))
                start = block["before"].as_py() + block["skipped"].as_py() + np.cumsum(counts) - counts
                kept = [i for i, doc in enumerate(docs) if wanted is None or doc in wanted]
                ids = [np.frombuffer(coder.decompress(data[ends[i - 1] if i else 0:ends[i]]), f"<u{block['width']}").astype("<u4").tobytes()
                       for i in kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([docs[i] for i in kept], pa.int64()), pa.array(start[kept], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "ids"])

    return blocks.join(F.broadcast(parts), "part").mapInArrow(opened, "doc_id long, start long, ids binary")
