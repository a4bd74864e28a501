"""Near-duplicate embeddings by randomly rotated binary codes.

Each vector keeps the signs of its components after a random rotation, and a
correction factor that makes inner products estimated from the signs unbiased.
The estimate comes with a bound on its error; only where the bound leaves open
whether a pair reaches the threshold is the pair computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import components, local_roots
from shopflow.llm.tables import stored
from shopflow.llm.vectors import matrix, usable

# Standard errors that the bound allows; beyond it lies about one pair in a million.
CONFIDENCE = 5.0
# Vectors of a label compared in one task, and rows of them at once.
BLOCK = 8_000
ROWS_AT_ONCE = 500


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same wherever it is drawn."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors whose inner product is at least ``least``."""
    size = left.shape[1]
    turn = rotation(size)
    code = np.where(left @ turn > 0, 1.0, -1.0).astype(np.float32) / np.float32(np.sqrt(size))
    factor = np.einsum("ij,ij->i", code, left @ turn)
    bound = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factor ** 2)) / factor / np.sqrt(max(size - 1, 1e-9)) + 1e-5
    turned = (right @ turn).astype(np.float32).T
    for at in range(0, len(left), ROWS_AT_ONCE):
        rows = slice(at, at + ROWS_AT_ONCE)
        estimate = code[rows] @ turned
        a, b = np.nonzero(estimate >= ((least - bound[rows]) * factor[rows])[:, None])
        a += at
        exact = np.concatenate([np.einsum("ij,ij->i", left[a[i:i + 200_000]], right[b[i:i + 200_000]]) for i in range(0, len(a) or 1, 200_000)])
        yield a[exact >= least], b[exact >= least]


def _linked(least: float):
    """Task side: count the links of each vector and join linked ones."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        rows = pa.Table.from_batches(parts).sort_by([("key", "ascending"), ("second", "ascending"), ("node", "ascending")])
        key, second, node, copies = (rows[c].to_numpy() for c in ("key", "second", "node", "copies"))
        cuts = np.r_[0, np.flatnonzero(np.diff(key)) + 1, len(key)]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            vectors = matrix(rows["embedding"].slice(start, stop - start))
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            alone = int(np.searchsorted(second[start:stop], True))
            both = alone < stop - start  # two blocks of a label, or one with itself
            if both and not alone:
                continue
            other = alone if both else 0
            names, weight = node[start:stop], copies[start:stop]
            links, root = np.zeros(stop - start, np.int64), np.arange(stop - start)
            order = np.argsort(names, kind="stable")
            place = np.argsort(order, kind="stable")  # roots are the smallest names
            for a, b in close_pairs(vectors[:alone], vectors[other:], least):
                b = b + other
                a, b = a[a != b], b[a != b]
                np.add.at(links, a, weight[b])
                if both:
                    np.add.at(links, b, weight[a])
                tops = np.r_[root[place[a]], np.arange(len(root))], np.r_[root[place[b]], root]
                root = local_roots(len(root), *tops)
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[some]), pa.array(links[some]), pa.array(names[order[root[place[some]]]])], ["a", "links", "b"])

    return link


def near_duplicates(rows: DataFrame, least: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row for each vector.

    Vectors with equal, non-null labels link when their cosine is at least
    ``least``.  Equal vectors are compared once and counted as often as they
    occur.  Null and zero vectors, and those with null or non-finite
    components, link with nothing, nor do vectors of different length.
    """
    same = F.when(usable("embedding") & F.col("label").isNotNull(), F.xxhash64("label", "embedding"))
    keyed = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label", same.alias("same"))
    nodes = stored(keyed.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"),
        F.xxhash64(F.first("label"), F.size(F.first("embedding"))).alias("key")), "vectors")
    blocks = nodes.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = (
        nodes.join(blocks, "key").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
                (F.col("own") > F.col("other")).alias("second"), "node", "copies", "embedding")
    )
    links = stored(dealt.repartition("key").mapInArrow(_linked(least), "a long, links long, b long"), "links")
    joined = components(links.select("a", "b"))
    totals = nodes.join(links.groupBy("a").agg(F.sum("links").alias("links")), F.col("node") == F.col("a"), "left").join(
        joined.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "vec_id")
    return keyed.select("vec_id", "same").join(totals, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
