"""Nearest neighbours by balanced posting lists.

Vectors are kept in lists, one for each centroid, and those near a boundary in
several.  Vectors of another number of components have lists of their own.  A
query walks a graph of the centroids in memory and searches the
lists whose centroids are not much farther than the nearest one.  Lists that
grow too long are split, so no task holds more than a bounded part of one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.tables import stored
from shopflow.llm.vectors import matrix, sound

# Vectors the centroids are fitted on, vectors a list should hold, and most centroids.
SAMPLE = 20_000
LIST_SIZE = 400
CENTROIDS = 2_000
# Longer lists are split.
LONGEST = 4_000
# Links of each centroid in the graph.
NEIGHBOURS = 16
# A vector is kept in lists up to this much farther than its nearest, at most so many.
KEEP_RATIO, COPIES = 1.03, 2
# A query searches lists up to this much farther than its nearest, at least so many.
SEARCH_RATIO, LEAST_LISTS = 1.15, 8
ROWS_AT_ONCE = 1_000


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    square = (points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T
    return np.sqrt(np.maximum(square, 0))


def fit(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centroids of ``sample`` by k-means; empty clusters restart at random points."""
    rng = np.random.default_rng(1)
    centres = sample[rng.choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([_distances(sample[i:i + 4096], centres).argmin(1) for i in range(0, len(sample), 4096)])
        size = np.bincount(nearest, minlength=count)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, sample)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], sample[rng.integers(len(sample), size=count)])
    return centres


def graph(centres: np.ndarray) -> np.ndarray:
    """For each centroid, its nearest others and some random ones for long steps."""
    near = _distances(centres, centres).argsort(1)[:, :NEIGHBOURS]
    return np.hstack([near, np.random.default_rng(2).integers(len(centres), size=(len(centres), 4))])


def walk(points: np.ndarray, centres: np.ndarray, links: np.ndarray, ratio: float, least: int, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of point and centroid: those within ``ratio`` of the nearest found, and the ``least`` nearest.

    Each point starts at the first centroid and goes on from every centroid
    that is near enough, until no new one is.
    """
    distance = np.full((len(points), len(centres)), np.inf, np.float32)
    point, centre = np.arange(len(points)), np.zeros(len(points), np.int64)
    distance[:, 0] = np.linalg.norm(points - centres[0], axis=1)
    best = distance[:, 0].copy()
    while len(point):
        reached = np.unique((point[:, None] * len(centres) + links[centre]).ravel())
        point, centre = np.divmod(reached, len(centres))
        new = np.isinf(distance[point, centre])
        point, centre = point[new], centre[new]
        found = np.sqrt(np.maximum(0, (points ** 2).sum(1)[point] + (centres ** 2).sum(1)[centre] - 2 * np.einsum("ij,ij->i", points[point], centres[centre])))
        distance[point, centre] = found
        np.minimum.at(best, point, found)
        near = found <= ratio * best[point]
        point, centre = point[near], centre[near]
    order = distance.argsort(1)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(len(centres))[None], 1)
    chosen = np.isfinite(distance) & ((distance <= ratio * best[:, None]) | (place < least))
    return np.nonzero(chosen & (place < most) if most else chosen)


def _placed(groups: dict[int, tuple[int, float, np.ndarray, np.ndarray]]):
    """Task side: the lists each vector is kept in and, for queries, searched in.

    ``groups`` has, by number of components, the first list, the greatest norm,
    the centroids and their graph.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["embedding"]).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                first, length, centres, links = groups[size]
                alike = batch.take(pa.array(np.flatnonzero(sizes == size)))
                for at in range(0, alike.num_rows, ROWS_AT_ONCE):
                    rows = alike.slice(at, ROWS_AT_ONCE)
                    vectors, asks = matrix(rows["embedding"]), rows["asks"].to_numpy(zero_copy_only=False)
                    # One more component gives all vectors the same length, so that
                    # the nearest is the one with the largest inner product.
                    rest = np.sqrt(np.maximum(0, length ** 2 - (vectors ** 2).sum(1)))
                    queries = np.flatnonzero(asks)
                    kept = walk(np.c_[vectors, rest], centres, links, KEEP_RATIO, 1, COPIES)
                    asked = walk(np.c_[vectors, 0 * rest][queries], centres, links, SEARCH_RATIO, LEAST_LISTS)
                    for (row, centre), query in ((kept, False), ((queries[asked[0]], asked[1]), True)):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(first + centre), pa.array(np.full(len(row), query)), rows["vec_id"].take(pa.array(row)), rows["embedding"].take(pa.array(row))],
                            ["list", "query", "vec_id", "embedding"])

    return place


def _nearest(count: int):
    """Task side: each query's nearest vectors over all lists in this task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        rows = pa.Table.from_batches(parts).sort_by([("list", "ascending"), ("part", "ascending"), ("query", "ascending"), ("vec_id", "ascending")])
        key = rows["list"].to_numpy() * (1 << 20) + rows["part"].to_numpy()
        ids, query = rows["vec_id"].to_numpy(), rows["query"].to_numpy()
        cuts = np.r_[0, np.flatnonzero(np.diff(key)) + 1, len(key)]
        found = []
        for start, stop in zip(cuts, cuts[1:], strict=False):
            vectors = matrix(rows["embedding"].slice(start, stop - start))
            middle = int(np.searchsorted(query[start:stop], True))
            names, asked = ids[start:start + middle], ids[start + middle:stop]
            for at in range(middle, stop - start if middle else middle, ROWS_AT_ONCE):
                asks = vectors[at:min(at + ROWS_AT_ONCE, stop - start)]
                # Rounded, so that equal vectors tie and the smaller id comes first.
                score = np.round(asks @ vectors[:middle].T, 12)
                score[names == asked[at - middle:at - middle + len(asks), None]] = -np.inf
                best = np.argsort(-score, axis=1, kind="stable")[:, :count]
                row, column = np.repeat(np.arange(len(asks)), best.shape[1]), best.ravel()
                real = np.isfinite(score[row, column])
                row, column = row[real], column[real]
                found.append((asked[at - middle + row], names[column], np.einsum("ij,ij->i", asks[row], vectors[column])))
        if found:
            asked, names, score = map(np.concatenate, zip(*found, strict=True))
            order = np.lexsort((names, -score, asked))
            asked, names, score = asked[order], names[order], score[order]
            new = np.r_[True, (asked[1:] != asked[:-1]) | (names[1:] != names[:-1])]
            asked, names, score = asked[new], names[new], score[new]
            first = np.maximum.accumulate(np.where(np.r_[True, asked[1:] != asked[:-1]], np.arange(len(asked)), 0))
            top = np.arange(len(asked)) - first < count
            yield pa.RecordBatch.from_arrays([pa.array(x[top]) for x in (asked, names, score)], ["query_id", "vec_id", "score"])

    return search


def nearest(rows: DataFrame, every: int = 20, count: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` vectors of largest inner product found for each query.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; all other
    rows with as many components are searched.  Ranks start at 1, ties go to the
    smaller ``vec_id``.  Null and zero vectors, and those with null or
    non-finite components, take no part.  Only the centroids come from a sample.
    """
    good = stored(sound(rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), "embedding").where("vec_id is not null"), "vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    groups, lists = {}, 0
    for size, total, length in good.groupBy(F.size("embedding")).agg(F.count("*"), F.max(norm)).collect():
        held, centres = min(max(1, total // LIST_SIZE), CENTROIDS), np.zeros((1, size + 1))
        if held > 1:
            picked = good.where(F.size("embedding") == size).orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
            sample = np.array(picked.tolist(), np.float64)
            centres = fit(np.c_[sample, np.sqrt(np.maximum(0, length ** 2 - (sample ** 2).sum(1)))], held)
        groups[size] = lists, length, centres, graph(centres)
        lists += held
    placed = stored(good.withColumn("asks", F.col("vec_id") % every == 0).mapInArrow(
        _placed(groups), f"list long, query boolean, vec_id long, embedding {good.schema['embedding'].dataType.simpleString()}"), "postings")
    parts = placed.where("not query").groupBy("list").agg(F.ceil(F.count("*") / LONGEST).alias("parts"))
    part = F.when(F.col("query"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.xxhash64("vec_id"), F.col("parts"))))
    dealt = placed.join(F.broadcast(parts), "list").select("list", F.explode(part).alias("part"), "query", "vec_id", "embedding")
    found = dealt.repartition("list", "part").mapInArrow(_nearest(count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
