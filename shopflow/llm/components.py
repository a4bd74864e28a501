"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import stored


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest reachable index of each of ``count`` indices."""
    root = np.arange(count)
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]


def _least(links: DataFrame) -> DataFrame:
    """The smallest ``b`` of each ``a``.

    Stored, so that Spark knows its size: it then joins a small one without
    moving the links, and splits the links of a busy node for a large one.
    """
    return stored(links.groupBy("a").agg(F.min("b").alias("low")), "least-links")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    low = _least(both).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = _least(edges)
    moved = edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``edges`` that isn't the smallest of its component.

    ``edges`` has two long columns ``a`` and ``b``; ``component`` is the
    smallest node reachable.  Alternates large-star and small-star steps,
    which need few rounds even for long chains.  Each node's minimum is combined
    before the shuffle and joined to its links as a table of its own, so the
    links of a busy node needn't meet in one task.
    Null ends and loops are left out; no edges give no rows.
    """
    edges = edges.toDF("a", "b").where("a <> b")
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.toDF("node", "component")
        seen = state
        edges = stored(_small_star(stored(_large_star(edges), "edges")), "edges")
