"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, key: list[str], order: list[str], keep_last: bool) -> DataFrame:
    """Keep one row per ``key``: the smallest (or largest) ``order`` tuple.

    Written as a grouped ``min``/``max`` over a struct led by the order
    columns, so each map task first reduces its own rows per key (partial
    aggregation) and a key with very many rows never gathers them in one
    place.  The order columns must identify a row within its key.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = F.max(packed) if keep_last else F.min(packed)
    out = df.groupBy(*key).agg(agg.alias("_row"))
    return out.select(*key, *[F.col("_row")[c].alias(c) for c in order + rest]).select(*df.columns)
