"""As-of join: attribute each order to the last app startup of its buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_MS = 3_600_000
STARTUP = ["mid", "ch", "vs", "os", "area"]


def order_attribution(orders: DataFrame, startups: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Each order with the latest startup of its ``user_id`` at or before ``order_ms``.

    Ties on ``ts`` go to the larger ``seq``.  Orders without a startup before
    them, or without a buyer, keep null columns.

    An account's rows are dealt out by time slices, so a busy one is spread
    over tasks.  A startup is sought in the order's own slice first; the last
    one of earlier slices comes from a summary with one row for each slice.
    """
    def sliced(ms: str) -> F.Column:
        return F.floor(F.col(ms) / slice_ms).alias("slice")

    found = F.struct("ts", "seq", *STARTUP).alias("found")
    starts = startups.where("uid is not null").select(F.col("uid").alias("user_id"), sliced("ts"), F.col("ts").alias("at"), found)
    bought = orders.select("order_id", "user_id", "create_date", "total_amount", F.col("order_ms").alias("at"), sliced("order_ms"))
    known = bought.where("user_id is not null")

    summary = starts.groupBy("user_id", "slice").agg(F.max("found").alias("last"))
    summary = summary.unionByName(known.select("user_id", "slice").distinct(), allowMissingColumns=True).groupBy("user_id", "slice").agg(F.max("last").alias("last"))
    before = Window.partitionBy("user_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select("user_id", "slice", F.max("last").over(before).alias("earlier"))

    # At equal times startups come first: they carry no order id.
    so_far = Window.partitionBy("user_id", "slice").orderBy("at", F.col("order_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = known.withColumn("is_order", F.lit(True)).unionByName(starts, allowMissingColumns=True)
    matched = rows.withColumn("same", F.max("found").over(so_far)).where("is_order").join(summary, ["user_id", "slice"], "left")
    matched = matched.withColumn("startup", F.coalesce("same", "earlier"))
    out = matched.unionByName(bought.where("user_id is null"), allowMissingColumns=True)
    return out.select("order_id", "user_id", "create_date", "total_amount", *(F.col("startup")[c].alias(c) for c in STARTUP),
                      F.col("startup.ts").alias("startup_ms"))
