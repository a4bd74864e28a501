"""Follow products from the cart to the order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_MS = 3_600_000


def cart_outcomes(adds: DataFrame, purchases: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Adds to the cart, one row for each purchase that they led to, or that never came.

    ``adds`` has ``(seq, uid, itemid, ts)`` and ``purchases`` ``(uid, itemid,
    order_ms)``.  An add leads to the first purchase of the same product by
    the same account at or after it; ``order_ms`` is null where there is none.

    An account's rows are dealt out by time slices, so a busy one is spread
    over tasks.  A purchase is sought in the add's own slice first; the first
    of later slices comes from a summary with one row for each slice.
    """
    key = ["uid", "itemid"]
    bought = purchases.select(*key, "order_ms", F.col("order_ms").alias("at")).distinct()
    added = adds.select(*key, "seq", F.col("ts").alias("at"), F.lit(True).alias("added"))
    rows = added.unionByName(bought, allowMissingColumns=True).withColumn("slice", F.floor(F.col("at") / slice_ms))

    after = Window.partitionBy(*key).orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    later = rows.groupBy(*key, "slice").agg(F.min("order_ms").alias("first")).select(*key, "slice", F.min("first").over(after).alias("later"))

    # Latest first; at equal times the purchase comes before the add.
    ahead = Window.partitionBy(*key, "slice").orderBy(F.desc("at"), F.col("added").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    led = rows.withColumn("same", F.min("order_ms").over(ahead)).where("added").join(later, [*key, "slice"])
    found = led.groupBy(*key, F.coalesce("same", "later").alias("order_ms")).agg(
        F.min(F.struct("at", "seq")).alias("first"), F.max("at").alias("last_ms"), F.count("*").alias("add_count"))
    return found.select(F.col("first.seq").alias("first_seq"), *key, F.col("first.at").alias("first_ms"), "last_ms", "add_count", "order_ms")
