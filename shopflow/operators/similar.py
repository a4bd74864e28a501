"""Find products that interest the same accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Accounts with the most products, which are compared as one bit each.
BUSIEST = 8
RANKS = 10
# Pairs of products that one task makes and counts, about: some 200 MB.
PAIRS_AT_ONCE = 2_000_000


def similar_products(interests: DataFrame, busiest: int = BUSIEST, ranks: int = RANKS, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """For each product the ``ranks`` others that share most of its accounts.

    ``interests`` has distinct ``(sku_id, uid)`` without nulls and is read
    several times, so pass a stored table.  ``similarity`` is the number of
    shared accounts by the number of accounts that either product has; ties go
    to the smaller id.

    Products are paired through the accounts they share.  An account that looks
    at everything, such as a crawler, would pair all products.  So the
    ``busiest`` accounts pair none: each is a bit of its products' ``marks``.
    Of all products that share equally many of these bits and no other account
    with a product, those with the fewest accounts are the most similar.  A few
    of them for each combination of bits therefore complete the pairs, and the
    result is exact.
    """
    accounts = interests.groupBy("uid").agg(F.count("*").alias("products")).orderBy(F.desc("products"), "uid").limit(busiest)
    numbered = accounts.select("uid", F.call_function("shiftleft", F.lit(1), F.row_number().over(Window.orderBy(F.desc("products"), "uid")) - 1).alias("bit"))
    marked = interests.join(F.broadcast(numbered), "uid", "left")
    products = marked.groupBy("sku_id").agg(F.count("*").alias("accounts"), F.coalesce(F.sum("bit"), F.lit(0)).alias("marks"))

    # An account makes far more pairs than it has rows, so tasks are cut by pairs, not by what they read.
    rest = marked.where("bit is null").select("uid", "sku_id")
    expected = rest.groupBy("uid").agg(F.count("*").alias("n")).agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0
    tasks = expected // pairs_at_once + 1
    rest = rest.repartition(tasks, "uid")
    pairs = (rest.join(rest.withColumnRenamed("sku_id", "other_sku_id"), "uid").where("sku_id < other_sku_id")
             .select("sku_id", "other_sku_id", F.lit(1).alias("shared")))

    # One more than asked for, as a product may meet itself.
    def smallest(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy("accounts", "other_sku_id")
        return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= ranks + 1).drop("place")

    few = smallest(products.where("marks > 0").select(F.col("sku_id").alias("other_sku_id"), "accounts", F.col("marks").alias("theirs")), "theirs")
    bits = F.explode(F.filter(F.array(*(F.lit(1 << i) for i in range(busiest))), lambda bit: F.col("marks").bitwiseAND(bit) > 0)).alias("bit")
    own = few.select(F.col("theirs").alias("marks")).distinct().select("marks", bits)
    met = own.join(few.withColumn("marks", F.col("theirs")).select("other_sku_id", "accounts", "theirs", bits), "bit").drop("bit").distinct()
    added = smallest(met.withColumn("common", F.bit_count(F.col("marks").bitwiseAND(F.col("theirs")))), "marks", "common")
    # At most ``busiest * (ranks + 1)`` rows for each of ``2 ** busiest`` combinations.
    added = products.join(F.broadcast(added.select("marks", "other_sku_id")), "marks").where("sku_id <> other_sku_id")

    # Similarity is the same in both directions, so each pair is counted and scored once.
    added = added.select(F.least("sku_id", "other_sku_id"), F.greatest("sku_id", "other_sku_id"), F.lit(0))
    candidates = pairs.union(added).groupBy("sku_id", "other_sku_id").agg(F.sum("shared").alias("shared"))
    others = products.select(F.col("sku_id").alias("other_sku_id"), F.col("accounts").alias("other_accounts"), F.col("marks").alias("other_marks"))
    shared = F.col("shared") + F.bit_count(F.col("marks").bitwiseAND(F.col("other_marks")))
    left, right = (rows.repartition(tasks, "other_sku_id") for rows in (candidates.join(products, "sku_id"), others))
    scored = left.join(right, "other_sku_id").withColumn("shared_accounts", shared).withColumn(
        "similarity", F.col("shared_accounts") / (F.col("accounts") + F.col("other_accounts") - F.col("shared_accounts")))
    ways = F.array(F.struct("sku_id", "other_sku_id"), F.struct(F.col("other_sku_id").alias("sku_id"), F.col("sku_id").alias("other_sku_id")))
    scored = scored.select("shared_accounts", "similarity", F.inline(ways))
    best = Window.partitionBy("sku_id").orderBy(F.desc("similarity"), "other_sku_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= ranks).select(
        "sku_id", "rank", "other_sku_id", "shared_accounts", "similarity")
