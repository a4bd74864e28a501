"""Abuse rings: accounts linked through chains of coupon alerts, and what they ordered."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accounts sort before devices, so that the smallest member of a ring is an account.
ACCOUNT, DEVICE = "a", "d"


def smallest_linked(links: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(node, smallest)`` for every node of ``links`` (two columns): the smallest node that it is linked with over any chain.

    Each round points every node and its neighbours at the smallest of them, so chains shrink
    to stars in few rounds.  Minima are combined before the shuffle, and joins on a node
    with very many links are split by adaptive execution.  ``stored`` writes a
    table and reads it back, which keeps each round's plan short.
    """
    links = links.toDF("a", "b")
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            # Every node but the smallest now points straight at it.
            roots = edges.where("a <> b")
            return roots.union(edges.select("b", "b")).distinct().toDF("node", "smallest")
        before = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(low).distinct())


def abuse_rings(alerts: DataFrame, orders: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per account of any alert: its ring, alerts, devices and orders.

    Alerts that share a device or an account belong to one ring, over chains of
    any length; ``ring_id`` is the ring's smallest account.
    """
    claims = stored(alerts.select("mid", "ts", F.explode("uids").alias("uid")))
    links = claims.select(F.concat(F.lit(DEVICE), "mid"), F.concat(F.lit(ACCOUNT), "uid")).distinct()
    rings = smallest_linked(links, stored).where(F.col("node").startswith(ACCOUNT)).select(
        F.substr("node", F.lit(2)).alias("uid"), F.substr("smallest", F.lit(2)).alias("ring_id"))
    accounts = claims.groupBy("uid").agg(
        F.count("*").alias("alert_count"), F.count_distinct("mid").alias("device_count"),
        F.min("ts").alias("first_alert_ms"), F.max("ts").alias("last_alert_ms"))
    bought = orders.groupBy(F.col("user_id").alias("uid")).agg(F.count("*").alias("order_count"), F.sum("total_amount").alias("order_amount"))
    return accounts.join(rings, "uid").join(bought, "uid", "left").select(
        "uid", "ring_id", "alert_count", "device_count", "first_alert_ms", "last_alert_ms",
        F.coalesce("order_count", F.lit(0)).alias("order_count"), F.coalesce(F.col("order_amount").cast("double"), F.lit(0.0)).alias("order_amount"))
