"""Startups and daily active devices (DAU).

The DAU table holds one row per ``(log_date, mid)``: the device's first
startup of that day, earliest ``ts`` first and the upload id breaking
ties.  Counts read from that table count devices, not accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.time import local_date_hour
from shopflow.operators.common import one_per_key
from shopflow.schemas import DAU_COLUMNS


def startup_day_hour(startups: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``log_date`` (yyyy-MM-dd) and ``log_hour`` (HH) of ``ts`` in ``tz``."""
    log_date, log_hour = local_date_hour(F.col("ts"), tz)
    return startups.withColumn("log_date", log_date).withColumn("log_hour", log_hour)


def dau_first_per_device(startups: DataFrame) -> DataFrame:
    """The earliest startup per ``(log_date, mid)``; NULL devices are dropped.

    Ties on ``ts`` go to the smaller ``seq``.  Redelivered copies share
    ``seq`` and so never change the winner, which lets callers skip the
    copy-removal shuffle.
    """
    devices = startups.where(F.col("mid").isNotNull())
    return one_per_key(devices, ["log_date", "mid"], ["ts", "seq"], keep_last=False)


def dau_rows(startups: DataFrame) -> DataFrame:
    """DAU table rows (with ``seq`` kept to rank later upserts)."""
    first = dau_first_per_device(startups)
    return first.select(*DAU_COLUMNS, "seq")


def dau_unseen_devices(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Startups of ``batch`` whose ``(log_date, mid)`` is not in ``seen``.

    A left anti join: Spark broadcasts ``seen`` only when its measured size
    is under the broadcast threshold and shuffles both sides otherwise.
    """
    keys = seen.select("log_date", "mid").where(F.col("mid").isNotNull())
    return batch.where(F.col("mid").isNotNull()).join(keys, ["log_date", "mid"], "left_anti")


def dau_total(dau: DataFrame, day: str) -> DataFrame:
    """One row: DAU rows of ``day``; 0 for a day without rows."""
    return dau.where(F.col("log_date") == F.lit(day)).agg(F.count(F.lit(1)).alias("dau"))


def dau_by_hour(dau: DataFrame, day: str) -> DataFrame:
    """DAU rows of ``day`` per hour of first startup; empty hours are absent."""
    return (dau.where(F.col("log_date") == F.lit(day))
            .groupBy("log_hour").agg(F.count(F.lit(1)).alias("ct")))


def first_dates(dau: DataFrame) -> DataFrame:
    """Each device's first date in the table."""
    return dau.groupBy("mid").agg(F.min("log_date").alias("first_date"))


def new_devices(dau: DataFrame, day: str) -> DataFrame:
    """One row: devices whose first date in the table is ``day``."""
    return (first_dates(dau).where(F.col("first_date") == F.lit(day))
            .agg(F.count(F.lit(1)).alias("new_mid")))


def dau_by_date(dau: DataFrame) -> DataFrame:
    """Per date with DAU rows: ``dau`` and ``new_mid``."""
    daily = dau.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))
    fresh = (first_dates(dau).groupBy(F.col("first_date").alias("log_date"))
             .agg(F.count(F.lit(1)).alias("new_mid")))
    return (daily.join(fresh, "log_date", "left")
            .select("log_date", "dau", F.coalesce("new_mid", F.lit(0)).cast("long").alias("new_mid")))


def dau_by_date_approx(startups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per date (HyperLogLog++, relative error ``rsd``).

    No copy removal or per-device state is needed: the sketch merges
    map-side, so each task ships one sketch per date.
    """
    return (startups.where(F.col("mid").isNotNull()).groupBy("log_date")
            .agg(F.approx_count_distinct("mid", rsd).cast("double").alias("dau_approx")))


def active_devices_approx(startups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices over all startups."""
    return (startups.where(F.col("mid").isNotNull())
            .agg(F.approx_count_distinct("mid", rsd).cast("double").alias("devices_approx")))


def dau_by_channel(dau: DataFrame) -> DataFrame:
    """Daily active devices per date, channel, app version and os.

    Each device-day counts once, under the channel, version and os of its
    first startup that day.  A null value is its own group.
    """
    return dau.groupBy("log_date", "ch", "vs", "os").agg(F.count(F.lit(1)).alias("dau"))


def dau_retention(dau: DataFrame, days: int = 7) -> DataFrame:
    """Share of each day's new devices active again 1..``days`` days later.

    A device's cohort is its first date in the table.  The DAU table holds
    one row per device and day, so the join of rows with first dates is on
    ``mid`` with at most one row per device per day on either side.  Days
    after the last one in the table have no rows: nothing is known of them.
    """
    firsts = first_dates(dau)
    cohort = firsts.groupBy(F.col("first_date").alias("cohort_date")).agg(F.count(F.lit(1)).alias("new_mid"))
    offset = F.datediff(F.to_date("log_date"), F.to_date("first_date"))
    back = (dau.select("mid", "log_date").join(firsts, "mid")
            .where((offset >= F.lit(1)) & (offset <= F.lit(days)))
            .groupBy(F.col("first_date").alias("cohort_date"), offset.alias("day_offset"))
            .agg(F.count(F.lit(1)).alias("returned")))
    offsets = cohort.select("cohort_date", "new_mid",
                            F.explode(F.sequence(F.lit(1), F.lit(days))).alias("day_offset"))
    last = dau.agg(F.max(F.to_date("log_date")).alias("last_date"))
    offsets = (offsets.crossJoin(F.broadcast(last))
               .where(F.date_add(F.to_date("cohort_date"), F.col("day_offset")) <= F.col("last_date")).drop("last_date"))
    out = offsets.join(back, ["cohort_date", "day_offset"], "left")
    return out.select("cohort_date", F.col("day_offset").cast("int").alias("day_offset"), "new_mid",
                      F.coalesce("returned", F.lit(0)).cast("long").alias("returned"),
                      (F.coalesce("returned", F.lit(0)) / F.col("new_mid")).alias("share"))
