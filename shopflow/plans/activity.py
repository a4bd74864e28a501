"""Queries over startups and the daily-active-device (DAU) table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import day_bounds_ms
from shopflow.operators import activity, logs
from shopflow.plans.logs import STARTUPS_CTE
from shopflow.session import job_folder
from shopflow.sources.tables import read_log_uploads
from shopflow.plans.tables import dau_table

DEFAULT_DAY = "2024-03-01"

# The DAU table: first startup per UTC day and device.
DAU_CTE = STARTUPS_CTE + """,
dau AS (
  SELECT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) AS rn
    FROM sdh WHERE mid IS NOT NULL) WHERE rn = 1)
"""

DAU_FIRST_PER_DEVICE_SQL = STARTUPS_CTE + """
SELECT log_date, mid, seq, uid, log_hour, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) AS rn
  FROM sdh WHERE mid IS NOT NULL) WHERE rn = 1
"""

DAU_BACKFILL_SQL = DAU_CTE + "SELECT * FROM dau"

DAU_DAY_SCAN_SQL = DAU_CTE + "SELECT * FROM dau WHERE log_date = '2024-03-01'"

DAU_TOTAL_SQL = DAU_CTE + "SELECT count(*) AS dau FROM dau WHERE log_date = '2024-03-01'"

DAU_BY_HOUR_SQL = DAU_CTE + """
SELECT log_hour, count(*) AS ct FROM dau WHERE log_date = '2024-03-01' GROUP BY log_hour
"""

NEW_DEVICES_SQL = DAU_CTE + """
SELECT count(*) AS new_mid FROM (SELECT mid, min(log_date) AS first_date FROM dau GROUP BY mid)
WHERE first_date = '2024-03-01'
"""

DAU_BY_DATE_SQL = DAU_CTE + """,
firsts AS (SELECT mid, min(log_date) AS first_date FROM dau GROUP BY mid)
SELECT d.log_date, d.dau, coalesce(f.new_mid, 0) AS new_mid
FROM (SELECT log_date, count(*) AS dau FROM dau GROUP BY log_date) d
LEFT JOIN (SELECT first_date, count(*) AS new_mid FROM firsts GROUP BY first_date) f
  ON d.log_date = f.first_date
"""

DAU_BY_CHANNEL_SQL = DAU_CTE + """
SELECT log_date, ch, vs, os, count(*) AS dau FROM dau GROUP BY log_date, ch, vs, os
"""

DAU_RETENTION_SQL = DAU_CTE + """,
firsts AS (SELECT mid, min(log_date) AS first_date FROM dau GROUP BY mid),
cohorts AS (SELECT first_date AS cohort_date, count(*) AS new_mid FROM firsts GROUP BY first_date),
back AS (
  SELECT f.first_date AS cohort_date,
         CAST(date_diff('day', CAST(f.first_date AS DATE), CAST(d.log_date AS DATE)) AS INTEGER) AS day_offset,
         count(*) AS returned
  FROM dau d JOIN firsts f ON d.mid = f.mid
  WHERE date_diff('day', CAST(f.first_date AS DATE), CAST(d.log_date AS DATE)) BETWEEN 1 AND 7
  GROUP BY ALL)
SELECT c.cohort_date, CAST(o.range AS INTEGER) AS day_offset, c.new_mid,
       coalesce(b.returned, 0) AS returned, coalesce(b.returned, 0) / c.new_mid AS share
FROM cohorts c CROSS JOIN range(1, 8) o
LEFT JOIN back b ON b.cohort_date = c.cohort_date AND b.day_offset = o.range
WHERE CAST(c.cohort_date AS DATE) + CAST(o.range AS INTEGER) <= (SELECT max(CAST(log_date AS DATE)) FROM dau)
"""

DAU_UNSEEN_DEVICES_SQL = STARTUPS_CTE + """,
seen AS (SELECT DISTINCT log_date, mid FROM sdh WHERE log_hour < '12' AND mid IS NOT NULL)
SELECT b.seq, b.mid, b.uid, b.log_date, b.log_hour, b.ts
FROM sdh b ANTI JOIN seen s ON b.log_date = s.log_date AND b.mid = s.mid
WHERE b.log_hour >= '12' AND b.mid IS NOT NULL
"""


def _startups_in(spark: SparkSession, folder: str, start_ms: int | None = None,
                 end_ms: int | None = None, dedup: bool = False) -> DataFrame:
    """Startups with UTC day and hour, optionally limited to a receive-time range.

    The range is a plain predicate on ``received_ms``, which the Parquet
    reader checks against row-group statistics before decoding any text.
    """
    up = read_log_uploads(spark, folder)
    if start_ms is not None:
        up = up.where(F.col("received_ms") >= F.lit(start_ms))
    if end_ms is not None:
        up = up.where(F.col("received_ms") < F.lit(end_ms))
    return activity.startup_day_hour(logs.startup_decode(up, dedup=dedup))


def dau_first_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest startup per UTC day and device."""
    first = activity.dau_first_per_device(_startups_in(spark, folder))
    return first.select("log_date", "mid", "seq", "uid", "log_hour", "ts")


def dau_unseen_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Afternoon startups of devices not seen that morning (a stand-in split)."""
    st = _startups_in(spark, folder, dedup=True)
    seen = st.where(F.col("log_hour") < F.lit("12"))
    batch = st.where(F.col("log_hour") >= F.lit("12"))
    return activity.dau_unseen_devices(batch, seen).select("seq", "mid", "uid", "log_date", "log_hour", "ts")


def dau_backfill(spark: SparkSession, folder: str, table_path: str | None = None, startups: DataFrame | None = None) -> DataFrame:
    """Rebuild the DAU table from the whole log history, or from ``startups`` decoded before, and read it back."""
    table = dau_table(table_path or job_folder(spark, "dau_table"))
    table.write_backfill(activity.dau_rows(_startups_in(spark, folder) if startups is None else activity.startup_day_hour(startups)))
    return table.read(spark)


def dau_day_scan(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                 table_path: str | None = None) -> DataFrame:
    """One day of the stored DAU table; only that day's folder is read."""
    path = table_path or job_folder(spark, "dau_table")
    table = dau_table(path)
    if table_path is None:
        table.write_backfill(activity.dau_rows(_startups_in(spark, folder)))
    return table.read_partition(spark, day)


def dau_of_day(spark: SparkSession, folder: str, day: str) -> DataFrame:
    """The DAU rows of ``day``, computed from that day's messages."""
    start, end = day_bounds_ms(day)
    return activity.dau_rows(_startups_in(spark, folder, start, end))


def dau_total(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Daily active devices on ``day``."""
    return activity.dau_total(dau_of_day(spark, folder, day), day)


def dau_by_hour(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Devices per hour of their first startup on ``day``."""
    return activity.dau_by_hour(dau_of_day(spark, folder, day), day)


def new_devices(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Devices first seen on ``day``; only history up to that day is read."""
    _, end = day_bounds_ms(day)
    return activity.new_devices(activity.dau_rows(_startups_in(spark, folder, None, end)), day)


def dau_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Daily series of active and new devices."""
    return activity.dau_by_date(activity.dau_rows(_startups_in(spark, folder)))


def dau_by_date_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily active devices."""
    return activity.dau_by_date_approx(_startups_in(spark, folder))


def active_devices_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct devices over the whole span."""
    return activity.active_devices_approx(_startups_in(spark, folder))




def dau_upsert(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Upsert startups in several batches, out of order, one twice, one empty.

    Each batch is reduced to its earliest startup per device-day before
    writing; the table keeps the earliest per key across batches, so the
    result equals the full rebuild however the batches come.
    """
    table = dau_table(table_path or job_folder(spark, "dau_upsert"))
    startups = _startups_in(spark, folder)
    middle = startups.agg(((F.min("ts") + F.max("ts")) / 2).alias("m")).scalar()
    early, late = startups.where(F.col("ts") < middle), startups.where(F.col("ts") >= middle)
    for batch_id, batch in [(0, late), (1, early), (0, late), (2, startups.where(F.lit(False)))]:
        table.write_batch(activity.dau_rows(batch), batch_id)
    return table.read(spark)


def dau_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active devices per channel, app version and os, for release monitoring."""
    return activity.dau_by_channel(activity.dau_rows(_startups_in(spark, folder)))


def dau_retention(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Share of each day's new devices that start the app again in the next ``days`` days."""
    return activity.dau_retention(activity.dau_rows(_startups_in(spark, folder)), days)
