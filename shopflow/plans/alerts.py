"""Queries over events: sliding windows, profiles, the alert rule, the alert table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import local_date_hour
from shopflow.operators import alerts, logs
from shopflow.plans.logs import EVENTS_CTE, stored_logs
from shopflow.plans.tables import alert_table
from shopflow.session import job_folder
from shopflow.sources.tables import read_log_uploads

WINDOWS_CTE = EVENTS_CTE + """,
w AS (
  SELECT e.*, ((e.ts // 5000) + 1 + k.range) * 5000 AS window_end
  FROM events e, range(0, 60) k
  WHERE e.mid IS NOT NULL),
prof AS (
  SELECT mid, window_end,
         coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))), [])
           AS uids,
         coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), [])
           AS item_ids,
         coalesce(list(evid ORDER BY ts, seq) FILTER (WHERE evid IS NOT NULL), []) AS events,
         coalesce(bool_or(evid = 'clickItem'), false) AS clicked
  FROM w GROUP BY mid, window_end),
alerts AS (
  SELECT mid, uids, item_ids, events, window_end AS ts FROM prof
  WHERE len(uids) >= 3 AND NOT clicked),
per_minute AS (
  SELECT mid || '_' || CAST(ts // 60000 AS VARCHAR) AS alert_id, mid, uids, item_ids, events, ts
  FROM (SELECT *, row_number() OVER (PARTITION BY mid, ts // 60000 ORDER BY ts DESC) AS rn FROM alerts)
  WHERE rn = 1)
"""

EVENT_SLIDING_WINDOW_SQL = WINDOWS_CTE + (
    "SELECT seq, mid, window_end - 300000 AS window_start, window_end FROM w")

DEVICE_WINDOW_PROFILE_SQL = WINDOWS_CTE + "SELECT * FROM prof"

COUPON_ALERTS_SQL = WINDOWS_CTE + "SELECT * FROM alerts"

ALERT_PER_MINUTE_SQL = WINDOWS_CTE + "SELECT * FROM per_minute"

ALERT_BACKFILL_SQL = ALERT_PER_MINUTE_SQL

ALERT_INCIDENTS_SQL = WINDOWS_CTE + """,
lagged AS (
  SELECT mid, uids, item_ids, ts // 60000 AS minute,
         lag(ts // 60000) OVER (PARTITION BY mid ORDER BY ts) AS prev_minute
  FROM per_minute),
numbered AS (
  SELECT *, sum(CASE WHEN minute - prev_minute <= 1 THEN 0 ELSE 1 END)
              OVER (PARTITION BY mid ORDER BY minute) AS incident
  FROM lagged)
SELECT mid || '_' || CAST(min(minute) AS VARCHAR) AS incident_id, mid,
       min(minute) AS first_minute, max(minute) AS last_minute, count(*) AS alert_minutes,
       list_sort(list_distinct(flatten(list(uids)))) AS uids,
       list_sort(list_distinct(flatten(list(item_ids)))) AS item_ids
FROM numbered GROUP BY mid, incident
"""


def _stored_events(spark: SparkSession, folder: str) -> DataFrame:
    """What the alert rule needs of all events, decoded once, as a backfill reads them twice."""
    return stored_logs(spark, read_log_uploads(spark, folder), ["mid", "uid", "itemid", "evid"])[1]


def _events(spark: SparkSession, folder: str, dedup: bool = True) -> DataFrame:
    return logs.event_decode(read_log_uploads(spark, folder), dedup=dedup)


def event_sliding_window(spark: SparkSession, folder: str) -> DataFrame:
    """Every event in each of its five-minute windows."""
    return alerts.event_sliding_window(_events(spark, folder))


def device_window_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and window: coupon accounts and items, actions, clicked.

    Redelivered copies are absorbed by the set aggregates, so the events
    are not deduplicated first.
    """
    return alerts.device_window_profile_by_panes(_events(spark, folder, dedup=False))


def coupon_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every alerting device window; profiles are built for alerting windows only."""
    return alerts.coupon_alerts_by_panes(_events(spark, folder, dedup=False))


def alert_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """The last alert per device and minute, chosen among all alerting windows."""
    return alerts.alert_per_minute(alerts.coupon_alerts_by_panes(_events(spark, folder, dedup=False)))


def alert_rows(alert: DataFrame, revision: int = 0) -> DataFrame:
    """Alerts as the alert table stores them: with their UTC day and the revision that found them."""
    day, _ = local_date_hour(F.col("ts"))
    return alert.select("*", day.alias("alert_date"), F.lit(revision).alias("revision"), F.lit(False).alias("is_deleted"))


def alert_backfill(spark: SparkSession, folder: str, table_path: str | None = None, events: DataFrame | None = None) -> DataFrame:
    """Recompute all alerts with the bounded plan, from ``events`` if decoded before, write the table, read it back."""
    table = alert_table(table_path or job_folder(spark, "alert_table"))
    table.write_backfill(alert_rows(alerts.alert_backfill(_stored_events(spark, folder) if events is None else events)))
    return table.read(spark)


def alert_upsert(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Write the alerts in several batches, out of order, one twice, one empty.

    Each batch is reduced to one alert per id before writing; the table
    keeps the latest ``ts`` per id across batches, so the result is the
    same as one full write however the batches come.  The alerts are stored
    first, as each batch reads them.
    """
    table = alert_table(table_path or job_folder(spark, "alert_upsert"))
    alerting = alerts.coupon_alerts_by_panes(_events(spark, folder, dedup=False))
    path = job_folder(spark, "coupon_alerts")
    alerting.withColumn("alert_id", alerts.alert_id(F.col("mid"), F.col("ts"))).write.parquet(path)
    found = spark.read.parquet(path)
    middle = found.agg(((F.min("ts") + F.max("ts")) / 2).alias("m")).scalar()
    early, late = found.where(F.col("ts") < middle), found.where(F.col("ts") >= middle)
    batches = [late, early, late, found.where(F.lit(False))]
    for batch_id, batch in enumerate(batches):
        table.write_batch(alert_rows(alerts.alert_per_minute(batch)), batch_id if batch_id != 2 else 0)
    return table.read(spark)


def alert_incidents(spark: SparkSession, folder: str, gap_minutes: int = 1) -> DataFrame:
    """Coupon-abuse incidents: runs of a device's alert minutes."""
    found = alerts.alert_backfill(_stored_events(spark, folder))
    return alerts.alert_incidents(found, gap_minutes)
