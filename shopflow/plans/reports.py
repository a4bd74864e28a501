"""Dashboard queries: totals, hourly series, maps, filled series, snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import day_bounds_ms
from shopflow.operators import activity, logs, reports
from shopflow.plans.activity import DAU_CTE
from shopflow.plans.orders import orders_cte, stored_orders
from shopflow.sources.tables import read_log_uploads

DEFAULT_DAY = "2024-03-01"

# DAU rows and stored orders side by side, for the report SQL.
REPORT_CTE = DAU_CTE + orders_cte(",")

REALTIME_TOTAL_SQL = REPORT_CTE + """
SELECT 1 AS position, 'dau' AS id, '新增日活' AS name,
       CAST((SELECT count(*) FROM dau WHERE log_date = '2024-03-01') AS DOUBLE) AS value
UNION ALL
SELECT 2, 'new_mid', '新增设备',
       CAST((SELECT count(*) FROM (SELECT mid FROM dau GROUP BY mid HAVING min(log_date) = '2024-03-01'))
            AS DOUBLE)
UNION ALL
SELECT 3, 'order_amount', '新增交易额',
       (SELECT CAST(sum(total_amount) AS DOUBLE) FROM stored WHERE create_date = '2024-03-01')
"""

_DAU_HOURLY = """,
hourly AS (SELECT log_date AS day, log_hour AS hour, CAST(count(*) AS DOUBLE) AS value
           FROM dau WHERE log_date IN ('2024-03-01', '2024-02-29') GROUP BY log_date, log_hour)
"""

_AMOUNT_HOURLY = """,
hourly AS (SELECT create_date AS day, create_hour AS hour, CAST(sum(total_amount) AS DOUBLE) AS value
           FROM stored WHERE create_date IN ('2024-03-01', '2024-02-29') GROUP BY create_date, create_hour)
"""

REALTIME_HOUR_SQL = REPORT_CTE + _DAU_HOURLY + """
SELECT hour, max(value) FILTER (WHERE day = '2024-03-01') AS today,
       max(value) FILTER (WHERE day = '2024-02-29') AS yesterday
FROM hourly GROUP BY hour
"""

REALTIME_HOUR_FILLED_SQL = REPORT_CTE + _DAU_HOURLY + """
SELECT lpad(CAST(h.range AS VARCHAR), 2, '0') AS hour,
       coalesce(max(value) FILTER (WHERE day = '2024-03-01'), 0) AS today,
       coalesce(max(value) FILTER (WHERE day = '2024-02-29'), 0) AS yesterday
FROM range(24) h LEFT JOIN hourly ON hourly.hour = lpad(CAST(h.range AS VARCHAR), 2, '0')
GROUP BY h.range
"""

REALTIME_HOUR_MAP_SQL = REPORT_CTE + _AMOUNT_HOURLY + """
SELECT coalesce(map_from_entries(list({'k': hour, 'v': value}) FILTER (WHERE day = '2024-03-01')), MAP {})
         AS today,
       coalesce(map_from_entries(list({'k': hour, 'v': value}) FILTER (WHERE day = '2024-02-29')), MAP {})
         AS yesterday
FROM hourly
"""


def _dau(spark: SparkSession, folder: str, end_day: str, start_day: str | None = None) -> DataFrame:
    """DAU rows of the days from ``start_day`` (or the beginning) to ``end_day``.

    Later history cannot change them, and hourly series need no earlier
    days; the bounds are receive-time predicates the Parquet reader prunes.
    """
    _, end = day_bounds_ms(end_day)
    up = read_log_uploads(spark, folder).where(F.col("received_ms") < F.lit(end))
    if start_day is not None:
        start, _ = day_bounds_ms(start_day)
        up = up.where(F.col("received_ms") >= F.lit(start))
    return activity.dau_rows(activity.startup_day_hour(logs.startup_decode(up, dedup=False)))


def realtime_total(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Headline totals for ``day``."""
    reports.parse_day(day)
    return reports.realtime_total(_dau(spark, folder, day), stored_orders(spark, folder), day)


def realtime_hour(spark: SparkSession, folder: str, metric: str = "dau", day: str = DEFAULT_DAY) -> DataFrame:
    """Hourly series of ``metric`` for ``day`` and the day before."""
    reports.parse_day(day)
    dau = _dau(spark, folder, day, reports.previous_day(day))
    return reports.realtime_hour(dau, stored_orders(spark, folder), metric, day)


def realtime_hour_map(spark: SparkSession, folder: str, metric: str = "order_amount",
                      day: str = DEFAULT_DAY) -> DataFrame:
    """Sparse hour maps of ``metric`` for ``day`` and the day before."""
    reports.parse_day(day)
    dau = _dau(spark, folder, day, reports.previous_day(day))
    return reports.realtime_hour_map(dau, stored_orders(spark, folder), metric, day)


def realtime_hour_filled(spark: SparkSession, folder: str, metric: str = "dau",
                         day: str = DEFAULT_DAY) -> DataFrame:
    """24 hourly rows of ``metric`` for ``day`` and the day before."""
    reports.parse_day(day)
    dau = _dau(spark, folder, day, reports.previous_day(day))
    return reports.realtime_hour_filled(spark, dau, stored_orders(spark, folder), metric, day)


def dashboard_snapshot(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The dashboard's refresh: totals and both series of both metrics."""
    reports.parse_day(day)
    recent = _dau(spark, folder, day, reports.previous_day(day))
    return reports.dashboard_snapshot(_dau(spark, folder, day), stored_orders(spark, folder), day, recent)
