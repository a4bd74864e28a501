"""Dashboard reports over the DAU and order tables.

Headline totals for a date, and hourly series of one metric for a date
next to the day before.  Each report is one small aggregate; today and
yesterday are read in one scan (``day IN (d, d - 1)``) rather than two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.activity import dau_total, new_devices
from shopflow.operators.orders import order_amount_total

# Headline rows: position, id and display name (新增日活 daily active devices,
# 新增设备 new devices, 新增交易额 amount ordered).
TOTAL_ROWS = [
    (1, "dau", "新增日活"),
    (2, "new_mid", "新增设备"),
    (3, "order_amount", "新增交易额"),
]

HOURLY_METRICS = ("dau", "order_amount")


def parse_day(day: str) -> dt.date:
    """The date ``yyyy-MM-dd``; raises ``ValueError`` when it does not parse."""
    try:
        if len(day) != len("yyyy-MM-dd"):  # other ISO forms match no stored date
            raise ValueError(day)
        return dt.datetime.strptime(day, "%Y-%m-%d").date()
    except (TypeError, ValueError) as exc:
        raise ValueError(f"not a yyyy-MM-dd date: {day!r}") from exc


def previous_day(day: str) -> str:
    """The calendar day before ``day`` (2024-03-01 gives 2024-02-29)."""
    return (parse_day(day) - dt.timedelta(days=1)).isoformat()


def realtime_total(dau: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """Three rows: DAU, new devices and amount ordered on ``day``."""
    parse_day(day)
    values = [
        dau_total(dau, day).select(F.col("dau").cast("double").alias("value")),
        new_devices(dau, day).select(F.col("new_mid").cast("double").alias("value")),
        order_amount_total(orders, day).select(F.col("order_amount").alias("value")),
    ]
    out = None
    for (pos, key, name), val in zip(TOTAL_ROWS, values):
        row = val.select(F.lit(pos).cast("int").alias("position"), F.lit(key).alias("id"),
                         F.lit(name).alias("name"), "value")
        out = row if out is None else out.unionByName(row)
    return out


def hourly_values(dau: DataFrame, orders: DataFrame, metric: str, days: list[str]) -> DataFrame:
    """``(day, hour, value)`` of ``metric`` on the given days; empty hours absent."""
    if metric == "dau":
        return (dau.where(F.col("log_date").isin(*days))
                .groupBy(F.col("log_date").alias("day"), F.col("log_hour").alias("hour"))
                .agg(F.count(F.lit(1)).cast("double").alias("value")))
    if metric == "order_amount":
        return (orders.where(F.col("create_date").isin(*days))
                .groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"))
                .agg(F.sum("total_amount").cast("double").alias("value")))
    raise ValueError(f"unknown metric {metric!r}; expected one of {HOURLY_METRICS}")


def realtime_hour(dau: DataFrame, orders: DataFrame, metric: str, day: str) -> DataFrame:
    """Per hour with a value on ``day`` or the day before: today, yesterday."""
    yday = previous_day(day)
    vals = hourly_values(dau, orders, metric, [day, yday])
    return vals.groupBy("hour").agg(
        F.max(F.when(F.col("day") == F.lit(day), F.col("value"))).alias("today"),
        F.max(F.when(F.col("day") == F.lit(yday), F.col("value"))).alias("yesterday"))


def realtime_hour_map(dau: DataFrame, orders: DataFrame, metric: str, day: str) -> DataFrame:
    """One row: sparse hour-to-value maps for ``day`` and the day before."""
    yday = previous_day(day)
    vals = hourly_values(dau, orders, metric, [day, yday])

    def fold(which: str) -> Column:
        pairs = F.collect_list(F.when(F.col("day") == F.lit(which), F.struct("hour", "value")))
        return F.map_from_entries(F.array_sort(pairs))

    return vals.agg(fold(day).alias("today"), fold(yday).alias("yesterday"))


def hours_of_day(spark: SparkSession) -> DataFrame:
    """The 24 hours ``00`` to ``23``."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def realtime_hour_filled(spark: SparkSession, dau: DataFrame, orders: DataFrame,
                         metric: str, day: str) -> DataFrame:
    """Exactly 24 rows, today and yesterday per hour with 0 for gaps."""
    series = realtime_hour(dau, orders, metric, day)
    return (hours_of_day(spark).join(F.broadcast(series), "hour", "left")
            .select("hour", F.coalesce("today", F.lit(0.0)).alias("today"),
                    F.coalesce("yesterday", F.lit(0.0)).alias("yesterday")))


def _day_vector(values: Column) -> Column:
    """24 values from an hour-to-value map, 0 for missing or NULL hours."""
    hours = F.sequence(F.lit(0), F.lit(23))
    return F.transform(hours, lambda h: F.coalesce(
        F.element_at(values, F.lpad(h.cast("string"), 2, "0")), F.lit(0.0)))


def dashboard_snapshot(dau: DataFrame, orders: DataFrame, day: str,
                       dau_recent: DataFrame | None = None) -> DataFrame:
    """One row: the three totals and both 24-hour series of both metrics.

    ``dau_recent`` may hold just the DAU rows of ``day`` and the day before,
    which is all the hourly series read; totals need the history in ``dau``.
    """
    recent = dau if dau_recent is None else dau_recent
    totals = realtime_total(dau, orders, day).groupBy().agg(
        *[F.max(F.when(F.col("id") == F.lit(key), F.col("value"))).alias(key) for _, key, _ in TOTAL_ROWS])
    dmap = realtime_hour_map(recent, orders, "dau", day).select(
        _day_vector(F.col("today")).alias("dau_today"), _day_vector(F.col("yesterday")).alias("dau_yesterday"))
    amap = realtime_hour_map(recent, orders, "order_amount", day).select(
        _day_vector(F.col("today")).alias("amount_today"),
        _day_vector(F.col("yesterday")).alias("amount_yesterday"))
    # Each part is one row; one scalar subquery per part places them side by side.
    parts = [(totals, ("dau", "new_mid", "order_amount")),
             (dmap, ("dau_today", "dau_yesterday")),
             (amap, ("amount_today", "amount_yesterday"))]
    cols = []
    for part, names in parts:
        packed = part.select(F.struct(*names).alias("p")).scalar()
        cols += [packed.getField(c).alias(c) for c in names]
    return dau.sparkSession.range(1).select(*cols)
