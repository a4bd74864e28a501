"""A small table of hourly figures, kept from the stored tables, and the dashboard's answers from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.time import local_date_hour
from shopflow.operators.activity import first_dates
from shopflow.operators.reports import HOURLY_METRICS, TOTAL_ROWS, parse_day, previous_day
from shopflow.plans import activity, alerts, orders
from shopflow.plans.activity import DAU_CTE
from shopflow.plans.alerts import WINDOWS_CTE
from shopflow.plans.logs import stored_logs
from shopflow.plans.orders import orders_cte
from shopflow.plans.tables import alert_table, dau_table, order_table
from shopflow.session import job_folder
from shopflow.sources.keyed_table import KeyedTable
from shopflow.sources.tables import read_log_uploads

FIGURES = ["dau", "new_mid", "order_count", "order_amount", "alert_count"]

HOURLY_METRICS_SQL = WINDOWS_CTE + DAU_CTE[DAU_CTE.index(",\nstartups AS"):] + orders_cte(",") + """,
firsts AS (SELECT mid, min(log_date) AS first_date FROM dau GROUP BY mid),
figures AS (
  SELECT d.log_date AS stat_date, d.log_hour AS stat_hour, 1 AS dau, CAST(f.first_date = d.log_date AS INT) AS new_mid,
         0 AS orders, CAST(NULL AS DECIMAL(16,2)) AS amount, 0 AS alerts
  FROM dau d JOIN firsts f ON d.mid = f.mid
  UNION ALL SELECT create_date, create_hour, 0, 0, 1, total_amount, 0 FROM stored
  UNION ALL SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d'), strftime(make_timestamp(ts * 1000), '%H'), 0, 0, 0, NULL, 1
  FROM per_minute)
SELECT stat_date, stat_hour, CAST(sum(dau) AS BIGINT) AS dau, CAST(sum(new_mid) AS BIGINT) AS new_mid,
       CAST(sum(orders) AS BIGINT) AS order_count, CAST(sum(amount) AS DOUBLE) AS order_amount, CAST(sum(alerts) AS BIGINT) AS alert_count
FROM figures GROUP BY stat_date, stat_hour
"""


def metrics_table(path: str) -> KeyedTable:
    """Hourly figures by date; ``source_files`` tells which files of the stored tables a date was computed from."""
    fields = [T.StructField("stat_date", T.StringType()), T.StructField("stat_hour", T.StringType())]
    fields += [T.StructField(name, T.DoubleType() if name == "order_amount" else T.LongType()) for name in FIGURES]
    fields.append(T.StructField("source_files", T.StringType()))
    return KeyedTable(path, T.StructType(fields), ("stat_date", "stat_hour"), "stat_date", ("source_files",), keep_last=True,
                      visible=("stat_date", "stat_hour", *FIGURES))


def refresh(spark: SparkSession, metrics: KeyedTable, dau: KeyedTable, order: KeyedTable, alert: KeyedTable) -> list[str]:
    """Bring ``metrics`` up to date with the stored tables; returns the dates that were computed again.

    These are the dates whose files changed, and those where a device no longer,
    or only now, counts as new.
    """
    files = dau.files(spark).unionByName(order.files(spark)).unionByName(alert.files(spark))
    state = files.groupBy(F.col("date").alias("stat_date")).agg(F.sum(F.xxhash64("file").cast("decimal(38,0)")).cast("string").alias("now")).persist()
    stored = metrics.stored_rows(spark).select("stat_date", "stat_hour", "new_mid", "source_files")
    changed = state.join(stored.select("stat_date", "source_files").distinct(), "stat_date", "full").where(~F.col("now").eqNullSafe(F.col("source_files")))

    devices = dau.read(spark).select("mid", "log_date", "log_hour")
    new = (devices.join(first_dates(devices).select("mid", F.col("first_date").alias("log_date")), ["mid", "log_date"])
           .groupBy(F.col("log_date").alias("stat_date"), F.col("log_hour").alias("stat_hour")).agg(F.count("*").alias("new_mid"))).persist()
    moved = new.withColumnRenamed("new_mid", "now").join(stored, ["stat_date", "stat_hour"], "full").where(
        F.coalesce("now", F.lit(0)) != F.coalesce("new_mid", F.lit(0)))
    dates = sorted(row[0] for row in changed.select("stat_date").union(moved.select("stat_date")).distinct().collect())
    if dates:
        day, hour = local_date_hour(F.col("ts"))
        parts = [
            dau.read_partitions(spark, dates).select(F.col("log_date").alias("stat_date"), F.col("log_hour").alias("stat_hour"), F.lit(1).alias("dau")),
            new.where(F.col("stat_date").isin(dates)),
            order.read_partitions(spark, dates).select(
                F.col("create_date").alias("stat_date"), F.col("create_hour").alias("stat_hour"), F.lit(1).alias("order_count"), "total_amount"),
            alert.read_partitions(spark, dates).select(day.alias("stat_date"), hour.alias("stat_hour"), F.lit(1).alias("alert_count"))]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part, allowMissingColumns=True)
        counts = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in FIGURES if name != "order_amount"]
        hourly = rows.groupBy("stat_date", "stat_hour").agg(*counts, F.sum("total_amount").cast("double").alias("order_amount"))
        metrics.write_backfill(hourly.join(state.withColumnRenamed("now", "source_files"), "stat_date"), dates)
    new.unpersist()
    state.unpersist()
    return dates


def hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored tables from all input, then the hourly figures from these alone."""
    root = job_folder(spark, "hourly_metrics")
    startups, events = stored_logs(spark, read_log_uploads(spark, folder))
    activity.dau_backfill(spark, folder, f"{root}/dau", startups)
    orders.order_backfill(spark, folder, f"{root}/orders")
    alerts.alert_backfill(spark, folder, f"{root}/alerts", events)
    metrics = metrics_table(f"{root}/metrics")
    refresh(spark, metrics, dau_table(f"{root}/dau"), order_table(f"{root}/orders"), alert_table(f"{root}/alerts"))
    return metrics.read(spark)


def realtime_total(spark: SparkSession, metrics: KeyedTable, day: str) -> DataFrame:
    """The headline totals of ``day``, from the hourly figures alone."""
    parse_day(day)
    figures = metrics.read_partition(spark, day).agg(*(
        (F.sum("order_amount") if name == "order_amount" else F.coalesce(F.sum(name), F.lit(0)).cast("double")).alias(name) for _, name, _ in TOTAL_ROWS))
    rows = F.array(*(F.struct(F.lit(at).alias("position"), F.lit(name).alias("id"), F.lit(title).alias("name"), F.col(name).alias("value"))
                     for at, name, title in TOTAL_ROWS))
    return figures.select(F.inline(rows))


def realtime_hour(spark: SparkSession, metrics: KeyedTable, metric: str, day: str) -> DataFrame:
    """The hourly series of ``metric`` for ``day`` and the day before, from the hourly figures alone."""
    if metric not in HOURLY_METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    before = previous_day(day)
    held = F.col("dau" if metric == "dau" else "order_count") > 0
    rows = metrics.read_partitions(spark, [day, before]).where(held).withColumn("value", F.col(metric).cast("double"))
    return rows.groupBy(F.col("stat_hour").alias("hour")).agg(
        F.max(F.when(F.col("stat_date") == day, F.col("value"))).alias("today"),
        F.max(F.when(F.col("stat_date") == before, F.col("value"))).alias("yesterday"))
