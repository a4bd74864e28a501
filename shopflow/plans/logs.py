"""Queries over raw log messages: decode, stamp, route, reject, lateness."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import activity, logs
from shopflow.schemas import EVENT_FIELDS, STARTUP_FIELDS
from shopflow.session import job_folder
from shopflow.sources.tables import read_log_uploads

ALL_FIELDS = [*STARTUP_FIELDS, *(name for name in EVENT_FIELDS if name not in STARTUP_FIELDS)]

# Distinct messages and those that are exactly one JSON object.
MESSAGES_CTE = """
WITH u AS (SELECT DISTINCT upload_id, received_ms, log_string FROM log_uploads),
p AS (SELECT * FROM u
      WHERE CASE WHEN json_valid(log_string) THEN json_type(log_string) = 'OBJECT' ELSE false END)
"""

STARTUPS_CTE = MESSAGES_CTE + """,
startups AS (
  SELECT upload_id AS seq,
         json_extract_string(log_string, '$.mid') AS mid,
         json_extract_string(log_string, '$.uid') AS uid,
         json_extract_string(log_string, '$.appid') AS appid,
         json_extract_string(log_string, '$.area') AS area,
         json_extract_string(log_string, '$.os') AS os,
         json_extract_string(log_string, '$.ch') AS ch,
         json_extract_string(log_string, '$.type') AS type,
         json_extract_string(log_string, '$.vs') AS vs,
         received_ms AS ts
  FROM p WHERE json_extract_string(log_string, '$.type') = 'startup'),
sdh AS (
  SELECT *, strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS log_date,
            strftime(make_timestamp(ts * 1000), '%H') AS log_hour
  FROM startups)
"""

EVENTS_CTE = MESSAGES_CTE + """,
events AS (
  SELECT upload_id AS seq,
         json_extract_string(log_string, '$.mid') AS mid,
         json_extract_string(log_string, '$.uid') AS uid,
         json_extract_string(log_string, '$.appid') AS appid,
         json_extract_string(log_string, '$.area') AS area,
         json_extract_string(log_string, '$.os') AS os,
         json_extract_string(log_string, '$.type') AS type,
         json_extract_string(log_string, '$.evid') AS evid,
         json_extract_string(log_string, '$.pgid') AS pgid,
         json_extract_string(log_string, '$.npgid') AS npgid,
         json_extract_string(log_string, '$.itemid') AS itemid,
         received_ms AS ts
  FROM p WHERE json_extract_string(log_string, '$.type') IS DISTINCT FROM 'startup')
"""

STARTUP_DECODE_SQL = STARTUPS_CTE + "SELECT seq, mid, uid, appid, area, os, ch, type, vs, ts FROM startups"

STARTUP_DAY_HOUR_SQL = STARTUPS_CTE + "SELECT seq, mid, ts, log_date, log_hour FROM sdh"

EVENT_DECODE_SQL = EVENTS_CTE + (
    "SELECT seq, mid, uid, appid, area, os, type, evid, pgid, npgid, itemid, ts FROM events")

LOG_ROUTE_SQL = MESSAGES_CTE + """
SELECT upload_id,
       CASE WHEN json_extract_string(log_string, '$.type') = 'startup' THEN 'startup' ELSE 'event' END AS topic
FROM p
"""

LOG_REJECTS_SQL = """
WITH u AS (SELECT DISTINCT upload_id, received_ms, log_string FROM log_uploads)
SELECT upload_id, received_ms, log_string FROM u
WHERE NOT CASE WHEN json_valid(log_string) THEN json_type(log_string) = 'OBJECT' ELSE false END
"""

LATE_ARRIVALS_SQL = """
WITH u AS (SELECT DISTINCT upload_id, received_ms FROM log_uploads),
r AS (SELECT upload_id, received_ms,
             max(received_ms) OVER (ORDER BY upload_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM u)
SELECT upload_id, received_ms, greatest(coalesce(prior - received_ms, 0), 0) AS lateness_ms
FROM r WHERE greatest(coalesce(prior - received_ms, 0), 0) > 10000
"""


def stored_logs(spark: SparkSession, uploads: DataFrame, fields: list[str] = ALL_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Startups and events of ``uploads``, decoded in one pass and stored, for jobs that read them more than once.

    Redelivered copies are kept.
    """
    decoded, path = logs.decoded_logs(uploads, fields), job_folder(spark, "decoded_logs")
    decoded.write.parquet(path)
    rows = spark.read.schema(decoded.schema).parquet(path)
    return rows.where("startup").drop("startup"), rows.where("not startup").drop("startup")


def startup_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed startup rows, one per distinct upload id."""
    return logs.startup_decode(read_log_uploads(spark, folder))


def startup_day_hour(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Each startup's calendar date and hour in ``tz``."""
    st = activity.startup_day_hour(logs.startup_decode(read_log_uploads(spark, folder)), tz)
    return st.select("seq", "mid", "ts", "log_date", "log_hour")


def event_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed event rows, one per distinct upload id."""
    return logs.event_decode(read_log_uploads(spark, folder))


def log_route(spark: SparkSession, folder: str) -> DataFrame:
    """Topic of every decodable message."""
    return logs.log_route(read_log_uploads(spark, folder))


def log_rejects(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Write messages that are not exactly one JSON object to quarantine; return them."""
    path = f"{quarantine}/run={uuid.uuid4().hex[:12]}" if quarantine else job_folder(spark, "log_quarantine")
    logs.log_rejects(read_log_uploads(spark, folder)).write.parquet(path)
    return spark.read.schema("upload_id long, received_ms long, log_string string").parquet(path)


def log_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable messages with ``ts`` replaced by the receive time."""
    return logs.log_stamp(read_log_uploads(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, threshold_ms: int = 10_000) -> DataFrame:
    """Messages arriving more than ``threshold_ms`` behind earlier ones."""
    return logs.late_arrivals(read_log_uploads(spark, folder), threshold_ms)


def write_archive(rows: DataFrame, archive: str, seen: str) -> None:
    """Add stamped lines to the daily text archive, each message once.

    ``seen`` is a folder with the ids archived so far, by date.  A message that came
    in an earlier batch is left out.  The batch's folder is named for the messages
    in it, so writing the same batch again changes nothing.
    """
    spark = rows.sparkSession
    count, ids = rows.agg(F.count("*"), F.sum(F.xxhash64("upload_id").cast("decimal(38,0)"))).first()
    if not count:
        return
    label = f"{count}-{ids}"
    new = rows.withColumn("batch", F.lit(label))
    try:
        known = spark.read.schema("upload_id long, log_date string, batch string").parquet(seen)
        new = new.join(known.where(F.col("batch") != label), ["log_date", "upload_id"], "left_anti")
    except AnalysisException:  # the first batch
        pass
    new = new.persist()
    for writer, folder in ((new.select(F.col("line").alias("value"), "log_date", "batch").write.format("text"), archive),
                           (new.select("upload_id", "log_date", "batch").write.format("parquet"), seen)):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date", "batch").save(folder)
    new.unpersist()


def log_archive(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Archive every stamped log as a JSON line in daily folders under ``lines``; return all rows of the input."""
    rows = logs.collected_logs(read_log_uploads(spark, folder)).select(
        "log_date", "upload_id", F.col("log_json").alias("line"))
    folder = archive or job_folder(spark, "log_archive")
    write_archive(rows, f"{folder}/lines", f"{folder}/seen")
    return rows
