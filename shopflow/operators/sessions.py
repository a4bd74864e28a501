"""App sessions: a device's startup and the events that follow it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import json_text_field
from shopflow.operators.logs import STARTUP_TOPIC, parsed_messages, topic_of

GAP_MS = 1_800_000
SLICE_MS = 3_600_000


def device_logs(uploads: DataFrame) -> DataFrame:
    """Every log of a known device, each message once: what sessions are made of."""
    fields = [json_text_field(F.col("obj"), name).alias(name) for name in ("mid", "uid", "ch", "vs", "itemid", "pgid")]
    logs = parsed_messages(uploads).select(
        F.col("upload_id").alias("seq"), F.col("received_ms").alias("ts"), (topic_of(F.col("obj")) == STARTUP_TOPIC).alias("startup"), *fields)
    return logs.where("mid is not null").dropDuplicates(["seq"])


def _with_earlier(logs: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the largest ``value`` of all the device's logs before each one.

    Logs are ordered within a time slice of a device; what came in earlier
    slices is carried over from a summary with one row for each slice.
    """
    before = Window.partitionBy("mid", "slice").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("mid").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    summary = logs.groupBy("mid", "slice").agg(F.max(value).alias("last")).select("mid", "slice", F.max("last").over(earlier).alias("carried"))
    return (logs.withColumn("within", F.max(value).over(before)).join(summary, ["mid", "slice"])
            .withColumn(name, F.coalesce("within", "carried")).drop("within", "carried"))


def app_sessions(logs: DataFrame, gap_ms: int = GAP_MS, slice_ms: int = SLICE_MS) -> DataFrame:
    """One row per session of ``device_logs``.

    A session begins with a startup, a device's first log, or a log more than
    ``gap_ms`` after the one before, and lasts until the next begins.  Channel
    and version are those of its startup, null where that was lost.  The busiest
    device's logs are dealt out by time slices, so no task holds them all.  ``logs``
    is read several times; pass a stored table.
    """
    sliced = logs.withColumn("slice", F.floor(F.col("ts") / slice_ms))
    timed = _with_earlier(sliced, F.col("ts"), "previous")
    begins = F.col("startup") | F.col("previous").isNull() | (F.col("ts") - F.col("previous") > gap_ms)
    marked = timed.withColumn("begun", F.when(begins, F.struct("ts", "seq")))
    placed = _with_earlier(marked, F.col("begun"), "open").withColumn("start", F.coalesce("begun", "open"))
    event = ~F.col("startup")
    page = F.when(event, F.struct("ts", "seq", "pgid"))
    found = placed.groupBy("mid", "start").agg(
        F.max("ts").alias("end_ms"), F.max(F.when(F.col("startup"), F.col("ch"))).alias("ch"), F.max(F.when(F.col("startup"), F.col("vs"))).alias("vs"),
        F.count_if(event).alias("event_count"), F.count_distinct("uid").alias("account_count"),
        F.count_distinct(F.when(event, F.col("itemid"))).alias("item_count"), F.min(page).alias("first"), F.max(page).alias("last"))
    return found.select("mid", F.col("start.seq").alias("start_seq"), F.col("start.ts").alias("start_ms"), "end_ms", "ch", "vs", "event_count",
                        "account_count", "item_count", F.col("first.pgid").alias("first_pgid"), F.col("last.pgid").alias("last_pgid"))
