"""Alert job: coupon-abuse alerts over sliding windows of the event topic.

Each micro-batch of events is added to the job's own store, by hour, and moves the
watermark to its latest event time less ``delay``.  The windows that the
watermark has passed are judged from the store, so a click that arrives late still vetoes
an alert; ``delay`` should exceed the latest an event usually arrives (three hours
here).  Events that come later still, or out of order in a replay, are counted in a
small progress table, and the minutes they bear on are judged again: alerts that
no longer hold are taken back.  So the alerts in the end don't depend on the order of events.

Per device and minute the last alerting window is kept, profiled and upserted by
``alert_id``.  The last ``delay`` of windows stays open until newer events move
the watermark.  When a bounded replay has ended, ``drain`` judges them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions import json_text_field
from shopflow.operators import alerts
from shopflow.operators.logs import keep_where, with_parsed
from shopflow.plans.alerts import alert_rows
from shopflow.plans.tables import alert_table
from shopflow.schemas import EVENT_FIELDS
from shopflow.sources.keyed_table import KeyedTable, batch_label
from shopflow.streaming.common import Trigger, write_quarantine

DEFAULT_DELAY_MS = 210 * 60_000
DRAIN_BATCH_ID = 10**11
HOUR_MS, MINUTE_MS = 3_600_000, 60_000
PROGRESS = "batch_id long, watermark_ms long, late_events long"
STORED_FIELDS = ["mid", "uid", "itemid", "evid"]
STORED_EVENTS = "seq long, mid string, uid string, itemid string, evid string, ts long, hour long, batch string"


@dataclass(frozen=True)
class Progress:
    """What a micro-batch left: windows judged up to where, events that came after their windows were judged."""

    batch_id: int = -1
    watermark_ms: int = 0
    late_events: int = 0


def parsed_records(records: DataFrame, fields: list[str] = EVENT_FIELDS) -> DataFrame:
    """Event-topic records with the event's ``fields``; ``rejected`` ones can't be decoded and keep their text instead."""
    msgs = records.select(F.col("seq").alias("upload_id"), F.col("timestamp_ms").alias("received_ms"),
                          F.col("value").alias("log_string"))
    bad = F.col("obj").isNull()
    return with_parsed(msgs).select("upload_id", "received_ms", bad.alias("rejected"), F.when(bad, F.col("log_string")).alias("log_string"),
                                    *[json_text_field(F.col("obj"), f).alias(f) for f in fields])


def decode_event_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, rejects) from parsed event-topic records."""
    rejects = parsed.where("rejected").select("upload_id", "received_ms", "log_string")
    events = keep_where(parsed.drop("log_string"), ~F.col("rejected")).drop("rejected")
    return events.withColumnsRenamed({"upload_id": "seq", "received_ms": "ts"}), rejects


def write_progress(spark: SparkSession, folder: str, progress: Progress) -> None:
    """Record a micro-batch's progress; a replay rewrites it."""
    row = (progress.batch_id, progress.watermark_ms, progress.late_events)
    (spark.createDataFrame([row], PROGRESS).coalesce(1).write.mode("overwrite")
     .parquet(f"{folder}/batch={batch_label(progress.batch_id)}"))


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Progress per micro-batch, with the number of events that came too late."""
    return spark.read.schema(PROGRESS).parquet(folder).select("batch_id", "watermark_ms", "late_events")


def progress_after(spark: SparkSession, folder: str, batch_id: int) -> Progress:
    """The progress that micro-batch ``batch_id`` left; none before the first."""
    if batch_id < 0:
        return Progress()
    return Progress(*spark.read.schema(PROGRESS).parquet(f"{folder}/batch={batch_label(batch_id)}").first())


def store_events(events: DataFrame, folder: str, batch_id: int) -> None:
    """Add a micro-batch's events to the store, by hour; a replay rewrites them."""
    hour = F.floor(F.col("ts") / HOUR_MS)
    (events.where("mid is not null").select("seq", "mid", "uid", "itemid", "evid", "ts", hour.alias("hour"), F.lit(batch_label(batch_id)).alias("batch"))
     .hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(folder))


def stored_events(spark: SparkSession, folder: str, start_ms: int, end_ms: int | None) -> DataFrame:
    """Events from ``start_ms`` up to ``end_ms``; only their hours' files are opened."""
    events = spark.read.schema(STORED_EVENTS).parquet(folder).where((F.col("hour") >= start_ms // HOUR_MS) & (F.col("ts") >= start_ms))
    return events if end_ms is None else events.where((F.col("hour") <= end_ms // HOUR_MS) & (F.col("ts") < end_ms))


def judged(spark: SparkSession, folder: str, revision: int, after_ms: int, until_ms: int | None, rule: alerts.AlertRule) -> DataFrame:
    """The alerts of windows ending from the minute of ``after_ms`` up to ``until_ms``."""
    start = after_ms // MINUTE_MS * MINUTE_MS
    events = stored_events(spark, folder, start - rule.window_ms, until_ms)
    return alert_rows(alerts.alert_backfill(events, rule, start - 1, until_ms), revision)


def revised(spark: SparkSession, folder: str, revision: int, late: DataFrame, until_ms: int, rule: alerts.AlertRule) -> DataFrame:
    """The alerts of all minutes that ``late`` events bear on; those without one are marked deleted."""
    first, last = F.floor(F.col("ts") / MINUTE_MS), F.floor((F.col("ts") + rule.window_ms) / MINUTE_MS)
    minutes = late.select("mid", F.explode(F.sequence(first, last)).alias("minute")).where(F.col("minute") <= until_ms // MINUTE_MS).distinct()
    span = late.agg(F.min("ts"), F.max("ts")).first()
    start, end = span[0] - rule.window_ms - MINUTE_MS, min(until_ms, span[1] + rule.window_ms + MINUTE_MS)
    events = stored_events(spark, folder, start, end).join(late.select("mid").distinct(), "mid", "left_semi")
    found = alerts.alert_backfill(events, rule, None, end)
    key = alerts.alert_id(F.col("mid"), F.col("minute") * MINUTE_MS)
    asked = minutes.select(key.alias("alert_id"), F.col("mid").alias("asked_mid"), (F.col("minute") * MINUTE_MS).alias("asked_ms"))
    rows = asked.join(found, "alert_id", "left").select(
        "alert_id", F.col("asked_mid").alias("mid"), "uids", "item_ids", "events", F.coalesce("ts", "asked_ms").alias("ts"), F.col("ts").isNull().alias("gone"))
    return alert_rows(rows, revision).withColumn("is_deleted", F.col("gone")).drop("gone")


def alert_batch_writer(table: KeyedTable, events: str, quarantine: str, progress: str, delay_ms: int, rule: alerts.AlertRule):
    """The ``foreachBatch`` function: store the events, move the watermark, judge what it passed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Each message is parsed once; what is kept meanwhile is smaller than the messages.
        spark, parsed = batch.sparkSession, parsed_records(batch, STORED_FIELDS).persist()
        try:
            before = progress_after(spark, progress, batch_id - 1)
            is_late = F.col("received_ms") < before.watermark_ms
            latest, late_count = parsed.agg(F.max("received_ms"), F.count_if(is_late)).first()
            decoded, rejects = decode_event_records(parsed)
            write_quarantine(rejects, quarantine, batch_id)
            store_events(decoded, events, batch_id)
            mark = max(before.watermark_ms, ((latest or 0) - delay_ms) // rule.slide_ms * rule.slide_ms)
            found = judged(spark, events, batch_id + 1, before.watermark_ms, mark, rule) if mark > before.watermark_ms else None
            if late_count:
                late = decode_event_records(parsed.where(is_late))[0].where("mid is not null")
                if not late.isEmpty():
                    again = revised(spark, events, batch_id + 1, late, mark, rule)
                    found = again if found is None else found.join(again, "alert_id", "left_anti").unionByName(again)
            if found is not None:
                table.write_batch(found, batch_id)
            write_progress(spark, progress, Progress(batch_id, mark, late_count))
        finally:
            parsed.unpersist()

    return write


def start_alert_stream(records: DataFrame, table_path: str, events: str, quarantine: str, progress: str, checkpoint: str,
                       trigger: Trigger = Trigger(), delay_ms: int = DEFAULT_DELAY_MS,
                       rule: alerts.AlertRule = alerts.DEFAULT_RULE) -> StreamingQuery:
    """Start the alert job over a stream of the event topic's records.

    ``events``, ``quarantine`` and ``progress`` are folders of the job's own;
    keep them together with the table and the checkpoint.
    """
    writer = alert_batch_writer(alert_table(table_path), events, quarantine, progress, delay_ms, rule)
    return trigger.apply(records.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)).start()


def drain(spark: SparkSession, table_path: str, events: str, progress: str, rule: alerts.AlertRule = alerts.DEFAULT_RULE) -> None:
    """Judge, once input has ended, the windows that the job still holds open."""
    last = read_progress(spark, progress).agg(F.max("batch_id").alias("batch"), F.max("watermark_ms").alias("mark")).first()
    if last.batch is not None:
        alert_table(table_path).write_batch(judged(spark, events, last.batch + 1, last.mark, None, rule), DRAIN_BATCH_ID)
