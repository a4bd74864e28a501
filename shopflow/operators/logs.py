"""Raw log messages: decode, reject, stamp, route, measure lateness.

Input is the collector's landing table ``(upload_id, received_ms,
log_string)``.  A message redelivered by the transport keeps its
``upload_id``; such copies are dropped by ``upload_id`` after the message is
parsed, filtered and narrowed, so the shuffle that removes them carries
only the columns a query needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import allow_repeated_keys, json_text_field, parse_object, stamp_object
from shopflow.functions.time import local_date_hour
from shopflow.schemas import EVENT_FIELDS, STARTUP_FIELDS

STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"


def with_parsed(uploads: DataFrame) -> DataFrame:
    """Add ``obj``: the message as a VARIANT object, NULL when undecodable."""
    allow_repeated_keys(uploads.sparkSession)
    return uploads.withColumn("obj", parse_object(F.col("log_string")))


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, without copying ``cond`` downward.

    A ``where`` on a column computed by an earlier projection is pushed
    below it with the column's expression substituted, so a JSON parse
    would run once in the filter and again in the projection.  Expressing
    the filter as an explode of a zero-or-one element array keeps the parse
    in one projection, evaluated once per message inside whole-stage codegen.
    """
    rest = [c for c in df.columns]
    packed = F.struct(*[F.col(c) for c in rest])
    kept = df.select(F.explode(F.when(cond, F.array(packed))).alias("_kept"))
    return kept.select(*[F.col("_kept")[c].alias(c) for c in rest])


def parsed_messages(uploads: DataFrame, topic: str | None = None) -> DataFrame:
    """Decodable messages with their parsed ``obj``, optionally of one topic."""
    parsed = with_parsed(uploads)
    cond = F.col("obj").isNotNull()
    if topic is not None:
        cond = cond & (topic_of(F.col("obj")) == F.lit(topic))
    return keep_where(parsed, cond)


def topic_of(obj) -> F.Column:
    """``startup`` when field ``type`` is exactly the string ``startup``.

    Anything else, including a missing, null or miscased type, is an event.
    """
    # Only a JSON string can read back as the text 'startup'.
    is_startup = F.coalesce(json_text_field(obj, "type") == F.lit(STARTUP_TOPIC), F.lit(False))
    return F.when(is_startup, F.lit(STARTUP_TOPIC)).otherwise(F.lit(EVENT_TOPIC))


def log_rejects(uploads: DataFrame) -> DataFrame:
    """Messages that are not exactly one JSON object, one row per upload_id."""
    bad = with_parsed(uploads).where(F.col("obj").isNull())
    return bad.select("upload_id", "received_ms", "log_string").dropDuplicates(["upload_id"])


def log_route(uploads: DataFrame) -> DataFrame:
    """Topic of every decodable message: ``startup`` or ``event``."""
    parsed = parsed_messages(uploads)
    return parsed.select("upload_id", topic_of(F.col("obj")).alias("topic")).dropDuplicates(["upload_id"])


def log_stamp(uploads: DataFrame) -> DataFrame:
    """Every decodable message with ``ts`` set to its receive time."""
    parsed = parsed_messages(uploads)
    return (parsed.select("upload_id", stamp_object(F.col("obj"), F.col("received_ms")).alias("stamped"))
            .dropDuplicates(["upload_id"]))


def collected_logs(uploads: DataFrame, tz: str = "UTC") -> DataFrame:
    """The collector's output: topic, archive day and stamped JSON per message."""
    parsed = parsed_messages(uploads)
    log_date, _ = local_date_hour(F.col("received_ms"), tz)
    return (parsed.select(
        "upload_id",
        topic_of(F.col("obj")).alias("topic"),
        log_date.alias("log_date"),
        stamp_object(F.col("obj"), F.col("received_ms")).alias("log_json"),
        "received_ms",
    ).dropDuplicates(["upload_id"]))


def _decoded(uploads: DataFrame, topic: str, fields: list[str], dedup: bool) -> DataFrame:
    parsed = parsed_messages(uploads, topic)
    cols = [F.col("upload_id").alias("seq")]
    cols += [json_text_field(F.col("obj"), f).alias(f) for f in fields]
    cols.append(F.col("received_ms").alias("ts"))
    out = parsed.select(*cols)
    return out.dropDuplicates(["seq"]) if dedup else out


def startup_decode(uploads: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed startups; ``ts`` is the receive time, ``seq`` the upload id.

    With ``dedup=False`` redelivered copies are kept, for consumers whose
    result does not change with copies (first startup per device and day).
    """
    return _decoded(uploads, STARTUP_TOPIC, STARTUP_FIELDS, dedup)


def event_decode(uploads: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed events; numeric page and item ids become their decimal text."""
    return _decoded(uploads, EVENT_TOPIC, EVENT_FIELDS, dedup)


def decoded_logs(uploads: DataFrame, fields: list[str]) -> DataFrame:
    """Startups and events in one pass: ``startup`` tells which, ``fields`` are text."""
    return parsed_messages(uploads).select(
        F.col("upload_id").alias("seq"), (topic_of(F.col("obj")) == STARTUP_TOPIC).alias("startup"),
        *(json_text_field(F.col("obj"), name).alias(name) for name in fields), F.col("received_ms").alias("ts"))


def late_arrivals(uploads: DataFrame, threshold_ms: int = 10_000, chunk_size: int = 1_000_000) -> DataFrame:
    """Messages received more than ``threshold_ms`` before an earlier-id message.

    lateness = max(received_ms of all smaller upload_ids) - own received_ms.
    A running maximum over the whole stream is computed in two levels so no
    task sees more than one chunk of ids: per chunk of ``chunk_size``
    consecutive ids a windowed running max, plus the maximum over all
    earlier chunks from a small per-chunk summary.
    """
    msgs = uploads.select("upload_id", "received_ms").dropDuplicates(["upload_id"])
    msgs = msgs.withColumn("chunk", F.floor(F.col("upload_id") / F.lit(chunk_size)))
    per_chunk = msgs.groupBy("chunk").agg(F.max("received_ms").alias("chunk_max"))
    before = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_chunk.select("chunk", F.max("chunk_max").over(before).alias("earlier_max"))
    in_chunk = Window.partitionBy("chunk").orderBy("upload_id").rowsBetween(Window.unboundedPreceding, -1)
    running = msgs.withColumn("prior_max", F.max("received_ms").over(in_chunk))
    joined = running.join(earlier, "chunk", "left")
    prior = F.greatest(F.col("prior_max"), F.col("earlier_max"))
    lateness = F.greatest(F.coalesce(prior - F.col("received_ms"), F.lit(0)), F.lit(0))
    return (joined.select("upload_id", "received_ms", lateness.cast("long").alias("lateness_ms"))
            .where(F.col("lateness_ms") > F.lit(threshold_ms)))
