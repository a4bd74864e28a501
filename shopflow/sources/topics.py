"""Topics: message streams on a broker, or in folders where none is configured.

Both carry the same records: the JSON ``value``, and what consumers need to tell
messages apart and to date them, whatever order they arrive in:

* ``seq`` and ``row_index``, the upload or change entry and the row in it;
* ``timestamp_ms``, when the message was received or committed at its source;
* ``event_type``, the database operation of a change.

On a broker these travel as message headers, since its own positions repeat
across partitions and its timestamps tell when a message was published.  A
folder is written by the streaming file sink, whose log shows each micro-batch's
files once and whole.  Either way a message may come twice; consumers keep one
row for each ``(seq, row_index)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

TOPIC_COLUMN = "topic"
# Names the setting with the broker addresses, such as "host1:9092,host2:9092".
BROKERS = "spark.shopflow.brokers"

TOPIC_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("row_index", T.IntegerType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField(TOPIC_COLUMN, T.StringType()),
])
HEADERS = ["seq", "row_index", "timestamp_ms", "event_type"]


def topic_records(df: DataFrame, topic, seq, value, timestamp_ms, row_index=None, event_type=None) -> DataFrame:
    """Shape rows as topic records."""
    return df.select(
        seq.cast("long").alias("seq"),
        (row_index if row_index is not None else F.lit(1)).cast("int").alias("row_index"),
        timestamp_ms.cast("long").alias("timestamp_ms"),
        value.cast("string").alias("value"),
        (event_type if event_type is not None else F.lit(None)).cast("string").alias("event_type"),
        topic.alias(TOPIC_COLUMN))


def to_messages(records: DataFrame) -> DataFrame:
    """Records as a broker takes them: topic, value and headers; null fields have no header."""
    headers = F.array(*(F.struct(F.lit(name).alias("key"), F.col(name).cast("string").cast("binary").alias("value")) for name in HEADERS))
    return records.select(F.col(TOPIC_COLUMN).alias("topic"), "value", F.filter(headers, lambda h: h["value"].isNotNull()).alias("headers"))


def from_messages(messages: DataFrame) -> DataFrame:
    """Records from a broker's messages."""
    def header(name: str):
        found = F.filter("headers", lambda h: h["key"] == name)
        return F.get(found, 0)["value"].cast("string").cast(TOPIC_SCHEMA[name].dataType).alias(name)

    fields = {name: header(name) for name in HEADERS} | {"value": F.col("value").cast("string").alias("value"), TOPIC_COLUMN: F.col("topic")}
    return messages.select(*(fields[name] for name in TOPIC_SCHEMA.names))


@dataclass(frozen=True)
class Topics:
    """Where topics live: on the brokers ``servers``, else in ``folder`` with one subfolder a topic."""

    folder: str
    servers: str | None = None

    @classmethod
    def configured(cls, spark: SparkSession, folder: str) -> Topics:
        """The session's brokers, or ``folder`` where it names none."""
        return cls(folder, spark.conf.get(BROKERS, None))

    def publish(self, records: DataFrame, checkpoint: str) -> DataStreamWriter:
        """A writer that sends each record to the topic it names."""
        if self.servers:
            writer = to_messages(records).writeStream.format("kafka").option("kafka.bootstrap.servers", self.servers)
        else:
            writer = records.writeStream.format("parquet").partitionBy(TOPIC_COLUMN).option("path", self.folder)
        return writer.option("checkpointLocation", checkpoint).outputMode("append")

    def subscribe(self, spark: SparkSession, *names: str, at_once: int | None = None, bytes_at_once: int | None = None) -> DataFrame:
        """Stream of the named topics' records, from the first one kept.

        ``at_once`` bounds a micro-batch: in files of a folder, or messages of a broker.
        ``bytes_at_once`` bounds it by the size of a folder's files instead, so that many
        small files make few batches; it doesn't apply to brokers.
        """
        reader = spark.readStream
        if self.servers:
            reader = self._broker(reader, names).option("startingOffsets", "earliest")
            return from_messages((reader.option("maxOffsetsPerTrigger", at_once) if at_once else reader).load())
        if at_once:
            reader = reader.option("maxFilesPerTrigger", at_once)
        elif bytes_at_once:
            reader = reader.option("maxBytesPerTrigger", bytes_at_once)
        return reader.schema(TOPIC_SCHEMA).parquet(self.folder).where(F.col(TOPIC_COLUMN).isin(*names))

    def read(self, spark: SparkSession, *names: str) -> DataFrame:
        """All published records of the named topics, each message once."""
        if self.servers:
            records = from_messages(self._broker(spark.read, names).load())
        else:
            records = spark.read.schema(TOPIC_SCHEMA).parquet(self.folder).where(F.col(TOPIC_COLUMN).isin(*names))
        return records.dropDuplicates([TOPIC_COLUMN, "seq", "row_index"])

    def _broker(self, reader, names: tuple[str, ...]):
        return (reader.format("kafka").option("kafka.bootstrap.servers", self.servers)
                .option("subscribe", ",".join(names)).option("includeHeaders", "true"))
