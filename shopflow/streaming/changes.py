"""Change-capture relay: shop changes to the order, order-detail and user topics.

Reads binlog entries as a stream, drops redelivered entries (same
``entry_id``, however late they come), keeps order
inserts, order-line inserts and user changes of the shop
database, and publishes one JSON message per changed row through a file
sink.  The checkpoint records the last committed input files, so a
restarted relay resumes after the last handled entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions import image_to_json
from shopflow.operators.changes import ROW_DATA
from shopflow.sources.topics import Topics, topic_records
from shopflow.streaming.common import Trigger

ORDER_TOPIC = "order"
ORDER_DETAIL_TOPIC = "order_detail"
USER_TOPIC = "user"
USER_DELETE_TOPIC = "user_delete"

# (topic, change table, operations relayed)
RELAYS = [
    (ORDER_TOPIC, "order_info", ["INSERT"]),
    (ORDER_DETAIL_TOPIC, "order_detail", ["INSERT"]),
    (USER_TOPIC, "user_info", ["INSERT", "UPDATE"]),
    (USER_DELETE_TOPIC, "user_info", ["DELETE"]),
]


def relay_records(entries: DataFrame, database: str = "shop") -> DataFrame:
    """Topic records for every relayed change row, in one pass over the entries.

    They hold the row as it is after the change or, where it was deleted, as it was before.
    """
    topic = None
    for name, table, ops in RELAYS:
        hit = (F.col("table_name") == F.lit(table)) & F.col("event_type").isin(*ops)
        topic = F.when(hit, F.lit(name)) if topic is None else topic.when(hit, F.lit(name))
    picked = (entries.where((F.col("db_name") == F.lit(database)) & (F.col("entry_type") == F.lit(ROW_DATA)))
              .withColumn("topic", topic).where(F.col("topic").isNotNull()))
    rows = picked.select("topic", "entry_id", "execute_ms",
                         "event_type", F.posexplode("row_changes").alias("pos", "change"))
    image = F.when(F.col("event_type") == F.lit("DELETE"), F.col("change.before")).otherwise(F.col("change.after"))
    return topic_records(rows, F.col("topic"), F.col("entry_id"), image_to_json(image),
                         F.col("execute_ms"), F.col("pos") + 1, F.col("event_type"))


def start_change_relay(entries: DataFrame, topics: Topics, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Start the relay over a stream of binlog entries.

    The ids of relayed entries are remembered for good, on disk in the state
    store, so that a late entry is never lost and a late copy never repeated.
    """
    relayed = relay_records(entries).dropDuplicates(["seq", "row_index"])
    return trigger.apply(topics.publish(relayed, checkpoint)).start()
