"""Order job: decode order messages, date them, mask phones, keep the order table.

Stateless per message: each micro-batch of the order topic is decoded,
orders without a usable ``create_time`` go to quarantine, phones are
masked before anything is written, and the rest is upserted into the
order table (largest ``(entry_id, row_index)`` wins per id).  Later
updates and deletes never reach this topic, so amounts stay gross at
creation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.orders import order_decode_messages, order_rejects, stored_orders
from shopflow.plans.tables import order_table
from shopflow.sources.keyed_table import KeyedTable
from shopflow.streaming.common import Trigger, write_quarantine


def decode_order_records(records: DataFrame) -> DataFrame:
    """Typed orders from order-topic records."""
    msgs = records.select(F.col("seq").alias("entry_id"), F.col("row_index"), F.col("value").alias("message"))
    return order_decode_messages(msgs)


def order_batch_writer(table: KeyedTable, quarantine: str):
    """The ``foreachBatch`` function of the order job."""

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_order_records(batch).persist()
        try:
            write_quarantine(order_rejects(decoded), quarantine, batch_id)
            rows = stored_orders(decoded).where(F.col("id").isNotNull())
            table.write_batch(rows, batch_id)
        finally:
            decoded.unpersist()

    return write


def start_order_stream(records: DataFrame, table_path: str, quarantine: str, checkpoint: str,
                       trigger: Trigger = Trigger()) -> StreamingQuery:
    """Start the order job over a stream of the order topic's records."""
    writer = (records.writeStream.foreachBatch(order_batch_writer(order_table(table_path), quarantine))
              .option("checkpointLocation", checkpoint))
    return trigger.apply(writer).start()
