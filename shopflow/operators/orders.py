"""Orders: decode, date, mask, store and sum.

An order message is a JSON object of text values (the after-image of an
``order_info`` insert).  The stored order keeps the eighteen fields as
text except ``total_amount`` (decimal(16,2)), masks the consignee's
phone, and adds ``create_date`` and ``create_hour`` cut from the
wall-clock ``create_time`` text with no time-zone shift.  Amounts are
summed as exact decimals and reported as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions import after_image_value, has_date_and_hour, mask_phone, text_date, text_hour
from shopflow.functions.time import local_date_hour
from shopflow.operators.changes import change_rows, select_entries
from shopflow.operators.common import one_per_key
from shopflow.schemas import AMOUNT_TYPE, ORDER_COLUMNS, ORDER_FIELDS

ORDER_MESSAGE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ORDER_FIELDS])


def _typed(get) -> list[Column]:
    cols = []
    for f in ORDER_FIELDS:
        value = get(f)
        if f == "total_amount":
            value = value.try_cast(AMOUNT_TYPE)
        cols.append(value.alias(f))
    return cols


def order_decode(entries: DataFrame, database: str = "shop", dedup: bool = True) -> DataFrame:
    """Typed orders straight from the change records' order inserts.

    Same rows as decoding the order topic's JSON messages, without
    writing and re-reading the JSON.  Copies of a redelivered entry are
    dropped after narrowing to order fields; ``dedup=False`` keeps them for
    consumers that keep the latest message per order id anyway.
    """
    rows = change_rows(select_entries(entries, database, "order_info", ["INSERT"], dedup=False))
    out = rows.select("entry_id", "row_index", *_typed(lambda f: after_image_value(F.col("after"), f)))
    return out.dropDuplicates(["entry_id", "row_index"]) if dedup else out


def order_decode_messages(messages: DataFrame) -> DataFrame:
    """Typed orders from order-topic messages ``(entry_id, row_index, message)``."""
    parsed = messages.withColumn("_o", F.from_json("message", ORDER_MESSAGE_SCHEMA))
    return parsed.select("entry_id", "row_index", *_typed(lambda f: F.col("_o")[f]))


def order_day_hour(orders: DataFrame) -> DataFrame:
    """Orders whose ``create_time`` has a date and an hour, with both added."""
    t = F.col("create_time")
    return (orders.where(has_date_and_hour(t))
            .withColumn("create_date", text_date(t)).withColumn("create_hour", text_hour(t)))


def order_mask_phone(orders: DataFrame) -> DataFrame:
    """Orders with ``consignee_tel`` masked to four characters and seven ``*``."""
    return orders.withColumn("consignee_tel", mask_phone(F.col("consignee_tel")))


def order_rejects(orders: DataFrame) -> DataFrame:
    """Orders that cannot be stored because ``create_time`` lacks a date and hour."""
    t = F.col("create_time")
    reason = (F.when(t.isNull(), F.lit("create_time is null"))
              .otherwise(F.lit("create_time has no hour")))
    return (orders.where(~has_date_and_hour(t))
            .select("entry_id", "row_index", "id", "create_time", reason.alias("reason")))


def stored_orders(orders: DataFrame) -> DataFrame:
    """Rows as the order table stores them, one per message, before upsert.

    The phone is masked here, before any write.  ``entry_id`` and
    ``row_index`` stay to rank later messages of the same id.
    """
    dated = order_mask_phone(order_day_hour(orders))
    return dated.select(*ORDER_COLUMNS, "entry_id", "row_index")


def order_table(orders: DataFrame) -> DataFrame:
    """One row per order id: the message with the largest (entry_id, row_index)."""
    rows = stored_orders(orders).where(F.col("id").isNotNull())
    return one_per_key(rows, ["id"], ["entry_id", "row_index"], keep_last=True)


def order_amount_total(orders: DataFrame, day: str) -> DataFrame:
    """One row: the exact sum of ``day``'s amounts as double; NULL if none."""
    return (orders.where(F.col("create_date") == F.lit(day))
            .agg(F.sum("total_amount").cast("double").alias("order_amount")))


def order_amount_by_hour(orders: DataFrame, day: str) -> DataFrame:
    """``day``'s amount per creation hour; hours without orders are absent."""
    return (orders.where(F.col("create_date") == F.lit(day)).groupBy("create_hour")
            .agg(F.sum("total_amount").cast("double").alias("sum_amount")))


def order_amount_by_date(orders: DataFrame) -> DataFrame:
    """Per creation date: order count and amount."""
    return orders.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast("double").alias("order_amount"))


def order_status_flow(entries: DataFrame, database: str = "shop", tz: str = "UTC") -> DataFrame:
    """Per commit day: orders whose status changed, by (from, to) status.

    Read from ``order_info`` updates, whose before and after images carry
    the old and new ``order_status``; updates that keep the status are not
    transitions.  Each order counts once per day and transition, and a
    redelivered entry adds nothing.
    """
    rows = change_rows(select_entries(entries, database, "order_info", ["UPDATE"], dedup=False))
    day, _ = local_date_hour(F.col("execute_ms"), tz)
    moves = rows.select(
        day.alias("change_date"),
        after_image_value(F.col("after"), "id").alias("id"),
        after_image_value(F.col("before"), "order_status").alias("from_status"),
        after_image_value(F.col("after"), "order_status").alias("to_status"),
    ).where(F.col("id").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return (moves.groupBy("change_date", "from_status", "to_status")
            .agg(F.countDistinct("id").alias("orders")))


def order_settlement(stored: DataFrame, entries: DataFrame, database: str = "shop") -> DataFrame:
    """Per creation date, latest status and whether deleted: orders, amount ordered and amount paid.

    The latest change of an order decides its status; a delete tells it by the
    image before.  Each inserted payment row counts once.
    """
    rows = change_rows(select_entries(entries, database, "order_info", ["INSERT", "UPDATE", "DELETE"], dedup=False))
    deleted = F.col("event_type") == F.lit("DELETE")
    image = F.when(deleted, F.col("before")).otherwise(F.col("after"))
    states = rows.select("entry_id", "row_index", after_image_value(image, "id").alias("id"),
                         after_image_value(image, "order_status").alias("order_status"), deleted.alias("deleted"))
    latest = one_per_key(states.where("id is not null"), ["id"], ["entry_id", "row_index"], keep_last=True)
    paid = change_rows(select_entries(entries, database, "payment_info", ["INSERT"])).select(
        after_image_value(F.col("after"), "order_id").alias("id"), after_image_value(F.col("after"), "total_amount").try_cast(AMOUNT_TYPE).alias("paid"))
    paid = paid.groupBy("id").agg(F.sum("paid").alias("paid"))
    orders = stored.select("id", "create_date", "total_amount").join(latest.select("id", "order_status", "deleted"), "id").join(paid, "id", "left")
    return orders.groupBy("create_date", "order_status", "deleted").agg(
        F.count("*").alias("order_count"), F.sum("total_amount").cast("double").alias("order_amount"), F.sum("paid").cast("double").alias("paid_amount"))
