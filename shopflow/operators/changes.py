"""Database change records: select, flatten, relay, and build dimensions.

A binlog entry carries one operation on one table and an array of changed
rows, each with a ``before`` and an ``after`` image of ``(name, value)``
text pairs.  Entries redelivered after a client restart repeat whole rows
under the same ``entry_id``; selections drop those copies after filtering,
so only the wanted entries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import after_image_value, image_to_json
from shopflow.operators.common import one_per_key
from shopflow.schemas import USER_FIELDS

ROW_DATA = "ROWDATA"


def select_entries(entries: DataFrame, database: str, table: str, operations: list[str],
                   dedup: bool = True) -> DataFrame:
    """Row-data entries of one database and table with one of ``operations``.

    All comparisons are exact and case-sensitive.  With ``dedup`` each
    ``entry_id`` is kept once; consumers that keep the latest change per
    key pass ``dedup=False``, since a redelivered copy ties with itself.
    """
    picked = entries.where(
        (F.col("db_name") == F.lit(database)) & (F.col("table_name") == F.lit(table))
        & (F.col("entry_type") == F.lit(ROW_DATA)) & F.col("event_type").isin(*operations))
    return picked.dropDuplicates(["entry_id"]) if dedup else picked


def cdc_filter(entries: DataFrame, database: str = "shop", table: str = "order_info",
               operation: str = "INSERT") -> DataFrame:
    """Selected entries with their position and the number of changed rows."""
    return select_entries(entries, database, table, [operation]).select(
        "entry_id", "binlog_file", "binlog_pos", "execute_ms", "db_name", "table_name",
        "event_type", F.size("row_changes").cast("int").alias("row_count"))


def change_rows(selected: DataFrame) -> DataFrame:
    """One row per changed row: its entry, 1-based ``row_index``, images."""
    return selected.select(
        "entry_id", "table_name", "event_type", "execute_ms",
        F.posexplode("row_changes").alias("pos", "change"),
    ).select(
        "entry_id", "table_name", "event_type", "execute_ms",
        (F.col("pos") + 1).cast("int").alias("row_index"),
        F.col("change.before").alias("before"), F.col("change.after").alias("after"))


def cdc_flatten(selected: DataFrame) -> DataFrame:
    """One JSON object of text values per changed row, from its after-image."""
    return change_rows(selected).select(
        "entry_id", "row_index", image_to_json(F.col("after")).alias("row_json"))


def relay_messages(entries: DataFrame, table: str, operations: list[str], id_name: str,
                   database: str = "shop") -> DataFrame:
    """Topic messages for one table's changes: key id and JSON after-image."""
    rows = change_rows(select_entries(entries, database, table, operations, dedup=False))
    msgs = rows.select(
        "entry_id", "row_index", "event_type", "execute_ms",
        after_image_value(F.col("after"), "id").alias(id_name),
        image_to_json(F.col("after")).alias("message"))
    # Copies of a redelivered entry are dropped once narrowed to messages.
    return msgs.dropDuplicates(["entry_id", "row_index"])


def cdc_order_relay(entries: DataFrame) -> DataFrame:
    """Order-topic messages: every committed order insert of the shop database."""
    return relay_messages(entries, "order_info", ["INSERT"], "order_id").select(
        "entry_id", "row_index", "order_id", "message")


def cdc_order_detail_relay(entries: DataFrame) -> DataFrame:
    """Order-detail-topic messages: every inserted order line."""
    return relay_messages(entries, "order_detail", ["INSERT"], "detail_id").select(
        "entry_id", "row_index", "detail_id", "message")


def cdc_user_relay(entries: DataFrame) -> DataFrame:
    """User-topic messages: every inserted or updated user."""
    return relay_messages(entries, "user_info", ["INSERT", "UPDATE"], "user_id").select(
        "entry_id", "row_index", "user_id", "event_type", "message")


def order_lines(entries: DataFrame) -> DataFrame:
    """Typed order lines with the change they come from; the latest change row wins per line id."""
    rows = change_rows(select_entries(entries, "shop", "order_detail", ["INSERT"], dedup=False))
    a = F.col("after")
    lines = rows.select(
        "entry_id", "row_index", "execute_ms",
        after_image_value(a, "id").alias("order_detail_id"),
        after_image_value(a, "order_id").alias("order_id"),
        after_image_value(a, "sku_id").alias("sku_id"),
        after_image_value(a, "sku_name").alias("sku_name"),
        after_image_value(a, "order_price").try_cast("decimal(16,2)").alias("order_price"),
        after_image_value(a, "sku_num").try_cast("int").alias("sku_num"),
        after_image_value(a, "create_time").alias("create_time"),
    ).where(F.col("order_detail_id").isNotNull())
    return one_per_key(lines, ["order_detail_id"], ["entry_id", "row_index"], keep_last=True)


def order_detail_flatten(entries: DataFrame) -> DataFrame:
    """Typed order lines; the latest change row wins per line id."""
    return order_lines(entries).select("order_detail_id", "order_id", "sku_id", "sku_name", "order_price",
                                       "sku_num", "create_time")


def user_changes(entries: DataFrame) -> DataFrame:
    """User change rows keyed by user id, with the operation that made them."""
    rows = change_rows(select_entries(entries, "shop", "user_info", ["INSERT", "UPDATE", "DELETE"], dedup=False))
    image = F.when(F.col("event_type") == F.lit("DELETE"), F.col("before")).otherwise(F.col("after"))
    cols = [after_image_value(F.col("after"), f).alias(f) for f in USER_FIELDS if f != "id"]
    return rows.select("entry_id", "row_index", "event_type",
                       after_image_value(image, "id").alias("id"), *cols).where(F.col("id").isNotNull())


def user_dim_merge(entries: DataFrame) -> DataFrame:
    """Current users: the latest change per id decides; a delete removes."""
    latest = one_per_key(user_changes(entries), ["id"], ["entry_id", "row_index"], keep_last=True)
    return latest.where(F.col("event_type") != F.lit("DELETE")).select(*USER_FIELDS)


def user_upserts(entries: DataFrame, buckets: int = 16) -> DataFrame:
    """User change rows as the user table stores them, deletes as tombstones."""
    rows = user_changes(entries)
    return rows.select(*USER_FIELDS, "entry_id", "row_index",
                       (F.col("event_type") == F.lit("DELETE")).alias("is_deleted"),
                       F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("id_bucket"))
