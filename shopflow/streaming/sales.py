"""Sale-detail job: match order lines with their order, buyer and product.

Three change streams (order inserts, order-line inserts, user changes) are joined with stream-stream inner joins: Spark keeps each side's
unmatched rows in the state store and emits a match whenever the partner
arrives, whichever comes first.  Products are a static table.  Matches are
upserted by ``order_detail_id``; the row built from the newest line, order
and user versions wins, so a user's later update re-matches their lines
with the current level, and replays write the same rows again.  A user's
deletion matches their lines too, and marks them deleted.

The joins carry no event-time bound (a line may wait indefinitely for its
order), so join state grows with unmatched and matched keys; it lives in
RocksDB.  Where the business accepts a matching horizon, watermarks with a
time-range condition would let Spark evict it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions import has_date_and_hour, text_date
from shopflow.operators.sales import full_years
from shopflow.plans.tables import SALE_DETAIL_VERSION, sale_detail_table
from shopflow.sources.keyed_table import KeyedTable
from shopflow.sources.topics import Topics
from shopflow.streaming.changes import ORDER_DETAIL_TOPIC, ORDER_TOPIC, USER_DELETE_TOPIC, USER_TOPIC
from shopflow.streaming.common import Trigger

_TEXT = T.StringType()


def _fields(records: DataFrame, names: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(n, _TEXT) for n in names])
    parsed = records.withColumn("_m", F.from_json("value", schema))
    return parsed.select("seq", "row_index", "event_type", *[F.col("_m")[n].alias(n) for n in names])


def line_stream(records: DataFrame) -> DataFrame:
    lines = _fields(records, ["id", "order_id", "sku_id"])
    return lines.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id",
                        F.col("seq").alias("line_entry"), F.col("row_index").cast("long").alias("line_row"))


def order_stream(records: DataFrame) -> DataFrame:
    orders = _fields(records, ["id", "user_id", "create_time"]).where(has_date_and_hour(F.col("create_time")))
    return orders.select(F.col("id").alias("o_id"), F.col("user_id"), text_date(F.col("create_time")).alias("dt"),
                         F.col("seq").alias("order_entry"), F.col("row_index").cast("long").alias("order_row"))


def user_stream(records: DataFrame) -> DataFrame:
    users = _fields(records, ["id", "gender", "user_level", "birthday"])
    return users.select(F.col("id").alias("u_id"), F.col("gender").alias("user_gender"), "user_level", "birthday",
                        F.coalesce(F.col("event_type") == F.lit("DELETE"), F.lit(False)).alias("is_deleted"), F.col("seq").alias("user_entry"), F.col("row_index").cast("long").alias("user_row"))


def matched_details(lines: DataFrame, orders: DataFrame, users: DataFrame, skus: DataFrame) -> DataFrame:
    """Sale-detail rows with the versions they were built from."""
    p = skus.select(F.col("id").cast("string").alias("p_sku_id"), F.col("price").alias("sku_price"),
                    F.col("sku_name"), F.col("tm_id").cast("string").alias("sku_tm_id"))
    joined = (lines.join(orders, F.col("order_id") == F.col("o_id"))
              .join(users, F.col("user_id") == F.col("u_id"))
              .join(p, F.col("sku_id") == F.col("p_sku_id")))
    return joined.select(
        "order_detail_id", "order_id", "user_id", "sku_id", "user_gender",
        full_years(F.col("birthday"), F.col("dt")).alias("user_age"), "user_level",
        F.col("sku_price").cast("decimal(16,2)").alias("sku_price"), "sku_name", "sku_tm_id", "dt", "is_deleted",
        *[F.col(c).cast("long").alias(c) for c in SALE_DETAIL_VERSION])


def sale_detail_writer(table: KeyedTable):
    """``foreachBatch``: keep the newest match per line within the batch, then upsert."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rest = [c for c in batch.columns if c not in ("order_detail_id", *SALE_DETAIL_VERSION)]
        newest = batch.groupBy("order_detail_id").agg(F.max(F.struct(*SALE_DETAIL_VERSION, *rest)).alias("r"))
        rows = newest.select("order_detail_id", "r.*")
        table.write_batch(rows, batch_id)

    return write


def start_sale_detail_stream(spark: SparkSession, topics: Topics, skus: DataFrame, table_path: str,
                             checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Start the sale-detail job over the relay's topics."""
    lines = line_stream(topics.subscribe(spark, ORDER_DETAIL_TOPIC))
    orders = order_stream(topics.subscribe(spark, ORDER_TOPIC))
    users = user_stream(topics.subscribe(spark, USER_TOPIC, USER_DELETE_TOPIC))
    details = matched_details(lines, orders, users, skus)
    writer = (details.writeStream.outputMode("append").foreachBatch(sale_detail_writer(sale_detail_table(table_path)))
              .option("checkpointLocation", checkpoint))
    return trigger.apply(writer).start()
