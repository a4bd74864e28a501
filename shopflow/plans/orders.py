"""Queries over orders: decode, date, mask, reject, store and sum."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import orders
from shopflow.plans.changes import image_value, rows_cte
from shopflow.plans.tables import order_table
from shopflow.session import job_folder
from shopflow.sources.tables import read_binlog_entries

DEFAULT_DAY = "2024-03-01"

_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
           "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
           "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]


def _decoded_sql(name: str) -> str:
    v = image_value("ch.after", name)
    return f"TRY_CAST({v} AS DECIMAL(16,2)) AS {name}" if name == "total_amount" else f"{v} AS {name}"


def orders_cte(lead: str = "WITH") -> str:
    """Decoded, dated, masked and stored orders as CTEs ``decoded``, ``dated``, ``stored``."""
    return rows_cte("order_info", "'INSERT'", "oe", "orow", lead) + f""",
decoded AS (
  SELECT entry_id, CAST(row_index AS INTEGER) AS row_index, {', '.join(_decoded_sql(f) for f in _FIELDS)}
  FROM orow),
dated AS (
  SELECT *, split_part(create_time, ' ', 1) AS create_date,
         split_part(substr(create_time, strpos(create_time, ' ') + 1), ':', 1) AS create_hour
  FROM decoded
  WHERE strpos(create_time, ' ') > 0 AND strpos(substr(create_time, strpos(create_time, ' ') + 1), ':') > 0),
stored AS (
  SELECT {', '.join(f for f in _FIELDS if f != 'consignee_tel')},
         CASE WHEN consignee_tel IS NULL THEN NULL ELSE substr(consignee_tel, 1, 4) || '*******' END
           AS consignee_tel, create_date, create_hour
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_index DESC) AS rn
        FROM dated WHERE id IS NOT NULL) WHERE rn = 1)
"""


ORDER_DECODE_SQL = orders_cte() + f"SELECT entry_id, row_index, {', '.join(_FIELDS)} FROM decoded"

ORDER_DAY_HOUR_SQL = orders_cte() + (
    "SELECT entry_id, row_index, id, create_time, create_date, create_hour FROM dated")

ORDER_MASK_PHONE_SQL = orders_cte() + """
SELECT entry_id, row_index, id,
       CASE WHEN consignee_tel IS NULL THEN NULL ELSE substr(consignee_tel, 1, 4) || '*******' END
         AS consignee_tel
FROM decoded
"""

ORDER_REJECTS_SQL = orders_cte() + """
SELECT entry_id, row_index, id, create_time,
       CASE WHEN create_time IS NULL THEN 'create_time is null' ELSE 'create_time has no hour' END AS reason
FROM decoded
WHERE NOT coalesce(strpos(create_time, ' ') > 0
                   AND strpos(substr(create_time, strpos(create_time, ' ') + 1), ':') > 0, false)
"""

ORDER_BACKFILL_SQL = orders_cte() + (
    f"SELECT {', '.join(_FIELDS)}, create_date, create_hour FROM stored")

ORDER_DAY_SCAN_SQL = orders_cte() + (
    "SELECT id, create_date, create_hour, total_amount FROM stored WHERE create_date = '2024-03-01'")

ORDER_AMOUNT_TOTAL_SQL = orders_cte() + """
SELECT CAST(sum(total_amount) AS DOUBLE) AS order_amount FROM stored WHERE create_date = '2024-03-01'
"""

ORDER_AMOUNT_BY_HOUR_SQL = orders_cte() + """
SELECT create_hour, CAST(sum(total_amount) AS DOUBLE) AS sum_amount FROM stored
WHERE create_date = '2024-03-01' GROUP BY create_hour
"""

ORDER_AMOUNT_BY_DATE_SQL = orders_cte() + """
SELECT create_date, count(*) AS order_count, CAST(sum(total_amount) AS DOUBLE) AS order_amount
FROM stored GROUP BY create_date
"""


ORDER_STATUS_FLOW_SQL = rows_cte("order_info", "'UPDATE'", "ue", "ur") + f"""
SELECT strftime(make_timestamp(e.execute_ms * 1000), '%Y-%m-%d') AS change_date,
       {image_value('ur.ch.before', 'order_status')} AS from_status,
       {image_value('ur.ch.after', 'order_status')} AS to_status,
       count(DISTINCT {image_value('ur.ch.after', 'id')}) AS orders
FROM ur JOIN (SELECT DISTINCT entry_id, execute_ms FROM ue) e ON ur.entry_id = e.entry_id
WHERE {image_value('ur.ch.after', 'id')} IS NOT NULL
  AND {image_value('ur.ch.before', 'order_status')} IS DISTINCT FROM {image_value('ur.ch.after', 'order_status')}
GROUP BY ALL
"""


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_decode(read_binlog_entries(spark, folder))


def stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order table as computed from the change history (not written)."""
    return orders.order_table(orders.order_decode(read_binlog_entries(spark, folder), dedup=False))


def order_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order messages."""
    return _decoded(spark, folder)


def order_day_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with date and hour cut from create_time."""
    return orders.order_day_hour(_decoded(spark, folder)).select(
        "entry_id", "row_index", "id", "create_time", "create_date", "create_hour")


def order_mask_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with masked phone numbers."""
    return orders.order_mask_phone(_decoded(spark, folder)).select("entry_id", "row_index", "id", "consignee_tel")


def order_rejects(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Write orders whose create_time has no date and hour to quarantine; return them."""
    path = f"{quarantine}/run={uuid.uuid4().hex[:12]}" if quarantine else job_folder(spark, "order_quarantine")
    orders.order_rejects(_decoded(spark, folder)).write.parquet(path)
    return spark.read.schema("entry_id long, row_index int, id string, create_time string, reason string").parquet(path)


def order_backfill(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Rebuild the order table from the whole change history and read it back."""
    table = order_table(table_path or job_folder(spark, "order_table"))
    table.write_backfill(stored_orders(spark, folder))
    return table.read(spark)


def order_day_scan(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                   table_path: str | None = None) -> DataFrame:
    """One day of the stored order table; only that day's folder is ranked."""
    table = order_table(table_path or job_folder(spark, "order_table"))
    if table_path is None:
        table.write_backfill(stored_orders(spark, folder))
    return table.read_partition(spark, day).select("id", "create_date", "create_hour", "total_amount")


def order_amount_total(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Amount ordered on ``day``."""
    return orders.order_amount_total(stored_orders(spark, folder), day)


def order_amount_by_hour(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Amount ordered on ``day`` per creation hour."""
    return orders.order_amount_by_hour(stored_orders(spark, folder), day)


def order_amount_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Daily order count and amount."""
    return orders.order_amount_by_date(stored_orders(spark, folder))


def order_upsert(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Upsert stored order rows in several batches, out of order, one twice, one empty.

    The table keeps the largest (entry_id, row_index) per id across
    batches, so the result equals the full rebuild however batches come.
    """
    table = order_table(table_path or job_folder(spark, "order_upsert"))
    rows = orders.stored_orders(_decoded(spark, folder)).where(F.col("id").isNotNull())
    middle = rows.agg(((F.min("entry_id") + F.max("entry_id")) / 2).alias("m")).scalar()
    early, late = rows.where(F.col("entry_id") < middle), rows.where(F.col("entry_id") >= middle)
    for batch_id, batch in [(0, late), (1, early), (0, late), (2, rows.where(F.lit(False)))]:
        table.write_batch(batch, batch_id)
    return table.read(spark)


def order_status_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Orders moving between statuses per commit day."""
    return orders.order_status_flow(read_binlog_entries(spark, folder))
