"""Queries over change records: selection, flattening, relays, dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import changes
from shopflow.plans.tables import user_table
from shopflow.session import job_folder
from shopflow.sources.tables import read_binlog_entries


def rows_cte(table: str, ops: str, entries: str = "e", rows: str = "r", lead: str = "WITH") -> str:
    """Change rows of one shop table's operations, each entry once.

    ``lead`` is ``WITH`` for the first common table expression or ``,`` to
    continue a list; ``entries`` and ``rows`` name the two expressions.
    """
    return f"""
{lead} {entries} AS (SELECT DISTINCT ON (entry_id) * FROM binlog_entries
           WHERE db_name = 'shop' AND table_name = '{table}' AND entry_type = 'ROWDATA'
             AND event_type IN ({ops})),
{rows} AS (SELECT entry_id, event_type, generate_subscripts(row_changes, 1) AS row_index,
             unnest(row_changes) AS ch FROM {entries})
"""


def image_value(image: str, name: str) -> str:
    return f"list_filter({image}, lambda x: x.name = '{name}')[-1].value"


CDC_FILTER_SQL = """
SELECT DISTINCT ON (entry_id) entry_id, binlog_file, binlog_pos, execute_ms, db_name, table_name,
       event_type, CAST(len(row_changes) AS INTEGER) AS row_count
FROM binlog_entries
WHERE db_name = 'shop' AND table_name = 'order_info' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
"""

CDC_FLATTEN_SQL = rows_cte("order_info", "'INSERT'") + """
SELECT entry_id, CAST(row_index AS INTEGER) AS row_index,
       to_json(map_from_entries(ch.after)) AS row_json FROM r
"""

CDC_ORDER_RELAY_SQL = rows_cte("order_info", "'INSERT'") + f"""
SELECT entry_id, CAST(row_index AS INTEGER) AS row_index, {image_value('ch.after', 'id')} AS order_id,
       to_json(map_from_entries(ch.after)) AS message FROM r
"""

CDC_ORDER_DETAIL_RELAY_SQL = rows_cte("order_detail", "'INSERT'") + f"""
SELECT entry_id, CAST(row_index AS INTEGER) AS row_index, {image_value('ch.after', 'id')} AS detail_id,
       to_json(map_from_entries(ch.after)) AS message FROM r
"""

CDC_USER_RELAY_SQL = rows_cte("user_info", "'INSERT', 'UPDATE'") + f"""
SELECT entry_id, CAST(row_index AS INTEGER) AS row_index, {image_value('ch.after', 'id')} AS user_id,
       event_type, to_json(map_from_entries(ch.after)) AS message FROM r
"""

ORDER_DETAIL_CTE = rows_cte("order_detail", "'INSERT'") + f""",
lines AS (
  SELECT * FROM (
    SELECT entry_id, {image_value('ch.after', 'id')} AS order_detail_id,
           {image_value('ch.after', 'order_id')} AS order_id,
           {image_value('ch.after', 'sku_id')} AS sku_id,
           {image_value('ch.after', 'sku_name')} AS sku_name,
           TRY_CAST({image_value('ch.after', 'order_price')} AS DECIMAL(16,2)) AS order_price,
           TRY_CAST({image_value('ch.after', 'sku_num')} AS INTEGER) AS sku_num,
           {image_value('ch.after', 'create_time')} AS create_time,
           row_number() OVER (PARTITION BY {image_value('ch.after', 'id')}
                              ORDER BY entry_id DESC, row_index DESC) AS rn
    FROM r WHERE {image_value('ch.after', 'id')} IS NOT NULL)
  WHERE rn = 1)
"""

ORDER_DETAIL_FLATTEN_SQL = ORDER_DETAIL_CTE + """
SELECT order_detail_id, order_id, sku_id, sku_name, order_price, sku_num, create_time FROM lines
"""

_USER_COLS = ["login_name", "nick_name", "name", "phone_num", "email", "user_level",
              "birthday", "gender", "create_time", "operate_time"]



def users_cte(lead: str = "WITH") -> str:
    """The current user dimension as common table expressions ending in ``users``."""
    return rows_cte("user_info", "'INSERT', 'UPDATE', 'DELETE'", "ue", "ur", lead) + f""",
users AS (
  SELECT id, {', '.join(_USER_COLS)} FROM (
    SELECT CASE WHEN event_type = 'DELETE' THEN {image_value('ch.before', 'id')}
                ELSE {image_value('ch.after', 'id')} END AS id,
           event_type,
           {', '.join(f"{image_value('ch.after', c)} AS {c}" for c in _USER_COLS)},
           row_number() OVER (PARTITION BY CASE WHEN event_type = 'DELETE' THEN {image_value('ch.before', 'id')}
                                                ELSE {image_value('ch.after', 'id')} END
                              ORDER BY entry_id DESC, row_index DESC) AS rn
    FROM ur)
  WHERE rn = 1 AND id IS NOT NULL AND event_type <> 'DELETE')
"""


USER_DIM_MERGE_SQL = users_cte() + "SELECT * FROM users"


def cdc_filter(spark: SparkSession, folder: str, database: str = "shop", table: str = "order_info",
               operation: str = "INSERT") -> DataFrame:
    """Entries of one database, table and operation."""
    return changes.cdc_filter(read_binlog_entries(spark, folder), database, table, operation)


def cdc_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON object per inserted order row."""
    entries = read_binlog_entries(spark, folder)
    picked = changes.select_entries(entries, "shop", "order_info", ["INSERT"], dedup=False)
    return changes.cdc_flatten(picked).dropDuplicates(["entry_id", "row_index"])


def cdc_order_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Order-topic messages."""
    return changes.cdc_order_relay(read_binlog_entries(spark, folder))


def cdc_order_detail_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Order-detail-topic messages."""
    return changes.cdc_order_detail_relay(read_binlog_entries(spark, folder))


def cdc_user_relay(spark: SparkSession, folder: str) -> DataFrame:
    """User-topic messages."""
    return changes.cdc_user_relay(read_binlog_entries(spark, folder))


def order_detail_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines, latest per line id."""
    return changes.order_detail_flatten(read_binlog_entries(spark, folder))


def user_dim_merge(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Upsert every user change into the user table; return the current users."""
    table = user_table(table_path or job_folder(spark, "user_table"))
    table.write_backfill(changes.user_upserts(read_binlog_entries(spark, folder)))
    return table.read(spark)
