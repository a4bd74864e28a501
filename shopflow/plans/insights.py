"""Queries that join app use with sales: attribution, sessions, rings, product interest, the map of devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import attribution, carts, changes, logs, rings, sessions, similar
from shopflow.operators import orders as order_operators
from shopflow.plans import activity, alerts
from shopflow.plans.activity import DAU_CTE, DEFAULT_DAY
from shopflow.plans.changes import ORDER_DETAIL_CTE, image_value, rows_cte
from shopflow.plans.logs import EVENTS_CTE, MESSAGES_CTE, STARTUPS_CTE
from shopflow.plans.orders import orders_cte, stored_orders
from shopflow.session import job_folder
from shopflow.sources.tables import read_base_province, read_binlog_entries, read_log_uploads, read_sku_info

ORDER_ATTRIBUTION_SQL = STARTUPS_CTE + orders_cte(",") + """,
picked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_index DESC) AS newest
                 FROM dated WHERE id IS NOT NULL) WHERE newest = 1),
matched AS (
  SELECT k.id AS order_id, k.user_id, k.create_date, k.total_amount, s.mid, s.ch, s.vs, s.os, s.area, s.ts AS startup_ms,
         row_number() OVER (PARTITION BY k.id ORDER BY s.ts DESC NULLS LAST, s.seq DESC) AS latest
  FROM picked k JOIN oe ON oe.entry_id = k.entry_id
  LEFT JOIN startups s ON s.uid = k.user_id AND s.ts <= oe.execute_ms)
SELECT order_id, user_id, create_date, total_amount, mid, ch, vs, os, area, startup_ms FROM matched WHERE latest = 1
"""

APP_SESSIONS_SQL = MESSAGES_CTE + """,
logs AS (
  SELECT upload_id AS seq, received_ms AS ts, json_extract_string(log_string, '$.mid') AS mid,
         json_extract_string(log_string, '$.uid') AS uid, json_extract_string(log_string, '$.ch') AS ch,
         json_extract_string(log_string, '$.vs') AS vs, json_extract_string(log_string, '$.itemid') AS itemid,
         json_extract_string(log_string, '$.pgid') AS pgid,
         coalesce(json_extract_string(log_string, '$.type') = 'startup', false) AS startup
  FROM p),
lagged AS (
  SELECT *, lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) AS previous FROM logs WHERE mid IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN startup OR previous IS NULL OR ts - previous > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY mid ORDER BY ts, seq) AS session
  FROM lagged)
SELECT mid, first(seq ORDER BY ts, seq) AS start_seq, min(ts) AS start_ms, max(ts) AS end_ms,
       max(ch) FILTER (WHERE startup) AS ch, max(vs) FILTER (WHERE startup) AS vs,
       count(*) FILTER (WHERE NOT startup) AS event_count, count(DISTINCT uid) AS account_count,
       count(DISTINCT itemid) FILTER (WHERE NOT startup) AS item_count,
       first(pgid ORDER BY ts, seq) FILTER (WHERE NOT startup) AS first_pgid,
       last(pgid ORDER BY ts, seq) FILTER (WHERE NOT startup) AS last_pgid
FROM numbered GROUP BY mid, session
"""

PRODUCT_PERFORMANCE_SQL = EVENTS_CTE + ORDER_DETAIL_CTE.replace("\nWITH ", ",\n", 1) + """,
seen AS (
  SELECT itemid, count(*) FILTER (WHERE evid = 'coupon') AS coupons, count(*) FILTER (WHERE evid = 'addCart') AS carts,
         count(*) FILTER (WHERE evid = 'addFavor') AS favors, count(*) FILTER (WHERE evid = 'addComment') AS comments,
         count(*) FILTER (WHERE evid = 'clickItem') AS clicks
  FROM events GROUP BY itemid),
sold AS (
  SELECT sku_id, count(DISTINCT order_id) AS order_count, CAST(sum(sku_num) AS BIGINT) AS units,
         CAST(sum(order_price * sku_num) AS DOUBLE) AS sales_amount
  FROM lines GROUP BY sku_id)
SELECT s.id AS sku_id, s.sku_name, coalesce(coupons, 0) AS coupons, coalesce(carts, 0) AS carts, coalesce(favors, 0) AS favors,
       coalesce(comments, 0) AS comments, coalesce(clicks, 0) AS clicks, coalesce(order_count, 0) AS order_count,
       coalesce(units, 0) AS units, coalesce(sales_amount, 0) AS sales_amount
FROM sku_info s LEFT JOIN seen ON seen.itemid = CAST(s.id AS VARCHAR) LEFT JOIN sold ON sold.sku_id = CAST(s.id AS VARCHAR)
"""

ORDER_SETTLEMENT_SQL = orders_cte() + rows_cte("order_info", "'INSERT', 'UPDATE', 'DELETE'", "ce", "crow", ",") + \
    rows_cte("payment_info", "'INSERT'", "pe", "prow", ",") + f""",
states AS (
  SELECT entry_id, row_index, event_type = 'DELETE' AS deleted,
         CASE WHEN event_type = 'DELETE' THEN {image_value('ch.before', 'id')} ELSE {image_value('ch.after', 'id')} END AS id,
         CASE WHEN event_type = 'DELETE' THEN {image_value('ch.before', 'order_status')}
              ELSE {image_value('ch.after', 'order_status')} END AS order_status
  FROM crow),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_index DESC) AS newest FROM states) WHERE newest = 1),
paid AS (
  SELECT {image_value('ch.after', 'order_id')} AS id, sum(TRY_CAST({image_value('ch.after', 'total_amount')} AS DECIMAL(16,2))) AS paid
  FROM prow GROUP BY 1)
SELECT o.create_date, l.order_status, l.deleted, count(*) AS order_count, CAST(sum(o.total_amount) AS DOUBLE) AS order_amount,
       CAST(sum(paid.paid) AS DOUBLE) AS paid_amount
FROM stored o JOIN latest l ON l.id = o.id LEFT JOIN paid ON paid.id = o.id
GROUP BY o.create_date, l.order_status, l.deleted
"""

DAU_BY_AREA_SQL = DAU_CTE + """
SELECT p.id AS province_id, p.name, count(d.mid) AS dau
FROM base_province p LEFT JOIN dau d ON lower(d.area) = lower(p.name) AND d.log_date = '2024-03-01'
GROUP BY p.id, p.name
"""

CART_OUTCOMES_SQL = EVENTS_CTE + ORDER_DETAIL_CTE.replace("\nWITH ", ",\n", 1) + orders_cte(",") + """,
bought AS (
  SELECT DISTINCT o.user_id, l.sku_id, e.execute_ms AS order_ms
  FROM lines l JOIN stored o ON o.id = l.order_id JOIN e ON e.entry_id = l.entry_id),
adds AS (SELECT seq, uid, itemid, ts FROM events WHERE evid = 'addCart' AND uid IS NOT NULL AND itemid IS NOT NULL)
SELECT first(a.seq ORDER BY a.ts, a.seq) AS first_seq, a.uid, a.itemid, min(a.ts) AS first_ms, max(a.ts) AS last_ms,
       count(*) AS add_count, b.order_ms
FROM adds a ASOF LEFT JOIN bought b ON b.user_id = a.uid AND b.sku_id = a.itemid AND b.order_ms >= a.ts
GROUP BY a.uid, a.itemid, b.order_ms
"""

SIMILAR_PRODUCTS_SQL = EVENTS_CTE + ORDER_DETAIL_CTE.replace("\nWITH ", ",\n", 1) + orders_cte(",") + """,
interests AS (
  SELECT DISTINCT s.id AS sku_id, i.uid
  FROM (SELECT uid, itemid AS sku FROM events
        UNION ALL SELECT o.user_id, l.sku_id FROM lines l JOIN stored o ON o.id = l.order_id) i
  JOIN sku_info s ON CAST(s.id AS VARCHAR) = i.sku WHERE i.uid IS NOT NULL),
sizes AS (SELECT sku_id, count(*) AS accounts FROM interests GROUP BY sku_id),
pairs AS (
  SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS shared_accounts
  FROM interests a JOIN interests b ON b.uid = a.uid AND b.sku_id <> a.sku_id GROUP BY a.sku_id, b.sku_id),
compared AS (
  SELECT p.*, shared_accounts / (a.accounts + b.accounts - shared_accounts) AS similarity
  FROM pairs p JOIN sizes a ON a.sku_id = p.sku_id JOIN sizes b ON b.sku_id = p.other_sku_id)
SELECT sku_id, row_number() OVER (PARTITION BY sku_id ORDER BY similarity DESC, other_sku_id) AS rank, other_sku_id, shared_accounts, similarity
FROM compared QUALIFY rank <= 10
"""


def order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored order with the channel, version and device its buyer last started the app with.

    An order's time is when its change was committed; ``create_time`` is local wall-clock text.
    """
    entries = read_binlog_entries(spark, folder)
    committed = (changes.select_entries(entries, "shop", "order_info", ["INSERT"], dedup=False)
                 .groupBy("entry_id").agg(F.min("execute_ms").alias("order_ms")))
    orders = stored_orders(spark, folder).withColumnRenamed("id", "order_id").join(committed, "entry_id")
    return attribution.order_attribution(orders, logs.startup_decode(read_log_uploads(spark, folder), dedup=False))


def app_sessions(spark: SparkSession, folder: str, gap_ms: int = sessions.GAP_MS) -> DataFrame:
    """How long and how deeply the app is used: one row per session."""
    path = job_folder(spark, "device_logs")
    sessions.device_logs(read_log_uploads(spark, folder)).write.parquet(path)
    return sessions.app_sessions(spark.read.parquet(path), gap_ms)


def abuse_rings(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts behind coupon alerts, the ring that links them, and what they ordered."""
    def stored(rows: DataFrame) -> DataFrame:
        path = job_folder(spark, "abuse_rings")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return rings.abuse_rings(alerts.alert_backfill(spark, folder), stored_orders(spark, folder), stored)


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The interest each product draws in the app beside the units and amount sold."""
    actions = {"coupons": "coupon", "carts": "addCart", "favors": "addFavor", "comments": "addComment", "clicks": "clickItem"}
    seen = logs.event_decode(read_log_uploads(spark, folder)).groupBy(F.col("itemid").alias("sku")).agg(
        *(F.count_if(F.col("evid") == action).alias(name) for name, action in actions.items()))
    sold = changes.order_detail_flatten(read_binlog_entries(spark, folder)).groupBy(F.col("sku_id").alias("sku")).agg(
        F.count_distinct("order_id").alias("order_count"), F.sum("sku_num").alias("units"),
        F.sum(F.col("order_price") * F.col("sku_num")).cast("double").alias("sales_amount"))
    products = read_sku_info(spark, folder).select(F.col("id").alias("sku_id"), "sku_name", F.col("id").cast("string").alias("sku"))
    return products.join(seen, "sku", "left").join(sold, "sku", "left").drop("sku").na.fill(
        0, [*actions, "order_count", "units", "sales_amount"])


def cart_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What became of products put in a cart: the order they led to, or none, so that reminders can be sent."""
    entries = read_binlog_entries(spark, folder)
    added = logs.event_decode(read_log_uploads(spark, folder), dedup=False).where("evid = 'addCart' and uid is not null and itemid is not null")
    path = job_folder(spark, "cart_adds")  # read twice, and far smaller than the logs
    added.select("seq", "uid", "itemid", "ts").dropDuplicates(["seq"]).write.parquet(path)
    buyers = stored_orders(spark, folder).select(F.col("id").alias("order_id"), F.col("user_id").alias("uid"))
    bought = changes.order_lines(entries).join(buyers, "order_id").select("uid", F.col("sku_id").alias("itemid"), F.col("execute_ms").alias("order_ms"))
    return carts.cart_outcomes(spark.read.schema("seq long, uid string, itemid string, ts long").parquet(path), bought.where("uid is not null and itemid is not null"))


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products that share most of each product's accounts, to suggest beside it.

    Accounts are interested in products that their events name or that they ordered.
    """
    seen = logs.event_decode(read_log_uploads(spark, folder), dedup=False).select("uid", F.col("itemid").alias("sku"))
    buyers = stored_orders(spark, folder).select(F.col("id").alias("order_id"), F.col("user_id").alias("uid"))
    bought = changes.order_detail_flatten(read_binlog_entries(spark, folder)).join(buyers, "order_id").select("uid", F.col("sku_id").alias("sku"))
    products = read_sku_info(spark, folder).select(F.col("id").alias("sku_id"), F.col("id").cast("string").alias("sku"))
    interests = seen.union(bought).where("uid is not null").distinct().join(products, "sku").select("sku_id", "uid")
    path = job_folder(spark, "product_interests")
    interests.write.parquet(path)
    return similar.similar_products(spark.read.schema(interests.schema).parquet(path))


def dau_by_area(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Daily active devices per province on ``day``, with zeros; names match apart from case."""
    areas = activity.dau_of_day(spark, folder, day).where(F.col("log_date") == day).groupBy(F.lower("area").alias("area")).agg(F.count("*").alias("dau"))
    provinces = read_base_province(spark, folder).select(F.col("id").alias("province_id"), "name", F.lower("name").alias("area"))
    return provinces.join(areas, "area", "left").select("province_id", "name", F.coalesce("dau", F.lit(0)).alias("dau"))


def order_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """What became of the amount ordered each day: by the latest status of the orders, with their payments."""
    return order_operators.order_settlement(stored_orders(spark, folder), read_binlog_entries(spark, folder))
