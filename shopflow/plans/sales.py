"""Sale-detail queries: the joined table, search, page, shares, province sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import changes, sales
from shopflow.plans.changes import ORDER_DETAIL_CTE, users_cte
from shopflow.plans.orders import orders_cte, stored_orders
from shopflow.plans.tables import SALE_DETAIL_VERSION, sale_detail_table
from shopflow.schemas import SALE_DETAIL_COLUMNS
from shopflow.session import job_folder
from shopflow.sources.tables import read_base_province, read_binlog_entries, read_sku_info

DEFAULT_DAY = "2024-03-01"
DEFAULT_KEYWORD = "widget"
DEFAULT_PAGE = 2
DEFAULT_SIZE = 20

SALE_DETAIL_CTE = ORDER_DETAIL_CTE + users_cte(",") + orders_cte(",") + """,
details AS (
  SELECT l.order_detail_id, l.order_id, o.user_id, l.sku_id, u.gender AS user_gender,
         CASE WHEN regexp_full_match(u.birthday, '\\d{4}-\\d{2}-\\d{2}')
                   AND TRY_CAST(u.birthday AS DATE) IS NOT NULL
              THEN CAST(date_part('year', CAST(o.create_date AS DATE)) - date_part('year', TRY_CAST(u.birthday AS DATE))
                   - CASE WHEN (date_part('month', CAST(o.create_date AS DATE)), date_part('day', CAST(o.create_date AS DATE)))
                               < (date_part('month', TRY_CAST(u.birthday AS DATE)), date_part('day', TRY_CAST(u.birthday AS DATE)))
                          THEN 1 ELSE 0 END AS INTEGER) END AS user_age,
         u.user_level, CAST(s.price AS DECIMAL(16,2)) AS sku_price, s.sku_name,
         CAST(s.tm_id AS VARCHAR) AS sku_tm_id, o.create_date AS dt
  FROM lines l
  JOIN stored o ON l.order_id = o.id
  JOIN users u ON o.user_id = u.id
  JOIN sku_info s ON l.sku_id = CAST(s.id AS VARCHAR)),
found AS (
  SELECT * FROM details
  WHERE dt = '2024-03-01' AND contains(lower(sku_name), 'widget'))
"""

SALE_DETAIL_SQL = SALE_DETAIL_CTE + "SELECT * FROM details"

SALE_DETAIL_SEARCH_SQL = SALE_DETAIL_CTE + "SELECT * FROM found"

SALE_DETAIL_PAGE_SQL = SALE_DETAIL_CTE + """
SELECT (SELECT count(*) FROM found) AS total, * FROM found ORDER BY order_detail_id LIMIT 20 OFFSET 20
"""

SALE_AGE_SHARE_SQL = SALE_DETAIL_CTE + """,
bands AS (
  SELECT '<20' AS name, count(*) FILTER (WHERE user_age < 20) AS value FROM found
  UNION ALL SELECT '20-29', count(*) FILTER (WHERE user_age BETWEEN 20 AND 29) FROM found
  UNION ALL SELECT '>=30', count(*) FILTER (WHERE user_age >= 30) FROM found)
SELECT name, value, CASE WHEN sum(value) OVER () > 0 THEN value / sum(value) OVER () END AS share FROM bands
"""

SALE_GENDER_SHARE_SQL = SALE_DETAIL_CTE + """,
bands AS (
  SELECT 'M' AS name, count(*) FILTER (WHERE user_gender = 'M') AS value FROM found
  UNION ALL SELECT 'F', count(*) FILTER (WHERE user_gender = 'F') FROM found)
SELECT name, value, CASE WHEN sum(value) OVER () > 0 THEN value / sum(value) OVER () END AS share FROM bands
"""

SALES_BY_PROVINCE_SQL = orders_cte() + """
SELECT p.id AS province_id, p.name, count(o.id) AS order_count,
       coalesce(CAST(sum(o.total_amount) AS DOUBLE), 0) AS order_amount
FROM base_province p
LEFT JOIN stored o ON o.province_id = CAST(p.id AS VARCHAR) AND o.create_date = '2024-03-01'
GROUP BY p.id, p.name
"""

_CUBE = ["dt", "region_id", "sku_tm_id", "user_gender", "age_band"]

SALES_CUBE_SQL = SALE_DETAIL_CTE + f""",
facts AS (
  SELECT d.dt, p.region_id, d.sku_tm_id, d.user_gender, d.order_id, d.user_id, l.sku_num, l.order_price * l.sku_num AS amount,
         CASE WHEN d.user_age < 20 THEN '<20' WHEN d.user_age < 30 THEN '20-29' WHEN d.user_age >= 30 THEN '>=30' END AS age_band
  FROM details d JOIN lines l ON l.order_detail_id = d.order_detail_id JOIN stored o ON o.id = d.order_id
  LEFT JOIN base_province p ON CAST(p.id AS VARCHAR) = o.province_id),
cells AS (
  SELECT concat_ws(',', {', '.join(f"CASE WHEN m & {1 << i} > 0 THEN '{c}' END" for i, c in enumerate(_CUBE))}) AS grouped_by,
         {', '.join(f"CASE WHEN m & {1 << i} > 0 THEN {c} END AS {c}" for i, c in enumerate(_CUBE))},
         order_id, user_id, sku_num, amount
  FROM facts, range(32) AS subsets(m)),
buyers AS (
  SELECT grouped_by, {', '.join(_CUBE)}, user_id, count(DISTINCT order_id) AS orders, sum(sku_num) AS units, sum(amount) AS amount
  FROM cells GROUP BY ALL)
SELECT grouped_by, {', '.join(_CUBE)}, CAST(coalesce(sum(units), 0) AS BIGINT) AS sku_num,
       coalesce(CAST(sum(amount) AS DOUBLE), 0) AS order_amount, CAST(sum(orders) AS BIGINT) AS order_count,
       count(*) AS buyer_count, count(*) FILTER (WHERE orders > 1) AS repeat_buyer_count
FROM buyers GROUP BY ALL
"""


def _sold_lines(spark: SparkSession, folder: str) -> DataFrame:
    entries = read_binlog_entries(spark, folder)
    return sales.sold_lines(changes.order_detail_flatten(entries), stored_orders(spark, folder),
                            changes.user_dim_merge(entries), read_sku_info(spark, folder))


def details(spark: SparkSession, folder: str) -> DataFrame:
    """Sale-detail rows computed from the change history and products."""
    return _sold_lines(spark, folder).select(*SALE_DETAIL_COLUMNS)


def sale_detail(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Write the sale-detail table (partitioned by dt) and read it back."""
    table = sale_detail_table(table_path or job_folder(spark, "sale_detail"))
    rows = details(spark, folder).withColumn("is_deleted", F.lit(False))
    for c in SALE_DETAIL_VERSION:
        rows = rows.withColumn(c, F.lit(0).cast("long"))
    table.write_backfill(rows)
    return table.read(spark)


def _found(spark: SparkSession, folder: str, day: str, keyword: str) -> DataFrame:
    return sales.sale_detail_search(details(spark, folder), day, keyword)


def sale_detail_search(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                       keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Sale details of ``day`` whose product name has every keyword token."""
    return _found(spark, folder, day, keyword)


def sale_detail_page(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD,
                     page: int = DEFAULT_PAGE, size: int = DEFAULT_SIZE) -> DataFrame:
    """One page of the search result with the total count."""
    return sales.sale_detail_page(_found(spark, folder, day, keyword), page, size)


def sale_age_share(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                   keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Search result lines by buyer age band."""
    return sales.sale_age_share(_found(spark, folder, day, keyword))


def sale_gender_share(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                      keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Search result lines by buyer gender."""
    return sales.sale_gender_share(_found(spark, folder, day, keyword))


def sale_detail_report(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD,
                       page: int = DEFAULT_PAGE, size: int = DEFAULT_SIZE) -> DataFrame:
    """The sale-detail screen in one row."""
    return sales.sale_detail_report(_found(spark, folder, day, keyword), page, size)


def sales_by_province(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Orders and amount per province on ``day``."""
    return sales.sales_by_province(stored_orders(spark, folder), read_base_province(spark, folder), day)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by day, region, brand, gender and age band, in every combination."""
    return sales.sales_cube(_sold_lines(spark, folder), read_base_province(spark, folder))
