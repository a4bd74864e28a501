"""Sale details: order lines joined with their order, buyer and product.

The joins are plain equi-joins and Spark picks the strategy from measured
sizes: the line/order join shuffles both sides on the order id; the product
and province dimensions are broadcast only when their size is under the
broadcast threshold (AQE re-plans with runtime sizes).  Searches, pages
and shares then work on one date's rows, which the date predicate prunes.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import contains_all_tokens
from shopflow.schemas import SALE_DETAIL_COLUMNS

# Age bands of the sale-detail screen: name, lowest age, highest age (inclusive).
AGE_BANDS = [("<20", None, 19), ("20-29", 20, 29), (">=30", 30, None)]
# Genders of the sale-detail screen, compared exactly.
GENDERS = ["M", "F"]
# What sales are sliced by.
CUBE = ["dt", "region_id", "sku_tm_id", "user_gender", "age_band"]


def full_years(birthday: Column, on: Column) -> Column:
    """Whole years from ``birthday`` to ``on``; NULL when either isn't yyyy-MM-dd."""
    b = F.when(birthday.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(birthday, "yyyy-MM-dd"))
    d = F.try_to_date(on, "yyyy-MM-dd")
    before_anniversary = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before_anniversary, 1).otherwise(0)).cast("int")


def sold_lines(lines: DataFrame, orders: DataFrame, users: DataFrame, skus: DataFrame) -> DataFrame:
    """One row per order line whose order, buyer and product all exist.

    Holds the columns of sale details, the order's province, and the line's price and units.
    """
    o = orders.select(F.col("id").alias("order_id"), "user_id", "province_id", F.col("create_date").alias("dt"))
    u = users.select(F.col("id").alias("user_id"), F.col("gender").alias("user_gender"),
                     "user_level", "birthday")
    p = skus.select(F.col("id").cast("string").alias("sku_id"), F.col("price").alias("sku_price"),
                    F.col("sku_name").alias("p_sku_name"), F.col("tm_id").cast("string").alias("sku_tm_id"))
    joined = (lines.select("order_detail_id", "order_id", "sku_id", "order_price", "sku_num")
              .join(o, "order_id").join(u, "user_id").join(p, "sku_id"))
    return joined.select(
        "order_detail_id", "order_id", "user_id", "sku_id", "user_gender",
        full_years(F.col("birthday"), F.col("dt")).alias("user_age"), "user_level",
        F.col("sku_price").cast("decimal(16,2)").alias("sku_price"),
        F.col("p_sku_name").alias("sku_name"), "sku_tm_id", "dt", "province_id", "order_price", "sku_num")


def sale_detail_search(details: DataFrame, day: str, keyword: str) -> DataFrame:
    """Rows of ``day`` whose product name contains every keyword token."""
    return (details.where(F.col("dt") == F.lit(day))
            .where(contains_all_tokens(F.col("sku_name"), keyword)).select(*SALE_DETAIL_COLUMNS))


def sale_detail_page(found: DataFrame, page: int, size: int) -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` by order_detail_id, with the total.

    Text order is byte order of UTF-8, which is code point order.  Sort,
    offset and limit plan as a top-k: each task keeps its first
    ``page * size`` rows and only those are merged.  The total is a scalar
    subquery over the whole result, counted before paging.
    """
    if page < 1 or size < 0:
        raise ValueError("page is 1-based and size must not be negative")
    total = found.agg(F.count(F.lit(1)).alias("total")).scalar()
    rows = found.orderBy("order_detail_id").offset((page - 1) * size).limit(size)
    return rows.select(total.alias("total"), *SALE_DETAIL_COLUMNS)


def sale_age_share(found: DataFrame) -> DataFrame:
    """Row count and share per age band; bands without rows count 0."""
    aggs = []
    for name, lo, hi in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("user_age") >= lo)
        if hi is not None:
            cond = cond & (F.col("user_age") <= hi)
        aggs.append(F.count(F.when(F.col("user_age").isNotNull() & cond, 1)).alias(name))
    return _bands_to_rows(found.agg(*aggs), [b[0] for b in AGE_BANDS])


def sale_gender_share(found: DataFrame) -> DataFrame:
    """Row count and share for genders M and F."""
    aggs = [F.count(F.when(F.col("user_gender") == F.lit(g), 1)).alias(g) for g in GENDERS]
    return _bands_to_rows(found.agg(*aggs), GENDERS)


def age_band(age: Column) -> Column:
    """Name of the band an age belongs to; NULL without an age."""
    lowest, highest = -2**31, 2**31 - 1
    return F.coalesce(*(F.when(age.between(lowest if lo is None else lo, highest if hi is None else hi), name)
                        for name, lo, hi in AGE_BANDS))


def sales_cube(sold: DataFrame, provinces: DataFrame) -> DataFrame:
    """Units, amount, orders and buyers for every combination of the ``CUBE`` columns, with all subtotals.

    ``grouped_by`` names the columns a row is grouped by; the others are null.
    Lines are summed for each order and brand first, then for each buyer, so
    that distinct orders and buyers are plain sums and counts: an order has one
    buyer and differs in its brands only.
    """
    regions = provinces.select(F.col("id").cast("string").alias("province_id"), "region_id")  # a short, fixed list
    lines = sold.join(F.broadcast(regions), "province_id", "left").withColumn("age_band", age_band(F.col("user_age")))
    brands = lines.groupBy("order_id", "user_id", *CUBE).agg(
        F.sum("sku_num").alias("units"), F.sum(F.col("order_price") * F.col("sku_num")).alias("amount"))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("sku_tm_id")) == 1
    brands = brands.withColumn("leads", first.cast("int"))

    subsets = [list(names) for size in range(len(CUBE) + 1) for names in combinations(CUBE, size)]
    buyers = brands.groupingSets([["user_id", *names] for names in subsets], "user_id", *CUBE).agg(
        F.concat_ws(",", *(F.when(F.grouping(name) == 0, name) for name in CUBE)).alias("grouped_by"),
        F.when(F.grouping("sku_tm_id") == 0, F.count("*")).otherwise(F.sum("leads")).alias("orders"),
        F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    return buyers.groupBy("grouped_by", *CUBE).agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("sku_num"), F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("order_amount"),
        F.sum("orders").alias("order_count"), F.count("*").alias("buyer_count"), F.count_if(F.col("orders") > 1).alias("repeat_buyer_count"))


def _bands_to_rows(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Unpivot a one-row count per band into ``(name, value, share)`` rows."""
    total = sum((F.col(f"`{n}`") for n in names[1:]), F.col(f"`{names[0]}`"))
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), F.col(f"`{n}`").cast("long").alias("value"))
                      for n in names])
    return one_row.select(F.inline(pairs), total.alias("_total")).select(
        "name", "value", F.when(F.col("_total") > 0, F.col("value") / F.col("_total")).alias("share"))


def sales_by_province(orders: DataFrame, provinces: DataFrame, day: str) -> DataFrame:
    """Per province: order count and amount on ``day``; zeros where none."""
    per = (orders.where((F.col("create_date") == F.lit(day)) & F.col("province_id").isNotNull())
           .groupBy("province_id").agg(F.count(F.lit(1)).alias("order_count"),
                                       F.sum("total_amount").alias("amount")))
    prov = provinces.select(F.col("id").alias("pid"), "name")
    # Provinces are a short, fixed list; the per-province sums are at most
    # one row per distinct province text, so both sides are small.
    joined = F.broadcast(prov).join(per, F.col("province_id") == F.col("pid").cast("string"), "left")
    return joined.select(
        F.col("pid").alias("province_id"), "name",
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("order_amount"))


def sale_detail_report(found: DataFrame, page: int, size: int) -> DataFrame:
    """One row: match count, age and gender shares, and one page of line ids."""
    def as_map(shares: DataFrame) -> DataFrame:
        return shares.agg(F.map_from_entries(F.collect_list(F.struct("name", "share"))).alias("m"))

    total = found.agg(F.count(F.lit(1)).alias("total")).scalar()
    ages = as_map(sale_age_share(found)).scalar()
    genders = as_map(sale_gender_share(found)).scalar()
    page_ids = sale_detail_page(found, page, size).select("order_detail_id")
    ids = page_ids.agg(F.array_sort(F.collect_list("order_detail_id")).alias("ids")).scalar()
    return found.sparkSession.range(1).select(
        total.alias("total"), ages.alias("age_share"), genders.alias("gender_share"),
        F.coalesce(ids, F.array().cast("array<string>")).alias("detail_ids"))
