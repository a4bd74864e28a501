"""Upkeep of the stored tables: compaction, and an audit against the whole history with repair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.keyed_table import KeyedTable


def _counted(spark: SparkSession, table: KeyedTable, files: str, rows: str) -> DataFrame:
    return table.files(spark).groupBy("date").agg(F.count("*").alias(files), F.sum("rows").alias(rows))


def compact_tables(spark: SparkSession, tables: dict[str, KeyedTable], report: str) -> DataFrame:
    """Compact each table; rows stored and files before and after, per table and date.

    ``report`` is a new folder for the counts.
    """
    for name, table in tables.items():
        _counted(spark, table, "files_before", "rows_before").write.parquet(f"{report}/before/table_name={name}")
        table.compact(spark)
        _counted(spark, table, "files_after", "stored_rows").write.parquet(f"{report}/after/table_name={name}")
    before, after = spark.read.parquet(f"{report}/before"), spark.read.parquet(f"{report}/after")
    return after.join(before, ["table_name", "date"]).select(
        "table_name", F.col("date").alias("part_date"), "stored_rows", "files_before", "files_after")


def differences(expected: DataFrame, stored: DataFrame, key: list[str], date: str) -> DataFrame:
    """Per date: rows on either side, and keys missing, extra or changed in ``stored``."""
    columns = [name for name in expected.columns if name not in (*key, date)]
    sides = [rows.select(F.col(date).alias("part_date"), *key, F.struct(F.lit(1).alias("here"), *columns).alias(name))
             for name, rows in (("expected", expected), ("stored", stored))]
    both = sides[0].join(sides[1], ["part_date", *key], "full")
    return both.groupBy("part_date").agg(
        F.count("expected").alias("expected_rows"), F.count("stored").alias("stored_rows"),
        F.count_if(F.col("stored").isNull()).alias("missing_rows"), F.count_if(F.col("expected").isNull()).alias("extra_rows"),
        F.count_if(F.col("expected").isNotNull() & F.col("stored").isNotNull() & (F.col("expected") != F.col("stored"))).alias("changed_rows"))


def audit_tables(spark: SparkSession, tables: dict[str, tuple[KeyedTable, KeyedTable]], report: str) -> DataFrame:
    """Compare each stored table with its rebuild, and repair the dates that disagree.

    ``tables`` maps a name to the stored table and a rebuild of it from all input.
    Findings go to the new folder ``report`` and are returned; dates that agree keep their files.
    """
    for name, (table, rebuilt) in tables.items():
        key = [column for column in table.key if column != table.partition]
        expected, stored = rebuilt.read_dated(spark), table.read_dated(spark)
        differences(expected, stored, key, table.partition).write.parquet(f"{report}/table_name={name}")
        found = spark.read.parquet(f"{report}/table_name={name}").where("missing_rows + extra_rows + changed_rows > 0")
        dates = sorted(str(row[0]) for row in found.select("part_date").collect())
        if dates:
            table.write_backfill(rebuilt.stored_rows(spark).where(F.col(table.partition).isin(dates)), dates)
    findings = [spark.read.parquet(f"{report}/table_name={name}").withColumn("table_name", F.lit(name)) for name in tables]
    return reduce(DataFrame.unionByName, findings).select(
        "table_name", "part_date", "expected_rows", "stored_rows", "missing_rows", "extra_rows", "changed_rows")
