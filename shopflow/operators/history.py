"""Every version of every database row, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import after_image_value, image_to_json
from shopflow.operators.changes import ROW_DATA, change_rows

ROW = ["table_name", "row_id"]
SLICE_ENTRIES = 1_000_000
# Stands for the change that ends a version still valid; sorts behind all others.
NO_ENTRY = 2**63 - 1


def row_versions(entries: DataFrame, database: str = "shop") -> DataFrame:
    """What each change made of its row; deletes are kept as the ends of versions.

    Change rows without an ``id`` or a table name can't be followed and are left out.
    """
    picked = entries.where((F.col("db_name") == database) & (F.col("entry_type") == ROW_DATA)
                           & F.col("event_type").isin("INSERT", "UPDATE", "DELETE") & F.col("table_name").isNotNull())
    deleted = F.col("event_type") == "DELETE"
    image = F.when(deleted, F.col("before")).otherwise(F.col("after"))
    return change_rows(picked).select(
        "table_name", after_image_value(image, "id").alias("row_id"), "entry_id", "row_index", F.col("execute_ms").alias("from_ms"),
        image_to_json(F.col("after")).alias("row_json"), deleted.alias("is_deleted"),
    ).where("row_id is not null").dropDuplicates(["entry_id", "row_index"])


def with_ends(versions: DataFrame, slice_entries: int = SLICE_ENTRIES) -> DataFrame:
    """End each version at the next change of its row, in order of ``(entry_id, row_index)``.

    Changes are dealt out by slices of entries, so a row that changes all the
    time is spread over tasks.  The last version of a slice ends at the first
    change of the next, taken from a summary with one row for each slice.
    """
    change = F.struct("entry_id", "row_index", "from_ms")
    rows = versions.withColumn("slice", F.floor(F.col("entry_id") / slice_entries))
    first = rows.groupBy(*ROW, "slice").agg(F.min(change).alias("first"))
    later = first.select(*ROW, "slice", F.lead("first").over(Window.partitionBy(*ROW).orderBy("slice")).alias("later"))
    same = F.lead(change).over(Window.partitionBy(*ROW, "slice").orderBy("entry_id", "row_index"))
    ended = rows.withColumn("same", same).join(later, [*ROW, "slice"]).withColumn("end", F.coalesce("same", "later"))
    return ended.select(*versions.columns, F.col("end.from_ms").alias("to_ms"),
                        F.coalesce("end.entry_id", F.lit(NO_ENTRY)).alias("end_entry"), F.coalesce("end.row_index", F.lit(0)).alias("end_row"))


def as_of(history: DataFrame, table_name: str, at_ms: int) -> DataFrame:
    """The rows of one table as they stood at ``at_ms``."""
    return history.where((F.col("table_name") == table_name) & (F.col("from_ms") <= at_ms) & (F.col("to_ms").isNull() | (F.col("to_ms") > at_ms)))
