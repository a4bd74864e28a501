"""The history of the shop's database: rebuild it, take in new changes, read any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import history
from shopflow.plans.changes import image_value
from shopflow.plans.tables import history_table
from shopflow.session import job_folder
from shopflow.sources.keyed_table import KeyedTable
from shopflow.sources.tables import read_binlog_entries

SHOP_HISTORY_SQL = f"""
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM binlog_entries
           WHERE db_name = 'shop' AND entry_type = 'ROWDATA' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')),
r AS (SELECT entry_id, table_name, event_type, execute_ms, generate_subscripts(row_changes, 1) AS row_index, unnest(row_changes) AS ch FROM e),
named AS (SELECT *, CASE WHEN event_type = 'DELETE' THEN {image_value('ch.before', 'id')} ELSE {image_value('ch.after', 'id')} END AS row_id FROM r),
ended AS (SELECT *, lead(execute_ms) OVER (PARTITION BY table_name, row_id ORDER BY entry_id, row_index) AS to_ms FROM named WHERE row_id IS NOT NULL)
SELECT entry_id, CAST(row_index AS INTEGER) AS row_index, table_name, row_id, execute_ms AS from_ms, to_ms,
       to_json(map_from_entries(ch.after)) AS row_json
FROM ended WHERE event_type <> 'DELETE'
"""


def shop_history(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Rebuild the history table from all change entries and read it back.

    ``operators.history.as_of`` reads a table from it as it stood at any time.
    """
    table = history_table(table_path or job_folder(spark, "shop_history"))
    table.write_backfill(history.with_ends(history.row_versions(read_binlog_entries(spark, folder))))
    return table.read(spark)


def take_in(table: KeyedTable, entries: DataFrame, batch_id: int) -> None:
    """Add new change entries to the history table; works as a stream's ``foreachBatch`` too.

    Entries may come late or twice.  Of the changed rows, the versions that
    ended at or after the first new entry are ended anew.  The table keeps the
    earliest end of each version, so the result is that of a rebuild.
    """
    new = history.row_versions(entries).persist()
    try:
        start = new.agg(F.min("entry_id")).first()[0]
        if start is not None:
            known = table.stored_rows(entries.sparkSession).where(F.col("end_entry") >= start).select(*new.columns)
            known = known.join(new.select(*history.ROW).distinct(), history.ROW, "left_semi").select(*new.columns)
            table.write_batch(history.with_ends(known.unionByName(new).dropDuplicates(["entry_id", "row_index"])), batch_id)
    finally:
        new.unpersist()
