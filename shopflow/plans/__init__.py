"""Named queries over a folder of landed tables.

Every function here takes ``(spark, folder)``: the session and the folder
holding ``log_uploads``, ``binlog_entries``, ``sku_info`` and
``base_province`` as Parquet, plus optional report parameters.  Most
return a DataFrame without running it.  Where a query's job is to write a
table (backfills, keyed upserts, archives), the function writes under the
session's shared work folder and returns the table as read back.

Constants ending in ``_SQL`` state the same result in DuckDB SQL over
views named after the landed tables; the tests compare both.
"""
