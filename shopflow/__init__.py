"""shopflow: Spark jobs and reports for a shop's real-time analytics.

The package turns raw app logs and database change records into
daily-active-device tables, order tables, coupon-abuse alerts, sale
details and dashboard reports.  Every operator is a DataFrame-to-DataFrame
function so the same code runs in batch backfills and in Structured
Streaming micro-batches.

Layout
------
functions  column expressions (JSON decoding, time buckets, masking)
sources    readers for the landed tables, topic folders and keyed tables
operators  DataFrame transformations, one module per subject
plans      named queries over a folder of landed tables
streaming  the long-running jobs (collector, DAU, orders, alerts, relays)
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
