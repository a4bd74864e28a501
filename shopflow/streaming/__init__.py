"""Long-running jobs on Structured Streaming.

collector  stamp, archive, route and quarantine uploaded logs
changes    relay database changes to the order, order-detail and user topics
dau        keep the daily-active-device table
orders     keep the order table
alerts     coupon-abuse alerts over sliding windows
sales      match order lines with orders, buyers and products

Every job checkpoints, writes idempotently (file sinks or keyed tables
written per micro-batch) and so survives restarts and lost executors
without losing or doubling output.
"""
