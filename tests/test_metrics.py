"""The hourly figures follow the stored tables, and answer what the dashboard asks."""

from __future__ import annotations

from shopflow.operators import reports
from shopflow.plans import activity, metrics
from shopflow.plans import orders as order_plans
from shopflow.plans.alerts import alert_backfill
from shopflow.plans.tables import alert_table, dau_table, order_table
from shopflow.sources.keyed_table import KeyedTable
from tests.test_tables import orders, rows


def test_only_dates_with_news_are_computed_again(spark, odd, tmp_path):
    dau, order, alert = dau_table(f"{tmp_path}/dau"), order_table(f"{tmp_path}/order"), alert_table(f"{tmp_path}/alert")
    kept = metrics.metrics_table(f"{tmp_path}/metrics")
    alert_backfill(spark, odd, f"{tmp_path}/alert")
    alert_dates = {r.date for r in alert.files(spark).collect()}
    dau.write_backfill(rows(spark, ("a", "2023-01-02", 5), ("b", "2023-01-02", 6), ("a", "2023-01-03", 7), ("a", "2023-01-04", 7)))
    order.write_backfill(orders(spark, ("1", "2023-01-02", 4)))

    def refresh():
        return set(metrics.refresh(spark, kept, dau, order, alert))

    def figures():
        return {(r.stat_date, r.stat_hour): (r.dau, r.new_mid, r.order_count) for r in kept.read(spark).collect() if r.stat_date < "2024"}

    assert refresh() == {"2023-01-02", "2023-01-03", "2023-01-04"} | alert_dates and refresh() == set()
    assert figures() == {("2023-01-02", "08"): (2, 2, 0), ("2023-01-02", None): (0, 0, 1), ("2023-01-03", "08"): (1, 0, 0), ("2023-01-04", "08"): (1, 0, 0)}
    # A device seen a day earlier than known before is no longer new on the later day.
    dau.write_batch(rows(spark, ("b", "2023-01-01", 1)), 0)
    assert refresh() == {"2023-01-01", "2023-01-02"}
    assert figures()["2023-01-01", "08"] == (1, 1, 0) and figures()["2023-01-02", "08"] == (2, 1, 0)


def test_dashboard_answers_come_from_the_figures(spark, odd, tmp_path):
    day = "2024-03-01"
    dau, bought = activity.dau_backfill(spark, odd, f"{tmp_path}/dau"), order_plans.order_backfill(spark, odd, f"{tmp_path}/order")
    kept = metrics.metrics_table(f"{tmp_path}/metrics")
    metrics.refresh(spark, kept, dau_table(f"{tmp_path}/dau"), order_table(f"{tmp_path}/order"), alert_table(f"{tmp_path}/alert"))
    totals = metrics.realtime_total(spark, kept, day)
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, reports.realtime_total(dau, bought, day).collect()))
    for metric in reports.HOURLY_METRICS:
        series = metrics.realtime_hour(spark, kept, metric, day)
        assert sorted(map(tuple, series.collect())) == sorted(map(tuple, reports.realtime_hour(dau, bought, metric, day).collect()))
    assert totals.inputFiles() and all("/metrics/" in file for file in totals.inputFiles())


def test_stored_tables_are_built_from_logs_decoded_once(spark, small, monkeypatch):
    read, write = [], KeyedTable.write_backfill
    monkeypatch.setattr(KeyedTable, "write_backfill", lambda self, rows, dates=None: read.extend(rows.inputFiles()) or write(self, rows, dates))
    assert metrics.hourly_metrics(spark, small).count()
    assert read and not any("log_uploads" in file for file in read)
