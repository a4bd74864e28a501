"""Reports: parameters, empty days, filled series, snapshot and screen answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopflow.operators import reports as report_ops
from shopflow.operators import sales as sale_ops
from shopflow.plans import activity, reports, sales


def test_unknown_metric_and_bad_date_raise(spark, small):
    with pytest.raises(ValueError):
        reports.realtime_hour(spark, small, metric="new_mid")
    with pytest.raises(ValueError):
        reports.realtime_total(spark, small, day="2024-02-30")


def test_day_without_data(spark, small):
    got = {r.id: r.value for r in reports.realtime_total(spark, small, day="2020-03-01").collect()}
    assert got == {"dau": 0.0, "new_mid": 0.0, "order_amount": None}
    assert activity.dau_total(spark, small, day="2020-03-01").first().dau == 0
    assert reports.realtime_hour_filled(spark, small, day="2020-03-01").count() == 24


def test_one_hour_fills_to_twenty_four(spark):
    dau = spark.createDataFrame([("2024-03-01", "09", "m1"), ("2024-03-01", "09", "m2")],
                                "log_date string, log_hour string, mid string")
    orders = spark.createDataFrame([], "create_date string, create_hour string, total_amount decimal(16,2)")
    rows = report_ops.realtime_hour_filled(spark, dau, orders, "dau", "2024-03-01").collect()
    assert len(rows) == 24
    assert sum(1 for r in rows if r.today == 0.0) == 23
    assert [r.today for r in rows if r.hour == "09"] == [2.0]


def test_snapshot_agrees_with_parts(spark, medium):
    snap = reports.dashboard_snapshot(spark, medium).first()
    totals = {r.id: r.value for r in reports.realtime_total(spark, medium).collect()}
    assert (snap.dau, snap.new_mid, snap.order_amount) == (totals["dau"], totals["new_mid"], totals["order_amount"])
    filled = sorted(reports.realtime_hour_filled(spark, medium, metric="dau").collect())
    assert snap.dau_today == [r.today for r in filled]
    assert snap.dau_yesterday == [r.yesterday for r in filled]
    amounts = sorted(reports.realtime_hour_filled(spark, medium, metric="order_amount").collect())
    assert snap.amount_today == pytest.approx([r.today for r in amounts])


def test_report_screen_agrees_with_parts(spark, medium):
    rep = sales.sale_detail_report(spark, medium).first()
    page = sales.sale_detail_page(spark, medium).collect()
    ages = {r.name: r.share for r in sales.sale_age_share(spark, medium).collect()}
    genders = {r.name: r.share for r in sales.sale_gender_share(spark, medium).collect()}
    assert rep.total == sales.sale_detail_search(spark, medium).count()
    assert rep.detail_ids == [r.order_detail_id for r in page]
    assert rep.age_share == pytest.approx(ages) and rep.gender_share == pytest.approx(genders)


def test_age_bands(spark):
    found = spark.createDataFrame([(19,), (20,), (29,), (30,), (None,)], "user_age int")
    got = {r.name: r.value for r in sale_ops.sale_age_share(found).collect()}
    assert got == {"<20": 1, "20-29": 2, ">=30": 1}


def test_full_years(spark):
    df = spark.createDataFrame([("2000-02-29", "2024-02-28"), ("2000-02-29", "2024-02-29"),
                                ("1990-05-01", "2024-04-30"), ("bad", "2024-01-01"), (None, "2024-01-01")],
                               "b string, d string")
    got = [r[0] for r in df.select(sale_ops.full_years(F.col("b"), F.col("d"))).collect()]
    assert got == [23, 24, 33, None, None]


def test_approx_counts_within_bound(spark, medium):
    exact = {r.log_date: r.dau for r in activity.dau_by_date(spark, medium).collect()}
    approx = {r.log_date: r.dau_approx for r in activity.dau_by_date_approx(spark, medium).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    total = activity.active_devices_approx(spark, medium).first().devices_approx
    devices = activity.dau_backfill(spark, medium).select("mid").distinct().count()
    assert abs(total - devices) <= 0.05 * devices
