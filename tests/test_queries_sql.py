"""Every query with a SQL statement of its result agrees with DuckDB.

Run over the small copy with nulls, repeated rows and repeated keys, and
over the one-percent scale.
"""

from __future__ import annotations

import pytest

from shopflow.plans import activity, alerts, changes, history, insights, metrics, orders, reports, sales
from tests.sql_check import assert_same

CASES = [
    (activity.dau_first_per_device, activity.DAU_FIRST_PER_DEVICE_SQL, ()),
    (activity.dau_unseen_devices, activity.DAU_UNSEEN_DEVICES_SQL, ()),
    (activity.dau_backfill, activity.DAU_BACKFILL_SQL, ()),
    (activity.dau_upsert, activity.DAU_BACKFILL_SQL, ()),
    (activity.dau_day_scan, activity.DAU_DAY_SCAN_SQL, ()),
    (activity.dau_total, activity.DAU_TOTAL_SQL, ()),
    (activity.dau_by_hour, activity.DAU_BY_HOUR_SQL, ()),
    (activity.new_devices, activity.NEW_DEVICES_SQL, ()),
    (activity.dau_by_date, activity.DAU_BY_DATE_SQL, ()),
    (activity.dau_by_channel, activity.DAU_BY_CHANNEL_SQL, ()),
    (activity.dau_retention, activity.DAU_RETENTION_SQL, ()),
    (changes.cdc_filter, changes.CDC_FILTER_SQL, ()),
    (changes.cdc_flatten, changes.CDC_FLATTEN_SQL, ("row_json",)),
    (changes.cdc_order_relay, changes.CDC_ORDER_RELAY_SQL, ("message",)),
    (changes.cdc_order_detail_relay, changes.CDC_ORDER_DETAIL_RELAY_SQL, ("message",)),
    (changes.cdc_user_relay, changes.CDC_USER_RELAY_SQL, ("message",)),
    (changes.order_detail_flatten, changes.ORDER_DETAIL_FLATTEN_SQL, ()),
    (changes.user_dim_merge, changes.USER_DIM_MERGE_SQL, ()),
    (orders.order_decode, orders.ORDER_DECODE_SQL, ()),
    (orders.order_day_hour, orders.ORDER_DAY_HOUR_SQL, ()),
    (orders.order_mask_phone, orders.ORDER_MASK_PHONE_SQL, ()),
    (orders.order_rejects, orders.ORDER_REJECTS_SQL, ()),
    (orders.order_backfill, orders.ORDER_BACKFILL_SQL, ()),
    (orders.order_upsert, orders.ORDER_BACKFILL_SQL, ()),
    (orders.order_day_scan, orders.ORDER_DAY_SCAN_SQL, ()),
    (orders.order_amount_total, orders.ORDER_AMOUNT_TOTAL_SQL, ()),
    (orders.order_amount_by_hour, orders.ORDER_AMOUNT_BY_HOUR_SQL, ()),
    (orders.order_amount_by_date, orders.ORDER_AMOUNT_BY_DATE_SQL, ()),
    (orders.order_status_flow, orders.ORDER_STATUS_FLOW_SQL, ()),
    (alerts.event_sliding_window, alerts.EVENT_SLIDING_WINDOW_SQL, ()),
    (alerts.device_window_profile, alerts.DEVICE_WINDOW_PROFILE_SQL, ()),
    (alerts.coupon_alerts, alerts.COUPON_ALERTS_SQL, ()),
    (alerts.alert_per_minute, alerts.ALERT_PER_MINUTE_SQL, ()),
    (alerts.alert_backfill, alerts.ALERT_BACKFILL_SQL, ()),
    (alerts.alert_upsert, alerts.ALERT_BACKFILL_SQL, ()),
    (alerts.alert_incidents, alerts.ALERT_INCIDENTS_SQL, ()),
    (reports.realtime_total, reports.REALTIME_TOTAL_SQL, ()),
    (reports.realtime_hour, reports.REALTIME_HOUR_SQL, ()),
    (reports.realtime_hour_filled, reports.REALTIME_HOUR_FILLED_SQL, ()),
    (reports.realtime_hour_map, reports.REALTIME_HOUR_MAP_SQL, ()),
    (sales.sale_detail, sales.SALE_DETAIL_SQL, ()),
    (sales.sale_detail_search, sales.SALE_DETAIL_SEARCH_SQL, ()),
    (sales.sale_detail_page, sales.SALE_DETAIL_PAGE_SQL, ()),
    (sales.sale_age_share, sales.SALE_AGE_SHARE_SQL, ()),
    (sales.sale_gender_share, sales.SALE_GENDER_SHARE_SQL, ()),
    (sales.sales_by_province, sales.SALES_BY_PROVINCE_SQL, ()),
    (metrics.hourly_metrics, metrics.HOURLY_METRICS_SQL, ()),
    (insights.order_attribution, insights.ORDER_ATTRIBUTION_SQL, ()),
    (insights.app_sessions, insights.APP_SESSIONS_SQL, ()),
    (insights.product_performance, insights.PRODUCT_PERFORMANCE_SQL, ()),
    (insights.dau_by_area, insights.DAU_BY_AREA_SQL, ()),
    (insights.order_settlement, insights.ORDER_SETTLEMENT_SQL, ()),
    (insights.cart_outcomes, insights.CART_OUTCOMES_SQL, ()),
    (insights.similar_products, insights.SIMILAR_PRODUCTS_SQL, ()),
    (sales.sales_cube, sales.SALES_CUBE_SQL, ()),
    (history.shop_history, history.SHOP_HISTORY_SQL, ("row_json",)),
]

IDS = [f"{q.__module__.rsplit('.', 1)[-1]}.{q.__name__}" for q, _, _ in CASES]


@pytest.mark.parametrize("query,sql,json_cols", CASES, ids=IDS)
def test_odd_rows(spark, odd, query, sql, json_cols):
    assert_same(query(spark, odd), odd, sql, json_cols)


@pytest.mark.parametrize("query,sql,json_cols", CASES, ids=IDS)
def test_one_percent_scale(spark, medium, query, sql, json_cols):
    assert_same(query(spark, medium), medium, sql, json_cols)
