"""The coupon-abuse rule on hand-made devices, through both alert plans."""

from __future__ import annotations

import pytest

from shopflow.operators import alerts
from shopflow.plans import alerts as plans
from shopflow.sources.keyed_table import KeyedTable

T0 = 1704067200000  # 2024-01-01 00:00 UTC, a multiple of 300 s

# Each case: events as (account, seconds after T0, action), expected alert
# window ends in seconds, and the ends kept once per minute.  The accounts
# and devices are made up for the test.
FIRES = [("1", 1, "coupon"), ("2", 11, "coupon"), ("3", 21, "coupon")]
CASES = {
    "fires": (FIRES, list(range(25, 301, 5)), [55, 115, 175, 235, 295, 300]),
    "two": ([("1", 1, "coupon"), ("2", 11, "coupon"), ("2", 21, "coupon")], [], []),
    "cart": ([("1", 1, "coupon"), ("2", 11, "coupon"), ("3", 21, "addCart")], [], []),
    "null": ([("1", 1, "coupon"), ("2", 11, "coupon"), (None, 21, "coupon")], [], []),
    "veto": (FIRES + [("9", 22, "clickItem")], [], []),
    "later": (FIRES + [("9", 100, "clickItem")], list(range(25, 101, 5)), [55, 100]),
    "aged": ([("9", 0, "clickItem"), ("1", 61, "coupon"), ("2", 71, "coupon"), ("3", 81, "coupon")],
             list(range(305, 361, 5)), [355, 360]),
    "in": ([("1", 0, "coupon"), ("2", 100, "coupon"), ("3", 299.999, "coupon")], [300], [300]),
    "out": ([("1", 0, "coupon"), ("2", 100, "coupon"), ("3", 300, "coupon")], [], []),
    "grid": ([("1", 4, "coupon"), ("2", 100, "coupon"), ("3", 301, "coupon")], [], []),
}


def events_of(spark, case):
    rows = [(i + 1, "mid_x", uid, "coupon", str(i), T0 + int(round(sec * 1000)))
            for i, (uid, sec, _) in enumerate(CASES[case][0])]
    rows = [(seq, mid, uid, CASES[case][0][seq - 1][2], item, ts) for seq, mid, uid, _, item, ts in rows]
    return spark.createDataFrame(rows, "seq long, mid string, uid string, evid string, itemid string, ts long")


@pytest.mark.parametrize("case", sorted(CASES))
def test_alert_windows(spark, case):
    ev = events_of(spark, case)
    found = alerts.coupon_alerts(ev)
    ends = sorted((r.ts - T0) // 1000 for r in found.collect())
    assert ends == CASES[case][1]
    assert sorted(map(tuple, alerts.coupon_alerts_by_panes(ev).collect())) == sorted(map(tuple, found.collect()))
    by_panes = alerts.device_window_profile_by_panes(ev).collect()
    assert sorted(map(tuple, by_panes)) == sorted(map(tuple, alerts.device_window_profile(ev).collect()))


@pytest.mark.parametrize("case", sorted(CASES))
def test_one_alert_per_minute_both_plans(spark, case):
    ev = events_of(spark, case)
    literal = alerts.alert_per_minute(alerts.coupon_alerts(ev))
    bounded = alerts.alert_backfill(ev)
    kept = sorted((r.ts - T0) // 1000 for r in literal.collect())
    assert kept == CASES[case][2]
    assert sorted(map(tuple, literal.collect())) == sorted(map(tuple, bounded.collect()))


def test_profile_orders_actions_and_drops_copies(spark):
    # A redelivered copy (same seq) must not repeat an action.
    rows = [(1, "m", "1", "coupon", "5", T0 + 1000), (1, "m", "1", "coupon", "5", T0 + 1000),
            (2, "m", "2", "addCart", "6", T0 + 2000), (3, "m", None, "coupon", None, T0 + 3000)]
    ev = spark.createDataFrame(rows, "seq long, mid string, uid string, evid string, itemid string, ts long")
    prof = alerts.device_window_profile(ev).where(f"window_end = {T0 + 5000}").first()
    assert prof.uids == ["1"] and prof.item_ids == ["5"]
    assert prof.events == ["coupon", "addCart", "coupon"] and prof.clicked is False


def test_every_event_lies_in_sixty_windows(spark):
    ev = events_of(spark, "fires")
    win = alerts.event_sliding_window(ev)
    counts = {r.seq: r["count"] for r in win.groupBy("seq").count().collect()}
    assert set(counts.values()) == {60}
    first = win.where("seq = 1").agg({"window_end": "min"}).first()[0]
    assert first == T0 + 5000


def test_windows_hold_across_hours_and_for_other_rules(spark):
    # Claims and clicks made up for the test, dense enough to alert, over the change of an hour.
    rows = [(i, f"m{i % 2}", str(i % 7) if i % 5 else None, "clickItem" if i % 97 == 0 else "coupon" if i % 3 else None, str(i % 4), T0 + 3_000_000 + i * 7_001)
            for i in range(200)]
    ev = spark.createDataFrame(rows, "seq long, mid string, uid string, evid string, itemid string, ts long")
    for rule in (alerts.DEFAULT_RULE, alerts.AlertRule(window_ms=7_200_000, slide_ms=600_000, min_accounts=5)):
        for plain, by_panes in ((alerts.device_window_profile, alerts.device_window_profile_by_panes), (alerts.coupon_alerts, alerts.coupon_alerts_by_panes),
                                (lambda e, r: alerts.alert_per_minute(alerts.coupon_alerts(e, r)), alerts.alert_backfill)):
            assert sorted(map(str, by_panes(ev, rule).collect())) == sorted(map(str, plain(ev, rule).collect()))


def test_windows_with_the_same_panes_are_profiled_once(spark):
    panes = alerts.pane_profiles(alerts._dealt(events_of(spark, "fires"), alerts.DEFAULT_RULE))
    found = alerts._windows(panes, alerts.DEFAULT_RULE, alerting=False).select("first", "last", "panes.pane").collect()
    p = T0 // 5000  # events in panes p, p + 2 and p + 4
    assert sorted((r.first - p, r.last - p, [at - p for at in r.pane]) for r in found if r.first >= p) == [
        (0, 1, [0]), (2, 3, [0, 2]), (4, 59, [0, 2, 4]), (60, 61, [2, 4]), (62, 63, [4])]


def test_profiles_of_odd_events(spark):
    # Made up for the test: no device, account, item or action, events that came twice, and a window's first and last moment.
    rows = [(1, None, "1", "coupon", "5", T0), (2, "m", None, "coupon", None, T0), (3, "m", "", "coupon", "", T0 + 299_999), (4, "m", "2", None, "5", T0 + 300_000),
            (5, "", "1", "clickItem", "5", T0 - 1), (6, "m", "1", "Coupon", "5", T0 + 300_000), (7, "m", "3", "coupon", "7", T0 + 300_000)] * 2
    ev = spark.createDataFrame(rows, "seq long, mid string, uid string, evid string, itemid string, ts long")
    for some in (ev, ev.limit(0)):
        want = sorted(map(tuple, alerts.device_window_profile(some).collect()))
        assert sorted(map(tuple, alerts.device_window_profile_by_panes(some).collect())) == want


@pytest.mark.parametrize("query", [alerts.device_window_profile_by_panes, alerts.coupon_alerts_by_panes])
def test_events_are_shuffled_before_they_are_placed_in_windows(spark, capsys, query):
    query(events_of(spark, "fires")).explain()
    plan = capsys.readouterr().out
    assert -1 < plan.find("sequence(") < plan.find("Exchange")


def test_alert_batches_read_stored_alerts(spark, small, monkeypatch):
    read, write = [], KeyedTable.write_batch
    monkeypatch.setattr(KeyedTable, "write_batch", lambda self, rows, batch: read.extend(rows.inputFiles()) or write(self, rows, batch))
    assert plans.alert_upsert(spark, small).count() == plans.alert_backfill(spark, small).count()
    assert read and not any("log_uploads" in file for file in read)


def test_incidents_are_found_in_events_decoded_once(spark, small):
    files = plans.alert_incidents(spark, small).inputFiles()
    assert files and not any("log_uploads" in file for file in files)


def test_incidents_merge_consecutive_minutes(spark):
    # Alert minutes made up for the test: 10, 11, 12 then 20 for one device.
    rows = [("m", ["1", "2", "3"], ["7"], (10 * 60 + 55) * 1000),
            ("m", ["2", "4", "5"], ["8"], (11 * 60 + 55) * 1000),
            ("m", ["1", "2", "3"], ["7"], (12 * 60 + 30) * 1000),
            ("m", ["6", "7", "8"], [], (20 * 60) * 1000),
            ("n", ["1", "2", "3"], [], (10 * 60) * 1000)]
    df = spark.createDataFrame(rows, "mid string, uids array<string>, item_ids array<string>, ts long")
    got = sorted(tuple(r) for r in alerts.alert_incidents(df).collect())
    assert got == [("m_10", "m", 10, 12, 3, ["1", "2", "3", "4", "5"], ["7", "8"]),
                   ("m_20", "m", 20, 20, 1, ["6", "7", "8"], []),
                   ("n_10", "n", 10, 10, 1, ["1", "2", "3"], [])]


def test_only_blocks_that_may_alert_are_profiled(spark):
    # Devices made up for the test: one account only, accounts far apart, clicks all the time, and one that alerts.
    claims = [("one", "1", sec, "coupon") for sec in range(0, 600, 20)]
    claims += [("apart", str(i), 400 * i, "coupon") for i in range(5)]
    claims += [("clicks", str(i), 10 * i, "clickItem" if i % 20 == 0 else "coupon") for i in range(281)]
    claims += [("alerts", uid, sec, evid) for uid, sec, evid in FIRES + [("9", 400, "clickItem")]]
    ev = spark.createDataFrame([(i, mid, uid, evid, None, T0 + sec * 1000) for i, (mid, uid, sec, evid) in enumerate(claims)],
                               "seq long, mid string, uid string, evid string, itemid string, ts long")
    kept = alerts._suspect_blocks(alerts._dealt(ev, alerts.DEFAULT_RULE), alerts.DEFAULT_RULE)
    assert {row.mid for row in kept.select("mid").collect()} == {"alerts"}
    assert kept.count() == 4
    for accounts in (1, 2, 3):
        rule = alerts.AlertRule(min_accounts=accounts)
        literal = alerts.alert_per_minute(alerts.coupon_alerts(ev, rule))
        assert sorted(map(tuple, literal.collect())) == sorted(map(tuple, alerts.alert_backfill(ev, rule).collect()))
