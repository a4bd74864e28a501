"""Coupon-abuse alerts over sliding five-minute windows of app events.

Rule: a device alerts for a window when, inside it, coupons were claimed
under at least three distinct accounts and no item was clicked.  Windows
are half-open ``[end - 300 s, end)`` with ``end`` a multiple of 5 s since
the epoch, so every event lies in 60 windows.  At most one alert is kept
per device and clock minute (the one with the latest window end), under
the id ``<mid>_<epoch minute>``; one incident can still yield alerts in
several minutes.

Two plans compute the alerts:

* ``coupon_alerts``/``alert_per_minute`` follow the rule literally: place
  every event in its 60 windows and build the full profile per window.
* ``alert_backfill`` first decides which windows alert from summaries of
  5-second panes, keeps the last alerting window per device and minute,
  and only then gathers the events of those windows.  Events are shuffled
  once for each step, and full profiles are built for alerts only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.schemas import ALERT_COLUMNS


@dataclass(frozen=True)
class AlertRule:
    """Parameters of the coupon-abuse rule; defaults are the shop's policy."""

    window_ms: int = 300_000
    slide_ms: int = 5_000
    min_accounts: int = 3
    coupon_action: str = "coupon"
    click_action: str = "clickItem"

    @property
    def windows_per_event(self) -> int:
        return -(-self.window_ms // self.slide_ms)


DEFAULT_RULE = AlertRule()


def event_time(ts_ms: Column) -> Column:
    """Event time as a TIMESTAMP, for windows and watermarks."""
    return F.timestamp_millis(ts_ms)


def _windowed(events: DataFrame, rule: AlertRule) -> DataFrame:
    w = F.window(event_time(F.col("ts")), f"{rule.window_ms} milliseconds", f"{rule.slide_ms} milliseconds")
    return events.where(F.col("mid").isNotNull()).withColumn("window", w)


def event_sliding_window(events: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """One row per event and window containing it (60 per event by default)."""
    return _windowed(events, rule).select(
        "seq", "mid",
        F.unix_millis(F.col("window.start")).alias("window_start"),
        F.unix_millis(F.col("window.end")).alias("window_end"))


def _profile_aggs(rule: AlertRule) -> list[Column]:
    coupon = F.col("evid") == F.lit(rule.coupon_action)
    action = F.when(F.col("evid").isNotNull(), F.struct("ts", "seq", "evid"))
    return [
        F.array_sort(F.collect_set(F.when(coupon, F.col("uid")))).alias("uids"),
        F.array_sort(F.collect_set(F.when(coupon, F.col("itemid")))).alias("item_ids"),
        # A set of (ts, seq, evid): redelivered copies share seq and collapse.
        F.transform(F.array_sort(F.collect_set(action)), lambda a: a["evid"]).alias("events"),
        F.coalesce(F.bool_or(F.col("evid") == F.lit(rule.click_action)), F.lit(False)).alias("clicked"),
    ]


def profile_windows(windowed: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Aggregate events that carry a ``window`` column into device profiles."""
    return windowed.groupBy("mid", "window").agg(*_profile_aggs(rule))


def device_window_profile(events: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Per device and window: coupon accounts, coupon items, actions, clicked."""
    prof = profile_windows(_windowed(events, rule), rule)
    return prof.select("mid", F.unix_millis(F.col("window.end")).alias("window_end"),
                       "uids", "item_ids", "events", "clicked")


def apply_rule(profiles: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Profiles that alert; ``ts`` is the window end in epoch milliseconds."""
    return (profiles.where((F.size("uids") >= F.lit(rule.min_accounts)) & ~F.col("clicked"))
            .select("mid", "uids", "item_ids", "events", F.col("window_end").alias("ts")))


def coupon_alerts(events: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Every alerting device window."""
    return apply_rule(device_window_profile(events, rule), rule)


def alert_id(mid: Column, ts: Column) -> Column:
    """``<mid>_<epoch minute of ts>``."""
    return F.concat(mid, F.lit("_"), F.floor(ts / F.lit(60_000)).cast("long").cast("string"))


def alert_per_minute(alerts: DataFrame) -> DataFrame:
    """The alert with the latest ``ts`` per device and clock minute."""
    minute = F.floor(F.col("ts") / F.lit(60_000))
    last = (alerts.groupBy("mid", minute.alias("minute"))
            .agg(F.max(F.struct("ts", "uids", "item_ids", "events")).alias("a")))
    return last.select(alert_id(F.col("mid"), F.col("a.ts")).alias("alert_id"), "mid",
                       "a.uids", "a.item_ids", "a.events", "a.ts").select(*ALERT_COLUMNS)


# -- pane plans ---------------------------------------------------------------
#
# A pane is one slide (5 s) of one device.  Every window is the union of 60
# consecutive panes and is named by its last one.  Events are dealt out by device
# and hour; a task then reads an hour's windows off its panes in order, so that
# events are shuffled once and not copied into 60 windows.

BLOCK_MS = 3_600_000


def _pane(rule: AlertRule) -> Column:
    return F.floor(F.col("ts") / F.lit(rule.slide_ms)).cast("long")


def _end(pane: Column, rule: AlertRule) -> Column:
    return (pane + F.lit(1)) * F.lit(rule.slide_ms)


def _block_panes(rule: AlertRule) -> int:
    return max(BLOCK_MS // rule.slide_ms, rule.windows_per_event)


def _dealt(events: DataFrame, rule: AlertRule) -> DataFrame:
    """Events with their ``pane`` and ``block``, one block a task.

    An event comes in each block that has a window with it: its own, and the next
    one near the end.
    """
    size, pane = _block_panes(rule), F.col("pane")
    blocks = F.array_distinct(F.array(*(F.floor(at / F.lit(size)) for at in (pane, pane + F.lit(rule.windows_per_event - 1)))))
    return (events.where(F.col("mid").isNotNull()).withColumn("pane", _pane(rule)).withColumn("block", F.explode(blocks))
            .repartition("mid", "block"))


def pane_profiles(dealt: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Per device, block and pane: coupon accounts and items, actions in order, and clicked."""
    coupon = F.col("evid") == F.lit(rule.coupon_action)
    action = F.when(F.col("evid").isNotNull(), F.struct("ts", "seq", "evid"))
    return dealt.groupBy("mid", "block", "pane").agg(
        F.collect_set(F.when(coupon, F.col("uid"))).alias("uids"),
        F.collect_set(F.when(coupon, F.col("itemid"))).alias("item_ids"),
        # A set of (ts, seq, evid): redelivered copies share seq and collapse.
        F.transform(F.array_sort(F.collect_set(action)), lambda a: a["evid"]).alias("events"),
        F.coalesce(F.bool_or(F.col("evid") == F.lit(rule.click_action)), F.lit(False)).alias("clicked"))


def _with_recent(panes: DataFrame, rule: AlertRule) -> DataFrame:
    """Add ``recent``: the panes of the window that ends with this one, in order."""
    window = Window.partitionBy("mid", "block").orderBy("pane").rangeBetween(1 - rule.windows_per_event, 0)
    return panes.withColumn("recent", F.collect_list(F.struct("pane", "uids", "item_ids", "events", "clicked")).over(window))


def _accounts(panes: str) -> Column:
    return F.array_distinct(F.flatten(F.col(f"{panes}.uids")))


def _windows(panes: DataFrame, rule: AlertRule, alerting: bool) -> DataFrame:
    """``(mid, first, last, panes)`` for all windows with an event, or the ``alerting`` ones.

    A pane yields the windows in which it is the last one with an event.  They
    differ only where an earlier pane drops out, so windows ``first`` to ``last``
    with the same panes make one row.
    """
    size, n, pane = _block_panes(rule), rule.windows_per_event, F.col("pane")
    following = F.lead("pane").over(Window.partitionBy("mid", "block").orderBy("pane"))
    until = F.least(pane + F.lit(n - 1), following - F.lit(1), (F.col("block") + F.lit(1)) * F.lit(size) - F.lit(1))
    rows = _with_recent(panes, rule).withColumn("until", until).withColumn("since", F.greatest(pane, F.col("block") * F.lit(size)))
    rows = rows.where("since <= until")
    if alerting:  # its windows have no more accounts than all recent panes
        rows = rows.where(~F.col("clicked") & (F.size(_accounts("recent")) >= F.lit(rule.min_accounts)))
    left = F.transform("recent.pane", lambda p: p + F.lit(n))
    changes = F.filter(left, lambda at: (at > F.col("since")) & (at <= F.col("until")))
    spread = rows.select("mid", "recent", "until", F.explode(F.concat(F.array("since"), changes)).alias("first"))
    inside = F.filter("recent", lambda p: p["pane"] > F.col("first") - F.lit(n))
    found = spread.select("mid", "first", "until", inside.alias("panes"))
    if alerting:
        found = found.where((F.size(_accounts("panes")) >= F.lit(rule.min_accounts)) & ~F.exists("panes", lambda p: p["clicked"]))
    oldest = F.get("panes.pane", F.lit(0))
    return found.select("mid", "first", F.least("until", oldest + F.lit(n - 1)).alias("last"), "panes")


def _each_window(rows: DataFrame, rule: AlertRule, *columns: str) -> DataFrame:
    """``(mid, window_end)`` and ``columns`` of every window from ``first`` to ``last``."""
    each = rows.select("mid", *columns, F.explode(F.sequence("first", "last")).alias("pane"))
    return each.select("mid", _end(F.col("pane"), rule).alias("window_end"), *columns)


def _profiles(windows: DataFrame, rule: AlertRule) -> DataFrame:
    """Fold the panes of windows into their profile, once for all windows that share them."""
    folded = windows.select(
        "mid", "first", "last", F.array_sort(_accounts("panes")).alias("uids"),
        F.array_sort(F.array_distinct(F.flatten(F.col("panes.item_ids")))).alias("item_ids"),
        F.flatten(F.col("panes.events")).alias("events"), F.exists("panes", lambda p: p["clicked"]).alias("clicked"))
    return _each_window(folded, rule, "uids", "item_ids", "events", "clicked")


def device_window_profile_by_panes(events: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """``device_window_profile`` computed from pane profiles."""
    if rule.window_ms % rule.slide_ms:
        return device_window_profile(events, rule)
    return _profiles(_windows(pane_profiles(_dealt(events, rule), rule), rule, alerting=False), rule)


def _suspect_blocks(dealt: DataFrame, rule: AlertRule) -> DataFrame:
    """Claims and clicks of the blocks that may have an alerting window.

    In such a window two claims in a row come from different accounts, and the
    clicks before and after them leave room for a whole window.  Most
    devices have one account, and very busy ones click all the time, so this
    leaves few blocks.
    """
    if rule.min_accounts < 2:
        return dealt
    click = F.when(F.col("evid") == F.lit(rule.click_action), F.col("pane"))
    in_order, n = Window.partitionBy("mid", "block").orderBy("ts"), F.lit(rule.windows_per_event)
    rows = dealt.withColumn("click", click).select(
        "*", F.lag(F.struct("pane", "uid", "click")).over(in_order).alias("before"),
        F.max("click").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("last_click"),
        F.expr("lead(click) ignore nulls over (partition by mid, block order by ts)").alias("next_click"))
    changed = F.col("click").isNull() & F.col("before.click").isNull() & (F.col("uid") != F.col("before.uid"))
    room = F.coalesce(F.col("next_click") - F.col("last_click") > n, F.lit(True))
    suspect = changed & (F.col("pane") - F.col("before.pane") < n) & room
    return (rows.withColumn("suspect", F.bool_or(suspect).over(Window.partitionBy("mid", "block")))
            .where("suspect").select(*dealt.columns))


def alert_windows(events: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """``(mid, window_end)`` of every alerting window.

    Only coupon claims under an account and item clicks can make or veto an alert,
    so other events, and all that the rule doesn't ask for, are dropped first.
    """
    click = F.col("evid") == F.lit(rule.click_action)
    claim = (F.col("evid") == F.lit(rule.coupon_action)) & F.col("uid").isNotNull()
    bare = events.where(click | claim).select("mid", "ts", "uid", "evid", F.lit(None).cast("string").alias("itemid"), F.lit(0).alias("seq"))
    return _each_window(_windows(pane_profiles(_suspect_blocks(_dealt(bare, rule), rule), rule), rule, alerting=True), rule)


def _profiles_of(windows: DataFrame, events: DataFrame, rule: AlertRule) -> DataFrame:
    """Full profiles of the given ``(mid, window_end)`` windows only.

    A window meets the events of the one or two spans of its own length that it lies in.
    """
    def span(ts: Column) -> Column:
        return F.floor(ts / F.lit(rule.window_ms))

    start, end = F.col("window_end") - F.lit(rule.window_ms), F.col("window_end")
    wanted = windows.select("mid", "window_end", F.explode(F.array_distinct(F.array(span(start), span(end - F.lit(1))))).alias("span"))
    rows = events.select("mid", "ts", "seq", "uid", "itemid", "evid", span(F.col("ts")).alias("span"))
    inside = rows.join(wanted, ["mid", "span"]).where((F.col("ts") >= start) & (F.col("ts") < end))
    return inside.groupBy("mid", "window_end").agg(*_profile_aggs(rule))


def coupon_alerts_by_panes(events: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """``coupon_alerts`` computed from pane profiles; only alerting windows get a profile."""
    if rule.window_ms % rule.slide_ms:
        return coupon_alerts(events, rule)
    prof = _profiles(_windows(pane_profiles(_dealt(events, rule), rule), rule, alerting=True), rule)
    return prof.select("mid", "uids", "item_ids", "events", F.col("window_end").alias("ts"))


def alert_backfill(events: DataFrame, rule: AlertRule = DEFAULT_RULE, after_ms: int | None = None,
                   until_ms: int | None = None) -> DataFrame:
    """All alerts, one per device and minute, equal to ``alert_per_minute``.

    1. alerting windows from pane summaries (``alert_windows``), of
       those ending after ``after_ms`` and up to ``until_ms`` where given;
    2. the latest alerting window per device and minute;
    3. full profiles of just those windows.
    """
    def in_range(end: str) -> Column:
        later = F.lit(True) if after_ms is None else F.col(end) > F.lit(after_ms)
        return later if until_ms is None else later & (F.col(end) <= F.lit(until_ms))

    if rule.window_ms % rule.slide_ms:
        return alert_per_minute(coupon_alerts(events, rule).where(in_range("ts")))
    minute = F.floor(F.col("window_end") / F.lit(60_000))
    kept = (alert_windows(events, rule).where(in_range("window_end")).groupBy("mid", minute.alias("minute"))
            .agg(F.max("window_end").alias("window_end")))
    prof = _profiles_of(kept, events, rule)
    return prof.select(alert_id(F.col("mid"), F.col("window_end")).alias("alert_id"), "mid",
                       "uids", "item_ids", "events", F.col("window_end").alias("ts"))


def alert_incidents(alert: DataFrame, gap_minutes: int = 1) -> DataFrame:
    """Merge each device's alert minutes into incidents.

    Alerts whose minutes are at most ``gap_minutes`` apart belong to one
    incident: its first and last minute, the number of alert minutes and
    the union of accounts and items.  The per-device ordering holds at most
    one row per device and minute, so a device's rows are bounded by the
    minutes of the span, whatever its traffic.
    """
    minute = F.floor(F.col("ts") / F.lit(60_000)).cast("long")
    by_device = Window.partitionBy("mid").orderBy("minute")
    rows = alert.select("mid", "uids", "item_ids", minute.alias("minute"))
    starts = F.when(F.col("minute") - F.lag("minute").over(by_device) <= F.lit(gap_minutes), 0).otherwise(1)
    numbered = rows.withColumn("incident", F.sum(starts).over(by_device))
    grouped = numbered.groupBy("mid", "incident").agg(
        F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute"),
        F.count(F.lit(1)).alias("alert_minutes"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("uids")))).alias("uids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    return grouped.select(
        F.concat("mid", F.lit("_"), F.col("first_minute").cast("string")).alias("incident_id"), "mid",
        "first_minute", "last_minute", "alert_minutes", "uids", "item_ids")
