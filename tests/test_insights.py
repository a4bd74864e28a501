"""Rings, attribution and sessions on small made-up input, worked by hand or by brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from shopflow.operators.attribution import order_attribution
from shopflow.operators.rings import abuse_rings
from shopflow.operators.sessions import app_sessions
from shopflow.operators.similar import similar_products
from shopflow.plans import alerts, insights
from shopflow.session import job_folder


def storing(spark):
    def stored(rows):
        path = job_folder(spark, "rings_test")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return stored


def slow_rings(found: list[tuple[str, list[str]]]) -> dict[str, str]:
    """Each account's ring, from alerts of (device, accounts)."""
    links = defaultdict(set)
    for mid, uids in found:
        for uid in uids:
            links["d", mid].add(("a", uid))
            links["a", uid].add(("d", mid))
    ring = {}
    for start in sorted(links):  # accounts first, the smallest of a ring before its others
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in ring:
                ring[node] = start[1] if start not in ring else ring[start]
                waiting += links[node]
    return {name: root for (kind, name), root in ring.items() if kind == "a"}


def test_long_chains_and_a_huge_ring(spark):
    made_up = [("1", ["a", "b", "c"]), ("2", ["c", "d", "e"]), ("3", ["f", "g", "h"]), ("a", ["x"])]
    made_up += [(f"chain{i}", [f"k{i:03}", f"k{i + 1:03}"]) for i in range(150)]
    made_up += [("farm", [f"z{i}"]) for i in range(3000)]
    claims = spark.createDataFrame([(mid, i, uids) for i, (mid, uids) in enumerate(made_up)], "mid string, ts long, uids array<string>")
    orders = spark.createDataFrame([("a", 2), ("a", None), ("k150", 5), ("nobody", 7)], "user_id string, total_amount int")
    got = {r.uid: r for r in abuse_rings(claims, orders, storing(spark)).collect()}
    assert {uid: r.ring_id for uid, r in got.items()} == slow_rings(made_up)
    assert got["e"].ring_id == "a" and got["h"].ring_id == "f" and got["k150"].ring_id == "k000"
    assert (got["c"].alert_count, got["c"].device_count, got["c"].first_alert_ms, got["c"].last_alert_ms) == (2, 2, 0, 1)
    assert [(got[uid].order_count, got[uid].order_amount) for uid in ("a", "b", "k150")] == [(2, 2.0), (0, 0.0), (1, 5.0)]


def test_rings_of_stored_alerts(spark, odd):
    found = [(r.mid, r.uids) for r in alerts.alert_backfill(spark, odd).collect()]
    assert {r.uid: r.ring_id for r in insights.abuse_rings(spark, odd).collect()} == slow_rings(found)


def test_attribution_equals_a_search_of_all_startups(spark):
    rng = random.Random(5)
    startups = [(i, f"m{i}", rng.choice(["u", "u", "v", None]), "c", "1", "ios", None, rng.randrange(400)) for i in range(150)]
    orders = [(str(i), rng.choice(["u", "v", "w", None]), "2024-03-01", i, rng.randrange(-50, 450)) for i in range(200)]
    got = order_attribution(spark.createDataFrame(orders, "order_id string, user_id string, create_date string, total_amount int, order_ms long"),
                            spark.createDataFrame(startups, "seq long, mid string, uid string, ch string, vs string, os string, area string, ts long"), slice_ms=60)
    rows = {r.order_id: (r.mid, r.startup_ms) for r in got.collect()}
    for order, user, _, _, at in orders:
        last = max(((s[7], s[0], s[1]) for s in startups if user and s[2] == user and s[7] <= at), default=None)
        assert rows.pop(order) == ((last[2], last[0]) if last else (None, None))
    assert not rows


def test_sessions_over_many_slices(spark):
    minute = 60_000
    logs = [  # made up: device, minute, startup, account, item, page
        ("m", 0, False, "u", "i", "p1"), ("m", 29, False, None, "i", None), ("m", 59, False, "v", "j", "p3"),
        ("m", 90, False, "v", None, "p4"), ("m", 91, True, "v", "k", "p5"), ("m", 91, False, "v", "k", "p6"), ("n", 5, True, None, None, None)]
    frame = spark.createDataFrame([(i, t * minute, s, mid, uid, "ch", "v1", item, page) for i, (mid, t, s, uid, item, page) in enumerate(logs)],
                                  "seq long, ts long, startup boolean, mid string, uid string, ch string, vs string, itemid string, pgid string")
    want = [("m", 0, 0, 59 * minute, None, None, 3, 2, 2, "p1", "p3"), ("m", 3, 90 * minute, 90 * minute, None, None, 1, 1, 0, "p4", "p4"),
            ("m", 4, 91 * minute, 91 * minute, "ch", "v1", 1, 1, 1, "p6", "p6"), ("n", 6, 5 * minute, 5 * minute, "ch", "v1", 0, 0, 0, None, None)]
    for slice_ms in (minute, 40 * minute, 10**9):
        assert sorted(map(tuple, app_sessions(frame, slice_ms=slice_ms).collect()), key=str) == want


def test_similar_products_with_accounts_that_see_everything(spark):
    rng = random.Random(3)
    rows = {(sku, f"crawler{i}") for i in range(4) for sku in range(60) if rng.random() < 1 - i / 5}  # made up
    rows |= {(rng.randrange(60), f"u{rng.randrange(40)}") for _ in range(120)}
    seen_by = defaultdict(set)
    for sku, uid in rows:
        seen_by[sku].add(uid)
    frame = spark.createDataFrame(sorted(rows), "sku_id long, uid string")
    want = []
    for sku, mine in seen_by.items():
        others = sorted((-len(mine & theirs) / len(mine | theirs), other, len(mine & theirs))
                        for other, theirs in seen_by.items() if other != sku and mine & theirs)
        want += [(sku, rank, other, shared, -score) for rank, (score, other, shared) in enumerate(others[:5], 1)]
    for busiest in (1, 3, 8):
        assert sorted(map(tuple, similar_products(frame, busiest, ranks=5).collect())) == sorted(want)
    assert similar_products(frame.limit(0)).count() == 0


def test_pairs_of_products_are_shuffled_once(spark, capsys):
    similar_products(spark.createDataFrame([(1, "a"), (2, "a")], "sku_id long, uid string")).explain()
    assert len(re.findall(r"hashpartitioning\(sku_id#\d+L?, other_sku_id#", capsys.readouterr().out)) == 1


def test_tasks_are_cut_by_the_pairs_that_accounts_make(spark, capsys):
    # Made up: ten accounts with ten products each make 450 pairs, 405 without the busiest one's.
    rows = spark.createDataFrame([(sku * 7, f"u{uid}") for uid in range(10) for sku in range(uid, uid + 10)], "sku_id long, uid string")
    few = similar_products(rows, busiest=1, pairs_at_once=50)
    few.explain()
    plan = capsys.readouterr().out
    assert all(re.search(rf"hashpartitioning\({key}#\d+L?, 9\), REPARTITION_BY_NUM", plan) for key in ("uid", "other_sku_id"))
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, similar_products(rows, busiest=1).collect()))
