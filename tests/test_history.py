"""Row versions and cart outcomes on small made-up input."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopflow.operators import carts, history
from shopflow.plans.changes import user_dim_merge
from shopflow.plans.history import shop_history, take_in
from shopflow.plans.tables import history_table
from shopflow.session import job_folder
from shopflow.sources.tables import read_binlog_entries


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_late_and_repeated_batches_end_like_a_rebuild(spark, odd):
    want, entries = rows(shop_history(spark, odd)), read_binlog_entries(spark, odd)
    table = history_table(job_folder(spark, "history_test"))
    parts = [entries.where(F.pmod(F.xxhash64("entry_id"), F.lit(3)) == part) for part in range(3)]
    for number, part in enumerate([2, 0, 1]):
        take_in(table, parts[part], number)
    take_in(table, parts[2], 0)
    take_in(table, entries.limit(0), 3)
    assert rows(table.read(spark)) == want
    table.compact(spark)
    take_in(table, parts[1], 4)
    assert rows(table.read(spark)) == want


def test_rows_as_of_a_moment(spark, odd):
    versions = shop_history(spark, odd)
    now = {r.row_id for r in history.as_of(versions, "user_info", 2**62).collect()}
    assert now == {r.id for r in user_dim_merge(spark, odd).collect()}
    changed = "table_name string, row_id string, entry_id long, row_index int, from_ms long, row_json string, is_deleted boolean"
    made_up = [("t", "a", 1, 1, 10, "1", False), ("t", "a", 5, 1, 20, "2", False), ("t", "a", 5, 2, 30, None, True), ("t", "a", 9, 1, 40, "3", False),
               ("u", "a", 6, 1, 25, "4", False)]
    for slice_entries in (1, 4, 100):
        ended = history.with_ends(spark.createDataFrame(made_up, changed), slice_entries).where("not is_deleted")
        assert [[r.row_json for r in history.as_of(ended, "t", at).collect()] for at in (9, 10, 19, 20, 29, 30, 39, 40)] == [
            [], ["1"], ["1"], ["2"], ["2"], [], [], ["3"]]


def test_cart_outcomes_equal_a_search_of_all_purchases(spark):
    rng = random.Random(3)
    adds = [(i, rng.choice("uv"), rng.choice("xy"), rng.randrange(-20, 300)) for i in range(300)]
    bought = [(rng.choice("uw"), rng.choice("xy"), rng.randrange(280)) for _ in range(40)] * 2
    want = {}
    for seq, uid, item, ts in adds:
        order = min((b[2] for b in bought if b[:2] == (uid, item) and b[2] >= ts), default=None)
        want.setdefault((uid, item, order), []).append((ts, seq))
    want = sorted(((min(v)[1], k[0], k[1], min(v)[0], max(v)[0], len(v), k[2]) for k, v in want.items()), key=str)
    for slice_ms in (7, 60, 10**6):
        got = carts.cart_outcomes(spark.createDataFrame(adds, "seq long, uid string, itemid string, ts long"),
                                  spark.createDataFrame(bought, "uid string, itemid string, order_ms long"), slice_ms)
        assert rows(got) == want
