"""Log decoding, routing, stamping and rejects against DuckDB."""

from __future__ import annotations

import json

import pytest

from shopflow.plans import logs as plans
from tests.sql_check import assert_same

SIMPLE = [
    ("startup_decode", plans.startup_decode, plans.STARTUP_DECODE_SQL),
    ("startup_day_hour", plans.startup_day_hour, plans.STARTUP_DAY_HOUR_SQL),
    ("event_decode", plans.event_decode, plans.EVENT_DECODE_SQL),
    ("log_route", plans.log_route, plans.LOG_ROUTE_SQL),
    ("log_rejects", plans.log_rejects, plans.LOG_REJECTS_SQL),
    ("late_arrivals", plans.late_arrivals, plans.LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("name,query,sql", SIMPLE, ids=[s[0] for s in SIMPLE])
def test_matches_sql_on_odd_rows(spark, odd, name, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_route_and_rejects_cover_every_message(spark, odd):
    routed = plans.log_route(spark, odd).select("upload_id")
    rejected = plans.log_rejects(spark, odd).select("upload_id")
    from shopflow.sources.tables import read_log_uploads
    ids = read_log_uploads(spark, odd).select("upload_id").distinct()
    assert routed.join(rejected, "upload_id").count() == 0
    assert routed.union(rejected).count() == ids.count()


def test_stamp_replaces_ts_and_keeps_the_rest(spark):
    # Messages made up for the test: a client ts as text, a nested object,
    # a number, a null and one undecodable message.
    rows = [(1, 500, '{"type":"event","ts":"123","ext":{"ua":"x","n":[1,2]},"pgid":7,"uid":null}'),
            (2, 600, '{"type":"startup","mid":"m"}'),
            (3, 700, '{bad')]
    df = spark.createDataFrame(rows, "upload_id long, received_ms long, log_string string")
    from shopflow.operators.logs import log_stamp
    got = {r.upload_id: json.loads(r.stamped) for r in log_stamp(df).collect()}
    assert got == {1: {"type": "event", "ts": 500, "ext": {"ua": "x", "n": [1, 2]}, "pgid": 7, "uid": None},
                   2: {"type": "startup", "mid": "m", "ts": 600}}


def test_late_arrivals_chunked_equals_single_chunk(spark, odd):
    from shopflow.operators.logs import late_arrivals
    from shopflow.sources.tables import read_log_uploads
    up = read_log_uploads(spark, odd)
    a = sorted(late_arrivals(up, 10_000, chunk_size=97).collect())
    b = sorted(late_arrivals(up, 10_000, chunk_size=10**12).collect())
    assert a == b and len(a) > 0
