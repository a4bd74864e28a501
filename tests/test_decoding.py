"""Decoding edge cases on hand-made messages and change rows."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from shopflow.operators import logs, orders


def uploads(spark, texts):
    # Messages made up for the test, including undecodable ones.
    rows = [(i + 1, 1_000 * (i + 1), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "upload_id long, received_ms long, log_string string")


def test_route_by_exact_type(spark):
    df = uploads(spark, ['{"type":"startup","mid":"a"}', '{"type":"Startup","mid":"b"}',
                         '{"type":"event","mid":"c"}', '{"mid":"d"}', '{"type":null}', '{"type":" startup"}'])
    got = {r.upload_id: r.topic for r in logs.log_route(df).collect()}
    assert got == {1: "startup", 2: "event", 3: "event", 4: "event", 5: "event", 6: "event"}


def test_rejects_cover_what_does_not_parse(spark):
    texts = ["", "{bad", '{"type":"startup","mid":"m', "[1,2]", "17", '{"a":1} tail', '{"ok":true}']
    df = uploads(spark, texts)
    bad = sorted(r.upload_id for r in logs.log_rejects(df).collect())
    assert bad == [1, 2, 3, 4, 5, 6]
    assert [r.upload_id for r in logs.log_route(df).collect()] == [7]


def test_decoded_fields_are_text(spark):
    df = uploads(spark, ['{"type":"event","mid":"mid_1 ","uid":null,"pgid":17,"itemid":"17","ts":"x"}',
                         '{"type":"startup","mid":"m","uid":"42","ch":"huawei","vs":"1.2.0","ts":5}'])
    ev = logs.event_decode(df).first()
    assert (ev.mid, ev.uid, ev.pgid, ev.itemid, ev.ts, ev.seq) == ("mid_1 ", None, "17", "17", 1000, 1)
    st = logs.startup_decode(df).first()
    assert (st.mid, st.uid, st.ch, st.vs, st.ts) == ("m", "42", "huawei", "1.2.0", 2000)


def test_redelivered_copies_count_once(spark):
    rows = [(1, 10, '{"type":"startup","mid":"m"}'), (1, 10, '{"type":"startup","mid":"m"}')]
    df = spark.createDataFrame(rows, "upload_id long, received_ms long, log_string string")
    assert logs.startup_decode(df).count() == 1


def test_order_amounts_and_hours(spark):
    # Order messages made up for the test.
    msgs = [(1, 1, '{"id":"1","total_amount":"10.50","create_time":"2024-01-02 09:15:00","consignee_tel":"13800000042"}'),
            (2, 1, '{"id":"2","total_amount":"","create_time":"2024-01-02"}'),
            (3, 1, '{"id":"3","total_amount":"12.5","create_time":null}'),
            (4, 1, '{"id":"4","total_amount":"N/A","create_time":"2024-01-02 23:59:59"}')]
    df = spark.createDataFrame(msgs, "entry_id long, row_index int, message string")
    decoded = orders.order_decode_messages(df)
    amounts = {r.id: r.total_amount for r in decoded.collect()}
    assert amounts == {"1": decimal.Decimal("10.50"), "2": None, "3": decimal.Decimal("12.50"), "4": None}
    dated = {r.id: (r.create_date, r.create_hour) for r in orders.order_day_hour(decoded).collect()}
    assert dated == {"1": ("2024-01-02", "09"), "4": ("2024-01-02", "23")}
    assert sorted(r.id for r in orders.order_rejects(decoded).collect()) == ["2", "3"]
    stored = orders.stored_orders(decoded).where(F.col("id") == "1").first()
    assert stored.consignee_tel == "1380*******"
