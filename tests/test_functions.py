"""Column expressions: masking, day and hour cuts, keyword matching."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopflow.functions import allow_repeated_keys, contains_all_tokens, local_date_hour, mask_phone, text_date, text_hour
from shopflow.functions.json import is_json_object, json_text_field, parse_object
from shopflow.functions.time import has_date_and_hour
from shopflow.operators.reports import parse_day, previous_day
from shopflow.operators.sales import full_years


def test_mask_phone(spark):
    # Phone numbers made up for the test.
    df = spark.createDataFrame([("13800000042",), ("13",), ("",), (None,), ("电话号码一二三",)], "t string")
    got = [r[0] for r in df.select(mask_phone(F.col("t"))).collect()]
    assert got == ["1380*******", "13*******", "*******", None, "电话号码*******"]


@pytest.mark.parametrize("tz,day,hour", [("UTC", "2024-01-01", "16"), ("Asia/Shanghai", "2024-01-02", "00")])
def test_local_date_hour(spark, tz, day, hour):
    d, h = local_date_hour(F.lit(1704124800000), tz)
    assert tuple(spark.range(1).select(d, h).first()) == (day, hour)


def test_text_date_and_hour(spark):
    df = spark.createDataFrame([("2024-01-02 09:15:00",), ("2024-01-02",), (None,), ("2024-01-02 9",)], "t string")
    got = [tuple(r) for r in df.select(text_date(F.col("t")), text_hour(F.col("t")),
                                       has_date_and_hour(F.col("t"))).collect()]
    assert got[0] == ("2024-01-02", "09", True)
    assert got[1][2] is False and got[2][2] is False and got[3][2] is False


def test_keyword_tokens_ignore_case(spark):
    df = spark.createDataFrame([("Big WIDGET Pro",), ("widget",), ("gadget",)], "n string")
    assert df.where(contains_all_tokens(F.col("n"), "  wIdGeT pro ")).count() == 1
    assert df.where(contains_all_tokens(F.col("n"), "")).count() == 3


def test_dates():
    assert previous_day("2024-03-01") == "2024-02-29"
    assert previous_day("2020-03-01") == "2020-02-29"
    with pytest.raises(ValueError):
        parse_day("2024-13-01")
    for day in ("20240301", "2024-3-1", "2024-W09-5", None):
        with pytest.raises(ValueError):
            parse_day(day)


def test_age_needs_two_dates(spark):
    df = spark.createDataFrame([("2000-03-02", "2024-03-01"), ("2000-03-01", "2024/03/01"), (None, "2024-03-01")], "b string, d string")
    assert [r[0] for r in df.select(full_years(F.col("b"), F.col("d"))).collect()] == [23, None, None]


def test_exactly_one_object(spark):
    # Messages made up for the test.
    good = ['{}', ' {"a":1}\n', '{"a":1,"a":2}', '{"a":"}]"}', '{"a":"end of message"}']
    bad = ['{"a":1},"end of message"', '{"a":1} , "end of message",null', '{"a":1}{"b":2}', '{"a":1} x}', '{"a":1},{"b":2}', '[1]', '1', '"{}"', '', '{"a":1', '{"a":1}]', 'null', None]
    allow_repeated_keys(spark)
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in df.where(is_json_object(F.col("t"))).collect()] == good
    assert df.where(F.col("t") == good[2]).select(json_text_field(parse_object(F.col("t")), "a")).first()[0] == "2"
