"""Schemas of the landed tables, topic records and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

LOG_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("received_ms", T.LongType()),
    T.StructField("log_string", T.StringType()),
])

_PAIR = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
_IMAGE = T.ArrayType(_PAIR)

BINLOG_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("binlog_file", T.StringType()),
    T.StructField("binlog_pos", T.LongType()),
    T.StructField("execute_ms", T.LongType()),
    T.StructField("db_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("row_changes", T.ArrayType(T.StructType([
        T.StructField("before", _IMAGE), T.StructField("after", _IMAGE)]))),
])

STARTUP_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
EVENT_FIELDS = ["mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid"]

DAU_COLUMNS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs", "log_date", "log_hour", "ts"]

ORDER_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]
ORDER_COLUMNS = ORDER_FIELDS + ["create_date", "create_hour"]

USER_FIELDS = [
    "id", "login_name", "nick_name", "name", "phone_num", "email", "user_level",
    "birthday", "gender", "create_time", "operate_time",
]

ALERT_COLUMNS = ["alert_id", "mid", "uids", "item_ids", "events", "ts"]

SALE_DETAIL_COLUMNS = [
    "order_detail_id", "order_id", "user_id", "sku_id", "user_gender", "user_age",
    "user_level", "sku_price", "sku_name", "sku_tm_id", "dt",
]

AMOUNT_TYPE = T.DecimalType(16, 2)
