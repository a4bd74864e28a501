"""The stored tables: DAU, orders, alerts and sale details, as keyed tables."""

from __future__ import annotations

from pyspark.sql import types as T

from shopflow.schemas import ALERT_COLUMNS, DAU_COLUMNS, ORDER_COLUMNS, SALE_DETAIL_COLUMNS, USER_FIELDS
from shopflow.sources.keyed_table import KeyedTable

_S, _L = T.StringType(), T.LongType()


def dau_table(path: str) -> KeyedTable:
    """DAU table: key (log_date, mid), earliest (ts, seq) wins, by log_date."""
    fields = [T.StructField(c, _L if c == "ts" else _S) for c in DAU_COLUMNS]
    fields.append(T.StructField("seq", _L))
    return KeyedTable(path, T.StructType(fields), ("log_date", "mid"), "log_date",
                      ("ts", "seq"), keep_last=False, visible=tuple(DAU_COLUMNS))


def order_table(path: str) -> KeyedTable:
    """Order table: key id, largest (entry_id, row_index) wins, by create_date."""
    fields = [T.StructField(c, T.DecimalType(16, 2) if c == "total_amount" else _S) for c in ORDER_COLUMNS]
    fields += [T.StructField("entry_id", _L), T.StructField("row_index", T.IntegerType())]
    return KeyedTable(path, T.StructType(fields), ("id",), "create_date",
                      ("entry_id", "row_index"), keep_last=True, visible=tuple(ORDER_COLUMNS))


def alert_table(path: str) -> KeyedTable:
    """Alert table: key alert_id, by alert day; a later revision wins, then the largest ts.

    The streaming job revises alerts of windows that late events belong to,
    and marks those deleted that no longer hold.
    """
    arr = T.ArrayType(_S)
    types = {"uids": arr, "item_ids": arr, "events": arr, "ts": _L}
    fields = [T.StructField(c, types.get(c, _S)) for c in ALERT_COLUMNS]
    fields += [T.StructField("alert_date", _S), T.StructField("revision", _L), T.StructField("is_deleted", T.BooleanType())]
    return KeyedTable(path, T.StructType(fields), ("alert_date", "alert_id"), "alert_date",
                      ("revision", "ts"), keep_last=True, visible=tuple(ALERT_COLUMNS), deleted="is_deleted")


# Change positions of the line, order and user a sale-detail row was matched
# from; the row built from the newest of each ranks highest.
SALE_DETAIL_VERSION = ("line_entry", "line_row", "order_entry", "order_row", "user_entry", "user_row")


def sale_detail_table(path: str) -> KeyedTable:
    """Sale-detail table: key order_detail_id, by dt; the newest match wins, and lines of deleted users are gone."""
    types = {"user_age": T.IntegerType(), "sku_price": T.DecimalType(16, 2)}
    fields = [T.StructField(c, types.get(c, _S)) for c in SALE_DETAIL_COLUMNS]
    fields += [T.StructField(c, _L) for c in SALE_DETAIL_VERSION] + [T.StructField("is_deleted", T.BooleanType())]
    return KeyedTable(path, T.StructType(fields), ("order_detail_id",), "dt",
                      SALE_DETAIL_VERSION, keep_last=True, visible=tuple(SALE_DETAIL_COLUMNS), deleted="is_deleted")


def user_table(path: str) -> KeyedTable:
    """User dimension: key id, latest change wins, a delete is a tombstone.

    Users have no date; rows are split into 16 folders by a hash of the id.
    """
    fields = [T.StructField(c, _S) for c in USER_FIELDS]
    fields += [T.StructField("entry_id", _L), T.StructField("row_index", T.IntegerType()),
               T.StructField("is_deleted", T.BooleanType()), T.StructField("id_bucket", T.IntegerType())]
    return KeyedTable(path, T.StructType(fields), ("id_bucket", "id"), "id_bucket", ("entry_id", "row_index"),
                      keep_last=True, visible=tuple(USER_FIELDS), deleted="is_deleted")


def history_table(path: str) -> KeyedTable:
    """Row versions: key (table_name, entry_id, row_index), by table; the earliest end wins.

    Changes that come late can only end a version earlier.  Deletes are stored
    too, as readers don't see them but later batches need them.
    """
    visible = {"entry_id": _L, "row_index": T.IntegerType(), "table_name": _S, "row_id": _S, "from_ms": _L, "to_ms": _L, "row_json": _S}
    hidden = {"is_deleted": T.BooleanType(), "end_entry": _L, "end_row": T.IntegerType()}
    return KeyedTable(path, T.StructType([T.StructField(c, kind) for c, kind in (visible | hidden).items()]),
                      ("table_name", "entry_id", "row_index"), "table_name", ("end_entry", "end_row"),
                      keep_last=False, visible=tuple(visible), deleted="is_deleted")
