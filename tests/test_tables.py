"""Keyed tables and the archive over several writes."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from shopflow.plans.logs import write_archive
from shopflow.plans.tables import dau_table, order_table, user_table
from shopflow.sources.keyed_table import KeyedTable

DAU = "mid string, uid string, appid string, area string, os string, ch string, type string, vs string, log_date string, log_hour string, ts long, seq long"


def rows(spark, *startups):
    """Made-up startups of (device, date, time)."""
    return spark.createDataFrame([(m, *"uaaocsv", d, "08", t, t) for m, d, t in startups], DAU)


def test_rebuild_replaces_stream_batches_and_later_ones_count(spark, tmp_path):
    table = dau_table(str(tmp_path / "dau"))
    table.write_batch(rows(spark, ("a", "2024-03-01", 5), ("b", "2024-03-02", 6)), 0)
    table.write_backfill(rows(spark, ("a", "2024-03-01", 7)))
    assert [(r.mid, r.ts) for r in table.read(spark).collect()] == [("a", 7)]
    table.write_batch(rows(spark, ("c", "2024-03-02", 9)), 1)
    table.write_batch(rows(spark, ("c", "2024-03-02", 9)), 1)
    assert sorted((r.mid, r.ts) for r in table.read(spark).collect()) == [("a", 7), ("c", 9)]
    assert [r.mid for r in table.read_partition(spark, "2024-03-02").collect()] == ["c"]
    table.write_backfill(rows(spark, ("d", "2024-03-03", 1)))
    assert [r.mid for r in table.read(spark).collect()] == ["d"]


def test_batch_from_many_tasks_leaves_one_file_a_date(spark, tmp_path):
    table = dau_table(str(tmp_path / "dau"))
    made = rows(spark, *((f"m{i}", f"2024-03-0{i % 3 + 1}", i) for i in range(60)))
    table.write_batch(made.repartition(6), 0)
    assert [(r.rows) for r in table.files(spark).collect()] == [20, 20, 20]


def test_archive_holds_each_message_once(spark, tmp_path):
    lines, seen = str(tmp_path / "lines"), str(tmp_path / "seen")
    def batch(*ids):
        return spark.createDataFrame([(i, "2024-03-01", f"line {i}") for i in ids], "upload_id long, log_date string, line string")

    for rows_of_batch in (batch(1, 2), batch(2, 3), batch(1, 2), batch(2, 3), batch(3).limit(0)):
        write_archive(rows_of_batch, lines, seen)
        assert spark.read.text(lines).count() >= 2
    assert sorted(r.value for r in spark.read.text(lines).collect()) == ["line 1", "line 2", "line 3"]


ORDER = "id string, create_date string, order_status string, entry_id long, row_index int"


def orders(spark, *rows):
    """Made-up orders of (id, date, entry)."""
    made = spark.createDataFrame([(i, d, str(e), e, 1) for i, d, e in rows], ORDER)
    missing = [f for f in order_table("").schema.fieldNames() if f not in made.columns]
    return made.select("*", *(F.lit(None).alias(f) for f in missing))


def found(df) -> list[tuple]:
    return sorted((r.id, r.create_date, int(r.order_status)) for r in df.collect())


def block_other_days(path: str, day: str) -> int:
    """Put rubbish in place of the data files of all days but one."""
    blocked = 0
    for folder, _, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet") and "create_date=" in folder and f"create_date={day}" not in folder:
                with open(os.path.join(folder, name), "wb") as file:
                    file.write(b"not a table")
                blocked += 1
    return blocked


def test_compaction_keeps_what_readers_see(spark, tmp_path):
    rng = random.Random(1)
    table = order_table(str(tmp_path / "orders"))
    best = {}
    for batch in range(12):
        rows = [(f"o{rng.randrange(30)}", f"2024-03-0{rng.randrange(1, 5)}", rng.randrange(10**6)) for _ in range(20)]
        rows = list({r[0]: r for r in rows}.values())
        for i, d, e in rows:
            best[i] = max(best.get(i, ("", "", -1)), (i, d, e), key=lambda r: r[2])
        table.write_batch(orders(spark, *rows), batch)
        if batch == 5:
            assert table.compact(spark)
        if batch % 4 == 3:
            assert found(table.read(spark)) == sorted(best.values())
            for day in ("2024-03-01", "2024-03-04"):
                assert found(table.read_partition(spark, day)) == sorted(r for r in best.values() if r[1] == day)
    table.compact(spark)
    assert found(table.read(spark)) == sorted(best.values()) and table.stored_rows(spark).count() == len(best)
    files = table.files(spark).collect()
    assert len(files) == len({r.date for r in files})
    assert table.compact(spark) == [] and table.files(spark).collect() == files
    assert block_other_days(str(tmp_path / "orders"), "2024-03-02")
    assert found(table.read_partition(spark, "2024-03-02")) == sorted(r for r in best.values() if r[1] == "2024-03-02")


def test_compaction_leaves_other_dates_alone(spark, tmp_path):
    table = dau_table(str(tmp_path / "dau"))
    table.write_backfill(rows(spark, ("a", "2024-03-01", 5), ("b", "2024-03-02", 6)))
    old = {r.date: r.file for r in table.files(spark).collect()}
    table.write_batch(rows(spark, ("a", "2024-03-02", 3), ("b", "2024-03-02", 2)), 0)
    assert table.compact(spark) == ["2024-03-02"]
    new = {r.date: r.file for r in table.files(spark).collect()}
    assert new["2024-03-01"] == old["2024-03-01"] and new["2024-03-02"] != old["2024-03-02"]
    assert sorted((r.mid, r.log_date, r.ts) for r in table.read(spark).collect()) == [("a", "2024-03-01", 5), ("a", "2024-03-02", 3), ("b", "2024-03-02", 2)]


@pytest.mark.parametrize("step", ["rebuild", "compact"])
def test_batches_written_meanwhile_and_stops_midway(spark, tmp_path, monkeypatch, step):
    table = dau_table(str(tmp_path / "dau"))
    table.write_batch(rows(spark, ("a", "2024-03-01", 5)), 0)
    replace, publish = KeyedTable._replace, KeyedTable._publish

    def stopped(self, spark, number, parts):
        if number % 2 == 0:  # the new rows are written, but not yet named
            raise KeyboardInterrupt
        return publish(self, spark, number, parts)

    def run():
        return table.write_backfill(rows(spark, ("b", "2024-03-01", 7))) if step == "rebuild" else table.compact(spark)

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            run()
    assert [r.mid for r in table.read(spark).collect()] == ["a"]

    def busy(self, spark, version, new, dates):
        table.write_batch(rows(spark, ("c", "2024-03-01", 9)), 1)
        replace(self, spark, version, new, dates)

    monkeypatch.setattr(KeyedTable, "_replace", busy)
    run()
    assert sorted(r.mid for r in table.read(spark).collect()) == (["b", "c"] if step == "rebuild" else ["a", "c"])


def test_rebuild_without_rows_and_deleted_keys(spark, tmp_path):
    users = user_table(str(tmp_path / "users"))
    assert users.read(spark).collect() == [] and users.compact(spark) == []
    names = [f.name for f in users.schema.fields]
    def user(entry, gone):
        row = {n: None for n in names} | {"id": "7", "entry_id": entry, "row_index": 1, "is_deleted": gone, "id_bucket": 3}
        return spark.createDataFrame([tuple(row[n] for n in names)], users.schema)

    users.write_batch(user(2, True), 0)
    users.compact(spark)
    users.write_batch(user(1, False), 1)  # an older row that comes late
    assert users.read(spark).collect() == []
    users.write_batch(user(3, False), 2)
    assert [r.id for r in users.read(spark).collect()] == ["7"]
    users.write_backfill(user(3, False).limit(0))
    assert users.read(spark).collect() == []
