"""Stored tables: atomic commits, restart after a failed run, schema catalog, declared
input schemas, and the idempotent meter upsert. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from datedim.operators.dimension import CalendarSpec, build_calendar, calendar_schema
from datedim.sources import store
from datedim.sources.calendar_store import build_and_store, read_calendar, schema_catalog, with_descriptions
from datedim.sources.tables import LEDGER_SCHEMA, METER_SCHEMA, SchemaMismatch, read_declared
from datedim.streaming.upsert import (
    read_current_readings, read_reading_history, read_reading_quarantine, upsert_readings,
)

D = dt.date
TS = dt.datetime


def test_uncommitted_version_is_invisible(spark, scratch):
    path = os.path.join(scratch, "t")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    store.write_table(spark, first, path)
    store.write_version(spark.createDataFrame([(9,)], "x int"), path)   # a run that died before its commit
    assert sorted(r["x"] for r in store.read_table(spark, path).collect()) == [1, 2]
    store.write_table(spark, spark.createDataFrame([(3,)], "x int"), path)
    assert [r["x"] for r in store.read_table(spark, path).collect()] == [3]


def test_missing_table_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        store.read_table(spark, os.path.join(scratch, "none"))


def test_calendar_rebuild_after_failed_and_stale_runs(spark, scratch):
    path = os.path.join(scratch, "calendar")
    stale = build_calendar(spark, CalendarSpec("1990-01-01", "1990-01-31"))
    store.write_table(spark, with_descriptions(stale.unionByName(stale)), path, schema=calendar_schema())
    store.write_version(with_descriptions(build_calendar(spark, CalendarSpec("1900-01-01", "1910-12-31"))), path)
    for _ in range(2):
        build_and_store(spark, CalendarSpec(), path)
        cal = read_calendar(spark, path)
        assert cal.count() == 73049
        assert cal.select("calendar_date").distinct().count() == 73049


def test_failing_checks_do_not_commit(spark, scratch):
    path = os.path.join(scratch, "calendar")
    build_and_store(spark, CalendarSpec("2024-01-01", "2024-12-31"), path)
    before = store.latest_commit(spark, path)["version"]
    bad = build_calendar(spark, CalendarSpec("2024-01-01", "2024-12-31"))
    bad = bad.unionByName(bad.limit(1))
    from datedim.sources.calendar_store import write_calendar
    with pytest.raises(ValueError):
        write_calendar(spark, bad, path)
    assert store.latest_commit(spark, path)["version"] == before
    assert read_calendar(spark, path).count() == 366


def test_read_range_and_catalog(spark, scratch):
    path = os.path.join(scratch, "calendar")
    build_and_store(spark, CalendarSpec(), path)
    assert read_calendar(spark, path, "2024-01-01", "2024-12-31").count() == 366
    assert read_calendar(spark, path, "2150-01-01", "2160-01-01").count() == 0
    assert read_calendar(spark, path, None, "1900-01-31").count() == 31
    first = read_calendar(spark, path).orderBy("calendar_date").first()
    assert first["calendar_date"] == D(1900, 1, 1)
    cat = schema_catalog(spark, path).orderBy("ordinal").collect()
    assert len(cat) == 29 and all(r["has_description"] for r in cat)
    assert [r["column_name"] for r in cat if r["nullable"]] == ["business_day_of_month", "holiday_name"]
    assert cat[4]["data_type"] == "smallint" and cat[12]["data_type"] == "int"
    files = [f for f in os.listdir(os.path.join(path, store.latest_commit(spark, path)["version"]))
             if f.endswith(".parquet")]
    assert len(files) == 1


def test_declared_schema_mismatch_fails(spark, scratch):
    path = os.path.join(scratch, "ledger")
    rows = [(1, 2, D(2024, 1, 2), None, TS(2024, 1, 2), "12.50", "USD", "debit", None, 7)]
    wrong = "entry_id long, account_id long, posting_date date, value_date date, booked_at timestamp_ntz, " \
            "amount string, currency string, entry_kind string, memo string, batch_id long"
    spark.createDataFrame(rows, wrong).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="amount"):
        read_declared(spark, path, LEDGER_SCHEMA)


def readings(spark, rows):
    return spark.createDataFrame(rows, METER_SCHEMA)


def test_meter_upsert_rewrites_only_touched_months(spark, scratch):
    path = os.path.join(scratch, "m")
    upsert_readings(spark, readings(spark, [(1, 20240105, 1.0, "kWh", "ok", TS(2024, 1, 6)),
                                            (1, 20240205, 2.0, "kWh", "ok", TS(2024, 2, 6))]), path)
    first = store.latest_commit(spark, path)["months"]
    january = os.path.join(path, first["202401"], "current", "reading_month=202401")
    before = sorted(os.listdir(january))
    upsert_readings(spark, readings(spark, [(1, 20240206, 3.0, "kWh", "ok", TS(2024, 2, 7))]), path)
    assert sorted(os.listdir(january)) == before
    second = store.latest_commit(spark, path)["months"]
    assert second["202401"] == first["202401"] and second["202402"] != first["202402"]
    assert os.listdir(os.path.join(path, second["202402"], "current")) != []
    assert not os.path.exists(os.path.join(path, second["202402"], "current", "reading_month=202401"))
    assert read_current_readings(spark, path).count() == 3


def test_meter_upsert_incremental_equals_one_shot_and_is_idempotent(spark, scratch):
    batch1 = [(1, 20240105, 1.0, "kWh", "ok", TS(2024, 1, 6)), (1, 20240106, 2.0, "kWh", "ok", TS(2024, 1, 7)),
              (2, 20240105, 5.0, "m3", "ok", TS(2024, 1, 6)), (2, 0, 1.0, "m3", "ok", TS(2024, 1, 6))]
    batch2 = [(1, 20240105, 1.5, "kWh", "corrected", TS(2024, 1, 10)),
              (1, 20240106, 2.0, "kWh", "ok", TS(2024, 1, 7)),          # repeat of an earlier delivery
              (2, 20240107, None, "m3", "estimated", TS(2024, 1, 8))]
    inc, once = os.path.join(scratch, "inc"), os.path.join(scratch, "once")
    upsert_readings(spark, readings(spark, batch1), inc)
    upsert_readings(spark, readings(spark, batch2), inc)
    upsert_readings(spark, readings(spark, batch2), inc)
    upsert_readings(spark, readings(spark, batch1 + batch2), once)

    def content(path):
        return sorted(tuple(r) for r in read_current_readings(spark, path).collect())

    assert content(inc) == content(once)
    got = {(r[0], r[1]): r for r in content(inc)}
    assert got[(1, D(2024, 1, 5))][2] == 1.5 and got[(1, D(2024, 1, 5))][6] == 2
    assert got[(1, D(2024, 1, 6))][6] == 1
    assert read_reading_quarantine(spark, inc).count() == 1


def test_meter_upsert_conflict_with_history_fails(spark, scratch):
    path = os.path.join(scratch, "m")
    upsert_readings(spark, readings(spark, [(1, 20240105, 1.0, "kWh", "ok", TS(2024, 1, 6))]), path)
    with pytest.raises(Exception, match="conflicting"):
        upsert_readings(spark, readings(spark, [(1, 20240105, 9.0, "kWh", "ok", TS(2024, 1, 6))]), path)
    assert [r["reading_value"] for r in read_current_readings(spark, path).collect()] == [1.0]
    assert read_reading_history(spark, path).count() == 1


def test_partitioned_write_reads_back(spark, scratch):
    path = os.path.join(scratch, "p")
    df = spark.createDataFrame([(1, 202401), (2, 202402)], "x int, yyyymm int")
    store.write_table(spark, df, path, partition_by=["yyyymm"])
    assert sorted(tuple(r) for r in store.read_table(spark, path).collect()) == [(1, 202401), (2, 202402)]
    assert store.read_table(spark, path).where(F.col("yyyymm") == 202402).count() == 1
