"""Stored tables after failed writes, reruns with changed input, late clocks and other writers."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest

from datedim.functions import dates as D
from datedim.plans.ledger_jobs import ledger_enriched_export
from datedim.sources import store
from datedim.sources.tables import LEDGER_SCHEMA, METER_SCHEMA
from datedim.streaming import upsert
from datedim.streaming.jobs import stream_path


def readings(spark, rows):
    return spark.createDataFrame([(s, k, v, "kWh", "ok", dt.datetime(2024, 3, at)) for s, k, v, at in rows], METER_SCHEMA)


def current(spark, path):
    return sorted((r.series_id, r.reading_date.isoformat(), r.reading_value) for r in upsert.read_current_readings(spark, path).collect())


@pytest.mark.parametrize("step", [0, 1, 2])
def test_an_upsert_that_stops_anywhere_can_be_replayed(spark, scratch, monkeypatch, step):
    upsert.upsert_readings(spark, readings(spark, [(1, 20240105, 1.0, 1), (2, 20240106, 2.0, 1), (1, 20240205, 3.0, 1)]), scratch)
    before, batch = current(spark, scratch), readings(spark, [(1, 20240105, 9.0, 2)])
    calls = []

    def stopping(real):
        def run(*args):
            calls.append(0)
            if len(calls) > step:
                raise RuntimeError("stopped")
            return real(*args)
        return run

    with monkeypatch.context() as patch:
        patch.setattr(upsert, "_write_months", stopping(upsert._write_months))
        patch.setattr(store, "publish", stopping(store.publish))
        with pytest.raises(RuntimeError):
            upsert.upsert_readings(spark, batch, scratch)
    assert current(spark, scratch) == before
    upsert.upsert_readings(spark, batch, scratch)
    assert current(spark, scratch) == [(1, "2024-01-05", 9.0), (1, "2024-02-05", 3.0), (2, "2024-01-06", 2.0)]


def test_a_first_batch_without_valid_keys(spark, scratch):
    upsert.upsert_readings(spark, readings(spark, [(1, 20230229, 1.0, 1), (1, None, 1.0, 1)]), scratch)
    assert current(spark, scratch) == []
    upsert.upsert_readings(spark, readings(spark, [(1, 20240105, 1.0, 1)]), scratch)
    assert current(spark, scratch) == [(1, "2024-01-05", 1.0)]
    assert upsert.read_reading_quarantine(spark, scratch).count() == 2


def test_commits_do_not_depend_on_clocks_or_unfinished_records(spark, scratch, monkeypatch):
    store.write_table(spark, spark.range(1), scratch)
    monkeypatch.setattr(store, "new_version_id", lambda: "v-19990101T000000000000-early")
    store.write_table(spark, spark.range(2), scratch)
    assert store.read_table(spark, scratch).count() == 2
    for name in ("000000000003.claim", "000000000003.draft"):  # a writer that stopped half way
        open(os.path.join(scratch, "_commits", name), "w").close()
    assert store.read_table(spark, scratch).count() == 2
    monkeypatch.undo()
    store.write_table(spark, spark.range(4), scratch)
    assert store.read_table(spark, scratch).count() == 4


def test_an_exported_entry_that_changes_month_appears_once(spark, scratch):
    def export(day):
        row = (1, 1, day, None, dt.datetime(2024, 1, 1), Decimal(1), "USD", "fee", None, 1)
        spark.createDataFrame([row], LEDGER_SCHEMA).write.mode("overwrite").parquet(f"{scratch}/ledger_entries.parquet")
        return [r.yyyymm for r in ledger_enriched_export(spark, scratch).collect()]

    assert export(dt.date(2024, 1, 10)) == [202401]
    assert export(dt.date(2024, 2, 10)) == [202402]
    assert export(None) == []


def test_streams_leave_neighbouring_files_alone(spark, scratch, small):
    for name in ("events.parquet", "events.parquet.bak"):
        shutil.copy(f"{small}/events.parquet", f"{scratch}/{name}")
    one = spark.read.parquet(f"{small}/events.parquet").count()
    assert spark.read.parquet(stream_path(scratch, "events")).count() == one


def test_the_last_evening_is_in_range_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [(dt.datetime(2099, 12, 31, 20),), (dt.datetime(1900, 1, 1),), (dt.datetime(2100, 1, 1),)]
    frame = spark.createDataFrame(rows, "ts timestamp_ntz")
    try:
        for other in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert frame.where(D.timestamp_in_range("ts")).count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
