"""Streams over folders that receive files over time: the stored table after each run
equals the batch result over every file so far, one file per micro-batch or all at
once, and a restart from the checkpoint neither loses nor double counts rows. All
rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from datedim.sources import store
from datedim.sources.tables import EVENTS_SCHEMA, LEDGER_SCHEMA, METER_SCHEMA
from datedim.streaming.jobs import (
    run_events_daily_business_counts, run_ledger_monthly_totals, run_merge_meter_readings,
)
from datedim.streaming.upsert import read_current_readings, read_reading_quarantine

D = dt.date
TS = dt.datetime


def drop_file(spark, rows, schema, folder, name):
    """Write one Parquet file into the source folder, as a producer would."""
    tmp = os.path.join(folder + "-staging", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def event(i, ts, value):
    return (i, ts, i % 3, "click", value, None)


def daily(spark, table):
    return {r["event_date"]: (r["events"], r["total_value"], r["is_business_day"], r["holiday_name"])
            for r in store.read_table(spark, table).collect()}


def test_events_stream_restart_matches_batch(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, p) for p in ("events", "table", "ckpt"))
    drop_file(spark, [event(1, TS(2024, 1, 1, 8), 1.0), event(2, TS(2024, 1, 2, 9), None)], EVENTS_SCHEMA, src, "a")
    drop_file(spark, [event(3, TS(2024, 1, 2, 23, 59), 2.5), event(3, TS(2024, 1, 2, 23, 59), 2.5),
                      event(4, None, 9.0)], EVENTS_SCHEMA, src, "b")
    run_events_daily_business_counts(spark, src, table, ckpt, max_files=1)
    assert daily(spark, table) == {D(2024, 1, 1): (1, 1.0, False, "New Year's Day"),
                                   D(2024, 1, 2): (3, 5.0, True, None)}
    # New data arrives; the restarted stream resumes from its checkpoint.
    drop_file(spark, [event(5, TS(2024, 1, 2, 10), 1.0), event(6, TS(2024, 1, 13, 10), None)], EVENTS_SCHEMA, src, "c")
    run_events_daily_business_counts(spark, src, table, ckpt)
    run_events_daily_business_counts(spark, src, table, ckpt)
    assert daily(spark, table) == {D(2024, 1, 1): (1, 1.0, False, "New Year's Day"),
                                   D(2024, 1, 2): (4, 6.0, True, None),
                                   D(2024, 1, 13): (1, None, False, None)}


def ledger_row(entry_id, posting, booked, amount, currency):
    return (entry_id, 7, posting, None, booked, amount, currency, "debit", None, 1)


def test_ledger_stream_counts_repeats_once_and_late_rows(spark, scratch):
    from decimal import Decimal as Dec
    src, table, ckpt = (os.path.join(scratch, p) for p in ("ledger", "table", "ckpt"))
    drop_file(spark, [ledger_row(1, D(2024, 1, 31), TS(2024, 1, 31, 9), Dec("10.00"), "USD"),
                      ledger_row(2, D(2024, 1, 31), TS(2024, 1, 31, 9), Dec("5.00"), " usd"),
                      ledger_row(3, None, TS(2024, 1, 31, 9), Dec("1.00"), "USD"),
                      ledger_row(4, D(9999, 12, 31), TS(2024, 1, 31, 9), Dec("1.00"), "USD")], LEDGER_SCHEMA, src, "a")
    run_ledger_monthly_totals(spark, src, table, ckpt)
    # A re-delivered batch and an entry booked months late, for January.
    drop_file(spark, [ledger_row(1, D(2024, 1, 31), TS(2024, 1, 31, 9), Dec("10.00"), "USD"),
                      ledger_row(5, D(2024, 1, 15), TS(2024, 4, 2, 9), Dec("-2.50"), None)], LEDGER_SCHEMA, src, "b")
    run_ledger_monthly_totals(spark, src, table, ckpt)
    got = {(r["yyyymm"], r["currency"]): (r["entries"], r["total_amount"])
           for r in store.read_table(spark, table).collect()}
    assert got == {(202401, "USD"): (2, Dec("15.00")), (202401, None): (1, Dec("-2.50"))}


def test_meter_stream_applies_corrections(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, p) for p in ("meter", "table", "ckpt"))
    drop_file(spark, [(1, 20240105, 1.0, "kWh", "ok", TS(2024, 1, 6)), (1, 20240230, 1.0, "kWh", "ok", TS(2024, 1, 6))],
              METER_SCHEMA, src, "a")
    drop_file(spark, [(1, 20240105, 1.0, "kWh", "ok", TS(2024, 1, 6))], METER_SCHEMA, src, "b")
    drop_file(spark, [(1, 20240105, 4.0, "kWh", "corrected", TS(2024, 1, 9))], METER_SCHEMA, src, "c")
    run_merge_meter_readings(spark, src, table, ckpt, max_files=1)
    run_merge_meter_readings(spark, src, table, ckpt)
    rows = [tuple(r) for r in read_current_readings(spark, table).collect()]
    assert rows == [(1, D(2024, 1, 5), 4.0, "kWh", "corrected", TS(2024, 1, 9), 2)]
    assert read_reading_quarantine(spark, table).where(F.col("reason") == "invalid_date_key").count() == 1
