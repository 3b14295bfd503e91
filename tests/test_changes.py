"""Jobs that keep stored results up to date: refreshed reports, alerts over several batches, and writers at the same
time. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from datedim.plans import ledger_calendars, ledger_periods, meter_report
from datedim.plans.meter_report import read_changes, read_report, refresh_report
from datedim.sources import store
from datedim.sources.tables import LEDGER_SCHEMA, METER_SCHEMA, SchemaMismatch, read_declared
from datedim.streaming import upsert
from datedim.streaming.meter_alerts import apply_batch, read_alerts, silent_meter_alerts
from datedim.streaming.upsert import read_current_readings, upsert_by_key, upsert_readings
from pyspark.sql import functions as F
from tests.compare import duckdb_rows


def deliveries(spark, *rows):
    """Rows of (meter, date key, value, arrival)."""
    return spark.createDataFrame([(m, k, v, "kWh", "ok", dt.datetime.fromisoformat(at)) for m, k, v, at in rows], METER_SCHEMA)


def report(spark, table):
    return {r["yyyymm"]: (r["readings"], r["meters"], float(r["total_value"]), float(r["total_change"])) for r in read_report(spark, table).collect()}


def test_report_follows_changes(spark, scratch):
    readings, table = f"{scratch}/readings", f"{scratch}/report"
    upsert_readings(spark, deliveries(spark, (1, 20240105, 2.0, "2024-01-06"), (2, 20240105, 3.0, "2024-01-06"), (2, 20240201, 4.0, "2024-02-02")), readings)
    refresh_report(spark, readings, table)
    assert report(spark, table) == {202401: (2, 2, 5.0, 0.0), 202402: (1, 1, 4.0, 0.0)}
    late = deliveries(spark, (1, 20240105, 2.5, "2024-03-01"), (1, 20240106, 1.0, "2024-03-01"), (2, 20240105, None, "2024-03-01"),
                      (2, 20240201, None, "2024-03-01"), (3, 20240301, 7.0, "2024-03-02"))
    for _ in range(2):  # the same changes again leave the report as it is
        upsert_readings(spark, late, readings)
        refresh_report(spark, readings, table)
        assert report(spark, table) == {202401: (2, 1, 3.5, -1.5), 202403: (1, 1, 7.0, 7.0)}
    assert read_changes(spark, table).count() == 0


def test_changes_are_stored(spark, small):
    meter_report.refresh_meter_report(spark, small)
    before, after = deliveries(spark, (1, 20240105, 2.0, "2024-01-06")), deliveries(spark, (1, 20240105, 3.0, "2024-01-07"))
    dated = lambda df: df.withColumn("reading_date", F.lit("2024-01-05").cast("date"))
    assert {(float(r["value"]), r["sign"]) for r in meter_report.changed_readings(dated(before), dated(after)).collect()} == {(2.0, -1), (3.0, 1)}


def test_alerts_do_not_depend_on_batches(spark, small, scratch):
    expected = sorted(silent_meter_alerts(spark, small).collect())
    rows = spark.read.parquet(f"{small}/meter_readings.parquet")
    cuts = ["1900-01-01", "2023-03-01", "2023-09-15", "2024-06-30", "2100-01-01"]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        batch = rows.where(F.col("received_at") >= a).where(F.col("received_at") < b)
        for _ in range(2):  # the second time, as after a restart
            apply_batch(batch, i, scratch)
    assert expected and sorted(read_alerts(spark, scratch).collect()) == expected


def test_alert_comes_without_waiting_for_the_meter(spark, scratch):
    apply_batch(deliveries(spark, (1, 20240112, 1.0, "2024-01-12 08:00:00"), (1, 20240112, 1.0, "2024-01-12 09:00:00")), 0, scratch)
    apply_batch(deliveries(spark, (2, 20240118, 1.0, "2024-01-18")), 1, scratch)
    assert read_alerts(spark, scratch).count() == 0
    apply_batch(deliveries(spark, (2, None, None, "2024-01-19")), 2, scratch)
    assert [tuple(r) for r in read_alerts(spark, scratch).collect()] == [(1, dt.datetime(2024, 1, 12, 9), dt.date(2024, 1, 18))]


def test_two_writers_lose_nothing(spark, scratch, monkeypatch):
    """A second writer commits while the first one is merging."""
    table, merge, others = f"{scratch}/readings", upsert.merge_latest, [deliveries(spark, (2, 20240105, 3.0, "2024-01-06"))]

    def interrupted(history):
        if others:
            upsert_readings(spark, others.pop(), table)
        return merge(history)

    monkeypatch.setattr(upsert, "merge_latest", interrupted)
    upsert_readings(spark, deliveries(spark, (1, 20240105, 2.0, "2024-01-06")), table)
    assert {r["series_id"] for r in read_current_readings(spark, table).collect()} == {1, 2}

    totals, write, waiting = f"{scratch}/totals", store.write_table, [1]

    def overtaken(*args, **more):
        if waiting:
            waiting.pop()
            upsert_by_key(spark, spark.createDataFrame([(2, 20)], "k int, v int"), totals, ["k"])
        return write(*args, **more)

    monkeypatch.setattr(store, "write_table", overtaken)
    upsert_by_key(spark, spark.createDataFrame([(1, 10)], "k int, v int"), totals, ["k"])
    assert {tuple(r) for r in store.read_table(spark, totals).collect()} == {(1, 10), (2, 20)}


@pytest.mark.parametrize("change", [lambda df: df.drop("amount"), lambda df: df.withColumn("entry_id", F.lit(1))])
def test_one_wrong_file_among_several_fails(spark, small, scratch, change):
    right = spark.read.parquet(f"{small}/ledger_entries.parquet").limit(20)
    right.coalesce(1).write.parquet(f"{scratch}/files")
    change(right).coalesce(1).write.mode("append").parquet(f"{scratch}/files")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, f"{scratch}/files", LEDGER_SCHEMA, every_file=True)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_calendar_in_force(spark, request, which):
    root = request.getfixturevalue(which)
    found = ledger_calendars.ledger_calendar_in_force(spark, root).cache()
    _, expected = duckdb_rows(ledger_calendars.CALENDAR_OF_ENTRY_SQL, root)
    chosen = sorted((tuple(r) for r in found.select("entry_id", "posting_date", "config_id").collect()), key=repr)
    assert chosen == sorted(expected, key=repr)
    from datedim.plans.calendar_jobs import build_calendars_from_configs
    days = build_calendars_from_configs(spark, root).select("config_id", F.col("calendar_date").alias("posting_date"),
                                                            F.col("business_day_of_month").alias("b"), F.col("holiday_name").alias("h"))
    joined = found.join(days, ["config_id", "posting_date"], "left")
    wrong = ~(F.col("b").eqNullSafe(F.col("business_day_of_month")) & F.col("h").eqNullSafe(F.col("holiday_name"))
              & F.when(F.col("config_id").isNotNull(), F.col("b").isNotNull()).eqNullSafe(F.col("is_business_day")))
    assert joined.where(wrong).count() == 0 and found.where("is_business_day").count() > 0


def test_late_entries_are_listed(spark, small):
    totals = ledger_periods.close_ledger_months(spark, small)
    late = ledger_periods.late_entries(spark, small)
    assert late.count() == totals.agg(F.sum("late_entries")).first()[0] > 0
    assert late.where("posting_month >= yyyymm").count() == 0


def test_forecast_beats_the_year_before_and_ignores_later_entries(spark, small, scratch):
    from datedim.plans.ledger_forecast import daily_volumes, forecast_daily_ledger_volume, forecast_error, learn_volumes
    found = {r["forecast_date"]: r["expected_entries"] for r in forecast_daily_ledger_volume(spark, small).collect()}
    error = forecast_error(spark, small).first()
    assert len(found) == 365 and min(found.values()) >= 0 and error["forecast"] <= 0.7 * error["year_before"]
    entries = spark.read.parquet(f"{small}/ledger_entries.parquet")
    entries.where("posting_date <= '2024-12-31'").write.parquet(f"{scratch}/ledger_entries.parquet")
    earlier = {r["forecast_date"]: r["expected_entries"] for r in forecast_daily_ledger_volume(spark, scratch).collect()}
    assert earlier == pytest.approx(found)
    assert learn_volumes(daily_volumes(entries.limit(0), dt.date(2024, 1, 1), dt.date(2024, 1, 31))).count() > 0
