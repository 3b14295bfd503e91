"""Tables published under a name: descriptions, replacement as a whole, and what stays after a failure."""

from __future__ import annotations

import uuid

import pytest
from datedim.operators.dimension import CALENDAR_COLUMN_NAMES, CalendarSpec, build_calendar, correct_holidays
from datedim.sources import calendar_store
from datedim.sources.calendar_store import publish_calendar
from datedim.sources.catalog import publish_by_key, publish_folder


@pytest.fixture()
def name() -> str:
    return f"published_{uuid.uuid4().hex[:8]}"


def test_described_and_replaced(spark, scratch, name):
    publish_calendar(spark, CalendarSpec("2020-01-01", "2020-12-31"), scratch, name)
    reader = spark.table(name)
    described = {r["col_name"]: r["comment"] for r in spark.sql(f"DESCRIBE {name}").collect()}
    assert list(described) == CALENDAR_COLUMN_NAMES and all(described.values())
    extended = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    assert extended["Comment"]
    publish_calendar(spark, CalendarSpec("2021-01-01", "2022-12-31"), scratch, name)
    assert spark.table(name).count() == spark.sql(f"SELECT * FROM {name}").count() == 730
    assert reader.count() == 366  # a query that was planned before still finds its rows


def test_failed_build_keeps_the_earlier_table(spark, scratch, name, monkeypatch):
    publish_calendar(spark, CalendarSpec("2020-01-01", "2020-12-31"), scratch, name)
    twice = lambda session, spec: (cal := build_calendar(session, spec)).unionByName(cal)
    monkeypatch.setattr(calendar_store, "build_calendar", twice)
    with pytest.raises(ValueError):
        publish_calendar(spark, CalendarSpec("2021-01-01", "2021-12-31"), scratch, name)
    assert spark.table(name).count() == 366


def test_other_tables_are_not_replaced(spark, scratch, name):
    other = spark.range(3)
    other.write.parquet(f"{scratch}/other")
    publish_folder(spark, name, f"{scratch}/other", other.schema, "Three numbers.")
    with pytest.raises(ValueError):
        publish_calendar(spark, CalendarSpec("2020-01-01", "2020-12-31"), scratch, name)
    assert spark.table(name).count() == 3


def test_tables_by_key_are_replaced_and_may_change_their_layout(spark, scratch, name):
    for rows, buckets in ((10, 4), (20, 4), (30, 2)):
        publish_by_key(spark, spark.range(rows).selectExpr("id AS k", "id % 3 AS v"), name, "k", scratch, buckets)
        assert spark.table(name).count() == rows
        found = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
        assert found["Num Buckets"] == str(buckets)
    assert [r["tableName"] for r in spark.sql(f"SHOW TABLES LIKE '{name}*'").collect()] == [name]


@pytest.fixture(scope="module")
def one_year(spark):
    return build_calendar(spark, CalendarSpec("2024-01-01", "2024-12-31")).cache()


def corrections(spark, *rows):
    return spark.createDataFrame(list(rows), "calendar_date string, holiday_name string")


def test_corrections_move_counters_and_bounds(spark, one_year):
    # Made-up holidays: the first business day of May becomes one, New Year's Day is cancelled.
    listed = corrections(spark, ("2024-05-01", "May Day"), ("2024-01-01", None), (None, "x"), (None, "y"), ("1999-01-01", "z"), ("1999-01-01", "z"))
    rows = {str(r["calendar_date"]): r for r in correct_holidays(one_year, listed).collect()}
    before = {str(r["calendar_date"]): r for r in one_year.collect()}
    assert len(rows) == 366
    assert rows["2024-05-01"]["is_holiday"] and rows["2024-05-01"]["business_day_of_month"] is None
    assert str(rows["2024-05-20"]["first_business_day_of_month"]) == "2024-05-02"
    assert rows["2024-05-20"]["business_days_in_month"] == before["2024-05-20"]["business_days_in_month"] - 1
    assert not rows["2024-01-01"]["is_holiday"] and str(rows["2024-12-31"]["first_business_day_of_year"]) == "2024-01-01"
    untouched = ("holiday_name", "business_days_in_month", "first_business_day_of_quarter")
    assert all(rows["2024-07-04"][c] == before["2024-07-04"][c] for c in untouched)


def test_no_corrections_change_nothing(spark, one_year):
    assert sorted(correct_holidays(one_year, corrections(spark)).collect()) == sorted(one_year.collect())


def test_repeated_correction_fails_first(spark, one_year):
    with pytest.raises(ValueError, match="2024-05-01"):
        correct_holidays(one_year, corrections(spark, ("2024-05-01", "a"), ("2024-05-01", "a")))
