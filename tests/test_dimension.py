"""The date dimension against the Python oracle, at edge dates, under other masks and
week schemes, and built for several requests at once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from datedim.functions import holidays as H
from datedim.operators.dimension import CALENDAR_COLUMN_NAMES, CalendarSpec, build_calendar, build_calendars
from tests.calendar_oracle import calendar_rows

D = dt.date


@pytest.fixture(scope="module")
def full(spark):
    return {r["calendar_date"]: r.asDict() for r in build_calendar(spark).collect()}


def test_whole_range_matches_oracle(full):
    expected = calendar_rows(D(1900, 1, 1), D(2099, 12, 31))
    assert len(full) == len(expected) == 73049
    bad = [(d, c, full[d][c], expected[d][c]) for d in expected for c in CALENDAR_COLUMN_NAMES
           if full[d][c] != expected[d][c]]
    assert bad == [], bad[:10]


def test_whole_range_totals(full):
    rows = list(full.values())
    assert sum(r["is_weekend"] for r in rows) == 20870
    assert sum(r["is_leap_year"] for r in rows) == 17934
    assert sum(r["is_holiday"] for r in rows) == 2226
    assert sum(r["is_holiday"] and r["is_weekend"] for r in rows) == 226
    assert sum(r["business_day_of_month"] is not None for r in rows) == 50179
    assert sum(r["business_day_of_month"] or 0 for r in rows) == 551294
    assert {r["business_days_in_month"] for r in rows} == set(range(18, 24))
    assert sorted(d.year for d, r in full.items() if r["week"] == 54) == [1916, 1944, 1972, 2000, 2028, 2056, 2084]


EDGES = [
    # date, day_of_week, week, business_day_of_month, business_days_in_month, holiday_name
    (D(1900, 1, 1), 2, 1, None, 21, "New Year's Day"),
    (D(1900, 2, 28), 4, 9, 19, 19, None),
    (D(1999, 12, 31), 6, 53, None, 21, "New Year's Day"),
    (D(2000, 1, 1), 7, 1, None, 20, "New Year's Day"),
    (D(2000, 2, 29), 3, 10, 20, 20, None),
    (D(2000, 12, 31), 1, 54, None, 20, None),
    (D(2020, 7, 3), 6, 27, None, 22, "Independence Day"),
    (D(2021, 7, 5), 2, 28, None, 21, "Independence Day"),
    (D(2021, 12, 24), 6, 52, None, 21, "Christmas"),
    (D(2021, 12, 31), 6, 53, None, 21, "New Year's Day"),
    (D(2022, 12, 26), 2, 53, None, 21, "Christmas"),
    (D(2023, 1, 2), 2, 1, None, 20, "New Year's Day"),
    (D(2023, 11, 10), 6, 45, None, 20, "Veterans Day"),
    (D(2024, 1, 15), 2, 3, None, 21, "Martin Luther King Jr. Day"),
    (D(2024, 1, 16), 3, 3, 10, 21, None),
    (D(2024, 3, 29), 6, 13, 21, 21, None),
    (D(2024, 6, 19), 4, 25, 13, 20, None),
    (D(2024, 7, 4), 5, 27, None, 22, "Independence Day"),
    (D(2024, 11, 28), 5, 48, None, 19, "Thanksgiving Day"),
    (D(2024, 11, 29), 6, 48, 19, 19, None),
    (D(2099, 12, 31), 5, 53, 22, 22, None),
]


@pytest.mark.parametrize("date,dow,week,bd,bdm,name", EDGES)
def test_edge_dates(full, date, dow, week, bd, bdm, name):
    r = full[date]
    assert (r["day_of_week"], r["week"], r["business_day_of_month"], r["business_days_in_month"],
            r["holiday_name"]) == (dow, week, bd, bdm, name)
    assert r["is_holiday"] == (name is not None)


def test_period_closing_dates(full):
    assert full[D(2021, 12, 1)]["last_business_day_of_year"] == D(2021, 12, 30)
    assert full[D(2021, 12, 1)]["last_business_day_of_month"] == D(2021, 12, 30)
    assert full[D(2021, 10, 1)]["last_business_day_of_quarter"] == D(2021, 12, 30)
    assert full[D(2023, 6, 1)]["first_business_day_of_year"] == D(2023, 1, 3)
    per_month_2024 = [full[D(2024, m, 1)]["business_days_in_month"] for m in range(1, 13)]
    assert per_month_2024 == [21, 20, 21, 22, 22, 20, 22, 22, 20, 22, 19, 21]


def test_invariants(full):
    dates = sorted(full)
    assert all((b - a).days == 1 for a, b in zip(dates, dates[1:]))
    keys = [full[d]["yyyymmdd"] for d in dates]
    assert keys == sorted(keys) and len(set(keys)) == len(keys)
    months: dict = {}
    for d in dates:
        r = full[d]
        assert (r["business_day_of_month"] is None) == (r["is_weekend"] or r["is_holiday"])
        for p in ("month", "quarter", "year"):
            assert (r[f"first_day_of_{p}"] <= r[f"first_business_day_of_{p}"]
                    <= r[f"last_business_day_of_{p}"] <= r[f"last_day_of_{p}"])
        if r["business_day_of_month"] is not None:
            months.setdefault(r["yyyymm"], []).append(r["business_day_of_month"])
    for yyyymm, numbers in months.items():
        assert numbers == list(range(1, len(numbers) + 1))


def test_partial_range_equals_slice_of_full(spark, full):
    part = build_calendar(spark, CalendarSpec("2024-01-16", "2024-01-20")).collect()
    assert [r["calendar_date"] for r in part] == [D(2024, 1, 16) + dt.timedelta(days=i) for i in range(5)]
    assert part[0]["business_day_of_month"] == 10 and part[0]["business_days_in_month"] == 21
    for r in part:
        assert r.asDict() == full[r["calendar_date"]]


def test_mask_without_july_4(spark):
    cal = build_calendar(spark, CalendarSpec(mask=H.US_BANK_WITHOUT_JULY_4))
    row = cal.agg(F.count_if("is_holiday"), F.count_if(F.col("is_holiday") & F.col("is_weekend")),
                  F.count("business_day_of_month"), F.sum("business_day_of_month")).first()
    assert tuple(row) == (2026, 169, 50322, 554442)
    july4 = cal.where(F.col("calendar_date") == D(2024, 7, 4)).first()
    assert july4["is_holiday"] is False and july4["holiday_name"] is None and july4["business_day_of_month"] == 4
    expected = calendar_rows(D(2024, 1, 1), D(2024, 12, 31), july_4=False)
    got = {r["calendar_date"]: r.asDict() for r in cal.where(F.col("year") == 2024).collect()}
    assert got == expected


def test_weekend_bits_and_empty_rule_sets(spark):
    all_days = build_calendar(spark, CalendarSpec("2020-01-01", "2020-12-31", mask=0)).collect()
    assert all(r["business_day_of_month"] is not None for r in all_days)
    assert not any(r["is_holiday"] for r in all_days)
    assert all(r["is_weekend"] == (r["calendar_date"].weekday() >= 5) for r in all_days)
    weekends_only = build_calendar(spark, CalendarSpec("2020-01-01", "2020-12-31", mask=3)).collect()
    assert sum(r["business_day_of_month"] is not None for r in weekends_only) == 262
    new_year = build_calendar(spark, CalendarSpec("2021-12-01", "2022-01-31", mask=7)).collect()
    names = {r["calendar_date"]: r["holiday_name"] for r in new_year if r["holiday_name"]}
    # Bit 4 alone: January 1 itself, not the Friday before (bit 8).
    assert names == {D(2022, 1, 1): "New Year's Day"}


def test_iso_scheme(spark):
    cal = {r["calendar_date"]: r for r in build_calendar(spark, CalendarSpec("1999-12-01", "2000-12-31",
                                                                             week_scheme=" ISO ")).collect()}
    assert cal[D(2000, 1, 1)]["week"] == 52 and cal[D(2000, 1, 1)]["day_of_week"] == 6
    assert cal[D(2000, 1, 3)]["week"] == 1 and cal[D(2000, 1, 3)]["day_of_week"] == 1
    assert cal[D(2000, 12, 31)]["week"] == 52 and cal[D(2000, 12, 31)]["day_of_week"] == 7
    assert all(1 <= r["week"] <= 53 for r in cal.values())


@pytest.mark.parametrize("mask", [-1, 4096, 65536, 1 << 40])
def test_unknown_mask_bits_rejected(mask):
    with pytest.raises(ValueError):
        CalendarSpec(mask=mask)


def test_bad_range_and_scheme_rejected():
    with pytest.raises(ValueError):
        CalendarSpec("2025-12-31", "2025-01-01")
    with pytest.raises(ValueError):
        CalendarSpec(week_scheme="fiscal")


def test_many_requests_at_once_equal_single_builds(spark):
    requests = spark.createDataFrame(
        [(1, D(2024, 1, 16), D(2024, 1, 20), 260108287, "us"),
         (2, D(2019, 1, 1), D(2020, 12, 31), 260108287, "iso"),
         (3, D(2020, 1, 1), D(2020, 12, 31), 0, None),
         (4, D(2015, 1, 1), D(2016, 12, 31), 234938371, "US"),
         (5, D(2024, 1, 16), D(2024, 1, 20), 260108287, "us")],
        "config_id long, start_date date, end_date date, holiday_mask long, week_scheme string")
    together = build_calendars(requests)
    for cid, start, end, mask, scheme in [(1, "2024-01-16", "2024-01-20", 260108287, "us"),
                                           (2, "2019-01-01", "2020-12-31", 260108287, "iso"),
                                           (3, "2020-01-01", "2020-12-31", 0, "us"),
                                           (4, "2015-01-01", "2016-12-31", 234938371, "us"),
                                           (5, "2024-01-16", "2024-01-20", 260108287, "us")]:
        single = [r.asDict() for r in build_calendar(spark, CalendarSpec(start, end, mask, scheme)).collect()]
        mine = [{k: v for k, v in r.asDict().items() if k != "config_id"}
                for r in together.where(F.col("config_id") == cid).orderBy("calendar_date").collect()]
        assert mine == sorted(single, key=lambda r: r["calendar_date"])
