"""The DataFrame-level operators agree with the dimension on a date series, and keep
NULL dates as NULL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from datedim.operators import attributes as A
from datedim.operators.dimension import CalendarSpec, build_calendar
from datedim.sources.series import date_range
from tests.calendar_oracle import rule_dates

D = dt.date


def test_operators_agree_with_the_dimension(spark):
    days = date_range(spark, "2019-01-01", "2025-12-31")
    out = days
    for op in (A.add_date_parts, A.add_date_keys, A.add_date_names, A.add_month_bounds, A.add_quarter_bounds,
               A.add_year_bounds, A.add_weekend_flag, A.add_leap_year_flag, A.add_holiday_flag, A.add_holiday_name,
               A.add_week, A.add_day_of_week):
        out = op(out, "calendar_date")
    out = A.add_business_day_number(out)
    out = A.add_business_days_in_month(out)
    for period in ("month", "quarter", "year"):
        out = A.add_business_bounds(out, period)
    cal = build_calendar(spark, CalendarSpec("2019-01-01", "2025-12-31"))
    cols = [c for c in cal.columns]
    assert sorted(tuple(r) for r in out.select(*cols).collect()) == sorted(tuple(r) for r in cal.collect())


def test_nulls_stay_null_and_filter_drops_them(spark):
    df = spark.createDataFrame([(1, None), (2, D(2024, 7, 4)), (3, D(2024, 7, 5)), (4, D(2150, 7, 6))],
                               "id int, d date")
    r = A.add_holiday_name(A.add_holiday_flag(A.add_date_parts(df, "d"), "d"), "d").where("id = 1").first()
    assert r["year"] is None and r["is_holiday"] is None and r["holiday_name"] is None
    assert [x["id"] for x in A.filter_business_days(df, "d").collect()] == [3]


def test_holiday_dates_operator(spark):
    got = sorted(tuple(r) for r in A.holiday_dates(spark, "2015-01-01", "2035-12-31", 234938371).collect())
    want = sorted(r for r in rule_dates(2015, 2035) if r[1] & 234938371)
    assert got == want and len(got) > 0
    assert A.holiday_dates(spark, "2020-01-01", "2020-12-31", 3).count() == 0
    assert A.holiday_dates(spark, "2020-01-01", "2020-12-31").where(F.col("rule_bit") == 128).count() == 1
