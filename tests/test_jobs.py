"""Jobs over the calendar requests whose results are checked against the Python
oracle or against single builds rather than SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from datedim.operators.dimension import CALENDAR_COLUMN_NAMES, CalendarSpec, build_calendar
from datedim.plans import calendar_jobs
from datedim.sources import store
from datedim.sources.workspace import job_output
from tests.calendar_oracle import calendar_rows, rule_dates

D = dt.date


def test_holiday_dates_match_rules_year_by_year(spark, small):
    got = sorted(tuple(r) for r in calendar_jobs.holiday_dates(spark, small).collect())
    assert len(got) == 2226
    assert got == sorted(rule_dates(1900, 2099))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_holiday_dates_by_config(spark, request, which):
    root = request.getfixturevalue(which)
    cfg = calendar_jobs.configs(spark, root)
    valid = {r["config_id"]: r for r in cfg.join(calendar_jobs.invalid_calendar_configs(spark, root), "config_id",
                                                   "left_anti").collect()}
    expected = []
    for cid, r in valid.items():
        for d, bit, name in rule_dates(r["start_date"].year, r["end_date"].year):
            if r["start_date"] <= d <= r["end_date"] and r["holiday_mask"] & bit:
                expected.append((cid, d, bit, name))
    got = [tuple(r) for r in calendar_jobs.holiday_dates_by_config(spark, root).collect()]
    assert sorted(got) == sorted(expected)


def test_mask_difference_matches_oracle(spark, small):
    full = calendar_rows(D(1900, 1, 1), D(2099, 12, 31))
    alt = calendar_rows(D(1900, 1, 1), D(2099, 12, 31), july_4=False)
    expected = {}
    for d in full:
        cols = sorted(c for c in CALENDAR_COLUMN_NAMES if c != "calendar_date" and full[d][c] != alt[d][c])
        if cols:
            expected[d] = cols
    got = {r["calendar_date"]: r["differing_columns"] for r in
           calendar_jobs.calendar_mask_difference(spark, small).collect()}
    assert len(got) == 4490
    assert got == expected


def test_calendars_from_configs_equal_single_builds(spark, small):
    out = calendar_jobs.build_calendars_from_configs(spark, small)
    cfg = {r["config_id"]: r for r in calendar_jobs.configs(spark, small).collect()}
    invalid = {r["config_id"] for r in calendar_jobs.invalid_calendar_configs(spark, small).collect()}
    built = {r["config_id"] for r in out.select("config_id").distinct().collect()}
    assert built == set(cfg) - invalid
    for cid in (1032, 1036, 1046, 1049, 1143, 1162):
        r = cfg[cid]
        spec = CalendarSpec(r["start_date"], r["end_date"], r["holiday_mask"], r["week_scheme"] or "us")
        want = sorted([tuple(x) for x in build_calendar(spark, spec).collect()])
        mine = sorted([tuple(x)[1:] for x in out.where(F.col("config_id") == cid).collect()])
        assert mine == want, cid
    quarantine = store.read_table(spark, job_output(spark, small, "calendar_configs_quarantine"))
    assert {r["config_id"] for r in quarantine.collect()} == invalid


def test_date_series_steps(spark, small):
    weekly = calendar_jobs.date_range_series(spark, small, step_days=7)
    assert weekly.count() == 10436
    assert weekly.agg(F.max("calendar_date")).first()[0] == D(2099, 12, 28)
    assert [r[0] for r in calendar_jobs.date_range_series(spark, small, request="single_day").collect()] == \
        [D(2024, 7, 4)]
    with pytest.raises(ValueError):
        calendar_jobs.date_range_series(spark, small, step_days=0)


def test_stored_calendar_jobs(spark, small):
    assert calendar_jobs.read_calendar_range(spark, small).count() == 366
    cat = calendar_jobs.calendar_schema_catalog(spark, small).collect()
    assert len(cat) == 29 and all(r["has_description"] for r in cat)
    assert calendar_jobs.build_calendar_dimension(spark, small).count() == 73049
