"""Operators on small rows built here, including odd ones (NULLs, repeats, reversed
ranges, dates outside the calendar). All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from datedim.functions import dates as Dt
from datedim.operators.business_days import with_business_day_shift, with_business_day_shifts, with_business_days_between
from datedim.operators.checks import duplicate_keys, null_counts, quality_report, require_valid
from datedim.operators.densify import densify
from datedim.operators.dimension import REQUIRED_COLUMNS, build_calendar
from datedim.operators.enrich import enrich
from datedim.operators.readings import merge_latest, split_deliveries
from datedim.operators.update import update_from
from datedim.sources.configs import invalid_configs, request_spec
from datedim.sources.tables import CONFIG_SCHEMA, METER_SCHEMA
from tests.calendar_oracle import business_days, holidays

D = dt.date
TS = dt.datetime


def pairs_df(spark, pairs):
    return spark.createDataFrame(pairs, "start_date date, end_date date")


def test_business_days_hand_cases(spark):
    cases = [
        (D(2024, 1, 1), D(2024, 1, 31), 21),
        (D(2024, 1, 16), D(2024, 1, 16), 1),
        (D(2024, 1, 13), D(2024, 1, 15), 0),
        (D(2024, 1, 16), D(2024, 1, 12), -2),
        (D(2021, 12, 30), D(2022, 1, 3), 2),
        (None, D(2024, 1, 16), None),
        (D(2099, 12, 31), D(2100, 1, 4), None),
        (D(1899, 12, 31), D(1900, 1, 2), None),
        (D(1900, 1, 1), D(2099, 12, 31), 50179),
        (D(2099, 12, 31), D(1900, 1, 1), -50179),
    ]
    df = pairs_df(spark, [(a, b) for a, b, _ in cases])
    got = [r["business_days"] for r in with_business_days_between(df, "start_date", "end_date").collect()]
    assert sorted(got, key=str) == sorted([e for _, _, e in cases], key=str)
    out = with_business_days_between(df, "start_date", "end_date").collect()
    assert {(r["start_date"], r["end_date"]): r["business_days"] for r in out} == {(a, b): e for a, b, e in cases}


def test_business_days_against_brute_force(spark):
    rng = random.Random(7)
    base = D(1900, 1, 1)
    pairs = []
    for _ in range(300):
        a = base + dt.timedelta(days=rng.randrange(73049))
        b = a + dt.timedelta(days=rng.randrange(-400, 400))
        pairs.append((a, b))
    pairs += [(D(2099, 12, 25), D(2099, 12, 31)), (D(1900, 1, 1), D(1900, 1, 1))]
    hol = holidays(1899, 2100)
    df = pairs_df(spark, pairs)
    for r in with_business_days_between(df, "start_date", "end_date").collect():
        a, b = r["start_date"], r["end_date"]
        inside = D(1900, 1, 1) <= a <= D(2099, 12, 31) and D(1900, 1, 1) <= b <= D(2099, 12, 31)
        assert r["business_days"] == (business_days(a, b, hol) if inside else None), (a, b)


def shifted_brute_force(d: dt.date, n: int, hol: dict) -> dt.date | None:
    """The n-th business day after (n > 0) or before (n < 0) d, or the first business
    day on or after d (n = 0), walking day by day; None outside 1900-2099."""
    lo, hi = D(1900, 1, 1), D(2099, 12, 31)
    if d is None or not lo <= d <= hi:
        return None

    def biz(x):
        return x.weekday() < 5 and x not in hol

    step = dt.timedelta(days=1 if n >= 0 else -1)
    x, left = d, abs(n)
    if n == 0:
        while lo <= x <= hi and not biz(x):
            x += step
        return x if lo <= x <= hi else None
    while left:
        x += step
        if not lo <= x <= hi:
            return None
        left -= biz(x)
    return x


def test_business_day_shift_against_brute_force(spark):
    rng = random.Random(11)
    hol = holidays(1899, 2100)
    rows = [(D(1900, 1, 1) + dt.timedelta(days=rng.randrange(73049)), rng.randrange(-30, 31)) for _ in range(200)]
    rows += [
        (D(2024, 7, 4), 0), (D(2024, 7, 4), 1), (D(2024, 7, 4), -1),   # holiday
        (D(2024, 7, 6), 0), (D(2024, 7, 6), -1),                       # Saturday
        (D(1900, 1, 1), -1), (D(1900, 1, 1), 0), (D(1900, 1, 2), -1),  # first days of the range
        (D(2099, 12, 31), 1), (D(2099, 12, 31), 0), (D(2099, 12, 30), 1),  # last days
        (D(1899, 12, 31), 1), (D(2100, 1, 1), -1), (None, 1), (D(2024, 1, 16), None),
        (D(2024, 1, 16), 10), (D(2024, 1, 16), 10),                    # repeated row
    ]
    df = spark.createDataFrame(rows, "d date, n int")
    out = with_business_day_shift(df, "d", F.col("n"), out="shifted").collect()
    assert len(out) == len(rows)
    for r in out:
        want = None if r["n"] is None else shifted_brute_force(r["d"], r["n"], hol)
        assert r["shifted"] == want, (r["d"], r["n"])


def test_business_day_shifts_fixed_offsets(spark):
    df = spark.createDataFrame([(D(2024, 12, 24),), (D(2024, 12, 25),), (D(2024, 12, 28),), (None,)], "d date")
    out = with_business_day_shifts(df, "d", {"prev": -1, "on": 0, "next": 1, "week": 5})
    got = {r["d"]: (r["prev"], r["on"], r["next"], r["week"]) for r in out.collect()}
    assert got == {
        D(2024, 12, 24): (D(2024, 12, 23), D(2024, 12, 24), D(2024, 12, 26), D(2025, 1, 2)),  # Jan 1 skipped
        D(2024, 12, 25): (D(2024, 12, 24), D(2024, 12, 26), D(2024, 12, 26), D(2025, 1, 2)),
        D(2024, 12, 28): (D(2024, 12, 27), D(2024, 12, 30), D(2024, 12, 30), D(2025, 1, 6)),
        None: (None, None, None, None),
    }
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_business_day_shift_of_timestamps(spark):
    df = spark.createDataFrame([(TS(2024, 7, 3, 23, 59),), (TS(2024, 7, 6, 0, 0),)], "t timestamp_ntz")
    got = {r["t"]: r["next"] for r in with_business_day_shift(df, "t", 1, out="next").collect()}
    assert got == {TS(2024, 7, 3, 23, 59): D(2024, 7, 5), TS(2024, 7, 6, 0, 0): D(2024, 7, 8)}


def test_business_days_month_span_equals_month_count(spark):
    cal = build_calendar(spark)
    spans = cal.select("first_day_of_month", "last_day_of_month", "business_days_in_month").distinct()
    out = with_business_days_between(spans, "first_day_of_month", "last_day_of_month")
    assert out.count() == 2400
    assert out.where(F.col("business_days") != F.col("business_days_in_month")).count() == 0


def test_business_days_timestamps_and_row_count(spark):
    df = spark.createDataFrame(
        [(1, TS(2024, 1, 16, 23, 59), TS(2024, 1, 17, 0, 1)), (1, TS(2024, 1, 16, 23, 59), TS(2024, 1, 17, 0, 1)),
         (2, None, None)],
        "k int, a timestamp_ntz, b timestamp_ntz")
    out = with_business_days_between(df, "a", "b").collect()
    assert len(out) == 3
    assert sorted([r["business_days"] for r in out], key=str) == [2, 2, None]


def test_enrich_keeps_every_row(spark):
    facts = spark.createDataFrame(
        [(1, D(2024, 7, 4)), (2, D(2024, 7, 4)), (3, None), (4, D(9999, 12, 31)), (5, D(1899, 12, 30))],
        "id int, d date")
    out = {r["id"]: r for r in enrich(facts, "d", ["calendar_date", "is_holiday", "business_days_in_month"]).collect()}
    assert len(out) == 5
    assert out[1]["is_holiday"] and out[1]["business_days_in_month"] == 22 and out[1]["calendar_date"] == D(2024, 7, 4)
    for k in (3, 4, 5):
        assert out[k]["calendar_date"] is None and out[k]["is_holiday"] is None


def test_enrich_by_integer_key(spark):
    facts = spark.createDataFrame([(20240116,), (20230229,), (0,), (None,), (99991231,)], "k int")
    out = {r["k"]: r for r in enrich(facts, "k", ["calendar_date", "day_name"], key="yyyymmdd").collect()}
    assert out[20240116]["calendar_date"] == D(2024, 1, 16) and out[20240116]["day_name"] == "Tuesday"
    assert all(out[k]["calendar_date"] is None for k in (20230229, 0, None, 99991231))


def test_date_from_key(spark):
    keys = [20240229, 20230229, 19000229, 20241301, 20240000, 2024011, 0, 99991231, None, 19000101, -20240101]
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = {r["k"]: r["d"] for r in df.select("k", Dt.date_from_key("k").alias("d")).collect()}
    assert got[20240229] == D(2024, 2, 29) and got[99991231] == D(9999, 12, 31) and got[19000101] == D(1900, 1, 1)
    assert all(got[k] is None for k in (20230229, 19000229, 20241301, 20240000, 2024011, 0, None, -20240101))


def test_update_from_matched_unmatched_and_null_overwrite(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "k int, name string, v int")
    source = spark.createDataFrame([(1, "A", 11), (3, None, None), (9, "Z", 99)], "k int, name string, v int")
    out = {r["k"]: (r["name"], r["v"]) for r in update_from(target, source, ["k"], ["name", "v"]).collect()}
    assert out == {1: ("A", 11), 2: ("b", 20), 3: (None, None)}


def test_update_from_repeated_source_key_fails(spark):
    target = spark.createDataFrame([(1, 10)], "k int, v int")
    source = spark.createDataFrame([(2, 1), (2, 2)], "k int, v int")
    with pytest.raises(Exception, match="repeated key"):
        update_from(target, source, ["k"], ["v"]).collect()


def test_quality_report_catches_injected_faults(spark):
    cal = build_calendar(spark)
    clean = {r["check_name"]: r["failing_rows"] for r in
             quality_report(cal, ["calendar_date", "yyyymmdd"], REQUIRED_COLUMNS).collect()}
    assert len(clean) == 29 and set(clean.values()) == {0}
    repeated = cal.unionByName(cal.where(F.col("calendar_date") == D(2024, 1, 16)))
    blanked = repeated.withColumn(
        "month_name", F.when(F.col("calendar_date") == D(2024, 2, 1), F.lit(None)).otherwise(F.col("month_name")))
    report = {r["check_name"]: r["failing_rows"] for r in
              quality_report(blanked, ["calendar_date", "yyyymmdd"], REQUIRED_COLUMNS).collect()}
    assert report["duplicate_calendar_date"] == 2 and report["duplicate_yyyymmdd"] == 2
    assert report["null_month_name"] == 1
    assert sum(report.values()) == 5
    with pytest.raises(ValueError, match="duplicate_calendar_date"):
        require_valid(blanked, ["calendar_date", "yyyymmdd"], REQUIRED_COLUMNS)
    assert duplicate_keys(blanked, ["calendar_date"]).count() == 1


def test_null_counts_blank_is_not_null(spark):
    df = spark.createDataFrame([(1, ""), (2, " "), (None, None)], "a int, b string")
    got = {r["column_name"]: (r["null_count"], r["total_rows"]) for r in null_counts(df).collect()}
    assert got == {"a": (1, 3), "b": (1, 3)}


def test_densify_days(spark):
    df = spark.createDataFrame(
        [(1, D(2024, 1, 1), 5.0), (1, D(2024, 1, 4), None), (2, D(2024, 3, 1), 7.0), (None, D(2024, 1, 1), 1.0),
         (None, D(2024, 1, 2), 2.0)],
        "key long, d date, v double")
    out = sorted(densify(df, ["key"], "d", fill={"v": 0.0}).collect(), key=lambda r: (str(r["key"]), r["d"]))
    rows = [(r["key"], r["d"], r["v"], r["is_filled"]) for r in out]
    assert rows == [
        (1, D(2024, 1, 1), 5.0, False), (1, D(2024, 1, 2), 0.0, True), (1, D(2024, 1, 3), 0.0, True),
        (1, D(2024, 1, 4), None, False), (2, D(2024, 3, 1), 7.0, False),
        (None, D(2024, 1, 1), 1.0, False), (None, D(2024, 1, 2), 2.0, False),
    ]


def test_densify_months(spark):
    df = spark.createDataFrame([("a", D(2023, 11, 1), 3), ("a", D(2024, 2, 1), 4)], "k string, m date, n long")
    out = [(r["m"], r["n"], r["is_filled"]) for r in densify(df, ["k"], "m", fill={"n": 0}, step="month")
           .orderBy("m").collect()]
    assert out == [(D(2023, 11, 1), 3, False), (D(2023, 12, 1), 0, True), (D(2024, 1, 1), 0, True),
                   (D(2024, 2, 1), 4, False)]


def readings_df(spark, rows):
    return spark.createDataFrame(rows, METER_SCHEMA)


def test_merge_latest_delivery(spark):
    rows = [
        (1, 20240105, 1.0, "kWh", "ok", TS(2024, 1, 6)),
        (1, 20240105, 1.0, "kWh", "ok", TS(2024, 1, 6)),           # exact repeat: counted once
        (1, 20240105, None, " KWH", "corrected", TS(2024, 1, 9)),  # later delivery, NULL value wins
        (1, 20240106, 2.0, "kWh", "ok", TS(2024, 1, 7)),
        (1, 20230229, 3.0, "kWh", "ok", TS(2024, 1, 7)),           # not a date
        (1, None, 3.0, "kWh", "ok", TS(2024, 1, 7)),
        (2, 99991231, 3.0, "m3", "ok", TS(2024, 1, 7)),            # outside the calendar
    ]
    usable, quarantined = split_deliveries(readings_df(spark, rows))
    merged = {(r["series_id"], r["reading_date"]): r for r in merge_latest(usable).collect()}
    assert set(merged) == {(1, D(2024, 1, 5)), (1, D(2024, 1, 6))}
    first = merged[(1, D(2024, 1, 5))]
    assert first["reading_value"] is None and first["unit"] == " KWH" and first["deliveries"] == 2
    reasons = sorted(r["reason"] for r in quarantined.collect())
    assert reasons == ["invalid_date_key", "null_date_key", "out_of_range_date_key"]


def test_merge_conflicting_deliveries_fail(spark):
    rows = [(1, 20240105, 1.0, "kWh", "ok", TS(2024, 1, 6)), (1, 20240105, 2.0, "kWh", "ok", TS(2024, 1, 6))]
    usable, _ = split_deliveries(readings_df(spark, rows))
    with pytest.raises(Exception, match="conflicting"):
        merge_latest(usable).collect()


def configs_df(spark, rows):
    return spark.createDataFrame(
        [(i, n, s, e, m, w, TS(2024, 1, 1), None) for i, (n, s, e, m, w) in enumerate(rows)], CONFIG_SCHEMA)


def test_invalid_config_reasons_in_order(spark):
    cfg = configs_df(spark, [
        ("a", D(2024, 1, 1), None, None, "bad"),             # missing_range first
        ("b", D(2025, 1, 1), D(2024, 1, 1), -1, "bad"),      # reversed_range before unknown_bits
        ("c", D(1850, 1, 1), D(1905, 1, 1), None, "us"),     # out_of_range before missing_mask
        ("d", D(2024, 1, 1), D(2024, 12, 31), None, "us"),
        ("e", D(2024, 1, 1), D(2024, 12, 31), 4096, "us"),
        ("f", D(2024, 1, 1), D(2024, 12, 31), 3, " Fiscal "),
        ("g", D(2024, 1, 1), D(2024, 12, 31), 3, None),      # valid: NULL scheme counts as us
        ("h", D(2024, 1, 1), D(2024, 12, 31), 3, " ISO"),    # valid
    ])
    got = {r["config_name"]: r["reason"] for r in invalid_configs(cfg).collect()}
    assert got == {"a": "missing_range", "b": "reversed_range", "c": "out_of_range", "d": "missing_mask",
                   "e": "unknown_bits", "f": "bad_week_scheme"}


def test_request_lookup(spark):
    cfg = configs_df(spark, [
        (" Std ", D(1900, 1, 1), D(2099, 12, 31), 260108287, "US"),
        ("std", D(1900, 1, 1), D(2099, 12, 31), 260108287, "us"),
        ("STD", D(1900, 1, 1), D(2099, 12, 31), None, "us"),       # rejected copy is ignored
        ("split", D(2000, 1, 1), D(2000, 12, 31), 3, "us"),
        ("split", D(2001, 1, 1), D(2001, 12, 31), 3, "us"),
        ("broken", D(2001, 1, 1), None, 3, "us"),
    ])
    spec = request_spec(cfg, "std")
    assert (spec.start, spec.end, spec.mask, spec.week_scheme) == (D(1900, 1, 1), D(2099, 12, 31), 260108287, "us")
    with pytest.raises(ValueError, match="different parameters"):
        request_spec(cfg, "split")
    with pytest.raises(ValueError, match="missing_range"):
        request_spec(cfg, "broken")
    with pytest.raises(LookupError):
        request_spec(cfg, "nothing")
