"""A plain-Python calendar used as an independent oracle.

Holidays are generated year by year (the date of each rule in each year, observed
days placed by looking at the weekday of the holiday itself) instead of testing
every date against every rule, so it shares no method with the Spark build.
"""

from __future__ import annotations

import datetime as dt

MONDAY, THURSDAY = 0, 3


def nth_weekday(year: int, month: int, weekday: int, n: int) -> dt.date:
    first = dt.date(year, month, 1)
    return first + dt.timedelta(days=(weekday - first.weekday()) % 7 + 7 * (n - 1))


def last_weekday(year: int, month: int, weekday: int) -> dt.date:
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = nxt - dt.timedelta(days=1)
    return last - dt.timedelta(days=(last.weekday() - weekday) % 7)


def fixed_with_observed(year: int, month: int, day: int, with_fixed: bool = True):
    """The fixed date, plus the Friday before when it is a Saturday, or the Monday after
    when it is a Sunday; as ``(date, kind)`` with kind 'fixed', 'friday' or 'monday'."""
    d = dt.date(year, month, day)
    out = [(d, "fixed")] if with_fixed else []
    if d.weekday() == 5:
        out.append((d - dt.timedelta(days=1), "friday"))
    if d.weekday() == 6:
        out.append((d + dt.timedelta(days=1), "monday"))
    return out


def holidays(first_year: int, last_year: int, july_4: bool = True) -> dict[dt.date, str]:
    """Date -> holiday name for the standard rules over the given years (observed days
    of next year's New Year's Day included when they fall in range)."""
    found: dict[dt.date, list[tuple[int, str]]] = {}

    def add(d, order, name):
        if dt.date(first_year, 1, 1) <= d <= dt.date(last_year, 12, 31):
            found.setdefault(d, []).append((order, name))

    for y in range(first_year - 1, last_year + 2):
        for d, kind in fixed_with_observed(y, 1, 1):
            add(d, {"fixed": 0, "friday": 1, "monday": 2}[kind], "New Year's Day")
        add(nth_weekday(y, 1, MONDAY, 3), 3, "Martin Luther King Jr. Day")
        add(last_weekday(y, 5, MONDAY), 4, "Memorial Day")
        for d, kind in fixed_with_observed(y, 7, 4, with_fixed=july_4):
            add(d, {"fixed": 5, "friday": 6, "monday": 7}[kind], "Independence Day")
        add(nth_weekday(y, 9, MONDAY, 1), 8, "Labor Day")
        add(nth_weekday(y, 11, THURSDAY, 4), 9, "Thanksgiving Day")
        for d, kind in fixed_with_observed(y, 12, 25):
            add(d, {"fixed": 10, "friday": 11, "monday": 12}[kind], "Christmas")
        for d, kind in fixed_with_observed(y, 11, 11):
            add(d, {"fixed": 13, "friday": 14, "monday": 15}[kind], "Veterans Day")
        add(nth_weekday(y, 2, MONDAY, 3), 16, "Presidents Day")
        add(nth_weekday(y, 10, MONDAY, 2), 17, "Columbus Day")
    return {d: min(v)[1] for d, v in found.items()}


def calendar_rows(start: dt.date, end: dt.date, july_4: bool = True) -> dict[dt.date, dict]:
    """Every dimension column for each date of ``start..end`` (whole periods counted)."""
    hol = holidays(start.year, end.year, july_4)
    days = []
    d = dt.date(start.year, 1, 1)
    while d <= dt.date(end.year, 12, 31):
        days.append(d)
        d += dt.timedelta(days=1)
    biz = {d: d.weekday() < 5 and d not in hol for d in days}
    by_month: dict[tuple, list] = {}
    by_quarter: dict[tuple, list] = {}
    by_year: dict[int, list] = {}
    for d in days:
        if biz[d]:
            by_month.setdefault((d.year, d.month), []).append(d)
            by_quarter.setdefault((d.year, (d.month - 1) // 3 + 1), []).append(d)
            by_year.setdefault(d.year, []).append(d)
    rows = {}
    for d in days:
        if not start <= d <= end:
            continue
        q = (d.month - 1) // 3 + 1
        jan1 = dt.date(d.year, 1, 1)
        month_biz = by_month[(d.year, d.month)]
        nxt = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
        q_end_month = q * 3
        q_next = dt.date(d.year + (q_end_month == 12), q_end_month % 12 + 1, 1)
        rows[d] = {
            "calendar_date": d,
            "is_weekend": d.weekday() >= 5,
            "is_holiday": d in hol,
            "is_leap_year": d.year % 4 == 0 and (d.year % 100 != 0 or d.year % 400 == 0),
            "year": d.year, "quarter": q, "month": d.month,
            "week": ((d - jan1).days + jan1.isoweekday() % 7) // 7 + 1,
            "day": d.day,
            "day_of_week": d.isoweekday() % 7 + 1,
            "business_day_of_month": month_biz.index(d) + 1 if biz[d] else None,
            "business_days_in_month": len(month_biz),
            "yyyymm": d.year * 100 + d.month,
            "yyyymmdd": d.year * 10000 + d.month * 100 + d.day,
            "month_name": d.strftime("%B"),
            "day_name": d.strftime("%A"),
            "first_day_of_month": d.replace(day=1),
            "last_day_of_month": nxt - dt.timedelta(days=1),
            "first_business_day_of_month": month_biz[0],
            "last_business_day_of_month": month_biz[-1],
            "first_day_of_quarter": dt.date(d.year, q * 3 - 2, 1),
            "last_day_of_quarter": q_next - dt.timedelta(days=1),
            "first_business_day_of_quarter": by_quarter[(d.year, q)][0],
            "last_business_day_of_quarter": by_quarter[(d.year, q)][-1],
            "first_day_of_year": jan1,
            "last_day_of_year": dt.date(d.year, 12, 31),
            "first_business_day_of_year": by_year[d.year][0],
            "last_business_day_of_year": by_year[d.year][-1],
            "holiday_name": hol.get(d),
        }
    return rows


def business_days(a: dt.date, b: dt.date, hol: dict) -> int:
    """Brute-force count of business days in ``a..b`` (negated when reversed)."""
    lo, hi, sign = (a, b, 1) if a <= b else (b, a, -1)
    n, d = 0, lo
    while d <= hi:
        n += d.weekday() < 5 and d not in hol
        d += dt.timedelta(days=1)
    return sign * n


def rule_dates(first_year: int, last_year: int) -> list[tuple[dt.date, int, str]]:
    """``(date, rule_bit, name)`` for every rule and year, found year by year."""
    out = []
    for y in range(first_year - 1, last_year + 2):
        for month, day, bits, name in ((1, 1, (4, 8, 16), "New Year's Day"), (7, 4, (128, 256, 512), "Independence Day"),
                                       (12, 25, (8192, 16384, 32768), "Christmas"),
                                       (11, 11, (33554432, 67108864, 134217728), "Veterans Day")):
            fixed = dt.date(y, month, day)
            out.append((fixed, bits[0], name))
            # The Friday before and the Monday after match on their own weekday, whatever
            # the fixed day's weekday: December 31 is New Year's Day whenever it is a Friday.
            before, after = fixed - dt.timedelta(days=1), fixed + dt.timedelta(days=1)
            if before.weekday() == 4:
                out.append((before, bits[1], name))
            if after.weekday() == 0:
                out.append((after, bits[2], name))
        out.append((nth_weekday(y, 1, MONDAY, 3), 32, "Martin Luther King Jr. Day"))
        out.append((last_weekday(y, 5, MONDAY), 64, "Memorial Day"))
        out.append((nth_weekday(y, 9, MONDAY, 1), 1024, "Labor Day"))
        out.append((nth_weekday(y, 11, THURSDAY, 4), 2048, "Thanksgiving Day"))
        out.append((nth_weekday(y, 2, MONDAY, 3), 8388608, "Presidents Day"))
        out.append((nth_weekday(y, 10, MONDAY, 2), 16777216, "Columbus Day"))
    lo, hi = dt.date(first_year, 1, 1), dt.date(last_year, 12, 31)
    return [r for r in out if lo <= r[0] <= hi]
