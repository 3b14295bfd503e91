"""Column expressions for calendar attributes of a date.

Every function takes a date ``Column`` (or a column name) and returns a ``Column``
built from Spark's own date functions, so the work stays inside whole-stage
code generation. A NULL date always gives NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the supported calendar: the dimension covers these days by default.
CALENDAR_START = _dt.date(1900, 1, 1)
CALENDAR_END = _dt.date(2099, 12, 31)

# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Full English weekday names, Sunday first (the order of Spark's dayofweek).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

WEEK_SCHEMES = ("us", "iso")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date(c: Column | str) -> Column:
    """Calendar date of a date, timestamp or timestamp_ntz column (time of day dropped)."""
    return col_of(c).cast("date")


def in_range(c: Column | str, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> Column:
    """True when the date lies in ``start..end`` (both included); NULL for a NULL date."""
    d = col_of(c)
    return d.between(F.lit(start), F.lit(end))


def timestamp_in_range(c: Column | str, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> Column:
    """For a timestamp column: its calendar date lies in ``start..end``, stated on the raw
    column (``start <= ts < end + 1 day``) so the Parquet scan can prune row groups."""
    ts = col_of(c)
    # Written as text: a datetime literal would pass through the session's time zone.
    midnight = lambda day: F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
    return (ts >= midnight(start)) & (ts < midnight(end + _dt.timedelta(days=1)))


def year(c: Column | str) -> Column:
    return F.year(col_of(c)).cast("smallint")


def quarter(c: Column | str) -> Column:
    return F.quarter(col_of(c)).cast("smallint")


def month(c: Column | str) -> Column:
    return F.month(col_of(c)).cast("smallint")


def day(c: Column | str) -> Column:
    return F.dayofmonth(col_of(c)).cast("smallint")


def week_us(c: Column | str) -> Column:
    """Week of year where week 1 runs from January 1 to the first Saturday and later
    weeks start on Sunday (1 to 54)."""
    d = col_of(c)
    jan1_dow = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + jan1_dow - 2) / 7) + 1).cast("smallint")


def week_iso(c: Column | str) -> Column:
    """ISO 8601 week number (1 to 53)."""
    return F.weekofyear(col_of(c)).cast("smallint")


def week(c: Column | str, scheme: str | Column = "us") -> Column:
    if isinstance(scheme, str):
        return week_iso(c) if normalize_week_scheme(scheme) == "iso" else week_us(c)
    return F.when(scheme == F.lit("iso"), week_iso(c)).otherwise(week_us(c))


def day_of_week_us(c: Column | str) -> Column:
    """Sunday 1 ... Saturday 7."""
    return F.dayofweek(col_of(c)).cast("smallint")


def day_of_week_iso(c: Column | str) -> Column:
    """Monday 1 ... Sunday 7."""
    return (F.weekday(col_of(c)) + 1).cast("smallint")


def day_of_week(c: Column | str, scheme: str | Column = "us") -> Column:
    if isinstance(scheme, str):
        return day_of_week_iso(c) if normalize_week_scheme(scheme) == "iso" else day_of_week_us(c)
    return F.when(scheme == F.lit("iso"), day_of_week_iso(c)).otherwise(day_of_week_us(c))


def is_weekend(c: Column | str) -> Column:
    """Saturday or Sunday."""
    return F.weekday(col_of(c)) >= 5


def is_leap_year(c: Column | str) -> Column:
    """Gregorian leap year of the date's year."""
    y = F.year(col_of(c))
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def yyyymm(c: Column | str) -> Column:
    d = col_of(c)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def yyyymmdd(c: Column | str) -> Column:
    d = col_of(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(c: Column | str) -> Column:
    """Full English month name, independent of locale settings."""
    d = col_of(c)
    return F.when(d.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(d)))


def day_name(c: Column | str) -> Column:
    """Full English weekday name, independent of locale settings."""
    d = col_of(c)
    return F.when(d.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(d)))


def first_day_of_month(c: Column | str) -> Column:
    return F.trunc(col_of(c), "month")


def last_day_of_month(c: Column | str) -> Column:
    return F.last_day(col_of(c))


def first_day_of_quarter(c: Column | str) -> Column:
    return F.trunc(col_of(c), "quarter")


def last_day_of_quarter(c: Column | str) -> Column:
    return F.last_day(F.add_months(F.trunc(col_of(c), "quarter"), 2))


def first_day_of_year(c: Column | str) -> Column:
    return F.trunc(col_of(c), "year")


def last_day_of_year(c: Column | str) -> Column:
    return F.make_date(F.year(col_of(c)), F.lit(12), F.lit(31))


def date_from_key(key: Column | str) -> Column:
    """Date of an integer yyyymmdd key; NULL when the key is NULL or names no real date
    (20230229, 20241301, 20240000, 2024011, 0 ...)."""
    k = col_of(key)
    y, m, d = F.floor(k / 10000), F.floor(k / 100) % 100, k % 100
    plausible = (k >= 10000101) & (k <= 99991231) & m.between(1, 12) & d.between(1, 31)
    safe = F.when(plausible, F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))
    candidate = F.date_add(safe, (d - 1).cast("int"))
    # make_date(y, m, 1) + (d - 1) rolls into the next month for a day past month end.
    return F.when(plausible & (F.month(candidate) == m), candidate)


def normalize_week_scheme(scheme: str | None) -> str:
    """Trimmed, lower-cased scheme; ``None`` means the default ``us``."""
    s = "us" if scheme is None else scheme.strip().lower()
    if s not in WEEK_SCHEMES:
        raise ValueError(f"unsupported week scheme {scheme!r}; expected one of {WEEK_SCHEMES}")
    return s


def week_scheme_col(scheme: Column | str) -> Column:
    """Trimmed, lower-cased scheme column; NULL counts as ``us``."""
    return F.coalesce(F.lower(F.trim(col_of(scheme))), F.lit("us"))
