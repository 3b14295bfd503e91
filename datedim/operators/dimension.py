"""The daily date dimension: 29 columns of date parts, period bounds, holidays and
business-day counters.

The build is one plan. Per-date attributes are column expressions; the counters and
business-day bounds are window aggregates over month, quarter and year. Every window
is partitioned by ``year`` first (plus the request key when several calendars are
built together). Only the year rows are shuffled: they are hash-partitioned by
``(key, year)`` and the days are generated inside those partitions, so the windows
find their input already clustered. The range is padded to whole years before the
windows run and trimmed after, so a partial range carries the values of whole
periods.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datedim.functions import dates as D
from datedim.functions import holidays as H
from datedim.operators.checks import duplicate_keys
from datedim.operators.update import update_from
from datedim.sources.series import as_date, whole_years, whole_years_of

# (name, type, nullable, description) of every dimension column, in table order.
CALENDAR_COLUMNS: list[tuple[str, T.DataType, bool, str]] = [
    ("calendar_date", T.DateType(), False, "The calendar day; primary key of the table."),
    ("is_weekend", T.BooleanType(), False, "True on Saturday and Sunday."),
    ("is_holiday", T.BooleanType(), False, "True when a selected holiday rule matches, observed days included, weekend or not."),
    ("is_leap_year", T.BooleanType(), False, "True for every day of a Gregorian leap year."),
    ("year", T.ShortType(), False, "Calendar year."),
    ("quarter", T.ShortType(), False, "Calendar quarter, 1 to 4."),
    ("month", T.ShortType(), False, "Month of year, 1 to 12."),
    ("week", T.ShortType(), False, "Week of year: us weeks run Sunday to Saturday with week 1 starting January 1 (1 to 54); iso weeks follow ISO 8601."),
    ("day", T.ShortType(), False, "Day of month, 1 to 31."),
    ("day_of_week", T.ShortType(), False, "Day of week: Sunday 1 to Saturday 7 (us), Monday 1 to Sunday 7 (iso)."),
    ("business_day_of_month", T.ShortType(), True, "Number of the business day within its month, 1, 2, ...; NULL on non-business days."),
    ("business_days_in_month", T.ShortType(), False, "Number of business days in the month."),
    ("yyyymm", T.IntegerType(), False, "Month key: year * 100 + month."),
    ("yyyymmdd", T.IntegerType(), False, "Integer date key: year * 10000 + month * 100 + day; unique."),
    ("month_name", T.StringType(), False, "Full English month name."),
    ("day_name", T.StringType(), False, "Full English weekday name."),
    ("first_day_of_month", T.DateType(), False, "First day of the month."),
    ("last_day_of_month", T.DateType(), False, "Last day of the month."),
    ("first_business_day_of_month", T.DateType(), False, "Earliest business day of the month."),
    ("last_business_day_of_month", T.DateType(), False, "Latest business day of the month."),
    ("first_day_of_quarter", T.DateType(), False, "First day of the quarter."),
    ("last_day_of_quarter", T.DateType(), False, "Last day of the quarter."),
    ("first_business_day_of_quarter", T.DateType(), False, "Earliest business day of the quarter."),
    ("last_business_day_of_quarter", T.DateType(), False, "Latest business day of the quarter."),
    ("first_day_of_year", T.DateType(), False, "January 1 of the year."),
    ("last_day_of_year", T.DateType(), False, "December 31 of the year."),
    ("first_business_day_of_year", T.DateType(), False, "Earliest business day of the year."),
    ("last_business_day_of_year", T.DateType(), False, "Latest business day of the year."),
    ("holiday_name", T.StringType(), True, "Name of the first matching holiday rule; NULL when no rule matches."),
]

CALENDAR_COLUMN_NAMES = [c[0] for c in CALENDAR_COLUMNS]
REQUIRED_COLUMNS = [c[0] for c in CALENDAR_COLUMNS if not c[2]]
TABLE_DESCRIPTION = (
    "Daily date dimension with date parts, period bounds, US bank holidays and "
    "business-day counters, one row per calendar day."
)

BUSINESS_BOUND_COLUMNS = [
    "first_business_day_of_month", "last_business_day_of_month",
    "first_business_day_of_quarter", "last_business_day_of_quarter",
    "first_business_day_of_year", "last_business_day_of_year",
]


def calendar_schema(with_key: str | None = None) -> T.StructType:
    """Declared schema of the dimension, with a description on every column."""
    fields = [T.StructField(n, t, nullable, {"comment": desc}) for n, t, nullable, desc in CALENDAR_COLUMNS]
    if with_key:
        fields.insert(0, T.StructField(with_key, T.LongType(), False, {"comment": "Calendar request id."}))
    return T.StructType(fields)


@dataclass(frozen=True)
class CalendarSpec:
    """Parameters of one calendar: inclusive date range, holiday mask, week scheme."""

    start: _dt.date = D.CALENDAR_START
    end: _dt.date = D.CALENDAR_END
    mask: int = H.US_BANK
    week_scheme: str = "us"

    def __post_init__(self):
        object.__setattr__(self, "start", as_date(self.start))
        object.__setattr__(self, "end", as_date(self.end))
        object.__setattr__(self, "week_scheme", D.normalize_week_scheme(self.week_scheme))
        H.check_mask(self.mask)
        if self.start is None or self.end is None or self.end < self.start:
            raise ValueError(f"invalid calendar range {self.start}..{self.end}")

    @property
    def days(self) -> int:
        """Rows of the dimension; the proven size bound used before broadcasting it."""
        return (self.end - self.start).days + 1


US_BANK_CALENDAR = CalendarSpec()


def add_day_attributes(days: DataFrame, mask: int | Column, week_scheme: str | Column,
                       date_col: str = "calendar_date") -> DataFrame:
    """Per-date columns of the dimension, plus a helper ``_business`` flag.

    The date parts the holiday rules test are added once as columns, and the rule
    chain is evaluated once, for the holiday name; the holiday flag and the business
    flag are read off the name. This keeps the generated code small enough to be
    compiled by the JVM's JIT, which matters when masks are per-row columns."""
    d = F.col(date_col)
    year = {} if "year" in days.columns else {"year": D.year(d)}
    with_parts = days.withColumns(H.DateParts.columns(d))
    named = with_parts.withColumn("holiday_name", H.holiday_name(d, mask, H.DateParts.from_columns()))
    return named.withColumns({
        **year,
        "is_weekend": D.is_weekend(d),
        "is_holiday": F.col("holiday_name").isNotNull(),
        "is_leap_year": D.is_leap_year(d),
        "quarter": D.quarter(d),
        "month": D.month(d),
        "week": D.week(d, week_scheme),
        "day": D.day(d),
        "day_of_week": D.day_of_week(d, week_scheme),
        "yyyymm": D.yyyymm(d),
        "yyyymmdd": D.yyyymmdd(d),
        "month_name": D.month_name(d),
        "day_name": D.day_name(d),
        "first_day_of_month": D.first_day_of_month(d),
        "last_day_of_month": D.last_day_of_month(d),
        "first_day_of_quarter": D.first_day_of_quarter(d),
        "last_day_of_quarter": D.last_day_of_quarter(d),
        "first_day_of_year": D.first_day_of_year(d),
        "last_day_of_year": D.last_day_of_year(d),
        "_business": ~H.is_non_working_weekend(d, mask) & F.col("holiday_name").isNull(),
    }).drop(*H.DateParts.columns(d))


def add_period_counters(days: DataFrame, keys: list[str] | None = None,
                        date_col: str = "calendar_date") -> DataFrame:
    """Business-day number and count per month, and first/last business day of month,
    quarter and year, from the ``_business`` flag. ``days`` must hold exactly one row
    per date over whole years (per key); when it is already clustered by
    ``(keys, year)`` the windows add no shuffle."""
    keys = list(keys or [])
    d, biz = F.col(date_col), F.col("_business")
    by_year = [*keys, "year"]
    w_month = Window.partitionBy(*by_year, "month")
    w_quarter = Window.partitionBy(*by_year, "quarter")
    w_year = Window.partitionBy(*by_year)
    running = w_month.orderBy(d).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    biz_date = F.when(biz, d)
    return (
        days.withColumns({
            "business_day_of_month": F.when(biz, F.count_if(biz).over(running)).cast("smallint"),
            "business_days_in_month": F.count_if(biz).over(w_month).cast("smallint"),
            "first_business_day_of_month": F.min(biz_date).over(w_month),
            "last_business_day_of_month": F.max(biz_date).over(w_month),
            "first_business_day_of_quarter": F.min(biz_date).over(w_quarter),
            "last_business_day_of_quarter": F.max(biz_date).over(w_quarter),
            "first_business_day_of_year": F.min(biz_date).over(w_year),
            "last_business_day_of_year": F.max(biz_date).over(w_year),
        })
    )


def correct_holidays(cal: DataFrame, corrections: DataFrame) -> DataFrame:
    """``cal`` with the holidays of ``corrections`` (``calendar_date, holiday_name``), and with business days to match.

    A listed date takes the listed name and is a holiday if that is not NULL; a NULL name cancels the holiday.
    Business days are then all days that are neither a weekend day nor a holiday, and every counter and
    bound is made again from them. Dates that are NULL or not in ``cal`` change nothing. Any
    other date listed twice raises ``ValueError`` before anything is changed. ``cal`` must hold whole years.
    """
    listed = corrections.select(F.col("calendar_date").cast("date").alias("calendar_date"), "holiday_name") \
        .join(cal.select("calendar_date"), "calendar_date", "left_semi")
    repeated = [str(r["calendar_date"]) for r in duplicate_keys(listed, ["calendar_date"]).limit(5).collect()]
    if repeated:
        raise ValueError(f"holiday corrections list a date more than once: {sorted(repeated)}")
    named = update_from(cal, listed, ["calendar_date"], ["holiday_name"])
    touched = named.join(listed.select("calendar_date", F.lit(True).alias("_listed")), "calendar_date", "left")
    holiday = F.when(F.col("_listed"), F.col("holiday_name").isNotNull()).otherwise(F.col("is_holiday"))
    flagged = touched.withColumn("is_holiday", holiday).withColumn("_business", ~(F.col("is_weekend") | F.col("is_holiday")))
    return _select_calendar(add_period_counters(flagged))


def _select_calendar(df: DataFrame, key: str | None = None) -> DataFrame:
    cols = [F.col(n).cast(t).alias(n) for n, t, _, _ in CALENDAR_COLUMNS]
    if key:
        cols.insert(0, F.col(key).cast("bigint").alias(key))
    return df.select(*cols)


def build_calendar(spark: SparkSession, spec: CalendarSpec = US_BANK_CALENDAR) -> DataFrame:
    """The dimension for one calendar spec: one row per date in ``spec.start..spec.end``."""
    days = whole_years(spark, spec.start.year, spec.end.year)
    full = add_period_counters(add_day_attributes(days, spec.mask, spec.week_scheme))
    trimmed = full.where(F.col("calendar_date").between(F.lit(spec.start), F.lit(spec.end)))
    return _select_calendar(trimmed)


def build_calendars(requests: DataFrame, key: str = "config_id") -> DataFrame:
    """One dimension per request row, all in one plan, keyed by ``key``.

    ``requests`` holds ``key, start_date, end_date, holiday_mask, week_scheme`` of
    requests that passed validation. Masks and schemes are read per row, so many
    calendars share the same code and the same exchange on ``(key, year)``.
    """
    slim = requests.select(
        F.col(key),
        F.col("start_date").alias("_start"),
        F.col("end_date").alias("_end"),
        F.col("holiday_mask").cast("bigint").alias("_mask"),
        D.week_scheme_col("week_scheme").alias("_scheme"),
    )
    days = whole_years_of(slim, [key], start="_start", end="_end")
    full = add_period_counters(add_day_attributes(days, F.col("_mask"), F.col("_scheme")), keys=[key])
    trimmed = full.where(F.col("calendar_date").between(F.col("_start"), F.col("_end")))
    return _select_calendar(trimmed, key=key)


def cumulative_business_days(spark: SparkSession, spec: CalendarSpec = US_BANK_CALENDAR) -> DataFrame:
    """``calendar_date, is_business_day, cum_business_days``: business days from
    ``spec.start`` up to and including each date.

    The running count is computed within each year, then shifted by the totals of
    earlier years, so only the one-row-per-year offsets need an unpartitioned window.
    """
    d = F.col("calendar_date")
    flags = whole_years(spark, spec.start.year, spec.end.year).where(
        d.between(F.lit(spec.start), F.lit(spec.end))).select(
        d, "year", H.is_business_day(d, spec.mask).alias("is_business_day"))
    biz = F.col("is_business_day")
    in_year = flags.withColumn(
        "_in_year",
        F.count_if(biz).over(
            Window.partitionBy("year").orderBy("calendar_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    per_year = flags.groupBy("year").agg(F.count_if(biz).alias("_n"))
    offsets = per_year.select(
        "year",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return in_year.join(F.broadcast(offsets), "year").select(
        "calendar_date", "is_business_day",
        (F.col("_offset") + F.col("_in_year")).cast("int").alias("cum_business_days"),
    )


# Calendars kept per application and spec: small, bounded by their range, reused by
# every lookup in a session and recomputed from their plan if a cached block is lost.
_KEPT: dict[tuple[str, str, CalendarSpec], DataFrame] = {}


def _kept(spark: SparkSession, kind: str, spec: CalendarSpec, build) -> DataFrame:
    key = (spark.sparkContext.applicationId, kind, spec)
    df = _KEPT.get(key)
    if df is None or not df.is_cached:
        df = build(spark, spec).persist(StorageLevel.MEMORY_AND_DISK)
        _KEPT[key] = df
    return df


def cached_calendar(spark: SparkSession, spec: CalendarSpec = US_BANK_CALENDAR) -> DataFrame:
    """The dimension for ``spec``, built once per session and kept."""
    return _kept(spark, "calendar", spec, build_calendar)


def cached_cumulative_business_days(spark: SparkSession, spec: CalendarSpec = US_BANK_CALENDAR) -> DataFrame:
    """The running business-day count for ``spec``, built once per session and kept."""
    return _kept(spark, "cumulative", spec, cumulative_business_days)
