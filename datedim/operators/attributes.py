"""DataFrame-level calendar operators: each takes a DataFrame and a date column and
appends (or filters by) calendar attributes computed with column expressions.

A NULL date gives NULL attributes; dates outside the calendar range are still
computed, since every attribute here is a rule, not a lookup. The period operators
(business-day numbers, counts and bounds) run windows over their input, which must
hold exactly one row per date over whole periods, such as a date series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.functions import holidays as H
from datedim.sources.series import date_range


def _d(df: DataFrame, date_col: str) -> Column:
    return D.to_date(F.col(date_col))


def add_date_parts(df: DataFrame, date_col: str) -> DataFrame:
    """``year``, ``quarter``, ``month`` and ``day`` of the date."""
    d = _d(df, date_col)
    return df.withColumns({"year": D.year(d), "quarter": D.quarter(d), "month": D.month(d), "day": D.day(d)})


def add_week(df: DataFrame, date_col: str, scheme: str = "us", out: str = "week") -> DataFrame:
    """Week of year: ``us`` (week 1 from January 1 to the first Saturday) or ``iso``."""
    return df.withColumn(out, D.week(_d(df, date_col), scheme))


def add_day_of_week(df: DataFrame, date_col: str, scheme: str = "us", out: str = "day_of_week") -> DataFrame:
    """Day of week: Sunday 1 ... Saturday 7 (``us``) or Monday 1 ... Sunday 7 (``iso``)."""
    return df.withColumn(out, D.day_of_week(_d(df, date_col), scheme))


def add_weekend_flag(df: DataFrame, date_col: str, out: str = "is_weekend") -> DataFrame:
    return df.withColumn(out, D.is_weekend(_d(df, date_col)))


def add_leap_year_flag(df: DataFrame, date_col: str, out: str = "is_leap_year") -> DataFrame:
    return df.withColumn(out, D.is_leap_year(_d(df, date_col)))


def add_date_keys(df: DataFrame, date_col: str) -> DataFrame:
    """Integer month key ``yyyymm`` and date key ``yyyymmdd``."""
    d = _d(df, date_col)
    return df.withColumns({"yyyymm": D.yyyymm(d), "yyyymmdd": D.yyyymmdd(d)})


def add_date_names(df: DataFrame, date_col: str) -> DataFrame:
    """Full English ``month_name`` and ``day_name``."""
    d = _d(df, date_col)
    return df.withColumns({"month_name": D.month_name(d), "day_name": D.day_name(d)})


def add_month_bounds(df: DataFrame, date_col: str) -> DataFrame:
    d = _d(df, date_col)
    return df.withColumns({"first_day_of_month": D.first_day_of_month(d), "last_day_of_month": D.last_day_of_month(d)})


def add_quarter_bounds(df: DataFrame, date_col: str) -> DataFrame:
    d = _d(df, date_col)
    return df.withColumns({"first_day_of_quarter": D.first_day_of_quarter(d),
                           "last_day_of_quarter": D.last_day_of_quarter(d)})


def add_year_bounds(df: DataFrame, date_col: str) -> DataFrame:
    d = _d(df, date_col)
    return df.withColumns({"first_day_of_year": D.first_day_of_year(d), "last_day_of_year": D.last_day_of_year(d)})


def add_holiday_flag(df: DataFrame, date_col: str, rules: int | Column = H.US_BANK,
                     out: str = "is_holiday") -> DataFrame:
    """True when a holiday rule selected by ``rules`` matches, weekend or not."""
    return df.withColumn(out, H.is_holiday(_d(df, date_col), rules))


def add_holiday_name(df: DataFrame, date_col: str, rules: int | Column = H.US_BANK,
                     out: str = "holiday_name") -> DataFrame:
    """Name of the first matching rule (observed days carry the plain name), else NULL."""
    return df.withColumn(out, H.holiday_name(_d(df, date_col), rules))


def filter_business_days(df: DataFrame, date_col: str, rules: int | Column = H.US_BANK,
                         start=D.CALENDAR_START, end=D.CALENDAR_END) -> DataFrame:
    """Rows dated on a business day of the calendar ``start..end``: neither a non-working
    weekend day nor a holiday under ``rules``. NULL and out-of-range dates are dropped."""
    d = _d(df, date_col)
    return df.where(D.in_range(d, start, end) & H.is_business_day(d, rules))


def holiday_dates(spark: SparkSession, start, end, rules: int = H.US_BANK) -> DataFrame:
    """``calendar_date, rule_bit, holiday_name``: every date of ``start..end`` and rule
    selected by ``rules`` that makes it a holiday (weekend bits give no rows)."""
    days = date_range(spark, start, end)
    return days.withColumn("_rule", F.explode(H.matching_rules("calendar_date", rules))).select(
        "calendar_date", F.col("_rule.rule_bit").alias("rule_bit"), F.col("_rule.holiday_name").alias("holiday_name"))


def _business(d: Column, rules) -> Column:
    return H.is_business_day(d, rules)


def add_business_day_number(days: DataFrame, date_col: str = "calendar_date",
                            rules: int | Column = H.US_BANK, out: str = "business_day_of_month") -> DataFrame:
    """Business days numbered 1, 2, ... in date order within each month; NULL on other days."""
    d = _d(days, date_col)
    biz = _business(d, rules)
    w = (Window.partitionBy(F.year(d), F.month(d)).orderBy(d)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.withColumn(out, F.when(biz, F.count_if(biz).over(w)).cast("smallint"))


def add_business_days_in_month(days: DataFrame, date_col: str = "calendar_date",
                               rules: int | Column = H.US_BANK, out: str = "business_days_in_month") -> DataFrame:
    """Number of business days in the date's month, repeated on every row of the month."""
    d = _d(days, date_col)
    return days.withColumn(out, F.count_if(_business(d, rules)).over(
        Window.partitionBy(F.year(d), F.month(d))).cast("smallint"))


def add_business_bounds(days: DataFrame, period: str, date_col: str = "calendar_date",
                        rules: int | Column = H.US_BANK) -> DataFrame:
    """``first_business_day_of_<period>`` and ``last_business_day_of_<period>`` for
    ``period`` in month, quarter, year, repeated on every row of the period."""
    d = _d(days, date_col)
    keys = {"month": [F.year(d), F.month(d)], "quarter": [F.year(d), F.quarter(d)], "year": [F.year(d)]}[period]
    w = Window.partitionBy(*keys)
    biz_date = F.when(_business(d, rules), d)
    return days.withColumns({
        f"first_business_day_of_{period}": F.min(biz_date).over(w),
        f"last_business_day_of_{period}": F.max(biz_date).over(w),
    })
