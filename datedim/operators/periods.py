"""Per-period business-day facts of a calendar and period reports over fact tables.

Fact rows are aggregated by period keys computed from their own dates (partial
aggregation runs before the shuffle), and only the aggregated rows, one per period,
are joined with the calendar's business-day counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.operators.dimension import US_BANK_CALENDAR, CalendarSpec, cached_calendar
from datedim.operators.lookup import maybe_broadcast

PERIODS = ("month", "quarter", "year")


def period_keys(date: Column | str, period: str) -> dict[str, Column]:
    """Key columns of a date's period: ``yyyymm``, ``(year, quarter)`` or ``year``."""
    d = D.col_of(date)
    if period == "month":
        return {"yyyymm": D.yyyymm(d)}
    if period == "quarter":
        return {"year": D.year(d), "quarter": D.quarter(d)}
    if period == "year":
        return {"year": D.year(d)}
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def period_rows_bound(spec: CalendarSpec, period: str) -> int:
    years = spec.end.year - spec.start.year + 1
    return years * {"month": 12, "quarter": 4, "year": 1}[period]


def period_summary(spark: SparkSession, period: str, spec: CalendarSpec = US_BANK_CALENDAR,
                   cal: DataFrame | None = None) -> DataFrame:
    """One row per period of the calendar: its keys, first and last day, first and last
    business day and number of business days."""
    cal = cal if cal is not None else cached_calendar(spark, spec)
    keys = list(period_keys("calendar_date", period))
    biz = F.col("business_day_of_month").isNotNull()
    biz_date = F.when(biz, F.col("calendar_date"))
    return cal.groupBy(*keys).agg(
        F.min("calendar_date").alias("first_day"),
        F.max("calendar_date").alias("last_day"),
        F.min(biz_date).alias("first_business_day"),
        F.max(biz_date).alias("last_business_day"),
        F.count_if(biz).cast("smallint").alias("business_days"),
    )


def period_business_days(spark: SparkSession, period: str, spec: CalendarSpec = US_BANK_CALENDAR) -> DataFrame:
    """``keys..., business_days`` for every period of the calendar."""
    keys = list(period_keys("calendar_date", period))
    return period_summary(spark, period, spec).select(*keys, "business_days")


def period_report(facts: DataFrame, date: Column | str, period: str, aggregates: dict[str, Column],
                  spec: CalendarSpec = US_BANK_CALENDAR, by: dict[str, Column] | None = None) -> DataFrame:
    """Aggregate ``facts`` by the period of ``date`` (and the extra keys ``by``) and
    attach the period's number of business days, taken from the calendar, not from the
    facts. Rows with a NULL date are left out; a period outside the calendar gets a
    NULL count."""
    d = D.to_date(date)
    keys = period_keys(d, period)
    extra = dict(by or {})
    grouped = (
        facts.where(d.isNotNull())
        .groupBy(*[c.alias(k) for k, c in keys.items()], *[c.alias(k) for k, c in extra.items()])
        .agg(*[c.alias(name) for name, c in aggregates.items()])
    )
    bd = maybe_broadcast(period_business_days(facts.sparkSession, period, spec), period_rows_bound(spec, period))
    return grouped.join(bd, list(keys), "left")


def per_business_day(total: Column | str, business_days: Column | str = "business_days") -> Column:
    """``total / business_days`` as a double; NULL when there are no business days."""
    bd = D.col_of(business_days)
    return F.when(bd > 0, D.col_of(total).cast("double") / bd)
