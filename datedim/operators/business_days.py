"""Business days between two dates of a fact row, both ends included.

Each date is looked up in a running count of business days (one row per calendar
day), so the count for a pair is a subtraction: ``cum[b] - cum[a] + biz[a]`` when
``a <= b`` and minus the same over ``b..a`` when reversed. The lookup is broadcast
twice, so fact rows are never shuffled and no range join is needed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.operators.dimension import US_BANK_CALENDAR, CalendarSpec, cached_cumulative_business_days
from datedim.operators.lookup import maybe_broadcast


def with_business_days_between(df: DataFrame, start: Column | str | _dt.date, end: Column | str | _dt.date,
                               out: str = "business_days",
                               spec: CalendarSpec = US_BANK_CALENDAR) -> DataFrame:
    """``df`` plus ``out``: business days from ``start`` to ``end`` (date or timestamp
    columns, or a fixed ``datetime.date`` such as a reporting date).

    NULL when either date is NULL or outside the calendar's range; negative when
    ``end`` precedes ``start``. A fixed date is looked up once, as a scalar subquery,
    instead of being joined.
    """
    cum = cached_cumulative_business_days(df.sparkSession, spec)

    def lookup(tag: str, value) -> tuple[DataFrame, dict[str, Column]]:
        if isinstance(value, _dt.date):
            row = cum.where(F.col("calendar_date") == F.lit(value))
            return df, {
                f"_{tag}": F.lit(value),
                f"_{tag}_date": row.select("calendar_date").scalar(),
                f"_{tag}_biz": row.select(F.col("is_business_day").cast("int")).scalar(),
                f"_{tag}_cum": row.select("cum_business_days").scalar(),
            }
        side = maybe_broadcast(cum.select(
            F.col("calendar_date").alias(f"_{tag}_date"),
            F.col("is_business_day").cast("int").alias(f"_{tag}_biz"),
            F.col("cum_business_days").alias(f"_{tag}_cum"),
        ), spec.days)
        return side, {f"_{tag}": D.to_date(value)}

    joined = df
    for tag, value in (("a", start), ("b", end)):
        side, cols = lookup(tag, value)
        joined = joined.withColumns(cols)
        if side is not df:
            joined = joined.join(side, F.col(f"_{tag}") == F.col(f"_{tag}_date"), "left")
    forward = F.col("_b_cum") - F.col("_a_cum") + F.col("_a_biz")
    backward = -(F.col("_a_cum") - F.col("_b_cum") + F.col("_b_biz"))
    count = (
        F.when(F.col("_a_date").isNull() | F.col("_b_date").isNull(), F.lit(None))
        .when(F.col("_a") <= F.col("_b"), forward)
        .otherwise(backward)
        .cast("int")
    )
    helpers = ["_a", "_b", "_a_date", "_a_biz", "_a_cum", "_b_date", "_b_biz", "_b_cum"]
    return joined.withColumn(out, count).drop(*helpers)


# The operator under its plain name: ``business_days_between(df, start, end)``.
business_days_between = with_business_days_between


def with_business_day_shifts(df: DataFrame, date_col: Column | str, shifts: dict[str, int | Column],
                             spec: CalendarSpec = US_BANK_CALENDAR) -> DataFrame:
    """``df`` plus one date column per entry of ``shifts`` (``name -> n``): the ``n``-th
    business day after ``date_col`` when ``n > 0``, before it when ``n < 0``, the date
    itself not counted; ``n = 0`` keeps a business day and moves any other day to the
    next business day. ``n`` may be a column.

    Business days are numbered by the running count, so the target of a date with count
    ``c`` is the business day numbered ``c + n`` (``n > 0``) or ``c - biz + n + 1``
    (``n <= 0``). Both lookups are broadcast equi-joins against tables fixed by the
    calendar's range. NULL when the date is NULL or outside the range, or the target
    falls outside it.
    """
    cum = cached_cumulative_business_days(df.sparkSession, spec)
    dates = maybe_broadcast(cum.select(
        F.col("calendar_date").alias("_s_date"),
        F.col("is_business_day").cast("int").alias("_s_biz"),
        F.col("cum_business_days").alias("_s_cum"),
    ), spec.days)
    joined = df.withColumn("_s", D.to_date(date_col)).join(dates, F.col("_s") == F.col("_s_date"), "left")
    helpers = ["_s", "_s_date", "_s_biz", "_s_cum"]
    for i, (name, n) in enumerate(shifts.items()):
        n = n if isinstance(n, Column) else F.lit(n)
        key, target = f"_s_k{i}", f"_s_t{i}"
        numbered = maybe_broadcast(cum.where(F.col("is_business_day")).select(
            F.col("cum_business_days").alias(key), F.col("calendar_date").alias(target)), spec.days)
        wanted = F.when(n > 0, F.col("_s_cum") + n).otherwise(F.col("_s_cum") - F.col("_s_biz") + n + 1)
        joined = (joined.withColumn(f"_s_w{i}", wanted)
                  .join(numbered, F.col(f"_s_w{i}") == F.col(key), "left")
                  .withColumnRenamed(target, name))
        helpers += [f"_s_w{i}", key]
    return joined.drop(*helpers)


def with_business_day_shift(df: DataFrame, date_col: Column | str, n: int | Column, out: str = "shifted_date",
                            spec: CalendarSpec = US_BANK_CALENDAR) -> DataFrame:
    """``df`` plus ``out``: the ``n``-th business day after (``n > 0``) or before
    (``n < 0``) ``date_col``; see :func:`with_business_day_shifts`."""
    return with_business_day_shifts(df, date_col, {out: n}, spec)


def with_business_day_number(df: DataFrame, date_col: Column | str, out: str = "business_day_number",
                             spec: CalendarSpec = US_BANK_CALENDAR) -> DataFrame:
    """``df`` plus ``out``: the running number, from the calendar's start, of the date's business day or, for
    other dates, of the next one. Neighbouring business days have neighbouring numbers, so spans of business days become
    plain arithmetic. NULL when the date is NULL or outside the calendar."""
    cum = cached_cumulative_business_days(df.sparkSession, spec)
    numbers = maybe_broadcast(cum.select(
        F.col("calendar_date").alias("_n_date"),
        (F.col("cum_business_days") + F.when(F.col("is_business_day"), 0).otherwise(1)).alias(out)), spec.days)
    return df.withColumn("_n", D.to_date(date_col)).join(numbers, F.col("_n") == F.col("_n_date"), "left").drop("_n", "_n_date")


def with_numbered_business_day(df: DataFrame, number: str, out: str = "business_date",
                               spec: CalendarSpec = US_BANK_CALENDAR) -> DataFrame:
    """``df`` plus ``out``: the date of the business day with this running number; NULL if the calendar has none."""
    days = maybe_broadcast(cached_cumulative_business_days(df.sparkSession, spec).where("is_business_day").select(
        F.col("cum_business_days").alias("_n_number"), F.col("calendar_date").alias(out)), spec.days)
    return df.join(days, F.col(number) == F.col("_n_number"), "left").drop("_n_number")
