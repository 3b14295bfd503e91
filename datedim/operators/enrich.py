"""Attach calendar attributes to fact rows (a left join on the date or the date key)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.operators.dimension import CALENDAR_COLUMN_NAMES, US_BANK_CALENDAR, CalendarSpec, cached_calendar
from datedim.operators.lookup import maybe_broadcast


def enrich(facts: DataFrame, date_expr: Column | str, columns: list[str] | None = None,
           spec: CalendarSpec = US_BANK_CALENDAR, cal: DataFrame | None = None,
           key: str = "calendar_date", prefix: str = "", cal_rows: int | None = None) -> DataFrame:
    """Every fact row, followed by the chosen dimension columns for ``date_expr``.

    ``date_expr`` is a date (or a timestamp, reduced to its calendar date) when ``key``
    is ``calendar_date``, or an integer when ``key`` is ``yyyymmdd``. Rows whose value
    is NULL or has no dimension row get NULLs, and the row count never changes since
    the dimension key is unique. The dimension is built from ``spec`` unless a stored
    one is passed as ``cal`` together with its row count ``cal_rows``.
    """
    columns = list(columns or CALENDAR_COLUMN_NAMES)
    if cal is None:
        cal, cal_rows = cached_calendar(facts.sparkSession, spec), spec.days
    join_key = "_enrich_key"
    lookup = cal.select(F.col(key).alias(join_key), *[F.col(c).alias(prefix + c) for c in columns])
    fact_key = D.col_of(date_expr)
    if key == "calendar_date":
        fact_key = D.to_date(fact_key)
    out = facts.join(maybe_broadcast(lookup, cal_rows), fact_key == F.col(join_key), "left")
    return out.drop(join_key)
