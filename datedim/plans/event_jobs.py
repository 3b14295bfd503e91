"""Event-table calendar enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datedim.functions import dates as D
from datedim.operators.enrich import enrich
from datedim.plans.calendar_sql import with_calendar
from datedim.sources.tables import read_input


def events_calendar_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its calendar date and that date's weekend, holiday, business-day,
    week and month attributes."""
    rows = read_input(spark, root, "events").select("event_id", "ts", "user_id").withColumn(
        "event_date", D.to_date("ts"))
    return enrich(rows, "event_date", [
        "is_weekend", "is_holiday", "holiday_name", "business_day_of_month", "week", "yyyymm"])


# DuckDB SQL stating the job's result (tables registered as views under their names).
EVENTS_CALENDAR_ENRICHMENT_SQL = with_calendar("""
SELECT e.event_id, e.ts, e.user_id, CAST(e.ts AS DATE) AS event_date, c.is_weekend, c.is_holiday, c.holiday_name,
       c.business_day_of_month, c.week, c.yyyymm
FROM events AS e LEFT JOIN calendar AS c ON c.calendar_date = CAST(e.ts AS DATE)
""")
