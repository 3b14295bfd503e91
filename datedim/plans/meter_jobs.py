"""Meter reading jobs: latest-delivery merge, duplicate report, dense series and
business-day profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.functions import holidays as H
from datedim.operators.densify import densify
from datedim.operators.enrich import enrich
from datedim.operators.periods import per_business_day, period_report
from datedim.operators.readings import merge_latest, split_deliveries
from datedim.plans.calendar_sql import with_calendar
from datedim.sources.tables import read_input
from datedim.sources.workspace import job_output
from datedim.streaming.upsert import upsert_readings, read_current_readings


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "meter_readings")


def merged_readings(spark: SparkSession, root: str) -> DataFrame:
    usable, _ = split_deliveries(readings(spark, root))
    return merge_latest(usable)


def merge_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the delivered readings into the stored current-readings table (latest
    delivery per meter and day) and return that table. Rows with a missing or invalid
    date key are quarantined with the reason; rerunning with the same input leaves
    the table's content unchanged."""
    table = job_output(spark, root, "meter_current_versioned")
    upsert_readings(spark, readings(spark, root), table)
    return read_current_readings(spark, table)


def reading_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Meter/day keys delivered more than once, with the number of distinct values."""
    rows = readings(spark, root).where(F.col("date_key").isNotNull())
    return (
        rows.groupBy("series_id", "date_key").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            (F.count_distinct("reading_value")
             + F.max(F.col("reading_value").isNull().cast("int"))).cast("bigint").alias("distinct_values"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        ).where(F.col("rows") > 1)
    )


def enrich_readings_by_date_key(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with calendar attributes matched on its integer yyyymmdd key."""
    rows = readings(spark, root).select("series_id", "date_key", "reading_value", "received_at")
    return enrich(rows, "date_key", ["calendar_date", "day_name", "is_weekend", "is_holiday", "business_day_of_month"],
                  key="yyyymmdd")


def densify_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's merged readings as a gap-free daily series; missing days get 0."""
    merged = merged_readings(spark, root).select("series_id", "reading_date", "reading_value")
    return densify(merged, ["series_id"], "reading_date", fill={"reading_value": 0.0})


def meter_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Per meter: first and last reading day, days with a reading, days without one."""
    usable, _ = split_deliveries(readings(spark, root))
    per_day = usable.select("series_id", "reading_date").distinct()
    spans = per_day.groupBy("series_id").agg(
        F.min("reading_date").alias("first_day"),
        F.max("reading_date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days_with_reading"),
    )
    return spans.withColumn(
        "missing_days",
        (F.datediff("last_day", "first_day") + 1 - F.col("days_with_reading")).cast("int"),
    )


def meter_monthly_consumption_per_business_day(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and month of the merged readings: days with a reading, their total, the
    month's business days and the total per business day."""
    merged = merged_readings(spark, root)
    rep = period_report(merged, "reading_date", "month", {
        "days": F.count(F.lit(1)).cast("bigint"),
        "total_value": F.sum("reading_value"),
    }, by={"series_id": F.col("series_id")})
    return rep.select("series_id", "yyyymm", "days", "total_value", "business_days",
                      per_business_day("total_value").alias("value_per_business_day"))


def meter_day_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per meter: merged readings on business days against the other days."""
    merged = merged_readings(spark, root)
    d = F.col("reading_date")
    biz = (D.in_range(d) & H.is_business_day(d, H.US_BANK)).alias("is_business_day")
    return merged.groupBy("series_id", biz).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg("reading_value").alias("mean_value"),
    )


# DuckDB SQL stating each job's result (tables registered as views under their names).
_MERGED_READINGS_SQL = """valid AS (
    SELECT DISTINCT r.series_id, r.date_key, c.calendar_date AS reading_date, r.reading_value, r.unit,
           r.quality_flag, r.received_at
    FROM meter_readings AS r JOIN calendar AS c ON c.yyyymmdd = r.date_key
),
merged AS (
    SELECT series_id, reading_date, reading_value, unit, quality_flag, received_at,
           CAST(count(*) OVER (PARTITION BY series_id, date_key) AS INTEGER) AS deliveries
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY series_id, date_key ORDER BY received_at DESC) = 1
)"""

MERGE_METER_READINGS_SQL = with_calendar(f"""
{_MERGED_READINGS_SQL}
SELECT * FROM merged
""")

READING_DUPLICATE_KEYS_SQL = """
SELECT series_id, date_key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT reading_value) + max(CASE WHEN reading_value IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS distinct_values,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM meter_readings WHERE date_key IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

ENRICH_READINGS_BY_DATE_KEY_SQL = with_calendar("""
SELECT r.series_id, r.date_key, r.reading_value, r.received_at, c.calendar_date, c.day_name, c.is_weekend,
       c.is_holiday, c.business_day_of_month
FROM meter_readings AS r LEFT JOIN calendar AS c ON c.yyyymmdd = r.date_key
""")

DENSIFY_METER_READINGS_SQL = with_calendar(f"""
{_MERGED_READINGS_SQL},
spans AS (SELECT series_id, min(reading_date) AS lo, max(reading_date) AS hi FROM merged GROUP BY 1),
grid AS (
    SELECT s.series_id, CAST(g.d AS DATE) AS reading_date
    FROM spans AS s, generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
)
SELECT g.series_id, g.reading_date,
       CASE WHEN m.reading_date IS NULL THEN 0.0 ELSE m.reading_value END AS reading_value,
       m.reading_date IS NULL AS is_filled
FROM grid AS g LEFT JOIN merged AS m ON m.series_id = g.series_id AND m.reading_date = g.reading_date
""")

METER_MISSING_DAYS_SQL = with_calendar("""
days AS (
    SELECT DISTINCT r.series_id, c.calendar_date AS d
    FROM meter_readings AS r JOIN calendar AS c ON c.yyyymmdd = r.date_key
)
SELECT series_id, min(d) AS first_day, max(d) AS last_day, CAST(count(*) AS INTEGER) AS days_with_reading,
       CAST(date_diff('day', min(d), max(d)) + 1 - count(*) AS INTEGER) AS missing_days
FROM days GROUP BY 1
""")

METER_DAY_TYPE_PROFILE_SQL = with_calendar(f"""
{_MERGED_READINGS_SQL}
SELECT m.series_id, c.is_business_day, CAST(count(*) AS BIGINT) AS days, avg(m.reading_value) AS mean_value
FROM merged AS m JOIN calendar AS c ON c.calendar_date = m.reading_date
GROUP BY 1, 2
""")

METER_MONTHLY_CONSUMPTION_PER_BUSINESS_DAY_SQL = with_calendar(f"""
{_MERGED_READINGS_SQL},
months AS (SELECT yyyymm, any_value(business_days_in_month) AS business_days FROM calendar GROUP BY yyyymm),
agg AS (
    SELECT series_id, CAST(year(reading_date) * 100 + month(reading_date) AS INTEGER) AS yyyymm,
           count(*) AS days, sum(reading_value) AS total_value
    FROM merged GROUP BY 1, 2
)
SELECT a.series_id, a.yyyymm, CAST(a.days AS BIGINT) AS days, a.total_value, m.business_days,
       a.total_value / m.business_days AS value_per_business_day
FROM agg AS a LEFT JOIN months AS m USING (yyyymm)
""")
