"""Per-row calendar attributes computed directly from each fact row's date.

These need no lookup at all: every attribute is a column expression evaluated inside
the Parquet scan's code-generated stage, so the jobs are single narrow stages that
keep every input row (repeats included) and compute attributes for any date, also
outside the stored calendar's range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.functions import holidays as H
from datedim.plans.calendar_sql import with_calendar
from datedim.sources.tables import read_input


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, quarter, month and day of each ledger entry's posting date."""
    d = F.col("posting_date")
    return read_input(spark, root, "ledger_entries").select(
        "entry_id", "posting_date",
        D.year(d).alias("year"), D.quarter(d).alias("quarter"), D.month(d).alias("month"), D.day(d).alias("day"),
    )


def week_of_year(spark: SparkSession, root: str) -> DataFrame:
    """Week number of each event's date under the us and the ISO scheme."""
    d = D.to_date("ts")
    return read_input(spark, root, "events").select(
        "event_id", d.alias("event_date"), D.week_us(d).alias("week_us"), D.week_iso(d).alias("week_iso"),
    )


def day_of_week(spark: SparkSession, root: str) -> DataFrame:
    """Day-of-week number of each event's date, Sunday-first and Monday-first."""
    d = D.to_date("ts")
    return read_input(spark, root, "events").select(
        "event_id", d.alias("event_date"),
        D.day_of_week_us(d).alias("day_of_week_us"), D.day_of_week_iso(d).alias("day_of_week_iso"),
    )


def weekend_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether each service ticket was opened on a Saturday or Sunday."""
    d = D.to_date("opened_at")
    return read_input(spark, root, "service_tickets").select(
        "ticket_id", d.alias("opened_date"), D.is_weekend(d).alias("is_weekend"))


def leap_year_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether each ledger entry's posting date lies in a leap year."""
    return read_input(spark, root, "ledger_entries").select(
        "entry_id", "posting_date", D.is_leap_year("posting_date").alias("is_leap_year"))


def date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Integer month and date keys of each ledger entry's posting date."""
    return read_input(spark, root, "ledger_entries").select(
        "entry_id", "posting_date", D.yyyymm("posting_date").alias("yyyymm"),
        D.yyyymmdd("posting_date").alias("yyyymmdd"))


def date_names(spark: SparkSession, root: str) -> DataFrame:
    """Full English month and weekday names of each event's date."""
    d = D.to_date("ts")
    return read_input(spark, root, "events").select(
        "event_id", d.alias("event_date"), D.month_name(d).alias("month_name"), D.day_name(d).alias("day_name"))


def month_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last day of the month of each ledger entry's value date."""
    d = F.col("value_date")
    return read_input(spark, root, "ledger_entries").select(
        "entry_id", "value_date", D.first_day_of_month(d).alias("first_day_of_month"),
        D.last_day_of_month(d).alias("last_day_of_month"))


def quarter_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last day of the quarter of each ticket's resolution date."""
    d = D.to_date("resolved_at")
    return read_input(spark, root, "service_tickets").select(
        "ticket_id", d.alias("resolved_date"), D.first_day_of_quarter(d).alias("first_day_of_quarter"),
        D.last_day_of_quarter(d).alias("last_day_of_quarter"))


def year_bounds(spark: SparkSession, root: str) -> DataFrame:
    """January 1 and December 31 of each order's year."""
    d = D.to_date("o_orderdate")
    return read_input(spark, root, "orders").select(
        "o_orderkey", d.alias("order_date"), D.first_day_of_year(d).alias("first_day_of_year"),
        D.last_day_of_year(d).alias("last_day_of_year"))


def holiday_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether each ledger entry was posted on a US bank holiday (observed days included)."""
    return read_input(spark, root, "ledger_entries").select(
        "entry_id", "posting_date", H.is_holiday("posting_date", H.US_BANK).alias("is_holiday"))


def holiday_name(spark: SparkSession, root: str) -> DataFrame:
    """Name of the US bank holiday, if any, on which each event falls."""
    d = D.to_date("ts")
    return read_input(spark, root, "events").select(
        "event_id", d.alias("event_date"), H.holiday_name(d, H.US_BANK).alias("holiday_name"))


def business_day_filter(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed on a business day of the standard calendar, all columns unchanged."""
    orders = read_input(spark, root, "orders")
    d = D.to_date("o_orderdate")
    return orders.where(D.timestamp_in_range("o_orderdate") & H.is_business_day(d, H.US_BANK))


# DuckDB SQL stating each job's result (tables registered as views under their names).
HOLIDAY_NAME_CASE_SQL = """CASE
    WHEN month({d}) = 1 AND day({d}) = 1 THEN 'New Year''s Day'
    WHEN month({d}) = 12 AND day({d}) = 31 AND isodow({d}) = 5 THEN 'New Year''s Day'
    WHEN month({d}) = 1 AND day({d}) = 2 AND isodow({d}) = 1 THEN 'New Year''s Day'
    WHEN month({d}) = 1 AND isodow({d}) = 1 AND day({d}) BETWEEN 15 AND 21 THEN 'Martin Luther King Jr. Day'
    WHEN month({d}) = 5 AND isodow({d}) = 1 AND day({d}) > day(last_day({d})) - 7 THEN 'Memorial Day'
    WHEN month({d}) = 7 AND day({d}) = 4 THEN 'Independence Day'
    WHEN month({d}) = 7 AND day({d}) = 3 AND isodow({d}) = 5 THEN 'Independence Day'
    WHEN month({d}) = 7 AND day({d}) = 5 AND isodow({d}) = 1 THEN 'Independence Day'
    WHEN month({d}) = 9 AND isodow({d}) = 1 AND day({d}) <= 7 THEN 'Labor Day'
    WHEN month({d}) = 11 AND isodow({d}) = 4 AND day({d}) BETWEEN 22 AND 28 THEN 'Thanksgiving Day'
    WHEN month({d}) = 12 AND day({d}) = 25 THEN 'Christmas'
    WHEN month({d}) = 12 AND day({d}) = 24 AND isodow({d}) = 5 THEN 'Christmas'
    WHEN month({d}) = 12 AND day({d}) = 26 AND isodow({d}) = 1 THEN 'Christmas'
    WHEN month({d}) = 11 AND day({d}) = 11 THEN 'Veterans Day'
    WHEN month({d}) = 11 AND day({d}) = 10 AND isodow({d}) = 5 THEN 'Veterans Day'
    WHEN month({d}) = 11 AND day({d}) = 12 AND isodow({d}) = 1 THEN 'Veterans Day'
    WHEN month({d}) = 2 AND isodow({d}) = 1 AND day({d}) BETWEEN 15 AND 21 THEN 'Presidents Day'
    WHEN month({d}) = 10 AND isodow({d}) = 1 AND day({d}) BETWEEN 8 AND 14 THEN 'Columbus Day'
END"""

DATE_PARTS_SQL = """
SELECT entry_id, posting_date,
       CAST(year(posting_date) AS SMALLINT) AS year, CAST(quarter(posting_date) AS SMALLINT) AS quarter,
       CAST(month(posting_date) AS SMALLINT) AS month, CAST(day(posting_date) AS SMALLINT) AS day
FROM ledger_entries
"""

WEEK_OF_YEAR_SQL = """
SELECT event_id, CAST(ts AS DATE) AS event_date,
       CAST((dayofyear(CAST(ts AS DATE)) + isodow(make_date(year(ts), 1, 1)) % 7 - 1) // 7 + 1 AS SMALLINT) AS week_us,
       CAST(weekofyear(CAST(ts AS DATE)) AS SMALLINT) AS week_iso
FROM events
"""

DAY_OF_WEEK_SQL = """
SELECT event_id, CAST(ts AS DATE) AS event_date,
       CAST(isodow(ts) % 7 + 1 AS SMALLINT) AS day_of_week_us, CAST(isodow(ts) AS SMALLINT) AS day_of_week_iso
FROM events
"""

WEEKEND_FLAG_SQL = """
SELECT ticket_id, CAST(opened_at AS DATE) AS opened_date, isodow(opened_at) >= 6 AS is_weekend
FROM service_tickets
"""

LEAP_YEAR_FLAG_SQL = """
SELECT entry_id, posting_date,
       (year(posting_date) % 4 = 0 AND year(posting_date) % 100 <> 0) OR year(posting_date) % 400 = 0
           AS is_leap_year
FROM ledger_entries
"""

DATE_KEYS_SQL = """
SELECT entry_id, posting_date,
       CAST(year(posting_date) * 100 + month(posting_date) AS INTEGER) AS yyyymm,
       CAST(year(posting_date) * 10000 + month(posting_date) * 100 + day(posting_date) AS INTEGER) AS yyyymmdd
FROM ledger_entries
"""

DATE_NAMES_SQL = """
SELECT event_id, CAST(ts AS DATE) AS event_date, strftime(ts, '%B') AS month_name, strftime(ts, '%A') AS day_name
FROM events
"""

MONTH_BOUNDS_SQL = """
SELECT entry_id, value_date, CAST(date_trunc('month', value_date) AS DATE) AS first_day_of_month,
       CAST(last_day(value_date) AS DATE) AS last_day_of_month
FROM ledger_entries
"""

QUARTER_BOUNDS_SQL = """
SELECT ticket_id, CAST(resolved_at AS DATE) AS resolved_date,
       CAST(date_trunc('quarter', resolved_at) AS DATE) AS first_day_of_quarter,
       CAST(date_trunc('quarter', resolved_at) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS last_day_of_quarter
FROM service_tickets
"""

YEAR_BOUNDS_SQL = """
SELECT o_orderkey, CAST(o_orderdate AS DATE) AS order_date,
       make_date(year(o_orderdate), 1, 1) AS first_day_of_year, make_date(year(o_orderdate), 12, 31) AS last_day_of_year
FROM orders
"""

HOLIDAY_FLAG_SQL = f"""
SELECT entry_id, posting_date,
       CASE WHEN posting_date IS NOT NULL THEN ({HOLIDAY_NAME_CASE_SQL.format(d="posting_date")}) IS NOT NULL END
           AS is_holiday
FROM ledger_entries
"""

HOLIDAY_NAME_SQL = f"""
SELECT event_id, CAST(ts AS DATE) AS event_date, {HOLIDAY_NAME_CASE_SQL.format(d="CAST(ts AS DATE)")} AS holiday_name
FROM events
"""

BUSINESS_DAY_FILTER_SQL = with_calendar("""
SELECT o.* FROM orders AS o JOIN calendar AS c ON c.calendar_date = CAST(o.o_orderdate AS DATE)
WHERE c.is_business_day
""")
