"""DuckDB SQL stating what the standard-calendar queries return.

``US_BANK_CALENDAR_CTE`` is the standard dimension (1900-01-01..2099-12-31, every US
bank holiday rule, weekends off, us weeks) written as SQL common table expressions,
independently of the Spark build: n-th weekdays are matched by their day-of-month
range instead of arithmetic on the day number. The other constants use it to state
each query's result over the same input tables, registered as views under their
table names.
"""

US_BANK_CALENDAR_CTE = """
cal_days AS (
    SELECT CAST(g.d AS DATE) AS calendar_date
    FROM generate_series(TIMESTAMP '1900-01-01', TIMESTAMP '2099-12-31', INTERVAL 1 DAY) AS g(d)
),
cal_parts AS (
    SELECT calendar_date,
           CAST(year(calendar_date) AS SMALLINT) AS year,
           CAST(quarter(calendar_date) AS SMALLINT) AS quarter,
           CAST(month(calendar_date) AS SMALLINT) AS month,
           CAST(day(calendar_date) AS SMALLINT) AS day,
           CAST(isodow(calendar_date) AS INTEGER) AS iso_dow,
           CAST(day(last_day(calendar_date)) AS INTEGER) AS month_length,
           CAST(dayofyear(calendar_date) AS INTEGER) AS day_of_year,
           CAST(isodow(make_date(year(calendar_date), 1, 1)) AS INTEGER) AS jan1_iso_dow
    FROM cal_days
),
cal_named AS (
    SELECT *,
        CASE
            WHEN month = 1 AND day = 1 THEN 'New Year''s Day'
            WHEN month = 12 AND day = 31 AND iso_dow = 5 THEN 'New Year''s Day'
            WHEN month = 1 AND day = 2 AND iso_dow = 1 THEN 'New Year''s Day'
            WHEN month = 1 AND iso_dow = 1 AND day BETWEEN 15 AND 21 THEN 'Martin Luther King Jr. Day'
            WHEN month = 5 AND iso_dow = 1 AND day > month_length - 7 THEN 'Memorial Day'
            WHEN month = 7 AND day = 4 THEN 'Independence Day'
            WHEN month = 7 AND day = 3 AND iso_dow = 5 THEN 'Independence Day'
            WHEN month = 7 AND day = 5 AND iso_dow = 1 THEN 'Independence Day'
            WHEN month = 9 AND iso_dow = 1 AND day <= 7 THEN 'Labor Day'
            WHEN month = 11 AND iso_dow = 4 AND day BETWEEN 22 AND 28 THEN 'Thanksgiving Day'
            WHEN month = 12 AND day = 25 THEN 'Christmas'
            WHEN month = 12 AND day = 24 AND iso_dow = 5 THEN 'Christmas'
            WHEN month = 12 AND day = 26 AND iso_dow = 1 THEN 'Christmas'
            WHEN month = 11 AND day = 11 THEN 'Veterans Day'
            WHEN month = 11 AND day = 10 AND iso_dow = 5 THEN 'Veterans Day'
            WHEN month = 11 AND day = 12 AND iso_dow = 1 THEN 'Veterans Day'
            WHEN month = 2 AND iso_dow = 1 AND day BETWEEN 15 AND 21 THEN 'Presidents Day'
            WHEN month = 10 AND iso_dow = 1 AND day BETWEEN 8 AND 14 THEN 'Columbus Day'
        END AS holiday_name
    FROM cal_parts
),
cal_flags AS (
    SELECT *,
        iso_dow >= 6 AS is_weekend,
        holiday_name IS NOT NULL AS is_holiday,
        iso_dow < 6 AND holiday_name IS NULL AS is_business_day
    FROM cal_named
),
calendar AS (
    SELECT
        calendar_date, is_weekend, is_holiday,
        (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 AS is_leap_year,
        year, quarter, month,
        CAST((day_of_year + (jan1_iso_dow % 7) - 1) // 7 + 1 AS SMALLINT) AS week,
        day,
        CAST(iso_dow % 7 + 1 AS SMALLINT) AS day_of_week,
        CASE WHEN is_business_day THEN CAST(sum(CASE WHEN is_business_day THEN 1 ELSE 0 END) OVER (
            PARTITION BY year, month ORDER BY calendar_date ROWS UNBOUNDED PRECEDING) AS SMALLINT) END
            AS business_day_of_month,
        CAST(sum(CASE WHEN is_business_day THEN 1 ELSE 0 END) OVER (PARTITION BY year, month) AS SMALLINT)
            AS business_days_in_month,
        CAST(year AS INTEGER) * 100 + month AS yyyymm,
        CAST(year AS INTEGER) * 10000 + month * 100 + day AS yyyymmdd,
        strftime(calendar_date, '%B') AS month_name,
        strftime(calendar_date, '%A') AS day_name,
        make_date(year, month, 1) AS first_day_of_month,
        CAST(last_day(calendar_date) AS DATE) AS last_day_of_month,
        min(CASE WHEN is_business_day THEN calendar_date END) OVER (PARTITION BY year, month)
            AS first_business_day_of_month,
        max(CASE WHEN is_business_day THEN calendar_date END) OVER (PARTITION BY year, month)
            AS last_business_day_of_month,
        make_date(year, (quarter - 1) * 3 + 1, 1) AS first_day_of_quarter,
        CAST(last_day(make_date(year, quarter * 3, 1)) AS DATE) AS last_day_of_quarter,
        min(CASE WHEN is_business_day THEN calendar_date END) OVER (PARTITION BY year, quarter)
            AS first_business_day_of_quarter,
        max(CASE WHEN is_business_day THEN calendar_date END) OVER (PARTITION BY year, quarter)
            AS last_business_day_of_quarter,
        make_date(year, 1, 1) AS first_day_of_year,
        make_date(year, 12, 31) AS last_day_of_year,
        min(CASE WHEN is_business_day THEN calendar_date END) OVER (PARTITION BY year)
            AS first_business_day_of_year,
        max(CASE WHEN is_business_day THEN calendar_date END) OVER (PARTITION BY year)
            AS last_business_day_of_year,
        holiday_name,
        is_business_day,
        CAST(sum(CASE WHEN is_business_day THEN 1 ELSE 0 END) OVER (
            ORDER BY calendar_date ROWS UNBOUNDED PRECEDING) AS INTEGER) AS cum_business_days
    FROM cal_flags
)
"""

CALENDAR_COLUMNS_SQL = """calendar_date, is_weekend, is_holiday, is_leap_year, year, quarter, month, week, day,
    day_of_week, business_day_of_month, business_days_in_month, yyyymm, yyyymmdd, month_name, day_name,
    first_day_of_month, last_day_of_month, first_business_day_of_month, last_business_day_of_month,
    first_day_of_quarter, last_day_of_quarter, first_business_day_of_quarter, last_business_day_of_quarter,
    first_day_of_year, last_day_of_year, first_business_day_of_year, last_business_day_of_year, holiday_name"""


def with_calendar(body: str) -> str:
    """``WITH <calendar CTEs>, <body>``: ``body`` starts with further CTEs or ``SELECT``."""
    body = body.strip()
    if body.upper().startswith("SELECT"):
        return f"WITH {US_BANK_CALENDAR_CTE}\n{body}"
    return f"WITH {US_BANK_CALENDAR_CTE},\n{body}"


def business_days_expr(a: str, b: str) -> str:
    """SQL expression for business days between the dates of two joined ``calendar``
    rows ``a`` and ``b`` (both ends included, negative when reversed, NULL when either
    row is missing, i.e. the date is NULL or outside the calendar)."""
    return f"""CASE
        WHEN {a}.calendar_date IS NULL OR {b}.calendar_date IS NULL THEN NULL
        WHEN {a}.calendar_date <= {b}.calendar_date
            THEN {b}.cum_business_days - {a}.cum_business_days + CAST({a}.is_business_day AS INTEGER)
        ELSE -({a}.cum_business_days - {b}.cum_business_days + CAST({b}.is_business_day AS INTEGER))
        END"""


BUILD_CALENDAR_DIMENSION_SQL = with_calendar(f"SELECT {CALENDAR_COLUMNS_SQL} FROM calendar")

READ_CALENDAR_RANGE_SQL = with_calendar(
    f"SELECT {CALENDAR_COLUMNS_SQL} FROM calendar WHERE calendar_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'")

CALENDAR_YEAR_SUMMARY_SQL = with_calendar("""
SELECT year,
       CAST(count(*) AS INTEGER) AS days,
       CAST(count(*) FILTER (WHERE is_weekend) AS INTEGER) AS weekend_days,
       CAST(count(*) FILTER (WHERE is_holiday) AS INTEGER) AS holidays,
       CAST(count(*) FILTER (WHERE is_holiday AND is_weekend) AS INTEGER) AS weekend_holidays,
       CAST(count(business_day_of_month) AS INTEGER) AS business_days,
       bool_and(is_leap_year) AS is_leap_year
FROM calendar GROUP BY year
""")

HOLIDAY_COUNTS_BY_NAME_SQL = with_calendar("""
SELECT holiday_name, CAST(count(*) AS INTEGER) AS dates,
       CAST(count(*) FILTER (WHERE is_weekend) AS INTEGER) AS on_weekend
FROM calendar WHERE holiday_name IS NOT NULL GROUP BY holiday_name
""")

BUSINESS_DAY_NUMBER_SQL = with_calendar("SELECT calendar_date, business_day_of_month FROM calendar")

MONTH_BUSINESS_SUMMARY_SQL = with_calendar("""
SELECT yyyymm, min(calendar_date) AS first_day, max(calendar_date) AS last_day,
       min(CASE WHEN is_business_day THEN calendar_date END) AS first_business_day,
       max(CASE WHEN is_business_day THEN calendar_date END) AS last_business_day,
       CAST(count(*) FILTER (WHERE is_business_day) AS SMALLINT) AS business_days
FROM calendar GROUP BY yyyymm
""")

QUARTER_BUSINESS_BOUNDS_SQL = with_calendar("""
SELECT year, quarter, min(calendar_date) AS first_day, max(calendar_date) AS last_day,
       min(CASE WHEN is_business_day THEN calendar_date END) AS first_business_day,
       max(CASE WHEN is_business_day THEN calendar_date END) AS last_business_day,
       CAST(count(*) FILTER (WHERE is_business_day) AS SMALLINT) AS business_days
FROM calendar GROUP BY year, quarter
""")

YEAR_BUSINESS_BOUNDS_SQL = with_calendar("""
SELECT year,
       min(CASE WHEN is_business_day THEN calendar_date END) AS first_business_day,
       max(CASE WHEN is_business_day THEN calendar_date END) AS last_business_day,
       CAST(count(*) FILTER (WHERE is_business_day) AS SMALLINT) AS business_days
FROM calendar GROUP BY year
""")

WEEK_BUSINESS_SUMMARY_SQL = with_calendar("""
SELECT year, week, min(calendar_date) AS first_date, max(calendar_date) AS last_date,
       CAST(count(*) AS SMALLINT) AS days,
       CAST(count(*) FILTER (WHERE is_business_day) AS SMALLINT) AS business_days
FROM calendar GROUP BY year, week
""")

CALENDAR_BUSINESS_BOUNDS_BY_JOIN_SQL = with_calendar("""
SELECT calendar_date, first_business_day_of_month, last_business_day_of_month,
       first_business_day_of_quarter, last_business_day_of_quarter,
       first_business_day_of_year, last_business_day_of_year
FROM calendar
""")

CALENDAR_QUALITY_REPORT_SQL = with_calendar("""
SELECT 'duplicate_calendar_date' AS check_name,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS failing_rows
FROM (SELECT calendar_date, count(*) AS n FROM calendar GROUP BY calendar_date)
UNION ALL
SELECT 'duplicate_yyyymmdd', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT yyyymmdd, count(*) AS n FROM calendar GROUP BY yyyymmdd)
UNION ALL
SELECT 'null_' || c.name, CAST(0 AS BIGINT)
FROM (SELECT unnest(['calendar_date', 'is_weekend', 'is_holiday', 'is_leap_year', 'year', 'quarter', 'month',
    'week', 'day', 'day_of_week', 'business_days_in_month', 'yyyymm', 'yyyymmdd', 'month_name', 'day_name',
    'first_day_of_month', 'last_day_of_month', 'first_business_day_of_month', 'last_business_day_of_month',
    'first_day_of_quarter', 'last_day_of_quarter', 'first_business_day_of_quarter',
    'last_business_day_of_quarter', 'first_day_of_year', 'last_day_of_year', 'first_business_day_of_year',
    'last_business_day_of_year']) AS name) AS c
""")

DATE_RANGE_SERIES_SQL = """
SELECT CAST(g.d AS DATE) AS calendar_date
FROM (SELECT DISTINCT start_date, end_date FROM calendar_configs
      WHERE lower(trim(config_name)) = 'us_bank_full') AS r,
     generate_series(CAST(r.start_date AS TIMESTAMP), CAST(r.end_date AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
"""

INVALID_CALENDAR_CONFIGS_SQL = """
SELECT config_id, config_name, reason FROM (
    SELECT config_id, config_name,
        CASE
            WHEN start_date IS NULL OR end_date IS NULL THEN 'missing_range'
            WHEN end_date < start_date THEN 'reversed_range'
            WHEN start_date < DATE '1900-01-01' OR end_date > DATE '2099-12-31' THEN 'out_of_range'
            WHEN holiday_mask IS NULL THEN 'missing_mask'
            WHEN holiday_mask < 0 OR (holiday_mask & ~CAST(260108287 AS BIGINT)) <> 0 THEN 'unknown_bits'
            WHEN coalesce(lower(trim(week_scheme)), 'us') NOT IN ('us', 'iso') THEN 'bad_week_scheme'
        END AS reason
    FROM calendar_configs
) WHERE reason IS NOT NULL
"""

BUSINESS_DAYS_BETWEEN_SQL = with_calendar(f"""
SELECT r.start_date, r.end_date, CAST({business_days_expr('ca', 'cb')} AS INTEGER) AS business_days
FROM calendar_configs AS r
LEFT JOIN calendar AS ca ON ca.calendar_date = r.start_date
LEFT JOIN calendar AS cb ON cb.calendar_date = r.end_date
""")

HOLIDAY_DATES_SQL = with_calendar("""
rules(rule_bit, holiday_name, m, d, dow, nth) AS (VALUES
    (4, 'New Year''s Day', 1, 1, NULL, NULL),
    (8, 'New Year''s Day', 12, 31, 5, NULL),
    (16, 'New Year''s Day', 1, 2, 1, NULL),
    (32, 'Martin Luther King Jr. Day', 1, NULL, 1, 3),
    (64, 'Memorial Day', 5, NULL, 1, -1),
    (128, 'Independence Day', 7, 4, NULL, NULL),
    (256, 'Independence Day', 7, 3, 5, NULL),
    (512, 'Independence Day', 7, 5, 1, NULL),
    (1024, 'Labor Day', 9, NULL, 1, 1),
    (2048, 'Thanksgiving Day', 11, NULL, 4, 4),
    (8192, 'Christmas', 12, 25, NULL, NULL),
    (16384, 'Christmas', 12, 24, 5, NULL),
    (32768, 'Christmas', 12, 26, 1, NULL),
    (33554432, 'Veterans Day', 11, 11, NULL, NULL),
    (67108864, 'Veterans Day', 11, 10, 5, NULL),
    (134217728, 'Veterans Day', 11, 12, 1, NULL),
    (8388608, 'Presidents Day', 2, NULL, 1, 3),
    (16777216, 'Columbus Day', 10, NULL, 1, 2)
)
SELECT c.calendar_date, CAST(r.rule_bit AS BIGINT) AS rule_bit, r.holiday_name
FROM cal_parts AS c JOIN rules AS r ON c.month = r.m
WHERE (r.d IS NULL OR c.day = r.d)
  AND (r.dow IS NULL OR c.iso_dow = r.dow)
  AND (r.nth IS NULL OR (r.nth = -1 AND c.day > c.month_length - 7) OR (r.nth > 0 AND (c.day - 1) // 7 + 1 = r.nth))
""")
