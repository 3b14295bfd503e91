"""Service-ticket jobs: business days to resolve, backlog age and resolution reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.operators.business_days import with_business_day_shift, with_business_days_between
from datedim.plans.calendar_sql import business_days_expr, with_calendar
from datedim.sources.tables import read_input

# Reporting date of the backlog age report.
DEFAULT_AS_OF = _dt.date(2025, 12, 31)

# Business days after the opening day by which a first response is due.
DEFAULT_RESPONSE_TARGET_BUSINESS_DAYS = 1


def tickets(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "service_tickets")


def queue_key(c="queue") -> F.Column:
    return F.lower(F.trim(D.col_of(c)))


def with_resolution_days(df: DataFrame) -> DataFrame:
    df = df.withColumns({"opened_date": D.to_date("opened_at"), "resolved_date": D.to_date("resolved_at")})
    return with_business_days_between(df, "opened_date", "resolved_date")


def ticket_business_days_to_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Business days from each ticket's opening to its resolution."""
    rows = tickets(spark, root).select("ticket_id", "opened_at", "resolved_at")
    return with_resolution_days(rows).select("ticket_id", "opened_date", "resolved_date", "business_days")


def open_ticket_age(spark: SparkSession, root: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """For each ticket without a resolution time: business days from opening to ``as_of``."""
    rows = tickets(spark, root).where(F.col("resolved_at").isNull()).select(
        "ticket_id", queue_key().alias("queue"), D.to_date("opened_at").alias("opened_date"))
    out = with_business_days_between(rows, "opened_date", as_of, out="age_business_days")
    return out.select("ticket_id", "queue", "opened_date", "age_business_days")


def open_ticket_age_business_days(spark: SparkSession, root: str) -> DataFrame:
    """Backlog age in business days at the default reporting date."""
    return open_ticket_age(spark, root, DEFAULT_AS_OF)


def resolved_in_order() -> F.Column:
    return F.col("resolved_at").isNotNull() & (F.col("resolved_at") >= F.col("opened_at"))


def ticket_monthly_resolution_report(spark: SparkSession, root: str) -> DataFrame:
    """Per opening month and queue: tickets, resolved tickets, mean business days to resolve."""
    rows = with_resolution_days(tickets(spark, root).select("ticket_id", "queue", "opened_at", "resolved_at"))
    resolved = resolved_in_order()
    return rows.groupBy(D.yyyymm("opened_date").alias("yyyymm"), queue_key().alias("queue")).agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        F.count_if(resolved).cast("bigint").alias("resolved"),
        F.avg(F.when(resolved, F.col("business_days"))).alias("mean_business_days"),
    )


def ticket_first_response_business_days(spark: SparkSession, root: str) -> DataFrame:
    """Business days from each ticket's opening to its first response (a service-level
    measure), with the queue and priority normalized for reporting."""
    rows = tickets(spark, root).select(
        "ticket_id", queue_key().alias("queue"), F.upper(F.trim("priority")).alias("priority"),
        D.to_date("opened_at").alias("opened_date"), D.to_date("first_response_at").alias("first_response_date"))
    out = with_business_days_between(rows, "opened_date", "first_response_date")
    return out.select("ticket_id", "queue", "priority", "opened_date", "first_response_date", "business_days")


def first_response_target_report(spark: SparkSession, root: str,
                                 target_days: int = DEFAULT_RESPONSE_TARGET_BUSINESS_DAYS) -> DataFrame:
    """Per opening month, queue and priority: tickets, tickets with a first response
    (at or after opening), tickets answered by the ``target_days``-th business day
    after the opening day, and that count's share of all tickets.

    The due date is a business-day shift of the opening date (broadcast lookups), so
    the facts are shuffled only once, by the partially aggregated report keys.
    """
    rows = tickets(spark, root).select(
        queue_key().alias("queue"), F.upper(F.trim("priority")).alias("priority"), "opened_at", "first_response_at")
    rows = with_business_day_shift(rows.withColumn("opened_date", D.to_date("opened_at")), "opened_date",
                                   target_days, out="due_date")
    responded = F.col("first_response_at").isNotNull() & (F.col("first_response_at") >= F.col("opened_at"))
    on_time = responded & (D.to_date("first_response_at") <= F.col("due_date"))
    rep = rows.groupBy(D.yyyymm("opened_date").alias("yyyymm"), "queue", "priority").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        F.count_if(responded).cast("bigint").alias("responded"),
        F.count_if(on_time).cast("bigint").alias("within_target"),
    )
    return rep.withColumn("share_within_target", F.col("within_target") / F.col("tickets"))


def ticket_first_response_target_report(spark: SparkSession, root: str) -> DataFrame:
    """The first-response report for the default target of one business day."""
    return first_response_target_report(spark, root, DEFAULT_RESPONSE_TARGET_BUSINESS_DAYS)


def approx_ticket_resolution_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of business days to resolve per queue, estimated with
    Spark's streaming quantile summary (relative rank error 1/10,000)."""
    rows = with_resolution_days(tickets(spark, root).select("queue", "opened_at", "resolved_at"))
    values = rows.where(resolved_in_order() & F.col("business_days").isNotNull())
    return values.groupBy(queue_key().alias("queue")).agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        F.percentile_approx("business_days", [0.5, 0.9], 10000).alias("_q"),
    ).select("queue", "tickets", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


# DuckDB SQL stating each job's result (tables registered as views under their names).
_RESOLUTION_DAYS_SQL = f"""resolution AS (
    SELECT t.*, CAST(t.opened_at AS DATE) AS opened_date, CAST(t.resolved_at AS DATE) AS resolved_date,
           CAST({business_days_expr('ca', 'cb')} AS INTEGER) AS business_days
    FROM service_tickets AS t
    LEFT JOIN calendar AS ca ON ca.calendar_date = CAST(t.opened_at AS DATE)
    LEFT JOIN calendar AS cb ON cb.calendar_date = CAST(t.resolved_at AS DATE)
)"""

TICKET_BUSINESS_DAYS_TO_RESOLVE_SQL = with_calendar(f"""
{_RESOLUTION_DAYS_SQL}
SELECT ticket_id, opened_date, resolved_date, business_days FROM resolution
""")

OPEN_TICKET_AGE_BUSINESS_DAYS_SQL = with_calendar(f"""
SELECT t.ticket_id, lower(trim(t.queue)) AS queue, CAST(t.opened_at AS DATE) AS opened_date,
       CAST({business_days_expr('ca', 'cb')} AS INTEGER) AS age_business_days
FROM service_tickets AS t
LEFT JOIN calendar AS ca ON ca.calendar_date = CAST(t.opened_at AS DATE)
LEFT JOIN calendar AS cb ON cb.calendar_date = DATE '2025-12-31'
WHERE t.resolved_at IS NULL
""")

TICKET_MONTHLY_RESOLUTION_REPORT_SQL = with_calendar(f"""
{_RESOLUTION_DAYS_SQL}
SELECT CAST(year(opened_date) * 100 + month(opened_date) AS INTEGER) AS yyyymm, lower(trim(queue)) AS queue,
       CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(*) FILTER (WHERE resolved_at IS NOT NULL AND resolved_at >= opened_at) AS BIGINT) AS resolved,
       avg(business_days) FILTER (WHERE resolved_at IS NOT NULL AND resolved_at >= opened_at) AS mean_business_days
FROM resolution GROUP BY 1, 2
""")

TICKET_FIRST_RESPONSE_BUSINESS_DAYS_SQL = with_calendar(f"""
SELECT t.ticket_id, lower(trim(t.queue)) AS queue, upper(trim(t.priority)) AS priority,
       CAST(t.opened_at AS DATE) AS opened_date, CAST(t.first_response_at AS DATE) AS first_response_date,
       CAST({business_days_expr('ca', 'cb')} AS INTEGER) AS business_days
FROM service_tickets AS t
LEFT JOIN calendar AS ca ON ca.calendar_date = CAST(t.opened_at AS DATE)
LEFT JOIN calendar AS cb ON cb.calendar_date = CAST(t.first_response_at AS DATE)
""")

# A response is on time when fewer business days than the target follow the opening
# day up to and including the response day, or exactly the target and the response
# day is itself a business day (a response on the weekend after the due day is late).
_ON_TIME_SQL = f"""(days_after_opening < {DEFAULT_RESPONSE_TARGET_BUSINESS_DAYS}
    OR (days_after_opening = {DEFAULT_RESPONSE_TARGET_BUSINESS_DAYS} AND response_on_business_day))"""

TICKET_FIRST_RESPONSE_TARGET_REPORT_SQL = with_calendar(f"""
marked AS (
    SELECT CAST(year(t.opened_at) * 100 + month(t.opened_at) AS INTEGER) AS yyyymm,
           lower(trim(t.queue)) AS queue, upper(trim(t.priority)) AS priority,
           t.first_response_at IS NOT NULL AND t.first_response_at >= t.opened_at AS responded,
           {business_days_expr('ca', 'cb')} - CAST(ca.is_business_day AS INTEGER) AS days_after_opening,
           cb.is_business_day AS response_on_business_day
    FROM service_tickets AS t
    LEFT JOIN calendar AS ca ON ca.calendar_date = CAST(t.opened_at AS DATE)
    LEFT JOIN calendar AS cb ON cb.calendar_date = CAST(t.first_response_at AS DATE)
)
SELECT yyyymm, queue, priority, CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(*) FILTER (WHERE responded) AS BIGINT) AS responded,
       CAST(count(*) FILTER (WHERE responded AND {_ON_TIME_SQL}) AS BIGINT)
           AS within_target,
       CAST(count(*) FILTER (WHERE responded AND {_ON_TIME_SQL}) AS DOUBLE)
           / count(*) AS share_within_target
FROM marked GROUP BY 1, 2, 3
""")
