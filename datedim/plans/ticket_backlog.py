"""The ticket backlog at the end of each business day.

A ticket is open over an interval. Instead of comparing every ticket with every day, each one
gives two events: it opens, and it closes. Events are counted per queue and day before they are
shuffled, and running sums over the days give the backlog. A queue's share is bounded by the
calendar, not by its tickets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.operators.business_days import with_business_day_number, with_numbered_business_day
from datedim.plans.calendar_sql import with_calendar
from datedim.plans.ticket_jobs import queue_key, tickets


def backlog(intervals: DataFrame, key: str = "queue") -> DataFrame:
    """``key, business_date, opened, closed, open_tickets`` for every key and business day.

    ``intervals`` has ``key``, ``opened_on`` and ``closed_on`` (dates). An interval without an end, or with one after the
    calendar, stays open; one that ends before it begins is closed on the day it opens. Those that begin outside the
    calendar are left out. Weekends and holidays count on the next business day. The days run from the first to the last
    opening of all keys.
    """
    usable = intervals.where(D.in_range("opened_on"))
    ends = usable.agg(F.array(F.min("opened_on"), F.max("opened_on")).alias("_ends")).select(F.explode("_ends").alias("day"))
    first, last = (r["number"] for r in with_business_day_number(ends, "day", "number").orderBy("day").collect())  # two rows
    closing = F.when(F.col("closed_on").isNotNull(), F.greatest("opened_on", "closed_on"))
    events = F.array(F.struct(F.col("opened_on").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                     F.struct(closing.alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    per_day = usable.select(key, F.explode(events).alias("_e")).select(key, "_e.*") \
        .groupBy(key, "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    counted = with_business_day_number(per_day, "day", "number").where(F.col("number") <= F.lit(last)) \
        .groupBy(key, "number").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    in_order = Window.partitionBy(key).orderBy("number")
    # Each row also stands for the quiet days up to the next one, and a key's first row for those before it.
    begin = F.when(F.lag("number").over(in_order).isNull(), F.lit(first)).otherwise(F.col("number"))
    until = F.coalesce(F.lead("number").over(in_order) - 1, F.lit(last))
    running = counted.withColumns({"_open": F.sum(F.col("opened") - F.col("closed")).over(in_order), "_begin": begin, "_until": until})
    daily = running.withColumn("_number", F.explode(F.sequence("_begin", "_until")))
    on_day = F.col("_number") == F.col("number")
    filled = daily.select(
        key, F.col("_number").alias("number"), *(F.when(on_day, F.col(c)).otherwise(0).alias(c) for c in ("opened", "closed")),
        F.when(F.col("_number") >= F.col("number"), F.col("_open")).otherwise(0).alias("open_tickets"))
    return with_numbered_business_day(filled, "number", "business_date") \
        .select(key, "business_date", "opened", "closed", "open_tickets")


def ticket_backlog_by_business_day(spark: SparkSession, root: str) -> DataFrame:
    """Tickets opened, closed and still open per queue and business day."""
    return backlog(tickets(spark, root).select(
        queue_key().alias("queue"), D.to_date("opened_at").alias("opened_on"), D.to_date("resolved_at").alias("closed_on")))


# DuckDB SQL stating the job's result: every ticket is compared with every day.
TICKET_BACKLOG_BY_BUSINESS_DAY_SQL = with_calendar("""
intervals AS (
    SELECT lower(trim(queue)) AS queue, CAST(opened_at AS DATE) AS opened_on,
           greatest(CAST(opened_at AS DATE), CAST(coalesce(resolved_at, TIMESTAMP '9999-12-31') AS DATE)) AS closed_on
    FROM service_tickets WHERE CAST(opened_at AS DATE) BETWEEN DATE '1900-01-01' AND DATE '2099-12-31'
),
business AS (
    SELECT calendar_date AS business_date, lag(calendar_date, 1, DATE '1899-12-31') OVER (ORDER BY calendar_date) AS previous
    FROM calendar WHERE is_business_day
),
days AS (
    SELECT * FROM business
    WHERE business_date >= (SELECT min(opened_on) FROM intervals) AND previous < (SELECT max(opened_on) FROM intervals)
)
SELECT q.queue, d.business_date,
       CAST(count(*) FILTER (WHERE i.opened_on > d.previous) AS BIGINT) AS opened,
       CAST(count(*) FILTER (WHERE i.closed_on > d.previous AND i.closed_on <= d.business_date) AS BIGINT) AS closed,
       CAST(count(*) FILTER (WHERE i.closed_on > d.business_date) AS BIGINT) AS open_tickets
FROM (SELECT DISTINCT queue FROM intervals) AS q CROSS JOIN days AS d
LEFT JOIN intervals AS i ON i.queue = q.queue AND i.opened_on <= d.business_date
GROUP BY 1, 2
""")
