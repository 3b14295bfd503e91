"""Order and shipment reports on the standard US bank calendar.

Reports aggregate the facts by period keys computed from their own dates and join
the calendar only to the aggregated rows; per-row lookups broadcast a calendar
whose size is fixed by its date range, so the fact tables are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.functions import holidays as H
from datedim.operators.business_days import with_business_day_shift, with_business_days_between
from datedim.operators.dimension import CALENDAR_COLUMN_NAMES, US_BANK_CALENDAR
from datedim.operators.enrich import enrich
from datedim.operators.periods import per_business_day, period_report
from datedim.plans.calendar_sql import CALENDAR_COLUMNS_SQL, business_days_expr, with_calendar
from datedim.sources.tables import read_input


# Business days after the order date by which a line is due to ship (about four weeks).
DEFAULT_SHIP_TARGET_BUSINESS_DAYS = 20


def cents(c) -> F.Column:
    """A money amount rounded half up to cents, as decimal(18,2)."""
    return F.round(D.col_of(c), 2).cast("decimal(18,2)")


def money_sum(c) -> F.Column:
    return F.sum(cents(c)).cast("decimal(18,2)")


def enrich_orders_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every order with all 29 dimension columns for its order date."""
    orders = read_input(spark, root, "orders")
    return enrich(orders, "o_orderdate", CALENDAR_COLUMN_NAMES)


def business_days_order_to_ship(spark: SparkSession, root: str) -> DataFrame:
    """Business days from each line's order date to its ship date.

    The order date comes from a left join on the order key, a shuffle join that Spark
    (or AQE at runtime) turns into a broadcast only when the orders side is small.
    """
    lines = read_input(spark, root, "lineitem").select("l_orderkey", "l_linenumber", "l_shipdate")
    orders = read_input(spark, root, "orders").select(
        F.col("o_orderkey").alias("l_orderkey"), D.to_date("o_orderdate").alias("order_date"))
    joined = lines.join(orders, "l_orderkey", "left").withColumn("ship_date", D.to_date("l_shipdate"))
    out = with_business_days_between(joined, "order_date", "ship_date")
    return out.select("l_orderkey", "l_linenumber", "order_date", "ship_date", "business_days")


def ship_target_report(spark: SparkSession, root: str,
                       target_days: int = DEFAULT_SHIP_TARGET_BUSINESS_DAYS) -> DataFrame:
    """Per order month and order priority: lines, lines shipped on or after the order
    date, lines shipped by the ``target_days``-th business day after the order date,
    and that count's share of all lines.

    The due date is computed on the orders (a business-day shift, broadcast lookups)
    before they meet the lines, so the lines are joined once on the order key and then
    aggregated map-side by month and priority.
    """
    orders = read_input(spark, root, "orders").select(
        F.col("o_orderkey").alias("l_orderkey"), D.to_date("o_orderdate").alias("order_date"),
        F.col("o_orderpriority").alias("order_priority"))
    orders = with_business_day_shift(orders, "order_date", target_days, out="due_date")
    lines = read_input(spark, root, "lineitem").select("l_orderkey", D.to_date("l_shipdate").alias("ship_date"))
    joined = lines.join(orders, "l_orderkey", "left")
    shipped = F.col("ship_date").isNotNull() & (F.col("ship_date") >= F.col("order_date"))
    on_time = shipped & (F.col("ship_date") <= F.col("due_date"))
    rep = joined.groupBy(D.yyyymm("order_date").alias("yyyymm"), "order_priority").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(shipped).cast("bigint").alias("shipped"),
        F.count_if(on_time).cast("bigint").alias("within_target"),
    )
    return rep.withColumn("share_within_target", F.col("within_target") / F.col("lines"))


def order_ship_target_report(spark: SparkSession, root: str) -> DataFrame:
    """The shipping report for the default target of 20 business days."""
    return ship_target_report(spark, root, DEFAULT_SHIP_TARGET_BUSINESS_DAYS)


def monthly_order_revenue_per_business_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per month, and revenue per business day of the month."""
    orders = read_input(spark, root, "orders")
    rep = period_report(orders, "o_orderdate", "month", {
        "orders": F.count(F.lit(1)),
        "revenue": money_sum("o_totalprice"),
    })
    return rep.select("yyyymm", "orders", "revenue", "business_days",
                      per_business_day("revenue").alias("revenue_per_business_day"))


def yearly_order_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per year, and revenue per business day of the year."""
    orders = read_input(spark, root, "orders")
    rep = period_report(orders, "o_orderdate", "year", {
        "orders": F.count(F.lit(1)),
        "revenue": money_sum("o_totalprice"),
    })
    return rep.select("year", "orders", "revenue", "business_days",
                      per_business_day("revenue").alias("revenue_per_business_day"))


def yearly_shipment_report(spark: SparkSession, root: str) -> DataFrame:
    """Shipped lines, quantity and extended price per ship year, with the year's business days."""
    lines = read_input(spark, root, "lineitem")
    rep = period_report(lines, "l_shipdate", "year", {
        "lines": F.count(F.lit(1)),
        "quantity": F.sum("l_quantity"),
        "extended_price": F.sum("l_extendedprice"),
    })
    return rep.select("year", "lines", "quantity", "extended_price", "business_days",
                      per_business_day("extended_price").alias("price_per_business_day"))


def day_type(d) -> F.Column:
    """'holiday', 'weekend', 'business', or 'unknown' outside the calendar or for NULL."""
    return (
        F.when(d.isNull() | ~D.in_range(d, US_BANK_CALENDAR.start, US_BANK_CALENDAR.end), F.lit("unknown"))
        .when(H.is_holiday(d, H.US_BANK), F.lit("holiday"))
        .when(D.is_weekend(d), F.lit("weekend"))
        .otherwise(F.lit("business"))
    )


def orders_day_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders per day type of the order date."""
    orders = read_input(spark, root, "orders")
    return orders.groupBy(day_type(D.to_date("o_orderdate")).alias("day_type")).agg(
        F.count(F.lit(1)).alias("orders"))


def orders_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per weekday of the order date."""
    orders = read_input(spark, root, "orders")
    d = D.to_date("o_orderdate")
    return (
        orders.where(d.isNotNull())
        .groupBy(D.day_name(d).alias("day_name"), D.day_of_week_us(d).alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("o_totalprice").alias("revenue"))
    )


# DuckDB SQL stating each job's result (tables registered as views under their names).
ENRICH_ORDERS_CALENDAR_SQL = with_calendar(f"""
SELECT o.o_orderkey, o.o_custkey, o.o_orderstatus, o.o_totalprice, o.o_orderdate, o.o_orderpriority,
       {", ".join("c." + c.strip() for c in CALENDAR_COLUMNS_SQL.split(","))}
FROM orders AS o LEFT JOIN calendar AS c ON c.calendar_date = CAST(o.o_orderdate AS DATE)
""")

BUSINESS_DAYS_ORDER_TO_SHIP_SQL = with_calendar(f"""
SELECT l.l_orderkey, l.l_linenumber, CAST(o.o_orderdate AS DATE) AS order_date,
       CAST(l.l_shipdate AS DATE) AS ship_date, CAST({business_days_expr('ca', 'cb')} AS INTEGER) AS business_days
FROM lineitem AS l
LEFT JOIN orders AS o ON o.o_orderkey = l.l_orderkey
LEFT JOIN calendar AS ca ON ca.calendar_date = CAST(o.o_orderdate AS DATE)
LEFT JOIN calendar AS cb ON cb.calendar_date = CAST(l.l_shipdate AS DATE)
""")

MONTHLY_ORDER_REVENUE_PER_BUSINESS_DAY_SQL = with_calendar("""
months AS (SELECT yyyymm, any_value(business_days_in_month) AS business_days FROM calendar GROUP BY yyyymm),
agg AS (
    SELECT CAST(year(o_orderdate) * 100 + month(o_orderdate) AS INTEGER) AS yyyymm, count(*) AS orders,
           CAST(sum(CAST(round(o_totalprice, 2) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS revenue
    FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1
)
SELECT a.yyyymm, CAST(a.orders AS BIGINT) AS orders, a.revenue, m.business_days,
       CAST(a.revenue AS DOUBLE) / m.business_days AS revenue_per_business_day
FROM agg AS a LEFT JOIN months AS m USING (yyyymm)
""")

YEARLY_ORDER_REPORT_SQL = with_calendar("""
years AS (SELECT year, CAST(count(*) FILTER (WHERE is_business_day) AS SMALLINT) AS business_days
          FROM calendar GROUP BY year),
agg AS (
    SELECT CAST(year(o_orderdate) AS SMALLINT) AS year, count(*) AS orders,
           CAST(sum(CAST(round(o_totalprice, 2) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS revenue
    FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1
)
SELECT a.year, CAST(a.orders AS BIGINT) AS orders, a.revenue, y.business_days,
       CAST(a.revenue AS DOUBLE) / y.business_days AS revenue_per_business_day
FROM agg AS a LEFT JOIN years AS y USING (year)
""")

YEARLY_SHIPMENT_REPORT_SQL = with_calendar("""
years AS (SELECT year, CAST(count(*) FILTER (WHERE is_business_day) AS SMALLINT) AS business_days
          FROM calendar GROUP BY year),
agg AS (
    SELECT CAST(year(l_shipdate) AS SMALLINT) AS year, count(*) AS lines, sum(l_quantity) AS quantity,
           sum(l_extendedprice) AS extended_price
    FROM lineitem WHERE l_shipdate IS NOT NULL GROUP BY 1
)
SELECT a.year, CAST(a.lines AS BIGINT) AS lines, a.quantity, a.extended_price, y.business_days,
       a.extended_price / y.business_days AS price_per_business_day
FROM agg AS a LEFT JOIN years AS y USING (year)
""")

ORDERS_DAY_TYPE_COUNTS_SQL = with_calendar("""
SELECT CASE WHEN c.calendar_date IS NULL THEN 'unknown' WHEN c.is_holiday THEN 'holiday'
            WHEN c.is_weekend THEN 'weekend' ELSE 'business' END AS day_type,
       CAST(count(*) AS BIGINT) AS orders
FROM orders AS o LEFT JOIN calendar AS c ON c.calendar_date = CAST(o.o_orderdate AS DATE)
GROUP BY 1
""")

ORDERS_WEEKDAY_PROFILE_SQL = """
SELECT strftime(o_orderdate, '%A') AS day_name, CAST(isodow(o_orderdate) % 7 + 1 AS SMALLINT) AS day_of_week,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(CAST(round(o_totalprice, 2) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS revenue
FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1, 2
"""

# A line ships on time when fewer business days than the target follow the order day
# up to and including the ship day, or exactly the target and the ship day is itself a
# business day.
_SHIPPED_ON_TIME_SQL = f"""(days_after_order < {DEFAULT_SHIP_TARGET_BUSINESS_DAYS}
    OR (days_after_order = {DEFAULT_SHIP_TARGET_BUSINESS_DAYS} AND ship_on_business_day))"""

ORDER_SHIP_TARGET_REPORT_SQL = with_calendar(f"""
marked AS (
    SELECT CAST(year(o.o_orderdate) * 100 + month(o.o_orderdate) AS INTEGER) AS yyyymm,
           o.o_orderpriority AS order_priority,
           l.l_shipdate IS NOT NULL AND CAST(l.l_shipdate AS DATE) >= CAST(o.o_orderdate AS DATE) AS shipped,
           {business_days_expr('ca', 'cb')} - CAST(ca.is_business_day AS INTEGER) AS days_after_order,
           cb.is_business_day AS ship_on_business_day
    FROM lineitem AS l
    LEFT JOIN orders AS o ON o.o_orderkey = l.l_orderkey
    LEFT JOIN calendar AS ca ON ca.calendar_date = CAST(o.o_orderdate AS DATE)
    LEFT JOIN calendar AS cb ON cb.calendar_date = CAST(l.l_shipdate AS DATE)
)
SELECT yyyymm, order_priority, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE shipped) AS BIGINT) AS shipped,
       CAST(count(*) FILTER (WHERE shipped AND {_SHIPPED_ON_TIME_SQL}) AS BIGINT) AS within_target,
       CAST(count(*) FILTER (WHERE shipped AND {_SHIPPED_ON_TIME_SQL}) AS DOUBLE) / count(*) AS share_within_target
FROM marked GROUP BY 1, 2
""")
