"""Order revenue against the calendar: month to date, and by place and period.

Orders are reduced to days, or to customers and months, before they meet anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.operators.dimension import US_BANK_CALENDAR, cached_calendar
from datedim.plans.calendar_sql import with_calendar
from datedim.plans.order_jobs import cents
from datedim.sources.tables import read_input


def revenue(total: Column) -> Column:
    """A sum of money as decimal(28,2), 0 if there is nothing to add."""
    return F.coalesce(total, F.lit(0)).cast("decimal(28,2)")


def month_to_date(daily: DataFrame) -> DataFrame:
    """Running totals per business day of each month with orders, next to those of a year earlier.

    ``daily`` has one row per day: ``day, orders, revenue``. Days between business days count on the next one; what follows
    a month's last business day counts on that day. A month is one row while years are compared: its business days
    in an array of at most 23, so that the same business day a year earlier is found by its number.
    """
    cal = cached_calendar(daily.sparkSession).select(
        "calendar_date", "yyyymm", "year", "month", "business_day_of_month", "business_days_in_month")
    so_far = Window.partitionBy("yyyymm").orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("yyyymm")
    is_last = F.col("business_day_of_month") == F.col("business_days_in_month")
    running = cal.join(daily, F.col("calendar_date") == F.col("day"), "left").withColumns({
        f"{c}_to_date": F.when(is_last, F.sum(c).over(whole)).otherwise(F.sum(c).over(so_far)) for c in ("orders", "revenue")})
    in_month = running.withColumn("_any", F.sum("orders").over(whole)).where("_any > 0 and business_day_of_month is not null")
    entry = F.struct("business_day_of_month", "calendar_date", F.coalesce("orders_to_date", F.lit(0)).alias("orders"),
                     revenue(F.col("revenue_to_date")).alias("revenue"))
    months = in_month.groupBy("yyyymm", "year", "month").agg(F.array_sort(F.collect_list(entry)).alias("days"))
    year_before = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    compared = months.withColumn("before", F.first("days").over(year_before)) \
        .select("yyyymm", "before", F.size("days").alias("last"), F.explode("days").alias("d"))
    same_day = F.when(F.col("d.business_day_of_month") == F.col("last"), F.size("before")) \
        .otherwise(F.least(F.col("d.business_day_of_month").cast("int"), F.size("before")))
    found = compared.select(
        "d.calendar_date", "yyyymm", "d.business_day_of_month", "d.orders", "d.revenue",
        F.when(F.col("before").isNotNull(), F.element_at("before", same_day)["revenue"]).alias("revenue_year_ago"))
    ratio = F.when(F.col("revenue_year_ago") != 0, F.col("revenue").cast("double") / F.col("revenue_year_ago").cast("double"))
    return found.withColumn("revenue_ratio", ratio)


def order_revenue_month_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date order revenue per business day, compared with a year earlier."""
    orders = read_input(spark, root, "orders").where(D.timestamp_in_range("o_orderdate"))
    return month_to_date(orders.groupBy(D.to_date("o_orderdate").alias("day")).agg(
        F.count("*").alias("orders"), F.sum(cents("o_totalprice")).alias("revenue")))


#: Columns that name a place and a period, from the finest level to the coarsest.
_PLACES = {"nation": ["region", "nation"], "region": ["region"], "all": []}
_PERIODS = {"month": ["year", "quarter", "month"], "quarter": ["year", "quarter"], "year": ["year"]}


def sales_rollup_by_place_and_period(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers and revenue for each nation, region and overall, by month, quarter and year.

    Orders are first added up per customer and month, so the nine levels are made from far fewer
    rows, and distinct customers stay exact on each.
    """
    day = D.to_date("o_orderdate")
    orders = read_input(spark, root, "orders").where(D.timestamp_in_range("o_orderdate"))
    monthly = orders.groupBy("o_custkey", D.year(day).alias("year"), D.quarter(day).alias("quarter"), D.month(day).alias("month")) \
        .agg(F.count("*").alias("orders"), F.sum(cents("o_totalprice")).alias("revenue"))
    places = read_input(spark, root, "nation").join(read_input(spark, root, "region"), F.expr("n_regionkey = r_regionkey"), "left")
    customers = read_input(spark, root, "customer").select("c_custkey", "c_nationkey") \
        .join(places, F.expr("c_nationkey = n_nationkey"), "left") \
        .select("c_custkey", F.col("r_name").alias("region"), F.col("n_name").alias("nation"))
    placed = monthly.join(customers, F.expr("o_custkey = c_custkey"), "left")
    sets = [[*place, *period] for place in _PLACES.values() for period in _PERIODS.values()]
    keys = ["region", "nation", "year", "quarter", "month"]
    level = lambda coarse, middle, names: F.when(F.grouping(coarse) == 0, names[0]).when(F.grouping(middle) == 0, names[1]).otherwise(names[2])
    rolled = placed.groupingSets(sets, *keys).agg(
        level("nation", "region", list(_PLACES)).alias("place_level"), level("month", "quarter", list(_PERIODS)).alias("period_level"),
        F.sum("orders").alias("orders"), F.count_distinct("o_custkey").alias("customers"), revenue(F.sum("revenue")).alias("revenue"))
    business = cached_calendar(spark, US_BANK_CALENDAR).where(F.col("business_day_of_month").isNotNull()) \
        .groupingSets(list(_PERIODS.values()), "year", "quarter", "month").agg(F.count("*").cast("smallint").alias("business_days"))
    same = F.expr("r.year = b.year and r.quarter <=> b.quarter and r.month <=> b.month")
    joined = rolled.alias("r").join(F.broadcast(business).alias("b"), same, "left")  # at most 17 periods a year
    return joined.select("place_level", "region", "nation", "period_level", "r.year", "r.quarter", "r.month", "orders", "customers",
                         "revenue", "business_days", (F.col("revenue").cast("double") / F.col("business_days")).alias("revenue_per_business_day"))


# DuckDB SQL stating each job's result (tables registered as views under their names).
_DATED_SQL = """dated AS (
    SELECT CAST(o_orderdate AS DATE) AS day, o_custkey, coalesce(CAST(round(o_totalprice, 2) AS DECIMAL(18, 2)), 0) AS price
    FROM orders WHERE CAST(o_orderdate AS DATE) BETWEEN DATE '1900-01-01' AND DATE '2099-12-31'
)"""

ORDER_REVENUE_MONTH_TO_DATE_SQL = with_calendar(f"""
{_DATED_SQL},
to_date AS (
    SELECT c.calendar_date, c.yyyymm, c.business_day_of_month AS number, c.business_days_in_month AS last,
           count(*) FILTER (WHERE d.day <= c.calendar_date OR c.business_day_of_month = c.business_days_in_month) AS orders,
           coalesce(sum(d.price) FILTER (WHERE d.day <= c.calendar_date OR c.business_day_of_month = c.business_days_in_month), 0) AS revenue
    FROM calendar AS c JOIN dated AS d ON year(d.day) * 100 + month(d.day) = c.yyyymm
    WHERE c.is_business_day GROUP BY 1, 2, 3, 4
)
SELECT t.calendar_date, t.yyyymm, t.number AS business_day_of_month, CAST(t.orders AS BIGINT) AS orders,
       CAST(t.revenue AS DECIMAL(28, 2)) AS revenue, CAST(b.revenue AS DECIMAL(28, 2)) AS revenue_year_ago,
       CAST(t.revenue AS DOUBLE) / nullif(CAST(b.revenue AS DOUBLE), 0) AS revenue_ratio
FROM to_date AS t LEFT JOIN to_date AS b
  ON b.yyyymm = t.yyyymm - 100 AND b.number = CASE WHEN t.number = t.last OR t.number > b.last THEN b.last ELSE t.number END
""")

_ROLLUPS_SQL = "\nUNION ALL\n".join(f"""SELECT '{place}' AS place_level, {region} AS region, {nation} AS nation, '{period}' AS period_level,
       p.year, {quarter} AS quarter, {month} AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT o_custkey) AS BIGINT) AS customers, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
FROM placed AS p GROUP BY ALL""" for place, region, nation in (
    ("nation", "region", "nation"), ("region", "region", "NULL"), ("all", "NULL", "NULL"))
    for period, quarter, month in (("month", "quarter", "month"), ("quarter", "quarter", "NULL"), ("year", "NULL", "NULL")))

SALES_ROLLUP_BY_PLACE_AND_PERIOD_SQL = with_calendar(f"""
{_DATED_SQL},
placed AS (
    SELECT d.*, r_name AS region, n_name AS nation, c.year, c.quarter, c.month
    FROM dated AS d JOIN calendar AS c ON c.calendar_date = d.day LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
),
rolled AS ({_ROLLUPS_SQL}),
business AS (
    SELECT r.year, r.quarter, r.month, CAST(count(*) AS SMALLINT) AS business_days
    FROM (SELECT DISTINCT year, quarter, month FROM rolled) AS r JOIN calendar AS c
      ON c.year = r.year AND c.quarter = coalesce(r.quarter, c.quarter) AND c.month = coalesce(r.month, c.month)
    WHERE c.is_business_day GROUP BY 1, 2, 3
)
SELECT r.*, b.business_days, CAST(r.revenue AS DOUBLE) / b.business_days AS revenue_per_business_day
FROM rolled AS r LEFT JOIN business AS b
  ON b.year = r.year AND b.quarter IS NOT DISTINCT FROM r.quarter AND b.month IS NOT DISTINCT FROM r.month
""")
