"""Orders and their lines as named tables laid out by order key, and reports that join them without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.operators.business_days import with_business_days_between
from datedim.plans.calendar_sql import business_days_expr, with_calendar
from datedim.sources.catalog import publish_by_key
from datedim.sources.tables import read_input
from datedim.sources.workspace import job_output


def store_orders(spark: SparkSession, root: str, orders_table: str = "orders_by_key", lines_table: str = "order_lines_by_key",
                 buckets: int | None = None) -> None:
    """Store all orders and lines, unchanged, under these names. The same key is in the same part of both tables."""
    folder = job_output(spark, root, "orders_by_key")
    publish_by_key(spark, read_input(spark, root, "orders"), orders_table, "o_orderkey", folder, buckets)
    publish_by_key(spark, read_input(spark, root, "lineitem"), lines_table, "l_orderkey", folder, buckets)


def order_fulfilment(spark: SparkSession, orders_table: str, lines_table: str) -> DataFrame:
    """One row per order: its lines, what is not shipped, the net amount, and business days until the last shipment.

    Both tables are read part by part, so neither the grouping nor the join moves their rows.
    """
    amount = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    lines = spark.table(lines_table).groupBy("l_orderkey").agg(
        F.count("*").alias("lines"), F.count_if(F.col("l_shipdate").isNull()).alias("unshipped_lines"),
        F.sum(F.coalesce(amount, F.lit(0.0))).alias("net_amount"), F.max(D.to_date("l_shipdate")).alias("last_ship_date"))
    orders = spark.table(orders_table).select("o_orderkey", D.to_date("o_orderdate").alias("order_date"))
    joined = orders.join(lines, F.col("o_orderkey") == F.col("l_orderkey"), "left")
    counted = with_business_days_between(joined, "order_date", "last_ship_date")
    none = lambda name, zero: F.coalesce(name, F.lit(zero)).alias(name)
    return counted.select("o_orderkey", none("lines", 0), none("unshipped_lines", 0), none("net_amount", 0.0), "last_ship_date",
                          F.when(F.col("unshipped_lines") == 0, F.col("business_days")).alias("fulfilment_days"))


def store_orders_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Store both tables under their default names and report each order's fulfilment from them."""
    store_orders(spark, root)
    return order_fulfilment(spark, "orders_by_key", "order_lines_by_key")


# DuckDB SQL stating the report (tables registered as views under their names).
STORE_ORDERS_BY_KEY_SQL = with_calendar(f"""
totals AS (
    SELECT l_orderkey, count(*) AS lines, count(*) - count(l_shipdate) AS unshipped,
           sum(coalesce(l_extendedprice * (1 - l_discount), 0)) AS net_amount, CAST(max(l_shipdate) AS DATE) AS last_ship_date
    FROM lineitem GROUP BY 1
)
SELECT o.o_orderkey, CAST(coalesce(t.lines, 0) AS BIGINT) AS lines, CAST(coalesce(t.unshipped, 0) AS BIGINT) AS unshipped_lines,
       coalesce(t.net_amount, 0.0) AS net_amount, t.last_ship_date,
       CASE WHEN t.unshipped = 0 THEN CAST({business_days_expr('ca', 'cb')} AS INTEGER) END AS fulfilment_days
FROM orders AS o LEFT JOIN totals AS t ON t.l_orderkey = o.o_orderkey
LEFT JOIN calendar AS ca ON ca.calendar_date = CAST(o.o_orderdate AS DATE)
LEFT JOIN calendar AS cb ON cb.calendar_date = t.last_ship_date
""")
