"""Ledger work that follows periods: balances per month and the monthly close.

Facts are reduced to one row per account, currency and month, or per month and currency, before
anything is ordered. A heavy account is combined map-side, so it never fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.operators.business_days import with_business_day_number, with_numbered_business_day
from datedim.operators.densify import densify
from datedim.operators.dimension import US_BANK_CALENDAR, CalendarSpec, cached_calendar
from datedim.operators.enrich import enrich
from datedim.operators.lookup import maybe_broadcast
from datedim.plans.calendar_sql import with_calendar
from datedim.plans.ledger_jobs import ONCE_PER_ENTRY_SQL, currency_key, ledger, once_per_entry, usable_posting_date
from datedim.sources import store
from datedim.sources.workspace import job_output

#: Business day of the following month at whose end a month closes.
DEFAULT_CLOSING_DAY = 3
#: Business days for which a posting keeps its account active.
DEFAULT_ACTIVE_DAYS = 20


def _money(c: Column | str) -> Column:
    return D.col_of(c).cast("decimal(28,2)")


def monthly_balances(entries: DataFrame) -> DataFrame:
    """Opening, closing and average daily balance per ``account_id``, ``currency`` and month.

    ``entries`` holds each entry once, with ``posting_date`` in the calendar's range and ``amount``.
    Months without entries between an account's first and last one are included. An entry adds to the month's average
    as many days as are left of the month, so no daily rows are made.
    """
    posted = F.col("posting_date")
    days_left = F.datediff(F.last_day(posted), posted) + 1
    by_last_business_day = F.when(posted <= F.col("last_business_day_of_month"), F.col("amount")).otherwise(0)
    monthly = enrich(entries, "posting_date", ["last_business_day_of_month"]) \
        .groupBy("account_id", "currency", D.first_day_of_month(posted).alias("month")).agg(
            F.sum("amount").alias("change"),
            F.sum(by_last_business_day).alias("business_change"),
            F.sum(F.col("amount") * days_left).alias("amount_days"))
    so_far = Window.partitionBy("account_id", "currency").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = monthly.withColumn("closing", F.sum("change").over(so_far))
    none = {"change": 0, "business_change": 0, "amount_days": 0}
    dense = densify(running, ["account_id", "currency"], "month", fill=none, step="month", carry=("closing",))
    opening, days = F.col("closing") - F.col("change"), F.dayofmonth(F.last_day("month"))
    return dense.select(
        "account_id", "currency", D.yyyymm("month").alias("yyyymm"),
        _money(opening).alias("opening_balance"), _money("closing").alias("closing_balance"),
        _money(opening + F.col("business_change")).alias("business_closing_balance"),
        ((opening * days + F.col("amount_days")).cast("double") / days).alias("average_daily_balance"))


def account_monthly_balances(spark: SparkSession, root: str) -> DataFrame:
    """Monthly balances of every account and currency in the ledger."""
    rows = ledger(spark, root).where(usable_posting_date()).select(
        "entry_id", "account_id", "posting_date", currency_key().alias("currency"), "amount")
    return monthly_balances(once_per_entry(rows))


def month_closings(spark: SparkSession, closing_day: int = DEFAULT_CLOSING_DAY,
                   spec: CalendarSpec = US_BANK_CALENDAR) -> DataFrame:
    """``closed_month, closed_on``: each month, and the day at whose end it closes. The calendar's last month never closes."""
    cal = cached_calendar(spark, spec)
    least = cal.agg(F.min("business_days_in_month")).first()[0]
    if not 1 <= closing_day <= least:
        raise ValueError(f"closing day {closing_day} is not a business day of every month; use 1 to {least}")
    return cal.where(F.col("business_day_of_month") == closing_day).select(
        D.yyyymm(F.add_months("calendar_date", -1)).alias("closed_month"), F.col("calendar_date").alias("closed_on"))


def assign_months(entries: DataFrame, closing_day: int = DEFAULT_CLOSING_DAY,
                  spec: CalendarSpec = US_BANK_CALENDAR) -> DataFrame:
    """``entries`` with ``posting_month``, ``yyyymm`` (the month an entry counts in) and ``is_late``.

    An entry booked after its posting month closed counts in the first month that was still open on the
    booking day: the month before, until that closes, then the month of the booking day itself. Entries without a
    booking time count in their posting month.
    """
    closings = maybe_broadcast(month_closings(entries.sparkSession, closing_day, spec), spec.days)
    booked = D.to_date("booked_at")
    before = F.add_months(D.first_day_of_month(booked), -1)
    joined = entries.withColumns({"posting_month": D.yyyymm("posting_date"), "_before": D.yyyymm(before)}) \
        .join(closings, F.col("posting_month") == F.col("closed_month"), "left") \
        .withColumn("is_late", F.coalesce(booked > F.col("closed_on"), F.lit(False))).drop("closed_month", "closed_on") \
        .join(closings, F.col("_before") == F.col("closed_month"), "left")
    last = spec.end.year * 100 + spec.end.month
    first_open = F.when(booked <= F.col("closed_on"), F.col("_before")).otherwise(F.least(D.yyyymm(booked), F.lit(last)))
    return joined.withColumn("yyyymm", F.when(F.col("is_late"), first_open).otherwise(F.col("posting_month"))) \
        .drop("_before", "closed_month", "closed_on")


def close_months(spark: SparkSession, root: str, closing_day: int = DEFAULT_CLOSING_DAY) -> DataFrame:
    """Final totals per month and currency when months close at the end of their ``closing_day``-th business day after.

    Every entry's month is stored first, late entries in a part of their own (see ``late_entries``),
    and the totals are made from there, so both always agree.
    """
    rows = ledger(spark, root).where(usable_posting_date()).select(
        "entry_id", "posting_date", "booked_at", currency_key().alias("currency"), "amount")
    table = job_output(spark, root, "ledger_month_assignments")
    store.write_table(spark, assign_months(once_per_entry(rows), closing_day), table, partition_by=["is_late"],
                      description="The month that each ledger entry counts in.")
    late = F.col("is_late")
    return store.read_table(spark, table).groupBy("yyyymm", "currency").agg(
        F.count("*").alias("entries"), _money(F.sum("amount")).alias("total_amount"),
        F.count_if(late).alias("late_entries"), _money(F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0))).alias("late_amount"))


def close_ledger_months(spark: SparkSession, root: str) -> DataFrame:
    """The monthly close at the default closing day."""
    return close_months(spark, root)


def late_entries(spark: SparkSession, root: str) -> DataFrame:
    """Late entries of the latest close, with their posting month and the month they count in."""
    return store.read_table(spark, job_output(spark, root, "ledger_month_assignments")).where("is_late") \
        .select("entry_id", "posting_month", "yyyymm", "currency", "amount", "booked_at")


def active_accounts(postings: DataFrame, window_days: int = DEFAULT_ACTIVE_DAYS) -> DataFrame:
    """``business_date, active_accounts, joined, dropped`` per business day, from ``account_id`` and ``posting_date``.

    An account is active for ``window_days`` business days from each of its days with a posting. Only the ends of
    such spells are counted: an account joins when its last posting is too far back, and drops out
    when the next one comes too late. No account is repeated for the days it stays active.
    """
    days = with_business_day_number(postings.select("account_id", "posting_date").distinct(), "posting_date", "number") \
        .where("number is not null").select("account_id", "number").distinct()
    in_order = Window.partitionBy("account_id").orderBy("number")  # at most the calendar's business days
    number, before, after = F.col("number"), F.lag("number").over(in_order), F.lead("number").over(in_order)
    spells = days.select(number, F.coalesce(number - before > window_days, F.lit(True)).alias("joins"),
                         F.coalesce(after - number > window_days, F.lit(True)).alias("drops"))
    events = F.array(F.struct(number.alias("day"), F.col("joins").cast("int").alias("joined"), F.lit(0).alias("dropped"), F.lit(1).alias("posted")),
                     F.struct((number + window_days).alias("day"), F.lit(0).alias("joined"), F.col("drops").cast("int").alias("dropped"),
                              F.lit(0).alias("posted")))
    per_day = spells.select(F.explode(events).alias("e")).select("e.*").groupBy("day").agg(
        *(F.sum(c).alias(c) for c in ("joined", "dropped", "posted")))
    # One row per business day from here on, so a single task can put them in order.
    everything = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.max(F.when(F.col("posted") > 0, F.col("day"))).over(Window.partitionBy())
    running = per_day.withColumns({"_last": last, "active": F.sum(F.col("joined") - F.col("dropped")).over(everything)}) \
        .where("day <= _last").withColumn("_next", F.lead("day").over(Window.orderBy("day")))
    daily = running.withColumn("number", F.explode(F.sequence("day", F.coalesce(F.col("_next") - 1, F.col("day")))))
    on_day = F.col("number") == F.col("day")
    return with_numbered_business_day(daily, "number").select(
        "business_date", F.col("active").alias("active_accounts"),
        *(F.when(on_day, F.col(c)).otherwise(0).alias(c) for c in ("joined", "dropped")))


def track_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Active, joining and dropping accounts per business day, over the trailing 20 business days."""
    return active_accounts(ledger(spark, root).where(usable_posting_date()))


# DuckDB SQL stating each job's result (tables registered as views under their names).
_USABLE_SQL = f"""{ONCE_PER_ENTRY_SQL},
usable AS (
    SELECT entry_id, account_id, upper(trim(currency)) AS currency, posting_date, CAST(booked_at AS DATE) AS booked, amount
    FROM entries WHERE posting_date BETWEEN DATE '1900-01-01' AND DATE '2099-12-31'
)"""

# Balances day by day, which the job never makes.
ACCOUNT_MONTHLY_BALANCES_SQL = with_calendar(f"""
{_USABLE_SQL},
spans AS (SELECT account_id, currency, min(posting_date) AS lo, max(posting_date) AS hi FROM usable GROUP BY 1, 2),
days AS (
    SELECT s.account_id, s.currency, c.*
    FROM spans AS s JOIN calendar AS c
      ON c.calendar_date BETWEEN date_trunc('month', s.lo) AND last_day(s.hi)
),
changes AS (SELECT account_id, currency, posting_date, sum(amount) AS amount FROM usable GROUP BY 1, 2, 3),
balances AS (
    SELECT d.*, sum(coalesce(x.amount, 0)) OVER (
        PARTITION BY d.account_id, d.currency ORDER BY d.calendar_date) AS balance
    FROM days AS d LEFT JOIN changes AS x
      ON x.account_id = d.account_id AND x.currency IS NOT DISTINCT FROM d.currency AND x.posting_date = d.calendar_date
),
months AS (
    SELECT account_id, currency, yyyymm,
           max(balance) FILTER (WHERE calendar_date = last_day_of_month) AS closing,
           max(balance) FILTER (WHERE calendar_date = last_business_day_of_month) AS business_closing,
           avg(balance) AS average
    FROM balances GROUP BY 1, 2, 3
)
SELECT account_id, currency, yyyymm,
       CAST(coalesce(lag(closing) OVER (PARTITION BY account_id, currency ORDER BY yyyymm), 0) AS DECIMAL(28, 2)) AS opening_balance,
       CAST(closing AS DECIMAL(28, 2)) AS closing_balance,
       CAST(business_closing AS DECIMAL(28, 2)) AS business_closing_balance, average AS average_daily_balance
FROM months
""")

# The month is searched among all closings, as the rule is worded.
CLOSE_LEDGER_MONTHS_SQL = with_calendar(f"""
{_USABLE_SQL},
closings AS (
    SELECT CAST(strftime(calendar_date - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS month, calendar_date AS closed_on
    FROM calendar WHERE business_day_of_month = {DEFAULT_CLOSING_DAY}
    UNION ALL SELECT 209912, DATE '9999-12-31'
),
placed AS (
    SELECT u.*, p.month AS posting_month,
           CASE WHEN u.booked <= p.closed_on THEN p.month
                ELSE (SELECT min(c.month) FROM closings AS c WHERE c.closed_on >= u.booked) END AS yyyymm
    FROM usable AS u JOIN closings AS p ON p.month = year(u.posting_date) * 100 + month(u.posting_date)
)
SELECT yyyymm, currency, CAST(count(*) AS BIGINT) AS entries, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       CAST(count(*) FILTER (WHERE posting_month < yyyymm) AS BIGINT) AS late_entries,
       CAST(coalesce(sum(amount) FILTER (WHERE posting_month < yyyymm), 0) AS DECIMAL(28, 2)) AS late_amount
FROM placed GROUP BY 1, 2
""")

# Every account is looked up in the window of every day.
TRACK_ACTIVE_ACCOUNTS_SQL = with_calendar(f"""
business AS (
    SELECT calendar_date, row_number() OVER (ORDER BY calendar_date) AS n,
           lag(calendar_date, 1, DATE '1899-12-31') OVER (ORDER BY calendar_date) AS previous
    FROM calendar WHERE is_business_day
),
posted AS (
    SELECT DISTINCT l.account_id, b.n
    FROM ledger_entries AS l JOIN business AS b ON l.posting_date > b.previous AND l.posting_date <= b.calendar_date
),
active AS (SELECT DISTINCT account_id, n + g.i AS n FROM posted, range({DEFAULT_ACTIVE_DAYS}) AS g(i)),
changes AS (
    SELECT n, count(*) AS active, count(*) FILTER (WHERE before IS DISTINCT FROM n - 1) AS joined
    FROM (SELECT n, lag(n) OVER (PARTITION BY account_id ORDER BY n) AS before FROM active) GROUP BY 1
)
SELECT b.calendar_date AS business_date, CAST(coalesce(c.active, 0) AS BIGINT) AS active_accounts,
       CAST(coalesce(c.joined, 0) AS BIGINT) AS joined,
       CAST(coalesce(lag(c.active) OVER (ORDER BY b.n), 0) + coalesce(c.joined, 0) - coalesce(c.active, 0) AS BIGINT) AS dropped
FROM business AS b LEFT JOIN changes AS c USING (n)
WHERE b.n BETWEEN (SELECT min(n) FROM posted) AND (SELECT max(n) FROM posted)
""")
