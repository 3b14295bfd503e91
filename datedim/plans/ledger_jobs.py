"""Ledger jobs: loading, data quality, calendar enrichment and business-day reports.

Re-delivered entries repeat an ``entry_id`` with identical content, so counting an
entry once means removing repeats by ``entry_id`` (one shuffle on a near-unique key,
immune to the heavy account). Jobs apply their row filters first, so only rows that
can reach the result take part in that shuffle, and then aggregate with partial
(map-side) aggregation before the final shuffle on the group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.functions import holidays as H
from datedim.operators.business_days import with_business_day_shifts, with_business_days_between
from datedim.operators.checks import null_counts
from datedim.operators.densify import densify
from datedim.operators.enrich import enrich
from datedim.operators.periods import per_business_day, period_report
from datedim.sources import store
from datedim.plans.calendar_sql import business_days_expr, with_calendar
from datedim.sources.tables import LEDGER_SCHEMA, read_declared, read_input
from datedim.sources.workspace import job_output, table_path

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "ledger_entries")


def usable_posting_date() -> F.Column:
    return D.in_range("posting_date")


def currency_key(c="currency") -> F.Column:
    """Currency compared trimmed and upper-cased; NULL stays NULL (its own group)."""
    return F.upper(F.trim(D.col_of(c)))


def once_per_entry(df: DataFrame) -> DataFrame:
    """One row per ``entry_id``: repeats are identical copies, so distinct rows are distinct
    entries. Grouping by all columns hashes the rows; keeping a first row per id would sort them."""
    return df.distinct()


def ledger_duplicate_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entry ids found in two or more rows, with the number of copies and of distinct
    versions among them. Identical copies are counted map-side (partial aggregation
    on the whole row) before any shuffle, so an id with a huge number of copies costs
    one row per task, not one task holding all of them."""
    versions = ledger(spark, root).groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("entry_id")
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions"))
        .where(F.col("copies") > 1)
    )


def ledger_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per ledger column, with the total row count."""
    return null_counts(ledger(spark, root), LEDGER_COLUMNS)


def enrich_ledger_by_posting_date(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger row with month key, weekend and holiday flags and business-day
    counters of its posting date."""
    rows = ledger(spark, root).select("entry_id", "account_id", "posting_date", "amount", "currency")
    return enrich(rows, "posting_date", [
        "yyyymm", "is_weekend", "is_holiday", "holiday_name", "business_day_of_month",
        "business_days_in_month", "last_business_day_of_month",
    ])


def ledger_booking_lag_business_days(spark: SparkSession, root: str) -> DataFrame:
    """Business days from each entry's posting date to the day it was booked."""
    rows = once_per_entry(ledger(spark, root).select("entry_id", "posting_date", "booked_at"))
    rows = rows.withColumn("booked_date", D.to_date("booked_at"))
    out = with_business_days_between(rows, "posting_date", "booked_date", out="lag_business_days")
    return out.select("entry_id", "posting_date", "booked_date", "lag_business_days")


def ledger_settlement_lag_business_days(spark: SparkSession, root: str) -> DataFrame:
    """Business days from each entry's posting date to its value (settlement) date, for
    entries that carry a value date; negative when value-dated before posting."""
    rows = ledger(spark, root).where(F.col("value_date").isNotNull()).select("entry_id", "posting_date", "value_date")
    out = with_business_days_between(once_per_entry(rows), "posting_date", "value_date", out="lag_business_days")
    return out.select("entry_id", "posting_date", "value_date", "lag_business_days")


def ledger_adjacent_business_days(spark: SparkSession, root: str) -> DataFrame:
    """For each distinct entry with a posting date: the business day before it, the day
    it settles on (the posting date when that is a business day, else the next business
    day) and the business day after it. NULL where the posting date lies outside the
    calendar or the neighbour would."""
    rows = once_per_entry(ledger(spark, root).where(F.col("posting_date").isNotNull())
                          .select("entry_id", "posting_date"))
    out = with_business_day_shifts(rows, "posting_date", {
        "previous_business_day": -1,
        "settlement_day": 0,
        "next_business_day": 1,
    })
    return out.select("entry_id", "posting_date", "previous_business_day", "settlement_day", "next_business_day")


def quarterly_ledger_report(spark: SparkSession, root: str) -> DataFrame:
    """Entries and amount per quarter and currency, with the quarter's business days."""
    rows = once_per_entry(ledger(spark, root).where(usable_posting_date())
                          .select("entry_id", "posting_date", "currency", "amount"))
    rep = period_report(rows, "posting_date", "quarter", {
        "entries": F.count(F.lit(1)).cast("bigint"),
        "total_amount": F.sum("amount").cast("decimal(28,2)"),
    }, by={"currency": currency_key()})
    return rep.select("year", "quarter", "currency", "entries", "total_amount", "business_days",
                      per_business_day("total_amount").alias("amount_per_business_day"))


def monthly_account_totals_dense(spark: SparkSession, root: str) -> DataFrame:
    """Monthly entries and amounts per account and currency, with the empty months
    between an account's first and last active month filled with zeros."""
    rows = once_per_entry(ledger(spark, root).where(usable_posting_date())
                          .select("entry_id", "account_id", "posting_date", "currency", "amount"))
    monthly = rows.groupBy(
        "account_id", currency_key().alias("currency"), D.first_day_of_month("posting_date").alias("month"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("entries"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
    dense = densify(monthly, ["account_id", "currency"], "month", fill={"entries": 0, "total_amount": 0},
                    step="month")
    return dense.select("account_id", "currency", D.yyyymm("month").alias("yyyymm"), "entries", "total_amount",
                        "is_filled")


def ledger_business_day_of_month_profile(spark: SparkSession, root: str) -> DataFrame:
    """Entries, accounts and months per business day of the month (NULL: non-business days)."""
    rows = ledger(spark, root).where(usable_posting_date()).select("entry_id", "account_id", "posting_date")
    rows = once_per_entry(enrich(rows, "posting_date", ["business_day_of_month"]))
    return rows.groupBy("business_day_of_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.count_distinct("account_id").cast("bigint").alias("accounts"),
        F.count_distinct(D.yyyymm("posting_date")).cast("bigint").alias("months"),
    )


def ledger_last_business_day_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries posted on the last business day of their month (month-end close)."""
    rows = ledger(spark, root).where(usable_posting_date()).select(
        "entry_id", "account_id", "posting_date", "amount", "currency")
    tagged = enrich(rows, "posting_date", ["last_business_day_of_month"])
    closing = tagged.where(F.col("posting_date") == F.col("last_business_day_of_month")).drop(
        "last_business_day_of_month")
    return once_per_entry(closing)


def holiday_activity_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Entries, accounts and days posted on each holiday, per year."""
    d = F.col("posting_date")
    rows = ledger(spark, root).where(usable_posting_date() & H.is_holiday(d, H.US_BANK)).select(
        "entry_id", "account_id", "posting_date")
    rows = once_per_entry(rows)
    return rows.groupBy(D.year(d).alias("year"), H.holiday_name(d, H.US_BANK).alias("holiday_name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.count_distinct("account_id").cast("bigint").alias("accounts"),
        F.count_distinct("posting_date").cast("bigint").alias("days"),
    )


def ledger_non_business_value_dates(spark: SparkSession, root: str) -> DataFrame:
    """Entries whose value date is not a business day, with the reason."""
    d = F.col("value_date")
    reason = (
        F.when(~D.in_range(d), F.lit("out_of_range"))
        .when(H.is_holiday(d, H.US_BANK), F.lit("holiday"))
        .when(D.is_weekend(d), F.lit("weekend"))
    )
    rows = ledger(spark, root).where(d.isNotNull()).select(
        "entry_id", "value_date", reason.alias("reason"),
        F.when(D.in_range(d), H.holiday_name(d, H.US_BANK)).alias("holiday_name"),
    ).where(F.col("reason").isNotNull())
    return once_per_entry(rows)


def posting_date_problem() -> F.Column:
    d = F.col("posting_date")
    return F.when(d.isNull(), F.lit("null_posting_date")).when(~D.in_range(d), F.lit("out_of_range_posting_date"))


def ledger_enriched_export(spark: SparkSession, root: str) -> DataFrame:
    """Export deduplicated entries with calendar attributes as Parquet partitioned by
    posting month. Each run commits a new version of the whole export, so an entry that
    moved to another month appears once; entries without a usable posting date go to a quarantine folder."""
    raw = ledger(spark, root).withColumn("_problem", posting_date_problem())
    good = once_per_entry(raw.where(F.col("_problem").isNull()).drop("_problem"))
    out = enrich(good, "posting_date", ["yyyymm", "business_day_of_month"]).withColumn(
        "is_business_day", F.col("business_day_of_month").isNotNull())
    out = out.select(*LEDGER_COLUMNS, "yyyymm", "is_business_day", "business_day_of_month")
    folder = job_output(spark, root, "ledger_enriched")
    store.write_table(spark, out.hint("rebalance", "yyyymm").sortWithinPartitions("yyyymm", "posting_date", "entry_id"),
                      folder, description="Ledger entries with calendar attributes.", partition_by=["yyyymm"])
    quarantine = raw.where(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason")
    store.write_table(spark, quarantine, job_output(spark, root, "ledger_enriched_quarantine"),
                      description="Ledger rows without a usable posting date.")
    return store.read_table(spark, folder).select(*LEDGER_COLUMNS, F.col("yyyymm").cast("int").alias("yyyymm"), "is_business_day",
                       "business_day_of_month")


def load_ledger(spark: SparkSession, source_path: str, table: str, quarantine: str) -> dict:
    """Load raw ledger files into a clean table (one row per entry, usable posting
    dates only) and a quarantine table (rows with a reason), replacing both."""
    raw = read_declared(spark, source_path, LEDGER_SCHEMA, every_file=True).withColumn("_problem", posting_date_problem())
    clean = once_per_entry(raw.where(F.col("_problem").isNull()).drop("_problem"))
    bad = raw.where(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason")
    store.write_table(spark, bad, quarantine, description="Ledger rows with a missing or out-of-range posting date.")
    return store.write_table(spark, clean.sortWithinPartitions("posting_date", "entry_id"), table,
                             schema=LEDGER_SCHEMA, description="Clean ledger: one row per entry.")


def load_ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    """Load the ledger files into the clean ledger table and return it."""
    table = job_output(spark, root, "ledger_clean")
    load_ledger(spark, table_path(root, "ledger_entries"), table, job_output(spark, root, "ledger_quarantine"))
    return store.read_table(spark, table)


def approx_active_accounts_per_business_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact entries and estimated distinct accounts per business posting day.

    The estimate is a DataSketches HLL sketch (2^14 buckets, about 0.8% relative
    standard error) built map-side and merged per day. Small days stay in the
    sketch's coupon-list mode, which counts them essentially exactly; plain
    HyperLogLog registers would already collide on a few dozen accounts."""
    d = F.col("posting_date")
    rows = ledger(spark, root).where(D.in_range(d) & H.is_business_day(d, H.US_BANK)).select(
        "entry_id", "account_id", "posting_date")
    return once_per_entry(rows).groupBy("posting_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", 14)).cast("bigint").alias("accounts_estimate"),
    )


# DuckDB SQL stating each job's result (tables registered as views under their names).
# Copies of an entry are identical, so "any row per entry_id" is the deduplicated ledger.
ONCE_PER_ENTRY_SQL = """entries AS (
    SELECT * FROM ledger_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY batch_id) = 1
)"""

LEDGER_DUPLICATE_ENTRIES_SQL = """
SELECT entry_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (entry_id, account_id, posting_date, value_date, booked_at, amount, currency,
                            entry_kind, memo, batch_id)) AS BIGINT) AS versions
FROM ledger_entries GROUP BY entry_id HAVING count(*) > 1
"""

LEDGER_NULL_COUNTS_SQL = """
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, CAST(total_rows AS BIGINT) AS total_rows FROM (
    UNPIVOT (
        SELECT count(*) AS total_rows,
               count(*) - count(entry_id) AS entry_id, count(*) - count(account_id) AS account_id,
               count(*) - count(posting_date) AS posting_date, count(*) - count(value_date) AS value_date,
               count(*) - count(booked_at) AS booked_at, count(*) - count(amount) AS amount,
               count(*) - count(currency) AS currency, count(*) - count(entry_kind) AS entry_kind,
               count(*) - count(memo) AS memo, count(*) - count(batch_id) AS batch_id
        FROM ledger_entries
    ) ON entry_id, account_id, posting_date, value_date, booked_at, amount, currency, entry_kind, memo, batch_id
    INTO NAME column_name VALUE null_count
)
"""

ENRICH_LEDGER_BY_POSTING_DATE_SQL = with_calendar("""
SELECT l.entry_id, l.account_id, l.posting_date, l.amount, l.currency, c.yyyymm, c.is_weekend, c.is_holiday,
       c.holiday_name, c.business_day_of_month, c.business_days_in_month, c.last_business_day_of_month
FROM ledger_entries AS l LEFT JOIN calendar AS c ON c.calendar_date = l.posting_date
""")

LEDGER_BOOKING_LAG_BUSINESS_DAYS_SQL = with_calendar(f"""
{ONCE_PER_ENTRY_SQL}
SELECT e.entry_id, e.posting_date, CAST(e.booked_at AS DATE) AS booked_date,
       CAST({business_days_expr('ca', 'cb')} AS INTEGER) AS lag_business_days
FROM entries AS e
LEFT JOIN calendar AS ca ON ca.calendar_date = e.posting_date
LEFT JOIN calendar AS cb ON cb.calendar_date = CAST(e.booked_at AS DATE)
""")

QUARTERLY_LEDGER_REPORT_SQL = with_calendar(f"""
{ONCE_PER_ENTRY_SQL},
quarters AS (SELECT year, quarter, CAST(count(*) FILTER (WHERE is_business_day) AS SMALLINT) AS business_days
             FROM calendar GROUP BY year, quarter),
agg AS (
    SELECT CAST(year(posting_date) AS SMALLINT) AS year, CAST(quarter(posting_date) AS SMALLINT) AS quarter,
           upper(trim(currency)) AS currency, count(*) AS entries,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
    FROM entries WHERE posting_date BETWEEN DATE '1900-01-01' AND DATE '2099-12-31' GROUP BY 1, 2, 3
)
SELECT a.year, a.quarter, a.currency, CAST(a.entries AS BIGINT) AS entries, a.total_amount, q.business_days,
       CAST(a.total_amount AS DOUBLE) / q.business_days AS amount_per_business_day
FROM agg AS a JOIN quarters AS q USING (year, quarter)
""")

MONTHLY_ACCOUNT_TOTALS_DENSE_SQL = f"""
WITH {ONCE_PER_ENTRY_SQL},
monthly AS (
    SELECT account_id, upper(trim(currency)) AS currency, CAST(date_trunc('month', posting_date) AS DATE) AS month,
           count(*) AS entries, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
    FROM entries WHERE posting_date BETWEEN DATE '1900-01-01' AND DATE '2099-12-31' GROUP BY 1, 2, 3
),
spans AS (SELECT account_id, currency, min(month) AS lo, max(month) AS hi FROM monthly GROUP BY 1, 2),
grid AS (
    SELECT s.account_id, s.currency, CAST(g.m AS DATE) AS month
    FROM spans AS s, generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)
)
SELECT g.account_id, g.currency, CAST(year(g.month) * 100 + month(g.month) AS INTEGER) AS yyyymm,
       CAST(coalesce(m.entries, 0) AS BIGINT) AS entries,
       CAST(coalesce(m.total_amount, 0) AS DECIMAL(28, 2)) AS total_amount,
       m.month IS NULL AS is_filled
FROM grid AS g LEFT JOIN monthly AS m
  ON m.account_id = g.account_id AND m.currency IS NOT DISTINCT FROM g.currency AND m.month = g.month
"""

LEDGER_BUSINESS_DAY_OF_MONTH_PROFILE_SQL = with_calendar(f"""
{ONCE_PER_ENTRY_SQL}
SELECT c.business_day_of_month, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(DISTINCT e.account_id) AS BIGINT) AS accounts, CAST(count(DISTINCT c.yyyymm) AS BIGINT) AS months
FROM entries AS e JOIN calendar AS c ON c.calendar_date = e.posting_date
GROUP BY 1
""")

LEDGER_LAST_BUSINESS_DAY_ENTRIES_SQL = with_calendar(f"""
{ONCE_PER_ENTRY_SQL}
SELECT e.entry_id, e.account_id, e.posting_date, e.amount, e.currency
FROM entries AS e JOIN calendar AS c ON c.calendar_date = e.posting_date
WHERE e.posting_date = c.last_business_day_of_month
""")

HOLIDAY_ACTIVITY_BY_YEAR_SQL = with_calendar(f"""
{ONCE_PER_ENTRY_SQL}
SELECT c.year, c.holiday_name, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(DISTINCT e.account_id) AS BIGINT) AS accounts, CAST(count(DISTINCT e.posting_date) AS BIGINT) AS days
FROM entries AS e JOIN calendar AS c ON c.calendar_date = e.posting_date
WHERE c.is_holiday GROUP BY 1, 2
""")

LEDGER_NON_BUSINESS_VALUE_DATES_SQL = with_calendar(f"""
{ONCE_PER_ENTRY_SQL}
SELECT e.entry_id, e.value_date,
       CASE WHEN c.calendar_date IS NULL THEN 'out_of_range' WHEN c.is_holiday THEN 'holiday' ELSE 'weekend' END
           AS reason,
       CASE WHEN c.is_holiday THEN c.holiday_name END AS holiday_name
FROM entries AS e LEFT JOIN calendar AS c ON c.calendar_date = e.value_date
WHERE e.value_date IS NOT NULL AND (c.calendar_date IS NULL OR NOT c.is_business_day)
""")

LEDGER_ENRICHED_EXPORT_SQL = with_calendar(f"""
{ONCE_PER_ENTRY_SQL}
SELECT e.*, c.yyyymm, c.is_business_day, c.business_day_of_month
FROM entries AS e JOIN calendar AS c ON c.calendar_date = e.posting_date
""")

LOAD_LEDGER_ENTRIES_SQL = f"""
WITH {ONCE_PER_ENTRY_SQL}
SELECT * FROM entries WHERE posting_date BETWEEN DATE '1900-01-01' AND DATE '2099-12-31'
"""

ACTIVE_ACCOUNTS_PER_BUSINESS_DAY_EXACT_SQL = with_calendar(f"""
{ONCE_PER_ENTRY_SQL}
SELECT e.posting_date, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(DISTINCT e.account_id) AS BIGINT) AS accounts_estimate
FROM entries AS e JOIN calendar AS c ON c.calendar_date = e.posting_date
WHERE c.is_business_day GROUP BY 1
""")

LEDGER_ADJACENT_BUSINESS_DAYS_SQL = with_calendar(f"""
{ONCE_PER_ENTRY_SQL}
SELECT e.entry_id, e.posting_date,
       CASE WHEN c.calendar_date IS NOT NULL THEN (SELECT max(b.calendar_date) FROM calendar AS b
            WHERE b.is_business_day AND b.calendar_date < e.posting_date) END AS previous_business_day,
       CASE WHEN c.calendar_date IS NOT NULL THEN (SELECT min(b.calendar_date) FROM calendar AS b
            WHERE b.is_business_day AND b.calendar_date >= e.posting_date) END AS settlement_day,
       CASE WHEN c.calendar_date IS NOT NULL THEN (SELECT min(b.calendar_date) FROM calendar AS b
            WHERE b.is_business_day AND b.calendar_date > e.posting_date) END AS next_business_day
FROM entries AS e
LEFT JOIN calendar AS c ON c.calendar_date = e.posting_date
WHERE e.posting_date IS NOT NULL
""")

LEDGER_SETTLEMENT_LAG_BUSINESS_DAYS_SQL = with_calendar(f"""
{ONCE_PER_ENTRY_SQL}
SELECT e.entry_id, e.posting_date, e.value_date, CAST({business_days_expr('ca', 'cb')} AS INTEGER) AS lag_business_days
FROM entries AS e
LEFT JOIN calendar AS ca ON ca.calendar_date = e.posting_date
LEFT JOIN calendar AS cb ON cb.calendar_date = e.value_date
WHERE e.value_date IS NOT NULL
""")
