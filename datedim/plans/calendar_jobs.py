"""Jobs that build, store, check and summarize date dimensions from calendar requests.

Every job takes the Spark session and the folder holding the input tables. The
parameters of the standard calendar come from the request named ``us_bank_full`` in
``calendar_configs``; stored tables go under the session's shared output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.functions import holidays as H
from datedim.operators.business_days import with_business_days_between
from datedim.operators.checks import quality_report
from datedim.operators.dimension import (
    BUSINESS_BOUND_COLUMNS, CALENDAR_COLUMN_NAMES, REQUIRED_COLUMNS, CalendarSpec, build_calendars, cached_calendar,
    calendar_schema, correct_holidays,
)
from datedim.operators.periods import period_summary
from datedim.operators.update import update_from
from datedim.sources import store
from datedim.sources.calendar_store import (
    UNIQUE_KEYS, build_and_store, ensure_stored, publish_calendar, read_calendar, schema_catalog,
    write_calendar,
)
from datedim.sources.configs import invalid_configs, request_range, request_spec, valid_configs
from datedim.sources.series import date_range, whole_years_of
from datedim.sources.tables import read_input
from datedim.sources.workspace import job_output

STANDARD_REQUEST = "us_bank_full"
ALTERNATE_REQUEST = "us_bank_alt"


def configs(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "calendar_configs")


def standard_spec(spark: SparkSession, root: str) -> CalendarSpec:
    return request_spec(configs(spark, root), STANDARD_REQUEST)


def standard_calendar(spark: SparkSession, root: str) -> DataFrame:
    return cached_calendar(spark, standard_spec(spark, root))


def calendar_table_path(spark: SparkSession, root: str) -> str:
    return job_output(spark, root, "calendar")


def build_calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Build the standard dimension, validate it, store it (replacing the previous
    version in one commit) and return the stored table."""
    path = calendar_table_path(spark, root)
    build_and_store(spark, standard_spec(spark, root), path)
    return read_calendar(spark, path)


def publish_calendar_table(spark: SparkSession, root: str, name: str = "calendar") -> DataFrame:
    """Build and check the standard dimension, make ``name`` its table and return what reading the name gives."""
    publish_calendar(spark, standard_spec(spark, root), job_output(spark, root, "calendar_published"), name)
    return spark.table(name)


def store_corrected_calendar(spark: SparkSession, root: str, corrections: DataFrame) -> DataFrame:
    """The standard dimension with added and cancelled holidays (see ``correct_holidays``), checked, stored and read back."""
    path = job_output(spark, root, "calendar_corrected")
    write_calendar(spark, correct_holidays(standard_calendar(spark, root), corrections), path)
    return read_calendar(spark, path)


def invalid_calendar_configs(spark: SparkSession, root: str) -> DataFrame:
    """Requests that cannot be built, each with the first failing check."""
    return invalid_configs(configs(spark, root))


def build_calendars_from_configs(spark: SparkSession, root: str) -> DataFrame:
    """One dimension per valid request, all built in one plan and stored as one table
    partitioned by ``config_id``; rejected requests go to a quarantine table."""
    cfg = configs(spark, root)
    store.write_table(spark, invalid_configs(cfg), job_output(spark, root, "calendar_configs_quarantine"),
                      description="Calendar requests that cannot be built, with the reason.")
    valid = valid_configs(cfg).select("config_id", "start_date", "end_date", "holiday_mask", "week_scheme")
    cals = build_calendars(valid, key="config_id")
    path = job_output(spark, root, "calendars_by_config")
    store.write_table(spark, cals.repartition("config_id").sortWithinPartitions("config_id", "calendar_date"), path,
                      schema=calendar_schema(with_key="config_id"),
                      description="One date dimension per valid calendar request.",
                      partition_by=["config_id"])
    return store.read_table(spark, path).select("config_id", *CALENDAR_COLUMN_NAMES)


def read_calendar_range(spark: SparkSession, root: str, lo: str | None = "2024-01-01",
                        hi: str | None = "2024-12-31") -> DataFrame:
    """Rows of the stored standard dimension with ``lo <= calendar_date <= hi``."""
    path = calendar_table_path(spark, root)
    ensure_stored(spark, standard_spec(spark, root), path)
    return read_calendar(spark, path, lo, hi)


def calendar_schema_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Column order, type, nullability and description of the stored dimension."""
    path = calendar_table_path(spark, root)
    ensure_stored(spark, standard_spec(spark, root), path)
    return schema_catalog(spark, path)


def calendar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated-key and missing-value checks of the standard dimension, one row each."""
    return quality_report(standard_calendar(spark, root), UNIQUE_KEYS, REQUIRED_COLUMNS)


def calendar_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Days, weekend days, holidays, weekend holidays and business days per year."""
    cal = standard_calendar(spark, root)
    return cal.groupBy("year").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.count_if("is_weekend").cast("int").alias("weekend_days"),
        F.count_if("is_holiday").cast("int").alias("holidays"),
        F.count_if(F.col("is_holiday") & F.col("is_weekend")).cast("int").alias("weekend_holidays"),
        F.count("business_day_of_month").cast("int").alias("business_days"),
        F.first("is_leap_year").alias("is_leap_year"),
    )


def holiday_rows(days: DataFrame, mask, date_col: str = "calendar_date") -> DataFrame:
    """One row per (date, matching rule) of ``days``: ``rule_bit, holiday_name`` added."""
    return days.withColumn("_rule", F.explode(H.matching_rules(date_col, mask))).select(
        *days.columns, F.col("_rule.rule_bit").alias("rule_bit"), F.col("_rule.holiday_name").alias("holiday_name"))


def holiday_dates_for(spark: SparkSession, spec: CalendarSpec) -> DataFrame:
    """``calendar_date, rule_bit, holiday_name`` for every date of ``spec`` and rule
    that makes it a holiday."""
    return holiday_rows(date_range(spark, spec.start, spec.end), spec.mask)


def holiday_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every holiday date of the standard calendar with the rule behind it."""
    return holiday_dates_for(spark, standard_spec(spark, root))


def holiday_counts_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Holiday dates per name over the standard calendar, and how many fall on a weekend."""
    cal = standard_calendar(spark, root)
    return cal.where(F.col("holiday_name").isNotNull()).groupBy("holiday_name").agg(
        F.count(F.lit(1)).cast("int").alias("dates"),
        F.count_if("is_weekend").cast("int").alias("on_weekend"),
    )


def date_range_series(spark: SparkSession, root: str, request: str = STANDARD_REQUEST,
                      step_days: int = 1) -> DataFrame:
    """Every ``step_days``-th date of a named request's range, both ends included."""
    start, end = request_range(configs(spark, root), request)
    return date_range(spark, start, end, step_days)


def holiday_dates_by_config(spark: SparkSession, root: str) -> DataFrame:
    """Holiday dates each valid request selects within its own range."""
    valid = valid_configs(configs(spark, root)).select(
        "config_id", "start_date", "end_date", F.col("holiday_mask").cast("bigint").alias("_mask"))
    days = whole_years_of(valid, ["config_id"]).where(
        F.col("calendar_date").between(F.col("start_date"), F.col("end_date")))
    return holiday_rows(days, F.col("_mask")).select("config_id", "calendar_date", "rule_bit", "holiday_name")


def business_day_number(spark: SparkSession, root: str) -> DataFrame:
    """Business-day number within the month for every date of the standard calendar."""
    return standard_calendar(spark, root).select("calendar_date", "business_day_of_month")


def month_business_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per month: first and last day, first and last business day, business days."""
    return period_summary(spark, "month", cal=standard_calendar(spark, root))


def quarter_business_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter: first and last day, first and last business day, business days."""
    return period_summary(spark, "quarter", cal=standard_calendar(spark, root))


def year_business_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per year: first and last business day and number of business days."""
    return period_summary(spark, "year", cal=standard_calendar(spark, root)).select(
        "year", "first_business_day", "last_business_day", "business_days")


def week_business_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per us-scheme week: first and last date, days and business days."""
    cal = standard_calendar(spark, root)
    return cal.groupBy("year", D.week_us("calendar_date").alias("week")).agg(
        F.min("calendar_date").alias("first_date"),
        F.max("calendar_date").alias("last_date"),
        F.count(F.lit(1)).cast("smallint").alias("days"),
        F.count("business_day_of_month").cast("smallint").alias("business_days"),
    )


def calendar_business_bounds_by_join(spark: SparkSession, root: str) -> DataFrame:
    """Fill the six business-day bound columns from per-period aggregates matched on
    period keys: an independent check of the window-based build."""
    spec = standard_spec(spark, root)
    cal = cached_calendar(spark, spec)
    target = cal.withColumns({c: F.lit(None).cast("date") for c in BUSINESS_BOUND_COLUMNS})
    business = cal.where(F.col("business_day_of_month").isNotNull())
    years = spec.end.year - spec.start.year + 1
    for period, keys, bound in (("month", ["yyyymm"], years * 12), ("quarter", ["year", "quarter"], years * 4),
                                ("year", ["year"], years)):
        source = business.groupBy(*keys).agg(
            F.min("calendar_date").alias(f"first_business_day_of_{period}"),
            F.max("calendar_date").alias(f"last_business_day_of_{period}"),
        )
        target = update_from(target, source, keys,
                             [f"first_business_day_of_{period}", f"last_business_day_of_{period}"],
                             source_rows_bound=bound)
    return target.select("calendar_date", *BUSINESS_BOUND_COLUMNS)


def calendar_mask_difference(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which the standard and the alternate calendar differ, with the names of
    the differing columns (compared NULL-safely, in ascending order)."""
    cfg = configs(spark, root)
    full_spec, alt_spec = request_spec(cfg, STANDARD_REQUEST), request_spec(cfg, ALTERNATE_REQUEST)
    a = cached_calendar(spark, full_spec).alias("a")
    b = cached_calendar(spark, alt_spec).alias("b")
    compared = sorted(c for c in CALENDAR_COLUMN_NAMES if c != "calendar_date")
    joined = a.join(b, F.col("a.calendar_date") == F.col("b.calendar_date"), "full")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in compared]))
    return joined.select(
        F.coalesce(F.col("a.calendar_date"), F.col("b.calendar_date")).alias("calendar_date"),
        diffs.alias("differing_columns"),
    ).where(F.size("differing_columns") > 0)


def business_days_between(spark: SparkSession, root: str) -> DataFrame:
    """Business days from each request's start date to its end date (both included,
    negative when reversed, NULL when a date is missing or outside the calendar)."""
    cfg = configs(spark, root).select("start_date", "end_date")
    return with_business_days_between(cfg, "start_date", "end_date")
