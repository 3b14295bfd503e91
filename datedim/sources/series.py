"""Date series: one row per day (or per ``step_days`` days) between two dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value: _dt.date | str | None) -> _dt.date | None:
    if value is None or isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.datetime):
        return value.date()
    return _dt.date.fromisoformat(str(value).strip())


def date_range(
    spark: SparkSession,
    start: _dt.date | str | None,
    end: _dt.date | str | None,
    step_days: int = 1,
    column: str = "calendar_date",
    num_partitions: int | None = None,
) -> DataFrame:
    """One row per date ``start + k * step_days`` that is ``<= end``, both ends included.

    ``spark.range`` spreads the ids over the cluster, so even a long series is
    generated in parallel. A reversed range or a missing bound gives no rows; a step
    below 1 is an error.
    """
    if step_days is None or int(step_days) < 1:
        raise ValueError(f"step_days must be a positive integer, got {step_days!r}")
    step_days = int(step_days)
    start, end = as_date(start), as_date(end)
    if start is None or end is None or start > end:
        n = 0
    else:
        n = (end - start).days // step_days + 1
    ids = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(0, n)
    base = F.lit(start if start is not None else _dt.date(1970, 1, 1))
    return ids.select(F.date_add(base, (F.col("id") * step_days).cast("int")).alias(column))


def year_days(year: Column) -> Column:
    """Array of every date of a year."""
    return F.sequence(F.make_date(year.cast("int"), F.lit(1), F.lit(1)),
                      F.make_date(year.cast("int"), F.lit(12), F.lit(31)))


def whole_years(spark: SparkSession, first_year: int, last_year: int, column: str = "calendar_date") -> DataFrame:
    """Every day of the years ``first_year..last_year`` with a ``year`` column.

    The year rows (a few hundred) are hash-partitioned by ``year`` before the days are
    generated, so the days come out already clustered by year: windows and
    aggregations per year, quarter or month run on them without another shuffle. The
    partition count is given explicitly (one slice per year up to the cluster's
    parallelism): the year rows are tiny, and adaptive execution would otherwise merge
    them into one partition and generate every day in a single task.
    """
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("smallint").alias("year"))
    slices = max(1, min(last_year - first_year + 1, spark.sparkContext.defaultParallelism))
    return years.repartition(slices, "year").select("year", F.explode(year_days(F.col("year"))).alias(column))


def whole_years_of(requests: DataFrame, keys: list[str], start: str = "start_date", end: str = "end_date",
                   column: str = "calendar_date") -> DataFrame:
    """Every day of the whole years each request's ``start..end`` touches, with its keys
    and other columns kept and a ``year`` column; clustered by ``(keys, year)`` over an
    explicit number of partitions, for the reason given in :func:`whole_years`."""
    others = [c for c in requests.columns if c not in keys]
    years = requests.select(
        *keys, *others, F.explode(F.sequence(F.year(start), F.year(end))).alias("_y"),
    ).withColumn("year", F.col("_y").cast("smallint")).drop("_y")
    slices = max(1, requests.sparkSession.sparkContext.defaultParallelism)
    return years.repartition(slices, *keys, "year").select(
        *keys, *others, "year", F.explode(year_days(F.col("year"))).alias(column))

