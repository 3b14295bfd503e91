"""Forecasting how many ledger entries each day will bring, from past volumes and the calendar.

Entries are counted per day first. What is learned from the days is a table of shares: how much of
an average day's volume a day has by its weekday, by its kind and by its place in the month. Each share is taken among
days that the shares before it already explain, and pulled towards 1 where days are few. The table is small,
stored, and enough to forecast any day of the calendar later on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from datedim.operators.dimension import cached_calendar
from datedim.plans.ledger_jobs import ledger
from datedim.sources import store
from datedim.sources.workspace import job_output

LEARN_FROM, LEARN_UNTIL = dt.date(2019, 1, 1), dt.date(2024, 12, 31)
#: Days that a share must rest on to count half.
_PULL_DAYS = 5
#: The last business days of a month that have shares of their own, and the first ones.
_EDGE = 4


def day_traits() -> dict[str, Column]:
    """What a day's volume may depend on, from the strongest trait to the weakest."""
    number, total = F.col("business_day_of_month"), F.col("business_days_in_month")
    left = total - number
    kind = F.when(number.isNotNull(), "business").when(F.col("is_weekend"), "weekend").otherwise("holiday")
    month_place = F.when(number.isNull(), F.concat(F.lit("none "), (F.col("calendar_date") > F.col("last_business_day_of_month")).cast("string"))) \
        .when(left < _EDGE, F.concat(F.lit("last "), left.cast("string"))) \
        .when(number <= _EDGE, F.concat(F.lit("first "), number.cast("string"))).otherwise("middle")
    return {"kind": kind, "month_place": month_place, "day_name": F.concat_ws(" ", kind, "day_name"), "month_name": F.col("month_name")}


def daily_volumes(entries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every calendar day from ``first`` to ``last`` with its traits and ``volume``, the distinct entries posted on it."""
    within = F.col("posting_date").between(F.lit(first), F.lit(last))
    counted = entries.where(within).select("entry_id", "posting_date").distinct().groupBy("posting_date").agg(F.count("*").alias("volume"))
    days = cached_calendar(entries.sparkSession).where(F.col("calendar_date").between(F.lit(first), F.lit(last)))
    return days.join(counted, F.col("calendar_date") == F.col("posting_date"), "left").select(
        "calendar_date", F.coalesce("volume", F.lit(0)).alias("volume"), *(c.alias(name) for name, c in day_traits().items()))


def _explained(days: DataFrame, model: DataFrame, traits: list[str]) -> DataFrame:
    """``days`` with ``expected``: the average volume times the shares of these traits. Traits that were never seen count as 1."""
    out = days.withColumn("expected", F.lit(model.where("trait = 'level'").first()["share"]))
    for trait in traits:
        shares = model.where(F.col("trait") == trait).select(F.col("value").alias(trait), F.col("share").alias("_share"))
        out = out.join(F.broadcast(shares), trait, "left") \
            .withColumn("expected", F.col("expected") * F.coalesce("_share", F.lit(1.0))).drop("_share")
    return out


def learn_volumes(days: DataFrame) -> DataFrame:
    """``trait, value, share`` from past days (see ``daily_volumes``); a row for each trait's value, and one for the average."""
    spark, traits = days.sparkSession, list(day_traits())
    rows = [("level", "", float(days.agg(F.avg("volume")).first()[0] or 0.0))]
    schema = "trait string, value string, share double"
    for i, trait in enumerate(traits):
        explained = _explained(days, spark.createDataFrame(rows, schema), traits[:i])
        sums = explained.groupBy(trait).agg(F.count("*").alias("n"), F.sum("volume").alias("volume"), F.sum("expected").alias("expected"))
        pulled = (F.col("volume") + _PULL_DAYS * F.col("expected") / F.col("n")) / (F.col("expected") * (1 + _PULL_DAYS / F.col("n")))
        found = sums.select(trait, F.when(F.col("expected") > 0, pulled).otherwise(1.0).alias("share"))
        rows += [(trait, r[trait], r["share"]) for r in found.orderBy(trait).collect()]  # a few dozen values
    return spark.createDataFrame(rows, schema)


def forecast_volumes(days: DataFrame, model: DataFrame) -> DataFrame:
    """``days`` with ``expected``, the volume that the stored ``model`` gives each day."""
    return _explained(days, model, list(day_traits()))


def forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Summed squared error of the latest forecast, and of taking the volume of 364 days before."""
    return store.read_table(spark, job_output(spark, root, "ledger_volume_error"))


def forecast_daily_ledger_volume(spark: SparkSession, root: str, learn_from: dt.date = LEARN_FROM,
                                 learn_until: dt.date = LEARN_UNTIL) -> DataFrame:
    """Expected and actual entries for each day of the year after ``learn_until``. Only earlier days are learned from.

    The model and the error are stored with the forecast (see ``forecast_error``).
    """
    entries = ledger(spark, root)
    folder = job_output(spark, root, "ledger_volume_model")
    store.write_table(spark, learn_volumes(daily_volumes(entries, learn_from, learn_until)), folder,
                      description="How a day's traits change its ledger volume.")
    first, last = learn_until + dt.timedelta(1), learn_until.replace(year=learn_until.year + 1)
    known = daily_volumes(entries, first - dt.timedelta(364), last)
    found = forecast_volumes(known, store.read_table(spark, folder)).select("calendar_date", "expected", "volume")
    output = job_output(spark, root, "ledger_volume_forecast")
    store.write_table(spark, found, output, description="Expected and actual ledger volume per day.")
    found = store.read_table(spark, output)
    before = found.select(F.date_add("calendar_date", 364).alias("calendar_date"), F.col("volume").alias("year_before"))
    year = found.where(F.col("calendar_date") >= F.lit(first))
    squared = lambda guess: F.sum(F.pow(F.col(guess) - F.col("volume"), 2))
    store.write_table(spark, year.join(before, "calendar_date").agg(
        squared("expected").alias("forecast"), squared("year_before").alias("year_before")),
        job_output(spark, root, "ledger_volume_error"), description="Squared error over the forecast year.")
    return year.select(F.col("calendar_date").alias("forecast_date"), F.col("expected").alias("expected_entries"),
                       F.col("volume").alias("actual_entries"))
