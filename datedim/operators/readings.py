"""Latest-delivery merge of daily meter readings.

Deliveries are keyed by ``(series_id, date_key)``. Rows whose key is NULL or names no
date of the calendar range are set aside with a reason. The rest are hash-partitioned
once on the key; removing exact repeats, grouping by ``received_at`` (to catch two
different rows delivered at the same instant) and picking the latest delivery all
reuse that partitioning, so the merge costs one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datedim.functions import dates as D

KEY = ["series_id", "date_key"]
MERGED_COLUMNS = ["series_id", "reading_date", "reading_value", "unit", "quality_flag", "received_at", "deliveries"]


def reading_date(date_key: Column | str) -> Column:
    """Date of a yyyymmdd key when it is a real date in the calendar range, else NULL."""
    d = D.date_from_key(date_key)
    return F.when(D.in_range(d), d)


def key_problem(date_key: Column | str) -> Column:
    """Why a key cannot be merged: ``null_date_key``, ``invalid_date_key``,
    ``out_of_range_date_key``; NULL for a usable key."""
    k = D.col_of(date_key)
    d = D.date_from_key(k)
    return (
        F.when(k.isNull(), F.lit("null_date_key"))
        .when(d.isNull(), F.lit("invalid_date_key"))
        .when(~D.in_range(d), F.lit("out_of_range_date_key"))
    )


def split_deliveries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows with ``reading_date``, quarantined rows with ``reason``)."""
    tagged = raw.withColumn("_problem", key_problem("date_key"))
    usable = tagged.where(F.col("_problem").isNull()).drop("_problem").withColumn(
        "reading_date", D.date_from_key("date_key"))
    quarantined = tagged.where(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason")
    return usable, quarantined


def merge_latest(usable: DataFrame) -> DataFrame:
    """One row per ``(series_id, reading_date)``: the delivery with the greatest
    ``received_at`` (its value, NULL included, unit and flag as delivered) and
    ``deliveries``, the number of distinct rows for the key. Two different rows with
    the same key and ``received_at`` make the job fail.

    Copies collapse before any shuffle: the distinct count per ``(key, received_at)``
    is planned as a partial aggregation on the full row, one exchange on
    ``(key, received_at)``, then a final aggregation; the latest delivery per key is
    again combined map-side before its exchange. A key holding a large share of the
    rows (many copies, or many deliveries) therefore never lands whole in one task.
    """
    payload = F.struct("reading_date", "reading_value", "unit", "quality_flag")
    per_stamp = usable.groupBy(*KEY, "received_at").agg(
        F.count_distinct(payload).alias("_rows"),
        F.first(payload).alias("_v"),
    )
    latest = per_stamp.groupBy(*KEY).agg(
        F.max_by(F.struct("received_at", "_v"), "received_at").alias("_latest"),
        F.sum("_rows").alias("_deliveries"),
        F.max("_rows").alias("_same_stamp"),
    )
    deliveries = (
        F.when(F.col("_same_stamp") > 1,
               F.raise_error(F.lit("conflicting meter deliveries share series_id, date_key and received_at")))
        .otherwise(F.col("_deliveries")).cast("int")
    )
    return latest.select(
        "series_id",
        F.col("_latest._v.reading_date").alias("reading_date"),
        F.col("_latest._v.reading_value").alias("reading_value"),
        F.col("_latest._v.unit").alias("unit"),
        F.col("_latest._v.quality_flag").alias("quality_flag"),
        F.col("_latest.received_at").alias("received_at"),
        deliveries.alias("deliveries"),
    )
