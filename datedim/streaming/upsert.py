"""Upserts into stored tables, usable from batch jobs and from ``foreachBatch``.

Both upserts are idempotent: applying the same batch twice leaves the stored content
unchanged, which is what makes a stream restarted from its checkpoint exactly-once
even when its last batch is replayed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.operators.readings import MERGED_COLUMNS, merge_latest, split_deliveries
from datedim.sources import store
from datedim.sources.workspace import output_root

DELIVERY_COLUMNS = ["series_id", "date_key", "reading_date", "reading_value", "unit", "quality_flag", "received_at"]
MONTH = "reading_month"
HISTORY_SCHEMA = ("series_id long, date_key int, reading_date date, reading_value double, unit string, "
                  "quality_flag string, received_at timestamp_ntz")
CURRENT_SCHEMA = ("series_id long, reading_date date, reading_value double, unit string, quality_flag string, "
                  "received_at timestamp_ntz, deliveries int")


def upsert_by_key(spark: SparkSession, updates: DataFrame, table: str, keys: list[str],
                  description: str = "") -> dict:
    """Replace the stored rows whose ``keys`` appear in ``updates`` (NULL-safely) and add
    the new ones, committing the result as the table's next version. Meant for small
    result tables such as per-day or per-month totals. If another writer commits meanwhile, the updates are merged
    again into its version."""
    return _until_current(lambda: _upsert_by_key(spark, updates, table, keys, description))


def _until_current(merge: Callable[[], dict | None]) -> dict | None:
    """Repeat ``merge`` until no other writer has committed between its reading and its writing."""
    while True:
        try:
            return merge()
        except store.Outdated:
            continue


def _upsert_by_key(spark: SparkSession, updates: DataFrame, table: str, keys: list[str], description: str) -> dict:
    number = store.latest_number(spark, table)
    record = store.latest_commit(spark, table)
    if record is None:
        merged = updates
    else:
        current = store.read_table(spark, table)
        cond = [current[k].eqNullSafe(updates[k]) for k in keys]
        merged = current.join(updates, cond, "left_anti").unionByName(updates)
    return store.write_table(spark, merged, table, schema=updates.schema, description=description, after=number)


def _path(table: str, part: str) -> str:
    return f"{table.rstrip('/')}/{part}"


def _write_months(df: DataFrame, path: str) -> None:
    # Rebalance by month: few files per month, and adaptive execution splits a month
    # that holds an outsized share of the rows.
    df.hint("rebalance", MONTH).sortWithinPartitions(MONTH, "series_id").write.partitionBy(MONTH).parquet(path)


def reading_months(spark: SparkSession, table: str) -> dict[str, str]:
    """The version folder that holds each reading month."""
    return (store.latest_commit(spark, table) or {}).get("months", {})


def _read_months(spark: SparkSession, table: str, part: str, months: dict[str, str]) -> DataFrame:
    """``history`` or ``current`` of the given months, with the declared schema; empty without months."""
    paths = [_path(table, f"{version}/{part}/{MONTH}={month}") for month, version in sorted(months.items())]
    schema = HISTORY_SCHEMA if part == "history" else CURRENT_SCHEMA
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert_readings(spark: SparkSession, deliveries: DataFrame, table: str) -> None:
    """Merge meter deliveries into the stored current-readings table at ``table``.

    The table has two parts by reading month: ``history`` (every distinct usable delivery)
    and ``current`` (latest delivery per meter and day, with the number of distinct
    deliveries). A batch writes both parts of the months it touches to a new version
    folder. One commit record, which names the folder of every month, then switches both
    parts together. Nothing is replaced in place: a run that stops anywhere leaves the
    previous table, and replaying the batch gives the same one. Rows with an unusable
    date key go to ``quarantine``, with the reason. If another writer commits meanwhile, the batch is merged
    again into its version, so neither is lost.
    """
    output_root(spark)  # fails early on a cluster without spark.checkpoint.dir
    usable, quarantined = split_deliveries(deliveries)
    _until_current(lambda: _merge_deliveries(spark, usable, table))
    _until_current(lambda: _add_quarantined(spark, quarantined, _path(table, "quarantine")))


def _merge_deliveries(spark: SparkSession, usable: DataFrame, table: str) -> None:
    number = store.latest_number(spark, table)
    incoming = usable.select(*DELIVERY_COLUMNS).withColumn(MONTH, D.yyyymm("reading_date"))
    months = reading_months(spark, table)
    touched = {str(r[MONTH]) for r in incoming.select(MONTH).distinct().collect()}  # at most 2,400
    earlier = _read_months(spark, table, "history", {m: v for m, v in months.items() if m in touched})
    history = earlier.withColumn(MONTH, D.yyyymm("reading_date")).unionByName(incoming).distinct()
    history = history.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if touched:
            version = store.new_version_id()
            current = merge_latest(history).withColumn(MONTH, D.yyyymm("reading_date"))
            _write_months(current, _path(table, f"{version}/current"))
            _write_months(history, _path(table, f"{version}/history"))
            store.publish(spark, table, {"version": version, "months": months | dict.fromkeys(touched, version)}, number)
    finally:
        history.unpersist()


def _add_quarantined(spark: SparkSession, bad: DataFrame, path: str) -> None:
    bad = bad.distinct()
    number = store.latest_number(spark, path)
    record = store.latest_commit(spark, path)
    if record is not None:
        if bad.isEmpty():
            return
        old = store.read_table(spark, path)
        same = [bad[c].eqNullSafe(old[c]) for c in old.columns]
        bad = old.unionByName(bad.join(old, same, "left_anti"))
    store.write_table(spark, bad, path, after=number,
                      description="Meter deliveries with an unusable date key, with the reason.")


def read_reading_months(spark: SparkSession, table: str, months: dict[str, str]) -> DataFrame:
    """Current readings of the given months, each in the given version (see ``reading_months``)."""
    return _read_months(spark, table, "current", months)


def read_current_readings(spark: SparkSession, table: str) -> DataFrame:
    return _read_months(spark, table, "current", reading_months(spark, table)).select(*MERGED_COLUMNS)


def read_reading_history(spark: SparkSession, table: str) -> DataFrame:
    return _read_months(spark, table, "history", reading_months(spark, table)).select(*DELIVERY_COLUMNS)


def read_reading_quarantine(spark: SparkSession, table: str) -> DataFrame:
    return store.read_table(spark, _path(table, "quarantine"))
