"""A stored monthly consumption report that follows its readings by their changes.

The current-readings table keeps a version of each month, and the report remembers which versions it was
made from. A refresh compares only months whose version differs: readings of the old version count -1, those of the new
one +1, and what doesn't cancel out has changed. These signed changes are added to the stored
figures. To know when a meter is gone from a month, its number of readings there is stored as well.

Everything a refresh writes is committed at once. After a crash, or with nothing new, a refresh finds
the differences that are left, so no change counts twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.plans.calendar_sql import with_calendar
from datedim.plans.meter_jobs import readings
from datedim.sources import store
from datedim.sources.workspace import job_output
from datedim.streaming.upsert import read_reading_months, reading_months, upsert_readings

#: Deliveries from this time on are the late, corrected and withdrawn readings of the default job.
DEFAULT_CUT_OFF = "2023-07-01 00:00:00"

GROUP = ["unit", "yyyymm"]
_METERS = "unit string, yyyymm int, series_id long, readings long"
_REPORT = "unit string, yyyymm int, readings long, meters long, total_value decimal(28,3), first_value decimal(28,3)"
_CHANGES = "unit string, yyyymm int, readings long, meters long, total_value decimal(28,3)"


def changed_readings(before: DataFrame, after: DataFrame) -> DataFrame:
    """``unit, yyyymm, series_id, value, sign``: readings that only one version has, -1 for gone and +1 for new ones."""
    value = F.round("reading_value", 3).cast("decimal(28,3)").alias("value")
    signed = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))
    return signed.where("reading_value is not null").groupBy(
        F.lower(F.trim("unit")).alias("unit"), D.yyyymm("reading_date").alias("yyyymm"), "series_id", "reading_date", value,
    ).agg(F.sum("sign").alias("sign")).where("sign != 0").drop("reading_date")


def _part(spark: SparkSession, table: str, record: dict, part: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{table}/{record['version']}/{part}") if record else spark.createDataFrame([], schema)


def refresh_report(spark: SparkSession, readings_table: str, table: str) -> None:
    """Bring the report at ``table`` up to the present version of the readings (see ``upsert_readings``)."""
    record, now = store.latest_commit(spark, table), reading_months(spark, readings_table)
    seen = record["source"] if record else {}
    touched = [m for m in now if now[m] != seen.get(m)]
    if record and not touched:
        return
    version = lambda months: read_reading_months(spark, readings_table, {m: months[m] for m in touched if m in months})
    changes = changed_readings(version(seen), version(now)).groupBy(*GROUP, "series_id").agg(
        F.sum("sign").alias("readings"), F.sum(F.col("sign") * F.col("value")).cast("decimal(28,3)").alias("total_value"))
    held = _part(spark, table, record, "meters", _METERS).select("*", F.col("readings").alias("held"), F.lit(0).cast("decimal(28,3)").alias("total_value"))
    meters = held.unionByName(changes.withColumn("held", F.lit(0).cast("long"))).groupBy(*GROUP, "series_id").agg(
        *(F.sum(c).alias(c) for c in ("readings", "held", "total_value"))).persist()
    try:
        folder = store.new_version_id()
        there = lambda c: (F.col(c) > 0).cast("long")
        meters.where("readings > 0").select("unit", "yyyymm", "series_id", "readings").write.parquet(f"{table}/{folder}/meters")
        changed = meters.groupBy(*GROUP).agg(
            F.sum(F.col("readings") - F.col("held")).alias("readings"), F.sum(there("readings") - there("held")).alias("meters"),
            F.sum("total_value").cast("decimal(28,3)").alias("total_value")).where("readings != 0 or meters != 0 or total_value != 0")
        changed.write.parquet(f"{table}/{folder}/changes")
        changed = _part(spark, table, {"version": folder}, "changes", _CHANGES)
        first = F.lit(0).cast("decimal(28,3)") if record else F.col("total_value")
        report = _part(spark, table, record, "report", _REPORT).unionByName(changed.withColumn("first_value", first))
        report.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in ("readings", "meters")),
                                   *(F.sum(c).cast("decimal(28,3)").alias(c) for c in ("total_value", "first_value"))) \
            .write.parquet(f"{table}/{folder}/report")
        store.publish(spark, table, {"version": folder, "source": now})
    finally:
        meters.unpersist()


def read_report(spark: SparkSession, table: str) -> DataFrame:
    """The report's rows with readings; ``total_change`` is the difference from the report as it was first stored."""
    report = _part(spark, table, store.latest_commit(spark, table), "report", _REPORT).where("readings > 0")
    change = (F.col("total_value") - F.col("first_value")).cast("decimal(28,3)")
    return report.select(*GROUP, "readings", "meters", "total_value", change.alias("total_change"))


def read_changes(spark: SparkSession, table: str) -> DataFrame:
    """What the latest refresh changed, per unit and month."""
    return _part(spark, table, store.latest_commit(spark, table), "changes", _CHANGES)


def refresh_meter_report(spark: SparkSession, root: str, cut_off: str = DEFAULT_CUT_OFF) -> DataFrame:
    """Store the report of deliveries before ``cut_off``, then bring it up to date with those received since."""
    base = f"{job_output(spark, root, 'meter_report')}/{uuid.uuid4().hex}"
    deliveries, since = readings(spark, root), F.col("received_at") >= F.lit(cut_off).cast("timestamp_ntz")
    for part in (deliveries.where(~since), deliveries.where(since)):
        upsert_readings(spark, part, f"{base}/readings")
        refresh_report(spark, f"{base}/readings", f"{base}/report")
    return read_report(spark, f"{base}/report")


# DuckDB SQL stating the report, made afresh from both versions (tables registered as views under their names).
def _report_sql(name: str, where: str) -> str:
    return f"""{name} AS (
    SELECT lower(trim(unit)) AS unit, yyyymm, count(*) AS readings, count(DISTINCT series_id) AS meters,
           sum(CAST(round(reading_value, 3) AS DECIMAL(28, 3))) AS total_value
    FROM (SELECT DISTINCT r.*, c.yyyymm FROM meter_readings AS r JOIN calendar AS c ON c.yyyymmdd = r.date_key WHERE {where}
          QUALIFY row_number() OVER (PARTITION BY r.series_id, r.date_key ORDER BY r.received_at DESC) = 1)
    WHERE reading_value IS NOT NULL GROUP BY 1, 2
)"""


REFRESH_METER_REPORT_SQL = with_calendar(f"""
{_report_sql("old_report", f"r.received_at < TIMESTAMP '{DEFAULT_CUT_OFF}'")},
{_report_sql("new_report", "true")}
SELECT n.unit, n.yyyymm, CAST(n.readings AS BIGINT) AS readings, CAST(n.meters AS BIGINT) AS meters,
       CAST(n.total_value AS DECIMAL(28, 3)) AS total_value,
       CAST(n.total_value - coalesce(o.total_value, 0) AS DECIMAL(28, 3)) AS total_change
FROM new_report AS n LEFT JOIN old_report AS o ON o.unit = n.unit AND o.yyyymm = n.yyyymm
""")
