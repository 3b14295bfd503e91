"""Alerts for meters that fall silent, from a stream of deliveries.

For each meter, its last arrival is kept. Every batch compares all meters with the newest date
that the stream has reached, so an alert doesn't wait for the meter to send again. A batch's alerts and
the new state are committed together with the batch's number: a batch that is replayed after a restart is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.operators.business_days import with_business_day_shift
from datedim.operators.readings import reading_date
from datedim.plans.calendar_sql import with_calendar
from datedim.sources import store
from datedim.sources.tables import METER_SCHEMA
from datedim.sources.workspace import job_output
from datedim.streaming.jobs import run_stream, stream_path, stream_source

#: Business days without a reading after which a meter counts as silent.
DEFAULT_SILENT_DAYS = 3
#: Batches' alerts are put together when there are more parts than this.
MOST_PARTS = 100

_ALERTS = "series_id long, last_received_at timestamp_ntz, alert_date date"
_STATE = "series_id long, last_received_at timestamp_ntz, alerted boolean"


def follow_meters(state: DataFrame, readings: DataFrame, newest: F.Column, silent_days: int) -> DataFrame:
    """Each meter's arrival days with ``alert_date``, ``is_new`` (an alert that was not raised before) and ``is_last``.

    ``state`` has each meter's last arrival so far, ``readings`` the batch's. A meter has one row per
    arrival day, whatever it sends on it.
    """
    arrivals = state.unionByName(readings.select("series_id", F.col("received_at").alias("last_received_at"), F.lit(False).alias("alerted")))
    per_day = arrivals.groupBy("series_id", D.to_date("last_received_at").alias("day")).agg(
        F.max("last_received_at").alias("last_received_at"), F.max("alerted").alias("alerted"))
    due = with_business_day_shift(per_day, "day", silent_days, out="alert_date")
    following = F.lead("day").over(Window.partitionBy("series_id").orderBy("day"))
    silent = F.coalesce(F.coalesce("_next", newest) > F.col("alert_date"), F.lit(False))
    return due.withColumn("_next", following).select(
        "series_id", "last_received_at", "alert_date", (silent & ~F.col("alerted")).alias("is_new"),
        (silent | F.col("alerted")).alias("alerted"), F.col("_next").isNull().alias("is_last"))


def _read(spark: SparkSession, table: str, parts: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*(f"{table}/{p}" for p in parts)) if parts else spark.createDataFrame([], schema)


def apply_batch(batch: DataFrame, batch_id: int, table: str, silent_days: int = DEFAULT_SILENT_DAYS) -> None:
    """Raise the alerts that are due after ``batch`` and remember the meters' last arrivals."""
    spark = batch.sparkSession
    record = store.latest_commit(spark, table) or {"batch": -1, "state": [], "alerts": [], "newest": None}
    if batch_id <= record["batch"]:
        return
    reached = batch.agg(F.max(D.to_date("received_at")).cast("string")).first()[0]
    newest = max(filter(None, (reached, record["newest"])), default=None)
    usable = batch.where(reading_date("date_key").isNotNull() & F.col("reading_value").isNotNull())
    followed = follow_meters(_read(spark, table, record["state"], _STATE), usable, F.lit(newest).cast("date"), silent_days).persist()
    try:
        version = store.new_version_id()
        alerts = followed.where("is_new").select("series_id", "last_received_at", "alert_date")
        parts = [*record["alerts"], f"{version}/alerts"]
        if len(parts) > MOST_PARTS:
            alerts, parts = alerts.unionByName(_read(spark, table, record["alerts"], _ALERTS)), parts[-1:]
        alerts.write.parquet(f"{table}/{version}/alerts")
        followed.where("is_last").select("series_id", "last_received_at", "alerted").write.parquet(f"{table}/{version}/state")
        store.publish(spark, table, {"batch": batch_id, "state": [f"{version}/state"], "alerts": parts, "newest": newest})
    finally:
        followed.unpersist()


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """All alerts raised so far."""
    return _read(spark, table, (store.latest_commit(spark, table) or {"alerts": []})["alerts"], _ALERTS)


def run_meter_alerts(spark: SparkSession, source: str, table: str, checkpoint: str, silent_days: int = DEFAULT_SILENT_DAYS,
                     max_files: int | None = None, trigger: dict | None = None) -> None:
    """Stream meter deliveries, in the order they arrived, into the alerts at ``table``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, table, silent_days)

    run_stream(stream_source(spark, source, METER_SCHEMA, max_files), sink, checkpoint, mode="append", trigger=trigger)


def silent_meter_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert for each time a meter sent no reading for three business days."""
    base = job_output(spark, root, "silent_meter_alerts")
    run_meter_alerts(spark, stream_path(root, "meter_readings"), f"{base}/table", f"{base}/checkpoint")
    return read_alerts(spark, f"{base}/table")


# DuckDB SQL stating the stream's final alerts (tables registered as views under their names).
SILENT_METER_ALERTS_SQL = with_calendar(f"""
business AS (SELECT calendar_date, row_number() OVER (ORDER BY calendar_date) AS n FROM calendar WHERE is_business_day),
arrivals AS (
    SELECT r.series_id, CAST(r.received_at AS DATE) AS day, max(r.received_at) AS last_received_at
    FROM meter_readings AS r JOIN calendar AS c ON c.yyyymmdd = r.date_key WHERE r.reading_value IS NOT NULL GROUP BY 1, 2
),
due AS (
    SELECT a.*, (SELECT min(b.calendar_date) FROM business AS b
                 WHERE b.n = (SELECT min(n) FROM business AS x WHERE x.calendar_date > a.day) + {DEFAULT_SILENT_DAYS - 1}) AS alert_date
    FROM arrivals AS a
)
SELECT d.series_id, d.last_received_at, d.alert_date FROM due AS d
WHERE d.alert_date < (SELECT max(CAST(received_at AS DATE)) FROM meter_readings)
  AND NOT EXISTS (SELECT 1 FROM arrivals AS a WHERE a.series_id = d.series_id AND a.day > d.day AND a.day <= d.alert_date)
""")
