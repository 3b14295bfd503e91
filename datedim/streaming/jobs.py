"""Structured Streaming jobs that keep stored tables up to date as data arrives.

Each job reads its source with ``readStream`` (any file layout and batching), keeps
its running state in the checkpoint, and writes every micro-batch with
``foreachBatch`` into a stored table through an idempotent upsert. After a failure
the job restarts from the checkpoint: state is restored and a replayed batch
rewrites the same rows, so nothing is lost or counted twice. ``run_*`` functions
process everything available (``availableNow``) and stop; long-running deployments
pass another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.functions import holidays as H
from datedim.plans.calendar_sql import with_calendar
from datedim.plans.ledger_jobs import ONCE_PER_ENTRY_SQL
from datedim.plans.meter_jobs import MERGE_METER_READINGS_SQL
from datedim.sources import store
from datedim.sources.tables import EVENTS_SCHEMA, LEDGER_SCHEMA, METER_SCHEMA
from datedim.sources.workspace import job_output
from datedim.streaming.upsert import read_current_readings, upsert_by_key, upsert_readings


def run_stream(stream: DataFrame, sink, checkpoint: str, mode: str = "update", trigger: dict | None = None):
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return query


def stream_path(root: str, name: str) -> str:
    """Glob naming exactly table ``name`` under ``root``, whether it is one Parquet file
    (which a stream only accepts as a pattern) or a folder that new files keep arriving in."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def stream_source(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Streaming aggregate: events and value total per calendar day of ``ts``."""
    d = D.to_date("ts")
    return events.where(F.col("ts").isNotNull()).groupBy(d.alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("value").alias("total_value"))


def with_day_status(df: DataFrame, date_col: str) -> DataFrame:
    d = F.col(date_col)
    return df.withColumns({
        "is_business_day": F.coalesce(D.in_range(d) & H.is_business_day(d, H.US_BANK), F.lit(False)),
        "holiday_name": F.when(D.in_range(d), H.holiday_name(d, H.US_BANK)),
    })


def run_events_daily_business_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                                     max_files: int | None = None, trigger: dict | None = None) -> None:
    """Stream ``source`` (event files) into ``table``: one row per day with counts,
    value totals and the day's business-day status, updated as events arrive."""
    counts = daily_event_counts(stream_source(spark, source, EVENTS_SCHEMA, max_files))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch.sparkSession, with_day_status(batch, "event_date"), table, ["event_date"],
                      description="Events per day with business-day status.")

    run_stream(counts, sink, checkpoint, trigger=trigger)


def monthly_ledger_totals(entries: DataFrame) -> DataFrame:
    """Streaming aggregate: distinct entries and amount per posting month and currency.

    Repeats of an ``entry_id`` are dropped across the whole stream (the ids seen are
    kept in the state store); no watermark is set, so late bookings always count."""
    usable = entries.where(D.in_range("posting_date"))
    once = usable.dropDuplicates(["entry_id"])
    return once.groupBy(
        D.yyyymm("posting_date").alias("yyyymm"), F.upper(F.trim("currency")).alias("currency"),
    ).agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("total_amount"))


def run_ledger_monthly_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                              max_files: int | None = None, trigger: dict | None = None) -> None:
    """Stream ledger files into ``table``: monthly totals per currency, late rows included."""
    totals = monthly_ledger_totals(stream_source(spark, source, LEDGER_SCHEMA, max_files))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("yyyymm", "currency", F.col("entries").cast("bigint").alias("entries"),
                            F.col("total_amount").cast("decimal(28,2)").alias("total_amount"))
        upsert_by_key(batch.sparkSession, rows, table, ["yyyymm", "currency"],
                      description="Ledger totals per posting month and currency.")

    run_stream(totals, sink, checkpoint, trigger=trigger)


def run_merge_meter_readings(spark: SparkSession, source: str, table: str, checkpoint: str,
                             max_files: int | None = None, trigger: dict | None = None) -> None:
    """Stream meter deliveries into the current-readings table, upserting each batch."""
    deliveries = stream_source(spark, source, METER_SCHEMA, max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            upsert_readings(batch.sparkSession, kept, table)
        finally:
            kept.unpersist()

    run_stream(deliveries, sink, checkpoint, mode="append", trigger=trigger)


def stream_events_daily_business_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily event counts kept by a stream over the events table."""
    base = job_output(spark, root, "stream_events_daily")
    table = base + "/table"
    run_events_daily_business_counts(spark, stream_path(root, "events"), table, base + "/checkpoint")
    return store.read_table(spark, table).select(
        "event_date", "events", "total_value", "is_business_day", "holiday_name")


def stream_ledger_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ledger totals per currency kept by a stream over the ledger table."""
    base = job_output(spark, root, "stream_ledger_monthly")
    table = base + "/table"
    run_ledger_monthly_totals(spark, stream_path(root, "ledger_entries"), table, base + "/checkpoint")
    return store.read_table(spark, table)


def stream_merge_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """Current meter readings kept by a stream over the meter deliveries."""
    base = job_output(spark, root, "stream_meter_current_versioned")
    table = base + "/table"
    run_merge_meter_readings(spark, stream_path(root, "meter_readings"), table, base + "/checkpoint")
    return read_current_readings(spark, table)


# DuckDB SQL stating each stream's final table (tables registered as views under their names).
STREAM_EVENTS_DAILY_BUSINESS_COUNTS_SQL = with_calendar("""
SELECT CAST(e.ts AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS events, sum(e.value) AS total_value,
       coalesce(any_value(c.is_business_day), false) AS is_business_day, any_value(c.holiday_name) AS holiday_name
FROM events AS e LEFT JOIN calendar AS c ON c.calendar_date = CAST(e.ts AS DATE)
WHERE e.ts IS NOT NULL GROUP BY 1
""")

STREAM_LEDGER_MONTHLY_TOTALS_SQL = f"""
WITH {ONCE_PER_ENTRY_SQL}
SELECT CAST(year(posting_date) * 100 + month(posting_date) AS INTEGER) AS yyyymm, upper(trim(currency)) AS currency,
       CAST(count(*) AS BIGINT) AS entries, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM entries WHERE posting_date BETWEEN DATE '1900-01-01' AND DATE '2099-12-31' GROUP BY 1, 2
"""

# The stream's final table equals the batch merge.
STREAM_MERGE_METER_READINGS_SQL = MERGE_METER_READINGS_SQL
