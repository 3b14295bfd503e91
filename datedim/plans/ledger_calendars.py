"""Judging ledger entries by the calendar that was in force when they were booked.

For each day, the calendars that cover it are gathered into one row. An entry then needs one lookup by its
posting date, and picks the latest calendar that had been requested by its booking time. There is no join on a range
of times, and no entry is repeated for the calendars it could have had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datedim.operators.dimension import build_calendars
from datedim.operators.lookup import BROADCAST_BUDGET_BYTES
from datedim.plans.calendar_jobs import configs
from datedim.plans.calendar_sql import INVALID_CALENDAR_CONFIGS_SQL
from datedim.plans.ledger_jobs import ONCE_PER_ENTRY_SQL, ledger, once_per_entry
from datedim.sources.configs import valid_configs

#: In-memory size of one calendar's entry for one day.
_ENTRY_BYTES = 96


def with_calendar_in_force(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """``entries`` with ``config_id, is_business_day, business_day_of_month, holiday_name`` of the calendar in force.

    ``requests`` are valid calendar requests. One is in force for an entry if it was made by ``booked_at`` and
    its range holds ``posting_date``. The latest one decides; of equally late ones, the one with the greatest ``config_id``.
    Without any, or without a posting date, the columns are NULL.
    """
    days = requests.agg(F.sum(F.datediff("end_date", "start_date") + 1)).first()[0] or 0
    entry = F.struct("requested_at", "config_id", "business_day_of_month", "holiday_name")
    by_day = build_calendars(requests).join(requests.select("config_id", "requested_at"), "config_id") \
        .groupBy(F.col("calendar_date").alias("_day")).agg(F.collect_list(entry).alias("_calendars"))
    if days * _ENTRY_BYTES <= BROADCAST_BUDGET_BYTES:
        by_day = F.broadcast(by_day)
    in_force = F.array_max(F.filter("_calendars", lambda c: c["requested_at"] <= F.col("booked_at")))
    found = entries.join(by_day, F.col("posting_date") == F.col("_day"), "left").withColumn("_found", in_force)
    return found.select(
        *entries.columns, F.col("_found.config_id").alias("config_id"),
        F.when(F.col("_found").isNotNull(), F.col("_found.business_day_of_month").isNotNull()).alias("is_business_day"),
        F.col("_found.business_day_of_month").alias("business_day_of_month"), F.col("_found.holiday_name").alias("holiday_name"))


def ledger_calendar_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct entry's posting date, judged by the calendar in force at its booking."""
    entries = once_per_entry(ledger(spark, root).select("entry_id", "posting_date", "booked_at"))
    return with_calendar_in_force(entries, valid_configs(configs(spark, root))).drop("booked_at")


# DuckDB SQL for the choice of calendar: each entry is compared with every request.
CALENDAR_OF_ENTRY_SQL = f"""
WITH {ONCE_PER_ENTRY_SQL},
invalid AS ({INVALID_CALENDAR_CONFIGS_SQL}),
valid AS (SELECT * FROM calendar_configs WHERE config_id NOT IN (SELECT config_id FROM invalid))
SELECT e.entry_id, e.posting_date, (
    SELECT v.config_id FROM valid AS v
    WHERE v.requested_at <= e.booked_at AND e.posting_date BETWEEN v.start_date AND v.end_date
    ORDER BY v.requested_at DESC, v.config_id DESC LIMIT 1) AS config_id
FROM entries AS e
"""
