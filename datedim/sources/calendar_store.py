"""Store and read the date dimension.

Writing validates the dimension first (unique ``calendar_date`` and ``yyyymmdd``, no
NULL outside ``business_day_of_month`` and ``holiday_name``), then writes it sorted by
date and commits it in one step, together with the table and column descriptions.
A failed or interrupted run never becomes visible, so rerunning the job after a
failure simply produces the next complete version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datedim.operators.checks import require_valid
from datedim.operators.dimension import (
    CALENDAR_COLUMN_NAMES, REQUIRED_COLUMNS, TABLE_DESCRIPTION, CalendarSpec, build_calendar, calendar_schema,
)
from datedim.sources import store
from datedim.sources.catalog import publish_folder

UNIQUE_KEYS = ["calendar_date", "yyyymmdd"]


def with_descriptions(cal: DataFrame) -> DataFrame:
    """The dimension's columns in table order, each carrying its description."""
    return cal.select(*[F.col(f.name).alias(f.name, metadata=f.metadata) for f in calendar_schema().fields])


# Rows per output file of the stored dimension; 1900-2099 fits in one file.
ROWS_PER_FILE = 1_000_000


def write_calendar(spark: SparkSession, cal: DataFrame, path: str, spec: CalendarSpec | None = None) -> dict:
    """Validate ``cal``, write it ordered by date and commit it as the table at ``path``.
    Returns the commit record. Raises ``ValueError`` before writing when a check fails.

    The dimension is computed once and kept (memory, then disk) for the check and the
    write; a lost executor only means recomputing its part from the plan."""
    owned = not cal.is_cached
    kept = cal.persist(StorageLevel.MEMORY_AND_DISK) if owned else cal
    try:
        rows = require_valid(kept, UNIQUE_KEYS, REQUIRED_COLUMNS)
        files = max(1, -(-rows // ROWS_PER_FILE))
        described = with_descriptions(kept)
        ordered = (described.repartitionByRange(files, "calendar_date") if files > 1
                   else described.repartition(1)).sortWithinPartitions("calendar_date")
        extra = {"rows": rows}
        if spec is not None:
            extra["spec"] = _spec_record(spec)
        return store.write_table(spark, ordered, path, schema=calendar_schema(),
                                 description=TABLE_DESCRIPTION, extra=extra)
    finally:
        if owned:
            kept.unpersist()


def build_and_store(spark: SparkSession, spec: CalendarSpec, path: str) -> dict:
    """Build the dimension for ``spec`` afresh and commit it at ``path`` (rerunnable)."""
    return write_calendar(spark, build_calendar(spark, spec), path, spec)


def publish_calendar(spark: SparkSession, spec: CalendarSpec, path: str, name: str) -> None:
    """Build the dimension for ``spec`` and make ``name`` its table, with descriptions.

    The name moves to the new version only after that is complete and its checks have passed,
    so readers never see a part of it, and a failed build leaves the earlier table in place."""
    record = build_and_store(spark, spec, path)
    publish_folder(spark, name, f"{path}/{record['version']}", calendar_schema(), TABLE_DESCRIPTION)


def ensure_stored(spark: SparkSession, spec: CalendarSpec, path: str) -> None:
    """Build and store the dimension only if the table at ``path`` isn't the one for ``spec``."""
    record = store.latest_commit(spark, path)
    if record is None or record.get("spec") != _spec_record(spec):
        build_and_store(spark, spec, path)


def _spec_record(spec: CalendarSpec) -> dict:
    return {"start": spec.start.isoformat(), "end": spec.end.isoformat(), "mask": spec.mask,
            "week_scheme": spec.week_scheme}


def read_calendar(spark: SparkSession, path: str, lo: _dt.date | str | None = None,
                  hi: _dt.date | str | None = None) -> DataFrame:
    """The stored dimension, limited to ``lo <= calendar_date <= hi`` (either bound
    optional). The bounds are pushed down to the Parquet scan."""
    cal = store.read_table(spark, path)
    if lo is not None:
        cal = cal.where(F.col("calendar_date") >= F.lit(lo).cast("date"))
    if hi is not None:
        cal = cal.where(F.col("calendar_date") <= F.lit(hi).cast("date"))
    return cal.select(*CALENDAR_COLUMN_NAMES)


def schema_catalog(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored column: ordinal, name, Spark type, nullability and description."""
    record = store.latest_commit(spark, path)
    if record is None:
        raise FileNotFoundError(f"no committed calendar at {path}")
    schema = store.declared_schema(record)
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable, bool(f.metadata.get("comment")),
         f.metadata.get("comment"))
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(
        rows, "ordinal int, column_name string, data_type string, nullable boolean, "
              "has_description boolean, description string")
