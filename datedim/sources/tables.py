"""Declared schemas and readers for the input tables.

Readers check the files' own schema against the declared one before reading, so a
file whose column changed type fails loudly instead of being cast or read as NULL.
Only the columns a query uses are read: Spark prunes the rest at the Parquet scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from datedim.sources.workspace import table_path

LEDGER_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("posting_date", T.DateType()),
    T.StructField("value_date", T.DateType()),
    T.StructField("booked_at", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("entry_kind", T.StringType()),
    T.StructField("memo", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

METER_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("reading_value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("quality_flag", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

TICKET_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.LongType()),
    T.StructField("requester_id", T.LongType()),
    T.StructField("queue", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("first_response_at", T.TimestampNTZType()),
    T.StructField("resolved_at", T.TimestampNTZType()),
    T.StructField("subject", T.StringType()),
])

CONFIG_SCHEMA = T.StructType([
    T.StructField("config_id", T.LongType()),
    T.StructField("config_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("holiday_mask", T.LongType()),
    T.StructField("week_scheme", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])

ORDERS_SCHEMA = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", T.DoubleType()),
    T.StructField("o_orderdate", T.TimestampNTZType()),
    T.StructField("o_orderpriority", T.StringType()),
])

LINEITEM_SCHEMA = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_tax", T.DoubleType()),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.TimestampNTZType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "ledger_entries": LEDGER_SCHEMA,
    "meter_readings": METER_SCHEMA,
    "service_tickets": TICKET_SCHEMA,
    "calendar_configs": CONFIG_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "lineitem": LINEITEM_SCHEMA,
    "events": EVENTS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """The files' schema differs from the declared one."""


def check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"{f.name}: missing")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name}: {have[f.name].simpleString()} instead of {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, every_file: bool = False) -> DataFrame:
    """Read Parquet files at ``path`` with ``schema`` after checking that their own schema matches it column by column.

    One file's footer stands for all, unless ``every_file`` is set: then a file that differs is found and named."""
    found = spark.read.parquet(path)
    check_schema(found.schema, schema, path)
    if every_file:
        _check_files(spark, found.inputFiles(), schema)
    return spark.read.schema(schema).parquet(path)


#: File footers that are read at the same time.
_FOOTERS_AT_ONCE = 16


def _check_files(spark: SparkSession, files: list[str], schema: T.StructType) -> None:
    """Check each file's own footer. Spark reads them, so any store that it can read will do; only schemas reach the driver."""
    if len(files) > 1:
        with ThreadPoolExecutor(_FOOTERS_AT_ONCE) as pool:
            for _ in pool.map(lambda file: check_schema(spark.read.parquet(file).schema, schema, file), files):
                pass


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Input table ``name`` from the folder ``root`` holding one Parquet table per name."""
    path = table_path(root, name)
    if name in SCHEMAS:
        return read_declared(spark, path, SCHEMAS[name])
    return spark.read.parquet(path)
