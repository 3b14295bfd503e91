"""Joins against calendar lookups whose size is known in advance.

A calendar holds one row per day of its range, so its row count is fixed by its
parameters, not by the fact data. When that bound times the row width fits the
broadcast budget the lookup is broadcast, so the fact side is never shuffled;
beyond it the join is left to Spark (sort-merge, or a broadcast chosen by AQE from
runtime statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on the in-memory size of a broadcast lookup.
BROADCAST_BUDGET_BYTES = 256 * 1024 * 1024


# Assumed width of variable-length values (strings, arrays) in a lookup row.
VARIABLE_WIDTH_BYTES = 32


def estimated_row_bytes(df: DataFrame) -> int:
    """Rough in-memory width of one row: an 8-byte slot per field, plus the value's
    bytes for variable-length types, plus the row header."""
    fixed = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
             T.DateType, T.TimestampType, T.TimestampNTZType, T.DecimalType)
    return 16 + sum(8 if isinstance(f.dataType, fixed) else 8 + VARIABLE_WIDTH_BYTES for f in df.schema.fields)


def maybe_broadcast(df: DataFrame, rows_bound: int | None) -> DataFrame:
    """``broadcast(df)`` when ``rows_bound`` rows of ``df`` fit the budget, else ``df``."""
    if rows_bound is not None and rows_bound * estimated_row_bytes(df) <= BROADCAST_BUDGET_BYTES:
        return F.broadcast(df)
    return df

