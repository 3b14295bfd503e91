"""Data-quality checks: repeated keys and missing required values.

Each check is one aggregation over the table. The report form returns one row per
check; the ``require_*`` form runs the same aggregation and raises when any check
fails, so a job can stop before it writes or commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur in more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def rows_with_repeated_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row, ``failing_rows``: rows whose key value occurs more than once."""
    dup = duplicate_keys(df, keys)
    return dup.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("failing_rows"))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``column_name, null_count, total_rows``: one aggregation, then one row per column."""
    columns = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(columns)]
    return counts.select(F.explode(F.array(*rows)).alias("r"), "_total").select(
        F.col("r.column_name").alias("column_name"),
        F.col("r.null_count").cast("bigint").alias("null_count"),
        F.col("_total").cast("bigint").alias("total_rows"),
    )


def quality_report(df: DataFrame, unique_keys: list[str], required: list[str]) -> DataFrame:
    """``check_name, failing_rows``: ``duplicate_<key>`` per unique key, then
    ``null_<column>`` per required column."""
    dup_parts = []
    for k in unique_keys:
        dup_parts.append(rows_with_repeated_key(df, [k]).select(
            F.lit(f"duplicate_{k}").alias("check_name"), "failing_rows"))
    nulls = null_counts(df, required).select(
        F.concat(F.lit("null_"), F.col("column_name")).alias("check_name"),
        F.col("null_count").alias("failing_rows"),
    )
    out = nulls
    for part in reversed(dup_parts):
        out = part.unionByName(out)
    return out


def require_valid(df: DataFrame, unique_keys: list[str], required: list[str]) -> int:
    """Check, in one aggregation, that every ``unique_keys`` column is unique and no
    ``required`` column holds a NULL; raise ``ValueError`` naming every failing check.
    Returns the row count."""
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_distinct(k).alias(f"_u{i}") for i, k in enumerate(unique_keys)],
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(required)],
    ).first()
    rows = row["_rows"]
    failing = [f"duplicate_{k}={rows - row[f'_u{i}']}" for i, k in enumerate(unique_keys)
               if row[f"_u{i}"] != rows and row[f"_u{i}"] is not None]
    failing += [f"null_{c}={row[f'_n{i}']}" for i, c in enumerate(required) if row[f"_n{i}"]]
    if failing:
        raise ValueError("data-quality checks failed: " + ", ".join(failing))
    return rows
