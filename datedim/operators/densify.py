"""Fill the gaps of per-key daily or monthly series.

Each row is followed by rows for the days or months up to the key's next row, so the input
is read once and shuffled once, by its keys. A key has at most one row per date, so its share is
bounded by its calendar length, however many facts it was made of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def densify(df: DataFrame, keys: list[str], date_col: str, fill: dict[str, object] | None = None,
            step: str = "day", flag_col: str = "is_filled", carry: tuple[str, ...] = ()) -> DataFrame:
    """Every ``(keys, date)`` from each key's first to its last date, both included.

    ``df`` must hold at most one row per ``(keys, date_col)``; for ``step="month"`` the
    dates must be first days of months. Rows without a date are left out. Existing rows keep their values (NULLs
    included) with ``flag_col`` false; added rows take ``fill`` values and ``flag_col``
    true. On added rows, columns in ``carry`` keep the value of the existing row before them; other
    columns missing from ``fill`` are NULL. A NULL key is a key of its own.
    """
    fill = dict(fill or {})
    d = F.col(date_col)
    interval = F.expr("INTERVAL 1 DAY") if step == "day" else F.expr("INTERVAL 1 MONTH")
    following = F.lead(d).over(Window.partitionBy(*keys).orderBy(d))
    before_next = F.date_sub(following, 1) if step == "day" else F.add_months(following, -1)
    spread = df.where(d.isNotNull()).withColumn("_until", F.coalesce(before_next, d)) \
        .withColumn("_date", F.explode(F.sequence(d, "_until", interval)))
    added = F.col("_date") != d
    values = []
    for c in df.columns:
        if c not in keys and c != date_col:
            kept = F.col(c) if c in carry else F.when(~added, F.col(c))
            if c in fill:
                kept = F.when(added, F.lit(fill[c]).cast(df.schema[c].dataType)).otherwise(F.col(c))
            values.append(kept.alias(c))
    return spread.select(*keys, F.col("_date").alias(date_col), *values, added.alias(flag_col))
