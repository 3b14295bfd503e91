"""Fill target columns from a source matched on key columns (an UPDATE ... FROM join).

Unmatched target rows keep their values, so the join is a left join with a match
marker; a NULL supplied by a matched source row overwrites the old value. A source
key that occurs twice makes the job fail, checked inside the source aggregation so
it fires whether or not that key meets a target row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datedim.operators.lookup import maybe_broadcast


def update_from(target: DataFrame, source: DataFrame, on: list[str], columns: list[str],
                source_rows_bound: int | None = None) -> DataFrame:
    """``target`` with ``columns`` replaced by ``source``'s values where ``on`` matches."""
    keyed = source.groupBy(*on).agg(
        F.when(F.count(F.lit(1)) > 1,
               F.raise_error(F.lit(f"update source has a repeated key on {on}")))
        .otherwise(F.lit(True)).alias("_matched"),
        *[F.first(c, ignorenulls=False).alias(f"_new_{c}") for c in columns],
    )
    joined = target.join(maybe_broadcast(keyed, source_rows_bound), on, "left")
    updated = {c: F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in columns}
    return joined.withColumns(updated).select(*target.columns)
