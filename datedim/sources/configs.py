"""Calendar requests: validation, quarantine and lookup by name.

Each request row asks for one calendar: a date range, a holiday mask and a week
scheme. A request that cannot be built is reported with the first failing check;
the rest can be built all at once (see ``build_calendars``) or looked up by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datedim.functions import dates as D
from datedim.functions import holidays as H
from datedim.operators.dimension import CalendarSpec

# Reasons a request is rejected, in the order the checks run.
REASONS = ("missing_range", "reversed_range", "out_of_range", "missing_mask", "unknown_bits", "bad_week_scheme")


def config_problem(start: Column | str = "start_date", end: Column | str = "end_date",
                   mask: Column | str = "holiday_mask", scheme: Column | str = "week_scheme") -> Column:
    """First failing check of a request, or NULL when it can be built."""
    s, e, m = D.col_of(start), D.col_of(end), D.col_of(mask)
    return (
        F.when(s.isNull() | e.isNull(), F.lit("missing_range"))
        .when(e < s, F.lit("reversed_range"))
        .when(~(D.in_range(s) & D.in_range(e)), F.lit("out_of_range"))
        .when(m.isNull(), F.lit("missing_mask"))
        .when(~H.mask_is_valid(m), F.lit("unknown_bits"))
        .when(~D.week_scheme_col(scheme).isin(*D.WEEK_SCHEMES), F.lit("bad_week_scheme"))
    )


def invalid_configs(configs: DataFrame) -> DataFrame:
    """``config_id, config_name, reason`` for every request that cannot be built."""
    return (
        configs.select("config_id", "config_name", config_problem().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def valid_configs(configs: DataFrame) -> DataFrame:
    """Requests that pass every check, with ``week_scheme`` normalized."""
    return configs.where(config_problem().isNull()).withColumn("week_scheme", D.week_scheme_col("week_scheme"))


def normalized_name(c: Column | str = "config_name") -> Column:
    return F.lower(F.trim(D.col_of(c)))


def request_spec(configs: DataFrame, name: str) -> CalendarSpec:
    """The calendar a named request asks for (name trimmed, case ignored).

    Copies of the request that fail validation are left out (they are reported by
    :func:`invalid_configs`); the distinct parameter sets of the valid copies are
    fetched, a handful of rows at most, and must agree.
    """
    wanted = name.strip().lower()
    named = configs.where(normalized_name() == F.lit(wanted))
    rows = (
        named.where(config_problem().isNull())
        .select("start_date", "end_date", "holiday_mask", D.week_scheme_col("week_scheme").alias("week_scheme"))
        .distinct()
        .limit(2)
        .collect()
    )
    if not rows:
        reasons = [r["reason"] for r in named.select(config_problem().alias("reason")).distinct().limit(8).collect()]
        if reasons:
            raise ValueError(f"calendar request {name!r} cannot be built: {sorted(map(str, reasons))}")
        raise LookupError(f"no calendar request named {name!r}")
    if len(rows) > 1:
        raise ValueError(f"calendar request {name!r} is repeated with different parameters: {rows}")
    row = rows[0]
    return CalendarSpec(row["start_date"], row["end_date"], int(row["holiday_mask"]), row["week_scheme"])


def request_range(configs: DataFrame, name: str):
    """``(start_date, end_date)`` of a named request, without validating it."""
    wanted = name.strip().lower()
    rows = (
        configs.where(normalized_name() == F.lit(wanted))
        .select("start_date", "end_date").distinct().limit(2).collect()
    )
    if not rows:
        raise LookupError(f"no calendar request named {name!r}")
    if len(rows) > 1:
        raise ValueError(f"calendar request {name!r} is repeated with different ranges: {rows}")
    return rows[0]["start_date"], rows[0]["end_date"]
