"""datedim: date-dimension and business-day analytics on Spark.

The most used entry points, importable from the package root.
"""

from datedim.functions.holidays import US_BANK, US_BANK_HOLIDAYS_ONLY, US_BANK_RULES, US_BANK_WITHOUT_JULY_4
from datedim.operators.attributes import (
    add_business_bounds, add_business_day_number, add_business_days_in_month, add_date_keys, add_date_names,
    add_date_parts, add_day_of_week, add_holiday_flag, add_holiday_name, add_leap_year_flag, add_month_bounds,
    add_quarter_bounds, add_week, add_weekend_flag, add_year_bounds, filter_business_days, holiday_dates,
)
from datedim.operators.business_days import business_days_between, with_business_day_shift, with_business_day_shifts
from datedim.operators.checks import duplicate_keys, null_counts, quality_report, require_valid
from datedim.operators.densify import densify
from datedim.operators.dimension import CalendarSpec, build_calendar, build_calendars, cached_calendar
from datedim.operators.enrich import enrich
from datedim.operators.periods import period_report, period_summary
from datedim.operators.readings import merge_latest, split_deliveries
from datedim.operators.update import update_from
from datedim.sources.calendar_store import build_and_store, read_calendar, schema_catalog, write_calendar
from datedim.sources.series import date_range

__all__ = [
    "US_BANK", "US_BANK_HOLIDAYS_ONLY", "US_BANK_RULES", "US_BANK_WITHOUT_JULY_4",
    "add_business_bounds", "add_business_day_number", "add_business_days_in_month", "add_date_keys",
    "add_date_names", "add_date_parts", "add_day_of_week", "add_holiday_flag", "add_holiday_name",
    "add_leap_year_flag", "add_month_bounds", "add_quarter_bounds", "add_week", "add_weekend_flag",
    "add_year_bounds", "filter_business_days", "holiday_dates", "business_days_between", "with_business_day_shift",
    "with_business_day_shifts", "duplicate_keys",
    "null_counts", "quality_report", "require_valid", "densify", "CalendarSpec", "build_calendar",
    "build_calendars", "cached_calendar", "enrich", "period_report", "period_summary", "merge_latest",
    "split_deliveries", "update_from", "build_and_store", "read_calendar", "schema_catalog", "write_calendar",
    "date_range",
]
