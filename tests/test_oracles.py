"""Every job with a SQL statement of its result matches it, on the small tables and on
the odd copy (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from datedim.plans import attribute_jobs, calendar_jobs, calendar_sql, event_jobs, ledger_jobs, meter_jobs
from datedim.plans import (
    ledger_periods, meter_report, order_jobs, order_revenue, order_tables, ticket_backlog, ticket_jobs,
)
from datedim.streaming import jobs as stream_jobs
from datedim.streaming import meter_alerts
from tests.compare import assert_same

CASES = {
    "calendar_year_summary": (calendar_jobs.calendar_year_summary, calendar_sql.CALENDAR_YEAR_SUMMARY_SQL),
    "holiday_counts_by_name": (calendar_jobs.holiday_counts_by_name, calendar_sql.HOLIDAY_COUNTS_BY_NAME_SQL),
    "business_day_number": (calendar_jobs.business_day_number, calendar_sql.BUSINESS_DAY_NUMBER_SQL),
    "month_business_summary": (calendar_jobs.month_business_summary, calendar_sql.MONTH_BUSINESS_SUMMARY_SQL),
    "quarter_business_bounds": (calendar_jobs.quarter_business_bounds, calendar_sql.QUARTER_BUSINESS_BOUNDS_SQL),
    "year_business_bounds": (calendar_jobs.year_business_bounds, calendar_sql.YEAR_BUSINESS_BOUNDS_SQL),
    "week_business_summary": (calendar_jobs.week_business_summary, calendar_sql.WEEK_BUSINESS_SUMMARY_SQL),
    "calendar_business_bounds_by_join": (calendar_jobs.calendar_business_bounds_by_join,
                                         calendar_sql.CALENDAR_BUSINESS_BOUNDS_BY_JOIN_SQL),
    "calendar_quality_report": (calendar_jobs.calendar_quality_report, calendar_sql.CALENDAR_QUALITY_REPORT_SQL),
    "date_range_series": (calendar_jobs.date_range_series, calendar_sql.DATE_RANGE_SERIES_SQL),
    "invalid_calendar_configs": (calendar_jobs.invalid_calendar_configs, calendar_sql.INVALID_CALENDAR_CONFIGS_SQL),
    "business_days_between": (calendar_jobs.business_days_between, calendar_sql.BUSINESS_DAYS_BETWEEN_SQL),
    "holiday_dates": (calendar_jobs.holiday_dates, calendar_sql.HOLIDAY_DATES_SQL),
    "build_calendar_dimension": (calendar_jobs.build_calendar_dimension, calendar_sql.BUILD_CALENDAR_DIMENSION_SQL),
    "read_calendar_range": (calendar_jobs.read_calendar_range, calendar_sql.READ_CALENDAR_RANGE_SQL),
    "date_parts": (attribute_jobs.date_parts, attribute_jobs.DATE_PARTS_SQL),
    "week_of_year": (attribute_jobs.week_of_year, attribute_jobs.WEEK_OF_YEAR_SQL),
    "day_of_week": (attribute_jobs.day_of_week, attribute_jobs.DAY_OF_WEEK_SQL),
    "weekend_flag": (attribute_jobs.weekend_flag, attribute_jobs.WEEKEND_FLAG_SQL),
    "leap_year_flag": (attribute_jobs.leap_year_flag, attribute_jobs.LEAP_YEAR_FLAG_SQL),
    "date_keys": (attribute_jobs.date_keys, attribute_jobs.DATE_KEYS_SQL),
    "date_names": (attribute_jobs.date_names, attribute_jobs.DATE_NAMES_SQL),
    "month_bounds": (attribute_jobs.month_bounds, attribute_jobs.MONTH_BOUNDS_SQL),
    "quarter_bounds": (attribute_jobs.quarter_bounds, attribute_jobs.QUARTER_BOUNDS_SQL),
    "year_bounds": (attribute_jobs.year_bounds, attribute_jobs.YEAR_BOUNDS_SQL),
    "holiday_flag": (attribute_jobs.holiday_flag, attribute_jobs.HOLIDAY_FLAG_SQL),
    "holiday_name": (attribute_jobs.holiday_name, attribute_jobs.HOLIDAY_NAME_SQL),
    "business_day_filter": (attribute_jobs.business_day_filter, attribute_jobs.BUSINESS_DAY_FILTER_SQL),
    "enrich_orders_calendar": (order_jobs.enrich_orders_calendar, order_jobs.ENRICH_ORDERS_CALENDAR_SQL),
    "business_days_order_to_ship": (order_jobs.business_days_order_to_ship,
                                    order_jobs.BUSINESS_DAYS_ORDER_TO_SHIP_SQL),
    "order_ship_target_report": (order_jobs.order_ship_target_report, order_jobs.ORDER_SHIP_TARGET_REPORT_SQL),
    "monthly_order_revenue_per_business_day": (order_jobs.monthly_order_revenue_per_business_day,
                                               order_jobs.MONTHLY_ORDER_REVENUE_PER_BUSINESS_DAY_SQL),
    "yearly_order_report": (order_jobs.yearly_order_report, order_jobs.YEARLY_ORDER_REPORT_SQL),
    "yearly_shipment_report": (order_jobs.yearly_shipment_report, order_jobs.YEARLY_SHIPMENT_REPORT_SQL),
    "orders_day_type_counts": (order_jobs.orders_day_type_counts, order_jobs.ORDERS_DAY_TYPE_COUNTS_SQL),
    "orders_weekday_profile": (order_jobs.orders_weekday_profile, order_jobs.ORDERS_WEEKDAY_PROFILE_SQL),
    "ledger_duplicate_entries": (ledger_jobs.ledger_duplicate_entries, ledger_jobs.LEDGER_DUPLICATE_ENTRIES_SQL),
    "ledger_null_counts": (ledger_jobs.ledger_null_counts, ledger_jobs.LEDGER_NULL_COUNTS_SQL),
    "enrich_ledger_by_posting_date": (ledger_jobs.enrich_ledger_by_posting_date,
                                      ledger_jobs.ENRICH_LEDGER_BY_POSTING_DATE_SQL),
    "ledger_booking_lag_business_days": (ledger_jobs.ledger_booking_lag_business_days,
                                         ledger_jobs.LEDGER_BOOKING_LAG_BUSINESS_DAYS_SQL),
    "quarterly_ledger_report": (ledger_jobs.quarterly_ledger_report, ledger_jobs.QUARTERLY_LEDGER_REPORT_SQL),
    "monthly_account_totals_dense": (ledger_jobs.monthly_account_totals_dense,
                                     ledger_jobs.MONTHLY_ACCOUNT_TOTALS_DENSE_SQL),
    "ledger_business_day_of_month_profile": (ledger_jobs.ledger_business_day_of_month_profile,
                                             ledger_jobs.LEDGER_BUSINESS_DAY_OF_MONTH_PROFILE_SQL),
    "ledger_last_business_day_entries": (ledger_jobs.ledger_last_business_day_entries,
                                         ledger_jobs.LEDGER_LAST_BUSINESS_DAY_ENTRIES_SQL),
    "holiday_activity_by_year": (ledger_jobs.holiday_activity_by_year, ledger_jobs.HOLIDAY_ACTIVITY_BY_YEAR_SQL),
    "ledger_non_business_value_dates": (ledger_jobs.ledger_non_business_value_dates,
                                        ledger_jobs.LEDGER_NON_BUSINESS_VALUE_DATES_SQL),
    "ledger_enriched_export": (ledger_jobs.ledger_enriched_export, ledger_jobs.LEDGER_ENRICHED_EXPORT_SQL),
    "load_ledger_entries": (ledger_jobs.load_ledger_entries, ledger_jobs.LOAD_LEDGER_ENTRIES_SQL),
    "merge_meter_readings": (meter_jobs.merge_meter_readings, meter_jobs.MERGE_METER_READINGS_SQL),
    "reading_duplicate_keys": (meter_jobs.reading_duplicate_keys, meter_jobs.READING_DUPLICATE_KEYS_SQL),
    "enrich_readings_by_date_key": (meter_jobs.enrich_readings_by_date_key, meter_jobs.ENRICH_READINGS_BY_DATE_KEY_SQL),
    "densify_meter_readings": (meter_jobs.densify_meter_readings, meter_jobs.DENSIFY_METER_READINGS_SQL),
    "meter_missing_days": (meter_jobs.meter_missing_days, meter_jobs.METER_MISSING_DAYS_SQL),
    "meter_day_type_profile": (meter_jobs.meter_day_type_profile, meter_jobs.METER_DAY_TYPE_PROFILE_SQL),
    "ticket_business_days_to_resolve": (ticket_jobs.ticket_business_days_to_resolve,
                                        ticket_jobs.TICKET_BUSINESS_DAYS_TO_RESOLVE_SQL),
    "open_ticket_age_business_days": (ticket_jobs.open_ticket_age_business_days,
                                      ticket_jobs.OPEN_TICKET_AGE_BUSINESS_DAYS_SQL),
    "ticket_monthly_resolution_report": (ticket_jobs.ticket_monthly_resolution_report,
                                         ticket_jobs.TICKET_MONTHLY_RESOLUTION_REPORT_SQL),
    "ticket_first_response_business_days": (ticket_jobs.ticket_first_response_business_days,
                                            ticket_jobs.TICKET_FIRST_RESPONSE_BUSINESS_DAYS_SQL),
    "ticket_first_response_target_report": (ticket_jobs.ticket_first_response_target_report,
                                            ticket_jobs.TICKET_FIRST_RESPONSE_TARGET_REPORT_SQL),
    "ledger_settlement_lag_business_days": (ledger_jobs.ledger_settlement_lag_business_days,
                                            ledger_jobs.LEDGER_SETTLEMENT_LAG_BUSINESS_DAYS_SQL),
    "ledger_adjacent_business_days": (ledger_jobs.ledger_adjacent_business_days,
                                      ledger_jobs.LEDGER_ADJACENT_BUSINESS_DAYS_SQL),
    "meter_monthly_consumption_per_business_day": (meter_jobs.meter_monthly_consumption_per_business_day,
                                                   meter_jobs.METER_MONTHLY_CONSUMPTION_PER_BUSINESS_DAY_SQL),
    "events_calendar_enrichment": (event_jobs.events_calendar_enrichment, event_jobs.EVENTS_CALENDAR_ENRICHMENT_SQL),
    "stream_events_daily_business_counts": (stream_jobs.stream_events_daily_business_counts,
                                            stream_jobs.STREAM_EVENTS_DAILY_BUSINESS_COUNTS_SQL),
    "stream_ledger_monthly_totals": (stream_jobs.stream_ledger_monthly_totals,
                                     stream_jobs.STREAM_LEDGER_MONTHLY_TOTALS_SQL),
    "store_orders_by_key": (order_tables.store_orders_by_key, order_tables.STORE_ORDERS_BY_KEY_SQL),
    "refresh_meter_report": (meter_report.refresh_meter_report, meter_report.REFRESH_METER_REPORT_SQL),
    "silent_meter_alerts": (meter_alerts.silent_meter_alerts, meter_alerts.SILENT_METER_ALERTS_SQL),
    "account_monthly_balances": (ledger_periods.account_monthly_balances, ledger_periods.ACCOUNT_MONTHLY_BALANCES_SQL),
    "close_ledger_months": (ledger_periods.close_ledger_months, ledger_periods.CLOSE_LEDGER_MONTHS_SQL),
    "track_active_accounts": (ledger_periods.track_active_accounts, ledger_periods.TRACK_ACTIVE_ACCOUNTS_SQL),
    "ticket_backlog_by_business_day": (ticket_backlog.ticket_backlog_by_business_day,
                                       ticket_backlog.TICKET_BACKLOG_BY_BUSINESS_DAY_SQL),
    "order_revenue_month_to_date": (order_revenue.order_revenue_month_to_date, order_revenue.ORDER_REVENUE_MONTH_TO_DATE_SQL),
    "sales_rollup_by_place_and_period": (order_revenue.sales_rollup_by_place_and_period,
                                         order_revenue.SALES_ROLLUP_BY_PLACE_AND_PERIOD_SQL),
    "publish_calendar_table": (calendar_jobs.publish_calendar_table, calendar_sql.BUILD_CALENDAR_DIMENSION_SQL),
    "stream_merge_meter_readings": (stream_jobs.stream_merge_meter_readings,
                                    stream_jobs.STREAM_MERGE_METER_READINGS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same(job(spark, root), sql, root)
