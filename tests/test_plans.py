"""Physical plans: lookups are broadcast, scans read only the needed columns, no
Python UDF, cross join or nested-loop join appears, and the dimension build shuffles
only the year rows."""

from __future__ import annotations

import pytest

from datedim.operators.dimension import CalendarSpec, build_calendar
from datedim.plans import (
    attribute_jobs, ledger_jobs, ledger_periods, meter_jobs, order_jobs, order_tables, ticket_jobs,
)
from tests.test_oracles import CASES

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in CASES if not n.startswith(("stream_", "load_", "ledger_enriched",
                                                                              "merge_meter", "build_", "read_"))))
def test_no_python_or_cross_joins(spark, small, name):
    job, _ = CASES[name]
    plan = plan_of(job(spark, small))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} uses {node}"


def test_enrichment_broadcasts_the_calendar(spark, small):
    plan = plan_of(order_jobs.enrich_orders_calendar(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_business_days_between_uses_broadcast_lookups(spark, small):
    plan = plan_of(ticket_jobs.ticket_business_days_to_resolve(spark, small))
    # Two broadcast lookups of the running count (whose own build adds more inside the cache).
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan
    facts_side = plan.split("InMemoryRelation")[0]
    assert "Exchange hashpartitioning" not in facts_side


def test_fixed_reporting_date_is_a_scalar_lookup(spark, small):
    plan = plan_of(ticket_jobs.open_ticket_age_business_days(spark, small))
    assert "Subquery" in plan and "NestedLoop" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = plan_of(attribute_jobs.date_parts(spark, small))
    assert "ReadSchema: struct<entry_id:bigint,posting_date:date>" in plan


def test_posting_date_filter_reaches_the_scan(spark, small):
    plan = plan_of(ledger_jobs.quarterly_ledger_report(spark, small))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(posting_date,1900-01-01)" in pushed and "LessThanOrEqual(posting_date,2099-12-31)" in pushed


def test_dimension_build_shuffles_only_year_rows(spark):
    # A range no other test caches, so the plan is built, not read from the cache.
    plan = build_calendar(spark, CalendarSpec("1901-03-01", "2098-10-31"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "RoundRobinPartitioning" not in plan


def test_timestamp_range_reaches_the_scan(spark, small):
    plan = plan_of(attribute_jobs.business_day_filter(spark, small))
    assert "PushedFilters: [IsNotNull(o_orderdate), GreaterThanOrEqual(o_orderdate,1900-01-01T00:00)" in plan


def test_business_day_shifts_are_broadcast_lookups(spark, small):
    plan = plan_of(ledger_jobs.ledger_adjacent_business_days(spark, small))
    # One lookup of the date and one per shifted column, all broadcast.
    assert plan.count("BroadcastHashJoin") >= 4 and "SortMergeJoin" not in plan


def test_densify_reads_its_input_once(spark, small):
    plan = plan_of(meter_jobs.densify_meter_readings(spark, small))
    assert plan.count("Scan parquet") == 1 and "Join" not in plan


def test_stored_orders_join_without_moving_rows(spark, small):
    order_tables.store_orders(spark, small, "plan_orders", "plan_lines")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        plan = plan_of(order_tables.order_fulfilment(spark, "plan_orders", "plan_lines"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert "SortMergeJoin" in plan and plan.count("Bucketed: true") == 2
    assert "hashpartitioning(o_orderkey" not in plan and "hashpartitioning(l_orderkey" not in plan


def test_monthly_balances_scan_the_ledger_once(spark, small):
    assert plan_of(ledger_periods.account_monthly_balances(spark, small)).count("ReadSchema") == 1
