"""Approximate reports against exact answers: distinct accounts within 5%, quantiles
within 1% of rank."""

from __future__ import annotations

import pytest

from datedim.plans import ledger_jobs, ticket_jobs
from tests.compare import duckdb_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_active_accounts_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["posting_date"]: (r["entries"], r["accounts_estimate"])
           for r in ledger_jobs.approx_active_accounts_per_business_day(spark, root).collect()}
    _, exact = duckdb_rows(ledger_jobs.ACTIVE_ACCOUNTS_PER_BUSINESS_DAY_EXACT_SQL, root)
    want = {d: (e, a) for d, e, a in exact}
    assert set(got) == set(want)
    for d, (entries, accounts) in want.items():
        assert got[d][0] == entries
        assert abs(got[d][1] - accounts) <= 0.05 * accounts


@pytest.mark.parametrize("which", ["small", "odd"])
def test_resolution_quantiles_within_one_percent_of_rank(spark, request, which):
    root = request.getfixturevalue(which)
    rows = ticket_jobs.with_resolution_days(ticket_jobs.tickets(spark, root)).where(
        ticket_jobs.resolved_in_order() & ticket_jobs.F.col("business_days").isNotNull()).select(
        ticket_jobs.queue_key().alias("queue"), "business_days").collect()
    values: dict[str, list[int]] = {}
    for r in rows:
        values.setdefault(r["queue"], []).append(r["business_days"])
    got = {r["queue"]: r for r in ticket_jobs.approx_ticket_resolution_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for q, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[q]["tickets"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            v = got[q][col]
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (q, col, v, lo, hi, target)
