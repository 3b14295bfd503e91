"""The first-response target report on tickets built here, including odd ones (a
response before opening, no response, a weekend response after the due day, an
opening on a holiday, padded and upper-cased queue names, a NULL priority). All rows
are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from datedim.plans import ticket_jobs
from datedim.sources.tables import TICKET_SCHEMA

TS = dt.datetime


def write_tickets(spark, root, rows):
    full = [(i, 1, q, p, "open", o, r, None, None) for i, (q, p, o, r) in enumerate(rows)]
    spark.createDataFrame(full, TICKET_SCHEMA).write.parquet(os.path.join(root, "service_tickets.parquet"))


def report(spark, root, target_days):
    out = ticket_jobs.first_response_target_report(spark, root, target_days)
    return {(r["yyyymm"], r["queue"], r["priority"]): (r["tickets"], r["responded"], r["within_target"],
                                                       r["share_within_target"]) for r in out.collect()}


def test_first_response_target_rules(spark, scratch):
    rows = [
        ("billing", "P1", TS(2024, 6, 13, 9), TS(2024, 6, 14, 17)),    # Thu -> Fri: due Fri, on time
        ("billing", "P1", TS(2024, 6, 13, 9), TS(2024, 6, 15, 10)),    # Thu -> Sat: after the due Fri, late
        ("billing", "P1", TS(2024, 6, 15, 9), TS(2024, 6, 17, 8)),     # Sat -> Mon: due Mon, on time
        ("billing", "P1", TS(2024, 6, 13, 9), TS(2024, 6, 13, 8)),     # response before opening
        (" Billing ", "p1", TS(2024, 6, 13, 9), None),                 # never answered
        ("payments", None, TS(2024, 7, 4, 10), TS(2024, 7, 5, 9)),     # holiday opening -> Fri, on time
        ("payments", None, TS(2024, 7, 3, 10), TS(2024, 7, 8, 9)),     # Wed -> Mon past the holiday, late
    ]
    write_tickets(spark, scratch, rows)
    assert report(spark, scratch, 1) == {
        (202406, "billing", "P1"): (5, 3, 2, 0.4),
        (202407, "payments", None): (2, 2, 1, 0.5),
    }
    # With two business days allowed, Wed 3 July is due Mon 8 July (4 July is a holiday).
    assert report(spark, scratch, 2) == {
        (202406, "billing", "P1"): (5, 3, 3, 0.6),
        (202407, "payments", None): (2, 2, 2, 1.0),
    }
