"""The shipping target report on orders and lines built here, including odd ones (a
line whose order is missing, a NULL ship date, a ship date before the order date, a
weekend ship day after the due day, a holiday inside the target). All rows are made up
for the test."""

from __future__ import annotations

import datetime as dt
import os

from datedim.plans import order_jobs
from datedim.sources.tables import LINEITEM_SCHEMA, ORDERS_SCHEMA

TS = dt.datetime


def test_ship_target_rules(spark, scratch):
    orders = [
        (1, 10, "O", 100.0, TS(2024, 6, 13), "1-URGENT"),   # Thu: two business days later is Mon 17 June
        (2, 11, "O", 200.0, TS(2024, 7, 3), "2-HIGH"),      # Wed: 4 July is a holiday, so due Mon 8 July
    ]
    ships = [
        (1, TS(2024, 6, 14)),   # on time
        (1, TS(2024, 6, 17)),   # on the due day
        (1, TS(2024, 6, 18)),   # late
        (1, TS(2024, 6, 22)),   # a Saturday after the due day: late
        (1, TS(2024, 6, 12)),   # before the order date: not counted as shipped
        (1, None),              # not shipped
        (2, TS(2024, 7, 6)),    # Saturday before the due day: on time
        (2, TS(2024, 7, 9)),    # late
        (99, TS(2024, 6, 14)),  # no such order
    ]
    lines = [(k, 1, 1, i, 1.0, 1.0, 0.0, 0.0, "N", "O", s) for i, (k, s) in enumerate(ships)]
    spark.createDataFrame(orders, ORDERS_SCHEMA).write.parquet(os.path.join(scratch, "orders.parquet"))
    spark.createDataFrame(lines, LINEITEM_SCHEMA).write.parquet(os.path.join(scratch, "lineitem.parquet"))
    out = order_jobs.ship_target_report(spark, scratch, 2)
    got = {(r["yyyymm"], r["order_priority"]): (r["lines"], r["shipped"], r["within_target"],
                                                r["share_within_target"]) for r in out.collect()}
    assert got == {
        (202406, "1-URGENT"): (6, 4, 2, 2 / 6),
        (202407, "2-HIGH"): (2, 2, 1, 0.5),
        (None, None): (1, 0, 0, 0.0),
    }
