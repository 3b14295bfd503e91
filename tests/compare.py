"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool) or v is None or isinstance(v, (int, str, _dt.date)):
        return v
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.3g}" if isinstance(v, float) else str(v)) for v in row)


def _close(a_rows, b_rows) -> bool:
    """Same rows up to a relative 1e-9 on floats (sums in another order round differently)."""
    if len(a_rows) != len(b_rows):
        return False
    for a, b in zip(sorted(a_rows, key=_sort_key), sorted(b_rows, key=_sort_key)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif _norm(x) != _norm(y):
                return False
    return True


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, sql: str, root: str, max_show: int = 5) -> int:
    cols, expected = duckdb_rows(sql, root)
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got_rows = [tuple(r) for r in spark_df.collect()]
    got, want = normalized(got_rows), normalized(expected)
    if got != want and _close(got_rows, expected):
        return len(got_rows)
    if got != want:
        extra = list((got - want).items())[:max_show]
        missing = list((want - got).items())[:max_show]
        raise AssertionError(f"results differ: {sum(got.values())} vs {sum(want.values())} rows; "
                             f"only in Spark {extra}; only in SQL {missing}")
    return sum(got.values())
