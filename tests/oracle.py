"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["bank_txns", "txn_landing", "credit_labels", "score_requests", "request_log"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    def one(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, bool):
            return (1, float(v), "")
        if isinstance(v, (int, float, Decimal)):
            return (1, round(float(v), 6), "")
        return (2, 0.0, v if isinstance(v, str) else str(v)[:26])
    return tuple(one(v) for v in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)),
                  key=_key)


def same_value(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    try:
        from decimal import Decimal
        if isinstance(a, Decimal) or isinstance(b, Decimal):
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    except TypeError:
        pass
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        sa, sb = str(a), str(b)
        if len(sa) == 10 or len(sb) == 10:
            return sa[:10] == sb[:10] and sa[10:].strip("0: ") == "" and sb[10:].strip("0: ") == ""
        return sa[:26] == sb[:26] or a == b
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, tol: float = 1e-9) -> int:
    expected = duck(data_dir, sql)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), (len(g), len(e))
    for rg, re_ in zip(g, e):
        assert all(same_value(x, y, tol) for x, y in zip(rg, re_)), (rg, re_)
    return len(g)


def same_rows(a, b, tol: float = 1e-9) -> None:
    """Two Spark DataFrames hold the same rows, in any order."""
    ra, rb = rows_of(a.toPandas()), rows_of(b.toPandas())
    assert len(ra) == len(rb), (len(ra), len(rb))
    for x, y in zip(ra, rb):
        assert all(same_value(p, q, tol) for p, q in zip(x, y)), (x, y)
