"""Helpers to compare a Spark result with reference SQL run by DuckDB over the same tables."""

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def rows_equal(a, b, rel=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
            elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(spark_df, con, sql, columns=None):
    """Assert the Spark result and the SQL result hold the same multiset of rows."""
    cols = columns or spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*cols).collect()]
    rel = con.sql(sql)
    want_cols = [c for c in rel.columns]
    assert [c.lower() for c in cols] == [c.lower() for c in want_cols[: len(cols)]] or set(cols) <= set(want_cols), (
        cols, want_cols)
    want = [tuple(_norm(v) for v in r) for r in con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()]
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert rows_equal(g, w), f"first difference: spark {g} vs sql {w}"
