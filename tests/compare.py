"""Compare a Spark DataFrame with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

TABLES = (
    "shops", "staff", "categories", "providers", "import_runs", "shoppers", "skus",
    "sale_orders", "order_lines", "purchase_lines", "stock_moves", "stock_counts",
    "web_accounts", "feed_lines",
)


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() + 0
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, 0 if x is None else round(float(x), 3) if isinstance(x, (int, float, decimal.Decimal)) else str(x)) for x in row)


def assert_same_rows(spark_df, names, rows, tol: float = 0.0101):
    """Same columns, same multiset of rows.

    Ids, counts and decimals must be equal. Where either side is a double,
    the values may differ by `tol`, one step of a value rounded to 2 places.
    """
    assert spark_df.columns == names, (spark_df.columns, names)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for name, a, b in zip(names, g, w):
            if a is not None and b is not None and (isinstance(a, float) or isinstance(b, float)):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=tol), (name, g, w)
            else:
                assert a == b, (name, g, w)
