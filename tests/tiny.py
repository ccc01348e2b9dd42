"""Write small made-up extracts for tests: every table, mostly empty."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

from shelfwise.functions.columns import parse_ddl
from shelfwise.sources.tables import SCHEMAS

D = decimal.Decimal


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def write_extract(spark, tables: dict[str, list[dict]]) -> str:
    """Write each table (rows as dicts, missing columns NULL) as Parquet."""
    root = tempfile.mkdtemp(prefix="tiny-extract-")
    for name, ddl in SCHEMAS.items():
        cols = [name for name, _ in parse_ddl(ddl)]
        rows = [tuple(r.get(c) for c in cols) for r in tables.get(name, [])]
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def sale(sale_id, customer_id, ts, total=10, sale_type="ORDER", status="COMPLETED", store_id=1, seller_id=1, loaded=None):
    when = t(ts)
    return dict(
        sale_id=sale_id, customer_id=customer_id, store_id=store_id, seller_id=seller_id, sale_ts=when,
        total=D(str(total)), sale_type=sale_type, status=status, loaded_ts=loaded or when, notes=None,
    )


def line(line_id, sale_id, product_id, quantity=1, line_total=10, item_type="P"):
    return dict(
        line_id=line_id, sale_id=sale_id, product_id=product_id, quantity=D(str(quantity)), unit_price=D("1"),
        discount=D("0"), line_total=D(str(line_total)), item_type=item_type,
    )
