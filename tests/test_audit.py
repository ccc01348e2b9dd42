"""The extract audit on a small made-up extract with repeated rows, unknown ids and missing values."""

import decimal
import json

import pytest
from pyspark.sql import Observation

from shelfwise.operators import busy
from shelfwise.sources import audit
from shelfwise.sources.tables import Extract
from tests.tiny import line, sale, t, write_extract


def _move(movement_id, product_id, ts, quantity, balance, kind="E", store_id=1):
    return dict(
        movement_id=movement_id, product_id=product_id, store_id=store_id, movement_ts=ts and t(ts), seq=movement_id,
        movement_type=kind, origin="X", purchase_id=None, quantity=decimal.Decimal(quantity), balance_after=decimal.Decimal(balance),
    )


@pytest.fixture(scope="module")
def root(spark):
    moves = [
        _move(1, 1, "2025-01-01 10:00", 5, 5), _move(2, 1, "2025-01-01 11:00", 2, 3, "S"), _move(3, 1, "2025-01-03 10:00", 1, 9),
        _move(4, 1, None, 1, 70), _move(5, 1, None, 1, 71), _move(6, None, "2025-01-01 10:00", 1, 1), _move(7, None, "2025-01-02 10:00", 1, 50),
        _move(8, 8, "2025-01-01 10:00", 1, 1),
    ]
    return write_extract(spark, {
        "shoppers": [dict(customer_id=7)],
        "skus": [dict(product_id=1)],
        "sale_orders": [sale(1, 7, "2025-01-01"), sale(2, 6, "2025-01-01"), sale(3, None, "2025-01-01")],
        "order_lines": [line(1, 1, 1), line(1, 1, 1), line(1, 1, 1), line(2, 9, 8), line(2, 9, 8), line(3, 2, None)],
        "stock_moves": [*moves, moves[2]],
    })


@pytest.mark.parametrize("limit", [1, 100_000])
def test_counts_and_rejected_rows(spark, root, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(busy, "ROWS_PER_KEY", limit)
    monkeypatch.setattr(audit, "FEW_IDS", limit - 1)
    got = {(r.table_name, r.check_name): (r.checked, r.failed) for r in audit.extract_audit(spark, root, str(tmp_path)).collect()}
    assert got == {
        ("sale_orders", "repeated"): (3, 0), ("order_lines", "repeated"): (6, 3), ("stock_moves", "repeated"): (9, 1),
        ("sale_orders", "customer"): (2, 1), ("order_lines", "sale"): (3, 1), ("order_lines", "product"): (2, 1),
        ("stock_moves", "product"): (6, 1), ("purchase_lines", "supplier"): (0, 0), ("purchase_lines", "product"): (0, 0),
        ("stock_moves", "balance"): (3, 1),
    }
    rejected = spark.read.parquet(f"{tmp_path}/audit/rejected/version=000001").collect()
    found = sorted((r.table_name, r.check_name, r.failed, json.loads(r.row).get("line_id") or json.loads(r.row).get("movement_id")) for r in rejected if r.table_name != "sale_orders")
    assert found == [
        ("order_lines", "product", 1, 2), ("order_lines", "repeated", 1, 2), ("order_lines", "repeated", 2, 1), ("order_lines", "sale", 1, 2),
        ("stock_moves", "balance", 1, 3), ("stock_moves", "product", 1, 8), ("stock_moves", "repeated", 1, 3),
    ]


def test_all_checks_of_a_table_share_one_shuffle_of_its_rows(spark, root):
    x = Extract(spark, root)
    rows = audit.checked_rows(x.order_lines, "order_lines", audit.unknown_ids(spark, x), Observation())
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
