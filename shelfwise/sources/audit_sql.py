"""Reference SQL (DuckDB) for the extract audit."""


def _repeated(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'repeated' AS check_name, count(*) AS checked, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS failed FROM {table}"
    )


def _unknown(table: str, check: str, column: str, other: str) -> str:
    return (
        f"SELECT '{table}', '{check}', count(*), count(*) FILTER (WHERE {column} NOT IN (SELECT {column} FROM {other} WHERE {column} IS NOT NULL)) "
        f"FROM (SELECT DISTINCT * FROM {table} WHERE {column} IS NOT NULL)"
    )


EXTRACT_AUDIT_SQL = " UNION ALL ".join([
    _repeated("sale_orders"), _repeated("order_lines"), _repeated("stock_moves"),
    _unknown("sale_orders", "customer", "customer_id", "shoppers"),
    _unknown("order_lines", "sale", "sale_id", "sale_orders"),
    _unknown("order_lines", "product", "product_id", "skus"),
    _unknown("stock_moves", "product", "product_id", "skus"),
    _unknown("purchase_lines", "supplier", "supplier_id", "providers"),
    _unknown("purchase_lines", "product", "product_id", "skus"),
    "SELECT 'stock_moves', 'balance', count(before), count(*) FILTER (WHERE abs(balance_after - before - "
    "CASE movement_type WHEN 'E' THEN quantity ELSE -quantity END) > 0.01) FROM (SELECT *, lag(balance_after) OVER "
    "(PARTITION BY product_id, store_id ORDER BY movement_ts, seq) AS before FROM (SELECT DISTINCT * FROM stock_moves))",
])
