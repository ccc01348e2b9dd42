"""DuckDB SQL stating what the costing jobs return at their default parameters."""

from shelfwise.plans.inventory_sql import LATEST_COUNTS, STOCK
from shelfwise.plans.sql_fragments import AS_OF, COMPLETED_ANY, CURRENT_SALES, LINES, with_

SALE_MARGINS_SQL = with_(
    CURRENT_SALES, COMPLETED_ANY, LINES,
    "prices AS (SELECT product_id, purchase_ts, unit_price FROM purchase_lines "
    "QUALIFY row_number() OVER (PARTITION BY product_id, purchase_ts ORDER BY purchase_id DESC, unit_price DESC) = 1)",
    "sold AS (SELECT l.line_id, l.sale_id, l.product_id, c.sale_ts, l.quantity, l.line_total FROM lines l JOIN comp c USING (sale_id) WHERE l.product_id IS NOT NULL)",
) + (
    "SELECT s.*, p.unit_price AS purchase_price, s.quantity * p.unit_price AS cost, s.line_total - s.quantity * p.unit_price AS margin, "
    "round(CAST(100 * (s.line_total - s.quantity * p.unit_price) AS DOUBLE) / nullif(CAST(s.line_total AS DOUBLE), 0), 2) AS margin_pct "
    "FROM sold s ASOF LEFT JOIN prices p ON s.product_id = p.product_id AND s.sale_ts >= p.purchase_ts"
)
FIFO_STOCK_VALUE_SQL = with_(
    LATEST_COUNTS, STOCK,
    "lots AS (SELECT p.*, s.stock, coalesce(sum(p.quantity) OVER (PARTITION BY p.product_id ORDER BY p.purchase_ts DESC, p.purchase_id DESC, "
    "p.unit_price DESC, p.quantity DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer "
    f"FROM purchase_lines p JOIN cs s USING (product_id) WHERE p.purchase_ts <= {AS_OF} AND p.quantity > 0)",
    "used AS (SELECT product_id, count(*) AS lots, sum(least(quantity, stock - newer)) AS covered, "
    "sum(least(quantity, stock - newer) * unit_price) AS fifo_value, min(purchase_ts) AS oldest_lot_ts FROM lots WHERE stock > newer GROUP BY 1)",
) + (
    "SELECT product_id, stock, coalesce(lots, 0) AS lots, coalesce(covered, 0) AS covered, greatest(stock, 0) - coalesce(covered, 0) AS uncovered, "
    "coalesce(fifo_value, 0) AS fifo_value, oldest_lot_ts FROM cs LEFT JOIN used USING (product_id)"
)
