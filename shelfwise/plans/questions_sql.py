"""Reference SQL (DuckDB) for the business-question jobs at their defaults."""

from shelfwise.plans.inventory_sql import _COVER
from shelfwise.plans.sql_fragments import AS_OF, COMPLETED_ANY, COMPLETED_STRICT, CURRENT_SALES, LINES, with_

_LIVE = "live AS (SELECT * FROM skus WHERE active AND NOT deleted)"
_LEVELS = with_(
    _LIVE,
    f"lc AS (SELECT * FROM stock_counts WHERE snapshot_ts <= {AS_OF} "
    "QUALIFY row_number() OVER (PARTITION BY product_id, store_id ORDER BY snapshot_ts DESC, on_hand DESC) = 1)",
    "lv AS (SELECT l.product_id, l.name, sum(c.on_hand) AS stock, l.price, l.cost FROM live l JOIN lc c USING (product_id) GROUP BY ALL)",
)

LIVE_STOCK_LEVELS_SQL = _LEVELS + (
    "SELECT *, CASE WHEN stock <= 0 THEN 'out' WHEN stock < 10 THEN 'low' WHEN stock > 100 THEN 'high' ELSE 'adequate' END AS band FROM lv"
)
OUT_OF_STOCK_PRODUCTS_SQL = _LEVELS + "SELECT product_id, name, stock, price FROM lv WHERE stock <= 0"
LARGEST_STOCK_SQL = _LEVELS + (
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY stock DESC, product_id) AS rank, product_id, name, stock FROM lv) WHERE rank <= 20"
)
STOCK_VALUE_TOTALS_SQL = _LEVELS + (
    "SELECT coalesce(sum(stock * cost), 0) AS value_at_cost, coalesce(sum(stock * price), 0) AS value_at_price, count(*) AS products FROM lv"
)
TOP_STOCK_VALUE_SQL = _LEVELS + (
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY stock * price DESC, product_id) AS rank, product_id, name, stock, price, "
    "stock * price AS value FROM lv) WHERE rank <= 10"
)
STOCK_VALUE_VS_PRIOR_YEAR_SQL = with_(
    _LIVE,
    f"n AS (SELECT product_id, sum(on_hand) AS s FROM (SELECT * FROM stock_counts WHERE snapshot_ts <= {AS_OF} "
    "QUALIFY row_number() OVER (PARTITION BY product_id, store_id ORDER BY snapshot_ts DESC, on_hand DESC) = 1) GROUP BY 1)",
    f"p AS (SELECT product_id, sum(on_hand) AS s FROM (SELECT * FROM stock_counts WHERE snapshot_ts <= {AS_OF} - INTERVAL 1 YEAR "
    "QUALIFY row_number() OVER (PARTITION BY product_id, store_id ORDER BY snapshot_ts DESC, on_hand DESC) = 1) GROUP BY 1)",
) + (
    "SELECT (SELECT coalesce(sum(n.s * l.price), 0) FROM n JOIN live l USING (product_id)) AS value_now, "
    "(SELECT coalesce(sum(p.s * l.price), 0) FROM p JOIN live l USING (product_id)) AS value_prior"
)

_MOVES = "mv AS (SELECT DISTINCT * FROM stock_moves)"
MOVEMENT_BY_TYPE_DAY_SQL = with_(_MOVES) + (
    "SELECT movement_type, sum(quantity) AS quantity, count(*) AS moves FROM mv "
    "WHERE movement_ts >= TIMESTAMP '2025-06-30' AND movement_ts < TIMESTAMP '2025-07-01' GROUP BY 1"
)
PRODUCTS_WITHOUT_MOVEMENT_SQL = with_(_LIVE) + (
    "SELECT product_id, name FROM live WHERE NOT EXISTS (SELECT 1 FROM stock_moves m WHERE m.product_id = live.product_id "
    "AND m.movement_ts >= TIMESTAMP '2025-06-01' AND m.movement_ts < TIMESTAMP '2025-07-01')"
)
STOCK_FLOW_SQL = with_(_MOVES) + (
    "SELECT coalesce(sum(quantity) FILTER (WHERE movement_type = 'E'), 0) AS entries, "
    "coalesce(sum(quantity) FILTER (WHERE movement_type = 'S'), 0) AS exits, "
    "coalesce(sum(quantity) FILTER (WHERE movement_type = 'E'), 0) - coalesce(sum(quantity) FILTER (WHERE movement_type = 'S'), 0) AS net "
    "FROM mv WHERE movement_ts >= TIMESTAMP '2025-06-01' AND movement_ts < TIMESTAMP '2025-07-01'"
)
INBOUND_RANKING_SQL = with_(_LIVE, _MOVES) + (
    "SELECT product_id, l.name, sum(quantity) AS received, row_number() OVER (ORDER BY sum(quantity) DESC, product_id) AS rank "
    "FROM mv JOIN live l USING (product_id) WHERE movement_type = 'E' AND movement_ts >= TIMESTAMP '2025-06-01' "
    "AND movement_ts < TIMESTAMP '2025-07-01' GROUP BY product_id, l.name"
)
LATEST_RECEIPTS_SQL = with_(_LIVE, _MOVES) + (
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY movement_ts DESC, seq DESC, movement_id DESC) AS rank, movement_id, l.name, "
    f"movement_ts, purchase_id FROM mv JOIN live l USING (product_id) WHERE movement_type = 'E' AND origin = 'C' AND movement_ts <= {AS_OF}) "
    "WHERE rank <= 10"
)

_SALES = with_(CURRENT_SALES, COMPLETED_STRICT, LINES)
_ANY = with_(CURRENT_SALES, COMPLETED_ANY, LINES)

YEAR_TICKET_SQL = _SALES + (
    "SELECT year(sale_ts) AS year, count(*) AS sales, sum(total) AS revenue, round(sum(total) / count(*), 2) AS ticket FROM comp GROUP BY 1"
)
YTD_VS_PRIOR_YEAR_SQL = _SALES + (
    "SELECT sum(total) FILTER (WHERE sale_ts >= TIMESTAMP '2024-01-01' AND sale_ts < TIMESTAMP '2024-07-01') AS prior, "
    "sum(total) FILTER (WHERE sale_ts >= TIMESTAMP '2025-01-01' AND sale_ts < TIMESTAMP '2025-07-01') AS current, "
    "current - prior AS difference, round(100.0 * (current - prior) / nullif(prior, 0), 2) AS change_pct FROM comp"
)
QUARTER_VS_PRIOR_YEAR_SQL = _SALES + (
    "SELECT DATE '2025-04-01' AS quarter_start, "
    "coalesce(sum(total) FILTER (WHERE sale_ts >= TIMESTAMP '2025-04-01' AND sale_ts < TIMESTAMP '2025-07-01'), 0) AS revenue, "
    "count(*) FILTER (WHERE sale_ts >= TIMESTAMP '2025-04-01' AND sale_ts < TIMESTAMP '2025-07-01') AS sales, "
    "coalesce(sum(total) FILTER (WHERE sale_ts >= TIMESTAMP '2024-04-01' AND sale_ts < TIMESTAMP '2024-07-01'), 0) AS prior_revenue, "
    "count(*) FILTER (WHERE sale_ts >= TIMESTAMP '2024-04-01' AND sale_ts < TIMESTAMP '2024-07-01') AS prior_sales, "
    "round(100.0 * (revenue - prior_revenue) / nullif(prior_revenue, 0), 2) AS revenue_change_pct, "
    "round(100.0 * (sales - prior_sales) / nullif(prior_sales, 0), 2) AS sales_change_pct FROM comp"
)
SELLER_PERIOD_REVENUE_SQL = _ANY + (
    "SELECT c.seller_id, s.name, count(*) AS sales, sum(total) AS revenue FROM comp c LEFT JOIN staff s USING (seller_id) "
    "WHERE c.seller_id IS NOT NULL AND sale_ts >= TIMESTAMP '2025-06-23' AND sale_ts < TIMESTAMP '2025-06-30' GROUP BY ALL"
)
SELLER_MONTH_TICKET_SQL = _ANY + (
    "SELECT c.seller_id, s.name, count(*) AS sales, sum(total) AS revenue, round(sum(total) / count(*), 2) AS ticket, "
    "row_number() OVER (ORDER BY sum(total) DESC, c.seller_id) AS rank FROM comp c LEFT JOIN staff s USING (seller_id) "
    "WHERE c.seller_id IS NOT NULL AND sale_ts >= TIMESTAMP '2025-06-01' AND sale_ts < TIMESTAMP '2025-07-01' GROUP BY c.seller_id, s.name"
)
STORE_DAY_SALES_SQL = _ANY + (
    "SELECT c.store_id, s.name, count(*) AS sales, sum(total) AS revenue, row_number() OVER (ORDER BY sum(total) DESC, c.store_id) AS rank "
    "FROM comp c LEFT JOIN shops s USING (store_id) WHERE sale_ts >= TIMESTAMP '2025-06-30' AND sale_ts < TIMESTAMP '2025-07-01' "
    "GROUP BY c.store_id, s.name"
)
STORE_MONTH_TICKET_SQL = _ANY + (
    "SELECT c.store_id, s.name, count(*) AS sales, sum(total) AS revenue, round(sum(total) / count(*), 2) AS ticket "
    "FROM comp c LEFT JOIN shops s USING (store_id) WHERE sale_ts >= TIMESTAMP '2025-06-01' AND sale_ts < TIMESTAMP '2025-07-01' "
    "GROUP BY c.store_id, s.name"
)
STORE_SELLER_RANKING_SQL = _ANY + (
    "SELECT c.store_id, sh.name AS store_name, c.seller_id, st.name AS seller_name, count(*) AS sales, sum(total) AS revenue "
    "FROM comp c LEFT JOIN shops sh USING (store_id) LEFT JOIN staff st ON st.seller_id = c.seller_id "
    "WHERE sale_ts >= TIMESTAMP '2025-06-01' AND sale_ts < TIMESTAMP '2025-07-01' GROUP BY ALL"
)
TOP_PRODUCTS_RECENT_SQL = _ANY + (
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY sum(l.line_total) DESC, l.product_id) AS rank, l.product_id, k.name, "
    "cat.name AS category, sum(l.quantity) AS quantity, sum(l.line_total) AS value FROM lines l JOIN comp c USING (sale_id) "
    "JOIN skus k ON k.product_id = l.product_id AND k.active AND NOT k.deleted LEFT JOIN categories cat ON cat.category_id = k.category_id "
    "WHERE c.sale_ts >= TIMESTAMP '2025-06-24' AND c.sale_ts < TIMESTAMP '2025-07-01' GROUP BY l.product_id, k.name, cat.name) WHERE rank <= 10"
)
SERVICE_MONTH_SALES_SQL = _ANY + (
    "SELECT coalesce(sum(l.line_total), 0) AS service_value, count(DISTINCT l.sale_id) AS sales FROM lines l JOIN comp c USING (sale_id) "
    "WHERE l.item_type = 'S' AND c.sale_ts >= TIMESTAMP '2025-06-01' AND c.sale_ts < TIMESTAMP '2025-07-01'"
)
SERVICE_TICKET_SQL = _SALES + (
    "SELECT count(*) AS sales, round(avg(v::DOUBLE), 2) AS service_ticket FROM (SELECT l.sale_id, sum(l.line_total) AS v "
    "FROM lines l JOIN comp c USING (sale_id) WHERE l.item_type = 'S' GROUP BY 1)"
)
CATEGORY_CATALOG_SQL = (
    "SELECT count(*) AS categories, list_sort(list(name) FILTER (WHERE name IS NOT NULL)) AS names FROM categories"
)
CATEGORY_MONTHLY_GROWTH_SQL = _SALES + (
    "SELECT cat.name AS category, "
    "coalesce(sum(l.line_total) FILTER (WHERE c.sale_ts >= TIMESTAMP '2025-04-01' AND c.sale_ts < TIMESTAMP '2025-05-01'), 0) AS rev_m2, "
    "coalesce(sum(l.line_total) FILTER (WHERE c.sale_ts >= TIMESTAMP '2025-05-01' AND c.sale_ts < TIMESTAMP '2025-06-01'), 0) AS rev_m1, "
    "coalesce(sum(l.line_total) FILTER (WHERE c.sale_ts >= TIMESTAMP '2025-06-01' AND c.sale_ts < TIMESTAMP '2025-07-01'), 0) AS rev_m0, "
    "round(100.0 * (rev_m1 - rev_m2) / nullif(rev_m2, 0), 2) AS growth_1, round(100.0 * (rev_m0 - rev_m1) / nullif(rev_m1, 0), 2) AS growth_2 "
    "FROM lines l JOIN comp c USING (sale_id) JOIN skus k ON k.product_id = l.product_id AND k.active AND NOT k.deleted "
    "JOIN categories cat ON cat.category_id = k.category_id "
    "WHERE cat.name IS NOT NULL AND c.sale_ts >= TIMESTAMP '2025-04-01' AND c.sale_ts < TIMESTAMP '2025-07-01' GROUP BY cat.name"
)
PRODUCT_BUYERS_LAST_MONTH_SQL = _SALES + (
    "SELECT c.customer_id, s.name, count(DISTINCT c.sale_id) AS sales FROM comp c LEFT JOIN shoppers s USING (customer_id) "
    "WHERE c.customer_id IS NOT NULL AND c.sale_ts >= TIMESTAMP '2025-06-01' AND c.sale_ts < TIMESTAMP '2025-07-01' "
    "AND c.sale_id IN (SELECT sale_id FROM order_lines WHERE product_id = 100007) GROUP BY c.customer_id, s.name"
)
PRODUCT_SALES_YTD_SQL = _ANY + (
    "SELECT l.line_id, l.sale_id, c.sale_ts, l.quantity, l.line_total, c.customer_id, s.name AS customer_name, sh.name AS store_name "
    "FROM lines l JOIN comp c USING (sale_id) LEFT JOIN shoppers s ON s.customer_id = c.customer_id LEFT JOIN shops sh ON sh.store_id = c.store_id "
    "WHERE l.product_id = 100007 AND c.sale_ts >= TIMESTAMP '2025-01-01' AND c.sale_ts < TIMESTAMP '2025-06-30'"
)
IDLE_PRODUCTS_SQL = with_(CURRENT_SALES, COMPLETED_ANY.replace("'COMPLETED')", f"'COMPLETED' AND sale_ts <= {AS_OF})"), LINES, _LIVE) + (
    "SELECT k.product_id, k.name, k.barcode, max(c.sale_ts) AS last_sale, "
    f"round((epoch_us({AS_OF}) - epoch_us(max(c.sale_ts))) / 86400000000.0, 2) AS idle_days "
    "FROM live k LEFT JOIN lines l ON l.product_id = k.product_id LEFT JOIN comp c ON c.sale_id = l.sale_id "
    f"GROUP BY ALL HAVING max(c.sale_ts) IS NULL OR max(c.sale_ts) < {AS_OF} - INTERVAL 90 DAY"
)
SELLER_BY_CATEGORY_SQL = _SALES + (
    "SELECT cat.name AS category, sum(l.line_total) AS value, sum(l.quantity) AS units FROM lines l JOIN comp c USING (sale_id) "
    "JOIN skus k ON k.product_id = l.product_id AND k.active AND NOT k.deleted JOIN categories cat ON cat.category_id = k.category_id "
    "WHERE c.seller_id = 1000 AND cat.name IS NOT NULL GROUP BY 1"
)

NEGATIVE_STOCK_BY_CLASS_SQL = _COVER + (
    "SELECT a.product_id, k.name, cs.stock, k.price FROM abc a JOIN cs USING (product_id) "
    "JOIN skus k ON k.product_id = a.product_id AND k.active AND NOT k.deleted "
    "WHERE a.abc = 'B' AND cs.stock < 0"
)

CATEGORY_PRODUCTS_SQL = """
SELECT product_id, name, brand, barcode, price, cost FROM skus
WHERE active AND NOT deleted AND category_id IN (SELECT category_id FROM categories WHERE name = 'Ferragens')
"""
