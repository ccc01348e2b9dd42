"""Reference SQL (DuckDB) for the revenue jobs at their defaults."""

from shelfwise.plans.sql_fragments import AS_OF, COMPLETED, CURRENT_SALES, LINES, with_

MONTHLY_STORE_REVENUE_SQL = with_(CURRENT_SALES, COMPLETED) + (
    "SELECT year(sale_ts) AS year, month(sale_ts) AS month, c.store_id, s.name AS store_name, "
    "sum(total) AS revenue, count(DISTINCT sale_id) AS sales FROM comp c LEFT JOIN shops s USING (store_id) "
    "GROUP BY ALL"
)

DAILY_STORE_REVENUE_SQL = with_(
    CURRENT_SALES,
    "comp AS (SELECT * FROM cur WHERE sale_type = 'ORDER' AND status = 'COMPLETED' "
    "AND sale_ts <= TIMESTAMP '2025-06-30 23:59:59' AND sale_ts >= TIMESTAMP '2025-03-01 00:00:00')",
) + (
    "SELECT CAST(sale_ts AS DATE) AS day, c.store_id, s.name AS store_name, strftime(CAST(sale_ts AS DATE), '%m/%Y') AS month_label, "
    "sum(total) AS revenue, count(DISTINCT sale_id) AS sales FROM comp c LEFT JOIN shops s USING (store_id) GROUP BY ALL"
)

HEADER_LINE_MISMATCH_SQL = with_(
    CURRENT_SALES, COMPLETED, LINES,
    "lt AS (SELECT sale_id, sum(line_total) AS lines_total FROM lines GROUP BY sale_id)",
) + (
    "SELECT c.sale_id, c.total, coalesce(lt.lines_total, 0) AS lines_total, coalesce(lt.lines_total, 0) - c.total AS difference "
    "FROM comp c LEFT JOIN lt USING (sale_id) WHERE coalesce(lt.lines_total, 0) <> c.total"
)

ANNUAL_REVENUE_SQL = with_(
    CURRENT_SALES, COMPLETED, LINES,
    "ly AS (SELECT year(c.sale_ts) AS year, "
    "coalesce(sum(CASE WHEN l.item_type = 'P' THEN l.line_total END), 0) AS product_revenue, "
    "coalesce(sum(CASE WHEN l.item_type = 'S' THEN l.line_total END), 0) AS service_revenue, "
    "sum(l.line_total) AS line_revenue, count(*) FILTER (WHERE l.item_type = 'P') AS product_lines, "
    "count(*) FILTER (WHERE l.item_type = 'S') AS service_lines FROM lines l JOIN comp c USING (sale_id) GROUP BY 1)",
    "hy AS (SELECT year(c.sale_ts) AS year, count(*) AS sales, sum(total) AS header_revenue, "
    "coalesce(sum(CASE WHEN s.person_type IN ('F','J') THEN total END), 0) AS registered_revenue "
    "FROM comp c LEFT JOIN shoppers s USING (customer_id) GROUP BY 1)",
    "y AS (SELECT h.year, coalesce(product_revenue, 0) AS product_revenue, coalesce(service_revenue, 0) AS service_revenue, "
    "coalesce(line_revenue, 0) AS line_revenue, coalesce(product_lines, 0) AS product_lines, "
    "coalesce(service_lines, 0) AS service_lines, sales, header_revenue, registered_revenue, "
    "coalesce(line_revenue, 0) / sales AS t FROM hy h LEFT JOIN ly USING (year))",
) + (
    "SELECT year, product_revenue, service_revenue, line_revenue, product_lines, service_lines, "
    "round(100.0 * product_revenue / nullif(line_revenue, 0), 2) AS product_share, "
    "round(100.0 * service_revenue / nullif(line_revenue, 0), 2) AS service_share, "
    "round(100.0 * (product_revenue - lag(product_revenue) OVER w) / nullif(lag(product_revenue) OVER w, 0), 2) AS growth_product, "
    "round(100.0 * (service_revenue - lag(service_revenue) OVER w) / nullif(lag(service_revenue) OVER w, 0), 2) AS growth_service, "
    "round(100.0 * (line_revenue - lag(line_revenue) OVER w) / nullif(lag(line_revenue) OVER w, 0), 2) AS growth_total, "
    "sales, round(t, 2) AS ticket, round(100.0 * (t - lag(t) OVER w) / nullif(lag(t) OVER w, 0), 2) AS growth_ticket, "
    "header_revenue, registered_revenue, header_revenue - registered_revenue AS other_revenue, "
    "round(100.0 * registered_revenue / nullif(header_revenue, 0), 2) AS registered_share, "
    "line_revenue - header_revenue AS line_minus_header FROM y WINDOW w AS (ORDER BY year)"
)

# `known` is the state of each sale at each month start.
REVENUE_AS_KNOWN_SQL = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', sale_ts) AS DATE) AS month FROM sale_orders WHERE sale_ts < {AS_OF}),
starts AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2015-01-01', {AS_OF}, INTERVAL 1 MONTH)) AS DATE) AS known_at),
known AS (SELECT known_at, sale_id, arg_max(o, loaded_ts) AS o FROM starts JOIN sale_orders o ON o.loaded_ts < known_at GROUP BY ALL),
figures AS (SELECT month, m.known_at, count(o) AS sales, coalesce(sum(o.total), 0) AS revenue
  FROM (SELECT month, known_at FROM months, starts WHERE known_at > month) m
  LEFT JOIN (SELECT known_at, o FROM known WHERE o.sale_type = 'ORDER' AND o.status = 'COMPLETED') k
    ON k.known_at = m.known_at AND date_trunc('month', k.o.sale_ts) = m.month GROUP BY ALL)
SELECT *, revenue - lag(revenue) OVER (PARTITION BY month ORDER BY known_at) AS change FROM figures"""
