"""Reference SQL (DuckDB) for the quote jobs at their defaults."""

from shelfwise.plans.sql_fragments import AS_OF, CURRENT_SALES, LINES, with_

QUOTE_VS_ORDER_VALUE_SQL = with_(
    CURRENT_SALES, LINES,
    f"w AS (SELECT * FROM cur WHERE sale_ts >= {AS_OF} - INTERVAL 6 MONTH AND sale_ts <= {AS_OF} AND customer_id IS NOT NULL)",
    "v AS (SELECT w.customer_id, sum(l.line_total) FILTER (WHERE w.sale_type = 'QUOTE') AS q, "
    "sum(l.line_total) FILTER (WHERE w.sale_type = 'ORDER' AND w.status = 'COMPLETED') AS o FROM w JOIN lines l USING (sale_id) GROUP BY 1)",
) + (
    "SELECT s.customer_id, s.name, coalesce(v.q, 0) AS quoted, coalesce(v.o, 0) AS ordered FROM shoppers s "
    "LEFT JOIN v USING (customer_id) WHERE s.customer_id IN (SELECT customer_id FROM w)"
)
