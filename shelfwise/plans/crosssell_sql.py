"""Reference SQL (DuckDB) for the cross-selling jobs at their defaults."""

from shelfwise.plans.sql_fragments import AS_OF, COMPLETED, CURRENT_SALES, LINES, with_

_BASKETS = with_(
    CURRENT_SALES, COMPLETED, LINES,
    "bl AS (SELECT l.line_id, l.sale_id, l.product_id, c.customer_id FROM lines l JOIN comp c USING (sale_id) "
    f"WHERE l.item_type = 'P' AND l.product_id IS NOT NULL AND c.sale_ts > {AS_OF} - INTERVAL 1 YEAR)",
    "ml AS (SELECT * FROM bl WHERE sale_id IN (SELECT sale_id FROM bl GROUP BY 1 HAVING count(*) > 1))",
    "pop AS (SELECT product_id, count(*) AS lines, row_number() OVER (ORDER BY count(*) DESC, product_id) AS rank FROM ml GROUP BY 1)",
    "bk AS (SELECT DISTINCT sale_id, customer_id, product_id FROM ml WHERE product_id NOT IN (SELECT product_id FROM pop WHERE rank <= 10))",
)

BASKET_SIZE_PROFILE_SQL = _BASKETS[:-1] + ",\n" + (
    "sz AS (SELECT sale_id, count(*) AS lines FROM bl GROUP BY 1)\n"
    "SELECT lines, count(*) AS sales, round(100.0 * sum(count(*) FILTER (WHERE lines = 1)) OVER () / sum(count(*)) OVER (), 2) "
    "AS single_line_share FROM sz GROUP BY lines"
)

POPULAR_PRODUCTS_SQL = _BASKETS + (
    "SELECT p.rank, p.product_id, k.name, c.name AS category, p.lines FROM pop p LEFT JOIN skus k USING (product_id) "
    "LEFT JOIN categories c ON c.category_id = k.category_id WHERE p.rank <= 10"
)

SALE_PAIR_RULES_SQL = _BASKETS[:-1] + ",\n" + (
    "n AS (SELECT count(DISTINCT sale_id) AS n FROM bk),\n"
    "cnt AS (SELECT product_id, count(*) AS c FROM bk GROUP BY 1),\n"
    "pairs AS (SELECT a.product_id AS base, b.product_id AS recommended, count(*) AS both_ FROM bk a JOIN bk b "
    "ON a.sale_id = b.sale_id AND a.product_id <> b.product_id GROUP BY 1, 2)\n"
    "SELECT base, recommended, both_ AS both, cb.c AS base_count, cr.c AS recommended_count, round(both_ / n, 5) AS support, "
    "both_ / cb.c AS confidence, round((both_ / cb.c) / (cr.c / n), 2) AS lift "
    "FROM pairs JOIN cnt cb ON cb.product_id = base JOIN cnt cr ON cr.product_id = recommended, n "
    "WHERE both_ >= 0.005 * n AND both_ >= 0.05 * cb.c"
)

CUSTOMER_RECOMMENDATIONS_SQL = (
    "WITH rules AS (" + SALE_PAIR_RULES_SQL + "),\n" + ",\n".join((CURRENT_SALES, COMPLETED, LINES)) + ",\n"
    "bought AS (SELECT DISTINCT c.customer_id, l.product_id FROM lines l JOIN comp c USING (sale_id) "
    "WHERE c.customer_id IS NOT NULL AND l.product_id IS NOT NULL),\n"
    "offers AS (SELECT b.customer_id, r.recommended AS product_id, k.name, r.base, r.confidence FROM bought b JOIN rules r ON r.base = b.product_id "
    "JOIN skus k ON k.product_id = r.recommended AND k.active AND NOT k.deleted "
    "WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = b.customer_id AND o.product_id = r.recommended)),\n"
    "best AS (SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY customer_id, product_id ORDER BY confidence DESC, base) = 1)\n"
    "SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, product_id) AS rank, "
    "product_id, name, base, confidence FROM best QUALIFY rank <= 3"
)

CROSS_SELL_REPORT_SQL = _BASKETS[:-1] + ",\n" + (
    "items AS (SELECT DISTINCT 'sales' AS mode, sale_id AS basket, product_id FROM bk UNION ALL "
    "SELECT DISTINCT 'customers', customer_id, product_id FROM bk WHERE customer_id IS NOT NULL),\n"
    "n AS (SELECT mode, count(DISTINCT basket) AS n FROM items GROUP BY 1),\n"
    "cnt AS (SELECT mode, product_id, count(*) AS c FROM items GROUP BY 1, 2),\n"
    "prs AS (SELECT a.mode, a.product_id AS base, b.product_id AS recommended, count(*) AS c FROM items a JOIN items b "
    "ON a.mode = b.mode AND a.basket = b.basket AND a.product_id <> b.product_id GROUP BY 1, 2, 3),\n"
    "named AS (SELECT k.product_id, k.name, c.name AS category FROM skus k LEFT JOIN categories c USING (category_id))\n"
    "SELECT p.mode, p.base, p.recommended, nb.name AS base_name, nb.category AS base_category, nr.name AS recommended_name, "
    "nr.category AS recommended_category, round(p.c / n, 5) AS support, p.c / cb.c AS confidence, round((p.c / cb.c) / (cr.c / n), 2) AS lift, "
    "sb.c AS sales_base, sr.c AS sales_recommended, coalesce(sp.c, 0) AS sales_both, "
    "coalesce(ub.c, 0) AS customers_base, coalesce(ur.c, 0) AS customers_recommended, coalesce(up.c, 0) AS customers_both "
    "FROM prs p JOIN n USING (mode) JOIN cnt cb ON cb.mode = p.mode AND cb.product_id = p.base JOIN cnt cr ON cr.mode = p.mode AND cr.product_id = p.recommended "
    "LEFT JOIN named nb ON nb.product_id = p.base LEFT JOIN named nr ON nr.product_id = p.recommended "
    + " ".join(
        f"LEFT JOIN cnt {s}b ON {s}b.mode = '{m}' AND {s}b.product_id = p.base LEFT JOIN cnt {s}r ON {s}r.mode = '{m}' AND {s}r.product_id = p.recommended "
        f"LEFT JOIN prs {s}p ON {s}p.mode = '{m}' AND {s}p.base = p.base AND {s}p.recommended = p.recommended"
        for s, m in (("s", "sales"), ("u", "customers"))
    )
    + " WHERE p.c >= 0.005 * n AND p.c >= 0.05 * cb.c"
)
