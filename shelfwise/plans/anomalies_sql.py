"""Reference SQL (DuckDB) for the atypical-sale jobs at their defaults.

The trailing-ratio query is the brute-force range join the job avoids.
"""

from shelfwise.plans.sql_fragments import AS_OF, COMPLETED_STRICT, CURRENT_SALES, LINES, with_

_BASE = with_(
    CURRENT_SALES, COMPLETED_STRICT, LINES,
    "bl AS (SELECT l.line_id, l.sale_id, l.product_id, l.quantity, c.customer_id, c.sale_ts FROM lines l "
    f"JOIN comp c USING (sale_id) WHERE l.product_id IS NOT NULL AND c.sale_ts >= {AS_OF} - INTERVAL 1 YEAR)",
    f"recent AS (SELECT * FROM bl WHERE sale_ts >= {AS_OF} - INTERVAL 15 DAY)",
)

ZSCORE_OUTLIERS_SQL = _BASE[:-1] + ",\n" + (
    "g AS (SELECT product_id, sale_ts, customer_id, sum(quantity) AS quantity FROM bl WHERE customer_id IS NOT NULL GROUP BY ALL),\n"
    "st AS (SELECT product_id, avg(quantity::DOUBLE) AS mean, stddev_pop(quantity::DOUBLE) AS deviation FROM g GROUP BY 1 HAVING stddev_pop(quantity::DOUBLE) > 0)\n"
    "SELECT g.product_id, g.sale_ts, g.customer_id, g.quantity, st.mean, st.deviation, (g.quantity::DOUBLE - st.mean) / st.deviation AS z "
    f"FROM g JOIN st USING (product_id) WHERE g.sale_ts >= {AS_OF} - INTERVAL 15 DAY AND (g.quantity::DOUBLE - st.mean) / st.deviation > 3"
)

TUKEY_OUTLIERS_SQL = _BASE[:-1] + ",\n" + (
    "st AS (SELECT product_id, quantile_cont(quantity::DOUBLE, 0.25) AS q1, quantile_cont(quantity::DOUBLE, 0.75) AS q3 "
    "FROM bl GROUP BY 1 HAVING count(*) >= 5),\n"
    "f AS (SELECT product_id, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM st)\n"
    "SELECT r.line_id, r.sale_id, r.product_id, r.sale_ts, r.quantity, f.lower, f.upper, "
    "CASE WHEN r.quantity < f.lower THEN 'low' ELSE 'high' END AS side, "
    "CASE WHEN r.quantity < f.lower THEN f.lower - r.quantity ELSE r.quantity - f.upper END AS distance "
    "FROM recent r JOIN f USING (product_id) WHERE r.quantity >= 5 AND (r.quantity < f.lower OR r.quantity > f.upper)"
)

TRAILING_RATIO_OUTLIERS_SQL = _BASE[:-1] + ",\n" + (
    "tm AS (SELECT r.line_id, r.product_id, r.sale_ts, r.quantity, avg(h.quantity::DOUBLE) AS trailing_mean "
    "FROM recent r JOIN bl h ON h.product_id = r.product_id AND h.sale_ts >= r.sale_ts - INTERVAL 30 DAY AND h.sale_ts < r.sale_ts "
    "GROUP BY ALL)\n"
    "SELECT line_id, product_id, sale_ts, quantity, trailing_mean, "
    "CASE WHEN trailing_mean <> 0 THEN quantity::DOUBLE / trailing_mean END AS ratio FROM tm "
    "WHERE quantity >= 5 AND ((trailing_mean = 0 AND quantity > 0) OR quantity::DOUBLE / nullif(trailing_mean, 0) >= 3)"
)

MAD_OUTLIERS_SQL = _BASE[:-1] + ",\n" + (
    "md AS (SELECT product_id, median(quantity::DOUBLE) AS med FROM bl GROUP BY 1 HAVING count(*) >= 5),\n"
    "mad AS (SELECT b.product_id, median(abs(b.quantity::DOUBLE - md.med)) AS mad FROM bl b JOIN md USING (product_id) GROUP BY 1 HAVING mad > 0)\n"
    "SELECT r.line_id, r.product_id, r.sale_ts, r.quantity, md.med AS median, mad.mad, "
    "0.6745 * (r.quantity::DOUBLE - md.med) / mad.mad AS score FROM recent r JOIN md USING (product_id) JOIN mad USING (product_id) "
    "WHERE abs(0.6745 * (r.quantity::DOUBLE - md.med) / mad.mad) > 0.5"
)
