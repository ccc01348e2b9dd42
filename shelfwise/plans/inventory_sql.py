"""Reference SQL (DuckDB) for the inventory jobs at their defaults."""

from shelfwise.plans.sql_fragments import AS_OF, COMPLETED, CURRENT_SALES, LINES, days, with_

LATEST_COUNTS = (
    f"lc AS (SELECT * FROM stock_counts WHERE snapshot_ts <= {AS_OF} "
    "QUALIFY row_number() OVER (PARTITION BY product_id, store_id ORDER BY snapshot_ts DESC, on_hand DESC) = 1)"
)
STOCK = (
    "cs AS (SELECT s.product_id, k.name, c.name AS category, sum(on_hand) AS stock, count(*) AS stores, "
    "max(snapshot_ts) AS latest_snapshot FROM lc s LEFT JOIN skus k USING (product_id) "
    "LEFT JOIN categories c ON c.category_id = k.category_id "
    "WHERE k.name IS NULL OR NOT contains(lower(k.name), 'taxa') GROUP BY ALL)"
)

CURRENT_STOCK_SQL = with_(LATEST_COUNTS, STOCK) + "SELECT * FROM cs"

_TRAILING_COLS = ", ".join(
    f"CAST(trunc(coalesce(sum(l.quantity) FILTER (WHERE c.sale_ts > {AS_OF} - INTERVAL {d} DAY), 0)) AS BIGINT) AS qty_{d}, "
    f"coalesce(sum(l.line_total) FILTER (WHERE c.sale_ts > {AS_OF} - INTERVAL {d} DAY), 0) AS value_{d}"
    for d in (30, 60, 90, 365)
)
TRAILING = with_(
    LATEST_COUNTS, STOCK, CURRENT_SALES, COMPLETED, LINES,
    "pl AS (SELECT l.product_id, l.quantity, l.line_total, c.sale_ts FROM lines l JOIN comp c USING (sale_id) "
    "WHERE l.product_id IS NOT NULL)",
    f"tr AS (SELECT s.product_id, {_TRAILING_COLS.replace('l.quantity', 'p.quantity').replace('l.line_total', 'p.line_total').replace('c.sale_ts', 'p.sale_ts')} "
    "FROM cs s LEFT JOIN pl p USING (product_id) GROUP BY s.product_id)",
)

TRAILING_PRODUCT_SALES_SQL = TRAILING + "SELECT * FROM tr"

PRODUCT_RECENCY_SQL = with_(
    LATEST_COUNTS, STOCK, CURRENT_SALES, LINES,
    f"sl AS (SELECT l.product_id, c.sale_ts FROM lines l JOIN cur c USING (sale_id) WHERE c.sale_ts <= {AS_OF})",
) + (
    f"SELECT s.product_id, max(sl.sale_ts) AS last_sale, {days('max(sl.sale_ts)', AS_OF)} AS days_since, "
    f"coalesce(bool_or(sl.sale_ts < {AS_OF} - INTERVAL 365 DAY), false) AS has_old_sale "
    "FROM cs s LEFT JOIN sl USING (product_id) GROUP BY s.product_id"
)

ABC_CLASSIFICATION_SQL = TRAILING.replace("WITH ", "WITH ", 1)[:-1] + ",\n" + (
    "sold AS (SELECT product_id, value_90, sum(value_90) OVER (ORDER BY value_90 DESC, product_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run, sum(value_90) OVER () AS tot FROM tr WHERE qty_90 > 0)\n"
) + (
    "SELECT t.product_id, t.value_90, 100.0 * s.run / s.tot AS running_share, "
    "CASE WHEN s.run IS NULL THEN 'No sales' WHEN 100 * s.run <= 80 * s.tot THEN 'A' "
    "WHEN 100 * s.run <= 95 * s.tot THEN 'B' ELSE 'C' END AS abc FROM tr t LEFT JOIN sold s USING (product_id)"
)

STOCK_VALUATION_SQL = with_(
    LATEST_COUNTS, STOCK,
    f"lp AS (SELECT product_id, unit_price FROM purchase_lines WHERE purchase_ts <= {AS_OF} "
    "QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY purchase_ts DESC, purchase_id DESC, unit_price DESC) = 1)",
) + (
    "SELECT s.product_id, s.stock, lp.unit_price AS last_price, coalesce(s.stock * lp.unit_price, 0) AS stock_value "
    "FROM cs s LEFT JOIN lp USING (product_id)"
)

STOCK_RECONCILIATION_SQL = with_(
    LATEST_COUNTS,
    f"lm AS (SELECT product_id, store_id, balance_after FROM stock_moves WHERE movement_ts <= {AS_OF} "
    "QUALIFY row_number() OVER (PARTITION BY product_id, store_id ORDER BY movement_ts DESC, seq DESC) = 1)",
) + (
    "SELECT c.product_id, c.store_id, c.on_hand AS counted, coalesce(m.balance_after, 0) AS ledger, "
    "abs(c.on_hand - coalesce(m.balance_after, 0)) AS gap, abs(c.on_hand - coalesce(m.balance_after, 0)) <= 0.01 AS consistent "
    "FROM lc c LEFT JOIN lm m USING (product_id, store_id)"
)

# Days of cover per product from the ABC class, current stock and 90-day units.
_COVER = with_(
    TRAILING[len("WITH "):-1],
    "sold AS (SELECT product_id, sum(value_90) OVER (ORDER BY value_90 DESC, product_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run, sum(value_90) OVER () AS tot FROM tr WHERE qty_90 > 0)",
    "abc AS (SELECT t.product_id, t.qty_90, CASE WHEN s.run IS NULL THEN 'No sales' WHEN 100 * s.run <= 80 * s.tot THEN 'A' "
    "WHEN 100 * s.run <= 95 * s.tot THEN 'B' ELSE 'C' END AS abc FROM tr t LEFT JOIN sold s USING (product_id))",
    "cover AS (SELECT a.product_id, a.abc, CASE WHEN a.abc IN ('A', 'B', 'C') AND cs.stock > 0 AND a.qty_90 > 0 "
    "THEN round(CAST(cs.stock AS DECIMAL(38, 6)) / (a.qty_90 / 90.0), 2) ELSE 0 END AS cover_days "
    "FROM abc a JOIN cs USING (product_id))",
)

DAYS_OF_COVER_SQL = _COVER + "SELECT product_id, abc, CAST(cover_days AS DOUBLE) AS cover_days FROM cover"

COVER_DISTRIBUTION_SQL = _COVER + (
    "SELECT abc, avg(cover_days) AS mean, quantile_cont(CAST(cover_days AS DOUBLE), 0.5) AS median, "
    "CAST(min(cover_days) AS DOUBLE) AS min, CAST(max(cover_days) AS DOUBLE) AS max, "
    "count(*) FILTER (WHERE cover_days > -1 AND cover_days <= 0) AS bin_0, "
    "count(*) FILTER (WHERE cover_days > 0 AND cover_days <= 15) AS bin_15, "
    "count(*) FILTER (WHERE cover_days > 15 AND cover_days <= 30) AS bin_30, "
    "count(*) FILTER (WHERE cover_days > 30 AND cover_days <= 60) AS bin_60, "
    "count(*) FILTER (WHERE cover_days > 60 AND cover_days <= 90) AS bin_90, "
    "count(*) FILTER (WHERE cover_days > 90 AND cover_days <= 180) AS bin_180, "
    "count(*) FILTER (WHERE cover_days > 180) AS bin_over_180 "
    "FROM cover WHERE abc IN ('A', 'B', 'C') GROUP BY abc"
)

STOCK_SIGN_SUMMARY_SQL = with_(
    LATEST_COUNTS, STOCK,
    "signs AS (SELECT * FROM (VALUES ('negative'), ('zero'), ('positive')) v(sign))",
    "per AS (SELECT CASE WHEN stock < 0 THEN 'negative' WHEN stock = 0 THEN 'zero' ELSE 'positive' END AS sign, "
    "count(*) AS products FROM cs GROUP BY 1)",
) + (
    "SELECT s.sign, coalesce(p.products, 0) AS products, "
    "round(100.0 * coalesce(p.products, 0) / nullif((SELECT count(*) FROM cs), 0), 2) AS share "
    "FROM signs s LEFT JOIN per p USING (sign)"
)

BEST_SELLERS_SQL = TRAILING[:-1] + ",\n" + ",\n".join(
    f"w{d} AS (SELECT {d} AS window_days, product_id, qty_{d} AS quantity, value_{d} AS value, "
    f"sum(qty_{d}) OVER () AS window_units, sum(value_{d}) OVER () AS window_value, "
    f"count(*) FILTER (WHERE qty_{d} > 0) OVER () AS window_skus FROM tr)"
    for d in (30, 60, 90, 365)
) + "\n" + " UNION ALL ".join(
    f"(SELECT window_days, CAST(row_number() OVER (ORDER BY quantity DESC, product_id) AS INTEGER) AS rank, "
    f"product_id, quantity, value, window_units, window_value, window_skus FROM w{d} WHERE quantity > 0 "
    f"QUALIFY rank <= 5)"
    for d in (30, 60, 90, 365)
)

PRODUCT_STATUS_SQL = TRAILING[:-1] + ",\n" + (
    f"sl AS (SELECT l.product_id, c.sale_ts FROM lines l JOIN cur c USING (sale_id) WHERE c.sale_ts <= {AS_OF}),\n"
    f"rec AS (SELECT s.product_id, coalesce(bool_or(sl.sale_ts < {AS_OF} - INTERVAL 365 DAY), false) AS has_old_sale "
    "FROM cs s LEFT JOIN sl USING (product_id) GROUP BY s.product_id)\n"
) + (
    "SELECT cs.product_id, CASE WHEN tr.qty_365 <> 0 THEN 'Active' WHEN rec.has_old_sale THEN 'Inactive' "
    "ELSE 'Never sold' END AS status, cs.stock > 0 AS in_stock "
    "FROM cs JOIN tr USING (product_id) JOIN rec USING (product_id)"
)

ABC_SUMMARY_SQL = _COVER + (
    "SELECT a.abc, count(*) AS skus, sum(t.value_90) AS value_90, "
    "round(100.0 * count(*) / (SELECT count(*) FROM abc), 2) AS sku_share, "
    "round(100.0 * sum(t.value_90) / nullif((SELECT sum(value_90) FROM tr), 0), 2) AS value_share, "
    "round(avg(cs.stock), 2) AS mean_stock, "
    "round(sum(cs.stock) / nullif(sum(t.qty_90) / 90.0, 0), 2) AS cover_days "
    "FROM abc a JOIN tr t USING (product_id) JOIN cs USING (product_id) GROUP BY a.abc"
)

RECONCILIATION_SUMMARY_SQL = (
    "SELECT count(*) AS pairs, count(*) FILTER (WHERE consistent) AS consistent_pairs, "
    "count(DISTINCT product_id) AS products, "
    "count(DISTINCT product_id) FILTER (WHERE consistent) AS consistent_products, "
    "count(DISTINCT product_id) - count(DISTINCT product_id) FILTER (WHERE consistent) AS inconsistent_products, "
    "round(100.0 * count(DISTINCT product_id) FILTER (WHERE consistent) / nullif(count(DISTINCT product_id), 0), 2) "
    "AS consistent_share, max(gap) AS largest_gap "
    f"FROM ({STOCK_RECONCILIATION_SQL}) r"
)

STOCKOUT_PERIODS_SQL = f"""WITH m AS (
  SELECT DISTINCT * FROM stock_moves WHERE movement_ts <= {AS_OF}
), b AS (
  SELECT product_id, store_id, movement_ts AS ts, arg_max(balance_after, seq) AS balance FROM m GROUP BY 1, 2, 3
), o AS (
  SELECT b.*, (SELECT min(n.ts) FROM b n WHERE n.product_id = b.product_id AND n.store_id = b.store_id AND n.ts > b.ts AND n.balance > 0) AS end_ts
  FROM b WHERE balance <= 0
)
SELECT product_id, store_id, min(ts) AS start_ts, end_ts,
  (epoch_us(coalesce(end_ts, {AS_OF})) - epoch_us(min(ts))) / 86400000000.0 AS days, min(balance) AS lowest
FROM o GROUP BY product_id, store_id, end_ts"""
