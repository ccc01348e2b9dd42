"""Reference SQL (DuckDB) for the replenishment jobs at their defaults."""

from shelfwise.plans.sql_fragments import AS_OF, COMPLETED, CURRENT_SALES, LINES, with_

DEMAND = with_(
    CURRENT_SALES, COMPLETED, LINES,
    "pl AS (SELECT l.*, c.sale_ts FROM lines l JOIN comp c USING (sale_id) WHERE l.product_id IS NOT NULL)",
    f"dm AS (SELECT product_id, sum(quantity) AS quantity, sum(line_total) AS value, count(DISTINCT sale_id) AS sales, "
    f"sum(quantity) / 12.0 AS monthly_mean FROM pl WHERE sale_ts > {AS_OF} - INTERVAL 364 DAY GROUP BY product_id)",
)

ANNUAL_DEMAND_SQL = DEMAND + "SELECT * FROM dm"

LEDGER = DEMAND[:-1] + ",\n" + (
    f"lm AS (SELECT product_id, balance_after FROM stock_moves WHERE movement_ts <= {AS_OF} "
    "QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY movement_ts DESC, seq DESC) = 1),\n"
    f"lc AS (SELECT product_id, cost, default_supplier_id FROM stock_counts WHERE snapshot_ts <= {AS_OF} "
    "QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY snapshot_ts DESC, store_id DESC) = 1),\n"
    "ls AS (SELECT d.product_id, coalesce(m.balance_after, 0) AS stock, c.cost, c.default_supplier_id "
    "FROM dm d LEFT JOIN lm m USING (product_id) LEFT JOIN lc c USING (product_id))\n"
)

LEDGER_STOCK_SQL = LEDGER + "SELECT * FROM ls"

STOCK_COVERAGE_SUGGESTIONS_SQL = LEDGER[:-1] + ",\n" + (
    "cv AS (SELECT d.product_id, d.quantity AS q, l.stock AS s, "
    "CASE WHEN l.stock <= 0 THEN 0.0 WHEN d.quantity <= 0 THEN NULL ELSE CAST(l.stock * 12 / d.quantity AS DOUBLE) END AS cm "
    "FROM dm d JOIN ls l USING (product_id))\n"
) + (
    "SELECT product_id, cm AS cover_months, cm * 30 AS cover_days, cm * 100 AS cover_pct, "
    + ", ".join(
        f"CASE WHEN q > 0 THEN CAST(ceil(greatest((q * {k} - s * 12) / 12, 0)) AS BIGINT) ELSE 0 END AS suggest_{k}"
        for k in (1, 3, 6)
    )
    + ", CASE WHEN cm IS NULL THEN 'Excess' WHEN cm < 0.3 THEN 'Critical' WHEN cm < 0.5 THEN 'Very low' "
    "WHEN cm < 0.8 THEN 'Low' WHEN cm <= 1 THEN 'Adequate' ELSE 'Excess' END AS criticality, "
    "coalesce(k.lead_days >= 30, false) AS long_lead FROM cv LEFT JOIN skus k USING (product_id)"
)

LAST_PURCHASES_SQL = (
    "WITH d AS (SELECT DISTINCT product_id, purchase_id, purchase_ts, unit_price, quantity, supplier_id "
    f"FROM purchase_lines WHERE purchase_ts <= {AS_OF}),\n"
    "r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY purchase_ts DESC, purchase_id DESC, "
    "unit_price DESC, quantity DESC, supplier_id DESC NULLS LAST) AS rank FROM d)\n"
    "SELECT r.product_id, r.rank, r.unit_price, r.quantity, r.purchase_ts, r.supplier_id, p.name AS supplier_name "
    "FROM r LEFT JOIN providers p USING (supplier_id) WHERE r.rank <= 3"
)

CRITICALITY_COUNTS_SQL = (
    "SELECT v.criticality, count(sc.product_id) AS products, "
    "count(*) FILTER (WHERE sc.long_lead) AS long_lead_products "
    "FROM (VALUES ('Critical'), ('Very low'), ('Low'), ('Adequate'), ('Excess')) v(criticality) "
    f"LEFT JOIN ({STOCK_COVERAGE_SUGGESTIONS_SQL}) sc USING (criticality) GROUP BY v.criticality"
)
