"""Reference SQL (DuckDB) for the return-forecast jobs at their defaults."""

from shelfwise.plans.sql_fragments import COMPLETED, CURRENT_SALES, days, with_

PURCHASE_CADENCE_SQL = with_(
    CURRENT_SALES, COMPLETED,
    "cs AS (SELECT * FROM comp WHERE customer_id IS NOT NULL AND customer_id IN "
    "(SELECT customer_id FROM comp WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 6))",
    f"g AS (SELECT customer_id, sale_ts, {days('sale_ts', 'lead(sale_ts) OVER (PARTITION BY customer_id ORDER BY sale_ts, sale_id)')} AS gap FROM cs)",
    f"st AS (SELECT customer_id, count(*) AS orders, avg(gap) AS mean_gap, median(gap)::DOUBLE AS median_gap, stddev_samp(gap) AS std_gap, "
    f"{days('min(sale_ts)', 'max(sale_ts)')} AS span, count(DISTINCT CASE WHEN isodow(sale_ts) <= 5 THEN isodow(sale_ts) END) AS weekdays, "
    "count(*) FILTER (WHERE day(sale_ts) <= 15) AS h1 FROM g GROUP BY 1)",
    "st2 AS (SELECT *, 7.0 * orders / nullif(span, 0) AS per_week FROM st)",
) + """SELECT customer_id, orders, mean_gap, median_gap, std_gap, span, per_week, weekdays,
  CASE WHEN span < 30 THEN 'insufficient history'
       WHEN per_week >= 4 AND weekdays >= 4 THEN 'daily'
       WHEN per_week >= 3 THEN '3x weekly' WHEN per_week >= 2 THEN '2x weekly' WHEN per_week >= 0.8 THEN 'weekly'
       WHEN mean_gap <= 20 THEN '2x fortnightly'
       WHEN mean_gap <= 35 THEN CASE WHEN std_gap <= 7 THEN 'fortnightly' ELSE 'monthly' END
       WHEN mean_gap <= 75 THEN 'every 2 months' WHEN mean_gap <= 105 THEN 'every 3 months'
       WHEN mean_gap <= 135 THEN 'every 4 months' WHEN mean_gap <= 165 THEN 'every 5 months'
       WHEN mean_gap <= 195 THEN 'every 6 months'
       ELSE 'every ' || CAST(round_even(mean_gap / 30, 0) AS INTEGER) || ' months' END AS cadence,
  CASE WHEN std_gap < 0.2 * mean_gap THEN 'very regular' WHEN std_gap < 0.4 * mean_gap THEN 'regular' ELSE 'irregular' END AS regularity,
  CASE WHEN abs(h1 - (orders - h1)) > 0.3 * orders THEN CASE WHEN h1 > orders - h1 THEN 'first' ELSE 'second' END END AS preferred_half
FROM st2"""

# Every slot of each frequent customer, the latest 12 of them, and the halves with a sale.
HALF_MONTH_PROBABILITY_SQL = with_(
    CURRENT_SALES, COMPLETED,
    "cs AS (SELECT customer_id, CAST(sale_ts AS DATE) AS d FROM comp WHERE customer_id IS NOT NULL)",
    "span AS (SELECT customer_id, min(d) AS lo, max(d) AS hi FROM cs GROUP BY 1 HAVING count(*) >= 6)",
    "slot AS (SELECT customer_id, CAST(m AS DATE) AS m, h FROM span, "
    "unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) t(m), (VALUES (1), (2)) v(h) WHERE m >= lo)",
    "held AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', d) AS DATE) AS m, CASE WHEN day(d) <= 15 THEN 1 ELSE 2 END AS h, 1 AS hit FROM cs)",
    "marked AS (SELECT s.*, coalesce(hit, 0) AS hit, count(*) OVER (PARTITION BY customer_id) AS slots, "
    "row_number() OVER (PARTITION BY customer_id ORDER BY s.m DESC, s.h DESC) AS r FROM slot s LEFT JOIN held USING (customer_id, m, h))",
    "p AS (SELECT customer_id, any_value(slots) AS slots, avg(hit) FILTER (WHERE h = 1) AS p_first, avg(hit) FILTER (WHERE h = 2) AS p_second, "
    "max(m) AS last_slot_month FROM marked WHERE r <= 12 AND slots >= 6 GROUP BY 1)",
) + "SELECT customer_id, slots, p_first, p_second, greatest(p_first, p_second) AS regularity, last_slot_month FROM p"
