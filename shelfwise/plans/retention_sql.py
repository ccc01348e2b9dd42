"""Reference SQL (DuckDB) for the retention jobs at their defaults."""

from shelfwise.plans.sql_fragments import COMPLETED, CURRENT_SALES, with_


def _recurrence(grain: str) -> str:
    return with_(
        CURRENT_SALES, COMPLETED,
        f"act AS (SELECT DISTINCT customer_id, CAST(date_trunc('{grain}', sale_ts) AS DATE) AS period "
        "FROM comp WHERE customer_id IS NOT NULL)",
        "per AS (SELECT period, row_number() OVER (ORDER BY period) AS idx FROM (SELECT DISTINCT period FROM act))",
        "t AS (SELECT a.customer_id, p.idx, p.period FROM act a JOIN per p USING (period))",
        "tot AS (SELECT idx, period, count(*) AS total FROM t GROUP BY idx, period)",
        "ret AS (SELECT c.idx, count(*) AS back FROM t c JOIN t p ON c.customer_id = p.customer_id AND p.idx = c.idx - 1 GROUP BY c.idx)",
        "rec AS (SELECT c.period, c.total, coalesce(r.back, 0) AS back, p.total AS previous_total "
        "FROM tot c JOIN tot p ON p.idx = c.idx - 1 LEFT JOIN ret r ON r.idx = c.idx)",
    )


MONTHLY_RETENTION_SQL = _recurrence("month") + (
    "SELECT period AS month, back AS retained, previous_total AS previous_customers, "
    "round(100.0 * back / previous_total, 2) AS retention_rate FROM rec"
)

QUARTERLY_RECURRENCE_SQL = _recurrence("quarter") + (
    "SELECT year(period) AS year, quarter(period) AS quarter, total, back AS \"returning\", total - back AS new, "
    "round(100.0 * back / previous_total, 2) AS recurrence_rate FROM rec"
)

ANNUAL_RECURRENCE_SQL = _recurrence("year") + (
    "SELECT year(period) AS year, total, back AS \"returning\", total - back AS new, "
    "round(100.0 * back / previous_total, 2) AS recurrence_rate, "
    "round(100.0 * (total - back) / total, 2) AS new_pct, round(100.0 * back / total, 2) AS returning_pct FROM rec"
)

COHORT_RETENTION_SQL = with_(
    CURRENT_SALES, COMPLETED,
    "yrs AS (SELECT DISTINCT customer_id, year(sale_ts) AS year FROM comp WHERE customer_id IS NOT NULL)",
    "coh AS (SELECT customer_id, min(year) AS cohort FROM yrs GROUP BY customer_id)",
    "size AS (SELECT cohort, count(*) AS cohort_size FROM coh GROUP BY cohort)",
) + (
    "SELECT c.cohort, y.year - c.cohort AS years_since, count(*) AS customers, s.cohort_size, "
    "count(*) / s.cohort_size AS rate FROM yrs y JOIN coh c USING (customer_id) JOIN size s USING (cohort) "
    "GROUP BY c.cohort, y.year - c.cohort, s.cohort_size"
)

RETENTION_SUMMARY_SQL = (
    'SELECT g.grain, round(avg(s.rate), 2) AS mean_rate, min(s.rate) AS min_rate, max(s.rate) AS max_rate, '
    'round(avg(s.new), 2) AS mean_new, round(avg(s."returning"), 2) AS mean_returning '
    "FROM (VALUES ('month'), ('quarter'), ('year')) g(grain) LEFT JOIN ("
    "SELECT 'month' AS grain, retention_rate AS rate, CAST(NULL AS DOUBLE) AS new, "
    'CAST(retained AS DOUBLE) AS "returning" '
    f"FROM ({MONTHLY_RETENTION_SQL}) m "
    "UNION ALL SELECT 'quarter', recurrence_rate, CAST(new AS DOUBLE), CAST(\"returning\" AS DOUBLE) "
    f"FROM ({QUARTERLY_RECURRENCE_SQL}) q "
    "UNION ALL SELECT 'year', recurrence_rate, CAST(new AS DOUBLE), CAST(\"returning\" AS DOUBLE) "
    f"FROM ({ANNUAL_RECURRENCE_SQL}) y"
    ") s USING (grain) GROUP BY g.grain"
)
