"""Reference SQL (DuckDB) for the segmentation jobs at their defaults."""

from shelfwise.plans.sql_fragments import AS_OF, COMPLETED, CURRENT_SALES, days, with_

_RFMA = (
    "rfma AS (SELECT customer_id, "
    f"{days('max(sale_ts)', AS_OF)} AS recency, count(*) AS frequency, sum(total) AS monetary, "
    f"{days('min(sale_ts)', AS_OF)} AS age FROM comp WHERE customer_id IS NOT NULL GROUP BY customer_id)"
)

CUSTOMER_RFMA_SQL = with_(CURRENT_SALES, COMPLETED, _RFMA) + "SELECT * FROM rfma"

_EDGES = (
    "edges AS (SELECT {by_sel} list_sort(list_distinct(list_transform("
    "quantile_cont(CAST(monetary AS DOUBLE), [0,0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9,1.0]), lambda e: round(e, 6)))) AS me "
    "FROM base {group})"
)

_SEGMENT = """CASE
  WHEN recency <= 30 AND age <= 30 THEN 'New'
  WHEN recency <= 180 AND frequency >= 7 AND ms = 10 THEN 'Champion'
  WHEN recency <= 180 AND age >= 730 AND frequency >= 4 AND ms <= 8 THEN 'Loyal low'
  WHEN recency <= 180 AND age >= 730 AND frequency >= 4 AND ms > 8 THEN 'Loyal high'
  WHEN recency <= 180 AND frequency >= 1 AND ms > 6 THEN 'Recent high'
  WHEN recency <= 180 AND frequency >= 1 AND ms <= 6 THEN 'Recent low'
  WHEN recency > 180 AND recency <= 360 THEN 'Lapsed'
  WHEN recency > 360 THEN 'Inactive'
  ELSE 'Unclassified' END"""


CUSTOMER_SEGMENTS_SQL = (
    with_(
        CURRENT_SALES, COMPLETED, _RFMA,
        "base AS (SELECT * FROM rfma)",
        _EDGES.format(by_sel="", group=""),
        "scored AS (SELECT b.*, greatest(1, len(list_filter(me, lambda e: e < CAST(monetary AS DOUBLE)))) AS ms "
        "FROM base b, edges)",
    )
    + f"SELECT customer_id, recency, frequency, monetary, age, ms AS monetary_score, {_SEGMENT} AS segment FROM scored"
)

CUSTOMER_SEGMENTS_BY_PERSON_TYPE_SQL = (
    with_(
        CURRENT_SALES, COMPLETED, _RFMA,
        "base AS (SELECT r.*, s.person_type FROM rfma r JOIN shoppers s USING (customer_id) WHERE s.person_type IN ('F','J'))",
        _EDGES.format(by_sel="person_type,", group="GROUP BY person_type"),
        "scored AS (SELECT b.*, greatest(1, len(list_filter(me, lambda e: e < CAST(monetary AS DOUBLE)))) AS ms "
        "FROM base b JOIN edges USING (person_type))",
    )
    + f"SELECT customer_id, person_type, recency, frequency, monetary, age, ms AS monetary_score, {_SEGMENT} AS segment FROM scored"
)

SEGMENT_PROFILE_SQL = (
    "WITH seg AS (" + CUSTOMER_SEGMENTS_BY_PERSON_TYPE_SQL + ")\n"
    "SELECT segment, count(*) AS customers, round(avg(recency), 2) AS mean_recency, "
    "round(avg(frequency), 2) AS mean_frequency, round(avg(CAST(monetary AS DOUBLE)), 2) AS mean_monetary, "
    "round(avg(age), 2) AS mean_age FROM seg GROUP BY segment"
)

SEGMENT_CATALOG_SQL = (
    "WITH seg AS (" + CUSTOMER_SEGMENTS_BY_PERSON_TYPE_SQL + ")\n"
    "SELECT count(DISTINCT segment) AS segments, list_sort(list_distinct(list(segment))) AS names FROM seg"
)


def _decile_edges(metric: str, alias: str) -> str:
    return (
        f"list_sort(list_distinct(list_transform(quantile_cont(CAST({metric} AS DOUBLE), "
        f"[0,0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9,1.0]), lambda e: round(e, 6)))) AS {alias}"
    )


def _bin(metric: str, edges: str) -> str:
    return f"greatest(1, len(list_filter({edges}, lambda e: e < CAST({metric} AS DOUBLE))))"


def _range(bin_expr: str, edges: str) -> str:
    low = f"{edges}[{bin_expr}]"
    high = f"coalesce({edges}[{bin_expr} + 1], {low})"
    return f"printf('%.1f-%.1f', round({low}, 1), round({high}, 1))"


RFMA_SCORES_SQL = (
    with_(
        CURRENT_SALES, COMPLETED, _RFMA,
        "edges AS (SELECT " + ", ".join(
            [_decile_edges("recency", "re"), _decile_edges("frequency", "fe"), _decile_edges("monetary", "me")]
        ) + " FROM rfma)",
        "binned AS (SELECT customer_id, re, fe, me, "
        f"{_bin('recency', 're')} AS rb, {_bin('frequency', 'fe')} AS fb, {_bin('monetary', 'me')} AS mb FROM rfma, edges)",
    )
    + "SELECT customer_id, CAST(greatest(1, len(re) - rb) AS INTEGER) AS recency_score, "
    "CAST(fb AS INTEGER) AS frequency_score, CAST(mb AS INTEGER) AS monetary_score, "
    f"{_range('rb', 're')} AS recency_range, {_range('fb', 'fe')} AS frequency_range, {_range('mb', 'me')} AS monetary_range "
    "FROM binned"
)

RFMA_CHECKS_SQL = (
    with_(
        CURRENT_SALES, COMPLETED, _RFMA,
        "long AS (" + " UNION ALL ".join(
            f"SELECT '{m}' AS metric, CAST({m} AS DOUBLE) AS v FROM rfma" for m in ("recency", "frequency", "monetary", "age")
        ) + ")",
        "bad AS (SELECT count(*) FILTER (WHERE age < recency) AS bad_rows FROM rfma)",
    )
    + "SELECT metric, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, "
    "quantile_cont(v, 0.75) AS q75, max(v) AS max, avg(v) AS mean, (SELECT bad_rows FROM bad) AS bad_rows "
    "FROM long GROUP BY metric"
)


def _segment_under(loyal: int, champion: int, often: int, low: int, lapsed: int, inactive: int) -> str:
    """The segment rules with one profile's limits."""
    return f"""CASE
  WHEN recency <= 30 AND age <= 30 THEN 'New'
  WHEN recency <= 180 AND frequency >= {champion} AND ms = 10 THEN 'Champion'
  WHEN recency <= {loyal} AND age >= 730 AND frequency >= {often} THEN CASE WHEN ms <= {low} THEN 'Loyal low' ELSE 'Loyal high' END
  WHEN recency <= {loyal} THEN CASE WHEN ms > 6 THEN 'Recent high' ELSE 'Recent low' END
  WHEN recency <= {inactive} AND recency > {lapsed} THEN 'Lapsed'
  WHEN recency > {inactive} THEN 'Inactive' ELSE 'Unclassified' END"""


_TOGETHER = "WITH s AS (SELECT customer_id, recency, frequency, age, monetary_score AS ms FROM (" + CUSTOMER_SEGMENTS_SQL + "))\n"
_BY_TYPE = "WITH s AS (SELECT customer_id, recency, frequency, age, monetary_score AS ms FROM (" + CUSTOMER_SEGMENTS_BY_PERSON_TYPE_SQL + "))\n"

TENANT_SEGMENTS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({scores}SELECT '{name}' AS profile, customer_id, ms AS monetary_score, {_segment_under(*limits)} AS segment FROM s)"
    for name, scores, limits in (
        ("A", _TOGETHER, (180, 34, 4, 8, 180, 730)),
        ("B", _BY_TYPE, (365, 3, 3, 7, 365, 730)),
        ("C", _BY_TYPE, (180, 7, 4, 8, 180, 360)),
    )
)

SEGMENT_MIGRATION_SQL = (
    with_(
        CURRENT_SALES, COMPLETED,
        f"runs AS (SELECT k, {AS_OF} - to_months(12 - CAST(k AS INTEGER)) AS run_at FROM range(13) t(k))",
        f"base AS (SELECT k, run_at, customer_id, s.person_type, {days('max(sale_ts)', 'run_at')} AS recency, count(*) AS frequency, "
        f"sum(total) AS monetary, {days('min(sale_ts)', 'run_at')} AS age FROM comp JOIN runs ON sale_ts <= run_at "
        "JOIN shoppers s USING (customer_id) WHERE s.person_type IN ('F','J') GROUP BY k, run_at, customer_id, s.person_type)",
        _EDGES.format(by_sel="k, person_type,", group="GROUP BY k, person_type"),
        "scored AS (SELECT b.*, greatest(1, len(list_filter(me, lambda e: e < CAST(monetary AS DOUBLE)))) AS ms "
        "FROM base b JOIN edges USING (k, person_type))",
        f"seg AS (SELECT *, {_SEGMENT} AS segment FROM scored)",
    )
    + "SELECT CAST(n.run_at AS DATE) AS month, coalesce(o.segment, 'Absent') AS from_segment, n.segment AS to_segment, "
    "count(*) AS customers, sum(n.monetary) AS monetary FROM seg n LEFT JOIN seg o ON o.customer_id = n.customer_id AND o.k = n.k - 1 "
    "WHERE n.k > 0 GROUP BY ALL"
)
