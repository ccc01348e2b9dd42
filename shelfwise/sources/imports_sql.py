"""Reference SQL (DuckDB) for the import-log jobs."""

PENDING_IMPORTS_SQL = (
    "SELECT tenant, count(*) FILTER (WHERE processed_ts IS NULL) AS pending, "
    "count(*) FILTER (WHERE processed_ts IS NULL) > 0 AS run_needed FROM import_runs GROUP BY tenant"
)
