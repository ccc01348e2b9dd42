"""Shared DuckDB SQL fragments for the reference queries beside each job.

Each `*_sql.py` module states, in plain SQL over the extract's tables
(registered as views under their names), what a job returns at its default
parameters; the test suite runs both and compares.
"""

AS_OF = "TIMESTAMP '2025-07-01 00:00:00'"

# Current version of every sale, and the completed ones up to as_of.
CURRENT_SALES = (
    "cur AS (SELECT * FROM sale_orders "
    "QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_ts DESC) = 1)"
)
COMPLETED = f"comp AS (SELECT * FROM cur WHERE sale_type = 'ORDER' AND status = 'COMPLETED' AND sale_ts <= {AS_OF})"
COMPLETED_STRICT = f"comp AS (SELECT * FROM cur WHERE sale_type = 'ORDER' AND status = 'COMPLETED' AND sale_ts < {AS_OF})"
COMPLETED_ANY = "comp AS (SELECT * FROM cur WHERE sale_type = 'ORDER' AND status = 'COMPLETED')"
LINES = "lines AS (SELECT DISTINCT * FROM order_lines)"


def days(a: str, b: str) -> str:
    """Whole elapsed days from a to b."""
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS INTEGER)"


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
