"""Checks of an extract before analytics run on it.

Each check looks at a table's rows and says how many it examined and how many
failed: rows repeated in full, ids that no row of another table has, and
ledger moves whose balance does not follow from the move before. Failed rows
are written aside with their table and check; the extract stays as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.busy import with_busy_bucket
from shelfwise.operators.sequence import with_next
from shelfwise.session import materialize, publish_root
from shelfwise.sources.lake import write_version
from shelfwise.sources.tables import Extract

TOLERANCE = 0.01
# Table, check, id column, table that must have the id.
REFERENCES = [
    ("sale_orders", "customer", "customer_id", "shoppers"),
    ("order_lines", "sale", "sale_id", "sale_orders"),
    ("order_lines", "product", "product_id", "skus"),
    ("stock_moves", "product", "product_id", "skus"),
    ("purchase_lines", "supplier", "supplier_id", "providers"),
    ("purchase_lines", "product", "product_id", "skus"),
]
PAIR = ("product_id", "store_id")
# Time and number order a pair's moves, the other columns break ties.
MOVE_ORDER = ("movement_ts", "seq", "movement_id", "movement_type", "origin", "purchase_id", "quantity", "balance_after")
# So many unknown ids are sent to every task at most; more are joined by a shuffle.
FEW_IDS = 250_000
REPEATS = ("sale_orders", "order_lines", "stock_moves")


def _distinct_rows(df: DataFrame) -> DataFrame:
    """Each row once, with its count in `_n`. All checks of a table read this one shuffle of its rows."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def _distinct_moves(moves: DataFrame) -> DataFrame:
    """As `_distinct_rows`, with a pair's moves dealt and sorted together, as their balances need them."""
    moves = with_busy_bucket(moves, PAIR, F.to_date("movement_ts"))
    copies = Window.partitionBy(*PAIR, "_bucket", *MOVE_ORDER).orderBy("movement_ts")
    numbered = moves.repartition(*PAIR, "_bucket").withColumns({"_n": F.row_number().over(copies), "_more": F.lead(F.lit(True)).over(copies)})
    return numbered.where(F.col("_more").isNull()).drop("_more")


def _check(name: str, examined: Column, failed: Column, row: Column) -> tuple[str, Column, Column, Column]:
    """A check's name, the rows examined and failed that a distinct row stands for, and the row to set aside."""
    return name, examined.cast("bigint"), F.coalesce(failed.cast("bigint"), F.lit(0)), row


def repeated_rows(row: Column) -> tuple[str, Column, Column, Column]:
    """Rows beyond the first of each group of rows equal in every column."""
    return _check("repeated", F.col("_n"), F.col("_n") - 1, row)


def unknown_ids(spark: SparkSession, x: Extract) -> dict[tuple[str, str], DataFrame]:
    """Per table and check, the ids that the other table lacks. Only distinct ids are shuffled for it, no rows."""
    missing = []
    for table, check, column, other in REFERENCES:
        ids = getattr(x, table).select(column, F.lit(False).alias("_known")).unionAll(getattr(x, other).select(column, F.lit(True)))
        lacking = ids.where(F.col(column).isNotNull()).groupBy(column).agg(F.max("_known").alias("_known")).where(~F.col("_known"))
        missing.append(lacking.select(F.lit(table).alias("table"), F.lit(check).alias("check"), F.col(column).alias("id")))
    missing = materialize(reduce(DataFrame.unionAll, missing))
    counts = {(r["table"], r["check"]): r["count"] for r in missing.groupBy("table", "check").count().collect()}
    ids = {}
    for table, check, column, _ in REFERENCES:
        found = missing.where((F.col("table") == table) & (F.col("check") == check)).select(F.col("id").alias(column), F.lit(True).alias(f"_no_{check}"))
        # Usually few: then the rows need no shuffle to meet them.
        ids[table, check] = F.broadcast(found) if counts.get((table, check), 0) <= FEW_IDS else found
    return ids


def broken_balances(moves: DataFrame) -> tuple[DataFrame, tuple[str, Column, Column, Column]]:
    """Moves whose balance differs from the preceding balance plus or minus their quantity.

    `moves` come from `_distinct_moves`; the move after each is added to them.
    """
    steps = with_next(moves, PAIR, MOVE_ORDER, F.col("_bucket"))
    # Moves without a time have no place before the others.
    follows = F.col("next").isNotNull() & (F.col("movement_ts").isNotNull() | F.col("next.movement_ts").isNull())
    examined = follows & F.col("product_id").isNotNull() & F.col("store_id").isNotNull()
    change = F.when(F.col("next.movement_type") == "E", F.col("next.quantity")).when(F.col("next.movement_type") == "S", -F.col("next.quantity"))
    gap = F.abs(F.col("next.balance_after") - F.col("balance_after") - change)
    return steps, _check("balance", examined, examined & (gap > F.lit(str(TOLERANCE)).cast("decimal(18,3)")), F.struct(*PAIR, "next.*"))


def checked_rows(df: DataFrame, table: str, unknown: dict[tuple[str, str], DataFrame], seen: Observation) -> DataFrame:
    """Failed rows of all checks of a table; how many rows each check examined and failed goes to `seen`."""
    row, checks = F.struct(*df.columns), []
    if table == "stock_moves":
        rows, balance = broken_balances(_distinct_moves(df))
        checks.append(balance)
    else:
        rows = _distinct_rows(df)
    if table in REPEATS:
        checks.append(repeated_rows(row))
    for name, check, column, _ in REFERENCES:
        if name == table:
            rows = rows.join(unknown[table, check], column, "left")
            checks.append(_check(check, F.col(column).isNotNull(), F.col(f"_no_{check}"), row))
    sums = [F.sum(c).alias(f"{check}_{kind}") for check, examined, failed, _ in checks for kind, c in (("checked", examined), ("failed", failed))]
    results = [
        F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), failed.alias("failed"), F.when(failed > 0, F.to_json(r)).alias("row"))
        for check, _, failed, r in checks
    ]
    some = reduce(Column.__or__, [failed > 0 for _, _, failed, _ in checks])
    return rows.observe(seen, *sums).where(some).select(F.inline(F.array(*results))).where("failed > 0")


def extract_audit(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rows examined and failed per table and check; failed rows go to `<target>/audit/rejected`."""
    x = Extract(spark, root)
    names = [(t, "repeated") for t in REPEATS] + [(t, check) for t, check, _, _ in REFERENCES] + [("stock_moves", "balance")]
    unknown = unknown_ids(spark, x)
    # The checks are counted while their failed rows are written, so each runs once.
    seen = {table: Observation() for table, _ in names}
    rejected = [checked_rows(getattr(x, table), table, unknown, o) for table, o in seen.items()]
    write_version(reduce(DataFrame.unionByName, rejected), f"{publish_root(spark, target)}/audit/rejected")
    # A check with nothing to examine still has its row.
    rows = [(t, n, seen[t].get[f"{n}_checked"] or 0, seen[t].get[f"{n}_failed"] or 0) for t, n in names]
    return spark.createDataFrame(rows, "table_name string, check_name string, checked bigint, failed bigint")
