"""The sale views every analysis starts from.

`sale_orders` holds every extracted version of a sale; the current state is
the version with the greatest `loaded_ts`. `order_lines` may repeat a line
(same `line_id`, identical row). These helpers resolve both once, lazily.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.latest import latest_per_key

SALE_COLS = ("customer_id", "store_id", "seller_id", "sale_ts", "total", "sale_type", "status")
LINE_COLS = ("line_id", "product_id", "quantity", "line_total", "item_type")
LINES_PER_TASK = 250_000


def current_sales(sale_orders: DataFrame, cols: Sequence[str] = SALE_COLS) -> DataFrame:
    """One row per sale_id: its most recently extracted version.

    Versions equal in (sale_id, loaded_ts) are copies, so `loaded_ts` alone
    orders them. Only `cols` travel through the shuffle.
    """
    keep = [c for c in cols if c != "sale_id"]
    return latest_per_key(sale_orders, ["sale_id"], ["loaded_ts"], keep)


def is_completed() -> Column:
    return (F.col("sale_type") == "ORDER") & (F.col("status") == "COMPLETED")


def completed_sales(
    sale_orders: DataFrame,
    as_of: Column | None = None,
    *,
    cols: Sequence[str] = SALE_COLS,
    strict: bool = False,
    with_customer: bool = False,
) -> DataFrame:
    """Current versions that are completed orders, with sale_ts <= as_of.

    `strict` uses sale_ts < as_of instead; `with_customer` drops anonymous
    sales. The filters apply after the version is resolved, because the
    latest version decides type, status and time.
    """
    need = list(dict.fromkeys([*cols, "sale_type", "status", "sale_ts"]))
    sales = current_sales(sale_orders, need).where(is_completed())
    if as_of is not None:
        sales = sales.where(F.col("sale_ts") < as_of if strict else F.col("sale_ts") <= as_of)
    if with_customer:
        sales = sales.where(F.col("customer_id").isNotNull())
    return sales


def sale_lines(
    sales: DataFrame,
    order_lines: DataFrame,
    line_cols: Sequence[str] = LINE_COLS,
    sale_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Lines of the given sales, one row per line_id.

    Lines are joined on sale_id first and de-duplicated after: the join's
    hash partitioning on sale_id already clusters every copy of a line, so
    the de-duplication adds no shuffle. Lines of unknown sales drop out.

    A task keeps its lines in memory to compare them, so a large table is
    dealt to as many tasks as it needs, whatever the session's setting.
    """
    cols = list(dict.fromkeys(["sale_id", "line_id", *line_cols]))
    sale_side = sales if sale_cols is None else sales.select("sale_id", *[c for c in sale_cols if c != "sale_id"])
    lines = order_lines.select(*cols)
    tasks = order_lines.count() // LINES_PER_TASK
    if tasks > 1:
        lines, sale_side = lines.repartition(tasks, "sale_id"), sale_side.repartition(tasks, "sale_id")
    return lines.join(sale_side, "sale_id").distinct()
