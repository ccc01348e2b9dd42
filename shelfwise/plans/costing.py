"""What goods cost: margins of sale lines, and stock valued by the lots still on hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import DEFAULT_AS_OF
from shelfwise.functions import conform, ts
from shelfwise.operators.asof import with_latest
from shelfwise.operators.busy import busy_days, busy_keys
from shelfwise.operators.latest import latest_per_key
from shelfwise.operators.sales import completed_sales, sale_lines
from shelfwise.operators.sequence import with_sum_before
from shelfwise.plans.inventory import current_stock_of
from shelfwise.sources.tables import Extract

MARGINS_DDL = (
    "line_id bigint, sale_id bigint, product_id bigint, sale_ts timestamp_ntz, quantity decimal(18,3), line_total decimal(18,2), "
    "purchase_price decimal(18,2), cost decimal(38,5), margin decimal(38,5), margin_pct double"
)
FIFO_DDL = (
    "product_id bigint, stock decimal(28,3), lots bigint, covered decimal(28,3), uncovered decimal(28,3), "
    "fifo_value decimal(38,5), oldest_lot_ts timestamp_ntz"
)


def sale_margins(spark: SparkSession, root: str) -> DataFrame:
    """What each sale line earned over the latest purchase price known when it was sold.

    Lines of products not bought by then stay, without price and margin.
    """
    x = Extract(spark, root)
    sales = completed_sales(x.sale_orders, cols=("sale_ts",))
    lines = sale_lines(sales, x.order_lines, ("product_id", "quantity", "line_total"), ("sale_ts",)).where(F.col("product_id").isNotNull())
    # Of several prices at one time the last purchase's counts.
    prices = latest_per_key(x.purchase_lines, ["product_id", "purchase_ts"], ["purchase_id", "unit_price"], ["unit_price"])
    traded = x.order_lines.select("product_id").unionAll(x.purchase_lines.select("product_id")).where(F.col("product_id").isNotNull())
    busy = busy_days(busy_keys(traded, ["product_id"]), x.sale_orders.select(F.to_date("sale_ts")))
    prices = prices.withColumnRenamed("purchase_ts", "sale_ts")
    lines = with_latest(lines, prices, ["product_id"], "sale_ts", "unit_price", "purchase_price", busy=busy)
    cost = (F.col("quantity") * F.col("purchase_price")).cast("decimal(38,5)")
    lines = lines.withColumn("cost", cost).withColumn("margin", F.col("line_total") - F.col("cost"))
    # Rounded as a decimal: a half is exact there.
    share = F.try_divide((F.col("margin") * 100).cast("decimal(30,5)"), F.col("line_total").cast("decimal(18,2)"))
    return conform(lines.withColumn("margin_pct", F.round(share, 2)), MARGINS_DDL)


def fifo_stock_value(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each product's stock valued by the purchase lots still on hand when the oldest goods are sold first.

    What is in stock then comes from the latest lots. Lots are summed from
    the latest backwards, month by month, so that a product with very many
    purchases does not meet in one task.
    """
    x = Extract(spark, root)
    cut = ts(as_of)
    stock = current_stock_of(x.stock_counts, x.skus, x.categories, cut).select("product_id", "stock")
    lots = x.purchase_lines.where((F.col("purchase_ts") <= cut) & (F.col("quantity") > 0)).join(stock.where("stock > 0"), "product_id")
    newest_first = [F.desc(c) for c in ("purchase_ts", "purchase_id", "unit_price", "quantity")]
    month = -(12 * F.year("purchase_ts") + F.month("purchase_ts"))
    lots = with_sum_before(lots, ["product_id"], newest_first, month, F.col("quantity"), "newer")
    used = F.least(F.col("quantity"), F.col("stock") - F.col("newer"))
    used = lots.withColumn("used", used).where("used > 0").groupBy("product_id").agg(
        F.count("*").alias("lots"), F.sum("used").alias("covered"),
        F.sum((F.col("used").cast("decimal(20,3)") * F.col("unit_price")).cast("decimal(38,5)")).alias("fifo_value"),
        F.min("purchase_ts").alias("oldest_lot_ts"),
    )
    zero = {c: F.coalesce(c, F.lit(0)) for c in ("lots", "covered", "fifo_value")}
    out = stock.join(used, "product_id", "left").withColumns(zero)
    return conform(out.withColumn("uncovered", F.greatest("stock", F.lit(0)) - F.col("covered")), FIFO_DDL)
