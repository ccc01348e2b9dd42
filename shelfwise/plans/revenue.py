"""Revenue reports over completed sales.

Line revenue (by product and service lines) and header revenue (the sale
total) are aggregated separately by year and joined on the year, which is
a tiny table, so growth and ticket windows run over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import DEFAULT_AS_OF
from shelfwise.functions import conform, half_up, month_start, pct, ts
from shelfwise.operators.sales import completed_sales, is_completed, sale_lines
from shelfwise.session import publish_root
from shelfwise.sources.lake import replace_table
from shelfwise.sources.tables import Extract

ANNUAL_DDL = (
    "year int, product_revenue decimal(28,2), service_revenue decimal(28,2), line_revenue decimal(28,2), "
    "product_lines bigint, service_lines bigint, product_share double, service_share double, "
    "growth_product double, growth_service double, growth_total double, sales bigint, ticket double, "
    "growth_ticket double, header_revenue decimal(28,2), registered_revenue decimal(28,2), "
    "other_revenue decimal(28,2), registered_share double, line_minus_header decimal(28,2)"
)


def _growth(col: str, w) -> Column:
    prev = F.lag(F.col(col)).over(w)
    return half_up(F.try_divide((F.col(col) - prev).cast("double") * 100.0, prev.cast("double")))


def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def annual_report(sales: DataFrame, lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """RV1-RV5: yearly line and header revenue, shares, growth and ticket."""
    zero = F.lit(0).cast("decimal(18,2)")
    line_year = lines.groupBy(F.year("sale_ts").alias("year")).agg(
        F.sum(F.when(F.col("item_type") == "P", F.col("line_total")).otherwise(zero)).alias("product_revenue"),
        F.sum(F.when(F.col("item_type") == "S", F.col("line_total")).otherwise(zero)).alias("service_revenue"),
        F.sum("line_total").alias("line_revenue"),
        F.count_if(F.col("item_type") == "P").alias("product_lines"),
        F.count_if(F.col("item_type") == "S").alias("service_lines"),
    )
    kinds = shoppers.select("customer_id", "person_type")
    header_year = (
        sales.join(kinds, "customer_id", "left")
        .groupBy(F.year("sale_ts").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("total").alias("header_revenue"),
            F.sum(F.when(F.col("person_type").isin("F", "J"), F.col("total")).otherwise(zero)).alias("registered_revenue"),
        )
    )
    by_year = header_year.join(line_year, "year", "left").select(
        "year",
        _zero_if_null("product_revenue").alias("product_revenue"),
        _zero_if_null("service_revenue").alias("service_revenue"),
        _zero_if_null("line_revenue").alias("line_revenue"),
        _zero_if_null("product_lines").alias("product_lines"),
        _zero_if_null("service_lines").alias("service_lines"),
        "sales", "header_revenue", "registered_revenue",
    )
    w = Window.orderBy("year")
    by_year = by_year.withColumn("_ticket", F.col("line_revenue").cast("double") / F.col("sales"))
    return by_year.select(
        "year", "product_revenue", "service_revenue", "line_revenue", "product_lines", "service_lines",
        pct("product_revenue", "line_revenue").alias("product_share"),
        pct("service_revenue", "line_revenue").alias("service_share"),
        _growth("product_revenue", w).alias("growth_product"),
        _growth("service_revenue", w).alias("growth_service"),
        _growth("line_revenue", w).alias("growth_total"),
        "sales",
        half_up("_ticket").alias("ticket"),
        _growth("_ticket", w).alias("growth_ticket"),
        "header_revenue", "registered_revenue",
        (F.col("header_revenue") - F.col("registered_revenue")).alias("other_revenue"),
        pct("registered_revenue", "header_revenue").alias("registered_share"),
        (F.col("line_revenue") - F.col("header_revenue")).alias("line_minus_header"),
    )


def annual_revenue(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Yearly revenue report, published to the annual revenue table."""
    x = Extract(spark, root)
    sales = completed_sales(x.sale_orders, ts(as_of), cols=("customer_id", "sale_ts", "total"))
    lines = sale_lines(sales, x.order_lines, ("line_total", "item_type"), ("sale_ts",))
    out = conform(annual_report(sales, lines, x.shoppers), ANNUAL_DDL)
    published = replace_table(out, f"{publish_root(spark, target)}/analytics/annual_revenue")
    return conform(published, ANNUAL_DDL).orderBy("year")


MONTHLY_DDL = "year int, month int, store_id bigint, store_name string, revenue decimal(28,2), sales bigint"


def monthly_store_revenue(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Header revenue by year, month and store, published."""
    x = Extract(spark, root)
    sales = completed_sales(x.sale_orders, ts(as_of), cols=("store_id", "sale_ts", "total"))
    agg = sales.groupBy(
        F.year("sale_ts").alias("year"), F.month("sale_ts").alias("month"), "store_id"
    ).agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("sales"))
    shops = x.shops.select("store_id", F.col("name").alias("store_name"))
    out = conform(agg.join(shops, "store_id", "left"), MONTHLY_DDL)
    published = replace_table(out, f"{publish_root(spark, target)}/analytics/monthly_revenue")
    return conform(published, MONTHLY_DDL)


DAILY_DDL = "day date, store_id bigint, store_name string, month_label string, revenue decimal(28,2), sales bigint"


def daily_store_revenue(
    spark: SparkSession, root: str, as_of="2025-06-30 23:59:59", months: int = 4, target: str | None = None
) -> DataFrame:
    """Daily header revenue per store, this and the three previous months, published."""
    x = Extract(spark, root)
    cut = ts(as_of)
    start = F.add_months(F.trunc(cut.cast("date"), "month"), -(months - 1)).cast("timestamp_ntz")
    sales = completed_sales(x.sale_orders, cut, cols=("store_id", "sale_ts", "total")).where(F.col("sale_ts") >= start)
    agg = sales.groupBy(F.to_date("sale_ts").alias("day"), "store_id").agg(
        F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("sales")
    )
    shops = x.shops.select("store_id", F.col("name").alias("store_name"))
    out = agg.join(shops, "store_id", "left").withColumn("month_label", F.date_format("day", "MM/yyyy"))
    published = replace_table(conform(out, DAILY_DDL), f"{publish_root(spark, target)}/analytics/daily_revenue")
    return conform(published, DAILY_DDL)


def header_line_mismatch(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed sales whose header total differs from the sum of their lines."""
    x = Extract(spark, root)
    sales = completed_sales(x.sale_orders, ts(as_of), cols=("total",))
    lines = sale_lines(sales.select("sale_id"), x.order_lines, ("line_total",))
    per_sale = lines.groupBy("sale_id").agg(F.sum("line_total").alias("lines_total"))
    out = (
        sales.join(per_sale, "sale_id", "left")
        .withColumn("lines_total", F.coalesce("lines_total", F.lit(0).cast("decimal(28,2)")))
        .where(F.col("lines_total") != F.col("total"))
        .withColumn("difference", F.col("lines_total") - F.col("total"))
    )
    return conform(out, "sale_id bigint, total decimal(18,2), lines_total decimal(28,2), difference decimal(29,2)")


def revenue_as_known(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each month's revenue as it stood at every later month start, and what changed since the one before.

    Each version of a sale adds its total at the first month start after it
    was extracted, and takes it back at the first one after its successor
    was. Running sums of these changes give every figure from one pass.
    """
    cut = ts(as_of)
    rows = Extract(spark, root).sale_orders.select("sale_id", "loaded_ts", "sale_ts", "total", "sale_type", "status").distinct()
    replaced = F.lead("loaded_ts").over(Window.partitionBy("sale_id").orderBy("loaded_ts"))
    known = lambda t: F.add_months(month_start(t), 1)
    versions = rows.withColumn("replaced_ts", replaced).where(is_completed()).select(month_start("sale_ts").alias("month"), "total", F.inline(F.array(
        F.struct(known("loaded_ts").alias("known_at"), F.lit(1).alias("sales")),
        F.struct(known(F.col("replaced_ts")).alias("known_at"), F.lit(-1).alias("sales")),
    ))).where(F.col("known_at").isNotNull())
    # A version loaded exactly at a month start is known from the next one on.
    changes = versions.groupBy("month", "known_at").agg(F.sum("sales").alias("sales"), F.sum(F.col("sales") * F.col("total")).alias("revenue"))

    months = rows.where(F.col("sale_ts") < cut).select(month_start("sale_ts").alias("month")).distinct()
    later = F.sequence(F.add_months("month", 1), month_start(cut), F.expr("interval 1 month"))
    months = months.where(F.add_months("month", 1) <= month_start(cut)).select("month", F.explode(later).alias("known_at"), F.lit(True).alias("listed"))
    so_far = Window.partitionBy("month").orderBy("known_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    figures = months.join(changes, ["month", "known_at"], "full").select(
        "month", "known_at", "listed", F.sum(_zero_if_null("sales")).over(so_far).alias("sales"), F.sum(_zero_if_null("revenue")).over(so_far).alias("revenue")
    ).where("listed")
    change = F.col("revenue") - F.lag("revenue").over(Window.partitionBy("month").orderBy("known_at"))
    return conform(figures.withColumn("change", change), "month date, known_at date, sales bigint, revenue decimal(28,2), change decimal(28,2)")


REACH_BITS = 14  # of the sketches: errors of about 0.8 %


def customer_reach(spark: SparkSession, root: str) -> DataFrame:
    """Different customers and their spending by store, category and month, with all subtotals.

    Customers are counted by sketches that merge: one for each combination,
    from which every subtotal follows, so the lines are read and shuffled once.
    """
    x = Extract(spark, root)
    sales = completed_sales(x.sale_orders, cols=("customer_id", "store_id", "sale_ts"), with_customer=True)
    lines = sale_lines(sales, x.order_lines, ("product_id", "line_total"), ("customer_id", "store_id", "sale_ts")).where(F.col("product_id").isNotNull())
    lines = lines.join(x.skus.select("product_id", "category_id"), "product_id", "left")
    by = ["store_id", "category_id", "month"]
    cells = lines.groupBy("store_id", "category_id", month_start("sale_ts").alias("month")).agg(
        F.hll_sketch_agg("customer_id", REACH_BITS).alias("who"), F.sum("line_total").alias("value")
    )
    out = cells.cube(*by).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c.removesuffix('_id')}") for c in by],
        F.hll_sketch_estimate(F.hll_union_agg("who")).alias("customers"), F.sum("value").alias("value"),
    )
    return conform(out, (
        "by_store boolean, by_category boolean, by_month boolean, store_id bigint, category_id bigint, month date, "
        "customers double, value decimal(28,2)"
    ))
