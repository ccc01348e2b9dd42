"""Everyday business questions, one parameterised job each.

Sales questions run over completed sales (current version, ORDER and
COMPLETED); stock questions over the latest count of each product and
store; "live" products are active and not deleted. Names and dates are
parameters with the defaults the reports are usually asked with. Top-k
answers use `row_number() <= k`, which Spark limits per map task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import DEFAULT_AS_OF
from shelfwise.functions import conform, half_up, pct, ts
from shelfwise.functions.columns import as_datetime
from shelfwise.operators.prefix import running_total_desc
from shelfwise.operators.sales import completed_sales, sale_lines
from shelfwise.plans.inventory import latest_counts
from shelfwise.sources.tables import Extract


# ---------------------------------------------------------------- helpers

def live(skus: DataFrame) -> DataFrame:
    return skus.where(F.col("active") & ~F.col("deleted"))


def month_bounds(month) -> tuple[Column, Column]:
    """[first day, first day of next month) of 'YYYY-MM' or a date in it."""
    d = as_datetime(month)
    start = F.lit(f"{d.year:04d}-{d.month:02d}-01").cast("date")
    return start.cast("timestamp_ntz"), F.add_months(start, 1).cast("timestamp_ntz")


def last_month_bounds(as_of) -> tuple[Column, Column]:
    this = F.trunc(ts(as_of).cast("date"), "month")
    return F.add_months(this, -1).cast("timestamp_ntz"), this.cast("timestamp_ntz")


def in_range(col: str, start: Column, end: Column) -> Column:
    return (F.col(col) >= start) & (F.col(col) < end)


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order))).where(F.col(name) <= k)


def category_names(skus: DataFrame, categories: DataFrame) -> DataFrame:
    return skus.select("product_id", "category_id").join(
        categories.select("category_id", F.col("name").alias("category")), "category_id", "left"
    ).select("product_id", "category")


def sales_of(x: Extract, as_of=None, strict: bool = True, cols=("customer_id", "store_id", "seller_id", "sale_ts", "total")):
    return completed_sales(x.sale_orders, None if as_of is None else ts(as_of), cols=cols, strict=strict)


def header_stats(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("sales"), F.sum("total").alias("revenue"))


def ticket() -> Column:
    return half_up(F.col("revenue").cast("double") / F.col("sales"))


# ---------------------------------------------------------------- stock

def live_stock_of(x: Extract, cut: Column) -> DataFrame:
    counts = latest_counts(x.stock_counts, cut)
    stock = counts.groupBy("product_id").agg(F.sum("on_hand").alias("stock"))
    s = F.col("stock")
    band = F.when(s <= 0, "out").when(s < 10, "low").when(s > 100, "high").otherwise("adequate")
    return live(x.skus).select("product_id", "name", "price", "cost").join(stock, "product_id").withColumn("band", band)


LIVE_DDL = "product_id bigint, name string, stock decimal(28,3), price decimal(18,2), cost decimal(18,2), band string"


def live_stock_levels(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current total stock of every live product, with a stock band."""
    return conform(live_stock_of(Extract(spark, root), ts(as_of)), LIVE_DDL)


def out_of_stock_products(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live products with total stock of zero or below."""
    out = live_stock_of(Extract(spark, root), ts(as_of)).where(F.col("stock") <= 0)
    return conform(out, "product_id bigint, name string, stock decimal(28,3), price decimal(18,2)")


def largest_stock(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The live products holding the most units."""
    out = top_k(live_stock_of(Extract(spark, root), ts(as_of)), [F.desc("stock"), F.asc("product_id")], k)
    return conform(out.orderBy("rank"), "rank int, product_id bigint, name string, stock decimal(28,3)")


def stock_value_totals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live stock valued at cost and at selling price."""
    s = live_stock_of(Extract(spark, root), ts(as_of))
    out = s.groupBy().agg(
        F.coalesce(F.sum(F.col("stock") * F.col("cost")), F.lit(0)).alias("value_at_cost"),
        F.coalesce(F.sum(F.col("stock") * F.col("price")), F.lit(0)).alias("value_at_price"),
        F.count(F.lit(1)).alias("products"),
    )
    return conform(out, "value_at_cost decimal(38,5), value_at_price decimal(38,5), products bigint")


def top_stock_value(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The live products whose stock is worth most at selling price."""
    s = live_stock_of(Extract(spark, root), ts(as_of)).withColumn("value", F.col("stock") * F.col("price"))
    out = top_k(s, [F.desc("value"), F.asc("product_id")], k).orderBy("rank")
    return conform(out, "rank int, product_id bigint, name string, stock decimal(28,3), price decimal(18,2), value decimal(38,5)")


def stock_value_vs_prior_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live stock at selling price now and one year earlier (each side per product first)."""
    x = Extract(spark, root)
    cut = ts(as_of)
    prior_cut = F.timestamp_add("YEAR", F.lit(-1), cut)

    def per_product(c: Column, name: str) -> DataFrame:
        return latest_counts(x.stock_counts, c).groupBy("product_id").agg(F.sum("on_hand").alias(name))

    prices = live(x.skus).select("product_id", "price")
    now = per_product(cut, "now").join(prices, "product_id").groupBy().agg(
        F.coalesce(F.sum(F.col("now") * F.col("price")), F.lit(0)).alias("value_now")
    )
    prior = per_product(prior_cut, "prior").join(prices, "product_id").groupBy().agg(
        F.coalesce(F.sum(F.col("prior") * F.col("price")), F.lit(0)).alias("value_prior")
    )
    out = now.withColumn("_k", F.lit(0)).join(prior.withColumn("_k", F.lit(0)), "_k")
    return conform(out, "value_now decimal(38,5), value_prior decimal(38,5)")


def negative_stock_by_class(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, abc: str = "B") -> DataFrame:
    """Live products of one ABC class with negative stock."""
    from shelfwise.plans.inventory import InventoryPlan

    p = InventoryPlan(spark, root, as_of)
    out = (
        p.abc.where(F.col("abc") == abc).select("product_id")
        .join(p.stock.where(F.col("stock") < 0).select("product_id", "stock"), "product_id")
        .join(live(p.x.skus).select("product_id", "name", "price"), "product_id")
    )
    return conform(out, "product_id bigint, name string, stock decimal(28,3), price decimal(18,2)")


# ---------------------------------------------------------------- ledger

def unique_moves(x: Extract, wanted: Column) -> DataFrame:
    """The moves that meet `wanted`, each once. Repeats are equal rows, so the filter comes first and reaches the scan."""
    return x.stock_moves.where(wanted).dropDuplicates(["movement_id"])


def movement_by_type_day(spark: SparkSession, root: str, day="2025-06-30") -> DataFrame:
    """Units moved per movement type on one day."""
    start = ts(as_datetime(day).date())
    moves = unique_moves(Extract(spark, root), in_range("movement_ts", start, F.timestamp_add("DAY", F.lit(1), start)))
    out = moves.groupBy("movement_type").agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("moves"))
    return conform(out, "movement_type string, quantity decimal(28,3), moves bigint")


def products_without_movement(spark: SparkSession, root: str, start="2025-06-01", end="2025-07-01") -> DataFrame:
    """Live products with no stock movement in [start, end)."""
    x = Extract(spark, root)
    moved = x.stock_moves.where(in_range("movement_ts", ts(start), ts(end))).select("product_id")
    out = live(x.skus).select("product_id", "name").join(moved, "product_id", "left_anti")
    return conform(out, "product_id bigint, name string")


def stock_flow(spark: SparkSession, root: str, start="2025-06-01", end="2025-07-01") -> DataFrame:
    """Units entered, exited and net over [start, end)."""
    moves = unique_moves(Extract(spark, root), in_range("movement_ts", ts(start), ts(end)))
    zero = F.lit(0).cast("decimal(28,3)")
    out = moves.groupBy().agg(
        F.coalesce(F.sum(F.when(F.col("movement_type") == "E", F.col("quantity"))), zero).alias("entries"),
        F.coalesce(F.sum(F.when(F.col("movement_type") == "S", F.col("quantity"))), zero).alias("exits"),
    ).withColumn("net", F.col("entries") - F.col("exits"))
    return conform(out, "entries decimal(28,3), exits decimal(28,3), net decimal(28,3)")


def inbound_ranking(spark: SparkSession, root: str, start="2025-06-01", end="2025-07-01") -> DataFrame:
    """Live products ranked by units received over [start, end)."""
    x = Extract(spark, root)
    moves = unique_moves(x, (F.col("movement_type") == "E") & in_range("movement_ts", ts(start), ts(end)))
    per = moves.groupBy("product_id").agg(F.sum("quantity").alias("received")).join(
        live(x.skus).select("product_id", "name"), "product_id"
    )
    # Every product with a receipt is ranked, so the ranking must not run as
    # one window task: a running count per value bucket gives the row number.
    ranked = running_total_desc(per.withColumn("_one", F.lit(1)), "received", "product_id", "rank", weight="_one")
    out = ranked.orderBy("rank")
    return conform(out, "product_id bigint, name string, received decimal(28,3), rank int")


def latest_receipts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The latest purchase receipts into stock of live products."""
    x = Extract(spark, root)
    moves = unique_moves(x, 
        (F.col("movement_type") == "E") & (F.col("origin") == "C") & (F.col("movement_ts") <= ts(as_of))
    ).join(live(x.skus).select("product_id", "name"), "product_id")
    out = top_k(moves, [F.desc("movement_ts"), F.desc("seq"), F.desc("movement_id")], k).orderBy("rank")
    return conform(out, "rank int, movement_id bigint, name string, movement_ts timestamp_ntz, purchase_id bigint")


# ---------------------------------------------------------------- sales

def ytd_vs_prior_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue this year in closed months against the same months of last year."""
    x = Extract(spark, root)
    cut = ts(as_of)
    sales = sales_of(x, as_of, cols=("sale_ts", "total"))
    year = F.year(cut)
    jan1 = F.make_date(year, F.lit(1), F.lit(1)).cast("timestamp_ntz")
    end = F.trunc(cut.cast("date"), "month").cast("timestamp_ntz")
    year_before = lambda t: F.timestamp_add("YEAR", F.lit(-1), t)
    agg = sales.groupBy().agg(
        F.sum(F.when(in_range("sale_ts", jan1, end), F.col("total"))).alias("current"),
        F.sum(F.when(in_range("sale_ts", year_before(jan1), year_before(end)), F.col("total"))).alias("prior"),
    )
    out = agg.withColumn("difference", F.col("current") - F.col("prior")).withColumn(
        "change_pct", pct("difference", "prior")
    )
    return conform(out, "prior decimal(28,2), current decimal(28,2), difference decimal(28,2), change_pct double")


def category_monthly_growth(spark: SparkSession, root: str, month="2025-06", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live-product revenue per category over three months, with growth."""
    x = Extract(spark, root)
    m0, end = month_bounds(month)
    m1, m2 = F.add_months(m0, -1).cast("timestamp_ntz"), F.add_months(m0, -2).cast("timestamp_ntz")
    sales = sales_of(x, as_of, cols=("sale_ts",)).where(in_range("sale_ts", m2, end))
    lines = sale_lines(sales, x.order_lines, ("product_id", "line_total"), ("sale_ts",)).join(
        live(x.skus).select("product_id"), "product_id", "left_semi"
    )
    cats = category_names(x.skus, x.categories).where(F.col("category").isNotNull())
    zero = F.lit(0).cast("decimal(28,2)")

    def rev(a, b):
        return F.coalesce(F.sum(F.when(in_range("sale_ts", a, b), F.col("line_total"))), zero)

    out = lines.join(cats, "product_id").groupBy("category").agg(
        rev(m2, m1).alias("rev_m2"), rev(m1, m0).alias("rev_m1"), rev(m0, end).alias("rev_m0")
    )
    out = out.withColumn("growth_1", pct(F.col("rev_m1") - F.col("rev_m2"), "rev_m2")).withColumn(
        "growth_2", pct(F.col("rev_m0") - F.col("rev_m1"), "rev_m1")
    )
    return conform(out, "category string, rev_m2 decimal(28,2), rev_m1 decimal(28,2), rev_m0 decimal(28,2), growth_1 double, growth_2 double")


def product_buyers_last_month(spark: SparkSession, root: str, product_id: int = 100007, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last month's buyers of one product and their number of sales."""
    x = Extract(spark, root)
    start, end = last_month_bounds(as_of)
    sales = sales_of(x, as_of, cols=("customer_id", "sale_ts")).where(
        in_range("sale_ts", start, end) & F.col("customer_id").isNotNull()
    )
    lines = x.order_lines.where(F.col("product_id") == product_id).select("sale_id")
    hits = sales.join(lines, "sale_id", "left_semi")
    out = hits.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales")).join(
        x.shoppers.select("customer_id", "name"), "customer_id", "left"
    )
    return conform(out, "customer_id bigint, name string, sales bigint")


def product_sales_ytd(spark: SparkSession, root: str, product_id: int = 100007, as_of="2025-06-30 12:00:00") -> DataFrame:
    """This year's lines of one product up to yesterday, with customer and store."""
    x = Extract(spark, root)
    cut = ts(as_of)
    day_start = cut.cast("date").cast("timestamp_ntz")
    jan1 = F.make_date(F.year(cut), F.lit(1), F.lit(1)).cast("timestamp_ntz")
    sales = sales_of(x, as_of, cols=("customer_id", "store_id", "sale_ts")).where(in_range("sale_ts", jan1, day_start))
    lines = sale_lines(
        sales, x.order_lines.where(F.col("product_id") == product_id), ("product_id", "quantity", "line_total"),
        ("customer_id", "store_id", "sale_ts"),
    )
    out = (
        lines.join(x.shoppers.select("customer_id", F.col("name").alias("customer_name")), "customer_id", "left")
        .join(x.shops.select("store_id", F.col("name").alias("store_name")), "store_id", "left")
    )
    return conform(
        out,
        "line_id bigint, sale_id bigint, sale_ts timestamp_ntz, quantity decimal(18,3), line_total decimal(18,2), "
        "customer_id bigint, customer_name string, store_name string",
    )


def year_ticket(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed sales, revenue and ticket per year."""
    sales = sales_of(Extract(spark, root), as_of, cols=("sale_ts", "total"))
    out = header_stats(sales, [F.year("sale_ts").alias("year")]).withColumn("ticket", ticket()).orderBy("year")
    return conform(out, "year int, sales bigint, revenue decimal(28,2), ticket double")


def quarter_vs_prior_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The last closed quarter against the same quarter a year earlier."""
    sales = sales_of(Extract(spark, root), as_of, cols=("sale_ts", "total"))
    q = F.add_months(F.trunc(ts(as_of).cast("date"), "quarter"), -3)
    p = F.add_months(q, -12)
    qs, qe = q.cast("timestamp_ntz"), F.add_months(q, 3).cast("timestamp_ntz")
    ps, pe = p.cast("timestamp_ntz"), F.add_months(p, 3).cast("timestamp_ntz")
    zero = F.lit(0).cast("decimal(28,2)")
    out = sales.groupBy().agg(
        F.coalesce(F.sum(F.when(in_range("sale_ts", qs, qe), F.col("total"))), zero).alias("revenue"),
        F.count_if(in_range("sale_ts", qs, qe)).alias("sales"),
        F.coalesce(F.sum(F.when(in_range("sale_ts", ps, pe), F.col("total"))), zero).alias("prior_revenue"),
        F.count_if(in_range("sale_ts", ps, pe)).alias("prior_sales"),
    ).select(
        q.alias("quarter_start"), "revenue", "sales", "prior_revenue", "prior_sales",
        pct(F.col("revenue") - F.col("prior_revenue"), "prior_revenue").alias("revenue_change_pct"),
        pct(F.col("sales") - F.col("prior_sales"), "prior_sales").alias("sales_change_pct"),
    )
    return conform(
        out,
        "quarter_start date, revenue decimal(28,2), sales bigint, prior_revenue decimal(28,2), prior_sales bigint, "
        "revenue_change_pct double, sales_change_pct double",
    )


def seller_period_revenue(spark: SparkSession, root: str, start="2025-06-23", end="2025-06-30") -> DataFrame:
    """Revenue and sales per seller over [start, end)."""
    x = Extract(spark, root)
    sales = sales_of(x, None, cols=("seller_id", "sale_ts", "total")).where(
        in_range("sale_ts", ts(start), ts(end)) & F.col("seller_id").isNotNull()
    )
    out = header_stats(sales, ["seller_id"]).join(x.staff.select("seller_id", "name"), "seller_id", "left").orderBy("seller_id")
    return conform(out, "seller_id bigint, name string, sales bigint, revenue decimal(28,2)")


def seller_by_category(spark: SparkSession, root: str, seller_id: int = 1000, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One seller's live-product value and units per category."""
    x = Extract(spark, root)
    sales = sales_of(x, as_of, cols=("seller_id", "sale_ts")).where(F.col("seller_id") == seller_id)
    lines = sale_lines(sales, x.order_lines, ("product_id", "quantity", "line_total")).join(
        live(x.skus).select("product_id"), "product_id", "left_semi"
    )
    out = lines.join(category_names(x.skus, x.categories).where(F.col("category").isNotNull()), "product_id").groupBy(
        "category"
    ).agg(F.sum("line_total").alias("value"), F.sum("quantity").alias("units"))
    return conform(out, "category string, value decimal(28,2), units decimal(28,3)")


def seller_month_ticket(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last month's sales, revenue, ticket and revenue rank per seller."""
    x = Extract(spark, root)
    start, end = last_month_bounds(as_of)
    sales = sales_of(x, None, cols=("seller_id", "sale_ts", "total")).where(
        in_range("sale_ts", start, end) & F.col("seller_id").isNotNull()
    )
    per = header_stats(sales, ["seller_id"]).withColumn("ticket", ticket())
    per = per.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("revenue"), "seller_id")))
    out = per.join(x.staff.select("seller_id", "name"), "seller_id", "left").orderBy("rank")
    return conform(out, "seller_id bigint, name string, sales bigint, revenue decimal(28,2), ticket double, rank int")


def store_day_sales(spark: SparkSession, root: str, day="2025-06-30") -> DataFrame:
    """One day's completed sales and revenue per store, ranked."""
    x = Extract(spark, root)
    start = ts(as_datetime(day).date())
    sales = sales_of(x, None, cols=("store_id", "sale_ts", "total")).where(
        in_range("sale_ts", start, F.timestamp_add("DAY", F.lit(1), start))
    )
    per = header_stats(sales, ["store_id"])
    per = per.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("revenue"), "store_id")))
    out = per.join(x.shops.select("store_id", "name"), "store_id", "left").orderBy("rank")
    return conform(out, "store_id bigint, name string, sales bigint, revenue decimal(28,2), rank int")


def store_month_ticket(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last month's average ticket per store."""
    x = Extract(spark, root)
    start, end = last_month_bounds(as_of)
    sales = sales_of(x, None, cols=("store_id", "sale_ts", "total")).where(in_range("sale_ts", start, end))
    out = header_stats(sales, ["store_id"]).withColumn("ticket", ticket()).join(
        x.shops.select("store_id", "name"), "store_id", "left"
    )
    return conform(out, "store_id bigint, name string, sales bigint, revenue decimal(28,2), ticket double")


def store_seller_ranking(spark: SparkSession, root: str, month="2025-06") -> DataFrame:
    """Sales and revenue per store and seller for one month, largest first."""
    x = Extract(spark, root)
    start, end = month_bounds(month)
    sales = sales_of(x, None, cols=("store_id", "seller_id", "sale_ts", "total")).where(in_range("sale_ts", start, end))
    out = (
        header_stats(sales, ["store_id", "seller_id"])
        .join(x.shops.select("store_id", F.col("name").alias("store_name")), "store_id", "left")
        .join(x.staff.select("seller_id", F.col("name").alias("seller_name")), "seller_id", "left")
        .orderBy(F.desc("revenue"), "store_id", F.asc_nulls_last("seller_id"))
    )
    return conform(
        out, "store_id bigint, store_name string, seller_id bigint, seller_name string, sales bigint, revenue decimal(28,2)"
    )


def top_products_recent(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7, k: int = 10) -> DataFrame:
    """The live products with the highest sales value in the last `days` days."""
    x = Extract(spark, root)
    d = ts(as_of).cast("date").cast("timestamp_ntz")
    sales = sales_of(x, None, cols=("sale_ts",)).where(in_range("sale_ts", F.timestamp_add("DAY", F.lit(-days), d), d))
    lines = sale_lines(sales, x.order_lines, ("product_id", "quantity", "line_total"))
    per = lines.groupBy("product_id").agg(F.sum("quantity").alias("quantity"), F.sum("line_total").alias("value"))
    per = per.join(live(x.skus).select("product_id"), "product_id", "left_semi")
    out = top_k(per, [F.desc("value"), F.asc("product_id")], k)
    out = out.join(x.skus.select("product_id", "name"), "product_id", "left").join(
        category_names(x.skus, x.categories), "product_id", "left"
    ).orderBy("rank")
    return conform(out, "rank int, product_id bigint, name string, category string, quantity decimal(28,3), value decimal(28,2)")


def service_month_sales(spark: SparkSession, root: str, month="2025-06") -> DataFrame:
    """Service revenue of one month and how many sales included services."""
    x = Extract(spark, root)
    start, end = month_bounds(month)
    sales = sales_of(x, None, cols=("sale_ts",)).where(in_range("sale_ts", start, end))
    lines = sale_lines(sales, x.order_lines, ("line_total", "item_type")).where(F.col("item_type") == "S")
    out = lines.groupBy().agg(
        F.coalesce(F.sum("line_total"), F.lit(0)).alias("service_value"), F.count_distinct("sale_id").alias("sales")
    )
    return conform(out, "service_value decimal(28,2), sales bigint")


def service_ticket(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean service value per sale among sales with any service line."""
    x = Extract(spark, root)
    sales = sales_of(x, as_of, cols=("sale_ts",))
    lines = sale_lines(sales, x.order_lines, ("line_total", "item_type")).where(F.col("item_type") == "S")
    per_sale = lines.groupBy("sale_id").agg(F.sum("line_total").alias("v"))
    out = per_sale.groupBy().agg(
        F.count(F.lit(1)).alias("sales"), half_up(F.avg(F.col("v").cast("double"))).alias("service_ticket")
    )
    return conform(out, "sales bigint, service_ticket double")


def category_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Number of categories and their names in binary order."""
    cats = Extract(spark, root).categories
    out = cats.groupBy().agg(
        F.count(F.lit(1)).alias("categories"), F.sort_array(F.collect_list("name")).alias("names")
    )
    return conform(out, "categories bigint, names array<string>")


def idle_products(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Live products never sold or idle for more than `days` days, longest idle first."""
    x = Extract(spark, root)
    cut = ts(as_of)
    sales = sales_of(x, as_of, strict=False, cols=("sale_ts",))
    last = sale_lines(sales, x.order_lines, ("product_id",), ("sale_ts",)).groupBy("product_id").agg(
        F.max("sale_ts").alias("last_sale")
    )
    out = live(x.skus).select("product_id", "name", "barcode").join(last, "product_id", "left").where(
        F.col("last_sale").isNull() | (F.col("last_sale") < F.timestamp_add("DAY", F.lit(-days), cut))
    )
    idle = F.timestamp_diff("MICROSECOND", F.col("last_sale"), cut) / F.lit(86_400_000_000.0)
    out = out.withColumn("idle_days", half_up(idle)).orderBy(F.asc_nulls_first("last_sale"), "product_id")
    return conform(out, "product_id bigint, name string, barcode string, last_sale timestamp_ntz, idle_days double")


def category_review(spark: SparkSession, root: str, category: str = "Hidráulica", quarter: str = "2025-Q2",
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per live product of one category: quarter sales against a year earlier,
    stock band and value rank."""
    x = Extract(spark, root)
    year, q = quarter.split("-Q")
    qstart = F.make_date(F.lit(int(year)), F.lit(3 * (int(q) - 1) + 1), F.lit(1))
    qs, qe = qstart.cast("timestamp_ntz"), F.add_months(qstart, 3).cast("timestamp_ntz")
    ps, pe = F.add_months(qstart, -12).cast("timestamp_ntz"), F.add_months(qstart, -9).cast("timestamp_ntz")
    members = live(x.skus).select("product_id", "name", "category_id").join(
        x.categories.where(F.col("name") == category).select("category_id"), "category_id", "left_semi"
    ).drop("category_id")
    sales = sales_of(x, as_of, strict=False, cols=("sale_ts",)).where(in_range("sale_ts", ps, pe) | in_range("sale_ts", qs, qe))
    lines = sale_lines(sales, x.order_lines, ("product_id", "quantity", "line_total"), ("sale_ts",))
    per = lines.groupBy("product_id").agg(
        F.sum(F.when(in_range("sale_ts", qs, qe), F.col("line_total"))).alias("value_q"),
        F.sum(F.when(in_range("sale_ts", qs, qe), F.col("quantity"))).alias("qty_q"),
        F.sum(F.when(in_range("sale_ts", ps, pe), F.col("line_total"))).alias("value_prior"),
    )
    bands = live_stock_of(x, ts(as_of)).select("product_id", "band")
    out = members.join(per, "product_id", "left").join(bands, "product_id", "left").select(
        "product_id", "name",
        F.coalesce("value_q", F.lit(0)).alias("value_q"),
        F.coalesce("qty_q", F.lit(0)).alias("qty_q"),
        F.coalesce("value_prior", F.lit(0)).alias("value_prior"),
        "band",
    )
    change = (
        F.when((F.col("value_prior") == 0) & (F.col("value_q") > 0), F.lit(100.0))
        .when((F.col("value_prior") == 0) & (F.col("value_q") == 0), F.lit(0.0))
        .otherwise(pct(F.col("value_q") - F.col("value_prior"), "value_prior"))
    )
    # Rank from a running count over the distinct values, so that equal values share it.
    values = out.groupBy("value_q").agg(F.count(F.lit(1)).alias("_n"))
    ranks = running_total_desc(values, "value_q", "value_q", "_upto", "_n").select(
        "value_q", (F.col("_upto") - F.col("_n") + 1).alias("rank")
    )
    out = out.withColumn("change_pct", change).join(ranks, "value_q")
    return conform(
        out.orderBy("rank", "product_id"),
        "product_id bigint, name string, value_q decimal(28,2), qty_q decimal(28,3), value_prior decimal(28,2), "
        "change_pct double, band string, rank int",
    )


# ---------------------------------------------------------------- segments

def _segments(spark, root, as_of):
    from shelfwise.plans.segmentation import customer_segments_by_person_type

    return customer_segments_by_person_type(spark, root, as_of)


def segment_ticket(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ticket, sales, revenue and customers per segment, plus all completed sales."""
    x = Extract(spark, root)
    seg = _segments(spark, root, as_of).select("customer_id", "segment")
    sales = sales_of(x, as_of, strict=False, cols=("customer_id", "sale_ts", "total"))
    # Sales are summed per customer before the join, so no customer's sales meet in one task.
    buyers = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales"), F.sum("total").alias("revenue"))
    totals = [F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"), F.count("customer_id").alias("customers")]
    per = buyers.join(seg, "customer_id").groupBy("segment").agg(*totals)
    whole = buyers.groupBy().agg(*totals).withColumn("segment", F.lit("All"))
    out = per.unionByName(whole).withColumn("ticket", ticket())
    return conform(out, "segment string, sales bigint, revenue decimal(28,2), customers bigint, ticket double")


def segment_unit_price(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Average price per unit paid by each segment's customers."""
    x = Extract(spark, root)
    seg = _segments(spark, root, as_of).select("customer_id", "segment")
    sales = sales_of(x, as_of, strict=False, cols=("customer_id", "sale_ts")).join(seg, "customer_id")
    lines = sale_lines(sales, x.order_lines, ("quantity", "line_total"), ("segment",))
    out = lines.groupBy("segment").agg(F.sum("line_total").alias("value"), F.sum("quantity").alias("units"))
    out = out.withColumn("unit_price", half_up(F.try_divide(F.col("value").cast("double"), F.col("units").cast("double"))))
    return conform(out, "segment string, value decimal(28,2), units decimal(28,3), unit_price double")


def segment_category_share(spark: SparkSession, root: str, segment: str = "Champion", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last month's product-line value per category over the segment's sales total."""
    x = Extract(spark, root)
    members = _segments(spark, root, as_of).where(F.col("segment") == segment).select("customer_id")
    start, end = last_month_bounds(as_of)
    sales = sales_of(x, as_of, strict=False, cols=("customer_id", "sale_ts", "total")).where(
        in_range("sale_ts", start, end)
    ).join(members, "customer_id", "left_semi")
    header = sales.groupBy().agg(F.sum("total").alias("header_total")).withColumn("_k", F.lit(0))
    lines = sale_lines(sales, x.order_lines, ("product_id", "line_total", "item_type")).where(F.col("item_type") == "P")
    per = lines.join(category_names(x.skus, x.categories).where(F.col("category").isNotNull()), "product_id").groupBy(
        "category"
    ).agg(F.sum("line_total").alias("value"))
    out = per.withColumn("_k", F.lit(0)).join(F.broadcast(header), "_k").withColumn("share", pct("value", "header_total"))
    return conform(out, "category string, value decimal(28,2), share double")


def segment_top_customers(spark: SparkSession, root: str, segment: str = "Champion", metric: str = "monetary",
                          k: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The top k customers of one segment by a metric."""
    if metric not in ("monetary", "recency", "frequency", "age"):
        raise ValueError(f"unknown metric {metric!r}")
    x = Extract(spark, root)
    seg = _segments(spark, root, as_of).where(F.col("segment") == segment)
    out = top_k(seg, [F.desc(metric), F.asc("customer_id")], k).join(
        x.shoppers.select("customer_id", "name"), "customer_id", "left"
    ).orderBy("rank")
    return conform(out, "rank int, customer_id bigint, name string, recency int, frequency bigint, monetary decimal(28,2)")


def loyal_ticket_comparison(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The average ticket of loyal customers against that of all completed sales."""
    loyal = _segments(spark, root, as_of).where(F.col("segment").isin("Loyal low", "Loyal high")).select("customer_id", F.lit(True).alias("loyal"))
    sales = sales_of(Extract(spark, root), as_of, strict=False, cols=("customer_id", "sale_ts", "total"))
    buyers = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales"), F.sum("total").alias("revenue")).join(loyal, "customer_id", "left")

    def average(of: Column) -> Column:
        value = F.try_divide(F.sum(F.when(of, F.col("revenue"))), F.sum(F.when(of, F.col("sales"))))
        return F.round(value, 2).cast("decimal(18,2)")

    out = buyers.agg(average(F.col("loyal")).alias("loyal_ticket"), average(F.lit(True)).alias("overall_ticket"))
    out = out.withColumn("difference", F.col("loyal_ticket") - F.col("overall_ticket"))
    change = F.round(F.try_divide(100 * F.col("difference"), F.col("overall_ticket")), 2)
    return conform(
        out.withColumn("change_pct", change.cast("double")),
        "loyal_ticket decimal(18,2), overall_ticket decimal(18,2), difference decimal(18,2), change_pct double",
    )


def category_products(spark: SparkSession, root: str, category: str = "Ferragens") -> DataFrame:
    """The live products of all categories with one exact name."""
    x = Extract(spark, root)
    named = x.categories.where(F.col("name") == category).select("category_id")
    out = live(x.skus).join(named, "category_id", "left_semi").orderBy("product_id")
    return conform(out, "product_id bigint, name string, brand string, barcode string, price decimal(18,2), cost decimal(18,2)")
