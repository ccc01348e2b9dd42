"""Inventory: current stock, trailing sales, recency, status, ABC, cover, value.

Stock is the latest count of each (product, store) summed over stores.
Every per-product input is one aggregate keyed by product; they are joined
on product_id, so the report is a chain of equi-joins over tables that
hold one row per product.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import DEFAULT_AS_OF
from shelfwise.functions import conform, half_up, pct, ts, whole_days
from shelfwise.functions.columns import as_datetime
from shelfwise.operators.latest import latest_per_key
from shelfwise.operators.prefix import running_total_desc
from shelfwise.operators.quantiles import exact_percentiles
from shelfwise.operators.sales import completed_sales, current_sales, sale_lines
from shelfwise.operators.sequence import with_sum_before
from shelfwise.session import materialize, publish_root
from shelfwise.sources.lake import replace_snapshot, replace_table
from shelfwise.sources.tables import Extract

WINDOWS = (30, 60, 90, 365)
ABC_CUTS = (80, 95)
COVER_BINS = [(0, "bin_0"), (15, "bin_15"), (30, "bin_30"), (60, "bin_60"), (90, "bin_90"), (180, "bin_180")]


# ---------------------------------------------------------------- operators

def latest_counts(stock_counts: DataFrame, cut: Column) -> DataFrame:
    """Latest count per (product, store) at or before `cut`; ties: greatest on_hand."""
    return latest_per_key(
        stock_counts.where(F.col("snapshot_ts") <= cut),
        ["product_id", "store_id"],
        ["snapshot_ts", "on_hand"],
        ["snapshot_ts", "on_hand", "cost", "default_supplier_id"],
    )


def stock_by_product(counts: DataFrame) -> DataFrame:
    return counts.groupBy("product_id").agg(
        F.sum("on_hand").alias("stock"),
        F.count(F.lit(1)).alias("stores"),
        F.max("snapshot_ts").alias("latest_snapshot"),
    )


def is_fee(name: Column) -> Column:
    """Fee products: the name contains 'taxa' in any letter case."""
    return F.coalesce(F.lower(name).contains("taxa"), F.lit(False))


def current_stock_of(stock_counts: DataFrame, skus: DataFrame, categories: DataFrame, cut: Column) -> DataFrame:
    stock = stock_by_product(latest_counts(stock_counts, cut))
    names = skus.select("product_id", "name", "category_id").join(
        categories.select("category_id", F.col("name").alias("category")), "category_id", "left"
    )
    return stock.join(names, "product_id", "left").where(~is_fee(F.col("name"))).select(
        "product_id", "name", "category", "stock", "stores", "latest_snapshot"
    )


def trailing_sales_of(products: DataFrame, sale_orders: DataFrame, order_lines: DataFrame, cut: Column) -> DataFrame:
    """Units (truncated) and value per product in each trailing window."""
    start = F.timestamp_add("DAY", F.lit(-max(WINDOWS)), cut)
    sales = completed_sales(sale_orders, cut, cols=("sale_ts",)).where(F.col("sale_ts") > start)
    lines = sale_lines(sales, order_lines, ("product_id", "quantity", "line_total"), ("sale_ts",)).where(
        F.col("product_id").isNotNull()
    )
    aggs = []
    for d in WINDOWS:
        inside = F.col("sale_ts") > F.timestamp_add("DAY", F.lit(-d), cut)
        aggs += [
            F.sum(F.when(inside, F.col("quantity"))).alias(f"_q{d}"),
            F.sum(F.when(inside, F.col("line_total"))).alias(f"_v{d}"),
        ]
    per = lines.groupBy("product_id").agg(*aggs)
    cols = ["product_id"]
    for d in WINDOWS:
        cols += [
            F.coalesce(F.col(f"_q{d}"), F.lit(0)).cast("bigint").alias(f"qty_{d}"),
            F.coalesce(F.col(f"_v{d}"), F.lit(0)).cast("decimal(28,2)").alias(f"value_{d}"),
        ]
    return products.select("product_id").join(per, "product_id", "left").select(*cols)


def recency_of(products: DataFrame, sale_orders: DataFrame, order_lines: DataFrame, cut: Column) -> DataFrame:
    """Last sale on any document (quotes too) and whether one is over a year old."""
    sales = current_sales(sale_orders, ("sale_ts",)).where(F.col("sale_ts") <= cut)
    lines = sale_lines(sales, order_lines, ("product_id",), ("sale_ts",))
    old = F.col("sale_ts") < F.timestamp_add("DAY", F.lit(-365), cut)
    per = lines.groupBy("product_id").agg(F.max("sale_ts").alias("last_sale"), F.bool_or(old).alias("_old"))
    return products.select("product_id").join(per, "product_id", "left").select(
        "product_id", "last_sale",
        whole_days("last_sale", cut).alias("days_since"),
        F.coalesce("_old", F.lit(False)).alias("has_old_sale"),
    )


def status_of(stock: DataFrame, trailing: DataFrame, recency: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("qty_365") != 0, "Active").when(F.col("has_old_sale"), "Inactive").otherwise("Never sold")
    )
    return stock.select("product_id", "stock").join(trailing, "product_id").join(recency, "product_id").select(
        "product_id", status.alias("status"), (F.col("stock") > 0).alias("in_stock")
    )


def abc_of(trailing: DataFrame, cuts: tuple[int, int] = ABC_CUTS) -> DataFrame:
    """ABC class by share of 90-day value, running share including the row.

    Classification compares decimals exactly: 100 * running <= cut * total.
    """
    sold = trailing.where(F.col("qty_90") > 0).select("product_id", "value_90")
    total = sold.groupBy().agg(F.sum("value_90").alias("_total")).withColumn("_k", F.lit(0))
    ranked = running_total_desc(sold, "value_90", "product_id", "_running").withColumn("_k", F.lit(0))
    ranked = ranked.join(F.broadcast(total), "_k")
    hundred = F.col("_running") * 100
    cls = (
        F.when(hundred <= F.col("_total") * cuts[0], "A")
        .when(hundred <= F.col("_total") * cuts[1], "B")
        .otherwise("C")
    )
    share = F.try_divide(hundred.cast("double"), F.col("_total").cast("double"))
    classified = ranked.select("product_id", share.alias("running_share"), cls.alias("abc"))
    return trailing.select("product_id", "value_90").join(classified, "product_id", "left").select(
        "product_id", "value_90", "running_share", F.coalesce("abc", F.lit("No sales")).alias("abc")
    )


def cover_of(abc: DataFrame, stock: DataFrame, trailing: DataFrame) -> DataFrame:
    ok = F.col("abc").isin("A", "B", "C") & (F.col("stock") > 0) & (F.col("qty_90") > 0)
    cover = F.col("stock").cast("double") / (F.col("qty_90").cast("double") / 90.0)
    return (
        abc.select("product_id", "abc")
        .join(stock.select("product_id", "stock"), "product_id")
        .join(trailing.select("product_id", "qty_90"), "product_id")
        .select("product_id", "abc", F.when(ok, half_up(cover)).otherwise(F.lit(0.0)).alias("cover_days"))
    )


def last_purchase_price(purchase_lines: DataFrame, cut: Column) -> DataFrame:
    """Latest purchase unit price per product (ties: purchase_id, then price)."""
    return latest_per_key(
        purchase_lines.where(F.col("purchase_ts") <= cut),
        ["product_id"],
        ["purchase_ts", "purchase_id", "unit_price"],
        ["unit_price"],
    ).withColumnRenamed("unit_price", "last_price")


def valuation_of(stock: DataFrame, prices: DataFrame) -> DataFrame:
    return stock.select("product_id", "stock").join(prices, "product_id", "left").select(
        "product_id", "stock", "last_price",
        F.coalesce(F.col("stock") * F.col("last_price"), F.lit(0)).cast("decimal(38,5)").alias("stock_value"),
    )


def ledger_balance(stock_moves: DataFrame, cut: Column, keys=("product_id", "store_id")) -> DataFrame:
    """balance_after of the last move (by time, then sequence) per key."""
    return latest_per_key(
        stock_moves.where(F.col("movement_ts") <= cut), list(keys), ["movement_ts", "seq"], ["balance_after"]
    )


def reconcile(stock_counts: DataFrame, stock_moves: DataFrame, cut: Column, tol: float = 0.01) -> DataFrame:
    counts = latest_counts(stock_counts, cut).select("product_id", "store_id", F.col("on_hand").alias("counted"))
    ledger = ledger_balance(stock_moves, cut)
    gap = F.abs(F.col("counted") - F.col("ledger"))
    return (
        counts.join(ledger, ["product_id", "store_id"], "left")
        .select("product_id", "store_id", "counted", F.coalesce("balance_after", F.lit(0)).cast("decimal(18,3)").alias("ledger"))
        .withColumn("gap", gap)
        .withColumn("consistent", F.col("gap") <= F.lit(tol))
    )


def reconciliation_summary_of(rec: DataFrame) -> DataFrame:
    per_product = rec.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.count_if("consistent").alias("_ok_pairs"),
        F.bool_or("consistent").alias("_ok"),
        F.max("gap").alias("_gap"),
    )
    out = per_product.groupBy().agg(
        F.coalesce(F.sum("_pairs"), F.lit(0)).alias("pairs"),
        F.coalesce(F.sum("_ok_pairs"), F.lit(0)).alias("consistent_pairs"),
        F.count(F.lit(1)).alias("products"),
        F.count_if("_ok").alias("consistent_products"),
        F.max("_gap").alias("largest_gap"),
    )
    return out.select(
        "pairs", "consistent_pairs", "products", "consistent_products",
        (F.col("products") - F.col("consistent_products")).alias("inconsistent_products"),
        pct("consistent_products", "products").alias("consistent_share"),
        "largest_gap",
    )


class InventoryPlan:
    """All per-product inventory frames for one extract and cut-off, built lazily once."""

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF):
        self.x = Extract(spark, root)
        self.cut = ts(as_of)
        self.as_of = as_of

    # Stock, trailing sales, recency and ABC class are each read by several
    # later frames, so they are materialized once on first use; the cheap
    # frames derived from them stay lazy.

    @cached_property
    def stock(self) -> DataFrame:
        return materialize(current_stock_of(self.x.stock_counts, self.x.skus, self.x.categories, self.cut))

    @cached_property
    def trailing(self) -> DataFrame:
        return materialize(trailing_sales_of(self.stock, self.x.sale_orders, self.x.order_lines, self.cut))

    @cached_property
    def recency(self) -> DataFrame:
        return materialize(recency_of(self.stock, self.x.sale_orders, self.x.order_lines, self.cut))

    @cached_property
    def status(self) -> DataFrame:
        return status_of(self.stock, self.trailing, self.recency)

    @cached_property
    def abc(self) -> DataFrame:
        return materialize(abc_of(self.trailing))

    @cached_property
    def cover(self) -> DataFrame:
        return cover_of(self.abc, self.stock, self.trailing)

    @cached_property
    def valuation(self) -> DataFrame:
        return valuation_of(self.stock, last_purchase_price(self.x.purchase_lines, self.cut))

    def report(self) -> DataFrame:
        return (
            self.stock.join(self.trailing, "product_id")
            .join(self.recency.drop("has_old_sale"), "product_id")
            .join(self.status, "product_id")
            .join(self.abc.select("product_id", "abc"), "product_id")
            .join(self.cover.select("product_id", "cover_days"), "product_id")
            .join(self.valuation.select("product_id", "last_price", "stock_value"), "product_id")
        )


# ---------------------------------------------------------------- jobs

STOCK_DDL = "product_id bigint, name string, category string, stock decimal(28,3), stores bigint, latest_snapshot timestamp_ntz"
TRAILING_DDL = "product_id bigint, " + ", ".join(f"qty_{d} bigint, value_{d} decimal(28,2)" for d in WINDOWS)
REPORT_DDL = (
    "product_id bigint, name string, category string, stock decimal(28,3), stores bigint, "
    "latest_snapshot timestamp_ntz, qty_30 bigint, value_30 decimal(28,2), qty_90 bigint, "
    "value_90 decimal(28,2), qty_365 bigint, value_365 decimal(28,2), last_sale timestamp_ntz, "
    "days_since int, status string, in_stock boolean, abc string, cover_days double, "
    "last_price decimal(18,2), stock_value decimal(38,5)"
)


def current_stock(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stock per product from each store's latest count, fee products excluded."""
    return conform(InventoryPlan(spark, root, as_of).stock, STOCK_DDL)


def stock_sign_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Products with negative, zero and positive stock, and their shares."""
    stock = InventoryPlan(spark, root, as_of).stock
    sign = F.when(F.col("stock") < 0, "negative").when(F.col("stock") == 0, "zero").otherwise("positive")
    counts = stock.groupBy(sign.alias("sign")).agg(F.count(F.lit(1)).alias("products"))
    labels = spark.createDataFrame([("negative",), ("zero",), ("positive",)], "sign string")
    out = labels.join(counts, "sign", "left").withColumn("products", F.coalesce("products", F.lit(0)))
    out = out.withColumn("_all", F.sum("products").over(_whole())).withColumn("share", pct("products", "_all"))
    return conform(out, "sign string, products bigint, share double")


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0))


def trailing_product_sales(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Units and value sold per stocked product in the last 30/60/90/365 days."""
    return conform(InventoryPlan(spark, root, as_of).trailing, TRAILING_DDL)


def best_sellers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Top products by units in each trailing window, with window totals."""
    from pyspark.sql import Window

    t = InventoryPlan(spark, root, as_of).trailing
    long = t.select(
        "product_id",
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("window_days"), F.col(f"qty_{d}").alias("quantity"), F.col(f"value_{d}").alias("value"))
            for d in WINDOWS
        ])).alias("w"),
    ).select("product_id", "w.*")
    per_window = Window.partitionBy("window_days")
    # The ranking window holds only products with sales in the window; the
    # top-k filter lets Spark apply its per-partition group limit first.
    sold = long.where(F.col("quantity") > 0)
    totals = long.groupBy("window_days").agg(
        F.sum("quantity").alias("window_units"),
        F.sum("value").alias("window_value"),
        F.count_if(F.col("quantity") > 0).alias("window_skus"),
    )
    ranked = sold.withColumn("rank", F.row_number().over(per_window.orderBy(F.desc("quantity"), "product_id"))).where(
        F.col("rank") <= k
    )
    out = ranked.join(F.broadcast(totals), "window_days").orderBy("window_days", "rank")
    return conform(
        out,
        "window_days int, rank int, product_id bigint, quantity bigint, value decimal(28,2), "
        "window_units bigint, window_value decimal(28,2), window_skus bigint",
    )


def product_recency(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last sale on any document per stocked product, and whether one is over a year old."""
    return conform(
        InventoryPlan(spark, root, as_of).recency,
        "product_id bigint, last_sale timestamp_ntz, days_since int, has_old_sale boolean",
    )


def product_status(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active, inactive or never sold, and whether in stock."""
    return conform(InventoryPlan(spark, root, as_of).status, "product_id bigint, status string, in_stock boolean")


def abc_classification(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """ABC class by running share of 90-day value."""
    return conform(
        InventoryPlan(spark, root, as_of).abc,
        "product_id bigint, value_90 decimal(28,2), running_share double, abc string",
    )


def abc_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per ABC class: SKUs, value, shares, mean stock and cover."""
    p = InventoryPlan(spark, root, as_of)
    base = p.abc.join(p.stock.select("product_id", "stock"), "product_id").join(
        p.trailing.select("product_id", "qty_90"), "product_id"
    )
    per = base.groupBy("abc").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("value_90").alias("value_90"),
        F.avg(F.col("stock").cast("double")).alias("_mean_stock"),
        F.sum("stock").alias("_stock"),
        F.sum("qty_90").alias("_qty"),
    )
    whole = _whole()
    out = per.select(
        "abc", "skus", "value_90",
        pct("skus", F.sum("skus").over(whole)).alias("sku_share"),
        pct("value_90", F.sum("value_90").over(whole)).alias("value_share"),
        half_up("_mean_stock").alias("mean_stock"),
        half_up(F.try_divide(F.col("_stock").cast("double"), F.col("_qty").cast("double") / 90.0)).alias("cover_days"),
    )
    return conform(
        out,
        "abc string, skus bigint, value_90 decimal(28,2), sku_share double, value_share double, "
        "mean_stock double, cover_days double",
    )


def days_of_cover(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days the current stock lasts at the 90-day sales rate."""
    return conform(InventoryPlan(spark, root, as_of).cover, "product_id bigint, abc string, cover_days double")


def cover_distribution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per class A, B, C: cover statistics and a right-closed histogram."""
    cover = InventoryPlan(spark, root, as_of).cover.where(F.col("abc").isin("A", "B", "C"))
    c = F.col("cover_days")
    aggs = [F.avg(c).alias("mean"), F.min(c).alias("min"), F.max(c).alias("max")]
    low = -1
    for high, name in COVER_BINS:
        aggs.append(F.count_if((c > low) & (c <= high)).alias(name))
        low = high
    aggs.append(F.count_if(c > low).alias("bin_over_180"))
    medians = exact_percentiles(cover, ["cover_days"], by=["abc"], probs=(0.5,)).select(
        "abc", F.col("cover_days_q")[0].alias("median")
    )
    out = cover.groupBy("abc").agg(*aggs).join(medians, "abc").orderBy("abc")
    return conform(
        out,
        "abc string, mean double, median double, min double, max double, bin_0 bigint, bin_15 bigint, "
        "bin_30 bigint, bin_60 bigint, bin_90 bigint, bin_180 bigint, bin_over_180 bigint",
    )


def stock_valuation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current stock valued at the latest purchase price."""
    return conform(
        InventoryPlan(spark, root, as_of).valuation,
        "product_id bigint, stock decimal(28,3), last_price decimal(18,2), stock_value decimal(38,5)",
    )


REC_DDL = "product_id bigint, store_id bigint, counted decimal(18,3), ledger decimal(18,3), gap decimal(19,3), consistent boolean"


def stock_reconciliation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest count per product and store against the ledger's latest balance."""
    x = Extract(spark, root)
    return conform(reconcile(x.stock_counts, x.stock_moves, ts(as_of)), REC_DDL)


def reconciliation_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Products that reconcile in at least one store, and the largest gap."""
    x = Extract(spark, root)
    out = reconciliation_summary_of(reconcile(x.stock_counts, x.stock_moves, ts(as_of)))
    return conform(
        out,
        "pairs bigint, consistent_pairs bigint, products bigint, consistent_products bigint, "
        "inconsistent_products bigint, consistent_share double, largest_gap decimal(19,3)",
    )


def inventory_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None,
                     plan: InventoryPlan | None = None) -> DataFrame:
    """The published inventory table; also copied to the core schema. A `plan` shares its frames with other reports."""
    report = conform((plan or InventoryPlan(spark, root, as_of)).report(), REPORT_DDL)
    base = publish_root(spark, target)
    published = replace_table(report, f"{base}/analytics/inventory")
    replace_table(published, f"{base}/core/inventory")
    return conform(published, REPORT_DDL)


STATUS_NAMES = {"Active": "active", "Inactive": "inactive", "Never sold": "never_sold"}
CLASS_NAMES = {"A": "a", "B": "b", "C": "c"}
KPI_DDL = (
    "snapshot_date date, skus bigint, sold_30 bigint, sold_90 bigint, sold_365 bigint, "
    "sold_365_share double, negative bigint, zero bigint, positive bigint, negative_share double, "
    "zero_share double, positive_share double, active bigint, inactive bigint, never_sold bigint, "
    "active_in_stock bigint, inactive_in_stock bigint, never_sold_in_stock bigint, "
    "positive_stock_cost decimal(38,5), negative_stock_cost decimal(38,5), active_stock_cost decimal(38,5), "
    "inactive_stock_cost decimal(38,5), never_sold_stock_cost decimal(38,5), "
    "a_skus bigint, b_skus bigint, c_skus bigint, no_sales_skus bigint, "
    "a_value decimal(28,2), b_value decimal(28,2), c_value decimal(28,2), "
    "reconciled_products bigint, reconciled_share double, largest_gap decimal(19,3), "
    + ", ".join(f"{s}_share double, {s}_in_stock_share double" for s in STATUS_NAMES.values()) + ", "
    + ", ".join(f"{c}_{m} double" for c in CLASS_NAMES.values() for m in ("sku_share", "value_share", "mean_stock", "cover_days"))
)


def inventory_kpis_of(report: DataFrame, rec_summary: DataFrame, as_of) -> DataFrame:
    """One row of indicators from the inventory report; shares are of all products or of their 90-day value.

    A class's cover is its stock over its daily units sold, NULL without sales.
    """
    r = report
    zero = F.lit(0).cast("decimal(38,5)")
    value = F.col("stock_value")

    def cost(cond):
        return F.coalesce(F.sum(F.when(cond, value)), zero)

    agg = r.groupBy().agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if(F.col("qty_30") != 0).alias("sold_30"),
        F.count_if(F.col("qty_90") != 0).alias("sold_90"),
        F.count_if(F.col("qty_365") != 0).alias("sold_365"),
        F.count_if(F.col("stock") < 0).alias("negative"),
        F.count_if(F.col("stock") == 0).alias("zero"),
        F.count_if(F.col("stock") > 0).alias("positive"),
        F.count_if(F.col("status") == "Active").alias("active"),
        F.count_if(F.col("status") == "Inactive").alias("inactive"),
        F.count_if(F.col("status") == "Never sold").alias("never_sold"),
        F.count_if((F.col("status") == "Active") & F.col("in_stock")).alias("active_in_stock"),
        F.count_if((F.col("status") == "Inactive") & F.col("in_stock")).alias("inactive_in_stock"),
        F.count_if((F.col("status") == "Never sold") & F.col("in_stock")).alias("never_sold_in_stock"),
        cost(F.col("stock") > 0).alias("positive_stock_cost"),
        F.abs(cost(F.col("stock") < 0)).alias("negative_stock_cost"),
        cost((F.col("status") == "Active") & F.col("in_stock")).alias("active_stock_cost"),
        cost((F.col("status") == "Inactive") & F.col("in_stock")).alias("inactive_stock_cost"),
        cost((F.col("status") == "Never sold") & F.col("in_stock")).alias("never_sold_stock_cost"),
        *[F.count_if(F.col("abc") == c).alias(f"{n}_skus") for c, n in (("A", "a"), ("B", "b"), ("C", "c"), ("No sales", "no_sales"))],
        *[F.coalesce(F.sum(F.when(F.col("abc") == c, F.col("value_90"))), F.lit(0)).alias(f"{n}_value") for c, n in CLASS_NAMES.items()],
        F.sum("value_90").alias("_value"),
        *[F.avg(F.when(F.col("abc") == c, F.col("stock").cast("double"))).alias(f"_mean_{n}") for c, n in CLASS_NAMES.items()],
        *[F.sum(F.when(F.col("abc") == c, F.col("stock"))).cast("double").alias(f"_stock_{n}") for c, n in CLASS_NAMES.items()],
        *[F.sum(F.when(F.col("abc") == c, F.col("qty_90"))).cast("double").alias(f"_units_{n}") for c, n in CLASS_NAMES.items()],
    ).withColumn("_k", F.lit(0))
    rec = rec_summary.select(
        F.col("consistent_products").alias("reconciled_products"),
        F.col("consistent_share").alias("reconciled_share"),
        "largest_gap",
    ).withColumn("_k", F.lit(0))
    out = agg.join(rec, "_k").withColumn("snapshot_date", F.to_date(ts(as_of)))
    statuses = [s + part for s in STATUS_NAMES.values() for part in ("", "_in_stock")]
    shares = {f"{c}_share": pct(c, "skus") for c in ("sold_365", "negative", "zero", "positive", *statuses)}
    for n in CLASS_NAMES.values():
        shares[f"{n}_sku_share"] = pct(f"{n}_skus", "skus")
        shares[f"{n}_value_share"] = pct(f"{n}_value", "_value")
        shares[f"{n}_mean_stock"] = half_up(f"_mean_{n}")
        shares[f"{n}_cover_days"] = half_up(F.try_divide(F.col(f"_stock_{n}"), F.col(f"_units_{n}") / 90.0))
    return out.withColumns(shares)


def inventory_kpis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None,
                   plan: InventoryPlan | None = None) -> DataFrame:
    """One dated row of inventory indicators, replacing that date's row on rerun."""
    p = plan or InventoryPlan(spark, root, as_of)
    rec = reconciliation_summary_of(reconcile(p.x.stock_counts, p.x.stock_moves, p.cut))
    row = conform(inventory_kpis_of(p.report(), rec, as_of), KPI_DDL)
    stored = replace_snapshot(row, f"{publish_root(spark, target)}/analytics/inventory_kpis", "snapshot_date", as_datetime(as_of).date())
    return conform(stored, KPI_DDL)


STOCKOUT_DDL = (
    "product_id bigint, store_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, days double, lowest decimal(18,3)"
)


def stockout_periods_of(stock_moves: DataFrame, as_of) -> DataFrame:
    """Unbroken spans in which a product's ledger balance in a store was zero or less.

    Each span is numbered by the in-stock instants before it, and the next
    in-stock instant, which ends it, carries the same number.
    """
    cut = ts(as_of)
    pair = ["product_id", "store_id"]
    moves = stock_moves.where(F.col("movement_ts") <= cut).select("movement_id", *pair, "movement_ts", "seq", "balance_after").distinct()
    balances = moves.groupBy(*pair, "movement_ts").agg(F.max_by("balance_after", F.struct("seq", "movement_id")).alias("balance"))
    balances = materialize(balances.where(F.col("balance").isNotNull() & F.col("product_id").isNotNull() & F.col("store_id").isNotNull()))
    out = F.col("balance") <= 0
    numbered = with_sum_before(balances, pair, ["movement_ts"], F.to_date("movement_ts"), F.when(out, 0).otherwise(1), "_span")
    spans = numbered.groupBy(*pair, "_span").agg(
        F.min(F.when(out, F.col("movement_ts"))).alias("start_ts"),
        F.min(F.when(~out, F.col("movement_ts"))).alias("end_ts"),
        F.min(F.when(out, F.col("balance"))).alias("lowest"),
    ).where(F.col("start_ts").isNotNull())
    length = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.coalesce("end_ts", cut))
    return spans.withColumn("days", length / F.lit(86_400_000_000.0))


def stockout_periods(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """When and for how long each product was out of stock in each store."""
    return conform(stockout_periods_of(Extract(spark, root).stock_moves, as_of), STOCKOUT_DDL)
