"""Quote conversion: what active customers quoted against what they ordered.

The window is the closed six calendar months up to `as_of`. Top categories
are ranked per (customer, kind) with a window whose partitions hold one row
per category of that customer, so their size is bounded by the catalogue,
not by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import DEFAULT_AS_OF
from shelfwise.functions import conform, half_up, pct, ts
from shelfwise.operators.sales import current_sales, sale_lines
from shelfwise.session import materialize, publish_root
from shelfwise.sources.lake import replace_table
from shelfwise.sources.tables import Extract

UNCATEGORISED = "Uncategorised"
KINDS = ("quote", "order")


def window_sales(sale_orders: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Current versions of every sale, any type and status, in the window."""
    cut = ts(as_of)
    start = F.timestamp_add("MONTH", F.lit(-months), cut)
    sales = current_sales(sale_orders, ("customer_id", "sale_ts", "sale_type", "status"))
    return sales.where((F.col("sale_ts") >= start) & (F.col("sale_ts") <= cut) & F.col("customer_id").isNotNull())


def active_customers(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    return shoppers.select("customer_id", "name").join(sales.select("customer_id"), "customer_id", "left_semi")


def window_lines(sales: DataFrame, order_lines: DataFrame) -> DataFrame:
    return sale_lines(sales, order_lines, ("product_id", "line_total"), ("customer_id", "sale_type", "status"))


def quoted_vs_ordered(sales: DataFrame, lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Quoted and ordered value of each active customer, 0 without lines."""
    zero = F.lit(0).cast("decimal(18,2)")
    sums = lines.groupBy("customer_id").agg(
        F.sum(F.when(F.col("sale_type") == "QUOTE", F.col("line_total")).otherwise(zero)).alias("quoted"),
        F.sum(
            F.when((F.col("sale_type") == "ORDER") & (F.col("status") == "COMPLETED"), F.col("line_total")).otherwise(zero)
        ).alias("ordered"),
    )
    return active_customers(sales, shoppers).join(sums, "customer_id", "left").select(
        "customer_id", "name",
        F.coalesce("quoted", zero).alias("quoted"),
        F.coalesce("ordered", zero).alias("ordered"),
    )


def top_categories(
    lines: DataFrame, shoppers: DataFrame, skus: DataFrame, categories: DataFrame, k: int = 3
) -> DataFrame:
    """The k categories of greatest value per known customer, in open quotes and in completed orders."""
    kind = (
        F.when((F.col("sale_type") == "QUOTE") & (F.col("status") == "OPEN"), "quote")
        .when((F.col("sale_type") == "ORDER") & (F.col("status") == "COMPLETED"), "order")
    )
    tagged = lines.withColumn("kind", kind).where(F.col("kind").isNotNull())
    tagged = tagged.join(shoppers.select("customer_id"), "customer_id", "left_semi")
    names = skus.select("product_id", "category_id").join(
        categories.select("category_id", F.col("name").alias("category")), "category_id", "left"
    )
    per_cat = (
        tagged.join(names, "product_id", "left")
        .withColumn("category", F.coalesce("category", F.lit(UNCATEGORISED)))
        .groupBy("customer_id", "kind", "category")
        .agg(F.sum("line_total").alias("value"))
    )
    totals = Window.partitionBy("customer_id", "kind")
    ranked = per_cat.withColumn("_total", F.sum("value").over(totals)).withColumn(
        "rank", F.row_number().over(totals.orderBy(F.desc("value"), "category"))
    )
    return ranked.where(F.col("rank") <= k).select(
        "customer_id", "kind", "rank", "category", "value",
        half_up(pct("value", "_total", None), 1).alias("share"),
    )


TOP_DDL = "customer_id bigint, kind string, rank int, category string, value decimal(28,2), share double"


def quote_vs_order_value(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quoted and ordered line value per customer active in the last six months."""
    x = Extract(spark, root)
    sales = window_sales(x.sale_orders, as_of)
    out = quoted_vs_ordered(sales, window_lines(sales, x.order_lines), x.shoppers)
    return conform(out, "customer_id bigint, name string, quoted decimal(28,2), ordered decimal(28,2)")


def quote_top_categories(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each active customer's three largest categories in open quotes and in orders."""
    x = Extract(spark, root)
    lines = window_lines(window_sales(x.sale_orders, as_of), x.order_lines)
    out = top_categories(lines, x.shoppers, x.skus, x.categories)
    return conform(out, TOP_DDL)


def conversion_report(values: DataFrame, top: DataFrame, k: int = 3) -> DataFrame:
    """Flat report: conversion rate and the top-k lists as padded columns."""
    keys = [f"{kind}_{r}" for kind in KINDS for r in range(1, k + 1)]
    wide = (
        top.withColumn("_slot", F.concat_ws("_", "kind", F.col("rank").cast("string")))
        .groupBy("customer_id")
        .pivot("_slot", keys)
        .agg(F.first(F.struct("category", "value", "share")))
    )
    quoted = values.where(F.col("quoted") > 0)
    out = quoted.join(wide, "customer_id", "left")
    cols = [
        "customer_id", "name", "quoted", "ordered",
        half_up(pct("ordered", F.col("ordered") + F.col("quoted"), None)).alias("conversion"),
    ]
    for kind in KINDS:
        for r in range(1, k + 1):
            s = F.col(f"`{kind}_{r}`")
            cols += [
                F.coalesce(s.getField("category"), F.lit("N/A")).alias(f"{kind}_cat_{r}"),
                F.coalesce(s.getField("value"), F.lit(0)).alias(f"{kind}_value_{r}"),
                F.coalesce(s.getField("share"), F.lit(0.0)).alias(f"{kind}_share_{r}"),
            ]
    return out.select(*cols)


CONVERSION_DDL = "customer_id bigint, name string, quoted decimal(28,2), ordered decimal(28,2), conversion double, " + ", ".join(
    f"{kind}_cat_{r} string, {kind}_value_{r} decimal(28,2), {kind}_share_{r} double" for kind in KINDS for r in (1, 2, 3)
)


def quote_conversion(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Quote-to-order conversion per customer with quotes, published."""
    x = Extract(spark, root)
    # Values and categories both read the window's sales and lines: compute them once.
    sales = materialize(window_sales(x.sale_orders, as_of))
    lines = materialize(window_lines(sales, x.order_lines))
    values = quoted_vs_ordered(sales, lines, x.shoppers)
    top = top_categories(lines, x.shoppers, x.skus, x.categories)
    out = conform(conversion_report(values, top), CONVERSION_DDL)
    published = replace_table(out, f"{publish_root(spark, target)}/analytics/quote_analysis")
    return conform(published, CONVERSION_DDL)
