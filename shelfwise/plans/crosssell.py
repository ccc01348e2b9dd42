"""Cross-selling: product pair rules and itemsets over recent sales.

Only 1 -> 1 rules are kept, so exact pair counts give the whole answer.
Products below the support threshold are removed before pairs are formed
(a pair can never be more frequent than either product), each basket
emits each pair once (a < b) and rules are mirrored afterwards. Thresholds
are compared in decimals, so 0.005 * 1400 is exactly 7.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import DEFAULT_AS_OF
from shelfwise.functions import conform, half_up, pct, ts
from shelfwise.operators.closed_sets import closed_sets
from shelfwise.operators.sales import completed_sales, sale_lines
from shelfwise.session import materialize, publish_root
from shelfwise.sources.lake import export_csv
from shelfwise.sources.tables import Extract

RULES_DDL = (
    "base bigint, recommended bigint, both bigint, base_count bigint, recommended_count bigint, "
    "support double, confidence double, lift double"
)


def _dec(x: float) -> Column:
    return F.lit(str(Decimal(str(x)))).cast("decimal(38,18)")


def basket_lines(sale_orders: DataFrame, order_lines: DataFrame, as_of, years: int = 1) -> DataFrame:
    """Product lines (type P) of completed sales in (as_of - years, as_of]."""
    cut = ts(as_of)
    sales = completed_sales(sale_orders, cut, cols=("customer_id", "sale_ts")).where(
        F.col("sale_ts") > F.timestamp_add("YEAR", F.lit(-years), cut)
    )
    lines = sale_lines(sales, order_lines, ("product_id", "item_type", "quantity"), ("customer_id", "sale_ts"))
    return lines.where((F.col("item_type") == "P") & F.col("product_id").isNotNull()).drop("item_type")


def multi_line(lines: DataFrame) -> DataFrame:
    """Lines of sales with more than one line."""
    sizes = lines.groupBy("sale_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return lines.join(sizes.select("sale_id"), "sale_id", "left_semi")


def popular(lines: DataFrame, n: int = 10) -> DataFrame:
    counts = multi_line(lines).groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.orderBy(F.desc("lines"), "product_id")
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def pruned_baskets(lines: DataFrame, n: int = 10) -> DataFrame:
    """Distinct (sale, customer, product) of multi-line sales, popular products removed."""
    ml = multi_line(lines)
    return ml.join(F.broadcast(popular(lines, n).select("product_id")), "product_id", "left_anti").select(
        "sale_id", "customer_id", "product_id"
    ).distinct()


def pair_rules(items: DataFrame, basket: str, min_support: float, min_confidence: float) -> DataFrame:
    """Rules over distinct (basket, product) rows.

    support = both / N, confidence = both / count(base), lift =
    confidence / (count(recommended) / N); N = number of baskets.
    """
    n = items.select(basket).distinct().groupBy().agg(F.count(F.lit(1)).alias("N")).withColumn("_k", F.lit(0))
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("cnt")).withColumn("_k", F.lit(0))
    counts = counts.join(F.broadcast(n), "_k").drop("_k")
    frequent = counts.where(F.col("cnt") >= _dec(min_support) * F.col("N"))
    kept = items.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select(basket, F.col("product_id").alias("a"))
    b = kept.select(basket, F.col("product_id").alias("b"))
    pairs = a.join(b, basket).where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
    mirrored = pairs.select(F.col("a").alias("base"), F.col("b").alias("recommended"), "both").unionByName(
        pairs.select(F.col("b").alias("base"), F.col("a").alias("recommended"), "both")
    )
    base_c = frequent.select(F.col("product_id").alias("base"), F.col("cnt").alias("base_count"), "N")
    rec_c = frequent.select(F.col("product_id").alias("recommended"), F.col("cnt").alias("recommended_count"))
    rules = mirrored.join(base_c, "base").join(rec_c, "recommended")
    rules = rules.where(
        (F.col("both") >= _dec(min_support) * F.col("N"))
        & (F.col("both") >= _dec(min_confidence) * F.col("base_count"))
    )
    confidence = F.col("both") / F.col("base_count")
    lift = confidence / (F.col("recommended_count") / F.col("N"))
    return rules.select(
        "base", "recommended", "both", "base_count", "recommended_count", "N",
        half_up(F.col("both") / F.col("N"), 5).alias("support"),
        confidence.cast("double").alias("confidence"),
        half_up(lift, 2).alias("lift"),
    )


class CrossSellPlan:
    """Basket lines and pruned baskets of one extract, each computed once.

    Both are read by several branches of a job (popular products, product
    counts, pair counts), so they are materialized on first use.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, years: int = 1, popular_n: int = 10):
        self.x = Extract(spark, root)
        self.as_of = as_of
        self.years = years
        self.popular_n = popular_n

    @cached_property
    def lines(self) -> DataFrame:
        return materialize(basket_lines(self.x.sale_orders, self.x.order_lines, self.as_of, self.years))

    @cached_property
    def baskets(self) -> DataFrame:
        return materialize(pruned_baskets(self.lines, self.popular_n))

    def sale_rules(self, min_support=0.005, min_confidence=0.05) -> DataFrame:
        return pair_rules(self.baskets.select("sale_id", "product_id"), "sale_id", min_support, min_confidence)


def basket_size_profile(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, years: int = 1) -> DataFrame:
    """Recent completed sales per number of product lines; single-line share."""
    lines = basket_lines(Extract(spark, root).sale_orders, Extract(spark, root).order_lines, as_of, years)
    sizes = lines.groupBy("sale_id").agg(F.count(F.lit(1)).alias("lines"))
    per = sizes.groupBy("lines").agg(F.count(F.lit(1)).alias("sales"))
    whole = Window.partitionBy(F.lit(0))
    single = F.sum(F.when(F.col("lines") == 1, F.col("sales")).otherwise(0)).over(whole)
    out = per.withColumn("single_line_share", pct(single, F.sum("sales").over(whole))).orderBy("lines")
    return conform(out, "lines bigint, sales bigint, single_line_share double")


def popular_products(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """The products on most lines of multi-line recent sales."""
    p = CrossSellPlan(spark, root, as_of, popular_n=n)
    names = p.x.skus.select("product_id", "name", "category_id").join(
        p.x.categories.select("category_id", F.col("name").alias("category")), "category_id", "left"
    )
    out = popular(p.lines, n).join(names, "product_id", "left").orderBy("rank")
    return conform(out, "rank int, product_id bigint, name string, category string, lines bigint")


def sale_pair_rules(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, min_support: float = 0.005,
                    min_confidence: float = 0.05) -> DataFrame:
    """Product-to-product rules over recent multi-line sales."""
    return conform(CrossSellPlan(spark, root, as_of).sale_rules(min_support, min_confidence), RULES_DDL)


def customer_products(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every product each customer bought in recent multi-line sales.

    The basket size comes from a count per customer, so a customer with very
    many products is never gathered in one place.
    """
    p = CrossSellPlan(spark, root, as_of)
    bought = multi_line(p.lines).where(F.col("customer_id").isNotNull())
    bought = bought.join(F.broadcast(popular(p.lines, p.popular_n).select("product_id")), "product_id", "left_anti")
    # One row per sale first, so that a product's sales are counted and not collected.
    per_sale = bought.groupBy("customer_id", "product_id", "sale_id").agg(F.sum("quantity").alias("quantity"), F.max("sale_ts").alias("sale_ts"))
    products = materialize(
        per_sale.groupBy("customer_id", "product_id").agg(
            F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("quantity"), F.max("sale_ts").alias("last_sale")
        )
    )
    sizes = products.groupBy("customer_id").agg(F.count(F.lit(1)).alias("basket_size"))
    return conform(
        products.join(sizes, "customer_id"),
        "customer_id bigint, product_id bigint, sales bigint, quantity decimal(28,3), last_sale timestamp_ntz, basket_size bigint",
    )


def sale_itemsets(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, min_support: float = 0.01) -> DataFrame:
    """All product sets in at least min_support * N recent sales (exact).

    Mined with MLlib's parallel FP-Growth; its threshold is lowered by a
    hair and the exact decimal threshold is applied afterwards, so binary
    rounding of min_support * N can never drop a qualifying set.
    """
    from pyspark.ml.fpm import FPGrowth

    lines = CrossSellPlan(spark, root, as_of).lines
    baskets = materialize(lines.groupBy("sale_id").agg(F.collect_set("product_id").alias("products")).select("products"))
    model = FPGrowth(itemsCol="products", minSupport=min_support * (1 - 1e-9), minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.withColumn("N", F.lit(baskets.count()))
    out = sets.where(F.col("freq") >= _dec(min_support) * F.col("N")).select(
        F.array_sort("items").alias("items"), "freq", (F.col("freq") / F.col("N")).cast("double").alias("support")
    )
    return conform(out, "items array<bigint>, freq bigint, support double")


def frequent_itemsets(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, min_support: float = 0.005) -> DataFrame:
    """Product sets bought by at least min_support of the customers, each group of equivalent sets given once.

    A basket is every product that a customer bought in the year, uncut. Of
    sets that the same customers bought, only the largest is listed; any other
    frequent set has the greatest freq among the listed sets that contain it.
    """
    baskets = CrossSellPlan(spark, root, as_of).baskets.where(F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct()
    baskets = materialize(baskets)
    total = baskets.select("customer_id").distinct().count()
    least = max(1, math.ceil(Decimal(str(min_support)) * total))
    sets = closed_sets(baskets, "customer_id", "product_id", least)
    return conform(sets.withColumn("support", F.col("freq") / F.lit(total)), "items array<bigint>, freq bigint, support double")


def coverage_of(p: CrossSellPlan, rules: DataFrame) -> DataFrame:
    """One row: products sold, products in any rule, and how many rule products are in stock."""
    from shelfwise.plans.inventory import latest_counts, stock_by_product

    stock = stock_by_product(latest_counts(p.x.stock_counts, ts(p.as_of))).where(F.col("stock") > 0).select(
        "product_id", F.lit(1).alias("in_stock")
    )
    roles = rules.select(F.inline(F.array(
        F.struct(F.col("base").alias("product_id"), F.lit(1).alias("is_base"), F.lit(0).alias("is_recommended")),
        F.struct(F.col("recommended").alias("product_id"), F.lit(0).alias("is_base"), F.lit(1).alias("is_recommended")),
    ))).groupBy("product_id").agg(F.max("is_base").alias("is_base"), F.max("is_recommended").alias("is_recommended"))
    sold = multi_line(p.lines).select("product_id").distinct()
    totals = sold.join(roles, "product_id", "left").join(stock, "product_id", "left").agg(
        F.count(F.lit(1)).alias("skus_sold"), F.count("is_base").alias("skus_in_rules"),
        F.sum("is_base").alias("bases"), F.sum("is_recommended").alias("recommendations"),
        F.sum(F.col("is_base") * F.coalesce("in_stock", F.lit(0))).alias("bases_in_stock"),
        F.sum(F.col("is_recommended") * F.coalesce("in_stock", F.lit(0))).alias("recommendations_in_stock"),
    )
    return totals.select(
        "skus_sold", "skus_in_rules", pct("skus_in_rules", "skus_sold").alias("rule_share"),
        pct("bases_in_stock", "bases").alias("base_in_stock_share"),
        pct("recommendations_in_stock", "recommendations").alias("recommended_in_stock_share"),
    )


def rule_coverage(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, min_support: float = 0.005,
                  min_confidence: float = 0.05) -> DataFrame:
    """Share of last year's SKUs in any rule; in-stock share of rule products."""
    p = CrossSellPlan(spark, root, as_of)
    return conform(
        coverage_of(p, p.sale_rules(min_support, min_confidence)),
        "skus_sold bigint, skus_in_rules bigint, rule_share double, base_in_stock_share double, recommended_in_stock_share double",
    )


# Products of one basket that meet the others in one task.
PRODUCTS_PER_SLICE = 256


def count_pairs(items: DataFrame, basket: str) -> DataFrame:
    """Baskets holding both a and b (a < b), for (basket, product) rows.

    A wide basket (a customer with thousands of products) is cut into slices
    of first products, which meet the whole basket in tasks of their own.
    """
    sizes = items.groupBy(basket).agg(F.ceil(F.count(F.lit(1)) / PRODUCTS_PER_SLICE).cast("int").alias("slices"))
    rows = items.join(sizes, basket)
    a = rows.select(F.struct(basket, F.pmod(F.hash("product_id"), F.col("slices")).alias("slice")).alias("cell"), F.col("product_id").alias("a"))
    b = rows.select(basket, F.col("product_id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    b = b.select(F.struct(basket, "slice").alias("cell"), "b")
    return a.join(b, "cell").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))


REPORT_DDL = (
    "mode string, base bigint, recommended bigint, base_name string, base_category string, recommended_name string, "
    "recommended_category string, support double, confidence double, lift double, sales_base bigint, sales_recommended bigint, "
    "sales_both bigint, customers_base bigint, customers_recommended bigint, customers_both bigint"
)
MODES = {"sales": "sale_id", "customers": "customer_id"}


def rules_by_mode(baskets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Pair rules over sales and over customers, each with the counts of both.

    `baskets` holds distinct (sale, customer, product) rows. Products too rare
    for a rule in either mode are removed before pairs are formed.
    """
    items = {m: materialize(baskets.where(F.col(key).isNotNull()).select(key, "product_id").distinct()) for m, key in MODES.items()}
    totals = None
    products = None
    for m, key in MODES.items():
        total = items[m].select(key).distinct().agg(F.count(F.lit(1)).alias(f"{m}_total"))
        totals = total if totals is None else totals.crossJoin(total)  # one row each
        count = items[m].groupBy("product_id").agg(F.count(F.lit(1)).alias(m))
        products = count if products is None else products.join(count, "product_id", "full")
    counts = {m: F.coalesce(m, F.lit(0)).alias(m) for m in MODES}
    products = products.select("product_id", *counts.values()).crossJoin(F.broadcast(totals))

    def frequent(count: str, m: str) -> Column:
        return F.col(count) >= _dec(min_support) * F.col(f"{m}_total")

    products = materialize(products.where(frequent("sales", "sales") | frequent("customers", "customers")))
    pairs = None
    for m, key in MODES.items():
        found = count_pairs(items[m].join(products.select("product_id"), "product_id", "left_semi"), key)
        found = found.select("a", "b", *[(F.col("both") if n == m else F.lit(0)).alias(f"{n}_both") for n in MODES])
        pairs = found if pairs is None else pairs.unionByName(found)
    pairs = pairs.groupBy("a", "b").agg(*[F.sum(f"{m}_both").alias(f"{m}_both") for m in MODES])
    both_ways = F.inline(F.array(
        F.struct(F.col("a").alias("base"), F.col("b").alias("recommended")),
        F.struct(F.col("b").alias("base"), F.col("a").alias("recommended")),
    ))
    base = products.select(F.col("product_id").alias("base"), *[F.col(m).alias(f"{m}_base") for m in MODES], *[f"{m}_total" for m in MODES])
    recommended = products.select(F.col("product_id").alias("recommended"), *[F.col(m).alias(f"{m}_recommended") for m in MODES])
    rules = pairs.select("*", both_ways).drop("a", "b").join(base, "base").join(recommended, "recommended")

    def of(m: str) -> DataFrame:
        both, first, second, n = (F.col(f"{m}_{c}") for c in ("both", "base", "recommended", "total"))
        kept = rules.where(frequent(f"{m}_both", m) & (both > 0) & (both >= _dec(min_confidence) * first))
        return kept.select(
            F.lit(m).alias("mode"), "*", half_up(both / n, 5).alias("support"), (both / first).alias("confidence"),
            half_up((both / first) / (second / n), 2).alias("lift"),
        )

    return of("sales").unionByName(of("customers"))


def cross_sell_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, min_support: float = 0.005,
                      min_confidence: float = 0.05, target: str | None = None) -> DataFrame:
    """Products bought together by sale and by customer, with names, categories and both kinds of counts.

    Also writes, under `<target>/cross_sell`, one rules file per mode, the
    popular products left out, and the share of the assortment in the rules.
    """
    p = CrossSellPlan(spark, root, as_of)
    names = p.x.skus.select("product_id", "name", "category_id").join(
        p.x.categories.select("category_id", F.col("name").alias("category")), "category_id", "left"
    )
    rules = rules_by_mode(p.baskets, min_support, min_confidence)
    for role in ("base", "recommended"):
        rules = rules.join(
            names.select(F.col("product_id").alias(role), F.col("name").alias(f"{role}_name"), F.col("category").alias(f"{role}_category")),
            role, "left",
        )
    rules = materialize(conform(rules, REPORT_DDL))
    folder = f"{publish_root(spark, target)}/cross_sell"
    for mode in MODES:
        of_mode = rules.where(F.col("mode") == mode)
        export_csv(of_mode, f"{folder}/rules_{mode}")
        export_csv(coverage_of(p, of_mode), f"{folder}/coverage_{mode}")
    export_csv(popular(p.lines, p.popular_n).join(names, "product_id", "left").select("rank", "product_id", "name", "category", "lines"), f"{folder}/popular")
    return rules


def customer_recommendations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    """The k products each customer never bought that the sale rules suggest most strongly."""
    p = CrossSellPlan(spark, root, as_of)
    rules = materialize(p.sale_rules().select("base", "recommended", "confidence"))
    sales = completed_sales(p.x.sale_orders, ts(as_of), cols=("customer_id", "sale_ts"), with_customer=True)
    bought = sale_lines(sales, p.x.order_lines, ("product_id",), ("customer_id",)).where(F.col("product_id").isNotNull())
    bought = materialize(bought.select("customer_id", "product_id").distinct())
    live = p.x.skus.where(F.col("active") & ~F.col("deleted")).select("product_id", "name")
    # The strongest rule of each candidate; of equal ones, that with the smallest base.
    best = F.min(F.struct((-F.col("confidence")).alias("order"), "base")).alias("best")
    offers = (
        bought.withColumnRenamed("product_id", "base").join(rules, "base")
        .groupBy("customer_id", F.col("recommended").alias("product_id")).agg(best)
        .join(bought, ["customer_id", "product_id"], "left_anti")
        .join(live, "product_id")
    )
    w = Window.partitionBy("customer_id").orderBy("best.order", "product_id")
    out = offers.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "customer_id", "rank", "product_id", "name", "best.base", (-F.col("best.order")).alias("confidence")
    )
    return conform(out, "customer_id bigint, rank int, product_id bigint, name string, base bigint, confidence double")
