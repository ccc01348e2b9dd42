"""Personal baskets: each regular customer's recurring product combination.

A basket is the set of distinct products on a sale's product lines. For a
customer with n >= 5 baskets in the last year, a pattern is a set of 2 to 5
products found in at least max(2, n div 3) of them; the best pattern has
the highest support, then the most items, then the smallest id list.

Support never rises when a product is added, so the best support is always
reached by a pair. Every set with that support lies inside the closure of
a top pair (the products present in *all* of that pair's baskets), and
every 2+ subset of such a closure has that support. So the answer is found
from pair counts and closures — plain joins and aggregates keyed by
customer — without enumerating subsets.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import DEFAULT_AS_OF
from shelfwise.functions import conform, half_up, ts
from shelfwise.operators.sales import current_sales, sale_lines
from shelfwise.session import materialize
from shelfwise.sources.tables import Extract

MIN_BASKETS = 5
MAX_ITEMS = 5
FAVOURITES = 3


def basket_lines(sale_orders: DataFrame, order_lines: DataFrame, as_of, years: int = 1) -> DataFrame:
    """Product lines of any sale with a customer in (as_of - years, as_of]."""
    cut = ts(as_of)
    sales = current_sales(sale_orders, ("customer_id", "sale_ts")).where(
        F.col("customer_id").isNotNull()
        & (F.col("sale_ts") <= cut)
        & (F.col("sale_ts") > F.timestamp_add("YEAR", F.lit(-years), cut))
    )
    lines = sale_lines(sales, order_lines, ("product_id", "item_type"), ("customer_id", "sale_ts"))
    return lines.where((F.col("item_type") == "P") & F.col("product_id").isNotNull()).drop("item_type")


def label_of(name: Column, product_id: Column) -> Column:
    return F.concat(F.coalesce(name, F.lit("")), F.lit("_"), product_id.cast("string"))


def labelled(ids: DataFrame, skus: DataFrame, key: list[str], out: str) -> DataFrame:
    """Collect (key..., product_id) rows into ascending-id label arrays."""
    named = ids.join(skus.select("product_id", "name"), "product_id", "left").select(
        *key, F.struct("product_id", label_of(F.col("name"), F.col("product_id")).alias("label")).alias("_p")
    )
    return named.groupBy(*key).agg(
        F.transform(F.array_sort(F.collect_list("_p")), lambda p: p["label"]).alias(out)
    )


def basket_counts(items: DataFrame) -> DataFrame:
    n = items.select("customer_id", "sale_id").distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return n.withColumn("threshold", F.greatest(F.lit(2), F.floor(F.col("n") / 3)))


def best_patterns(items: DataFrame, counts: DataFrame, max_items: int = MAX_ITEMS) -> DataFrame:
    """customer_id, items (ascending ids), support for customers with a pattern.

    Products meet within their sale, and each customer's best support is found
    by an aggregate before anything is joined on the customer, so a customer
    with very many sales is spread over tasks.
    """
    a = items.select("customer_id", "sale_id", F.col("product_id").alias("a"))
    b = items.select("sale_id", F.col("product_id").alias("b"))
    occurrences = a.join(b, "sale_id").where(F.col("a") < F.col("b"))
    support = occurrences.groupBy("customer_id", "a", "b").agg(F.count(F.lit(1)).alias("support"))
    best = (
        support.groupBy("customer_id").agg(F.max("support").alias("support"))
        .join(counts.where(F.col("n") >= MIN_BASKETS), "customer_id")
        .where(F.col("support") >= F.col("threshold"))
        .select("customer_id", "support")
    )
    top_pairs = support.join(best, ["customer_id", "support"])
    pair_sales = occurrences.join(top_pairs, ["customer_id", "a", "b"])
    pair = ["customer_id", "a", "b", "support"]
    closure = (
        pair_sales.join(items.select("sale_id", F.col("product_id").alias("x")), "sale_id")
        .groupBy(*pair, "x").agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_c") == F.col("support"))
        .groupBy(*pair).agg(F.array_sort(F.collect_list("x")).alias("closure"))
    )
    items_of = F.slice("closure", 1, max_items)
    # Most items first, then the smallest id list.
    choice = F.min(F.struct((-F.size(items_of)).alias("size"), items_of.alias("items"), "support")).alias("best")
    return closure.groupBy("customer_id").agg(choice).select("customer_id", "best.items", "best.support")


def favourite_products(lines: DataFrame, customers: DataFrame, k: int = FAVOURITES) -> DataFrame:
    """Each given customer's k products on most lines (ties: lowest id).

    The ranking comes before the join: Spark then cuts it to k rows a
    customer in every task before it shuffles.
    """
    per = lines.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("_lines"))
    w = Window.partitionBy("customer_id").orderBy(F.desc("_lines"), "product_id")
    top = per.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return top.join(customers, "customer_id", "left_semi").select("customer_id", "product_id")


class BasketPlan:
    """Basket lines, items, counts and best patterns, each computed once.

    Lines and items feed several branches (counts, pairs, closures,
    favourites), so they and the small per-customer results are
    materialized on first use.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF):
        self.x = Extract(spark, root)
        self.as_of = as_of

    @cached_property
    def lines(self) -> DataFrame:
        return materialize(basket_lines(self.x.sale_orders, self.x.order_lines, self.as_of))

    @cached_property
    def items(self) -> DataFrame:
        return materialize(self.lines.select("customer_id", "sale_id", "product_id").distinct())

    @cached_property
    def counts(self) -> DataFrame:
        return materialize(basket_counts(self.items))

    @cached_property
    def patterns(self) -> DataFrame:
        return materialize(best_patterns(self.items, self.counts))

    def personal(self) -> DataFrame:
        skus = self.x.skus
        eligible = self.counts.where(F.col("n") >= MIN_BASKETS)
        pat = self.patterns.join(eligible.select("customer_id", "n"), "customer_id")
        pat_ids = pat.select("customer_id", F.explode("items").alias("product_id"))
        pat_rows = labelled(pat_ids, skus, ["customer_id"], "items").join(
            pat.select("customer_id", "support", "n"), "customer_id"
        ).select(
            "customer_id", F.lit("pattern").alias("method"), "items", "support",
            half_up(F.col("support") * 100.0 / F.col("n"), 1).alias("confidence"),
        )
        rest = eligible.select("customer_id").join(pat.select("customer_id"), "customer_id", "left_anti")
        fav = labelled(favourite_products(self.lines, rest), skus, ["customer_id"], "items").select(
            "customer_id", F.lit("favourites").alias("method"), "items",
            F.lit(None).cast("bigint").alias("support"), F.lit(None).cast("double").alias("confidence"),
        )
        return pat_rows.unionByName(fav)

    def recent(self, k: int = 3) -> DataFrame:
        sales = self.lines.select("customer_id", "sale_id", "sale_ts").distinct()
        w = Window.partitionBy("customer_id").orderBy(F.desc("sale_ts"), F.desc("sale_id"))
        last = sales.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).join(
            self.patterns.select("customer_id"), "customer_id", "left_semi"
        )
        ids = self.items.join(last.select("sale_id"), "sale_id", "left_semi").select("sale_id", "product_id")
        products = labelled(ids, self.x.skus, ["sale_id"], "_labels").select(
            "sale_id", F.array_join("_labels", ", ").alias("products")
        )
        return last.join(products, "sale_id")


def personal_basket(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each regular customer's best recurring product set, or favourite products."""
    return conform(
        BasketPlan(spark, root, as_of).personal(),
        "customer_id bigint, method string, items array<string>, support bigint, confidence double",
    )


def recent_baskets(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The last three baskets of each customer with a pattern, for review."""
    return conform(
        BasketPlan(spark, root, as_of).recent().orderBy("customer_id", "rank"),
        "customer_id bigint, rank int, sale_id bigint, sale_ts timestamp_ntz, products string",
    )


def basket_funnel(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers by basket method and skip reason; single- and multi-product
    sales of the active customers over their full history.

    One row per (stage, value): 'customers with baskets', 'skipped: fewer
    than 5 baskets', 'eligible', 'method: pattern', 'method: favourites',
    'single-product sales', 'multi-product sales'.
    """
    p = BasketPlan(spark, root, as_of)
    personal = p.personal()
    counts = p.counts.groupBy().agg(
        F.count(F.lit(1)).alias("customers with baskets"),
        F.count_if(F.col("n") < MIN_BASKETS).alias("skipped: fewer than 5 baskets"),
        F.count_if(F.col("n") >= MIN_BASKETS).alias("eligible"),
    )
    methods = personal.groupBy().agg(
        F.count_if(F.col("method") == "pattern").alias("method: pattern"),
        F.count_if(F.col("method") == "favourites").alias("method: favourites"),
    )
    history = basket_lines(p.x.sale_orders, p.x.order_lines, as_of, years=200).join(
        p.counts.select("customer_id"), "customer_id", "left_semi"
    )
    sizes = history.groupBy("sale_id").agg(F.count(F.lit(1)).alias("_k")).groupBy().agg(
        F.count_if(F.col("_k") == 1).alias("single-line sales"),
        F.count_if(F.col("_k") > 1).alias("multi-line sales"),
    )
    wide = counts.withColumn("_j", F.lit(0)).join(methods.withColumn("_j", F.lit(0)), "_j").join(
        sizes.withColumn("_j", F.lit(0)), "_j"
    )
    names = [
        "customers with baskets", "skipped: fewer than 5 baskets", "eligible", "method: pattern",
        "method: favourites", "single-line sales", "multi-line sales",
    ]
    out = wide.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(n).alias("stage"), F.col(f"`{n}`").cast("bigint").alias("value"))
        for i, n in enumerate(names)
    ])))
    return conform(out.orderBy("step"), "step int, stage string, value bigint")
