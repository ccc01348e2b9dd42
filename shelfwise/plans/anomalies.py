"""Atypical sales: unusually large purchases of a product in the last 15 days.

The baseline is a year of completed lines before `as_of` (the tested line
included). Statistics per product are aggregates (mean and population
deviation are algebraic; exact quartiles and medians keep a value -> count
map that Spark merges map-side), joined back to the recent lines by
product. The trailing-ratio check uses prefix sums split by product and
hour, so a best-selling product never becomes one window task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import DEFAULT_AS_OF
from shelfwise.functions import conform, ts
from shelfwise.operators.sales import completed_sales, sale_lines
from shelfwise.operators.trailing import trailing_sum_before
from shelfwise.session import materialize, publish_root
from shelfwise.sources.lake import replace_table
from shelfwise.sources.tables import Extract

RECENT_DAYS = 15
Z_LIMIT = 3.0
MAD_FACTOR = 0.6745


def baseline_lines(sale_orders: DataFrame, order_lines: DataFrame, cut: Column, with_customer: bool = False,
                   back: str = "YEAR", amount: int = 1) -> DataFrame:
    """Completed lines with a product in [as_of - 1 year, as_of)."""
    start = F.timestamp_add(back, F.lit(-amount), cut)
    sales = completed_sales(
        sale_orders, cut, cols=("customer_id", "sale_ts"), strict=True, with_customer=with_customer
    ).where(F.col("sale_ts") >= start)
    return sale_lines(sales, order_lines, ("product_id", "quantity"), ("customer_id", "sale_ts")).where(
        F.col("product_id").isNotNull()
    )


def recent(df: DataFrame, cut: Column, days: int = RECENT_DAYS) -> DataFrame:
    return df.where(F.col("sale_ts") >= F.timestamp_add("DAY", F.lit(-days), cut))


def zscore_of(lines: DataFrame, cut: Column, z: float = Z_LIMIT) -> DataFrame:
    groups = lines.groupBy("product_id", "sale_ts", "customer_id").agg(F.sum("quantity").alias("quantity"))
    stats = groups.groupBy("product_id").agg(
        F.avg(F.col("quantity").cast("double")).alias("mean"),
        F.stddev_pop(F.col("quantity").cast("double")).alias("deviation"),
    ).where(F.col("deviation") > 0)
    scored = recent(groups, cut).join(stats, "product_id").withColumn(
        "z", (F.col("quantity").cast("double") - F.col("mean")) / F.col("deviation")
    )
    return scored.where(F.col("z") > z)


def tukey_of(lines: DataFrame, cut: Column, min_qty: float = 5.0) -> DataFrame:
    q = F.col("quantity").cast("double")
    stats = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile(q, F.array(F.lit(0.25), F.lit(0.75))).alias("_q"),
        F.avg(q).alias("mean"),
        F.stddev_pop(q).alias("std"),
    ).where(F.col("_n") >= 5)
    iqr = F.col("_q")[1] - F.col("_q")[0]
    stats = stats.select(
        "product_id", "mean", "std",
        (F.col("_q")[0] - 1.5 * iqr).alias("lower"),
        (F.col("_q")[1] + 1.5 * iqr).alias("upper"),
    )
    flagged = recent(lines, cut).join(stats, "product_id").where(q >= min_qty)
    side = F.when(q < F.col("lower"), "low").when(q > F.col("upper"), "high")
    distance = F.when(q < F.col("lower"), F.col("lower") - q).otherwise(q - F.col("upper"))
    return flagged.withColumn("side", side).where(F.col("side").isNotNull()).withColumn("distance", distance)


def trailing_ratio_of(lines: DataFrame, cut: Column, days: int = 30, min_qty: float = 5.0, factor: float = 3.0) -> DataFrame:
    """Recent lines of at least `factor` times the mean line of the `days` before; `lines` must reach back that far."""
    history = recent(lines, cut, RECENT_DAYS + days)
    targets = recent(history, cut)
    sums = trailing_sum_before(history, targets, "product_id", "sale_ts", "quantity", days)
    scored = targets.join(sums, ["product_id", "sale_ts"]).where(F.col("tr_count") > 0).withColumn(
        "trailing_mean", F.col("tr_sum").cast("double") / F.col("tr_count")
    )
    q = F.col("quantity").cast("double")
    ratio = F.try_divide(q, F.col("trailing_mean"))
    flagged = scored.withColumn("ratio", F.when(F.col("trailing_mean") != 0, ratio)).where(
        (q >= min_qty) & (((F.col("trailing_mean") == 0) & (q > 0)) | (F.col("ratio") >= factor))
    )
    return flagged


def mad_of(lines: DataFrame, cut: Column, threshold: float = 0.5) -> DataFrame:
    q = F.col("quantity").cast("double")
    # Lines are counted per product and quantity first, so that a best seller's
    # lines never meet in one task; both medians weight quantities by their count.
    sizes = lines.groupBy("product_id", "quantity").agg(F.count(F.lit(1)).alias("_c"))
    med = sizes.groupBy("product_id").agg(F.sum("_c").alias("_n"), F.percentile(q, F.lit(0.5), F.col("_c")).alias("median")).where(
        F.col("_n") >= 5
    )
    dev = sizes.join(med.select("product_id", "median"), "product_id").groupBy("product_id").agg(
        F.percentile(F.abs(q - F.col("median")), F.lit(0.5), F.col("_c")).alias("mad")
    ).where(F.col("mad") > 0)
    stats = med.join(dev, "product_id")
    scored = recent(lines, cut).join(stats, "product_id").withColumn(
        "score", F.lit(MAD_FACTOR) * (q - F.col("median")) / F.col("mad")
    )
    return scored.where(F.abs("score") > threshold)


def gate_by_cover(outliers: DataFrame, coverage: DataFrame, stock: DataFrame, max_days: float = 0.0) -> DataFrame:
    """Keep outliers of products whose cover is exhausted (missing cover = 0;
    infinite cover is never kept)."""
    cov = coverage.select("product_id", "cover_days", F.lit(True).alias("_has"))
    out = outliers.join(cov, "product_id", "left").withColumn(
        "cover_days", F.when(F.col("_has").isNull(), F.lit(0.0)).otherwise(F.col("cover_days"))
    )
    out = out.where(F.col("cover_days").isNotNull() & (F.col("cover_days") <= max_days))
    return out.join(stock.select("product_id", F.col("stock").alias("_stock")), "product_id", "left").withColumn(
        "stock", F.coalesce("_stock", F.lit(0)).cast("decimal(18,3)")
    )


# ---------------------------------------------------------------- jobs

def zscore_outliers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recent wholesale purchases more than three deviations above the yearly mean."""
    x, cut = Extract(spark, root), ts(as_of)
    out = zscore_of(baseline_lines(x.sale_orders, x.order_lines, cut, with_customer=True), cut)
    return conform(
        out,
        "product_id bigint, sale_ts timestamp_ntz, customer_id bigint, quantity decimal(28,3), mean double, deviation double, z double",
    )


TUKEY_DDL = (
    "line_id bigint, sale_id bigint, product_id bigint, sale_ts timestamp_ntz, quantity decimal(18,3), "
    "lower double, upper double, side string, distance double"
)


def tukey_outliers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, min_qty: float = 5.0) -> DataFrame:
    """Recent retail lines outside the product's yearly Tukey fences."""
    x, cut = Extract(spark, root), ts(as_of)
    return conform(tukey_of(baseline_lines(x.sale_orders, x.order_lines, cut), cut, min_qty), TUKEY_DDL)


def trailing_ratio_outliers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30, min_qty: float = 5.0) -> DataFrame:
    """Recent lines at least three times the product's trailing 30-day mean line."""
    x, cut = Extract(spark, root), ts(as_of)
    history = materialize(baseline_lines(x.sale_orders, x.order_lines, cut, back="DAY", amount=RECENT_DAYS + days))
    out = trailing_ratio_of(history, cut, days, min_qty)
    return conform(
        out,
        "line_id bigint, product_id bigint, sale_ts timestamp_ntz, quantity decimal(18,3), trailing_mean double, ratio double",
    )


def mad_outliers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, threshold: float = 0.5) -> DataFrame:
    """Recent lines with a high robust z-score (median absolute deviation)."""
    x, cut = Extract(spark, root), ts(as_of)
    # Both medians and the recent lines read the year's lines: compute them once.
    out = mad_of(materialize(baseline_lines(x.sale_orders, x.order_lines, cut)), cut, threshold)
    return conform(
        out,
        "line_id bigint, product_id bigint, sale_ts timestamp_ntz, quantity decimal(18,3), median double, mad double, score double",
    )


def _gated(spark, root, as_of, min_qty, max_days, plan=None):
    from shelfwise.plans.replenishment import ReplenishmentPlan

    x, cut = Extract(spark, root), ts(as_of)
    rp = plan or ReplenishmentPlan(spark, root, as_of)
    out = tukey_of(baseline_lines(x.sale_orders, x.order_lines, cut), cut, min_qty)
    return gate_by_cover(out, rp.coverage(), rp.stock, max_days)


def stockout_gated_outliers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, min_qty: float = 5.0, max_days: float = 0.0) -> DataFrame:
    """Atypical retail lines of products whose stock cover is exhausted."""
    return conform(
        _gated(spark, root, as_of, min_qty, max_days),
        "line_id bigint, product_id bigint, quantity decimal(18,3), side string, distance double, cover_days double, stock decimal(18,3)",
    )


REPORT_DDL = (
    "sale_id bigint, sale_ts timestamp_ntz, customer_id bigint, customer_name string, product_id bigint, "
    "product_name string, quantity decimal(28,3), stock decimal(18,3), cover_days double, mean double, "
    "deviation double, side string, method string, detected_on date"
)


def atypical_sales_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, method: str = "tukey",
                          min_qty: float = 5.0, max_days: float = 0.0, target: str | None = None, plan=None) -> DataFrame:
    """The published atypical-sale table (14 fixed columns), always replaced.

    Retail (`tukey`): gated lines, deviation = distance past the fence.
    Wholesale (`zscore`): per (product, time, customer) groups, deviation =
    the product's standard deviation; products unknown to the catalogue drop.
    Unknown customers are -1; missing names get placeholders. Stock and cover
    come from `plan`, a ReplenishmentPlan, if it is given.
    """
    x, cut = Extract(spark, root), ts(as_of)
    people = x.shoppers.select("customer_id", F.col("name").alias("customer_name"))
    products = x.skus.select("product_id", F.col("name").alias("product_name"))
    if method == "zscore":
        from shelfwise.plans.replenishment import ReplenishmentPlan

        rp = plan or ReplenishmentPlan(spark, root, as_of)
        z = zscore_of(baseline_lines(x.sale_orders, x.order_lines, cut, with_customer=True), cut)
        lines = baseline_lines(x.sale_orders, x.order_lines, cut, with_customer=True)
        sale_of = lines.groupBy("product_id", "sale_ts", "customer_id").agg(F.min("sale_id").alias("sale_id"))
        flagged = (
            z.join(sale_of, ["product_id", "sale_ts", "customer_id"])
            .join(products, "product_id")
            .join(rp.coverage().select("product_id", "cover_days"), "product_id", "left")
            .join(rp.stock.select("product_id", "stock"), "product_id", "left")
            .withColumn("side", F.lit("high"))
        )
    else:
        g = _gated(spark, root, as_of, min_qty, max_days, plan)
        flagged = g.withColumn("deviation", F.col("distance")).join(products, "product_id", "left")
    out = flagged.join(people, "customer_id", "left").select(
        "sale_id", "sale_ts",
        F.coalesce("customer_id", F.lit(-1)).alias("customer_id"),
        F.coalesce("customer_name", F.lit("Unidentified customer")).alias("customer_name"),
        "product_id",
        F.coalesce("product_name", F.lit("Unnamed product")).alias("product_name"),
        "quantity", F.coalesce("stock", F.lit(0)).alias("stock"), F.coalesce("cover_days", F.lit(0.0)).alias("cover_days"),
        "mean", "deviation", "side", F.lit(method).alias("method"), F.to_date(cut).alias("detected_on"),
    )
    published = replace_table(conform(out, REPORT_DDL), f"{publish_root(spark, target)}/analytics/atypical_sales")
    return conform(published, REPORT_DDL)


CONSOLIDATED_DDL = (
    "sale_id bigint, product_id bigint, day date, quantity decimal(28,3), zscore boolean, tukey boolean, "
    "trailing boolean, mad boolean, z double, tukey_distance double, trailing_ratio double, mad_score double, "
    "methods int, method_names string, cover_days double, stock decimal(18,3)"
)


def consolidated_outliers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, min_qty: float = 5.0,
                          max_days: float = 0.0) -> DataFrame:
    """One row per (sale, product, day) that any outlier method flags.

    Kept are rows of at least `min_qty` units whose product's stock covers at
    most `max_days` days: sales that may have emptied the shelf.
    """
    from shelfwise.plans.replenishment import ReplenishmentPlan

    x, cut = Extract(spark, root), ts(as_of)
    # Four methods read the same year of lines: compute it once.
    base = materialize(baseline_lines(x.sale_orders, x.order_lines, cut))
    keyed = base.select("sale_id", "product_id", "sale_ts", "customer_id", "quantity")
    null_d = F.lit(None).cast("double")

    def tag(df, name, stat):
        cols = {m: F.lit(m == name) for m in ("zscore", "tukey", "trailing", "mad")}
        stats = {"z": null_d, "tukey_distance": null_d, "trailing_ratio": null_d, "mad_score": null_d}
        stats[stat[0]] = stat[1]
        return df.select("sale_id", "product_id", F.to_date("sale_ts").alias("day"), "quantity",
                         *[c.alias(k) for k, c in cols.items()], *[c.alias(k) for k, c in stats.items()])

    z = zscore_of(base.where(F.col("customer_id").isNotNull()), cut)
    z_lines = z.select("product_id", "sale_ts", "customer_id", "z").join(keyed, ["product_id", "sale_ts", "customer_id"])
    parts = [
        tag(z_lines, "zscore", ("z", F.col("z"))),
        tag(tukey_of(base, cut, min_qty), "tukey", ("tukey_distance", F.col("distance"))),
        tag(trailing_ratio_of(base, cut, 30, min_qty), "trailing", ("trailing_ratio", F.col("ratio"))),
        tag(mad_of(base, cut), "mad", ("mad_score", F.col("score"))),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    flags = ("zscore", "tukey", "trailing", "mad")
    out = union.groupBy("sale_id", "product_id", "day").agg(
        F.max("quantity").alias("quantity"),
        *[F.bool_or(f).alias(f) for f in flags],
        *[F.max(s).alias(s) for s in ("z", "tukey_distance", "trailing_ratio", "mad_score")],
    )
    plan = ReplenishmentPlan(spark, root, as_of)
    out = gate_by_cover(out.where(F.col("quantity") >= min_qty), plan.coverage(), plan.stock, max_days)
    names = F.array_sort(F.filter(F.array(*[F.when(F.col(f), F.lit(f)) for f in flags]), lambda e: e.isNotNull()))
    out = out.withColumn("methods", F.size(names)).withColumn("method_names", F.array_join(names, ","))
    return conform(out, CONSOLIDATED_DDL)
