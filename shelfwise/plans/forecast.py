"""Return forecast for frequent customers (six or more completed sales).

Gaps between consecutive purchases give a buying rhythm (cadence) and its
regularity; half-month slots of the recent calendar give the chance of a
purchase in each half of the coming months; the cadence projects the next
purchase date. Gaps come from `with_next`, which splits each customer's
ordering by day, so a customer with a huge history is not one window task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import DEFAULT_AS_OF
from shelfwise.functions import conform, half_up, ts, whole_days
from shelfwise.operators.sales import completed_sales
from shelfwise.operators.sequence import with_next
from shelfwise.session import materialize
from shelfwise.sources.tables import Extract

MIN_ORDERS = 6
# Upper mean-gap limits (days) of 'every K months', K = 2..6.
MONTH_STEPS = [(75, 2), (105, 3), (135, 4), (165, 5), (195, 6)]

CADENCE_DDL = (
    "customer_id bigint, orders bigint, mean_gap double, median_gap double, std_gap double, span int, "
    "per_week double, weekdays int, cadence string, regularity string, preferred_half string"
)


def customer_sales(sale_orders: DataFrame, as_of) -> DataFrame:
    """Completed sales with a customer, computed once: rhythm and slots both read them."""
    return materialize(completed_sales(sale_orders, ts(as_of), cols=("customer_id", "sale_ts"), with_customer=True))


def cadence_label(per_week: Column, weekdays: Column, mean_gap: Column, std_gap: Column, span: Column) -> Column:
    label = (
        F.when(span < 30, "insufficient history")
        .when((per_week >= 4) & (weekdays >= 4), "daily")
        .when(per_week >= 3, "3x weekly")
        .when(per_week >= 2, "2x weekly")
        .when(per_week >= 0.8, "weekly")
        .when(mean_gap <= 20, "2x fortnightly")
        .when(mean_gap <= 35, F.when(std_gap <= 7, "fortnightly").otherwise("monthly"))
    )
    for limit, k in MONTH_STEPS:
        label = label.when(mean_gap <= limit, f"every {k} months")
    months = F.bround(mean_gap / 30.0, 0).cast("int")
    return label.otherwise(F.format_string("every %d months", months))


def cadence_of(sales: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Gap statistics and rhythm of each customer with at least `min_orders` sales.

    Every customer is aggregated and the rare ones dropped afterwards: a join
    on the customer first would leave all sales of one customer in one task.
    """
    seq = with_next(sales, ["customer_id"], ["sale_ts", "sale_id"], F.to_date("sale_ts"))
    gaps = seq.select(
        "customer_id", "sale_ts",
        F.when(F.col("next").isNotNull(), whole_days("sale_ts", F.col("next.sale_ts"))).alias("gap"),
    )
    wd = F.weekday("sale_ts")
    stats = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("gap").alias("mean_gap"),
        F.median("gap").alias("median_gap"),
        F.stddev_samp("gap").alias("std_gap"),
        F.min("sale_ts").alias("first_sale"),
        F.max("sale_ts").alias("last_sale"),
        F.size(F.collect_set(F.when(wd < 5, wd))).alias("weekdays"),
        F.count_if(F.dayofmonth("sale_ts") <= 15).alias("_first_half"),
    ).where(F.col("orders") >= min_orders)
    span = whole_days("first_sale", "last_sale")
    stats = stats.withColumn("span", span).withColumn(
        "per_week", F.try_divide(F.col("orders") * 7.0, F.col("span").cast("double"))
    )
    mean, std = F.col("mean_gap"), F.col("std_gap")
    first, second = F.col("_first_half"), F.col("orders") - F.col("_first_half")
    return stats.select(
        "customer_id", "orders", "mean_gap", F.col("median_gap").cast("double").alias("median_gap"), "std_gap",
        "span", "per_week", "weekdays",
        cadence_label(F.col("per_week"), F.col("weekdays"), mean, std, F.col("span")).alias("cadence"),
        F.when(std < 0.2 * mean, "very regular").when(std < 0.4 * mean, "regular").otherwise("irregular").alias("regularity"),
        F.when(F.abs(first - second) > 0.3 * F.col("orders"), F.when(first > second, "first").otherwise("second")).alias("preferred_half"),
        "first_sale", "last_sale",
    )


def half_month_slots(sales: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Share of first and second month halves holding a sale, latest 12 slots.

    Slots are the two halves of each month whose first day lies between the
    first and last sale dates; fewer than 6 slots drops the customer. Sales
    are first reduced to one row per customer and month, so a customer's list
    of months is bounded by the calendar.
    """
    d = F.to_date("sale_ts")
    monthly = sales.groupBy("customer_id", F.trunc(d, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.min(d).alias("first_date"),
        F.bool_or(F.dayofmonth(d) <= 15).alias("h1"), F.bool_or(F.dayofmonth(d) > 15).alias("h2"),
    )
    per = monthly.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"), F.min("first_date").alias("first_date"), F.max("month").alias("last_slot_month"),
        F.collect_list(F.struct("month", "h1", "h2")).alias("held"),
    ).where(F.col("orders") >= min_orders)
    first_month = F.when(F.dayofmonth("first_date") == 1, F.col("first_date")).otherwise(
        F.add_months(F.trunc("first_date", "month"), 1)
    )
    months = F.greatest(F.lit(0), F.months_between("last_slot_month", first_month).cast("int") + 1)
    per = per.withColumn("months", months).where(F.col("months") * 2 >= 6)
    window = F.least(F.col("months"), F.lit(6))
    start = F.add_months("last_slot_month", 1 - window)

    def share(half: str) -> Column:
        return F.size(F.filter("held", lambda m: m[half] & (m["month"] >= start))) / window

    return per.select(
        "customer_id", (F.col("months") * 2).alias("slots"), share("h1").alias("p_first"), share("h2").alias("p_second"),
        "last_slot_month",
    ).withColumn("regularity", F.greatest("p_first", "p_second"))


def forecast_rows(prob: DataFrame, months: int = 6) -> DataFrame:
    """Twelve rows per customer: both halves of the next `months` months."""
    steps = F.sequence(F.lit(1), F.lit(months))
    return prob.select(
        "customer_id", "p_first", "p_second",
        F.explode(F.transform(steps, lambda k: F.add_months("last_slot_month", k))).alias("month"),
    ).select(
        "customer_id", "month",
        F.explode(F.array(
            F.struct(F.lit(1).alias("half"), F.col("p_first").alias("probability")),
            F.struct(F.lit(2).alias("half"), F.col("p_second").alias("probability")),
        )).alias("h"),
    ).select("customer_id", "month", "h.half", "h.probability")


def next_purchase_of(cadence: DataFrame, as_of) -> DataFrame:
    """Adds the next purchase expected from the cadence, or inactive."""
    c = F.col("cadence")
    idle = whole_days("last_sale", ts(as_of))
    k_months = F.regexp_extract(c, r"^every (\d+) months$", 1)
    k = F.when(k_months != "", k_months.cast("int"))
    inactive = (idle > 180) | (c == "insufficient history") | (k > 6)
    last = F.col("last_sale")
    by_days = (
        F.when(c == "daily", 1).when(c == "3x weekly", 2).when(c == "2x weekly", 3)
        .when(c == "weekly", 7).when(c.isin("2x fortnightly", "fortnightly"), 15)
    )
    by_months = F.when(c == "monthly", 1).otherwise(k)
    nxt = F.when(by_days.isNotNull(), F.timestamp_add("DAY", by_days, last)).when(
        by_months.isNotNull(), F.timestamp_add("MONTH", by_months, last)
    )
    return cadence.select(
        "*",
        F.when(inactive, F.lit(None)).otherwise(nxt).cast("timestamp_ntz").alias("next_purchase"),
        F.when(inactive, "inactive").otherwise("active").alias("status"),
        half_up(idle / 30.0, 1).alias("idle_months"),
    )


# ---------------------------------------------------------------- jobs

def purchase_cadence(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Buying rhythm and regularity of each frequent customer."""
    return conform(cadence_of(customer_sales(Extract(spark, root).sale_orders, as_of)), CADENCE_DDL)


PROB_DDL = "customer_id bigint, slots int, p_first double, p_second double, regularity double, last_slot_month date"


def half_month_probability(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of recent month halves holding a purchase, per frequent customer."""
    sales = completed_sales(
        Extract(spark, root).sale_orders, ts(as_of), cols=("customer_id", "sale_ts"), with_customer=True
    )
    return conform(half_month_slots(sales), PROB_DDL)


def half_month_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Chance of a purchase in each half of the next six months."""
    prob = half_month_probability(spark, root, as_of)
    return conform(forecast_rows(prob), "customer_id bigint, month date, half int, probability double")


NEXT_DDL = (
    "customer_id bigint, cadence string, last_sale timestamp_ntz, next_purchase timestamp_ntz, "
    "status string, idle_months double"
)


def next_purchase_date(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expected next purchase per frequent customer, or inactive."""
    cad = cadence_of(customer_sales(Extract(spark, root).sale_orders, as_of))
    return conform(next_purchase_of(cad, as_of), NEXT_DDL)


FORECAST_DDL = (
    "customer_id bigint, mean_probability double, min_probability double, max_probability double, "
    "regularity double, orders bigint, cadence string, regularity_label string, last_sale timestamp_ntz, "
    "next_purchase timestamp_ntz, status string, name string, person_type string"
)


def _as_percent(col: Column) -> Column:
    return F.round(F.round(col, 2) * 100.0, 2)


def return_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """The published return forecast: probabilities, rhythm, next purchase, name."""
    from shelfwise.session import publish_root
    from shelfwise.sources.lake import replace_table

    x = Extract(spark, root)
    sales = customer_sales(x.sale_orders, as_of)
    prob = half_month_slots(sales)
    nxt = next_purchase_of(cadence_of(sales), as_of).withColumnRenamed("regularity", "regularity_label")
    people = x.shoppers.select("customer_id", "name", "person_type")
    out = (
        prob.join(nxt, "customer_id")
        .join(people, "customer_id", "left")
        .select(
            "customer_id",
            _as_percent((F.col("p_first") + F.col("p_second")) / 2).alias("mean_probability"),
            _as_percent(F.least("p_first", "p_second")).alias("min_probability"),
            _as_percent(F.greatest("p_first", "p_second")).alias("max_probability"),
            _as_percent(F.col("regularity")).alias("regularity"),
            "orders", "cadence", "regularity_label", "last_sale", "next_purchase", "status", "name", "person_type",
        )
    )
    published = replace_table(conform(out, FORECAST_DDL), f"{publish_root(spark, target)}/analytics/return_forecast")
    return conform(published, FORECAST_DDL)


BACKTEST_DDL = "cadence string, forecasts bigint, returned bigint, within_week bigint, mean_error double"


def return_forecast_backtest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, horizon: int = 90) -> DataFrame:
    """Purchases forecast `horizon` days ago against those customers then made, per cadence.

    An error is the number of calendar days between the forecast and the
    first actual purchase after the forecast was made.
    """
    end = ts(as_of)
    cut = F.timestamp_add("DAY", F.lit(-horizon), end)
    sales = customer_sales(Extract(spark, root).sale_orders, as_of)
    forecasts = next_purchase_of(cadence_of(sales.where(F.col("sale_ts") <= cut)), cut).where(
        (F.col("status") == "active") & (F.col("next_purchase") <= end)
    )
    actual = sales.where(F.col("sale_ts") > cut).groupBy("customer_id").agg(F.min("sale_ts").alias("actual"))
    error = F.abs(F.datediff("next_purchase", "actual"))
    out = forecasts.join(actual, "customer_id", "left").groupBy("cadence").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count("actual").alias("returned"),
        F.count_if(error <= 7).alias("within_week"), F.avg(error).alias("mean_error"),
    )
    return conform(out, BACKTEST_DDL)
