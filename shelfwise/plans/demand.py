"""Next month's demand of each product.

Several simple estimates are made from the twelve months before a month.
Which one to trust depends on how regularly a product sells, and is learned
from how far each was off in the three months before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import DEFAULT_AS_OF
from shelfwise.functions import conform, ts
from shelfwise.operators.sales import completed_sales, sale_lines
from shelfwise.session import materialize
from shelfwise.sources.tables import Extract

HISTORY = 12  # months that an estimate uses
TRIALS = 3  # earlier months on which the estimates are tried
FORECAST_DDL = "month date, product_id bigint, forecast double, moving_avg double, actual decimal(28,3)"


def _mean(months: Column, last: int) -> Column:
    return F.aggregate(F.slice(months, -last, last), F.lit(0.0), lambda total, units: total + units) / last


def _median(months: Column, last: int) -> Column:
    ordered = F.array_sort(F.slice(months, -last, last))
    return (ordered[(last - 1) // 2] + ordered[last // 2]) / 2


def estimates(months: Column) -> dict[str, Column]:
    """Ways to guess the next of an array of monthly units."""
    return {
        "median_12": _median(months, 12), "median_6": _median(months, 6), "mean_12": _mean(months, 12),
        "between": (_median(months, 12) + _mean(months, 12)) / 2, "recent": (_median(months, 12) + _median(months, 4)) / 2,
    }


def demand_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Units that each product will sell in the month starting at as_of, and the same forecast for the month before.

    The month before shows how well the method does: it is forecast without
    its own sales, beside the mean of the three months before it.
    """
    x = Extract(spark, root)
    cut = ts(as_of)
    first = F.timestamp_add("MONTH", F.lit(-(HISTORY + TRIALS + 1)), cut)
    sales = completed_sales(x.sale_orders, cut, cols=("sale_ts",), strict=True).where(F.col("sale_ts") >= first)
    lines = sale_lines(sales, x.order_lines, ("product_id", "quantity"), ("sale_ts",)).where(F.col("product_id").isNotNull())
    place = F.timestamp_diff("MONTH", first, F.col("sale_ts")).cast("int")
    sold = lines.groupBy("product_id", place.alias("place")).agg(F.sum("quantity").alias("units"))
    # At most one entry for each month.
    sold = sold.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "units"))).alias("sold"))

    target = F.explode(F.sequence(F.lit(HISTORY), F.lit(HISTORY + TRIALS + 1))).alias("target")
    months = F.sequence(F.col("target") - HISTORY, F.col("target") - 1)
    rows = sold.select("product_id", "sold", target).withColumns({
        "months": F.transform(months, lambda m: F.coalesce(F.col("sold")[m], F.lit(0)).cast("double")),
        "active": F.size(F.filter(months, lambda m: F.col("sold")[m].isNotNull())),
        "actual": F.coalesce(F.col("sold")[F.col("target")], F.lit(0)),
    }).where("active > 0")
    guesses = F.array(*[F.struct(F.lit(name).alias("way"), guess.alias("guess")) for name, guess in estimates(F.col("months")).items()])
    rows = materialize(rows.select("product_id", "target", "active", "actual", _mean(F.col("months"), 3).alias("moving_avg"), guesses.alias("guesses")))

    # A few rows for each month: one for each number of active months and way.
    tried = rows.where(F.col("target") <= HISTORY + TRIALS).select("target", "active", "actual", F.inline("guesses"))
    errors = tried.groupBy("target", "active", "way").agg(F.sum(F.abs(F.col("guess") - F.col("actual"))).alias("error"))
    later = F.explode(F.sequence(F.greatest(F.col("target") + 1, F.lit(HISTORY + TRIALS)), F.least(F.col("target") + TRIALS, F.lit(HISTORY + TRIALS + 1))))
    errors = errors.where(F.col("target") + TRIALS >= HISTORY + TRIALS).select("active", "way", "error", later.alias("target"))
    errors = errors.groupBy("target", "active", "way").agg(F.sum("error").alias("error"))
    order = Window.partitionBy("target", "active").orderBy("error", "way")
    best = errors.withColumn("place", F.row_number().over(order)).where("place = 1").select("target", "active", "way")

    chosen = rows.where(F.col("target") >= HISTORY + TRIALS).join(F.broadcast(best), ["target", "active"], "left")
    by_way = F.map_from_entries("guesses")
    month = F.timestamp_add("MONTH", F.col("target"), first).cast("date")
    return conform(chosen.select(
        month.alias("month"), "product_id", F.greatest(F.coalesce(by_way[F.col("way")], by_way["median_12"]), F.lit(0.0)).alias("forecast"), "moving_avg",
        F.when(F.col("target") == HISTORY + TRIALS, F.col("actual")).alias("actual"),
    ), FORECAST_DDL)
