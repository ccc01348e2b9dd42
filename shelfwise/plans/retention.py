"""Recurrence and retention of customers over observed periods.

A customer is active in a period when it has a completed sale in it. Each
period is compared with the previous *observed* period (the previous one
holding any completed sale), not the previous calendar period, and "new"
means absent from that previous period, not first-ever.

The core is one distinct (customer, period) table; the periods themselves
are a tiny table (one row per month at most) ranked with a window and
joined back by broadcast, so no window runs over customer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import DEFAULT_AS_OF
from shelfwise.functions import conform, half_up, pct, ts
from shelfwise.operators.sales import completed_sales
from shelfwise.session import materialize
from shelfwise.sources.tables import Extract


def customer_sales(sale_orders: DataFrame, as_of) -> DataFrame:
    return completed_sales(sale_orders, ts(as_of), cols=("customer_id", "sale_ts"), with_customer=True)


def active_periods(sales: DataFrame, grain: str) -> DataFrame:
    """Distinct (customer_id, period) with period the first day of the grain."""
    return sales.select("customer_id", F.trunc(F.col("sale_ts").cast("date"), grain).alias("period")).distinct()


def period_recurrence(active: DataFrame) -> DataFrame:
    """Per observed period but the first: total, returning, previous total."""
    active = materialize(active)
    periods = active.select("period").distinct()
    ranked = periods.withColumn("idx", F.row_number().over(Window.orderBy("period")))
    tagged = active.join(F.broadcast(ranked), "period")
    totals = tagged.groupBy("idx", "period").agg(F.count(F.lit(1)).alias("total"))
    prev_members = tagged.select("customer_id", (F.col("idx") + 1).alias("idx"))
    returning = tagged.join(prev_members, ["customer_id", "idx"]).groupBy("idx").agg(
        F.count(F.lit(1)).alias("returning")
    )
    prev_totals = totals.select((F.col("idx") + 1).alias("idx"), F.col("total").alias("previous_total"))
    return (
        totals.join(prev_totals, "idx")
        .join(returning, "idx", "left")
        .withColumn("returning", F.coalesce("returning", F.lit(0)))
        .withColumn("new", F.col("total") - F.col("returning"))
    )


def monthly_retention(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of the previous active month's customers who bought again."""
    x = Extract(spark, root)
    rec = period_recurrence(active_periods(customer_sales(x.sale_orders, as_of), "month"))
    out = rec.select(
        F.col("period").alias("month"),
        F.col("returning").alias("retained"),
        F.col("previous_total").alias("previous_customers"),
        pct("returning", "previous_total").alias("retention_rate"),
    )
    return conform(out.orderBy("month"), "month date, retained bigint, previous_customers bigint, retention_rate double")


def quarterly_recurrence(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total, returning and new customers per quarter against the previous active one."""
    x = Extract(spark, root)
    rec = period_recurrence(active_periods(customer_sales(x.sale_orders, as_of), "quarter"))
    out = rec.select(
        F.year("period").alias("year"),
        F.quarter("period").alias("quarter"),
        "total", "returning", "new",
        pct("returning", "previous_total").alias("recurrence_rate"),
    )
    return conform(
        out.orderBy("year", "quarter"),
        "year int, quarter int, total bigint, returning bigint, new bigint, recurrence_rate double",
    )


def annual_recurrence(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total, returning and new customers per year, with their shares."""
    x = Extract(spark, root)
    rec = period_recurrence(active_periods(customer_sales(x.sale_orders, as_of), "year"))
    out = rec.select(
        F.year("period").alias("year"),
        "total", "returning", "new",
        pct("returning", "previous_total").alias("recurrence_rate"),
        pct("new", "total").alias("new_pct"),
        pct("returning", "total").alias("returning_pct"),
    )
    return conform(
        out.orderBy("year"),
        "year int, total bigint, returning bigint, new bigint, recurrence_rate double, "
        "new_pct double, returning_pct double",
    )


def cohort_retention(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fraction of each first-purchase-year cohort still buying N years later."""
    x = Extract(spark, root)
    years = active_periods(customer_sales(x.sale_orders, as_of), "year").select(
        "customer_id", F.year("period").alias("year")
    )
    cohorts = years.groupBy("customer_id").agg(F.min("year").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        years.join(cohorts, "customer_id")
        .groupBy("cohort", (F.col("year") - F.col("cohort")).alias("years_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    out = counts.join(sizes, "cohort").withColumn(
        "rate", F.col("customers").cast("double") / F.col("cohort_size").cast("double")
    )
    return conform(
        out.orderBy("cohort", "years_since"),
        "cohort int, years_since int, customers bigint, cohort_size bigint, rate double",
    )


def retention_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean, min and max rate per grain; mean new and returning customers."""
    m = monthly_retention(spark, root, as_of).select(
        F.lit("month").alias("grain"), F.col("retention_rate").alias("rate"),
        F.lit(None).cast("double").alias("new"), F.col("retained").cast("double").alias("returning"),
    )
    q = quarterly_recurrence(spark, root, as_of).select(
        F.lit("quarter").alias("grain"), F.col("recurrence_rate").alias("rate"),
        F.col("new").cast("double"), F.col("returning").cast("double"),
    )
    y = annual_recurrence(spark, root, as_of).select(
        F.lit("year").alias("grain"), F.col("recurrence_rate").alias("rate"),
        F.col("new").cast("double"), F.col("returning").cast("double"),
    )
    stats = m.unionByName(q).unionByName(y).groupBy("grain").agg(
        half_up(F.avg("rate")).alias("mean_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        half_up(F.avg("new")).alias("mean_new"),
        half_up(F.avg("returning")).alias("mean_returning"),
    )
    grains = spark.createDataFrame([("month",), ("quarter",), ("year",)], "grain string")
    out = grains.join(stats, "grain", "left")
    return conform(
        out,
        "grain string, mean_rate double, min_rate double, max_rate double, mean_new double, mean_returning double",
    )
