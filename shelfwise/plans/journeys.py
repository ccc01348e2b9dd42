"""Product sequences that customers follow over time."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import conform
from shelfwise.operators.asof import with_latest
from shelfwise.operators.busy import busy_days, busy_keys
from shelfwise.operators.sales import completed_sales, sale_lines
from shelfwise.plans.crosssell import count_pairs
from shelfwise.session import materialize
from shelfwise.sources.tables import Extract


def journeys(visits: DataFrame, least: int, max_gap: int) -> DataFrame:
    """(products, customers) of the sequences that at least `least` customers follow.

    `visits` has distinct (customer_id, product_id, sale_ts) rows. A sequence
    grows by one product at a time, and only if the sequences without its
    first and without its last product are frequent. For each one only the
    times at which a customer completes it are kept: a later product follows
    if the latest completion before it is recent enough.
    """
    enough = lambda rows, key: rows.select(key, "customer_id").distinct().groupBy(key).agg(F.count("*").alias("customers")).where(F.col("customers") >= least)
    visits = materialize(visits.join(enough(visits, "product_id"), "product_id", "left_semi").select("customer_id", "product_id", "sale_ts"))
    met = count_pairs(visits.select("customer_id", "product_id").distinct(), "customer_id").where(F.col("both") >= least)
    step = lambda a, b: F.struct(F.col(a).alias("journey"), F.col(b).alias("product_id"), F.array(a, b).alias("products"))
    same = F.array("product_id", "product_id").alias("products")
    steps = met.select(F.inline(F.array(step("a", "b"), step("b", "a")))).unionAll(visits.select(F.col("product_id").alias("journey"), "product_id", same).distinct())
    done = visits.select(F.col("product_id").alias("journey"), "customer_id", "sale_ts")
    # A customer's purchases of one product are put in order together, unless they are very many.
    often = busy_keys(visits, ["customer_id", "product_id"]).select("customer_id").distinct()
    busy = busy_days(often, visits.select(F.to_date("sale_ts")))
    found = []
    while True:
        # Sequences are numbered, so that their products do not travel with every purchase.
        steps = materialize(steps.withColumn("longer", F.monotonically_increasing_id()))
        before = done.join(steps, "journey").select("longer", "customer_id", "sale_ts", F.col("sale_ts").alias("before"))
        then = visits.join(steps, "product_id").select("longer", "customer_id", "sale_ts")
        then = with_latest(then, before, ["longer", "customer_id"], "sale_ts", "before", "since", strict=True, busy=busy)
        then = then.where(F.col("sale_ts") <= F.timestamp_add("DAY", F.lit(max_gap), F.col("since")))
        done = materialize(then.select(F.col("longer").alias("journey"), "customer_id", "sale_ts"))
        followed = materialize(enough(done, "journey").join(steps.select(F.col("longer").alias("journey"), "products"), "journey"))
        found.append(followed.select("products", "customers"))
        if followed.isEmpty():
            break
        length = F.size("products")
        starts = followed.select("journey", "products", F.slice("products", F.lit(2), length - 1).alias("middle"))
        ends = followed.select(F.slice("products", F.lit(1), length - 1).alias("middle"), F.element_at("products", -1).alias("product_id"))
        steps = starts.join(ends, "middle").select("journey", "product_id", F.concat("products", F.array("product_id")).alias("products"))
    result = found[0]
    for longer in found[1:]:
        result = result.unionAll(longer)
    return result


def product_journeys(spark: SparkSession, root: str, max_gap: int = 90, min_share: float = 0.05) -> DataFrame:
    """Which products customers buy one after another, each within max_gap days of the one before."""
    x = Extract(spark, root)
    sales = completed_sales(x.sale_orders, cols=("customer_id", "sale_ts"), with_customer=True)
    lines = sale_lines(sales, x.order_lines, ("product_id", "item_type"), ("customer_id", "sale_ts"))
    visits = lines.where((F.col("item_type") == "P") & F.col("product_id").isNotNull()).select("customer_id", "product_id", "sale_ts").distinct()
    visits = materialize(visits)
    customers = visits.select("customer_id").distinct().count()
    followed = journeys(visits, max(1, math.ceil(Decimal(str(min_share)) * customers)), max_gap)
    return conform(followed.withColumn("share", F.col("customers") / F.lit(customers)), "products array<bigint>, customers bigint, share double")
