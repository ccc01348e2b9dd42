"""Lake ingestion, publishing and the daily analytics refresh.

These jobs move finished results to their readers: the file lake layers
(transient CSV, stamped bronze, keyed silver, dated gold), replacement of
published tables whose columns evolve, one result written to several
schemas, delimited report exports, and the daily run that rebuilds every
analytical table for a tenant when imports are pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import DEFAULT_AS_OF
from shelfwise.config import DEFAULT_PROFILE, TenantProfile
from shelfwise.functions import conform, ts
from shelfwise.session import publish_root, shared_dir
from shelfwise.sources import lake
from shelfwise.sources.imports import pending_counts, stamp_processed, LOG_DDL
from shelfwise.sources.tables import SCHEMAS, Extract

GOLD_DDL = SCHEMAS["skus"] + ", extracted_at timestamp_ntz, bk_columns string, run_date date"


def lake_layer_ingest(
    spark: SparkSession,
    root: str,
    extracted_at="2025-07-01 06:00:00",
    run_date="2025-07-01",
    key_cols=("product_id",),
    target: str | None = None,
) -> DataFrame:
    """Carry the product extract through transient, bronze, silver and gold.

    Returns the gold rows of `run_date`; a rerun replaces only that date.
    """
    base = f"{target or shared_dir(spark)}/lake"
    products = Extract(spark, root).skus
    csv_path = lake.land_transient(products, base, "skus")
    bronze = lake.to_bronze(spark, csv_path, SCHEMAS["skus"], base, "skus", extracted_at)
    silver = lake.to_silver(bronze, list(key_cols), base, "skus")
    gold = lake.to_gold(silver, base, "skus", run_date)
    return conform(gold, GOLD_DDL)


def publish_to_targets(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, tenant: str = "casa-aurora",
                       target: str | None = None) -> DataFrame:
    """Live stock levels written once to the analytics, core and shared schemas.

    The core copy is narrower; the shared copy carries a tenant column.
    Returns one row per target with its column and row counts, read back.
    """
    from shelfwise.plans.questions import LIVE_DDL, live_stock_of

    levels = conform(live_stock_of(Extract(spark, root), ts(as_of)), LIVE_DDL)
    path = f"{publish_root(spark, target)}/stock_levels"
    written = lake.publish(
        levels,
        path,
        [("analytics", None, None), ("core", ["product_id", "stock", "band"], None), ("shared", None, tenant)],
    )
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("target"), F.lit(len(df.columns)).alias("columns"), "rows"
        )
        for name, df in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "target string, columns int, rows bigint")


REPORT_DDL = "year int, sales bigint, revenue decimal(28,2), stores string"


def report_csv_export(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, sep: str = ";",
                      target: str | None = None) -> DataFrame:
    """Yearly sales report exported as ';'-delimited UTF-8 text.

    The list of selling stores becomes '|'-joined text. Returns the file
    read back with its declared schema.
    """
    from shelfwise.operators.sales import completed_sales

    sales = completed_sales(Extract(spark, root).sale_orders, ts(as_of), cols=("store_id", "sale_ts", "total"))
    report = sales.groupBy(F.year("sale_ts").alias("year")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("total").alias("revenue"),
        F.sort_array(F.collect_set("store_id")).alias("stores"),
    ).orderBy("year")
    path = lake.export_csv(report, f"{publish_root(spark, target)}/reports/yearly_sales", sep=sep)
    return conform(lake.read_csv(spark, path, REPORT_DDL, sep=sep), REPORT_DDL)


def import_log(extracted: DataFrame, published: DataFrame | None) -> DataFrame:
    """The extracted import log with the stamps of earlier refreshes, which only the published log has."""
    if published is None:
        return extracted
    stamps = published.where(F.col("processed_ts").isNotNull()).groupBy("log_id").agg(F.max("processed_ts").alias("_stamp"))
    joined = extracted.join(stamps, "log_id", "left").withColumn("processed_ts", F.coalesce("_stamp", "processed_ts"))
    return joined.select(extracted.columns)


def daily_analytics_refresh(
    spark: SparkSession,
    root: str,
    tenant: str = "casa-aurora",
    as_of=DEFAULT_AS_OF,
    run_at="2025-07-01 06:00:00",
    target: str | None = None,
    profile: TenantProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Gate on the tenant's pending imports, rebuild and publish every table.

    Segments and atypical sales follow the tenant's profile.
    Segments are rebuilt only on the first day of a month. When the tenant
    has no pending import nothing runs and the summary is empty. After the
    tables are published the tenant's import log rows are stamped. Returns
    one row per published table with its row count.
    """
    from shelfwise.functions.columns import as_datetime
    from shelfwise.plans import anomalies, forecast, inventory, quotes, replenishment, retention, revenue, segmentation

    x = Extract(spark, root)
    base = f"{publish_root(spark, target)}/{tenant}"
    log = import_log(x.import_runs, lake.read_current(spark, f"{base}/config/import_log"))
    gate = pending_counts(log).where(F.col("tenant") == tenant).first()
    schema = "table string, rows bigint"
    if gate is None or not gate["run_needed"]:
        return spark.createDataFrame([], schema)
    # Two reports each read the stock and its sales, and the demand and its cover: compute them once.
    stocked, demanded = inventory.InventoryPlan(spark, root, as_of), replenishment.ReplenishmentPlan(spark, root, as_of)
    jobs = {
        "annual_revenue": lambda: revenue.annual_revenue(spark, root, as_of, target=base),
        "monthly_revenue": lambda: revenue.monthly_store_revenue(spark, root, as_of, target=base),
        "daily_revenue": lambda: revenue.daily_store_revenue(spark, root, as_of, target=base),
        "inventory": lambda: inventory.inventory_report(spark, root, as_of, target=base, plan=stocked),
        "inventory_kpis": lambda: inventory.inventory_kpis(spark, root, as_of, target=base, plan=stocked),
        "return_forecast": lambda: forecast.return_forecast(spark, root, as_of, target=base),
        "purchase_recommendation": lambda: replenishment.replenishment_report(spark, root, as_of, target=base, plan=demanded),
        "atypical_sales": lambda: anomalies.atypical_sales_report(
            spark, root, as_of, profile.anomalies.method, profile.anomalies.min_qty, profile.anomalies.max_cover_days, base, demanded
        ),
        "quote_analysis": lambda: quotes.quote_conversion(spark, root, as_of, target=base),
    }
    for name, fn in (
        ("monthly_recurrence", retention.monthly_retention),
        ("quarterly_recurrence", retention.quarterly_recurrence),
        ("annual_recurrence", retention.annual_recurrence),
        ("cohort_retention", retention.cohort_retention),
    ):
        jobs[name] = (lambda f=fn, n=name: lake.replace_table(f(spark, root, as_of), f"{base}/analytics/{n}"))
    if as_datetime(as_of).day == 1:
        jobs["segments"] = lambda: segmentation.segment_table_refresh(spark, root, as_of, base, profile)
        jobs["segment_metrics"] = lambda: segmentation.segment_daily_metrics(spark, root, as_of, base, profile)
    counts = []
    for name, job in jobs.items():
        published = job()
        counts.append(published.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    stamped = conform(stamp_processed(log, tenant, run_at), LOG_DDL)
    lake.replace_table(stamped, f"{base}/config/import_log")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return conform(out, schema)
