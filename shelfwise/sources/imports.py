"""The import log: the gate of the daily run and its completion stamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import conform, ts
from shelfwise.session import publish_root
from shelfwise.sources.lake import replace_table
from shelfwise.sources.tables import Extract

LOG_DDL = "log_id bigint, tenant string, imported_ts timestamp_ntz, processed_ts timestamp_ntz, message string"


def pending_counts(log: DataFrame) -> DataFrame:
    """Per tenant: imports with no processing time, and whether a run is due."""
    out = log.groupBy("tenant").agg(F.count_if(F.col("processed_ts").isNull()).alias("pending"))
    return out.withColumn("run_needed", F.col("pending") > 0)


def stamp_processed(log: DataFrame, tenant: str, run_at) -> DataFrame:
    """Every row of `tenant`, pending or not, gets `run_at`; others unchanged."""
    stamped = F.when(F.col("tenant") == F.lit(tenant), ts(run_at)).otherwise(F.col("processed_ts"))
    return log.withColumn("processed_ts", stamped)


def pending_imports(spark: SparkSession, root: str) -> DataFrame:
    """Pending import count per tenant: the gate of the daily analytics run."""
    x = Extract(spark, root)
    return conform(pending_counts(x.import_runs), "tenant string, pending bigint, run_needed boolean")


def mark_imports_processed(
    spark: SparkSession,
    root: str,
    tenant: str = "casa-aurora",
    run_at="2025-07-03 06:00:00",
    target: str | None = None,
) -> DataFrame:
    """Stamp a tenant's import log rows and replace the published log table.

    Write errors propagate to the caller; the run is not reported as done.
    """
    x = Extract(spark, root)
    stamped = conform(stamp_processed(x.import_runs, tenant, run_at), LOG_DDL)
    published = replace_table(stamped, f"{publish_root(spark, target)}/config/import_log")
    return conform(published, LOG_DDL)
