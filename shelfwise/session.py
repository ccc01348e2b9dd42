"""Session settings and the shared working folder.

Jobs never pick a machine-local folder: anything they persist (published
tables, lineage cuts, stream checkpoints) goes under the cluster's shared
checkpoint folder, read from the session (`spark.checkpoint.dir`), unless
the caller passes an explicit target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs are written for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from `spark.checkpoint.dir` or the context's checkpoint folder; with
    neither set, a folder under the warehouse, never a node-local one.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    # The warehouse is shared by all executors too.
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def publish_root(spark: SparkSession, target: str | None = None) -> str:
    """Where published tables go: `target`, else `<shared dir>/published`."""
    return target.rstrip("/") if target else f"{shared_dir(spark)}/published"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage with a reliable checkpoint.

    For an intermediate table that several branches of one job read (basket
    lines, per-product stock, per-customer metrics): each branch then scans
    the checkpoint instead of re-running the whole upstream plan, and the
    extract is scanned once. The checkpoint is written to the shared folder,
    so losing the executor that computed it loses nothing; the partitioning
    of the result is kept, so joins on the same key do not shuffle again.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
