"""Tables kept by key, where an update rewrites only the rows near it.

Rows are split into buckets by a hash of their key. A merge writes one new
version folder with the buckets its updates touch, whole; every other bucket
stays where it was. The state of a bucket is in the latest committed version
that holds it, so nothing is changed in place and a failed merge leaves the
table as it was. Choose the number of buckets so that one holds a few
gigabytes at most; it is fixed by the first merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import materialize
from shelfwise.sources.lake import committed_versions, list_folders, next_version_path, upsert, version_path

BUCKETS = 64
PREFIX = "bucket_of_"


def bucket_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that holds each bucket's current rows, by bucket name."""
    current = {}
    for version in committed_versions(spark, path):
        folder = version_path(path, version)
        current.update({name: f"{folder}/{name}" for name in list_folders(spark, folder) if name.startswith(PREFIX)})
    return current


def read_keyed(spark: SparkSession, path: str, schema) -> DataFrame:
    """All current rows; none if nothing was merged yet."""
    return _read(spark, list(bucket_folders(spark, path).values()), schema)


def _read(spark: SparkSession, folders: list[str], schema) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge(updates: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], buckets: int = BUCKETS) -> None:
    """Insert new keys and replace known ones; per key the row greatest by `order` stays.

    Merging the same updates again, or several updates in another order,
    gives the same rows.
    """
    spark = updates.sparkSession
    folders = bucket_folders(spark, path)
    if folders:
        buckets = int(next(iter(folders))[len(PREFIX):].split("=")[0])
    name = f"{PREFIX}{buckets}"
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    updates = materialize(updates)
    # At most one row for each bucket comes to the driver.
    touched = [f"{name}={row[0]}" for row in updates.select(bucket).distinct().collect()]
    current = _read(spark, [folders[t] for t in touched if t in folders], updates.schema)
    merged = upsert(current, updates, keys, order).withColumn(name, bucket)
    # Rebalancing gives a bucket few files but splits a large one over tasks.
    merged.hint("rebalance", F.col(name)).write.partitionBy(name).parquet(next_version_path(spark, path))
