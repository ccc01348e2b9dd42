"""Incremental upsert of landed files into a table kept by key.

The file source's checkpoint records which files were processed, so a file
is read once; each micro-batch is stored beside the table as changes, and all
changes that wait are merged into it together. A merge rewrites the buckets it
touches, which are all of them unless few keys changed, so many small batches
cost no more than a large one. The merge keeps, per key, the row greatest by
the order columns, which is idempotent and order-free: a batch replayed after a
failure, or batches arriving in any order, give the same table. A batch that
raises is not committed, and changes whose merge raises go on waiting; both are
retried on the next start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import parse_ddl
from shelfwise.operators.latest import latest_per_key
from shelfwise.sources.keyed import merge, read_keyed
from shelfwise.sources.lake import mark_merged, next_version_path, unmerged_versions


def landed_files(spark: SparkSession, landing: str, schema: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """A stream of the files in a folder; the schema is declared, never inferred."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing)


def merge_stream(stream: DataFrame, table_path: str, checkpoint: str, keys: Sequence[str], order: Sequence[str], mode: str = "append") -> None:
    """Merge everything that has arrived into the table, then stop.

    If a batch fails, those before it are merged all the same.
    """
    spark, changes = stream.sparkSession, f"{table_path.rstrip('/')}/changes"

    def store_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.parquet(next_version_path(spark, changes))

    query = (
        stream.writeStream.foreachBatch(store_batch)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        waiting = unmerged_versions(spark, changes)
        if waiting:
            merge(spark.read.schema(stream.schema).parquet(*waiting), table_path, keys, order)
            mark_merged(spark, waiting)


def ingest_files(
    spark: SparkSession,
    landing: str,
    schema: str,
    table_path: str,
    checkpoint: str,
    keys: Sequence[str],
    order: Sequence[str],
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every file landed so far and return the table."""
    merge_stream(landed_files(spark, landing, schema, fmt, files_per_batch), table_path, checkpoint, keys, order)
    return read_keyed(spark, table_path, schema)


BALANCE_DDL = (
    "product_id bigint, store_id bigint, balance decimal(18,3), last_move_ts timestamp_ntz, "
    "entered decimal(28,3), exited decimal(28,3), moves bigint"
)


def running_balances(moves: DataFrame) -> DataFrame:
    """Balance and totals per product and store over a stream (or table) of ledger moves.

    Repeated moves count once however late they come, so their ids stay in
    the stream's state; keep it in RocksDB for a large ledger.
    """
    quantity = F.col("quantity")
    state = moves.dropDuplicates(["movement_id"]).groupBy("product_id", "store_id").agg(
        F.max_by("balance_after", F.struct("movement_ts", "seq")).alias("balance"),
        F.max("movement_ts").alias("last_move_ts"),
        F.sum(F.when(F.col("movement_type") == "E", quantity).otherwise(0)).alias("entered"),
        F.sum(F.when(F.col("movement_type") == "S", quantity).otherwise(0)).alias("exited"),
        F.count(F.lit(1)).alias("moves"),
    )
    return state.select(*[F.col(c).cast(t) for c, t in parse_ddl(BALANCE_DDL)])


def keep_balances(spark: SparkSession, landing: str, schema: str, table_path: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Bring the published balances up to date with all moves landed so far.

    Each batch publishes the full new state of the pairs it changed, so a
    repeated batch writes the same rows again.
    """
    moves = landed_files(spark, landing, schema, files_per_batch=files_per_batch)
    merge_stream(running_balances(moves), table_path, checkpoint, ["product_id", "store_id"], ["moves"], mode="update")
    return read_keyed(spark, table_path, BALANCE_DDL)


def latest_state(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The batch equivalent of the streamed table, for checks and backfills."""
    cols = [c for c in rows.columns if c not in keys]
    return latest_per_key(rows, keys, order, cols).select(*rows.columns)
